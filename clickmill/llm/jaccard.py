"""An exact Jaccard self-join on word shingles, by partitioning the universe of shingles (see ``segments``).

A set that may differ from a match in ``d`` shingles allocates ``d + 1`` probe units across its segments. One unit
finds the sets with an identical segment, and a second finds those whose segment differs by one shingle. By the
pigeonhole principle any such allocation finds every match, so each set uses the one with the shortest posting lists.

Candidates are pruned in stages, so only the required part of the inverted index is built:

1. A set with ``d + 1`` unique segments has a zero-cost allocation and cannot have a match.
2. Each remaining set is compared with a few representatives. This connects large near-duplicate groups in linear time.
3. A set with ``d + 1`` segments that occur only in its own component cannot match another component.
4. The rest get one-deletion neighbourhoods and cost-based allocations, and are compared only across components.

Pages generated from one template share many segments without being similar. They are pruned by their number of
unique shingles, without enumerating their pairs.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    max_by,
    row_number,
    struct,
    xxhash64,
)

from clickmill.llm.corpus import (
    find_exact_duplicate_groups,
    load_corpus_table,
    deduplicate_by_doc_id,
)
from clickmill.llm.segments import (
    BITMAP_WORDS,
    ShingleProcessor,
    SizeBands,
    signature_band,
    max_symmetric_difference,
    flag_shared_signatures,
    segment_count,
)
from clickmill.operators.graph import connected_components
from clickmill.operators.ranking import top_per_group
from clickmill.operators.skew import HeavyKeys, Lookup, join_lookup, with_key_aggregates
from clickmill.plans.scratch import materialize, materialize_table, temporary_steps

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Maximum representatives compared with each set in the first pass. The index finds any remaining matches.
MAX_REPRESENTATIVES = 3
# Posting lists are split into pages of about this many sets, so that they can be spread across tasks.
PAGE_SETS = 128
INDEX_KEY = ["signature", "shortened"]
SET_COLUMNS = ["doc_id", "component", "size", "reach"]
# The larger set of a pair probes for the smaller one, so a set is indexed only if it can be the smaller one.
IS_INDEXED_SQL = "size <= reach"


def _group_identical_sets(docs: DataFrame, shingling: ShingleProcessor) -> DataFrame:
    """Return each ``doc_id`` with its shingle set's ``size``, number of ``copies`` and canonical ``first_id``."""
    shingle_sets = materialize_table(
        docs.mapInArrow(shingling.sets, ShingleProcessor.SETS)
    )
    with_groups = shingle_sets.join(
        find_exact_duplicate_groups(shingle_sets.filter("size > 0")), "doc_id", "left"
    )
    columns = [
        "doc_id",
        "size",
        "coalesce(first_id, doc_id) AS first_id",
        "coalesce(copies, 1) AS copies",
    ]
    return materialize(with_groups.selectExpr(*columns))


def _find_sets_lacking_unique_segments(
    shared: DataFrame, shingle_sets: DataFrame, bands: SizeBands
) -> DataFrame:
    """Return the sets with too few unique segments in some band to rule out a match.

    ``crowding`` is the highest fraction of segments with a ``shared`` signature among those bands.
    """
    band_counts = (
        shared.groupBy("doc_id", signature_band("signature").alias("band"))
        .count()
        .join(shingle_sets, "doc_id")
    )
    candidates = band_counts.filter(
        segment_count(bands) - col("count") <= max_symmetric_difference(bands)
    )
    return candidates.groupBy(*shingle_sets.columns).agg(
        F.max(col("count") / segment_count(bands)).alias("crowding")
    )


def _find_shared_signatures(texts: DataFrame, signature_fn: Callable) -> DataFrame:
    """Return a row with the ``doc_id`` for each of a text's signatures that also occurs in another text."""
    # The flags depend on row order, so sort each partition to keep task retries deterministic.
    sorted_texts = texts.select("doc_id", "text").sortWithinPartitions("doc_id")
    flagged = sorted_texts.mapInArrow(
        lambda batches: flag_shared_signatures(signature_fn(batches)),
        ShingleProcessor.SCREENED,
    )
    signature_count = count("*").over(Window.partitionBy("signature"))
    return flagged.withColumn("holders", signature_count).filter(
        "shared OR holders > 1"
    )


def _select_candidates(
    docs: DataFrame, shingle_sets: DataFrame, shingling: ShingleProcessor
) -> DataFrame:
    """Return the texts of the distinct sets that may have a match. Later stages read only these texts."""
    shared = _find_shared_signatures(docs, shingling.signatures)
    distinct_sets = shingle_sets.filter("doc_id = first_id").select(
        "doc_id", "size", "copies"
    )
    return materialize_table(
        join_lookup(
            docs,
            _find_sets_lacking_unique_segments(shared, distinct_sets, shingling.bands),
            "doc_id",
        )
    )


def _verified(
    pairs: DataFrame, suspects: DataFrame, shingling: ShingleProcessor
) -> DataFrame:
    """Return the ``pairs`` (``a``, ``b``) that meet the Jaccard threshold, with their ``similarity``."""
    pairs = materialize_table(pairs)
    heavy_a = HeavyKeys(pairs, "a")
    heavy_b = HeavyKeys(pairs, "b")
    texts_a = heavy_a.repeat(suspects.selectExpr("doc_id AS a", "text")).hint("merge")
    texts_b = heavy_b.repeat(suspects.selectExpr("doc_id AS b", "text AS other")).hint(
        "merge"
    )
    with_text_a = heavy_a.salt(pairs).join(texts_a, ["a", "salt"]).drop("salt")
    with_both_texts = heavy_b.salt(with_text_a).join(texts_b, ["b", "salt"])
    return materialize(
        with_both_texts.mapInArrow(shingling.links, ShingleProcessor.LINKS)
    )


def _pair_with_representatives(signatures: DataFrame, suspects: DataFrame) -> DataFrame:
    """Pair each set with the most frequent representatives of its posting lists, as (``a``, ``b``).

    Each list has up to two representatives. The first is the set with the most copies, with ties broken by the
    highest fraction of shared segments. The second is chosen by hash, in case the first falls just outside the
    group that dominates the list.
    """
    scores = suspects.selectExpr(
        "doc_id", "copies + crowding + xxhash64(doc_id) / 1e25 AS standing"
    )
    postings = with_key_aggregates(
        join_lookup(signatures, scores, "doc_id"),
        HeavyKeys(signatures, "signature"),
        likeliest=max_by("doc_id", "standing"),
        drawn=max_by("doc_id", xxhash64("doc_id")),
    )
    pairs = postings.selectExpr(
        "doc_id",
        "explode(IF(likeliest = drawn, array(drawn), array(likeliest, drawn))) AS head",
    )
    pair_counts = pairs.filter("doc_id != head").groupBy("doc_id", "head").count()
    top_pairs = top_per_group(
        pair_counts, ["doc_id"], "count", "head", MAX_REPRESENTATIVES
    )
    flagged = top_pairs.withColumn(
        "strong", expr("3 * count >= max(count) OVER (PARTITION BY doc_id)")
    )
    return (
        flagged.filter("strong")
        .selectExpr("least(doc_id, head) AS a", "greatest(doc_id, head) AS b")
        .distinct()
    )


def _assign_components(edges: DataFrame, vertices: DataFrame) -> Lookup:
    """Label each ``doc_id`` in ``vertices`` with the minimum ID in its connected ``component``."""
    labels = connected_components(edges)
    min_ids = labels.groupBy("component").agg(F.min("node").alias("least"))
    assignments = join_lookup(labels, min_ids, "component").selectExpr(
        "node AS doc_id", "least"
    )
    return Lookup(
        vertices.join(assignments, "doc_id", "left").selectExpr(
            "doc_id", "coalesce(least, doc_id) AS component"
        )
    )


def _filter_cross_component_entries(
    entries: DataFrame, heavy: HeavyKeys, **aggregates: Column
) -> DataFrame:
    """Keep entries whose signature occurs in more than one ``component``, adding per-signature ``aggregates``."""
    aggregated = with_key_aggregates(
        entries,
        heavy,
        lowest=F.min("component"),
        highest=F.max("component"),
        **aggregates,
    )
    return aggregated.filter("lowest != highest").drop("lowest", "highest")


def _find_unresolved_candidates(
    signatures: DataFrame, suspects: DataFrame, components: Lookup, bands: SizeBands
) -> DataFrame:
    """Return the candidates that may still have a match in another component."""
    shared = _filter_cross_component_entries(
        join_lookup(signatures, components, "doc_id"),
        HeavyKeys(signatures, "signature"),
    )
    unresolved_ids = _find_sets_lacking_unique_segments(
        shared, suspects.select("doc_id", "size"), bands
    ).select("doc_id")
    return materialize_table(
        join_lookup(suspects, unresolved_ids, "doc_id", "left_semi")
    )


def _compute_match_size_bounds(
    suspects: DataFrame, shingling: ShingleProcessor
) -> DataFrame:
    """Return each set's ``size`` and ``reach``, the maximum size of a match given its shared shingle count.

    Sets that share too few shingles to have any match are dropped.
    """
    numerator, denominator = shingling.bands.threshold.as_integer_ratio()
    shared_counts = (
        _find_shared_signatures(suspects, shingling.shingles)
        .groupBy("doc_id")
        .count()
        .join(suspects, "doc_id")
    )
    eligible = shared_counts.filter(f"count * {denominator} >= size * {numerator}")
    return eligible.selectExpr(
        "doc_id",
        "size",
        f"count * {denominator + numerator} div {numerator} - size AS reach",
    )


def _summarise_posting_lists(index: DataFrame) -> DataFrame:
    """Return each posting list's largest (``main``) component, set counts in and outside it, and ``best`` bounds."""
    size_bounds = F.min("size").alias("size"), F.max("reach").alias("reach")
    component_stats = (
        index.filter(IS_INDEXED_SQL)
        .groupBy(*INDEX_KEY, "component")
        .agg(count("*").alias("count"), *size_bounds)
    )
    return component_stats.groupBy(*INDEX_KEY).agg(
        max_by("component", "count").alias("main"),
        F.max("count").alias("main_sets"),
        (F.sum("count") - F.max("count")).alias("other_sets"),
        struct(*size_bounds).alias("best"),
    )


def _estimate_probe_costs(
    probes: DataFrame, posting_stats: DataFrame, heavy: HeavyKeys
) -> DataFrame:
    """Return the probes that may find a match in another component, with the number of sets scanned as ``cost``."""
    with_stats = (
        heavy.salt(probes)
        .join(heavy.repeat(posting_stats).hint("merge"), [*INDEX_KEY, "salt"])
        .drop("salt")
    )
    within_bounds = with_stats.filter(
        "best.size <= least(size, reach) AND size <= best.reach"
    ).drop("best")
    return within_bounds.withColumn(
        "cost", expr("other_sets + IF(component = main, 0, main_sets)")
    ).filter("cost > 0")


def _cheapest_allocation(index: DataFrame, bands: SizeBands) -> DataFrame:
    """Return the required probes and their costs. Each set has two units per segment and drops the costliest."""
    posting_stats = materialize_table(_summarise_posting_lists(index))
    heavy = HeavyKeys(index, "signature")
    # Equal segments match on their full signatures. Segments one shingle apart match on a deletion from the larger.
    targets_sql = "inline(IF(shortened, array((false, 2)), array((false, 1), (true, 2)))) AS (shortened, unit)"
    probes = index.filter("own_band").selectExpr(
        *SET_COLUMNS, "segment", "popular", "signature", targets_sql
    )

    # A frequent segment's own posting list dominates its cost, so look up its neighbours only if it is selected.
    probe_costs = _estimate_probe_costs(
        probes.filter("unit = 1 OR NOT popular"), posting_stats, heavy
    )
    by_segment = probe_costs.groupBy(
        "doc_id", "size", signature_band("signature").alias("band"), "segment"
    )
    # The second unit's cost includes the first, so it is never selected without the first.
    segment_costs = by_segment.agg(
        expr("array((1, sum(IF(unit = 1, cost, 0))), (2, sum(cost))) AS costs")
    )
    cost_rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("cost"), "segment", desc("unit"))
    )
    ranked_units = segment_costs.selectExpr(
        "*", "inline(costs) AS (unit, cost)"
    ).withColumn("dearness", cost_rank)
    surplus_count = 2 * segment_count(bands) - (
        max_symmetric_difference(bands, partner="size") + 1
    )
    dropped_units = ranked_units.filter(col("dearness") <= surplus_count)
    return _estimate_probe_costs(
        probes.join(dropped_units, ["doc_id", "segment", "unit"], "left_anti"),
        posting_stats,
        heavy,
    )


def _generate_candidate_pairs(
    suspects: DataFrame, components: Lookup, shingling: ShingleProcessor
) -> DataFrame:
    """Return the cross-component pairs (``a``, ``b``) that pass the segment, size and bitmap filters."""
    bands = shingling.bands
    set_metadata = Lookup(
        _compute_match_size_bounds(suspects, shingling).join(components.rows, "doc_id")
    )
    texts = materialize_table(
        join_lookup(
            suspects.select("doc_id", "text"), set_metadata, "doc_id", "left_semi"
        )
    )
    entries = texts.mapInArrow(
        shingling.neighbourhoods, ShingleProcessor.NEIGHBOURHOODS
    )
    entries = materialize_table(
        join_lookup(entries, set_metadata, "doc_id", heavy=HeavyKeys(texts, "doc_id"))
    )
    # A match requires a full segment and two components, which rules out most one-deletion variants.
    cross_component = _filter_cross_component_entries(
        entries, HeavyKeys(entries, "signature"), wholes=count_if(~col("shortened"))
    )
    segment_window = Window.partitionBy("doc_id", "own_band", "segment")
    is_frequent = F.max(~col("shortened") & (col("wholes") > PAGE_SETS)).over(
        segment_window
    )
    index = materialize_table(
        cross_component.filter("wholes > 0")
        .withColumn("popular", is_frequent)
        .drop("wholes")
    )
    sketches = Lookup(texts.mapInArrow(shingling.sketches, ShingleProcessor.SKETCHES))
    probes = materialize_table(_cheapest_allocation(index, bands))

    # Give the main component's sets negative page numbers so that probes from that component can skip them.
    main_pages, other_pages = (
        f"int(ceil({side}_sets / {PAGE_SETS}))" for side in ("main", "other")
    )
    posting_page_sql = f"IF(component = main, -1 - pmod(hash(doc_id), {main_pages}), pmod(hash(doc_id), {other_pages})) AS page"
    probe_pages_sql = f"explode(sequence(IF(component = main, 0, -{main_pages}), {other_pages} - 1)) AS page"
    probed_keys = probes.select(
        *INDEX_KEY, "main", "main_sets", "other_sets"
    ).distinct()
    postings = join_lookup(index.filter(IS_INDEXED_SQL), probed_keys, INDEX_KEY)
    postings = join_lookup(
        postings, sketches, "doc_id", heavy=HeavyKeys(index, "doc_id")
    )
    postings = postings.select(
        *INDEX_KEY,
        expr(posting_page_sql),
        struct(*SET_COLUMNS, "bitmap").alias("other"),
    )
    page_probes = join_lookup(probes, sketches, "doc_id").selectExpr(
        *INDEX_KEY, probe_pages_sql, *SET_COLUMNS, "bitmap"
    )

    hamming_distance_sql = " + ".join(
        f"bit_count(bitmap[{i}] ^ other.bitmap[{i}])" for i in range(BITMAP_WORDS)
    )
    min_difference = expr(f"greatest(size - other.size, {hamming_distance_sql})")
    return (
        join_lookup(page_probes, postings, [*INDEX_KEY, "page"])
        .filter(
            "component != other.component AND (size > other.size OR size = other.size AND doc_id > other.doc_id)"
        )
        .filter("other.size <= reach AND size <= other.reach")
        .filter(min_difference <= max_symmetric_difference(bands, "other.size"))
        .selectExpr("doc_id AS a", "other.doc_id AS b")
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the minimum ID in its connected component.

    Text is split on ASCII whitespace, with A-Z lowercased. Its shingle set contains the distinct n-grams of
    ``shingle_words`` words, or one shingle of all its words if it is shorter. Two documents match if their Jaccard
    similarity is greater than or equal to ``threshold``. The components are exact, although pairs already known
    to be in the same component are not compared.

    A null or wordless text has no shingles and no matches. Null and duplicate ``doc_id`` values are handled as in
    ``deduplicate_by_doc_id``. Other columns are ignored, and empty input returns no rows.
    """
    docs = deduplicate_by_doc_id(docs)
    shingling = ShingleProcessor(shingle_words, threshold)
    with temporary_steps(docs.sparkSession):
        shingle_sets = _group_identical_sets(docs, shingling)
        candidates = _select_candidates(docs, shingle_sets, shingling)
        texts = candidates.select("doc_id", "text")
        vertices = candidates.select("doc_id")
        signatures = materialize_table(
            texts.mapInArrow(shingling.signatures, ShingleProcessor.SIGNATURES)
        )
        edges = _verified(
            _pair_with_representatives(signatures, candidates), candidates, shingling
        )
        components = _assign_components(edges, vertices)

        unresolved = _find_unresolved_candidates(
            signatures, candidates, components, shingling.bands
        )
        cross_edges = _verified(
            _generate_candidate_pairs(unresolved, components, shingling),
            unresolved,
            shingling,
        )
        if not cross_edges.isEmpty():
            star_edges = components.rows.filter("doc_id != component").toDF("a", "b")
            components = _assign_components(
                star_edges.unionByName(cross_edges.select("a", "b")), vertices
            )
    by_canonical_id = shingle_sets.selectExpr(
        "doc_id AS member", "size", "first_id AS doc_id"
    )
    return join_lookup(by_canonical_id, components, "doc_id", "left").selectExpr(
        "member AS doc_id",
        "size AS n_shingles",
        "coalesce(component, doc_id) AS component_id",
    )


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """Find all matching pairs, as defined in ``near_duplicate_groups``.

    Returns the edges (``a`` < ``b``, ``similarity``) between distinct sets, each identified by its first
    document, and a mapping from every ``doc_id`` to its set's ``first_id``. The edge count can be quadratic in
    the size of a near-duplicate group, so use this only when the groups are not enough.
    """
    docs = deduplicate_by_doc_id(docs)
    shingling = ShingleProcessor(shingle_words, threshold)
    with temporary_steps(docs.sparkSession):
        shingle_sets = _group_identical_sets(docs, shingling)
        candidates = _select_candidates(docs, shingle_sets, shingling)
        singletons = Lookup(candidates.selectExpr("doc_id", "doc_id AS component"))
        edges = _verified(
            _generate_candidate_pairs(candidates, singletons, shingling),
            candidates,
            shingling,
        )
    return edges.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", "similarity"
    ), shingle_sets.select("doc_id", "first_id")


def corpus_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Group the corpus into near-duplicates, using four-word shingles and a Jaccard threshold of 0.85."""
    return near_duplicate_groups(
        load_corpus_table(spark, tables), shingle_words=4, threshold=0.85
    )
