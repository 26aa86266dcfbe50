"""Set similarity self-join: find all pairs of users with similar sets without a cross join.

Three filters prune the candidate pairs, and none of them introduces false negatives:

* Hash partitioning: if two sets are similar, so are their parts in at least one hash bucket. Large sets
  are split into such parts, which keeps every array short regardless of how active a user is.
* Prefix filtering (Wang, Li and Feng, 2012): with elements sorted by ascending frequency, the first element
  that similar parts share appears early in both. Only parts with such a signature in common are compared,
  so very popular sites generate no candidates. A high-frequency signature is extended with the second
  shared element, and so on, which keeps the comparisons per part low as the number of users grows.
* Bitmap filtering: each bit set in one part's bitmap but not the other's implies an unshared element.

Signatures far outnumber elements, so they are never materialized and are shuffled one shard at a time.
"""

from fractions import Fraction
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    explode,
    expr,
    get,
    greatest,
    least,
    monotonically_increasing_id,
    sort_array,
    xxhash64,
)

from clickmill.functions.measures import jaccard
from clickmill.operators.ranking import with_position
from clickmill.operators.skew import HeavyKeys, Lookup, join_in_tiles, join_lookup
from clickmill.plans.scratch import materialize, materialize_table, temporary_steps

PART_SIZE = 32
MAX_SIGNATURE_LENGTH = 5
# Break-even point: this many bitmap comparisons per part cost about as much as shuffling its extended signatures.
CROWD = 256
# Target number of elements per pass. Each pass processes one shard of the signatures.
PASS_ELEMENTS = 4_000_000
MOST_PASSES = 8
# Columns that hold a part's 128-bit bitmap.
BITMAP_WORDS = ("low_bits", "high_bits")


def _ceil_fraction_sql(count: str, share: Fraction) -> str:
    """Return SQL for ``ceil(count * share)``, using integer arithmetic to avoid floating-point error."""
    return f"int(({count} * {share.numerator} + {share.denominator - 1}) div {share.denominator})"


def similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1, part_size: int = PART_SIZE
) -> DataFrame:
    """Return the pairs ``uid_a`` < ``uid_b`` whose sets have a Jaccard index of at least ``threshold``.

    ``members`` must contain distinct (``uid``, ``element``) rows. Each pair includes its exact intersection
    size (``shared``) and ``jaccard``. Sets with fewer than ``min_size`` elements are excluded.
    """
    spark = members.sparkSession
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    if not 0 < min_jaccard <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    with temporary_steps(spark):
        parts = Lookup(
            partition_sets(
                materialize_table(members), min_jaccard, min_size, part_size
            ),
            elements=F.sum("size"),
        )
    num_shards = min(
        ceil((parts.figures["elements"] or 1) / PASS_ELEMENTS), MOST_PASSES
    )
    shard_pairs = []
    pair_exprs = (
        "least(owner, other_owner) AS owner",
        "greatest(owner, other_owner) AS other_owner",
        "level",
    )
    for shard in range(num_shards):
        with temporary_steps(spark):
            shard_pairs.append(
                materialize(
                    find_candidate_pairs(parts, min_jaccard, shard, num_shards)
                    .selectExpr(*pair_exprs)
                    .distinct()
                )
            )
    candidates = reduce(DataFrame.union, shard_pairs).distinct()
    similar_pairs = _with_overlap(candidates, parts).filter(
        f"shared >= {_ceil_fraction_sql('(size_a + size_b - shared)', min_jaccard)}"
    )
    return similar_pairs.select(
        least("uid_a", "uid_b").alias("uid_a"),
        greatest("uid_a", "uid_b").alias("uid_b"),
        "shared",
        jaccard("shared", "size_a", "size_b").alias("jaccard"),
    )


def partition_sets(
    members: DataFrame, min_jaccard: Fraction, min_size: int, part_size: int
) -> DataFrame:
    """Hash-partition each set into 2 ** ``level`` parts, each with its ``size``, bitmap and ``elements``.

    Elements are encoded by frequency rank, rarest first, and ``owner`` is a surrogate key for ``uid``.
    ``at_home`` flags a set's native level, which is determined by its size. Two sets are compared at the
    smaller set's native level, so each set is also partitioned at the levels of smaller sets it could match.
    """

    def level_sql(size: str) -> str:
        return f"int(ceil(log2(ceil({size} / {part_size}))))"

    set_sizes = (
        members.groupBy("uid")
        .agg(F.count("*").alias("set_size"))
        .filter(col("set_size") >= min_size)
    )
    owners = set_sizes.withColumn("owner", monotonically_increasing_id())
    element_ranks = with_position(
        members.groupBy("element").count().orderBy("count", "element")
    ).drop("count")
    ranked = join_lookup(members, element_ranks, "element").drop("element")
    enriched = join_lookup(ranked, owners, "uid", heavy=HeavyKeys(members, "uid"))
    levels_expr = f"explode(sequence({level_sql(_ceil_fraction_sql('set_size', min_jaccard))}, {level_sql('set_size')})) AS level"
    bucketed = enriched.selectExpr("*", levels_expr).withColumn(
        "part", expr("pmod(xxhash64(position), 1L << level)")
    )
    sorted_ranks = sort_array(collect_list("position"))
    parts = bucketed.groupBy("uid", "owner", "set_size", "level", "part").agg(
        sorted_ranks.alias("elements")
    )
    parts = parts.withColumns(
        {name: _bitmap_word(word_index) for word_index, name in enumerate(BITMAP_WORDS)}
    )
    return parts.selectExpr(
        "*", "size(elements) AS size", f"level = {level_sql('set_size')} AS at_home"
    )


def _bitmap_word(word_index: int) -> Column:
    """Build one 64-bit word of the ``elements`` bitmap.

    Bits are assigned round-robin by rank, so the most frequent elements never collide with each other.
    """
    bit_index = f"pmod(element, {64 * len(BITMAP_WORDS)})"
    mask = f"IF({bit_index} div 64 = {word_index}, shiftleft(1L, {bit_index} % 64), 0L)"
    return expr(f"aggregate(elements, 0L, (bits, element) -> bits | {mask})")


def _extend_signatures(
    signature_df: DataFrame, min_jaccard: Fraction, length: int
) -> DataFrame:
    """Extend each signature of ``length`` elements with every possible next shared element.

    The previous signature is kept as ``parent``. ``as_smaller`` flags the subset of signatures needed when the
    other part is at least as large. If ``length`` elements may already meet a small part's minimum overlap,
    it also gets a signature with no element added, with ``place`` pointing just past its last element.
    """
    min_overlap = _ceil_fraction_sql("size", min_jaccard)
    min_overlap_as_smaller = _ceil_fraction_sql(
        "size", 2 * min_jaccard / (1 + min_jaccard)
    )
    next_positions = f"sequence(least(place + 1, size), least(size - {min_overlap} + {length}, size))"
    return (
        signature_df.withColumn("place", explode(expr(next_positions)))
        .withColumn("parent", col("signature"))
        .withColumn("signature", xxhash64("parent", get("elements", "place")))
        .withColumn(
            "as_smaller",
            expr(f"as_smaller AND place <= size - {min_overlap_as_smaller} + {length}"),
        )
        .withColumn("most_shared", expr(f"{length} + size - place"))
    )


def signatures(
    parts: Lookup, min_jaccard: Fraction, share: int = 0, num_shards: int = 1
) -> DataFrame:
    """Generate one row per part and ``signature`` for shard number ``share`` of ``num_shards``.

    A signature hashes a possible prefix of the part's intersection with a similar part. If the intersection
    starts with that prefix, ``most_shared`` is an upper bound on its size.
    """
    aggregates = expr("count(*) AS holders"), expr(
        "(count(*) - 1) * double(count_if(as_smaller)) AS pairs"
    )
    # An unpartitioned set (level 0) can be the smaller side of a pair only at its native level.
    empty_prefixes = parts.rows.selectExpr(
        "*", "-1 AS place", "level AS signature", "at_home OR level > 0 AS as_smaller"
    )
    current = _extend_signatures(empty_prefixes, min_jaccard, 0).filter(
        f"pmod(signature, {num_shards}) = {share}"
    )
    finalized = []
    counts = current.groupBy("signature").agg(*aggregates)
    for length in range(1, MAX_SIGNATURE_LENGTH):
        frequent = Lookup(
            counts.filter(f"pairs > {CROWD} * holders").select("signature", "pairs")
        )
        if not frequent.count:
            break
        extended = _extend_signatures(
            join_lookup(current, frequent, "signature", "left_semi"),
            min_jaccard,
            length,
        )
        counts = materialize_table(
            extended.groupBy("parent", "signature").agg(*aggregates).filter("pairs > 0")
        )
        # Extend a signature only if that reduces its pair count. Truly similar parts would just be paired more often.
        extended_pair_counts = (
            counts.groupBy("parent").sum("pairs").toDF("signature", "pairs_after")
        )
        improved = frequent.rows.join(extended_pair_counts, "signature", "left").filter(
            "nvl(pairs_after, 0) < pairs"
        )
        to_extend = Lookup(improved.selectExpr("signature", "signature AS parent"))
        finalized.append(join_lookup(current, to_extend, "signature", "left_anti"))
        current = _extend_signatures(
            join_lookup(current, to_extend, "signature", "left_semi"),
            min_jaccard,
            length,
        )
        counts = join_lookup(counts, to_extend, "parent", "left_semi")
    columns = (
        "signature",
        "as_smaller",
        "most_shared",
        "owner",
        "level",
        "size",
        "at_home",
        *BITMAP_WORDS,
    )
    return reduce(DataFrame.unionByName, finalized, current).select(*columns)


def find_candidate_pairs(
    parts: Lookup, min_jaccard: Fraction, share: int = 0, num_shards: int = 1
) -> DataFrame:
    """Return the pairs of parts that have a signature in common and pass the size and bitmap filters.

    The smaller part's columns are prefixed with ``other_``.
    """

    def meets_threshold_sql(overlap: str) -> str:
        return f"({overlap}) * {min_jaccard.numerator + min_jaccard.denominator}L >= (size + other_size) * {min_jaccard.numerator}L"

    def unmatched_bits_sql(left_prefix: str, right_prefix: str) -> str:
        return " + ".join(
            f"bit_count({left_prefix}{word} & ~{right_prefix}{word})"
            for word in BITMAP_WORDS
        )

    signature_df = signatures(parts, min_jaccard, share, num_shards)
    other_columns = (
        f"{name} AS other_{name}"
        for name in ("most_shared", "owner", "size", "at_home", *BITMAP_WORDS)
    )
    smaller_parts = signature_df.filter("as_smaller").selectExpr(
        "signature", *other_columns
    )
    return (
        join_in_tiles(signature_df.drop("as_smaller"), smaller_parts, "signature")
        .filter(
            meets_threshold_sql(f"other_size - ({unmatched_bits_sql('other_', '')})")
        )
        .filter(
            meets_threshold_sql(
                f"least(size - ({unmatched_bits_sql('', 'other_')}), most_shared, other_most_shared)"
            )
        )
        .filter(
            "(at_home OR other_at_home) AND (other_size < size OR other_size = size AND other_owner < owner)"
        )
        .filter("owner != other_owner")
    )


def _with_overlap(candidates: DataFrame, parts: Lookup) -> DataFrame:
    """Return each candidate pair's user IDs, set sizes and exact intersection size (``shared``), summed over parts."""
    left_parts = join_lookup(candidates, parts, ["owner", "level"]).selectExpr(
        "uid AS uid_a",
        "set_size AS size_a",
        "elements AS elements_a",
        "other_owner AS owner",
        "level",
        "part",
    )
    return (
        join_lookup(left_parts, parts, ["owner", "level", "part"])
        .groupBy(
            "uid_a",
            col("uid").alias("uid_b"),
            "size_a",
            col("set_size").alias("size_b"),
        )
        .agg(F.sum(F.size(array_intersect("elements_a", "elements"))).alias("shared"))
    )
