"""Licence notice detection with MinHash LSH over sliding text windows, using only native Spark expressions.

Windows are well over twice the template's length and overlap by half, so every occurrence fits entirely within
one window. LSH banding retrieves candidate templates for each window, which are then verified by exact shingle
containment. Shingles that occur in no template cannot contribute to containment, so they are dropped before
windowing. This can only raise a window's similarity to its template, and leaves most texts with no rows to shuffle.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    expr,
    lit,
    log1p,
    lower,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from clickmill.llm.corpus import (
    load_corpus_table,
    deduplicate_by_doc_id,
    null_to_empty,
    text_digest,
)
from clickmill.llm.license_notices import common_notices
from clickmill.operators.skew import Lookup, join_lookup
from clickmill.plans.scratch import materialize_table
from clickmill.plans.shaping import with_column_once

SHINGLE_WORDS = 3
CONTAINMENT = 0.8
ROWS_PER_BAND = 2
MISS_PROBABILITY = 1e-6


def required_band_count(
    similarity: Column, rows_per_band: int, miss_probability: float
) -> Column:
    """Return the LSH band count that limits false negatives to ``miss_probability`` at this Jaccard similarity."""
    return ceil(
        math.log(miss_probability) / log1p(-F.pow(similarity, rows_per_band))
    ).cast("int")


def _shingles(texts: DataFrame, key_col: str, shingle_words: int) -> DataFrame:
    """Explode each text into one row per ``shingle``, with its starting word position in ``at``."""
    words = regexp_extract_all(lower(null_to_empty("text")), lit(r"[\p{L}\p{N}]+"), 0)
    tokenized = with_column_once(texts.select(key_col, "text"), "words", words)
    count_sql = f"greatest(size(words) - {shingle_words - 1}, 0)"
    shifted_words = [
        expr(f"slice(words, {offset + 1}, {count_sql}) AS w{offset}")
        for offset in range(shingle_words)
    ]
    ngrams = tokenized.select(
        key_col, posexplode(arrays_zip(*shifted_words)).alias("at", "run")
    )
    return ngrams.select(key_col, "at", concat_ws(" ", "run.*").alias("shingle"))


def _compute_lsh_buckets(
    shingle_sets: DataFrame, key_col: str, rows_per_band: int
) -> DataFrame:
    """Hash each band's MinHash values into a ``bucket``, returning one row per shingle set and band."""
    minhashes = (
        f"array_min(transform(hashes, value -> xxhash64(value, band, {row})))"
        for row in range(rows_per_band)
    )
    hashed = with_column_once(
        shingle_sets,
        "hashes",
        expr("transform(shingles, shingle -> xxhash64(shingle))"),
    )
    buckets_sql = f"transform(sequence(1, bands), band -> xxhash64(stride, band, {', '.join(minhashes)}))"
    return hashed.selectExpr(key_col, f"explode_outer({buckets_sql}) AS bucket")


def _prepare_templates(templates: DataFrame, shingle_words: int) -> DataFrame:
    """Return each distinct ``template`` with its ``license``, ``shingles`` and window ``stride``."""
    template_key = struct("license", xxhash64("license", "text").alias("template"))
    shingles = _shingles(
        templates.filter("license IS NOT NULL").withColumn("name", template_key),
        "name",
        shingle_words,
    )
    # Use the next power of two above 1.25 times the template length, to allow for inserted words.
    stride = expr("shiftleft(1, length(bin((max(at) + 1) * 5 div 4))) AS stride")
    shingle_sets = shingles.groupBy("name").agg(
        collect_set("shingle").alias("shingles"), stride
    )
    return materialize_table(shingle_sets.select("name.*", "shingles", "stride"))


def _find_candidate_windows(
    shingles: DataFrame, templates: DataFrame, stride_params: Lookup
) -> DataFrame:
    """Return windows with enough template ``shingles``, their positions in ``found``, and a ``content`` digest."""
    vocabulary = templates.selectExpr(
        "explode(shingles) AS shingle", "stride"
    ).distinct()
    window_id = expr("explode(array(at div stride - 1, at div stride))")
    return (
        join_lookup(shingles, vocabulary, "shingle")
        .withColumn("window", window_id)
        .groupBy("doc_id", "stride", "window")
        .agg(collect_list(struct("at", "shingle")).alias("found"))
        .withColumn("shingles", sort_array(array_distinct("found.shingle")))
        .transform(join_lookup, stride_params, "stride")
        .filter("size(shingles) >= least_shared")
        .withColumn("content", text_digest(to_json(struct("stride", "shingles"))))
    )


def find_licenses(
    docs: DataFrame,
    templates: DataFrame,
    containment: float = CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
    rows_per_band: int = ROWS_PER_BAND,
    miss_probability: float = MISS_PROBABILITY,
) -> DataFrame:
    """Find the spans where a document window contains at least ``containment`` of a template's shingles.

    ``templates`` has ``license`` and ``text`` columns. Words are lowercased runs of letters and digits. Returns
    ``doc_id``, ``license``, the word range [``start``, ``end``) of the shared shingles, and the exact
    ``containment``. Overlapping windows may each report part of the same notice. The false negative probability
    is at most ``miss_probability`` regardless of the window's other content, and there are no false positives.

    Documents and templates whose text is null or shorter than a shingle never match. Templates with a null
    licence are ignored and duplicates count once. Null and duplicate ``doc_id`` values are handled as in
    ``deduplicate_by_doc_id``. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < containment <= 1:
        raise ValueError("the containment must lie above 0 and at most at 1")
    templates = _prepare_templates(templates, shingle_words)
    # Worst case: a matching window has the minimum overlap and is otherwise full of other templates' shingles.
    min_overlap = ceil(size("shingles") * containment - 1e-9)
    min_similarity = min_overlap / (2 * col("stride") + size("shingles") - min_overlap)
    stride_params = Lookup(
        templates.groupBy("stride").agg(
            F.min(min_overlap).alias("least_shared"),
            required_band_count(
                F.min(min_similarity), rows_per_band, miss_probability
            ).alias("bands"),
        )
    )
    windows = materialize_table(
        _find_candidate_windows(
            _shingles(deduplicate_by_doc_id(docs), "doc_id", shingle_words),
            templates,
            stride_params,
        )
    )

    # Notices are boilerplate, so deduplicate window contents to hash and verify each only once.
    contents = materialize_table(
        windows.select("content", "stride", "bands", "shingles").distinct()
    )
    template_buckets = _compute_lsh_buckets(
        join_lookup(templates, stride_params, "stride"), "template", rows_per_band
    )
    candidates = (
        join_lookup(
            _compute_lsh_buckets(contents, "content", rows_per_band),
            template_buckets,
            "bucket",
        )
        .drop("bucket")
        .distinct()
    )
    template_shingles = templates.selectExpr(
        "template", "license", "shingles AS wanted"
    )
    verified = (
        join_lookup(candidates.join(contents, "content"), template_shingles, "template")
        .withColumn("shared", array_intersect("shingles", "wanted"))
        .selectExpr(
            "content", "license", "shared", "size(shared) / size(wanted) AS containment"
        )
        .filter(col("containment") >= containment)
    )
    positions = expr("filter(found, one -> array_contains(shared, one.shingle)).at")
    start = array_min(positions).alias("start")
    end = (array_max(positions) + shingle_words).alias("end")
    return (
        join_lookup(windows, verified, "content")
        .select("doc_id", "license", start, end, "containment")
        .distinct()
    )


def select_best_matches(matches: DataFrame) -> DataFrame:
    """Keep the matches with the highest containment in each group of overlapping matches.

    Related licences differ by only a word or two, so one notice can match several of them.
    """
    position_window = Window.partitionBy("doc_id").orderBy(
        "start", "end", "license", "containment"
    )
    prev_max_end = F.max("end").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = matches.withColumn(
        "opens", when(col("start") < prev_max_end, 0).otherwise(1)
    )
    with_notice_id = flagged.withColumn("notice", F.sum("opens").over(position_window))
    with_best_score = with_notice_id.withColumn(
        "best", F.max("containment").over(Window.partitionBy("doc_id", "notice"))
    )
    return with_best_score.filter("containment = best").select(*matches.columns)


def scan_licenses(
    docs: DataFrame, templates: DataFrame, containment: float = CONTAINMENT
) -> DataFrame:
    """Return one row per ``doc_id`` summarising the matches kept by ``select_best_matches``.

    ``licenses`` lists all detected licences, sorted by name. ``license`` is the one with the highest
    ``containment``, with ties broken by earliest position and then by name; both are null if nothing matches.
    Null, duplicate and empty inputs are handled as in ``find_licenses``.
    """
    matches = select_best_matches(find_licenses(docs, templates, containment))
    doc_licenses = matches.groupBy("doc_id").agg(
        expr("min_by(license, struct(-containment, start, license)) AS license"),
        F.max("containment").alias("containment"),
        sort_array(collect_set("license")).alias("licenses"),
    )
    all_docs = (
        docs.select(col("doc_id").cast("bigint"))
        .dropna()
        .distinct()
        .join(doc_licenses, "doc_id", "left")
    )
    return all_docs.withColumn("licenses", coalesce("licenses", array()))


def corpus_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Scan every document in the corpus for common licence notices."""
    scanned = scan_licenses(load_corpus_table(spark, tables), common_notices(spark))
    return scanned.selectExpr(
        "doc_id", "license", "containment", "array_join(licenses, ',') AS licenses"
    )
