"""Quality filters for documents that are too short, repetitive, or outliers within their language and source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sqrt, struct

from clickmill.llm.corpus import load_corpus_table, null_to_empty
from clickmill.llm.outliers import (
    SUPPORT_FRACTION,
    RobustCovarianceEstimator,
    chi_square_quantile,
)
from clickmill.operators.skew import join_lookup
from clickmill.plans.scratch import materialize_table
from clickmill.plans.shaping import with_column_once

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEATED_PERCENT = 20
SYMBOL_PATTERN = "[#*$%&|<>]"

# Ratios are square-rooted and lengths are log-transformed to bring both closer to a normal distribution.
# Each value is a floor on that statistic's standard deviation within a group.
STATISTIC_MIN_STDDEVS = {
    "ln((word_chars + 5) / (n_words + 1))": 0.1,
    "sqrt(n_symbols / (word_chars + 1))": 0.025,
    "sqrt(n_capitals / (word_chars + 1))": 0.035,
    "sqrt(n_non_letters / (word_chars + 1))": 0.05,
    "sqrt(n_dup_lines / (n_lines + 1))": 0.15,
    "sqrt(n_repeat_words / (n_words + 1))": 0.1,
}
# Real text has heavier tails than a normal distribution, so the cutoff is an extreme quantile.
INLIER_QUANTILE = 1 - 1e-6
# Word count at which the sampling variance of the statistics equals their within-group variance.
NOISY_WORDS = 50
# Sources with fewer eligible documents in a language are pooled into one group for that language.
MIN_GROUP_SIZE = 30

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_NGRAM_SQL = ", ".join(f"words[at + {offset}]" for offset in range(REPEAT_WINDOW))
# Intermediate columns for the counts. Order matters because expressions refer to earlier columns.
_INTERMEDIATE_EXPRESSIONS = {
    "words": r"array_remove(split(text, '[ \\t-\\r]+'), '')",
    # Pack each n-gram's hash and start into one bigint. Only n-grams with matching hashes are compared as strings.
    "keys": f"""
        IF(size(words) < {REPEAT_WINDOW}, array(), sort_array(transform(sequence(0, size(words) - {REPEAT_WINDOW}),
            at -> shiftleft(bigint(hash({_NGRAM_SQL})), 32) | at)))""",
    "alike": "filter(keys, (key, n) -> (key >> 32) IN (get(keys, n - 1) >> 32, get(keys, n + 1) >> 32))",
    "runs": f"""
        sort_array(transform(transform(alike, key -> int(key & {2**32 - 1})),
            at -> named_struct('run', concat_ws(' ', {_NGRAM_SQL}), 'at', at)))""",
    "starts": "sort_array(filter(runs, (one, n) -> one.run IN (get(runs, n - 1).run, get(runs, n + 1).run)).at)",
    "lines": r"filter(split(text, '\n'), line -> line RLIKE '[^ \\t-\\r]')",
    "marks": r"regexp_replace(text, '[a-z \\t-\\r]+', '')",
}
_REPEAT_WORDS_SQL = f"""
    aggregate(transform(starts, (start, at) -> least(get(starts, at + 1) - start, {REPEAT_WINDOW})),
        0L, (total, added) -> total + added)"""


def compute_text_counts(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``passthrough_cols`` along with the counts that the quality rules need for each ``text``."""
    df = docs.select(
        struct(*passthrough_cols).alias("kept"), null_to_empty("text").alias("text")
    )
    for name, expression in _INTERMEDIATE_EXPRESSIONS.items():
        df = with_column_once(df, name, expr(expression))
    return df.selectExpr(
        "kept.*",
        "bigint(size(words)) AS n_words",
        "bigint(length(array_join(words, ''))) AS word_chars",
        f"bigint(regexp_count(marks, '{SYMBOL_PATTERN}')) AS n_symbols",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        f"{_REPEAT_WORDS_SQL} AS n_repeat_words",
        "size(lines) AS n_lines",
        r"length(regexp_replace(marks, '\\P{Lu}+', '')) AS n_capitals",
        r"length(regexp_replace(marks, '[\\p{L}\\p{M}\\p{N}]+', '')) AS n_non_letters",
    )


def judge_quality(
    docs: DataFrame,
    quantile: float = INLIER_QUANTILE,
    support: float = SUPPORT_FRACTION,
) -> DataFrame:
    """Return text counts and a ``kept`` flag for each row (``doc_id``, ``text``, ``lang``, ``source``).

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the matches of
    ``SYMBOL_PATTERN``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    the words covered by 5-grams that occur more than once. Texts with fewer than 10 words or more than 20% repeated
    words are flagged ``base_failed`` and get a null ``distance``. The rest are kept unless their robust Mahalanobis
    ``distance`` from their language and source group exceeds the ``quantile`` cutoff for normally distributed data.

    Null text has no words, and a null language or source is a regular grouping value. Every row is evaluated,
    including duplicates and rows with a null id, and identical rows get identical results. The only document in a
    group is that group's centre. Extra columns are ignored, and empty input produces an empty result.
    """
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    text_counts = materialize_table(
        compute_text_counts(docs, "doc_id", "lang", "source").selectExpr(
            "doc_id",
            *COUNT_COLUMNS,
            f"{base_failed_sql} AS base_failed",
            f"array({', '.join(STATISTIC_MIN_STDDEVS)}) AS point",
            "xxhash64(to_json(struct(lang, source))) AS origin",
            "xxhash64(lang) AS language",
        )
    )
    eligible = text_counts.filter("NOT base_failed")
    large_groups = (
        eligible.groupBy("origin").count().filter(col("count") >= MIN_GROUP_SIZE)
    )
    points = join_lookup(eligible, large_groups, "origin", "left").selectExpr(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "point",
        "IF(count IS NULL, language, origin) AS stratum",
    )
    scored = RobustCovarianceEstimator(
        materialize_table(points), STATISTIC_MIN_STDDEVS.values(), support
    ).distances()
    distance = col("distance") / sqrt(1 + NOISY_WORDS / col("n_words"))
    is_inlier = distance**2 <= chi_square_quantile(quantile, len(STATISTIC_MIN_STDDEVS))
    columns = ["doc_id", *COUNT_COLUMNS, "base_failed"]
    failed = text_counts.filter("base_failed").selectExpr(
        *columns, "false AS kept", "double(NULL) AS distance"
    )
    return scored.select(
        *columns, is_inlier.alias("kept"), distance.alias("distance")
    ).union(failed)


def corpus_quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the quality rules to the corpus and return each document's counts and ``kept`` flag."""
    return judge_quality(load_corpus_table(spark, tables))
