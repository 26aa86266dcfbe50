"""Helpers for loading, deduplicating and numbering corpus documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    sha2,
    shiftright,
    struct,
    unhex,
    xxhash64,
)

from clickmill.functions.text import ColumnOrName, as_column
from clickmill.operators.skew import Lookup, join_lookup
from clickmill.sources.tables import repartition_small_scan, table_path

# Running totals split each group into at least this many hash ranges per shuffle partition to balance task load.
RANGES_PER_PARTITION = 4


def load_corpus_table(
    spark: SparkSession, tables: str, name: str = "documents"
) -> DataFrame:
    """Load a corpus Parquet table from the ``tables`` directory."""
    path = table_path(tables, name)
    return repartition_small_scan(spark.read.parquet(path), path)


def null_to_empty(text: ColumnOrName) -> Column:
    """Cast to string and replace null with the empty string."""
    return coalesce(as_column(text).cast("string"), lit(""))


def deduplicate_by_doc_id(docs: DataFrame, *columns: str) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``columns``, with one row per ``doc_id``.

    Rows with a null id can't be reported and are dropped. Among rows that share an id, the one with
    the greatest text is kept, with ties broken by the greatest ``columns``.
    """
    rows = docs.select(
        col("doc_id").cast("bigint"), col("text").cast("string"), *columns
    )
    rows = rows.filter("doc_id IS NOT NULL")
    duplicate_ids = rows.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if not duplicate_ids.count():
        return rows
    duplicate_ids = Lookup(duplicate_ids)
    duplicate_groups = join_lookup(rows, duplicate_ids, "doc_id", "left_semi").groupBy(
        "doc_id"
    )
    deduplicated = duplicate_groups.agg(
        F.max(struct("text", *columns)).alias("row")
    ).select("doc_id", "row.*")
    return join_lookup(rows, duplicate_ids, "doc_id", "left_anti").unionByName(
        deduplicated
    )


def text_digest(text: ColumnOrName) -> Column:
    """Return a 32-byte SHA-256 digest to shuffle in place of the text. Null is treated as empty."""
    return unhex(sha2(null_to_empty(text), 256))


def find_exact_duplicate_groups(digests: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with a duplicate ``digest``, along with its group's ``first_id`` and ``copies`` count."""
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    return join_lookup(
        digests.select("doc_id", "digest"), groups.filter("copies > 1"), "digest"
    ).drop("digest")


def with_running_total(
    df: DataFrame,
    key: Sequence[str],
    within: Sequence[str] = (),
    first: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Add ``before``, the exclusive running row count, or running sum of ``weight``, per ``within`` group.

    Rows are ordered by the low-cardinality columns ``first`` and then by a hash of their unique ``key``, so the result
    doesn't depend on the cluster. Each group is split into hash ranges (``stretch``). Running totals are computed per
    range, and only the range totals are windowed over the whole group. ``df`` is read twice.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = xxhash64(*key)
    row_weight = col(weight) if weight else lit(1)
    df = df.withColumn(
        "stretch",
        shiftright(key_hash, 64 - (RANGES_PER_PARTITION * num_partitions).bit_length()),
    )
    range_keys = [*within, *first, "stretch"]

    group_window = (
        Window.partitionBy(*within)
        .orderBy(*first, "stretch")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = df.groupBy(*range_keys).agg(F.sum(row_weight).alias("total"))
    offsets = totals.select(
        *range_keys, (F.sum("total").over(group_window) - col("total")).alias("before")
    )

    range_window = (
        Window.partitionBy(*range_keys)
        .orderBy(key_hash, *key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = df.join(offsets.hint("merge"), range_keys)
    return joined.withColumn(
        "before", col("before") + F.sum(row_weight).over(range_window) - row_weight
    ).drop("stretch")
