"""Read and write Parquet tables: warehouse copies of the inputs, and job outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from clickmill.sources.folders import Folder
from clickmill.sources.schemas import TABLES

# Below the minimum, a shuffle costs more than parsing; at or above the maximum, Spark creates enough input splits.
REPARTITION_MIN_BYTES = 1 << 20
REPARTITION_MAX_BYTES_PER_CORE = 16 << 20


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(
    spark: SparkSession, tables_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Load an input table with its declared schema.

    Set ``spread`` to repartition a small scan when every row will be parsed.
    """
    path = table_path(tables_dir, name)
    df = spark.read.schema(TABLES[name]).parquet(path)
    return repartition_small_scan(df, path) if spread else df


def repartition_small_scan(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` across all cores if the scan of ``path`` would leave more than half of them idle.

    This happens with compressed files that have few row groups. Large tables are never repartitioned.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = Folder(df.sparkSession, path).size()
    if not REPARTITION_MIN_BYTES <= size_bytes < cores * REPARTITION_MAX_BYTES_PER_CORE:
        return df
    needs_repartition = (
        size_bytes < cores * REPARTITION_MIN_BYTES
        or df.select(spark_partition_id()).distinct().count() < cores / 2
    )
    return df.repartition(cores) if needs_repartition else df


def write_table(df: DataFrame, path: str, split_by: str | None = None) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back.

    If ``split_by`` is set, the output is partitioned by that column. The rebalance hint avoids small
    files while still splitting skewed partitions across multiple tasks.
    """
    writer = (
        df.hint("rebalance", split_by).write.partitionBy(split_by)
        if split_by
        else df.write
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.select(*df.columns) if split_by else written_df


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>))")
