"""Readers and writers for text and JSON files from collectors, and for small job reports."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    desc,
    format_number,
    get,
    lit,
    nullif,
    replace,
    split,
    url_decode,
)
from pyspark.sql.types import StructType

from clickmill.plans.shaping import with_column_once
from clickmill.sources import schemas

COHORT_FIELD = "autousers"


def read_rating_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lines of all rating files under ``path``, each with its source file name."""
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    # Spark percent-encodes the file name but leaves plus signs literal, so escape them before decoding.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return lines.select(file_name.alias("file_name"), col("value").alias("line"))


def read_visit_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless TSV log of ``uid``, ``ts`` and ``url``. Empty and missing fields are null."""
    return _parse_visit_lines(spark.read.text(path, recursiveFileLookup=True))


def stream_visit_log(spark: SparkSession, path: str) -> DataFrame:
    """Stream visit log files as they arrive under ``path``, parsed as in ``read_visit_log``."""
    return _parse_visit_lines(spark.readStream.text(path, recursiveFileLookup=True))


def _parse_visit_lines(lines: DataFrame) -> DataFrame:
    # The CSV reader would skip records whose fields are all empty and treat quotes in URLs as field quoting.
    names = StructType.fromDDL(schemas.VISIT_LOG).names
    split_df = with_column_once(lines, "fields", split("value", "\t", len(names)))
    return split_df.select(
        *(nullif(get("fields", i), lit("")).alias(name) for i, name in enumerate(names))
    )


def visit_log_line() -> Column:
    """Format a visit as a tab-separated log line."""
    return array_join(array("uid", "ts", "url"), "\t", "").alias("value")


def read_cohort(spark: SparkSession, path: str, field: str = COHORT_FIELD) -> DataFrame:
    """Read cohort IDs from the array ``field`` of JSON Lines files; the output column is always ``autousers``.

    Fails on a malformed line, since a single line might contain most of the cohort.
    """
    return (
        spark.read.schema(f"`{field}` array<string>")
        .json(path, mode="FAILFAST")
        .toDF(COHORT_FIELD)
    )


def read_weblogs(spark: SparkSession, path: str) -> DataFrame:
    """Read browsing histories from JSON Lines files, each record a ``uid`` and its list of ``visits``."""
    return spark.read.schema(schemas.WEBLOGS).json(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one compact JSON object per row, omitting null fields."""
    df.write.json(path, mode="overwrite", ignoreNullFields=True)


def write_ranked_tsv(
    ranking: DataFrame, path: str, name_col: str, score_col: str, decimals: int = 15
) -> None:
    """Overwrite ``path`` with a top-k list as a single headerless TSV file, sorted by descending score."""
    ordered = ranking.coalesce(1).sortWithinPartitions(desc(score_col), name_col)
    ordered.select(
        concat_ws("\t", name_col, format_number(score_col, decimals))
    ).write.mode("overwrite").text(path)


def write_report(spark: SparkSession, metrics: Mapping[str, Any], path: str) -> None:
    """Overwrite ``path`` with a small set of metrics as a single JSON object."""
    spark.range(0, 1, 1, 1).select(lit(json.dumps(metrics))).write.mode(
        "overwrite"
    ).text(path)


def read_report(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read the metrics written by ``write_report``."""
    return json.loads(spark.read.text(path).first().value)
