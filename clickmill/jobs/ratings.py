"""Validate and aggregate raw film rating files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    get,
    size,
    split,
    trim,
    when,
)

from clickmill.functions.measures import histogram
from clickmill.plans.scratch import materialize_with, new_scratch_path
from clickmill.plans.shaping import run_concurrently, with_column_once
from clickmill.sources.exports import Exports
from clickmill.sources.files import read_rating_lines, write_json_lines
from clickmill.sources.tables import load_table, write_table

log = logging.getLogger(__name__)

RATING_SCALE = range(1, 6)
DEFAULT_FILM = "98"
HISTOGRAM_SCHEMA = "hist_film array<bigint>, hist_all array<bigint>"


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into trimmed fields and add a ``fault`` error code: ``bad_shape``, ``bad_rating`` or null.

    ``rating`` is null for invalid lines.
    """
    user_id, film, rating, time = (trim(get("fields", index)) for index in range(4))
    error = when(size("fields") != 4, "bad_shape").when(
        ~rating.isin(*map(str, RATING_SCALE)), "bad_rating"
    )
    fields = {
        "user_id": user_id,
        "film": film,
        "rating": when(error.isNull(), rating).cast("int"),
        "time": time,
    }
    split_lines = with_column_once(lines, "fields", split("line", "\t"))
    return split_lines.withColumns({**fields, "fault": error}).drop("fields")


def select_valid_ratings(lines: DataFrame) -> DataFrame:
    """Return the valid lines as ``file_name``, ``user_id``, ``film``, ``rating`` and ``time``."""
    return validate_lines(lines).filter("fault IS NULL").drop("line", "fault")


def summarise_ratings(lines: DataFrame, film: str = DEFAULT_FILM) -> DataFrame:
    """Return one row with histograms of ratings 1 to 5 for ``film`` and for all films, and the invalid line count."""
    return validate_lines(lines).agg(
        histogram(when(col("film") == film, col("rating")), RATING_SCALE).alias(
            "hist_film"
        ),
        histogram("rating", RATING_SCALE).alias("hist_all"),
        count("fault").alias("invalid"),
    )


def run_rating_histogram(
    spark: SparkSession, ratings: str, output: str, film: str = DEFAULT_FILM
) -> dict[str, int]:
    """Write the rating histograms for one film and for all films as a single JSON object."""
    summary = summarise_ratings(read_rating_lines(spark, ratings), film)
    summary, metrics = materialize_with(summary, invalid_lines=F.sum("invalid"))
    write_json_lines(summary.drop("invalid"), output)
    log.info("skipped %d invalid rating lines", metrics["invalid_lines"])
    return metrics


def rating_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Return histograms of ratings 1 to 5 for film 98 and for all films."""
    exports = Exports(spark, tables, "rating_histogram")
    run_rating_histogram(spark, exports.rating_files(), exports.path("histogram"))
    return spark.read.schema(HISTOGRAM_SCHEMA).json(exports.path("histogram"))


def audit_ratings(lines: DataFrame, valid: str, rejected: str) -> DataFrame:
    """Write typed ratings and quarantined lines to separate tables, and count validation outcomes per file."""
    invalid_lines = (
        validate_lines(lines)
        .filter("fault IS NOT NULL")
        .selectExpr("file_name", "line", "fault AS reason")
    )
    valid_ratings, quarantined_lines = run_concurrently(
        lines.sparkSession,
        lambda: write_table(select_valid_ratings(lines), valid),
        lambda: write_table(invalid_lines, rejected),
    )
    outcomes = valid_ratings.selectExpr("file_name", "'valid' AS reason").unionByName(
        quarantined_lines.drop("line")
    )
    return outcomes.groupBy("file_name").agg(
        count("*").alias("lines"),
        *(
            count_if(col("reason") == outcome).alias(outcome)
            for outcome in ("valid", "bad_shape", "bad_rating")
        ),
    )


def run_rating_audit(
    spark: SparkSession, ratings: str, valid: str, rejected: str
) -> DataFrame:
    """Split raw rating files into typed ratings and quarantined lines."""
    return audit_ratings(read_rating_lines(spark, ratings), valid, rejected)


def rating_file_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count the valid lines, malformed lines and invalid ratings in each rating file."""
    scratch_dir = new_scratch_path(spark, "rating_file_audit")
    return audit_ratings(
        load_table(spark, tables, "rating_lines"),
        f"{scratch_dir}/valid",
        f"{scratch_dir}/rejected",
    )


def profile_films(ratings: DataFrame) -> DataFrame:
    """Compute each film's rating histogram, rating count, distinct rater count and mean rating."""
    return ratings.groupBy("film").agg(
        histogram("rating", RATING_SCALE).alias("hist"),
        count("*").alias("ratings"),
        count_distinct("user_id").alias("raters"),
        avg("rating").alias("mean_rating"),
    )


def film_rating_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Return each film's rating histogram, mean rating and number of raters."""
    return profile_films(
        select_valid_ratings(load_table(spark, tables, "rating_lines", spread=True))
    )
