"""Hourly sales metrics, shared by the streaming job and the batch backfill."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_seconds, when, window

from clickmill.functions.events import is_buy, to_json_message
from clickmill.functions.measures import safe_ratio
from clickmill.functions.text import parse_truncated_integer
from clickmill.operators.events import with_event_time
from clickmill.sources.archive import EventArchive
from clickmill.sources.exports import Exports

HOUR_SECONDS = 3600
SALES_SCHEMA = "start_ts bigint, revenue bigint, visitors bigint, purchases bigint, end_ts bigint, aov double"


def aggregate_window_totals(
    events: DataFrame, window_seconds: int = HOUR_SECONDS, **extra_aggs: Column
) -> DataFrame:
    """Compute the base totals and any ``extra_aggs`` for each non-empty, epoch-aligned tumbling ``window``."""
    return events.groupBy(window("time", f"{window_seconds} seconds")).agg(
        unix_seconds(F.min("time")).alias("start_ts"),
        F.sum(when(is_buy(), parse_truncated_integer("item_price")).otherwise(0)).alias(
            "revenue"
        ),
        count("uid").alias("visitors"),
        count_if(is_buy()).alias("purchases"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def hourly_sales(
    events: DataFrame,
    window_seconds: int = HOUR_SECONDS,
    watermark: str | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Compute hourly revenue, visitors, purchases and average order value from batch or streaming events.

    Consumers rely on two quirks: ``start_ts`` is the earliest event time rather than the window start,
    and ``visitors`` counts events with a non-null ``uid`` rather than distinct users. Without a
    ``watermark``, arbitrarily late events still update their window, at the cost of one state row per hour.
    """
    timestamped = with_event_time(events)
    totals = aggregate_window_totals(
        timestamped.withWatermark("time", watermark) if watermark else timestamped,
        window_seconds,
        **extra_aggs,
    )
    derived_columns = {
        "end_ts": col("start_ts") + window_seconds,
        "aov": safe_ratio("revenue", "purchases"),
    }
    return totals.drop("window").withColumns(derived_columns)


def run_hourly_sales_backfill(spark: SparkSession, archive: str, output: str) -> None:
    """Write hourly sales messages for the entire archive, overwriting any existing output."""
    events = EventArchive.existing(spark, archive, all_types=True).read()
    hourly_sales(events).select(to_json_message()).write.mode("overwrite").text(output)


def hourly_sales_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Return hourly sales messages for the archived days, matching the stream's final update for each hour."""
    exports = Exports(spark, tables, "hourly_sales_backfill")
    run_hourly_sales_backfill(
        spark, exports.archive(other_types=True), exports.path("messages")
    )
    return spark.read.schema(SALES_SCHEMA).json(exports.path("messages"))
