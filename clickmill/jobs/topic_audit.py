"""Audit and reconcile all messages in the topic, including those that are not valid events."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    unix_millis,
    when,
)

from clickmill.functions.events import is_buy, is_view
from clickmill.functions.measures import total
from clickmill.functions.text import DECIMAL_PATTERN, parse_truncated_integer
from clickmill.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, event_time
from clickmill.operators.events import (
    MESSAGE_POSITION_COLUMNS,
    parse_messages,
    timed_events,
    topic_events,
)
from clickmill.plans.scratch import materialize_with
from clickmill.plans.shaping import run_concurrently
from clickmill.sources.exports import Exports
from clickmill.sources.tables import load_table, write_table
from clickmill.sources.topic import EARLIEST, OffsetSetting, Topic

log = logging.getLogger(__name__)

QUARANTINE_SCHEMA = (
    "msg_partition bigint, msg_offset bigint, reason string, value binary"
)
# Inclusive upper bound of each delay band, in milliseconds.
DELAY_BANDS = {
    "ahead": -1,
    "up to 1 minute": MINUTE_MS,
    "up to 15 minutes": 15 * MINUTE_MS,
    "up to 2 hours": 2 * HOUR_MS,
    "up to 1 day": DAY_MS,
}


def count_records(messages: DataFrame) -> DataFrame:
    """Return each partition's offset range and counts of views, buys, other events and unparseable messages."""
    is_event = col("is_event")
    return (
        parse_messages(messages)
        .groupBy("msg_partition")
        .agg(
            count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            count_if(is_view()).alias("views"),
            count_if(is_buy()).alias("buys"),
            count_if(is_event & ~is_view() & ~is_buy()).alias("other_events"),
            count_if(~is_event).alias("unreadable"),
        )
    )


def topic_record_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the offset range and message counts for each topic partition."""
    return count_records(load_table(spark, tables, "shop_topic", spread=True))


def count_delays(messages: DataFrame) -> DataFrame:
    """Aggregate timestamped events, purchases and revenue by the delay from event time to broker append time."""
    events = timed_events(topic_events(messages)).withColumn(
        "late_ms", unix_millis("appended_at") - col("ms")
    )
    bands = (
        when(col("late_ms") <= max_delay_ms, name)
        for name, max_delay_ms in DELAY_BANDS.items()
    )
    return events.groupBy(coalesce(*bands, lit("longer")).alias("delay")).agg(
        count("*").alias("events"),
        count_if(is_buy()).alias("purchases"),
        total(when(is_buy(), parse_truncated_integer("item_price"))).alias("revenue"),
    )


def event_delay_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile event lateness to show how much revenue a watermark would drop from the hourly sales."""
    return count_delays(load_table(spark, tables, "shop_topic", spread=True))


def rejection_reason() -> Column:
    """Return the first validation rule that a parsed message fails, or null if it is valid."""

    def is_non_numeric(field: str) -> Column:
        return ~coalesce(col(field).rlike(DECIMAL_PATTERN), lit(False))

    return (
        when(expr("value IS NULL OR length(value) = 0"), "empty")
        .when(~col("is_event"), "not_json")
        .when(isnull("event_type"), "no_type")
        .when(is_non_numeric("timestamp"), "bad_time")
        .when(isnull("item_id"), "no_item")
        .when(is_buy() & is_non_numeric("item_price"), "bad_price")
    )


def run_topic_quarantine(
    spark: SparkSession,
    topic: Topic,
    accepted: str,
    rejected: str,
    offset: OffsetSetting = EARLIEST,
) -> dict[str, int]:
    """Write valid events with typed price and time, and quarantine invalid messages with a rejection reason.

    The price is cast to ``decimal(28, 6)``; ``price_as_sent`` keeps the raw value in case the cast is lossy.
    """
    validated = parse_messages(topic.read(spark, offset)).withColumn(
        "reason", rejection_reason()
    )
    validated = validated.withColumn("value", when(isnotnull("reason"), col("value")))
    validated, metrics = materialize_with(validated, messages_read=count("*"))
    price = when(
        col("item_price").rlike(DECIMAL_PATTERN),
        col("item_price").try_cast("decimal(28, 6)"),
    )
    valid_events = validated.filter("reason IS NULL").select(
        *MESSAGE_POSITION_COLUMNS,
        "event_type",
        "category",
        "item_id",
        price.alias("item_price"),
        event_time(parse_truncated_integer("timestamp")).alias("event_time"),
        "uid",
        col("item_price").alias("price_as_sent"),
    )
    invalid_messages = validated.filter("reason IS NOT NULL").select(
        *MESSAGE_POSITION_COLUMNS, "reason", "value"
    )
    metrics["accepted"], metrics["rejected"] = run_concurrently(
        spark,
        lambda: write_table(valid_events, accepted).count(),
        lambda: write_table(invalid_messages, rejected).count(),
    )
    if metrics["accepted"] + metrics["rejected"] != metrics["messages_read"]:
        raise RuntimeError(f"the stored outputs don't add up to the input: {metrics}")
    log.info(
        "accepted %d messages and quarantined %d",
        metrics["accepted"],
        metrics["rejected"],
    )
    return metrics


def topic_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Return the partition, offset and rejection reason of each quarantined message."""
    exports = Exports(spark, tables, "topic_quarantine")
    run_topic_quarantine(
        spark, exports.topic(), exports.path("accepted"), exports.path("rejected")
    )
    return (
        spark.read.schema(QUARANTINE_SCHEMA)
        .parquet(exports.path("rejected"))
        .drop("value")
    )
