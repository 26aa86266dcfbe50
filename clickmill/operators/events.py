"""Parse topic messages into events. All functions support both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, unix_micros

from clickmill.functions.events import is_view_or_buy, parse_event
from clickmill.functions.text import (
    all_not_null,
    item_label,
    slugify,
    parse_truncated_integer,
)
from clickmill.functions.times import HOUR_MS, day_key, event_time
from clickmill.plans.shaping import with_column_once

MESSAGE_POSITION_COLUMNS = ("msg_partition", "msg_offset")
ALLOWED_DELAY_MS = 2 * HOUR_MS


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the six parsed event fields to every message; ``is_event`` is false where parsing failed."""
    parsed = with_column_once(messages, "event", parse_event("value"))
    return parsed.selectExpr(
        *messages.columns, "event IS NOT NULL AS is_event", "event.*"
    )


def topic_events(messages: DataFrame) -> DataFrame:
    """Return the messages that parse as events, replacing ``value`` with the event fields as strings."""
    return parse_messages(messages).filter("is_event").drop("is_event", "value")


def timed_events(events: DataFrame) -> DataFrame:
    """Filter to events with a numeric ``timestamp`` and add its parsed value as ``ms``."""
    return with_column_once(events, "ms", parse_truncated_integer("timestamp")).filter(
        "ms IS NOT NULL"
    )


def with_event_time(events: DataFrame) -> DataFrame:
    """Add the event time as ``ms`` and as the timestamp ``time``, null where it is missing or invalid."""
    return with_column_once(
        events.withColumn("ms", parse_truncated_integer("timestamp")),
        "time",
        event_time("ms"),
    )


def is_on_time(max_delay_ms: int = ALLOWED_DELAY_MS) -> Column:
    """Check that the broker received the event between 0 and ``max_delay_ms`` after its ``time``. Never null."""
    delay_us = unix_micros("appended_at") - unix_micros("time")
    return coalesce(delay_us.between(0, max_delay_ms * 1000), lit(False))


def with_date(events: DataFrame) -> DataFrame:
    """Add the event's UTC ``date`` as ``yyyyMMdd``, null where its timestamp is missing or invalid."""
    return with_column_once(
        events.withColumn("ms", parse_truncated_integer("timestamp")),
        "date",
        day_key("ms"),
    ).drop("ms")


def item_events(events: DataFrame) -> DataFrame:
    """Filter to views and buys with a user and an item, and add the ``item_label`` of their matrix column."""
    valid_events = events.filter(is_view_or_buy()).filter(
        all_not_null("uid", "item_id")
    )
    return valid_events.withColumn("item_label", item_label("event_type", "item_id"))


def item_cells(events: DataFrame) -> DataFrame:
    """Count ``item_events`` per ``uid`` and ``item_label`` as ``n``."""
    return item_events(events).groupBy("uid", "item_label").agg(count("*").alias("n"))


def cell_actions(cells: DataFrame) -> DataFrame:
    """Filter to view and buy cells with positive counts, and split their labels into ``event_type`` and ``item``."""
    action_cells = cells.filter(
        "n > 0 AND (startswith(item_label, 'view_') OR startswith(item_label, 'buy_'))"
    )
    item_expr = "substr(item_label, instr(item_label, '_') + 1) AS item"
    return action_cells.selectExpr(
        "uid", "substring_index(item_label, '_', 1) AS event_type", item_expr, "n"
    )


def item_actions(shop_visits: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return the indexed views and buys that have a user, an ``item`` and a time ``ms``, plus any ``extra_cols``."""
    valid_visits = shop_visits.filter(is_view_or_buy()).filter(
        all_not_null("uid", "item_id", "timestamp")
    )
    item = slugify("item_id").alias("item")
    ms = col("timestamp").alias("ms")
    return valid_visits.select("doc_id", "uid", "event_type", item, ms, *extra_cols)
