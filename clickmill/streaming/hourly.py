"""Streaming aggregations over hourly event-time windows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    hll_sketch_estimate,
    isnotnull,
    unix_millis,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.events import is_buy, is_view, is_view_or_buy, to_json_message
from clickmill.functions.measures import user_sketch
from clickmill.functions.text import slugify
from clickmill.functions.times import utc_day
from clickmill.jobs.hourly_sales import (
    HOUR_SECONDS,
    SALES_SCHEMA,
    hourly_sales,
    aggregate_window_totals,
)
from clickmill.operators.events import (
    ALLOWED_DELAY_MS,
    MESSAGE_POSITION_COLUMNS,
    is_on_time,
    parse_messages,
    topic_events,
    with_event_time,
)
from clickmill.operators.ranking import latest_per_key
from clickmill.sources.tables import write_table
from clickmill.sources.topic import MessageFolder, MessageSink, Topic
from clickmill.streaming.replay import (
    IMMEDIATE_TRIGGER,
    replay_topic,
    replay_topic_by_day,
)
from clickmill.streaming.runner import (
    DEFAULT_TRIGGER,
    start_query,
    time_keyed_state_settings,
)


def _publish(
    df: DataFrame,
    sink: MessageSink,
    checkpoint: str,
    trigger: str,
    mode: str = "update",
) -> StreamingQuery:
    state_settings = time_keyed_state_settings(df.sparkSession)
    return start_query(
        df.select(to_json_message()),
        sink.publish,
        checkpoint,
        trigger,
        mode,
        state_settings,
    )


def _window_start(alias: str) -> Column:
    return unix_seconds("window.start").alias(alias)


def start_hourly_sales(
    spark: SparkSession,
    topic: Topic,
    sink: MessageSink,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    watermark: str | None = None,
) -> StreamingQuery:
    """Publish hourly sales as JSON messages, emitting an update whenever an event changes an hour's totals.

    With a ``watermark`` such as ``7 days``, windows that far behind the latest event time are no longer updated.
    """
    sales = hourly_sales(topic_events(topic.stream(spark)), watermark=watermark)
    return _publish(sales, sink, checkpoint, trigger)


def current_hourly_sales(spark: SparkSession, sink: MessageFolder) -> DataFrame:
    """Return the latest message per hour. Late events can change ``start_ts``, so the key is truncated to the hour."""
    return latest_per_key(
        sink.read(spark, SALES_SCHEMA), [floor(col("start_ts") / HOUR_SECONDS)], "batch"
    )


def hourly_sales_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the topic and return the latest published sales for each hour."""
    replay = replay_topic(spark, tables_dir, "hourly_sales")
    sink = MessageFolder(replay.path("messages"))
    replay.play(
        start_hourly_sales(
            spark, replay.topic, sink, replay.checkpoint, IMMEDIATE_TRIGGER
        )
    )
    return current_hourly_sales(spark, sink)


def hourly_sales_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the same replay as ``hourly_sales_stream``, restarting from the checkpoint before the last batch."""
    replay = replay_topic(spark, tables_dir, "hourly_sales_restart")
    sink = MessageFolder(replay.path("messages"))
    for deferred_batches in (1, 0):
        replay.play(
            start_hourly_sales(
                spark, replay.topic, sink, replay.checkpoint, IMMEDIATE_TRIGGER
            ),
            hold_back=deferred_batches,
        )
    return current_hourly_sales(spark, sink)


def start_sales_revisions(
    spark: SparkSession,
    topic: Topic,
    sink: MessageSink,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Publish a changelog of hourly sales, where ``batch_day`` is the latest arrival date of the hour's events."""
    last_arrival_day = F.max(utc_day(unix_millis("appended_at")))
    return _publish(
        hourly_sales(topic_events(topic.stream(spark)), batch_day=last_arrival_day),
        sink,
        checkpoint,
        trigger,
    )


def hourly_sales_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the topic by day and return each hour's sales as of the end of every day they were updated."""
    replay = replay_topic_by_day(spark, tables_dir, "hourly_sales_revisions")
    sink = MessageFolder(replay.path("revisions"))
    replay.play(
        start_sales_revisions(
            spark, replay.topic, sink, replay.checkpoint, IMMEDIATE_TRIGGER
        )
    )
    revisions = sink.read(spark, f"batch_day date, {SALES_SCHEMA}")
    return latest_per_key(
        revisions, ["batch_day", floor(col("start_ts") / HOUR_SECONDS)], "batch"
    )


def start_closed_hours(
    spark: SparkSession,
    topic: Topic,
    sink: MessageSink,
    set_aside: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> list[StreamingQuery]:
    """Publish each hour's final sales once, and quarantine messages that aren't on time in ``set_aside``.

    Timeliness is determined per message, so the watermark never drops an event and the result is
    independent of micro-batch boundaries. The watermark only finalizes windows and evicts their state.
    """
    messages = with_event_time(parse_messages(topic.stream(spark)))
    accepted = messages.filter(is_on_time()).withWatermark(
        "time", f"{ALLOWED_DELAY_MS} milliseconds"
    )
    hourly_totals = (
        aggregate_window_totals(accepted)
        .select(_window_start("hour_ts"), "revenue", "visitors", "purchases")
        .fillna(0)
    )

    def write_rejected_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_table(batch_df, f"{set_aside}/batch={batch_id}")

    rejected = messages.filter(~is_on_time()).select(
        *MESSAGE_POSITION_COLUMNS, "appended_at", "value"
    )
    return [
        _publish(hourly_totals, sink, f"{checkpoint}/hours", trigger, mode="append"),
        start_query(
            rejected,
            write_rejected_batch,
            f"{checkpoint}/set_aside",
            trigger,
            mode="append",
        ),
    ]


def hourly_sales_closed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the topic and return sales for finalized hours, counting events at most two hours late."""
    replay = replay_topic(spark, tables_dir, "hourly_sales_closed")
    sink = MessageFolder(replay.path("hours"))
    replay.play(
        *start_closed_hours(
            spark,
            replay.topic,
            sink,
            replay.path("set_aside"),
            replay.checkpoint,
            IMMEDIATE_TRIGGER,
        )
    )
    return sink.read(
        spark, "hour_ts bigint, revenue bigint, visitors bigint, purchases bigint"
    ).drop("batch")


def start_unique_visitors(
    spark: SparkSession,
    topic: Topic,
    sink: MessageSink,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Publish hourly counts of events with a ``uid``, and distinct users estimated with a fixed-size HLL sketch."""
    windows = with_event_time(topic_events(topic.stream(spark))).groupBy(
        window("time", "1 hour")
    )
    approx_distinct_users = hll_sketch_estimate(user_sketch("uid"))
    counts = windows.agg(
        count("uid").alias("visitors"), approx_distinct_users.alias("unique_visitors")
    )
    return _publish(
        counts.select(_window_start("hour_ts"), "visitors", "unique_visitors"),
        sink,
        checkpoint,
        trigger,
    )


def hourly_unique_visitors_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the topic and return each hour's final total and approximate distinct visitor counts."""
    replay = replay_topic(spark, tables_dir, "unique_visitors")
    sink = MessageFolder(replay.path("messages"))
    replay.play(
        start_unique_visitors(
            spark, replay.topic, sink, replay.checkpoint, IMMEDIATE_TRIGGER
        )
    )
    published = sink.read(
        spark, "hour_ts bigint, visitors bigint, unique_visitors bigint"
    )
    return latest_per_key(published, ["hour_ts"], "batch")


def start_trending_categories(
    spark: SparkSession,
    topic: Topic,
    sink: MessageSink,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Publish updated view and buy counts per category over one-hour windows that slide every 15 minutes."""
    events = with_event_time(
        topic_events(topic.stream(spark)).filter(
            is_view_or_buy() & isnotnull("category")
        )
    )
    windows = events.groupBy(
        window("time", "1 hour", "15 minutes"), slugify("category").alias("category")
    )
    counts = windows.agg(
        count_if(is_view()).alias("views"), count_if(is_buy()).alias("buys")
    )
    return _publish(
        counts.select(_window_start("window_ts"), "category", "views", "buys"),
        sink,
        checkpoint,
        trigger,
    )


def trending_categories_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the topic and return the final view and buy counts per category and sliding window."""
    replay = replay_topic(spark, tables_dir, "trending_categories")
    sink = MessageFolder(replay.path("messages"))
    replay.play(
        start_trending_categories(
            spark, replay.topic, sink, replay.checkpoint, IMMEDIATE_TRIGGER
        )
    )
    published = sink.read(
        spark, "window_ts bigint, category string, views bigint, buys bigint"
    )
    return latest_per_key(published, ["window_ts", "category"], "batch")
