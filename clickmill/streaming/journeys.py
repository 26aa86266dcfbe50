"""Per-user streaming jobs: shopping sessionization and view-to-buy attribution."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, lit, unix_millis
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.events import is_buy, is_view, is_view_or_buy, to_json_message
from clickmill.functions.times import HOUR_MS, WEEK_MS, time_bucket
from clickmill.operators.events import (
    ALLOWED_DELAY_MS,
    MESSAGE_POSITION_COLUMNS,
    is_on_time,
    timed_events,
    topic_events,
    with_event_time,
)
from clickmill.operators.ranking import latest_per_key
from clickmill.operators.sessions import (
    SESSION_GAP_MS,
    aggregate_into_spans,
    with_session_start,
)
from clickmill.operators.skew import HeavyKeys, Lookup, join_lookup
from clickmill.operators.timeline import as_of_join
from clickmill.operators.visits import filter_identified
from clickmill.plans.scratch import materialize
from clickmill.sources.counts import CountTable
from clickmill.sources.folders import Journal
from clickmill.sources.topic import MessageFolder, MessageSink, Topic
from clickmill.streaming.replay import IMMEDIATE_TRIGGER, replay_topic
from clickmill.streaming.runner import DEFAULT_TRIGGER, start_query

# If a batch covers more weeks than this, filter stored sessions by one overall range instead of one per week.
MAX_PERIODS = 20

MATCH_KEYS = ["uid", "item_id"]


def session_table(spark: SparkSession, path: str) -> CountTable:
    """Return the table of shopping sessions with their event and purchase counts."""
    key_schema = "uid string, start_ms bigint, end_ms bigint"
    return CountTable(
        spark,
        path,
        key_schema,
        ["events", "purchases"],
        drop_zeros=True,
        sort_by="end_ms",
    )


def _near_weeks_predicate(weeks: list[int], margin_ms: int) -> str:
    """Build a SQL predicate matching sessions within ``margin_ms`` of any of the sorted ``weeks``.

    With a single range, one event dated 1970 would cause a full table scan.
    """
    periods = (
        [(week, week) for week in weeks]
        if len(weeks) <= MAX_PERIODS
        else [(weeks[0], weeks[-1])]
    )
    conditions = [
        f"end_ms >= {first * WEEK_MS - margin_ms} AND start_ms <= {(last + 1) * WEEK_MS + margin_ms}"
        for first, last in periods
    ]
    return " OR ".join(conditions) or "false"


def session_changes(
    events: DataFrame, table: CountTable, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Compute session table deltas for ``events``: positive for new sessions, negative for superseded ones.

    Only sessions that belong to the batch's users and lie near the batch's weeks are looked up.
    """
    aggregations = {"events": count("*"), "purchases": count_if(is_buy())}
    new_spans = aggregate_into_spans(
        timed_events(filter_identified(events)), gap_ms, **aggregations
    ).drop("interval")
    new_spans = Lookup(new_spans, weeks=collect_set(time_bucket("first_ms", WEEK_MS)))
    candidates = table.entries().filter(
        _near_weeks_predicate(sorted(new_spans.figures["weeks"]), margin_ms=2 * gap_ms)
    )
    stored_sessions = table.summed(
        join_lookup(candidates, new_spans, "uid", "left_semi")
    )

    changed_spans = (
        stored_sessions.withColumnsRenamed(
            {"start_ms": "first_ms", "end_ms": "last_ms"}
        )
        .withColumn("stored", lit(True))
        .unionByName(new_spans.rows.withColumn("stored", lit(False)))
        .transform(with_session_start, gap_ms)
        .withColumn(
            "end_ms", F.max("last_ms").over(Window.partitionBy("uid", "start_ms"))
        )
        .filter("NOT stored OR first_ms != start_ms OR last_ms != end_ms")
    )
    # Add every span to its new session, and retract stored spans from their previous session bounds.
    deltas = changed_spans.selectExpr(
        "*", "explode(IF(stored, array(1, -1), array(1))) AS sign"
    ).selectExpr(
        "uid",
        "IF(sign > 0, start_ms, first_ms) AS start_ms",
        "IF(sign > 0, end_ms, last_ms) AS end_ms",
        "sign * events AS events",
        "sign * purchases AS purchases",
    )
    return table.summed(deltas)


def start_shop_sessions(
    spark: SparkSession,
    topic: Topic,
    table: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Start a query that incrementally updates the session table, merging sessions bridged by a late event."""
    sessions = session_table(spark, table)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        sessions.merge(batch_id, session_changes(topic_events(batch_df), sessions))

    return start_query(
        topic.stream(spark), merge_batch, checkpoint, trigger, mode="append"
    )


def shop_sessions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the full topic and return the resulting session table."""
    replay = replay_topic(spark, tables_dir, "shop_sessions")
    replay.play(
        start_shop_sessions(
            spark,
            replay.topic,
            replay.path("sessions"),
            replay.checkpoint,
            IMMEDIATE_TRIGGER,
        )
    )
    return session_table(spark, replay.path("sessions")).read()


def match_views(
    events: DataFrame, span_ms: int = HOUR_MS, heavy_keys: HeavyKeys | None = None
) -> DataFrame:
    """Return the view count and time since the last view for each buy with prior views for the same user and item."""
    buys = events.filter(is_buy()).select(*MATCH_KEYS, "ms", *MESSAGE_POSITION_COLUMNS)
    matched = as_of_join(
        buys,
        events.filter(is_view()).select(*MATCH_KEYS, "ms"),
        MATCH_KEYS,
        span_ms,
        heavy_keys,
    )
    return matched.filter("matches > 0").selectExpr(
        *MESSAGE_POSITION_COLUMNS, "matches AS views", "ms - latest.ms AS wait_ms"
    )


class EventBuffer:
    """Buffer of earlier events that can still match. Each batch is written once, to a numbered folder.

    A journal tracks the active folders and their event-time ranges. Once all events in a folder have
    expired, the folder is evicted from the journal and overwritten by a later batch.
    """

    def __init__(self, spark: SparkSession, path: str, span_ms: int):
        self.path = path
        self.span_ms = span_ms
        self.journal = Journal(spark, f"{path}/_journal")

    def add(self, batch_id: int, events: Lookup) -> DataFrame:
        """Buffer a batch and return the events from earlier batches within ``span_ms`` of its time range."""
        last_batch_id, state = self.journal.latest()
        parts = [part for part in state.get("parts", []) if part["batch"] < batch_id]
        if last_batch_id < batch_id:
            # No future event precedes the watermark, so older buys are final and views another span_ms older expire.
            watermark_ms = (
                max((part["now"] for part in parts), default=0) - ALLOWED_DELAY_MS
            )
            parts = [
                part for part in parts if part["last_ms"] >= watermark_ms - self.span_ms
            ]
            folder = min(
                set(range(len(parts) + 1)) - {part["folder"] for part in parts}
            )
            events.rows.write.parquet(f"{self.path}/{folder}", mode="overwrite")
            self.journal.record(
                batch_id,
                {
                    "parts": [
                        *parts,
                        {"batch": batch_id, "folder": folder, **events.figures},
                    ]
                },
            )
        min_ms = events.figures["first_ms"] - self.span_ms
        max_ms = events.figures["last_ms"] + self.span_ms
        folders = [
            part["folder"]
            for part in parts
            if part["last_ms"] >= min_ms and part["first_ms"] <= max_ms
        ]
        reader = events.rows.sparkSession.read.schema(events.rows.schema)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders)).filter(
            col("ms").between(min_ms, max_ms)
        )


def start_view_to_buy(
    spark: SparkSession,
    topic: Topic,
    sink: MessageSink,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    span_ms: int = HOUR_MS,
) -> StreamingQuery:
    """For each buy, publish the user's views of the item in the preceding ``span_ms``, republishing on late views.

    A stream-stream join would emit every buy-view pair. Instead, each batch is unioned with the buffered
    events that share its join keys, and only new or changed matches are published.
    """
    event_buffer = EventBuffer(spark, f"{checkpoint}/open", span_ms)

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        events = with_event_time(
            topic_events(batch_df).filter(is_view_or_buy())
        ).filter(is_on_time())
        events = events.select(
            *MATCH_KEYS, *MESSAGE_POSITION_COLUMNS, "event_type", "ms", "appended_at"
        ).dropna()
        new_events = Lookup(
            events,
            first_ms=F.min("ms"),
            last_ms=F.max("ms"),
            now=unix_millis(F.max("appended_at")),
        )
        if not new_events.count:
            return
        batch_keys = (
            new_events
            if new_events.is_small
            else new_events.rows.select(*MATCH_KEYS).distinct()
        )
        buffered = materialize(
            join_lookup(
                event_buffer.add(batch_id, new_events),
                batch_keys,
                MATCH_KEYS,
                "left_semi",
            )
        )
        combined = buffered.unionByName(new_events.rows)
        heavy_keys = HeavyKeys(combined, *MATCH_KEYS)
        changed = match_views(combined, span_ms, heavy_keys).exceptAll(
            match_views(buffered, span_ms, heavy_keys)
        )
        sink.publish(changed.select(to_json_message()), batch_id)

    return start_query(
        topic.stream(spark), match_batch, checkpoint, trigger, mode="append"
    )


def view_to_buy_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the topic and return the final view count and time since the last view for each buy with views."""
    replay = replay_topic(spark, tables_dir, "view_to_buy")
    sink = MessageFolder(replay.path("matches"))
    replay.play(
        start_view_to_buy(
            spark, replay.topic, sink, replay.checkpoint, IMMEDIATE_TRIGGER
        )
    )
    published = sink.read(
        spark, "msg_partition bigint, msg_offset bigint, views bigint, wait_ms bigint"
    )
    return latest_per_key(published, MESSAGE_POSITION_COLUMNS, "batch")
