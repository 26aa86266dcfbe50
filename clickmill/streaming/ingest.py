"""Streaming ingestion jobs that archive or deduplicate events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.events import EVENT_FIELDS, to_json_message
from clickmill.jobs.archive import StagedSlice, append_slice
from clickmill.operators.events import MESSAGE_POSITION_COLUMNS, topic_events
from clickmill.plans.scratch import temporary_steps
from clickmill.sources.archive import EventArchive
from clickmill.sources.topic import MessageFolder, MessageSink, Topic
from clickmill.streaming.replay import IMMEDIATE_TRIGGER, replay_topic
from clickmill.streaming.runner import (
    DEFAULT_TRIGGER,
    ROCKSDB_STATE_SETTINGS,
    start_query,
)


def start_archiving(
    spark: SparkSession,
    topic: Topic,
    archive: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Append view and buy events to the archive as they arrive, with exactly-once semantics."""
    is_first_batch = True

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Only the first batch after startup may have been partially written by a previous run.
        nonlocal is_first_batch
        with temporary_steps(batch_df.sparkSession):
            append_slice(
                EventArchive(batch_df.sparkSession, archive),
                StagedSlice(batch_df),
                may_repeat=is_first_batch,
            )
        is_first_batch = False

    return start_query(
        topic.stream(spark), append_batch, checkpoint, trigger, mode="append"
    )


def archive_events_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the topic with one restart from the checkpoint and return the archived events."""
    replay = replay_topic(spark, tables_dir, "archive_stream")
    archive = replay.path("archive")
    for deferred_batches in (1, 0):
        replay.play(
            start_archiving(
                spark, replay.topic, archive, replay.checkpoint, IMMEDIATE_TRIGGER
            ),
            hold_back=deferred_batches,
        )
    return (
        EventArchive(spark, archive)
        .read(positions=True)
        .select(*MESSAGE_POSITION_COLUMNS, "event_type", "item_id", "uid", "p_date")
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Emit each distinct event once, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would shuffle all duplicates of an event to one task, whereas partial aggregation
    combines them before the shuffle. An event is new if its minimum and maximum batch timestamps are equal.
    """
    with_batch_time = events.withColumn("batch_time", current_timestamp())
    aggregated = with_batch_time.groupBy(*EVENT_FIELDS).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    return aggregated.filter("is_new").drop("is_new")


def start_unique_events(
    spark: SparkSession,
    topic: Topic,
    sink: MessageSink,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Publish the topic's events with duplicates removed, regardless of how far apart they arrive."""
    deduplicated = deduplicate_events(topic_events(topic.stream(spark)))
    return start_query(
        deduplicated.select(to_json_message()),
        sink.publish,
        checkpoint,
        trigger,
        state=ROCKSDB_STATE_SETTINGS,
    )


def unique_events_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the topic with one restart from the checkpoint and return all events published after deduplication."""
    replay = replay_topic(spark, tables_dir, "unique_events")
    sink = MessageFolder(replay.path("events"))
    for deferred_batches in (1, 0):
        replay.play(
            start_unique_events(
                spark, replay.topic, sink, replay.checkpoint, IMMEDIATE_TRIGGER
            ),
            hold_back=deferred_batches,
        )
    return sink.read(
        spark, ", ".join(f"{field} string" for field in EVENT_FIELDS)
    ).drop("batch")
