"""Replay stored rows through a streaming job to backfill its output or test it on historical data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, unix_micros, unix_millis
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.times import DAY_MS, time_bucket
from clickmill.plans.scratch import new_scratch_path
from clickmill.sources.folders import Folder
from clickmill.sources.tables import load_table
from clickmill.sources.topic import StoredTopic

REPLAY_BATCHES = 3
# Replays need no delay between micro-batches.
IMMEDIATE_TRIGGER = "0 seconds"


class Replay:
    """Stages rows once, partitioned by ``batch`` number, then moves them to an inbox folder one batch at a time."""

    def __init__(
        self, df: DataFrame, batch: Column, job_name: str, file_format: str = "parquet"
    ):
        self.folder = Folder(
            df.sparkSession, new_scratch_path(df.sparkSession, job_name)
        )
        self.inbox = self.folder / "inbox"
        self.checkpoint = self.path("checkpoint")
        self._queue = self.folder / "queue"
        df.withColumn("batch", batch).write.partitionBy("batch").format(
            file_format
        ).save(self._queue.path)
        self.inbox.create()
        self.waiting = sorted(
            int(name.partition("=")[2]) for name in self._queue.names()
        )

    def path(self, name: str) -> str:
        """Return a path for job output under the replay's working folder."""
        return f"{self.folder.path}/{name}"

    @property
    def topic(self) -> StoredTopic:
        """A topic backed by the inbox folder."""
        return StoredTopic(self.inbox.path)

    def deliver(self) -> None:
        """Move all files of the next pending batch into the inbox in a single operation."""
        batch_number = self.waiting.pop(0)
        (self._queue / f"batch={batch_number}").move_to(self.inbox / str(batch_number))

    def play(self, *queries: StreamingQuery, hold_back: int = 0) -> None:
        """Process all pending batches except the last ``hold_back``, one at a time, then stop the queries."""
        try:
            while len(self.waiting) > hold_back:
                self.deliver()
                for query in queries:
                    query.processAllAvailable()
        finally:
            for query in queries:
                query.stop()


def replay_topic(
    spark: SparkSession,
    tables_dir: str,
    job_name: str,
    num_batches: int = REPLAY_BATCHES,
) -> Replay:
    """Create a replay of ``shop_topic`` in append order, split into ``num_batches`` equal time intervals."""
    messages = load_table(spark, tables_dir, "shop_topic", spread=True)
    appended_us = unix_micros("appended_at")
    min_us, max_us = (
        load_table(spark, tables_dir, "shop_topic")
        .agg(F.min(appended_us), F.max(appended_us))
        .first()
    )
    interval_us = 1 if min_us is None else (max_us - min_us) // num_batches + 1
    return Replay(messages, floor((appended_us - lit(min_us)) / interval_us), job_name)


def replay_topic_by_day(spark: SparkSession, tables_dir: str, job_name: str) -> Replay:
    """Create a replay of ``shop_topic`` with one batch per UTC day on which messages were appended."""
    messages = load_table(spark, tables_dir, "shop_topic", spread=True)
    return Replay(messages, time_bucket(unix_millis("appended_at"), DAY_MS), job_name)
