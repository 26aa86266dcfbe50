"""Archive the topic's view and buy events by type and date, as a full refresh, incremental load or merge."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    least,
    lit,
    when,
)

from clickmill.functions.events import EVENT_FIELDS, is_view_or_buy
from clickmill.functions.text import parse_truncated_integer
from clickmill.functions.times import utc_day
from clickmill.operators.events import (
    MESSAGE_POSITION_COLUMNS,
    parse_messages,
    topic_events,
    with_date,
)
from clickmill.plans.scratch import (
    materialize,
    materialize_table,
    materialize_with,
    temporary_steps,
    new_scratch_path,
)
from clickmill.sources.archive import EventArchive
from clickmill.sources.exports import Exports
from clickmill.sources.folders import Journal
from clickmill.sources.tables import load_table, write_table
from clickmill.sources.topic import EARLIEST, OffsetSetting, StartOffsets, Topic

log = logging.getLogger(__name__)

# Slices with fewer messages than this are rebalanced by date before writing.
SMALL_SLICE_MESSAGES = 10_000_000


class StagedSlice:
    """A batch of messages materialised once, so its count, offsets and output partitions are consistent.

    ``events`` holds the views and buys, partitioned by type. Other messages keep only their partition and offset.
    """

    def __init__(self, messages: DataFrame):
        parsed = with_date(
            parse_messages(messages).select(*EVENT_FIELDS, *MESSAGE_POSITION_COLUMNS)
        )
        fields = (
            when(is_view_or_buy(), col(name)).alias(name)
            for name in (*EVENT_FIELDS, "date")
        )
        staged = materialize_table(
            parsed.select(*fields, *MESSAGE_POSITION_COLUMNS), split_by="event_type"
        )
        metrics = (
            count("*").alias("messages"),
            F.max("msg_offset").alias("last"),
            collect_set("date").alias("days"),
        )
        partition_stats = staged.groupBy("msg_partition").agg(*metrics).collect()
        self.count = sum(row.messages for row in partition_stats)
        self.next_offsets = {row.msg_partition: row.last + 1 for row in partition_stats}
        self.days = {day for row in partition_stats for day in row.days}
        self.events = staged.filter(is_view_or_buy())

    def for_few_files(self) -> DataFrame:
        """Return the events, rebalancing small slices by date to avoid one tiny file per task and day.

        Large slices produce adequately sized files without a shuffle.
        """
        return (
            self.events.hint("rebalance", "date")
            if self.count < SMALL_SLICE_MESSAGES
            else self.events
        )

    def reached_from(self, start: StartOffsets) -> StartOffsets:
        """Return the starting offsets for the next slice, given that this one began at ``start``."""
        return StartOffsets(start.default, {**start.by_partition, **self.next_offsets})


def run_archive(
    spark: SparkSession, topic: Topic, archive: str, offset: OffsetSetting = EARLIEST
) -> dict[str, int]:
    """Overwrite the archive with the topic's view and buy events, starting from the given offset.

    The end offsets are checkpointed so that incremental runs can resume from them.
    """
    start = StartOffsets.parse(offset)
    scheduled = ScheduledArchive(spark, archive)
    with temporary_steps(spark):
        staged = StagedSlice(topic.read(spark, start))
        scheduled.record(start, "replacing")
        scheduled.archive.replace(
            staged.for_few_files().drop(*MESSAGE_POSITION_COLUMNS)
        )
    scheduled.confirm(staged.reached_from(start))
    log.info("archived a slice of %d messages", staged.count)
    return {"messages_read": staged.count}


def archive_events(spark: SparkSession, tables: str) -> DataFrame:
    """Archive the entire topic and read back the archived events."""
    exports = Exports(spark, tables, "archive_events")
    run_archive(spark, exports.topic(), exports.path("archive"))
    return EventArchive(spark, exports.path("archive")).read()


def summarise_archive(events: DataFrame) -> DataFrame:
    """Count records and distinct users per event type and date partition."""
    by_partition = events.groupBy("event_type", "p_date")
    return by_partition.agg(
        count("*").alias("events"), count_distinct("uid").alias("users")
    )


def append_slice(archive: EventArchive, staged: StagedSlice, may_repeat: bool) -> None:
    """Append a slice's view and buy events to the archive, including their topic partitions and offsets.

    Set ``may_repeat`` if an interrupted attempt may have written some of them. The slice is then anti-joined
    with the archive's affected dates on partition and offset, so only missing messages are appended.
    """
    if may_repeat and archive.days():
        existing = archive.read([*staged.days, None], positions=True).select(
            *MESSAGE_POSITION_COLUMNS
        )
        missing = staged.events.join(
            existing, list(MESSAGE_POSITION_COLUMNS), "left_anti"
        ).select(*staged.events.columns)
        archive.append(materialize(missing.hint("rebalance", "date")))
    else:
        archive.append(staged.for_few_files())


class ScheduledArchive:
    """An archive that checkpoints each topic partition's offset under ``_progress``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.archive = EventArchive(spark, root)
        self.progress = Journal(spark, f"{self.archive.root.path}/_progress")

    def record(self, offsets: StartOffsets, *pending_operations: str) -> None:
        """Checkpoint the offsets to resume from, and flag any operations still in progress."""
        state = {
            "next_offsets": dict(offsets.by_partition),
            "default_offset": offsets.default,
        }
        self.progress.record(
            self.progress.latest()[0] + 1,
            state | dict.fromkeys(pending_operations, True),
        )

    def append_new(self, topic: Topic) -> StartOffsets | None:
        """Archive new messages and return the next offsets, or None if there are no new messages."""
        _, state = self.progress.latest()
        if state.get("replacing"):
            raise RuntimeError(
                f"a full run on {self.archive.root.path} did not finish; repeat it first"
            )
        committed_offsets = StartOffsets.parse(
            state.get("next_offsets", {})
        ).by_partition
        start = StartOffsets(state.get("default_offset", 0), committed_offsets)
        with temporary_steps(self.spark):
            staged = StagedSlice(topic.read(self.spark, start))
            if not staged.count:
                return None
            self.record(start, "writing")
            append_slice(self.archive, staged, may_repeat=state.get("writing", False))
        return staged.reached_from(start)

    def confirm(self, offsets: StartOffsets) -> None:
        """Commit ``offsets``, marking all earlier messages as archived."""
        self.record(offsets)


def run_archive_increment(
    spark: SparkSession, topic: Topic, archive: str
) -> dict[str, int] | None:
    """Append the messages that arrived since the last run. A failed run is safe to retry."""
    scheduled = ScheduledArchive(spark, archive)
    next_offsets = scheduled.append_new(topic)
    if next_offsets is None:
        return None
    scheduled.confirm(next_offsets)
    return {
        str(partition): offset
        for partition, offset in next_offsets.by_partition.items()
    }


def run_archive_merge(
    spark: SparkSession,
    topic: Topic,
    archive: str,
    offset: OffsetSetting = EARLIEST,
    trust_folders: bool = False,
) -> dict[str, int]:
    """Insert topic events missing from the archive, deduplicating on all six event fields.

    Only archived records whose timestamps fall on the incoming dates are shuffled. All partitions are scanned
    unless ``trust_folders`` enables pruning, which assumes each record's partition matches its timestamp.
    """
    target = EventArchive(spark, archive)
    incoming = with_date(
        topic_events(topic.read(spark, offset))
        .filter(is_view_or_buy())
        .select(*EVENT_FIELDS)
    )
    incoming, metrics = materialize_with(incoming, days=collect_set("date"))
    days = list(metrics["days"])
    existing = with_date(
        target.read([*days, None] if trust_folders else None).select(*EVENT_FIELDS)
    )
    existing = existing.filter(col("date").isin(days) | isnull("date"))
    missing = (
        incoming.withColumn("stored", lit(False))
        .unionByName(existing.withColumn("stored", lit(True)))
        .groupBy(*incoming.columns)
        .agg(bool_or("stored").alias("stored"))
        .filter("NOT stored")
        .drop("stored")
        .hint("rebalance", "date")
    )
    missing, report = materialize_with(missing, inserted=count("*"))
    if report["inserted"]:
        target.append(missing)
    log.info("inserted %d events into the archive", report["inserted"])
    return report


def archive_merge_events(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the topic into the archive and return before and after row counts per event type and date."""
    exports = Exports(spark, tables, "archive_merge_events")
    archive = exports.archive()
    run_archive_merge(spark, exports.topic(), archive)
    before = (
        load_table(spark, tables, "event_archive")
        .filter(is_view_or_buy())
        .withColumn("old", lit(True))
    )
    after = (
        EventArchive(spark, archive).read().drop("p_date").withColumn("old", lit(False))
    )
    by_day = before.unionByName(after).groupBy("event_type", "date")
    return by_day.agg(
        count_if("old").alias("rows_before"), count_if(~col("old")).alias("rows_after")
    )


def reconcile(archived: DataFrame, indexed: DataFrame, unmatched: str) -> DataFrame:
    """Reconcile views and buys between the archive and the index, write unmatched events, and return daily totals."""
    event_key = ["event_type", "uid", "item_id", "timestamp"]
    archived = archived.withColumn(
        "timestamp", parse_truncated_integer("timestamp")
    ).selectExpr(*event_key, "true AS archived")
    archive_count = count_if("archived")
    index_count = count_if(~col("archived"))
    match_counts = materialize(
        archived.unionByName(indexed.selectExpr(*event_key, "false AS archived"))
        .filter(is_view_or_buy())
        .groupBy(*event_key)
        .agg(
            least(archive_count, index_count).alias("matched"),
            (archive_count - index_count).alias("excess"),
        )
    )
    side_expr = "IF(excess > 0, 'archive', 'index') AS side"
    write_table(
        match_counts.filter("excess != 0").selectExpr(
            *event_key, side_expr, "abs(excess) AS surplus"
        ),
        unmatched,
    )
    return match_counts.groupBy("event_type", utc_day("timestamp").alias("day")).agg(
        F.sum("matched").alias("matched"),
        expr("sum(greatest(excess, 0)) AS only_archive"),
        expr("sum(greatest(-excess, 0)) AS only_index"),
    )


def archive_index_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Count matched and unmatched events between the archive and the search index, per event type and date."""
    archived = load_table(spark, tables, "event_archive")
    indexed = load_table(spark, tables, "shop_visits")
    return reconcile(archived, indexed, new_scratch_path(spark, "unmatched_events"))
