"""Compact the archive's completed date partitions from many small JSON files into a few Parquet files.

New files are written alongside the old ones, validated against them and then published atomically per event type.
An interrupted run leaves each event type either unchanged for readers or fully compacted, so it is safe to retry.
"""

import logging
import math
from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from clickmill.functions.text import json_literal
from clickmill.functions.times import parse_day_key
from clickmill.sources.archive import DayFiles, EventArchive, EventTypeFolder

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 << 20
# Approximate size of Parquet output relative to the same events stored as JSON Lines.
PARQUET_TO_JSON_SIZE_RATIO = 0.25


class CompactionMismatchError(RuntimeError):
    """Raised when the compacted files do not contain exactly the same records as the source files."""


def _estimate_file_count(files: DayFiles, target_bytes: int) -> int:
    estimated_bytes = sum(files.parquet.values()) + PARQUET_TO_JSON_SIZE_RATIO * sum(
        files.json.values()
    )
    return max(math.ceil(estimated_bytes / target_bytes), 1)


def _compute_daily_checksums(records: DataFrame) -> dict[str, tuple]:
    """Return the row count and sum of row hashes per day. Hashing as JSON distinguishes nulls from empty strings."""
    row_hash = xxhash64(to_json(struct(*records.columns))).cast("decimal(38, 0)")
    daily_checksums = records.groupBy("p_date").agg(F.count("*"), F.sum(row_hash))
    return {
        day: (count, hash_sum) for day, count, hash_sum in daily_checksums.collect()
    }


class Compaction:
    """A compaction run for one event type, covering the given ``days`` that contain JSON records.

    Input files are listed at construction time. Records appended later remain as JSON until the next run.
    """

    def __init__(self, folder: EventTypeFolder, days: Iterable[str]):
        self.stored = folder
        self.run = folder.new_run()
        self.old = {
            day: files
            for day in sorted(days)
            if any((files := folder.files(day)).json.values())
        }

    def _records(self, files_by_day: dict[str, DayFiles]) -> DataFrame:
        # Fail on malformed lines, which would otherwise be rewritten as all-null records.
        return self.stored.scan(files_by_day.values(), mode="FAILFAST").drop(
            "compacted"
        )

    def write(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Distribute each day's records evenly across its output files, with one task per file even for large days."""
        file_counts = [
            _estimate_file_count(files, target_bytes) for files in self.old.values()
        ]
        allocations = zip(self.old, file_counts, accumulate(file_counts), strict=True)
        task_ranges = {
            day: {"first": end - count, "count": count}
            for day, count, end in allocations
        }
        task_range = json_literal(
            task_ranges, "map<string, struct<first: int, count: int>>"
        )[col("p_date")]
        # A repeated scan generates the same row IDs, so partition assignment is deterministic across task retries.
        task_id = task_range["first"] + pmod(
            monotonically_increasing_id(), task_range["count"]
        ).cast("int")
        repartitioned = (
            self._records(self.old)
            .withColumn("task", task_id)
            .repartitionById(sum(file_counts), "task")
            .drop("task")
        )
        writer = repartitioned.selectExpr("*", "p_date AS day").write.partitionBy("day")
        writer.parquet((self.stored.compactions / self.run).path)

    def new(self) -> dict[str, DayFiles]:
        return {
            day: DayFiles({}, self.stored.parquet_folder(day, self.run).sizes(), [])
            for day in self.old
        }

    def publish(self) -> None:
        """Read back the compacted files and publish them in place of the source files if their checksums match."""
        before = _compute_daily_checksums(self._records(self.old))
        after = _compute_daily_checksums(self._records(self.new()))
        if mismatched_days := [
            day for day in self.old if before.get(day) != after.get(day)
        ]:
            raise CompactionMismatchError(
                f"{self.stored.folder.path} is unchanged: the new files of {mismatched_days} differ"
            )
        self.stored.publish(self.run, self.old)


def find_pending_compactions(archive: EventArchive) -> list[Compaction]:
    """Return a compaction for each event type with JSON records on a valid date before the archive's latest date."""
    completed_days = [day for day in archive.days() if parse_day_key(day)][:-1]
    compactions = (
        Compaction(folder, folder.days().intersection(completed_days))
        for folder in archive.type_folders()
    )
    return [compaction for compaction in compactions if compaction.old]


def _list_file_sizes(listings: Iterable[dict[str, DayFiles]]) -> list[int]:
    return [
        size
        for by_day in listings
        for files in by_day.values()
        for size in (files.json | files.parquet).values()
    ]


def run_archive_compaction(
    spark: SparkSession, archive: str, target_bytes: int = TARGET_FILE_BYTES
) -> dict[str, int]:
    """Compact the archive's completed date partitions into Parquet files of about the target size.

    Compacted partitions are rewritten to include any late-arriving records, and are otherwise left untouched.
    The report gives the count and size of active files in the rewritten partitions, before and after compaction.
    Superseded files are no longer read but are not deleted; use ``list_superseded`` to find them.
    """
    if target_bytes < 1:
        raise ValueError("the target size must be at least one byte")
    compactions = find_pending_compactions(EventArchive.existing(spark, archive))
    for compaction in compactions:
        compaction.write(target_bytes)
        compaction.publish()
    before = _list_file_sizes(c.old for c in compactions)
    after = _list_file_sizes(c.new() for c in compactions)
    log.info("compacted %d files into %d", len(before), len(after))
    return {
        "files_before": len(before),
        "bytes_before": sum(before),
        "files_after": len(after),
        "bytes_after": sum(after),
    }


def list_superseded(spark: SparkSession, archive: str) -> list[str]:
    """List the files and directories superseded by compaction, so the archive's owner can delete them."""
    return EventArchive.existing(spark, archive).superseded()
