"""A persistent count table with exactly-once batch merges."""

import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from clickmill.sources.folders import Folder, Journal

# Compact the table into one part at this many parts, or once the deltas' total size reaches the base part's.
MAX_PARTS = 32


class CountTable:
    """A table of key columns and additive ``bigint`` measures, stored as Parquet parts that are summed on read.

    A merge writes only its delta, so its cost scales with the batch size rather than the table size. It
    commits atomically with one journal record, so an interrupted merge leaves the table unchanged. With
    ``drop_zeros``, merging a row's negated measures removes it. With ``sort_by``, files are sorted
    by that key, which enables data skipping when filtering on it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: str,
        measures: Sequence[str],
        drop_zeros: bool = False,
        sort_by: str | None = None,
    ):
        self.spark = spark
        self.sort_by = sort_by
        self.drop_zeros = drop_zeros
        self.folder = Folder(spark, path)
        self.journal = Journal(spark, f"{self.folder.path}/_journal")
        self.schema = StructType.fromDDL(
            ", ".join([keys, *(f"{name} bigint" for name in measures)])
        )
        self.measures = list(measures)
        self.keys = [name for name in self.schema.names if name not in measures]

    @property
    def version(self) -> int:
        """The version of the latest merge, or -1 if there is none."""
        return self.journal.latest()[0]

    @property
    def note(self) -> dict[str, Any]:
        """The metadata committed with the latest merge."""
        return self.journal.latest()[1].get("note", {})

    def entries(self) -> DataFrame:
        """Read the unaggregated rows. Filter them by key, then pass them to ``summed``."""
        return self._read_parts(self.journal.latest()[1].get("parts", []))

    def summed(self, entries: DataFrame) -> DataFrame:
        """Sum ``entries`` into one row per key."""
        sums = (
            F.sum(name).alias(name) for name in entries.columns if name not in self.keys
        )
        totals = entries.groupBy(*self.keys).agg(*sums)
        return (
            totals.filter(" OR ".join(f"{name} != 0" for name in self.measures))
            if self.drop_zeros
            else totals
        )

    def read(self) -> DataFrame:
        """Read the table as of the latest merge."""
        return self.summed(self.entries())

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """Return the rows whose key occurs in ``keys``, using null-safe matching."""
        key_markers = keys.select(*self.keys, lit(1).alias("wanted"))
        totals = self.summed(
            self.entries().unionByName(key_markers, allowMissingColumns=True)
        )
        return totals.dropna(subset=["wanted", *self.measures]).drop("wanted")

    def merge(
        self, version: int, changes: DataFrame, note: dict[str, Any] | None = None
    ) -> None:
        """Upsert ``changes``, adding to existing counts and inserting new keys. Replaying the last merge is a no-op."""
        latest_version, state = self.journal.latest()
        if version == latest_version:
            return
        if version < latest_version:
            raise ValueError(
                f"{self.folder.path} is past version {version}; was it built from another checkpoint?"
            )
        parts = state.get("parts", [])
        changes = changes.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )
        if len(parts) >= MAX_PARTS or (
            parts and sum(part["bytes"] for part in parts[1:]) >= parts[0]["bytes"]
        ):
            changes, parts = (
                self.summed(self._read_parts(parts).unionByName(changes)),
                [],
            )
        part_name = f"{version:012d}-{uuid.uuid4().hex[:8]}"
        part = self.folder / part_name
        (
            changes.sortWithinPartitions(self.sort_by) if self.sort_by else changes
        ).write.parquet(part.path)
        self.journal.record(
            version,
            {
                "parts": [*parts, {"name": part_name, "bytes": part.size()}],
                "note": note or {},
            },
        )

    def superseded(self) -> list[str]:
        """List the paths of parts that the table no longer references, for retention cleanup."""
        version, state = self.journal.latest()
        active = {part["name"] for part in state.get("parts", [])}
        stale = [
            name
            for name in self.folder.names()
            if name not in active and int(name.partition("-")[0]) <= version
        ]
        return [f"{self.folder.path}/{name}" for name in stale]

    def _read_parts(self, parts: list[dict[str, Any]]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.folder.path}/{part['name']}" for part in parts)
        )
