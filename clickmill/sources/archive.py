"""The event archive: JSON Lines under ``<root>/<event type>/p_date=<yyyyMMdd>/``, and Parquet for compacted days."""

import json
import random
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickmill.functions.events import BUY, VIEW
from clickmill.plans.shaping import run_concurrently
from clickmill.sources import schemas
from clickmill.sources.folders import Folder, Journal
from clickmill.sources.tables import empty_table

DAY_FOLDER_PREFIX = "p_date="
STORED_RECORD = (
    f"{schemas.EVENT_ARCHIVE}, msg_partition bigint, msg_offset bigint, p_date string"
)
COMPACTION_MANIFEST = "_absorbed.json"


@dataclass(frozen=True)
class DayFiles:
    """A date partition's active files (path to size) and the JSON files superseded by compaction."""

    json: dict[str, int]
    parquet: dict[str, int]
    absorbed: list[str]


class EventTypeFolder:
    """The files of one event type, as of the latest commit when this object was created.

    A compaction writes ``_compacted/<run>/day=<yyyyMMdd>/`` with a manifest of the JSON files it replaces. A single
    journal record then commits ``run`` atomically, so readers see either the old or the new files for its days.
    """

    def __init__(self, folder: Folder):
        self.spark = folder.spark
        self.folder = folder
        self.compactions = folder / "_compacted"
        self.journal = Journal(self.spark, f"{self.compactions.path}/_journal")
        self.version, self.runs = self.journal.latest()

    def _json_days(self) -> list[str]:
        return [
            name.partition("=")[2]
            for name in self.folder.names()
            if name.startswith(DAY_FOLDER_PREFIX)
        ]

    def json_folder(self, day: str) -> Folder:
        return self.folder / f"{DAY_FOLDER_PREFIX}{day}"

    def parquet_folder(self, day: str, run_id: str) -> Folder:
        return self.compactions / f"{run_id}/day={day}"

    def days(self) -> set[str]:
        return {*self._json_days(), *self.runs}

    def files(self, day: str) -> DayFiles:
        folder = self.json_folder(day)
        sizes = folder.sizes()
        if day not in self.runs:
            return DayFiles(sizes, {}, [])
        parquet_dir = self.parquet_folder(day, self.runs[day])
        compacted_json = {
            f"{folder.path}/{name}"
            for name in json.loads(parquet_dir.read_text(COMPACTION_MANIFEST))
        }
        uncompacted_json = {
            path: size for path, size in sizes.items() if path not in compacted_json
        }
        return DayFiles(
            uncompacted_json, parquet_dir.sizes(), sorted(compacted_json & sizes.keys())
        )

    def scan(
        self,
        day_files: Collection[DayFiles],
        folders: Sequence[str] = (),
        mode: str = "PERMISSIVE",
    ) -> DataFrame:
        """Read ``day_files`` and entire JSON ``folders``, adding a ``compacted`` flag to each record."""
        json_paths = [*folders, *(path for files in day_files for path in files.json)]
        parquet_paths = [path for files in day_files for path in files.parquet]
        dfs = []
        if json_paths:
            reader = self.spark.read.schema(STORED_RECORD).options(
                basePath=self.folder.path, mode=mode
            )
            dfs.append(reader.json(json_paths).withColumn("compacted", lit(False)))
        if parquet_paths:
            parquet_df = self.spark.read.schema(STORED_RECORD).parquet(*parquet_paths)
            dfs.append(parquet_df.withColumn("compacted", lit(True)))
        return _union_parts(self.spark, dfs)

    def read(self, days: Collection[str | None] | None = None) -> DataFrame:
        """Read each record once. Compacted partitions outside ``days`` are pruned without listing their files."""
        if not self.runs:
            return self.scan([], [self.folder.path])
        uncompacted_dirs = [
            self.json_folder(day).path
            for day in self._json_days()
            if day not in self.runs
        ]
        return self.scan(
            [self.files(day) for day in self.runs if days is None or day in days],
            uncompacted_dirs,
        )

    def new_run(self) -> str:
        return f"{self.version + 1:06d}-{uuid.uuid4().hex}"

    def publish(self, run_id: str, replaced_files: dict[str, DayFiles]) -> None:
        """Commit a compaction run, superseding its input files. Fails if another run has committed in the meantime."""
        for day, files in replaced_files.items():
            names = [path.rpartition("/")[2] for path in (*files.absorbed, *files.json)]
            self.parquet_folder(day, run_id).write_text(
                COMPACTION_MANIFEST, json.dumps(names)
            )
        self.journal.record(
            self.version + 1, self.runs | dict.fromkeys(replaced_files, run_id)
        )

    def superseded(self) -> list[str]:
        compacted_json = [
            path for day in self.runs for path in self.files(day).absorbed
        ]
        run_dirs = [self.compactions / run for run in self.compactions.names()]
        day_dirs = {
            f"{run_dir.path}/{day}" for run_dir in run_dirs for day in run_dir.names()
        }
        return compacted_json + sorted(
            day_dirs
            - {self.parquet_folder(day, run).path for day, run in self.runs.items()}
        )


def _union_parts(spark: SparkSession, dfs: Sequence[DataFrame]) -> DataFrame:
    return (
        reduce(DataFrame.unionByName, dfs)
        if dfs
        else empty_table(spark, f"{STORED_RECORD}, compacted boolean")
    )


class EventArchive:
    """An archive with one folder per event type, partitioned by date. Null dates have their own partition.

    Writes don't shuffle: a topic offset range covers few days, so each task writes few files.
    Rebalance events by ``date`` first if they are no longer clustered by date.
    """

    def __init__(
        self, spark: SparkSession, root: str, event_types: Sequence[str] = (VIEW, BUY)
    ):
        self.spark = spark
        self.root = Folder(spark, root)
        self.types = tuple(event_types)

    @classmethod
    def existing(
        cls, spark: SparkSession, root: str, all_types: bool = False
    ) -> "EventArchive":
        """Open an existing archive, raising on a missing path rather than treating it as empty."""
        folder = Folder(spark, root)
        if not folder.exists():
            raise FileNotFoundError(f"there is no event archive at {root}")
        return cls(spark, root, folder.names()) if all_types else cls(spark, root)

    def type_folders(self) -> list[EventTypeFolder]:
        return [
            EventTypeFolder(folder)
            for event_type in self.types
            if (folder := self.root / event_type).exists()
        ]

    def days(self) -> list[str]:
        """List the date partitions without reading any records."""
        return sorted(
            {day for type_folder in self.type_folders() for day in type_folder.days()}
        )

    def read(
        self,
        days: Collection[str | None] | None = None,
        positions: bool = False,
        storage: bool = False,
    ) -> DataFrame:
        """Read the archived events with their ``p_date``.

        Only the partitions in ``days`` are read; a None entry selects events with a null date.
        ``positions`` adds the topic partition and offset, which incremental writers store.
        ``storage`` adds a ``compacted`` flag marking records stored in Parquet.
        """
        events = _union_parts(
            self.spark, [type_folder.read(days) for type_folder in self.type_folders()]
        )
        events = events if positions else events.drop("msg_partition", "msg_offset")
        events = events if storage else events.drop("compacted")
        if days is None:
            return events
        date_filter = col("p_date").isin([day for day in days if day is not None])
        return events.filter(
            date_filter | col("p_date").isNull() if None in days else date_filter
        )

    def superseded(self) -> list[str]:
        """List the paths replaced or orphaned by compactions. Call only while no compaction is running.

        New reads never open these paths, so the archive's owner can delete them once in-flight reads finish.
        """
        return [
            path
            for type_folder in self.type_folders()
            for path in type_folder.superseded()
        ]

    def replace(self, events: DataFrame) -> None:
        """Overwrite the whole archive, dropping any date partitions not present in ``events``."""
        self._write(events, "overwrite", {"partitionOverwriteMode": "static"})

    def append(self, events: DataFrame) -> None:
        """Append ``events`` to their date partitions, leaving existing files unchanged."""
        # With the default attempt ID, this job would also commit task output left by a crashed job.
        self._write(
            events,
            "append",
            {"mapreduce.job.application.attempt.id": str(random.randrange(1, 1 << 30))},
        )

    def _write(self, events: DataFrame, mode: str, options: dict[str, str]) -> None:
        def write_event_type(event_type: str) -> None:
            records = events.filter(col("event_type") == event_type).withColumn(
                "p_date", col("date")
            )
            records.write.partitionBy("p_date").options(**options).json(
                f"{self.root.path}/{event_type}", mode=mode
            )

        run_concurrently(
            self.spark,
            *(partial(write_event_type, event_type) for event_type in self.types),
        )
