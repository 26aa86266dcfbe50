"""Export warehouse tables to the file layouts that the jobs read in production.

This lets a job run end to end, through its real readers and writers, using only a folder of
Parquet tables. JSON and Parquet exports are lossless. The two line-based text formats are lossy:
an empty visit log field reads back as null, a tab in a value starts a new field,
and a line break starts a new record.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickmill.functions.events import is_view_or_buy
from clickmill.operators.matrix import WIDE_TABLE_SETTINGS
from clickmill.plans.scratch import new_scratch_path
from clickmill.plans.shaping import run_concurrently
from clickmill.session import session_settings
from clickmill.sources.archive import EventArchive
from clickmill.sources.files import visit_log_line, write_json_lines
from clickmill.sources.snapshots import WIDE, SnapshotStore, split_versions
from clickmill.sources.tables import load_table, table_path
from clickmill.sources.topic import StoredTopic


class Exports:
    """A new scratch folder for one run. Each export method writes a table into it and returns the location."""

    def __init__(self, spark: SparkSession, tables: str, label: str):
        self.spark = spark
        self.tables = tables
        self.folder = new_scratch_path(spark, label)

    def path(self, name: str) -> str:
        """Return a path in the scratch folder for an export or a job's output."""
        return f"{self.folder}/{name}"

    def _load(self, table_name: str) -> DataFrame:
        return load_table(self.spark, self.tables, table_name)

    def rating_files(self) -> str:
        self._load("rating_lines").select("line").write.text(self.path("ratings"))
        return self.path("ratings")

    def visit_log(self) -> str:
        self._load("visit_log").select(visit_log_line()).write.text(
            self.path("visit_log")
        )
        return self.path("visit_log")

    def cohort(self) -> str:
        write_json_lines(
            self._load("cohort_lists").select("autousers"), self.path("cohort")
        )
        return self.path("cohort")

    def weblogs(self) -> str:
        write_json_lines(self._load("weblogs"), self.path("weblogs"))
        return self.path("weblogs")

    def archive(self, other_types: bool = False) -> str:
        """Export view and buy events as an archive. With ``other_types``, write the rest to an ``other`` folder."""
        events = self._load("event_archive")
        EventArchive(self.spark, self.path("archive")).replace(events)
        if other_types:
            other_events = events.filter(~is_view_or_buy()).selectExpr(
                "*", "date AS p_date"
            )
            other_events.write.partitionBy("p_date").json(self.path("archive/other"))
        return self.path("archive")

    def topic(self) -> StoredTopic:
        return StoredTopic(table_path(self.tables, "shop_topic"))

    def snapshots(self, newest: int | None = None, layout: str = WIDE) -> str:
        """Export a matrix snapshot per version. Set ``newest`` to export only the latest N versions a job may read."""
        store = SnapshotStore(self.spark, self.path("users_items"))
        store.root.create()
        versions = list(split_versions(self._load("matrix_snapshots")).items())[:newest]
        with session_settings(self.spark, WIDE_TABLE_SETTINGS):
            run_concurrently(
                self.spark,
                *(
                    partial(store.write, *version, layout=layout)
                    for version in versions
                ),
            )
        return store.root.path
