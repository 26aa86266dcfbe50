"""Date-versioned snapshots of the user-item matrix, stored as Parquet under ``<root>/<yyyyMMdd>/``."""

from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clickmill.operators.matrix import (
    WIDE_TABLE_SETTINGS,
    column_labels,
    column_to_label,
    label_rows,
    pivot_cells,
    unpivot_cells,
)
from clickmill.plans.scratch import materialize
from clickmill.session import session_settings
from clickmill.sources.folders import Folder
from clickmill.sources.tables import load_table

WIDE, CELLS = "wide", "cells"
CELL_COLUMNS = ["uid", "item_label", "n"]
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def is_wide_layout(layout: str) -> bool:
    if layout not in (WIDE, CELLS):
        raise ValueError(f"the layout must be {WIDE!r} or {CELLS!r}, not {layout!r}")
    return layout == WIDE


class Snapshot:
    """A single version of the matrix, in the layout it was written with.

    ``wide`` has one row per ``uid`` and one count column per label. ``cells`` is a sparse long format with
    one ``(uid, item_label, n)`` row per non-empty cell, and scales to any number of labels. It preserves
    users and labels that may have no cells as placeholder rows with a null label or user and a count of 0.
    """

    def __init__(self, spark: SparkSession, path: str):
        if not (Folder(spark, path) / SUCCESS_MARKER).exists():
            raise FileNotFoundError(f"there is no finished snapshot at {path}")
        with session_settings(spark, WIDE_TABLE_SETTINGS):
            self.rows = spark.read.parquet(path)
            self.is_wide = self.rows.columns != CELL_COLUMNS
            self.labels = (
                [column_to_label(name) for name in self.rows.columns if name != "uid"]
                if self.is_wide
                else []
            )
            if len({label.lower() for label in self.labels}) < len(self.labels):
                # Columns that differ only by case would be ambiguous in case-insensitive downstream plans.
                self.rows = materialize(self.entries())
                self.is_wide = False

    def cells(self) -> DataFrame:
        """Return the non-empty cells. The wide layout can't distinguish 0 from empty, so its zeros are omitted."""
        return (
            unpivot_cells(self.rows, ["uid"], "item_label", "n")
            if self.is_wide
            else self.rows.dropna()
        )

    def entries(self) -> DataFrame:
        """Return the full matrix in the ``cells`` layout, including placeholder rows."""
        if not self.is_wide:
            return self.rows
        cells = unpivot_cells(self.rows, ["uid"], "item_label", "n", keep_empty=True)
        labels = label_rows(self.rows.sparkSession, self.labels, "item_label").drop(
            "position"
        )
        return cells.unionByName(labels, allowMissingColumns=True).fillna(0, "n")


class SnapshotStore:
    """Snapshot versions under a root directory. A version is visible only once its write has committed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)

    def path(self, version: str) -> str:
        """Return a version's directory. The name comes from data, so it is escaped to prevent path traversal."""
        if not version:
            raise ValueError("a snapshot folder needs a name")
        escaped_name = quote(version, safe="").replace(".", "%2E").replace("_", "%5F")
        return f"{self.root.path}/{escaped_name}"

    def versions(self) -> list[str]:
        """List committed versions, oldest first, without reading any data files."""
        return sorted(
            unquote(name)
            for name in self.root.names()
            if (self.root / name / SUCCESS_MARKER).exists()
        )

    def previous(self, version: str, earlier_only: bool = False) -> str | None:
        """Return the latest version other than ``version``, or the latest before it if ``earlier_only`` is set."""
        candidates = [
            name
            for name in self.versions()
            if name < version or (name > version and not earlier_only)
        ]
        return max(candidates, default=None)

    def read(self, version: str) -> Snapshot:
        return Snapshot(self.spark, self.path(version))

    def write(
        self,
        version: str,
        cells: DataFrame,
        base: Snapshot | None = None,
        layout: str = WIDE,
    ) -> None:
        """Overwrite ``version`` with the counts in ``cells``, summed with those of ``base`` if given.

        All users and labels in ``base`` are preserved. The wide layout scans the cells twice, first to
        collect labels; if there are too many, ``TooManyLabels`` is raised before anything is written.
        """
        path = self.path(version)
        is_wide = is_wide_layout(layout)
        label_source = (
            cells.unionByName(base.entries()) if base and not base.is_wide else cells
        )
        labels = (
            column_labels(label_source, "item_label", also=base.labels if base else ())
            if is_wide
            else ()
        )
        if base:
            combined = cells.unionByName(base.entries())
            # Cells per user are bounded by the column count, so the aggregation and pivot can share one shuffle on uid.
            combined = (
                combined.filter("uid IS NOT NULL").repartition("uid")
                if is_wide
                else combined
            )
            cells = combined.groupBy("uid", "item_label").agg(F.sum("n").alias("n"))
        with session_settings(self.spark, WIDE_TABLE_SETTINGS):
            output_df = (
                pivot_cells(cells, *CELL_COLUMNS, labels)
                if is_wide
                else cells.select(*CELL_COLUMNS)
            )
            output_df.write.option(SUCCESS_MARKER_OPTION, "true").parquet(
                path, mode="overwrite"
            )


def split_versions(snapshots: DataFrame) -> dict[str, DataFrame]:
    """Split a snapshots table into one DataFrame of cells per version, newest first."""
    versions = sorted(
        (
            version
            for (version,) in snapshots.select("snapshot_date").distinct().collect()
        ),
        reverse=True,
    )
    return {
        version: snapshots.filter(col("snapshot_date") == version).drop("snapshot_date")
        for version in versions
    }


def get_latest_versions(snapshots: DataFrame, count: int) -> list[DataFrame]:
    """Return the cells of the latest ``count`` versions, newest first, padded with empty DataFrames if needed."""
    return [
        *split_versions(snapshots).values(),
        *[snapshots.drop("snapshot_date").limit(0)] * count,
    ][:count]


def load_latest_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the cells of the latest version in the ``matrix_snapshots`` table."""
    return get_latest_versions(load_table(spark, tables_dir, "matrix_snapshots"), 1)[0]
