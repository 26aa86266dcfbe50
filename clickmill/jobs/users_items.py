"""Build the user-item matrix of view and buy counts, stored as date-versioned snapshots."""

import logging
from collections.abc import Collection, Iterable
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lit

from clickmill.functions.measures import total
from clickmill.functions.times import parse_day_key
from clickmill.operators.events import item_events
from clickmill.plans.scratch import materialize_with
from clickmill.plans.shaping import run_concurrently
from clickmill.sources import schemas
from clickmill.sources.archive import EventArchive
from clickmill.sources.exports import Exports
from clickmill.sources.snapshots import CELLS, WIDE, SnapshotStore, get_latest_versions
from clickmill.sources.tables import empty_table, load_table

log = logging.getLogger(__name__)

CATALOG_SCHEMA = (
    "snapshot_date string, previous_date string, is_latest boolean, "
    "users bigint, labels bigint, cells bigint, events bigint"
)


def add_snapshot(
    events: DataFrame,
    store: SnapshotStore,
    update: bool = True,
    earlier_only: bool = False,
    layout: str = WIDE,
) -> str | None:
    """Aggregate ``events`` into a snapshot and return its version: the latest event date, or None if there is none.

    With ``update``, the previous version's counts are added, so it must not already include these events.
    A version with the same date is never used as the base, which makes reruns idempotent. With
    ``earlier_only``, later versions are excluded too. ``layout`` is ``wide`` or ``cells``; see ``Snapshot``.
    """
    # Grouping sets give the cell counts and the dates, as separate rows, in one scan.
    grouped = item_events(events).groupingSets(
        [["uid", "item_label"], ["date"]], "uid", "item_label", "date"
    )
    counts, metrics = materialize_with(
        grouped.agg(count("*").alias("n")), last_date=F.max("date")
    )
    version = metrics["last_date"]
    if version is None:
        log.info("no dated events, so no snapshot")
        return None
    previous_version = store.previous(version, earlier_only) if update else None
    base_snapshot = store.read(previous_version) if previous_version else None
    store.write(
        version, counts.filter("uid IS NOT NULL").drop("date"), base_snapshot, layout
    )
    log.info("saved snapshot %s", version)
    return version


def run_users_items(
    spark: SparkSession,
    archive: str,
    output: str,
    update: bool = True,
    days: Collection[str] | None = None,
    earlier_only: bool = False,
    layout: str = WIDE,
) -> str | None:
    """Aggregate the archived events, optionally limited to ``days``, into a new matrix snapshot."""
    events = EventArchive.existing(spark, archive).read(days)
    return add_snapshot(
        events, SnapshotStore(spark, output), update, earlier_only, layout
    )


def _read_snapshot_cells(
    spark: SparkSession, root: str, version: str | None
) -> DataFrame:
    cells = (
        SnapshotStore(spark, root).read(version).cells()
        if version
        else empty_table(spark, schemas.MATRIX_CELLS)
    )
    return cells.select(lit(version).cast("string").alias("snapshot_date"), "*")


def users_items_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Build a snapshot from the archive alone and return its non-empty cells."""
    exports = Exports(spark, tables, "users_items_matrix")
    root = exports.path("users_items")
    return _read_snapshot_cells(
        spark, root, run_users_items(spark, exports.archive(), root, update=False)
    )


def users_items_update(spark: SparkSession, tables: str) -> DataFrame:
    """Build a snapshot by adding the archived events to the latest stored one, and return its non-empty cells."""
    exports = Exports(spark, tables, "users_items_update")
    archive, root = run_concurrently(
        spark, exports.archive, lambda: exports.snapshots(newest=2)
    )
    return _read_snapshot_cells(spark, root, run_users_items(spark, archive, root))


def group_days_by_week(day_keys: Iterable[str]) -> list[list[str]]:
    """Group ``yyyyMMdd`` keys into ISO weeks (Monday to Sunday), oldest first, skipping invalid dates."""
    valid_days = sorted(filter(parse_day_key, day_keys))
    return [
        list(days)
        for _, days in groupby(
            valid_days, lambda key: parse_day_key(key).isocalendar()[:2]
        )
    ]


def run_users_items_catch_up(
    spark: SparkSession,
    archive: str,
    output: str,
    until: str | None = None,
    layout: str = WIDE,
) -> list[str]:
    """Backfill the archived days after the latest completed snapshot, writing one snapshot per week.

    Each step reads only that week's partitions and the previous snapshot. An interrupted step
    leaves no completed snapshot, so a rerun resumes from that week.
    """
    event_archive = EventArchive.existing(spark, archive)
    store = SnapshotStore(spark, output)
    latest_version = max(store.versions(), default="")
    pending_weeks = group_days_by_week(
        day
        for day in event_archive.days()
        if latest_version < day and (until is None or day <= until)
    )
    versions = [
        add_snapshot(event_archive.read(days), store, earlier_only=True, layout=layout)
        for days in pending_weeks
    ]
    return [version for version in versions if version]


def describe_snapshots(store: SnapshotStore) -> DataFrame:
    """Return one row per completed snapshot with its previous version and its user, label, cell and event counts."""
    versions = store.versions()

    def read_versioned_cells(version: str, previous_version: str | None) -> DataFrame:
        return (
            store.read(version)
            .cells()
            .select(
                lit(version).alias("snapshot_date"),
                lit(previous_version).cast("string").alias("previous_date"),
                lit(version == versions[-1]).alias("is_latest"),
                "*",
            )
        )

    if not versions:
        return empty_table(store.spark, CATALOG_SCHEMA)
    cells = reduce(
        DataFrame.unionByName, map(read_versioned_cells, versions, [None, *versions])
    )
    return cells.groupBy("snapshot_date", "previous_date", "is_latest").agg(
        count_distinct("uid").alias("users"),
        count_distinct("item_label").alias("labels"),
        count("*").alias("cells"),
        total("n").alias("events"),
    )


def run_snapshot_catalog(spark: SparkSession, snapshots: str) -> DataFrame:
    """List the completed matrix snapshots with their sizes."""
    return describe_snapshots(SnapshotStore(spark, snapshots))


def snapshot_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Return the stored matrix snapshots, each with its size and previous version."""
    return run_snapshot_catalog(
        spark, Exports(spark, tables, "snapshot_catalog").snapshots(layout=CELLS)
    )


def changed_cells(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the cells whose counts differ between two versions, marked as ``added``, ``removed`` or ``changed``."""
    old = old.withColumnRenamed("n", "old_n")
    new = new.withColumnRenamed("n", "new_n")
    combined = old.unionByName(new, allowMissingColumns=True)
    cells = combined.groupBy("uid", "item_label").agg(
        total("old_n").alias("old_n"), total("new_n").alias("new_n")
    )
    change_kind = expr(
        "CASE WHEN old_n = 0 THEN 'added' WHEN new_n = 0 THEN 'removed' ELSE 'changed' END"
    )
    return cells.filter("old_n != new_n").withColumn("change_kind", change_kind)


def snapshot_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the cell-level diff from the previous matrix snapshot to the latest one."""
    new, old = get_latest_versions(load_table(spark, tables, "matrix_snapshots"), 2)
    return changed_cells(old, new)
