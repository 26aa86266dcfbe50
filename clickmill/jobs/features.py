"""Build the per-user feature table: item counts, top-domain visit counts, and browsing time features."""

import logging
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    format_string,
    grouping,
    isnotnull,
    isnull,
    lit,
    raise_error,
    when,
)

from clickmill.functions.measures import total
from clickmill.functions.times import (
    EVENING_HOURS,
    WEEKDAYS,
    WORK_HOURS,
    utc_hour,
    weekday_number,
)
from clickmill.functions.urls import host_domain
from clickmill.functions.vectors import (
    array_sum,
    to_dense_array,
    collect_sparse_entries,
)
from clickmill.jobs.archive import run_archive
from clickmill.jobs.users_items import run_users_items
from clickmill.operators.matrix import (
    WIDE_TABLE_SETTINGS,
    column_labels,
    gather_cells,
    row_total,
    spread_cells,
)
from clickmill.operators.ranking import numbered_top
from clickmill.operators.skew import join_lookup
from clickmill.operators.visits import (
    flatten_visits,
    filter_identified,
    visit_times,
    visit_urls,
)
from clickmill.plans.scratch import materialize, new_scratch_path
from clickmill.plans.shaping import run_concurrently, with_column_once
from clickmill.session import session_settings
from clickmill.sources.exports import Exports
from clickmill.sources.files import read_visit_log, read_weblogs
from clickmill.sources.snapshots import WIDE, Snapshot, SnapshotStore, is_wide_layout
from clickmill.sources.tables import empty_table, load_table, write_table
from clickmill.sources.topic import EARLIEST, OffsetSetting, Topic

log = logging.getLogger(__name__)

VECTOR_WIDTH = 1000
MAX_INT32 = 2**31 - 1
VOCABULARY_SCHEMA = "domain string, position int, visits bigint"
# Stored inside the feature table's directory; the leading underscore makes readers of the table skip them.
VOCABULARY_FOLDER = "_vocabulary/domains"
ITEM_CELLS_FOLDER = "_items/cells"

DAY_COLUMNS = [f"web_day_{day}" for day in WEEKDAYS]
HOUR_COLUMNS = [f"web_hour_{hour}" for hour in range(24)]
FRACTION_COLUMNS = {
    "web_fraction_work_hours": WORK_HOURS,
    "web_fraction_evening_hours": EVENING_HOURS,
}
# The columns of the feature table that don't depend on the items.
FIXED_SCHEMA = ", ".join(
    [
        "uid string, item_events bigint, domain_features array<int>",
        *(f"{name} bigint" for name in DAY_COLUMNS + HOUR_COLUMNS),
        *(f"{name} double" for name in FRACTION_COLUMNS),
    ]
)


def with_host_domain(visits: DataFrame, leading_only: bool = False) -> DataFrame:
    """Return ``uid``, ``domain`` (null if the URL has no host) and a ``visits`` count of 1 for each visit."""
    with_domains = with_column_once(visits, "domain", host_domain("url", leading_only))
    return with_domains.selectExpr("uid", "domain", "1L AS visits")


def count_domain_visits(weblogs: DataFrame) -> DataFrame:
    """Count ``visits`` per ``uid`` and ``domain``, either of which may be null."""
    return (
        with_host_domain(visit_urls(weblogs))
        .groupBy("uid", "domain")
        .agg(F.sum("visits").alias("visits"))
    )


def build_vocabulary(domain_visits: DataFrame, width: int = VECTOR_WIDTH) -> DataFrame:
    """Select the ``width`` most visited domains and assign each a vector ``position`` in name order.

    A host equal to the literal string ``null`` is treated as missing.
    """
    totals = (
        domain_visits.filter("domain != 'null'")
        .groupBy("domain")
        .agg(F.sum("visits").alias("visits"))
    )
    return numbered_top(totals, "visits", "domain", width)


def with_vocabulary_position(
    domain_visits: DataFrame, vocabulary: DataFrame, width: int = VECTOR_WIDTH
) -> DataFrame:
    """Filter to identified users and add each domain's ``position``, null if out of vocabulary."""
    # Positions are unique, so the broadcast has at most `width` rows.
    positions = broadcast(
        vocabulary.filter(col("position") < width).select("domain", "position")
    )
    return filter_identified(domain_visits).join(positions, "domain", "left")


def build_sparse_domain_vectors(counts: DataFrame) -> DataFrame:
    """Build sparse ``domain_features`` per user and sum out-of-vocabulary visits as ``other_visits``.

    ``counts`` must have one ``visits`` row per user and position, though null positions may repeat.
    Vector elements are 32-bit integers, so a count that overflows raises an error.
    """
    overflow_error = raise_error(
        format_string("the visits of %s to a domain don't fit a 32-bit integer", "uid")
    )
    visits = when(
        isnotnull("position") & (col("visits") > MAX_INT32), overflow_error
    ).otherwise(col("visits"))
    return counts.groupBy("uid").agg(
        collect_sparse_entries("position", visits.try_cast("int")).alias(
            "domain_features"
        ),
        total(when(isnull("position"), col("visits"))).alias("other_visits"),
    )


def _hour_of_week() -> Column:
    return (24 * weekday_number("ms") + utc_hour("ms")).cast("int").alias("week_hour")


def build_time_profiles(counts: DataFrame) -> DataFrame:
    """Compute each user's visits by weekday and by hour, and the fractions of all visits in work and evening hours.

    ``counts`` holds ``visits`` by ``uid`` and ``week_hour``, which is null for visits without a timestamp.
    """

    def sum_visits_sql(operation: str, lower: int, upper: int) -> str:
        return f"sum(IF(week_hour {operation} BETWEEN {lower} AND {upper}, visits, 0L))"

    agg_exprs = [
        *(
            f"{sum_visits_sql('div 24', day, day)} AS {name}"
            for day, name in enumerate(DAY_COLUMNS)
        ),
        *(
            f"{sum_visits_sql('% 24', hour, hour)} AS {name}"
            for hour, name in enumerate(HOUR_COLUMNS)
        ),
        *(
            f"{sum_visits_sql('% 24', *hours)} / sum(visits) AS {name}"
            for name, hours in FRACTION_COLUMNS.items()
        ),
    ]
    return filter_identified(counts).groupBy("uid").agg(*map(expr, agg_exprs))


def with_item_counts(
    web_features: DataFrame, snapshot: Snapshot, layout: str = WIDE
) -> DataFrame:
    """Inner join the snapshot on ``uid``, adding total ``item_events`` and, in the wide layout, a column per label."""
    if not is_wide_layout(layout):
        return (
            snapshot.entries()
            .groupBy("uid")
            .agg(total("n").alias("item_events"))
            .join(web_features, "uid")
        )
    if snapshot.is_wide:
        item_events = row_total(
            [name for name in snapshot.rows.columns if name != "uid"]
        )
        # Force a sort-merge join: the zeros compress so well that Spark would auto-broadcast even a large matrix.
        return (
            snapshot.rows.withColumn("item_events", item_events)
            .hint("merge")
            .join(web_features, "uid")
        )
    labels = column_labels(snapshot.entries(), "item_label")
    items = gather_cells(snapshot.entries(), "uid", "item_label", "n", labels)
    return spread_cells(
        items.withColumn("item_events", array_sum("cells.value")).join(
            web_features, "uid"
        ),
        labels,
        0,
    )


def build_features(
    weblogs: DataFrame,
    snapshot: Snapshot,
    width: int = VECTOR_WIDTH,
    layout: str = WIDE,
    leading_only: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the feature table and the vocabulary that maps domains to positions in ``domain_features``."""
    visits = flatten_visits(weblogs).select(
        "uid", host_domain("url", leading_only).alias("domain"), _hour_of_week()
    )
    # Grouping sets give each user's counts by domain and by time, as separate rows, in one scan of the weblogs.
    grouped = visits.groupingSets(
        [["uid", "domain"], ["uid", "week_hour"]], *visits.columns
    )
    counts = materialize(
        grouped.agg(
            count("*").alias("visits"), (grouping("domain") == 1).alias("by_time")
        )
    )
    domain_visits = counts.filter("NOT by_time")
    vocabulary = materialize(build_vocabulary(domain_visits, width))
    vectors = build_sparse_domain_vectors(
        with_vocabulary_position(domain_visits, vocabulary, width)
    ).drop("other_visits")
    features = with_item_counts(
        vectors.join(build_time_profiles(counts.filter("by_time")), "uid"),
        snapshot,
        layout,
    )
    return (
        features.withColumn(
            "domain_features", to_dense_array("domain_features", width)
        ),
        vocabulary,
    )


def run_user_features(
    spark: SparkSession,
    weblogs: str,
    snapshot: str,
    output: str,
    width: int = VECTOR_WIDTH,
    layout: str = WIDE,
    leading_only: bool = False,
) -> None:
    """Write the feature table for the users in a matrix snapshot, along with its vocabulary.

    In the ``cells`` layout, item counts go to a separate long-format table instead of feature columns.
    With ``leading_only``, ``www.`` is stripped only from the start of a host.
    """
    with session_settings(spark, WIDE_TABLE_SETTINGS):
        matrix = Snapshot(spark, snapshot)
        features, vocabulary = build_features(
            read_weblogs(spark, weblogs), matrix, width, layout, leading_only
        )
        features.write.parquet(output, mode="overwrite")
    write_table(vocabulary, f"{output}/{VOCABULARY_FOLDER}")
    if not is_wide_layout(layout):
        users = spark.read.schema("uid string").parquet(output)
        write_table(
            join_lookup(matrix.cells(), users, "uid", "left_semi"),
            f"{output}/{ITEM_CELLS_FOLDER}",
        )
    log.info("saved the feature table")


def user_features(spark: SparkSession, tables: str) -> DataFrame:
    """Write the latest snapshot's feature table and return it with ``item_events`` in place of per-item columns."""
    exports = Exports(spark, tables, "user_features")
    weblogs, root = run_concurrently(
        spark, exports.weblogs, lambda: exports.snapshots(newest=1)
    )
    store = SnapshotStore(spark, root)
    if not (versions := store.versions()):
        return empty_table(spark, FIXED_SCHEMA)
    run_user_features(
        spark, weblogs, store.path(versions[-1]), exports.path("features")
    )
    return spark.read.schema(FIXED_SCHEMA).parquet(exports.path("features"))


def user_time_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Return browsing time profiles, including users omitted from the feature table for having no shop events."""
    visits = visit_times(load_table(spark, tables, "weblogs"))
    return build_time_profiles(
        visits.select("uid", _hour_of_week(), expr("1L AS visits"))
    )


def save_vocabulary(
    weblogs: DataFrame, path: str, width: int = VECTOR_WIDTH, leading_only: bool = False
) -> DataFrame:
    """Build the vocabulary from weblogs, write it to ``path`` and return the saved table."""
    return write_table(
        build_vocabulary(with_host_domain(visit_urls(weblogs), leading_only), width),
        path,
    )


def run_top_domains(
    spark: SparkSession,
    weblogs: str,
    output: str,
    width: int = VECTOR_WIDTH,
    leading_only: bool = False,
) -> DataFrame:
    """Select the top domains for the feature vectors and save them as a table."""
    return save_vocabulary(read_weblogs(spark, weblogs), output, width, leading_only)


def top_domains(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 1000 most visited domains and their positions in the feature vectors."""
    return save_vocabulary(
        load_table(spark, tables, "weblogs", spread=True),
        new_scratch_path(spark, "top_domains"),
    )


def save_domain_vectors(
    visits: DataFrame,
    vocabulary: DataFrame,
    path: str,
    width: int = VECTOR_WIDTH,
    leading_only: bool = False,
) -> DataFrame:
    """Write each user's dense ``domain_features`` and ``other_visits`` using an existing vocabulary."""
    indexed_visits = with_vocabulary_position(
        with_host_domain(visits, leading_only), vocabulary, width
    )
    vectors = build_sparse_domain_vectors(
        indexed_visits.groupBy("uid", "position").agg(F.sum("visits").alias("visits"))
    )
    with session_settings(visits.sparkSession, WIDE_TABLE_SETTINGS):
        return write_table(
            vectors.withColumn(
                "domain_features", to_dense_array("domain_features", width)
            ),
            path,
        )


def run_domain_vectors(
    spark: SparkSession,
    visit_log: str,
    vocabulary: str,
    output: str,
    width: int = VECTOR_WIDTH,
    leading_only: bool = False,
) -> None:
    """Write domain vectors for the users in a new visit log, indexed by a saved vocabulary."""
    saved_vocabulary = spark.read.schema(VOCABULARY_SCHEMA).parquet(vocabulary)
    save_domain_vectors(
        read_visit_log(spark, visit_log), saved_vocabulary, output, width, leading_only
    )


def domain_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Return domain vectors for the users in the visit log, using the same vocabulary as the feature table."""
    visits = load_table(spark, tables, "visit_log")
    vocabulary = top_domains(spark, tables)
    return save_domain_vectors(
        visits, vocabulary, new_scratch_path(spark, "domain_vectors")
    )


def run_topic_to_features(
    spark: SparkSession,
    topic: Topic,
    archive: str,
    snapshots: str,
    weblogs: str,
    output: str,
    offset: OffsetSetting = EARLIEST,
    days: Collection[str] | None = None,
    update: bool = True,
    earlier_only: bool = False,
    layout: str = WIDE,
    leading_only: bool = False,
) -> str | None:
    """Archive the topic, add the archived events to the matrix, and rebuild the feature table.

    Each stage overwrites only its own output, so an interrupted pipeline can safely be rerun.
    On later days, either select the new data with ``offset`` or ``days``, or disable ``update`` for a full recount.
    """
    run_archive(spark, topic, archive, offset)
    version = run_users_items(
        spark, archive, snapshots, update, days, earlier_only, layout
    )
    if version:
        snapshot = SnapshotStore(spark, snapshots).path(version)
        run_user_features(
            spark, weblogs, snapshot, output, layout=layout, leading_only=leading_only
        )
    return version


def _sum_counts_by_prefix(features: DataFrame, prefix: str) -> Column:
    """Return the row-wise sum of the item count columns whose names start with ``prefix``."""
    return row_total([name for name in features.columns if name.startswith(prefix)])


def topic_to_features(spark: SparkSession, tables: str) -> DataFrame:
    """Run the topic-to-features pipeline end to end and return a per-user summary of the feature table."""
    exports = Exports(spark, tables, "topic_to_features")
    weblogs, root = run_concurrently(
        spark, exports.weblogs, lambda: exports.snapshots(newest=2)
    )
    version = run_topic_to_features(
        spark,
        exports.topic(),
        exports.path("archive"),
        root,
        weblogs,
        exports.path("features"),
    )
    if version is None:
        counts_schema = "views bigint, buys bigint, timed_visits bigint"
        return empty_table(
            spark,
            f"uid string, snapshot_date string, {counts_schema}, web_fraction_work_hours double",
        )
    with session_settings(spark, WIDE_TABLE_SETTINGS):
        features = spark.read.parquet(exports.path("features"))
        summary = features.select(
            "uid",
            lit(version).alias("snapshot_date"),
            _sum_counts_by_prefix(features, "view_").alias("views"),
            _sum_counts_by_prefix(features, "buy_").alias("buys"),
            row_total(DAY_COLUMNS).alias("timed_visits"),
            "web_fraction_work_hours",
        )
        return materialize(summary)
