"""Build the client data mart: each client's age band, gender and visits per shop and web category."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from clickmill.functions.measures import OLDEST_AGE_BAND, age_band
from clickmill.functions.text import category_label
from clickmill.operators.events import MESSAGE_POSITION_COLUMNS, parse_messages
from clickmill.operators.matrix import (
    WIDE_TABLE_SETTINGS,
    column_labels,
    gather_cells,
    spread_cells,
    unpivot_cells,
)
from clickmill.operators.visits import filter_identified, web_category_visits
from clickmill.plans.scratch import materialize, temporary_steps
from clickmill.session import session_settings
from clickmill.sources import schemas, stores
from clickmill.sources.counts import CountTable
from clickmill.sources.exports import Exports
from clickmill.sources.stores import Store
from clickmill.sources.tables import load_table, table_path
from clickmill.sources.topic import Topic, materialize_messages

log = logging.getLogger(__name__)

CLIENT_COLUMNS = ("uid", "age_cat", "gender")
SHOP_SCHEMA = "uid string, category string"


def banded_clients(clients: DataFrame, minors: str = OLDEST_AGE_BAND) -> DataFrame:
    """Replace each client's age with an age band; ``minors`` is the band assigned to clients under 18."""
    return clients.select("uid", age_band("age", minors).alias("age_cat"), "gender")


def count_shop_visits(events: DataFrame) -> DataFrame:
    """Count ``visits`` per ``uid`` and ``shop_<category>`` label, across all event types."""
    labelled = (
        filter_identified(events)
        .filter("category IS NOT NULL")
        .withColumn("label", category_label("category", "shop_"))
    )
    return labelled.groupBy("uid", "label").agg(count("*").alias("visits"))


def count_web_visits(weblogs: DataFrame, domain_cats: DataFrame) -> DataFrame:
    """Count ``visits`` per ``uid`` and ``web_<category>`` label."""
    return web_category_visits(weblogs, domain_cats).selectExpr(
        "uid", "concat('web_', category) AS label", "visits"
    )


def build_mart(
    clients: DataFrame,
    shop_visits: DataFrame,
    weblogs: DataFrame,
    domain_cats: DataFrame,
    minors: str = OLDEST_AGE_BAND,
) -> DataFrame:
    """Pivot visit counts to one row per client: shop columns, then web columns, with null for missing counts.

    Rows are materialized in sparse form, so actions on the result don't re-read the sources.
    """
    cells = materialize(
        count_shop_visits(shop_visits).unionByName(
            count_web_visits(weblogs, domain_cats)
        )
    )
    labels = column_labels(cells, "label")
    sparse_rows = banded_clients(clients, minors).join(
        gather_cells(cells, "uid", "label", "visits", labels), "uid", "left"
    )
    return spread_cells(materialize(sparse_rows), labels, fill=None)


def run_client_mart(
    spark: SparkSession,
    clients: Store,
    shop_visits: Store,
    weblogs: Store,
    domain_cats: Store,
    target: Store,
    minors: str = OLDEST_AGE_BAND,
) -> dict[str, int]:
    """Build the client mart from its four sources and load it into the target table.

    The mart is fully built before the target is truncated, so a source failure leaves the existing data intact.
    """
    mart = build_mart(
        clients.read(spark, schemas.CLIENT_PROFILES),
        shop_visits.read(spark, SHOP_SCHEMA),
        weblogs.read(spark, schemas.WEBLOGS),
        domain_cats.read(spark, schemas.DOMAIN_CATS),
        minors,
    )
    with session_settings(spark, WIDE_TABLE_SETTINGS):
        target.replace_rows(mart)
        metrics = {"mart_rows": mart.count()}
    log.info("loaded %d clients into the mart", metrics["mart_rows"])
    return metrics


def client_mart(spark: SparkSession, tables: str) -> DataFrame:
    """Write the mart and unpivot it to one row per non-null count; clients with none get one row with a null label."""
    exports = Exports(spark, tables, "client_mart")
    run_client_mart(
        spark,
        clients=stores.parquet(table_path(tables, "client_profiles")),
        shop_visits=stores.parquet(table_path(tables, "shop_visits")),
        weblogs=stores.json_lines(exports.weblogs()),
        domain_cats=stores.parquet(table_path(tables, "domain_cats")),
        target=stores.parquet(exports.path("mart")),
    )
    return unpivot_cells(
        spark.read.parquet(exports.path("mart")),
        CLIENT_COLUMNS,
        "label",
        "visits",
        keep_empty=True,
    )


def shop_category_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return shop category counts for all signed-in users, including those not registered as clients."""
    return count_shop_visits(load_table(spark, tables, "shop_visits"))


def web_category_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return web category counts for all users in the weblogs, including those not registered as clients."""
    return count_web_visits(
        load_table(spark, tables, "weblogs", spread=True),
        load_table(spark, tables, "domain_cats"),
    )


def count_demographics(clients: DataFrame, minors: str = OLDEST_AGE_BAND) -> DataFrame:
    """Count clients per gender and age band, sorted by gender and then age band."""
    counts = (
        banded_clients(clients, minors)
        .groupBy("gender", "age_cat")
        .agg(count("*").alias("clients"))
    )
    return counts.orderBy("gender", "age_cat")


def client_demographics(spark: SparkSession, tables: str) -> DataFrame:
    """Return the demographic breakdown of clients, as a sanity check after a mart load."""
    return count_demographics(load_table(spark, tables, "client_profiles"))


def shop_count_table(spark: SparkSession, path: str) -> CountTable:
    """Return the client shop counts table, which tracks total ``visits`` and those ``added`` from the topic."""
    return CountTable(spark, path, "uid string, label string", ["visits", "added"])


def _count_client_shop_visits(events: DataFrame, clients: Store) -> DataFrame:
    return count_shop_visits(events).join(
        clients.read(events.sparkSession, "uid string"), "uid", "left_semi"
    )


def run_shop_counts_load(
    spark: SparkSession, clients: Store, shop_visits: Store, table: str
) -> None:
    """Initialize the client shop counts table from the search index if it doesn't exist yet."""
    count_table = shop_count_table(spark, table)
    if count_table.version < 0:
        initial_counts = _count_client_shop_visits(
            shop_visits.read(spark, SHOP_SCHEMA), clients
        )
        count_table.merge(0, initial_counts.withColumn("added", lit(0)))


def run_shop_counts_upsert(
    spark: SparkSession, clients: Store, topic: Topic, table: str
) -> dict[str, int]:
    """Upsert counts from the topic's new events into the shop counts table.

    Offsets are committed together with the counts, so no message is applied twice.
    """
    count_table = shop_count_table(spark, table)
    version = count_table.version
    committed_offsets = count_table.note.get("next_offsets", {})
    with temporary_steps(spark):
        events, next_offsets = materialize_messages(
            parse_messages(topic.read(spark, committed_offsets)).select(
                *MESSAGE_POSITION_COLUMNS, "uid", "category"
            )
        )
        if next_offsets:
            increments = _count_client_shop_visits(events, clients).withColumn(
                "added", col("visits")
            )
            count_table.merge(
                version + 1,
                increments,
                note={"next_offsets": committed_offsets | next_offsets},
            )
    return committed_offsets | next_offsets


def client_mart_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Return the client shop counts after an initial load from the search index and an upsert from the topic."""
    exports = Exports(spark, tables, "client_mart_upsert")
    clients = stores.parquet(table_path(tables, "client_profiles"))
    run_shop_counts_load(
        spark,
        clients,
        stores.parquet(table_path(tables, "shop_visits")),
        exports.path("counts"),
    )
    run_shop_counts_upsert(spark, clients, exports.topic(), exports.path("counts"))
    return shop_count_table(spark, exports.path("counts")).read()
