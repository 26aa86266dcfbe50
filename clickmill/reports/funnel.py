"""Purchase funnel reports: conversion, attribution, browse abandonment and pre-purchase activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from clickmill.functions.events import is_buy, is_view
from clickmill.functions.measures import safe_ratio
from clickmill.functions.text import all_not_null
from clickmill.functions.times import DAY_MS
from clickmill.operators.events import cell_actions, item_actions
from clickmill.operators.skew import HeavyKeys, join_lookup
from clickmill.operators.timeline import as_of_join
from clickmill.operators.visits import visit_times
from clickmill.sources.snapshots import load_latest_cells
from clickmill.sources.tables import load_table


def conversion_by_item(shop_visits: DataFrame) -> DataFrame:
    """Count each item's viewers, buyers and converted viewers (those who bought at or after their first view)."""
    first_view = F.min(when(is_view(), col("ms"))).alias("first_view")
    last_buy = F.max(when(is_buy(), col("ms"))).alias("last_buy")
    by_user = item_actions(shop_visits).groupBy("item", "uid").agg(first_view, last_buy)
    item_counts = by_user.groupBy("item").agg(
        count("first_view").alias("viewers"),
        count("last_buy").alias("buyers"),
        count_if(col("last_buy") >= col("first_view")).alias("converted"),
    )
    return item_counts.withColumn("conversion", safe_ratio("converted", "viewers"))


def item_conversion(spark: SparkSession, tables: str) -> DataFrame:
    """Report the view-to-purchase conversion rate for each item."""
    return conversion_by_item(load_table(spark, tables, "shop_visits"))


def attribute_purchases(shop_visits: DataFrame) -> DataFrame:
    """Attribute each purchase to the buyer's latest view of the item at or before the purchase.

    Returns the view's ID and the time elapsed since it. Both are null if there is no such view.
    """
    join_keys = ["uid", "item"]
    actions = item_actions(shop_visits)
    purchases, views = (
        actions.filter(predicate).select(*join_keys, "ms", "doc_id")
        for predicate in (is_buy(), is_view())
    )
    attributed = as_of_join(purchases, views, join_keys).selectExpr(
        "doc_id", "latest.doc_id AS view_doc_id", "ms - latest.ms AS wait_ms"
    )
    incomplete = shop_visits.filter(
        is_buy() & ~all_not_null("uid", "item_id", "timestamp")
    )
    return attributed.unionByName(incomplete.select("doc_id"), allowMissingColumns=True)


def purchase_attribution(spark: SparkSession, tables: str) -> DataFrame:
    """Report the view credited with each purchase under last-touch attribution."""
    return attribute_purchases(load_table(spark, tables, "shop_visits"))


def unbought_views(cells: DataFrame) -> DataFrame:
    """Return the matrix's user-item pairs with views but no purchase, along with each item's buyer count."""
    actions = cell_actions(cells)
    purchases = actions.filter(is_buy())
    unconverted_views = actions.filter(is_view()).join(
        purchases.select("uid", "item"), ["uid", "item"], "left_anti"
    )
    buyer_counts = purchases.groupBy("item").agg(count("*").alias("item_buyers"))
    enriched = join_lookup(
        unconverted_views, buyer_counts, "item", "left", HeavyKeys(actions, "item")
    )
    return enriched.selectExpr(
        "uid", "item", "n AS views", "coalesce(item_buyers, 0) AS item_buyers"
    )


def viewed_not_bought(spark: SparkSession, tables: str) -> DataFrame:
    """Report retargeting candidates: items each user viewed but did not buy in the latest matrix snapshot."""
    return unbought_views(load_latest_cells(spark, tables))


def browsing_before_buys(
    shop_visits: DataFrame, weblogs: DataFrame, span_ms: int = DAY_MS
) -> DataFrame:
    """Return the count and latest time of the buyer's web visits in the ``span_ms`` strictly before each purchase."""
    purchases = (
        shop_visits.filter(is_buy())
        .selectExpr("uid", "timestamp - 1 AS ms", "doc_id")
        .dropna()
    )
    visits = visit_times(weblogs).dropna()
    joined = as_of_join(purchases, visits, ["uid"], span_ms - 1)
    return joined.selectExpr(
        "doc_id", "matches AS visits", "latest.ms AS last_visit_ms"
    )


def visits_before_purchase(spark: SparkSession, tables: str) -> DataFrame:
    """Report the buyer's web activity in the 24 hours before each purchase."""
    return browsing_before_buys(
        load_table(spark, tables, "shop_visits"), load_table(spark, tables, "weblogs")
    )
