"""Shop sales reports by category, customer segment and price."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    percentile_approx,
    when,
)

from clickmill.functions.events import is_buy, is_view, is_view_or_buy
from clickmill.functions.measures import age_band, total
from clickmill.functions.text import all_not_null, slugify, parse_truncated_integer
from clickmill.functions.times import utc_week
from clickmill.operators.ranking import top_per_group
from clickmill.sources.tables import load_table

UNKNOWN = "unknown"
PRICE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 2000


def sales_by_day_and_category(archived: DataFrame) -> DataFrame:
    """Roll up views, buys, revenue and distinct buyers by date and category.

    A null category marks a daily subtotal, and a null date marks the grand total.
    """
    events = archived.filter(is_view_or_buy() & isnotnull("date")).withColumns(
        {
            "category": coalesce(slugify("category"), lit(UNKNOWN)),
            "paid": when(is_buy(), parse_truncated_integer("item_price")),
            "buyer": when(is_buy(), col("uid")),
        }
    )
    return events.rollup("date", "category").agg(
        count_if(is_view()).alias("views"),
        count_if(is_buy()).alias("buys"),
        total("paid").alias("revenue"),
        count_distinct("buyer").alias("buyers"),
    )


def daily_category_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Report sales per day and category from the event archive, with daily and grand totals."""
    return sales_by_day_and_category(load_table(spark, tables, "event_archive"))


def sales_cube(shop_visits: DataFrame, clients: DataFrame) -> DataFrame:
    """Build a cube of client purchases by gender, age band and category; rolled-up dimensions are null."""
    dimensions = ["gender", "age_cat", "category"]
    by_buyer = shop_visits.filter(is_buy()).groupBy(
        "uid", slugify("category").alias("category")
    )
    buyer_totals = by_buyer.agg(
        count("*").alias("purchases"), total("item_price").alias("revenue")
    )
    enriched = (
        buyer_totals.join(clients, "uid")
        .withColumn("age_cat", age_band("age"))
        .fillna(UNKNOWN, dimensions)
    )
    return enriched.cube(*dimensions).agg(
        F.sum("purchases").alias("purchases"),
        count_distinct("uid").alias("buyers"),
        F.sum("revenue").alias("revenue"),
    )


def segment_sales_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Report purchases, buyers and revenue by gender, age band and category, with all subtotals."""
    return sales_cube(
        load_table(spark, tables, "shop_visits"),
        load_table(spark, tables, "client_profiles"),
    )


def weekly_best_sellers(shop_visits: DataFrame, places: int = 5) -> DataFrame:
    """Return the top items by revenue for each week and category."""
    sales = (
        shop_visits.filter(is_buy() & all_not_null("category", "item_id", "timestamp"))
        .groupBy(
            utc_week("timestamp").alias("week"),
            slugify("category").alias("category"),
            slugify("item_id").alias("item"),
        )
        .agg(total("item_price").alias("revenue"), count("*").alias("purchases"))
    )
    top_items = top_per_group(sales, ["week", "category"], "revenue", "item", places)
    return top_items.select("week", "category", "place", "item", "revenue", "purchases")


def top_items_per_category(spark: SparkSession, tables: str) -> DataFrame:
    """Report the top 5 items by revenue for each week and category."""
    return weekly_best_sellers(load_table(spark, tables, "shop_visits"))


def price_quantiles(
    shop_visits: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Compute purchase counts and price percentiles per category, using mergeable sketches to avoid a sort."""
    buys = shop_visits.filter(is_buy() & all_not_null("category", "item_price"))
    quantiles = percentile_approx(
        "item_price", list(PRICE_QUANTILES.values()), accuracy
    )
    return buys.groupBy(slugify("category").alias("category")).agg(
        count("*").alias("purchases"),
        *(quantiles[i].alias(name) for i, name in enumerate(PRICE_QUANTILES))
    )


def price_quantiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Report the approximate median, 90th and 99th percentile purchase price per category."""
    return price_quantiles(load_table(spark, tables, "shop_visits"))
