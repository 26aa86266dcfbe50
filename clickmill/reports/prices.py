"""Item price history inferred from shop events."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lag, last, lead, when

from clickmill.functions.events import is_buy, is_view, is_view_or_buy
from clickmill.functions.text import all_not_null, slugify
from clickmill.functions.times import utc_day
from clickmill.operators.skew import join_lookup
from clickmill.plans.scratch import materialize, new_scratch_path
from clickmill.sources.tables import load_table, write_table


def price_periods(shop_visits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each item's ``list_price``, with ``purchases`` per period.

    The daily list price is the most viewed price, with ties going to the highest. It is forward-filled
    over days without views. ``discounted`` counts purchases below the list price. ``valid_to`` is
    exclusive, and null for the current price.
    """
    events = shop_visits.filter(is_view_or_buy()).filter(
        all_not_null("item_id", "item_price", "timestamp")
    )
    by_price = events.groupBy(
        slugify("item_id").alias("item"),
        utc_day("timestamp").alias("day"),
        "item_price",
    )
    counts = by_price.agg(
        count_if(is_view()).alias("views"), count_if(is_buy()).alias("buys")
    )
    counts = materialize(counts.filter("day IS NOT NULL"))

    # The window runs over one row per item and day, so popular items don't cause skew.
    modal_price = expr(
        "max_by(item_price, struct(views, item_price)) FILTER (WHERE views > 0) AS shown"
    )
    item_window = Window.partitionBy("item").orderBy("day")
    price_changed = ~col("list_price").eqNullSafe(lag("list_price").over(item_window))
    daily_prices = (
        counts.groupBy("item", "day")
        .agg(modal_price)
        .withColumn("list_price", last("shown", ignorenulls=True).over(item_window))
        .withColumn("changed", price_changed)
        .withColumn(
            "valid_from", F.max(when(col("changed"), col("day"))).over(item_window)
        )
        .filter("valid_from IS NOT NULL")
    )
    by_period = join_lookup(counts, daily_prices, ["item", "day"]).groupBy(
        "item", "valid_from", "list_price"
    )
    discounted = expr("sum(IF(item_price < list_price, buys, 0)) AS discounted")
    sales = by_period.agg(F.sum("buys").alias("purchases"), discounted)
    valid_to = lead("valid_from").over(Window.partitionBy("item").orderBy("valid_from"))
    return sales.select(
        "item",
        "valid_from",
        valid_to.alias("valid_to"),
        "list_price",
        "purchases",
        "discounted",
    )


def item_price_history(spark: SparkSession, tables: str) -> DataFrame:
    """Write every item's list price history to a scratch table and return it."""
    history = price_periods(load_table(spark, tables, "shop_visits"))
    return write_table(history, new_scratch_path(spark, "item_price_history"))
