"""Customer reports: RFM scores, cohort retention, unique visitors and data source coverage."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    expr,
    first,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    size,
    trunc,
)

from clickmill.functions.events import is_buy
from clickmill.functions.measures import total, user_sketch
from clickmill.functions.text import all_not_null, slugify
from clickmill.functions.times import utc_day, utc_week
from clickmill.operators.ranking import order_statistics
from clickmill.plans.scratch import materialize_with, new_scratch_path
from clickmill.sources.snapshots import load_latest_cells
from clickmill.sources.tables import load_table, write_table

SCORED_MEASURES = {
    "recency_score": "last_ms",
    "frequency_score": "purchases",
    "money_score": "revenue",
}


def score_buyers(shop_visits: DataFrame, levels: int = 5) -> DataFrame:
    """Compute each buyer's last purchase time, purchase count and revenue, and score each from 1 to ``levels``.

    A score is 1 + floor(levels * fraction of buyers with a smaller value). This is equivalent to comparing
    the value with a few exact quantile boundaries, which avoids ranking every buyer.
    """
    buyers = (
        shop_visits.filter(is_buy() & all_not_null("uid", "timestamp"))
        .groupBy("uid")
        .agg(
            F.max("timestamp").alias("last_ms"),
            count("*").alias("purchases"),
            total("item_price").alias("revenue"),
        )
    )
    buyers, stats = materialize_with(buyers, count=count("*"))
    num_buyers = stats["count"]
    ranks = [(num_buyers * level + levels - 1) // levels for level in range(1, levels)]
    cutoffs = (
        order_statistics(buyers, list(SCORED_MEASURES.values()), ranks, num_buyers)
        if num_buyers and ranks
        else {}
    )
    scores = {
        score: expr(
            " + ".join(
                [
                    "1",
                    *(
                        f"int({measure} > {cutoff}L)"
                        for cutoff in cutoffs.get(measure, [])
                    ),
                ]
            )
        )
        for score, measure in SCORED_MEASURES.items()
    }
    return buyers.withColumns(scores)


def buyer_value_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Report each buyer's recency, frequency and monetary (RFM) scores from 1 to 5."""
    return score_buyers(load_table(spark, tables, "shop_visits"))


def retention_by_week(shop_visits: DataFrame) -> DataFrame:
    """Compute active users and retention rate by first-week cohort and number of weeks elapsed."""
    events = shop_visits.filter(all_not_null("uid", "timestamp"))
    # The number of calendar weeks bounds both this collected set and the window partitions below.
    user_weeks = events.groupBy("uid").agg(
        collect_set(utc_week("timestamp")).alias("weeks")
    )
    activity = user_weeks.selectExpr(
        "array_min(weeks) AS first_week", "explode(weeks) AS week"
    )
    by_cohort_week = activity.groupBy(
        "first_week", expr("int(datediff(week, first_week) div 7) AS weeks_later")
    )
    cohort_size = first("users").over(
        Window.partitionBy("first_week").orderBy("weeks_later")
    )
    return by_cohort_week.agg(count("*").alias("users")).withColumn(
        "retention", col("users") / cohort_size
    )


def weekly_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Report retention for each weekly cohort of new shoppers."""
    return retention_by_week(load_table(spark, tables, "shop_visits"))


def source_coverage(
    clients: DataFrame, shop_visits: DataFrame, weblogs: DataFrame, cells: DataFrame
) -> DataFrame:
    """Count users by the combination of the four data sources they appear in."""
    nonempty_weblogs = weblogs.filter(size("visits.timestamp") > 0)
    sources = {
        "is_client": clients,
        "in_shop": shop_visits,
        "in_weblogs": nonempty_weblogs,
        "in_matrix": cells,
    }
    tagged_dfs = (
        df.select("uid", lit(flag).alias("source")) for flag, df in sources.items()
    )
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .filter("uid IS NOT NULL")
        .groupBy("uid")
        .agg(*(bool_or(col("source") == flag).alias(flag) for flag in sources))
        .groupBy(*sources)
        .agg(count("*").alias("users"))
    )


def user_source_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Report user coverage across data sources, showing which groups the data mart and feature table exclude."""
    source_dfs = (
        load_table(spark, tables, name)
        for name in ("client_profiles", "shop_visits", "weblogs")
    )
    return source_coverage(*source_dfs, load_latest_cells(spark, tables))


def daily_visitor_summaries(shop_visits: DataFrame) -> DataFrame:
    """Compute the event count and a fixed-size HyperLogLog sketch of users per day and category."""
    events = shop_visits.filter(all_not_null("uid", "category", "timestamp"))
    by_day = events.groupBy(
        utc_day("timestamp").alias("day"), slugify("category").alias("category")
    )
    return by_day.agg(count("*").alias("events"), user_sketch("uid").alias("sketch"))


def weekly_visitors(summaries: DataFrame) -> DataFrame:
    """Roll up daily summaries by week and category. Rows with a null category hold the weekly totals."""
    weekly = summaries.withColumn("week", trunc("day", "week"))
    return weekly.groupingSets(
        [["week", "category"], ["week"]], "week", "category"
    ).agg(
        F.sum("events").alias("events"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("users"),
    )


def visitor_summary_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Report weekly event counts and approximate distinct visitors using only persisted daily summaries."""
    summaries = daily_visitor_summaries(load_table(spark, tables, "shop_visits"))
    return weekly_visitors(
        write_table(summaries, new_scratch_path(spark, "visitor_summaries"))
    )
