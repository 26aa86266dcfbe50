"""Web traffic reports: sessions, bot detection, and the traffic and reach of domains and URLs."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    expr,
    hll_sketch_estimate,
    isnotnull,
    lead,
    least,
    lit,
    spark_partition_id,
    unix_date,
    when,
)

from clickmill.functions.measures import total, user_sketch
from clickmill.functions.text import json_literal
from clickmill.functions.times import MINUTE_MS, utc_day
from clickmill.operators.ranking import top_by_score
from clickmill.operators.sessions import SESSION_GAP_MS, browsing_sessions
from clickmill.operators.skew import HeavyKeys, join_lookup
from clickmill.operators.timeline import with_time_slices
from clickmill.operators.visits import (
    cohort_listings,
    filter_identified,
    timed_visits,
    with_domain,
)
from clickmill.plans.scratch import materialize, materialize_with
from clickmill.sources.tables import load_table

# For a frequent-items sketch with m counters, count errors and omitted counts are below this factor * rows / m.
SKETCH_ERROR_FACTOR = 6
# Per-partition sketches are merged in this many groups, so that no single task merges them all.
SKETCH_GROUPS = 256


def sessions_of(log: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessionize a raw visit log."""
    return browsing_sessions(
        with_domain(timed_visits(filter_identified(log))),
        HeavyKeys(filter_identified(log), "uid"),
        gap_ms,
    )


def web_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Report each session's length, domains and entry domain, using a 30-minute inactivity timeout."""
    return sessions_of(load_table(spark, tables, "visit_log"))


def fast_visitors(
    log: DataFrame, visits: int = 20, within_ms: int = MINUTE_MS
) -> DataFrame:
    """Find users with at least ``visits`` visits in a ``within_ms`` sliding window, with their peak and log share."""
    log = filter_identified(log)
    window = Window.partitionBy("uid", "slice").orderBy("ms")
    running_count = F.sum("copies").over(
        window.rangeBetween(Window.unboundedPreceding, 0)
    )
    expired_count = F.sum("copies").over(
        window.rangeBetween(Window.unboundedPreceding, -within_ms)
    )
    user_stats = (
        with_time_slices(
            timed_visits(log).drop("url"), HeavyKeys(log, "uid"), within_ms
        )
        .withColumn("recent", running_count - coalesce(expired_count, lit(0)))
        .filter("NOT is_context")
        .groupBy("uid")
        .agg(
            expr("max(struct(recent, -ms AS earliness)) AS peak"),
            F.sum("copies").alias("visits"),
        )
    )
    user_stats, metrics = materialize_with(user_stats, log_visits=total("visits"))
    return user_stats.filter(col("peak.recent") >= visits).selectExpr(
        "uid",
        "peak.recent AS peak_visits",
        "-peak.earliness AS peak_end_ms",
        "visits",
        f"visits / {metrics['log_visits']}L AS log_share",
    )


def robot_suspects(spark: SparkSession, tables: str) -> DataFrame:
    """Report suspected bots (20 or more visits within 60 seconds), which would distort scores and features."""
    return fast_visitors(load_table(spark, tables, "visit_log"))


def daily_series(
    log: DataFrame, sites: int = 1000, trailing_days: int = 7
) -> DataFrame:
    """Compute visits and rolling distinct users for the most visited domains on each day in the log."""
    grouped = with_domain(timed_visits(log)).groupBy(
        "domain", "uid", utc_day("ms").alias("day")
    )
    # The collected days are bounded by the date range, and the broadcast domains by ``sites``.
    daily, metrics = materialize_with(
        grouped.agg(count("*").alias("visits")), days=collect_set(unix_date("day"))
    )
    totals = daily.groupBy("domain").agg(F.sum("visits").alias("visits"))
    top_domains = materialize(
        top_by_score(totals, "visits", "domain", sites).select("domain")
    )

    # Carry each active day forward over the rolling window, stopping at the user's next one to avoid double counting.
    next_active_day = lead("day").over(
        Window.partitionBy("domain", "uid").orderBy("day")
    )
    counts = (
        daily.join(broadcast(top_domains), "domain", "left_semi")
        .withColumn(
            "covered", least(datediff(next_active_day, "day"), lit(trailing_days))
        )
        .selectExpr("*", "explode(sequence(0, covered - 1)) AS ahead")
        .groupBy("domain", date_add("day", "ahead").alias("day"))
        .agg(
            expr("sum(IF(ahead = 0, visits, 0)) AS visits"),
            count("uid").alias(f"users_{trailing_days}d"),
        )
    )
    date_spine = top_domains.withColumn(
        "day", explode(json_literal(list(metrics["days"]), "array<int>"))
    )
    return (
        date_spine.withColumn("day", date_from_unix_date("day"))
        .join(counts, ["domain", "day"], "left")
        .fillna(0)
    )


def domain_daily_series(spark: SparkSession, tables: str) -> DataFrame:
    """Report a zero-filled daily series of visits and rolling 7-day users for the top 1000 domains."""
    return daily_series(load_table(spark, tables, "visit_log"))


def estimate_reach(log: DataFrame, cohort_lists: DataFrame) -> DataFrame:
    """Compute exact ``visits`` and HyperLogLog estimates of distinct ``users`` and ``cohort_users`` per domain."""
    log = filter_identified(log)
    visits = join_lookup(
        with_domain(log),
        cohort_listings(cohort_lists),
        "uid",
        "left",
        HeavyKeys(log, "uid"),
    )
    return visits.groupBy("domain").agg(
        count("*").alias("visits"),
        hll_sketch_estimate(user_sketch("uid")).alias("users"),
        hll_sketch_estimate(user_sketch(when(isnotnull("listings"), col("uid")))).alias(
            "cohort_users"
        ),
    )


def domain_reach_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Report each domain's approximate total and cohort reach, using fixed memory per domain."""
    return estimate_reach(
        load_table(spark, tables, "visit_log"),
        load_table(spark, tables, "cohort_lists"),
    )


def frequent_urls(log: DataFrame, share: float = 0.001) -> DataFrame:
    """Find heavy-hitter URLs in one pass: all with at least ``share`` of visits, and none below ``share / 2``.

    Builds a frequent-items sketch per group of partitions and sums the retained counts. The sketches
    are sized so that the error in each sum is less than ``share / 4`` of all visits.
    """
    num_counters = math.ceil(SKETCH_ERROR_FACTOR / (share / 4))
    visits = log.filter("url IS NOT NULL").select(
        "url", (spark_partition_id() % SKETCH_GROUPS).alias("group")
    )
    top_urls = expr(f"approx_top_k(url, {num_counters}, {num_counters}) AS leaders")
    groups = visits.groupBy("group").agg(top_urls, count("*").alias("visits"))
    groups, metrics = materialize_with(groups, visits=total("visits"))
    counts = (
        groups.selectExpr("inline(leaders) AS (url, visits)")
        .groupBy("url")
        .agg(F.sum("visits").alias("visits"))
    )
    heavy_hitters = counts.filter(col("visits") >= metrics["visits"] * share * 3 / 4)
    return heavy_hitters.withColumn(
        "total_visits", lit(metrics["visits"]).cast("bigint")
    )


def frequent_urls_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Report the URLs that receive at least 0.1% of all visits, with their estimated counts."""
    return frequent_urls(load_table(spark, tables, "visit_log"))
