"""Hourly purchase forecasts: each category's recent level multiplied by shop-wide daily and weekly seasonality."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, lit, pmod, when

from clickmill.functions.events import BUY
from clickmill.functions.text import all_not_null, json_literal, slugify
from clickmill.functions.times import HOUR_MS, time_bucket
from clickmill.models.evaluation import report_metrics
from clickmill.plans.scratch import materialize, materialize_with, new_scratch_path
from clickmill.sources.tables import load_table, write_table

WEEK_HOURS = 168
HISTORY_HOURS = 3 * WEEK_HOURS
# Pseudo-count of purchases that shrinks each seasonal factor towards 1.
SHRINKAGE = 10


def _weekly_seasonality(purchases: dict[int, int], hours: range) -> list[float]:
    """Return the product of the hour-of-day and day-of-week factors for each hour of the epoch-aligned week."""
    hourly_mean = sum(purchases.values()) / len(hours)
    seasonality = [1.0] * WEEK_HOURS
    for get_period in (lambda hour: hour % 24, lambda hour: hour // 24 % 7):
        observed, expected = Counter(), Counter()
        for hour in hours:
            observed[get_period(hour)] += purchases.get(hour, 0)
            expected[get_period(hour)] += hourly_mean
        for hour in range(WEEK_HOURS):
            seasonality[hour] *= (observed[get_period(hour)] + SHRINKAGE) / (
                expected[get_period(hour)] + SHRINKAGE
            )
    return seasonality


def forecast_week(counts: DataFrame, start_hour: int) -> DataFrame:
    """Forecast purchases per ``category`` for the 168 hours from ``start_hour``, using earlier ``actual`` counts.

    The result includes ``predicted`` and a ``baseline``, the hourly mean over the previous three weeks.
    """
    is_recent = col("hour").between(start_hour - HISTORY_HOURS, start_hour - 1)
    totals = dict(counts.filter(is_recent).groupBy("hour").sum("actual").collect())
    observed_hours = range(min(totals, default=start_hour - 1), start_hour)
    seasonality = _weekly_seasonality(totals, observed_hours)
    exposure = sum(seasonality[hour % WEEK_HOURS] for hour in observed_hours)

    by_category = counts.filter(col("hour") < start_hour).groupBy("category")
    levels = by_category.agg(
        F.sum(when(is_recent, col("actual")).otherwise(0)).alias("purchases")
    )
    category_hours = levels.withColumn(
        "hour",
        expr(f"explode(sequence({start_hour}L, {start_hour + WEEK_HOURS - 1}L))"),
    )
    factor = get(
        json_literal(seasonality, "array<double>"),
        pmod("hour", lit(WEEK_HOURS)).cast("int"),
    )
    predicted = col("purchases") * factor / exposure
    baseline = col("purchases") / HISTORY_HOURS
    return category_hours.select(
        "category", "hour", predicted.alias("predicted"), baseline.alias("baseline")
    )


def _compute_error_metrics(predictions: DataFrame) -> dict[str, float | None]:
    rmse_exprs = (
        expr(f"sqrt(avg(pow({name} - actual, 2))) AS {name}")
        for name in ("predicted", "baseline")
    )
    return predictions.agg(*rmse_exprs).first().asDict()


def forecast_sales(shop_visits: DataFrame, output: str) -> DataFrame:
    """Write next week's hourly ``forecast`` per category and return a backtest on the last week of data."""
    purchases = shop_visits.filter(col("event_type") == BUY).filter(
        all_not_null("category", "timestamp")
    )
    grouped = purchases.groupBy(
        slugify("category").alias("category"),
        time_bucket("timestamp", HOUR_MS).alias("hour"),
    )
    counts, stats = materialize_with(
        grouped.agg(count("*").alias("actual")), end=F.max("hour") + 1
    )
    end_hour = stats["end"] or 0
    hour_ts = "hour * 3600 AS hour_ts"
    write_table(
        forecast_week(counts, end_hour).selectExpr("category", hour_ts, "predicted"),
        f"{output}/forecast",
    )

    backtest = forecast_week(counts, end_hour - WEEK_HOURS).join(
        counts, ["category", "hour"], "left"
    )
    backtest = materialize(backtest.fillna(0, "actual"))
    totals = backtest.groupBy("hour").agg(
        *(F.sum(name).alias(name) for name in ("actual", "predicted", "baseline"))
    )
    report_metrics(
        counts.sparkSession,
        {
            "rmse": _compute_error_metrics(backtest),
            "rmse_of_totals": _compute_error_metrics(totals),
        },
        output,
    )
    return backtest.selectExpr("category", hour_ts, "actual", "predicted")


def category_sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return predicted and actual hourly purchases per category for the last week of data."""
    return forecast_sales(
        load_table(spark, tables_dir, "shop_visits"),
        new_scratch_path(spark, "category_sales_forecast"),
    )
