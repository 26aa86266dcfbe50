"""Purchase propensity model: predicts which shoppers will buy within a given horizon."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from clickmill.functions.events import is_buy
from clickmill.functions.text import all_not_null
from clickmill.functions.times import DAY_MS, WEEK_MS
from clickmill.models.classifiers import UserClassifier
from clickmill.models.evaluation import evaluate_ranking, report_metrics
from clickmill.plans.scratch import materialize, new_scratch_path
from clickmill.plans.shaping import run_concurrently
from clickmill.sources.tables import load_table


def build_shopper_features(
    events: DataFrame, cutoff_ms: int, horizon_ms: int = WEEK_MS
) -> DataFrame:
    """Build a ``history`` feature map per user seen before the cutoff, and flag who ``bought`` at or after it."""
    events_with_age = events.select(
        "uid", is_buy().alias("buy"), (cutoff_ms - col("timestamp")).alias("age")
    )
    history_expr = f"""map(
        'events', count_if(age > 0),
        'buys', count_if(age > 0 AND buy),
        'recent_events', count_if(age BETWEEN 1 AND {horizon_ms}),
        'recent_buys', count_if(age BETWEEN 1 AND {horizon_ms} AND buy),
        'idle_days', min(age) FILTER (WHERE age > 0) / {DAY_MS}
    ) AS history"""
    users = events_with_age.groupBy("uid").agg(
        expr(history_expr), expr("bool_or(age <= 0 AND buy) AS bought")
    )
    return users.filter("history['events'] > 0")


def history_to_signals(shopper_features: DataFrame) -> DataFrame:
    """Explode the ``history`` map from ``build_shopper_features`` into signal rows for the classifier."""
    return shopper_features.select("uid", explode("history").alias("signal", "n"))


def predict_purchases(
    shop_visits: DataFrame, output: str, horizon_ms: int = WEEK_MS
) -> DataFrame:
    """Return ``p_buy`` and the ``bought`` label for the last ``horizon_ms``, predicting from earlier events only.

    The model is trained on the preceding horizon, for which the labels are already known.
    """
    spark = shop_visits.sparkSession
    events = shop_visits.filter(all_not_null("uid", "timestamp"))
    cutoff = (events.agg(F.max("timestamp")).first()[0] or 0) - horizon_ms
    train_df, test_df = run_concurrently(
        spark,
        lambda: materialize(
            build_shopper_features(
                events.filter(col("timestamp") < cutoff),
                cutoff - horizon_ms,
                horizon_ms,
            )
        ),
        lambda: materialize(build_shopper_features(events, cutoff, horizon_ms)),
    )
    labels = train_df.selectExpr("uid", "IF(bought, 'buys', 'abstains') AS label")
    model = UserClassifier.fit(
        history_to_signals(train_df), labels, ["abstains", "buys"], scaling="log"
    )
    scored = model.predict(history_to_signals(test_df)).join(test_df, "uid")
    scored = scored.selectExpr("uid", "bought", "probabilities[1] AS p_buy")
    scored, _ = run_concurrently(
        spark, lambda: materialize(scored), lambda: model.save(f"{output}/model")
    )
    report_metrics(
        spark,
        {"horizon_ms": horizon_ms, **evaluate_ranking(scored, "p_buy", col("bought"))},
        output,
    )
    return scored


def purchase_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each shopper's predicted purchase probability and actual outcome for the last seven days."""
    return predict_purchases(
        load_table(spark, tables_dir, "shop_visits"),
        new_scratch_path(spark, "purchase_propensity_model"),
    )
