"""Audience models that predict gender, age band and cohort similarity from user behaviour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat,
    count,
    element_at,
    explode,
    expr,
    get,
    lit,
    regexp_replace,
    size,
)

from clickmill.functions.measures import AGE_BAND_RANGES, OLDEST_AGE_BAND, age_band
from clickmill.functions.times import daypart
from clickmill.functions.urls import lowercase_domain
from clickmill.models.classifiers import UserClassifier
from clickmill.models.evaluation import is_held_out, evaluate_ranking, report_metrics
from clickmill.operators.events import cell_actions
from clickmill.operators.skew import join_lookup
from clickmill.operators.visits import (
    cohort_listings,
    flatten_visits,
    filter_identified,
)
from clickmill.plans.scratch import materialize, new_scratch_path
from clickmill.plans.shaping import run_concurrently
from clickmill.sources.snapshots import load_latest_cells
from clickmill.sources.tables import load_table

GENDERS = ["F", "M"]
BANDS = [*AGE_BAND_RANGES, OLDEST_AGE_BAND]


def build_behaviour_signals(weblogs: DataFrame, cells: DataFrame) -> DataFrame:
    """Count each browsing user's visits by domain and daypart, and their user-item matrix actions by category.

    An item's category is its name without the numeric suffix, which is far less sparse than the item itself.
    """
    visit_signals = array(
        concat(lit("site:"), lowercase_domain("url")),
        concat(lit("time:"), daypart("ms")),
    )
    web_signals = flatten_visits(filter_identified(weblogs)).select(
        "uid", explode(visit_signals).alias("signal"), lit(1).alias("n")
    )
    category_signal = concat(lit("shop:"), regexp_replace("item", "_[0-9]+$", ""))
    shop_signals = cell_actions(cells).select(
        "uid", category_signal.alias("signal"), "n"
    )
    browsing_users = (
        weblogs.filter(size("visits.timestamp") > 0).select("uid").distinct()
    )
    signals = web_signals.unionByName(
        join_lookup(shop_signals, browsing_users, "uid", "left_semi")
    )
    return signals.groupBy("uid", "signal").agg(F.sum("n").alias("n"))


def build_site_signals(log: DataFrame) -> DataFrame:
    """Count visits per identified user and domain. Visits without a valid URL get a null signal."""
    return (
        filter_identified(log)
        .groupBy("uid", lowercase_domain("url").alias("signal"))
        .agg(count("*").alias("n"))
    )


def select_gender_labels(clients: DataFrame) -> DataFrame:
    """Return labels for the clients whose gender is exactly ``F`` or ``M``."""
    return clients.filter(col("gender").isin(GENDERS)).selectExpr(
        "uid", "gender AS label"
    )


def _train_and_score(
    signals: DataFrame, labels: DataFrame, classes: list[str], output: str
) -> DataFrame:
    """Train on labelled users outside the holdout set, save the model, and score all users."""
    spark = signals.sparkSession
    model = UserClassifier.fit(signals, labels.filter(~is_held_out()), classes)
    scored = (
        model.predict(signals).join(labels, "uid", "left").select("*", is_held_out())
    )
    return run_concurrently(
        spark, lambda: materialize(scored), lambda: model.save(f"{output}/model")
    )[0]


def predict_gender(
    weblogs: DataFrame, cells: DataFrame, clients: DataFrame, output: str
) -> DataFrame:
    """Return ``p_male`` and the predicted gender for every user with a browsing history."""
    scored = _train_and_score(
        materialize(build_behaviour_signals(weblogs, cells)),
        select_gender_labels(clients),
        GENDERS,
        output,
    )
    scored = scored.withColumn("p_male", get("probabilities", GENDERS.index("M")))
    holdout = scored.filter("held_out AND label IS NOT NULL")
    report_metrics(
        scored.sparkSession,
        evaluate_ranking(holdout, "p_male", col("label") == "M"),
        output,
    )
    return scored.selectExpr(
        "uid", "held_out", "p_male", "IF(p_male >= 0.5, 'M', 'F') AS predicted_gender"
    )


def predict_age_band(
    weblogs: DataFrame, cells: DataFrame, clients: DataFrame, output: str
) -> DataFrame:
    """Return the most likely adult age band and its probability for every user with a browsing history."""
    labels = clients.select("uid", age_band("age", minors=None).alias("label")).dropna()
    scored = _train_and_score(
        materialize(build_behaviour_signals(weblogs, cells)), labels, BANDS, output
    )
    predicted_band = element_at(
        lit(BANDS), expr("int(array_position(probabilities, confidence))")
    )
    scored = scored.withColumn("confidence", array_max("probabilities")).withColumn(
        "predicted_band", predicted_band
    )
    report_metrics(scored.sparkSession, _evaluate_age_bands(scored), output)
    return scored.select("uid", "held_out", "predicted_band", "confidence")


def _evaluate_age_bands(scored: DataFrame) -> dict:
    """Compute accuracy, majority-class baseline accuracy and the confusion matrix on the holdout set."""
    counts = (
        scored.filter("label IS NOT NULL")
        .groupBy("held_out", "label", "predicted_band")
        .count()
        .collect()
    )
    confusion = {band: dict.fromkeys(BANDS, 0) for band in BANDS}
    train_counts = dict.fromkeys(BANDS, 0)
    for held_out, actual, predicted, user_count in counts:
        if held_out:
            confusion[actual][predicted] = user_count
        else:
            train_counts[actual] += user_count
    test_count = sum(sum(row.values()) for row in confusion.values())
    return {
        "tested": test_count,
        "accuracy": (
            sum(confusion[band][band] for band in BANDS) / test_count
            if test_count
            else None
        ),
        "guessing_accuracy": (
            sum(confusion[max(BANDS, key=train_counts.get)].values()) / test_count
            if test_count
            else None
        ),
        "users_by_true_and_predicted_band": confusion,
    }


def _load_profile_tables(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    weblogs = load_table(spark, tables_dir, "weblogs", spread=True)
    return (
        weblogs,
        load_latest_cells(spark, tables_dir),
        load_table(spark, tables_dir, "client_profiles"),
    )


def gender_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the gender of every browsing user, including non-clients."""
    return predict_gender(
        *_load_profile_tables(spark, tables_dir),
        new_scratch_path(spark, "gender_model"),
    )


def age_band_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the age band of every browsing user, including non-clients."""
    return predict_age_band(
        *_load_profile_tables(spark, tables_dir),
        new_scratch_path(spark, "age_band_model"),
    )


def score_lookalikes(log: DataFrame, cohort_lists: DataFrame, output: str) -> DataFrame:
    """Estimate each identified user's probability of cohort membership from their browsing history."""
    signals = materialize(build_site_signals(log))
    user_listings = (
        signals.select("uid")
        .distinct()
        .join(cohort_listings(cohort_lists), "uid", "left")
    )
    labels = materialize(
        user_listings.selectExpr(
            "uid", "IF(listings IS NULL, 'other', 'member') AS label"
        )
    )
    scored = _train_and_score(signals, labels, ["other", "member"], output)
    scored = scored.selectExpr(
        "uid", "label = 'member' AS in_cohort", "held_out", "probabilities[1] AS score"
    )
    report_metrics(
        log.sparkSession,
        evaluate_ranking(scored.filter("held_out"), "score", col("in_cohort")),
        output,
    )
    return scored


def cohort_lookalike_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each user's browsing similarity to the cohort, for audience expansion."""
    log = load_table(spark, tables_dir, "visit_log")
    cohort_lists = load_table(spark, tables_dir, "cohort_lists")
    return score_lookalikes(
        log, cohort_lists, new_scratch_path(spark, "cohort_lookalike_model")
    )
