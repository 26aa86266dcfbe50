"""Measure drift in browsing features between the training data (baseline) and the scoring data (current)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    posexplode,
)

from clickmill.functions.text import parse_truncated_integer
from clickmill.functions.times import WEEKDAYS, utc_hour, weekday_name
from clickmill.functions.urls import host_domain
from clickmill.jobs.features import VECTOR_WIDTH, build_vocabulary, with_host_domain
from clickmill.operators.ranking import with_position
from clickmill.operators.visits import flatten_visits, filter_identified
from clickmill.plans.scratch import materialize, materialize_with
from clickmill.sources.tables import empty_table, load_table

DRIFT_SCHEMA = (
    "kind string, name string, old_mean double, new_mean double, distance double"
)
TIME_FEATURES = {"weekday": WEEKDAYS, "hour": [str(hour) for hour in range(24)]}

# Number of feature counts packed into each shuffled row, since a user ID takes far more bytes than a count.
# Larger blocks would be mostly zeros and waste task memory.
FEATURES_PER_BLOCK = 8
# Index of the synthetic ``user`` feature, directly after the hours. Every visit emits it so users can be counted.
USER_POSITION = len(TIME_FEATURES["hour"])


def _build_feature_index(baseline: DataFrame, width: int) -> DataFrame:
    """Return each feature's ``kind``, ``name`` and ``position``.

    The order is hours, user, weekdays, then domains by descending visit count.
    """
    vocabulary = build_vocabulary(with_host_domain(baseline), width)
    single_row = baseline.sparkSession.range(0, 1, 1, 1)
    features = vocabulary.selectExpr(
        "'domain' AS kind", "-visits AS place", "domain AS name"
    )
    for kind, names in {**TIME_FEATURES, "user": [""]}.items():
        features = features.union(
            single_row.select(lit(kind), posexplode(lit(list(names))))
        )
    # At most ``width`` domains plus 32 other features: small enough for a single task and for broadcasting.
    ordered = features.coalesce(1).sortWithinPartitions(
        col("kind") == "domain", "kind", "place", "name"
    )
    return with_position(ordered.drop("place"))


def _feature_counts(visits: DataFrame, features: DataFrame) -> DataFrame:
    """Count ``visits`` per dataset (``is_old``), user and indexed feature, omitting zero counts."""
    domains = broadcast(features.filter("kind = 'domain'"))
    visits = visits.withColumn("name", host_domain("url")).join(domains, "name", "left")
    weekday_position = USER_POSITION + array_position(
        lit(list(WEEKDAYS)), weekday_name("ms")
    )
    positions = array(utc_hour("ms"), lit(USER_POSITION), weekday_position, "position")
    exploded = visits.select(
        "is_old", "uid", explode(positions).alias("position")
    ).filter("position IS NOT NULL")

    slot = col("position") % FEATURES_PER_BLOCK
    by_block = exploded.groupBy(
        "is_old", "uid", (col("position") - slot).alias("start")
    )
    blocks = by_block.agg(
        array(*(count_if(slot == i) for i in range(FEATURES_PER_BLOCK))).alias("counts")
    )
    counts = blocks.selectExpr(
        "is_old", "start", "posexplode(counts) AS (slot, visits)"
    ).filter("visits > 0")
    named_counts = counts.join(broadcast(features), expr("position = start + slot"))
    return named_counts.select("is_old", "kind", "name", "visits")


def measure_drift(
    weblogs: DataFrame, log: DataFrame, width: int = VECTOR_WIDTH
) -> DataFrame:
    """Compare each feature's distribution between baseline (``weblogs``) and current (``log``) users.

    Returns both means and the Kolmogorov-Smirnov ``distance``. The fraction of users at or above a given count
    depends only on nonzero counts, so the data stays sparse and users are never cross joined with features.
    """
    spark = log.sparkSession
    baseline = flatten_visits(weblogs).withColumn("is_old", lit(True))
    current = filter_identified(log).select(
        "uid",
        parse_truncated_integer("ts").alias("ms"),
        "url",
        lit(False).alias("is_old"),
    )
    features = _build_feature_index(baseline, width)
    is_user = "kind = 'user'"
    counts, user_counts = materialize_with(
        _feature_counts(filter_identified(baseline).unionByName(current), features),
        old=expr(f"count_if({is_user} AND is_old)"),
        new=expr(f"count_if({is_user} AND NOT is_old)"),
    )
    if not all(user_counts.values()):
        return empty_table(spark, DRIFT_SCHEMA)

    all_feature_counts = counts.unionByName(
        features.drop("position"), allowMissingColumns=True
    )
    by_count = all_feature_counts.filter(f"NOT {is_user}").groupBy(
        "kind", "name", "visits"
    )
    histograms = by_count.agg(
        count_if("is_old").alias("old"), count_if(~col("is_old")).alias("new")
    )

    descending_window = Window.partitionBy("kind", "name").orderBy(desc("visits"))
    baseline_ccdf, current_ccdf = (
        F.sum(dataset).over(descending_window) / user_counts[dataset]
        for dataset in ("old", "new")
    )
    means = (
        expr(
            f"nvl(sum(visits * {dataset}), 0) / {user_counts[dataset]} AS {dataset}_mean"
        )
        for dataset in ("old", "new")
    )
    gaps = histograms.withColumn("gap", F.abs(baseline_ccdf - current_ccdf))
    return gaps.groupBy("kind", "name").agg(*means, F.max("gap").alias("distance"))


def feature_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Report the drift of each browsing feature in ``visit_log`` relative to the ``weblogs`` baseline."""
    return measure_drift(
        *(
            load_table(spark, tables, name, spread=True)
            for name in ("weblogs", "visit_log")
        )
    )
