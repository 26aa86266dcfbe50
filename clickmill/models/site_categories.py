"""Predict a site's category from the other sites its users visit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    max_by,
    mode,
    struct,
)

from clickmill.models.evaluation import report_metrics
from clickmill.operators.skew import Lookup, join_lookup
from clickmill.operators.visits import domain_categories, user_domains
from clickmill.plans.scratch import materialize, materialize_with, new_scratch_path
from clickmill.sources.tables import load_table, write_table


def _is_held_out() -> Column:
    return length("domain") % 5 == 0


def predict_category_by_audience(
    audiences: DataFrame, sites: Lookup, train_labels: DataFrame
) -> DataFrame:
    """Return each site's ``predicted_category``: the one most over-represented among its users.

    Each user's vote is split across the categories of their domains in ``train_labels``. Categories are
    ranked by the Pearson residual of their votes, so that common categories don't dominate.
    """
    # Both windows (per user here, per domain below) have at most one row per category in each partition.
    counts = (
        join_lookup(audiences, train_labels, "domain")
        .groupBy("uid", "category")
        .count()
    )
    shares = counts.selectExpr(
        "uid", "category", "count / sum(count) OVER (PARTITION BY uid) AS vote"
    )
    votes = Lookup(shares, voters=F.sum("vote"))
    priors = votes.rows.groupBy("category").agg(
        (F.sum("vote") / lit(votes.figures["voters"])).alias("usual")
    )

    visitors = join_lookup(audiences, sites, "domain", "left_semi")
    vote_totals = (
        join_lookup(visitors, votes, "uid")
        .groupBy("domain", "category")
        .agg(F.sum("vote").alias("votes"))
    )
    return (
        join_lookup(vote_totals, priors, "category")
        .selectExpr("*", "usual * sum(votes) OVER (PARTITION BY domain) AS expected")
        .selectExpr("*", "(votes - expected) / sqrt(expected) AS surprise")
        .groupBy("domain")
        .agg(
            max_by("category", struct("surprise", "category")).alias(
                "predicted_category"
            )
        )
    )


def predict_categories(
    log: DataFrame, domain_cats: DataFrame, output: str, min_users: int = 20
) -> DataFrame:
    """Predict a category for each domain with at least ``min_users`` users, alongside its known category if unique.

    The labels of about a fifth of the domains, selected by name length, are held out for evaluation.
    Predictions for domains missing from the lookup table are written to ``<output>/suggestions``.
    """
    audiences = materialize(user_domains(log))
    labels = materialize(domain_categories(domain_cats))
    train_labels = labels.filter(~_is_held_out()).select("domain", "category")
    sites = Lookup(
        audiences.groupBy("domain")
        .agg(count("*").alias("users"))
        .filter(col("users") >= min_users)
    )
    fallback_category = train_labels.agg(mode("category", deterministic=True)).first()[
        0
    ]
    unique_category = expr("IF(count(*) = 1, min(category), NULL) AS known_category")
    known_domains = labels.groupBy("domain").agg(
        unique_category, lit(True).alias("listed")
    )

    preds = (
        sites.rows.join(known_domains, "domain", "left")
        .join(
            predict_category_by_audience(audiences, sites, train_labels),
            "domain",
            "left",
        )
        .withColumn("held_out", _is_held_out())
        .withColumn(
            "predicted_category", coalesce("predicted_category", lit(fallback_category))
        )
    )
    is_correct = expr("IF(held_out, int(predicted_category = known_category), NULL)")
    preds, metrics = materialize_with(
        preds, tested=count(is_correct), accuracy=avg(is_correct)
    )
    write_table(
        preds.filter("listed IS NULL").select("domain", "predicted_category", "users"),
        f"{output}/suggestions",
    )
    report_metrics(log.sparkSession, metrics, output)
    return preds.select("domain", "known_category", "held_out", "predicted_category")


def domain_category_model(spark: SparkSession, tables: str) -> DataFrame:
    """Predict a category for every site with at least 20 users."""
    log = load_table(spark, tables, "visit_log")
    domain_cats = load_table(spark, tables, "domain_cats")
    return predict_categories(
        log, domain_cats, new_scratch_path(spark, "domain_category_model")
    )
