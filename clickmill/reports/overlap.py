"""Jaccard similarity reports for items, domains and users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from clickmill.functions.measures import jaccard
from clickmill.operators.cooccurrence import shared_users
from clickmill.operators.events import cell_actions
from clickmill.operators.neighbours import nearest_by_audience
from clickmill.operators.ranking import top_by_score
from clickmill.operators.similarity import similar_sets
from clickmill.operators.visits import user_domains, visit_urls
from clickmill.plans.scratch import materialize
from clickmill.sources.snapshots import load_latest_cells
from clickmill.sources.tables import load_table


def nearest_items(cells: DataFrame, places: int = 10) -> DataFrame:
    """Return each matrix item's nearest neighbours by Jaccard similarity of their user sets."""
    nearest = nearest_by_audience(
        cell_actions(cells).selectExpr("uid", "item AS name").distinct(), places
    )
    return nearest.selectExpr(
        "name AS item", "place", "other_name AS other_item", "shared_users", "jaccard"
    )


def similar_items(spark: SparkSession, tables: str) -> DataFrame:
    """Report the top 10 similar items, by user overlap, for each item in the latest matrix."""
    return nearest_items(load_latest_cells(spark, tables))


def audience_overlap(log: DataFrame, sites: int = 200) -> DataFrame:
    """Compute pairwise shared user counts and Jaccard similarity for the top domains by audience size."""
    audiences = materialize(user_domains(log))
    top_domains = top_by_score(
        audiences.groupBy("domain").count(), "count", "domain", sites
    )
    members = audiences.join(
        broadcast(top_domains), "domain", "left_semi"
    ).withColumnRenamed("domain", "name")
    pairs = shared_users(materialize(members)).filter("name < other_name")
    pairs = pairs.withColumn("jaccard", jaccard("shared_users", "users", "other_users"))
    return pairs.selectExpr(
        "name AS domain_a", "other_name AS domain_b", "shared_users", "jaccard"
    )


def domain_audience_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Report pairwise audience overlap for the top 200 domains."""
    return audience_overlap(load_table(spark, tables, "visit_log"))


def lookalike_pairs(
    weblogs: DataFrame, threshold: float = 0.4, min_domains: int = 5
) -> DataFrame:
    """Find user pairs whose sets of visited domains have a Jaccard similarity of at least ``threshold``."""
    members = user_domains(visit_urls(weblogs)).withColumnRenamed("domain", "element")
    return similar_sets(members, threshold, min_domains).withColumnRenamed(
        "shared", "shared_domains"
    )


def similar_users_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Report user pairs that visit similar sets of domains, such as one person with two IDs."""
    return lookalike_pairs(load_table(spark, tables, "weblogs", spread=True))
