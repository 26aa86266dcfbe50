"""Graph reports based on user navigation between domains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest, least

from clickmill.operators.graph import connected_components, pagerank, propagate_scores
from clickmill.operators.sessions import site_transitions
from clickmill.operators.skew import HeavyKeys, join_lookup
from clickmill.operators.visits import (
    cohort_listings,
    filter_identified,
    timed_visits,
    user_domains,
    with_domain,
)
from clickmill.plans.scratch import materialize
from clickmill.sources.tables import load_table


def extract_transitions(log: DataFrame) -> DataFrame:
    """Extract each user's consecutive visits to different domains, at most 30 minutes apart, from a raw log."""
    return site_transitions(
        with_domain(timed_visits(filter_identified(log))),
        HeavyKeys(filter_identified(log), "uid"),
    )


def count_transitions(log: DataFrame) -> DataFrame:
    """Count transitions (``moves``) and ``users`` per domain pair, with the pair's ``share`` of the source's exits."""
    edges = extract_transitions(log).groupBy("from_domain", "to_domain")
    edges = materialize(
        edges.agg(count("*").alias("moves"), count_distinct("uid").alias("users"))
    )
    exits = edges.groupBy("from_domain").agg(F.sum("moves").alias("exits"))
    return (
        join_lookup(edges, exits, "from_domain")
        .withColumn("share", col("moves") / col("exits"))
        .drop("exits")
    )


def domain_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """Report the outgoing transitions of each domain."""
    return count_transitions(load_table(spark, tables, "visit_log"))


def rank_sites(
    log: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``domain``, weighting edges by transition count."""
    edges = (
        extract_transitions(log)
        .groupBy("from_domain", "to_domain")
        .count()
        .toDF("source", "target", "weight")
    )
    return pagerank(edges, iterations, damping).withColumnRenamed("node", "domain")


def domain_pagerank(spark: SparkSession, tables: str) -> DataFrame:
    """Report each domain's PageRank in the transition graph."""
    return rank_sites(load_table(spark, tables, "visit_log"))


def site_families(log: DataFrame, min_moves: int = 2, one_in: int = 20) -> DataFrame:
    """Return each linked ``domain`` with its connected component (``family``) and the ``family_size``.

    Two domains are linked if their transition count is at least ``min_moves`` and at least ``1 / one_in``
    of each domain's total transitions. A component is labelled with its lexicographically smallest domain.
    """
    endpoints = [
        least("from_domain", "to_domain").alias("a"),
        greatest("from_domain", "to_domain").alias("b"),
    ]
    pairs = materialize(
        extract_transitions(log).groupBy(*endpoints).agg(count("*").alias("moves"))
    )
    pair_endpoints = pairs.selectExpr("*", "explode(array(a, b)) AS domain")
    traffic = pair_endpoints.groupBy("domain").agg(F.sum("moves").alias("traffic"))
    candidates = join_lookup(
        pair_endpoints.filter(col("moves") >= min_moves), traffic, "domain"
    )
    # Keep an edge only if it meets the traffic share threshold at both endpoints.
    edges = (
        candidates.filter(f"moves * {one_in} >= traffic")
        .groupBy("a", "b")
        .count()
        .filter("count = 2")
    )
    members = connected_components(edges)
    components = members.groupBy("component").agg(
        F.min("node").alias("family"), count("*").alias("family_size")
    )
    return join_lookup(members, components, "component").selectExpr(
        "node AS domain", "family", "family_size"
    )


def domain_families(spark: SparkSession, tables: str) -> DataFrame:
    """Report clusters of domains that exchange a large share of their traffic."""
    return site_families(load_table(spark, tables, "visit_log"))


def cohort_affinity(
    log: DataFrame, cohort_lists: DataFrame, iterations: int = 10
) -> DataFrame:
    """Compute each user's cohort ``affinity``, from 0 to 1, by propagating scores over the user-domain graph."""
    scores = propagate_scores(
        user_domains(log), cohort_listings(cohort_lists), iterations
    )
    return scores.selectExpr("uid", "is_seed AS in_cohort", "score AS affinity")


def cohort_affinity_spread(spark: SparkSession, tables: str) -> DataFrame:
    """Report each user's cohort affinity based on the domains they visit."""
    return cohort_affinity(
        load_table(spark, tables, "visit_log"),
        load_table(spark, tables, "cohort_lists"),
    )
