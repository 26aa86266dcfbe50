"""Rank domains by their relevance to a group of users.

The relevance score is the group's share of the domain's traffic multiplied by the domain's share
of the group's traffic.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, lit

from clickmill.functions.measures import age_band, relevance_score, total
from clickmill.functions.urls import decoded_domain
from clickmill.operators.ranking import top_by_score, top_per_group
from clickmill.operators.skew import HeavyKeys, Lookup, join_lookup
from clickmill.operators.visits import cohort_listings, filter_identified, with_domain
from clickmill.plans.scratch import materialize, materialize_with
from clickmill.plans.shaping import run_concurrently
from clickmill.sources.exports import Exports
from clickmill.sources.files import read_cohort, read_visit_log, write_ranked_tsv
from clickmill.sources.tables import load_table

RANKING_SIZE = 200


def _join_visits_to_users(log: DataFrame, users: DataFrame | Lookup) -> DataFrame:
    """Filter to visits with a user, timestamp and domain, and left join ``users`` on ``uid``."""
    valid_visits = filter_identified(log).filter("ts IS NOT NULL").drop("ts")
    return join_lookup(
        with_domain(valid_visits, decoded_domain),
        users,
        "uid",
        "left",
        HeavyKeys(valid_visits, "uid"),
    )


def count_cohort_visits(log: DataFrame, members: DataFrame | Lookup) -> DataFrame:
    """Count ``visits`` and ``cohort_visits`` per domain, weighting members by their ``listings`` in both."""
    weight = coalesce("listings", lit(1))
    by_domain = _join_visits_to_users(log, members).groupBy("domain")
    return by_domain.agg(
        F.sum(weight).alias("visits"), total("listings").alias("cohort_visits")
    )


def rank_domains(counts: DataFrame, size: int = RANKING_SIZE) -> DataFrame:
    """Return the top ``size`` domains from the output of ``count_cohort_visits``, by descending relevance."""
    cohort_domains, metrics = materialize_with(
        counts.filter("cohort_visits > 0"), cohort_total=total("cohort_visits")
    )
    relevance = relevance_score("cohort_visits", "visits", lit(metrics["cohort_total"]))
    return top_by_score(
        cohort_domains.select("domain", relevance.alias("relevance")),
        "relevance",
        "domain",
        size,
    )


def run_domain_relevance(
    spark: SparkSession,
    visit_log: str,
    cohort: str,
    output: str,
    size: int = RANKING_SIZE,
) -> DataFrame:
    """Write a cohort's most relevant domains to a single TSV file."""
    members = cohort_listings(read_cohort(spark, cohort))
    ranking = rank_domains(
        count_cohort_visits(read_visit_log(spark, visit_log), members), size
    )
    write_ranked_tsv(ranking, output, "domain", "relevance")
    return ranking


def domain_relevance(spark: SparkSession, tables: str) -> DataFrame:
    """Return the cohort's 200 most relevant domains with their unrounded scores."""
    exports = Exports(spark, tables, "domain_relevance")
    visit_log, cohort = run_concurrently(spark, exports.visit_log, exports.cohort)
    return run_domain_relevance(spark, visit_log, cohort, exports.path("ranking"))


def cohort_domain_visits(spark: SparkSession, tables: str) -> DataFrame:
    """Return the visit counts used for relevance ranking, for every domain the cohort visited."""
    members = cohort_listings(load_table(spark, tables, "cohort_lists"))
    return count_cohort_visits(load_table(spark, tables, "visit_log"), members).filter(
        "cohort_visits > 0"
    )


def rank_domains_by_segment(
    log: DataFrame, clients: DataFrame, size: int = RANKING_SIZE
) -> DataFrame:
    """Return the most relevant domains per gender and age band, in a single pass over the log."""
    segment_keys = ["gender", "age_cat"]
    members = clients.filter("gender IN ('F', 'M') AND age IS NOT NULL")
    members = members.select("uid", "gender", age_band("age").alias("age_cat"))
    counts = materialize(
        _join_visits_to_users(log, members)
        .groupBy("domain", *segment_keys)
        .agg(count("*").alias("visits"))
    )
    domain_totals = counts.groupBy("domain").agg(F.sum("visits").alias("domain_visits"))
    segment_totals = counts.groupBy(*segment_keys).agg(
        F.sum("visits").alias("segment_visits")
    )
    # Safe to broadcast at any data volume: two genders and five age bands give only ten segments.
    with_totals = counts.join(broadcast(segment_totals), segment_keys).join(
        domain_totals, "domain"
    )
    relevance = relevance_score("visits", "domain_visits", "segment_visits").alias(
        "relevance"
    )
    ranked = top_per_group(
        with_totals.select(*segment_keys, "domain", relevance),
        segment_keys,
        "relevance",
        "domain",
        size,
    )
    return ranked.drop("place")


def segment_domain_relevance(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 200 most relevant domains for each gender and age band."""
    return rank_domains_by_segment(
        load_table(spark, tables, "visit_log"),
        load_table(spark, tables, "client_profiles"),
    )


def list_members(cohort_lists: DataFrame, log: DataFrame) -> DataFrame:
    """Return each cohort member's ``uid`` with its ``listings`` and ``log_rows`` counts."""
    log_counts = filter_identified(log).groupBy("uid").agg(count("*").alias("log_rows"))
    return (
        cohort_listings(cohort_lists)
        .join(log_counts, "uid", "left")
        .fillna(0, ["log_rows"])
    )


def cohort_members(spark: SparkSession, tables: str) -> DataFrame:
    """Return the cohort members, with counts that reveal duplicate IDs and IDs missing from the visit log."""
    return list_members(
        load_table(spark, tables, "cohort_lists"),
        load_table(spark, tables, "visit_log"),
    )
