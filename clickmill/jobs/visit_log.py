"""Clean the raw visit log and report the effect of the cleaning rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr, isnull, lit, struct, when

from clickmill.functions.urls import (
    decode_url,
    decoded_domain,
    host_domain,
    lowercase_domain,
    normalize_url,
)
from clickmill.plans.shaping import run_concurrently, with_column_once
from clickmill.sources.exports import Exports
from clickmill.sources.files import read_visit_log
from clickmill.sources.tables import load_table, write_table


def split_valid_visits(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid visits (``uid``, ``ts``, ``domain``) and the rejected rows, with the reason in ``outcome``."""
    parsed = with_column_once(log, "domain", decoded_domain("url"))
    is_valid = expr("uid IS NOT NULL AND ts IS NOT NULL AND domain IS NOT NULL")
    decoded = decode_url("url")
    outcome = (
        when(isnull("uid"), "no_uid")
        .when(isnull("ts"), "no_time")
        .when(decoded.isNull(), "undecodable")
        .when(~normalize_url(decoded).contains("http://"), "not_http")
        .otherwise("no_domain")
    )
    return parsed.filter(is_valid).drop("url"), parsed.filter(~is_valid).drop(
        "domain"
    ).withColumn("outcome", outcome)


def run_visit_log_clean(
    spark: SparkSession, visit_log: str, kept: str, dropped: str
) -> DataFrame:
    """Write a raw log's valid and rejected rows to separate tables and return counts by outcome."""
    valid, rejected = split_valid_visits(read_visit_log(spark, visit_log))
    valid, rejected = run_concurrently(
        spark, lambda: write_table(valid, kept), lambda: write_table(rejected, dropped)
    )
    rows = valid.withColumn("outcome", lit("kept")).unionByName(
        rejected, allowMissingColumns=True
    )
    return rows.groupBy("outcome").agg(
        count("*").alias("log_rows"),
        count_distinct("uid").alias("users"),
        count_distinct("domain").alias("domains"),
    )


def visit_log_clean(spark: SparkSession, tables: str) -> DataFrame:
    """Count the log rows that cleaning keeps and those it drops for each reason."""
    exports = Exports(spark, tables, "visit_log_clean")
    return run_visit_log_clean(
        spark, exports.visit_log(), exports.path("kept"), exports.path("dropped")
    )


def compare_domain_rules(log: DataFrame) -> DataFrame:
    """Count the visits on which the three domain rules disagree, grouped by the extracted domains."""
    rules = {
        "decoded": decoded_domain,
        "decoded_lower": lowercase_domain,
        "host": host_domain,
    }
    parsed = with_column_once(
        log,
        "domains",
        struct(*(rule("url").alias(name) for name, rule in rules.items())),
    )
    mismatches = parsed.select("domains.*").filter(
        "NOT (decoded <=> decoded_lower AND decoded <=> host)"
    )
    return mismatches.groupBy(*rules).agg(count("*").alias("visits"))


def domain_rule_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Report where the relevance, mart and feature jobs would extract different domains from the same visit."""
    return compare_domain_rules(load_table(spark, tables, "visit_log", spread=True))
