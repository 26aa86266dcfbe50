"""User interest reports, derived from the categories of visited domains."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    lower,
    trim,
)

from clickmill.functions.events import is_buy
from clickmill.functions.text import slugify
from clickmill.functions.urls import strip_www
from clickmill.operators.cooccurrence import shared_users
from clickmill.operators.visits import (
    filter_identified,
    visit_urls,
    web_category_visits,
    with_domain,
)
from clickmill.plans.scratch import materialize_with
from clickmill.sources.tables import empty_table, load_table


def _load_browsing_tables(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, tables, "weblogs", spread=True), load_table(
        spark, tables, "domain_cats"
    )


def missing_from_lookup(weblogs: DataFrame, domain_cats: DataFrame) -> DataFrame:
    """Return visited domains with no category; ``near_match`` flags those that match a normalised lookup entry."""
    visits = with_domain(visit_urls(filter_identified(weblogs)))
    traffic = visits.groupBy("domain").agg(
        count("*").alias("visits"), count_distinct("uid").alias("users")
    )
    lookup = domain_cats.filter("category IS NOT NULL").select("domain")
    normalised = lookup.select(
        strip_www(lower(trim("domain")), leading_only=True).alias("domain")
    ).distinct()
    missing = traffic.join(lookup, "domain", "left_anti")
    return missing.join(
        normalised.withColumn("near_match", lit(True)), "domain", "left"
    ).fillna(False, ["near_match"])


def uncategorised_domains(spark: SparkSession, tables: str) -> DataFrame:
    """Report domains missing from the category lookup, with their traffic, to guide lookup fixes."""
    return missing_from_lookup(*_load_browsing_tables(spark, tables))


def category_lift(
    weblogs: DataFrame, domain_cats: DataFrame, shop_visits: DataFrame
) -> DataFrame:
    """Compute the shared user count and lift for each pair of web category and shop category.

    Only users with both a visit to a categorised domain and a purchase are included.
    """
    browsed = web_category_visits(weblogs, domain_cats).selectExpr(
        "uid", "category AS web"
    )
    purchased = (
        filter_identified(shop_visits)
        .filter(is_buy())
        .select("uid", slugify("category").alias("shop"))
    )
    # Both category columns have low cardinality, so the per-user sets stay small.
    users = browsed.unionByName(purchased, allowMissingColumns=True).groupBy("uid")
    users = users.agg(
        collect_set("web").alias("web"), collect_set("shop").alias("shop")
    )
    users, metrics = materialize_with(
        users.filter("size(web) > 0 AND size(shop) > 0"), count=count("*")
    )
    pairs = shared_users(
        *(
            users.select("uid", explode(column).alias("name"))
            for column in ("web", "shop")
        )
    )
    return pairs.selectExpr(
        "name AS web_category",
        "other_name AS shop_category",
        "shared_users AS users",
        f"double(shared_users) * {metrics['count']} / (double(users) * other_users) AS lift",
    )


def web_shop_affinity(spark: SparkSession, tables: str) -> DataFrame:
    """Report the lift between browsed web categories and purchased shop categories."""
    return category_lift(
        *_load_browsing_tables(spark, tables), load_table(spark, tables, "shop_visits")
    )


def common_category_sets(
    weblogs: DataFrame, domain_cats: DataFrame, one_in: int = 20, min_users: int = 5
) -> DataFrame:
    """Mine frequent itemsets of web categories with support of at least ``1 / one_in`` and ``min_users`` users."""
    baskets = (
        web_category_visits(weblogs, domain_cats)
        .groupBy("uid")
        .agg(collect_list("category").alias("items"))
    )
    baskets, metrics = materialize_with(baskets.select("items"), count=count("*"))
    user_count = metrics["count"]
    min_support_count = max(math.ceil(user_count / one_in), min_users)
    if min_support_count > user_count:
        return empty_table(
            weblogs.sparkSession,
            "categories array<string>, users bigint, support double",
        )
    # Subtract 0.5 so that floating-point error can't push the threshold above the intended count.
    itemsets = (
        FPGrowth(minSupport=(min_support_count - 0.5) / user_count)
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.selectExpr(
        "sort_array(items) AS categories",
        "freq AS users",
        f"freq / {user_count} AS support",
    )


def frequent_interest_sets(spark: SparkSession, tables: str) -> DataFrame:
    """Report the combinations of web categories shared by at least 5% of users."""
    return common_category_sets(*_load_browsing_tables(spark, tables))
