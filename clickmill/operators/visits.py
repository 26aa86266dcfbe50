"""Flatten and normalize raw visit logs, browsing histories and cohort lists."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from clickmill.functions.text import slugify, parse_truncated_integer
from clickmill.functions.urls import lowercase_domain
from clickmill.operators.skew import Lookup, join_lookup
from clickmill.plans.scratch import materialize
from clickmill.plans.shaping import with_column_once


def flatten_visits(weblogs: DataFrame) -> DataFrame:
    """Explode ``visits`` into one (``uid``, ``ms``, ``url``) row per element, including null elements."""
    return weblogs.selectExpr("uid", "explode(visits) AS visit").selectExpr(
        "uid", "visit.timestamp AS ms", "visit.url"
    )


def visit_times(weblogs: DataFrame) -> DataFrame:
    """Explode ``visits`` into (``uid``, ``ms``) rows. Selecting the field first lets the scan prune the URLs."""
    return weblogs.selectExpr("uid", "explode(visits.timestamp) AS ms")


def visit_urls(weblogs: DataFrame) -> DataFrame:
    """Explode ``visits`` into (``uid``, ``url``) rows."""
    return weblogs.selectExpr("uid", "explode(visits.url) AS url")


def timed_visits(visit_log: DataFrame) -> DataFrame:
    """Return ``uid``, ``ms`` and ``url`` for log rows with a numeric ``ts``."""
    return (
        with_column_once(visit_log, "ms", parse_truncated_integer("ts"))
        .filter("ms IS NOT NULL")
        .select("uid", "ms", "url")
    )


def with_domain(
    visits: DataFrame, extract_domain: Callable[[str], Column] = lowercase_domain
) -> DataFrame:
    """Replace ``url`` with ``domain``, dropping visits for which ``extract_domain`` returns null."""
    return (
        with_column_once(visits, "domain", extract_domain("url"))
        .filter("domain IS NOT NULL")
        .drop("url")
    )


def filter_identified(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``uid``."""
    return df.filter("uid IS NOT NULL")


def cohort_listings(cohort_lists: DataFrame) -> DataFrame:
    """Count the occurrences of each ``uid`` in the cohort lists as ``listings``."""
    user_ids = filter_identified(cohort_lists.select(explode("autousers").alias("uid")))
    return user_ids.groupBy("uid").agg(count("*").alias("listings"))


def domain_categories(domain_cats: DataFrame) -> DataFrame:
    """Count the lookup rows per ``domain`` and slugified ``category`` as ``listings``."""
    valid_df = domain_cats.filter("domain IS NOT NULL AND category IS NOT NULL")
    return valid_df.groupBy("domain", slugify("category").alias("category")).agg(
        count("*").alias("listings")
    )


def web_category_visits(weblogs: DataFrame, domain_cats: DataFrame) -> DataFrame:
    """Count ``visits`` per ``uid`` and web ``category``. A visit counts once per lookup row matching its domain."""
    visits = with_domain(visit_urls(filter_identified(weblogs)))
    categories = Lookup(domain_categories(domain_cats))
    if categories.is_small:
        counts = visits.withColumn("count", lit(1))
    else:
        # The join samples and shuffles its input, so pre-aggregate to shrink it and materialize to parse URLs once.
        counts = materialize(visits.groupBy("uid", "domain").count())
    by_category = join_lookup(counts, categories, "domain").groupBy("uid", "category")
    return by_category.agg(F.sum(col("count") * col("listings")).alias("visits"))


def user_domains(visits: DataFrame) -> DataFrame:
    """Return the distinct (``uid``, ``domain``) pairs."""
    return with_domain(filter_identified(visits)).select("uid", "domain").distinct()
