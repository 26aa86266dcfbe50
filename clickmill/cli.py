"""Command-line interface. Each command wraps a library function and exposes its parameters as options."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from pathlib import Path
from string import Template
from typing import Any
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickmill.catalog import table_queries
from clickmill.jobs import (
    archive,
    features,
    hourly_sales,
    mart,
    ratings,
    relevance,
    topic_audit,
    users_items,
)
from clickmill.jobs.compaction import list_superseded, run_archive_compaction
from clickmill.jobs.visit_log import compare_domain_rules, run_visit_log_clean
from clickmill.jobs.weblogs import run_weblog_flatten, run_weblog_merge
from clickmill.models import (
    audiences,
    film_ratings,
    forecasts,
    propensity,
    recommendations,
    segments,
    site_categories,
)
from clickmill.reports import (
    customers,
    drift,
    funnel,
    interests,
    overlap,
    prices,
    sales,
    site_graph,
    traffic,
)
from clickmill.session import build_session
from clickmill.sources import files, schemas, stores
from clickmill.sources.archive import EventArchive
from clickmill.sources.snapshots import Snapshot
from clickmill.sources.tables import write_table
from clickmill.sources.topic import KafkaTopic, MessageFolder, StoredTopic
from clickmill.streaming import counters, hourly, ingest, journeys, scoring


def run_query(spark: SparkSession, name: str, tables: str) -> DataFrame:
    """Run a named query against a directory of Parquet input tables."""
    queries = table_queries()
    if name not in queries:
        raise ValueError(
            f"there is no query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    return queries[name](spark, tables)


COMMANDS: dict[str, Callable] = {
    "query": run_query,
    # Batch jobs
    "rating-histogram": ratings.run_rating_histogram,
    "rating-audit": ratings.run_rating_audit,
    "domain-relevance": relevance.run_domain_relevance,
    "clean-visit-log": run_visit_log_clean,
    "client-mart": mart.run_client_mart,
    "load-shop-counts": mart.run_shop_counts_load,
    "upsert-shop-counts": mart.run_shop_counts_upsert,
    "archive": archive.run_archive,
    "archive-increment": archive.run_archive_increment,
    "archive-merge": archive.run_archive_merge,
    "archive-compact": run_archive_compaction,
    "archive-superseded": list_superseded,
    "reconcile": archive.reconcile,
    "quarantine": topic_audit.run_topic_quarantine,
    "backfill-hourly-sales": hourly_sales.run_hourly_sales_backfill,
    "users-items": users_items.run_users_items,
    "users-items-catch-up": users_items.run_users_items_catch_up,
    "user-features": features.run_user_features,
    "top-domains": features.run_top_domains,
    "domain-vectors": features.run_domain_vectors,
    "topic-to-features": features.run_topic_to_features,
    "flatten-weblogs": run_weblog_flatten,
    "merge-weblogs": run_weblog_merge,
    # Streaming jobs
    "stream-hourly-sales": hourly.start_hourly_sales,
    "stream-sales-revisions": hourly.start_sales_revisions,
    "stream-closed-hours": hourly.start_closed_hours,
    "stream-unique-visitors": hourly.start_unique_visitors,
    "stream-trending-categories": hourly.start_trending_categories,
    "stream-archive": ingest.start_archiving,
    "stream-unique-events": ingest.start_unique_events,
    "stream-users-items": counters.start_users_items,
    "stream-segment-sales": counters.start_segment_sales,
    "stream-domain-relevance": counters.start_domain_relevance,
    "stream-shop-sessions": journeys.start_shop_sessions,
    "stream-view-to-buy": journeys.start_view_to_buy,
    "stream-gender-scores": scoring.start_gender_scoring,
    # Reports
    "film-profiles": ratings.profile_films,
    "segment-relevance": relevance.rank_domains_by_segment,
    "cohort-members": relevance.list_members,
    "compare-domain-rules": compare_domain_rules,
    "demographics": mart.count_demographics,
    "topic-counts": topic_audit.count_records,
    "event-delays": topic_audit.count_delays,
    "snapshot-catalog": users_items.run_snapshot_catalog,
    "snapshot-changes": users_items.changed_cells,
    "daily-sales": sales.sales_by_day_and_category,
    "sales-cube": sales.sales_cube,
    "best-sellers": sales.weekly_best_sellers,
    "price-quantiles": sales.price_quantiles,
    "price-history": prices.price_periods,
    "conversion": funnel.conversion_by_item,
    "attribution": funnel.attribute_purchases,
    "viewed-not-bought": funnel.unbought_views,
    "browsing-before-buys": funnel.browsing_before_buys,
    "buyer-scores": customers.score_buyers,
    "retention": customers.retention_by_week,
    "source-coverage": customers.source_coverage,
    "daily-visitor-summaries": customers.daily_visitor_summaries,
    "weekly-visitors": customers.weekly_visitors,
    "sessions": traffic.sessions_of,
    "robots": traffic.fast_visitors,
    "daily-series": traffic.daily_series,
    "reach": traffic.estimate_reach,
    "frequent-urls": traffic.frequent_urls,
    "feature-drift": drift.measure_drift,
    "uncategorised": interests.missing_from_lookup,
    "category-lift": interests.category_lift,
    "interest-sets": interests.common_category_sets,
    "similar-items": overlap.nearest_items,
    "audience-overlap": overlap.audience_overlap,
    "similar-users": overlap.lookalike_pairs,
    "transitions": site_graph.count_transitions,
    "pagerank": site_graph.rank_sites,
    "site-families": site_graph.site_families,
    "cohort-affinity": site_graph.cohort_affinity,
    # Models
    "train-gender": audiences.predict_gender,
    "train-age-band": audiences.predict_age_band,
    "train-lookalikes": audiences.score_lookalikes,
    "train-shop-gender": scoring.run_shop_gender_training,
    "train-propensity": propensity.predict_purchases,
    "train-recommendations": recommendations.recommend_items,
    "train-film-ratings": film_ratings.predict_ratings,
    "train-site-categories": site_categories.predict_categories,
    "train-segments": segments.segment_users,
    "train-topics": segments.learn_topics,
    "forecast-sales": forecasts.forecast_sales,
}


def parse_kafka(address: str) -> KafkaTopic | None:
    """Parse ``kafka://host:port,host:port/name?option=value`` into a topic. Return None for any other scheme."""
    parts = urlsplit(address)
    if parts.scheme != "kafka":
        return None
    options = dict(parse_qsl(parts.query))
    partitions = options.pop("partitions", None)
    return KafkaTopic(
        parts.netloc,
        parts.path.strip("/"),
        int(partitions) if partitions else None,
        options,
    )


def parse_store(setting: str) -> stores.Store:
    """Build a store from a Parquet path or an ``@file`` JSON config, whose ``${NAME}`` env variables are expanded."""
    if not setting.startswith("@"):
        return stores.parquet(setting)
    config = json.loads(Path(setting[1:]).read_text(encoding="utf-8"))
    expanded = {
        key: Template(value).substitute(os.environ)
        for key, value in config.items()
        if isinstance(value, str)
    }
    return stores.store_from_settings(config | expanded)


def _make_store_reader(schema: str) -> Callable[[SparkSession, str], DataFrame]:
    return lambda spark, setting: parse_store(setting).read(spark, schema)


# Parsers that convert option strings to arguments, keyed by parameter name.
PARSERS: dict[str, Callable[[str], Any]] = {
    "topic": lambda address: parse_kafka(address) or StoredTopic(address),
    "sink": lambda address: parse_kafka(address) or MessageFolder(address),
    "days": lambda days: days.split(","),
}

# Readers that load a DataFrame argument from the location in its option, keyed by parameter name.
READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "log": files.read_visit_log,
    "weblogs": files.read_weblogs,
    "cohort_lists": files.read_cohort,
    "ratings": lambda spark, path: ratings.select_valid_ratings(
        files.read_rating_lines(spark, path)
    ),
    "messages": lambda spark, address: PARSERS["topic"](address).read(spark),
    "archived": lambda spark, root: EventArchive.existing(spark, root).read(),
    "summaries": lambda spark, path: spark.read.parquet(path, recursiveFileLookup=True),
    "clients": _make_store_reader(schemas.CLIENT_PROFILES),
    "domain_cats": _make_store_reader(schemas.DOMAIN_CATS),
    **dict.fromkeys(
        ["shop_visits", "indexed"], _make_store_reader(schemas.SHOP_VISITS)
    ),
    **dict.fromkeys(
        ["cells", "old", "new"], lambda spark, path: Snapshot(spark, path).cells()
    ),
}


def _get_parameters(function: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(function).parameters.values())


def _get_argument_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a function parameter."""
    if parameter.default is parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if parameter.annotation is bool:
        return kwargs | {"action": argparse.BooleanOptionalAction}
    type_parser = {int: int, float: float, stores.Store: parse_store}.get(
        parameter.annotation, str
    )
    return kwargs | {"type": PARSERS.get(parameter.name, type_parser)}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clickmill", description="Clickstream and online-shop data jobs for Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        summary = inspect.getdoc(function).splitlines()[0].replace("``", "")
        command = subparsers.add_parser(name, help=summary, description=summary)
        for parameter in _get_parameters(function):
            if parameter.annotation is not SparkSession:
                command.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_get_argument_kwargs(parameter),
                )
        if inspect.signature(function).return_annotation is DataFrame:
            command.add_argument(
                "--save-to",
                help="store the result here as Parquet instead of showing its first rows",
            )
    return parser


def _await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("clickmill").setLevel(logging.INFO)
    spark = spark or build_session(f"clickmill {options['command']}")

    def resolve_argument(parameter: inspect.Parameter) -> Any:
        if parameter.annotation is SparkSession:
            return spark
        value = options[parameter.name]
        return (
            READERS[parameter.name](spark, value)
            if parameter.annotation is DataFrame
            else value
        )

    function = COMMANDS[options["command"]]
    match function(*map(resolve_argument, _get_parameters(function))):
        case DataFrame() as df if options["save_to"]:
            write_table(df, options["save_to"])
        case DataFrame() as df:
            df.show()
        case StreamingQuery() as query:
            _await_queries([query])
        case [StreamingQuery(), *_] as queries:
            _await_queries(queries)
        case report if report is not None:
            print(json.dumps(report))
