"""Streaming jobs that maintain count tables. Each micro-batch is aggregated and merged exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.events import is_buy, to_json_message
from clickmill.functions.measures import total
from clickmill.functions.text import parse_truncated_integer
from clickmill.functions.times import utc_day
from clickmill.jobs.mart import banded_clients
from clickmill.jobs.relevance import RANKING_SIZE, count_cohort_visits, rank_domains
from clickmill.operators.events import item_cells, timed_events, topic_events
from clickmill.operators.ranking import latest_per_key
from clickmill.operators.skew import Lookup, join_lookup
from clickmill.operators.visits import cohort_listings
from clickmill.plans.scratch import materialize
from clickmill.plans.shaping import run_concurrently
from clickmill.sources import schemas, stores
from clickmill.sources.counts import CountTable
from clickmill.sources.exports import Exports
from clickmill.sources.files import (
    read_cohort,
    stream_visit_log,
    visit_log_line,
    write_ranked_tsv,
)
from clickmill.sources.snapshots import CELLS, SnapshotStore
from clickmill.sources.stores import Store
from clickmill.sources.tables import load_table, table_path
from clickmill.sources.topic import MessageFolder, MessageSink, Topic
from clickmill.streaming.replay import (
    IMMEDIATE_TRIGGER,
    REPLAY_BATCHES,
    Replay,
    replay_topic,
)
from clickmill.streaming.runner import DEFAULT_TRIGGER, start_query

SEGMENT_KEYS = "day date, gender string, age_cat string"


def matrix_table(spark: SparkSession, path: str) -> CountTable:
    """Return the count table that stores the user-item matrix in long format."""
    return CountTable(spark, path, "uid string, item_label string", ["n"])


def start_users_items(
    spark: SparkSession,
    topic: Topic,
    snapshots: str,
    table: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Merge the topic's view and buy events into a count table initialized from the latest snapshot."""
    counts = matrix_table(spark, table)
    store = SnapshotStore(spark, snapshots)
    if counts.version < 0 and (versions := store.versions()):
        counts.merge(0, store.read(versions[-1]).cells())

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts.merge(batch_id + 1, item_cells(batch_df))

    return start_query(
        topic_events(topic.stream(spark)),
        merge_batch,
        checkpoint,
        trigger,
        mode="append",
    )


def users_items_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the full topic on top of the latest snapshot and return the resulting matrix cells."""
    exports = Exports(spark, tables_dir, "users_items")
    replay, snapshots = run_concurrently(
        spark,
        lambda: replay_topic(spark, tables_dir, "users_items"),
        lambda: exports.snapshots(newest=1, layout=CELLS),
    )
    replay.play(
        start_users_items(
            spark,
            replay.topic,
            snapshots,
            replay.path("counts"),
            replay.checkpoint,
            IMMEDIATE_TRIGGER,
        )
    )
    return matrix_table(spark, replay.path("counts")).read()


def sales_by_segment(events: DataFrame, clients: Lookup) -> DataFrame:
    """Aggregate purchases and revenue by day, gender and age band.

    Gender and age band are null for buyers with no matching client profile.
    """
    grouped_buys = timed_events(events.filter(is_buy())).groupBy(
        "uid", utc_day("ms").alias("day")
    )
    user_sales = grouped_buys.agg(
        count("*").alias("purchases"),
        total(parse_truncated_integer("item_price")).alias("revenue"),
    )
    segments = join_lookup(user_sales, clients, "uid", "left").groupBy(
        "day", "gender", "age_cat"
    )
    return segments.agg(
        F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue")
    )


def start_segment_sales(
    spark: SparkSession,
    topic: Topic,
    clients: Store,
    sink: MessageSink,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Publish daily sales totals by gender and age band whenever a purchase updates them."""
    client_lookup = Lookup(banded_clients(clients.read(spark, schemas.CLIENT_PROFILES)))
    totals = CountTable(
        spark, f"{checkpoint}/totals", SEGMENT_KEYS, ["purchases", "revenue"]
    )

    def merge_and_publish(batch_df: DataFrame, batch_id: int) -> None:
        increments = materialize(
            sales_by_segment(topic_events(batch_df), client_lookup)
        )
        totals.merge(batch_id, increments)
        sink.publish(totals.rows_for(increments).select(to_json_message()), batch_id)

    return start_query(
        topic.stream(spark), merge_and_publish, checkpoint, trigger, mode="append"
    )


def segment_sales_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the topic and return the latest published totals for each day, gender and age band."""
    replay = replay_topic(spark, tables_dir, "segment_sales")
    clients = stores.parquet(table_path(tables_dir, "client_profiles"))
    sink = MessageFolder(replay.path("messages"))
    replay.play(
        start_segment_sales(
            spark, replay.topic, clients, sink, replay.checkpoint, IMMEDIATE_TRIGGER
        )
    )
    published = sink.read(spark, f"{SEGMENT_KEYS}, purchases bigint, revenue bigint")
    return latest_per_key(published, ["day", "gender", "age_cat"], "batch")


def domain_count_table(spark: SparkSession, checkpoint: str) -> CountTable:
    """Return the relevance stream's per-domain visit count table, stored under its checkpoint directory."""
    return CountTable(
        spark,
        f"{checkpoint}/domain_counts",
        "domain string",
        ["visits", "cohort_visits"],
    )


def start_domain_relevance(
    spark: SparkSession,
    visit_log: str,
    cohort: str,
    output: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    size: int = RANKING_SIZE,
) -> StreamingQuery:
    """Overwrite the cohort's domain ranking whenever new log files arrive, reading each file only once."""
    cohort_lookup = Lookup(cohort_listings(read_cohort(spark, cohort)))
    counts = domain_count_table(spark, checkpoint)

    def update_ranking(batch_df: DataFrame, batch_id: int) -> None:
        counts.merge(batch_id, count_cohort_visits(batch_df, cohort_lookup))
        write_ranked_tsv(
            rank_domains(counts.read(), size), output, "domain", "relevance"
        )

    return start_query(
        stream_visit_log(spark, visit_log),
        update_ranking,
        checkpoint,
        trigger,
        mode="append",
    )


def domain_relevance_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the full visit log in micro-batches and return the cohort's top 200 domains by relevance."""
    lines = load_table(spark, tables_dir, "visit_log").select(visit_log_line())
    batch_index = pmod(F.hash("value"), lit(REPLAY_BATCHES))
    exports = Exports(spark, tables_dir, "relevance_stream")
    replay, cohort = run_concurrently(
        spark,
        lambda: Replay(lines, batch_index, "relevance_stream", "text"),
        exports.cohort,
    )
    ranking_path = replay.path("ranking")
    replay.play(
        start_domain_relevance(
            spark,
            replay.inbox.path,
            cohort,
            ranking_path,
            replay.checkpoint,
            IMMEDIATE_TRIGGER,
        )
    )
    return rank_domains(domain_count_table(spark, replay.checkpoint).read())
