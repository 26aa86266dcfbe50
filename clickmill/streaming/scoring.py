"""Streaming inference that maintains a gender prediction for each user in the event stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, get, lit
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.events import is_view_or_buy, to_json_message
from clickmill.functions.text import slugify
from clickmill.models.audiences import GENDERS, select_gender_labels
from clickmill.models.classifiers import UserClassifier
from clickmill.models.evaluation import is_held_out
from clickmill.operators.events import topic_events
from clickmill.operators.ranking import latest_per_key
from clickmill.operators.visits import filter_identified
from clickmill.plans.scratch import materialize, new_scratch_path
from clickmill.plans.shaping import run_concurrently
from clickmill.sources import schemas
from clickmill.sources.archive import EventArchive
from clickmill.sources.stores import Store
from clickmill.sources.tables import load_table
from clickmill.sources.topic import MessageFolder, MessageSink, Topic
from clickmill.streaming.replay import IMMEDIATE_TRIGGER, replay_topic
from clickmill.streaming.runner import (
    DEFAULT_TRIGGER,
    ROCKSDB_STATE_SETTINGS,
    start_query,
)


def _category_signals(events: DataFrame) -> DataFrame:
    views_and_buys = filter_identified(events).filter(is_view_or_buy())
    return views_and_buys.select(
        "uid", slugify("category").alias("signal"), lit(1).alias("n")
    )


def train_on_shop_events(events: DataFrame, clients: DataFrame) -> UserClassifier:
    """Train a gender classifier on the shop categories that clients view and buy in, excluding the holdout set."""
    signals = materialize(
        _category_signals(events).groupBy("uid", "signal").agg(count("*").alias("n"))
    )
    return UserClassifier.fit(
        signals,
        select_gender_labels(clients).filter(~is_held_out()),
        GENDERS,
        scaling="share",
    )


def run_shop_gender_training(
    spark: SparkSession, archive: str, clients: Store, model: str
) -> None:
    """Train the scoring stream's model on the event archive and save it."""
    events = EventArchive.existing(spark, archive).read()
    train_on_shop_events(events, clients.read(spark, schemas.CLIENT_PROFILES)).save(
        model
    )


def running_predictions(events: DataFrame, model: UserClassifier) -> DataFrame:
    """Return each user's running event count and predicted ``p_male``. The streaming state is a few sums per user."""
    predictions = model.predict(_category_signals(events), F.sum("n").alias("events"))
    return predictions.select(
        "uid", "events", get("probabilities", model.classes.index("M")).alias("p_male")
    )


def start_gender_scoring(
    spark: SparkSession,
    topic: Topic,
    model: str,
    sink: MessageSink,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Start a query that publishes an updated gender prediction for each user with a new view or buy."""
    predictions = running_predictions(
        topic_events(topic.stream(spark)), UserClassifier.load(spark, model)
    )
    return start_query(
        predictions.select(to_json_message()),
        sink.publish,
        checkpoint,
        trigger,
        state=ROCKSDB_STATE_SETTINGS,
    )


def gender_scoring_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a model on the archive, replay the topic and return the latest prediction for each user."""
    events = load_table(spark, tables_dir, "event_archive")
    clients = load_table(spark, tables_dir, "client_profiles")
    model_path = new_scratch_path(spark, "shop_gender_model")
    replay, _ = run_concurrently(
        spark,
        lambda: replay_topic(spark, tables_dir, "gender_scoring"),
        lambda: train_on_shop_events(events, clients).save(model_path),
    )
    sink = MessageFolder(replay.path("predictions"))
    replay.play(
        start_gender_scoring(
            spark, replay.topic, model_path, sink, replay.checkpoint, IMMEDIATE_TRIGGER
        )
    )
    latest = latest_per_key(
        sink.read(spark, "uid string, events bigint, p_male double"), ["uid"], "batch"
    )
    return latest.select("uid", is_held_out(), "events", "p_male")
