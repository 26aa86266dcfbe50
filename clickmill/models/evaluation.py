"""Holdout selection, model evaluation and metrics reporting."""

import logging
from collections.abc import Mapping
from typing import Any

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import substring

from clickmill.sources.files import write_report

log = logging.getLogger(__name__)

# User IDs end in a random hex digit, so these four suffixes give a deterministic 25% holdout set.
HOLDOUT_UID_SUFFIXES = ("0", "1", "2", "3")


def is_held_out() -> Column:
    """Return a boolean column that is true when ``uid`` is in the holdout set."""
    return substring("uid", -1, 1).isin(*HOLDOUT_UID_SUFFIXES).alias("held_out")


def evaluate_ranking(
    predictions: DataFrame, score_col: str, label: Column
) -> dict[str, Any]:
    """Return the row count and ROC AUC. The AUC is None unless both classes are present."""
    scores_and_labels = predictions.select(
        score_col, label.cast("double").alias("outcome")
    )
    count, has_both_classes = scores_and_labels.agg(
        F.count("*"), F.min("outcome") < F.max("outcome")
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol="outcome"
    )
    return {
        "tested": count,
        "area_under_roc": (
            evaluator.evaluate(scores_and_labels) if has_both_classes else None
        ),
    }


def report_metrics(
    spark: SparkSession, metrics: Mapping[str, Any], output: str
) -> None:
    """Log the metrics and write them to ``<output>/quality``."""
    log.info("held-out quality: %s", metrics)
    write_report(spark, metrics, f"{output}/quality")
