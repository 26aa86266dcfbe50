"""Save and load fitted models as small JSON files, so later batches of documents are processed consistently."""

from typing import TypeVar

from pyspark.sql import SparkSession

from clickmill.llm.quality_model import QualityModel
from clickmill.llm.tagger import Tagger
from clickmill.sources.files import read_report, write_report

Model = TypeVar("Model", QualityModel, Tagger)


def save_model(spark: SparkSession, model: QualityModel | Tagger, path: str) -> None:
    """Save the model to the directory ``path`` on any file system that Spark can write to."""
    write_report(spark, {"model": type(model).__name__, "state": model.state()}, path)


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a model saved by ``save_model`` with its exact weights. Raises ``ValueError`` if not a ``model_class``."""
    payload = read_report(spark, path)
    if payload.get("model") != model_class.__name__:
        raise ValueError(f"{path} holds no {model_class.__name__}")
    return model_class.from_state(payload["state"])
