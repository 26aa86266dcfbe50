"""Logistic regression on user behaviour.

Input signals are rows of ``uid``, ``signal`` and an amount ``n``, unique on (``uid``, ``signal``). Feature
hashing maps them to a fixed-width vector, so no signal is dropped regardless of cardinality. MLlib fits
the weights, which are stored as a table so that scoring is a join followed by a sum.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    collect_set,
    count,
    expr,
    inline,
    lit,
)

from clickmill.functions.text import json_literal
from clickmill.functions.vectors import collect_sparse_entries, to_sparse_vector
from clickmill.operators.skew import join_lookup
from clickmill.plans.scratch import materialize, materialize_with
from clickmill.plans.shaping import run_concurrently
from clickmill.sources.files import read_report, write_report
from clickmill.sources.tables import write_table

# Signals whose hashes collide share a weight. This also bounds the size of the broadcast weights table.
NUM_HASH_FEATURES = 1 << 16
# L2 penalty, divided by the number of examples so that regularization weakens as the data grows.
REG_PARAM = 1.0
# Weights are stored as fixed-point integers (millionths), so their sums are independent of summation order.
WEIGHT_SCALE = 1_000_000
WEIGHTS_SCHEMA = "position int, weights array<bigint>"

# SQL expressions per scaling method: (feature value, ``mass`` contributed to the normalizer, per-user normalizer).
SCALINGS = {
    "log": ("log1p(n)", "0", "1"),
    # Cap the norm: full normalization would make a shared machine's features so small that the optimizer stalls.
    "log_unit_length": (
        "log1p(n)",
        "IF(signal IS NULL, 0, pow(log1p(n), 2))",
        "least(sqrt(sum(mass)), 10)",
    ),
    # Linear in ``n``, so a signal may be split across multiple rows, as it is in streaming input.
    "share": ("n", "n", "sum(mass) + 1"),
}


def _hash_features(signals: DataFrame, scaling: str, width: int) -> DataFrame:
    """Add ``value``, ``mass`` and hashed ``position`` columns. Null signals get a null ``position``."""
    value_expr, mass_expr, _ = SCALINGS[scaling]
    position_expr = f"IF(signal IS NULL, NULL, pmod(hash(signal), {width})) AS position"
    return signals.selectExpr(
        "*", f"{value_expr} AS value", f"{mass_expr} AS mass", position_expr
    )


@dataclass
class UserClassifier:
    """Multinomial logistic regression model that predicts per-user probabilities of ``classes``.

    ``intercepts`` has one entry per class seen in training. ``weights`` has an array in the same
    class order for each of at most ``width`` feature positions. Unseen classes get probability 0.
    """

    classes: list[str]
    scaling: str
    width: int
    intercepts: dict[str, float]
    weights: DataFrame

    @classmethod
    def fit(
        cls,
        signals: DataFrame,
        labels: DataFrame,
        classes: Sequence[str],
        scaling: str = "log_unit_length",
        width: int = NUM_HASH_FEATURES,
    ) -> "UserClassifier":
        """Train on the users in ``labels`` (``uid``, ``label``). No data from other users is used."""
        grouped = _hash_features(
            join_lookup(signals, labels, "uid"), scaling, width
        ).groupBy("uid", "label", "position")
        feature_sums = grouped.agg(
            F.sum("value").alias("value"), F.sum("mass").alias("mass")
        )
        scale = expr(SCALINGS[scaling][-1]).alias("scale")
        users = feature_sums.groupBy("uid", "label").agg(
            collect_sparse_entries("position", "value").alias("entries"), scale
        )
        features = to_sparse_vector(
            "entries", width, lambda value: value / col("scale")
        )
        examples, stats = materialize_with(
            users.select("label", features.alias("features")),
            count=count("*"),
            seen=collect_set("label"),
        )

        seen_classes = [name for name in classes if name in stats["seen"]]
        intercepts, weights = (
            _fit_regression(examples, stats["count"], seen_classes)
            if len(seen_classes) > 1
            else ({}, [])
        )
        weight_rows = inline(json_literal(weights, f"array<struct<{WEIGHTS_SCHEMA}>>"))
        weights_df = materialize(
            signals.sparkSession.range(0, 1, 1, 1).select(weight_rows)
        )
        return cls(
            list(classes),
            scaling,
            width,
            intercepts or dict.fromkeys(seen_classes or classes, 0.0),
            weights_df,
        )

    def predict(self, signals: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Return each user's ``probabilities`` in ``classes`` order, along with any ``extra_aggs``."""
        scale = SCALINGS[self.scaling][-1]
        margins = [
            expr(
                f"{intercept!r}D + nvl(try_divide(sum(value * weights[{i}]), {scale}), 0) / {WEIGHT_SCALE}"
            )
            for i, intercept in enumerate(self.intercepts.values())
        ]
        weighted = _hash_features(signals, self.scaling, self.width).join(
            broadcast(self.weights), "position", "left"
        )
        users = weighted.groupBy("uid").agg(*extra_aggs, array(*margins).alias("odds"))
        users = users.withColumn(
            "odds", expr("transform(odds, margin -> exp(margin - array_max(odds)))")
        )
        odds = {name: f"odds[{i}]" for i, name in enumerate(self.intercepts)}
        probabilities = (
            expr(f"{odds.get(name, '0')} / ({' + '.join(odds.values())})")
            for name in self.classes
        )
        return users.withColumn("probabilities", array(*probabilities)).drop("odds")

    def save(self, path: str) -> None:
        spark = self.weights.sparkSession
        settings = {
            name: getattr(self, name)
            for name in ("classes", "scaling", "width", "intercepts")
        }
        run_concurrently(
            spark,
            lambda: write_table(self.weights, f"{path}/weights"),
            lambda: write_report(spark, settings, f"{path}/settings"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "UserClassifier":
        weights = spark.read.schema(WEIGHTS_SCHEMA).parquet(f"{path}/weights")
        return cls(**read_report(spark, f"{path}/settings"), weights=weights)


def _fit_regression(
    examples: DataFrame, num_examples: int, classes: list[str]
) -> tuple[dict[str, float], list[dict]]:
    """Fit the model and return per-class intercepts and ``weights``, omitting positions whose weights are all zero."""
    indexed_examples = examples.withColumn(
        "label", array_position(lit(classes), col("label")) - 1
    )
    regression = LogisticRegression(
        family="multinomial",
        regParam=REG_PARAM / num_examples,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    model = regression.fit(indexed_examples)
    weights = (model.coefficientMatrix.toArray().T * WEIGHT_SCALE).astype("int64")
    nonzero_weights = [
        {"position": int(i), "weights": weights[i].tolist()}
        for i in weights.any(axis=1).nonzero()[0]
    ]
    return (
        dict(zip(classes, model.interceptVector.toArray().tolist(), strict=True)),
        nonzero_weights,
    )
