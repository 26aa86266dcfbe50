"""A quality classifier: kernel ridge regression on document statistics, calibrated into a probability.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel with a fixed-width linear model. The
normal equations are aggregated per partition, so training uses all labelled documents without collecting them.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, col, count, crc32, lit, pmod, xxhash64

from clickmill.llm.corpus import load_corpus_table, null_to_empty
from clickmill.llm.words import (
    WordBatch,
    concat_bytes,
    mix64,
    slice_batches,
    window_hashes,
)
from clickmill.operators.skew import Lookup, join_lookup
from clickmill.plans.scratch import materialize_table

FOURIER_FEATURES = 256
FOLDS = 4
RIDGE_PENALTIES = (1e-3, 1e-2, 1e-1, 1.0, 10.0)
# Bin width and clipping range for calibrating ridge scores, whose regression targets are 0 and 1.
SCORE_STEP, SCORE_LIMITS = 0.005, (-1.0, 2.0)
# Prevents statistics that are nearly constant in the training data from dominating kernel distances.
MIN_STDDEV = 0.05

ACCEPTANCE_THRESHOLD = 0.3
HOLDOUT_MODULUS = 5

# The fraction of a text's bytes in each class is used as a statistic.
BYTE_CLASSES = [
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"#*$%&|<>{}[]\\^~=_",
    b"\n",
    bytes(range(128, 256)),
]
REPEAT_LENGTHS = (1, 2, 5)
SHORT_WORD_BYTES = 3
NUM_STATISTICS = len(BYTE_CLASSES) + len(REPEAT_LENGTHS) + 3


def _count_repeated_ngrams(
    words: WordBatch, hashes: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Count the word n-grams in each text that duplicate an earlier n-gram."""
    keys = (
        words.rows.astype(np.uint64) << 40
        | mix64(window_hashes(hashes, words.left, ngram_size)) >> 24
    )
    keys.sort()
    return np.bincount(
        (keys[1:][keys[1:] == keys[:-1]] >> 40).astype(np.int64),
        minlength=len(words.counts),
    )


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    """Compute each text's log word count, log mean word length, and ratios (square-rooted to stabilise variance)."""
    data, offsets = concat_bytes(texts, b"\0")
    byte_to_class = np.full(256, len(BYTE_CLASSES), np.uint8)
    for class_id, class_bytes in enumerate(BYTE_CLASSES):
        byte_to_class[list(class_bytes)] = class_id
    class_ids = np.frombuffer(data.translate(byte_to_class.tobytes()), np.uint8)
    byte_counts = [
        np.add.reduceat(class_ids == i, offsets[:-1], dtype=np.int32)
        for i in range(len(BYTE_CLASSES))
    ]

    words = WordBatch(texts)
    hashes = words.hashes()
    num_words = np.maximum(words.counts, 1)
    word_counts = [
        _count_repeated_ngrams(words, hashes, ngram_size)
        for ngram_size in REPEAT_LENGTHS
    ]
    word_counts.append(
        np.bincount(words.rows[words.sizes <= SHORT_WORD_BYTES], minlength=len(texts))
    )
    mean_word_length = np.bincount(words.rows, words.sizes, len(texts)) / num_words
    ratios = np.vstack([byte_counts / np.diff(offsets), word_counts / num_words])
    return np.vstack([np.log1p([words.counts, mean_word_length]), np.sqrt(ratios)]).T


def _compute_statistics_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * NUM_STATISTICS
        values = _compute_statistics(batch["text"]).astype(np.float32).ravel()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "statistics": pa.ListArray.from_arrays(offsets, values),
            }
        )


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the ``statistics`` of its full text. Null text is treated as empty."""
    texts = docs.select(
        col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )
    return texts.mapInArrow(
        _compute_statistics_batches, "doc_id bigint, statistics array<float>"
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features approximating a Gaussian kernel over standardised statistics, plus an intercept."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def drawn(
        cls, mean: np.ndarray, stddev: np.ndarray, width: int, seed: int = 0
    ) -> "FourierFeatures":
        # The kernel bandwidth is sqrt(dimension), which is a typical document's distance from the mean.
        scale = np.maximum(stddev, MIN_STDDEV) * np.sqrt(len(mean))
        return cls(
            mean,
            scale,
            np.random.default_rng(seed).normal(size=(len(mean), width // 2)),
        )

    @property
    def width(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        points = statistics.flatten().to_numpy().reshape(-1, len(self.mean))
        angles = (points - self.mean) / self.scale @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.hstack([features, np.ones((len(points), 1))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` for the ``features``, with an isotonic calibration curve from ridge score to probability."""

    features: FourierFeatures
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def state(self) -> dict[str, Any]:
        """Return the fitted parameters as lists. Frequencies are included because NumPy's RNG output may change."""
        arrays = {
            name: getattr(self.features, name)
            for name in ("mean", "scale", "frequencies")
        }
        arrays |= {"weights": self.weights, "curve": np.array(self.curve)}
        return {name: values.tolist() for name, values in arrays.items()}

    @classmethod
    def from_state(cls, state: dict[str, Any]) -> "QualityModel":
        arrays = {name: np.array(values) for name, values in state.items()}
        features = FourierFeatures(
            arrays["mean"], arrays["scale"], arrays["frequencies"]
        )
        return cls(features, arrays["weights"], tuple(arrays["curve"]))

    def score(self, statistics: str) -> Column:
        @arrow_udf("double")
        def quality_score(rows: pa.Array) -> pa.Array:
            return pa.array(np.interp(self.features(rows) @ self.weights, *self.curve))

        return quality_score(statistics)


def _accumulate_gram_matrices(
    features: FourierFeatures, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's Gram matrix of ``[features, label]`` for each fold, emitting one record per matrix row."""
    gram_by_fold = {}
    for batch in batches:
        rows = np.column_stack([features(batch["statistics"]), batch["label"]])
        folds = batch["fold"].to_numpy()
        for fold in np.unique(folds).tolist():
            gram_by_fold[fold] = (
                gram_by_fold.get(fold, 0) + rows[folds == fold].T @ rows[folds == fold]
            )
    for fold, matrix in gram_by_fold.items():
        yield pa.record_batch(
            {
                "fold": [fold] * len(matrix),
                "row": np.arange(len(matrix)),
                "sums": list(matrix),
            }
        )


def _build_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    partials = examples.mapInArrow(
        partial(_accumulate_gram_matrices, features),
        "fold bigint, row bigint, sums array<double>",
    )
    equations = np.zeros((FOLDS, features.width + 1, features.width + 1))
    for fold, row, sums in (
        partials.groupBy("fold", "row")
        .agg(Summarizer.sum(array_to_vector(col("sums"))))
        .collect()
    ):
        equations[fold, row] = sums.toArray()
    return equations


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:-1, :-1] + penalty * np.eye(len(equations) - 1), equations[:-1, -1]
    )


def _cross_validation_error(equations: np.ndarray, penalty: float) -> float:
    """Compute the total out-of-fold squared error using only the per-fold Gram matrices."""
    residual_coefs = (
        np.append(_solve_ridge(equations.sum(0) - gram, penalty), -1)
        for gram in equations
    )
    return sum(
        coefs @ gram @ coefs
        for coefs, gram in zip(residual_coefs, equations, strict=True)
    )


def fit_isotonic_curve(
    points: Iterable[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression to (score, mean label, weight) points, which must be in ascending score order.

    Uses the pool adjacent violators algorithm. Each pool becomes a knot at its mean score, and interpolating
    between knots preserves the ranking of scores.
    """
    pools = []
    for score, label, weight in points:
        pools.append(weight * np.array([score, label, 1.0]))
        while (
            len(pools) > 1 and pools[-2][1] * pools[-1][2] > pools[-1][1] * pools[-2][2]
        ):
            pools.append(pools.pop() + pools.pop())
    scores, labels, weights = np.transpose(pools)
    return scores / weights, labels / weights


def fit_quality_model(
    examples: DataFrame, width: int = FOURIER_FEATURES
) -> QualityModel:
    """Fit a model on all ``examples`` (``statistics``, ``label`` in [0, 1]). With no examples, it always scores 0.5.

    Penalty selection and calibration both use out-of-fold scores.
    Duplicate texts have identical statistics, so they are assigned to the same fold.
    """
    fold = pmod(xxhash64("statistics"), lit(FOLDS)).alias("fold")
    examples = materialize_table(
        examples.select("statistics", col("label").cast("double"), fold).hint(
            "rebalance"
        )
    )
    if examples.isEmpty():
        features = FourierFeatures.drawn(
            np.zeros(NUM_STATISTICS), np.ones(NUM_STATISTICS), width
        )
        return QualityModel(
            features, np.zeros(features.width), fit_isotonic_curve([(0, 0.5, 1)])
        )
    moments = Summarizer.metrics("mean", "std").summary(
        array_to_vector(col("statistics"))
    )
    features = FourierFeatures.drawn(
        *(vector.toArray() for vector in examples.agg(moments).collect()[0][0]), width
    )
    equations = _build_normal_equations(examples, features)
    penalty = min(RIDGE_PENALTIES, key=partial(_cross_validation_error, equations))
    out_of_fold_weights = np.array(
        [_solve_ridge(equations.sum(0) - gram, penalty) for gram in equations]
    )

    @arrow_udf("double")
    def predict_out_of_fold(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        scores = (features(statistics) * out_of_fold_weights[folds.to_numpy()]).sum(1)
        return pa.array(
            np.round(np.clip(scores, *SCORE_LIMITS) / SCORE_STEP) * SCORE_STEP
        )

    scored = examples.select(
        predict_out_of_fold("statistics", "fold").alias("score"), "label"
    )
    score_bins = scored.groupBy("score").agg(avg("label"), count("*")).collect()
    return QualityModel(
        features,
        _solve_ridge(equations.sum(0), penalty),
        fit_isotonic_curve(sorted(score_bins)),
    )


def _average_labels(labels: DataFrame) -> DataFrame:
    return (
        labels.groupBy("doc_id")
        .agg(avg((col("quality") == 1).cast("int")).alias("label"))
        .dropna()
    )


def score_quality(
    docs: DataFrame, labels: DataFrame, width: int = FOURIER_FEATURES
) -> DataFrame:
    """Train on ``labels`` and return each row's ``doc_id`` and ``score``, the probability that ``quality`` is 1.

    Scores depend only on the text, so identical texts score the same. Duplicate rows are preserved, and null text
    is scored as empty text. Rows with a null id are scored but excluded from training. Null or unmatched labels are
    ignored, and multiple labels for a document are averaged. Extra columns are ignored. With no usable labels every
    score is 0.5, and empty input produces an empty result.
    """
    statistics = materialize_table(compute_document_statistics(docs))
    model = fit_quality_model(statistics.join(_average_labels(labels), "doc_id"), width)
    return statistics.select("doc_id", model.score("statistics").alias("score"))


def learn_quality(
    docs: DataFrame, labels: DataFrame, width: int = FOURIER_FEATURES
) -> QualityModel:
    """Train the ``score_quality`` model for use on other documents, with the same handling of edge cases.

    Statistics are computed only for labelled documents.
    """
    label_lookup = Lookup(_average_labels(labels))
    labelled = join_lookup(
        docs.select("doc_id", "text"), label_lookup, "doc_id", "left_semi"
    )
    return fit_quality_model(
        compute_document_statistics(labelled).join(label_lookup.rows, "doc_id"), width
    )


def apply_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score documents like ``score_quality`` using an already fitted model, in one pass without a shuffle."""
    return compute_document_statistics(docs).select(
        "doc_id", model.score("statistics").alias("score")
    )


def corpus_quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document with a model trained on an 80% split of the labels."""
    held_out = crc32(col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0
    labels = load_corpus_table(spark, tables, "labels").filter(~held_out)
    scores = score_quality(load_corpus_table(spark, tables), labels)
    predicted = (col("score") >= ACCEPTANCE_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
