"""Online latent Dirichlet allocation (Hoffman, Blei and Bach, 2010) for large corpora of short documents.

MLlib runs inference one document at a time, so overhead dominates for short ones. This module vectorizes it over
thousands of documents. The updates and random draws match MLlib's, so a seed gives the same model as ``LDA.fit``.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.mllib.common import callJavaFunc
from pyspark.mllib.linalg import Matrices, Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from clickmill.session import session_settings

LEARNING_OFFSET, LEARNING_DECAY = 1.0, 0.51
# Shape of the gamma distribution for initial weights, and the convergence threshold on their mean absolute change.
START_SHAPE, TOLERANCE = 100.0, 1e-3
BATCH_DOCUMENTS = 100_000
BLOCK_TERMS = 32_768
# The coefficients of digamma's asymptotic series in 1 / x ** 2, highest power first.
DIGAMMA_SERIES = (691 / 32760, -1 / 132, 1 / 240, -1 / 252, 1 / 120, -1 / 12)


def fit_lda(
    documents: DataFrame, width: int, topics: int, passes: int, seed: int = 0
) -> LocalLDAModel:
    """Fit an MLlib model to materialized ``documents``: non-empty ``terms`` (IDs below ``width``) and ``counts``.

    Each pass draws a full-size sample with replacement. Only the topic-term sums are collected to the driver.
    """
    if topics < 2:
        raise ValueError("there must be at least two topics")
    spark = documents.sparkSession
    num_partitions = documents.rdd.getNumPartitions()
    indexed_docs = documents.select(
        monotonically_increasing_id().alias("number"), "terms", "counts"
    )
    rng = getattr(spark._jvm, "java.util.Random")(seed)
    weights = _init_weights(spark, [rng.nextLong()], topics * width).reshape(
        topics, width
    )
    iteration = 0
    for _ in range(passes):
        sample = indexed_docs.sample(True, 1.0, rng.nextLong())
        if sample.isEmpty():
            continue
        iteration, base_seed = iteration + 1, rng.nextLong()
        starts = _init_weights(
            spark,
            [base_seed + partition_id for partition_id in range(num_partitions)],
            topics,
        )
        likelihoods = np.exp(
            _digamma(weights) - _digamma(weights.sum(axis=1, keepdims=True))
        )
        partial_counts = sample.mapInArrow(
            partial(_expected_counts, likelihoods, starts), "cell bigint, count double"
        )
        with session_settings(
            spark,
            {"spark.sql.execution.arrow.maxRecordsPerBatch": str(BATCH_DOCUMENTS)},
        ):
            cells, sums = partial_counts.groupBy("cell").sum("count").toArrow().columns
        expected = np.bincount(cells.to_numpy(), sums.to_numpy(), weights.size).reshape(
            weights.shape
        )
        weights += (LEARNING_OFFSET + iteration) ** -LEARNING_DECAY * (
            expected + 1 / topics - weights
        )
    return _to_mllib_model(spark, weights, passes, seed)


def _init_weights(spark: SparkSession, seeds: list[int], count: int) -> np.ndarray:
    """Sample ``count`` gamma-distributed weights near 1 per seed, using the same random generator as MLlib."""
    twister = getattr(spark._jvm, "org.apache.commons.math3.random.MersenneTwister")
    gamma, basis = (
        getattr(spark._jvm, f"breeze.stats.distributions.{name}")
        for name in ("Gamma", "RandBasis")
    )
    samples = (
        gamma(START_SHAPE, 1 / START_SHAPE, basis(twister(seed))).sample(count)
        for seed in seeds
    )
    return np.array([sample.mkString(" ").split() for sample in samples], dtype=float)


def _digamma(x: np.ndarray) -> np.ndarray:
    """Compute MLlib's digamma for positive ``x``: the asymptotic series at ``x + 6`` minus six recurrence terms."""
    shifted, product = x + 6, x * (x + 5)
    inverse_square = 1 / (shifted * shifted)
    series = np.zeros_like(x)
    for coefficient in DIGAMMA_SERIES:
        series += coefficient
        series *= inverse_square
    # MLlib's digamma is up to 3e-9 too low: it shifts x up to 49 and flips the sign of two series terms.
    # Reproduce that error, because training passes amplify the difference.
    mllib_inv_square = 1 / np.square(x + np.maximum(np.ceil(49 - x), 0))
    series += mllib_inv_square * mllib_inv_square * (mllib_inv_square / 126 - 1 / 60)
    return (
        series
        + np.log(shifted)
        - 0.5 / shifted
        - (2 * x + 5) * (1 / product + 1 / (product + 4) + 1 / (product + 6))
    )


def _expected_counts(
    likelihoods: np.ndarray, starts: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's expected counts for each ``cell`` of the topic-term matrix (the E-step)."""
    initial_gamma = starts[TaskContext.get().partitionId()]
    expected = np.zeros_like(likelihoods)
    for batch in batches:
        for terms, counts, sample_counts in _iter_padded_blocks(batch):
            assigned = (
                _assign_counts(likelihoods.take(terms, axis=1), counts, initial_gamma)
                * sample_counts
            )
            for topic_totals, topic_counts in zip(expected, assigned, strict=True):
                topic_totals += np.bincount(
                    terms.ravel(), topic_counts.ravel(), len(topic_totals)
                )
    yield pa.record_batch({"cell": np.arange(expected.size), "count": expected.ravel()})


def _iter_padded_blocks(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (terms, zero-padded counts, times sampled) blocks, bucketed by length, one column per distinct document."""
    _, unique_rows, sample_counts = np.unique(
        batch["number"].to_numpy(), return_index=True, return_counts=True
    )
    terms, counts = (batch[name].flatten().to_numpy() for name in ("terms", "counts"))
    lengths = batch["terms"].value_lengths().to_numpy()
    offsets = (lengths.cumsum() - lengths)[unique_rows]
    lengths = lengths[unique_rows]
    length_buckets = np.ceil(2 * np.log2(lengths + 1))
    for bucket in np.unique(length_buckets):
        doc_indices = np.flatnonzero(length_buckets == bucket)
        positions = np.arange(lengths[doc_indices].max())[:, None]
        for block in np.array_split(
            doc_indices,
            min(len(doc_indices), 1 + len(doc_indices) * len(positions) // BLOCK_TERMS),
        ):
            valid_mask = positions < lengths[block]
            flat_indices = offsets[block] + positions * valid_mask
            yield terms[flat_indices], counts[flat_indices] * valid_mask, sample_counts[
                block
            ]


def _assign_counts(
    likelihoods: np.ndarray, counts: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Distribute ``counts`` (term, document) across topics, given term ``likelihoods`` (topic, term, document)."""
    gamma = np.repeat(start[:, None], counts.shape[1], axis=1)
    topic_weights, final_weights = np.exp(_digamma(gamma)), np.empty_like(gamma)
    doc_indices, active = np.arange(counts.shape[1]), np.ones(
        counts.shape[1], dtype=bool
    )
    active_likelihoods, active_counts = likelihoods, counts
    while len(doc_indices):
        scaled = active_counts / (
            np.einsum("ktd,kd->td", active_likelihoods, topic_weights) + 1e-100
        )
        prev_gamma, gamma = gamma, topic_weights * np.einsum(
            "ktd,td->kd", active_likelihoods, scaled
        ) + 1 / len(start)
        topic_weights = np.exp(_digamma(gamma))
        converged = active & ~(np.abs(gamma - prev_gamma).mean(axis=0) > TOLERANCE)
        final_weights[:, doc_indices[converged]] = topic_weights[:, converged]
        active &= ~converged
        # Dropping converged documents copies the arrays, so wait until at least 20% have converged.
        if np.count_nonzero(active) <= 0.8 * len(active):
            (
                doc_indices,
                gamma,
                topic_weights,
                active_likelihoods,
                active_counts,
                active,
            ) = [
                values.compress(active, axis=-1)
                for values in (
                    doc_indices,
                    gamma,
                    topic_weights,
                    active_likelihoods,
                    active_counts,
                    active,
                )
            ]
    unnormalized_phi = likelihoods * final_weights[:, None]
    return unnormalized_phi * (counts / (unnormalized_phi.sum(axis=0) + 1e-100))


def _to_mllib_model(
    spark: SparkSession, weights: np.ndarray, passes: int, seed: int
) -> LocalLDAModel:
    """Wrap the topic-term ``weights`` in an MLlib model that supports transform, save and load."""
    topics, width = weights.shape
    estimator = LDA(
        k=topics,
        maxIter=passes,
        subsamplingRate=1.0,
        optimizeDocConcentration=False,
        seed=seed,
    )
    estimator.setParams(learningOffset=LEARNING_OFFSET, learningDecay=LEARNING_DECAY)
    mllib_cls, ml_cls = (
        getattr(spark._jvm, f"org.apache.spark.{api}.clustering.LocalLDAModel")
        for api in ("mllib", "ml")
    )
    matrix = Matrices.dense(width, topics, weights.ravel())
    prior = 1 / topics
    mllib_model = callJavaFunc(
        spark.sparkContext,
        mllib_cls,
        matrix,
        Vectors.dense([prior] * topics),
        prior,
        START_SHAPE,
    )
    return estimator._copyValues(
        LocalLDAModel(ml_cls(estimator.uid, width, mllib_model, spark._jsparkSession))
    )
