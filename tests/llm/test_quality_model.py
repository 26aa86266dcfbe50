"""Test the quality model's kernel approximation, aggregated normal equations, calibration and held-out accuracy."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from clickmill.llm.quality_model import (
    NUM_STATISTICS,
    FourierFeatures,
    corpus_quality_scores,
    fit_quality_model,
    fit_isotonic_curve,
    score_quality,
)
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(30, 4))
    features = FourierFeatures.drawn(np.zeros(4), np.ones(4), 8000)(
        pa.array(points.tolist())
    )[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(2) / (2 * 4))
    assert np.abs(features @ features.T - kernel).max() < 0.05


@given(st.lists(st.integers(0, 1), min_size=1, max_size=12))
def test_isotonic_curve_matches_min_max_formula(labels):
    scores, fitted = fit_isotonic_curve((i, label, 1) for i, label in enumerate(labels))
    expected = [
        max(
            min(np.mean(labels[low : high + 1]) for high in range(i, len(labels)))
            for low in range(i + 1)
        )
        for i in scores.astype(int)
    ]
    assert fitted.tolist() == pytest.approx(expected)


def test_fit_on_noisy_nonlinear_labels_is_calibrated_and_partition_invariant(spark):
    rng = np.random.default_rng(1)
    points = np.pad(rng.normal(size=(6000, 1)), ((0, 0), (0, NUM_STATISTICS - 1)))
    true_probs = np.where(np.abs(points[:, 0]) < 0.7, 0.9, 0.2)
    rows = list(
        zip(
            points.tolist(),
            (rng.random(6000) < true_probs).astype(float).tolist(),
            true_probs.tolist(),
            strict=True,
        )
    )
    schema = "statistics array<float>, label double, truth double"
    train_df = make_df(spark, rows[:5000], schema)
    test_df = make_df(spark, rows[5000:], schema)
    model = fit_quality_model(train_df, width=64)
    scored_rows = test_df.select(model.score("statistics"), "truth").collect()
    assert np.mean([abs(score - true_prob) for score, true_prob in scored_rows]) < 0.05
    assert fit_quality_model(
        train_df.repartition(7), width=64
    ).weights == pytest.approx(model.weights, abs=1e-4)


def test_handles_edge_case_rows_and_labels(spark):
    rng = random.Random(2)
    texts = [generate_text(rng, rng.randrange(30, 200)) for _ in range(300)]
    rows = [
        (n, text.replace(" ", "$$$ ") if n % 4 == 0 else text)
        for n, text in enumerate(texts)
    ] + make_edge_case_rows(rng)
    labels = [(n, int(n % 4 > 0)) for n in range(200)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (10**6, 0),
        (-1, 0),
        (-9, 1),
    ]
    scored_rows = collect_sorted(
        score_quality(
            documents(spark, rows),
            with_conflicting_columns(make_df(spark, labels, LABELS_SCHEMA)),
        )
    )
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert all((scores[n] > 0.5) == (n % 4 > 0) for n in range(200, 300))
    assert scores[-1] == scores[-2] and scores[-9] == scores[2**63 - 1]


def test_handles_empty_tables_and_single_label(spark):
    docs_df = documents(spark, [(1, "one text"), (2, None)])
    assert collect_sorted(
        score_quality(docs_df, make_df(spark, [], LABELS_SCHEMA))
    ) == [(1, 0.5), (2, 0.5)]
    assert collect_sorted(
        score_quality(docs_df, make_df(spark, [(1, 1)], LABELS_SCHEMA))
    ) == [(1, 1.0), (2, 1.0)]
    assert (
        score_quality(
            documents(spark, []), make_df(spark, [(1, 1)], LABELS_SCHEMA)
        ).count()
        == 0
    )


def test_sample_corpus_held_out_accuracy(spark, sample_tables):
    tables = sample_tables("sf0.1")
    labels = dict(sample_rows(tables, "labels", "doc_id", "quality"))
    scored_rows = corpus_quality_scores(spark, tables).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored_rows)
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert len(predictions) > 50 and predictions.count(label) > 0.95 * len(
            predictions
        )
