"""Test quality counts against plain Python, and robust covariance against exhaustive search and injected outliers."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from clickmill.llm.outliers import RobustCovarianceEstimator
from clickmill.llm.quality_rules import (
    COUNT_COLUMNS,
    corpus_quality_verdicts,
    judge_quality,
)
from tests.llm.texts import (
    ascii_words,
    documents,
    make_edge_case_rows,
    generate_text,
    sample_rows,
)
from tests.support import make_df, sort_rows, collect_sorted

POINTS_SCHEMA = "id bigint, stratum bigint, point array<double>"


def reference_counts(text):
    text = text or ""
    words = ascii_words(text)
    lines = [line for line in text.split("\n") if ascii_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(start, start + 5)
        }
    )
    counts = (
        len(words),
        len(b"".join(words).decode()),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        num_repeated_words,
        len(words) < 10 or 100 * num_repeated_words > 20 * len(words),
    )


def test_counts_match_reference_on_edge_case_rows(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "é#", " ", " ", " ", "\n", "\r\n", "\v"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(150))), None, None)
        for n in range(150)
    ] + make_edge_case_rows(rng)
    text_at_threshold = "a b c d e " * 2 + " ".join(map(str, range(40)))
    rows += [
        (200, text_at_threshold),
        (201, text_at_threshold.removesuffix(" 39")),
        (202, "la " * 5),
        (203, "la " * 6),
    ]
    verdicts_df = judge_quality(documents(spark, rows))
    expected = sort_rows((doc_id, *reference_counts(text)) for doc_id, text, *_ in rows)
    assert (
        collect_sorted(verdicts_df.select("doc_id", *COUNT_COLUMNS, "base_failed"))
        == expected
    )
    assert verdicts_df.filter("kept IS NULL OR kept AND base_failed").count() == 0


def test_concentration_steps_reach_minimum_covariance_determinant(spark):
    rng = np.random.default_rng(2)
    points = np.vstack(
        [
            rng.normal(size=(9, 2)) @ [[1, 0.9], [0, 0.3]],
            rng.normal(size=(6, 2)) * 3 + [6, -6],
        ]
    )
    subsets = combinations(range(15), 9)
    covariances = {
        subset: np.cov(points[list(subset)].T, bias=True) + 1e-4 * np.eye(2)
        for subset in subsets
    }
    best_subset = min(
        covariances, key=lambda subset: np.linalg.det(covariances[subset])
    )
    points_df = make_df(
        spark, [(i, 0, point) for i, point in enumerate(points.tolist())], POINTS_SCHEMA
    )
    (estimate,) = (
        RobustCovarianceEstimator(points_df, [0.01, 0.01]).concentrated().collect()
    )
    assert estimate.centre == pytest.approx(points[list(best_subset)].mean(0))
    assert estimate.precision == pytest.approx(
        np.linalg.inv(covariances[best_subset]).ravel()
    )
    assert estimate.log_determinant == pytest.approx(
        np.linalg.slogdet(covariances[best_subset])[1]
    )


def test_detects_outliers_in_each_stratum_at_25_percent_contamination(
    spark, either_route
):
    rng, rows = np.random.default_rng(3), []
    for stratum, size in enumerate([2000, 200]):
        # The outliers are not extreme in any single dimension, and the strata have opposite correlations.
        points = rng.normal(size=(size, 2)) @ [[1, 1], [0, 0.2]]
        points[: size // 4] = rng.normal(size=(size // 4, 2)) * 0.3 + [1.5, -1.5]
        rows += [
            (i - size // 4, stratum, point)
            for i, point in enumerate((points * [1, 1 - 2 * stratum]).tolist())
        ]
    distance_rows = (
        RobustCovarianceEstimator(make_df(spark, rows, POINTS_SCHEMA), [0.01, 0.01])
        .distances()
        .collect()
    )
    assert len(distance_rows) == len(rows) and all(
        (row.distance > 5.5) == (row.id < 0) for row in distance_rows
    )


def test_outlier_baseline_is_estimated_per_source(spark):
    rng, rows = random.Random(4), []
    for doc_id in range(120):
        text = generate_text(rng, rng.randrange(60, 300))
        source = "tables" if doc_id < 60 else "news"
        rows.append(
            (
                doc_id,
                (
                    text.replace(" ", " | ")
                    if (doc_id < 60) != (doc_id % 12 == 0)
                    else text
                ),
                "en",
                source,
            )
        )
    rows.append((121, generate_text(rng, 80).upper(), "de", None))
    verdicts_df = judge_quality(documents(spark, rows)).select("doc_id", "kept")
    assert collect_sorted(verdicts_df) == [
        (doc_id, doc_id % 12 > 0) for doc_id, *_ in rows
    ]


def test_empty_corpus(spark):
    assert judge_quality(documents(spark, [])).count() == 0


def test_sample_corpus_verdicts_match_quality_labels(spark, sample_tables):
    tables = sample_tables("sf0.01")
    texts = dict(sample_rows(tables, "documents", "doc_id", "text"))
    labels = dict(sample_rows(tables, "labels", "doc_id", "quality"))
    verdict_rows = corpus_quality_verdicts(spark, tables).collect()
    assert {row.doc_id: row[1:7] for row in verdict_rows} == {
        doc_id: reference_counts(text) for doc_id, text in texts.items()
    }
    for label in (0, 1):
        verdicts = [
            row.kept
            for row in verdict_rows
            if not row.base_failed and labels.get(row.doc_id) == label
        ]
        assert len(verdicts) > 20 and verdicts.count(label) >= 0.98 * len(verdicts)
