"""Test that models give the same predictions after saving and loading. The email address is synthetic test data."""

import random

import numpy as np
import pytest

from clickmill.llm.pii import redact_pii
from clickmill.llm.pii_patterns import Span
from clickmill.llm.quality_model import (
    QualityModel,
    apply_quality,
    learn_quality,
    score_quality,
)
from clickmill.llm.saved import load_model, save_model
from clickmill.llm.tagger import Tagger
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, physical_plan, collect_sorted

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_loaded_quality_model_matches_single_run_scores(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, 60).replace(" ", "$$ " if n % 3 == 0 else " "))
        for n in range(120)
    ] + make_edge_case_rows(rng, 5000)
    docs_df = documents(spark, rows)
    labels_df = with_conflicting_columns(
        make_df(
            spark,
            [(n, int(n % 3 > 0)) for n in range(-10, 80)] + [(None, 1)],
            LABELS_SCHEMA,
        )
    )
    save_model(
        spark, learn_quality(docs_df, labels_df, width=32), str(tmp_path / "model")
    )
    model = load_model(spark, QualityModel, str(tmp_path / "model"))

    scored_df = apply_quality(make_df(spark, rows, "doc_id bigint, text string"), model)
    assert "Exchange" not in physical_plan(scored_df)
    scores = collect_sorted(scored_df)
    expected = collect_sorted(score_quality(docs_df, labels_df, width=32))
    assert len(scores) == len(expected) and dict(scores) == pytest.approx(
        dict(expected), abs=1e-6
    )
    with pytest.raises(ValueError, match="holds no Tagger"):
        load_model(spark, Tagger, str(tmp_path / "model"))


def test_model_trained_on_empty_corpus_returns_neutral_scores(spark):
    model = QualityModel.from_state(
        learn_quality(documents(spark, []), make_df(spark, [], LABELS_SCHEMA)).state()
    )
    assert collect_sorted(
        apply_quality(documents(spark, [(1, "one text"), (2, None)]), model)
    ) == [(1, 0.5), (2, 0.5)]


def test_loaded_tagger_preserves_kinds_and_weights(spark, tmp_path):
    tagger = Tagger(["name"])
    text = "ask Ana Lima at ana@mail.example.org"
    tagger.fit([(text, [Span(4, tagger.kinds.index("name"), 12)])], steps=40, batch=2)
    save_model(spark, tagger, str(tmp_path / "tagger"))
    loaded = load_model(spark, Tagger, str(tmp_path / "tagger"))
    assert loaded.kinds == tagger.kinds and all(
        map(np.array_equal, loaded.weights, tagger.weights)
    )
    assert collect_sorted(
        documents(spark, [(1, text)]).select(redact_pii("text", loaded))
    ) == [("ask [NAME] at [EMAIL]",)]
