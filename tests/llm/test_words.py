"""Tests for the shared operator helpers: tokenization, document deduplication and running totals."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clickmill.llm.corpus import deduplicate_by_doc_id, with_running_total
from clickmill.llm.words import WordBatch, slice_batches, window_hashes
from clickmill.session import session_settings
from tests.llm.texts import ascii_words, documents
from tests.support import collect_sorted

TEXTS = st.lists(st.none() | st.text("ab é\t\n\x00 ", max_size=90), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_words_and_hashes_match_python_split(texts):
    words = WordBatch(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [ascii_words(text) for text in texts]
    flat_words = [word.decode() for text in expected for word in text]
    assert words.strings().to_pylist() == flat_words
    assert words.counts.tolist() == [len(text) for text in expected]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(flat_words, hashes, strict=True)))
        == len(set(flat_words))
        == len(set(hashes))
    )


@given(st.lists(st.text("ab ", max_size=40), max_size=6), st.integers(1, 9))
@settings(deadline=None)
def test_window_hashes_match_iff_windows_are_equal(texts, length):
    words = WordBatch(pa.array(texts, pa.string()))
    windows = [
        tuple(text.split()[start : start + length])
        for text in texts
        for start in range(len(text.split()))
    ]
    hashes = window_hashes(words.hashes(), words.left, length).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_slice_batches_does_not_split_rows():
    texts = ["aaaa", None, "b" * 50, "", "cccc", "dddd", "eeee"]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], limit=8)
    ]
    assert len(slices) > 1 and sum(slices, []) == texts


def test_deduplication_keeps_max_text_per_doc_id(spark, either_route):
    rows = [
        (1, "a", "en", "x"),
        (1, "b", None, "y"),
        *[(2, None, "de", "z")] * 2,
        (None, "c", "fr", "x"),
    ]
    assert collect_sorted(deduplicate_by_doc_id(documents(spark, rows), "source")) == [
        (1, "b", "y"),
        (2, None, "z"),
    ]


def test_running_totals_are_contiguous_and_independent_of_partition_count(spark):
    df = spark.range(900).selectExpr(
        "id", "id % 3 = 0 AS hot", "id % 2 AS urgency", "id % 5 AS weight"
    )
    results = []
    for partitions in ("2", "37"):
        with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
            totals_df = with_running_total(df, ["id"], ["hot"], ["urgency"], "weight")
            results.append(
                collect_sorted(
                    totals_df.select("hot", "urgency", "before", "weight", "id")
                )
            )
    assert results[0] == results[1]
    for hot in (False, True):
        preceding_totals, weights = np.array(
            [row[2:4] for row in results[0] if row[0] == hot]
        ).T
        assert (preceding_totals == np.cumsum(weights) - weights).all()
