"""Tests for the Wu-Manber search against a brute-force sliding-window reference implementation."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickmill.llm import decontamination
from clickmill.llm.decontamination import (
    WORD_TRANSLATION_TABLE,
    BenchmarkIndex,
    benchmark_contamination,
    find_contamination,
)
from clickmill.llm.words import WordBatch
from tests.llm.texts import (
    texts_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df, physical_plan, collect_sorted

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(texts, items, window=13):
    """Return the word count, matched word positions and matched benchmark item ids for each document id."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window, 0) + 1 if words else 0):
            item_ids_by_ngram[tuple(words[start : start + window])].add(
                "" if item_id is None else str(item_id)
            )
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    results = {}
    for doc_id, text in texts.items():
        words = tokenize_words(text)
        hits = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hits.update(range(start, start + length))
                    item_ids |= matched_ids
        results[doc_id] = len(words), sorted(hits), sorted(item_ids)
    return results


def positions(spans):
    return [
        position for span in spans for position in range(span["start"], span["end"])
    ]


@given(
    st.lists(st.text("ab ", max_size=700), max_size=4),
    st.lists(st.text("ab ", max_size=40), max_size=5),
)
@settings(deadline=None)
def test_shifts_never_skip_a_match(texts, items):
    schema = pa.schema({"item_id": pa.string(), "text": pa.string()})
    table = pa.table(
        {"item_id": [str(i) for i in range(len(items))], "text": items}, schema
    )
    spans, item_ids = BenchmarkIndex(table, 6).search(
        WordBatch(pa.array(texts, pa.string()), WORD_TRANSLATION_TABLE)
    )
    expected = brute_force(dict(enumerate(texts)), enumerate(items), 6)
    assert [positions(row) for row in spans.to_pylist()] == [
        hits for _, hits, _ in expected.values()
    ]
    assert [sorted(row) for row in item_ids.to_pylist()] == [
        ids for *_, ids in expected.values()
    ]


def test_shifts_skip_most_uncontaminated_text():
    rng = random.Random(1)
    index = BenchmarkIndex(
        pa.table(
            {
                "item_id": ["1"] * 200,
                "text": [generate_text(rng, 40) for _ in range(200)],
            }
        ),
        13,
    )
    (table,) = index.tables
    assert np.mean(table.shifts) > 9


def make_index(items):
    return BenchmarkIndex(
        pa.table({"item_id": [str(i) for i in range(len(items))], "text": items}), 13
    )


def assert_search_matches_brute_force(index, texts, items):
    spans, item_ids = index.search(WordBatch(pa.array(texts), WORD_TRANSLATION_TABLE))
    expected = brute_force(dict(enumerate(texts)), enumerate(items)).values()
    assert [positions(row) for row in spans.to_pylist()] == [
        hits for _, hits, _ in expected
    ]
    assert [sorted(row) for row in item_ids.to_pylist()] == [
        ids for *_, ids in expected
    ]


def test_phrase_shared_by_all_items_adds_no_candidates():
    rng = random.Random(3)
    items = [
        f"{generate_text(rng, 15)} which of the following {generate_text(rng, 5)}"
        for _ in range(2000)
    ]
    texts = [
        f"{generate_text(rng, 50)} which of the following {generate_text(rng, 50)}"
        for _ in range(200)
    ] + items[:3]
    index = make_index(items)
    words = WordBatch(pa.array(texts), WORD_TRANSLATION_TABLE)
    (table,) = index.tables
    candidates, _ = table.candidates(index._symbols(words), words.left)
    assert len(candidates) == 3 * (24 - 12)
    assert_search_matches_brute_force(index, texts, items)


def test_hash_collisions_do_not_affect_results(monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "_hashes",
        lambda symbols, ends, length: np.zeros(len(ends), np.uint64),
    )
    rng = random.Random(4)
    items = [generate_text(rng, length) for length in (1, 4, 13, 20, 20)]
    assert_search_matches_brute_force(
        make_index(items), [generate_text(rng, 80), *items[1:4], ""], items
    )


def test_shared_preamble_matches_all_items_in_chunks(monkeypatch):
    monkeypatch.setattr(decontamination, "OWNERS_AT_ONCE", 250)
    rng = random.Random(5)
    preamble = generate_text(rng, 20)
    items = [f"{preamble} {generate_text(rng, 5)}" for _ in range(100)]
    assert_search_matches_brute_force(
        make_index(items), [preamble, generate_text(rng, 30), items[7], preamble], items
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 900])
def test_edge_cases_match_brute_force(spark, block_bytes):
    rng = random.Random(2)
    items = [
        (item_id, generate_text(rng, length))
        for item_id, length in enumerate([2, 5, 12, 13, 14, 30, 30, 60, 25, 25, 25])
    ]
    items += [
        (None, "Naïve WORD"),
        (20, None),
        (21, "?!"),
        (22, items[5][1]),
        items[6],
        (23, "word"),
    ]
    rows = [
        (item_id, f"{generate_text(rng, 30)} {text.upper()}--{generate_text(rng, 9)}")
        for item_id, text in items[:11]
    ]
    rows += [
        (100 + item_id, f"{text} {items[item_id + 1][1]}")
        for item_id, text in items[:10]
    ]
    rows += [
        (200, "naïve, word"),
        (201, " ".join(items[7][1].split()[20:32])),
        *make_edge_case_rows(rng),
    ]
    benchmark = with_conflicting_columns(make_df(spark, items, BENCHMARK_SCHEMA))
    results = find_contamination(
        documents(spark, rows), benchmark, block_bytes=block_bytes
    ).collect()
    assert len(results) == len(texts_by_id(rows))
    assert {
        r.doc_id: (r.n_words, positions(r.spans), r.item_ids) for r in results
    } == brute_force(texts_by_id(rows), items)
    assert all(row.n_hit == len(positions(row.spans)) for row in results)


def test_exactly_five_percent_overlap_is_contaminated(spark):
    docs = documents(
        spark, [(1, "needle " + "hay " * 19), (2, "needle " + "hay " * 20), (3, None)]
    )
    result = find_contamination(docs, make_df(spark, [(1, "Needle")], BENCHMARK_SCHEMA))
    assert collect_sorted(result.select("doc_id", "contaminated")) == [
        (1, True),
        (2, False),
        (3, False),
    ]


def test_filters_contaminated_documents_in_one_pass_without_shuffle(spark):
    docs = make_df(
        spark,
        [(1, "a needle", "en"), (2, "hay", None)],
        "doc_id bigint, text string, lang string",
    )
    result = find_contamination(
        docs,
        make_df(spark, [(1, "needle")], BENCHMARK_SCHEMA),
        carried=["text", "lang"],
    )
    clean_docs = result.filter("NOT contaminated").select(*docs.columns)
    assert physical_plan(clean_docs).count(
        "search_benchmark("
    ) == 1 and "Exchange" not in physical_plan(clean_docs)
    assert collect_sorted(clean_docs) == [(2, "hay", None)]


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), make_df(spark, [(1, "a")], BENCHMARK_SCHEMA)
        ).count()
        == 0
    )
    result = find_contamination(
        documents(spark, [(1, "a b")]), make_df(spark, [], BENCHMARK_SCHEMA)
    )
    assert collect_sorted(result) == [(1, 2, [], 0, [], False)]


def test_sample_corpus_matches_brute_force(spark, sample_tables):
    tables_dir = sample_tables("sf0.001")
    texts = dict(sample_rows(tables_dir, "documents", "doc_id", "text"))
    expected = brute_force(
        texts, sample_rows(tables_dir, "benchmark", "item_id", "text")
    )
    result = benchmark_contamination(spark, tables_dir)
    assert physical_plan(result).count(
        "search_benchmark("
    ) == 1 and "Exchange" not in physical_plan(result)
    assert collect_sorted(result) == [
        (
            doc_id,
            n,
            len(hits),
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            20 * len(hits) >= n > 0,
        )
        for doc_id, (n, hits, ids) in sorted(expected.items())
    ]
