"""Test token IDs against the reference tokenizer, bin packing against exhaustive search, and the packing round trip."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickmill.llm import tokens
from clickmill.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_pieces,
    packed_corpus,
    plan_bins,
)
from clickmill.llm.tokens import CachingEncoder, tokenize_into_pieces
from tests.llm.texts import (
    texts_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def definition(filename="word_bpe_49k.json"):
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def encoder():
    return CachingEncoder(definition())


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(definition())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_valid_packing(rows, capacity):
    """Assert that offsets and sequence IDs are contiguous and sequences fit the capacity; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


EDGE_CASE_STRINGS = [
    " ",
    "\n",
    "\u00a0",
    "\x1c",
    "\u0301",
    "'s",
    "ΑΣ",
    "İ",
    "<|endoftext|>",
    "a",
]
FRAGMENTS = st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=4)


@given(st.lists(st.none() | st.lists(FRAGMENTS, max_size=12).map("".join), max_size=5))
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(encoder, encode, texts):
    assert encoder.by_word
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [
        token_ids[start:end].tolist()
        for start, end in zip(offsets, offsets[1:], strict=False)
    ] == [*map(encode, texts)]


def test_cache_eviction_does_not_change_token_ids(encoder, encode, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 50)
    rng = random.Random(1)
    for text in (generate_text(rng, 40) for _ in range(5)):
        assert encoder.encode(pa.array([text]))[0].tolist() == encode(text)
        assert len(encoder.words) <= 90


def test_whitespace_preserving_tokenizer_uses_full_text_encoding():
    encoder = CachingEncoder(definition("byte_bpe_50k.json"))
    text = "two  spaces\nand a line"
    assert not encoder.by_word
    assert (
        encoder.tokenizer.decode(encoder.encode(pa.array([text, None]))[0].tolist())
        == text
    )


@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
def test_subset_sum_solution_is_optimal(lengths, capacity):
    selected = solve_subset_sum(sorted(set(lengths)), Counter(lengths), capacity)
    sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    assert selected <= Counter(lengths)
    assert sum(selected.elements()) == max(total for total in sums if total <= capacity)


def test_bin_plan_beats_best_fit_and_stays_small_for_large_corpus():
    # Best-fit decreasing would put 4 and 5 in the same bin and need three bins.
    assert (
        sum(num_bins for _, num_bins in plan_bins(Counter([5, 4, 3, 3, 3, 2]), 10)) == 2
    )
    rng = random.Random(2)
    histogram = {
        length: rng.randrange(10**11 // length) + 1 for length in range(1, 513)
    }
    plan = list(plan_bins(histogram, 512))
    packed_counts = Counter()
    for pattern, num_bins in plan:
        packed_counts.update(
            {length: count * num_bins for length, count in pattern.items()}
        )
    assert packed_counts == histogram and len(plan) < 1500
    assert (
        sum(num_bins for _, num_bins in plan)
        < 1.001 * sum(length * n for length, n in histogram.items()) / 512
    )


def test_edge_case_rows_round_trip_through_packed_sequences(
    spark, encode, either_route
):
    rng = random.Random(3)
    rows = [
        (1, "a " * 63),
        (2, "a " * 64),
        *((n, generate_text(rng, n)) for n in range(3, 40)),
        *make_edge_case_rows(rng, 30_000),
    ]
    packed_df = pack_pieces(
        with_conflicting_columns(
            tokenize_into_pieces(documents(spark, rows), 64)
        ).selectExpr("*", "0 AS offset"),
        64,
    )
    packed_rows = packed_df.collect()
    restored_ids = defaultdict(list)
    assert_valid_packing(packed_rows, 64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    for row in sorted(packed_rows, key=lambda row: row.piece):
        assert (
            row.start == len(restored_ids[row.doc_id]) == 64 * row.piece
            and row.before == "clash"
        )
        restored_ids[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert restored_ids == {
        doc_id: [*encode(text), 1] for doc_id, text in texts_by_id(rows).items()
    }


def test_packs_duplicate_pieces_and_rejects_invalid_lengths(spark):
    pieces_df = make_df(spark, [(1, 0, 4)] * 5 + [(None, None, 4)], PIECES_SCHEMA)
    assert assert_valid_packing(pack_pieces(pieces_df, 8).collect(), 8) == 3
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            make_df(
                spark, [(1, 0, 9), (2, 0, 0), (3, 0, None), (4, 0, 8)], PIECES_SCHEMA
            ),
            8,
        )


def test_empty_corpus(spark):
    assert pack_pieces(tokenize_into_pieces(documents(spark, []), 64), 64).count() == 0


def test_sample_corpus_packs_into_minimum_number_of_sequences(
    spark, sample_tables, encode
):
    tables = sample_tables("sf0.01")
    packed_rows = packed_corpus(spark, tables).collect()
    texts = sample_rows(tables, "documents", "doc_id", "text")
    token_ids = {doc_id: np.array([*encode(text), 1], "<u4") for doc_id, text in texts}
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(row.length for row in packed_rows) == total_tokens
    assert all(
        row.ids_crc32 == zlib.crc32(token_ids[row.doc_id][row.start : row.start + 4096])
        for row in packed_rows
    )
    assert assert_valid_packing(packed_rows, 4096) == -(-total_tokens // 4096)
