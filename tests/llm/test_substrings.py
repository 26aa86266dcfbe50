"""Test substring deduplication by length doubling against brute-force enumeration of every window."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest

from clickmill.llm.substrings import (
    Level,
    corpus_without_repeats,
    remove_repeated_passages,
)
from tests.llm.texts import (
    ascii_words,
    texts_by_id,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    sample_rows,
)
from tests.support import collect_sorted


def holders(words_by_id, length):
    """Map each document ID to a list with one set per window: the IDs of all documents containing that window."""
    inverted_index = defaultdict(set)
    postings = {
        doc_id: [
            inverted_index[hash(tuple(words[start : start + length]))]
            for start in range(len(words) - length + 1)
        ]
        for doc_id, words in words_by_id.items()
    }
    for doc_id, doc_postings in postings.items():
        for doc_ids in doc_postings:
            doc_ids.add(doc_id)
    return postings


def brute_force(texts, window=50, max_length=10**9):
    words_by_id = {doc_id: ascii_words(text) for doc_id, text in texts.items()}
    longest_repeats = dict.fromkeys(texts, 0)
    length, candidates = window, words_by_id
    while candidates and length <= max_length:
        postings = holders(candidates, length)
        candidates = {
            doc_id: words_by_id[doc_id]
            for doc_id in candidates
            if any(len(doc_ids) > 1 for doc_ids in postings[doc_id])
        }
        longest_repeats = longest_repeats | dict.fromkeys(candidates, length)
        length = 2 * length
    for doc_id, doc_postings in sorted(holders(words_by_id, window).items()):
        removed_positions = {
            i
            for start, doc_ids in enumerate(doc_postings)
            if min(doc_ids) < doc_id
            for i in range(start, start + window)
        }
        deduplicated_text = b" ".join(
            word
            for i, word in enumerate(words_by_id[doc_id])
            if i not in removed_positions
        )
        yield doc_id, len(words_by_id[doc_id]), len(
            removed_positions
        ), deduplicated_text.decode(), longest_repeats[doc_id]


def outcome(result_df):
    return collect_sorted(
        result_df.select("doc_id", "n_words", "n_removed", "text", "longest_repeat")
    )


def test_matches_brute_force_on_repeated_passages_and_edge_case_rows(
    spark, either_route
):
    rng = random.Random(1)
    rows = make_edge_case_rows(rng, 60_000)
    for num_words in (12, 26, 49, 50, 51, 99, 100, 230):
        passage = generate_text(rng, num_words)
        texts = [
            passage,
            f"{generate_text(rng, 70)}\n{passage}",
            f"{passage}\t{generate_text(rng, 3)} {passage}",
            passage.lower(),
        ]
        rows += [
            (rng.randrange(10**9), text)
            for text in [*texts, apply_random_edits(rng, passage, 1)]
        ]
    single_doc_passage = generate_text(rng, 60)
    rows += [
        (1, f"{single_doc_passage} {single_doc_passage}"),
        (2, "la " * 300),
        (3, "la " * 120 + "di"),
        (4, texts_by_id(rows)[-7][5000:6000]),
    ]
    assert outcome(remove_repeated_passages(documents(spark, rows))) == list(
        brute_force(texts_by_id(rows))
    )


@pytest.mark.parametrize(("window", "longest"), [(1, 2), (3, 3), (11, 50)])
def test_matches_brute_force_on_two_word_vocabulary_with_many_ties(
    spark, window, longest
):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(60))))
        for doc_id in range(40)
    ]
    rows.append((40, max((text for _, text in rows), key=len)))
    result_df = remove_repeated_passages(documents(spark, rows), window, longest)
    assert outcome(result_df) == list(brute_force(dict(rows), window, longest))


def test_level_lengths_double_and_first_level_samples_few_positions():
    levels = [Level.first(50)]
    while len(levels) < 5:
        levels.append(levels[-1].doubled())
    assert [level.length for level in levels] == [13, 26, 50, 100, 200]
    (sampled_positions,) = levels[0].tested(
        [
            pa.record_batch(
                {"doc_id": [1], "text": [generate_text(random.Random(2), 20_000)]}
            )
        ]
    )
    assert len(sampled_positions) < 20_000 / 17


def test_empty_corpus(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force(spark, sample_tables):
    tables = sample_tables("sf0.01")
    expected = brute_force(dict(sample_rows(tables, "documents", "doc_id", "text")))
    assert collect_sorted(corpus_without_repeats(spark, tables)) == [
        (*counts, hashlib.sha256(text.encode()).hexdigest(), longest_repeat)
        for *counts, text, longest_repeat in expected
    ]
