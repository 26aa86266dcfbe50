"""Tests for the partition-based Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from clickmill.llm import jaccard
from clickmill.llm.jaccard import near_duplicate_groups, find_similar_pairs
from clickmill.llm.segments import ShingleProcessor, SizeBands, flag_shared_signatures
from clickmill.session import session_settings
from tests.llm.texts import (
    texts_by_id,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)
from tests.support import LARGE_DATA_SETTINGS, make_df, collect_sorted


def shingle_sets(texts, length):
    words_by_id = {
        doc_id: text.encode().lower().split() for doc_id, text in texts.items()
    }
    return {
        doc_id: {
            tuple(words[start : start + length])
            for start in range(max(len(words) - length, 0) + 1)
            if words
        }
        for doc_id, words in words_by_id.items()
    }


def all_similar_pairs(sets, threshold):
    pairs = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2))
    scored = (
        (a, b, Fraction(overlap, len(sets[a]) + len(sets[b]) - overlap))
        for a, b, overlap in pairs
        if overlap
    )
    return [
        (a, b, float(similarity))
        for a, b, similarity in scored
        if similarity >= Fraction(str(threshold))
    ]


def brute_force(texts, length, threshold):
    sets = shingle_sets(texts, length)
    groups = {doc_id: {doc_id} for doc_id in sets}
    for a, b, _ in all_similar_pairs(sets, threshold):
        if groups[a] is not groups[b]:
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return sorted(
        (doc_id, len(sets[doc_id]), min(group)) for doc_id, group in groups.items()
    )


def make_near_duplicate_texts(rng):
    """Generate texts of varied lengths with variants above and below any threshold, some linked only transitively."""
    texts = []
    for num_words in [1, 3, 6, 9, 14, 20, 30, 45, 66, 100, 150, 230, 700]:
        variants = [generate_text(rng, num_words)]
        for _ in range(60 if num_words == 150 else 14):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(0, 1 + num_words // 30)
                )
            )
        texts += variants
    boilerplate = generate_text(rng, 80)
    texts += [
        f"{boilerplate} {generate_text(rng, num_words)}"
        for num_words in range(0, 60, 2)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_match_brute_force_with_edge_cases(spark):
    rng = random.Random(1)
    rows = make_near_duplicate_texts(rng) + make_edge_case_rows(rng, 60_000)
    rows.append((1000, apply_random_edits(rng, texts_by_id(rows)[-7], 500)))
    assert collect_sorted(near_duplicate_groups(documents(spark, rows))) == brute_force(
        texts_by_id(rows), 5, 0.8
    )


def test_groups_match_brute_force_with_hot_keys_and_long_posting_lists(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "PAGE_SETS", 4)
    rows = make_near_duplicate_texts(random.Random(2))
    with session_settings(
        spark, LARGE_DATA_SETTINGS | {"spark.clickmill.heavyKeyRows": "20"}
    ):
        assert collect_sorted(
            near_duplicate_groups(documents(spark, rows), 4, 0.85)
        ) == brute_force(dict(rows), 4, 0.85)


@pytest.mark.parametrize(("length", "threshold"), [(4, 0.85), (2, 0.5), (1, 0.95)])
def test_finds_all_similar_pairs(spark, length, threshold):
    rows = make_near_duplicate_texts(random.Random(length))
    sets = shingle_sets(dict(rows), length)
    first_ids = {}
    membership = [
        (doc_id, first_ids.setdefault(frozenset(shingles) or doc_id, doc_id))
        for doc_id, shingles in sets.items()
    ]
    pairs, members = find_similar_pairs(documents(spark, rows), length, threshold)
    assert collect_sorted(members) == membership
    assert collect_sorted(pairs) == all_similar_pairs(
        {doc_id: sets[doc_id] for doc_id in first_ids.values()}, threshold
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, num_words):
        return " ".join(f"{prefix}{i}" for i in range(num_words))

    rows = [
        (1, make_text("a", 23)),
        (2, make_text("A", 20)),
        (3, make_text("b", 23)),
        (4, make_text("b", 19)),
    ]
    groups = near_duplicate_groups(documents(spark, rows), 4, 0.85)
    assert collect_sorted(groups) == [(1, 20, 1), (2, 17, 1), (3, 20, 3), (4, 16, 4)]


def test_shared_signature_is_emitted_once_per_task():
    text = generate_text(random.Random(3), 100)
    batches = [
        pa.record_batch({"doc_id": range(i, i + 50), "text": [text] * 50})
        for i in range(0, 500, 50)
    ]
    emitted = pa.Table.from_batches(
        flag_shared_signatures(ShingleProcessor(5, 0.8).signatures(batches))
    )
    assert all(emitted["shared"].to_pylist())
    assert max(Counter(emitted["signature"].to_pylist()).values()) == 1


def test_probes_only_shortest_posting_lists(spark):
    # A set of 8 shingles may differ from a match by one, so it needs 2 of the 10 probe units across its 5 segments.
    bands = SizeBands(0.8)
    list_lengths = [5, 2, 9, 7, 6]
    assert bands.segments[0] == len(list_lengths)
    entries = [
        (doc_id, doc_id, 8, 10, segment, 64 * segment, shortened, doc_id == 0, False)
        for segment, length in enumerate(list_lengths)
        for doc_id, shortened in [
            *((doc_id, False) for doc_id in range(length)),
            (99, True),
        ]
    ]
    set_schema = "doc_id bigint, component bigint, size bigint, reach bigint"
    schema = f"{set_schema}, segment int, signature bigint, shortened boolean, own_band boolean, popular boolean"
    probes = jaccard._cheapest_allocation(make_df(spark, entries, schema), bands)
    assert collect_sorted(probes.select("segment", "unit")) == [(1, 1), (1, 2)]


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_groups_large_cluster_without_verifying_all_pairs(spark, monkeypatch):
    rng, pair_counts = random.Random(4), []
    original = generate_text(rng, 300)
    # The decoys have the most exact duplicates, so they rank first in the cluster's posting lists but miss the threshold.
    indexed_words = list(enumerate(original.split()))
    decoys = [
        " ".join("other" if pos % 25 == 5 * i else word for pos, word in indexed_words)
        for i in range(5)
    ] * 3
    rows = list(
        enumerate(
            [*(apply_random_edits(rng, original, 2) for _ in range(3000)), *decoys]
        )
    )

    def verify_spy(pairs, *args, verify=jaccard._verified):
        pair_counts.append(pairs.count())
        return verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    groups = (
        near_duplicate_groups(documents(spark, rows)).groupBy("component_id").count()
    )
    assert collect_sorted(groups) == [
        (0, 3000),
        *((component_id, 3) for component_id in range(3000, 3005)),
    ]
    assert sum(pair_counts) < 4 * len(rows)


def test_groups_templated_pages_without_comparing_all_pairs(spark, monkeypatch):
    rng, costs = random.Random(5), []
    template = generate_text(rng, 204)
    # Pages with up to 50 extra words match the bare template; pages with more form singleton groups.
    extra_counts = [0, *(rng.randrange(1, 70) for _ in range(3000))]
    rows = [
        (page, " ".join([template, *(f"{page}-{n}" for n in range(extra))]))
        for page, extra in enumerate(extra_counts)
    ]

    def allocate_spy(*args, allocate=jaccard._cheapest_allocation):
        probes = allocate(*args)
        costs.extend(cost for (cost,) in probes.select("cost").collect())
        return probes

    monkeypatch.setattr(jaccard, "_cheapest_allocation", allocate_spy)
    groups = near_duplicate_groups(documents(spark, rows))
    assert collect_sorted(groups) == [
        (page, 200 + extra, page if extra > 50 else 0)
        for page, extra in enumerate(extra_counts)
    ]
    assert sum(costs) < len(rows)
