"""Test the MinHash license scan against a brute-force check of every template in every window.

The license notices in the test documents are synthetic.
"""

import random
import re

import pytest
from pyspark.sql.functions import col

from clickmill.llm.license_notices import LICENSE_EXCERPTS, common_notices
from clickmill.llm.licenses import (
    required_band_count,
    corpus_licenses,
    find_licenses,
    scan_licenses,
)
from tests.llm.texts import (
    texts_by_id,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted

TEMPLATES_SCHEMA = "license string, text string"


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:], words[2:], strict=False))


def brute_force(texts, templates, containment=0.8):
    matches = set()
    for doc_id, text in texts.items():
        doc_shingles = shingles(text)
        for name, template in templates:
            template_shingles, stride = (
                set(shingles(template)),
                1 << (len(shingles(template)) * 5 // 4).bit_length(),
            )
            for start in range(-stride, len(doc_shingles), stride):
                positions = [
                    i
                    for i in range(
                        max(start, 0), min(start + 2 * stride, len(doc_shingles))
                    )
                    if doc_shingles[i] in template_shingles
                ]
                if (
                    score := len({doc_shingles[i] for i in positions})
                    / len(template_shingles)
                ) >= containment:
                    matches.add((doc_id, name, positions[0], positions[-1] + 3, score))
    return sorted(matches)


def test_finds_edited_and_adjacent_notices_at_every_offset(spark, either_route):
    rng = random.Random(1)
    templates = [
        *LICENSE_EXCERPTS.items(),
        ("Short", "Released under the Short License"),
        ("Long", generate_text(rng, 400)),
    ]
    rows = []
    for offset in range(90):
        notices = (
            apply_random_edits(rng, text, rng.randrange(3))
            for _, text in rng.sample(templates, rng.randint(1, 3))
        )
        rows.append(
            (
                offset,
                " ".join(
                    [
                        generate_text(rng, offset),
                        *notices,
                        generate_text(rng, rng.randrange(9)),
                    ]
                ),
            )
        )
    edge_case_templates = [
        (None, "All rights reserved"),
        ("Empty", None),
        ("Tiny", "two words"),
        templates[0],
    ]
    matches_df = find_licenses(
        documents(spark, rows),
        with_conflicting_columns(
            make_df(spark, templates + edge_case_templates, TEMPLATES_SCHEMA)
        ),
    )
    expected = brute_force(dict(rows), templates)
    assert collect_sorted(matches_df) == expected and any(
        score < 1 for *_, score in expected
    )


def test_band_count_is_minimal_for_target_miss_probability(spark):
    similarities_df = spark.range(1, 10).select((col("id") / 20).alias("similarity"))
    for similarity, bands in similarities_df.select(
        "*", required_band_count(col("similarity"), 2, 1e-6)
    ).collect():
        assert (1 - similarity**2) ** bands <= 1e-6 < (1 - similarity**2) ** (bands - 1)


def test_distinguishes_similar_licenses_and_finds_none_in_edge_case_rows(spark):
    rng = random.Random(2)
    rows = make_edge_case_rows(rng) + [
        (1, f"{generate_text(rng, 100_000)}\n# {LICENSE_EXCERPTS['GPL-3.0'].upper()}"),
        (
            2,
            f"Released under the MIT License. {generate_text(rng, 5)} Licensed under CC BY-NC 4.0.",
        ),
        (
            3,
            "They met at MIT, where she was under the impression that a license was needed.",
        ),
    ]
    licenses_by_id = {
        1: ("GPL-3.0", 1.0, ["GPL-3.0"]),
        2: ("MIT", 1.0, ["CC-BY-NC-4.0", "MIT"]),
    }
    expected = [
        (doc_id, *licenses_by_id.get(doc_id, (None, None, [])))
        for doc_id in texts_by_id(rows)
    ]
    assert (
        collect_sorted(scan_licenses(documents(spark, rows), common_notices(spark)))
        == expected
    )


def test_handles_empty_tables_and_rejects_zero_containment(spark):
    assert scan_licenses(documents(spark, []), common_notices(spark)).count() == 0
    docs_df = documents(spark, [(1, "All rights reserved")])
    assert collect_sorted(
        scan_licenses(docs_df, make_df(spark, [], TEMPLATES_SCHEMA))
    ) == [(1, None, None, [])]
    with pytest.raises(ValueError):
        find_licenses(docs_df, common_notices(spark), containment=0)


def test_sample_corpus_licenses_match_phrase_search(spark, sample_tables):
    phrases = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0": "licensed under the GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "Released under the MIT License",
    }
    tables = sample_tables("sf0.01")
    expected = [
        (doc_id, ",".join(name for name, phrase in phrases.items() if phrase in text))
        for doc_id, text in sorted(sample_rows(tables, "documents", "doc_id", "text"))
    ]
    assert (
        collect_sorted(corpus_licenses(spark, tables).select("doc_id", "licenses"))
        == expected
    )
    assert {names for _, names in expected} >= set(phrases)
