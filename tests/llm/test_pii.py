"""Test PII patterns against reference regexes, gradients against finite differences, and the tagger on unseen values.

All addresses and numbers are synthetic test data.
"""

import hashlib
import random
import re
from itertools import combinations, product
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickmill.llm.pii import (
    _find_additional_spans,
    _iter_pii_spans,
    corpus_personal_data,
    fit_corpus_tagger,
    detect_pii,
    redact_pii,
    train_tagger,
)
from clickmill.llm.pii_examples import LABELLED_SCHEMA
from clickmill.llm.pii_patterns import (
    PII_KINDS,
    PII_CANDIDATE_PATTERN,
    Span,
    is_plausible,
    find_pattern_spans,
)
from clickmill.llm.tagger import CORE, Tagger
from tests.llm.texts import documents, make_edge_case_rows, generate_text, sample_rows
from tests.support import make_df, sort_rows, physical_plan, collect_sorted


def luhn(value):
    digits = re.findall("[0-9]", value)[::-1]
    doubled = "".join(str(int(digit) * (1 + i % 2)) for i, digit in enumerate(digits))
    return 14 <= len(digits) <= 19 and sum(map(int, doubled)) % 10 == 0


REFERENCE_RULES = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    (r"[0-9]([ -]?[0-9])+", luhn),
    (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(re.findall("[0-9]", value)) <= 15,
    ),
]


def reference_spans(text):
    return sorted(
        (match.start(), kind, match.end())
        for kind, (pattern, is_valid) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(1)
    return fit_corpus_tagger(
        documents(
            spark,
            [(doc_id, generate_text(rng, 40)) for doc_id in range(500)]
            + make_edge_case_rows(rng, 5000),
        )
    )


FRAGMENTS = [*"@.a_- +0é٣", "25", "256", "1.2.", "b.c", "4111111111111111", "555 0100"]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
@settings(max_examples=2000, deadline=None)
def test_linear_time_search_matches_reference_regexes(text):
    assert [span[:3] for span in find_pattern_spans(text)] == reference_spans(text)


def test_long_inputs_do_not_cause_excessive_backtracking():
    assert (
        find_pattern_spans(
            "a" * 500_000
            + " "
            + "1" * 500_000
            + " "
            + "9" * 5000
            + ".1.1.1 "
            + " @a.b" * 50_000
        )
        == []
    )


def test_candidate_prefilter_has_no_false_negatives():
    at_variants = ["@", " at ", "[at]", " (AT) ", "{At) "]
    dot_variants = [".", " dot ", "[.]", " (DOT) ", " {dOt]"]
    values = [
        f"a{local_dot}{at}B-{dot}9"
        for local_dot, at, dot in product(
            ["", *dot_variants], at_variants, dot_variants
        )
    ]
    values += [
        "1{}02{}3{}255".format(*dots) for dots in product(dot_variants, repeat=3)
    ]
    separators = ["", " ", "-", ".", "/", ") (", "٣", "²", "\U00011f50"]
    values += [
        sign + separator.join("0" * num_digits)
        for sign, separator, num_digits in product(["", "+"], separators, [9, 10, 14])
    ]
    texts = sorted(
        {value[:i] + value[i + 1 :] for value in values for i in range(len(value) + 1)}
    )
    candidate_mask = pc.match_substring_regex(
        pa.array(texts), PII_CANDIDATE_PATTERN
    ).to_pylist()
    assert any(candidate_mask) and not all(candidate_mask)
    for text in (
        text
        for text, is_candidate in zip(texts, candidate_mask, strict=True)
        if not is_candidate
    ):
        all_spans = product(
            combinations(range(len(text) + 1), 2), range(len(PII_KINDS))
        )
        assert not find_pattern_spans(text)
        assert not any(
            is_plausible(text, Span(start, kind, end))
            for (start, end), kind in all_spans
        ), text


@pytest.mark.parametrize("further_kinds", [[], ["name"]])
def test_tagger_runs_only_on_candidate_texts(further_kinds):
    non_pii_texts = [
        None,
        "",
        "we met at noon. It cost $1,299.00 in 2024",
        "version 2.0.1 by @kim",
    ]
    pii_texts = [
        "write to kim [at] postbox [dot] org",
        "10[.]0[.]3[.]7",
        "call (202) 555-0143",
    ]
    model = Tagger(further_kinds)
    with patch.object(model, "spans", wraps=model.spans) as spans_spy:
        texts = [
            text
            for text, _ in _iter_pii_spans(model, pa.array(non_pii_texts + pii_texts))
        ]
    assert texts == [text or "" for text in non_pii_texts + pii_texts]
    spans_spy.assert_called_once_with(texts if further_kinds else pii_texts)


def test_prefiltered_spans_match_tagging_every_text(tagger):
    rng = random.Random(6)
    values = [
        "",
        "v2.0.1",
        "555-0143",
        "kim(at)box",
        "kim(at)postbox.de",
        "10[.]0[.]3[.]7",
        "202.555.0143",
        "a@b.c",
    ]
    input_texts = [
        f"{generate_text(rng, rng.randrange(1, 120))} {value} {generate_text(rng, 20)}"
        for value in values * 10
    ]
    input_texts = 2 * (input_texts + [text for _, text in make_edge_case_rows(rng)])
    texts = [text or "" for text in input_texts]
    predictions = list(tagger.spans(texts))
    expected = []
    for i, text in enumerate(texts):
        pattern_spans = find_pattern_spans(text)
        model_spans = [span for text_index, span in predictions if text_index == i]
        expected.append(
            (
                text,
                sorted(
                    [
                        *pattern_spans,
                        *_find_additional_spans(text, pattern_spans, model_spans),
                    ]
                ),
            )
        )
    assert any(span.learned for _, spans in expected for span in spans)
    assert list(_iter_pii_spans(tagger, pa.array(input_texts))) == expected


def test_gradients_match_finite_differences():
    model, rng = Tagger(), np.random.default_rng(0)
    symbols = rng.integers(40, 50, (7, 3))
    tags = np.tile([[0], [3], [4], [4], [0], [1], [2]], 3)
    _, gradients = model.gradients(symbols, tags)
    for weights, gradient in zip(model.weights, gradients, strict=True):
        step = (rng.normal(size=weights.shape) * 2e-3).astype(np.float32)
        weights += step
        loss_plus = model.gradients(symbols, tags)[0]
        weights -= 2 * step
        loss_minus = model.gradients(symbols, tags)[0]
        weights += step
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=0.02, abs=2e-5
        )


def test_viterbi_finds_best_path_for_each_segment():
    model, rng = Tagger(), np.random.default_rng(1)
    model.moves += rng.normal(size=model.moves.shape).astype(np.float32)
    transitions = model._transitions()[:, :, 0]
    lengths = np.array([2, 4, 1, 3])
    emissions = 2 * rng.normal(size=(lengths.sum(), model.tag_count)).astype(np.float32)
    expected = []
    for segment in np.split(emissions, np.cumsum(lengths)[:-1]):
        paths = np.array(list(product(range(model.tag_count), repeat=len(segment))))
        previous_tags = np.pad(paths, ((0, 0), (1, 0)))[:, :-1]
        expected += paths[
            (
                segment[np.arange(len(segment)), paths]
                + transitions[previous_tags, paths]
            )
            .sum(1)
            .argmax()
        ].tolist()
    assert model.best_paths(emissions, lengths).tolist() == expected


def test_detects_unseen_formats_across_window_boundaries(spark, tagger):
    rng, rows, expected = random.Random(2), [], set()
    for offset in range(CORE - 40, CORE + 10):
        values = {
            "email": f"{rng.choice(['maria', 'jonas.berg', 'kim'])} [at] postbox [dot] org",
            "ip": "[.]".join(str(rng.randrange(256)) for _ in range(4)),
            "card": "4111.1111.1111.1111",
            "phone": f"({rng.randrange(200, 999)}) 555-01{rng.randrange(10, 99)}",
        }
        for kind, value in values.items():
            expected.add((len(rows), kind, offset, offset + len(value), True))
            rows.append(
                (
                    len(rows),
                    f"{generate_text(rng, 90)[: offset - 1]} {value} {generate_text(rng, 20)}",
                )
            )
    detected_df = documents(spark, rows).select(
        "doc_id", detect_pii("text", tagger).alias("found")
    )
    spans = set(collect_sorted(detected_df.selectExpr("doc_id", "inline(found)")))
    assert len(spans & expected) >= 0.95 * max(len(spans), len(expected))


def test_redacts_unseen_formats_at_start_of_text(spark, tagger):
    placeholders = {
        "kim [at] postbox [dot] org": "[EMAIL]",
        "10[.]0[.]3[.]7": "[IP]",
        "(202) 555-0143": "[PHONE]",
    }
    cases = [
        (indent + value, indent + placeholder)
        for value, placeholder in placeholders.items()
        for indent in ("", " " * 12)
    ]
    docs_df = documents(
        spark, [(doc_id, f"{text} sa lo") for doc_id, (text, _) in enumerate(cases)]
    )
    expected = [
        (doc_id, f"{redacted} sa lo") for doc_id, (_, redacted) in enumerate(cases)
    ]
    assert (
        collect_sorted(docs_df.select("doc_id", redact_pii("text", tagger))) == expected
    )


def test_non_pii_numbers_and_edge_case_rows_are_unchanged(spark, tagger):
    non_pii_texts = [
        "on 2024-03-04 12:30 it cost $1,299.00",
        "version 2.0.1 of 999.1.1.1",
        "order 1234567890123456 [7]",
    ]
    rows = [*enumerate(non_pii_texts), *make_edge_case_rows(random.Random(3))]
    result_df = documents(spark, rows).select(
        "doc_id", redact_pii("text", tagger), detect_pii("text", tagger)
    )
    assert collect_sorted(result_df) == sort_rows(
        (doc_id, text, []) for doc_id, text in rows
    )


def test_redaction_uses_code_point_offsets_and_merges_overlaps(spark, tagger):
    text = "😀 é ana@mail.example.org, 10.0.0.1@host.example, +1 (202) 555-0143 and 4111 1111 1111 1111 or 202-555-0199"
    (redacted_row,) = collect_sorted(
        documents(spark, [(1, text)]).select(redact_pii("text", tagger))
    )
    assert redacted_row == ("😀 é [EMAIL], [EMAIL], [PHONE] and [CARD] or [PHONE]",)


def test_redacts_adjacent_numbers_missed_by_patterns(spark, tagger):
    texts = [
        "call +1 (202) 555-0143 4111111111111111 today",
        "paid 4111111111111111 10.20.30.40 today",
    ]
    assert [len(find_pattern_spans(text)) for text in texts] == [0, 1]
    redacted_df = documents(spark, list(enumerate(texts))).select(
        redact_pii("text", tagger)
    )
    assert collect_sorted(redacted_df) == [
        ("call [PHONE] [CARD] today",),
        ("paid [CARD] [IP] today",),
    ]


def test_learns_manually_labelled_spans_in_long_texts(spark):
    rng = random.Random(4)
    rows = [(None, None), ("short", [("name", 0, 5)])]
    for _ in range(200):
        prefix = generate_text(rng, rng.randrange(1, 60))
        phone_number = f"{rng.randrange(10**4, 10**5)}/{rng.randrange(10**5, 10**6)}"
        rows.append(
            (
                f"{prefix} {phone_number} {generate_text(rng, 30)}",
                [("phone", len(prefix) + 1, len(prefix) + 13)],
            )
        )
    model = train_tagger(make_df(spark, rows, LABELLED_SCHEMA), examples=150, steps=60)
    assert [
        (PII_KINDS[span.kind], span.start, span.end)
        for _, span in model.spans(["sa lo 12345/678901 mi"])
    ] == [("phone", 6, 18)]
    with pytest.raises(ValueError, match="no labelled texts"):
        train_tagger(make_df(spark, [], LABELLED_SCHEMA))


def test_custom_kind_without_pattern_generalizes_to_unseen_values(spark):
    rng = random.Random(5)

    def make_example(letters):
        prefix, suffix = (generate_text(rng, rng.randrange(5, 40)) for _ in range(2))
        name = " ".join(
            "".join(rng.choices(letters, k=rng.randrange(4, 9))).title()
            for _ in range(2)
        )
        prefix = f"{prefix} {rng.choice(['Dr.', 'Prof.', 'signed:'])} "
        return f"{prefix}{name}, {suffix.lower()}", [
            ("name", len(prefix), len(prefix) + len(name))
        ]

    train_rows = [make_example("aeiklmnorstuv") for _ in range(400)] + [
        (generate_text(rng, 30), []) for _ in range(100)
    ]
    model = train_tagger(
        make_df(spark, train_rows, LABELLED_SCHEMA), steps=120, further_kinds=["name"]
    )
    test_rows = [make_example("aeiklmnorstuv") for _ in range(100)]
    docs_df = documents(
        spark,
        [
            (doc_id, f"{text} ana@mail.example.org")
            for doc_id, (text, _) in enumerate(test_rows)
        ],
    )
    results = collect_sorted(
        docs_df.select(
            "doc_id", redact_pii("text", model), detect_pii("text", model)["kind"]
        )
    )
    expected = [
        (doc_id, f"{text[:start]}[NAME]{text[end:]} [EMAIL]", ["name", "email"])
        for doc_id, (text, [(_, start, end)]) in enumerate(test_rows)
    ]
    assert sum(result in expected for result in results) >= 95


def test_rejects_too_many_kinds():
    assert Tagger(["name", "email", "name"]).kinds == (*PII_KINDS, "name")
    with pytest.raises(ValueError, match="at most 63 kinds"):
        Tagger([f"kind {i}" for i in range(60)])


def test_empty_corpus(spark):
    docs_df = documents(spark, [])
    assert (
        docs_df.select(
            detect_pii("text", fit_corpus_tagger(docs_df, examples=8, steps=1))
        ).collect()
        == []
    )


def test_sample_corpus_matches_reference_spans(spark, sample_tables):
    tables, expected = sample_tables("sf0.01"), []
    for doc_id, text in sorted(sample_rows(tables, "documents", "doc_id", "text")):
        spans = reference_spans(text)
        serialized_spans = ",".join(
            f"{PII_KINDS[kind]}:{start}:{end}" for start, kind, end in spans
        )
        counts = [
            sum(span[1] == kind for span in spans) for kind in range(len(PII_KINDS))
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
                0,
            )
        )
    result_df = corpus_personal_data(spark, tables)
    assert physical_plan(result_df).count("find_personal_data(") == 1
    assert collect_sorted(result_df) == expected
