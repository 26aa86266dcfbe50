"""Tests for the column expressions, using hand-picked cases and Python reference implementations."""

import random
import re
from datetime import date
from urllib.parse import unquote_plus

import pytest
from pyspark.sql.functions import lit

from clickmill.functions import times, urls
from clickmill.functions.events import to_json_message, parse_event
from clickmill.functions.measures import age_band, relevance_score, safe_ratio
from clickmill.functions.text import category_label, item_label, parse_truncated_integer
from clickmill.functions.vectors import (
    to_dense_array,
    collect_sparse_entries,
    to_sparse_vector,
)
from tests.support import make_df, ms


def evaluate(spark, values, data_type, *expressions):
    """Evaluate the expressions on each value as column ``x``. Return tuples, or scalars for a single expression."""
    rows = (
        make_df(spark, [(value,) for value in values], f"x {data_type}")
        .select(*expressions)
        .collect()
    )
    return [tuple(row) if len(expressions) > 1 else row[0] for row in rows]


def assert_evaluates_to(spark, cases, data_type, *expressions):
    assert (
        dict(zip(cases, evaluate(spark, cases, data_type, *expressions), strict=True))
        == cases
    )


def test_domain_extraction_variants(spark):
    cases = {
        "https://www.a.com/x": ("a.com", "a.com", "a.com"),
        "http%3A%2F%2Fa.com%2Fx": ("a.com", "a.com", None),
        "http%253A%252F%252Fa.com": ("a.com", None, None),
        "HTTP://A.com/": (None, "a.com", "a.com"),
        "http://WWW.A.test:80/": ("WWW.A.test:80", "a.test:80", "a.test"),
        "http://a.com?q=1": ("a.com?q=1", "a.com?q=1", "a.com"),
        "http://a.com/100%": (None, None, None),
        "http://a.com/%+1": (None, None, None),
        "http://a.com/x y": ("a.com", "a.com", None),
        "http://a%FF.com/": ("a�.com", "a�.com", None),
        "http://localhost/": (None, None, "localhost"),
        "http://www.com/": (None, None, "com"),
        "ftp://f.org/?u=http://a.com": ("f.org", "f.org", "f.org"),
        "http://www2.a.com/": ("www2.a.com", "www2.a.com", ".a.com"),
        "http://awwwx.com/": ("awwwx.com", "awwwx.com", "a.com"),
        "http://a_b.com/": ("a_b.com", "a_b.com", None),
        "http://Ж.com/": ("Ж.com", "ж.com", None),
        "http://": (None, None, None),
        None: (None, None, None),
    }
    assert_evaluates_to(
        spark,
        cases,
        "string",
        urls.decoded_domain("x"),
        urls.lowercase_domain("x"),
        urls.host_domain("x"),
    )


def test_leading_only_strips_only_www_prefix(spark):
    cases = {
        "http://www.a.com": "a.com",
        "http://www2.a.com": "www2.a.com",
        "http://awwwx.com": "awwwx.com",
    }
    assert_evaluates_to(
        spark, cases, "string", urls.host_domain("x", leading_only=True)
    )


def reference_domain(url, lowercase):
    if re.search(urls.INVALID_ESCAPE_PATTERN, url):
        return None
    text = unquote_plus(url).lower() if lowercase else unquote_plus(url)
    for old, new in urls.URL_REPLACEMENTS.items():
        text = text.replace(old, new)
    return (
        text.split("/")[2] if "http://" in text and "." in text.split("/")[2] else None
    )


@pytest.mark.parametrize("lowercase", [False, True])
def test_decoded_domain_fast_path_matches_reference(spark, lowercase):
    rng = random.Random(1)
    prefixes = [
        "http://",
        "https://",
        "http%3A%2F%2F",
        "https%3a%2f%2f",
        "http://www.",
        "HTTP://",
        "",
    ]
    tokens = [
        *prefixes,
        *"a.a.-/+% \t\n:?ZÉ",
        "www.",
        "b.c",
        "%2F",
        "%2f",
        "%252F",
        "%41",
        "%C3%A9",
        "%20",
        "%4",
    ]
    samples = [
        rng.choice(prefixes) + "".join(rng.choices(tokens, k=rng.randrange(7)))
        for _ in range(30_000)
    ]
    samples.append("http://a.b/" + "%41x" * 50_000)
    expected = [reference_domain(url, lowercase) for url in samples]
    assert (
        evaluate(spark, samples, "string", urls.decoded_domain("x", lowercase))
        == expected
    )


def test_parse_truncated_integer(spark):
    cases = {
        "12": 12,
        "-12.75": -12,
        "+3": 3,
        "007": 7,
        "9007199254740993.9": 9007199254740993,
    }
    cases |= dict.fromkeys(
        ["12,50", "n/a", "", " 1", "1\n", "1e3", "NaN", "٣", "9" * 30, None]
    )
    assert_evaluates_to(spark, cases, "string", parse_truncated_integer("x"))


def test_labels_normalize_case_and_separators(spark):
    cases = {
        "Garden-tools 7": ("shop_garden_tools_7", "buy_garden_tools_7"),
        "ЧАЙ": ("shop_чай", "buy_чай"),
    }
    cases |= {"": ("shop_", "buy_"), None: (None, None)}
    assert_evaluates_to(
        spark,
        cases,
        "string",
        category_label("x", "shop_"),
        item_label(lit("buy"), "x"),
    )


def test_calendar_fields_are_utc(spark):
    cases = {
        ms("2024-03-06T08:59:59.999"): (
            "20240306",
            date(2024, 3, 4),
            "wed",
            8,
            "night",
        ),
        ms("2024-03-06T09:00"): ("20240306", date(2024, 3, 4), "wed", 9, "work"),
        ms("2024-03-06T17:59"): ("20240306", date(2024, 3, 4), "wed", 17, "work"),
        ms("2024-03-06T18:00"): ("20240306", date(2024, 3, 4), "wed", 18, "evening"),
        ms("2024-03-10T23:59:59.999"): (
            "20240310",
            date(2024, 3, 4),
            "sun",
            23,
            "evening",
        ),
        -1: ("19691231", date(1969, 12, 29), "wed", 23, "evening"),
        None: (None, None, None, None, "night"),
    }
    extractors = (
        times.day_key,
        times.utc_week,
        times.weekday_name,
        times.utc_hour,
        times.daypart,
    )
    assert_evaluates_to(
        spark, cases, "bigint", *(extract("x") for extract in extractors)
    )


def test_out_of_range_timestamps_return_null(spark):
    cases = dict.fromkeys([2**63 - 1, -(2**63)], (None, None))
    assert_evaluates_to(
        spark, cases, "bigint", times.utc_day("x"), times.event_time("x")
    )


def test_age_bands(spark):
    cases = {
        -1: ">=55",
        17: ">=55",
        18: "18-24",
        24: "18-24",
        25: "25-34",
        54: "45-54",
        55: ">=55",
        None: None,
    }
    assert_evaluates_to(spark, cases, "int", age_band("x"))
    assert_evaluates_to(
        spark, cases | {-1: "<18", 17: "<18"}, "int", age_band("x", minors="<18")
    )


def test_ratios_and_scores_avoid_division_by_zero_and_overflow(spark):
    assert_evaluates_to(spark, {0: 0.0, 4: 1.5}, "bigint", safe_ratio(lit(6), "x"))
    assert_evaluates_to(spark, {10**12: 1.0}, "bigint", relevance_score("x", "x", "x"))


def test_parse_event_preserves_field_text(spark):
    cases = {
        b'{"item_price":12.50}': "12.50",
        b'{"item_price" :\n1711919804190.5 , "uid":1}': "1711919804190.5",
        b'{"item_price":1e3}': "1e3",
        b'{"item_price":-0}': "-0",
        b'{"item_price":123456789012345678901234567890}': "123456789012345678901234567890",
        b'{"item\\u005fprice":"\\u0416"}': "Ж",
        b'{"item_price":"{\\"a\\":1.50}"}': '{"a":1.50}',
        b'{"item_price":""}': "",
        b'{"nested":{"item_price":1.5}}': None,
        b'{"item_price":{"a":1.50,"b":[2,-0.10,"3.0"]}}': '{"a":1.50,"b":[2,-0.10,"3.0"]}',
        b'{"uid":"1.5,\\\\","a b":-7,"item_price":0.10}': "0.10",
        b'{"long":[' + b'"\\"",1,' * 50_000 + b'0],"item_price":2.0E1}': "2.0E1",
    }
    assert_evaluates_to(spark, cases, "binary", parse_event("x")["item_price"])


def test_parse_event_requires_single_valid_json_object(spark):
    # These malformed messages are synthetic test data.
    malformed = [
        None,
        b"",
        b" ",
        b"null",
        b"7",
        b"[]",
        b"[{}]",
        b'{"uid":"a"',
        b"{} x",
        b"{}{}",
        b"{},{}",
        b"{}]",
        b"{}}",
    ]
    malformed += [
        b"{'uid':'a'}",
        b'{"uid":NaN}',
        b'{"uid":01.5}',
        b'{"uid":"\xff"}',
        b'{"uid":"a\t}',
        b'{},"x":1',
    ]
    malformed += [
        b'{"event_type":"buy"},null]} junk',
        b'{},{"uid":"0"}]}',
        b"{1.5:2}",
        b'{"uid":1.}',
        b'{"uid":-}',
    ]
    cases = dict.fromkeys(malformed, False) | dict.fromkeys(
        [b"{}", b' \n{"broken": "no"}\n'], True
    )
    assert_evaluates_to(spark, cases, "binary", parse_event("x").isNotNull())


def test_json_messages_preserve_column_order_and_omit_nulls(spark):
    df = make_df(spark, [(1, None, 0.5)], "b int, c int, a double")
    assert df.select(to_json_message()).first().value == '{"b":1,"a":0.5}'


def test_entries_convert_to_dense_and_sparse_vectors(spark):
    df = make_df(
        spark,
        [("a", 3, 7), ("a", 0, 5), ("b", None, 1), ("c", 1, 2)],
        "uid string, position int, n int",
    )
    entries_df = (
        df.groupBy("uid")
        .agg(collect_sparse_entries("position", "n").alias("entries"))
        .orderBy("uid")
    )
    rows = entries_df.select(
        to_dense_array("entries", 4), to_sparse_vector("entries", 4)
    ).collect()
    assert [dense for dense, _ in rows] == [[5, 0, 0, 7], [0, 0, 0, 0], [0, 2, 0, 0]]
    assert all(sparse.toArray().tolist() == dense for dense, sparse in rows)
