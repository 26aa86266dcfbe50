"""End-to-end tests for the smaller batch jobs, from real input files to persisted output."""

import json
from decimal import Decimal

import pytest

from clickmill.jobs.hourly_sales import run_hourly_sales_backfill
from clickmill.jobs.mart import (
    count_demographics,
    run_client_mart,
    run_shop_counts_load,
    run_shop_counts_upsert,
    shop_count_table,
)
from clickmill.jobs.ratings import run_rating_audit, run_rating_histogram
from clickmill.jobs.relevance import run_domain_relevance
from clickmill.jobs.topic_audit import run_topic_quarantine
from clickmill.jobs.visit_log import run_visit_log_clean
from clickmill.jobs.weblogs import nest_visits, run_weblog_flatten, run_weblog_merge
from clickmill.operators.skew import HeavyKeys
from clickmill.sources import schemas, stores
from clickmill.sources.archive import EventArchive
from tests.support import (
    EPOCH,
    make_df,
    read_data_lines,
    make_message,
    collect_sorted,
    write_parquet,
)


@pytest.fixture
def text_file(tmp_path):
    """Return a function that writes lines to a temporary file and returns its path."""

    def write(name, *lines):
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
        return str(tmp_path / name)

    return write


@pytest.fixture
def out(tmp_path):
    """Return a function that builds a temporary output path."""
    return lambda name="out": str(tmp_path / name)


@pytest.fixture
def rating_file(text_file):
    # The malformed lines are synthetic test data.
    return text_file(
        "u.tsv",
        "1\t98\t5\t0",
        "1\t 98 \t5 \t0",
        "2\t98\t1\t",
        "3\t098\t3\t0",
        "4\t98\t10\t0",
        "4,98,5,0",
    )


def test_rating_histogram_writes_single_compact_json_object(spark, rating_file, out):
    for _ in range(2):
        assert run_rating_histogram(spark, rating_file, out()) == {"invalid_lines": 2}
        assert read_data_lines(out()) == [
            '{"hist_film":[1,0,0,0,2],"hist_all":[1,0,1,0,2]}'
        ]


def test_rating_audit_writes_valid_and_rejected_lines(spark, rating_file, out):
    assert collect_sorted(
        run_rating_audit(spark, rating_file, out("valid"), out("rejected"))
    ) == [("u.tsv", 6, 4, 1, 1)]
    assert collect_sorted(spark.read.parquet(out("valid")))[1] == (
        "u.tsv",
        "1",
        "98",
        5,
        "0",
    )
    rejected = [
        ("u.tsv", "4\t98\t10\t0", "bad_rating"),
        ("u.tsv", "4,98,5,0", "bad_shape"),
    ]
    assert collect_sorted(spark.read.parquet(out("rejected"))) == rejected


def test_domain_relevance_writes_single_sorted_file(
    spark, either_route, tmp_path, text_file, out
):
    visits = [("u1", "z.com")] * 3 + [
        ("u2", "z.com"),
        ("u1", "b.com"),
        ("u1", "a.com"),
        ("u2", "c.com"),
    ]
    log_path = text_file(
        "log.tsv", *(f"{uid}\t1\thttp://{domain}/" for uid, domain in visits)
    )
    cohort_path = text_file("cohort.json", '{"autousers": ["u1"]}')
    ranking = [
        "z.com\t0.450000000000000",
        "a.com\t0.200000000000000",
        "b.com\t0.200000000000000",
    ]
    for top_n in (200, 2):
        run_domain_relevance(spark, log_path, cohort_path, out(), top_n)
        assert read_data_lines(out()) == ranking[:top_n]
        assert len(list((tmp_path / "out").glob("part-*"))) == 1


def test_visit_log_clean_writes_dropped_rows_unchanged(spark, text_file, out):
    log_path = text_file(
        "log.tsv",
        "u\t-\thttps://www.a.test",
        "\t\t%",
        "u\t\t%",
        "u\t1\t%",
        "u\t1\t ftp",
        "u\t1\thttp://",
    )
    run_visit_log_clean(spark, log_path, out("kept"), out("dropped"))
    assert collect_sorted(spark.read.parquet(out("kept"))) == [("u", "-", "a.test")]
    assert collect_sorted(spark.read.parquet(out("dropped"))) == [
        (None, None, "%", "no_uid"),
        ("u", None, "%", "no_time"),
        ("u", "1", " ftp", "not_http"),
        ("u", "1", "%", "undecodable"),
        ("u", "1", "http://", "no_domain"),
    ]


def test_quarantine_preserves_rejected_bytes_and_casts_accepted_fields(
    spark, topic, out
):
    # The malformed message is synthetic test data.
    topic.send(
        make_message(
            1, event_type="buy", item_id="x", item_price=12.75, timestamp="5000"
        ),
        (2, 0, EPOCH, b"\xff{"),
    )
    report = run_topic_quarantine(spark, topic, out("accepted"), out("rejected"))
    assert report == {"messages_read": 2, "accepted": 1, "rejected": 1}
    assert collect_sorted(spark.read.parquet(out("rejected"))) == [
        (0, 2, "not_json", b"\xff{")
    ]
    accepted_df = spark.read.parquet(out("accepted")).selectExpr(
        "item_price", "price_as_sent", "unix_millis(event_time)"
    )
    assert collect_sorted(accepted_df) == [(Decimal("12.75"), "12.75", 5000)]


@pytest.fixture
def clients(tmp_path):
    rows = [("u1", 30, "F"), ("u2", None, None)]
    return stores.parquet(
        write_parquet(tmp_path / "clients.parquet", rows, schemas.CLIENT_PROFILES)
    )


@pytest.fixture
def shop_visits(text_file):
    events = [("u1", "Mobile-phones"), ("u1", "mobile phones"), ("stranger", "Yarn")]
    return stores.json_lines(
        text_file(
            "shop.json", *(json.dumps({"uid": u, "category": c}) for u, c in events)
        )
    )


def test_mart_includes_all_clients_with_null_for_missing_counts(
    spark, clients, shop_visits, text_file, out
):
    weblogs = stores.json_lines(
        text_file("web.json", '{"uid": "u1", "visits": [{"url": "HTTP://a.test"}]}')
    )
    lookup = stores.json_lines(
        text_file("cats.json", '{"domain": "a.test", "category": "Auto-Moto"}')
    )
    for _ in range(2):
        assert run_client_mart(
            spark, clients, shop_visits, weblogs, lookup, stores.parquet(out())
        ) == {"mart_rows": 2}
    mart_df = spark.read.parquet(out())
    assert mart_df.columns == [
        "uid",
        "age_cat",
        "gender",
        "shop_mobile_phones",
        "shop_yarn",
        "web_auto_moto",
    ]
    assert collect_sorted(mart_df) == [
        ("u1", "25-34", "F", 2, None, 1),
        ("u2", None, None, None, None, None),
    ]


def test_demographics_are_sorted(spark):
    profiles_df = make_df(
        spark,
        [("a", 60, "M"), ("b", 60, "F"), ("c", 20, "F"), ("d", 20, None)],
        schemas.CLIENT_PROFILES,
    )
    expected = [
        (None, "18-24", 1),
        ("F", "18-24", 1),
        ("F", ">=55", 1),
        ("M", ">=55", 1),
    ]
    assert count_demographics(profiles_df).collect() == expected


def test_upsert_applies_each_message_once(spark, clients, shop_visits, topic, out):
    run_shop_counts_load(spark, clients, shop_visits, out())
    topic.send(
        make_message(7, uid="u1", category="MOBILE PHONES"),
        make_message(8, uid="stranger", category="Yarn"),
    )
    assert [run_shop_counts_upsert(spark, clients, topic, out()) for _ in range(2)] == [
        {"0": 9}
    ] * 2
    topic.send(make_message(1, partition=3, uid="u2", category="Yarn"))
    assert run_shop_counts_upsert(spark, clients, topic, out()) == {"0": 9, "3": 2}
    expected = [("u1", "shop_mobile_phones", 3, 1), ("u2", "shop_yarn", 1, 1)]
    assert collect_sorted(shop_count_table(spark, out()).read()) == expected


def test_backfill_omits_null_fields(spark, out):
    unpriced_df = make_df(
        spark,
        [("buy", None, None, "n/a", "7200999", None, None)],
        schemas.EVENT_ARCHIVE,
    )
    EventArchive(spark, out("archive")).replace(unpriced_df)
    for _ in range(2):
        run_hourly_sales_backfill(spark, out("archive"), out())
        assert read_data_lines(out()) == [
            '{"start_ts":7200,"visitors":0,"purchases":1,"end_ts":10800}'
        ]


def test_weblog_flatten_partitions_by_day_and_overwrites_output(
    spark, tmp_path, text_file, out
):
    for timestamp in (0, 86_400_000):
        run_weblog_flatten(
            spark,
            text_file("web.json", json.dumps({"visits": [{"timestamp": timestamp}]})),
            out(),
        )
    assert [path.name for path in (tmp_path / "out").glob("day=*")] == [
        "day=1970-01-02"
    ]


def test_weblog_merge_is_idempotent(spark, text_file, out):
    weblogs_path = text_file(
        "web.json",
        '{"uid": "u", "visits": [{"timestamp": 5, "url": "b"}, null, {"url": "c"}]}',
    )
    log_path = text_file(
        "log.tsv", "u\t5.9\tb", "u\t5\ta", "u\t5\ta", "u\t1\tz", "u\t-\tx"
    )
    assert collect_sorted(run_weblog_merge(spark, weblogs_path, log_path, out())) == [
        ("u", 3, 2, 1, 5)
    ]
    assert [
        visit["url"] for visit in json.loads(*read_data_lines(out()))["visits"]
    ] == ["z", "a", "b"]
    assert collect_sorted(run_weblog_merge(spark, out(), log_path, out("again"))) == [
        ("u", 3, 0, 1, 5)
    ]


def test_nest_visits_splits_long_history_into_non_overlapping_records(
    spark, either_route
):
    visits = [(step * 400_000, url) for step in range(25) for url in "ab"]
    duplicated_rows = [("u", *visit, True) for visit in reversed(visits)] * 2
    df = make_df(
        spark, duplicated_rows, "uid string, ms bigint, url string, is_new boolean"
    )
    records = sorted(
        row.visits
        for row in nest_visits(df, HeavyKeys(df, "uid"), per_record=7).collect()
    )
    assert max(map(len, records)) == 7
    assert [visit for record in records for visit in record] == visits
