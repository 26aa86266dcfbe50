"""Tests for user-item matrix snapshots and the feature table built from them."""

import json

import pytest
from pyspark.errors import SparkRuntimeException

from clickmill.jobs.features import (
    ITEM_CELLS_FOLDER,
    VOCABULARY_FOLDER,
    run_domain_vectors,
    run_topic_to_features,
    run_user_features,
    build_sparse_domain_vectors,
)
from clickmill.jobs.users_items import (
    add_snapshot,
    describe_snapshots,
    run_users_items_catch_up,
    group_days_by_week,
)
from clickmill.operators.matrix import WIDTH_SETTING, TooManyLabels
from clickmill.session import session_settings
from clickmill.sources import schemas
from clickmill.sources.archive import EventArchive
from clickmill.sources.snapshots import CELLS, WIDE, SnapshotStore
from tests.support import get_file_mtimes, make_df, make_message, ms, collect_sorted


@pytest.fixture
def store(spark, tmp_path):
    return SnapshotStore(spark, str(tmp_path / "matrix"))


@pytest.fixture
def events(spark):
    """Return a factory that builds an event archive DataFrame from (uid, event type, item, date) tuples."""

    def make_events_df(*rows):
        records = [
            (event_type, None, item, None, None, uid, day)
            for uid, event_type, item, day in rows
        ]
        return make_df(spark, records, schemas.EVENT_ARCHIVE)

    return make_events_df


def stored(store, version):
    """Return a snapshot's columns and rows in wide format, regardless of its storage layout."""
    snapshot = store.read(version)
    if snapshot.is_wide:
        return snapshot.rows.columns, collect_sorted(snapshot.rows)
    cells = {(uid, label): n for uid, label, n in snapshot.rows.collect()}
    users, labels = (sorted(set(names) - {None}) for names in zip(*cells, strict=True))
    return ["uid", *labels], [
        (uid, *(cells.get((uid, label), 0) for label in labels)) for uid in users
    ]


def test_snapshot_is_wide_and_versioned_by_latest_counted_event_date(store, events):
    views = [
        ("u1", "view", "A-1", "20200101"),
        ("u1", "view", "A-1", None),
        ("u1", "view", "a 1", "20200102"),
    ]
    other_events = [("u2", "buy", "B", "20200101"), (None, "view", "C", "20200109")]
    assert add_snapshot(events(*views, *other_events), store) == "20200102"
    assert stored(store, "20200102") == (
        ["uid", "buy_b", "view_a_1"],
        [("u1", 0, 3), ("u2", 1, 0)],
    )


def test_no_snapshot_is_written_when_all_dates_are_null(store, events):
    assert add_snapshot(events(("u1", "view", "a", None)), store) is None
    assert not store.root.exists()
    assert describe_snapshots(store).count() == 0


@pytest.mark.parametrize("layout", [WIDE, CELLS])
def test_update_preserves_existing_users_and_labels_and_is_idempotent(
    spark, tmp_path, store, events, layout
):
    base_df = make_df(
        spark,
        [("u1", 2, 0), ("idle", 0, 0)],
        "uid string, view_a bigint, view_retired bigint",
    )
    base_df.write.parquet(store.path("20200101"))
    mtimes_before = get_file_mtimes(tmp_path / "matrix" / "20200101")
    new_df = events(
        ("u1", "view", "a", "20200102"),
        ("u1", "buy", "b", "20200102"),
        ("u2", "buy", "b", "20200102"),
    )
    for _ in range(2):
        add_snapshot(new_df, store, layout=layout)
        assert store.read("20200102").is_wide == (layout == WIDE)
        rows = [("idle", 0, 0, 0), ("u1", 1, 3, 0), ("u2", 1, 0, 0)]
        assert stored(store, "20200102") == (
            ["uid", "buy_b", "view_a", "view_retired"],
            rows,
        )
    for next_layout in (WIDE, CELLS):
        add_snapshot(events(("u2", "buy", "b", "20200103")), store, layout=next_layout)
        assert stored(store, "20200103") == (
            ["uid", "buy_b", "view_a", "view_retired"],
            [*rows[:2], ("u2", 2, 0, 0)],
        )
    add_snapshot(new_df, store, update=False, layout=layout)
    assert stored(store, "20200102") == (
        ["uid", "buy_b", "view_a"],
        [("u1", 1, 1), ("u2", 1, 0)],
    )
    assert get_file_mtimes(tmp_path / "matrix" / "20200101") == mtimes_before


def test_snapshot_versions_require_success_marker(tmp_path, store):
    for name in (
        "20200101/_SUCCESS",
        "20200102/part-0",
        "20200103/_SUCCESS",
        "20200104/_SUCCESS",
    ):
        (tmp_path / "matrix" / name).parent.mkdir(parents=True)
        (tmp_path / "matrix" / name).touch()
    assert store.versions() == ["20200101", "20200103", "20200104"]
    assert store.previous("20200103") == "20200104"
    assert store.previous("20200103", earlier_only=True) == "20200101"
    assert store.previous("20200101", earlier_only=True) is None
    with pytest.raises(FileNotFoundError):
        store.read("20200102")


def test_weeks_start_on_monday_and_span_year_boundary():
    days = [
        "20210104",
        "20201231",
        "20210103",
        "20200231",
        "2020-1-1",
        "2021W011",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    assert group_days_by_week(days) == [["20201231", "20210103"], ["20210104"]]


def test_catch_up_reprocesses_only_week_with_incomplete_snapshot(
    spark, tmp_path, store, events
):
    archive_path = str(tmp_path / "archive")
    views = [
        ("u1", "view", "a", day)
        for day in ("20240304", "20240310", "20240312", "20240231", None)
    ]
    EventArchive(spark, archive_path).replace(
        events(*views, (None, "buy", "a", "20240320"))
    )
    assert run_users_items_catch_up(spark, archive_path, store.root.path) == [
        "20240310",
        "20240312",
    ]
    (tmp_path / "matrix" / "20240312" / "_SUCCESS").unlink()
    assert run_users_items_catch_up(spark, archive_path, store.root.path) == [
        "20240312"
    ]
    assert run_users_items_catch_up(spark, archive_path, store.root.path) == []
    expected = [
        ("20240310", None, False, 1, 1, 1, 2),
        ("20240312", "20240310", True, 1, 1, 1, 3),
    ]
    assert collect_sorted(describe_snapshots(store)) == expected


@pytest.fixture
def weblogs(tmp_path):
    timestamps = [
        ms(f"2024-03-06T{time_of_day}")
        for time_of_day in ("08:59", "09:00", "17:59", "18:00")
    ]
    urls = ["http://b.com", "http://www.b.com/x", "http://a.com", "not a url"]
    histories = [
        {
            "uid": "u1",
            "visits": [
                {"timestamp": ts, "url": url}
                for ts, url in zip(timestamps, urls, strict=True)
            ],
        },
        {"uid": "u2", "visits": [None]},
        {"uid": "no items", "visits": [{"url": "http://null/"}]},
        {"uid": "no visits", "visits": []},
    ]
    (tmp_path / "weblogs.json").write_text("\n".join(map(json.dumps, histories)))
    return str(tmp_path / "weblogs.json")


@pytest.fixture
def shopping(events):
    return events(
        ("u1", "view", "a.1", "20200101"),
        ("u2", "buy", "b", "20200101"),
        ("no visits", "buy", "b", None),
    )


def test_builds_feature_table_and_reuses_vocabulary_for_new_log(
    spark, tmp_path, store, shopping, weblogs
):
    output = str(tmp_path / "features")
    run_user_features(
        spark, weblogs, store.path(add_snapshot(shopping, store)), output, width=4
    )
    columns = [
        "uid",
        "buy_b",
        "`view_a.1`",
        "item_events",
        "domain_features",
        "web_day_wed",
        "web_hour_9",
    ]
    features_df = spark.read.parquet(output).select(
        *columns, "web_fraction_work_hours", "web_fraction_evening_hours"
    )
    assert collect_sorted(features_df) == [
        ("u1", 0, 1, 1, [1, 2, 0, 0], 4, 1, 0.5, 0.25),
        ("u2", 1, 0, 1, [0, 0, 0, 0], 0, 0, 0.0, 0.0),
    ]

    (tmp_path / "log.tsv").write_text("new\t\thttp://B.com\nnew\t1\thttp://c.com\n")
    vectors_path = str(tmp_path / "vectors")
    run_domain_vectors(
        spark,
        str(tmp_path / "log.tsv"),
        f"{output}/{VOCABULARY_FOLDER}",
        vectors_path,
        width=4,
    )
    assert collect_sorted(spark.read.parquet(vectors_path)) == [
        ("new", [0, 1, 0, 0], 1)
    ]


def test_too_many_labels_fail_before_writing_unless_layout_is_cells(
    spark, tmp_path, store, shopping, weblogs
):
    output = str(tmp_path / "features")
    snapshot_path = store.path(add_snapshot(shopping, store, layout=CELLS))
    with session_settings(spark, {WIDTH_SETTING: "1"}):
        run_user_features(spark, weblogs, snapshot_path, output, layout=CELLS)
        mtimes_before = get_file_mtimes(tmp_path)
        with pytest.raises(TooManyLabels):
            add_snapshot(shopping, store)
        with pytest.raises(TooManyLabels):
            run_user_features(spark, weblogs, snapshot_path, output)
        with pytest.raises(ValueError, match="layout"):
            add_snapshot(shopping, store, layout="tall")
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert collect_sorted(spark.read.parquet(output).select("uid", "item_events")) == [
        ("u1", 1),
        ("u2", 1),
    ]
    assert collect_sorted(spark.read.parquet(f"{output}/{ITEM_CELLS_FOLDER}")) == [
        ("u1", "view_a.1", 1),
        ("u2", "buy_b", 1),
    ]
    run_user_features(spark, weblogs, snapshot_path, output)
    assert collect_sorted(
        spark.read.parquet(output).select("uid", "buy_b", "`view_a.1`")
    ) == [("u1", 0, 1), ("u2", 1, 0)]


def test_sparse_vector_raises_on_int32_overflow(spark):
    schema = "uid string, position int, visits bigint"
    valid_df = build_sparse_domain_vectors(
        make_df(spark, [("u", 0, 2**31 - 1), ("u", None, 2**31)], schema)
    )
    assert collect_sorted(valid_df) == [("u", [(0, 2**31 - 1)], 2**31)]
    with pytest.raises(SparkRuntimeException, match="32-bit"):
        build_sparse_domain_vectors(make_df(spark, [("u", 0, 2**31)], schema)).collect()


@pytest.mark.parametrize(
    "second_run", [{"offset": 2}, {"days": ["20200106"]}, {"update": False}]
)
def test_pipeline_counts_each_purchase_once_across_daily_runs(
    spark, tmp_path, store, weblogs, topic, second_run
):
    archive_path = str(tmp_path / "archive")
    output = str(tmp_path / "features")
    for offset, options in enumerate([{}, second_run], start=1):
        topic.send(
            make_message(
                offset,
                event_type="buy",
                item_id="b",
                uid="u2",
                timestamp=ms(f"2020-01-0{4 + offset}"),
            )
        )
        run_topic_to_features(
            spark, topic, archive_path, store.root.path, weblogs, output, **options
        )
    assert collect_sorted(spark.read.parquet(output).select("uid", "buy_b")) == [
        ("u2", 2)
    ]


def test_pipeline_is_idempotent(spark, tmp_path, store, shopping, weblogs, topic):
    add_snapshot(shopping, store)
    topic.send(
        make_message(
            1, event_type="buy", item_id="B", uid="u2", timestamp=ms("2020-01-05T12:00")
        )
    )
    archive_path = str(tmp_path / "archive")
    output = str(tmp_path / "features")
    for _ in range(2):
        assert (
            run_topic_to_features(
                spark, topic, archive_path, store.root.path, weblogs, output
            )
            == "20200105"
        )
        assert collect_sorted(spark.read.parquet(output).select("uid", "buy_b")) == [
            ("u1", 0),
            ("u2", 2),
        ]
