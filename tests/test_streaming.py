"""Streaming tests covering micro-batch output, late events, restarts and batch replays."""

import json
from functools import partial

import pytest

from clickmill.functions.times import HOUR_MS, MINUTE_MS
from clickmill.sources import schemas, stores
from clickmill.sources.archive import EventArchive
from clickmill.sources.snapshots import SnapshotStore
from clickmill.sources.topic import MessageFolder
from clickmill.streaming import counters, hourly, ingest, journeys
from clickmill.streaming.runner import AVAILABLE_NOW
from tests.support import (
    get_file_mtimes,
    make_df,
    read_data_lines,
    make_message,
    collect_sorted,
    write_parquet,
)


class StreamRunner:
    """Runs a stream until all available data is processed, reusing the same checkpoint across runs."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.checkpoint = folder / "checkpoint"
        self.sink = MessageFolder(str(folder / "messages"))

    def __call__(self, start, *args):
        queries = start(self.spark, *args, str(self.checkpoint), AVAILABLE_NOW)
        for query in queries if isinstance(queries, list) else [queries]:
            query.awaitTermination()
        return queries

    def forget_last_batch(self):
        """Delete the last commit log entry to simulate a crash between writing a batch and committing it."""
        last_batch_id = max(
            int(file.name) for file in (self.checkpoint / "commits").glob("[0-9]*")
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (self.checkpoint / "commits" / name).unlink(missing_ok=True)

    def published(self, batch_id):
        return sorted(
            map(json.loads, read_data_lines(f"{self.sink.path}/batch={batch_id}")),
            key=json.dumps,
        )


@pytest.fixture
def run(spark, tmp_path):
    return StreamRunner(spark, tmp_path)


def action(offset, event_type, ts, appended=None, uid="u", **fields):
    fields = {"item_id": "x", **fields}
    return make_message(
        offset,
        0,
        ts if appended is None else appended,
        event_type=event_type,
        timestamp=ts,
        uid=uid,
        **fields,
    )


def test_late_event_updates_hourly_window_after_restart(spark, run, topic):
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    topic.send(
        action(1, "buy", 600_000, item_price=100),
        action(2, "view", 700_000),
        action(3, "buy", 800_000, uid=None, item_price="50.9"),
        action(4, "view", 900 * HOUR_MS),
    )
    run(hourly.start_hourly_sales, topic, run.sink)
    topic.send(action(5, "view", 60_000))
    restarted_query = run(hourly.start_hourly_sales, topic, run.sink)
    assert len(run.published(0)) == 2
    expected_update = '{"start_ts":60,"revenue":150,"visitors":3,"purchases":2,"end_ts":3660,"aov":75.0}'
    assert read_data_lines(f"{run.sink.path}/batch=1") == [expected_update]
    assert (
        sum(progress.numInputRows for progress in restarted_query.recentProgress) == 1
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == shuffle_partitions


def test_watermark_drops_late_events_for_expired_windows(run, topic):
    start = partial(hourly.start_hourly_sales, watermark="1 day")
    topic.send(action(1, "view", 0), action(2, "view", 900 * HOUR_MS))
    run(start, topic, run.sink)
    topic.send(action(3, "view", 0), action(4, "view", 899 * HOUR_MS))
    run(start, topic, run.sink)
    assert sorted(
        json.loads(line)["start_ts"] // 3600 for line in read_data_lines(run.sink.path)
    ) == [0, 899, 900]


def test_closed_hour_is_published_once_and_evicted_from_state(
    spark, tmp_path, run, topic
):
    quarantine_path = str(tmp_path / "set_aside")
    topic.send(action(1, "buy", 10, item_price=5), action(2, "view", 3 * HOUR_MS - 1))
    run(hourly.start_closed_hours, topic, run.sink, quarantine_path)
    assert read_data_lines(run.sink.path) == []
    topic.send(
        action(3, "buy", HOUR_MS - 1, appended=3 * HOUR_MS - 1, item_price=7),
        action(4, "buy", HOUR_MS - 1, appended=3 * HOUR_MS, item_price=100),
        action(5, "view", 3 * HOUR_MS),
        action(6, "view", 99 * HOUR_MS, appended=3 * HOUR_MS),
    )
    hourly_query, _ = run(hourly.start_closed_hours, topic, run.sink, quarantine_path)
    assert read_data_lines(run.sink.path) == [
        '{"hour_ts":0,"revenue":12,"visitors":2,"purchases":2}'
    ]
    assert collect_sorted(spark.read.parquet(quarantine_path).select("msg_offset")) == [
        (4,),
        (6,),
    ]
    assert hourly_query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_replayed_batch_is_archived_once(spark, tmp_path, run, topic):
    archive_path = str(tmp_path / "archive")
    for offset in (1, 2):
        topic.send(action(offset, "view", 0))
        run(ingest.start_archiving, topic, archive_path)
    run.forget_last_batch()
    run(ingest.start_archiving, topic, archive_path)
    assert collect_sorted(
        EventArchive(spark, archive_path).read(positions=True).select("msg_offset")
    ) == [(1,), (2,)]


def test_events_are_deduplicated_within_and_across_batches(run, topic):
    topic.send(
        make_message(1, uid="a", item_price=5),
        make_message(2, item_price="5", uid="a", extra=1),
    )
    run(ingest.start_unique_events, topic, run.sink)
    topic.send(
        make_message(3, uid="a", item_price=5),
        make_message(4, uid="a", item_price=5.0),
        make_message(5),
    )
    run(ingest.start_unique_events, topic, run.sink)
    run.forget_last_batch()
    run(ingest.start_unique_events, topic, run.sink)
    assert run.published(0) == [{"item_price": "5", "uid": "a"}]
    assert run.published(1) == [{"item_price": "5.0", "uid": "a"}, {}]


def test_replayed_batch_is_counted_once(spark, tmp_path, run, topic):
    store = SnapshotStore(spark, str(tmp_path / "matrix"))
    table_path = str(tmp_path / "counts")
    store.write(
        "20200101",
        make_df(spark, [("u", "view_x", 5), ("v", "buy_y", 1)], schemas.MATRIX_CELLS),
    )
    for offset, event_type in enumerate(["view", "buy"]):
        topic.send(action(offset, event_type, 0))
        run(counters.start_users_items, topic, store.root.path, table_path)
    run.forget_last_batch()
    run(counters.start_users_items, topic, store.root.path, table_path)
    expected = [("u", "buy_x", 1), ("u", "view_x", 6), ("v", "buy_y", 1)]
    assert collect_sorted(counters.matrix_table(spark, table_path).read()) == expected


def test_only_changed_segments_are_published(tmp_path, run, topic):
    clients = stores.parquet(
        write_parquet(
            tmp_path / "clients.parquet", [("u", 20, "F")], schemas.CLIENT_PROFILES
        )
    )
    topic.send(
        action(1, "buy", 0, item_price=3), action(2, "buy", 0, uid=None, item_price=4)
    )
    run(counters.start_segment_sales, topic, clients, run.sink)
    topic.send(action(3, "buy", 0, uid="stranger"))
    run(counters.start_segment_sales, topic, clients, run.sink)
    assert run.published(0)[0] == {
        "day": "1970-01-01",
        "gender": "F",
        "age_cat": "18-24",
        "purchases": 1,
        "revenue": 3,
    }
    assert run.published(1) == [{"day": "1970-01-01", "purchases": 2, "revenue": 4}]


def test_ranking_updates_incrementally_without_rereading_old_files(tmp_path, run):
    log_dir = tmp_path / "logs"
    ranking_path = str(tmp_path / "ranking")
    log_dir.mkdir()
    (tmp_path / "cohort.json").write_text('{"autousers": ["u"]}')
    (log_dir / "1.tsv").write_text("u\t1\thttp://a.test\nother\t1\thttp://b.test\n")
    run(
        counters.start_domain_relevance,
        str(log_dir),
        str(tmp_path / "cohort.json"),
        ranking_path,
    )
    assert read_data_lines(ranking_path) == ["a.test\t1.000000000000000"]
    (log_dir / "1.tsv").unlink()
    (log_dir / "2.tsv").write_text("u\t2\thttp://b.test\n")
    run(
        counters.start_domain_relevance,
        str(log_dir),
        str(tmp_path / "cohort.json"),
        ranking_path,
    )
    assert read_data_lines(ranking_path) == [
        "a.test\t0.500000000000000",
        "b.test\t0.250000000000000",
    ]


def test_late_event_merges_two_stored_sessions(
    spark, either_route, tmp_path, run, topic
):
    table_path = str(tmp_path / "sessions")
    topic.send(
        action(1, "view", 0),
        action(2, "buy", HOUR_MS),
        action(3, "view", 90 * MINUTE_MS + 1),
    )
    run(journeys.start_shop_sessions, topic, table_path)
    assert journeys.session_table(spark, table_path).read().count() == 3
    topic.send(action(4, "click", 30 * MINUTE_MS))
    run(journeys.start_shop_sessions, topic, table_path)
    run.forget_last_batch()
    run(journeys.start_shop_sessions, topic, table_path)
    expected = [
        ("u", 0, HOUR_MS, 3, 1),
        ("u", 90 * MINUTE_MS + 1, 90 * MINUTE_MS + 1, 1, 0),
    ]
    assert collect_sorted(journeys.session_table(spark, table_path).read()) == expected


def test_view_to_buy_matches_in_either_arrival_order_and_evicts_expired_state(
    spark, run, topic
):
    batches = [
        [action(1, "view", 0), action(2, "view", -1, appended=0)],
        [action(3, "buy", HOUR_MS, appended=3 * HOUR_MS)],
        [
            action(4, "view", HOUR_MS, appended=3 * HOUR_MS),
            action(5, "view", 9 * HOUR_MS),
        ],
        [action(6, "view", 9 * HOUR_MS)],
        [action(7, "view", 9 * HOUR_MS)],
    ]
    for batch_id, messages in enumerate(batches):
        topic.send(*messages)
        run(journeys.start_view_to_buy, topic, run.sink)
        if batch_id == 2:
            run.forget_last_batch()
            run(journeys.start_view_to_buy, topic, run.sink)
    matches = [
        [(match["views"], match["wait_ms"]) for match in run.published(batch_id)]
        for batch_id in range(5)
    ]
    assert matches == [[], [(1, HOUR_MS)], [(2, 0)], [], []]
    state_df = spark.read.parquet(*map(str, (run.checkpoint / "open").glob("[0-9]*")))
    assert collect_sorted(state_df.select("msg_offset")) == [(4,), (5,), (6,), (7,)]


def test_batch_without_match_changes_does_not_publish_or_rewrite_state(
    either_route, run, topic
):
    topic.send(action(1, "view", 10), action(2, "buy", 20))
    run(journeys.start_view_to_buy, topic, run.sink)
    mtimes_before = get_file_mtimes(run.checkpoint / "open" / "0")
    topic.send(
        action(3, "view", 21),
        action(4, "view", 15, appended=30, item_id="y"),
        action(5, "buy", 30, uid="v"),
    )
    run(journeys.start_view_to_buy, topic, run.sink)
    assert [len(run.published(batch_id)) for batch_id in range(2)] == [1, 0]
    assert get_file_mtimes(run.checkpoint / "open" / "0") == mtimes_before
