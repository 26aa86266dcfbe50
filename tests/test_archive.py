"""Tests for topic archiving: partition layout, reruns, offsets and failure recovery."""

import json
import shutil
from unittest.mock import MagicMock

import pytest

from clickmill.jobs.archive import (
    ScheduledArchive,
    reconcile,
    run_archive,
    run_archive_increment,
    run_archive_merge,
)
from clickmill.session import session_settings
from clickmill.sources import schemas
from clickmill.sources.archive import EventArchive
from tests.support import (
    get_file_mtimes,
    make_df,
    read_data_lines,
    make_message,
    ms,
    collect_sorted,
)

DAY_1 = ms("2020-01-01T23:59:59.999")
DAY_2 = ms("2020-01-02T00:00")


def event(offset, uid, timestamp=DAY_1, event_type="view", partition=0):
    return make_message(
        offset, partition, event_type=event_type, timestamp=timestamp, uid=uid
    )


def archived(spark, root):
    return collect_sorted(
        EventArchive(spark, str(root)).read().select("uid", "event_type", "p_date")
    )


def test_partition_layout_and_record_format(spark, tmp_path, topic):
    topic.send(
        make_message(
            1,
            event_type="view",
            item_price=12.5,
            timestamp=DAY_1,
            date="19990101",
            extra=1,
        ),
        event(2, "b", DAY_2, "buy"),
        event(3, "c", event_type="click"),
        event(4, "d", "yesterday"),
    )
    root = tmp_path / "archive"
    assert run_archive(spark, topic, str(root)) == {"messages_read": 4}
    assert archived(spark, root) == [
        (None, "view", "20200101"),
        ("b", "buy", "20200102"),
        ("d", "view", None),
    ]
    record = {
        "event_type": "view",
        "item_price": "12.5",
        "timestamp": str(DAY_1),
        "date": "20200101",
    }
    assert list(
        map(json.loads, read_data_lines(root / "view" / "p_date=20200101"))
    ) == [record]


def test_rerun_from_offset_overwrites_entire_archive(spark, tmp_path, topic):
    topic.send(event(1, "a"), event(2, "b", event_type="buy"), event(3, "c", DAY_2))
    root = tmp_path / "archive"
    run_archive(spark, topic, str(root))
    mtimes_before = get_file_mtimes(root)
    with pytest.raises(ValueError, match="start offset"):
        run_archive(spark, topic, str(root), offset="latest")
    assert get_file_mtimes(root) == mtimes_before
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        assert run_archive(spark, topic, str(root), offset=3) == {"messages_read": 1}
    assert archived(spark, root) == [("c", "view", "20200102")]


def test_incremental_runs_archive_only_new_messages(spark, tmp_path, topic):
    root = tmp_path / "archive"
    topic.send(event(5, "a"), event(6, "b", DAY_2))
    assert run_archive_increment(spark, topic, str(root)) == {"0": 7}
    mtimes_before = get_file_mtimes(root)
    assert run_archive_increment(spark, topic, str(root)) is None
    assert get_file_mtimes(root) == mtimes_before
    topic.send(event(2, "a", partition=1))
    assert run_archive_increment(spark, topic, str(root)) == {"0": 7, "1": 3}
    assert archived(spark, root) == [("a", "view", "20200101")] * 2 + [
        ("b", "view", "20200102")
    ]


def test_incremental_runs_resume_from_completed_full_run(
    spark, tmp_path, topic, monkeypatch
):
    root = str(tmp_path / "archive")
    topic.send(event(5, "a"), event(1, "skipped", partition=1))
    run_archive(spark, topic, root, offset=3)
    assert run_archive_increment(spark, topic, root) is None
    topic.send(event(6, "b"), event(3, "c", partition=1))
    run_archive_increment(spark, topic, root)
    assert [uid for uid, *_ in archived(spark, root)] == ["a", "b", "c"]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(EventArchive, "replace", MagicMock(side_effect=OSError))
        run_archive(spark, topic, root)
    with pytest.raises(RuntimeError, match="did not finish"):
        run_archive_increment(spark, topic, root)


def test_interrupted_run_recovers_without_duplicates(
    spark, tmp_path, topic, monkeypatch
):
    root = tmp_path / "archive"
    topic.send(event(1, "a"), event(2, "b", None), event(3, "c", event_type="buy"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ScheduledArchive, "confirm", MagicMock(side_effect=OSError))
        run_archive_increment(spark, topic, str(root))
    # For the buy events, simulate a failure after task commit but before job commit.
    shutil.move(
        root / "buy" / "p_date=20200101",
        root / "buy/_temporary/0/task_1_0001_m_000000/p_date=20200101",
    )
    topic.send(event(4, "d"))
    run_archive_increment(spark, topic, str(root))
    assert [uid for uid, *_ in archived(spark, root)] == ["a", "b", "c", "d"]


@pytest.mark.parametrize("trust_folders", [False, True])
def test_merge_is_idempotent_and_leaves_other_partitions_unchanged(
    spark, tmp_path, topic, trust_folders
):
    root = tmp_path / "archive"
    topic.send(event(1, None), event(2, None))
    run_archive(spark, topic, str(root))
    mtimes_before = get_file_mtimes(root / "view" / "p_date=20200101")
    topic.send(event(3, "b", DAY_2), event(4, "b", DAY_2))
    for inserted in (1, 0):
        assert run_archive_merge(
            spark, topic, str(root), trust_folders=trust_folders
        ) == {"inserted": inserted}
    assert archived(spark, root) == [(None, "view", "20200101")] * 2 + [
        ("b", "view", "20200102")
    ]
    assert get_file_mtimes(root / "view" / "p_date=20200101") == mtimes_before


def test_merge_matches_records_with_wrong_partition_or_null_timestamp(
    spark, tmp_path, topic
):
    records = [
        ("view", None, None, None, timestamp, "a", "19990101")
        for timestamp in (str(DAY_1), None)
    ]
    EventArchive(spark, str(tmp_path / "archive")).replace(
        make_df(spark, records, schemas.EVENT_ARCHIVE)
    )
    topic.send(event(1, "a"), event(2, "a", None))
    assert run_archive_merge(spark, topic, str(tmp_path / "archive")) == {"inserted": 0}


def test_reconcile_writes_unmatched_events_with_source_and_count_difference(
    spark, tmp_path
):
    archive_df = make_df(
        spark, [("view", None, "x", None, "5.9", None, None)] * 3, schemas.EVENT_ARCHIVE
    )
    index_rows = [
        (1, None, "view", "x", None, 5, None),
        (2, None, "buy", "x", None, None, "a"),
    ]
    reconcile(
        archive_df,
        make_df(spark, index_rows, schemas.SHOP_VISITS),
        str(tmp_path / "unmatched"),
    )
    expected = [
        ("buy", "a", "x", None, "index", 1),
        ("view", None, "x", 5, "archive", 2),
    ]
    assert collect_sorted(spark.read.parquet(str(tmp_path / "unmatched"))) == expected
