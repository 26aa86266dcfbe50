"""Tests for archive compaction, using synthetic events.

No record may be lost, duplicated or modified, regardless of when a run is interrupted.
"""

import shutil
from collections import Counter
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from clickmill.jobs.archive import ScheduledArchive, run_archive, run_archive_increment
from clickmill.jobs.compaction import (
    CompactionMismatchError,
    list_superseded,
    find_pending_compactions,
    run_archive_compaction,
)
from clickmill.sources import schemas
from clickmill.sources.archive import EventArchive
from tests.support import (
    get_file_mtimes,
    make_df,
    sort_rows,
    make_message,
    ms,
    collect_sorted,
)

FIRST = "20200101"
SECOND = "20200102"
LATEST = "20200103"


def record(uid, day, event_type="view"):
    return event_type, "", " Zoë\t\n😀", None, "12.50", uid, day


@pytest.fixture
def archive(spark, tmp_path):
    return EventArchive(spark, str(tmp_path / "archive"))


def append(archive, *records):
    archive.append(make_df(archive.spark, list(records), schemas.EVENT_ARCHIVE))
    return list(records)


def compact(archive, **options):
    return run_archive_compaction(archive.spark, archive.root.path, **options)


def stored(archive, days=None):
    return collect_sorted(archive.read(days, storage=True).drop("p_date"))


def with_compacted_flag(records, *compacted_days):
    return sort_rows((*fields, fields[-1] in compacted_days) for fields in records)


def test_compacts_closed_days_merges_late_records_and_supersedes_old_files(
    archive, tmp_path
):
    invalid_date_records = [
        record("odd", day)
        for day in (None, "", "20200230", "2020011", "99999999", "a/b")
    ]
    records = append(
        archive,
        record("a", FIRST),
        record("a", FIRST),
        record("", SECOND),
        *invalid_date_records,
    )
    records += append(archive, record(None, FIRST), record("b", LATEST, "buy"))
    report = compact(archive)
    assert report["files_before"] > report["files_after"] == 2
    assert report["bytes_after"] == sum(
        file.stat().st_size for file in tmp_path.rglob("part-*.parquet")
    )
    assert stored(archive) == with_compacted_flag(records, FIRST, SECOND)

    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        not any(compact(archive).values())
        and get_file_mtimes(tmp_path) == mtimes_before
    )

    late_records = append(archive, record("late", FIRST))
    assert stored(archive) == sort_rows(
        with_compacted_flag(records, FIRST, SECOND) + with_compacted_flag(late_records)
    )
    mtimes_before = get_file_mtimes(tmp_path)
    report = compact(archive)
    assert (report["files_before"], report["files_after"]) == (2, 1)
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()

    for path in map(Path, list_superseded(archive.spark, archive.root.path)):
        (shutil.rmtree if path.is_dir() else Path.unlink)(path)
    assert len(list(tmp_path.rglob("part-*.parquet"))) == 2 and not list(
        tmp_path.rglob(f"*={FIRST}/part-*.json")
    )
    assert stored(archive) == with_compacted_flag(records + late_records, FIRST, SECOND)
    assert stored(archive, [SECOND]) == with_compacted_flag(
        [record("", SECOND)], SECOND
    )


def test_unpublished_files_are_ignored_and_concurrent_run_is_rejected(archive):
    records = append(archive, record("a", FIRST), record("b", LATEST))
    (stale_run,), (successful_run,) = find_pending_compactions(
        archive
    ), find_pending_compactions(archive)
    stale_run.write()
    successful_run.write()
    assert stored(archive) == with_compacted_flag(records)
    late_records = append(archive, record("c", FIRST))
    successful_run.publish()
    with pytest.raises(FileExistsError):
        stale_run.publish()
    assert stored(archive) == sort_rows(
        with_compacted_flag(records, FIRST) + with_compacted_flag(late_records)
    )


def test_large_partition_is_split_evenly_and_missing_file_aborts_publish(
    spark, archive
):
    records = append(
        archive,
        *[record("same", FIRST)] * 3_000,
        record("a", SECOND),
        record("b", LATEST),
    )
    (compaction,) = find_pending_compactions(archive)
    compaction.write(target_bytes=sum(compaction.old[FIRST].json.values()) // 15)
    files = list(compaction.new()[FIRST].parquet)
    row_counts = Counter(
        name
        for (name,) in spark.read.parquet(*files)
        .select("_metadata.file_name")
        .collect()
    )
    assert (
        len(row_counts) == 4
        and max(row_counts.values()) < 800
        and len(compaction.new()[SECOND].parquet) == 1
    )
    Path(files[0]).unlink()
    with pytest.raises(CompactionMismatchError, match=FIRST):
        compaction.publish()
    assert stored(archive) == with_compacted_flag(records)


def test_malformed_record_aborts_compaction(archive):
    append(archive, record("a", FIRST), record("b", LATEST))
    # Deliberately truncated JSON.
    Path(archive.root.path, "view", f"p_date={FIRST}", "part-cut.json").write_text(
        '{"uid": "c\n'
    )
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        compact(archive)
    assert not archive.superseded()


def test_archive_jobs_work_after_compaction(spark, archive, topic):
    times = ms("2020-01-01T12:00"), ms("2020-01-02T12:00")
    topic.send(
        *(
            make_message(offset, event_type="view", timestamp=time, uid="a")
            for offset, time in enumerate(times)
        )
    )
    ScheduledArchive(spark, archive.root.path).append_new(topic)
    compact(archive)
    run_archive_increment(spark, topic, archive.root.path)
    assert [fields[-2:] for fields in stored(archive)] == [
        (FIRST, True),
        (SECOND, False),
    ]
    run_archive(spark, topic, archive.root.path)
    assert [fields[-2:] for fields in stored(archive)] == [
        (FIRST, False),
        (SECOND, False),
    ]
