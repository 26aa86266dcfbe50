"""Tests for readers, writers and persisted tables."""

import json
from collections import Counter
from unittest.mock import MagicMock, call, create_autospec

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from clickmill.plans.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    materialize_table,
    get_scratch_root,
    temporary_steps,
    new_scratch_path,
)
from clickmill.session import session_settings
from clickmill.sources import files, schemas, stores
from clickmill.sources.archive import EventArchive
from clickmill.sources.counts import CountTable
from clickmill.sources.folders import Folder, Journal
from clickmill.sources.snapshots import SnapshotStore
from clickmill.sources.topic import (
    KafkaTopic,
    StartOffsets,
    StoredTopic,
    materialize_messages,
)
from tests.support import (
    EPOCH,
    make_df,
    read_data_lines,
    make_message,
    collect_sorted,
    write_parquet,
)


def test_read_visit_log_preserves_raw_fields(spark, tmp_path):
    (tmp_path / "log.tsv").write_bytes(
        b'u\t1\t "http://a.test\\\r\n\t\t\nu\t-\nu\t2\ta\tb\n'
    )
    expected = [
        (None, None, None),
        ("u", "-", None),
        ("u", "1", ' "http://a.test\\'),
        ("u", "2", "a\tb"),
    ]
    assert collect_sorted(files.read_visit_log(spark, str(tmp_path))) == expected


def test_read_rating_lines_includes_source_file_name(spark, tmp_path):
    (tmp_path / "day 1+é.tsv").write_text("1\t98\t5\t0\n\n")
    expected = [("day 1+é.tsv", ""), ("day 1+é.tsv", "1\t98\t5\t0")]
    assert collect_sorted(files.read_rating_lines(spark, str(tmp_path))) == expected


def test_read_cohort_supports_custom_field(spark, tmp_path):
    (tmp_path / "cohort.json").write_text(
        '{"cyclists": ["a", null], "autousers": ["b"]}\n'
    )
    assert files.read_cohort(
        spark, str(tmp_path), field="cyclists"
    ).first().autousers == ["a", None]


def test_read_cohort_raises_on_malformed_record(spark, tmp_path):
    (tmp_path / "cohort.json").write_text(json.dumps({"autousers": ["a"]}, indent=1))
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        files.read_cohort(spark, str(tmp_path)).collect()


def test_existing_archive_allows_empty_directory_but_raises_on_missing_path(
    spark, tmp_path
):
    assert EventArchive.existing(spark, str(tmp_path)).read().count() == 0
    with pytest.raises(FileNotFoundError):
        EventArchive.existing(spark, str(tmp_path / "typo"))


@pytest.mark.parametrize(
    ("setting", "expected"),
    [("earliest", 9), (6, 6), ("7", 3), ({0: 7, 1: 6}, 6), ('{"2": 99}', 6), ({}, 9)],
)
def test_start_offsets(spark, tmp_path, setting, expected):
    messages = [
        make_message(offset, partition)
        for partition in range(3)
        for offset in (5, 6, 7)
    ]
    topic = StoredTopic(
        write_parquet(tmp_path / "topic.parquet", messages, schemas.SHOP_TOPIC)
    )
    assert topic.read(spark, setting).count() == expected


@pytest.mark.parametrize(
    "setting",
    ["latest", "earliest!", "", -1, 1.5, "1.5", True, None, "[1]", {"a": 1}, {0: "x"}],
)
def test_invalid_start_offsets_are_rejected(setting):
    with pytest.raises(ValueError, match="start offset"):
        StartOffsets.parse(setting)


def test_kafka_options_include_offset_for_every_partition():
    def get_starting_offsets(setting, num_partitions):
        topic = KafkaTopic("broker.test:9092", "shop", num_partitions)
        return topic.read_options(StartOffsets.parse(setting))["startingOffsets"]

    assert (
        get_starting_offsets("earliest", 2)
        == get_starting_offsets("earliest", None)
        == "earliest"
    )
    with pytest.raises(ValueError, match="how many partitions"):
        get_starting_offsets(17, None)
    assert json.loads(get_starting_offsets(17, 2)) == {"shop": {"0": 17, "1": 17}}
    assert json.loads(get_starting_offsets({1: 17}, 2)) == {"shop": {"0": -2, "1": 17}}
    sink = KafkaTopic("broker.test:9092", "out")
    assert sink.write_options() == {
        "kafka.bootstrap.servers": "broker.test:9092",
        "topic": "out",
    }


def stub(builder_cls):
    """Create an autospecced mock of a Spark reader or writer that enforces the real method signatures."""
    builder = create_autospec(builder_cls, instance=True)
    builder.format.side_effect = builder.options.side_effect = lambda *_, **__: builder
    return builder


def test_kafka_batch_and_streaming_reads_use_topic_schema(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    kafka_df = make_df(
        spark,
        [(None, b"{}", "shop", 2, offset, EPOCH) for offset in (16, 17)],
        kafka_schema,
    )
    session = MagicMock()
    topic = KafkaTopic("broker.test:9092", "shop", 3)
    session.read, session.readStream = stub(DataFrameReader), stub(DataStreamReader)
    session.read.load.return_value = session.readStream.load.return_value = kafka_df
    batch_df = topic.read(session, 17)
    stream_df = topic.stream(session)
    expected = make_df(
        spark, [make_message(16, 2), make_message(17, 2)], schemas.SHOP_TOPIC
    )
    assert batch_df.dtypes == stream_df.dtypes == expected.dtypes
    assert (collect_sorted(batch_df), collect_sorted(stream_df)) == (
        collect_sorted(expected)[1:],
        collect_sorted(expected),
    )
    for reader, start in (
        (session.read, '{"shop": {"0": 17, "1": 17, "2": 17}}'),
        (session.readStream, "earliest"),
    ):
        reader.format.assert_called_once_with("kafka")
        assert (
            reader.options.call_args.kwargs.items()
            >= {"subscribe": "shop", "startingOffsets": start}.items()
        )


def test_kafka_publish_writes_only_value_column():
    messages = MagicMock()
    writer = messages.select.return_value.write = stub(DataFrameWriter)
    KafkaTopic("broker.test:9092", "out").publish(messages, 0)
    messages.select.assert_called_once_with("value")
    options = {"kafka.bootstrap.servers": "broker.test:9092", "topic": "out"}
    assert writer.mock_calls == [
        call.format("kafka"),
        call.options(**options),
        call.save(),
    ]


def test_materialized_messages_do_not_reread_source(spark, topic):
    topic.send(make_message(4), make_message(9, 1))
    messages, end_offsets = materialize_messages(topic.read(spark))
    assert end_offsets == {"0": 5, "1": 10} and messages.count() == 2
    assert not any(topic.path in file for file in messages.inputFiles())


def test_store_options():
    # The hosts and password are dummy test values.
    settings = {
        "kind": "jdbc",
        "url": "jdbc:postgresql://db.test/x",
        "table": "t",
        "password": "hush",
    }
    database = stores.store_from_settings(settings)
    assert (
        database.format,
        database.options["dbtable"],
        database.options["password"],
    ) == ("jdbc", "t", "hush")
    assert "hush" not in repr(database)
    assert stores.cassandra("shop", "clients", "cassandra.test").options == {
        "keyspace": "shop",
        "table": "clients",
        "spark.cassandra.connection.host": "cassandra.test",
        "spark.cassandra.connection.port": "9042",
    }
    assert stores.elasticsearch("visits", "search.test", ssl=True).options == {
        "es.resource": "visits",
        "es.nodes": "search.test",
        "es.port": "9200",
        "es.nodes.wan.only": "true",
        "es.net.ssl": "true",
    }
    with pytest.raises(ValueError, match="kind"):
        stores.store_from_settings({"kind": "tape"})


def test_connector_read_selects_columns_by_name_and_casts_to_schema(spark):
    session = MagicMock()
    source_df = make_df(spark, [("x", 30, "a")], "extra string, age bigint, uid string")
    session.read.format().options().load.return_value = source_df
    clients_df = stores.cassandra("shop", "clients", "cassandra.test").read(
        session, "uid string, age int"
    )
    assert (clients_df.dtypes, collect_sorted(clients_df)) == (
        [("uid", "string"), ("age", "int")],
        [("a", 30)],
    )


@pytest.mark.parametrize("as_database", [False, True])
def test_replace_rows_preserves_schema_and_validates_before_writing(
    spark, tmp_path, monkeypatch, as_database
):
    if as_database:
        # Use the directory to simulate a table accessible only through Spark's reader and writer.
        monkeypatch.setattr(stores, "FILE_FORMATS", ())
    target = stores.parquet(str(tmp_path / "mart"))
    schema = "uid string, `a.b` bigint, c bigint"
    target.replace_rows(make_df(spark, [("old", 1, 2)], schema))
    target.replace_rows(make_df(spark, [(3, "new")], "c bigint, uid string"))
    for incompatible_schema in ("uid string, d bigint", "uid string, c double"):
        with pytest.raises(stores.ColumnMismatch):
            target.replace_rows(make_df(spark, [("lost", 4)], incompatible_schema))
    assert collect_sorted(spark.read.parquet(str(tmp_path / "mart"))) == [
        ("new", None, 3)
    ]


@pytest.mark.parametrize("file_format", stores.FILE_FORMATS)
def test_replace_rows_in_files_preserves_column_order_and_all_null_column(
    spark, tmp_path, file_format
):
    target = stores.Store(file_format, {"path": str(tmp_path / "mart")})
    df = make_df(
        spark,
        [("u", "F", None, 2)],
        "uid string, gender string, web_b bigint, shop_a bigint",
    )
    for input_df in (df, df, df.select(*sorted(df.columns))):
        target.replace_rows(input_df)
    assert collect_sorted(target.read(spark, df.schema.toDDL())) == collect_sorted(df)
    if file_format == "json":
        assert read_data_lines(tmp_path / "mart") == [
            '{"uid":"u","gender":"F","shop_a":2}'
        ]
    else:
        assert (
            spark.read.format(file_format).load(str(tmp_path / "mart")).columns
            == df.columns
        )
    with pytest.raises(stores.ColumnMismatch):
        target.replace_rows(df.withColumnRenamed("web_b", "web_c"))


def test_journal_filesystem_calls_per_batch_do_not_grow_with_entry_count(
    spark, tmp_path, monkeypatch
):
    def count_calls_per_batch(num_entries):
        (tmp_path / str(num_entries)).mkdir()
        for entry_id in range(num_entries):
            (tmp_path / str(num_entries) / f"{entry_id:012d}.json").write_text("{}")
        journal = Journal(spark, str(tmp_path / str(num_entries)))
        calls = Counter()
        journal.latest()

        def make_spy(name, method):
            return lambda *args: calls.update([name]) or method(*args)

        with monkeypatch.context() as patch:
            for name in ("names", "exists", "read_text", "write_text"):
                patch.setattr(Folder, name, make_spy(name, getattr(Folder, name)))
            journal.record(journal.latest()[0] + 1, {"at": "new"})
            assert journal.latest() == (num_entries, {"at": "new"})
        return calls

    assert (
        count_calls_per_batch(10)
        == count_calls_per_batch(10_000)
        == {"exists": 3, "write_text": 1}
    )


def test_journal_rejects_conflicting_write(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"))
    assert journal.latest() == (-1, {})
    for entry_id in (9, 10):
        journal.record(entry_id, {"at": entry_id})
    with pytest.raises(FileExistsError):
        journal.record(10, {"at": "again"})
    assert journal.latest() == (10, {"at": 10})
    Journal(spark, str(tmp_path / "journal")).record(11, {})
    assert journal.latest() == (11, {})


def test_count_table_applies_each_version_once_and_compacts(spark, tmp_path):
    table = CountTable(spark, str(tmp_path), "key string", ["n"])
    schema = "key string, n bigint"
    assert collect_sorted(table.read()) == []
    for version in (0, 1, 1, 2, 3, 3):
        table.merge(
            version,
            make_df(spark, [(None, 1), (f"k{version}", 5)], schema),
            note={"at": version},
        )
    assert collect_sorted(table.read()) == [
        (None, 4),
        ("k0", 5),
        ("k1", 5),
        ("k2", 5),
        ("k3", 5),
    ]
    keys_df = make_df(spark, [(None,), ("k1",), ("absent",)], "key string")
    assert collect_sorted(table.rows_for(keys_df)) == [(None, 4), ("k1", 5)]
    assert (table.version, table.note, len(table.superseded())) == (3, {"at": 3}, 2)
    with pytest.raises(ValueError, match="checkpoint"):
        table.merge(0, make_df(spark, [("from a new checkpoint", 1)], schema))


def test_count_table_is_unchanged_after_failed_merge(spark, tmp_path, monkeypatch):
    table = CountTable(spark, str(tmp_path), "key string", ["n"])
    changes_df = make_df(spark, [("a", 1)], "key string, n bigint")
    table.merge(0, changes_df)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Journal, "record", MagicMock(side_effect=OSError))
        table.merge(1, changes_df)
    assert collect_sorted(table.read()) == [("a", 1)]
    table.merge(1, changes_df)
    assert collect_sorted(table.read()) == [("a", 2)]


def test_snapshot_version_is_safe_from_path_traversal_and_globbing(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "matrix"))
    versions = ["*", ".", "..", "../x", "_hidden", "a/b"]
    cells_df = make_df(spark, [("u", "view_a", 1)], schemas.MATRIX_CELLS)
    for version in versions:
        store.write(version, cells_df)
    with pytest.raises(ValueError, match="snapshot folder"):
        store.write("", cells_df)
    assert [folder.name for folder in tmp_path.iterdir()] == ["matrix"]
    assert store.versions() == versions
    assert all(
        collect_sorted(store.read(version).cells()) == [("u", "view_a", 1)]
        for version in versions
    )


def test_scratch_paths_use_configured_checkpoint_directory(spark, tmp_path):
    get_scratch_root(spark)
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {CHECKPOINT_SETTING: str(tmp_path)}):
            assert new_scratch_path(spark, "job").startswith(f"{tmp_path}/")


@pytest.mark.parametrize(
    "master",
    ["yarn", "spark://host.test", "k8s://https://host.test", "local-cluster[2,1,512]"],
)
def test_cluster_requires_shared_checkpoint_directory(master):
    session = MagicMock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_scratch_root(session)


def test_temporary_steps_cleans_up_only_tables_created_in_scope(spark):
    existing_df = materialize_table(spark.range(3))
    with temporary_steps(spark):
        outer_df = materialize_table(existing_df)
        with temporary_steps(spark):
            inner_df = materialize_table(outer_df)
        result_df = materialize(outer_df)
    assert not any(
        Folder(spark, file).exists()
        for file in [*inner_df.inputFiles(), *outer_df.inputFiles()]
    )
    assert (
        result_df.count()
        == existing_df.count()
        == materialize_table(result_df).count()
        == 3
    )
