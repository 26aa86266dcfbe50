"""Tests for the command-line interface."""

import inspect
import json

import pytest
from pyspark.sql import DataFrame

from clickmill import cli
from clickmill.jobs.features import VOCABULARY_FOLDER
from clickmill.sources.topic import KafkaTopic
from tests.support import read_data_lines, make_message, collect_sorted, write_tables


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_has_help_and_input_readers(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0
    assert command in capsys.readouterr().out
    for parameter in inspect.signature(cli.COMMANDS[command]).parameters.values():
        assert parameter.annotation is not DataFrame or parameter.name in cli.READERS


def test_parses_kafka_urls():
    topic = cli.parse_kafka(
        "kafka://a.test:9092,b.test:9092/shop?partitions=4&maxOffsetsPerTrigger=1000"
    )
    assert topic == KafkaTopic(
        "a.test:9092,b.test:9092", "shop", 4, {"maxOffsetsPerTrigger": "1000"}
    )
    assert cli.parse_kafka("hdfs:///dumps/shop") is None


def test_store_settings_read_secrets_from_env_vars(tmp_path, monkeypatch):
    # The URL and password are dummy values.
    monkeypatch.setenv("MART_PASSWORD", "hush")
    settings = {
        "kind": "jdbc",
        "url": "jdbc:postgresql://db.test/x",
        "table": "t",
        "password": "${MART_PASSWORD}",
    }
    (tmp_path / "mart.json").write_text(json.dumps(settings))
    assert cli.parse_store(f"@{tmp_path}/mart.json").options["password"] == "hush"


def test_downstream_job_reads_upstream_output(spark, tmp_path, topic, capsys):
    topic.send(
        *(
            make_message(offset, event_type="buy", uid="u", item_id="x", timestamp=0)
            for offset in range(3)
        )
    )
    archive_path = str(tmp_path / "archive")
    cli.main(
        ["archive", "--topic", topic.path, "--archive", archive_path, "--offset", "1"],
        spark,
    )
    cli.main(
        [
            "users-items",
            "--archive",
            archive_path,
            "--output",
            f"{tmp_path}/matrix",
            "--no-update",
        ],
        spark,
    )
    assert capsys.readouterr().out.splitlines() == [
        '{"messages_read": 2}',
        '"19700101"',
    ]
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/matrix/19700101")) == [
        ("u", 2)
    ]


def test_flags_select_alternative_definitions(spark, tmp_path, topic):
    def run_cli(*args):
        cli.main([str(arg) for arg in args], spark)

    tables = write_tables(tmp_path, client_profiles=[("u", 12, "F")])
    sources = {"clients": "client_profiles"} | {
        name: name for name in ("shop_visits", "weblogs", "domain_cats")
    }
    options = [
        f"--{option.replace('_', '-')}={tables}/{name}.parquet"
        for option, name in sources.items()
    ]
    run_cli("client-mart", *options, "--target", tmp_path / "mart", "--minors", "<18")
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/mart")) == [("u", "<18", "F")]

    topic.send(
        *(
            make_message(
                day, event_type="buy", uid="u", item_id="x", timestamp=day * 86_400_000
            )
            for day in range(2)
        )
    )
    run_cli("archive", "--topic", topic.path, "--archive", tmp_path / "archive")
    for day in ("19700102", "19700101"):
        run_cli(
            "users-items",
            f"--archive={tmp_path}/archive",
            f"--output={tmp_path}/m",
            "--days",
            day,
            "--earlier-only",
        )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/m/19700101")) == [("u", 1)]

    (tmp_path / "weblogs.json").write_text(
        '{"uid": "u", "visits": [{"url": "http://www.awwwx.test"}]}'
    )
    input_args = [
        "--weblogs",
        tmp_path / "weblogs.json",
        "--snapshot",
        tmp_path / "m/19700101",
    ]
    run_cli(
        "user-features",
        *input_args,
        "--output",
        tmp_path / "features",
        "--leading-only",
    )
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/features/{VOCABULARY_FOLDER}")
    ) == [("awwwx.test", 0, 1)]


def test_stream_completes_with_available_now_trigger(spark, tmp_path, topic):
    topic.send(make_message(1, timestamp=0))
    path_args = [
        "--topic",
        topic.path,
        "--sink",
        f"{tmp_path}/out",
        "--checkpoint",
        f"{tmp_path}/checkpoint",
    ]
    cli.main(["stream-hourly-sales", *path_args, "--trigger", "available-now"], spark)
    assert json.loads(*read_data_lines(tmp_path / "out"))["end_ts"] == 3600


def test_report_reads_raw_files_and_saves_output(spark, tmp_path):
    (tmp_path / "log.tsv").write_text("u\t0\thttp://a.test\nu\t9\thttp://b.test\n")
    cli.main(
        [
            "sessions",
            "--log",
            f"{tmp_path}/log.tsv",
            "--gap-ms",
            "5",
            "--save-to",
            f"{tmp_path}/out",
        ],
        spark,
    )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/out")) == [
        ("u", 0, 0, 1, 1, "a.test"),
        ("u", 9, 9, 1, 1, "b.test"),
    ]


def test_query_runs_by_name(spark, awkward, capsys):
    cli.main(["query", "--name", "client_demographics", "--tables", awkward], spark)
    assert "age_cat" in capsys.readouterr().out
    with pytest.raises(ValueError, match="no query"):
        cli.main(["query", "--name", "nonsense", "--tables", awkward], spark)
