"""Tests that the CLI passes options and saved models to the operators. All texts are synthetic."""

import pyarrow.parquet as pq
import pytest

from clickmill.llm.__main__ import COMMANDS, build_parser, main
from clickmill.llm.pii_examples import LABELLED_SCHEMA
from tests.llm.texts import DOCUMENTS_SCHEMA
from tests.support import collect_sorted, write_parquet

TEXTS = [
    "ask Ana Lima today",
    "free for all garden gnomes to use",
    "$$$ ### $$$",
    "a b",
]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a command on a small corpus in ``tmp_path`` and returns the output path."""
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(TEXTS)]
    write_parquet(tmp_path / "documents.parquet", rows, DOCUMENTS_SCHEMA)

    def run_command(name, *options):
        main(
            [
                name,
                "--tables",
                str(tmp_path),
                "--save-to",
                str(tmp_path / name),
                *options,
            ],
            spark,
        )
        return str(tmp_path / name)

    return run_command


@pytest.mark.parametrize("name", COMMANDS)
def test_help_lists_input_tables(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([name, "--help"])
    assert ".parquet" in capsys.readouterr().out


def test_options_use_operator_types_and_defaults():
    args = build_parser().parse_args(
        ["near-duplicates", "--tables", "in", "--save-to", "out", "--threshold", "0.9"]
    )
    assert (args.shingle_words, args.threshold) == (5, 0.9)


def test_contamination_applies_window_and_carried_options(spark, tmp_path, run):
    write_parquet(
        tmp_path / "benchmark.parquet",
        [(1, "do garden gnomes dream")],
        "item_id bigint, text string",
    )
    result = spark.read.parquet(
        run("contamination", "--window", "2", "--carried", "lang", "source")
    )
    assert collect_sorted(
        result.filter("contaminated").select("doc_id", "lang", "source", "n_hit")
    ) == [(1, "en", "web", 2)]


def test_redact_uses_saved_tagger(spark, tmp_path, run):
    examples = [(TEXTS[0], [("name", 4, 12)]), *((text, []) for text in TEXTS[1:])]
    write_parquet(tmp_path / "labelled_spans.parquet", examples, LABELLED_SCHEMA)
    model_path = run("learn-tagger", "--further-kinds", "name", "--steps", "60")
    redacted = spark.read.parquet(run("redact", "--model", model_path))
    assert collect_sorted(redacted) == list(enumerate(["ask [NAME] today", *TEXTS[1:]]))


def test_apply_quality_uses_saved_model(spark, tmp_path, run):
    write_parquet(tmp_path / "labels.parquet", [(1, 1)], "doc_id bigint, quality int")
    model_path = run("learn-quality", "--width", "16")
    assert collect_sorted(
        spark.read.parquet(run("apply-quality", "--model", model_path))
    ) == [(n, 1.0) for n in range(4)]


def test_licenses_matches_custom_templates(spark, tmp_path, run):
    templates_path = write_parquet(
        tmp_path / "own.parquet",
        [("Gnome", TEXTS[1].upper())],
        "license string, text string",
    )
    result = spark.read.parquet(run("licenses", "--templates", templates_path))
    assert collect_sorted(result.select("doc_id", "license").dropna()) == [(1, "Gnome")]


def test_write_shards_writes_data_and_manifest(spark, run):
    output_dir = run("write-shards", "--shards", "2", "--rows-per-file", "1")
    manifest = pq.read_table(
        f"{output_dir}/_manifest", columns=["shard", "chunk", "rows"]
    ).to_pylist()
    assert sorted(tuple(row.values()) for row in manifest) == [
        (0, 0, 1),
        (0, 1, 1),
        (1, 0, 1),
        (1, 1, 1),
    ]
    assert collect_sorted(
        spark.read.parquet(output_dir).select("doc_id", "text")
    ) == list(enumerate(TEXTS))
