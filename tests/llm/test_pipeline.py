"""Test the corpus pipeline end to end with injected test cases. All PII is synthetic test data."""

import random

import pytest

import corpus_pipeline
from clickmill.llm.__main__ import main
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)
from tests.support import write_parquet


def write_corpus(directory, rows, benchmark_rows):
    write_parquet(directory / "documents.parquet", rows, DOCUMENTS_SCHEMA)
    write_parquet(
        directory / "benchmark.parquet", benchmark_rows, "item_id bigint, text string"
    )
    return str(directory)


def test_each_stage_removes_only_its_target_cases(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = {doc_id: generate_text(rng, 200) for doc_id in range(60)}
    benchmark_text = generate_text(rng, 40)
    injected_texts = {
        100: generate_text(rng, 200).replace(" ", "### "),
        101: clean_texts[1],
        102: apply_random_edits(rng, clean_texts[2], 2),
        103: f"{generate_text(rng, 200)} {benchmark_text}",
        104: f"{generate_text(rng, 100)} ana@mail.example.org {generate_text(rng, 100)}",
    }
    tables = write_corpus(tmp_path, [], [(1, benchmark_text)])
    docs_df = documents(
        spark,
        [
            *clean_texts.items(),
            *injected_texts.items(),
            *make_edge_case_rows(rng, 20_000),
        ],
    )
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, tables).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        outputs.append(docs_df.collect())

    ids_by_stage = [{row.doc_id for row in rows} for rows in outputs]
    assert ids_by_stage[0] == {
        *clean_texts,
        101,
        102,
        103,
        104,
        -7,
        -9,
        -(2**63),
        2**63 - 1,
    }
    assert [
        before - after
        for before, after in zip(ids_by_stage, ids_by_stage[1:], strict=False)
    ] == [
        {101, 102, -9, 2**63 - 1},
        {103},
        set(),
        set(),
    ]
    assert all(
        list(rows[0].asDict()) == ["doc_id", "text", "lang", "source", "n_chars"]
        for rows in outputs[:-1]
    )
    (redacted_row,) = set(outputs[3]) - set(outputs[2])
    assert redacted_row.text == injected_texts[104].replace(
        "ana@mail.example.org", "[EMAIL]"
    )
    assert redacted_row.n_chars == len(redacted_row.text)
    assert all(
        len(row.ids) == 4 * row.length and row.offset + row.length <= 4096
        for row in outputs[-1]
    )


def test_pipeline_completes_on_empty_corpus(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))
    assert packed_df.count() == 0 and "sequence_id" in packed_df.columns


def test_pipeline_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    tables = write_corpus(tmp_path, [(1, "", "en", "web", 0)], [])
    checkpoint_dir = str(tmp_path / "stages")
    started_stages = []

    def make_append_stage(letter):
        def stage(spark, docs_df, tables):
            started_stages.append(letter)
            suffix_expr = (
                "string(raise_error('stopped'))"
                if started_stages == ["a", "b"]
                else repr(letter)
            )
            return docs_df.selectExpr(f"text || {suffix_expr} AS text")

        return stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(letter, make_append_stage(letter)) for letter in "abc"],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.resume(spark, tables, checkpoint_dir)
    for _ in range(2):
        assert [
            row.text
            for row in corpus_pipeline.resume(spark, tables, checkpoint_dir).collect()
        ] == ["abc"]
    assert started_stages == ["a", "b", "b", "c"]
    with pytest.raises(ValueError, match="holds the stages"):
        corpus_pipeline.resume(spark, str(tmp_path / "other"), checkpoint_dir)


def test_cli_runs_single_operator(spark, tmp_path):
    tables = write_corpus(
        tmp_path, [(1, "a b", "en", "web", 3), (2, None, None, None, None)], []
    )
    main(["pack", "--tables", tables, "--save-to", str(tmp_path / "out")], spark)
    (sequence,) = spark.read.parquet(str(tmp_path / "out")).collect()
    assert (len(sequence.ids), sequence.doc_ids, sequence.offsets) == (
        16,
        [1, 2],
        [0, 3],
    )
