"""Test that sharding produces balanced shards, contiguous slots and few cross-shard links."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from clickmill.llm.__main__ import main
from clickmill.llm.sharding import (
    assign_shards,
    corpus_shards,
    find_cross_shard_links,
    join_shard_assignments,
    shard_by_text,
    write_shards,
)
from clickmill.session import session_settings
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    texts_by_id,
    documents,
    make_edge_case_rows,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_SETTINGS, make_df, collect_sorted, write_parquet

LINKS = "a bigint, b bigint"


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert (
        sum(map(len, slots_by_shard)) == len(rows) == len({row.doc_id for row in rows})
    )
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)


def test_colocates_communities_when_shards_are_at_capacity(spark):
    rng = random.Random(1)
    pairs = [
        (a, a // 10 * 10 + rng.randrange(10)) for a in range(600) for _ in range(3)
    ]
    links_df = make_df(
        spark, [*pairs, (1, None), (None, None), (5, 5), (7, 9999)], LINKS
    )
    assignments_df = assign_shards(
        with_conflicting_columns(spark.range(600).toDF("doc_id")),
        with_conflicting_columns(links_df),
        shards=4,
    )
    assert_balanced_and_contiguous(assignments_df.collect(), 4)
    # With random assignment, about two thirds of these links would cross shards.
    assert find_cross_shard_links(assignments_df, links_df).count() < 0.2 * len(pairs)


def test_oversized_group_fills_one_shard_and_execution_paths_match(spark):
    rows = [
        (doc_id, "hot" if doc_id % 3 == 0 else f"text {doc_id}")
        for doc_id in range(240)
    ]
    assignments_df = shard_by_text(documents(spark, rows), shards=6)
    assert_balanced_and_contiguous(assignments_df.collect(), 6)
    assert (
        max(
            Counter(
                row.shard for row in assignments_df.collect() if row.doc_id % 3 == 0
            ).values()
        )
        == 40
    )
    with session_settings(
        spark, {**LARGE_DATA_SETTINGS, "spark.sql.shuffle.partitions": "3"}
    ):
        assert collect_sorted(
            shard_by_text(documents(spark, rows, partitions=7), shards=6)
        ) == collect_sorted(assignments_df)


def test_handles_edge_case_rows_and_more_shards_than_documents(spark):
    rows = make_edge_case_rows(random.Random(2))
    assignments = shard_by_text(documents(spark, rows)).collect()
    assert_balanced_and_contiguous(assignments, 24)
    expected = {
        doc_id: (len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts_by_id(rows).items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in assignments} == expected


def test_empty_corpus(spark):
    assert shard_by_text(documents(spark, [])).count() == 0


def test_writes_each_document_once_in_slot_order(spark, tmp_path):
    rows = [
        *make_edge_case_rows(random.Random(3)),
        *((doc_id, f"text {doc_id}") for doc_id in range(1_000, 1_030)),
    ]
    texts = texts_by_id(rows)
    shuffled_ids = random.Random(4).sample(sorted(texts), len(texts))
    assignments = [(doc_id, i % 2, i // 2) for i, doc_id in enumerate(shuffled_ids)]
    sharded_df = join_shard_assignments(
        documents(spark, rows),
        make_df(spark, assignments, "doc_id bigint, shard bigint, slot bigint"),
    )
    manifest = write_shards(
        sharded_df, str(tmp_path / "shards"), rows_per_file=8
    ).collect()
    for shard, chunk, row_count, text_bytes, _ in manifest:
        (file,) = tmp_path.glob(f"shards/shard={shard}/chunk={chunk}/*.parquet")
        expected = [
            (doc_id, texts[doc_id])
            for doc_id in shuffled_ids[shard::2][8 * chunk : 8 * chunk + 8]
        ]
        assert [
            (row["doc_id"], row["text"] or "")
            for row in pq.read_table(file).to_pylist()
        ] == expected
        assert (row_count, text_bytes) == (
            len(expected),
            sum(len(text.encode()) for _, text in expected),
        )
    assert sum(entry.rows for entry in manifest) == len(texts)
    assert write_shards(sharded_df.limit(0), str(tmp_path / "none")).count() == 0


def test_cli_writes_shards(spark, tmp_path):
    write_parquet(
        tmp_path / "documents.parquet",
        [(1, "a b", "en", "web", 3), (2, None, None, None, None)],
        DOCUMENTS_SCHEMA,
    )
    main(
        ["write-shards", "--tables", str(tmp_path), "--save-to", str(tmp_path / "out")],
        spark,
    )
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted(output_df.select("doc_id", "text", "slot")) == [
        (1, "a b", 0),
        (2, None, 0),
    ]


def test_sample_corpus_duplicates_are_colocated(spark, sample_tables):
    tables = sample_tables("sf0.01")
    texts = dict(sample_rows(tables, "documents", "doc_id", "text"))
    assignments = corpus_shards(spark, tables).collect()
    assert_balanced_and_contiguous(assignments, 24)
    shards_by_text = defaultdict(set)
    for row in assignments:
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert len(assignments) == len(texts) > len(shards_by_text)
    assert all(len(shard_ids) == 1 for shard_ids in shards_by_text.values())
