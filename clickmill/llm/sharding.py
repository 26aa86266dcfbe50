"""Balanced sharding that co-locates linked documents, using balanced label propagation (Ugander and Backstrom, 2013).

Only linked documents take part in the iterations. Isolated documents do not affect the edge cut, so they are
assigned last and fill each shard to its exact capacity.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_xor,
    col,
    count,
    count_if,
    crc32,
    expr,
    get,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    when,
    xxhash64,
)

from clickmill.functions.text import json_literal
from clickmill.llm.corpus import (
    find_exact_duplicate_groups,
    load_corpus_table,
    deduplicate_by_doc_id,
    null_to_empty,
    text_digest,
    with_running_total,
)
from clickmill.operators.skew import Lookup, RepeatedJoin, join_lookup
from clickmill.plans.scratch import materialize, materialize_table

SHARDS = 24
ITERATIONS = 10
ROWS_PER_FILE = 50_000


def _balanced_shard_sizes(total: int, shards: int) -> list[int]:
    return [total // shards + (shard < total % shards) for shard in range(shards)]


def _assign_random_shards(df: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Assign each row a pseudorandom ``shard``, with the row count of each shard given by ``sizes``."""
    ends = json_literal(list(accumulate(sizes)), "array<bigint>")
    steps = lit([1 << bit for bit in reversed(range(len(sizes).bit_length()))])
    # Binary search for the number of shards filled by the preceding rows.
    shard = aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            get(ends, acc + step - 1) <= col("before"), acc + step
        ).otherwise(acc),
    )
    return with_running_total(df, ["doc_id"]).withColumn("shard", shard).drop("before")


def _build_symmetric_edges(links: DataFrame, doc_ids: Lookup) -> DataFrame:
    """Return the distinct links between known documents as (``doc_id``, ``neighbour``) edges in both directions."""
    links = links.selectExpr(
        "least(a, b) AS doc_id", "greatest(a, b) AS neighbour"
    ).filter("doc_id != neighbour")
    swap_exprs = ["neighbour AS doc_id", "doc_id AS neighbour"]
    links = join_lookup(
        materialize(links.distinct()), doc_ids, "doc_id", "left_semi"
    ).selectExpr(*swap_exprs)
    links = materialize(join_lookup(links, doc_ids, "doc_id", "left_semi"))
    return links.unionByName(links.selectExpr(*swap_exprs))


def _propose_moves(edges: RepeatedJoin, assignments: Lookup, iteration: int) -> Lookup:
    """Return documents with more neighbours in a ``target`` shard than in their own, and each move's ``loss``."""
    votes = (
        edges.join(assignments)
        .groupBy(expr("neighbour AS doc_id"), expr("shard AS target"))
        .count()
    )
    votes_by_doc = votes.join(assignments.rows, "doc_id").groupBy("doc_id", "shard")
    best_moves = votes_by_doc.agg(
        expr(
            f"max_by(target, struct(count, xxhash64(doc_id, target, {iteration}))) AS target"
        ),
        expr("sum(IF(target = shard, count, 0)) - max(count) AS loss"),
        F.sum("count").alias("degree"),
    )
    # Prioritize high-degree documents only on even iterations, or a rejected move would keep blocking its neighbours.
    base_priority = col("degree") if iteration % 2 == 0 else lit(0)
    priority = base_priority + xxhash64("doc_id", lit(iteration)) / 2.0**64
    return Lookup(
        best_moves.filter("loss < 0").select(
            "doc_id", "shard", "target", "loss", priority.alias("priority")
        )
    )


def _resolve_move_conflicts(edges: RepeatedJoin, proposals: Lookup) -> DataFrame:
    """Keep proposals that outrank all neighbouring ones. Neighbours stay fixed, so each move reduces the edge cut."""
    conflicts = (
        edges.join(proposals)
        .groupBy(expr("neighbour AS doc_id"))
        .agg(F.max("priority").alias("rival"))
    )
    return proposals.rows.join(conflicts, "doc_id", "left").filter(
        "rival IS NULL OR priority > rival"
    )


def _compute_move_quotas(
    candidates: DataFrame, assignments: DataFrame, capacities: Sequence[int]
) -> DataFrame:
    """Compute the quota per (``shard``, ``target``): one-for-one swaps plus a share of the target's free capacity."""
    flows = candidates.selectExpr(
        "stack(2, shard, target, 1, target, shard, 0) AS (shard, target, outward)"
    )
    demand = flows.groupBy("shard", "target").agg(
        expr("sum(outward) AS wanted"),
        expr("least(sum(outward), sum(1 - outward)) AS swapped"),
    )
    capacity = get(json_literal(list(capacities), "array<bigint>"), "target")
    free_capacity = (
        assignments.groupBy(expr("shard AS target"))
        .count()
        .select("target", (capacity - col("count")).alias("room"))
    )
    surplus = col("wanted") - col("swapped")
    allocated = (
        F.sum(surplus).over(Window.partitionBy("target").orderBy(surplus, "shard"))
        - surplus
    )
    quota = col("swapped") + least(surplus, greatest(col("room") - allocated, lit(0)))
    return demand.join(free_capacity, "target").select(
        "shard", "target", quota.alias("quota")
    )


def _propagate_labels(
    edges: DataFrame, capacities: Sequence[int], iterations: int
) -> Lookup:
    """Assign a ``shard`` to every linked document without ever exceeding a shard's capacity."""
    linked_ids = materialize(edges.select("doc_id").distinct())
    assignments = Lookup(
        _assign_random_shards(
            linked_ids, _balanced_shard_sizes(linked_ids.count(), len(capacities))
        )
    )
    graph = RepeatedJoin(edges, "doc_id")
    idle_iterations = 0
    for iteration in range(iterations):
        proposals = _propose_moves(graph, assignments, iteration)
        if not proposals.count:
            break
        candidates = materialize_table(
            _resolve_move_conflicts(graph, proposals).select(
                "doc_id", "shard", "target", "loss"
            )
        )
        ranked = with_running_total(
            candidates, ["doc_id"], within=["shard", "target"], first=["loss"]
        )
        ranked = join_lookup(
            ranked,
            _compute_move_quotas(candidates, assignments.rows, capacities),
            ["shard", "target"],
        )
        moves = ranked.filter("before < quota").selectExpr(
            "doc_id", "target AS shard", "true AS moved"
        )
        states = (
            assignments.rows.selectExpr("doc_id", "shard", "false AS moved")
            .unionByName(moves)
            .groupBy("doc_id")
        )
        latest = states.agg(
            max_by("shard", "moved").alias("shard"), F.max("moved").alias("moved")
        )
        assignments = Lookup(latest, moves=count_if("moved"))
        idle_iterations = 0 if assignments.figures["moves"] else idle_iterations + 1
        if idle_iterations == 2:
            break
    return assignments


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    shards: int = SHARDS,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Assign each ``doc_id`` a ``shard`` and a ``slot`` in it, cutting few of the undirected ``links`` (``a``, ``b``).

    Shard sizes differ by at most one, and slots are contiguous from 0 in shuffled order. Assignments depend only
    on the ids and the links. A linked group too large for a shard fills one and overflows across the others.

    Ties between shards are broken by a hash. Null ids are dropped, and ids and links are deduplicated. Self-loops
    and links with a null or unknown endpoint are ignored, as are all other columns. Empty input returns
    no rows.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    doc_ids = Lookup(docs.select("doc_id").dropna().distinct())
    capacities = _balanced_shard_sizes(doc_ids.count, shards)
    linked = _propagate_labels(
        _build_symmetric_edges(links, doc_ids), capacities, iterations
    ).rows.select("doc_id", "shard")
    shard_counts = dict(linked.groupBy("shard").count().collect())
    free_capacities = [
        capacity - shard_counts.get(shard, 0)
        for shard, capacity in enumerate(capacities)
    ]
    isolated = _assign_random_shards(
        doc_ids.rows.join(linked, "doc_id", "left_anti"), free_capacities
    )
    numbered = with_running_total(
        materialize(linked.unionByName(isolated)), ["doc_id"], within=["shard"]
    )
    return numbered.selectExpr("doc_id", "shard", "before AS slot")


def find_cross_shard_links(assignments: DataFrame, links: DataFrame) -> DataFrame:
    """Return the ``links`` (``a``, ``b``) whose endpoints are in different shards."""
    shard_lookup = Lookup(assignments.select("doc_id", "shard"))
    with_a_shard = join_lookup(
        links.selectExpr("a AS doc_id", "b"), shard_lookup, "doc_id"
    )
    with_both_shards = join_lookup(
        with_a_shard.selectExpr("doc_id AS a", "b AS doc_id", "shard AS other"),
        shard_lookup,
        "doc_id",
    )
    return with_both_shards.filter("shard != other").selectExpr("a", "doc_id AS b")


def shard_by_text(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Run ``assign_shards`` with exact duplicates linked, and add each text's stored ``size`` and ``text_crc32``.

    Each duplicate is linked only to the first occurrence. Null text is treated as empty, and a record's size is
    the text's UTF-8 byte length plus 8. Null and duplicate ``doc_id`` are handled as in ``deduplicate_by_doc_id``.
    """
    text = null_to_empty("text")
    records = materialize_table(
        deduplicate_by_doc_id(docs).select(
            "doc_id",
            (octet_length(text).cast("bigint") + 8).alias("size"),
            crc32(text.cast("binary")).alias("text_crc32"),
            text_digest(text).alias("digest"),
        )
    )
    links = find_exact_duplicate_groups(records).selectExpr(
        "doc_id AS a", "first_id AS b"
    )
    return records.drop("digest").join(assign_shards(records, links, shards), "doc_id")


def join_shard_assignments(
    docs: DataFrame, assignments: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Join each document's ``doc_id``, ``text`` and ``extra_columns`` to its shard and slot in ``assignments``.

    Null and duplicate ``doc_id`` are handled as in ``deduplicate_by_doc_id``. Unassigned documents are dropped.
    """
    return join_lookup(
        deduplicate_by_doc_id(docs, *extra_columns),
        assignments.select("doc_id", "shard", "slot"),
        "doc_id",
    )


def write_shards(
    sharded_docs: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Write the output of ``join_shard_assignments`` to the new directory ``path`` and return a file manifest.

    Each shard is split into chunks of ``rows_per_file`` slots so that multiple tasks can write it. Each chunk is a
    Parquet file sorted by slot under ``shard=<n>/chunk=<n>/``. The manifest is built by reading the files back and
    lists each chunk's ``rows``, ``text_bytes`` and a ``checksum`` of its slots, ids and texts. Null text is
    preserved, and empty input produces no chunks.
    """
    if rows_per_file < 1:
        raise ValueError("a file must hold at least one row")
    chunked = sharded_docs.withColumn("chunk", expr(f"slot div {rows_per_file}"))
    ordered = chunked.repartition("shard", "chunk").sortWithinPartitions(
        "shard", "chunk", "slot"
    )
    ordered.write.partitionBy("shard", "chunk").parquet(path)
    stored = sharded_docs.sparkSession.read.schema(chunked.schema).parquet(path)
    return stored.groupBy("shard", "chunk").agg(
        count("*").alias("rows"),
        F.sum(octet_length(null_to_empty("text"))).alias("text_bytes"),
        bit_xor(xxhash64("slot", "doc_id", "text")).alias("checksum"),
    )


def corpus_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Assign the corpus to 24 shards balanced by row count, co-locating exact duplicates."""
    return shard_by_text(load_corpus_table(spark, tables)).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )
