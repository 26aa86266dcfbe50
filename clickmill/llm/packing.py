"""Pack documents into training sequences, using the minimum bin slack heuristic to reduce padding.

Follows Gupta and Ho (1999), seeding each bin with the longest remaining piece (Fleszar and Hindi, 2002).
It needs only a histogram of piece lengths, so one plan covers the whole corpus, and neither its size nor its
cost grows with the corpus. Pieces are then assigned to bins by their rank among pieces of the same length.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, crc32, sort_array, struct, when

from clickmill.llm.corpus import load_corpus_table, with_running_total
from clickmill.llm.tokens import tokenize_into_pieces
from clickmill.operators.skew import HeavyKeys, join_lookup
from clickmill.plans.scratch import materialize_table

SEQUENCE_TOKENS = 4096


def _binary_split_counts(
    lengths: Sequence[int], histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(length, count)`` chunks of the pieces that fit, longest first.

    Counts are split into 1, 2, 4, ... plus a remainder, so that any usable count is a sum of chunks.
    """
    for i in reversed(range(bisect_right(lengths, capacity))):
        length = lengths[i]
        remaining = min(histogram[length], capacity // length)
        chunk_size = 1
        while remaining > 0:
            yield length, min(chunk_size, remaining)
            remaining = remaining - chunk_size
            chunk_size = 2 * chunk_size


def solve_subset_sum(
    lengths: Sequence[int], histogram: Mapping[int, int], capacity: int
) -> Counter[int]:
    """Return how many pieces of each length to take from ``histogram`` to best fill ``capacity``.

    ``lengths`` must be sorted in ascending order. Bit ``n`` of ``reachable`` is set if a subset of the chunks so
    far sums to ``n``. Short pieces are tried last and used only when needed, which saves them for small gaps.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in _binary_split_counts(lengths, histogram, capacity):
        history.append((length, count, reachable))
        reachable |= (reachable << length * count) & capacity_mask
        if reachable >> capacity:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, count, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            selected[length] += count
            total -= length * count
    return selected


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield packing patterns that cover the ``histogram``, each with the number of bins that use it.

    A pattern stays optimal while enough of its pieces remain, so all its bins are filled in one iteration. This
    at least halves the count of some length and leaves fewer of it than a bin holds, which bounds the iterations.
    """
    remaining = Counter(histogram)
    lengths = sorted(histogram)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        pattern = solve_subset_sum(lengths, remaining, capacity - longest) + Counter(
            [longest]
        )
        remaining[longest] += 1
        num_bins = min(remaining[length] // count for length, count in pattern.items())
        yield pattern, num_bins
        for length, count in pattern.items():
            remaining[length] -= num_bins * count
            if not remaining[length]:
                del lengths[bisect_right(lengths, length) - 1]


def _build_bin_assignments(
    spark: SparkSession, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Build a table mapping each length's ranks in [``low``, ``high``) to consecutive bins, ``per_bin`` at a time."""
    column_names = ["length", "low", "high", "per_bin", "first_bin", "first_offset"]
    rows, assigned, first_bin = [], Counter(), 0
    for pattern, num_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            rows.append(
                (
                    length,
                    assigned[length],
                    assigned[length] + num_bins * count,
                    count,
                    first_bin,
                    offset,
                )
            )
            assigned[length] += num_bins * count
            offset += length * count
        first_bin += num_bins
    columns = {
        name: pa.array([row[i] for row in rows], pa.int64())
        for i, name in enumerate(column_names)
    }
    return spark.createDataFrame(pa.table(columns))


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset`` in that sequence.

    No sequence exceeds ``capacity``, and sequence IDs and offsets start at 0 and leave no gaps. Sequences are
    numbered in descending order of their longest piece, so shuffle them before training. Pieces of equal length
    are assigned in hash order. Duplicate rows are packed separately. Existing ``sequence_id`` and ``offset``
    columns are replaced and all others are kept. Raises ``ValueError`` if a length is null or outside 1 to
    ``capacity``.
    """
    rows = pieces.drop("sequence_id", "offset").select(
        "doc_id", "piece", "length", struct("*").alias("row")
    )
    rows = materialize_table(rows)
    histogram = dict(
        rows.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    ranked = with_running_total(rows, ["doc_id", "piece"], within=["length"])
    assignments = _build_bin_assignments(pieces.sparkSession, histogram, capacity)
    joined = join_lookup(ranked, assignments, "length", heavy=HeavyKeys(rows, "length"))
    return joined.filter("before >= low AND before < high").selectExpr(
        "row.*",
        "first_bin + (before - low) div per_bin AS sequence_id",
        "first_offset + (before - low) % per_bin * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("members"))
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(members.ids, X'', (front, back) -> concat(front, back)) AS ids",
        "members.doc_id AS doc_ids",
        "members.offset AS offsets",
    )


def token_pieces_with_checksums(docs: DataFrame) -> DataFrame:
    """Run ``tokenize_into_pieces`` with the default sequence length and add an ``ids_crc32`` checksum column."""
    return tokenize_into_pieces(docs, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )


def packed_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Pack the corpus into 4096-token sequences and return each piece's sequence ID and offset."""
    return pack_pieces(
        token_pieces_with_checksums(load_corpus_table(spark, tables)).drop("ids")
    )
