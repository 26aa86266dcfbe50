"""Detect benchmark contamination in a corpus using the multi-pattern search of Wu and Manber (1994).

Matching is done on words rather than characters. The benchmark is indexed in blocks of bounded size, and
documents are matched against each block map-side, so the search shuffles no text.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrow_udf,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from clickmill.llm.corpus import (
    load_corpus_table,
    deduplicate_by_doc_id,
    null_to_empty,
    with_running_total,
)
from clickmill.llm.words import (
    GOLDEN_RATIO,
    SPANS_SCHEMA,
    WordBatch,
    sizes_to_offsets,
    covered,
    split_by_size,
    list_per_row,
    concat_ranges,
    slice_batches,
    make_translation_table,
)
from clickmill.operators.skew import join_lookup
from clickmill.plans.scratch import materialize_table
from clickmill.plans.shaping import with_column_once

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
# In each task, a block's index uses about five times as much memory as its text.
BENCHMARK_BLOCK_BYTES = 8 << 20

# Every non-alphanumeric ASCII character is a word delimiter.
WORD_TRANSLATION_TABLE = make_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum()), lower=True
)

MAX_BLOCK_LENGTH = 3
# The search over a batch is vectorized across many cursors, each scanning this many positions.
LANE_WORDS = 128
# Approximate chunk size for mapping matched n-grams to their items, since many items can share one n-gram.
OWNERS_AT_ONCE = 1 << 20


def _hashes(symbols: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` symbols ending at each position in ``ends``. The high bits are the best distributed."""
    hashes = np.zeros(len(ends), np.uint64)
    for offset in range(length):
        hashes = (hashes + symbols[ends - offset]) * GOLDEN_RATIO
    return hashes


class ShiftTable:
    """Wu-Manber search tables for patterns of one ``length``. Each pattern is a slice of ``symbols``.

    Thousands of templated items can share a suffix. Each suffix bucket is therefore sorted by prefix hash,
    so that looking up a common phrase takes a binary search rather than a linear scan of the bucket.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        length: int,
        pattern_ids: np.ndarray,
    ):
        self.symbols = symbols
        self.length = length
        self.block = min(MAX_BLOCK_LENGTH, max(length // 2, 1))
        self.bits = max(16, (2 * len(starts)).bit_length())

        # If a block ends ``shift`` symbols before the end of any pattern, its safe shift is at most ``shift``.
        max_shift = length - self.block + 1
        ends = starts + length - 1
        self.shifts = np.full(1 << self.bits, max_shift, np.min_scalar_type(max_shift))
        for shift in reversed(range(max_shift)):
            self.shifts[self._block_hashes(symbols, ends - shift)] = shift

        keys = self._keys(symbols, ends)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.starts = starts[order].astype(np.int32)
        self.numbers = pattern_ids[order].astype(np.int32)

    def _block_hashes(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _hashes(symbols, ends, self.block) >> (64 - self.bits)

    def _keys(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Build lookup keys with the suffix bucket in the high bits and the prefix hash in the remaining bits."""
        prefix_hashes = _hashes(symbols, ends - self.block, self.length - self.block)
        return (
            self._block_hashes(symbols, ends) << (64 - self.bits)
            | prefix_hashes >> self.bits
        )

    def _possible_ends(self, text: np.ndarray) -> np.ndarray:
        """Scan the text and return the visited positions with a zero shift, where a pattern may end."""
        cursors = np.arange(self.length - 1, len(text), LANE_WORDS)
        stops = np.minimum(cursors + LANE_WORDS, len(text))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._block_hashes(text, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, stops = cursors[cursors < stops], stops[cursors < stops]
        return np.concatenate(candidate_ends)

    def candidates(
        self, text: np.ndarray, remaining_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate start positions and pattern indices where the pattern fits in ``remaining_words``."""
        ends = self._possible_ends(text)
        ends = ends[remaining_words[ends - self.length + 1] >= self.length]
        keys = self._keys(text, ends)
        offsets = np.searchsorted(self.keys, keys)
        sizes = np.searchsorted(self.keys, keys, "right") - offsets
        return np.repeat(ends - self.length + 1, sizes), concat_ranges(offsets, sizes)

    def search(self, text: np.ndarray, remaining_words: np.ndarray) -> np.ndarray:
        """Verify ``candidates`` word by word and return exact matches as rows of position, length and pattern id."""
        positions, patterns = self.candidates(text, remaining_words)
        for offset in range(self.length):
            is_match = (
                text[positions + offset] == self.symbols[self.starts[patterns] + offset]
            )
            positions = positions[is_match]
            patterns = patterns[is_match]
        return np.column_stack(
            [positions, np.full(len(positions), self.length), self.numbers[patterns]]
        )


class BenchmarkIndex:
    """An inverted index from distinct word n-grams to the benchmark items that contain them."""

    def __init__(self, items: pa.Table, window: int):
        words = WordBatch(items["text"].combine_chunks(), WORD_TRANSLATION_TABLE)
        self.item_ids = items["item_id"].combine_chunks()
        self.vocabulary = words.strings().unique()
        symbols = self._symbols(words)

        starts = np.flatnonzero(
            words.left >= np.minimum(words.counts, window)[words.rows]
        )
        lengths = np.minimum(words.left[starts], window)
        # Assign identical n-grams the same id, refining the ids one word at a time.
        ngram_ids = np.zeros(len(starts), np.int64)
        for offset in range(window):
            prefix_keys = ngram_ids << 32 | symbols.take(
                starts + offset, mode="clip"
            ) * (offset < lengths)
            _, first_indices, ngram_ids = np.unique(
                prefix_keys, return_index=True, return_inverse=True
            )
        postings = np.unique(ngram_ids << 32 | words.rows[starts])
        self.owners = postings.astype(np.int32)
        self.owner_bounds = sizes_to_offsets(np.bincount(postings >> 32))

        # The shortest pattern bounds the maximum shift, so build a separate table for each pattern length.
        starts, lengths = starts[first_indices], lengths[first_indices]
        groups = {
            length: np.flatnonzero(lengths == length)
            for length in np.unique(lengths).tolist()
        }
        self.tables = [
            ShiftTable(symbols, starts[group], length, group)
            for length, group in groups.items()
        ]

    def _symbols(self, words: WordBatch) -> np.ndarray:
        """Encode each word as its 1-based vocabulary index, or 0 if it is out of vocabulary."""
        return (
            pc.index_in(words.strings(), self.vocabulary).fill_null(-1).to_numpy() + 1
        ).astype(np.uint32)

    def _owners(
        self, rows: np.ndarray, ngram_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map (text row, n-gram id) pairs to sorted, distinct (text row, item index) pairs."""
        rows, ngram_ids = np.divmod(np.unique(rows << 32 | ngram_ids), 1 << 32)
        offsets = self.owner_bounds[ngram_ids]
        pairs = [rows[:0]]
        sizes = self.owner_bounds[ngram_ids + 1] - offsets
        for chunk in split_by_size(sizes, OWNERS_AT_ONCE):
            item_indices = self.owners[concat_ranges(offsets[chunk], sizes[chunk])]
            pairs.append(
                np.unique(np.repeat(rows[chunk], sizes[chunk]) << 32 | item_indices)
            )
        return np.divmod(np.unique(np.concatenate(pairs)), 1 << 32)

    def search(self, words: WordBatch) -> tuple[pa.ListArray, pa.ListArray]:
        """Return, for each text, the spans covered by matching n-grams and the ids of the matched items."""
        text = self._symbols(words)
        matches = [table.search(text, words.left) for table in self.tables]
        positions, lengths, ngram_ids = np.concatenate(
            [np.empty((0, 3), np.int64), *matches]
        ).T
        rows, item_indices = self._owners(words.rows[positions], ngram_ids)
        item_ids = list_per_row(
            self.item_ids.take(item_indices), rows, len(words.counts)
        )
        return words.spans(covered(positions, lengths, len(words))), item_ids


def _search_benchmark_block(block: DataFrame, window: int) -> Column:
    """Match ``text`` against one benchmark block, returning a struct of ``n_words``, ``spans`` and ``item_ids``."""
    index = BenchmarkIndex(block.toArrow(), window)

    def search_batch(batch: pa.RecordBatch) -> pa.Array:
        words = WordBatch(batch["text"], WORD_TRANSLATION_TABLE)
        return pa.StructArray.from_arrays(
            [words.counts, *index.search(words)], ["n_words", "spans", "item_ids"]
        )

    @arrow_udf(
        f"struct<n_words: bigint, spans: {SPANS_SCHEMA}, item_ids: array<string>>"
    )
    def search_benchmark(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [*map(search_batch, slice_batches([pa.record_batch({"text": texts})]))]
        )

    return search_benchmark("text")


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate the benchmark items and split them into blocks of at most ``block_bytes`` plus one item."""
    items = benchmark.select(
        null_to_empty("item_id").alias("item_id"), null_to_empty("text").alias("text")
    ).distinct()
    items = items.withColumn(
        "bytes", octet_length("item_id") + octet_length("text") + 8
    )
    total_bytes = items.agg(F.sum("bytes")).collect()[0][0] or 0
    if total_bytes <= block_bytes:
        return [items]
    items = materialize_table(
        with_running_total(items, ["item_id", "text"], weight="bytes")
    )
    return [
        items.filter(col("before").between(low, low + block_bytes - 1))
        for low in range(0, total_bytes, block_bytes)
    ]


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that are adjacent or overlapping."""

    def merge_span(merged: Column, span: Column) -> Column:
        last_span = try_element_at(merged, lit(-1))
        extended_span = last_span.withField(
            "end", greatest(last_span["end"], span["end"])
        )
        updated_spans = array_append(
            F.slice(merged, 1, size(merged) - 1), extended_span
        )
        return when(span["start"] <= last_span["end"], updated_spans).otherwise(
            array_append(merged, span)
        )

    return aggregate(sort_array(spans), array().cast(SPANS_SCHEMA), merge_span)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    percent: float = CONTAMINATED_PERCENT,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Find n-gram overlap between each document (``doc_id``, ``text``) and the ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram is
    ``window`` consecutive words of an item, or all words of a shorter item. Returns ``doc_id``, ``n_words``,
    the matched word ``spans``, the matched word count ``n_hit``, the matched ``item_ids`` as sorted strings,
    and a ``contaminated`` flag, set when matches cover at least ``percent`` percent of the document's words.
    Columns in ``carried`` are passed through after ``doc_id``, so filtering on the flag needs no join.

    A null or empty text has no words, so such a document is clean and such an item matches nothing. A null
    ``item_id`` is reported as the empty string, and duplicate items count once. Null and duplicate ``doc_id``
    values are handled as in ``deduplicate_by_doc_id``. Other columns are ignored. If the benchmark is empty,
    every document is clean.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    docs = deduplicate_by_doc_id(docs, *(name for name in carried if name != "text"))
    first_block, *other_blocks = _split_benchmark(benchmark, block_bytes)
    rows = docs.select(
        "doc_id",
        struct("doc_id", *carried).alias("row"),
        _search_benchmark_block(first_block, window).alias("found"),
    )
    hits = rows.select("doc_id", "row", "found.*")
    if other_blocks:
        # Materialize each remaining block's hits before indexing the next, so only one index is in memory at a time.
        results = (
            with_column_once(docs, "found", _search_benchmark_block(block, window))
            for block in other_blocks
        )
        block_hits = [
            materialize_table(
                df.filter("size(found.spans) > 0").select("doc_id", "found")
            )
            for df in results
        ]
        other_hits = (
            reduce(DataFrame.union, block_hits)
            .groupBy("doc_id")
            .agg(collect_list("found").alias("further"))
        )
        spans, item_ids = (
            expr(f"{name} || nvl(flatten(further.{name}), array())")
            for name in ("spans", "item_ids")
        )
        hits = join_lookup(hits, other_hits, "doc_id", "left").withColumns(
            {"spans": _merge_spans(spans), "item_ids": item_ids}
        )
    n_hit = expr("aggregate(spans, 0L, (total, span) -> total + span.end - span.start)")
    return hits.withColumn("n_hit", n_hit).selectExpr(
        "row.*",
        "n_words",
        "spans",
        "n_hit",
        "sort_array(array_distinct(item_ids)) AS item_ids",
        f"n_hit > 0 AND 100 * n_hit >= {percent} * n_words AS contaminated",
    )


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize each document's overlap with the benchmark and the items it matches."""
    contamination = find_contamination(
        load_corpus_table(spark, tables), load_corpus_table(spark, tables, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )
