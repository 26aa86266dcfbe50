"""Substring deduplication: remove passages that occur in an earlier document, using level-wise doubling.

A window can be a duplicate only if its subwindows are. Each level counts the windows of one length across the corpus
and keeps only the words inside duplicates; the next level searches those words for windows of twice that length.

Levels below the removal length test one subwindow per window instead of all of them. The first level selects the
minimizer (the subwindow with the smallest hash), which neighbouring windows usually share, and later levels extend it.
Equal windows select equal subwindows, so no duplicate is missed, yet only a twentieth of the positions is shuffled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, flatten, lit, min_by

from clickmill.llm.corpus import (
    find_exact_duplicate_groups,
    load_corpus_table,
    deduplicate_by_doc_id,
    text_digest,
)
from clickmill.llm.words import (
    GOLDEN_RATIO,
    SPANS_SCHEMA,
    WordBatch,
    sizes_to_offsets,
    covered,
    concat_bytes,
    list_per_row,
    mix64,
    pack_binary_rows,
    concat_ranges,
    remaining_in_group,
    slice_batches,
    build_span_lists,
    window_hashes,
)
from clickmill.operators.skew import Lookup, join_lookup
from clickmill.plans.scratch import materialize_table, temporary_steps

WINDOW_WORDS = 50
LEVELS_BELOW_WINDOW = 2

FINGERPRINT_SCHEMA = (
    "doc_id bigint, start int, tested int, fingerprint bigint, second_print bigint"
)
CANDIDATE_SCHEMA = (
    f"doc_id bigint, spans {SPANS_SCHEMA}, tokens binary, removed {SPANS_SCHEMA}"
)


def _flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and length of every span."""
    starts, ends = (spans.flatten().field(name).to_numpy() for name in ("start", "end"))
    return pc.list_parent_indices(spans).to_numpy(), starts, ends - starts


class CandidatePassages:
    """The remaining candidate words in a batch: full texts, or the ``spans`` retained by the previous level."""

    def __init__(self, batch: pa.RecordBatch):
        if "text" in batch.schema.names:
            words = WordBatch(batch["text"])
            self.tokens = words.hashes()
            self.rows = words.rows
            self.left = words.left
            self.positions = words.counts[self.rows] - self.left
        else:
            rows, starts, sizes = _flatten_spans(batch["spans"])
            self.tokens = np.frombuffer(concat_bytes(batch["tokens"])[0], np.uint64)
            self.rows = np.repeat(rows, sizes)
            self.left = remaining_in_group(sizes)
            self.positions = concat_ranges(starts, sizes)

    def listed(self, word_indices: np.ndarray, positions: pa.ListArray) -> np.ndarray:
        """Return a mask of the given words whose position is in their row's ``positions`` list."""
        position_keys = (
            pc.list_parent_indices(positions).to_numpy() << 32
            | positions.flatten().to_numpy()
        )
        return np.isin(
            self.rows[word_indices] << 32 | self.positions[word_indices], position_keys
        )


@dataclass(frozen=True)
class Level:
    """One doubling level, whose ``length`` may be below, at or above the removal length ``window``."""

    length: int
    window: int

    @classmethod
    def first(cls, window: int) -> "Level":
        return cls(-(-window >> LEVELS_BELOW_WINDOW), window)

    def doubled(self) -> "Level":
        """Return the next level, clamping a step that would skip over ``window`` to that length."""
        return Level(
            (
                2 * self.length
                if self.length >= self.window
                else min(2 * self.length, self.window)
            ),
            self.window,
        )

    @property
    def span(self) -> int:
        """The number of words retained or pruned by a single fingerprint test."""
        return max(self.length, self.window)

    def _tested_parts(
        self, passages: CandidatePassages, starts: np.ndarray
    ) -> np.ndarray:
        """Return the start of the subwindow to test for each window."""
        if self.length >= self.window:
            return starts
        seed_length = self.first(self.window).length
        hashes = window_hashes(passages.tokens, passages.left, seed_length)
        minimizers = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
        n_scanned = 1
        n_subwindows = self.window - seed_length + 1
        while n_scanned < n_subwindows:
            step = min(n_scanned, n_subwindows - n_scanned)
            minimizers = np.minimum(minimizers, np.roll(minimizers, -step))
            n_scanned = n_scanned + step
        return np.minimum(
            minimizers[starts].astype(np.uint32), starts + self.window - self.length
        )

    def _tests(
        self, passages: CandidatePassages
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's start and subwindow index, and each subwindow's start and fingerprint.

        Subwindows are deduplicated within each document.
        """
        starts = np.flatnonzero(passages.left >= self.span)
        sub_starts = self._tested_parts(passages, starts)
        is_new = np.diff(sub_starts, prepend=-1) != 0
        sub_starts = sub_starts[is_new]
        fingerprints = window_hashes(passages.tokens, passages.left, self.length)[
            sub_starts
        ]
        dedup_keys = fingerprints + mix64(passages.rows[sub_starts].astype(np.uint64))
        _, first_indices, inverse = np.unique(
            dedup_keys, return_index=True, return_inverse=True
        )
        return (
            starts,
            inverse[np.cumsum(is_new) - 1],
            sub_starts[first_indices],
            fingerprints[first_indices],
        )

    def _batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, CandidatePassages]]:
        for batch in slice_batches(
            batches, "text" if self == self.first(self.window) else "tokens"
        ):
            yield batch, CandidatePassages(batch)

    def tested(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the fingerprints of each document's distinct tested windows, with their count per document."""
        for batch, passages in self._batches(batches):
            _, _, sub_starts, fingerprints = self._tests(passages)
            order = np.argsort(sub_starts)
            sub_starts, fingerprints, rows = (
                sub_starts[order],
                fingerprints[order],
                passages.rows[sub_starts[order]],
            )
            # Use 128 bits at the removal length, where a collision would delete text, not just retain a candidate.
            second_hashes = np.zeros(len(sub_starts), np.uint64)
            if self.length == self.window:
                second_hashes = window_hashes(
                    mix64(passages.tokens + GOLDEN_RATIO), passages.left, self.length
                )[sub_starts]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "start": passages.positions[sub_starts].astype(np.int32),
                    "tested": np.bincount(rows)[rows].astype(np.int32),
                    "fingerprint": fingerprints.view(np.int64),
                    "second_print": second_hashes.view(np.int64),
                }
            )

    def survivors(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each document's remaining candidates and spans to remove, given its ``alone`` and ``first`` lists."""
        for batch, passages in self._batches(batches):
            starts, sub_indices, sub_starts, _ = self._tests(passages)
            is_duplicate = ~passages.listed(sub_starts, batch["alone"])
            should_remove = (
                is_duplicate
                & ~passages.listed(sub_starts, batch["first"])
                & (self.length == self.window)
            )
            is_candidate, is_removed = (
                covered(starts[mask[sub_indices]], self.span, len(passages.rows))
                for mask in (is_duplicate, should_remove)
            )
            sizes = np.bincount(passages.rows[is_candidate], minlength=len(batch))
            columns = {
                "doc_id": batch["doc_id"],
                "spans": build_span_lists(
                    passages.rows[is_candidate],
                    passages.positions[is_candidate],
                    len(batch),
                ),
                "tokens": pack_binary_rows(
                    passages.tokens[is_candidate], sizes_to_offsets(sizes)
                ),
                "removed": build_span_lists(
                    passages.rows[is_removed],
                    passages.positions[is_removed],
                    len(batch),
                ),
            }
            yield pa.record_batch(columns).filter(sizes > 0)

    def shortened(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield texts without their ``removed`` spans. A ``late_copy`` with at least ``window`` words is emptied."""
        for batch in slice_batches(batches):
            words = WordBatch(batch["text"])
            rows, starts, sizes = _flatten_spans(batch["removed"])
            remove_all = batch["late_copy"].to_numpy(zero_copy_only=False) & (
                words.counts >= self.window
            )
            is_removed = (
                covered(words.bounds[rows] + starts, sizes, len(words))
                | remove_all[words.rows]
            )
            kept_words = list_per_row(
                words.strings().filter(~is_removed).cast(pa.string()),
                words.rows[~is_removed],
                len(batch),
            )
            columns = {
                "text": pc.binary_join(kept_words, " "),
                "n_words": words.counts,
                "removed": words.spans(is_removed),
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", "reached", "has_copy")}
                | columns
            )


def _classify_windows(candidates: DataFrame, level: Level) -> DataFrame:
    """Collect, per ``doc_id``, the starts of tested windows that occur only there (``alone``) or ``first`` there.

    ``unique`` is true if none of the document's tested windows is shared. A window is reported only for its first
    document. For all others, its absence implies a duplicate of an earlier document, so even the most frequent
    window is only aggregated and never joined.
    """
    by_fingerprint = candidates.mapInArrow(level.tested, FINGERPRINT_SCHEMA).groupBy(
        "fingerprint", "second_print"
    )
    first_occurrences = by_fingerprint.agg(
        F.min("doc_id").alias("doc_id"),
        min_by("start", "doc_id").alias("start"),
        F.min("tested").alias("tested"),
        count("*").alias("documents"),
    )
    reported_windows = (
        first_occurrences
        if level.length == level.window
        else first_occurrences.filter("documents = 1")
    )
    return reported_windows.groupBy("doc_id").agg(
        expr("collect_list(IF(documents = 1, start, NULL)) AS alone"),
        expr("collect_list(IF(documents > 1, start, NULL)) AS first"),
        expr("count_if(documents = 1) = max(IF(documents = 1, tested, -1)) AS unique"),
    )


def _iter_level_candidates(
    docs: DataFrame, canonical_ids: DataFrame, window: int, longest: int | None
) -> Iterator[DataFrame]:
    """For each level, yield the canonical documents that still have duplicate windows, with the length ``reached``."""
    level = Level.first(window)
    classifications = canonical_ids.join(
        _classify_windows(docs, level), "doc_id", "left"
    ).filter("unique IS NOT TRUE")
    classified_docs = join_lookup(docs, classifications, "doc_id")
    while True:
        remaining_docs = materialize_table(
            classified_docs.mapInArrow(level.survivors, CANDIDATE_SCHEMA)
        )
        yield remaining_docs.withColumn("reached", lit(level.length))
        level = level.doubled()
        candidates = remaining_docs.filter(
            f"exists(spans, span -> span.end - span.start >= {level.span})"
        ).drop("removed")
        if level.length > max(longest or level.length, window) or candidates.isEmpty():
            return
        classifications = _classify_windows(candidates, level).hint("merge")
        classified_docs = candidates.join(classifications, "doc_id", "left").filter(
            "unique IS NOT TRUE"
        )


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, longest: int | None = None
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization, always against the original input.
    Passages repeated only within one document are kept. Returns ``doc_id``, ``text`` (the remaining words joined by
    single spaces), ``n_words``, the ``removed`` word spans, ``n_removed`` and ``longest_repeat``: the largest length
    ``window * 2**k`` at which the document shares a passage with any other, or 0. Doubling continues until no
    candidates remain; ``longest`` caps the length, which affects only ``longest_repeat``.

    Null or empty text has no words and becomes an empty string. Null and duplicate ``doc_id`` are handled as in
    ``deduplicate_by_doc_id``. Other columns are ignored, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    docs = deduplicate_by_doc_id(docs)
    with temporary_steps(docs.sparkSession):
        # Skip later exact duplicates: they would remain candidates at every level, and their result is already known.
        digests = materialize_table(
            docs.select("doc_id", text_digest("text").alias("digest"))
        )
        duplicates = materialize_table(
            find_exact_duplicate_groups(digests).selectExpr(
                "doc_id", "doc_id > first_id AS late_copy"
            )
        )
        canonical_ids = digests.select("doc_id").join(
            duplicates.filter("late_copy"), "doc_id", "left_anti"
        )
        levels = [
            level.select("doc_id", "reached", "removed")
            for level in _iter_level_candidates(docs, canonical_ids, window, longest)
        ]
        matches = reduce(DataFrame.union, levels).filter(f"reached >= {window}")
        by_document = matches.unionByName(duplicates, allowMissingColumns=True).groupBy(
            "doc_id"
        )
        removed = flatten(collect_list("removed")).alias("removed")
        annotations = Lookup(
            by_document.agg(
                removed, *(F.max(name).alias(name) for name in ("reached", "late_copy"))
            )
        )

    annotated_docs = join_lookup(docs, annotations, "doc_id", "left").withColumns(
        {
            "has_copy": expr("late_copy IS NOT NULL"),
            "late_copy": expr("late_copy IS TRUE"),
        }
    )
    schema = f"doc_id bigint, reached int, has_copy boolean, text string, n_words bigint, removed {SPANS_SCHEMA}"
    capped_length = f"least(n_words, {max(longest, window)})" if longest else "n_words"
    full_repeat_length = (
        f"shiftleft({window}, length(bin({capped_length} div {window})) - 1)"
    )
    return annotated_docs.mapInArrow(
        Level(window, window).shortened, schema
    ).selectExpr(
        "doc_id",
        "text",
        "n_words",
        "removed",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        f"IF(has_copy AND n_words >= {window}, {full_repeat_length}, coalesce(reached, 0)) AS longest_repeat",
    )


def corpus_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate 50-word passages and return each document's removal statistics and a digest of its remaining text."""
    deduplicated = remove_repeated_passages(load_corpus_table(spark, tables))
    return deduplicated.selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        "sha2(text, 256) AS kept_sha256",
        "longest_repeat",
    )
