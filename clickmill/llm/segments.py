"""Signatures for the partition-based Jaccard join, built by hash-partitioning shingle sets into segments.

Similar sets differ in only a few shingles. If the shingle universe is partitioned into more segments than that, the
sets must match exactly in some segments (Deng, Li, Wen and Feng, 2015). Sets in a size band share one partitioning.
"""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from clickmill.llm.words import (
    GOLDEN_RATIO,
    WordBatch,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    slice_batches,
    window_hashes,
    make_translation_table,
)

WORD_TRANSLATION_TABLE = make_translation_table(lower=True)

BAND_GROWTH = Fraction(3, 2)
MAX_SET_SIZE = 1 << 31
# Mask for the low bits of a signature, which store its band.
BAND_MASK = 63
# Allocate more segments per band than required, so a set can skip its empty and high-frequency segments.
SEGMENT_SLACK_FACTOR = Fraction(9, 8)
BITMAP_WORDS = 16
# Evicting a frequent signature is safe: the task just emits it again.
SIGNATURE_CACHE_SIZE = 1 << 15


class SizeBands:
    """Set size ranges for a given similarity threshold. Each pair is matched in the band of its larger set."""

    def __init__(self, threshold: float):
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        if not 0 < self.threshold <= 1:
            raise ValueError(
                "the similarity threshold must lie above 0 and at most at 1"
            )
        # The symmetric difference of two matching sets is at most this fraction of the sum of their sizes.
        self.tolerance = (1 - self.threshold) / (1 + self.threshold)
        upper_bounds = [8]
        while upper_bounds[-1] < MAX_SET_SIZE:
            upper_bounds.append(
                math.ceil(upper_bounds[-1] * max(BAND_GROWTH, 1 / self.threshold))
            )
        self.tops = np.array(upper_bounds)
        self.segments = np.array(
            [
                int(2 * bound * self.tolerance * SEGMENT_SLACK_FACTOR) + 3
                for bound in upper_bounds
            ]
        )

    def spanned(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the band of each size and the band of its largest possible match, which is the same or the next."""
        max_partner_sizes = np.minimum(
            sizes * self.threshold.denominator // self.threshold.numerator, MAX_SET_SIZE
        )
        return np.searchsorted(self.tops, sizes), np.searchsorted(
            self.tops, max_partner_sizes
        )


def signature_band(signature_col: str) -> Column:
    return col(signature_col).bitwiseAND(BAND_MASK).cast("int")


def segment_count(bands: SizeBands) -> Column:
    """Return the number of segments in each row's ``band``."""
    return expr(f"array({', '.join(map(str, bands.segments))})[band]")


def max_symmetric_difference(bands: SizeBands, partner: str | None = None) -> Column:
    """Return the largest symmetric difference allowed between sets of a row's ``size`` and of size ``partner``.

    ``partner`` is a SQL expression that defaults to the size of the largest possible match in the row's ``band``.
    """
    upper_bound_sql = f"array({', '.join(map(str, bands.tops))})[band]"
    threshold = bands.threshold
    partner = (
        partner
        or f"least({upper_bound_sql}, size * {threshold.denominator} div {threshold.numerator})"
    )
    return expr(
        f"(size + {partner}) * {bands.tolerance.numerator} div {bands.tolerance.denominator}"
    )


class ShingleSets:
    """Distinct shingle hashes for a batch of texts, sorted in ascending order within each text."""

    def __init__(self, texts: pa.Array, shingle_words: int):
        words = WordBatch(texts, WORD_TRANSLATION_TABLE)
        is_start = words.left >= np.minimum(words.counts, shingle_words)[words.rows]
        hashes = window_hashes(words.hashes(), words.left, shingle_words)[is_start]
        rows = words.rows[is_start]
        for start, end in pairwise(
            np.searchsorted(rows, np.arange(len(texts) + 1)).tolist()
        ):
            hashes[start:end].sort()
        distinct_mask = np.ones(len(hashes), bool)
        distinct_mask[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
        self.values = hashes[distinct_mask]
        self.rows = rows[distinct_mask]
        self.sizes = np.bincount(self.rows, minlength=len(texts))

    def digests(self) -> pa.Array:
        """Return a 128-bit digest per set, used to identify identical sets."""
        hashes_per_set = np.split(self.values, sizes_to_offsets(self.sizes)[1:-1])
        return pa.array(
            [xxhash.xxh3_128_digest(hashes) for hashes in hashes_per_set], pa.binary()
        )

    def bitmaps(self) -> pa.Array:
        """Return an XOR bitmap per set, in which each shingle toggles one bit.

        The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
        """
        num_bits = 64 * BITMAP_WORDS
        bits = np.zeros(len(self.sizes) * num_bits, np.uint8)
        np.bitwise_xor.at(
            bits, self.rows * num_bits + (self.values % num_bits).astype(np.int64), 1
        )
        offsets = np.arange(len(self.sizes) + 1, dtype=np.int32) * BITMAP_WORDS
        return pa.ListArray.from_arrays(offsets, np.packbits(bits).view(np.int64))


class Segmentation:
    """The sets in a batch selected by ``mask``, each partitioned into the segments of one band."""

    def __init__(
        self,
        sets: ShingleSets,
        mask: np.ndarray,
        band_ids: np.ndarray,
        bands: SizeBands,
    ):
        counts = bands.segments[band_ids] * mask
        self.rows = np.repeat(np.arange(len(counts)), counts)
        self.segments = concat_ranges(np.zeros_like(counts), counts)
        self._bands = band_ids[self.rows].astype(np.uint64)
        self._values = sets.values[mask[sets.rows]]
        rows = sets.rows[mask[sets.rows]]
        # Batch-wide index of each shingle's segment.
        self.places = sizes_to_offsets(counts)[rows] + (
            (self._values >> 33).astype(np.int64) * counts[rows] >> 31
        )
        self._sums = mix64(
            (self.segments.astype(np.uint64) + 1) * GOLDEN_RATIO + self._bands
        )
        np.add.at(self._sums, self.places, self._values)

    @staticmethod
    def _signed(hash_sums: np.ndarray, band_ids: np.ndarray) -> np.ndarray:
        return (hash_sums & ~np.uint64(BAND_MASK) | band_ids).view(np.int64)

    def signatures(self) -> np.ndarray:
        """Return a hash of each segment's band, index and shingles."""
        return self._signed(self._sums, self._bands)

    def deletions(self) -> np.ndarray:
        """Return the signature of each shingle's segment with that shingle removed."""
        return self._signed(
            self._sums[self.places] - self._values, self._bands[self.places]
        )


def flag_shared_signatures(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Flag (``doc_id``, ``signature``) rows as ``shared`` when this task detects a duplicate signature.

    Only the first occurrence keeps its value, so that it still matches rows from other tasks. The rest are salted
    within the same band to avoid skew, leaving only a few rows per task for even the most frequent signature.
    """
    cache = np.empty(0, np.int64)
    for batch in batches:
        signatures = batch["signature"].to_numpy()
        distinct, first_indices, inverse, counts = np.unique_all(signatures)
        is_cached = np.isin(distinct, cache, assume_unique=True)
        is_shared = is_cached | (counts > 1)
        cache = np.concatenate(
            [distinct[is_shared], np.setdiff1d(cache, distinct, True)]
        )[:SIGNATURE_CACHE_SIZE]
        salt = mix64(batch["doc_id"].to_numpy().view(np.uint64) + GOLDEN_RATIO).view(
            np.int64
        )
        salted = signatures ^ (salt & ~BAND_MASK)
        salted[first_indices[~is_cached]] = distinct[~is_cached]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "signature": salted,
                "shared": is_shared[inverse],
            }
        )


class ShingleProcessor:
    """Batch-level ``mapInArrow`` functions for a similarity join on shingles of a given length."""

    SETS = "doc_id bigint, size bigint, digest binary"
    SIGNATURES = "doc_id bigint, signature bigint"
    SCREENED = "doc_id bigint, signature bigint, shared boolean"
    NEIGHBOURHOODS = "doc_id bigint, segment int, signature bigint, shortened boolean, own_band boolean"
    SKETCHES = "doc_id bigint, bitmap array<bigint>"
    LINKS = "a bigint, b bigint, similarity double"

    def __init__(self, shingle_words: int, threshold: float):
        if shingle_words < 1:
            raise ValueError("a shingle needs at least one word")
        self.shingle_words = shingle_words
        self.bands = SizeBands(threshold)

    def _sets(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, ShingleSets]]:
        for batch in slice_batches(batches):
            yield batch["doc_id"], ShingleSets(batch["text"], self.shingle_words)

    def _cuts(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, Segmentation, bool]]:
        for doc_ids, sets in self._sets(batches):
            own_bands, upper_bands = self.bands.spanned(sets.sizes)
            yield doc_ids, Segmentation(
                sets, sets.sizes > 0, own_bands, self.bands
            ), True
            yield doc_ids, Segmentation(
                sets, upper_bands > own_bands, upper_bands, self.bands
            ), False

    def sets(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, sets in self._sets(batches):
            yield pa.record_batch(
                {"doc_id": doc_ids, "size": sets.sizes, "digest": sets.digests()}
            )

    def sketches(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, sets in self._sets(batches):
            yield pa.record_batch({"doc_id": doc_ids, "bitmap": sets.bitmaps()})

    def signatures(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, segmentation, _ in self._cuts(batches):
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(segmentation.rows),
                    "signature": segmentation.signatures(),
                }
            )

    def shingles(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each shingle hash as its own signature."""
        for doc_ids, sets in self._sets(batches):
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(sets.rows),
                    "signature": sets.values.view(np.int64),
                }
            )

    def neighbourhoods(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each segment's signature, plus a ``shortened`` signature for every single-shingle deletion."""
        for doc_ids, segmentation, is_own_band in self._cuts(batches):
            variants = (
                np.arange(len(segmentation.rows)),
                segmentation.signatures(),
                False,
            ), (segmentation.places, segmentation.deletions(), True)
            for segment_indices, signatures, is_deletion in variants:
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.take(segmentation.rows[segment_indices]),
                        "segment": segmentation.segments[segment_indices].astype(
                            np.int32
                        ),
                        "signature": signatures,
                        "shortened": np.full(len(segment_indices), is_deletion),
                        "own_band": np.full(len(segment_indices), is_own_band),
                    }
                )

    def _shingles(self, text: str) -> set[tuple[bytes, ...]]:
        words = text.encode().translate(WORD_TRANSLATION_TABLE).split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                ),
                strict=False,
            )
        )

    def links(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Verify candidate pairs (``a``, ``text``, ``b``, ``other``) and yield those that meet the threshold.

        Jaccard similarity is computed exactly, on the words rather than their hashes.
        """
        for batch in slice_batches(batches):
            similarities = []
            for text_a, text_b in zip(
                batch["text"].to_pylist(), batch["other"].to_pylist(), strict=True
            ):
                shingles_a = self._shingles(text_a)
                shingles_b = self._shingles(text_b)
                intersection_size = len(shingles_a & shingles_b)
                similarity = Fraction(
                    intersection_size,
                    len(shingles_a) + len(shingles_b) - intersection_size,
                )
                similarities.append(
                    float(similarity) if similarity >= self.bands.threshold else None
                )
            pairs = {
                "a": batch["a"],
                "b": batch["b"],
                "similarity": pa.array(similarities, pa.float64()),
            }
            yield pa.record_batch(pairs).drop_null()
