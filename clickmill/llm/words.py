"""Vectorized tokenization: words are stored in flat arrays so a task can process a batch without a per-word loop."""

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITESPACE = b" \t\n\v\f\r"
SPACE = ord(" ")

# Ranges of word positions, from ``start`` (inclusive) to ``end`` (exclusive).
SPANS_SCHEMA = "array<struct<start: int, end: int>>"

# Bytes of text per slice, small enough to keep the derived arrays in the CPU cache and task memory low.
SLICE_BYTES = 1 << 20
# Words up to this length are hashed in vectorized 8-byte chunks; the few longer ones are hashed individually.
BULK_HASH_BYTES = 32
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def make_translation_table(
    separators: bytes = WHITESPACE, lower: bool = False
) -> bytes:
    """Build a ``bytes.translate`` table that maps ASCII ``separators`` to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower else table


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total size exceeds ``limit`` by at most one item."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``limit`` bytes in ``column``. Oversized values are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        yield from (batch[row_slice] for row_slice in split_by_size(sizes, limit))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets in a flat array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def remaining_in_group(sizes: np.ndarray) -> np.ndarray:
    """For each item in consecutive groups, count the items remaining in its group, including itself."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(offsets[1:], sizes) - np.arange(offsets[-1])


def window_hashes(
    tokens: np.ndarray, remaining: np.ndarray, window_size: int
) -> np.ndarray:
    """Hash the ``window_size`` tokens starting at each position, truncating windows to the ``remaining`` tokens."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        tokens = mix64(
            tokens * GOLDEN_RATIO + np.roll(tokens, -step) * (remaining > step)
        )
        current_size += step
    return tokens


def covered(
    starts: np.ndarray, lengths: np.ndarray | int, num_positions: int
) -> np.ndarray:
    """Return a boolean mask of the positions covered by at least one window."""
    deltas = np.bincount(starts, minlength=num_positions + 1) - np.bincount(
        starts + lengths, minlength=num_positions + 1
    )
    return np.cumsum(deltas[:num_positions]) > 0


def list_per_row(
    values: pa.Array, row_indices: np.ndarray, row_count: int
) -> pa.ListArray:
    """Group values into one list per row. ``row_indices`` must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32), values
    )


def build_span_lists(
    row_indices: np.ndarray, positions: np.ndarray, row_count: int
) -> pa.ListArray:
    """Merge sorted (row index, position) pairs into contiguous spans per row, matching ``SPANS_SCHEMA``."""
    run_starts = np.flatnonzero(
        (np.diff(row_indices, prepend=-1) != 0) | (np.diff(positions, prepend=0) != 1)
    )
    starts = positions[run_starts]
    ends = starts + np.diff(run_starts, append=len(positions))
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return list_per_row(spans, row_indices[run_starts], row_count)


def pack_binary_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary column, with one row per pair of consecutive ``offsets``."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def concat_bytes(values: pa.Array, terminator: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and offsets of ``values``, each followed by ``terminator``. Nulls count as empty."""
    parts = values.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return terminator.join([*parts, b""]), sizes_to_offsets(
        np.fromiter(map(len, parts), np.int64) + len(terminator)
    )


class WordBatch:
    """Texts tokenized using ``make_translation_table``. Text ``i`` has the words in ``bounds[i]:bounds[i + 1]``."""

    def __init__(
        self, texts: pa.Array, translation_table: bytes = make_translation_table()
    ):
        data, text_offsets = concat_bytes(texts, b" ")
        # Pad so that the first word has a leading boundary and an 8-byte read at the last word stays in bounds.
        self._data = np.frombuffer(
            b"".join([b" ", data.translate(translation_table), b" " * 8]), np.uint8
        )
        is_word_byte = self._data != SPACE
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts = self._edges[::2]
        self.sizes = self._edges[1::2] - self._starts
        self.bounds = np.searchsorted(self._starts, text_offsets + 1)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.sizes)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each word's source text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def left(self) -> np.ndarray:
        """For each word, the number of words remaining in its text, including itself."""
        return remaining_in_group(self.counts)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        offsets = np.append(self._edges, len(self._data))
        segments = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self._data)
        )
        return segments.take(np.arange(0, len(segments), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        chunks = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)
        hashes = self.sizes.astype(np.uint64) * GOLDEN_RATIO
        pending = np.arange(len(self))
        for offset in range(0, BULK_HASH_BYTES, 8):
            remaining_bytes = self.sizes[pending] - offset
            excess_bits = (64 - 8 * np.minimum(remaining_bytes, 8)).astype(np.uint64)
            hashes[pending] = mix64(
                hashes[pending]
                ^ (chunks[self._starts[pending] + offset] << excess_bits)
            )
            pending = pending[remaining_bytes > 8]
        for word_index, start, size in zip(
            pending, self._starts[pending], self.sizes[pending], strict=True
        ):
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self._data[start : start + size]
            )
        return hashes

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's spans of words selected by ``mask``, matching ``SPANS_SCHEMA``."""
        word_indices = np.flatnonzero(mask)
        row_indices = self.rows[word_indices]
        return build_span_lists(
            row_indices, word_indices - self.bounds[row_indices], len(self.counts)
        )
