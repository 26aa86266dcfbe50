"""Tokenize documents and split the token ids into pieces no longer than a training sequence."""

import os
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from clickmill.llm.corpus import deduplicate_by_doc_id
from clickmill.llm.words import (
    WordBatch,
    sizes_to_offsets,
    pack_binary_rows,
    concat_ranges,
    slice_batches,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

# Each cached word takes about 60 bytes. A worker clears its cache once it exceeds this many distinct words.
REMEMBERED_WORDS = 1_500_000
WORDS_PER_CALL = 2_000
MAX_BATCH_BYTES = 4 << 20

TOKEN_IDS_TYPE = pa.list_(pa.uint32())
# Words that a whitespace-preserving tokenizer would encode differently at the start and in the middle of a text.
PROBE_WORDS = ["One", "word,", "42", "!", "it's", "é"]


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per word, provided the tokenizer discards whitespace between words."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        probe_ids = self._encode_words(PROBE_WORDS).flatten().to_pylist()
        self.by_word = all(
            self._encode_text(sep.join(PROBE_WORDS)) == probe_ids
            for sep in (" ", "\n", " \t\v\f\r ")
        )
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.large_string()), pa.array(
            [], TOKEN_IDS_TYPE
        )
        # Word hashes in ascending order, and the cache index of each corresponding word.
        self.keys, self.places = np.empty(0, np.uint64), np.empty(0, np.int32)

    def _encode_text(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        encoding = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), pa.array(encoding.ids, pa.uint32())
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for each of the distinct ``words``, encoding and storing any cache misses."""
        if len(self.words) > REMEMBERED_WORDS:
            self._forget()
        keys = WordBatch(words).hashes()
        cache_indices = np.zeros(len(words), np.int32)
        is_cached = np.zeros(len(words), bool)
        order = np.argsort(keys)
        slots = np.searchsorted(self.keys, keys[order])
        if len(self.words):
            cache_indices[order] = self.places.take(slots, mode="clip")
            is_cached = pc.equal(self.words.take(cache_indices), words).to_numpy(
                zero_copy_only=False
            )

        slots = slots[~is_cached[order]]
        misses = order[~is_cached[order]]
        cache_indices[misses] = len(self.words) + np.arange(len(misses))
        self.keys, self.places = np.insert(self.keys, slots, keys[misses]), np.insert(
            self.places, slots, cache_indices[misses]
        )
        new_words = words.take(misses)
        word_batches = (
            new_words[i : i + WORDS_PER_CALL].to_pylist()
            for i in range(0, len(new_words), WORDS_PER_CALL)
        )
        self.ids = pa.concat_arrays([self.ids, *map(self._encode_words, word_batches)])
        self.words = pa.concat_arrays([self.words, new_words])
        return self.ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self.by_word:
            ids = pa.array(
                [self._encode_text(text or "") for text in texts.to_pylist()],
                TOKEN_IDS_TYPE,
            )
            return ids.flatten().to_numpy(), ids.offsets.to_numpy().astype(np.int64)
        words = WordBatch(texts)
        dict_encoded = words.strings().dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[words.bounds].astype(
            np.int64
        )


def _tokenize_batches(
    shared: Broadcast, capacity: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Workers cache broadcast values across tasks. The encoder is put back for reuse only if the task succeeds.
    encoder = shared.value.pop("encoder", None) or CachingEncoder(
        shared.value["definition"]
    )
    for batch in slice_batches(batches, limit=MAX_BATCH_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
        n_tokens = np.diff(offsets) + 1
        n_pieces = -(-n_tokens // capacity)
        rows = np.repeat(np.arange(len(n_pieces)), n_pieces)
        pieces = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        lengths = np.minimum(n_tokens[rows] - pieces * capacity, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "piece": pieces.astype(np.int32),
                "start": pieces * capacity,
                "length": lengths,
                "ids": pack_binary_rows(ids, sizes_to_offsets(lengths)),
            }
        )
    shared.value["encoder"] = encoder
    # Release unused Arrow memory so that an idle worker does not retain the allocation for its largest batch.
    pa.default_memory_pool().release_unused()


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int,
    tokenizer_file: str | None = None,
    end_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` offset in the document, its ``length`` and its
    ``ids`` as little-endian uint32 values. ``tokenizer_file`` is a ``tokenizers`` JSON file that is only needed on
    the driver; the default is loaded from the directory in the ``TOKENIZER_DIR`` environment variable.

    Null or empty text produces one piece containing only ``end_id``. Null and duplicate ``doc_id`` are handled as
    in ``deduplicate_by_doc_id``. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    path = Path(
        tokenizer_file or Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_TOKENIZER)
    )
    shared = docs.sparkSession.sparkContext.broadcast(
        {"definition": path.read_text(encoding="utf-8")}
    )
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return deduplicate_by_doc_id(docs).mapInArrow(
        partial(_tokenize_batches, shared, capacity, end_id), schema
    )
