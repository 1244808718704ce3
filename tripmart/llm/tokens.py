"""Tokenize documents and split the token ids into pieces that fit a training sequence.

Token ids are stored in a binary column as little-endian unsigned 32-bit integers.
"""

import os
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tripmart.llm.batches import (
    Words,
    segments_to_binary_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    slice_batches,
    string_hashes,
)

ID_TYPE = np.dtype("<u4")
PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

_SLICE_BYTES = 8 * 2**20
_MAX_CACHED_WORDS = 2_000_000
_TEXTS_PER_CALL = 256


class Encoder:
    """Encodes whole texts with a tokenizer from the ``tokenizers`` library."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        strings = texts.fill_null("").to_numpy(zero_copy_only=False)
        id_chunks, sizes = [np.empty(0, ID_TYPE)], []
        for start in range(0, len(strings), _TEXTS_PER_CALL):
            batch = strings[start : start + _TEXTS_PER_CALL].tolist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            id_chunks.append(np.fromiter(chain.from_iterable(id_lists), ID_TYPE))
            sizes.extend(map(len, id_lists))
        return np.concatenate(id_chunks), sizes_to_offsets(np.array(sizes, np.int64))


class WordEncoder(Encoder):
    """Caches token ids per word. Only valid for tokenizers that split on and discard whitespace.

    Up to ``max_words`` words and their ids are cached in flat arrays, indexed by a hash table with
    two slots per bucket. A word evicted by a hash collision is simply encoded again.
    """

    def __init__(self, definition: str, max_words: int = _MAX_CACHED_WORDS):
        super().__init__(definition)
        self._max_words = max_words
        self._slots = np.zeros((2, 2 * max_words), np.int32)
        # Entry 0 is the free-slot sentinel. It holds the empty string, which is never a word.
        self._words = pa.array([""])
        self._ids = np.empty(0, ID_TYPE)
        self._bounds = np.zeros(2, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._words) > self._max_words:
            self._forget_latest()
        words = Words.of(texts.cast(pa.string()))
        dict_encoded = words.strings.dictionary_encode()
        entries = self._entries(dict_encoded.dictionary)
        ids_per_distinct_word = pa.LargeListArray.from_arrays(
            self._bounds, self._ids
        ).take(entries)
        ids_per_word = ids_per_distinct_word.take(dict_encoded.indices)
        return (
            ids_per_word.values.to_numpy(),
            ids_per_word.offsets.to_numpy()[words.bounds],
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the given distinct words, encoding and caching any misses."""
        buckets = (string_hashes(words) % np.uint64(self._slots.shape[1])).astype(
            np.int64
        )
        entries = np.zeros(len(words), np.int32)
        for candidates in self._slots[:, buckets]:
            is_hit = pc.equal(self._words.take(candidates), words).to_numpy(
                zero_copy_only=False
            )
            entries = np.where(is_hit, candidates, entries)

        misses = np.flatnonzero(entries == 0)
        entries[misses] = len(self._words) + np.arange(len(misses))
        self._slots[np.sign(self._slots[0, buckets[misses]]), buckets[misses]] = (
            entries[misses]
        )
        ids, offsets = super().encode(words.take(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._bounds = np.concatenate([self._bounds, offsets[1:] + len(self._ids)])
        self._ids = np.concatenate([self._ids, ids])
        return entries

    def _forget_latest(self) -> None:
        """Evict the newest cache entries, since words seen first tend to be the most frequent."""
        num_retained = self._max_words * 7 // 8 + 1
        self._words, self._bounds = (
            self._words[:num_retained],
            self._bounds[: num_retained + 1],
        )
        self._ids = self._ids[: self._bounds[-1]]
        self._slots[self._slots >= num_retained] = 0


def make_piece_splitter(
    spark: SparkSession,
    tokenizer_file: str,
    max_length: int,
    end_id: int,
    use_word_cache: bool,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function used by ``split_into_pieces``.

    Exposed for jobs that chain further steps in the same Python worker.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    # Workers keep broadcast values between tasks, which also preserves the encoder's cache.
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        state = broadcast_state.value
        if "encoder" not in state:
            # Each task has one core, so extra threads would only add contention.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["encoder"] = (WordEncoder if use_word_cache else Encoder)(
                state["definition"]
            )
        for batch in slice_batches(batches, _SLICE_BYTES):
            ids, offsets = state["encoder"].encode(batch["text"])
            # Arrow's allocator would otherwise retain many times the slice size in freed buffers.
            pa.default_memory_pool().release_unused()
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // max_length)
            doc_indices = sizes_to_segment_ids(piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            piece_lengths = np.minimum(
                doc_lengths[doc_indices] - piece_indices * max_length, max_length
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * max_length,
                    "length": piece_lengths,
                    "ids": segments_to_binary_array(
                        np.insert(ids, offsets[1:], end_id),
                        sizes_to_offsets(piece_lengths),
                    ),
                }
            )

    return tokenize_and_split


def split_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    end_id: int = 0,
    use_word_cache: bool = False,
) -> DataFrame:
    """Tokenize documents into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded as its token ids followed by ``end_id``. Documents longer than
    ``max_length`` are split into full-length pieces and a remainder. ``use_word_cache`` is much
    faster, but requires a tokenizer that splits on and discards whitespace. The tokenizer file is
    read only on the driver.

    Edge cases: a null or empty text produces one piece containing the end id. Every row is encoded,
    including duplicates and rows with a null ``doc_id``. Memory usage grows with the longest text.
    """
    splitter = make_piece_splitter(
        docs.sparkSession, tokenizer_file, max_length, end_id, use_word_cache
    )
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        splitter, PIECES_SCHEMA
    )
