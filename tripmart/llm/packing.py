"""Pack document pieces into training sequences using bounded-space online best-fit bin packing.

Each task streams through its partition with a bounded number of open sequences. A piece goes into
the sequence where it leaves the least free space. If none fits, a new sequence is opened, closing
the fullest if that would exceed the limit. Memory is constant and token ids are never shuffled.

Edge cases: see ``split_into_pieces``. Duplicate pieces are packed like any others. Ties between
equally full sequences go to the most recently updated. Output columns replace input columns of the
same name. A null or out-of-range length raises an error, and empty input returns no rows.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    lit,
    octet_length,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

from tripmart.llm.tokens import PIECES_SCHEMA, make_piece_splitter
from tripmart.llm.workspace import stored

SEQUENCE_TOKENS = 2048
MAX_OPEN_BINS = 4096

# Every task leaves a few partly filled sequences. The waste is small once it reaches either size.
_DOCUMENTS_PER_TASK = 2000
_BYTES_PER_TASK = 8 * 2**20
_SEQUENCES_PER_TASK = 2**32
_PLACEMENT_SCHEMA = "sequence_id long, offset long"


class BestFitPacker:
    """Keep up to ``open_bins`` bins open, indexed by a bitset where bit f marks a bin with f free tokens."""

    def __init__(self, capacity: int, open_bins: int):
        if open_bins < 1:
            raise ValueError(f"at least one bin must be open, not {open_bins}")
        self._capacity, self._limit = capacity, open_bins
        self._free_bits = 0
        self._bins_by_free: dict[int, list[int]] = defaultdict(list)
        self._open = self._opened = 0

    def place(self, size: int) -> tuple[int, int]:
        """Pack one item and return its bin ID and its offset within that bin."""
        if size is None or not 0 < size <= self._capacity:
            raise ValueError(f"a piece needs 1 to {self._capacity} tokens, not {size}")
        if candidate_bits := self._free_bits >> size:
            free_space = size + _lowest_set_bit(candidate_bits)
            bin_id = self._take(free_space)
        else:
            if self._open == self._limit and size < self._capacity:
                self._take(_lowest_set_bit(self._free_bits))
            free_space, bin_id = self._capacity, self._opened
            self._opened += 1
        if free_space > size:
            self._bins_by_free[free_space - size].append(bin_id)
            self._free_bits |= 1 << (free_space - size)
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_free[free_space]
        if len(bins) == 1:
            self._free_bits ^= 1 << free_space
        self._open -= 1
        return bins.pop()


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _rebatch(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of ``batch_size``. The last batch may be smaller."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) >= batch_size:
            yield buffer[:batch_size]
            buffer = buffer[batch_size:]
    if buffer is not None and len(buffer):
        yield buffer


def _pack_partition(
    batches: Iterator[pa.RecordBatch], capacity: int, open_bins: int
) -> Iterator[pa.RecordBatch]:
    base_sequence_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
    packer = BestFitPacker(capacity, open_bins)
    for batch in _rebatch(batches, 2 * open_bins):
        batch = batch.sort_by([("length", "descending")])
        placements = np.array(
            [packer.place(size) for size in batch["length"].to_pylist()], np.int64
        )
        with_sequence_ids = batch.append_column(
            "sequence_id", pa.array(base_sequence_id + placements[:, 0])
        )
        yield with_sequence_ids.append_column("offset", pa.array(placements[:, 1]))


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, open_bins: int = MAX_OPEN_BINS
) -> DataFrame:
    """Pack rows by ``length``, adding a ``sequence_id`` and the ``offset`` within that sequence.

    Pieces are processed in batches of ``2 * open_bins``. Each batch is packed longest first, so
    that short pieces fill the gaps left by long ones.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = StructType([*pieces.schema, *StructType.fromDDL(_PLACEMENT_SCHEMA)])
    return pieces.mapInArrow(
        lambda batches: _pack_partition(batches, capacity, open_bins), schema
    )


def _coalesce_small_partitions(texts: DataFrame) -> DataFrame:
    """Coalesce partitions too small to pack well. Byte size is computed only if row counts are low."""
    partition_ids = texts.select(spark_partition_id().alias("task"))
    n_documents, max_partition_id = partition_ids.agg(count("*"), F.max("task")).first()
    n_partitions = n_documents // _DOCUMENTS_PER_TASK
    if n_documents and n_partitions <= max_partition_id:
        total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
        n_partitions = max(n_partitions, total_bytes // _BYTES_PER_TASK)
    return texts.coalesce(max(n_partitions, 1))


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    open_bins: int = MAX_OPEN_BINS,
    eos_token_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Combine ``split_into_pieces`` and ``pack_pieces`` in one step, coalescing very small partitions."""
    splitter = make_piece_splitter(
        docs.sparkSession, tokenizer_file, capacity, eos_token_id, by_word
    )
    texts = _coalesce_small_partitions(docs.select(col("doc_id").cast("long"), "text"))
    return texts.mapInArrow(
        lambda batches: _pack_partition(splitter(batches), capacity, open_bins),
        f"{PIECES_SCHEMA}, {_PLACEMENT_SCHEMA}",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids``, piece ``lengths`` and ``doc_ids``.

    The pieces are materialised first. Online packing depends on row order, so a retried task could
    place them differently after some of its earlier output has already been consumed.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "ids"))
    )
    return (
        stored(packed, "packed-pieces")
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.length").alias("lengths"),
            col("pieces.doc_id").alias("doc_ids"),
        )
    )
