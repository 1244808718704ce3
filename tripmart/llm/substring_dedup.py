"""Substring deduplication against earlier documents, using one FM-index per shard.

Querying every shard with every document would take quadratic time, so data is sharded by content:

1. Each window of ``min_words`` words has an anchor, the minimum hash of its n-grams (a minimizer).
   Consecutive windows with the same anchor form a passage. Identical windows have the same anchor,
   so they land in the same shard, and anchors found in only one document can be skipped.
2. Identical passages are deduplicated and indexed once, under their earliest document.
3. Each shard builds an FM-index of its passages and queries it with those passages. Backward search
   gives their matching statistics against earlier documents, and matches of at least ``min_words``
   words are joined back to every occurrence.

An anchor with more text than fits in a shard is split: each of its windows becomes a passage
anchored by its own hash. This bounds shard size without losing matches.

Words are runs of non-whitespace characters, compared without normalization. Matches are computed
against the original input.

Edge cases: null, empty and short texts are unchanged, as are repeats within one document. Rows
with the same ``doc_id`` are not deduplicated against each other, and duplicate rows get the same
edits. Rows with a null ``doc_id`` are excluded from matching. Empty input produces empty output.
Memory usage grows with the longest text.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    lit,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from tripmart.llm.batches import (
    Words,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    slice_batches,
    window_hashes,
)
from tripmart.llm.documents import apply_text_edits, keyed_texts, with_texts
from tripmart.llm.expressions import let
from tripmart.llm.fm_index import FMIndex
from tripmart.llm.spans import merge_spans
from tripmart.llm.workspace import Workspace, stored
from tripmart.operators.joins import Lookup

MIN_WORDS = 50
SHARD_WORDS = 250_000

_PASSAGE_KEY = ["anchor", "digest", "length"]
_PHRASES_PER_WINDOW = 4


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _split_into_passages(docs: DataFrame, min_words: int) -> DataFrame:
    """Return each passage's ``document``, ``start``, ``anchor``, ``digest`` and ``length``."""
    ngram_size = max(min_words // _PHRASES_PER_WINDOW, 1)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words.of(batch["text"])
            hashes, window_counts = words.hashes(), np.maximum(
                words.counts - min_words + 1, 0
            )
            window_starts = concat_ranges(words.bounds[:-1], window_counts)
            minima = _sliding_minimum(
                window_hashes(hashes, ngram_size), min_words - ngram_size + 1
            )
            anchors = minima[window_starts]
            is_run_start = anchors != np.roll(anchors, 1)
            is_run_start[sizes_to_offsets(window_counts)[:-1][window_counts > 0]] = True
            # The anchor never changes in highly repetitive text, so also split long runs.
            run_starts = np.flatnonzero(is_run_start)
            passage_counts = -(
                -np.diff(run_starts, append=len(window_starts)) // min_words
            )
            first_windows = (
                np.repeat(run_starts, passage_counts)
                + concat_ranges(np.zeros_like(run_starts), passage_counts) * min_words
            )

            starts = window_starts[first_windows]
            lengths = np.diff(first_windows, append=len(window_starts)) + min_words - 1
            doc_indices = np.searchsorted(words.bounds, starts, side="right") - 1
            spans = zip(starts.tolist(), (starts + lengths).tolist(), strict=True)
            digests = [
                xxhash.xxh3_64_intdigest(hashes[start:end]) for start, end in spans
            ]
            yield pa.record_batch(
                {
                    "document": batch["document"].take(doc_indices),
                    "start": (starts - words.bounds[doc_indices]).astype(np.int32),
                    "anchor": anchors[first_windows].view(np.int64),
                    "digest": np.array(digests, np.uint64).view(np.int64),
                    "length": lengths.astype(np.int32),
                }
            )

    keyed_df = keyed_texts(docs.filter(col("doc_id").isNotNull()))
    passage_fields = StructType.fromDDL(
        "start int, anchor long, digest long, length int"
    )
    return keyed_df.mapInArrow(
        split_batches, StructType([keyed_df.schema["document"], *passage_fields])
    )


def _with_words(passages: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each passage's space-separated ``words``, extracted from its source document."""

    def extract_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words.of(batch["text"])
            batch_passages = batch["wanted"].flatten()
            doc_indices = sizes_to_segment_ids(
                pc.list_value_length(batch["wanted"]).to_numpy()
            )
            starts = (
                words.bounds[doc_indices] + batch_passages.field("start").to_numpy()
            )
            lengths = batch_passages.field("length").to_numpy()
            passage_words = words.strings.take(concat_ranges(starts, lengths))
            texts = pc.binary_join(
                pa.LargeListArray.from_arrays(sizes_to_offsets(lengths), passage_words),
                " ",
            )
            yield pa.RecordBatch.from_struct_array(batch_passages).append_column(
                "words", texts
            )

    by_document = passages.groupBy("document").agg(
        collect_list(struct("*")).alias("wanted")
    )
    schema = StructType(list(passages.schema)).add("words", "string")
    return (
        with_texts(by_document, docs)
        .select("text", "wanted")
        .mapInArrow(extract_words, schema)
    )


def _filter_shared_anchors(occurrences: DataFrame, workspace: Workspace) -> DataFrame:
    """Keep occurrences whose anchor has multiple doc ids, adding the minimum as ``oldest``."""
    occurrences = workspace.store(occurrences)
    doc_id = col("document.doc_id")
    anchors = occurrences.groupBy("anchor").agg(
        F.min(doc_id).alias("oldest"), F.max(doc_id).alias("newest")
    )
    shared_anchors = workspace.store(
        anchors.filter(col("oldest") < col("newest")).drop("newest")
    )
    return workspace.store(occurrences.join(shared_anchors, "anchor"))


def _deduplicate_passages(occurrences: DataFrame, *extra_cols: str) -> DataFrame:
    """Keep the first occurrence of each passage, adding its maximum doc id as ``newest``."""
    return (
        occurrences.groupBy(*_PASSAGE_KEY, "oldest")
        .agg(
            F.min(struct("document", "start", *extra_cols)).alias("first"),
            F.max("document.doc_id").alias("newest"),
        )
        .select(*_PASSAGE_KEY, "first.*", "oldest", "newest")
    )


def _split_skewed_passages(
    occurrences: DataFrame,
    skewed_passages: DataFrame,
    min_words: int,
    workspace: Workspace,
) -> tuple[DataFrame, DataFrame]:
    """Split skewed passages into single windows and return the new occurrences and passages."""

    def hash_windows(words: Column) -> Column:
        starts = sequence(lit(1), size(words) - min_words + 1)
        return transform(
            starts, lambda start: xxhash64(F.slice(words, start, min_words))
        )

    words = split("words", " ")
    hashed_df = occurrences.join(
        skewed_passages.select(
            *_PASSAGE_KEY, let(words, hash_windows).alias("windows")
        ),
        _PASSAGE_KEY,
    )
    windows = hashed_df.select(
        "*", posexplode("windows").alias("offset", "window")
    ).select(
        "document",
        (col("start") + col("offset")).alias("start"),
        xxhash64("anchor", "window").alias("anchor"),
        col("window").alias("digest"),
        lit(min_words).alias("length"),
        struct(*_PASSAGE_KEY).alias("source"),
        "offset",
    )
    windows = _filter_shared_anchors(windows, workspace)
    source_cols = ("source", "offset")
    sources = skewed_passages.select(struct(*_PASSAGE_KEY).alias("source"), "words")
    window_text = concat_ws(" ", F.slice(words, col("offset") + 1, min_words))
    passages = _deduplicate_passages(windows, *source_cols).join(sources, "source")
    return windows.drop(*source_cols), passages.withColumn("words", window_text).drop(
        *source_cols
    )


def _make_shard_searcher(min_words: int) -> Callable[[pa.Table], pa.Table]:
    def search_shard(shard: pa.Table) -> pa.Table:
        words = Words.of(shard["words"].combine_chunks())
        symbols = words.strings.dictionary_encode().indices.to_numpy()
        owner_ids = shard["owner"].to_numpy()
        index = FMIndex(symbols, words.bounds, owner_ids)

        # Query a passage once for its first document (the owner) if an earlier document shares
        # its anchor, and once for all later documents that contain it.
        owner_queries = np.flatnonzero(owner_ids > shard["oldest"].to_numpy())
        duplicate_queries = np.flatnonzero(owner_ids < shard["newest"].to_numpy())
        query_rows = np.concatenate([owner_queries, duplicate_queries])
        sizes = words.counts[query_rows]
        offsets = sizes_to_offsets(sizes)
        match_lengths = index.matching_statistics(
            symbols[concat_ranges(words.bounds[query_rows], sizes)],
            offsets,
            np.concatenate(
                [owner_ids[owner_queries] - 1, owner_ids[duplicate_queries]]
            ),
        )
        # Skip redundant matches that are just a suffix of the previous match.
        match_starts = np.flatnonzero(
            (match_lengths >= min_words) & (match_lengths >= np.roll(match_lengths, 1))
        )
        query_indices = np.searchsorted(offsets, match_starts, side="right") - 1
        matches = shard.select([*_PASSAGE_KEY, "owner"]).take(query_rows[query_indices])
        return (
            matches.append_column(
                "for_later", pa.array(query_indices >= len(owner_queries))
            )
            .append_column(
                "offset", pa.array(match_starts - offsets[query_indices], pa.int32())
            )
            .append_column("matched", pa.array(match_lengths[match_starts], pa.int32()))
        )

    return search_shard


def _find_passage_matches(
    passages: DataFrame, min_words: int, shard_words: int
) -> DataFrame:
    num_shards = (passages.agg(F.sum("length")).first()[0] or 0) // shard_words + 1
    owner_id = col("document.doc_id").cast("long").alias("owner")
    shard = pmod(xxhash64("anchor"), lit(num_shards)).alias("shard")
    passage_ddl = "anchor long, digest long, length int, owner long"
    return (
        passages.select(*_PASSAGE_KEY, owner_id, "oldest", "newest", "words", shard)
        .groupBy("shard")
        .applyInArrow(
            _make_shard_searcher(min_words),
            f"{passage_ddl}, for_later boolean, offset int, matched int",
        )
    )


def find_repeated_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Return each ``document`` that repeats an earlier one, with the ``spans`` as word intervals.

    ``shard_words`` limits memory usage per task and does not affect the result.
    """
    if min_words < 1:
        raise ValueError(f"a repeat needs at least one word, not {min_words}")
    with Workspace(docs.sparkSession, "substrings") as workspace:
        occurrences = _filter_shared_anchors(
            _split_into_passages(docs, min_words), workspace
        )
        passages = workspace.store(
            _with_words(workspace.store(_deduplicate_passages(occurrences)), docs)
        )
        anchor_sizes = passages.groupBy("anchor").agg(F.sum("length").alias("load"))
        skewed_anchors = Lookup.measured(anchor_sizes.filter(col("load") > shard_words))
        if not skewed_anchors.table.isEmpty():
            skewed_passages = workspace.store(
                skewed_anchors.join(passages, ["anchor"], "left_semi")
            )
            window_occurrences, windows = _split_skewed_passages(
                occurrences, skewed_passages, min_words, workspace
            )
            occurrences = occurrences.unionByName(window_occurrences)
            passages = skewed_anchors.join(
                passages, ["anchor"], "left_anti"
            ).unionByName(workspace.store(windows))

        start = col("start") + col("offset")
        spans = (
            occurrences.join(
                _find_passage_matches(passages, min_words, shard_words), _PASSAGE_KEY
            )
            .filter(col("for_later") == (col("document.doc_id") > col("owner")))
            .select(
                "document", start.alias("start"), (start + col("matched")).alias("end")
            )
        )
        return stored(merge_spans(spans.distinct()), "repeated-spans")


def remove_repeated_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Return all rows with repeated spans and their trailing whitespace removed from the text."""

    def remove_spans(text: Column, spans: Column) -> Column:
        def keep_words_outside_spans(words: Column) -> Column:
            starts = concat(array(lit(0)), spans["end"])
            ends = concat(spans["start"], array(size(words)))
            return flatten(
                zip_with(
                    starts,
                    ends,
                    lambda start, end: F.slice(words, start + 1, end - start),
                )
            )

        remaining_words = let(
            regexp_extract_all(text, lit(r"\S+\s*"), 0), keep_words_outside_spans
        )
        return concat_ws("", regexp_extract(text, r"\s*", 0), remaining_words)

    spans = find_repeated_spans(docs, min_words, shard_words)
    return apply_text_edits(
        docs, spans.withColumnRenamed("spans", "edit"), remove_spans
    )
