"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad.

Each line is classified from its own features and its neighbours' features and labels. A document's
score is the length-weighted mean of its lines' forward-backward marginals. Scores depend only on
the text, and scoring requires no shuffle.

Edge cases: text that is null or has no words scores 0. Labels other than 0 and 1, and labels with a
null ``doc_id``, are ignored; conflicting labels are both used. With no labels, every line has
probability 0.5. Every row is scored, including duplicates and rows with a null ``doc_id``, and
empty input returns no rows. Memory usage grows with the longest single text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from tripmart.llm.batches import (
    segments_to_binary_array,
    sizes_to_offsets,
    concat_ranges,
    slice_batches,
)
from tripmart.llm.crf import LinearChainCRF, fit_crf
from tripmart.llm.line_features import FEATURES, Lines, with_neighbour_features


def _training_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> DataFrame:
    """Return each sampled document's ``rank``, ``quality`` and the ``features`` of its sampled lines."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            lines = Lines.of(batch["text"])
            line_counts = np.diff(lines.bounds)
            sample_sizes = np.minimum(line_counts, max_lines)
            starts = lines.bounds[:-1] + batch["rank"].to_numpy() % (
                line_counts - sample_sizes + 1
            )
            features = lines.features()[concat_ranges(starts, sample_sizes)].astype(
                np.float32
            )
            packed = segments_to_binary_array(
                features.ravel(), sizes_to_offsets(sample_sizes) * len(FEATURES)
            )
            yield batch.select(["rank", "quality"]).append_column("features", packed)

    valid_labels = labels.filter(col("quality").isin(0, 1) & col("doc_id").isNotNull())
    ranked = valid_labels.select(
        "doc_id", col("quality").cast("int"), xxhash64("doc_id").alias("rank")
    )
    matched_labels = ranked.distinct().join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy("rank", "quality").limit(max_documents)
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    featurized = texts.mapInArrow(
        extract_features, "rank long, quality int, features binary"
    )
    # A doc_id may match several rows, so reapply the limit after the join.
    return (
        featurized.distinct()
        .orderBy("rank", "quality", "features")
        .limit(max_documents)
    )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 8000, max_lines: int = 40
) -> LinearChainCRF:
    """Fit the CRF on ``labels``, which has a ``doc_id`` and a ``quality`` of 0 or 1.

    Samples up to ``max_documents`` labelled documents in hash order, and up to ``max_lines``
    consecutive lines from each. Lines inherit their document's label. Every second document is
    inserted into the middle of another, so that training sequences include label transitions.
    """
    sample = _training_sample(docs, labels, max_documents, max_lines).collect()
    blocks = [np.empty((0, 1 + len(FEATURES)))] * (2 - len(sample) % 2)
    for row in sample:
        features = np.frombuffer(row.features, np.float32).reshape(-1, len(FEATURES))
        blocks.append(np.insert(features, 0, row.quality, axis=1))
    pairs = zip(blocks[::2], blocks[1::2], strict=True)
    sequences = [
        np.insert(outer, len(outer) // 2, inner, axis=0) for outer, inner in pairs
    ]
    lines = np.concatenate(sequences)
    offsets = sizes_to_offsets(np.array([len(x) for x in sequences]))
    return fit_crf(with_neighbour_features(lines[:, 1:], offsets), offsets, lines[:, 0])


def score_documents(docs: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and ``bad_lines`` (line numbers)."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            lines = Lines.of(batch["text"])
            p_good = model.marginals(
                with_neighbour_features(lines.features(), lines.bounds), lines.bounds
            )
            lengths = pc.utf8_length(lines.strings).to_numpy()
            good_length, total_length, bad_count = (
                np.bincount(lines.owners, weights, len(batch))
                for weights in (p_good * lengths, lengths, p_good < 0.5)
            )
            bad_lines = pa.ListArray.from_arrays(
                sizes_to_offsets(bad_count).astype(np.int32),
                lines.numbers[p_good < 0.5].astype(np.int32),
            )
            scores = good_length / np.maximum(total_length, 1)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": scores, "bad_lines": bad_lines}
            )

    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        score_batches, "doc_id long, score double, bad_lines array<int>"
    )
