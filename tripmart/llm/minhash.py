"""Compute shingle sets, min-max hash signatures and exact Jaccard matches for a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tripmart.llm.batches import (
    Words,
    sizes_to_offsets,
    mix64,
    sizes_to_segment_ids,
    window_hashes,
)

_SEED = 20130101
# The set-by-shingle incidence matrix is multiplied in blocks of this many elements.
_MAX_BLOCK_ELEMENTS = 2**23


@dataclass(frozen=True)
class MinMaxHash:
    """Min-max hashing (Ji et al., 2013) with LSH banding and a Jaccard similarity threshold.

    Each permutation gives two signature values, the minimum and maximum of the permuted set, so
    ``bands * rows`` values need half as many permutations. With the defaults, the probability that
    two sets share no band is 5e-6 exactly at the threshold and 6e-9 at a similarity of 0.85.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    rows: int = 6

    def __post_init__(self):
        if (
            self.rows % 2
            or min(self.shingle_words, self.min_percent, self.bands, self.rows) < 1
        ):
            raise ValueError(f"all settings must be positive, and rows even: {self}")

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes. A short text is one shingle."""
        words = Words.of(texts)
        hashes = words.hashes()
        shingle_size = self.shingle_words
        shingles = window_hashes(hashes, shingle_size)
        sets = []
        for start, end in zip(
            words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True
        ):
            if end - start >= shingle_size:
                sorted_shingles = np.sort(shingles[start : end - shingle_size + 1])
                sets.append(
                    sorted_shingles[
                        np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                    ]
                )
            else:
                sets.append(window_hashes(hashes[start:end], max(end - start, 1)))
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's minimum and maximum under each permutation. Empty sets get zeros."""
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        nonempty = np.flatnonzero(sizes)
        starts = sizes_to_offsets(sizes)[nonempty]
        values = np.concatenate(sets).astype(np.uint32)
        signatures = np.zeros((len(sets), self.bands * self.rows), np.uint32)
        seeds = mix64(
            np.arange(signatures.shape[1], dtype=np.uint64) + np.uint64(_SEED)
        )
        permuted = np.empty_like(values)
        for permutation, (multiplier, increment) in enumerate(
            seeds.astype(np.uint32).reshape(-1, 2)
        ):
            np.multiply(values, multiplier | np.uint32(1), out=permuted)
            permuted += increment
            signatures[nonempty, 2 * permutation] = np.minimum.reduceat(
                permuted, starts
            )
            signatures[nonempty, 2 * permutation + 1] = np.maximum.reduceat(
                permuted, starts
            )
        return signatures

    def band_keys(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return an LSH bucket key per set and band: a hash of the band index and signature values."""
        banded = self.signatures(sets).reshape(len(sets), self.bands, self.rows)
        keys = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.rows):
            keys = mix64(keys + banded[:, :, row])
        return keys.view(np.int64)

    def similar(
        self, left: list[np.ndarray], right: list[np.ndarray] | None = None
    ) -> np.ndarray:
        """Return a mask of the pairs that meet the Jaccard threshold. ``right`` defaults to ``left``."""
        intersections = _intersection_sizes(left, right)
        sizes = [
            np.array([len(shingle_set) for shingle_set in side])
            for side in (left, right or left)
        ]
        return 100 * intersections >= self.min_percent * (
            np.add.outer(*sizes) - intersections
        )


def _intersection_sizes(
    left: list[np.ndarray], right: list[np.ndarray] | None
) -> np.ndarray:
    """Compute exact intersection sizes by incidence matrix product, over shingles in two or more sets."""
    sets = left + (right or [])
    set_ids = sizes_to_segment_ids(np.array([len(shingle_set) for shingle_set in sets]))
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    adjacent_equal = np.diff(shingles[order]) == 0
    equals_previous = np.append(False, adjacent_equal)
    equals_next = np.append(adjacent_equal, False)
    is_shared = equals_previous | equals_next
    rows = set_ids[order[is_shared]]
    columns = np.cumsum(~equals_previous[is_shared]) - 1

    right_offset = len(left) if right else 0
    intersections = np.zeros((len(left), len(sets) - right_offset), np.int64)
    n_columns = columns.max(initial=-1) + 1
    block_width = max(_MAX_BLOCK_ELEMENTS // len(sets), 1)
    for start in range(0, n_columns, block_width):
        block_entries = slice(*np.searchsorted(columns, [start, start + block_width]))
        block = np.zeros((len(sets), min(block_width, n_columns - start)), np.float32)
        block[rows[block_entries], columns[block_entries] - start] = 1
        intersections += (block[: len(left)] @ block[right_offset:].T).astype(np.int64)
    return intersections


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Given an edge list, label nodes 0 to ``n_nodes - 1`` with the smallest node in their component."""
    labels = np.arange(n_nodes)
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
