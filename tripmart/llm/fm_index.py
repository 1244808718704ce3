"""An FM-index over passages of words, with searches vectorised across a batch of queries.

The original text is not stored. Its Burrows-Wheeler transform and each suffix's owner are stored
as bit-packed wavelet trees. Matching statistics follow Ohlebusch, Gog and Kügel (2010): a match is
extended to the left by backward search, falling back to its parent LCP interval on a mismatch.
"""

import numpy as np

from tripmart.llm.batches import sizes_to_offsets

_ONE = np.uint64(1)


class WaveletTree:
    """A wavelet tree over a sequence of small integers, stored as one bit vector per level.

    Uses the wavelet matrix layout (Claude and Navarro, 2012). Ranges are passed as an array with
    two rows (starts and ends) and one column per query.
    """

    def __init__(self, values: np.ndarray, max_value: int):
        """Build the tree. Stored and queried values must be in ``[0, max_value]``."""
        self._levels = []
        for shift in reversed(range(max(int(max_value).bit_length(), 1))):
            bits = (values >> shift & 1).astype(bool)
            padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
            words = np.packbits(padded, bitorder="little").view("<u8")
            ones_before = sizes_to_offsets(np.bitwise_count(words))
            self._levels.append(
                (shift, words, ones_before, len(bits) - ones_before[-1])
            )
            values = np.concatenate([values[~bits], values[bits]])

    @staticmethod
    def _ones(
        words: np.ndarray, ones_before: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        word_index = positions >> 6
        mask = (_ONE << (positions & 63).view(np.uint64)) - _ONE
        return ones_before.take(word_index) + np.bitwise_count(
            words.take(word_index) & mask
        )

    def descend(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each value's rank (occurrences before the position) plus a per-value offset."""
        for shift, words, ones_before, n_zeros in self._levels:
            ones = self._ones(words, ones_before, positions)
            positions = positions - ones
            positions += (values >> shift & 1) * (n_zeros + ones - positions)
        return positions

    def any_below(self, limits: np.ndarray, intervals: np.ndarray) -> np.ndarray:
        """Return whether each interval contains a value below its limit."""
        counts = np.zeros(len(limits), np.int64)
        for shift, words, ones_before, n_zeros in self._levels:
            ones = self._ones(words, ones_before, intervals)
            limit_bits = limits >> shift & 1
            intervals = intervals - ones
            counts += limit_bits * (intervals[1] - intervals[0])
            intervals += limit_bits * (n_zeros + ones - intervals)
        return counts > 0


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and its longest common prefix (LCP) array.

    Zeros terminate passages and rank as distinct sentinels, so no common prefix extends past one.
    """
    size, is_sentinel = len(text), text == 0
    rank = np.where(is_sentinel, np.cumsum(is_sentinel) - 1, text + is_sentinel.sum())
    rank_levels = []
    while True:
        prefix_length = 1 << len(rank_levels)
        rank_levels.append(rank)
        rank_pairs = rank << 32
        rank_pairs[: max(size - prefix_length, 0)] |= rank[prefix_length:]
        suffix_array = np.argsort(rank_pairs)
        rank = np.empty(size, np.int64)
        rank[suffix_array] = sizes_to_offsets(np.diff(rank_pairs[suffix_array]) != 0)
        if rank[suffix_array[-1]] == size - 1:
            break
    lcp = np.zeros(size - 1, np.int64)
    for level, rank in reversed(list(enumerate(rank_levels))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, lcp


def _nearest_smaller(values: np.ndarray, step: int) -> np.ndarray:
    """For each positive value, return the index of the nearest smaller one in direction ``step``.

    The first and last values must be zero.
    """
    nearest = np.arange(len(values), dtype=np.int32) + step
    pending = np.flatnonzero(values)
    while len(pending := pending[values[nearest[pending]] >= values[pending]]):
        nearest[pending] = nearest[nearest[pending]]
    return nearest


class FMIndex:
    """An FM-index over passages, each tagged with an integer owner id."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, owner_ids: np.ndarray):
        """Index passages ``symbols[offsets[i]:offsets[i + 1]]``. Symbol ids start at 0."""
        text = np.insert(symbols.astype(np.int64) + 1, offsets[1:], 0)
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self._size = len(text)

        # Reserve the id after the largest symbol for out-of-vocabulary symbols.
        self._absent = int(text.max()) + 1
        self._transform = WaveletTree(text[suffix_array - 1], self._absent)
        alphabet = np.arange(self._absent + 1)
        first_rows = sizes_to_offsets(np.bincount(text, minlength=self._absent))
        self._shifts = first_rows - self._transform.descend(
            alphabet, np.zeros_like(alphabet)
        )

        self._owners, owner_ranks = np.unique(owner_ids, return_inverse=True)
        suffix_owners = np.repeat(owner_ranks, np.diff(offsets) + 1)[suffix_array]
        self._suffix_owners = WaveletTree(suffix_owners, len(self._owners))

        self._common = np.pad(lcp, 1).astype(np.min_scalar_type(lcp.max(initial=0)))
        self._parents = np.stack(
            [_nearest_smaller(self._common, step) for step in (-1, 1)]
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, max_owner_ids: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of each query.

        Queries are laid out like passages. Query i matches only owners up to ``max_owner_ids[i]``.
        """
        symbols = np.minimum(symbols.astype(np.int64) + 1, self._absent)
        match_lengths = np.zeros(len(symbols), np.int64)
        starts, positions = offsets[:-1], offsets[1:] - 1
        limits = np.searchsorted(self._owners, max_owner_ids, side="right")
        root_interval = np.array([[0], [self._size]])
        intervals = np.repeat(root_interval, len(positions), axis=1)
        lengths = np.zeros(len(positions), np.int64)

        while (active := positions >= starts).any():
            starts = starts[active]
            positions = positions[active]
            limits = limits[active]
            lengths = lengths[active]
            intervals = intervals[:, active]
            symbol = symbols[positions]
            extended = self._transform.descend(symbol, intervals) + self._shifts[symbol]
            can_extend = self._suffix_owners.any_below(limits, extended)

            boundary = np.where(
                self._common[intervals[0]] >= self._common[intervals[1]],
                intervals[0],
                intervals[1],
            )
            parent_lcp = self._common[boundary]
            parents = np.where(
                parent_lcp > 0, self._parents[:, boundary], root_interval
            )
            should_advance = can_extend | (lengths == 0)
            intervals = np.where(can_extend, extended, parents)
            lengths = np.where(can_extend, lengths + 1, parent_lcp)
            match_lengths[positions] = lengths
            positions = positions - should_advance
        return match_lengths
