"""Extract features for each line in a batch of texts, from the line itself and its neighbours."""

from dataclasses import dataclass
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmart.llm.batches import (
    Words,
    sizes_to_offsets,
    mix64,
    sizes_to_segment_ids,
    segment_sums,
    window_hashes,
)

_PROSE_MARKS = ".,;:'\"()-"
_EMPHATIC_MARKS = "!?"
_CHARACTER_CLASSES = {
    "capitals": ascii_uppercase,
    "digits": digits,
    "prose_marks": _PROSE_MARKS,
    "emphatic_marks": _EMPHATIC_MARKS,
    "symbols": "".join(sorted(set(punctuation) - set(_PROSE_MARKS + _EMPHATIC_MARKS))),
}
_SHORT_WORD_BYTES = 2, 3

FEATURES = (
    *_CHARACTER_CLASSES,
    "log_words",
    "log_word_length",
    "short_words",
    "doubled_words",
    "recurring_phrases",
    "ends_sentence",
)


def with_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Stack a bias term, each line's features, and the features and presence flag of each neighbour.

    Sequence i starts at line ``offsets[i]``. A missing neighbour is padded with the line's features.
    """
    segment_ids = sizes_to_segment_ids(np.diff(offsets))
    columns = [np.ones(len(features)), features]
    for shift, boundary in (
        (1, offsets[segment_ids]),
        (-1, offsets[segment_ids + 1] - 1),
    ):
        has_neighbour = np.arange(len(features)) != boundary
        columns += [
            np.where(
                has_neighbour[:, None], np.roll(features, shift, axis=0), features
            ),
            has_neighbour,
        ]
    return np.column_stack(columns)


@dataclass(frozen=True)
class Lines:
    """The non-blank lines of a batch of texts. The lines of text i start at ``bounds[i]``."""

    strings: pa.Array
    bounds: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        lines = pc.split_pattern(texts.cast(pa.string()).fill_null(""), "\n")
        trimmed = pc.ascii_trim_whitespace(lines.flatten())
        offsets = lines.offsets.to_numpy()
        is_nonblank = pc.binary_length(trimmed).to_numpy() > 0
        line_numbers = np.arange(len(trimmed)) - np.repeat(
            offsets[:-1], np.diff(offsets)
        )
        return cls(
            trimmed.filter(is_nonblank),
            sizes_to_offsets(segment_sums(is_nonblank, offsets)),
            line_numbers[is_nonblank],
        )

    @property
    def owners(self) -> np.ndarray:
        return sizes_to_segment_ids(np.diff(self.bounds))

    def features(self) -> np.ndarray:
        """Return a matrix with one row of ``FEATURES`` per line."""
        if not len(self.strings):
            return np.empty((0, len(FEATURES)))
        features_by_name = self._character_features() | self._word_features()
        return np.column_stack([features_by_name[name] for name in FEATURES])

    def _character_features(self) -> dict[str, np.ndarray]:
        line_lengths = pc.binary_length(self.strings).to_numpy()
        offsets = sizes_to_offsets(line_lengths)
        text_bytes = np.frombuffer(self.strings.buffers()[2], np.uint8, offsets[-1])
        class_lookup = np.zeros(256, np.uint8)
        for class_id, characters in enumerate(_CHARACTER_CLASSES.values(), start=1):
            class_lookup[list(characters.encode())] = class_id
        classes = class_lookup[text_bytes]
        classified_indices = np.flatnonzero(classes)
        classes, classified_offsets = classes[classified_indices], np.searchsorted(
            classified_indices, offsets
        )
        # Smooth by about one word's length to avoid extreme ratios on very short lines.
        ratios = {
            name: segment_sums(classes == class_id, classified_offsets)
            / (line_lengths + 6)
            for class_id, name in enumerate(_CHARACTER_CLASSES, start=1)
        }
        return ratios | {
            "ends_sentence": np.isin(text_bytes[offsets[1:] - 1], list(b'.!?"'))
        }

    def _word_features(self) -> dict[str, np.ndarray]:
        words = Words.of(self.strings)
        word_counts = words.counts
        word_lengths = pc.binary_length(words.strings).to_numpy()
        # Word IDs are scoped per text: equal IDs mean the same word in the same text.
        word_ids = words.strings.dictionary_encode().indices.to_numpy()
        word_ids = mix64(
            (np.repeat(self.owners, word_counts) << 32 | word_ids).view(np.uint64)
        )

        trigrams = window_hashes(word_ids, 3)
        order = np.argsort(trigrams)
        duplicate_indices = np.flatnonzero(np.diff(trigrams[order]) == 0)
        is_recurring = np.zeros(len(word_ids), bool)
        is_recurring[order[duplicate_indices]] = is_recurring[
            order[duplicate_indices + 1]
        ] = True

        def mean_per_line(values: np.ndarray) -> np.ndarray:
            return segment_sums(values, words.bounds) / word_counts

        return {
            "log_words": np.log(word_counts),
            "log_word_length": np.log(mean_per_line(word_lengths)),
            "short_words": mean_per_line(np.isin(word_lengths, _SHORT_WORD_BYTES)),
            "doubled_words": mean_per_line(np.append(False, np.diff(word_ids) == 0)),
            "recurring_phrases": mean_per_line(is_recurring),
        }
