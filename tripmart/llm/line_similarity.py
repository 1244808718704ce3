"""Word-level edit similarity of lines, and bounds on the n-grams that similar lines must share."""

from dataclasses import dataclass
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    bit_count,
    bitwise_not,
    call_function,
    ceil,
    col,
    concat_ws,
    decode,
    explode,
    floor,
    get,
    greatest,
    ifnull,
    length,
    levenshtein,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    sequence,
    shiftright,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tripmart.llm.expressions import index_range

# For edit distances, each word is encoded as one of the 2^20 supplementary Unicode code points.
_FIRST_SIGN, _SIGNS = 0x10000, 2**20
_CHUNK_WORDS = 1000
# The fields of the ``outline`` struct that hold its bitmap, 64 bits each.
_BITMAP_COLUMNS = [f"bits_{part}" for part in range(4)]


def word_hashes(line: Column | str) -> Column:
    """Lowercase a line and hash each word, defined as a run of letters, combining marks and digits."""
    # Match whole phrases at once, with an ASCII fast path that avoids most slow Unicode checks.
    phrase_pattern = lit(rf"(?:[{ascii_lowercase} ]+|[\p{{L}}\p{{M}}\p{{N}}])++")
    normalised = concat_ws(" ", regexp_extract_all(lower(line), phrase_pattern, 0))
    hashes = transform(split(normalised, " "), lambda word: xxhash64(word))
    return array_remove(hashes, xxhash64(lit("")))


def explode_word_ngrams(lines: DataFrame, ngram_size: int) -> DataFrame:
    """Replace ``words`` with one row per n-gram, adding its ``start`` and its hash as ``bucket``.

    Both ends are padded, so a line of n words yields n + ngram_size - 1 n-grams.
    """
    starts = explode(sequence(lit(1 - ngram_size), F.size("words") - 1)).alias("start")
    ngram = (
        ifnull(get("words", col("start") + offset), lit(0))
        for offset in range(ngram_size)
    )
    return (
        lines.select("*", starts).withColumn("bucket", xxhash64(*ngram)).drop("words")
    )


def truncate_word_hashes(words: Column | str) -> Column:
    """Truncate word hashes to the low bits that ``spelling`` uses."""
    return transform(words, lambda word: word.bitwiseAND(_SIGNS - 1).cast("int"))


def spelling(words: Column) -> Column:
    """Encode a line as one character per word hash, so that edit distances count words."""

    def to_hex_code_point(word: Column) -> Column:
        return lpad(F.hex(pmod(word, _SIGNS) + _FIRST_SIGN), 8, "0")

    return decode(unhex(concat_ws("", transform(words, to_hex_code_point))), "UTF-32")


def outline(words: Column) -> Column:
    """Build a fixed-size sketch of a line: ``n_words`` and a bitmap in which each word sets a bit."""

    def build_bitmap_part(part: int) -> Column:
        def set_word_bit(acc: Column, word: Column) -> Column:
            mask = call_function("shiftleft", lit(1).cast("long"), word.bitwiseAND(63))
            is_in_part = shiftright(word, 6) % len(_BITMAP_COLUMNS) == part
            return when(is_in_part, acc.bitwiseOR(mask)).otherwise(acc)

        return aggregate(words, lit(0).cast("long"), set_word_bit).alias(
            _BITMAP_COLUMNS[part]
        )

    n_words = F.size(words).cast("long").alias("n_words")
    return struct(n_words, *map(build_bitmap_part, range(len(_BITMAP_COLUMNS))))


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold for treating two lines as near duplicates.

    Two lines match if their edit similarity, 1 - word edit distance / longer length, is at least
    ``min_percent`` percent. All other filters in this class are derived from that threshold.
    """

    min_percent: int = 80

    def __post_init__(self):
        if not 0 < self.min_percent <= 100:
            raise ValueError(f"min_percent must be above 0 and at most 100: {self}")

    def run_width(self, max_size: int) -> int:
        """Return the largest n-gram size, up to ``max_size``, at which matching lines must overlap."""
        return max(
            size
            for size in range(1, max_size + 1)
            if size * (100 - self.min_percent) < 100
        )

    def unshared_runs(self, n_words: Column, ngram_size: int) -> Column:
        """Return the maximum number of a line's n-grams that a matching line can lack.

        Each edit changes at most ``ngram_size`` n-grams of the longer line, and the rest are shared.
        The shared count grows with the longer length, so a line's own length bounds every match.
        """
        return floor(n_words * ngram_size * (100 - self.min_percent) / 100)

    def may_match(self, left: Column, right: Column) -> Column:
        """Apply a cheap prefilter to two ``outline`` sketches, with no false negatives.

        Unedited words must make up ``min_percent`` of the longer line. Each bit set in only one
        bitmap represents a word that the other line lacks, which cannot count as unedited.
        """
        threshold = self.min_percent * greatest(left["n_words"], right["n_words"])

        def has_enough_overlap(line: Column, other: Column) -> Column:
            n_missing = sum(
                bit_count(line[field].bitwiseAND(bitwise_not(other[field])))
                for field in _BITMAP_COLUMNS
            )
            return 100 * (line["n_words"] - n_missing) >= threshold

        return has_enough_overlap(left, right) & has_enough_overlap(right, left)

    def matches(self, left: Column, right: Column) -> Column:
        """Check whether two lines encoded by ``spelling`` meet the similarity threshold.

        The summed edit distances of aligned chunks give an upper bound, which accepts near-identical
        very long lines in linear time. Otherwise the exact distance is used.
        """
        max_length = greatest(length(left), length(right))
        max_edits = floor(
            max_length.cast("long") * (100 - self.min_percent) / 100
        ).cast("int")

        def add_chunk_distance(acc: Column, chunk_index: Column) -> Column:
            span = chunk_index * _CHUNK_WORDS + 1, lit(_CHUNK_WORDS)
            return acc + levenshtein(left.substr(*span), right.substr(*span))

        upper_bound = aggregate(
            index_range(ceil(max_length / _CHUNK_WORDS)), lit(0), add_chunk_distance
        )
        is_within_limit = call_function("levenshtein", left, right, max_edits) >= 0
        return when(
            (max_length > _CHUNK_WORDS) & (upper_bound <= max_edits), True
        ).otherwise(is_within_limit)
