"""Fuzzy matching of strings within edit distance 1, without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    length,
    lit,
    sequence,
    substr,
    when,
    xxhash64,
)

from tripmart.session import get_shuffle_parallelism

_BLOCK_LENGTH = 512
_NO_DELETION = 0


def find_one_edit_candidates(
    left: DataFrame, right: DataFrame, block_length: int = _BLOCK_LENGTH
) -> DataFrame:
    """Return candidate (``left_id``, ``right_id``) pairs covering all matches within one edit.

    Both inputs have ``id`` and ``text`` columns. Two strings are within one edit if and only if
    they are equal, deleting a character from one gives the other, or deleting the same position
    from both makes them equal. Each side therefore emits hashes of its strings and their
    single-character deletions, and only those narrow rows are shuffled. The only false positives
    are hash collisions, which the caller removes by computing the edit distance. The candidate
    count thus tracks the number of true matches, however many strings share a street or town.
    """
    left_variants = _hash_deletion_variants(left, block_length).toDF(
        "left_id", "left_deleted", "variant"
    )
    right_variants = _hash_deletion_variants(right, block_length).toDF(
        "right_id", "right_deleted", "variant"
    )
    left_deleted = col("left_deleted")
    right_deleted = col("right_deleted")
    is_within_one_edit = (
        (left_deleted == right_deleted)
        | (left_deleted == _NO_DELETION)
        | (right_deleted == _NO_DELETION)
    )
    # Force a sort-merge join: Spark's size estimates ignore explode, so broadcasting is unsafe.
    matches = left_variants.join(right_variants.hint("merge"), "variant").filter(
        is_within_one_edit
    )
    return matches.select("left_id", "right_id").distinct()


def _hash_deletion_variants(df: DataFrame, block_length: int) -> DataFrame:
    """Hash each string and all of its single-character deletion variants.

    A variant is hashed in three parts: the block containing the deletion, and the prefix and
    suffix around that block. The prefix and suffix are hashed once per block rather than once per
    character, which limits the cost for very long strings.
    """
    text = col("text")
    start = col("start")
    width = col("width")
    block_offsets = sequence(lit(0), length(text), lit(block_length))
    blocks = (
        df.repartition(get_shuffle_parallelism(df.sparkSession), "id")
        .withColumn("start", explode(block_offsets))
        .withColumn("deletes", explode(array(lit(False), lit(True))))
        .withColumn("width", col("deletes").cast("int") + block_length)
        .select(
            "id",
            "deletes",
            xxhash64(F.left(text, start), substr(text, start + width + 1)).alias(
                "around"
            ),
            substr(text, start + 1, width).alias("block"),
        )
    )
    block = col("block")
    deleted_position = col("deleted")
    positions = when(~col("deletes"), array(lit(_NO_DELETION))).when(
        block != "", sequence(lit(1), length(block))
    )
    remainder = concat(
        F.left(block, deleted_position - 1), substr(block, deleted_position + 1)
    )
    return blocks.withColumn("deleted", explode(positions)).select(
        "id", deleted_position, xxhash64("around", remainder)
    )
