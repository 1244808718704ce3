"""Join operator results back to their source documents.

Operators work on narrow rows that reference their document by ``document_key``. The key is never
null and includes a hash of the text, so a null or reused ``doc_id`` cannot drop a row or match it
to another text's result. Duplicate rows share a key; Spark splits the resulting skewed partitions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    isnull,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tripmart.llm.workspace import stored

# Maximum Bloom filter size in 64-bit words, independent of corpus size.
_FILTER_WORDS = 2**19


def document_key(*extra_cols: str) -> Column:
    """Build a join key from ``doc_id`` and a hash of ``text`` and ``extra_cols``."""
    return struct(col("doc_id"), xxhash64("text", *extra_cols).alias("content"))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's ``document`` key and ``text``.

    The key must be projected to a column before rows are exploded or sorted. As an inline
    expression, it would rehash the whole text for every generated row and every comparison.
    """
    return docs.select(document_key().alias("document"), "text")


def _unique_column_name(docs: DataFrame, name: str) -> str:
    return name + "_" * max(map(len, docs.columns))


def _bloom_filter_texts(texts: DataFrame, targets: DataFrame) -> DataFrame:
    """Prefilter texts with a Bloom filter of target ``doc_id`` values (no false negatives)."""
    id_hash = xxhash64("doc_id")
    word_index = pmod(id_hash, _FILTER_WORDS)
    bit_index = shiftrightunsigned(id_hash, 58).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bloom_filter = targets.groupBy(word_index.alias("word")).agg(
        bit_or(mask).alias("bits")
    )
    is_set = (word_index == col("word")) & (getbit("bits", bit_index) == 1)
    return texts.join(broadcast(bloom_filter), is_set, "left_semi")


def with_texts(targets: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``text`` to ``targets`` by ``document`` key, which must have a non-null ``doc_id``.

    ``targets`` is read twice, first to build a Bloom filter that keeps unneeded texts out of the
    shuffle. The filter becomes less effective beyond roughly ten million target documents.
    """
    # Joining on the key's fields lets the join reuse the deduplication shuffle.
    join_keys = ["doc_id", "content"]
    targets = targets.select("*", "document.*")
    texts = keyed_texts(_bloom_filter_texts(docs.select("doc_id", "text"), targets))
    deduplicated = texts.select("document.*", "text").dropDuplicates(join_keys)
    return deduplicated.join(targets, join_keys).drop(*join_keys)


def drop_documents(docs: DataFrame, rejected: DataFrame, *extra_cols: str) -> DataFrame:
    """Drop the rows of ``docs`` whose key appears in ``rejected.document``."""
    key_col = _unique_column_name(docs, "document")
    rejected_keys = stored(rejected.select("document"), "rejected").toDF(key_col)
    return (
        docs.withColumn(key_col, document_key(*extra_cols))
        .join(rejected_keys, key_col, "left_anti")
        .drop(key_col)
    )


def apply_text_edits(
    docs: DataFrame,
    edits: DataFrame,
    edit_fn: Callable[[Column, Column], Column],
    drop_emptied: bool = False,
) -> DataFrame:
    """Replace ``text`` with ``edit_fn(text, edit)`` in each document that has an edit.

    ``edits`` must have the columns ``document`` and ``edit``, with at most one row per document.
    If ``drop_emptied`` is set, edited rows left empty or whitespace-only are dropped.
    """
    key_col, edit_col = (
        _unique_column_name(docs, name) for name in ("document", "edit")
    )
    edits = stored(edits.select("document", "edit"), "edits").toDF(key_col, edit_col)
    # Force a sort-merge join: edits grow with the corpus and compress so well that their file
    # size is not a safe basis for broadcasting.
    joined = docs.withColumn(key_col, document_key()).join(
        edits.hint("merge"), key_col, "left"
    )
    text = when(isnull(edit_col), col("text")).otherwise(
        edit_fn(col("text"), col(edit_col))
    )
    edited = joined.withColumn("text", text)
    if drop_emptied:
        edited = edited.filter(isnull(edit_col) | col("text").rlike(r"\S"))
    return edited.drop(key_col, edit_col)
