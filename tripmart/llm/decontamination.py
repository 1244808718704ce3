"""Finding and removing benchmark passages in training documents.

The benchmark's word windows are hashed into a table, which is broadcast once its size has been
measured; a benchmark beyond the limit is joined with salted keys instead. Every window of every
document probes that table, and a hit counts only if the words themselves are equal. Only hits
and one row per document are shuffled. All of it runs in built-in functions.

Words are runs of digits, letters and characters beyond ASCII, with A to Z in lower case. An item
with fewer words than a window is one window.

Odd input: null texts have no words, and items without words match nothing. An item without an id
contaminates but is not listed. Rows with equal ``doc_id`` and text are reported once and removed
alike; a null ``doc_id`` is an id like any other. An empty benchmark leaves all documents clean,
and no documents give no rows. Work is linear in the length of a text.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    transform,
    translate,
    when,
    xxhash64,
)

from tripmart.llm.documents import document_key, drop_documents, apply_text_edits
from tripmart.llm.expressions import text_or_empty, remove_at_positions
from tripmart.operators.joins import Lookup

NGRAM_SIZE = 10

_WORD_CHARACTERS = r"a-zA-Z0-9\x{80}-\x{10FFFF}"


def _words(text: Column) -> Column:
    lowered = translate(text, ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowered, lit(f"[{_WORD_CHARACTERS}]+"), 0)


def _extract_ngrams(texts: DataFrame, owner: Column, widths: list[int]) -> DataFrame:
    """All windows of the given widths. A text shorter than a width is its only window."""
    size = F.size("words")
    start = col("start")
    width = col("width")
    return (
        texts.select(owner.alias("owner"), _words(text_or_empty()).alias("words"))
        .withColumn("hashes", transform("words", lambda word: xxhash64(word)))
        .withColumn("width", explode(lit(widths)))
        .withColumn("start", explode(sequence(lit(0), greatest(size - width, lit(0)))))
        .select(
            "owner",
            size.alias("n_words"),
            "start",
            xxhash64(F.slice("hashes", start + 1, width)).alias("gram"),
            F.slice("words", start + 1, width).alias("window"),
        )
    )


def extract_benchmark_ngrams(
    benchmark: DataFrame, window_words: int = NGRAM_SIZE
) -> DataFrame:
    """Each distinct window of each item: ``gram`` (its hash), ``item_window`` and ``item_id``."""
    return (
        _extract_ngrams(benchmark, col("item_id").cast("string"), [window_words])
        .select(
            "gram", col("window").alias("item_window"), col("owner").alias("item_id")
        )
        .filter(F.size("item_window") > 0)
        .distinct()
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = NGRAM_SIZE
) -> DataFrame:
    """Per ``document``: ``n_words``, the positions ``hit_words`` and the ``item_ids`` found.

    Both arrays are sorted, the ids as strings. ``benchmark`` has ``item_id`` and ``text``.
    """
    known = Lookup.measured(extract_benchmark_ngrams(benchmark, window_words))
    widths = [
        width
        for (width,) in known.table.select(F.size("item_window")).distinct().collect()
    ]
    probes = _extract_ngrams(docs, document_key(), sorted(widths) or [window_words])

    start = col("start")
    item_window = col("item_window")
    verified = col("window") == item_window
    covered = sequence(start, start + F.size(item_window) - 1)
    # The first window stays in any case, so that clean documents need no second scan.
    return (
        known.join(probes, ["gram"])
        .filter(item_window.isNotNull() | (start == 0))
        .groupBy(col("owner").alias("document"), "n_words")
        .agg(
            collect_set(when(verified, covered)).alias("hits"),
            collect_set(when(verified, col("item_id"))).alias("items"),
        )
        .select(
            "document",
            col("n_words").cast("long"),
            sort_array(array_distinct(flatten("hits"))).alias("hit_words"),
            sort_array("items").alias("item_ids"),
        )
    )


def _find_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    return find_contamination(docs, benchmark, window_words).filter(
        F.size("hit_words") > 0
    )


def drop_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, window_words: int = NGRAM_SIZE
) -> DataFrame:
    """The rows in which no window of the benchmark occurs."""
    return drop_documents(
        docs, _find_contaminated_documents(docs, benchmark, window_words)
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = NGRAM_SIZE
) -> DataFrame:
    """All rows, with each hit word and the separators that follow it cut from the text."""

    def cut(text: Column, hit_words: Column) -> Column:
        gap = f"[^{_WORD_CHARACTERS}]*"
        words = regexp_extract_all(text, lit(f"[{_WORD_CHARACTERS}]+{gap}"), 0)
        return concat_ws(
            "", regexp_extract(text, gap, 0), remove_at_positions(words, hit_words)
        )

    hits = _find_contaminated_documents(docs, benchmark, window_words)
    return apply_text_edits(docs, hits.withColumnRenamed("hit_words", "edit"), cut)
