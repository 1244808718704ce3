"""Queries that run the operators on a dataset directory, each taking ``(spark, data_dir)``.

The directory contains the Parquet tables ``documents``, ``benchmark`` and ``labels``. Most queries
return compact reports with counts and digests instead of text, for comparing and auditing runs.
"""

import os
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    regexp_extract_all,
    sha2,
    size,
    transform,
)

from tripmart.llm import (
    decontamination,
    line_dedup,
    near_dedup,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    sharding,
    substring_dedup,
)
from tripmart.llm.expressions import text_or_empty
from tripmart.llm.minhash import MinMaxHash
from tripmart.llm.pii_examples import generate_synthetic_examples

SHARDS = 8
TOKENIZER_FILE = "word_bpe_49k.json"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the dataset directory."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of a table in the dataset directory."""
    return spark.read.parquet(table_path(data_dir, name))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap benchmark n-grams, and which items match."""
    contamination = decontamination.find_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "document.doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest doc_id in its near-duplicate group, using 4-word shingles."""
    method = MinMaxHash(shingle_words=4)
    return near_dedup.group_near_duplicates(read_table(spark, data_dir), method).select(
        "document.doc_id",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        col("document.doc_id").eqNullSafe(col("first.doc_id")).alias("kept"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, with counts and a digest of those marked ``certain``."""

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return concat_ws(",", formatted)

    def count_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    model = pii.fit_span_model(generate_synthetic_examples(spark))
    certain_spans = F.filter("spans", lambda span: span["certain"])
    return pii.find_pii_spans(read_table(spark, data_dir), model).select(
        "document.doc_id",
        *(
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot with eight shards, and its shard if a ninth is added."""
    doc_metadata = read_table(spark, data_dir).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assignments = sharding.assign_shards_and_slots(doc_metadata, SHARDS)
    return assignments.withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", SHARDS + 1)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics, failed rules, host result and ``kept`` flag."""
    base_rules = lit(["too_short", "repetitive"])
    return quality_rules.evaluate_documents(read_table(spark, data_dir)).select(
        "document.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        concat_ws(",", "failed_rules").alias("failed_rules"),
        "host_failure_rate",
        "host_rejected",
    )


def _tokenize_and_pack(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return packing.pack_documents(docs, tokenizer_file, by_word=True)


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each training sequence's token ids, with the length and document of each chunk."""
    return packing.assemble_sequences(_tokenize_and_pack(docs, tokenizer_dir))


def packing_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Report each document chunk's token id checksum and position in its training sequence."""
    packed = _tokenize_and_pack(docs, tokenizer_dir)
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``packing_report`` for all documents."""
    return packing_report(read_table(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the quality model and score each document, holding out a third of labels for evaluation."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    docs = read_table(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    model = quality_classifier.fit_quality_model(docs, labels.filter(~is_held_out))
    return quality_classifier.score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("bad_lines").alias("n_bad_lines"),
    )


def substring_removal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document repeats from earlier ones, and a digest of the rest."""
    words = regexp_extract_all(text_or_empty(), lit(r"\S+"), 0)
    docs = read_table(spark, data_dir).withColumn("n_words", size(words).cast("long"))
    return (
        substring_dedup.remove_repeated_spans(docs)
        .select("doc_id", "n_words", words.alias("kept"))
        .select(
            "doc_id",
            "n_words",
            (col("n_words") - size("kept")).alias("n_removed"),
            sha2(concat_ws(" ", "kept"), 256).alias("kept_sha256"),
        )
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without previously seen lines, and the number of bytes removed."""
    docs = read_table(spark, data_dir).withColumn(
        "n_bytes", octet_length(text_or_empty())
    )
    bytes_removed = (col("n_bytes") - octet_length(text_or_empty())).cast("long")
    deduplicated = line_dedup.remove_repeated_lines(docs)
    return deduplicated.select("doc_id", "text", bytes_removed.alias("n_bytes_removed"))
