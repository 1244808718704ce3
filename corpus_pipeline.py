"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory. All stages
except the last preserve the input columns. See each operator's module for how it handles null,
empty and duplicate rows. Every stage accepts an empty DataFrame.
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tripmart.llm.decontamination import drop_contaminated_documents
from tripmart.llm.line_dedup import remove_repeated_lines
from tripmart.llm.near_dedup import drop_near_duplicates
from tripmart.llm.quality_rules import filter_by_quality
from tripmart.llm.queries import (
    packing_report,
    read_table,
    table_path,
    training_sequences,
)
from tripmart.llm.resumable import ResumableOutput
from tripmart.llm.workspace import stored
from tripmart.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail."""
    return filter_by_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first line of each near-duplicate cluster and drop documents this leaves empty.

    Recomputes ``n_chars`` if the column is present.
    """
    deduped_df = remove_repeated_lines(docs, drop_emptied=True)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return drop_contaminated_documents(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 2048-token sequence."""
    return packing_report(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def write_training_data(spark: SparkSession, sf_dir: str, path: str) -> dict[str, int]:
    """Write each cleaning stage's output, then the token ``sequences`` table, under ``path``.

    Tables completed by a previous run are not recomputed. Returns the row count of each table.
    """
    input_paths = [table_path(sf_dir, name) for name in ("documents", "benchmark")]
    output = ResumableOutput(spark, path, input_paths)
    docs = read_table(spark, sf_dir)
    row_counts = {"documents": docs.count()}
    for name, stage in STAGES[:-1]:
        docs = output.table(name, partial(stage, spark, docs, sf_dir))
        row_counts[name] = docs.count()
    row_counts["sequences"] = output.table(
        "sequences", partial(training_sequences, docs)
    ).count()
    return row_counts


def main(argv: list[str] | None = None) -> None:
    parser = ArgumentParser(description="Clean, deduplicate and pack a corpus.")
    parser.add_argument(
        "dataset", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder, or that of an interrupted run to resume"
    )
    args = parser.parse_args(argv)
    for name, row_count in write_training_data(
        build_session(), args.dataset, args.output
    ).items():
        print(f"{name}: {row_count} rows")


if __name__ == "__main__":
    main()
