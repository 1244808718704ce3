"""Synthetic corpus builders and pure-Python reference implementations for operator tests."""

import hashlib
import re
from collections.abc import Callable, Sequence
from itertools import combinations
from random import Random
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tripmart.session import create_local_df

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "document edit row node words host count bucket start end spans set kept rank range a.b"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "\n\n",
    "x",
    "naïve İK 😀 ΣΟΦΟΣ\x00\x1f end",
]


def make_df(
    spark, rows: Sequence[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a DataFrame with ``CONFLICTING_COLUMNS`` added, coalesced to three partitions."""
    extra_columns = [lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return create_local_df(spark, rows, schema).select("*", *extra_columns).coalesce(3)


def check_passthrough_and_collect(
    result_df: DataFrame, source_df: DataFrame
) -> list[tuple]:
    """Assert that the schema and passthrough columns are unchanged; return (doc_id, text) rows."""
    assert result_df.dtypes == source_df.dtypes
    rows = result_df.collect()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return [(row.doc_id, row.text) for row in rows]


def words(count: int, seed: int, vocabulary: int = 50_000) -> list[str]:
    rng = Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(count))
    return [
        "".join(ascii_lowercase[int(digit)] for digit in str(word_id))
        for word_id in word_ids
    ]


def make_text(num_words: int, seed: int) -> str:
    return " ".join(words(num_words, seed))


def altered(text: str, num_edits: int, seed: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for i in Random(seed).sample(range(len(tokens)), num_edits):
        tokens[i] = f"other{seed}x{i}"
    return " ".join(tokens)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def windows(items: Sequence, size: int) -> list[tuple]:
    return [tuple(items[i : i + size]) for i in range(len(items) - size + 1)]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def brute_force_components(nodes: Sequence, has_edge: Callable[..., bool]) -> dict:
    """Map each node to the smallest node in its connected component by checking all pairs."""
    components = {node: {node} for node in nodes}
    for left, right in combinations(components, 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def write_tables(output_dir, **tables: DataFrame) -> str:
    """Write each table as Parquet under ``output_dir`` and return the directory path."""
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def sample_documents(spark, data_dir: str) -> list[tuple]:
    df = spark.read.parquet(f"{data_dir}/documents.parquet")
    return [tuple(row) for row in df.select("doc_id", "text").collect()]


def with_doc_ids(texts: Sequence, start_id: int = 0) -> list[tuple]:
    return list(enumerate(texts, start_id))


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))
