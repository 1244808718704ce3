"""Find a column's frequent values (heavy hitters) without shuffling all its distinct values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when, xxhash64

from tripmart.session import get_shuffle_parallelism


def build_frequent_key_predicate(
    df: DataFrame, keys: list[str], support: float
) -> Column:
    """Build a predicate matching every key whose relative frequency exceeds ``support``.

    The predicate comes from a single-pass sketch of key hashes. It matches at most ``1 / support``
    hashes and may include false positives. Null is treated as a regular key.
    """
    hashed = df.select(xxhash64(*keys).alias("key_hash"))
    # Limit the partition count: each task produces a sketch, and a single task merges them all.
    sketch = hashed.coalesce(get_shuffle_parallelism(df.sparkSession)).freqItems(
        ["key_hash"], support
    )
    hash_literals = ", ".join(f"{value}L" for value in sketch.first()[0])
    quoted_keys = ", ".join(f"`{name}`" for name in keys)
    # Parsing one SQL expression is much cheaper than building thousands of literal columns.
    return (
        expr(f"xxhash64({quoted_keys}) IN ({hash_literals})")
        if hash_literals
        else lit(False)
    )


def find_frequent_values(df: DataFrame, column: str, support: float) -> DataFrame:
    """Return values with a relative frequency of at least ``support``, and their count (``uses``).

    Nulls are ignored. A sketch finds the candidates, and a second pass counts them exactly with
    all other values in a single group. At most ``2 / support + 1`` groups are shuffled.
    """
    non_null = df.select(column).dropna()
    candidate = when(
        build_frequent_key_predicate(non_null, [column], support / 2), col(column)
    )
    counts = non_null.groupBy(candidate.alias(column)).agg(count("*").alias("uses"))
    with_total = counts.withColumn("total", F.sum("uses").over(Window.partitionBy()))
    is_frequent = col(column).isNotNull() & (col("uses") / col("total") >= support)
    return with_total.filter(is_frequent).drop("total")
