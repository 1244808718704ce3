"""Exact medians for groups of any size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    isnotnull,
    log2,
    shiftright,
    signum,
    when,
)

from tripmart.operators.joins import Lookup

_BUCKETS_PER_DOUBLING = 32


def _bucket(value: Column) -> Column:
    """Return an order-preserving log bucket about 2% wide; roughly 4,000 cover all bigints."""
    magnitude = log2(F.abs(value.cast("double")) + 1) * _BUCKETS_PER_DOUBLING
    return (signum(value) * ceil(magnitude)).cast("int")


def _contains_rank(rank: str) -> Column:
    """True if the given rank column falls in the interval ``(before, before + size]``."""
    return (col("before") < col(rank)) & (col(rank) <= col("before") + col("size"))


def compute_exact_medians(df: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Compute the non-null count (``values``) and ``twice_median`` of a bigint column per group.

    ``twice_median`` is the sum of the two middle values, so it remains an integer. The grouping
    keys must not be null.

    Spark's ``percentile`` collects all values of a group in one task. Instead, a first pass builds
    a histogram to locate the median buckets, and a second pass counts the occurrences of each
    value in only those buckets. Both passes use partial aggregation before the shuffle.
    """
    non_null = df.filter(isnotnull(column))
    bucketed = non_null.select(*keys, column, _bucket(col(column)).alias("bucket"))
    window = Window.partitionBy(*keys)

    histogram = bucketed.groupBy(*keys, "bucket").agg(count("*").alias("size"))
    median_buckets = (
        histogram.withColumns(
            {
                "values": F.sum("size").over(window),
                "before": F.sum("size").over(window.orderBy("bucket")) - col("size"),
            }
        )
        .withColumns(
            {
                "lower_rank": shiftright(col("values") + 1, 1),
                "upper_rank": shiftright("values", 1) + 1,
            }
        )
        .filter(_contains_rank("lower_rank") | _contains_rank("upper_rank"))
        .drop("size")
    )

    candidates = Lookup.measured(median_buckets).join(
        bucketed, [*keys, "bucket"], "inner"
    )
    counts = candidates.groupBy(*candidates.columns).agg(count("*").alias("size"))
    preceding_count = F.sum("size").over(window.orderBy(column)) - col("size")
    ranked = counts.withColumn("before", F.min("before").over(window) + preceding_count)
    lower, upper = (
        F.max(when(_contains_rank(rank), col(column)))
        for rank in ("lower_rank", "upper_rank")
    )
    return ranked.groupBy(*keys, "values").agg((lower + upper).alias("twice_median"))
