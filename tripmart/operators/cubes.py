"""Cube aggregations with all subtotals and a grand total."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, grouping_id, lit


def cube(df: DataFrame, keys: list[str], **measures: Column) -> DataFrame:
    """Aggregate over all grouping sets of ``keys``, identified by ``grouping_level``.

    With two keys, level 0 groups by both, 1 by the first, 2 by the second and 3 by neither; a
    rolled-up key is null. A cube replicates each row once per level, so pre-aggregate the input.
    Unlike standard SQL, Spark omits the grand total for an empty input. A placeholder row of
    nulls guarantees it is present, so ``measures`` must ignore nulls.
    """
    placeholder = df.sparkSession.range(0, 1, 1, 1).select(lit(False).alias("_real"))
    padded = df.withColumn("_real", lit(True)).unionByName(placeholder, True)
    totals = padded.cube(*keys).agg(
        grouping_id().cast("int").alias("grouping_level"),
        *[measure.alias(name) for name, measure in measures.items()],
        F.max("_real").alias("_real"),
    )
    is_grand_total = col("grouping_level") == 2 ** len(keys) - 1
    return totals.filter(col("_real") | is_grand_total).drop("_real")


def sort_cube(totals: DataFrame, keys: list[str]) -> DataFrame:
    """Sort by the keys in ascending order, with each subtotal after its detail rows."""
    return totals.orderBy(*[asc_nulls_last(key) for key in keys], "grouping_level")
