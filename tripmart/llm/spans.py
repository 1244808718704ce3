"""Half-open ``[start, end)`` intervals within documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    struct,
)


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent intervals into a sorted ``spans`` array per ``document``."""
    doc_window = Window.partitionBy("document").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("number", count_if("opens").over(doc_window))
        .groupBy("document", "number")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("document")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )
