"""Read and write the zone shape feed: a JSON array whose order sets precedence when zones overlap.

A JSON array is not splittable, so a single task reads or writes it. This is acceptable
because the zone data does not grow with trip volume.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    lit,
    posexplode,
    struct,
    to_json,
    when,
)

from tripmart.functions.geometry import outer_ring
from tripmart.functions.keys import numeric_id
from tripmart.schemas import SHAPE_RECORD
from tripmart.session import create_local_df

_OPENING, _RECORDS, _CLOSING = range(3)


def write_shape_feed(shapes_df: DataFrame, path: str) -> None:
    """Write shapes as one JSON array in ``feed_pos`` order; ``path`` must not exist yet."""
    first_position = shapes_df.agg(F.min("feed_pos")).scalar()
    separator = when(col("feed_pos") == first_position, "").otherwise(",")
    records_df = shapes_df.select(
        lit(_RECORDS).alias("section"),
        "feed_pos",
        concat(separator, to_json(struct(*SHAPE_RECORD.names))).alias("line"),
    )
    brackets_df = create_local_df(
        shapes_df.sparkSession,
        [(_OPENING, None, "["), (_CLOSING, None, "]")],
        "section int, feed_pos long, line string",
    )
    lines_df = (
        records_df.union(brackets_df)
        .repartition(1)
        .sortWithinPartitions("section", "feed_pos")
    )
    lines_df.select("line").write.text(path)


def scan_zone_shapes(spark: SparkSession, path: str) -> DataFrame:
    """Read the feed, adding each record's zero-based position as ``feed_pos``."""
    feed_df = spark.read.text(path, wholetext=True)
    if len(feed_df.inputFiles()) != 1:
        raise ValueError(f"the shape feed {path} must be exactly one file")
    schema = f"array<{SHAPE_RECORD.simpleString()}>"
    records = from_json("value", schema, {"mode": "FAILFAST"})
    exploded_df = feed_df.select(posexplode(records).alias("position", "record"))
    return exploded_df.select(
        col("position").cast("long").alias("feed_pos"), "record.*"
    )


def extract_zone_outlines(shapes_df: DataFrame) -> DataFrame:
    """Select each shape's numeric ID, name and outer ring, ignoring holes and extra polygons."""
    return shapes_df.select(
        "feed_pos",
        numeric_id(col("location_id")).alias("zone_id"),
        "zone",
        outer_ring(col("the_geom")).alias("outer_ring"),
    )
