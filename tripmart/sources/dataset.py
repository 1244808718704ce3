"""Readers for a dataset: a directory of raw input tables, each stored as ``<table>.parquet``."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tripmart import schemas

EXPORT_PREFIX = "stored_"

TABLES = {
    "raw_trips": schemas.RAW_TRIPS,
    "reissued_trips": schemas.RAW_TRIPS,
    "zone_lookup": schemas.ZONES,
    "zone_updates": schemas.ZONE_UPDATES,
    "zone_shapes": schemas.ZONE_SHAPES,
    "gazetteer": schemas.GAZETTEER,
    "trip_requests": schemas.TRIP_REQUESTS,
    "map_points": schemas.MAP_POINTS,
    "geocoder_replies": schemas.GEOCODER_REPLIES,
    **{
        EXPORT_PREFIX + name: schemas.to_export_schema(schema)
        for name, schema in schemas.STAR_SCHEMAS.items()
    },
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a dataset with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(
        posixpath.join(data_dir, f"{name}.parquet")
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables of a dataset, in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_export(
    spark: SparkSession, export_dir: str, prefix: str = EXPORT_PREFIX
) -> dict[str, DataFrame]:
    """Read the exported star schema tables from ``<prefix><table>.parquet``, keyed by name."""
    return {
        name: spark.read.schema(schemas.to_export_schema(schema)).parquet(
            posixpath.join(export_dir, f"{prefix}{name}.parquet")
        )
        for name, schema in schemas.STAR_SCHEMAS.items()
    }
