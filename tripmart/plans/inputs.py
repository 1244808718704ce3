"""Shared plan inputs: a dataset's zones and facts, staged files and a loaded warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripmart.operators.cleaning import build_trip_facts
from tripmart.operators.dimensions import conform_zone_names
from tripmart.sources.dataset import read_table
from tripmart.sources.scratch import Scratch
from tripmart.sources.trip_files import write_trip_months
from tripmart.warehouse.loading import load_trips
from tripmart.warehouse.store import Warehouse


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's zone lookup, converting missing-value tokens to null."""
    return conform_zone_names(read_table(spark, data_dir, "zone_lookup"))


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build trip facts on the fly from all of the dataset's files, without sampling."""
    return build_trip_facts(
        read_table(spark, data_dir, "raw_trips"), read_zones(spark, data_dir)
    )


def select_source_months(raw_trips: DataFrame) -> DataFrame:
    """Return the distinct ``source_month`` values, one per file."""
    return raw_trips.select("source_month").distinct()


def list_dataset_months(spark: SparkSession, data_dir: str) -> list[date]:
    """Return the months of the dataset's trip files in ascending order."""
    months = select_source_months(read_table(spark, data_dir, "raw_trips")).collect()
    return sorted(row.source_month for row in months)


def stage_source_files(raw_trips: DataFrame) -> str:
    """Write the trips to a scratch directory as monthly source files and return its path."""
    source_dir = Scratch(raw_trips.sparkSession, "trip-files").path
    write_trip_months(raw_trips, source_dir)
    return source_dir


def get_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Return an uninitialised warehouse in a new scratch directory."""
    return Warehouse(spark, Scratch(spark, "warehouse").path)


def create_empty_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with the dataset's zones and no trips."""
    return get_scratch_warehouse(spark).create(read_zones(spark, data_dir))


def create_loaded_warehouse(
    spark: SparkSession, data_dir: str, end_month: date | None = None
) -> Warehouse:
    """Create a scratch warehouse and load all files, or those through ``end_month``, unsampled."""
    warehouse = create_empty_warehouse(spark, data_dir)
    raw_trips = read_table(spark, data_dir, "raw_trips")
    load_trips(
        warehouse,
        raw_trips.filter(col("source_month") <= end_month) if end_month else raw_trips,
    )
    return warehouse
