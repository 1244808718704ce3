"""Data quality checks and audits for a dataset's source files."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.plans.inputs import read_zones
from tripmart.reports import quality
from tripmart.sources.dataset import read_table, read_tables
from tripmart.sources.scratch import Scratch
from tripmart.sources.tables import ParquetTable


def month_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expected monthly files and flag the missing ones."""
    return quality.month_manifest(read_table(spark, data_dir, "raw_trips"))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or null date, zone and address keys that later deliveries would introduce."""
    return quality.find_delivery_key_violations(
        read_tables(spark, data_dir, "raw_trips", "reissued_trips"),
        read_tables(spark, data_dir, "zone_lookup", "zone_updates"),
        read_table(spark, data_dir, "gazetteer"),
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes and codes in incoming trips that are missing from the dimension tables."""
    raw_trips = read_table(spark, data_dir, "raw_trips")
    return quality.find_unknown_foreign_keys(raw_trips, read_zones(spark, data_dir))


def check_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw values that cannot be loaded into the fact table unchanged, by reason."""
    return quality.find_column_type_problems(read_table(spark, data_dir, "raw_trips"))


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows a load rejects, partitioned by reason, and return them for inspection."""
    raw_trips = read_table(spark, data_dir, "raw_trips")
    root = Scratch(spark, "quarantine").path
    quarantine = ParquetTable(
        spark, root, "rejected_trips", raw_trips.schema, "reason string"
    )
    rejected = quality.rejected_trips(raw_trips, read_zones(spark, data_dir))
    quarantine.append(rejected.hint("rebalance"))
    return quarantine.read()


def monthly_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's row counts by load outcome and its number of suspect facts."""
    raw_trips = read_table(spark, data_dir, "raw_trips")
    return quality.monthly_load_audit(raw_trips, read_zones(spark, data_dir))


def stray_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips and revenue dropped by the month filter, by how early or late they arrived."""
    return quality.stray_trip_report(read_table(spark, data_dir, "raw_trips"))


def repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trips, which the fact table would accept because it has no primary key."""
    return quality.find_duplicate_trips(
        read_table(spark, data_dir, "raw_trips")
    ).select(
        "vendorid",
        "lpep_pickup_datetime",
        "lpep_dropoff_datetime",
        "pulocationid",
        "dolocationid",
        "total_amount",
        "copies",
        "files",
        "first_month",
        "last_month",
    )


def match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refunded charges that are still counted as revenue."""
    return quality.match_refunds(read_table(spark, data_dir, "raw_trips"))


def reissue_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that reissued files remove, add or duplicate."""
    return quality.diff_reissued_trips(
        *read_tables(spark, data_dir, "raw_trips", "reissued_trips")
    )


def reconcile_zone_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report zone mismatches between the zone lookup, the shape feed and the trips."""
    tables = read_tables(spark, data_dir, "raw_trips", "zone_lookup", "zone_shapes")
    return quality.reconcile_zone_sources(*tables)
