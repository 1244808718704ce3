"""Reporting and repair plans for a dataset's exported star schema."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc, lit

from tripmart.reports import revenue
from tripmart.sources.dataset import read_export
from tripmart.sources.scratch import Scratch
from tripmart.warehouse import repair


def stored_warehouse_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both revenue cubes and the payment summary, computed from the exported star schema."""
    tables = read_export(spark, data_dir)
    reports = [
        build_report(tables).withColumn("report", lit(name))
        for name, build_report in revenue.STORED_REPORTS.items()
    ]
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), reports)
    keys = ["trip_year", "trip_month", "pickup_borough", "pickup_zone", "payment_type"]
    measures = ["total_transaction_amount", "num_trips", "avg_tip_amount"]
    cube_sort_cols = [*map(asc_nulls_last, keys), "grouping_level"]
    return (
        combined.fillna(0, "grouping_level")
        .select("report", "grouping_level", *keys, *measures)
        .orderBy(desc("report"), desc("num_trips"), *cube_sort_cols)
    )


def verify_warehouse_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values that violate any of the export's six primary keys or six foreign keys."""
    return repair.audit_keys(read_export(spark, data_dir))


def repair_warehouse_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair keys in a copy of the export and return the added, recoded or quarantined rows."""
    return repair.repair_keys(
        read_export(spark, data_dir), Scratch(spark, "repaired").path
    )
