"""Plans that load a dataset's zones and monthly files into a warehouse."""

from dataclasses import astuple
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tripmart.operators import cleaning
from tripmart.operators.dimensions import build_datetime_dimension
from tripmart.operators.integrity import require_primary_key
from tripmart.operators.sampling import DEFAULT_DROP_FRACTION, DEFAULT_SEED, downsample
from tripmart.plans import inputs
from tripmart.schemas import DATETIME_DIM, TRIP_FACT
from tripmart.session import create_local_df
from tripmart.sources.dataset import read_table
from tripmart.sources.scratch import Scratch, checkpoint
from tripmart.sources.tables import ParquetTable
from tripmart.sources.trip_files import file_name
from tripmart.sources.zone_list import scan_zone_lookup, write_zone_csv
from tripmart.warehouse import loading
from tripmart.warehouse.batch import TripBatch
from tripmart.warehouse.loading import FIRST_MONTH, LAST_BACKFILL_MONTH
from tripmart.warehouse.store import MONTHLY_FILE, Warehouse


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid trips with conformed codes, calendar fields and keys, without loading them."""
    raw_trips = read_table(spark, data_dir, "raw_trips")
    return cleaning.clean_trips(raw_trips).select(*cleaning.CLEAN_COLUMNS)


def downsample_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded 50% random sample of each monthly file."""
    return downsample(read_table(spark, data_dir, "raw_trips"))


def load_location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the location (route) dimension, staging the zone lookup as CSV."""
    csv_path = Scratch(spark, "zone-list") / "zones.csv"
    write_zone_csv(read_table(spark, data_dir, "zone_lookup"), csv_path)
    warehouse = inputs.get_scratch_warehouse(spark)
    warehouse.write_zones(scan_zone_lookup(spark, csv_path))
    return warehouse.location_dim.rows()


def load_datetime_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the date dimension: each pair of pickup and dropoff dates in the facts."""
    root = Scratch(spark, "dates").path
    table = ParquetTable(spark, root, DATETIME_DIM.name, DATETIME_DIM.schema)
    date_pairs = checkpoint(
        build_datetime_dimension(inputs.read_facts(spark, data_dir))
    )
    require_primary_key(date_pairs, DATETIME_DIM.key, table.name)
    table.overwrite(date_pairs)
    return table.rows()


def backfill_warehouse(
    spark: SparkSession,
    data_dir: str,
    start_month: date = FIRST_MONTH,
    end_month: date = LAST_BACKFILL_MONTH,
) -> DataFrame:
    """Run an unsampled backfill from monthly files and return the loaded facts."""
    raw_trips = read_table(spark, data_dir, "raw_trips").filter(
        col("source_month").between(start_month, end_month)
    )
    warehouse = inputs.get_scratch_warehouse(spark)
    zones = inputs.read_zones(spark, data_dir)
    loading.backfill(
        warehouse,
        inputs.stage_source_files(raw_trips),
        zones,
        start_month,
        end_month,
        drop=0,
    )
    return warehouse.trip_fact.rows()


def backfill_half_sample(
    spark: SparkSession,
    data_dir: str,
    start_month: date = FIRST_MONTH,
    end_month: date = LAST_BACKFILL_MONTH,
    drop: float = DEFAULT_DROP_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run a sampled backfill and count the rows read, sampled, rejected and loaded per file."""
    raw_trips = read_table(spark, data_dir, "raw_trips").filter(
        col("source_month").between(start_month, end_month)
    )
    warehouse = inputs.get_scratch_warehouse(spark)
    zones = inputs.read_zones(spark, data_dir)
    reports = loading.backfill(
        warehouse,
        inputs.stage_source_files(raw_trips),
        zones,
        start_month,
        end_month,
        drop,
        seed,
    )
    sample_counts = create_local_df(
        spark,
        [(report.month, report.rows, report.rejected) for report in reports],
        "source_month date, rows_sampled bigint, rows_rejected bigint",
    )
    source_counts = raw_trips.groupBy("source_month").agg(count("*").alias("rows_read"))
    monthly_counts = source_counts.join(sample_counts, "source_month", "left").fillna(0)
    facts_loaded = col("facts").alias("facts_loaded")
    return warehouse.month_totals(monthly_counts).select(
        *monthly_counts.columns, facts_loaded, "revenue"
    )


def latest_loaded_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fully loaded warehouse's latest month and the next month and file to load."""
    warehouse = inputs.create_loaded_warehouse(spark, data_dir)
    latest_month = warehouse.latest_month()
    next_month = loading.get_next_month_to_load(warehouse)
    schema = "latest_month date, next_month date, next_file string"
    return create_local_df(
        spark, [(latest_month, next_month, file_name(next_month))], schema
    )


def load_next_month(
    spark: SparkSession, data_dir: str, loaded_through: date = date(2024, 1, 1)
) -> DataFrame:
    """Run one incremental monthly load after ``loaded_through`` and return the new facts."""
    warehouse = inputs.create_loaded_warehouse(spark, data_dir, loaded_through)
    run = loading.load_next_month(
        warehouse, _stage_pending_files(warehouse, data_dir), drop=0
    )
    new_facts = warehouse.trip_fact.read([(run.month.isoformat(), MONTHLY_FILE)])
    return new_facts.select(*TRIP_FACT.names)


def catch_up_months(
    spark: SparkSession, data_dir: str, loaded_through: date = LAST_BACKFILL_MONTH
) -> DataFrame:
    """Run monthly loads until a backfilled warehouse is up to date and return the run log."""
    warehouse = inputs.create_loaded_warehouse(spark, data_dir, loaded_through)
    total_facts = warehouse.trip_fact.read().count()
    log_entries = []
    for run in loading.catch_up(
        warehouse, _stage_pending_files(warehouse, data_dir), drop=0
    ):
        total_facts += run.facts
        log_entries.append((len(log_entries) + 1, *astuple(run), total_facts))
    return create_local_df(
        spark,
        log_entries,
        "run_no int, target_month date, outcome string, facts_added bigint, "
        "date_pairs_added bigint, facts_total bigint",
    )


def _stage_pending_files(warehouse: Warehouse, data_dir: str) -> str:
    """Stage the dataset's files after the warehouse's latest month and return their directory."""
    raw_trips = read_table(warehouse.spark, data_dir, "raw_trips")
    is_pending = col("source_month") >= loading.get_next_month_to_load(warehouse)
    return inputs.stage_source_files(raw_trips.filter(is_pending))


def resume_interrupted_backfill(
    spark: SparkSession, data_dir: str, interrupted_month: date = date(2019, 7, 1)
) -> DataFrame:
    """Simulate a backfill failure between a month's two writes, resume, and return month totals."""
    raw_trips = read_table(spark, data_dir, "raw_trips")
    warehouse = inputs.create_empty_warehouse(spark, data_dir)
    first_batch = TripBatch.prepare(
        warehouse, raw_trips.filter(col("source_month") <= interrupted_month)
    )
    first_batch.write_rows()
    first_batch.only(
        {report.month for report in first_batch.reports} - {interrupted_month}
    ).write_dates()

    loading.load_incomplete_months(warehouse, raw_trips)
    warehouse.verify()
    return warehouse.month_totals(inputs.select_source_months(raw_trips))


def load_months_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load with strict constraints and report each file's status, violations and row counts."""
    warehouse = inputs.create_empty_warehouse(spark, data_dir)
    reports = loading.load_trips_strict(
        warehouse, read_table(spark, data_dir, "raw_trips")
    )
    load_results = create_local_df(
        spark,
        [
            (
                report.month,
                report.facts + report.quarantined,
                report.quarantined,
                report.unfit_rows,
                "refused" if loading.violates_constraints(report) else "loaded",
            )
            for report in reports
        ],
        "source_month date, clean_rows bigint, key_violations bigint, type_violations bigint, "
        "status string",
    )
    facts_stored = col("facts").alias("facts_stored")
    return warehouse.month_totals(load_results).select(
        *load_results.columns, facts_stored
    )
