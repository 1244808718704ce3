"""Replay a dataset's trips and requests through the streaming jobs, restarting between batches."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, pmod, unix_date, xxhash64

from tripmart.estimator.addresses import store_address_zones
from tripmart.functions.clock import calendar_month_diff
from tripmart.functions.numbers import money_sum
from tripmart.plans.inputs import (
    list_dataset_months,
    create_empty_warehouse,
    read_facts,
    read_zones,
)
from tripmart.sources.dataset import read_table, read_tables
from tripmart.sources.scratch import Scratch
from tripmart.streaming import aggregates, estimates
from tripmart.streaming.loading import start_trip_load
from tripmart.streaming.replay import replay_in_waves
from tripmart.streaming.runner import MAX_FILES_PER_BATCH
from tripmart.warehouse.summaries import RouteHistory

_NUM_BATCHES = 3


def _scattered_batch_id(column: str) -> Column:
    """Assign replay batches by hashing ``column``, so each draws rows from across the table."""
    return pmod(xxhash64(column), lit(_NUM_BATCHES))


def _chronological_batch_id(raw: DataFrame) -> Column:
    """Assign replay batches in month order; a boundary month is split between two batches."""
    first_month, last_month = raw.agg(
        F.min("source_month"), F.max("source_month")
    ).first()
    start = lit(first_month).cast("date")
    end = lit(last_month).cast("date")
    month_fraction = pmod(xxhash64("lpep_pickup_datetime"), lit(1000)) / 1000
    month_offset = calendar_month_diff(start, col("source_month")) + month_fraction
    return floor(month_offset * _NUM_BATCHES / (calendar_month_diff(start, end) + 1.5))


def stream_load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream files into a warehouse newest first; return fact counts and revenue per date pair."""
    raw = read_table(spark, data_dir, "raw_trips")
    warehouse = create_empty_warehouse(spark, data_dir)
    replay_in_waves(
        raw,
        -_chronological_batch_id(raw),
        partial(start_trip_load, warehouse=warehouse),
    )
    totals = (
        warehouse.trip_fact.rows()
        .groupBy("datetime_id")
        .agg(count("*").alias("facts"), money_sum("total_amount").alias("revenue"))
    )
    datetime_ids = warehouse.datetime_dim.rows().select("datetime_id")
    return datetime_ids.join(totals, "datetime_id", "left").fillna(0)


def stream_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all trips and return the final streaming cube of trips, revenue and tips."""
    raw = read_table(spark, data_dir, "raw_trips")
    root = Scratch(spark, "live").path
    job = partial(
        aggregates.start_revenue_cube, zones=read_zones(spark, data_dir), root=root
    )
    replay_in_waves(raw, _scattered_batch_id("lpep_pickup_datetime"), job)
    return aggregates.revenue_cube_table(spark, root).rows()


def stream_route_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all trips and return the final streaming route averages."""
    raw = read_table(spark, data_dir, "raw_trips")
    root = Scratch(spark, "live").path
    job = partial(
        aggregates.start_route_averages, zones=read_zones(spark, data_dir), root=root
    )
    replay_in_waves(raw, _scattered_batch_id("lpep_pickup_datetime"), job)
    return aggregates.route_averages_table(spark, root).rows()


def stream_zone_daily_demand(
    spark: SparkSession, data_dir: str, max_files_per_batch: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Replay all files in month order and return trips and revenue per zone and day."""
    raw = read_table(spark, data_dir, "raw_trips")
    root = Scratch(spark, "live").path
    job = partial(
        aggregates.start_zone_daily_demand, zones=read_zones(spark, data_dir), root=root
    )
    month = unix_date("source_month")
    replay_in_waves(raw, _chronological_batch_id(raw), job, month, max_files_per_batch)
    return aggregates.daily_demand_table(spark, root).rows()


def stream_estimate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all trip requests and return the stored estimates."""
    requests, gazetteer, shapes = read_tables(
        spark, data_dir, "trip_requests", "gazetteer", "zone_shapes"
    )
    root = Scratch(spark, "estimator")
    history = RouteHistory(spark, root / "route_history")
    history.merge(read_facts(spark, data_dir), list_dataset_months(spark, data_dir))
    job = partial(
        estimates.start_request_estimates,
        address_zones=store_address_zones(gazetteer, shapes, root.path).read(),
        route_averages=history.averages(),
        root=root.path,
    )
    replay_in_waves(requests, _scattered_batch_id("request_id"), job)
    return estimates.request_estimates_table(spark, root.path).rows()
