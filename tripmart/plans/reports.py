"""Revenue, demand and route reports computed from all trip facts in a dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripmart.functions.clock import month_start
from tripmart.operators import routes as route_statistics
from tripmart.operators.cleaning import build_trip_facts
from tripmart.operators.sampling import DEFAULT_DROP_FRACTION, downsample
from tripmart.plans.inputs import create_loaded_warehouse, read_facts, read_zones
from tripmart.reports import demand, revenue, routes
from tripmart.sources.dataset import read_table
from tripmart.sources.layout import repartition_for_write, small_splits
from tripmart.sources.scratch import Scratch
from tripmart.sources.tables import ParquetTable


def revenue_cube_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by pickup year and month, with all subtotals."""
    return revenue.revenue_cube_time(read_facts(spark, data_dir))


def revenue_cube_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by pickup borough and zone name, with all subtotals."""
    return revenue.revenue_cube_place(
        read_facts(spark, data_dir), read_zones(spark, data_dir)
    )


def payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip count and average tip per payment type."""
    return revenue.payment_summary(read_facts(spark, data_dir))


def stored_revenue_by_year_and_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the stored star schema with SQL for trips and revenue by year and pickup borough."""
    return create_loaded_warehouse(spark, data_dir).sql(
        revenue.REVENUE_BY_YEAR_AND_BOROUGH_SQL
    )


def revenue_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down yearly revenue by vendor, rate code, payment type and trip type."""
    return revenue.revenue_by_code(read_facts(spark, data_dir))


def borough_flow_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and revenue between boroughs, with totals per origin and destination."""
    return revenue.borough_flow_cube(
        read_facts(spark, data_dir), read_zones(spark, data_dir)
    )


def top_routes_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by revenue for each year and pickup borough."""
    return revenue.top_routes_per_year(
        read_facts(spark, data_dir), read_zones(spark, data_dir)
    )


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per zone, with growth rates and year-to-date totals."""
    return revenue.monthly_revenue_trend(read_facts(spark, data_dir))


def sampled_revenue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly trips and revenue from a 50% sample of each file."""
    raw = read_table(spark, data_dir, "raw_trips")
    sampled = build_trip_facts(
        downsample(raw, drop=DEFAULT_DROP_FRACTION), read_zones(spark, data_dir)
    )
    return revenue.estimate_revenue_from_sample(raw, sampled, DEFAULT_DROP_FRACTION)


def labelled_trip_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a denormalized trip extract for dashboards, partitioned by month."""
    zones = read_zones(spark, data_dir)
    root = Scratch(spark, "extract").path
    with small_splits(spark):
        raw = repartition_for_write(
            read_table(spark, data_dir, "raw_trips"), "source_month"
        )
        labelled = revenue.labelled_trips(build_trip_facts(raw, zones), zones)
        extract = ParquetTable(
            spark, root, "labelled_trips", labelled.schema, "trip_month date"
        )
        extract.append(
            labelled.withColumn("trip_month", month_start(col("pickup_date")))
        )
    return extract.rows()


def demand_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip counts and averages by pickup zone, weekday and hour."""
    return demand.demand_by_weekday_hour(read_facts(spark, data_dir))


def zone_hourly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly pickups and dropoffs per zone, with a running balance for each day."""
    return demand.zone_hourly_balance(read_facts(spark, data_dir))


def daily_peak_active_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per day."""
    return demand.daily_peak_active_trips(read_facts(spark, data_dir))


def route_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average duration and price per route, as used by the estimator."""
    return route_statistics.compute_route_averages(read_facts(spark, data_dir))


def approx_route_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 90th percentile of duration and price per route."""
    return routes.approx_route_percentiles(read_facts(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct routes per month, per year and overall."""
    return routes.approx_distinct_routes(read_facts(spark, data_dir))


def backtest_route_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the estimator's error for each month, predicting from earlier months only."""
    return routes.backtest_route_estimates(read_facts(spark, data_dir))


def route_outlier_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose duration or price exceeds three times their route's median."""
    return routes.find_route_outliers(read_facts(spark, data_dir))


def chained_route_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path travel time for each zone pair over observed routes."""
    return routes.chained_route_durations(
        read_facts(spark, data_dir), read_zones(spark, data_dir)
    )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's yearly PageRank, weighted by trip count."""
    return routes.zone_flow_rank(
        read_facts(spark, data_dir), read_zones(spark, data_dir)
    )
