"""Streaming aggregations over incoming trips.

Running totals are kept in Spark's state store, and the output tables only receive totals, never
deltas. Writes are therefore idempotent when a micro-batch is replayed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    pmod,
    timestamp_seconds,
    unix_date,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.numbers import money_sum, ratio
from tripmart.operators import routes
from tripmart.operators.cleaning import build_trip_facts
from tripmart.operators.cubes import cube
from tripmart.operators.dimensions import with_zone_names
from tripmart.reports.revenue import trip_revenue_aggs
from tripmart.sources.tables import ParquetTable
from tripmart.streaming import runner

# State size scales with the number of zones, not with trip volume.
_STATE_PARTITIONS = 4
_ROUTE_BUCKETS = 4
_SECONDS_PER_DAY = 86_400


def revenue_cube_table(spark: SparkSession, root: str) -> ParquetTable:
    """Return the output table of ``start_revenue_cube`` under ``root``."""
    schema = (
        "pickup_borough string, payment_type int, grouping_level int, num_trips bigint, "
        "revenue decimal(28,2), avg_tip_amount double"
    )
    return ParquetTable(spark, root, "live_revenue_cube", schema)


def route_averages_table(spark: SparkSession, root: str) -> ParquetTable:
    """Return the output table of ``start_route_averages`` under ``root``."""
    schema = (
        "zone_a bigint, zone_b bigint, trips bigint, last_pickup timestamp_ntz, "
        "avg_duration double, avg_price double"
    )
    return ParquetTable(spark, root, "live_route_averages", schema, "bucket int")


def daily_demand_table(spark: SparkSession, root: str) -> ParquetTable:
    """Return the output table of ``start_zone_daily_demand`` under ``root``."""
    schema = "zone_id bigint, trip_date date, trips bigint, revenue decimal(28,2)"
    return ParquetTable(spark, root, "zone_daily_demand", schema, "trip_year int")


def _upsert_into(table: ParquetTable, keys: list[str]) -> runner.Sink:
    def upsert_batch(updates_df: DataFrame, _: str) -> None:
        updates_df.persist()
        try:
            table.upsert(updates_df, keys)
        finally:
            updates_df.unpersist()

    return upsert_batch


def start_revenue_cube(
    raw: DataFrame,
    progress_dir: str,
    zones: DataFrame,
    root: str,
    every: str | None = None,
) -> StreamingQuery:
    """Stream trip counts, revenue and tips by borough and payment type to ``revenue_cube_table``.

    State is kept only at the finest grain; subtotals are derived from it after each micro-batch.
    """
    group_keys = ["pickup_borough", "payment_type"]
    aggregates_df = (
        with_zone_names(build_trip_facts(raw, zones), zones, ends=("pickup",))
        .groupBy(*group_keys)
        .agg(
            *trip_revenue_aggs(),
            F.sum("tip_amount").alias("tip_sum"),
            count("tip_amount").alias("tips"),
        )
    )
    table = revenue_cube_table(raw.sparkSession, root)

    def write_cube(batch_df: DataFrame, _: str) -> None:
        cube_df = cube(
            batch_df,
            group_keys,
            num_trips=F.sum("trips"),
            revenue=money_sum("revenue"),
            avg_tip_amount=ratio(F.sum("tip_sum"), F.sum("tips")),
        )
        table.overwrite(cube_df.filter(col("num_trips") > 0))

    return runner.start(
        aggregates_df, write_cube, progress_dir, "complete", every, _STATE_PARTITIONS
    )


def start_route_averages(
    raw: DataFrame,
    progress_dir: str,
    zones: DataFrame,
    root: str,
    every: str | None = None,
) -> StreamingQuery:
    """Stream averages to ``route_averages_table``. State is one row per route and never expires."""
    updates_df = (
        routes.with_route(build_trip_facts(raw, zones))
        .groupBy(*routes.ROUTE_KEY)
        .agg(*routes.trip_total_aggs(), F.max("pickup_datetime").alias("last_pickup"))
        .select(*routes.ROUTE_KEY, "trips", "last_pickup", *routes.average_columns())
        .withColumn("bucket", pmod("zone_a", lit(_ROUTE_BUCKETS)).cast("int"))
    )
    sink = _upsert_into(route_averages_table(raw.sparkSession, root), routes.ROUTE_KEY)
    return runner.start(
        updates_df, sink, progress_dir, "update", every, _STATE_PARTITIONS
    )


def start_zone_daily_demand(
    raw: DataFrame,
    progress_dir: str,
    zones: DataFrame,
    root: str,
    every: str | None = None,
) -> StreamingQuery:
    """Stream trip counts and revenue per pickup zone and day to ``daily_demand_table``.

    Files must arrive in month order; a file's rows may arrive in any order across micro-batches.
    The watermark uses the source month rather than meter timestamps, so a bad timestamp cannot
    advance it. A month's state is evicted once a later month has fact rows. Running totals are
    written for open days, so the table is up to date whenever the stream stops. Await the query
    with ``runner.supervise``, which raises if a file arrives after the watermark passed its month.
    """
    file_time = timestamp_seconds(
        unix_date("source_month").cast("long") * _SECONDS_PER_DAY
    )
    updates_df = (
        build_trip_facts(raw, zones)
        .select(
            file_time.alias("file_time"),
            col("pickup_location_id").alias("zone_id"),
            col("pickup_date").alias("trip_date"),
            "total_amount",
        )
        .withWatermark("file_time", "1 day")
        .groupBy("file_time", "zone_id", "trip_date")
        .agg(*trip_revenue_aggs())
        .select(
            "zone_id",
            "trip_date",
            "trips",
            "revenue",
            year("trip_date").alias("trip_year"),
        )
    )
    sink = _upsert_into(
        daily_demand_table(raw.sparkSession, root), ["zone_id", "trip_date"]
    )
    return runner.start(
        updates_df, sink, progress_dir, "update", every, _STATE_PARTITIONS
    )
