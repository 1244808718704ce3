"""Reports on taxi demand by zone and time. All timestamps are wall-clock times."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    hour,
    inline,
    isnotnull,
    lit,
    minute,
    struct,
    when,
)

from tripmart.functions import clock
from tripmart.functions.numbers import money_mean


def demand_by_weekday_hour(facts: DataFrame) -> DataFrame:
    """Compute trip counts, averages and share of zone trips by pickup zone, weekday and hour."""
    hourly_demand = facts.groupBy(
        col("pickup_location_id").alias("zone_id"),
        clock.iso_weekday(col("pickup_date")).alias("weekday"),
        hour("pickup_datetime").alias("pickup_hour"),
    ).agg(
        count("*").alias("trips"),
        avg("trip_duration_minutes").alias("avg_duration"),
        money_mean("total_amount").alias("avg_price"),
        money_mean("tip_amount").alias("avg_tip"),
    )
    zone_trips = F.sum("trips").over(Window.partitionBy("zone_id"))
    return hourly_demand.withColumn("zone_share", col("trips") / zone_trips)


def _explode_trip_events(facts: DataFrame) -> DataFrame:
    """Explode trips into pickup and dropoff events: ``zone_id``, ``moment`` and ``is_pickup``."""

    def build_event(event_type: str) -> Column:
        return struct(
            col(f"{event_type}_location_id").alias("zone_id"),
            col(f"{event_type}_datetime").alias("moment"),
            lit(event_type == "pickup").alias("is_pickup"),
        )

    events = facts.select(inline(array(build_event("pickup"), build_event("dropoff"))))
    return events.filter(isnotnull("moment"))


def _pickup_dropoff_aggs() -> list[Column]:
    is_pickup = col("is_pickup")
    return [
        count_if(is_pickup).alias("pickups"),
        count_if(~is_pickup).alias("dropoffs"),
    ]


def zone_hourly_balance(facts: DataFrame) -> DataFrame:
    """Count hourly pickups and dropoffs per zone, with the running net inflow for each day."""
    hourly_counts = (
        _explode_trip_events(facts)
        .groupBy(
            "zone_id",
            clock.calendar_date(col("moment")).alias("day"),
            hour("moment").alias("hour"),
        )
        .agg(*_pickup_dropoff_aggs())
    )
    running_window = Window.partitionBy("zone_id", "day").orderBy("hour")
    return hourly_counts.select(
        "zone_id",
        clock.hour_start(col("day"), col("hour")).alias("hour_start"),
        "pickups",
        "dropoffs",
        F.sum(col("dropoffs") - col("pickups"))
        .over(running_window)
        .alias("running_balance"),
    )


def daily_peak_active_trips(facts: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent trips for each day on which a trip starts.

    A trip is active from pickup (inclusive) to dropoff (exclusive). The running count is
    aggregated hierarchically: timestamps within a minute, minutes within a day, then days. No task
    sorts more than one minute's distinct timestamps, regardless of daily trip volume.
    """
    event_time = col("moment")
    event_spans = (
        _explode_trip_events(
            facts.filter(col("dropoff_datetime") > col("pickup_datetime"))
        )
        .groupBy("moment")
        .agg(*_pickup_dropoff_aggs())
        .select(
            clock.calendar_date(event_time).alias("day"),
            (hour(event_time) * 60 + minute(event_time)).alias("minute"),
            event_time.alias("start"),
            "pickups",
            (col("pickups") - col("dropoffs")).alias("change"),
            (col("pickups") - col("dropoffs")).alias("peak"),
            event_time.alias("peak_at"),
        )
    )
    daily_spans = _merge_time_spans(
        _merge_time_spans(event_spans, "day", "minute"), "day"
    )

    midnight = col("day").cast("timestamp_ntz")
    # This unpartitioned window has only one row per calendar day, regardless of trip volume.
    carryover = F.sum("change").over(Window.orderBy("day")) - col("change")
    peaks_at_midnight = (col("start") > midnight) & (col("peak") <= 0)
    return daily_spans.select(
        col("day").alias("trip_date"),
        col("pickups").alias("trips_started"),
        (carryover + when(peaks_at_midnight, 0).otherwise(col("peak"))).alias(
            "peak_active"
        ),
        when(peaks_at_midnight, midnight).otherwise(col("peak_at")).alias("peak_at"),
    ).filter(col("trips_started") > 0)


def _merge_time_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge consecutive time spans into one span per group of ``keys``.

    Each span holds its first timestamp (``start``), its net ``change`` in active trips, and its
    ``peak`` active count relative to the count before the span.
    """
    running_window = Window.partitionBy(*keys).orderBy("start")
    prior_change = F.sum("change").over(running_window) - col("change")
    adjusted_spans = spans.withColumn("peak", prior_change + col("peak"))
    is_peak = col("peak") == F.max("peak").over(Window.partitionBy(*keys))
    return (
        adjusted_spans.withColumn("peak_at", when(is_peak, col("peak_at")))
        .groupBy(*keys)
        .agg(
            F.min("start").alias("start"),
            F.sum("pickups").alias("pickups"),
            F.sum("change").alias("change"),
            F.max("peak").alias("peak"),
            F.min("peak_at").alias("peak_at"),
        )
    )
