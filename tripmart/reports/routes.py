"""Route reports: distributions, outliers and graph analysis."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    try_multiply,
    when,
    xxhash64,
    zeroifnull,
)

from tripmart.functions.clock import duration_micros
from tripmart.operators import graphs
from tripmart.operators.cubes import cube
from tripmart.operators.dimensions import build_zone_pairs
from tripmart.operators.joins import Lookup
from tripmart.operators.medians import compute_exact_medians
from tripmart.operators.routes import (
    ROUTE_KEY,
    TOTALS_COLUMNS,
    average_columns,
    compute_route_totals,
    with_route,
)
from tripmart.sources.scratch import checkpoint, stored

_MICROS_PER_MINUTE = 60_000_000
# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_DISTINCT_SKETCH_BITS = 14


def approx_route_percentiles(facts: DataFrame, accuracy: int = 500) -> DataFrame:
    """Estimate the median and 90th percentile of duration and price per route.

    Each result is an observed value for the route, with a rank error of at most ``1 / accuracy``.
    The sketches are small and merge before the shuffle, so high-volume routes do not cause skew.
    """
    route_stats = (
        with_route(facts)
        .groupBy(*ROUTE_KEY)
        .agg(
            count("*").alias("trips"),
            percentile_approx("trip_duration_minutes", [0.5, 0.9], accuracy).alias(
                "duration"
            ),
            percentile_approx("total_amount", [0.5, 0.9], accuracy).alias("price"),
        )
    )
    percentiles = [
        col(measure)[index].alias(f"{measure}_{label}")
        for measure in ("duration", "price")
        for index, label in enumerate(("p50", "p90"))
    ]
    return route_stats.select(*ROUTE_KEY, "trips", *percentiles)


def approx_distinct_routes(facts: DataFrame) -> DataFrame:
    """Estimate the number of distinct directed routes per month, with all subtotals.

    One HyperLogLog sketch is built per month, and the subtotals are unions of those sketches.
    """
    route_hash = xxhash64("pickup_location_id", "dropoff_location_id")
    monthly_sketches = facts.groupBy(
        col("pickup_year").alias("trip_year"), col("pickup_month").alias("trip_month")
    ).agg(
        count("*").alias("trips"),
        hll_sketch_agg(route_hash, _DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    return cube(
        monthly_sketches,
        ["trip_year", "trip_month"],
        trips=zeroifnull(F.sum("trips")),
        approx_routes=hll_sketch_estimate(hll_union_agg("sketch", True)),
    )


def backtest_route_estimates(facts: DataFrame) -> DataFrame:
    """Compute monthly mean absolute error, predicting with route averages from all prior months."""
    history_window = (
        Window.partitionBy(*ROUTE_KEY)
        .orderBy("source_month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    keys = [*ROUTE_KEY, "source_month"]
    predictions = (
        compute_route_totals(facts, "source_month")
        .select(
            *keys,
            *[F.sum(name).over(history_window).alias(name) for name in TOTALS_COLUMNS],
        )
        .select(*keys, *average_columns())
    )
    trips_with_predictions = Lookup.measured(predictions).join(with_route(facts), keys)
    errors = trips_with_predictions.select(
        "source_month",
        F.abs(col("trip_duration_minutes") - col("avg_duration")).alias("duration"),
        F.abs(col("total_amount") - col("avg_price")).alias("price"),
    )
    return errors.groupBy("source_month").agg(
        count("*").alias("trips"),
        count("duration").alias("duration_scored"),
        avg("duration").alias("duration_mae"),
        count("price").alias("price_scored"),
        avg("price").alias("price_mae"),
    )


def find_route_outliers(
    facts: DataFrame, factor: int = 3, min_samples: int = 5
) -> DataFrame:
    """Find trips whose duration or price exceeds ``factor`` times their route's exact median.

    A median is used only if it is positive and based on at least ``min_samples`` values.
    Comparisons use integer microseconds and cents to avoid rounding errors at the threshold.
    """
    measures = ["micros", "cents"]
    trips = with_route(facts).withColumns(
        {
            "micros": duration_micros(col("pickup_datetime"), col("dropoff_datetime")),
            "cents": (col("total_amount") * 100).cast("long"),
        }
    )
    output_columns = ["pickup_datetime", "trip_duration_minutes", "total_amount"]
    trips = stored(trips.select(*ROUTE_KEY, *output_columns, *measures), "route-values")
    values = trips.select(
        *ROUTE_KEY, posexplode(array(*measures)).alias("measure", "value")
    )
    median_aggs = [
        F.max(when(col("measure") == index, col("twice_median"))).alias(f"twice_{name}")
        for index, name in enumerate(measures)
    ]
    medians = (
        compute_exact_medians(values, [*ROUTE_KEY, "measure"], "value")
        .filter(col("values") >= min_samples)
        .groupBy(*ROUTE_KEY)
        .agg(*median_aggs)
    )

    def is_outlier(name: str) -> Column:
        twice_median = col(f"twice_{name}")
        return (twice_median > 0) & (
            col(name) * 2 > try_multiply(twice_median, lit(factor))
        )

    return (
        Lookup.measured(medians)
        .join(trips, ROUTE_KEY, "inner")
        .filter(is_outlier("micros") | is_outlier("cents"))
        .select(
            *ROUTE_KEY,
            "pickup_datetime",
            col("trip_duration_minutes").alias("duration_minutes"),
            "total_amount",
            (col("twice_micros") / (2 * _MICROS_PER_MINUTE)).alias("median_duration"),
            (col("twice_cents") / 200).alias("median_price"),
        )
    )


def chained_route_durations(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the average direct duration and the shortest-path duration for each zone pair."""
    interzone_trips = with_route(facts).filter(
        (col("trip_duration_minutes") > 0) & (col("zone_a") != col("zone_b"))
    )
    direct_durations = checkpoint(
        interzone_trips.groupBy(*ROUTE_KEY).agg(
            avg("trip_duration_minutes").alias("direct_minutes")
        )
    )
    shortest_paths = graphs.compute_shortest_paths(
        direct_durations.toDF("a", "b", "length")
    )
    return (
        build_zone_pairs(zones)
        .select("pickup_location_id", "dropoff_location_id")
        .toDF(*ROUTE_KEY)
        .filter(col("zone_a") < col("zone_b"))
        .join(direct_durations, ROUTE_KEY, "left")
        .join(shortest_paths.toDF(*ROUTE_KEY, "chained_minutes"), ROUTE_KEY, "left")
    )


def zone_flow_rank(
    facts: DataFrame,
    zones: DataFrame,
    damping: float = 0.85,
    max_nodes_per_task: int = graphs.MAX_NODES_PER_TASK,
) -> DataFrame:
    """Compute each zone's yearly PageRank, with edges weighted by trip count.

    The random walk follows an outgoing trip with probability ``damping``. Otherwise, it teleports
    to a random zone. It always teleports from zones without pickups (dangling nodes).
    """
    edges = checkpoint(
        facts.groupBy("pickup_year", "pickup_location_id", "dropoff_location_id")
        .count()
        .toDF("graph", "source", "target", "weight")
    )
    years = sorted(row.graph for row in edges.select("graph").distinct().collect())
    keys = ["trip_year", "zone_id"]
    zone_years = zones.select(
        explode(lit(years).cast("array<int>")), "locationid"
    ).toDF(*keys)
    arrivals = (
        edges.groupBy("graph", "target").agg(F.sum("weight")).toDF(*keys, "arrivals")
    )
    expected_visits = graphs.compute_expected_visits(
        edges, damping, max_nodes_per_task
    ).toDF(*keys, "visits")
    visits = coalesce("visits", lit(1.0))
    return (
        zone_years.join(arrivals, keys, "left")
        .join(expected_visits, keys, "left")
        .select(
            *keys,
            zeroifnull("arrivals").alias("arrivals"),
            (visits / F.sum(visits).over(Window.partitionBy("trip_year"))).alias(
                "score"
            ),
        )
    )
