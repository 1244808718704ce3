"""Route statistics. A route is an unordered pair of zones, so both directions are combined."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnotnull, least, lit, when

from tripmart.functions.keys import route_key
from tripmart.functions.numbers import money_sum, ratio

ROUTE_KEY = ["zone_a", "zone_b"]

# Store sums and counts rather than means so that totals can be merged across batches.
TOTALS_SCHEMA = (
    "trips bigint, duration_sum double, duration_count bigint, "
    "price_sum decimal(28,2), price_count bigint"
)
TOTALS_COLUMNS = ["trips", "duration_sum", "duration_count", "price_sum", "price_count"]


def with_route(
    df: DataFrame,
    pickup_col: str = "pickup_location_id",
    dropoff_col: str = "dropoff_location_id",
) -> DataFrame:
    """Add ``zone_a`` (lower id) and ``zone_b`` (higher id); both are null if either id is null."""
    has_both_zones = isnotnull(pickup_col) & isnotnull(dropoff_col)
    return df.withColumns(
        {
            "zone_a": when(has_both_zones, least(pickup_col, dropoff_col)),
            "zone_b": when(has_both_zones, greatest(pickup_col, dropoff_col)),
        }
    )


def trip_total_aggs() -> list[Column]:
    """Return the aggregate expressions that compute ``TOTALS_COLUMNS`` from trip facts."""
    return [
        count("*").alias("trips"),
        F.sum("trip_duration_minutes").alias("duration_sum"),
        count("trip_duration_minutes").alias("duration_count"),
        money_sum("total_amount").alias("price_sum"),
        count("total_amount").alias("price_count"),
    ]


def merged_total_aggs() -> list[Column]:
    """Return the aggregate expressions that merge partial totals in ``TOTALS_COLUMNS``."""
    return [
        (money_sum if name == "price_sum" else F.sum)(name).alias(name)
        for name in TOTALS_COLUMNS
    ]


def average_columns() -> list[Column]:
    """Derive ``avg_duration`` (minutes) and ``avg_price`` from totals; null for a zero count."""
    return [
        ratio(col(f"{measure}_sum"), col(f"{measure}_count")).alias(f"avg_{measure}")
        for measure in ("duration", "price")
    ]


def compute_route_totals(facts: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute ``TOTALS_COLUMNS`` grouped by route and any additional ``group_cols``."""
    return with_route(facts).groupBy(*ROUTE_KEY, *group_cols).agg(*trip_total_aggs())


def compute_route_averages(facts: DataFrame) -> DataFrame:
    """Compute the trip count, mean duration and mean total price for each route."""
    return compute_route_totals(facts).select(*ROUTE_KEY, "trips", *average_columns())


def filter_route(df: DataFrame, zone_a: int, zone_b: int) -> DataFrame:
    """Filter ``location_id`` to one route, in either direction. Supports predicate pushdown."""
    a, b = lit(zone_a), lit(zone_b)
    return df.filter(col("location_id").isin(route_key(a, b), route_key(b, a)))
