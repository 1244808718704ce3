"""Transformations shared by all loads that turn raw rows into typed, keyed trip facts.

A raw row is valid if it has no negative amounts, its pickup is in its file's source month, and
both its zones are known. Rows are not rejected for implausible durations or unrecognised codes.

Building the wide column lists costs hundreds of calls into the JVM, so they are cached.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, isnan, isnull, least, lit, when

from tripmart.functions import clock, numbers
from tripmart.functions.codes import CODES
from tripmart.functions.keys import datetime_key, route_key
from tripmart.functions.text import is_too_long
from tripmart.operators.joins import Lookup
from tripmart.schemas import AMOUNT_COLUMNS, TRIP_ENDS, TRIP_FACT

# Rejection reasons, in order of precedence.
NEGATIVE_AMOUNT = "negative_amount"
NO_PICKUP_TIME = "no_pickup_time"
OUTSIDE_MONTH = "outside_month"
UNKNOWN_ZONE = "unknown_zone"

RAW_ZONE_COLUMNS = ("pulocationid", "dolocationid")

# Source-to-warehouse column mapping; the four code columns are renamed when they are conformed.
_COLUMN_RENAMES = {
    "lpep_pickup_datetime": "pickup_datetime",
    "lpep_dropoff_datetime": "dropoff_datetime",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
}

CLEAN_COLUMNS = (
    "source_month",
    "datetime_id",
    "location_id",
    "vendor_id",
    "payment_type",
    "ratecode_id",
    "trip_type",
    *(
        f"{end}_{suffix}"
        for end in TRIP_ENDS
        for suffix in ("datetime", "date", "year", "month", "time")
    ),
    "trip_duration_minutes",
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    *AMOUNT_COLUMNS,
)


@cache
def has_negative_amount() -> Column:
    """True if any amount is below 0. Null and NaN amounts are not negative. Never null."""
    return coalesce(least(*AMOUNT_COLUMNS) < 0, lit(False))


@cache
def is_in_source_month() -> Column:
    """True if the pickup time falls within the row's ``source_month``. Never null."""
    pickup_month = clock.month_start(col("lpep_pickup_datetime"))
    return coalesce(pickup_month == clock.month_start(col("source_month")), lit(False))


@cache
def has_unfit_value() -> Column:
    """True if the flag, the passenger count or an amount overflows its column type."""
    range_checks = dict.fromkeys(AMOUNT_COLUMNS, numbers.fits_money) | {
        "passenger_count": numbers.fits_int
    }
    has_overflow = is_too_long(col("store_and_fwd_flag"))
    for name, is_in_range in range_checks.items():
        has_overflow |= ~isnan(name) & ~is_in_range(col(name))
    return coalesce(has_overflow, lit(False))


def drop_negative_amounts(raw: DataFrame) -> DataFrame:
    """Drop refunds and other rows with a negative amount."""
    return raw.filter(~has_negative_amount())


def filter_to_source_month(raw: DataFrame) -> DataFrame:
    """Drop rows whose pickup time is null or outside their source month."""
    return raw.filter(is_in_source_month())


def filter_valid_trips(raw: DataFrame) -> DataFrame:
    """Return the raw rows that pass the amount and month checks. Zones are not validated."""
    return filter_to_source_month(drop_negative_amounts(raw))


def filter_known_zones(raw: DataFrame, zones: DataFrame | Lookup) -> DataFrame:
    """Drop rows with a zone id that is null or missing from the zone lookup."""
    zone_lookup, matched = Lookup.of(zones), raw
    for column in RAW_ZONE_COLUMNS:
        zone_ids = zone_lookup.select(col("locationid").alias(column))
        matched = zone_ids.join(matched, [column], "left_semi", same_keys=raw)
    return matched.select(*raw.columns)


def with_rejection_reason(raw: DataFrame, zones: DataFrame | Lookup) -> DataFrame:
    """Add ``reason``: the first validation rule that a row fails, or null if it is valid."""
    zone_lookup, joined = Lookup.of(zones), raw
    for column, end in zip(RAW_ZONE_COLUMNS, TRIP_ENDS, strict=True):
        zone_ids = zone_lookup.select(
            col("locationid").alias(column), lit(True).alias(f"_{end}")
        )
        joined = zone_ids.join(joined, [column], same_keys=raw)
    reason = (
        when(has_negative_amount(), NEGATIVE_AMOUNT)
        .when(isnull("lpep_pickup_datetime"), NO_PICKUP_TIME)
        .when(~is_in_source_month(), OUTSIDE_MONTH)
        .when(isnull("_pickup") | isnull("_dropoff"), UNKNOWN_ZONE)
    )
    return joined.select(*raw.columns, reason.alias("reason"))


def rename_trip_columns(raw: DataFrame) -> DataFrame:
    """Rename the timestamp and zone id columns to their warehouse names."""
    return raw.withColumnsRenamed(_COLUMN_RENAMES)


@cache
def _conformed_code_columns() -> dict[str, Column]:
    return {code.key: code.conformed() for code in CODES}


def conform_codes(trips: DataFrame) -> DataFrame:
    """Replace the four raw codes with their dimension keys."""
    columns_to_drop = [code.raw_column for code in CODES if code.raw_column != code.key]
    return trips.withColumns(_conformed_code_columns()).drop(*columns_to_drop)


@cache
def _time_columns() -> dict[str, Column]:
    timestamps = [col(f"{end}_datetime") for end in TRIP_ENDS]
    columns = {"trip_duration_minutes": clock.duration_minutes(*timestamps)}
    for end, timestamp in zip(TRIP_ENDS, timestamps, strict=True):
        columns[f"{end}_date"] = clock.calendar_date(timestamp)
        columns[f"{end}_time"] = clock.time_of_day(timestamp)
    return columns


def with_clock_fields(trips: DataFrame) -> DataFrame:
    """Add the trip duration, and the date and time of day of the pickup and dropoff."""
    return trips.withColumns(_time_columns())


@cache
def _date_columns() -> dict[str, Column]:
    columns = {"datetime_id": datetime_key(col("pickup_date"), col("dropoff_date"))}
    for end in TRIP_ENDS:
        columns[f"{end}_year"], columns[f"{end}_month"] = clock.year_month(
            col(f"{end}_date")
        )
    return columns


def with_date_attributes(dated: DataFrame) -> DataFrame:
    """Derive the date dimension's key and attributes from ``pickup_date`` and ``dropoff_date``."""
    return dated.withColumns(_date_columns())


def with_route_key(trips: DataFrame) -> DataFrame:
    """Add ``location_id``, the key of the route dimension."""
    key = route_key(col("pickup_location_id"), col("dropoff_location_id"))
    return trips.withColumn("location_id", key)


def derive_trip_fields(raw: DataFrame) -> DataFrame:
    """Rename columns, conform codes and add calendar fields and keys. No row is dropped."""
    return (
        raw.transform(rename_trip_columns)
        .transform(conform_codes)
        .transform(with_clock_fields)
        .transform(with_date_attributes)
        .transform(with_route_key)
    )


def clean_trips(raw: DataFrame) -> DataFrame:
    """Return the valid rows with derived fields and keys, leaving the measures unchanged."""
    return derive_trip_fields(filter_valid_trips(raw))


@cache
def _typed_measure_columns() -> dict[str, Column]:
    flag = col("store_and_fwd_flag")
    distance = col("trip_distance")
    return {
        **{name: numbers.to_money(col(name)) for name in AMOUNT_COLUMNS},
        "passenger_count": numbers.to_int(col("passenger_count")),
        "trip_distance": when(numbers.is_finite(distance), distance),
        "store_and_fwd_flag": when(~is_too_long(flag), flag),
    }


def conform_types(trips: DataFrame) -> DataFrame:
    """Cast the measures to their storage types. NaN and out-of-range values become null."""
    return trips.withColumns(_typed_measure_columns())


def build_trip_facts(raw: DataFrame, zones: DataFrame | Lookup) -> DataFrame:
    """Build trip facts from a batch or stream of raw rows without a shuffle.

    Besides the fact table's columns, the result has the pickup and dropoff timestamps, calendar
    fields and zone ids, so reports need no dimension joins. Spark prunes the unused columns.
    """
    return conform_types(
        derive_trip_fields(filter_known_zones(filter_valid_trips(raw), zones))
    )


def project_trip_fact(cleaned_trips: DataFrame, *extra_columns: str) -> DataFrame:
    """Project trips with derived fields onto the fact table schema, plus any ``extra_columns``.

    Query listeners receive the row count as the metric ``fact_rows``.
    """
    # observe() also splits whole-stage codegen in two. A single generated method would exceed the
    # JVM's 8,000-byte limit for JIT compilation and run three times slower.
    observed = cleaned_trips.select(*TRIP_FACT.names, *extra_columns).observe(
        "fact_rows", count("*")
    )
    return conform_types(observed)
