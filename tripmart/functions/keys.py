"""Join keys from trips to dimensions, requests to addresses and shapes to zones."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    isnull,
    lit,
    replace,
    when,
    xxhash64,
)

# Placeholders for a null date and a null zone id in a composite key.
MISSING_DATE = "NaT"
MISSING_ZONE = "nan"


def _composite_key(first: Column, second: Column, placeholder: str) -> Column:
    """Concatenate two parts, replacing nulls: a null key would bypass the foreign key check."""
    parts = [
        coalesce(part.cast("string"), lit(placeholder)) for part in (first, second)
    ]
    return concat_ws("-", *parts)


def datetime_key(pickup_date: Column, dropoff_date: Column) -> Column:
    """Build a ``YYYY-MM-DD-YYYY-MM-DD`` key from the pickup and dropoff dates."""
    return _composite_key(pickup_date, dropoff_date, MISSING_DATE)


def route_key(pickup_zone_id: Column, dropoff_zone_id: Column) -> Column:
    """Build a key from the unpadded pickup and dropoff zone ids, such as ``57-112``."""
    return _composite_key(pickup_zone_id, dropoff_zone_id, MISSING_ZONE)


def address_key(address: Column) -> Column:
    """Normalise an address for geocoder queries: replace spaces with ``+`` and remove commas."""
    return replace(replace(address, lit(" "), lit("+")), lit(","))


def numeric_id(text: Column) -> Column:
    """Cast a string of the digits 0-9 to bigint. Return null for other input or on overflow."""
    return when(text.rlike(r"\A[0-9]+\z"), text.try_cast("long"))


def row_hash(columns: list[str], seed: int = 0) -> Column:
    """Return a 64-bit row hash. ``xxhash64`` skips nulls, so null flags are hashed as well."""
    return xxhash64(lit(seed), *columns, *[isnull(name) for name in columns])
