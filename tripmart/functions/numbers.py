"""Conversions from raw doubles to storage types, and exact sums and means of monetary amounts.

These functions never raise on NaN, infinity or overflow, regardless of ANSI mode.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    floor,
    lit,
    nanvl,
    rint,
    try_divide,
    when,
)

from tripmart.schemas import MONEY, MONEY_SUM

_MONEY_LIMIT = 10.0 ** (MONEY.precision - MONEY.scale)
# Numbers of up to 15 digits round-trip through a double without losing precision.
_EXACT_CENTS = "decimal(15,0)"
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def is_finite(value: Column) -> Column:
    """Return false for both infinities and for NaN, which Spark orders above every number."""
    return F.abs(value) < float("inf")


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Source files use both for missing values; the warehouse uses null."""
    return nanvl(value, lit(None))


def fits_money(value: Column) -> Column:
    """Return whether the value is a number within the range of the ``MONEY`` type."""
    return F.abs(value) < _MONEY_LIMIT


def fits_int(value: Column) -> Column:
    """Return whether the value fits in a 32-bit integer after rounding half-up."""
    return (value > _INT_MIN - 0.5) & (value < _INT_MAX + 0.5)


def to_money(value: Column) -> Column:
    """Round half-up to cents; NaN and out-of-range values become null.

    Spark casts a double to a decimal via its string representation. Nearly all amounts are already
    whole cents, and scaling those as integers is about three times as fast.
    """
    cents = floor(value * 100.0 + 0.5)
    scaled = cents.try_cast(_EXACT_CENTS) * lit(Decimal("0.01"))
    return coalesce(
        when(cents / 100.0 == value, scaled), nan_to_null(value).try_cast(MONEY)
    )


def to_int(value: Column) -> Column:
    """Round half-up to an integer; NaN and out-of-range values become null."""
    rounded = when(rint(value) == value, value).otherwise(F.round(value))
    return nan_to_null(rounded).try_cast("int")


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_SUM)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null where the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def money_mean(amount: Column | str) -> Column:
    """Return the unrounded mean of the non-null amounts; decimal ``avg`` keeps only six places."""
    return ratio(F.sum(amount), count(amount))
