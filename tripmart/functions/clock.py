"""Wall-clock arithmetic on ``timestamp_ntz`` values, and parsing of time strings.

Taxi meters record local time without a time zone. ``date_format``, ``date_trunc`` and
``timestamp_diff`` convert through the session time zone and shift times that fall in the spring
DST gap, so this module avoids them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    extract,
    lit,
    lpad,
    make_dt_interval,
    month,
    sequence,
    substring,
    transform,
    trunc,
    weekday,
    when,
    year,
)

# HH:mm:ss with an optional fraction of one to six digits, anchored to the whole string.
_TIME_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?\z"


def _elapsed_seconds(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(18,6)")


def duration_minutes(pickup: Column, dropoff: Column) -> Column:
    """Return the signed duration from pickup to dropoff in fractional minutes."""
    return _elapsed_seconds(pickup, dropoff).cast("double") / 60


def duration_micros(pickup: Column, dropoff: Column) -> Column:
    """Return the signed trip duration in integer microseconds, for exact comparisons."""
    return (_elapsed_seconds(pickup, dropoff) * 1_000_000).cast("long")


def calendar_date(moment: Column) -> Column:
    """Return the local date of a timestamp."""
    return moment.cast("date")


def month_start(moment: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(calendar_date(moment), "month")


def year_month(moment: Column) -> tuple[Column, Column]:
    """Return the year and month number of a date or timestamp."""
    return year(moment), month(moment)


def calendar_month_diff(start: Column, end: Column) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def month_sequence(start: Column, end: Column) -> Column:
    """Return an array of the months from ``start`` to ``end``, inclusive."""
    offsets = sequence(lit(0), calendar_month_diff(start, end))
    return transform(offsets, lambda offset: add_months(start, offset))


def iso_weekday(moment: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(moment) + 1


def hour_start(day: Column, hour: Column) -> Column:
    """Return the timestamp at the start of ``hour`` on ``day``."""
    return day.cast("timestamp_ntz") + make_dt_interval(hours=hour)


def time_of_day(moment: Column) -> Column:
    """Format the time of day as ``HH:mm:ss.SSSSSS``."""
    hour, minute = (
        lpad(part(moment).cast("string"), 2, "0") for part in (F.hour, F.minute)
    )
    seconds = lpad(extract(lit("second"), moment).cast("string"), len("ss.SSSSSS"), "0")
    return concat(hour, lit(":"), minute, lit(":"), seconds)


def parse_hour(text: Column) -> Column:
    """Return the hour of a time string, or null unless the whole string is a valid time."""
    return when(text.rlike(_TIME_PATTERN), substring(text, 1, 2).try_cast("int"))


def hours_since_midnight(text: Column) -> Column:
    """Return hour + minute / 60 for a time string, ignoring seconds, or null if it is invalid."""
    return parse_hour(text) + substring(text, 4, 2).try_cast("int") / 60
