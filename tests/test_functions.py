import math
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from tests.builders import box
from tripmart.functions import clock, geometry, keys, numbers
from tripmart.functions.text import token_to_null
from tripmart.months import month_range, next_month
from tripmart.session import create_local_df


def evaluate(spark, function, types: str, rows) -> list:
    """Apply a column function to each row of arguments and collect the results."""
    schema = ", ".join(
        f"arg{index} {dtype}" for index, dtype in enumerate(types.split())
    )
    df = create_local_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )
    return [row[0] for row in df.select(function(*map(col, df.columns))).collect()]


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def test_to_money_rounds_decimal_representation_half_up(spark, any_ansi_mode):
    rng = random.Random(1)
    values = [1.005, 2.675, -1.005, 0.004, -0.0, 9999999999999.99, 9999999999999998.0]
    for _ in range(5000):
        values.append(
            round(rng.uniform(-1, 1) * 10 ** rng.randrange(16), rng.randrange(5))
        )
    expected = [
        Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for value in values
    ]
    assert evaluate(spark, numbers.to_money, "double", values) == expected


def test_non_finite_and_out_of_range_numbers_become_null(spark, any_ansi_mode):
    invalid = [None, math.nan, math.inf, -math.inf, 1e16, -1e300]
    assert evaluate(spark, numbers.to_money, "double", invalid) == [None] * len(invalid)
    assert evaluate(spark, numbers.to_int, "double", invalid) == [None] * len(invalid)


def test_to_int_rounds_half_away_from_zero(spark):
    values = [0.5, 1.5, 2.5, -0.5, 0.49999999999999994, 2147483647.4, 2147483647.5]
    assert evaluate(spark, numbers.to_int, "double", values) == [
        1,
        2,
        3,
        -1,
        0,
        2**31 - 1,
        None,
    ]


def test_clock_functions_ignore_dst_gap(spark):
    before = datetime(2023, 3, 12, 1, 50)
    in_gap = datetime(2023, 3, 12, 2, 30, 5, 120)
    after = datetime(2023, 3, 12, 3, 10)
    intervals = [(before, after), (after, before), (before, None)]
    types = "timestamp_ntz timestamp_ntz"
    assert evaluate(spark, clock.duration_minutes, types, intervals) == [80, -80, None]
    times = evaluate(spark, clock.time_of_day, "timestamp_ntz", [before, in_gap, None])
    assert times == ["01:50:00.000000", "02:30:05.000120", None]
    starts = evaluate(spark, clock.hour_start, "date int", [(in_gap.date(), 2)])
    assert starts == [datetime(2023, 3, 12, 2)]


def test_hours_since_midnight_parses_only_valid_times(spark):
    valid = {"22:45:11.250400": 22.75, "00:00:00": 0.0, "23:30:59.9": 23.5}
    invalid = [
        "24:00:00",
        "9:00:00",
        "09:00",
        " 09:00:00",
        "09:00:00\n",
        "09:00:00.",
        "",
        None,
    ]
    hours = evaluate(spark, clock.hours_since_midnight, "string", [*valid, *invalid])
    assert hours == [*valid.values(), *[None] * len(invalid)]


def test_composite_keys_use_placeholders_for_nulls(spark):
    day = date(2023, 12, 5)
    assert evaluate(
        spark, keys.datetime_key, "date date", [(day, day), (day, None)]
    ) == [
        "2023-12-05-2023-12-05",
        "2023-12-05-NaT",
    ]
    assert evaluate(spark, keys.route_key, "long long", [(1, 20), (None, 2)]) == [
        "1-20",
        "nan-2",
    ]


def test_address_key_changes_only_spaces_and_commas(spark):
    addresses = [" 1 Elm St,  North\t", ",", None]
    expected = ["+1+Elm+St++North\t", "", None]
    assert evaluate(spark, keys.address_key, "string", addresses) == expected


def test_numeric_id_accepts_only_digits(spark):
    texts = ["007", "+7", "7 ", "7.0", "", "9" * 20]
    assert evaluate(spark, keys.numeric_id, "string", texts) == [
        7,
        None,
        None,
        None,
        None,
        None,
    ]


def test_token_to_null_requires_exact_match(spark):
    texts = ["N/A", "", "N/A ", "Null"]
    assert evaluate(spark, token_to_null, "string", texts) == [
        None,
        None,
        "N/A ",
        "Null",
    ]


@pytest.mark.parametrize(
    "ring", [box(0, 0, 4, 4), box(0, 0, 4, 4)[::-1], box(0, 0, 4, 4)[:-1]]
)
def test_point_within_excludes_edges_and_vertices(spark, ring):
    points = [
        (2, 2),
        (0, 2),
        (4, 2),
        (2, 0),
        (2, 4),
        (0, 0),
        (4, 4),
        (-1, 0),
        (-1, 4),
        (5, 2),
    ]
    types = "double double array<array<double>>"
    within = evaluate(
        spark, geometry.point_within, types, [(*point, ring) for point in points]
    )
    assert within == [True] + [False] * 9


def test_month_helpers_handle_year_boundaries():
    assert next_month(date(2023, 12, 1)) == date(2024, 1, 1)
    assert len(month_range(date(2015, 1, 1), date(2023, 12, 1))) == 108
    assert month_range(date(2024, 2, 1), date(2024, 1, 1)) == []
