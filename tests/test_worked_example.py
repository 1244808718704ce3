"""Test raw-data and warehouse reports against hand-computed results for ten synthetic trips."""

from datetime import date
from decimal import Decimal

import pytest

from tests.builders import make_raw_trips_df, trip, make_zones_df
from tests.compare import assert_rows
from tripmart.estimator.estimates import single_route_estimate
from tripmart.operators.cleaning import build_trip_facts
from tripmart.reports import demand, quality, revenue, routes
from tripmart.warehouse import loading
from tripmart.warehouse.store import Warehouse

UNKNOWN_CODES = {
    "vendorid": 6.0,
    "ratecodeid": None,
    "payment_type": None,
    "trip_type": 3.0,
}
TRIPS = [
    trip("2023-12-05 08:00:00", 10, (1, 2), total_amount=12.8, tip_amount=2.0),
    trip("2023-12-05 09:00:00", 20.5, (2, 1), total_amount=14.8, payment_type=2.0),
    trip("2023-12-31 23:50:00", 30, (3, 1), total_amount=35.8, tip_amount=4.0),
    trip(
        "2023-12-06 10:00:00",
        5,
        (4, 4),
        total_amount=5.5,
        tip_amount=None,
        **UNKNOWN_CODES
    ),
    trip("2023-12-07 10:00:00", 5, (1, 2), extra=-0.5, tolls_amount=None),
    trip("2023-11-30 23:59:59", 10, (1, 2), file="2023-12"),
    trip("2023-12-08 12:00:00", -2, (5, 1), total_amount=0.0, payment_type=4.0),
    trip("2024-01-01 00:00:00", 15, (1, 2), total_amount=15.8, tip_amount=3.0),
    trip("2024-01-02 07:00:00", 30, (2, 3), total_amount=20.8, tip_amount=None),
    trip(None, file="2024-01"),
]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("example")).create(
        make_zones_df(spark)
    )
    loading.load_trips(warehouse, make_raw_trips_df(spark, TRIPS))
    return warehouse


@pytest.fixture(params=["raw", "stored"])
def facts(request, spark, zones, loaded):
    return (
        build_trip_facts(make_raw_trips_df(spark, TRIPS), zones)
        if request.param == "raw"
        else loaded.trips()
    )


def collect_in_order(df):
    return [
        tuple(str(value) if isinstance(value, Decimal) else value for value in row)
        for row in df.collect()
    ]


def test_revenue_by_time_sorts_subtotals_after_detail_rows(facts):
    assert collect_in_order(revenue.revenue_cube_time(facts)) == [
        (2023, 12, 0, "68.90"),
        (2023, None, 1, "68.90"),
        (2024, 1, 0, "36.60"),
        (2024, None, 1, "36.60"),
        (None, 1, 2, "36.60"),
        (None, 12, 2, "68.90"),
        (None, None, 3, "105.50"),
    ]


def test_revenue_by_place_groups_by_name_and_separates_nulls_from_subtotals(
    facts, zones
):
    assert collect_in_order(revenue.revenue_cube_place(facts, zones)) == [
        ("North", "Alder", 0, "28.60"),
        ("North", "Birch", 0, "35.60"),
        ("North", None, 1, "64.20"),
        ("South", "Cedar", 0, "41.30"),
        ("South", None, 1, "41.30"),
        ("Unknown", None, 0, "0.00"),
        ("Unknown", None, 1, "0.00"),
        (None, "Alder", 2, "28.60"),
        (None, "Birch", 2, "35.60"),
        (None, "Cedar", 2, "41.30"),
        (None, None, 2, "0.00"),
        (None, None, 3, "105.50"),
    ]


def test_payment_summary_sorts_by_trip_count_descending(facts):
    summary = collect_in_order(revenue.payment_summary(facts))
    assert summary == [(1, 4, 3.0), (2, 1, 0.0), (4, 1, 0.0), (99, 1, None)]


def test_rejection_reason_is_first_matching_rule(spark, zones):
    rejected_df = quality.rejected_trips(make_raw_trips_df(spark, TRIPS), zones).select(
        "reason"
    )
    assert_rows(
        rejected_df, [("negative_amount",), ("outside_month",), ("no_pickup_time",)]
    )


def test_all_seven_tables_are_stored(loaded):
    assert {name: table.count() for name, table in loaded.tables().items()} == {
        "datetime_dim": 6,
        "location_dim": 25,
        "vendor_dim": 3,
        "ratecode_dim": 7,
        "payment_dim": 7,
        "trip_dim": 3,
        "trip_fact": 7,
    }


def test_next_month_to_load_follows_latest_year_month_pair(loaded):
    assert loading.get_next_month_to_load(loaded) == date(2024, 2, 1)


@pytest.mark.parametrize(
    "expected",
    [
        (1, 2, 3, 45.5 / 3, 43.4 / 3),
        (2, 1, 3, 45.5 / 3, 43.4 / 3),
        (4, 4, 1, 5.0, 5.5),
        (2, 5, 0, None, None),
    ],
)
def test_route_estimate_aggregates_both_directions(loaded, expected):
    assert_rows(single_route_estimate(loaded, *expected[:2]), [expected])


def test_sql_binds_parameters(loaded):
    query = (
        "SELECT count(*) FROM trip_fact JOIN payment_dim USING (payment_type) "
        "WHERE payment_type_name = :name"
    )
    assert loaded.sql(query, {"name": "Credit card"}).first()[0] == 4


def test_sql_supports_ctes_cube_and_order_by(spark, loaded):
    query = """
        WITH dated AS (SELECT * FROM Trip_Fact JOIN datetime_dim USING (datetime_id))
        SELECT pickup_year AS y, count(*), '{}' FROM dated GROUP BY CUBE (y) ORDER BY y DESC;
    """
    assert collect_in_order(loaded.sql(query)) == [
        (2024, 2, "{}"),
        (2023, 5, "{}"),
        (None, 7, "{}"),
    ]
    assert not spark.catalog.tableExists("trip_fact")


@pytest.mark.parametrize(
    "report",
    [
        demand.zone_hourly_balance,
        demand.daily_peak_active_trips,
        revenue.revenue_by_code,
        routes.backtest_route_estimates,
    ],
)
def test_reports_match_for_stored_and_raw_trips(spark, zones, loaded, report):
    assert_rows(
        report(loaded.trips()),
        report(build_trip_facts(make_raw_trips_df(spark, TRIPS), zones)),
    )
