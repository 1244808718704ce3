"""Tests that compare sketch-based approximate reports with exact results."""

from collections import Counter, defaultdict

import pytest

from tripmart.plans import estimator, reports
from tripmart.plans.inputs import read_facts
from tripmart.sources.dataset import read_table


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def collect_trips(spark, data_dir, *columns):
    facts_df = read_facts(spark, data_dir)
    return facts_df.select(
        "pickup_location_id", "dropoff_location_id", *columns
    ).collect()


def test_approx_route_percentiles_are_within_rank_tolerance(spark, data_dir):
    trips_by_route = defaultdict(list)
    for pickup_id, dropoff_id, *measures in collect_trips(
        spark, data_dir, "trip_duration_minutes", "total_amount"
    ):
        trips_by_route[min(pickup_id, dropoff_id), max(pickup_id, dropoff_id)].append(
            measures
        )
    rows = reports.approx_route_percentiles(spark, data_dir).collect()
    expected_counts = [(*route, len(trips)) for route, trips in trips_by_route.items()]
    assert sorted(row[:3] for row in rows) == sorted(expected_counts)
    for row in rows:
        for index, measure in enumerate(["duration", "price"]):
            values = [
                trip[index]
                for trip in trips_by_route[row[:2]]
                if trip[index] is not None
            ]
            for quantile, estimate in (
                (0.5, row[f"{measure}_p50"]),
                (0.9, row[f"{measure}_p90"]),
            ):
                assert estimate in (values or [None])
                assert (
                    sum(value < estimate for value in values)
                    <= (quantile + 0.01) * len(values) + 1
                )
                assert (
                    sum(value <= estimate for value in values)
                    >= (quantile - 0.01) * len(values) - 1
                )


def test_approx_distinct_routes_are_within_five_percent(spark, data_dir):
    routes_by_group = defaultdict(list)
    for pickup_id, dropoff_id, year, month in collect_trips(
        spark, data_dir, "pickup_year", "pickup_month"
    ):
        for group_key in (
            (year, month, 0),
            (year, None, 1),
            (None, month, 2),
            (None, None, 3),
        ):
            routes_by_group[group_key].append((pickup_id, dropoff_id))
    rows = reports.approx_distinct_routes(spark, data_dir).collect()
    assert len(rows) == len(routes_by_group)
    for row in rows:
        exact_count = len(set(routes_by_group[row[:3]]))
        assert row.trips == len(routes_by_group[row[:3]])
        assert abs(row.approx_routes - exact_count) <= max(3, 0.05 * exact_count)


def test_approx_frequent_addresses_returns_addresses_meeting_min_support(
    spark, data_dir
):
    requests = read_table(spark, data_dir, "trip_requests").collect()
    addresses = [
        address
        for row in requests
        for address in (row.pickup_address, row.dropoff_address)
    ]
    counts = Counter(
        address.replace(" ", "+").replace(",", "")
        for address in addresses
        if address is not None
    )
    min_count = counts.total() / 1000
    actual = dict(estimator.approx_frequent_addresses(spark, data_dir).collect())
    assert actual == {key: count for key, count in counts.items() if count >= min_count}
