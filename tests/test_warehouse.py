"""Tests for loads and corrections: idempotency, failure recovery and partition isolation."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.builders import (
    ZONES,
    list_data_files,
    make_raw_trips_df,
    trip,
    write_monthly_files,
    make_zones_df,
)
from tests.compare import assert_rows
from tripmart.operators.cleaning import build_trip_facts
from tripmart.operators.integrity import IntegrityError
from tripmart.operators.routes import compute_route_averages
from tripmart.operators.sampling import DEFAULT_DROP_FRACTION, Sampling
from tripmart.reports import revenue
from tripmart.schemas import ZONE_UPDATES
from tripmart.session import create_local_df
from tripmart.warehouse import corrections, loading
from tripmart.warehouse.batch import TripBatch
from tripmart.warehouse.store import UnfinishedLoadError, Warehouse
from tripmart.warehouse.summaries import RevenueCube, RouteHistory

DECEMBER = date(2023, 12, 1)
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
TRIPS = [
    trip(
        f"{month:%Y-%m}-{day:02d} 23:55:00",
        day,
        (day % 6 + 1, 2),
        total_amount=float(day),
    )
    for month in (DECEMBER, JANUARY, FEBRUARY)
    for day in range(1, 12)
]


def fail(*_):
    raise OSError("storage is unreachable")


def assert_same_content(actual: Warehouse, expected: Warehouse):
    for name in ("trip_fact", "datetime_dim", "quarantine"):
        assert_rows(getattr(actual, name).rows(), getattr(expected, name).rows())


def add_zone(warehouse: Warehouse, zone_id: int):
    update_df = create_local_df(
        warehouse.spark, [(1, zone_id, "East", "New")], ZONE_UPDATES
    )
    corrections.update_zones(warehouse, update_df)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_monthly_files(tmp_path_factory.mktemp("source"), TRIPS)


@pytest.fixture(scope="module")
def backfilled(spark, source, tmp_path_factory):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("backfilled"))
    loading.backfill(warehouse, source, make_zones_df(spark), DECEMBER, FEBRUARY)
    return warehouse


@pytest.fixture
def sampled(spark, zones, tmp_path):
    return Warehouse(spark, tmp_path / "sampled").create(
        zones, Sampling(DEFAULT_DROP_FRACTION)
    )


def test_repeated_backfill_writes_nothing(backfilled, source, zones):
    files_before = list_data_files(backfilled.root)
    assert loading.backfill(backfilled, source, zones, DECEMBER, FEBRUARY) == []
    assert list_data_files(backfilled.root) == files_before


def test_incremental_loads_across_year_boundary_match_backfill(
    sampled, backfilled, source, zones
):
    loading.backfill(sampled, source, zones, DECEMBER, DECEMBER)
    files_before = list_data_files(sampled.root)
    runs = loading.catch_up(sampled, source)
    assert [(run.month, run.outcome) for run in runs] == [
        (JANUARY, "loaded"),
        (FEBRUARY, "loaded"),
        (date(2024, 3, 1), "no_file"),
    ]
    assert files_before <= list_data_files(sampled.root)
    assert_same_content(sampled, backfilled)


def test_later_loads_enforce_initial_sampling_config(
    spark, source, zones, tmp_path, backfilled
):
    loading.backfill(
        Warehouse(spark, tmp_path), source, zones, DECEMBER, DECEMBER, drop=0
    )
    reopened = Warehouse(spark, tmp_path)
    loading.load_months(reopened, source, [DECEMBER])
    loading.catch_up(reopened, source)
    assert reopened.trip_fact.read().count() == 27
    mismatches = [
        (reopened, {"drop": 0.5}),
        (backfilled, {"drop": 0}),
        (backfilled, {"seed": 1}),
    ]
    for warehouse, overrides in mismatches:
        with pytest.raises(ValueError, match="was built with"):
            loading.load_months(warehouse, source, [DECEMBER], **overrides)


def test_catch_up_does_not_skip_months_with_streamed_trips(spark, warehouse, source):
    loading.load_months(warehouse, source, [DECEMBER])
    TripBatch.prepare(
        warehouse, make_raw_trips_df(spark, [TRIPS[11], TRIPS[22]]), "stream"
    ).add()
    assert [run.facts for run in loading.catch_up(warehouse, source)] == [9, 9, 0]
    assert warehouse.trips().count() == warehouse.trip_fact.read().count() == 27


def test_interrupted_reload_is_detected_and_resumed(
    warehouse, source, tmp_path, monkeypatch
):
    loading.load_months(warehouse, source, [DECEMBER, JANUARY])
    reissue_dir = write_monthly_files(
        tmp_path / "reissue", [trip("2023-12-24 08:00:00")]
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(TripBatch, "write_dates", fail)
        loading.load_months(warehouse, reissue_dir, [DECEMBER])
    assert warehouse.completed_months() == {JANUARY}
    with pytest.raises(UnfinishedLoadError, match="2023-12"):
        warehouse.trips()
    assert [run.month for run in loading.catch_up(warehouse, reissue_dir)] == [
        DECEMBER,
        FEBRUARY,
    ]
    assert warehouse.trips().count() == 10
    warehouse.verify()


def test_star_schema_reports_match_raw_data_reports(spark, warehouse, zones):
    loading.load_trips(warehouse, make_raw_trips_df(spark, TRIPS))
    tables = warehouse.tables()
    facts_df = build_trip_facts(make_raw_trips_df(spark, TRIPS), zones)
    assert_rows(revenue.stored_cube_time(tables), revenue.revenue_cube_time(facts_df))
    assert_rows(
        revenue.stored_cube_place(tables), revenue.revenue_cube_place(facts_df, zones)
    )
    assert_rows(
        revenue.stored_payment_summary(tables), revenue.payment_summary(facts_df)
    )


def test_month_is_retried_after_failed_datetime_dim_write(
    warehouse, source, monkeypatch
):
    loading.load_months(warehouse, source, [DECEMBER], drop=0)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse.datetime_dim, "write_partitions", fail)
        loading.load_next_month(warehouse, source, drop=0)
    assert loading.load_next_month(warehouse, source, drop=0).month == JANUARY
    assert warehouse.trip_fact.read().count() == 18
    warehouse.verify()


@pytest.mark.parametrize("only_write", [TripBatch.write_rows, TripBatch.write_dates])
def test_backfill_completes_partially_written_month(
    spark, sampled, backfilled, source, zones, only_write
):
    only_write(
        TripBatch.prepare(sampled, make_raw_trips_df(spark, TRIPS)).only({JANUARY})
    )
    loading.backfill(sampled, source, zones, DECEMBER, FEBRUARY)
    assert_same_content(sampled, backfilled)


def test_failed_backfill_preserves_completed_steps(
    warehouse, source, zones, monkeypatch
):
    original_load = loading.load_months

    def fail_on_january(target, source_dir, months, *args):
        return (
            fail()
            if JANUARY in months
            else original_load(target, source_dir, months, *args)
        )

    monkeypatch.setattr(loading, "load_months", fail_on_january)
    with pytest.raises(OSError):
        loading.backfill(
            warehouse, source, zones, DECEMBER, FEBRUARY, drop=0, step_bytes=1
        )
    assert warehouse.completed_months() == {DECEMBER}


def test_reload_without_facts_clears_month_partition(spark, warehouse):
    raw_df = make_raw_trips_df(
        spark, [*TRIPS, trip("2024-02-20 10:00:00", file="2024-01")]
    )
    loading.load_trips(warehouse, raw_df)
    corrections.merge_late_trips(warehouse, raw_df)
    other_files = {
        path for path in list_data_files(warehouse.root) if "2024-02" not in str(path)
    }
    loading.load_trips(warehouse, make_raw_trips_df(spark, [trip(file="2024-02")]))
    for table in (warehouse.trip_fact, warehouse.datetime_dim, warehouse.quarantine):
        assert table.read().filter(col("source_month") == FEBRUARY).isEmpty()
    assert other_files <= list_data_files(warehouse.root)
    assert warehouse.latest_month() == JANUARY


def test_unknown_zones_and_out_of_range_values_are_reported(spark, warehouse):
    trips = [
        trip(),
        trip(route=(None, 1)),
        trip(store_and_fwd_flag="x" * 256),
        trip(extra=-1.0),
    ]
    (report,) = loading.load_trips(warehouse, make_raw_trips_df(spark, trips))
    assert (report.rows, report.facts, report.quarantined, report.unfit_rows) == (
        4,
        2,
        1,
        1,
    )


def test_strict_load_rejects_entire_month_on_violation(spark, warehouse):
    trips = [
        trip(),
        trip(passenger_count=1e10),
        trip("2024-01-05 10:00:00", route=(1, 9)),
    ]
    loading.load_trips_strict(
        warehouse, make_raw_trips_df(spark, [*trips, trip("2024-02-05 10:00:00")])
    )
    for table in (warehouse.trip_fact, warehouse.datetime_dim):
        assert_rows(table.read().select("source_month"), [(FEBRUARY,)])
    violations_df = loading.violations_table(warehouse).read()
    assert_rows(
        violations_df.select("source_month", "unknown_zone", "unfit_value"),
        [(DECEMBER, False, True), (JANUARY, True, False)],
    )


def test_duplicate_zone_id_fails_load(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    with pytest.raises(IntegrityError, match="location_dim"):
        warehouse.create(make_zones_df(spark, [*ZONES, (1, "North", "Again")]))
    with pytest.raises(FileNotFoundError):
        loading.load_trips(warehouse, make_raw_trips_df(spark, TRIPS))


def test_key_violations_are_detected_and_fail_load_before_write(spark, warehouse):
    loading.load_trips(warehouse, make_raw_trips_df(spark, [trip()]))
    vendors = warehouse.code_dims[0]
    vendors.overwrite(
        create_local_df(spark, [(2, "a"), (2, "b"), (None, "c")], vendors.schema)
    )
    assert_rows(
        warehouse.key_violations(),
        [
            ("vendor_id", "1", "missing_member"),
            ("vendor_id", "2", "repeated_key"),
            ("vendor_id", None, "null_key"),
        ],
    )
    vendors.overwrite(create_local_df(spark, [(2, "a")], vendors.schema))
    files_before = list_data_files(warehouse.root)
    with pytest.raises(IntegrityError, match="missing_member"):
        loading.load_trips(warehouse, make_raw_trips_df(spark, TRIPS))
    assert list_data_files(warehouse.root) == files_before


def test_missing_location_dim_row_fails_load(spark, warehouse):
    location_dim = warehouse.location_dim
    location_dim.overwrite(location_dim.rows().filter("location_id <> '1-2'"))
    with pytest.raises(IntegrityError, match="'1-2', 'missing_member'"):
        loading.load_trips(warehouse, make_raw_trips_df(spark, TRIPS))


def test_quarantined_trips_are_replayed_exactly_once(spark, warehouse, monkeypatch):
    trips = [
        trip(f"2023-12-{zone:02d} 10:00:00", route=(1, zone))
        for zone in (1, 6, 6, 7, 8)
    ]
    loading.load_trips(warehouse, make_raw_trips_df(spark, trips))
    add_zone(warehouse, 6)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse.quarantine, "overwrite", fail)
        corrections.replay_quarantine(warehouse)

    add_zone(warehouse, 7)
    corrections.replay_quarantine(warehouse)
    assert corrections.replay_quarantine(warehouse) == []
    assert_rows(warehouse.quarantine.read().select("dolocationid"), [(8,)])

    add_zone(warehouse, 8)
    corrections.replay_quarantine(warehouse)
    assert warehouse.quarantine.read().isEmpty()
    stored_df = warehouse.trip_fact.read().select("location_id")
    assert_rows(stored_df, zip(["1-1", "1-6", "1-6", "1-7", "1-8"]))
    warehouse.verify()


def test_merge_late_trips_is_idempotent(spark, warehouse):
    late_trip = trip("2023-12-20 10:00:00", file="2024-01")
    raw_df = make_raw_trips_df(
        spark, [trip(), trip(file="2024-01"), late_trip, late_trip]
    )
    loading.load_trips(warehouse, raw_df)
    for _ in range(2):
        corrections.merge_late_trips(warehouse, raw_df)
        assert warehouse.trip_fact.read().count() == 2
    warehouse.verify()


def test_incremental_cube_refresh_matches_full_rebuild(spark, zones, tmp_path):
    reissued_trips = [
        trip("2024-01-09", file=month) for month in ("2023-12", "2024-01", "2024-02")
    ]
    refreshed, rebuilt = (
        RevenueCube(spark, str(tmp_path / name)) for name in ("old", "new")
    )
    refreshed.refresh(make_raw_trips_df(spark, TRIPS), zones)
    rebuilt.refresh(make_raw_trips_df(spark, reissued_trips), zones)
    for _ in range(2):
        refreshed.refresh(make_raw_trips_df(spark, reissued_trips), zones)
        assert_rows(refreshed.read(), rebuilt.read())
    assert refreshed.read().count() == 4


def test_route_history_merges_each_month_once(spark, zones, tmp_path):
    history = RouteHistory(spark, str(tmp_path))
    facts_df = build_trip_facts(make_raw_trips_df(spark, TRIPS), zones)
    assert history.merge(facts_df, [DECEMBER]) == [DECEMBER]
    assert history.merge(facts_df, [DECEMBER, JANUARY, FEBRUARY]) == [JANUARY, FEBRUARY]
    assert history.merge(facts_df, [FEBRUARY]) == []
    assert history.totals().agg(F.sum("trips")).first()[0] == 27


def test_route_history_refreshes_reloaded_appended_and_cleared_months(
    spark, warehouse, tmp_path
):
    history = RouteHistory(spark, str(tmp_path / "history"))
    loading.load_trips(
        warehouse, make_raw_trips_df(spark, [*TRIPS, trip("2023-11-05")])
    )
    history.refresh(warehouse)
    loading.load_trips(
        warehouse, make_raw_trips_df(spark, [trip(minutes=77), trip(file="2024-02")])
    )
    TripBatch.prepare(
        warehouse, make_raw_trips_df(spark, [trip("2024-01-20")]), "stream"
    ).add()
    assert history.refresh(warehouse) == [DECEMBER, JANUARY, FEBRUARY]
    assert history.outdated_months(warehouse) == []
    assert_rows(history.averages(), compute_route_averages(warehouse.trips()))
