"""Tests that loads and corrections avoid recomputation, using synthetic trips."""

from datetime import date

import pytest
from pyspark.sql.functions import explode, lit

from tests.builders import (
    ZONES,
    make_raw_trips_df,
    trip,
    write_dataset,
    write_monthly_files,
)
from tests.compare import assert_rows
from tests.measure import measured_work
from tripmart.schemas import RAW_TRIPS
from tripmart.sources import layout
from tripmart.streaming import runner
from tripmart.warehouse.batch import MonthReport, TripBatch
from tripmart.warehouse.loading import load_months, load_trips

NOVEMBER = date(2023, 11, 1)
DECEMBER = date(2023, 12, 1)
JANUARY = date(2024, 1, 1)
EDGE_CASE_TRIPS = [
    *[trip()] * 40,
    trip(minutes=None, vendorid=None, total_amount=None),
    trip(store_and_fwd_flag="x" * 256),
    *[trip(route=(None, 1))] * 2,
    trip("2024-01-05 08:00:00"),
    trip(None, file="2023-11"),
]
DATE_PAIRS = ["2023-12-05-2023-12-05", "2023-12-05-NaT", "2024-01-05-2024-01-05"]


def test_micro_batch_is_scanned_once_for_validation_and_once_per_table(
    spark, warehouse, tmp_path
):
    inbox = str(tmp_path / "inbox")
    reports = []
    read_counts = []
    make_raw_trips_df(spark, EDGE_CASE_TRIPS).coalesce(1).write.parquet(inbox)

    def load_batch(batch_df, _):
        with measured_work(spark) as metrics:
            batch = TripBatch.prepare(warehouse, batch_df, "stream")
            batch.add()
        reports.extend(batch.reports)
        read_counts.extend(metrics.read)

    stream = runner.read_inbox(spark, inbox, RAW_TRIPS)
    runner.supervise(runner.start(stream, load_batch, str(tmp_path / "progress")))
    assert reports == [
        MonthReport(NOVEMBER, "stream", 1, 1, 0, 0, 0, 0),
        MonthReport(DECEMBER, "stream", 44, 2, 42, 2, 1, 2),
        MonthReport(JANUARY, "stream", 1, 0, 1, 0, 0, 1),
    ]
    tables = (warehouse.trip_fact, warehouse.datetime_dim, warehouse.quarantine)
    assert [table.read().count() for table in tables] == [43, 3, 2]
    assert read_counts.count(len(EDGE_CASE_TRIPS)) == 3


@pytest.mark.parametrize("trips, files", [(EDGE_CASE_TRIPS, 2), ([], 0)])
def test_unclustered_rows_are_written_as_one_file_per_month(
    spark, warehouse, trips, files
):
    load_trips(warehouse, make_raw_trips_df(spark, trips).repartition(16))
    assert len(warehouse.trip_fact.read().inputFiles()) == files


def test_month_too_large_for_one_task_needs_no_extra_scan(
    warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "ROWS_OF_A_SORT", 10)
    source = write_monthly_files(tmp_path / "source", EDGE_CASE_TRIPS)
    with measured_work(warehouse.spark) as metrics:
        load_months(warehouse, source, [NOVEMBER, DECEMBER, JANUARY])
    assert (
        warehouse.trip_fact.read().count() == 43
        and warehouse.quarantine.read().count() == 2
    )
    assert metrics.read.count(len(EDGE_CASE_TRIPS)) == 2


def test_single_delivery_date_pairs_need_no_shuffle(spark, warehouse):
    batch = TripBatch.prepare(warehouse, make_raw_trips_df(spark, EDGE_CASE_TRIPS))
    with measured_work(spark) as metrics:
        assert_rows(batch.dates.select("datetime_id"), zip(DATE_PAIRS))
    assert not any(metrics.shuffled)


def test_date_pairs_are_deduplicated_across_deliveries(spark, warehouse):
    raw = make_raw_trips_df(spark, EDGE_CASE_TRIPS).withColumn(
        "delivery", explode(lit(["one", "other"]))
    )
    TripBatch.prepare(warehouse, raw, delivery=None).add()
    assert_rows(warehouse.datetime_dim.read().select("datetime_id"), zip(DATE_PAIRS))
