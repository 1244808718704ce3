"""Streaming tests, including recovery from a crash between a batch write and its commit."""

from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import ZONES, arrow_table, trip, write_dataset
from tests.compare import assert_rows
from tripmart.estimator.addresses import ADDRESS_ZONES_SCHEMA
from tripmart.operators.sampling import Sampling
from tripmart.plans.streams import stream_zone_daily_demand
from tripmart.schemas import RAW_TRIPS, TRIP_REQUESTS
from tripmart.session import create_local_df
from tripmart.streaming import aggregates, estimates, runner
from tripmart.streaming.loading import start_trip_load
from tripmart.warehouse.store import Warehouse

MICRO_BATCHES = [
    [
        trip("2024-01-05 08:00:00", 30, (2, 1), tip_amount=3.0),
        trip("2023-12-05 08:00:00", 10),
    ],
    [
        trip("2023-12-05 08:00:00", 10),
        trip(route=(1, 9)),
        trip("2023-12-06 08:00:00", 20, (3, 3)),
    ],
    [trip("2023-12-07 08:00:00", None, tip_amount=None)],
]


class FileStreamHarness:
    def __init__(self, spark, folder, schema):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        (folder / "inbox").mkdir()
        self.files = 0

    def deliver(self, rows):
        self.files += 1
        pq.write_table(
            arrow_table(rows, self.schema), self.folder / f"inbox/{self.files}.parquet"
        )

    def drain(self, start_job):
        stream_df = runner.read_inbox(
            self.spark, str(self.folder / "inbox"), self.schema
        )
        query = start_job(stream_df, str(self.folder / "progress"))
        runner.supervise(query)
        return query

    def drain_and_crash(self, start_job):
        original_start = runner.start

        def start_with_failing_sink(stream_df, sink, *args, **kwargs):
            def write_then_fail(batch_df, batch_id):
                sink(batch_df, batch_id)
                raise OSError("the application was lost")

            return original_start(stream_df, write_then_fail, *args, **kwargs)

        expect_crash = pytest.raises(StreamingQueryException, match="was lost")
        with pytest.MonkeyPatch.context() as patch, expect_crash:
            patch.setattr(runner, "start", start_with_failing_sink)
            self.drain(start_job)

    def feed_with_a_crash(self, batches, start_job):
        for batch_index, rows in enumerate(batches):
            self.deliver(rows)
            if batch_index == 1:
                self.drain_and_crash(start_job)
            query = self.drain(start_job)
        return query


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamHarness(spark, tmp_path, RAW_TRIPS)


def test_trips_are_loaded_exactly_once(inbox, warehouse):
    inbox.feed_with_a_crash(
        MICRO_BATCHES, partial(start_trip_load, warehouse=warehouse)
    )
    tables = (warehouse.trip_fact, warehouse.datetime_dim, warehouse.quarantine)
    assert [table.read().count() for table in tables] == [5, 4, 1]
    warehouse.verify()


def test_streaming_revenue_cube_counts_each_trip_once(spark, inbox, zones, tmp_path):
    job = partial(aggregates.start_revenue_cube, zones=zones, root=tmp_path)
    inbox.feed_with_a_crash(MICRO_BATCHES, job)
    cube_df = (
        aggregates.revenue_cube_table(spark, tmp_path)
        .read()
        .filter("grouping_level IN (1, 3)")
    )
    assert_rows(
        cube_df.drop("payment_type", "grouping_level"),
        [("North", 4, 40, 1.0), ("South", 1, 10, 0.0), (None, 5, 50, 0.75)],
    )


def test_route_averages_keep_latest_pickup_despite_out_of_order_data(
    spark, inbox, zones, tmp_path
):
    job = partial(aggregates.start_route_averages, zones=zones, root=tmp_path)
    inbox.feed_with_a_crash(MICRO_BATCHES, job)
    stored_rows = aggregates.route_averages_table(spark, tmp_path).rows().collect()
    assert_rows(
        [(*row[:3], row.last_pickup.date(), row.avg_duration) for row in stored_rows],
        [(1, 2, 4, date(2024, 1, 5), 50 / 3), (3, 3, 1, date(2023, 12, 6), 20.0)],
    )


def test_daily_demand_evicts_expired_state_without_losing_late_rows(
    spark, inbox, zones, tmp_path
):
    batches = [
        [trip("2023-11-30 23:00:00"), trip("2045-01-01 00:00:00", file="2023-11")],
        [
            trip("2023-11-01 00:00:00"),
            trip("2023-11-30 01:00:00"),
            trip("2023-12-31 10:00:00"),
        ],
        [trip("2023-12-01 00:00:00"), trip("2024-01-31 23:59:59")],
    ]
    job = partial(aggregates.start_zone_daily_demand, zones=zones, root=tmp_path)
    query = inbox.feed_with_a_crash(batches, job)
    stored_rows = aggregates.daily_demand_table(spark, tmp_path).rows().collect()
    single_trip_days = ["2023-12-01", "2023-12-31", "2024-01-31"]
    assert_rows(
        [(str(row.trip_date), row.trips) for row in stored_rows],
        {
            "2023-11-01": 1,
            "2023-11-30": 2,
            **dict.fromkeys(single_trip_days, 1),
        }.items(),
    )
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1


def test_file_behind_watermark_raises_late_rows_error(inbox, zones, tmp_path):
    job = partial(aggregates.start_zone_daily_demand, zones=zones, root=tmp_path)
    inbox.deliver([trip("2024-01-05")])
    inbox.drain(job)
    inbox.deliver([trip("2023-11-05")])
    with pytest.raises(runner.LateRowsError):
        inbox.drain(job)


def test_replay_with_one_file_per_batch_keeps_all_trips(spark, tmp_path):
    days = [date(2023, month, day) for month in (9, 12, 8, 11, 10) for day in (1, 2)]
    write_dataset(tmp_path, {"zone_lookup": ZONES})
    data_dir = tmp_path / "in_parts"
    (data_dir / "raw_trips.parquet").mkdir(parents=True)
    (data_dir / "zone_lookup.parquet").symlink_to(tmp_path / "zone_lookup.parquet")
    for part in range(3):
        table = arrow_table([trip(str(day)) for day in days[part::3]], RAW_TRIPS)
        pq.write_table(table, data_dir / f"raw_trips.parquet/{part}.parquet")
    demand_df = stream_zone_daily_demand(spark, str(data_dir), max_files_per_batch=1)
    assert_rows(demand_df, [(1, day, 1, 10) for day in days])


def test_stream_uses_isolated_copy_of_session_config(spark, inbox):
    stream_session = runner.read_inbox(
        spark, str(inbox.folder / "inbox"), RAW_TRIPS
    ).sparkSession
    assert stream_session.conf.getAll == spark.conf.getAll
    stream_session.conf.set("spark.sql.shuffle.partitions", "3")
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_sampled_warehouse_rejects_streaming_load(spark, inbox, zones, tmp_path):
    sampled_warehouse = Warehouse(spark, tmp_path / "sampled").create(
        zones, Sampling(0.5)
    )
    with pytest.raises(ValueError, match="sampled"):
        inbox.drain(partial(start_trip_load, warehouse=sampled_warehouse))


def test_requests_are_processed_exactly_once(spark, tmp_path):
    job = partial(
        estimates.start_request_estimates,
        address_zones=create_local_df(
            spark, [("Home", 1, 0.5, 0.5, "Alder", 1)], ADDRESS_ZONES_SCHEMA
        ),
        route_averages=create_local_df(
            spark,
            [(1, 1, 3, 5.0, 9.0)],
            "zone_a long, zone_b long, trips long, avg_duration double, avg_price double",
        ),
        root=tmp_path,
    )
    batches = [
        [(i, "Home", dest, None, None)]
        for i, dest in enumerate(["Home", "Home", "Away"])
    ]
    FileStreamHarness(spark, tmp_path, TRIP_REQUESTS).feed_with_a_crash(batches, job)
    stored_df = estimates.request_estimates_table(spark, tmp_path).rows()
    estimates_df = stored_df.select("request_id", "status", "avg_price")
    assert_rows(estimates_df, [(0, "ok", 9.0), (1, "ok", 9.0), (2, "no_geocode", None)])
