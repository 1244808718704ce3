"""Tests that the rows sorted or written per task stay bounded regardless of input partitioning."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, unix_date

from tests.builders import make_raw_trips_df, trip, write_monthly_files
from tests.compare import assert_rows
from tripmart.operators import sampling
from tripmart.plans.reports import labelled_trip_extract
from tripmart.sources import layout, trip_files
from tripmart.streaming import runner
from tripmart.streaming.replay import replay_in_waves
from tripmart.warehouse.loading import LOADED, NO_FILE, catch_up, load_trips

TRIPS, BOUND = 6000, 300


@pytest.fixture
def raw(spark, monkeypatch):
    """Return one month of trips in a single partition that far exceeds the per-task row limit."""
    monkeypatch.setattr(layout, "ROWS_OF_A_SORT", BOUND, raising=False)
    return make_raw_trips_df(
        spark, [trip(total_amount=n / 100) for n in range(TRIPS)]
    ).coalesce(1)


def rows_per_file(df) -> list[int]:
    return [
        pq.read_metadata(Path(urlparse(uri).path)).num_rows for uri in df.inputFiles()
    ]


def assert_complete_and_bounded(row_counts, expected_total=TRIPS):
    assert sum(row_counts) == expected_total
    assert max(row_counts) <= 1.5 * BOUND


def test_facts_are_sorted_in_bounded_tasks(warehouse, raw):
    load_trips(warehouse, raw)
    assert_complete_and_bounded(rows_per_file(warehouse.trip_fact.read()))


def test_single_row_group_month_is_sorted_in_bounded_tasks(
    warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "ROWS_OF_A_SORT", BOUND)
    trips = [trip("2015-01-05 08:00:00", total_amount=n / 100) for n in range(TRIPS)]
    runs = catch_up(warehouse, write_monthly_files(tmp_path / "source", trips))
    assert [(run.outcome, run.facts) for run in runs] == [(LOADED, TRIPS), (NO_FILE, 0)]
    assert_complete_and_bounded(rows_per_file(warehouse.trip_fact.read()))


def test_split_config_is_restored_after_last_overlapping_context_exits(spark):
    def get_split_conf():
        return {key: spark.conf.get(key) for key in layout.SMALL_SPLITS_CONF}

    original_conf = get_split_conf()
    first_context = layout.small_splits(spark)
    first_context.__enter__()
    with pytest.raises(ZeroDivisionError), layout.small_splits(spark):
        first_context.__exit__(None, None, None)
        assert get_split_conf() == layout.SMALL_SPLITS_CONF
        raise ZeroDivisionError
    assert get_split_conf() == original_conf


def replayed_file_sizes(raw_df, order_key=None) -> list[int]:
    row_counts = []

    def record_row_counts(batch_df, _):
        row_counts.extend(
            count for _, count in batch_df.groupBy("file_path").count().collect()
        )

    def start_job(stream_df, checkpoint):
        assert (
            layout.SMALL_SPLITS_CONF.items()
            <= stream_df.sparkSession.conf.getAll.items()
        )
        return runner.start(
            stream_df.select("_metadata.file_path"), record_row_counts, checkpoint
        )

    replay_in_waves(raw_df, lit(0), start_job, order_key)
    return row_counts


def test_large_replay_wave_is_staged_in_bounded_tasks(raw):
    assert_complete_and_bounded(replayed_file_sizes(raw))


def test_extract_is_written_in_bounded_tasks(spark, raw, zones, tmp_path):
    raw.write.parquet(str(tmp_path / "raw_trips.parquet"))
    zones.write.parquet(str(tmp_path / "zone_lookup.parquet"))
    assert_complete_and_bounded(
        rows_per_file(labelled_trip_extract(spark, str(tmp_path)))
    )


def test_large_month_is_written_in_bounded_tasks(spark, raw, tmp_path):
    trip_files.write_trip_months(raw, str(tmp_path))
    scanned_df = trip_files.scan_trip_months(spark, str(tmp_path))
    assert_complete_and_bounded(rows_per_file(scanned_df))
    assert_rows(scanned_df, raw.select(*scanned_df.columns))


def test_replay_with_skewed_order_key_is_staged_in_bounded_tasks(raw):
    assert_complete_and_bounded(replayed_file_sizes(raw, unix_date("source_month")))


def test_downsample_assigns_row_numbers_in_bounded_tasks(spark, monkeypatch):
    df = spark.range(TRIPS).withColumn("source_month", col("id") % 50)
    expected = [tuple(row) for row in sampling.downsample(df).collect()]
    monkeypatch.setattr(sampling, "ROWS_OF_A_SORT", BOUND, raising=False)
    sample_df = sampling.downsample(df)
    row_counts = [
        count for _, count in sample_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert_complete_and_bounded(row_counts, TRIPS // 2)
    assert_rows(sample_df, expected)
