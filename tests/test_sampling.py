import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import ceil, count

from tests.compare import assert_rows, connect
from tripmart.operators.sampling import downsample
from tripmart.plans import loading, reports, get_sql_definition
from tripmart.session import create_local_df
from tripmart.sources.dataset import read_table


def files(spark, rows):
    return create_local_df(spark, rows, "source_month int, a int, b int")


def sampled(df, **options) -> Counter:
    return Counter(map(tuple, downsample(df, **options).collect()))


@pytest.mark.parametrize("percent", [0, 29, 50, 100])
def test_downsample_drops_exact_fraction_per_file(spark, percent):
    sizes = [1, 2, 7, 100, 1001]
    rows = [(size, index % 300, None) for size in sizes for index in range(size)]
    sample = sampled(files(spark, rows), drop=percent / 100)
    assert sample <= Counter(rows)
    per_file = Counter(row[0] for row in sample.elements())
    assert [per_file[size] for size in sizes] == [
        size - size * percent // 100 for size in sizes
    ]


def test_sample_depends_only_on_rows_and_seed(spark):
    rows = [(1, index, None) for index in range(300)] + [
        (1, None, index) for index in range(300)
    ]
    baseline = sampled(files(spark, rows))
    spark.conf.set("spark.sql.shuffle.partitions", "70")
    try:
        assert sampled(files(spark, rows[::-1]).repartition(5)) == baseline
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sampled(files(spark, rows), seed=43) != baseline


def test_sample_is_unbiased_and_stable_with_heavily_duplicated_row(spark):
    rows = [(1, index, index % 4) for index in range(4000)] + [(1, None, None)] * 2001
    sample = sampled(files(spark, rows))
    assert sample[1, None, None] in (1000, 1001)
    for remainder in range(4):
        assert abs(sum(row[2] == remainder for row in sample) - 500) <= 3 * math.sqrt(
            1000
        )
    assert sampled(files(spark, rows), crowd_size=64) == sample


def test_downsample_rejects_out_of_range_fraction(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        downsample(files(spark, []), drop=50)


def test_sampled_trips_are_subset_of_source_rows(spark, awkward_dir):
    raw = read_table(spark, awkward_dir, "raw_trips")
    sample = loading.downsample_trip_files(spark, awkward_dir)
    assert sample.schema == raw.schema
    assert sample.exceptAll(raw).isEmpty()
    expected_counts = raw.groupBy("source_month").agg(ceil(count("*") / 2))
    assert_rows(sample.groupBy("source_month").count(), expected_counts)


def test_sampled_backfill_row_counts_reconcile(spark, awkward_dir):
    with connect(awkward_dir) as connection:
        full_backfill = connection.sql(
            get_sql_definition("resume_interrupted_backfill")
        ).fetchall()
        sizes = dict(
            connection.view("raw_trips").aggregate("source_month, count(*)").fetchall()
        )
    rows = loading.backfill_half_sample(spark, awkward_dir).collect()
    report = {row.source_month: row for row in rows}
    assert set(report) == {
        month for month in sizes if date(2015, 1, 1) <= month < date(2024, 1, 1)
    }
    for month, fact_count, _, revenue in full_backfill:
        if row := report.get(month):
            assert (row.rows_read, row.rows_sampled) == (
                sizes[month],
                math.ceil(sizes[month] / 2),
            )
            assert row.rows_rejected + row.facts_loaded == row.rows_sampled
            assert (
                abs(row.facts_loaded - fact_count / 2)
                <= 2 * math.sqrt(row.rows_read) + 1
            )
            assert row.revenue <= revenue


def test_sample_estimates_approximate_actual_totals(spark, medium_dir):
    with connect(medium_dir) as connection:
        trips = connection.sql(get_sql_definition("labelled_trip_extract"))
        actual_totals = trips.aggregate(
            "year(pickup_date), count(*), sum(total_amount)::DOUBLE, sum(total_amount::DOUBLE ^ 2)"
        ).fetchall()
    rows = reports.sampled_revenue_estimate(spark, medium_dir).collect()
    estimates = {row.trip_year: row for row in rows}
    assert len(estimates) == len(actual_totals)
    for year, fact_count, revenue, sum_of_squares in actual_totals:
        row = estimates[year]
        assert 0 <= 2 * row.rows_sampled - row.rows_read <= 12
        assert abs(row.estimated_trips - fact_count) <= 4 * math.sqrt(row.rows_read)
        assert abs(row.estimated_revenue - revenue) <= 6 * math.sqrt(sum_of_squares)
