"""Tests for physical plan properties that determine how the jobs scale."""

import contextlib
import io
import re
from datetime import date

import pytest

from tests.builders import make_raw_trips_df, trip, write_monthly_files, make_zones_df
from tests.measure import measured_work
from tripmart.estimator.estimates import single_route_estimate
from tripmart.operators import cleaning
from tripmart.plans import estimator, loading, quality, reports
from tripmart.sources.dataset import read_table
from tripmart.warehouse.loading import load_months, load_trips
from tripmart.warehouse.store import Warehouse


def get_explain_output(df, mode="formatted") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@pytest.mark.parametrize(
    "plan",
    [
        reports.revenue_cube_place,
        reports.route_outlier_trips,
        loading.downsample_trip_files,
        estimator.estimate_trips,
        estimator.nearest_zone_for_unplaced_points,
        estimator.match_misspelt_addresses,
    ],
)
def test_no_nested_loop_joins_python_udfs_or_single_partition_shuffles(
    spark, awkward_dir, plan
):
    plan_text = get_explain_output(plan(spark, awkward_dir))
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|InPandas|SinglePartition", plan_text
    )


def test_report_prunes_unused_columns(spark, awkward_dir):
    plan_text = get_explain_output(reports.revenue_cube_time(spark, awkward_dir))
    assert "lpep_dropoff_datetime" not in plan_text and "trip_distance" not in plan_text
    assert "SortMergeJoin" not in plan_text


def test_zone_assignment_does_not_shuffle_points(spark, awkward_dir):
    plan_text = get_explain_output(estimator.assign_point_zones(spark, awkward_dir))
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan_text)
    assert not any("point_id" in columns for columns in exchange_inputs)


def test_route_filter_is_pushed_down_to_both_scans(spark, warehouse):
    load_trips(warehouse, make_raw_trips_df(spark, [trip()]))
    plan_text = get_explain_output(single_route_estimate(warehouse, 1, 2))
    assert plan_text.count("In(location_id, [1-2,2-1])") == 2


def test_load_scans_source_twice_and_route_query_skips_most_facts(spark, tmp_path):
    zones = make_zones_df(spark, [(zone_id, "North", "Zone") for zone_id in range(40)])
    warehouse = Warehouse(spark, tmp_path / "warehouse").create(zones)
    trips = [
        trip(route=(n % 40, n // 40 % 40), total_amount=n / 100) for n in range(16_000)
    ]
    source = write_monthly_files(tmp_path / "source", trips)
    spark.conf.set("parquet.block.size", "16384")
    try:
        with measured_work(spark) as load_metrics:
            load_months(warehouse, source, [date(2023, 12, 1)])
    finally:
        spark.conf.unset("parquet.block.size")
    assert (
        load_metrics.read.count(len(trips)) == 2
        and load_metrics.read.count(40 * 40) == 1
    )
    assert sum(load_metrics.shuffled) < 100

    with measured_work(spark) as estimate_metrics:
        assert single_route_estimate(warehouse, 7, 31).first().trips == 20
    assert sum(estimate_metrics.read) < len(trips) / 4


def test_duplicate_detection_scans_twice_with_broadcast_disabled(
    spark, medium_dir, no_broadcast
):
    with measured_work(spark) as metrics:
        quality.repeated_trips(spark, medium_dir).collect()
    assert metrics.read.count(read_table(spark, medium_dir, "raw_trips").count()) == 2


def test_fact_projection_codegen_stays_below_jit_method_size_limit(spark, awkward_dir):
    cleaned_df = cleaning.clean_trips(read_table(spark, awkward_dir, "raw_trips"))
    code = get_explain_output(
        cleaning.project_trip_fact(cleaned_df, "source_month"), "codegen"
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 7000
