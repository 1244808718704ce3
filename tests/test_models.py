import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, median

from tests import awkward
from tests.builders import make_raw_trips_df, trip
from tests.compare import assert_rows
from tripmart.models import clusters, forecast
from tripmart.models.clusters import cluster_zones
from tripmart.models.trip_model import DURATION, PRICE, TripModel, train_and_test
from tripmart.operators.cleaning import build_trip_facts
from tripmart.plans import models
from tripmart.plans.inputs import read_facts, read_zones
from tripmart.session import create_local_df
from tripmart.sources.dataset import read_table

HISTORY = [
    trip("2022-03-01 08:00:00", 10, (1, 2)),
    trip("2021-03-06 22:00:00", 40, (1, 3)),
] * 30


@pytest.mark.parametrize("unit", [1, 100, 0.01])
@pytest.mark.parametrize(
    ("target", "summary", "bound"), [(DURATION, np.median, 0.7), (PRICE, np.mean, 0.8)]
)
def test_models_beat_median_baseline_on_holdout(
    spark, medium_dir, tmp_path, target, summary, bound, unit
):
    rescaled = col(target.column).cast("double") * unit
    facts = read_facts(spark, medium_dir).withColumn(target.column, rescaled)
    zones = read_zones(spark, medium_dir)
    scored, evaluation = train_and_test(facts, zones, target, 2023, str(tmp_path))
    actual, predicted = np.array(
        scored.select(target.column, "predicted").collect(), dtype=float
    ).T
    train_df = facts.filter((col("pickup_year") < 2023) & (col(target.column) > 0))
    baseline = train_df.agg(median(target.column)).first()[0]

    assert np.isfinite(predicted).all() and (predicted > 0).all()
    assert summary(abs(predicted - actual)) <= bound * summary(abs(baseline - actual))
    assert evaluation.trips == len(actual)
    assert evaluation.mean_error == pytest.approx(np.mean(abs(predicted - actual)))
    baseline_error = np.mean(abs(baseline - actual))
    assert evaluation.baseline_mean_error == pytest.approx(baseline_error, rel=0.01)


def test_holdout_trips_do_not_leak_into_training(spark, zones, tmp_path):
    def train_and_predict(holdout_minutes):
        raw = make_raw_trips_df(
            spark, [*HISTORY, trip("2023-03-01 08:00:00", holdout_minutes)]
        )
        scored, _ = train_and_test(
            build_trip_facts(raw, zones), zones, DURATION, 2023, str(tmp_path)
        )
        return scored.first().predicted

    assert train_and_predict(1) == pytest.approx(train_and_predict(200), rel=1e-12)


def test_saved_model_round_trips_and_scores_unseen_routes(spark, zones, tmp_path):
    model = TripModel.fit(
        build_trip_facts(make_raw_trips_df(spark, HISTORY), zones), zones, DURATION
    )
    model.save(str(tmp_path))
    requests = create_local_df(
        spark,
        [
            (datetime(2030, 3, 1, 8), *route)
            for route in [(1, 2), (1, 3), (2, 4), (5, 5), (77, 1)]
        ],
        "pickup_datetime timestamp_ntz, pickup_location_id long, dropoff_location_id long",
    )
    predictions = model.predict(requests, "minutes").collect()
    assert all(5 < row.minutes < 60 for row in predictions)
    assert_rows(
        TripModel.load(spark, str(tmp_path)).predict(requests, "minutes"), predictions
    )


def test_predictions_are_null_without_training_data(spark, zones, tmp_path):
    facts = build_trip_facts(make_raw_trips_df(spark, [trip()]), zones)
    scored, _ = train_and_test(facts, zones, PRICE, 2023, str(tmp_path))
    assert_rows(scored.select("predicted"), [(None,)])


@pytest.mark.parametrize(
    ("plan", "target"),
    [(models.learn_trip_duration, DURATION), (models.learn_trip_price, PRICE)],
)
def test_all_holdout_trips_are_scored_despite_outliers(
    spark, awkward_dir, plan, target
):
    rows = plan(spark, awkward_dir).collect()
    holdout_df = read_facts(spark, awkward_dir).filter(
        f"pickup_year >= 2023 AND {target.column} > 0"
    )
    columns = [
        "pickup_datetime",
        "pickup_location_id",
        "dropoff_location_id",
        target.column,
    ]
    assert_rows([row[:4] for row in rows], holdout_df.select(*columns))
    assert all(0 < row[4] < math.inf for row in rows)


def test_scores_only_requests_with_valid_zones_date_and_time(spark, awkward_dir):
    scores = models.score_requests_with_saved_model(spark, awkward_dir)
    requests = read_table(spark, awkward_dir, "trip_requests")
    rows = scores.join(requests, "request_id").collect()
    known_zone_ids = {zone[0] for zone in awkward.EDGE_CASE_ZONES}
    valid_times = {"02:30:00", "08:15:59.999999", "08:45:00.5", "23:59:59"}
    assert len(rows) == requests.count()
    assert any(row.scored for row in rows)
    for row in rows:
        has_zones = {row.pickup_zone_id, row.dropoff_zone_id} <= known_zone_ids
        has_datetime = bool(row.pickup_date) and row.pickup_time in valid_times
        assert row.scored == (has_zones and has_datetime)
        for value in (row.predicted_minutes, row.predicted_price):
            assert 0 < value < math.inf if row.scored else value is None


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir, tmp_path):
    zones = read_zones(spark, medium_dir)
    result, error = forecast.backtest_year(
        read_facts(spark, medium_dir), zones, 2023, tmp_path
    )
    rows = result.collect()
    assert len({row[:2] for row in rows}) == len(rows) == 12 * zones.count()
    assert all(0 <= row.forecast_trips < math.inf for row in rows)
    assert error.forecast == pytest.approx(sum((row[2] - row[3]) ** 2 for row in rows))
    assert error.forecast < error.same_month_last_year
    stored_errors = forecast.get_errors_table(spark, tmp_path).read()
    assert_rows(stored_errors, [(2023, error.forecast, error.same_month_last_year)])


def test_future_months_do_not_leak_into_forecast(spark, zones):
    def run_forecast(future_trips):
        rows = [(1, date(2022, 11, 1), 10), (2, date(2023, 1, 1), future_trips)]
        pickups = create_local_df(
            spark, rows, "zone_id long, trip_month date, trips long"
        )
        return forecast.forecast_pickups(pickups, zones, date(2023, 1, 1))

    assert_rows(run_forecast(1), run_forecast(1000))


def test_trend_and_seasonality_are_robust_to_outlier_months():
    months = np.arange(84)
    series = 1000 * 1.01**months * (1 + 0.3 * np.sin(months * np.pi / 6))
    history = series[:72].copy()
    history[30:34] = 0
    assert forecast.forecast_series(history, 12) == pytest.approx(series[72:], rel=0.05)


@pytest.mark.parametrize(
    "history", [[], [0] * 30, [5] + [0] * 29, [0] * 29 + [5], [3, 4]]
)
def test_sparse_history_gives_finite_non_negative_forecast(history):
    predicted = forecast.forecast_series(np.array(history, dtype=float), 12)
    assert (
        len(predicted) == 12 and np.isfinite(predicted).all() and (predicted >= 0).all()
    )


@pytest.mark.parametrize("dataset", ["awkward_dir", "medium_dir"])
def test_zones_are_assigned_to_nearest_centroid(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    rows = (
        models.cluster_zones_by_hourly_demand(spark, data_dir)
        .orderBy("zone_id")
        .collect()
    )
    shares = np.array([row.hour_shares for row in rows])
    cluster_ids = np.array([row.cluster_id for row in rows])
    assert list(dict.fromkeys(cluster_ids)) == [0, 1, 2, 3]
    assert shares.sum(axis=1) == pytest.approx(1)
    centroids = np.array(
        [shares[cluster_ids == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(shares[:, None] - centroids, axis=2)
    assert [row.centre_distance for row in rows] == pytest.approx(
        distances.min(axis=1), abs=1e-6
    )
    assert_rows(cluster_zones(read_facts(spark, data_dir).repartition(5)), rows)


@pytest.mark.parametrize(
    ("hours", "expected"), [([8, 8, 8], [0, 0, 0]), ([9, 8, 9], [0, 1, 0])]
)
def test_cluster_count_does_not_exceed_distinct_profiles(spark, zones, hours, expected):
    trips = [
        trip(datetime(2023, 12, 5, hour), route=(zone, 1))
        for zone, hour in enumerate(hours, 1)
    ]
    rows = (
        cluster_zones(build_trip_facts(make_raw_trips_df(spark, trips), zones))
        .orderBy("zone_id")
        .collect()
    )
    assert [row.cluster_id for row in rows] == expected


def test_clustering_raises_if_not_converged(spark, medium_dir, monkeypatch):
    monkeypatch.setattr(clusters, "_MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        cluster_zones(read_facts(spark, medium_dir))
