"""Models trained on a dataset's earlier years and tested on its later ones."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripmart.estimator.addresses import address_zones
from tripmart.estimator.estimates import build_address_lookup
from tripmart.models import trip_model
from tripmart.models.clusters import cluster_zones
from tripmart.models.forecast import backtest_year
from tripmart.models.scoring import score_requests
from tripmart.models.trip_model import DURATION, PRICE, Target, TripModel
from tripmart.plans.inputs import read_facts, read_zones
from tripmart.session import run_concurrently
from tripmart.sources.dataset import read_tables
from tripmart.sources.scratch import Scratch

FIRST_TEST_YEAR = 2023


def _predict_held_out_trips(
    spark: SparkSession,
    data_dir: str,
    target: Target,
    actual_col: str,
    predicted_col: str,
) -> DataFrame:
    facts = read_facts(spark, data_dir)
    zones = read_zones(spark, data_dir)
    model_path = Scratch(spark, "model").path
    predictions, _ = trip_model.train_and_test(
        facts, zones, target, FIRST_TEST_YEAR, model_path
    )
    return predictions.select(
        "pickup_datetime",
        "pickup_location_id",
        "dropoff_location_id",
        target.column,
        "predicted",
    ).toDF("pickup_datetime", "pulocationid", "dolocationid", actual_col, predicted_col)


def learn_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a duration model and return actual and predicted minutes for held-out trips."""
    return _predict_held_out_trips(
        spark, data_dir, DURATION, "actual_minutes", "predicted_minutes"
    )


def learn_trip_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a price model and return actual and predicted prices for held-out trips."""
    return _predict_held_out_trips(
        spark, data_dir, PRICE, "total_amount", "predicted_price"
    )


def score_requests_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the duration and price models, then score every request."""
    train_facts, _ = trip_model.split_by_year(
        read_facts(spark, data_dir), FIRST_TEST_YEAR
    )
    zones = read_zones(spark, data_dir)
    model_dir = Scratch(spark, "models")

    def fit_save_and_reload(target: Target) -> TripModel:
        TripModel.fit(train_facts, zones, target).save(model_dir / target.column)
        return TripModel.load(spark, model_dir / target.column)

    models = run_concurrently(
        spark, [partial(fit_save_and_reload, target) for target in (DURATION, PRICE)]
    )
    requests, gazetteer, shapes = read_tables(
        spark, data_dir, "trip_requests", "gazetteer", "zone_shapes"
    )
    return score_requests(
        requests, build_address_lookup(address_zones(gazetteer, shapes)), *models
    )


def forecast_zone_demand(
    spark: SparkSession, data_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Forecast each zone's monthly pickups one year ahead and return them with the actuals.

    Error metrics for the forecast and a seasonal naive baseline (the previous year's values) are
    written to ``report_dir``.
    """
    facts = read_facts(spark, data_dir)
    zones = read_zones(spark, data_dir)
    report_dir = report_dir or Scratch(spark, "forecast").path
    forecast, _ = backtest_year(facts, zones, FIRST_TEST_YEAR, report_dir)
    return forecast


def cluster_zones_by_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by hourly demand profile, for shift planning."""
    return cluster_zones(read_facts(spark, data_dir))
