"""Forecast monthly pickups per zone.

Most zones have too few trips to estimate their own trend or seasonality, so the forecast is
top-down: the citywide series is projected and then allocated to zones by their recent share.
"""

import logging
from dataclasses import astuple, dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, posexplode, try_divide, zeroifnull

from tripmart.functions.clock import month_start, calendar_month_diff
from tripmart.months import add_months, month_range
from tripmart.session import create_local_df
from tripmart.sources.scratch import checkpoint
from tripmart.sources.tables import ParquetTable

log = logging.getLogger(__name__)

_YEAR = 12
_SHARE_HALF_LIFE_MONTHS = 18
_MONTHLY_TREND_DAMPING = 0.98


@dataclass(frozen=True)
class ForecastMetrics:
    """Sums of squared errors for the forecast and the seasonal naive baseline."""

    forecast: float
    same_month_last_year: float


def count_monthly_pickups(facts: DataFrame) -> DataFrame:
    """Count ``trips`` per pickup ``zone_id`` and ``trip_month``."""
    return facts.groupBy(
        col("pickup_location_id").alias("zone_id"),
        month_start(col("pickup_date")).alias("trip_month"),
    ).agg(count("*").alias("trips"))


def forecast_series(history: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast a monthly series as the product of level, damped trend and seasonality.

    Seasonality and trend use medians for robustness to outliers. They cannot be separated with
    less than two years of history, so shorter series fall back to the recent mean.
    """
    recent = history[-_YEAR:]
    if len(history) < 2 * _YEAR or not recent.any():
        return np.full(horizon, recent.mean() if len(recent) else 0.0)

    kernel = np.r_[0.5, np.ones(_YEAR - 1), 0.5] / _YEAR
    moving_avg = np.convolve(history, kernel, mode="valid")
    positions = np.flatnonzero(moving_avg) + _YEAR // 2
    ratios = history[positions] / moving_avg[moving_avg > 0]
    ratios_by_month = [ratios[positions % _YEAR == month] for month in range(_YEAR)]
    seasonality = np.array(
        [np.median(values) if len(values) else 1.0 for values in ratios_by_month]
    )
    seasonality = (
        seasonality / seasonality.mean() if seasonality.any() else np.ones(_YEAR)
    )

    prior_year = history[-2 * _YEAR : -_YEAR]
    is_comparable = (recent > 0) & (prior_year > 0)
    yoy_log_growth = np.log(recent[is_comparable] / prior_year[is_comparable])
    monthly_growth = np.median(yoy_log_growth) / _YEAR if len(yoy_log_growth) else 0.0

    # The level refers to the midpoint of the last year, six months before the first forecast.
    damped_steps = np.cumsum(
        _MONTHLY_TREND_DAMPING ** np.arange(1, _YEAR // 2 + horizon + 1)
    )
    trend = np.exp(monthly_growth * damped_steps[-horizon:])
    return (
        recent.mean() * trend * seasonality[(len(history) + np.arange(horizon)) % _YEAR]
    )


def forecast_pickups(
    pickups: DataFrame, zones: DataFrame, start: date, horizon: int = _YEAR
) -> DataFrame:
    """Return ``forecast_trips`` per zone and month from ``start``, using only earlier months."""
    history = pickups.filter(col("trip_month") < start)
    city_totals = dict(history.groupBy("trip_month").agg(F.sum("trips")).collect())
    history_months = month_range(min(city_totals, default=start), add_months(start, -1))
    series = np.array(
        [city_totals.get(month, 0) for month in history_months], dtype=float
    )
    city_forecast = forecast_series(series, horizon)

    # Weight months by recency rather than volume, so a single outlier month cannot dominate.
    decay = 0.5 ** (1 / _SHARE_HALF_LIFE_MONTHS)
    total_weight = float((series > 0) @ decay ** np.arange(len(series), 0, -1))
    weight = F.pow(lit(decay), calendar_month_diff(col("trip_month"), lit(start)))
    monthly_share = col("trips") / F.sum("trips").over(Window.partitionBy("trip_month"))
    shares = (
        history.withColumn("weighted", monthly_share * weight)
        .groupBy("zone_id")
        .agg(try_divide(F.sum("weighted"), lit(total_weight)).alias("share"))
    )
    return (
        zones.select(col("locationid").alias("zone_id"))
        .join(shares, "zone_id", "left")
        .select(
            "*", posexplode(lit(city_forecast.tolist())).alias("step", "city_trips")
        )
        .select(
            "zone_id",
            F.add_months(lit(start), col("step")).alias("trip_month"),
            (zeroifnull("share") * col("city_trips")).alias("forecast_trips"),
        )
    )


def get_errors_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of error metrics for all backtests recorded under ``path``."""
    schema = "test_year int, squared_error double, baseline_squared_error double"
    return ParquetTable(spark, path, "evaluations", schema)


def backtest_year(
    facts: DataFrame, zones: DataFrame, year: int, path: str
) -> tuple[DataFrame, ForecastMetrics]:
    """Forecast ``year`` from prior years and return it with ``actual_trips`` and error metrics.

    The forecast and baseline errors are appended to the table from ``get_errors_table``.
    """
    pickups = checkpoint(count_monthly_pickups(facts))
    join_keys = ["zone_id", "trip_month"]
    baseline_df = pickups.withColumn("trip_month", F.add_months("trip_month", _YEAR))
    comparison_df = checkpoint(
        forecast_pickups(pickups, zones, date(year, 1, 1))
        .join(pickups.withColumnRenamed("trips", "actual_trips"), join_keys, "left")
        .join(baseline_df.withColumnRenamed("trips", "last_year"), join_keys, "left")
        .fillna(0, ["actual_trips", "last_year"])
    )
    squared_errors = [
        zeroifnull(F.sum((col(name) - col("actual_trips")) ** 2))
        for name in ("forecast_trips", "last_year")
    ]
    metrics = ForecastMetrics(*comparison_df.agg(*squared_errors).first())
    log.info("pickups in %d: %s", year, metrics)
    errors_table = get_errors_table(facts.sparkSession, path)
    errors_table.append(
        create_local_df(
            facts.sparkSession, [(year, *astuple(metrics))], errors_table.schema
        )
    )
    return comparison_df.select(*join_keys, "actual_trips", "forecast_trips"), metrics
