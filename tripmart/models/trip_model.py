"""Models that predict a trip's duration or price from its two zones and its pickup time.

The log of the target is modelled as a sum of borough, route, year and hour effects. Each effect is
the mean residual of the preceding terms, shrunk towards zero for levels with few trips, so an
unseen route falls back to its borough effect. Such a model needs only counts and means: training
aggregates the trips once by route and once by hour, and scoring is a few lookup joins.
"""

import logging
from dataclasses import astuple, dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    expr,
    greatest,
    hour,
    least,
    lit,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from tripmart.functions.clock import calendar_date, hour_start
from tripmart.operators.dimensions import with_zone_names
from tripmart.operators.joins import Lookup
from tripmart.schemas import ZONES
from tripmart.session import run_concurrently, create_local_df
from tripmart.sources.scratch import checkpoint
from tripmart.sources.tables import ParquetTable, Snapshots

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Target:
    """The column to predict."""

    column: str


DURATION = Target("trip_duration_minutes")
PRICE = Target("total_amount")

# Training values are clipped to the target's tail percentiles, widened by this factor.
_TAIL_PERCENTILES = [0.01, 0.99]
_PLAUSIBLE_FACTOR = 2.0


@dataclass(frozen=True)
class Term:
    """A categorical feature: the SQL that encodes its level, and its shrinkage as a pseudo-count.

    Terms are saved with the model so that scoring uses the same features as training.
    """

    name: str
    level_sql: str
    shrinkage: float


@dataclass(frozen=True)
class Evaluation:
    """Absolute errors on held-out trips, for the model and for a training-median baseline."""

    trips: int
    mean_error: float | None
    baseline_mean_error: float | None
    median_error: float | None
    baseline_median_error: float | None


_EVALUATION_SCHEMA = (
    "trips bigint, mean_error double, baseline_mean_error double, "
    "median_error double, baseline_median_error double"
)
_ZONE_IDS = ["pickup_location_id", "dropoff_location_id"]
_TABLES = {
    "spec": "intercept double, plausible_range array<double>, "
    "terms array<struct<name:string,level_sql:string,shrinkage:double>>",
    "effects": "term string, level bigint, effect double",
    "zones": ZONES,
}

_PLACE_TERMS = (
    Term(
        "boroughs",
        "if(pickup_location_id = dropoff_location_id, 0, "
        "xxhash64(pickup_borough, '>', dropoff_borough))",
        shrinkage=5.0,
    ),
    Term(
        "route",
        "xxhash64(least(pickup_location_id, dropoff_location_id), "
        "greatest(pickup_location_id, dropoff_location_id))",
        shrinkage=0.3,
    ),
)


def _build_time_terms(first_year: int, last_year: int) -> tuple[Term, ...]:
    """Build the year and hour terms. Years are clamped to the training range."""
    year_sql = f"least(greatest(year(pickup_datetime), {first_year}), {last_year})"
    hour_sql = "hour(pickup_datetime) + if(weekday(pickup_datetime) >= 5, 24, 0)"
    return Term("year", year_sql, shrinkage=20.0), Term(
        "hour", hour_sql, shrinkage=20.0
    )


def _with_level(df: DataFrame, term: Term) -> DataFrame:
    return df.withColumn("level", expr(term.level_sql).cast("long"))


def _add_effects(
    df: DataFrame, effects: dict[Term, Lookup], column: str, sign: int
) -> DataFrame:
    """Add effects to a column, or subtract them. Levels unseen in training contribute zero."""
    for term, lookup in effects.items():
        joined = lookup.join(_with_level(df, term), ["level"])
        df = joined.withColumn(column, col(column) + sign * zeroifnull("effect")).drop(
            "effect"
        )
    return df


def _aggregate_residuals(trips: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the row count (``trips``) and mean residual (``unexplained``) of each group."""
    return trips.groupBy(*keys).agg(
        count("*").alias("trips"), avg("unexplained").alias("unexplained")
    )


def _fit_terms(aggregates: DataFrame, terms: tuple[Term, ...]) -> dict[Term, Lookup]:
    effects = {}
    for term in terms:
        residuals = _with_level(
            _add_effects(aggregates, effects, "unexplained", -1), term
        )
        effect = F.sum(col("trips") * col("unexplained")) / (
            F.sum("trips") + term.shrinkage
        )
        effects[term] = Lookup.measured(
            residuals.groupBy("level").agg(effect.alias("effect"))
        )
    return effects


@dataclass(frozen=True)
class TripModel:
    """A fitted model, with the terms and zone lookup needed to build its features."""

    intercept: float | None
    plausible_range: list[float] | None
    effects: dict[Term, Lookup]
    zones: DataFrame

    @classmethod
    def fit(cls, facts: DataFrame, zones: DataFrame, target: Target) -> "TripModel":
        """Fit a model on the facts with a positive target. The target may be in any unit."""
        label = col(target.column).cast("double")
        tails = _approx_percentile(facts, target, _TAIL_PERCENTILES)
        if tails is None:
            return cls(None, None, {}, zones)
        lower_bound = tails[0] / _PLAUSIBLE_FACTOR
        upper_bound = tails[1] * _PLAUSIBLE_FACTOR
        clipped = least(greatest(label, lit(lower_bound)), lit(upper_bound))
        trips = facts.filter(label > 0).select(
            "pickup_datetime", *_ZONE_IDS, F.log(clipped).alias("unexplained")
        )
        route_stats = checkpoint(
            with_zone_names(_aggregate_residuals(trips, *_ZONE_IDS), zones)
        )
        overall_mean = F.sum(col("trips") * col("unexplained")) / F.sum("trips")
        intercept = route_stats.agg(overall_mean).first()[0]
        centred = {"unexplained": col("unexplained") - intercept}
        location_effects = _fit_terms(route_stats.withColumns(centred), _PLACE_TERMS)

        pickup = col("pickup_datetime")
        pickup_hour = hour_start(calendar_date(pickup), hour(pickup)).alias(
            "pickup_datetime"
        )
        enriched = with_zone_names(trips.withColumns(centred), zones)
        residuals = _add_effects(enriched, location_effects, "unexplained", -1)
        hourly_stats = checkpoint(_aggregate_residuals(residuals, pickup_hour))
        year_range = hourly_stats.agg(
            F.year(F.min(pickup)), F.year(F.max(pickup))
        ).first()
        effects = location_effects | _fit_terms(
            hourly_stats, _build_time_terms(*year_range)
        )
        return cls(intercept, [lower_bound, upper_bound], effects, zones)

    def predict(self, trips: DataFrame, output_column: str) -> DataFrame:
        """Add a prediction based on ``pickup_datetime`` and the two ``*_location_id`` columns.

        Predictions are positive, or null if the model was fitted without any trips.
        """
        intercept = lit(self.intercept).cast("double").alias("logarithm")
        inputs = trips.select(
            struct("*").alias("row"), "pickup_datetime", *_ZONE_IDS, intercept
        )
        scored = _add_effects(
            with_zone_names(inputs, self.zones), self.effects, "logarithm", 1
        )
        return scored.select("row.*", exp("logarithm").alias(output_column))

    def save(self, path: str) -> None:
        """Save the model as a new version under ``path``."""
        spark = self.zones.sparkSession
        terms = [vars(term) for term in self.effects]
        spec = create_local_df(
            spark, [(self.intercept, self.plausible_range, terms)], _TABLES["spec"]
        )
        effect_dfs = [
            lookup.table.select(lit(term.name).alias("term"), "level", "effect")
            for term, lookup in self.effects.items()
        ]
        effects = reduce(
            DataFrame.union, effect_dfs, create_local_df(spark, [], _TABLES["effects"])
        )
        Snapshots(spark, path, _TABLES).write(
            spec=spec, effects=effects, zones=self.zones
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TripModel":
        """Load the latest model version saved under ``path``."""
        snapshot = Snapshots(spark, path, _TABLES).read()
        spec = snapshot["spec"].first()
        if spec is None:
            raise FileNotFoundError(f"no model is saved under {path}")
        effects_df = snapshot["effects"]
        effects = {
            Term(**term.asDict()): Lookup.of(
                effects_df.filter(col("term") == term.name).drop("term")
            )
            for term in spec.terms
        }
        return cls(spec.intercept, spec.plausible_range, effects, snapshot["zones"])


def _approx_percentile(
    facts: DataFrame, target: Target, share: float | list[float]
) -> float | list[float] | None:
    """Return approximate percentiles of the target's positive values, or None if it has none."""
    label = col(target.column).cast("double")
    return facts.agg(percentile_approx(when(label > 0, label), share, 1000)).first()[0]


def evaluate(
    model: TripModel, held_out: DataFrame, target: Target, baseline: float | None
) -> Evaluation:
    """Evaluate a model and a constant baseline on held-out trips. Medians are approximate."""
    actual = col(target.column).cast("double")
    errors = model.predict(held_out.filter(actual > 0), "predicted").select(
        F.abs(actual - col("predicted")).alias("model"),
        F.abs(actual - lit(baseline)).alias("baseline"),
    )
    metrics = errors.agg(
        count("*"),
        *[avg(name) for name in errors.columns],
        *[percentile_approx(name, 0.5, 1000) for name in errors.columns],
    )
    return Evaluation(*metrics.first())


def split_by_year(facts: DataFrame, year: int) -> tuple[DataFrame, DataFrame]:
    """Split facts into those picked up before ``year`` and those from ``year`` onwards.

    A fact's pickup is always in its ``source_month``, and filtering on that enables file skipping.
    """
    is_before_cutoff = col("source_month") < date(year, 1, 1)
    return facts.filter(is_before_cutoff), facts.filter(~is_before_cutoff)


def train_and_test(
    facts: DataFrame, zones: DataFrame, target: Target, first_test_year: int, path: str
) -> tuple[DataFrame, Evaluation]:
    """Train on earlier years; return the test trips with ``predicted``, and the evaluation.

    The model is saved under ``path``, and its evaluation is appended to ``evaluations`` there.
    """
    spark = facts.sparkSession
    training, held_out = split_by_year(facts, first_test_year)
    compute_median = partial(_approx_percentile, training, target, 0.5)
    model, baseline = run_concurrently(
        spark, [partial(TripModel.fit, training, zones, target), compute_median]
    )
    evaluation, _ = run_concurrently(
        spark,
        [
            partial(evaluate, model, held_out, target, baseline),
            partial(model.save, path),
        ],
    )
    log.info("%s: %s", target.column, evaluation)
    evaluations = ParquetTable(spark, path, "evaluations", _EVALUATION_SCHEMA)
    evaluations.append(
        create_local_df(spark, [astuple(evaluation)], evaluations.schema)
    )
    return (
        model.predict(held_out.filter(col(target.column) > 0), "predicted"),
        evaluation,
    )
