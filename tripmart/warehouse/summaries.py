"""Persisted aggregates that are updated incrementally by month, without rescanning all trips."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, year, zeroifnull

from tripmart.functions.numbers import money_sum
from tripmart.operators import routes
from tripmart.operators.cleaning import build_trip_facts
from tripmart.operators.cubes import cube
from tripmart.session import create_local_df
from tripmart.sources.scratch import checkpoint
from tripmart.sources.tables import Snapshots
from tripmart.warehouse.store import Warehouse

_MONTHS_SCHEMA = "source_month date, version string"


class RevenueCube:
    """Trips and revenue by pickup year and month, with all subtotals, stored under ``path``."""

    KEYS = ["trip_year", "trip_month"]
    _SCHEMA = "trip_year int, trip_month int, grouping_level int, trips long, revenue decimal(28,2)"

    def __init__(self, spark: SparkSession, path: str):
        self._snapshots = Snapshots(spark, path, {"cells": self._SCHEMA})

    def read(self) -> DataFrame:
        """Return the current snapshot of the cube, unaffected by later refreshes."""
        return self._snapshots.read()["cells"]

    def refresh(self, raw_df: DataFrame, zones: DataFrame) -> None:
        """Overwrite each source month present in ``raw_df``, dropping cells left without facts."""
        updated_df = (
            build_trip_facts(raw_df, zones)
            .groupBy("pickup_year", "pickup_month")
            .agg(count("*"), money_sum("total_amount"))
            .toDF(*self.KEYS, "trips", "revenue")
        )
        source_months_df = raw_df.select(
            year("source_month"), F.month("source_month")
        ).distinct()
        unchanged_df = (
            self.read()
            .filter(col("grouping_level") == 0)
            .drop("grouping_level")
            .join(source_months_df.toDF(*self.KEYS), self.KEYS, "left_anti")
        )
        cube_df = cube(
            unchanged_df.unionByName(updated_df),
            self.KEYS,
            trips=zeroifnull(F.sum("trips")),
            revenue=money_sum("revenue"),
        )
        self._snapshots.write(cells=cube_df)


class RouteHistory:
    """The estimator's route totals, overall and by month, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        schemas = {
            "routes": f"zone_a bigint, zone_b bigint, {routes.TOTALS_SCHEMA}",
            "monthly": f"source_month date, zone_a bigint, zone_b bigint, {routes.TOTALS_SCHEMA}",
            "months": _MONTHS_SCHEMA,
        }
        self._snapshots = Snapshots(spark, path, schemas)

    def totals(self) -> DataFrame:
        """Return the current snapshot of the route totals, unaffected by later merges."""
        return self._snapshots.read()["routes"]

    def averages(self) -> DataFrame:
        """Return the trip count, mean duration and mean price for each route."""
        return self.totals().select(
            *routes.ROUTE_KEY, "trips", *routes.average_columns()
        )

    def _versions(self) -> dict[date, str | None]:
        return dict(self._snapshots.read()["months"].collect())

    def months(self) -> list[date]:
        """Return the merged months in chronological order."""
        return sorted(self._versions())

    def merge(
        self, facts_df: DataFrame, candidate_months: Iterable[date]
    ) -> list[date]:
        """Merge the facts for candidate months not already merged, and return those months."""
        versions = self._versions()
        new_months = sorted(set(candidate_months).difference(versions))
        self._replace(facts_df, new_months, versions | dict.fromkeys(new_months))
        return new_months

    def outdated_months(self, warehouse: Warehouse) -> list[date]:
        """Return the months loaded, overwritten, appended to or emptied since the last merge."""
        changed_versions = self._versions().items() ^ warehouse.month_versions().items()
        return sorted({month for month, _ in changed_versions})

    def refresh(self, warehouse: Warehouse) -> list[date]:
        """Sync with the warehouse by reading only the outdated months, and return those months."""
        outdated = self.outdated_months(warehouse)
        self._replace(
            warehouse.trips(dates=False), outdated, warehouse.month_versions()
        )
        return outdated

    def _replace(self, facts_df: DataFrame, months: list[date], versions: dict) -> None:
        if not months:
            return
        is_replaced = col("source_month").isin(months)
        updated_df = routes.compute_route_totals(
            facts_df.filter(is_replaced), "source_month"
        )
        unchanged_df = self._snapshots.read()["monthly"].filter(~is_replaced)
        monthly_df = checkpoint(unchanged_df.unionByName(updated_df))
        self._snapshots.write(
            routes=monthly_df.groupBy(*routes.ROUTE_KEY).agg(
                *routes.merged_total_aggs()
            ),
            monthly=monthly_df,
            months=create_local_df(
                self._spark, versions.items(), _MONTHS_SCHEMA
            ).coalesce(1),
        )
