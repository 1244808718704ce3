"""The warehouse: seven Parquet tables and a quarantine table under one root directory."""

import json
import logging
from collections.abc import Collection
from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, make_date
from pyspark.sql.types import IntegerType, StructField, StructType

from tripmart.functions.codes import CODES
from tripmart.functions.numbers import money_sum
from tripmart.operators import dimensions, integrity
from tripmart.operators.sampling import UNSAMPLED, Sampling
from tripmart.schemas import (
    DATETIME_DIM,
    LOCATION_DIM,
    MAX_TEXT_LENGTH,
    TRIP_ENDS,
    TRIP_FACT,
    TRIP_FILE,
    ZONES,
)
from tripmart.session import run_concurrently
from tripmart.sources.files import Folder
from tripmart.sources.tables import ParquetTable, Partition

log = logging.getLogger(__name__)

# Each month is partitioned by delivery: its monthly file, a streaming micro-batch, a replay and
# so on. Rerunning a delivery overwrites only its own partition.
_DELIVERY_PARTITION_SCHEMA = "source_month date, delivery string"
MONTHLY_FILE = "file"
# Time columns are too high-cardinality to dictionary-encode; trying takes 25% of the write time.
_FACT_ENCODING = {f"parquet.enable.dictionary#{end}_time": "false" for end in TRIP_ENDS}
_QUARANTINE_SCHEMA = StructType([*TRIP_FILE, StructField("replays", IntegerType())])
_SAMPLING_FILE = "sampling.json"


class UnfinishedLoadError(RuntimeError):
    """A load stopped between writing a month's facts and its date rows, or is still running."""


class Warehouse:
    """Provides access to the tables under ``root``. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        self._folder = Folder(spark, self.root)
        make_table = partial(ParquetTable, spark, self.root)
        self.trip_fact = make_table(
            "trip_fact", TRIP_FACT, _DELIVERY_PARTITION_SCHEMA, _FACT_ENCODING
        )
        self.quarantine = make_table(
            "quarantine", _QUARANTINE_SCHEMA, _DELIVERY_PARTITION_SCHEMA
        )
        self.datetime_dim = make_table(
            DATETIME_DIM.name, DATETIME_DIM.schema, "source_month date"
        )
        self.location_dim = make_table(LOCATION_DIM.name, LOCATION_DIM.schema)
        self.code_dims = [
            make_table(code.dimension.name, code.dimension.schema) for code in CODES
        ]

    def is_created(self) -> bool:
        return all(table.exists() for table in (self.location_dim, *self.code_dims))

    def require_created(self) -> None:
        """Raise if no warehouse exists at the root; loading there would quarantine every trip."""
        if not self.is_created():
            raise FileNotFoundError(
                f"there is no warehouse at {self.root}; backfill creates one"
            )

    def recorded_sampling(self) -> Sampling | None:
        if not self._folder.exists(_SAMPLING_FILE):
            return None
        return Sampling(**json.loads(self._folder.read_text(_SAMPLING_FILE)))

    def sampling(self, drop: float | None = None, seed: int | None = None) -> Sampling:
        """Return the sampling settings used by all loads. Any arguments must match them.

        Sums across months with different drop fractions would be meaningless. If no fraction has
        been recorded yet, ``drop`` must be passed once and is then persisted.
        """
        recorded = self.recorded_sampling()
        requested = (recorded or UNSAMPLED).overridden(drop, seed)
        if recorded is None:
            if drop is None:
                raise ValueError(
                    f"{self.root} has no record of its drop share; name it once"
                )
            self._folder.write_text(_SAMPLING_FILE, json.dumps(asdict(requested)))
        elif requested != recorded and (requested.drop or recorded.drop):
            raise ValueError(
                f"{self.root} was built with {recorded} and cannot take {requested}"
            )
        return requested

    def create(self, zones: DataFrame, sampling: Sampling = UNSAMPLED) -> "Warehouse":
        """Create the seven tables and populate the route and code dimensions, if missing."""
        self.sampling(sampling.drop, sampling.seed)
        self.trip_fact.create()
        self.datetime_dim.create()
        code_dim_dfs = dimensions.build_code_dimensions(self.spark)
        writes = [
            partial(table.overwrite, code_dim_dfs[table.name].coalesce(1))
            for table in self.code_dims
            if not table.exists()
        ]
        if not self.location_dim.exists():
            writes.append(partial(self.write_zones, zones))
        run_concurrently(self.spark, writes)
        return self

    def write_zones(self, zones: DataFrame) -> None:
        """Validate and overwrite the route dimension. ``zones`` must include every stored zone."""
        routes = dimensions.build_location_dimension(zones)
        overlong_df = dimensions.find_overlong_zone_names(zones).select("locationid")
        check_key = partial(
            integrity.require_primary_key, routes, LOCATION_DIM.key, "location_dim"
        )
        overlong_rows, _ = run_concurrently(
            self.spark, [overlong_df.collect, check_key]
        )
        for (zone_id,) in overlong_rows:
            log.warning(
                "zone %s has a name of over %d characters", zone_id, MAX_TEXT_LENGTH
            )
        self.location_dim.overwrite(routes)
        self._folder.touch(self._routes_certificate())

    def _routes_certificate(self) -> str:
        return (
            f"_checked/{self.location_dim.name}-{self.location_dim.versions().get('')}"
        )

    def has_checked_routes(self) -> bool:
        """Return whether the route dimension is unchanged since ``write_zones`` validated it."""
        return self._folder.exists(self._routes_certificate())

    def write_facts(self, facts: DataFrame, partitions: Collection[Partition]) -> None:
        """Overwrite partitions. Files are sorted by route for data skipping on route filters."""
        sorted_facts = facts.sortWithinPartitions(
            "source_month", "delivery", LOCATION_DIM.key
        )
        self.trip_fact.write_partitions(sorted_facts, partitions)

    def zones(self) -> DataFrame:
        """Return the zones that the route dimension was built from."""
        return (
            self.location_dim.read()
            .filter(col("pickup_location_id") == col("dropoff_location_id"))
            .select("pickup_location_id", "pickup_borough", "pickup_zone")
            .toDF(*ZONES.names)
        )

    def fixed_dimensions(self) -> dict[str, DataFrame]:
        """Return the five dimensions that trip loads do not modify, keyed by name."""
        return {
            table.name: table.rows() for table in (self.location_dim, *self.code_dims)
        }

    def tables(self) -> dict[str, DataFrame]:
        """Return all seven tables keyed by name, dimensions first."""
        return {
            self.datetime_dim.name: self.datetime_dim.rows(),
            **self.fixed_dimensions(),
            self.trip_fact.name: self.trip_fact.rows(),
        }

    def sql(self, query: str, args: dict | None = None) -> DataFrame:
        """Run one SQL query over the seven tables; ``args`` bind its ``:name`` parameters.

        The tables are exposed as CTEs scoped to the query, so the session's views are unaffected.
        """
        self.require_whole()
        tables = self.tables()
        ctes = ", ".join(f"{name} AS (TABLE {{{name}}})" for name in tables)
        body = query.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
        return self.spark.sql(f"WITH {ctes} (\n{body}\n)", args, **tables)

    def trips(self, dates: bool = True, locations: bool = True) -> DataFrame:
        """Return the stored facts joined to the date and route dimensions, for reporting."""
        self.require_whole()
        trips = self.trip_fact.read()
        if locations:
            trips = dimensions.join_dimension(
                trips, LOCATION_DIM, self.location_dim.rows()
            )
        if dates:
            trips = dimensions.join_dimension(
                trips, DATETIME_DIM, self.datetime_dim.rows()
            )
            for end in TRIP_ENDS:
                timestamp_str = concat(
                    col(f"{end}_date").cast("string"), lit(" "), f"{end}_time"
                )
                trips = trips.withColumn(
                    f"{end}_datetime", timestamp_str.cast("timestamp_ntz")
                )
        return trips

    def dated_months(self) -> set[date]:
        """Return the months that have rows in the date dimension."""
        return {
            date.fromisoformat(month) for (month,) in self.datetime_dim.partitions()
        }

    def _filed_months(self) -> set[date]:
        partitions = self.trip_fact.partitions()
        return {
            date.fromisoformat(month)
            for month, delivery in partitions
            if delivery == MONTHLY_FILE
        }

    def completed_months(self) -> set[date]:
        """Return the months whose file is loaded in both the fact table and the date dimension."""
        return self._filed_months() & self.dated_months()

    def unfinished_months(self) -> set[date]:
        """Return the months that have facts from a monthly file but no date dimension rows."""
        return self._filed_months() - self.dated_months()

    def require_whole(self) -> None:
        """Raise if a join to the date dimension would silently drop a month."""
        if months := sorted(self.unfinished_months()):
            formatted_months = ", ".join(f"{month:%Y-%m}" for month in months)
            raise UnfinishedLoadError(
                f"the load of {formatted_months} has not finished; await or repeat it"
            )

    def month_versions(self) -> dict[date, str]:
        """Map each month with facts to a version that changes whenever its facts change."""
        return {
            date.fromisoformat(month): version
            for month, version in self.trip_fact.versions().items()
        }

    def latest_month(self, months: Collection[date] | None = None) -> date | None:
        """Return the date dimension's latest pickup month, if any, optionally within ``months``.

        Year and month are compared together: taking their maxima separately would still give
        December after a new year has begun.
        """
        max_pickup_month = F.max(make_date("pickup_year", "pickup_month", lit(1)))
        months_to_read = sorted(self.dated_months() if months is None else months)[-1:]
        return (
            self.datetime_dim.read((month.isoformat(),) for month in months_to_read)
            .agg(max_pickup_month)
            .first()[0]
        )

    def key_violations(self) -> DataFrame:
        """Return all primary and foreign key violations in the stored tables."""
        return integrity.find_stored_key_violations(self.tables())

    def verify(self) -> None:
        """Raise ``IntegrityError`` if there are any key violations."""
        integrity.require_no_violations(
            self.key_violations(), f"the warehouse {self.root}"
        )

    def month_totals(self, months: DataFrame) -> DataFrame:
        """Return stored ``facts``, ``date_pairs`` and ``revenue`` per given ``source_month``."""
        fact_totals = (
            self.trip_fact.read()
            .groupBy("source_month")
            .agg(count("*").alias("facts"), money_sum("total_amount").alias("revenue"))
        )
        dates = self.datetime_dim.read()
        pair_counts = dates.groupBy("source_month").agg(count("*").alias("date_pairs"))
        totals = months.join(fact_totals, "source_month", "left").join(
            pair_counts, "source_month", "left"
        )
        measures = ["facts", "date_pairs", "revenue"]
        return totals.fillna(0, measures).select(*months.columns, *measures)
