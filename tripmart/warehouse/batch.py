"""Profile, validate and write one delivery of raw trips to the warehouse."""

import logging
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tripmart.functions.codes import CODE_KEYS, CODES
from tripmart.operators import cleaning, integrity
from tripmart.operators.joins import Lookup
from tripmart.schemas import DATETIME_DIM, LOCATION_DIM
from tripmart.session import run_concurrently
from tripmart.sources.layout import (
    fits_single_sort_task,
    repartition_for_write,
    small_splits,
)
from tripmart.sources.scratch import checkpoint
from tripmart.sources.tables import Partition
from tripmart.warehouse.store import MONTHLY_FILE, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True, order=True)
class MonthReport:
    """Row counts for one month of one delivery. ``rejected`` includes the quarantined rows."""

    month: date
    delivery: str
    rows: int
    rejected: int
    facts: int
    quarantined: int
    unfit_rows: int
    date_pairs: int

    @property
    def partition(self) -> Partition:
        return self.month.isoformat(), self.delivery


@dataclass(frozen=True)
class TripBatch:
    """Raw rows that have been profiled and key-validated and are ready to write.

    Every write is idempotent. A month's old date rows are removed first and its new ones written
    last, so a month with date rows is complete and a partially failed load is detected as
    unfinished.
    """

    warehouse: Warehouse
    raw: DataFrame
    zones: Lookup
    dates: DataFrame
    reports: list[MonthReport]
    in_month_order: bool
    pieces: DataFrame | None

    @classmethod
    def prepare(
        cls,
        warehouse: Warehouse,
        raw: DataFrame,
        delivery: str | None = MONTHLY_FILE,
        in_month_order: bool = False,
    ) -> "TripBatch":
        """Profile the rows in one pass and validate all keys, without writing to the warehouse.

        With ``delivery=None``, ``raw`` must already have a ``delivery`` column. Rows known to be
        ``in_month_order``, such as those from monthly files, are written without a layout check
        unless a month is too large for one task. The counts for that check come from the same pass.
        Raises ``IntegrityError`` on a key violation.
        """
        warehouse.require_created()
        if delivery is not None:
            raw = raw.withColumn("delivery", lit(delivery))
        zones = Lookup.measured(warehouse.zones())
        profile, task_counts = _profile_with_task_counts(raw, zones)
        fact_profile = profile.filter(isnull("reason"))
        date_pairs = fact_profile.select("source_month", "pickup_date", "dropoff_date")
        # Date pairs are unique per delivery, so only multiple deliveries need deduplication.
        dates = cleaning.with_date_attributes(
            date_pairs.distinct() if delivery is None else date_pairs
        )
        steps = [
            partial(_build_month_reports, profile),
            partial(_check_keys, warehouse, fact_profile, dates),
        ]
        if not warehouse.has_checked_routes():
            steps.append(partial(_check_routes, warehouse, raw, zones))
        reports, *_ = run_concurrently(warehouse.spark, steps)
        if quarantined_count := sum(report.quarantined for report in reports):
            log.warning("%d trips have unknown zones", quarantined_count)
        if unfit_count := sum(report.unfit_rows for report in reports):
            log.warning(
                "%d trips have a value that does not fit its column", unfit_count
            )
        return cls(warehouse, raw, zones, dates, reports, in_month_order, task_counts)

    @property
    def _fact_partitions(self) -> set[Partition]:
        return {report.partition for report in self.reports if report.facts}

    @property
    def _quarantine_partitions(self) -> set[Partition]:
        return {report.partition for report in self.reports if report.quarantined}

    @property
    def _date_partitions(self) -> set[Partition]:
        return {(month,) for month, _ in self._fact_partitions}

    def only(self, months: Collection[date]) -> "TripBatch":
        """Return the batch filtered to the given months."""
        month_filter = col("source_month").isin(list(months))
        return replace(
            self,
            raw=self.raw.filter(month_filter),
            dates=self.dates.filter(month_filter),
            reports=[report for report in self.reports if report.month in months],
            # A filtered scan may skip files, which invalidates the per-task row counts.
            pieces=None,
        )

    def replace_months(self, months: Collection[date] | None = None) -> None:
        """Fully overwrite the batch's months, or the given months, with this batch."""
        month_keys = {
            month.isoformat()
            for month in months or [report.month for report in self.reports]
        }
        fact_table = self.warehouse.trip_fact
        quarantine_table = self.warehouse.quarantine
        date_table = self.warehouse.datetime_dim
        stale_partitions = {
            table: {
                partition
                for partition in table.partitions()
                if partition[0] in month_keys
            }
            for table in (fact_table, quarantine_table, date_table)
        }
        date_table.withdraw(stale_partitions[date_table])
        self.write_rows()
        fact_table.withdraw(stale_partitions[fact_table] - self._fact_partitions)
        quarantine_table.withdraw(
            stale_partitions[quarantine_table] - self._quarantine_partitions
        )
        self.write_dates()

    def add(self) -> None:
        """Add the batch to the existing data for its months."""
        self.write_rows()
        if self._date_partitions:
            existing_dates = self.warehouse.datetime_dim.read(self._date_partitions)
            new_dates = self.dates.join(existing_dates, DATETIME_DIM.key, "left_anti")
            self.warehouse.datetime_dim.append(self._one_task_per_month(new_dates))

    def write_rows(self) -> None:
        """Write this delivery's partitions of the fact and quarantine tables."""
        with small_splits(self.raw.sparkSession):
            run_concurrently(
                self.warehouse.spark, [self._write_quarantine, self._write_facts]
            )

    def write_dates(self) -> None:
        """Overwrite the date dimension partitions of the months that have facts."""
        dates = self._one_task_per_month(self.dates)
        self.warehouse.datetime_dim.write_partitions(dates, self._date_partitions)

    def _write_facts(self) -> None:
        # A row group cannot be split, so one task may read an entire monthly file.
        skip_repartition = self.in_month_order and all(
            fits_single_sort_task(report.rows) for report in self.reports
        )
        raw = (
            self.raw
            if skip_repartition
            else repartition_for_write(self.raw, "source_month", self.pieces)
        )
        valid_df = cleaning.filter_valid_trips(raw)
        derived_df = cleaning.derive_trip_fields(
            cleaning.filter_known_zones(valid_df, self.zones)
        )
        facts = cleaning.project_trip_fact(derived_df, "source_month", "delivery")
        self.warehouse.write_facts(facts, self._fact_partitions)

    def _write_quarantine(self) -> None:
        months = [report.month for report in self.reports if report.quarantined]
        if months:
            classified_df = cleaning.with_rejection_reason(
                self.only(months).raw, self.zones
            )
            quarantined_df = classified_df.filter(
                col("reason") == cleaning.UNKNOWN_ZONE
            )
            self.warehouse.quarantine.overwrite(
                quarantined_df.withColumn("replays", lit(0)).hint(
                    "rebalance", "source_month"
                )
            )

    def _one_task_per_month(self, dates: DataFrame) -> DataFrame:
        """Repartition by month with a fixed task count, so small files are written in parallel."""
        num_tasks = min(
            len(self.reports), self.warehouse.spark.sparkContext.defaultParallelism
        )
        return dates.repartition(max(num_tasks, 1), "source_month")


def _code_bitmask(code: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), code % 64)


def _profile_trips(raw: DataFrame, zones: Lookup) -> DataFrame:
    """Count rows by rejection reason and date pair, and record the codes in use as bitmasks.

    A second grouping set counts rows by month and reading ``task``; ``task`` is null otherwise.
    """
    with_task_df = raw.withColumn("task", spark_partition_id())
    classified_df = cleaning.derive_trip_fields(
        cleaning.with_rejection_reason(with_task_df, zones)
    )
    group_cols = ["reason", "source_month", "delivery", "pickup_date", "dropoff_date"]
    return (
        classified_df.withColumn("unfit", cleaning.has_unfit_value())
        .groupingSets([group_cols, ["source_month", "task"]], *group_cols, "task")
        .agg(
            count("*").alias("rows"),
            count_if("unfit").alias("unfit_rows"),
            *(bit_or(_code_bitmask(col(key))).alias(key) for key in CODE_KEYS),
        )
    )


def _profile_with_task_counts(
    raw: DataFrame, zones: Lookup
) -> tuple[DataFrame, DataFrame]:
    """Return the profile and the row counts per write task and month, computed in one pass.

    A separate pass would decode every column of a micro-batch, because Spark cannot prune them.
    """
    with small_splits(raw.sparkSession):
        counts = checkpoint(_profile_trips(raw, zones))
    task_counts = counts.filter(isnotnull("task")).selectExpr(
        "task", "source_month", "rows AS count"
    )
    return counts.filter(isnull("task")).drop("task"), task_counts


def _check_keys(warehouse: Warehouse, facts: DataFrame, dates: DataFrame) -> None:
    """Validate the date and code keys of the profiled facts against the post-load dimensions."""

    def build_key_struct(key: str, code: int) -> Column:
        value = when(col(key).bitwiseAND(_code_bitmask(lit(code))) != 0, str(code))
        return struct(lit(key).alias("key_name"), value.alias("key_value"))

    code_structs = [
        build_key_struct(code.key, member)
        for code in CODES
        for member, _ in code.members
    ]
    fact_keys = integrity.unpivot_keys(
        cleaning.with_date_attributes(facts), [DATETIME_DIM.key]
    )
    fact_keys = fact_keys.union(facts.select(inline(array(*code_structs))))
    code_dims = {table.name: table.rows() for table in warehouse.code_dims}
    violations = integrity.find_star_key_violations(
        fact_keys, code_dims | {DATETIME_DIM.name: dates}
    )
    integrity.require_no_violations(violations, "the batch")


def _check_routes(warehouse: Warehouse, raw: DataFrame, zones: Lookup) -> None:
    """Validate route keys in an extra pass, for a dimension that may miss or repeat zone pairs."""
    routes = cleaning.build_trip_facts(raw, zones).select(LOCATION_DIM.key).distinct()
    fact_keys = integrity.unpivot_keys(routes, [LOCATION_DIM.key])
    dims = {LOCATION_DIM.name: warehouse.location_dim.rows()}
    integrity.require_no_violations(
        integrity.find_star_key_violations(fact_keys, dims), "the batch"
    )


def _build_month_reports(days: DataFrame) -> list[MonthReport]:
    is_fact = isnull("reason")
    is_quarantined = col("reason").eqNullSafe(cleaning.UNKNOWN_ZONE)

    def sum_if(condition: Column, column: str) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    monthly_counts = days.groupBy("source_month", "delivery").agg(
        F.sum("rows"),
        sum_if(~is_fact, "rows"),
        sum_if(is_fact, "rows"),
        sum_if(is_quarantined, "rows"),
        sum_if(is_fact | is_quarantined, "unfit_rows"),
        count_if(is_fact),
    )
    return sorted(MonthReport(*row) for row in monthly_counts.collect())
