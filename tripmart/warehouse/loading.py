"""Load monthly trip files: backfill, incremental monthly load and strict load."""

import logging
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.types import BooleanType, DateType, StructField, StructType

from tripmart.months import month_range, next_month
from tripmart.operators import cleaning
from tripmart.operators.sampling import DEFAULT_DROP_FRACTION, Sampling, downsample
from tripmart.schemas import TRIP_FILE
from tripmart.sources.scratch import Scratch
from tripmart.sources.tables import ParquetTable
from tripmart.sources.trip_files import (
    list_delivered_months,
    scan_trip_months,
    batch_months_by_size,
)
from tripmart.warehouse.batch import MonthReport, TripBatch
from tripmart.warehouse.store import Warehouse

log = logging.getLogger(__name__)

# Default backfill range. An empty warehouse starts loading at FIRST_MONTH.
FIRST_MONTH = date(2015, 1, 1)
LAST_BACKFILL_MONTH = date(2023, 12, 1)

LOADED = "loaded"
NO_FILE = "no_file"
NO_FACTS = "no_facts"

_STEP_BYTES = 2**40


@dataclass(frozen=True)
class LoadRun:
    """The result of one monthly load."""

    month: date
    outcome: str
    facts: int = 0
    date_pairs: int = 0


@contextmanager
def _open_sampled_batch(
    warehouse: Warehouse, raw: DataFrame, in_month_order: bool = False
) -> Iterator[TripBatch]:
    """Yield a batch with the warehouse's sampling applied to each file."""
    warehouse.require_created()
    sampling = warehouse.sampling()
    if not sampling.drop:
        yield TripBatch.prepare(warehouse, raw, in_month_order=in_month_order)
        return
    # Materialise the sample: the load reads it more than once, and resampling costs a shuffle.
    with Scratch(warehouse.spark, "sample") as scratch:
        sample_table = ParquetTable(warehouse.spark, scratch.path, "trips", raw.schema)
        sample_table.append(downsample(raw, drop=sampling.drop, seed=sampling.seed))
        yield TripBatch.prepare(warehouse, sample_table.read())


def load_trips(warehouse: Warehouse, raw: DataFrame) -> list[MonthReport]:
    """Load a union of monthly files. Each overwrites its entire month, even if it has no facts.

    This also handles reissued files: other months are unaffected, and the load is idempotent.
    """
    with _open_sampled_batch(warehouse, raw) as batch:
        batch.replace_months()
    return batch.reports


def load_months(
    warehouse: Warehouse,
    source: str,
    months: Collection[date],
    drop: float | None = None,
    seed: int | None = None,
) -> list[MonthReport]:
    """Overwrite the given months with their files in ``source``, in a single query plan.

    Like every load, this uses the warehouse's sampling settings: see ``Warehouse.sampling``.
    """
    warehouse.require_created()
    warehouse.sampling(drop, seed)
    if not months:
        return []
    raw = scan_trip_months(warehouse.spark, source, months)
    with _open_sampled_batch(warehouse, raw, in_month_order=True) as batch:
        batch.replace_months(months)
    return batch.reports


def load_incomplete_months(warehouse: Warehouse, raw: DataFrame) -> list[MonthReport]:
    """Backfill the months that are not yet complete from a union of monthly files."""
    completed_months = sorted(warehouse.completed_months())
    return load_trips(
        warehouse, raw.filter(~col("source_month").isin(completed_months))
    )


def backfill(
    warehouse: Warehouse,
    source: str,
    zones: DataFrame,
    first: date = FIRST_MONTH,
    last: date = LAST_BACKFILL_MONTH,
    drop: float | None = None,
    seed: int | None = None,
    step_bytes: int = _STEP_BYTES,
) -> list[MonthReport]:
    """Create the warehouse if needed and load every delivered month from ``first`` to ``last``.

    The fraction ``drop`` of each file is discarded before cleaning, and sums are not rescaled. A
    new warehouse drops half by default and uses the same fraction for all later loads.

    Months are loaded in batches of up to ``step_bytes`` of input files. Completed months are
    skipped, so the backfill is idempotent, and resuming after an interruption repeats at most
    one batch.
    """
    if warehouse.is_created() or warehouse.recorded_sampling():
        sampling = warehouse.sampling(drop, seed)
    else:
        sampling = Sampling(DEFAULT_DROP_FRACTION).overridden(drop, seed)
    warehouse.create(zones, sampling)
    pending_months = set(month_range(first, last)) - warehouse.completed_months()
    delivered_months = pending_months.intersection(
        list_delivered_months(warehouse.spark, source)
    )
    if missing_months := sorted(pending_months - delivered_months):
        log.warning(
            "no file for %s", ", ".join(f"{month:%Y-%m}" for month in missing_months)
        )
    reports = []
    for months in batch_months_by_size(
        warehouse.spark, source, delivered_months, step_bytes
    ):
        reports += load_months(warehouse, source, months)
    return reports


def get_next_month_to_load(warehouse: Warehouse) -> date:
    """Return the earliest unfinished month, or else the month after the latest loaded file.

    Streamed trips do not mark a month as loaded, since its file still has to be loaded.
    """
    if unfinished_months := warehouse.unfinished_months():
        return min(unfinished_months)
    latest = warehouse.latest_month(warehouse.completed_months())
    return (
        next_month(latest)
        if latest
        else min(warehouse.dated_months(), default=FIRST_MONTH)
    )


def load_next_month(
    warehouse: Warehouse,
    source: str,
    drop: float | None = None,
    seed: int | None = None,
) -> LoadRun:
    """Load the month returned by ``get_next_month_to_load``, if its file has been delivered.

    A month with no file or no facts is never skipped; use ``load_months`` to move past it.
    """
    month = get_next_month_to_load(warehouse)
    if month not in list_delivered_months(warehouse.spark, source):
        return LoadRun(month, NO_FILE)
    for report in load_months(warehouse, source, [month], drop, seed):
        if report.facts:
            return LoadRun(month, LOADED, report.facts, report.date_pairs)
    return LoadRun(month, NO_FACTS)


def catch_up(
    warehouse: Warehouse,
    source: str,
    drop: float | None = None,
    seed: int | None = None,
) -> list[LoadRun]:
    """Repeat the monthly load until a run loads nothing; that run is the last in the list."""
    runs = []
    while not runs or runs[-1].outcome == LOADED:
        runs.append(load_next_month(warehouse, source, drop, seed))
        log.info("%s", runs[-1])
    return runs


def violates_constraints(report: MonthReport) -> bool:
    """Return whether a database with key and type constraints would reject the month."""
    return bool(report.quarantined or report.unfit_rows)


def violations_table(warehouse: Warehouse) -> ParquetTable:
    """Return the table of rows that caused the latest strict load to reject their months."""
    schema = StructType([StructField("source_month", DateType()), *TRIP_FILE])
    schema.add("unknown_zone", BooleanType()).add("unfit_value", BooleanType())
    return ParquetTable(warehouse.spark, warehouse.root, "violations", schema)


def load_trips_strict(warehouse: Warehouse, raw: DataFrame) -> list[MonthReport]:
    """Load only files whose cleaned rows all have known zones and values that fit their columns.

    A rejected month keeps its existing data and does not block the others. The violating rows
    are written to ``violations_table``.
    """
    with _open_sampled_batch(warehouse, raw) as batch:
        rejected_months = {
            report.month for report in batch.reports if violates_constraints(report)
        }
        candidates = cleaning.filter_valid_trips(batch.only(rejected_months).raw)
        flagged_df = cleaning.with_rejection_reason(
            candidates, batch.zones
        ).withColumns(
            {
                "unknown_zone": isnotnull("reason"),
                "unfit_value": cleaning.has_unfit_value(),
            }
        )
        violations = flagged_df.filter(col("unknown_zone") | col("unfit_value"))
        violations_table(warehouse).overwrite(violations.hint("rebalance"))
        batch.only(
            {report.month for report in batch.reports} - rejected_months
        ).replace_months()
    return batch.reports
