"""Corrections to a loaded warehouse: zone updates, quarantine replays and late-arriving trips."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, concat, isnotnull, isnull, lit

from tripmart.functions.clock import month_start
from tripmart.functions.keys import row_hash
from tripmart.operators import cleaning, dimensions
from tripmart.operators.joins import Lookup
from tripmart.operators.sampling import downsample
from tripmart.sources.scratch import checkpoint
from tripmart.warehouse.batch import MonthReport, TripBatch
from tripmart.warehouse.store import Warehouse

log = logging.getLogger(__name__)

LATE = "late"


def update_zones(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Upsert renamed and new zones into the route dimension and return the rejected updates.

    Zones are never deleted, so the foreign keys of stored facts stay valid.
    """
    rejected_df = dimensions.with_update_rejection_reason(updates).filter(
        isnotnull("reason")
    )
    for reason, count in sorted(rejected_df.groupBy("reason").count().collect()):
        log.warning("%d zone updates refused: %s", count, reason)
    warehouse.write_zones(
        checkpoint(dimensions.apply_zone_updates(warehouse.zones(), updates))
    )
    return rejected_df


def replay_quarantine(warehouse: Warehouse) -> list[MonthReport]:
    """Move quarantined trips whose zones are now known into the fact table.

    Released trips are written under a delivery named after their quarantine partition and its
    replay count. The count is incremented only in the last step, when the partition is rewritten.
    A replay that fails before then is retried under the same name and overwrites its own rows,
    so each trip is loaded exactly once.
    """
    quarantined_df = cleaning.with_rejection_reason(
        warehouse.quarantine.read(), warehouse.zones()
    )
    is_released = isnull("reason")
    partition_cols = ["source_month", "delivery"]
    affected_partitions = checkpoint(
        quarantined_df.groupBy(*partition_cols)
        .agg(bool_or(is_released).alias("some"), bool_and(is_released).alias("all"))
        .filter("some")
    )
    if affected_partitions.isEmpty():
        return []

    delivery_name = concat("delivery", lit("-replay-"), col("replays").cast("string"))
    released_df = (
        quarantined_df.filter(is_released)
        .withColumn("delivery", delivery_name)
        .drop("reason", "replays")
    )
    batch = TripBatch.prepare(warehouse, released_df, delivery=None)
    batch.add()

    remaining_df = Lookup.measured(affected_partitions).join(
        quarantined_df.filter(~is_released), partition_cols, "left_semi"
    )
    warehouse.quarantine.overwrite(
        remaining_df.withColumn("replays", col("replays") + 1)
    )
    emptied_partitions = (
        affected_partitions.filter("all").select(*partition_cols).collect()
    )
    warehouse.quarantine.withdraw(
        (month.isoformat(), delivery) for month, delivery in emptied_partitions
    )
    return batch.reports


def find_late_trips(
    raw: DataFrame, zones: DataFrame, source_months: Lookup | None = None
) -> DataFrame:
    """Return distinct trips found only in other months' files, reassigned to their pickup month.

    Rows are deduplicated on all columns except ``source_month``. Trips that would be rejected as
    facts, or whose pickup month has no file, are excluded. If the distinct ``source_month`` values
    of ``raw`` are already available, pass them as ``source_months`` to avoid an extra scan.
    """
    trip_cols = [name for name in raw.columns if name != "source_month"]
    eligible_df = cleaning.filter_known_zones(
        cleaning.drop_negative_amounts(raw), zones
    )
    candidates = eligible_df.filter(isnotnull("lpep_pickup_datetime")).select(
        *trip_cols,
        cleaning.is_in_source_month().alias("at_home"),
        row_hash(trip_cols).alias("hash")
    )
    # Out-of-month rows are usually rare; filtering on their hashes shrinks the shuffle below.
    out_of_month_hashes = Lookup.measured(
        candidates.filter("NOT at_home").select("hash").distinct()
    )
    if out_of_month_hashes.is_small:
        candidates = out_of_month_hashes.join(candidates, ["hash"], "left_semi")
    late_df = (
        candidates.groupBy(*trip_cols)
        .agg(F.max("at_home").alias("at_home"))
        .filter("NOT at_home")
    )
    reassigned_df = late_df.select(
        month_start(col("lpep_pickup_datetime")).alias("source_month"), *trip_cols
    )
    source_months = source_months or Lookup.measured(
        raw.select("source_month").distinct()
    )
    return source_months.join(reassigned_df, ["source_month"], "left_semi")


def merge_late_trips(
    warehouse: Warehouse, raw: DataFrame, source_months: Lookup | None = None
) -> list[MonthReport]:
    """Add late- and early-arriving trips to their pickup months without rewriting other facts.

    ``raw`` must contain all loaded files. The result replaces that of any earlier merge, so the
    merge is idempotent. Late trips are sampled with the warehouse's sampling settings.
    See ``find_late_trips`` for ``source_months``.
    """
    late_df = checkpoint(find_late_trips(raw, warehouse.zones(), source_months))
    sampling = warehouse.sampling()
    sampled_df = downsample(late_df, drop=sampling.drop, seed=sampling.seed)
    batch = TripBatch.prepare(warehouse, sampled_df, LATE)
    batch.add()
    current_partitions = {report.partition for report in batch.reports}
    warehouse.trip_fact.withdraw(
        partition
        for partition in warehouse.trip_fact.partitions() - current_partitions
        if partition[1] == LATE
    )
    return batch.reports
