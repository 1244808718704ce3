"""Repartitioning strategies for partitioned writes."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate, chain
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    count,
    create_map,
    lit,
    pmod,
    spark_partition_id,
    try_element_at,
    xxhash64,
)

from tripmart.session import ROWS_OF_A_SORT, get_shuffle_parallelism

_TARGET_ROWS_PER_FILE = 100_000
_MIN_ROWS_PER_TASK = 10_000
# A task may hold this multiple of ROWS_OF_A_SORT before a shuffle becomes cheaper.
_TOLERANCE_FACTOR = 1.5

# Trips are over ten times larger during a sort than in Parquet, so Spark's default 128 MB input
# splits are too large for a task that sorts its input.
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "512k",
}

# Per session: the reference count of active ``small_splits`` contexts and the config to restore.
_conf_overrides: dict[SparkSession, tuple[int, dict[str, str | None]]] = {}
_conf_overrides_lock = Lock()


def _apply_conf(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the session's input split size. Contexts may overlap across threads."""
    with _conf_overrides_lock:
        current_conf = {key: spark.conf.get(key, None) for key in SMALL_SPLITS_CONF}
        ref_count, original_conf = _conf_overrides.get(spark, (0, current_conf))
        _conf_overrides[spark] = ref_count + 1, original_conf
        _apply_conf(spark, SMALL_SPLITS_CONF)
    try:
        yield
    finally:
        with _conf_overrides_lock:
            ref_count, _ = _conf_overrides.pop(spark)
            if ref_count > 1:
                _conf_overrides[spark] = ref_count - 1, original_conf
            else:
                _apply_conf(spark, original_conf)


def fits_single_sort_task(num_rows: int) -> bool:
    """Return whether ``num_rows`` trips can be sorted in a single task."""
    return num_rows <= _TOLERANCE_FACTOR * ROWS_OF_A_SORT


def repartition_for_write(
    frame: DataFrame, column: str, pieces: DataFrame | None = None
) -> DataFrame:
    """Repartition ``frame`` for a write partitioned by ``column``, shuffling only when needed.

    Each task writes one file per partition value it holds. Input that is already clustered, such
    as monthly files, produces a few large files and needs no shuffle. Unclustered input would
    produce many small files, and too few tasks would underutilize the cluster. The check scans
    only ``column``, which must not be null. To skip that scan, pass ``pieces``: the precomputed
    row ``count`` per ``task`` and column value.

    Each task also sorts all its rows before writing, so tasks are limited to roughly
    ``ROWS_OF_A_SORT`` rows. Run both this call and the write inside ``small_splits``, so that
    only files with large row groups need a shuffle to meet that limit.
    """
    if pieces is None:
        pieces = frame.groupBy(spark_partition_id().alias("task"), column).count()
    task_loads_df = pieces.withColumn(
        "load", F.sum("count").over(Window.partitionBy("task"))
    )
    stats_df = task_loads_df.rollup(column).agg(
        F.sum("count"), count("*"), approx_count_distinct("task"), F.max("load")
    )
    stats = {value: metrics for value, *metrics in stats_df.collect()}
    if not stats:
        return frame
    num_rows, num_files, num_tasks, max_task_rows = stats.pop(None)
    target_files = len(stats) + num_rows // _TARGET_ROWS_PER_FILE
    target_tasks = min(target_files, frame.sparkSession.sparkContext.defaultParallelism)
    too_many_files = num_files > 2 * target_files
    too_few_tasks = 2 * num_tasks <= target_tasks
    if fits_single_sort_task(max_task_rows) and not (too_many_files or too_few_tasks):
        return frame
    sizes = {value: size for value, (size, *_) in sorted(stats.items())}
    return (
        _repartition_evenly if num_rows > ROWS_OF_A_SORT else _repartition_with_salt
    )(frame, column, sizes)


def _lookup_by_value(column: str, mapping: dict) -> Column:
    entries = map(lit, chain.from_iterable(mapping.items()))
    return try_element_at(create_map(*entries), column)


def _repartition_evenly(frame: DataFrame, column: str, sizes: dict) -> DataFrame:
    """Range-partition by ``column`` into even partitions of up to about ``ROWS_OF_A_SORT`` rows."""
    num_rows = sum(sizes.values())
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        math.ceil(num_rows / ROWS_OF_A_SORT),
        min(num_cores, num_rows // _MIN_ROWS_PER_TASK),
    )
    start_positions = dict(
        zip(sizes, accumulate(sizes.values(), initial=0), strict=False)
    )
    offset = pmod(
        xxhash64(*frame.columns, spark_partition_id()), _lookup_by_value(column, sizes)
    )
    task_id = (
        (_lookup_by_value(column, start_positions) + offset) * num_tasks / num_rows
    ).cast("int")
    return (
        frame.withColumn("_task", task_id)
        .repartitionById(num_tasks, "_task")
        .drop("_task")
    )


def _repartition_with_salt(frame: DataFrame, column: str, sizes: dict) -> DataFrame:
    """Rebalance by ``column``, salting skewed values that exceed the per-task row target."""
    avg_task_rows = sum(sizes.values()) / (
        2 * get_shuffle_parallelism(frame.sparkSession)
    )
    target_rows = max(avg_task_rows, _MIN_ROWS_PER_TASK)
    salt_buckets = {
        value: math.ceil(size / target_rows)
        for value, size in sizes.items()
        if size > target_rows
    }
    if not salt_buckets:
        return frame.hint("rebalance", column)
    num_buckets = coalesce(_lookup_by_value(column, salt_buckets), lit(1))
    salt = pmod(F.hash(*frame.columns, spark_partition_id()), num_buckets)
    return (
        frame.withColumn("_salt", salt).hint("rebalance", column, "_salt").drop("_salt")
    )
