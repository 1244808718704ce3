"""Exact, seeded sampling of files of any size."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
)

from tripmart.functions.keys import row_hash
from tripmart.operators.joins import Lookup
from tripmart.session import ROWS_OF_A_SORT, get_shuffle_parallelism

# By default, a backfill drops half of each file's rows, selected with this seed.
DEFAULT_DROP_FRACTION = 0.5
DEFAULT_SEED = 42

_MAX_RANGE_BITS = 14
_SKEW_FACTOR = 4


@dataclass(frozen=True)
class Sampling:
    """Sampling settings for a load: the fraction of each file to drop and the random seed."""

    drop: float
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if not 0 <= self.drop <= 1:
            raise ValueError(f"drop must be between 0 and 1, not {self.drop}")

    def overridden(self, drop: float | None, seed: int | None) -> "Sampling":
        """Return a copy of these settings with any non-None overrides applied."""
        return Sampling(
            self.drop if drop is None else drop, self.seed if seed is None else seed
        )


UNSAMPLED = Sampling(0.0)


def downsample(
    df: DataFrame,
    group_col: str = "source_month",
    drop: float = DEFAULT_DROP_FRACTION,
    seed: int = DEFAULT_SEED,
    crowd_size: int = 10_000,
) -> DataFrame:
    """Remove exactly ``floor(n * drop)`` random rows from each group of ``n`` rows.

    ``group_col`` must not contain nulls. Each group's rows are ordered by a seeded hash of their
    content and dropped at even intervals. The sample therefore depends only on the rows and the
    seed, not on input order or partitioning, and duplicates are sampled like any other rows.

    To avoid processing a whole group in one task, the hash space is split into ranges. A counting
    pass computes each range's offset, and the ranges are then numbered independently in one
    shuffle. A skewed range, where duplicates push the row count above ``crowd_size``, is shuffled
    as distinct rows with their counts.
    """
    if not 0 <= drop <= 1:
        raise ValueError(f"drop must be between 0 and 1, not {drop}")
    if drop == 0:
        return df
    range_bits = min(
        (4 * get_shuffle_parallelism(df.sparkSession)).bit_length(), _MAX_RANGE_BITS
    )
    range_keys = ["_range", group_col]

    hashed = df.withColumns(
        {"_hash": row_hash(df.columns, seed), "_tie": row_hash(df.columns, ~seed)}
    ).withColumn("_range", shiftright("_hash", 64 - range_bits))
    offsets = Lookup.measured(
        _compute_range_offsets(hashed, group_col, 2**range_bits, crowd_size)
    )
    with_offsets = offsets.join(hashed, range_keys).drop("_size")
    range_window = Window.partitionBy(*range_keys).orderBy("_hash", "_tie")
    row_count, has_skew = offsets.table.agg(F.sum("_size"), bool_or("_crowded")).first()
    num_partitions = max(
        (row_count or 0) // ROWS_OF_A_SORT,
        df.sparkSession.sparkContext.defaultParallelism,
    )

    position = col("_start") + row_number().over(range_window)
    sample = (
        with_offsets.filter(~col("_crowded"))
        .repartition(num_partitions, *range_keys)
        .withColumn("_end", position)
        .filter(_retained_count(col("_end"), lit(1), drop) == 1)
        .select(*df.columns)
    )
    if not has_skew:
        return sample

    skewed_counts = (
        with_offsets.filter("_crowded")
        .groupBy(*with_offsets.columns)
        .agg(count("*").alias("_copies"))
    )
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_positions = skewed_counts.withColumn(
        "_end", col("_start") + F.sum("_copies").over(running_window)
    )
    retained_copies = _retained_count(col("_end"), col("_copies"), drop)
    sampled_counts = with_positions.select(
        *df.columns, retained_copies.alias("_copies")
    )
    return sample.unionByName(_explode_copies(sampled_counts, crowd_size))


def sample_size(row_count: Column, drop: float = DEFAULT_DROP_FRACTION) -> Column:
    """Return the number of rows that ``downsample`` retains from a group of ``row_count`` rows."""
    return _retained_count(row_count, row_count, drop)


def _compute_range_offsets(
    hashed: DataFrame, group_col: str, num_ranges: int, crowd_size: int
) -> DataFrame:
    """Compute each hash range's size and row offset within its group, and flag skewed ranges."""
    range_sizes = hashed.groupBy("_range", group_col).agg(count("*").alias("_size"))
    group_window = Window.partitionBy(group_col)
    size = col("_size")
    mean_size = F.sum("_size").over(group_window) / num_ranges
    return range_sizes.select(
        "_range",
        group_col,
        "_size",
        (F.sum(size).over(group_window.orderBy("_range")) - size).alias("_start"),
        ((size > crowd_size) & (size > mean_size * _SKEW_FACTOR)).alias("_crowded"),
    )


def _retained_count(end: Column, length: Column, drop: float) -> Column:
    """Count the rows retained out of ``length`` consecutive rows ending at position ``end``."""
    drop_fraction = Fraction(drop).limit_denominator(10**6)

    def count_dropped_through(position: Column) -> Column:
        return call_function(
            "div", position * drop_fraction.numerator, lit(drop_fraction.denominator)
        )

    return length - (count_dropped_through(end) - count_dropped_through(end - length))


def _explode_copies(row_counts: DataFrame, chunk_size: int) -> DataFrame:
    """Repeat each row ``_copies`` times, distributing the work across tasks in chunks."""
    num_partitions = get_shuffle_parallelism(row_counts.sparkSession)
    copies = col("_copies")
    num_salts = least(ceil(copies / chunk_size), lit(num_partitions))
    salted = row_counts.filter(copies > 0).withColumn(
        "_hand", explode(sequence(lit(1), num_salts))
    )
    offsets = sequence(
        (col("_hand") - 1) * chunk_size, copies - 1, num_salts * chunk_size
    )
    chunks = salted.repartition(num_partitions, *salted.columns).withColumn(
        "_from", explode(offsets)
    )
    length = least(copies - col("_from"), lit(chunk_size))
    exploded = chunks.withColumn("_copy", explode(sequence(lit(1), length)))
    return exploded.drop("_copies", "_hand", "_from", "_copy")
