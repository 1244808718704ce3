"""Shard assignment using jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no lookup table is needed. Adding
shards moves only the rows needed to fill the new shards, and never moves rows between existing
ones. Implemented entirely with built-in Spark functions.

Edge cases: rows with equal keys, including null, share a shard and get different slots. The text
does not affect assignment. Output columns overwrite input columns of the same name. Empty input
produces empty output.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    lit,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tripmart.llm.expressions import let
from tripmart.llm.workspace import stored
from tripmart.operators.joins import Lookup
from tripmart.session import get_shuffle_parallelism

# The multiplier of the algorithm's linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757
_LOW_32_MASK = 2**32 - 1
# A key needs about ln(num_shards) jumps. Fewer than one key in 10^50 would exceed this limit.
_MAX_JUMPS = 128
_SKEW_FACTOR = 4


def _advance_lcg(state: Column) -> Column:
    """Compute ``state * multiplier + 1`` modulo 2^64, using 32-bit halves to avoid overflow."""
    multiplier_high, remainder = divmod(_LCG_MULTIPLIER + 2**31, 2**32)
    multiplier_low = remainder - 2**31
    high = shiftright(state, 32)
    low = state.bitwiseAND(_LOW_32_MASK)
    lower = low * multiplier_low + 1
    upper = (
        (high * multiplier_low).bitwiseAND(_LOW_32_MASK)
        + low * multiplier_high
        + shiftright(lower, 32)
    )
    return shiftleft(upper, 32).bitwiseOR(lower.bitwiseAND(_LOW_32_MASK))


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a 64-bit key to a shard from 0 to ``num_shards - 1``."""
    if not 0 < num_shards < 2**31:
        raise ValueError(
            f"the number of shards must be a positive int, not {num_shards}"
        )

    def make_accumulator(state: Column, shard: Column, target: Column) -> Column:
        return struct(
            state.alias("state"), shard.alias("shard"), target.alias("target")
        )

    def jump(acc: Column, _: Column) -> Column:
        def advance(state: Column) -> Column:
            stride = lit(2.0**31) / (shiftrightunsigned(state, 33) + 1)
            return make_accumulator(
                state, acc["target"], ((acc["target"] + 1) * stride).cast("long")
            )

        return when(
            acc["target"] < num_shards, let(_advance_lcg(acc["state"]), advance)
        ).otherwise(acc)

    zero = lit(0).cast("long")
    steps = sequence(lit(1), lit(min(num_shards, _MAX_JUMPS)))
    return aggregate(steps, make_accumulator(key.cast("long"), zero, zero), jump)[
        "shard"
    ].cast("int")


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Map a key of any type to a shard."""
    return jump_hash(xxhash64(key), num_shards)


def find_rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding, with their ``shard`` and ``new_shard``."""
    sharded_df = df.withColumns(
        {
            "shard": shard_for_key(key, num_shards),
            "new_shard": shard_for_key(key, new_num_shards),
        }
    )
    return sharded_df.filter(col("shard") != col("new_shard"))


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write a new Parquet dataset partitioned into ``shard=N`` directories, without a shuffle."""
    df.withColumn("shard", shard_for_key(key, num_shards)).write.partitionBy(
        "shard"
    ).parquet(path)


def assign_shards_and_slots(
    df: DataFrame, num_shards: int, key: str = "doc_id", crowd_size: int = 10_000
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based row index within the shard.

    Slots are ordered by key hash, giving each shard a reproducible pseudorandom order. Hash ranges
    are counted and then numbered independently, so no task processes a whole shard. A range that a
    hot key skews beyond ``crowd_size`` rows is salted by source partition id.
    """
    range_bits = max(
        (_SKEW_FACTOR * get_shuffle_parallelism(df.sparkSession)).bit_length(), 1
    )
    payload_df = df.drop("shard", "slot")
    sharded_df = stored(
        payload_df.select(
            struct("*").alias("row"),
            shard_for_key(key, num_shards).alias("shard"),
            xxhash64(key).alias("rank"),
            spark_partition_id().alias("origin"),
        ),
        "shards",
    ).withColumn("range", shiftright("rank", 64 - range_bits))

    row_count = col("count")
    shard_window = Window.partitionBy("shard")
    avg_range_size = F.sum(row_count).over(shard_window) / 2**range_bits
    is_skewed = (row_count > crowd_size) & (row_count > avg_range_size * _SKEW_FACTOR)
    ranges_df = (
        sharded_df.groupBy("shard", "range")
        .count()
        .withColumn("crowded", is_skewed)
        .drop("count")
    )
    salted_df = Lookup.measured(ranges_df).join(sharded_df, ["shard", "range"])
    salted_df = salted_df.withColumn(
        "salt", when(col("crowded"), col("origin")).otherwise(0)
    )

    bucket_keys = ["shard", "range", "salt"]
    offset = F.sum(row_count).over(shard_window.orderBy("range", "salt")) - row_count
    offsets_df = (
        salted_df.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, offset.alias("before"))
    )
    slot = (
        col("before")
        + row_number().over(Window.partitionBy(*bucket_keys).orderBy("rank"))
        - 1
    )
    return (
        Lookup.measured(offsets_df)
        .join(salted_df, bucket_keys)
        .select("row.*", "shard", slot.alias("slot"))
    )
