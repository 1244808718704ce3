"""Count entries that share a hash bucket, at the scale of one entry per word in a corpus.

A shuffle costs far more per row than per array element. Each entry is therefore packed into one
long (the high bits of its bucket followed by its owner id) and shuffled in one array per group.
Other bits of the bucket determine the group (the ``shelf`` column). Sorting a group makes entries
from the same bucket adjacent. Group and task counts scale with the corpus to bound their size.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    get,
    isnotnull,
    posexplode,
    shiftright,
    sort_array,
    when,
    xxhash64,
)

from tripmart.llm.buckets import find_hot_buckets
from tripmart.llm.workspace import Workspace, tuned
from tripmart.session import get_shuffle_parallelism
from tripmart.sources.layout import small_splits

_OWNER_ID_BITS = 40
_OWNER_ID_MASK = 2**_OWNER_ID_BITS - 1
# With 24 bits to distinguish buckets within a group, under 1% of unique entries collide.
_SHELF_ENTRIES = 2**17
_TASK_ENTRIES = 2**21
# Above this many groups, a task falls back to sort-based aggregation.
_MAX_OPEN_GROUPS = 2**17
# Shuffle the entries in multiple passes to limit disk usage.
_NUM_PASSES = 2


def hash_owner_id(key: Column) -> Column:
    """Hash a key to the ``owner`` id its entries are counted under. Collisions are rare."""
    return xxhash64(key).bitwiseAND(_OWNER_ID_MASK)


def _count_recurring_in_groups(entries: DataFrame, num_groups: int) -> DataFrame:
    """Count the entries per ``owner`` that share a bucket or are in a hot one (``is_crowded``)."""
    # Spread hot buckets by owner to avoid skew. This zeroes their high bits, marking them recurring.
    bucket = when(col("is_crowded"), col("owner")).otherwise(col("bucket"))
    group_id = floor(bucket.bitwiseAND(_OWNER_ID_MASK) / _NUM_PASSES) % num_groups
    packed = bucket.bitwiseAND(~_OWNER_ID_MASK).bitwiseOR(col("owner"))
    sorted_entries = (
        entries.select(group_id.alias("shelf"), packed.alias("entry"))
        .groupBy("shelf")
        .agg(sort_array(collect_list("entry")).alias("entries"))
        .select("entries", posexplode("entries").alias("at", "entry"))
    )
    prev_prefix, prefix, next_prefix = (
        shiftright(get("entries", col("at") + offset), _OWNER_ID_BITS)
        for offset in (-1, 0, 1)
    )
    recurring = sorted_entries.filter(
        (prefix == 0) | (prefix == prev_prefix) | (prefix == next_prefix)
    )
    return recurring.groupBy(
        col("entry").bitwiseAND(_OWNER_ID_MASK).alias("owner")
    ).count()


def count_recurring_entries(
    entries: DataFrame, num_entries: int, workspace: Workspace
) -> DataFrame:
    """Return the approximate number of ``recurring`` entries for each ``owner`` that has any.

    An entry recurs if another entry shares its ``bucket``, a 64-bit hash. The result may overcount
    slightly but never undercounts. ``num_entries`` is used only to size the groups and tasks.
    """
    spark = entries.sparkSession
    entries_per_pass = max(num_entries / _NUM_PASSES, 1)
    flagged = find_hot_buckets(entries, "owner").join(entries, ["bucket"])
    flagged = flagged.withColumn("is_crowded", isnotnull("count"))
    num_partitions = max(
        get_shuffle_parallelism(spark), math.ceil(entries_per_pass / _TASK_ENTRIES)
    )
    # collect_list buffers cannot spill, so keep tasks small on both sides of the shuffle.
    settings = {
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
            _MAX_OPEN_GROUPS
        ),
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": str(
            entries_per_pass <= _TASK_ENTRIES
        ).lower(),
    }

    def run_pass(pass_idx: int) -> DataFrame:
        subset = flagged.filter(
            col("bucket").bitwiseAND(_OWNER_ID_MASK) % _NUM_PASSES == pass_idx
        )
        return workspace.store(
            _count_recurring_in_groups(
                subset, math.ceil(entries_per_pass / _SHELF_ENTRIES)
            )
        )

    with small_splits(spark), tuned(spark, settings):
        counts = reduce(DataFrame.union, map(run_pass, range(_NUM_PASSES)))
    return counts.groupBy("owner").agg(F.sum("count").alias("recurring"))
