"""Locality-sensitive hashing (LSH) bucket operations: collision detection and hub selection."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from tripmart.llm.workspace import Workspace
from tripmart.operators.joins import Lookup
from tripmart.session import get_shuffle_parallelism

# A bucket is hot if it has at least this many entries in a 1-in-_SAMPLE_STRIDE sample of nodes.
_HOT_BUCKET_MIN_SAMPLES = 8
_SAMPLE_STRIDE = 64
_MAX_ENTRIES_IN_MEMORY = 1_000_000


def _sample_by_node(entries: DataFrame, node_col: str) -> DataFrame:
    return entries.filter(xxhash64(node_col) % _SAMPLE_STRIDE == 0)


def find_hot_buckets(entries: DataFrame, node_col: str = "node") -> Lookup:
    """Sample the nodes and return each hot ``bucket`` with its sampled entry ``count``."""
    counts = _sample_by_node(entries, node_col).groupBy("bucket").count()
    return Lookup.measured(counts.filter(col("count") >= _HOT_BUCKET_MIN_SAMPLES))


def find_shared_buckets(
    entries: DataFrame, pair_filter: Callable[[Column, Column], Column] | None = None
) -> DataFrame:
    """Return the ``bucket`` and ``node`` of entries that share a bucket with another node.

    Nearly all buckets are singletons, so entries are shuffled only once, for a semi join that
    stops at the first match. Hot buckets are detected up front by sampling; their entries are all
    kept and spread across partitions. The optional ``pair_filter`` takes two entries as structs
    and prunes matches in the remaining buckets.
    """
    # Join on the bucket, salting hot buckets by node. Salted rows retain their original bucket.
    join_key = when(isnull("count"), col("bucket")).otherwise(
        xxhash64("bucket", "node")
    )
    salted = (
        find_hot_buckets(entries)
        .join(entries, ["bucket"])
        .withColumns(
            {"place": join_key, "bucket": when(isnotnull("count"), col("bucket"))}
        )
        .drop("count")
    )
    rows_per_task = (
        _sample_by_node(entries, "node").count()
        * _SAMPLE_STRIDE
        / get_shuffle_parallelism(entries.sparkSession)
    )
    join_hint = "shuffle_hash" if rows_per_task <= _MAX_ENTRIES_IN_MEMORY else "merge"

    left, right = (
        struct(*(f"{side}.{c}" for c in salted.columns)) for side in ("one", "other")
    )
    is_hot = left["bucket"].isNotNull() & right["bucket"].isNotNull()
    is_match = (left["node"] != right["node"]) & (
        pair_filter(left, right) if pair_filter else True
    )
    condition = (col("one.place") == col("other.place")) & (is_hot | is_match)
    shared = salted.alias("one").join(
        salted.hint(join_hint).alias("other"), condition, "left_semi"
    )
    return shared.select(coalesce("bucket", "place").alias("bucket"), "node")


def find_distinct_buckets(entries: DataFrame, workspace: Workspace) -> DataFrame:
    """Like ``find_shared_buckets``, but deduplicate buckets with identical node sets.

    Near-duplicates collide in many buckets, and one collision is enough. Node sets are compared
    by a 128-bit fingerprint. ``entries`` must not contain duplicates.
    """
    fingerprints = [bit_xor(xxhash64(lit(seed), "node")) for seed in range(2)]
    node_sets = entries.groupBy("bucket").agg(count("*").alias("size"), *fingerprints)
    shared = node_sets.toDF("bucket", "size", "mark", "second_mark").filter(
        col("size") > 1
    )
    deduplicated = shared.groupBy("size", "mark", "second_mark").agg(
        F.min("bucket").alias("bucket")
    )
    return entries.join(
        workspace.store(deduplicated.select("bucket")), "bucket", "left_semi"
    )


def select_bucket_hubs(members: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the ``hub`` of each ``bucket``: the member with the highest degree (``mates``).

    A node's degree is the total size of its buckets. Among many near-duplicates, the hub is the
    one closest to the original.
    """
    bucket_sizes = workspace.store(members.groupBy("bucket").count())
    degrees = (
        members.join(bucket_sizes, "bucket")
        .groupBy("node")
        .agg(F.sum("count").alias("mates"))
    )
    top_member = F.max(struct("mates", (-col("node")).alias("negated")))
    return workspace.store(
        members.join(degrees, "node")
        .groupBy("bucket")
        .agg((-top_member["negated"]).alias("hub"), top_member["mates"].alias("mates"))
    )
