from collections import Counter
from random import Random

from tests.compare import assert_rows
from tripmart.llm import recurrence
from tripmart.llm.buckets import find_hot_buckets, find_distinct_buckets
from tripmart.llm.workspace import Workspace
from tripmart.session import create_local_df


def test_counts_recurring_entries_across_partitions_and_hot_buckets(spark, monkeypatch):
    monkeypatch.setattr(recurrence, "_SHELF_ENTRIES", 16)
    monkeypatch.setattr(recurrence, "_TASK_ENTRIES", 500)
    rng = Random(1)
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    hot_bucket, *other_buckets = (rng.getrandbits(64) - 2**63 for _ in range(12_000))
    owners = [rng.getrandbits(40) for _ in range(3000)]
    rows = [
        (owner, bucket)
        for owner in owners
        for bucket in rng.choices(other_buckets, k=3)
    ]
    rows += [(owner, hot_bucket) for owner in owners[:2000]] + rows[:5]
    bucket_sizes = Counter(bucket for _, bucket in rows)
    expected = Counter(owner for owner, bucket in rows if bucket_sizes[bucket] > 1)
    entries_df = create_local_df(spark, rows, "owner long, bucket long")
    assert_rows(
        find_hot_buckets(entries_df, "owner").table.select("bucket"), [(hot_bucket,)]
    )
    with Workspace(spark, "test") as workspace:
        assert_rows(
            recurrence.count_recurring_entries(entries_df, len(rows), workspace),
            list(expected.items()),
        )
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_find_distinct_buckets_deduplicates_node_sets_and_drops_singletons(spark):
    nodes_by_bucket = {
        1: [0, 1],
        2: [1, 0],
        3: [0, 1, 2],
        4: [3],
        5: [2, 3],
        6: [2, 1, 0],
    }
    rows = [
        (bucket, node) for bucket, nodes in nodes_by_bucket.items() for node in nodes
    ]
    with Workspace(spark, "test") as workspace:
        distinct_df = find_distinct_buckets(
            create_local_df(spark, rows, "bucket long, node long"), workspace
        )
        assert_rows(distinct_df, [row for row in rows if row[0] in (1, 3, 5)])
