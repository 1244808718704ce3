import zlib
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_rows
from tests.llm import corpus
from tests.llm.corpus import make_df
from tripmart.llm import queries, sharding
from tripmart.session import create_local_df


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2.0**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_jump_hash_matches_reference_implementation(spark):
    rng = Random(1)
    shard_counts = [1, 2, 8, 9, 1000, 2**31 - 1]
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(500)),
    ]
    keys_df = create_local_df(spark, [(key,) for key in keys], "key long")
    actual_df = keys_df.select(
        "key", *(sharding.jump_hash(col("key"), n) for n in shard_counts)
    )
    assert_rows(
        actual_df,
        [(key, *(reference_jump_hash(key, n) for n in shard_counts)) for key in keys],
    )


def test_resharding_moves_rows_evenly_and_only_to_new_shards(spark):
    move_counts_df = (
        sharding.find_rows_to_move(spark.range(20_000), 8, 10, "id")
        .groupBy("new_shard")
        .count()
    )
    assert dict(move_counts_df.collect()) == pytest.approx({8: 2000, 9: 2000}, rel=0.1)


def test_shard_assignment_reports_every_document(spark, tmp_path):
    docs = corpus.with_doc_ids(
        [*corpus.EDGE_CASE_TEXTS, "é" * 10**6] + ["copy"] * 300, -5
    )
    data_dir = corpus.write_tables(tmp_path, documents=make_df(spark, docs))
    rows = queries.shard_assignment(spark, data_dir).collect()
    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in docs}
    expected = [
        (doc_id, len(x) + 1, zlib.crc32(x), "key")
        for doc_id, x in encoded_texts.items()
    ]
    assert_rows([row[:4] for row in rows], expected)
    assert_contiguous_slots(rows)
    assert all(row.grown_shard in (row.shard, 8) for row in rows)


def test_slots_do_not_depend_on_partitioning(spark):
    input_df = spark.range(500)
    assert_rows(
        *(
            sharding.assign_shards_and_slots(df, 3, "id")
            for df in (input_df, input_df.repartition(7))
        )
    )


def test_skewed_and_null_keys_get_unique_slots(spark):
    rows = [(None, "a")] * 200 + [(7, "b")] * 200 + corpus.with_doc_ids(["c"] * 200)
    docs_df = make_df(spark, rows).repartition(5)
    assigned_df = sharding.assign_shards_and_slots(
        docs_df.withColumn("slot", lit("old")), 4, crowd_size=10
    )
    assert_contiguous_slots(assigned_df.collect())
    assert_rows(
        corpus.check_passthrough_and_collect(
            assigned_df.drop("shard", "slot"), docs_df
        ),
        rows,
    )


def test_write_shards_round_trips(spark, tmp_path):
    sharding.write_shards(spark.range(100), str(tmp_path / "shards"), 4, "id")
    expected_df = spark.range(100).withColumn("shard", sharding.shard_for_key("id", 4))
    assert_rows(spark.read.parquet(str(tmp_path / "shards")), expected_df)


def test_sharding_handles_empty_input_and_rejects_zero_shards(spark):
    assert sharding.assign_shards_and_slots(make_df(spark, []), 8).isEmpty()
    with pytest.raises(ValueError):
        sharding.shard_for_key("doc_id", 0)
