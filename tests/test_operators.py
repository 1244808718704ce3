"""Tests comparing the generic operators with brute-force reference implementations."""

import itertools
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tests.builders import ZONES, make_raw_trips_df, trip
from tests.compare import assert_rows
from tripmart.estimator.addresses import match_misspelt_addresses
from tripmart.operators import graphs
from tripmart.operators.cleaning import build_trip_facts
from tripmart.operators.frequent import find_frequent_values
from tripmart.operators.fuzzy import find_one_edit_candidates
from tripmart.operators.joins import BROADCAST_CONF_KEY, Lookup
from tripmart.operators.medians import compute_exact_medians
from tripmart.reports.routes import zone_flow_rank
from tripmart.schemas import GAZETTEER, TRIP_REQUESTS
from tripmart.session import create_local_df


def test_medians_are_exact_for_any_distribution(spark):
    rng = random.Random(2)
    groups = [[5], [1, 10**15], [0, 0, 0, 1], [-3, -2, 2, 3], [7] * 500 + [1, 2]]
    groups += [
        [rng.randrange(10**9, 10**9 + 999) for _ in range(size)] for size in (400, 401)
    ]
    groups += [
        [rng.randrange(-(10**17), 10**17) for _ in range(size)] for size in range(1, 12)
    ]
    rows = [
        (key, value) for key, values in enumerate(groups) for value in [*values, None]
    ]
    medians = compute_exact_medians(
        create_local_df(spark, rows, "key int, value long"), ["key"], "value"
    )
    expected = [
        (
            key,
            len(values),
            statistics.median_low(values) + statistics.median_high(values),
        )
        for key, values in enumerate(groups)
    ]
    assert_rows(medians, expected)


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, a in enumerate(left, 1):
        previous, costs = costs, [row]
        for column, b in enumerate(right):
            costs.append(
                min(
                    previous[column] + (a != b), previous[column + 1] + 1, costs[-1] + 1
                )
            )
    return costs[-1]


@pytest.mark.parametrize("block_length", [1, 2, 3, 512])
def test_fuzzy_join_finds_exactly_the_pairs_within_one_edit(spark, block_length):
    texts = [
        "".join(chars)
        for size in range(5)
        for chars in itertools.product("aé🚕", repeat=size)
    ]
    df = create_local_df(spark, enumerate(texts), "id long, text string")
    expected = [
        (i, j)
        for (i, left), (j, right) in itertools.product(enumerate(texts), repeat=2)
        if edit_distance(left, right) <= 1
    ]
    assert_rows(find_one_edit_candidates(df, df, block_length), expected)


def test_misspelt_addresses_get_candidate_count_and_best_match(spark):
    texts = [
        "".join(chars)
        for size in range(5)
        for chars in itertools.product("aéÉ🚕", repeat=size)
    ]
    random.Random(6).shuffle(texts)
    stored, misspelt = texts[:60], texts[60:]
    expected = []
    for key in misspelt:
        ranked = sorted(
            (edit_distance(key.lower(), s.lower()), -n) for n, s in enumerate(stored)
        )
        candidates = [(stored[-n], -n, edits) for edits, n in ranked if edits <= 1]
        expected.append(
            (key, len(candidates), *(candidates[0] if candidates else [None] * 3))
        )
    requests = [(n, key, None, None, None) for n, key in enumerate(texts)]
    matches = match_misspelt_addresses(
        create_local_df(spark, requests, TRIP_REQUESTS),
        create_local_df(
            spark, [(n, key, None) for n, key in enumerate(stored)], GAZETTEER
        ),
    )
    assert_rows(matches, expected)


@pytest.mark.parametrize("max_nodes_per_task", [1000, 0])
def test_shortest_paths_handle_long_chains_and_disconnected_components(
    spark, max_nodes_per_task
):
    rng = random.Random(3)
    edges = {(node, node + 1): rng.uniform(1, 2) for node in range(20)} | {
        (30, 31): 4.0
    }
    edges |= {
        tuple(sorted(rng.sample(range(21), 2))): rng.uniform(5, 60) for _ in range(15)
    }
    distances = np.full((32, 32), np.inf)
    for (a, b), length in edges.items():
        distances[a, b] = distances[b, a] = length
    for via in range(32):
        distances = np.minimum(distances, distances[:, [via]] + distances[[via], :])
    rows = [(*pair, length) for pair, length in edges.items()]
    edges_df = create_local_df(spark, rows, "a long, b long, length double")
    pairs = itertools.combinations(range(32), 2)
    expected = [
        (a, b, float(distances[a, b])) for a, b in pairs if np.isfinite(distances[a, b])
    ]
    assert_rows(graphs.compute_shortest_paths(edges_df, max_nodes_per_task), expected)


@pytest.mark.parametrize(
    ("damping", "max_nodes_per_task"), [(0.85, 1000), (0.85, 0), (0.1, 0)]
)
def test_flow_rank_matches_reference_pagerank(
    spark, zones, damping, max_nodes_per_task
):
    routes = {2022: [(1, 2), (1, 2), (1, 3), (2, 1), (2, 2), (4, 1)], 2023: [(5, 5)]}
    trips = [
        trip(f"{year}-05-01 10:00:00", 5, route)
        for year in routes
        for route in routes[year]
    ]
    size, expected = len(ZONES), []
    for year, pairs in routes.items():
        counts = np.zeros((size, size))
        for source, target in pairs:
            counts[source - 1, target - 1] += 1
        weights = np.where(counts.any(axis=1, keepdims=True), counts, 1)
        transition_matrix = weights / weights.sum(axis=1, keepdims=True)
        scores = np.linalg.matrix_power(
            damping * transition_matrix + (1 - damping) / size, 1000
        )[0]
        expected += [
            (year, z + 1, int(counts[:, z].sum()), float(scores[z]))
            for z in range(size)
        ]
    facts = build_trip_facts(make_raw_trips_df(spark, trips), zones)
    assert_rows(zone_flow_rank(facts, zones, damping, max_nodes_per_task), expected)


def test_finds_frequent_values_in_high_cardinality_column(spark):
    values = (
        [f"rare {index}" for index in range(8000)] + ["hot"] * 1801 + ["edge"] * 100
    )
    values += ["almost"] * 99 + [None] * 5000
    random.Random(4).shuffle(values)
    df = create_local_df(spark, zip(values), "value string")
    assert_rows(find_frequent_values(df, "value", 0.01), [("hot", 1801), ("edge", 100)])


def test_large_lookup_join_distributes_skewed_and_null_keys_across_tasks(
    spark, no_broadcast
):
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id"))
    skewed_df = spark.range(0, 24_000, 1, 8).select(key.alias("key"))
    lookup = Lookup.measured(
        spark.range(12_000).selectExpr("id AS key", "-id AS value")
    )
    assert not lookup.is_small
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = (
            lookup.join(skewed_df, ["key"])
            .withColumn("task", spark_partition_id())
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    assert_rows(
        [row[:2] for row in joined], skewed_df.join(lookup.table, "key", "left")
    )
    rows_per_task = defaultdict(Counter)
    for row in joined:
        rows_per_task[row.key][row.task] += 1
    assert max(rows_per_task[7].values()) <= 4000
    assert max(rows_per_task[None].values()) <= 4000


def test_broadcast_size_check_includes_nested_strings(spark):
    spark.conf.set(BROADCAST_CONF_KEY, "10000")
    try:
        lookups = [
            Lookup.measured(
                spark.range(10).selectExpr(f"map(id, array(repeat('x', {n}))) AS m")
            )
            for n in (10, 2000)
        ]
    finally:
        spark.conf.unset(BROADCAST_CONF_KEY)
    assert [lookup.is_small for lookup in lookups] == [True, False]
