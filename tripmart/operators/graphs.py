"""Shortest paths and random walks on the zone graph.

Regardless of volume, trips aggregate to at most one edge per pair of zones. On a graph of that
size, a Spark job per iteration would be nearly all overhead. The node count therefore selects the
strategy: small graphs are solved in memory within tasks, and larger ones with distributed joins.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, explode, lit, sequence

from tripmart.operators.joins import Lookup
from tripmart.sources.scratch import checkpoint

# At most 4 million edges, or a 32 MB adjacency matrix.
MAX_NODES_PER_TASK = 2_000

_SOURCE_NODES_PER_TASK = 64
# A path must be shorter by more than floating-point noise to count as an improvement.
_IMPROVEMENT_FACTOR = 1 - 1e-13
_WALK_TOLERANCE = 1e-13
_CONVERGENCE_FACTOR = 1 + 1e-12
_STEPS_PER_JOB = 8


def _count_nodes(edges: DataFrame, *node_columns: str) -> int:
    return edges.select(explode(array(*node_columns))).distinct().count()


def compute_shortest_paths(
    edges: DataFrame, max_nodes_per_task: int = MAX_NODES_PER_TASK
) -> DataFrame:
    """Compute the shortest path ``length`` between all pairs of connected nodes.

    ``edges`` and the result have columns ``a``, ``b`` and a positive ``length``, with ``a < b``.
    Edges are undirected, and ``edges`` is read more than once.
    """
    num_nodes = _count_nodes(edges, "a", "b")
    if num_nodes <= max_nodes_per_task:
        return _relax_within_tasks(
            edges, blocks=num_nodes // _SOURCE_NODES_PER_TASK + 1
        )
    return _relax_by_joins(edges)


def _relax_within_tasks(edges: DataFrame, blocks: int) -> DataFrame:
    """Replicate the edges to each task and find shortest paths from its block of source nodes."""

    def relax_edges(edges_pdf: pd.DataFrame) -> pd.DataFrame:
        endpoints = np.stack([edges_pdf["a"], edges_pdf["b"]])
        nodes = np.unique(endpoints)
        a, b = np.searchsorted(nodes, endpoints)
        adjacency = np.full((len(nodes), len(nodes)), np.inf)
        adjacency[a, b] = adjacency[b, a] = edges_pdf["length"]
        sources = np.arange(edges_pdf["block"].iloc[0], len(nodes), blocks)
        dist, previous_dist = adjacency[sources], None
        while not np.array_equal(dist, previous_dist):
            previous_dist = dist
            for via, edge_lengths in enumerate(adjacency):
                dist = np.minimum(dist, dist[:, [via]] + edge_lengths)
        row, col = np.nonzero(
            np.isfinite(dist) & (sources[:, None] < np.arange(len(nodes)))
        )
        return pd.DataFrame(
            {"a": nodes[sources[row]], "b": nodes[col], "length": dist[row, col]}
        )

    replicated = edges.withColumn("block", explode(sequence(lit(0), lit(blocks - 1))))
    by_block = replicated.repartition(blocks, "block").groupBy("block")
    return by_block.applyInPandas(relax_edges, "a long, b long, length double")


def _relax_by_joins(edges: DataFrame) -> DataFrame:
    """Extend newly improved paths by one edge per iteration until convergence."""
    bidirectional = edges.select("a", "b", "length").union(
        edges.select("b", "a", "length")
    )
    edge_lookup = Lookup.measured(bidirectional.toDF("b", "next", "further"))
    paths = checkpoint(bidirectional.withColumn("improved", lit(True)))
    new_min = F.min("length")
    old_min = coalesce(F.min("known"), lit(math.inf))
    while not paths.where("improved").isEmpty():
        extended_paths = edge_lookup.join(
            paths.where("improved"), ["b"], "inner"
        ).select(
            "a",
            F.col("next").alias("b"),
            (F.col("length") + F.col("further")).alias("length"),
        )
        current_paths = paths.select("a", "b", "length", F.col("length").alias("known"))
        paths = checkpoint(
            current_paths.unionByName(extended_paths, allowMissingColumns=True)
            .groupBy("a", "b")
            .agg(
                new_min.alias("length"),
                (new_min < old_min * _IMPROVEMENT_FACTOR).alias("improved"),
            )
        )
    return paths.where(F.col("a") < F.col("b")).drop("improved")


def compute_expected_visits(
    edges: DataFrame, damping: float, max_nodes_per_task: int = MAX_NODES_PER_TASK
) -> DataFrame:
    """Compute expected ``visits`` per ``graph`` and ``node``, with one random walk from each node.

    ``edges`` has ``graph`` (int), ``source``, ``target`` and a positive ``weight``, and is read
    more than once. At each step a walk follows an edge with probability ``damping``, chosen by
    weight, and otherwise stops. Nodes omitted from the result have one visit, the start of their
    own walk. Normalised over all nodes, the ``visits`` equal the weighted PageRank.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie strictly between 0 and 1, not {damping}")
    num_steps = math.ceil(math.log(_WALK_TOLERANCE) / math.log(damping))
    out_weight = F.sum("weight").over(Window.partitionBy("graph", "source"))
    transitions = edges.select(
        "graph",
        "source",
        "target",
        (F.col("weight") / out_weight * damping).alias("chance"),
    )
    if _count_nodes(edges, "source", "target") <= max_nodes_per_task:
        return _walk_within_tasks(transitions, num_steps)
    return _walk_by_joins(transitions, num_steps)


def _walk_within_tasks(transitions: DataFrame, num_steps: int) -> DataFrame:
    """Compute expected visits for the graphs in parallel, each within a single task."""

    def compute_visits(edges_pdf: pd.DataFrame) -> pd.DataFrame:
        endpoints = np.stack([edges_pdf["source"], edges_pdf["target"]])
        nodes = np.unique(endpoints)
        source, target = np.searchsorted(nodes, endpoints)
        probabilities = edges_pdf["chance"].to_numpy()
        visits = np.ones(len(nodes))
        for _ in range(num_steps):
            visits = 1 + np.bincount(target, visits[source] * probabilities, len(nodes))
        return pd.DataFrame(
            {"graph": edges_pdf["graph"].iloc[0], "node": nodes, "visits": visits}
        )

    return transitions.groupBy("graph").applyInPandas(
        compute_visits, "graph int, node long, visits double"
    )


def _walk_by_joins(transitions: DataFrame, max_steps: int) -> DataFrame:
    """Compute expected visits with joins, running several steps per job until convergence."""
    transitions = checkpoint(transitions)
    join_keys = ["graph", "source"]
    initial_visits = transitions.select(
        "graph", F.col("target").alias("source"), lit(1.0).alias("visits")
    )
    # Every step has the same set of keys, so one broadcast size check covers them all.
    lookup = Lookup.measured(initial_visits.distinct())
    visits = lookup.table
    inflow = F.sum(coalesce("visits", lit(1.0)) * F.col("chance"))
    totals = None
    for _ in range(0, max_steps, _STEPS_PER_JOB):
        for _ in range(_STEPS_PER_JOB):
            joined = transitions.join(
                broadcast(visits) if lookup.is_small else visits, join_keys, "left"
            )
            by_target = joined.groupBy("graph", F.col("target").alias("source"))
            visits = by_target.agg((inflow + 1).alias("visits"))
        visits = checkpoint(visits)
        # Visits never decrease, so the change in a graph's total bounds the change at each node.
        previous, totals = totals, dict(visits.groupBy("graph").sum("visits").collect())
        if previous is not None and all(
            totals[x] <= previous[x] * _CONVERGENCE_FACTOR for x in totals
        ):
            break
    return visits.withColumnRenamed("source", "node")
