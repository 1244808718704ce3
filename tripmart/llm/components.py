"""Connected components of a large graph, computed using only joins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tripmart.llm.workspace import Workspace


def with_component(
    df: DataFrame, components: DataFrame, node_col: str = "node"
) -> DataFrame:
    """Add the ``component`` of each row's node, defaulting to the node itself if unmapped."""
    joined = df.join(components.withColumnRenamed("node", node_col), node_col, "left")
    return joined.withColumn("component", coalesce("component", node_col))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace endpoints with their components, dropping self-loops and duplicate edges."""
    for endpoint in ("left", "right"):
        edges = (
            with_component(edges, mapping, endpoint)
            .drop(endpoint)
            .withColumnRenamed("component", endpoint)
        )
    endpoints = least("left", "right").alias("left"), greatest("left", "right").alias(
        "right"
    )
    return edges.filter(col("left") != col("right")).select(*endpoints).distinct()


def _compose_mappings(first: DataFrame, second: DataFrame) -> DataFrame:
    intermediate = first.withColumnRenamed("component", "via")
    return with_component(intermediate, second, "via").select("node", "component")


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``node`` in the ``left``/``right`` edge list to its ``component`` representative.

    Uses randomised contraction (Bögeholz et al., 2020): each node is relabelled with the
    lowest-ranked of itself and its neighbours until no edges remain. The first iteration prefers
    left endpoints, which collapses stars centred on them immediately. Later iterations rank nodes
    by a reseeded hash, so even a long chain shrinks by a constant factor each time.
    """
    edges = workspace.store(edges.select("left", "right"))
    mappings = []
    while not edges.isEmpty():
        left, right = col("left"), col("right")
        ranks = [xxhash64(endpoint, lit(len(mappings))) for endpoint in (left, right)]
        label = when(ranks[0] < ranks[1], left).otherwise(right) if mappings else left
        candidates = edges.select(
            explode(array(left, right)).alias("node"), label.alias("name")
        )
        best_label = min_by("name", xxhash64("name", lit(len(mappings))))
        contraction = workspace.store(
            candidates.groupBy("node").agg(best_label.alias("component"))
        )
        mappings.append(contraction)
        edges = workspace.store(_contract_edges(edges, contraction))
    if not mappings:
        return edges.toDF("node", "component")
    components = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        components = _compose_mappings(mapping, components)
    return workspace.store(components) if len(mappings) > 1 else components


def add_edges(
    components: DataFrame, edges: DataFrame, workspace: Workspace
) -> DataFrame:
    """Incrementally update ``components`` with additional edges, which may introduce new nodes."""
    merged = connected_components(_contract_edges(edges, components), workspace)
    new_nodes = merged.join(components, "node", "left_anti")
    return _compose_mappings(components, merged).unionByName(new_nodes)
