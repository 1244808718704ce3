"""Cluster near-duplicate documents by min-max hashing, verifying matches on full shingle sets.

1. Collapse documents with identical shingle sets into a single node, regardless of their count.
2. Treat nodes that share an LSH band as candidates.
3. Group candidates by their most central bucket member (the hub) into cells of bounded size. One
   task compares a cell's full sets and returns a spanning forest rather than all pairs. Every cell
   also includes its hub, so a very large cluster of near duplicates is connected in linear time.
4. Compare candidates in different cells that are still unconnected, one pair of cells at a time,
   so no bucket is capped and no candidate is missed. Only this step can scale superlinearly, which
   happens when many texts are similar but below the threshold.

Texts are tokenized on whitespace, and only ASCII letters are lowercased.

Edge cases: a null or blank text has no shingles and matches nothing. A row with a null ``doc_id``
also matches nothing and is kept. Duplicate rows get identical results and the filter keeps one of
them, as it does for matching texts that tie for the smallest ``doc_id``. Empty input returns no
rows. Memory usage grows with the longest single text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tripmart.llm.batches import slice_batches
from tripmart.llm.buckets import select_bucket_hubs, find_shared_buckets
from tripmart.llm.components import add_edges, connected_components, with_component
from tripmart.llm.documents import document_key, keyed_texts, with_texts
from tripmart.llm.minhash import MinMaxHash, label_components
from tripmart.llm.workspace import Workspace, stored

MAX_DOCUMENTS_PER_CELL = 1024
# When sizing cells, a long document takes one slot per this many shingles.
_SHINGLES_PER_SLOT = 1024


def _compute_sketches(docs: DataFrame, hasher: MinMaxHash) -> DataFrame:
    """Compute each row's ``document`` key, ``n_shingles``, shingle set ``digest`` and LSH ``buckets``."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = hasher.shingle_sets(pc.ascii_lower(batch["text"]))
            offsets = np.arange(len(sets) + 1, dtype=np.int32) * hasher.bands
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "n_shingles": [len(shingle_set) for shingle_set in sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingle_set) for shingle_set in sets
                    ],
                    "buckets": pa.ListArray.from_arrays(
                        offsets, hasher.band_keys(sets).ravel()
                    ),
                }
            )

    texts = keyed_texts(docs)
    sketch_fields = StructType.fromDDL(
        "n_shingles long, digest binary, buckets array<long>"
    )
    return texts.mapInArrow(
        sketch_batches, StructType([texts.schema["document"], *sketch_fields])
    )


def _compute_shingle_sets(texts: DataFrame, hasher: MinMaxHash) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = hasher.shingle_sets(pc.ascii_lower(batch["text"]))
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "set": [shingle_set.tobytes() for shingle_set in sets],
                }
            )

    return texts.select("node", "text").mapInArrow(
        shingle_batches, "node long, set binary"
    )


def _assign_cells(
    members: DataFrame, nodes: DataFrame, cell_documents: int, work: Workspace
) -> DataFrame:
    """Assign each candidate ``node`` to a ``cell``: its hub and a hash partition within that hub."""
    hub = F.max(struct("mates", "hub"))["hub"].alias("hub")
    slots = greatest(col("n_shingles") / _SHINGLES_PER_SLOT, lit(1)).alias("places")
    node_hubs = (
        members.join(select_bucket_hubs(members, work), "bucket")
        .groupBy("node")
        .agg(hub)
    )
    node_hubs = work.store(node_hubs.join(nodes.select("node", slots), "node"))
    cell_counts = node_hubs.groupBy("hub").agg(
        ceil(F.sum("places") / cell_documents).alias("parts")
    )
    cell = struct("hub", pmod(xxhash64("node"), col("parts")).alias("part"))
    return node_hubs.join(work.store(cell_counts), "hub").select(
        "node", cell.alias("cell")
    )


def _assign_intra_cell_blocks(cells: DataFrame) -> DataFrame:
    """Assign every node and its hub to the comparison block of the node's cell."""
    node = explode(array("node", "cell.hub")).alias("node")
    return cells.select(
        col("cell").alias("table"), node, lit(False).alias("right")
    ).distinct()


def _assign_cross_cell_blocks(
    members: DataFrame, cells: DataFrame, components: DataFrame, work: Workspace
) -> DataFrame:
    """Assign each node to one block per other cell that has an unconnected node in a shared bucket."""
    memberships = members.join(with_component(cells, components), "node")
    component_ranges = memberships.groupBy("bucket", col("cell").alias("other")).agg(
        F.min("component").alias("lowest"), F.max("component").alias("highest")
    )
    cell = col("cell")
    other_cell = col("other")
    component = col("component")
    is_unconnected = (component != col("lowest")) | (component != col("highest"))
    block_key = struct(
        least(cell, other_cell).alias("left"), greatest(cell, other_cell).alias("right")
    )
    return (
        memberships.join(work.store(component_ranges), "bucket")
        .filter((cell != other_cell) & is_unconnected)
        .select(block_key.alias("table"), "node", (cell > other_cell).alias("right"))
        .distinct()
    )


def _verify_candidate_edges(
    blocks: DataFrame, sets: DataFrame, hasher: MinMaxHash
) -> DataFrame:
    """Return a spanning forest of each block's matches: left against right, or all pairs if one-sided."""

    def compare_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("node")
        nodes = block["node"].to_numpy()
        is_right = block["right"].to_numpy()
        shingle_sets = [
            np.frombuffer(buffer, np.uint64) for buffer in block["set"].to_pylist()
        ]
        left = np.flatnonzero(~is_right)
        right = np.flatnonzero(is_right)
        rows, columns = hasher.similar(
            [shingle_sets[i] for i in left], [shingle_sets[i] for i in right]
        ).nonzero()
        labels = label_components(
            len(nodes), left[rows], (right if len(right) else left)[columns]
        )
        is_non_root = nodes[labels] != nodes
        return pa.table(
            {"left": nodes[labels][is_non_root], "right": nodes[is_non_root]}
        )

    return (
        blocks.join(sets, "node")
        .groupBy("table")
        .applyInArrow(compare_block, "left long, right long")
    )


def _cluster_nodes(
    nodes: DataFrame,
    docs: DataFrame,
    hasher: MinMaxHash,
    cell_documents: int,
    work: Workspace,
) -> DataFrame:
    members = work.store(
        find_shared_buckets(nodes.select("node", explode("buckets").alias("bucket")))
    )
    cells = work.store(_assign_cells(members, nodes, cell_documents, work))
    candidates = nodes.join(cells, "node", "left_semi").select("node", "document")
    sets = work.store(_compute_shingle_sets(with_texts(candidates, docs), hasher))

    components = connected_components(
        _verify_candidate_edges(_assign_intra_cell_blocks(cells), sets, hasher), work
    )
    cross_cell_blocks = work.store(
        _assign_cross_cell_blocks(members, cells, components, work)
    )
    return add_edges(
        components, _verify_candidate_edges(cross_cell_blocks, sets, hasher), work
    )


def group_near_duplicates(
    docs: DataFrame,
    hasher: MinMaxHash = MinMaxHash(),
    cell_documents: int = MAX_DOCUMENTS_PER_CELL,
) -> DataFrame:
    """Return each row's ``document`` key, ``n_shingles`` and the ``first`` document of its cluster.

    ``cell_documents`` bounds the work and memory per task. Every candidate is verified regardless
    of its value.
    """
    with Workspace(docs.sparkSession, "near-duplicates") as work:
        sketches = work.store(_compute_sketches(docs, hasher))
        is_comparable = (col("n_shingles") > 0) & col("document.doc_id").isNotNull()
        nodes = work.store(
            sketches.filter(is_comparable)
            .groupBy("digest", "n_shingles")
            .agg(F.min("document").alias("document"), first("buckets").alias("buckets"))
            .withColumn("node", monotonically_increasing_id())
        )
        components = _cluster_nodes(nodes, docs, hasher, cell_documents, work)
        clustered = work.store(
            with_component(nodes.select("node", "digest", "document"), components)
        )
        representatives = work.store(
            clustered.groupBy("component").agg(F.min("document").alias("first"))
        )
        first_by_digest = clustered.join(representatives, "component").select(
            "digest", "first"
        )
        compared = sketches.filter(is_comparable).join(first_by_digest, "digest")
        skipped = sketches.filter(~is_comparable).withColumn("first", col("document"))
        return stored(
            compared.unionByName(skipped).select("document", "n_shingles", "first"),
            "groups",
        )


def drop_near_duplicates(
    docs: DataFrame,
    hasher: MinMaxHash = MinMaxHash(),
    cell_documents: int = MAX_DOCUMENTS_PER_CELL,
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest ``doc_id`` in each cluster."""
    clusters = group_near_duplicates(docs, hasher, cell_documents)
    keyed_rows = docs.select(document_key().alias("document"), struct("*").alias("row"))
    duplicates = clusters.filter(col("document") != col("first")).select(
        "document.*", "first"
    )
    # An outer join on the key fields is not pushed below dropDuplicates and reuses its shuffle.
    join_keys = ["doc_id", "content"]
    distinct_rows = keyed_rows.select("document.*", "row").dropDuplicates(join_keys)
    flagged = distinct_rows.join(
        duplicates.dropDuplicates(join_keys), join_keys, "left"
    )
    return flagged.filter(isnull("first")).select("row.*")
