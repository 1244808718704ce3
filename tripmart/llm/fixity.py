"""Audit the integrity of WARC archive replicas with Merkle trees.

Each archive's records are hashed, the hashes within each offset range form a leaf, and sibling
nodes are hashed together up to a single root. The audit compares replicas at their roots and
descends only into the children of mismatched nodes, so records are compared only in mismatched
leaves. Every aggregation group is bounded in size, and record content is never shuffled.

Edge cases: the reference for each range is chosen by majority vote, with ties going to the replica
listed first. If a replica lacks an archive, all of that archive's records are reported as missing
there. Records with duplicate or missing ids are paired in offset order. Empty input produces no
rows.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    col,
    collect_list,
    concat_ws,
    explode,
    lit,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tripmart.llm.warc import read_records
from tripmart.llm.workspace import Workspace


@dataclass(frozen=True)
class TreeShape:
    """Merkle tree layout: ``2**leaf_bits`` bytes per leaf and a fan-out of ``2**branch_bits``.

    The root is ``height`` levels above the leaves and is the parent of every node one level down.
    With the defaults, it stays within the normal fan-out for archives of up to 64 GB.
    """

    leaf_bits: int = 16
    branch_bits: int = 5
    height: int = 4

    def leaf(self) -> Column:
        return shiftright("offset", self.leaf_bits)

    def parent(self, level: int) -> Column:
        """Return the parent index for a node at the given level."""
        is_below_root = level == self.height - 1
        return (
            lit(0).cast("long")
            if is_below_root
            else shiftright("index", self.branch_bits)
        )


@dataclass(frozen=True)
class AuditResult:
    """The Merkle roots and record-level findings of an audit.

    ``roots``: the ``root`` hash and ``n_records`` per replica and archive, and whether all
    replicas ``agree``.

    ``findings``: a ``finding`` per replica, archive and ``record_id``, with the actual and
    expected ``offset`` and ``digest``. A finding is ``altered``, ``missing``, ``unexpected`` or
    ``moved`` (intact, but shifted by corruption earlier in the archive).
    """

    roots: DataFrame
    findings: DataFrame


def _hash_child_nodes(
    children: DataFrame, parent_index: Column, order_col: str, tag: str
) -> DataFrame:
    entry = concat_ws(":", order_col, "digest").alias("entry")
    sorted_entries = sort_array(collect_list(struct(order_col, entry)))["entry"]
    return children.groupBy("replica", "archive", parent_index.alias("index")).agg(
        sha2(concat_ws(",", lit(tag), sorted_entries), 256).alias("digest"),
        F.sum("n_records").alias("n_records"),
    )


def build_merkle_levels(
    records: DataFrame, shape: TreeShape, workspace: Workspace
) -> list[DataFrame]:
    """Build all Merkle trees and return one DataFrame of nodes per level, from leaves to roots."""
    counted = records.withColumn("n_records", lit(1))
    levels = [
        workspace.store(_hash_child_nodes(counted, shape.leaf(), "offset", "leaf"))
    ]
    for level in range(shape.height):
        levels.append(
            workspace.store(
                _hash_child_nodes(levels[-1], shape.parent(level), "index", "node")
            )
        )
    return levels


def _find_mismatched_nodes(nodes: DataFrame, replicas: list[str]) -> DataFrame:
    """Find nodes that differ or are missing across replicas, and vote on a ``trusted`` replica."""
    digests = array(
        *(F.max(when(col("replica") == name, col("digest"))) for name in replicas)
    )
    votes = transform(
        "digests",
        lambda digest: size(F.filter("digests", lambda x: x.eqNullSafe(digest))),
    )
    trusted_replica = lit(replicas)[array_position(votes, array_max(votes)) - 1]
    return (
        nodes.groupBy("archive", "index")
        .agg(digests.alias("digests"))
        .filter(size(array_distinct("digests")) > 1)
        .select(
            "archive", col("index").alias("disputed"), trusted_replica.alias("trusted")
        )
    )


def _compare_records(records: DataFrame, replicas: list[str]) -> DataFrame:
    """Diff each replica's records in the mismatched ranges against the trusted replica."""
    key_cols = ["replica", "archive", "record_id"]
    columns = [*key_cols, "offset", "digest"]
    actual = records.select(*columns)
    expected = records.filter(col("replica") == col("trusted"))
    expected = expected.withColumn("replica", explode(lit(replicas))).select(*columns)

    def find_unmatched(left: DataFrame, right: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*key_cols).orderBy("offset")
        )
        return left.join(right, columns, "left_anti").withColumn("turn", row_number)

    expected_only = find_unmatched(expected, actual).withColumnsRenamed(
        {"offset": "expected_offset", "digest": "expected_digest"}
    )
    finding = (
        when(col("digest").isNull(), "missing")
        .when(col("expected_digest").isNull(), "unexpected")
        .when(col("digest") != col("expected_digest"), "altered")
        .otherwise("moved")
    )
    paired = find_unmatched(actual, expected).join(
        expected_only, [*key_cols, "turn"], "full"
    )
    return paired.withColumn("finding", finding).drop("turn")


def audit_records(
    records: DataFrame, replicas: list[str], shape: TreeShape = TreeShape()
) -> AuditResult:
    """Audit ``read_records`` output that has been tagged with a ``replica`` name column."""
    workspace = Workspace(records.sparkSession, "fixity")
    records = workspace.store(
        records.select("replica", "archive", "offset", "record_id", "digest")
    )
    levels = build_merkle_levels(records, shape, workspace)

    mismatches = _find_mismatched_nodes(levels[-1], replicas)
    roots = levels[-1].join(mismatches, "archive", "left")
    for level in reversed(range(shape.height)):
        children = levels[level].withColumn("disputed", shape.parent(level))
        mismatches = _find_mismatched_nodes(
            children.join(mismatches, ["archive", "disputed"], "left_semi"), replicas
        )
    candidates = records.withColumn("disputed", shape.leaf()).join(
        mismatches, ["archive", "disputed"]
    )

    replicas_agree = col("disputed").isNull().alias("agree")
    return AuditResult(
        roots.select(
            "replica",
            "archive",
            col("digest").alias("root"),
            "n_records",
            replicas_agree,
        ),
        _compare_records(workspace.store(candidates), replicas),
    )


def audit_replicas(
    spark: SparkSession, replica_dirs: dict[str, str], shape: TreeShape = TreeShape()
) -> AuditResult:
    """Audit named directories that should hold the same archives at the same relative paths."""
    scans = [
        read_records(spark, path).withColumn("replica", lit(name))
        for name, path in replica_dirs.items()
    ]
    return audit_records(
        reduce(DataFrame.unionByName, scans), list(replica_dirs), shape
    )
