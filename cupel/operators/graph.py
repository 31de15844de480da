"""Link resolution and connected components for graphs with chains of any length.

The number of passes is logarithmic in the length of the longest chain, and each pass is
materialized to shared storage. Joins therefore read plain scans of known size, which Spark can
broadcast when they are small and split when a hot node causes skew.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from cupel.operators.frames import symmetrize_pairs, union_all
from cupel.sources.scratch import materialize, release_materialized

# Each pass multiplies the distance covered along a path by JUMPS_PER_PASS + 1.
JUMPS_PER_PASS = 3


def resolve_link_chains(links: DataFrame) -> DataFrame:
    """Follow `target` from each `node` to a terminal node. Each node has at most one outgoing link.

    Returns `node`, its terminal node as `end`, and the number of `hops`. Both `end` and `hops` are
    null if the path starts in or leads into a cycle.
    """
    is_resolved = col("ended")
    pending = materialize(
        links.select(
            "node",
            "target",
            lit(1).cast("bigint").alias("hops"),
            lit(False).alias("ended"),
        )
    )
    resolved_dfs: list[DataFrame] = []
    while True:
        pointers = union_all([pending, *resolved_dfs])
        for _ in range(JUMPS_PER_PASS):
            pending = _jump_pointers(pending, pointers)
        pass_result = materialize(pending)
        resolved_dfs.append(pass_result.filter(is_resolved))
        pending = pass_result.filter(~is_resolved)
        # The shortest pending acyclic path always resolves, so if none did, only cycles remain.
        num_resolved, num_pending = pass_result.agg(
            count_if(is_resolved), count_if(~is_resolved)
        ).first()
        if not num_resolved or not num_pending:
            break
    return union_all([*resolved_dfs[:-1], pass_result]).select(
        "node",
        when(is_resolved, col("target")).alias("end"),
        when(is_resolved, col("hops")).alias("hops"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of `edges`, which has two columns of node ids.

    Returns each `node` that has an edge, with its `component`: the id of a representative node.

    Each pass contracts the graph: every node follows its highest-priority neighbour for a few hops,
    and nodes with the same destination are merged. Priorities are hashes of the ids, so no id
    ordering can make a chain shrink only at its ends. A chain loses about two thirds of its nodes
    per pass, and a star collapses in two passes.
    """
    edges = _distinct_edges(edges)
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        mappings.append(mapping := _build_contraction_map(edges))
        contracted = _distinct_edges(
            _relabel_nodes(_relabel_nodes(edges, "low", mapping), "high", mapping)
        )
        release_materialized(edges)
        edges = contracted
    labels = reduce(lambda acc, mapping: _relabel_nodes(acc, "to", mapping), mappings)
    components = materialize(labels.withColumnRenamed("to", "component"))
    release_materialized(edges, *mappings)
    return components


def _jump_pointers(paths: DataFrame, pointers: DataFrame) -> DataFrame:
    successors = pointers.select(
        *(col(name).alias(f"next_{name}") for name in pointers.columns)
    )
    return paths.join(successors, col("target") == col("next_node"), "left").select(
        "node",
        coalesce("next_target", "target").alias("target"),
        (col("hops") + coalesce("next_hops", lit(0))).alias("hops"),
        coalesce("next_ended", lit(True)).alias("ended"),
    )


def _distinct_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.columns
    normalized = edges.select(
        least(*endpoints).alias("low"), greatest(*endpoints).alias("high")
    )
    return materialize(normalized.filter(col("low") != col("high")).distinct())


def _build_contraction_map(edges: DataFrame) -> DataFrame:
    """Map each node to the node it is merged into in this pass."""
    node = col("node")
    neighbour = col("neighbour")
    neighbours = symmetrize_pairs(edges.toDF("node", "neighbour"), "node", "neighbour")
    candidate = when(xxhash64(neighbour) < xxhash64(node), neighbour).otherwise(node)
    parent = min_by(candidate, xxhash64(candidate)).alias("to")
    mapping = parents = materialize(neighbours.groupBy(node).agg(parent))
    for _ in range(JUMPS_PER_PASS - 1):
        mapping = _relabel_nodes(mapping, "to", parents)
    mapping = materialize(mapping)
    release_materialized(parents)
    return mapping


def _relabel_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    """Replace the node ids in `node_col` using `mapping`, leaving unmapped ids unchanged."""
    joined = df.join(
        mapping.toDF("origin", "destination"), col(node_col) == col("origin"), "left"
    )
    return joined.withColumn(node_col, coalesce("destination", node_col)).select(
        *df.columns
    )
