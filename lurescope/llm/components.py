"""Distributed connected components, computed without collecting the graph on one machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.llm.staging import stage_lookup_table, materialize

EDGE_BATCH_SIZE = 500_000


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge edges into a union-find array where `roots[i]` is the lowest index connected to `i`."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
    nodes, indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[merge_roots(np.arange(len(nodes)), *np.split(indices, 2))]
    is_leaf = roots != nodes
    moved = np.full(is_leaf.sum(), edges["moved"].to_numpy().any())
    return pa.record_batch(
        [nodes[is_leaf], roots[is_leaf], moved], ["node", "root", "moved"]
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into star graphs in bounded batches, preserving connectivity."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGE_BATCH_SIZE:
            yield _to_star_edges(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(pa.Table.from_batches(buffer))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node in its component, given undirected (`node`, `root`) edges.

    The minimum node itself gets no row. In each iteration every node takes its minimum neighbor as
    its parent, parent edges shortcut to the grandparent, and other edges move to their endpoints'
    parents (Liu and Tarjan, 2019). The edge count never grows, and the iteration count is
    logarithmic in the longest path. The center of a large star is only ever a hot key in joins
    whose skewed partitions Spark can split.
    """
    node, root = F.col("node"), F.col("root")
    edges = edges.select(node, root, F.lit(True).alias("moved")).hint(
        "rebalance", "node"
    )
    edges = materialize(edges.mapInArrow(_contract_edges, edges.schema), "edges")
    while True:
        parents = materialize(
            edges.groupBy(node).agg(F.min(root).alias("parent")), "parents"
        )
        edges_with_parents = edges.join(parents, "node").join(
            parents.toDF("root", "above"), "root", "left"
        )
        src = F.when(root == F.col("parent"), node).otherwise(F.col("parent"))
        dst = F.coalesce("above", root)
        updated_edges = edges_with_parents.where(src != dst).select(
            F.greatest(src, dst).alias("node"),
            F.least(src, dst).alias("root"),
            ((src != node) | (dst != root)).alias("moved"),
        )
        edges = materialize(
            updated_edges.mapInArrow(_contract_edges, edges.schema), "edges"
        )
        if edges.where("moved").isEmpty():
            return edges.select(node, root).distinct()


def min_by_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Build a lookup table from each connected `node` to its component's minimum value, `least`.

    `nodes` must have one row per `node`, with a `value` of any orderable type.
    """
    leaves = materialize(connected_components(edges), "leaves")
    members = leaves.union(
        leaves.select(F.col("root").alias("node"), "root").distinct()
    )
    min_values = (
        members.join(nodes, "node").groupBy("root").agg(F.min("value").alias("least"))
    )
    labeled_nodes = members.join(
        stage_lookup_table(min_values, "minima"), "root"
    ).select("node", "least")
    return stage_lookup_table(labeled_nodes, "components")
