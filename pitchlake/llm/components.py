"""Connected components, computed in a fully distributed way regardless of component size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.partitioning import prepare_for_skew_join
from pitchlake.sources.scratch import Workspace


def connected_components(input_edges: DataFrame, scratch: Workspace) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``input_edges`` has two columns of node ids. Each iteration links every node to the smallest neighbour of its
    smallest neighbour and reassigns its other edges to those neighbours, until each component is a star around its
    root. Path lengths halve each time, so the iteration count is logarithmic in the component size. No step collects
    a node's adjacency list.
    """
    src_col, dst_col = input_edges.columns
    edges = input_edges.filter(F.col(src_col) != F.col(dst_col))
    edges = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    while True:
        contracted = scratch.store(_contract_edges(edges))
        edges = contracted.select("node", "root")
        if contracted.filter("changed").isEmpty():
            return edges


def _contract_edges(edges: DataFrame) -> DataFrame:
    parents = prepare_for_skew_join(edges.groupBy("node").agg(F.min("root")))
    joined = edges.join(parents.toDF("node", "parent"), "node").join(
        parents.toDF("root", "above"), "root", "left"
    )

    node = F.col("node")
    root = F.col("root")
    parent = F.col("parent")
    root_parent = F.coalesce("above", "root")
    src = F.when(root == parent, node).otherwise(parent)
    contracted = joined.filter(src != root_parent).select(
        F.greatest(src, root_parent).alias("node"),
        F.least(src, root_parent).alias("root"),
        ((root != parent) | (root != root_parent)).alias("changed"),
    )
    return contracted.groupBy("node", "root").agg(F.max("changed").alias("changed"))
