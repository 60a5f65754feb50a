"""Connected components without generating all pairs within a group."""

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from sheetmart.operators.skew import with_group_totals
from sheetmart.workspace import checkpoint

# About a million edges at Spark's default Arrow batch size.
_MAX_BUFFERED_BATCHES = 100


def link_by_shared_keys(
    memberships: DataFrame, node_col: str, keys: Sequence[str]
) -> DataFrame:
    """Link each node to the minimum node (``other``) of each of its keys. Output size is linear in the input."""
    return with_group_totals(
        memberships, keys, node_col, other=(F.min, node_col)
    ).select(node_col, "other")


def with_components(nodes: DataFrame, links: DataFrame, node_col: str) -> DataFrame:
    """Add ``component``: the minimum node reachable through the links between ``node_col`` and ``other``.

    Large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014)
    converge in a number of iterations roughly logarithmic in the component size. After each iteration, edges
    are also contracted locally within each partition, which eliminates most of those iterations.
    """
    directed = links.select(
        greatest(node_col, "other").alias("child"),
        least(node_col, "other").alias("parent"),
    )
    edges = checkpoint(
        contract_local_edges(directed.filter("child != parent").distinct())
    )
    while not _is_star_forest(edges):
        edges = checkpoint(
            contract_local_edges(_small_star(checkpoint(_large_star(edges))))
        )
    joined = nodes.join(edges.withColumnRenamed("child", node_col), node_col, "left")
    return joined.withColumn("component", coalesce("parent", node_col)).drop("parent")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each child to its parent's minimum parent, if any. A parent is always less than its child."""
    neighbours = edges.selectExpr(
        "stack(2, parent, child, child, parent) AS (hub, neighbour)"
    )
    return (
        with_group_totals(neighbours, ["hub"], "neighbour", lowest=(F.min, "neighbour"))
        .filter("neighbour > hub")
        .selectExpr("neighbour AS child", "least(lowest, hub) AS parent")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each child's minimum parent, and attach its other parents to that node."""
    return (
        with_group_totals(edges, ["child"], "parent", lowest=(F.min, "parent"))
        .selectExpr("if(parent = lowest, child, parent) AS child", "lowest AS parent")
        .distinct()
    )


def contract_local_edges(edges: DataFrame) -> DataFrame:
    """Replace each bounded chunk of a partition's edges with star graphs that have the same connectivity."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in map(
            pa.Table.from_batches, batched(batches, _MAX_BUFFERED_BATCHES)
        ):
            nodes, endpoints = np.unique(
                np.concatenate([chunk["child"], chunk["parent"]]), return_inverse=True
            )
            endpoints = endpoints.reshape(2, -1)
            root = np.arange(len(nodes))
            while (root[endpoints[0]] != root[endpoints[1]]).any():
                np.minimum.at(
                    root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
                )
                while (root != root[root]).any():
                    root = root[root]
            has_parent = nodes[root] != nodes
            yield pa.record_batch(
                {"child": nodes[has_parent], "parent": nodes[root][has_parent]}
            )

    return edges.mapInArrow(contract_partition, edges.schema.toNullable())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    endpoints = edges.selectExpr(
        "stack(2, child, true, parent, false) AS (node, is_child)"
    )
    node_flags = endpoints.groupBy("node").agg(
        expr("any(is_child) AND count(*) > 1 AS tangled")
    )
    return node_flags.filter("tangled").isEmpty()
