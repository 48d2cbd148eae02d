"""Distributed connected components for graphs too large for one machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.operators.skew import estimate_size_bytes, join_lookup
from closebell.sources.scratch import write_scratch_table

EDGE_BYTES_PER_TASK = 16 << 20


def spanning_forest_edges(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return fewer than ``num_nodes`` edges with the same connectivity as the input, over nodes 0 to ``num_nodes - 1``.

    Tasks use this to reduce their edges locally, so a cluster of near-duplicates never emits all of its pairs.
    """
    nodes = np.arange(num_nodes)
    roots = nodes.copy()
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    is_non_root = roots != nodes
    return nodes[is_non_root], roots[is_non_root]


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component (``root``), given edges as long columns ``a`` and ``b``.

    Root nodes are omitted from the output. In each iteration, every node takes its smallest neighbour as its parent.
    The edge to the parent is redirected to the grandparent, and every other edge to the parents of its endpoints. Path
    lengths halve and the edge count never grows, so the graph converges to stars in a few iterations. The neighbours
    of a high-degree node are never collected: parents come from an aggregation, and the lookup join spreads skewed
    keys across many tasks.
    """
    oriented_edges = input_edges.filter("a != b").selectExpr(
        "greatest(a, b) as high", "least(a, b) as low", "true as moved"
    )
    edges = write_scratch_table(oriented_edges, "links")
    num_partitions = max(
        input_edges.sparkSession.sparkContext.defaultParallelism,
        estimate_size_bytes(edges) // EDGE_BYTES_PER_TASK,
    )
    while not edges.filter("moved").isEmpty():
        parents = write_scratch_table(
            edges.groupBy("high")
            .agg(F.min("low").alias("parent"))
            .coalesce(num_partitions),
            "parents",
        )
        with_high_parent = join_lookup(edges, parents, ["high"], row_id="low")
        rewired_edges = join_lookup(
            with_high_parent,
            parents.toDF("low", "low_parent"),
            ["low"],
            "left",
            row_id="high",
        ).selectExpr(
            "if(low = parent, high, parent) as a",
            "coalesce(low_parent, low) as b",
            "low != parent or low_parent is not null as moved",
        )
        grouped_edges = rewired_edges.filter("a != b").groupBy(
            F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
        )
        edges = write_scratch_table(
            grouped_edges.agg(F.max("moved").alias("moved")).coalesce(num_partitions),
            "links",
        )
    return edges.selectExpr("high as node", "low as root")


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id`` to each distinct ``node``: the smallest ``first_id`` in its connected component.

    The join is skew-aware, so the nodes of a very large component are spread across many tasks.
    """
    with_roots = nodes.join(connected_components(edges), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    component_ids = write_scratch_table(
        with_roots.groupBy("root").agg(F.min("first_id").alias("component_id")),
        "components",
    )
    return join_lookup(with_roots, component_ids, ["root"], row_id="node").drop("root")
