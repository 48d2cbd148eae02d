import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from closebell.llm.components import (
    connected_components,
    spanning_forest_edges,
    with_component_ids,
)
from tests.llm.samples import brute_force_components, table
from tests.support import settings


def compute_expected_roots(edges: list[tuple[int, int]]) -> dict[int, int]:
    edge_set = set(map(frozenset, edges))
    roots = brute_force_components(
        sorted(set().union(*edge_set)), lambda *pair: frozenset(pair) in edge_set
    )
    return {node: root for node, root in roots.items() if node != root}


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1))
def test_spanning_forest_edges_point_to_smallest_node(edges):
    assert dict(
        zip(*spanning_forest_edges(*np.array(edges).T, 20))
    ) == compute_expected_roots(edges)


def test_handles_long_path_star_and_self_loop(spark, as_if_large):
    path = random.Random(0).sample(range(-60, 60), 120)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(300, 700)),
        (900, 900),
        (901, 902),
        (902, 901),
    ]
    assert dict(
        connected_components(table(spark, "a long, b long", edges)).collect()
    ) == compute_expected_roots(edges)


def test_giant_component_does_not_skew_partitions(spark, as_if_large):
    nodes_df = spark.range(4000).selectExpr("id as node", "9000 - id as first_id")
    star_edges_df = spark.range(1, 3900).selectExpr("id as a", "0L as b")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        component_df = with_component_ids(nodes_df, star_edges_df).filter(
            "component_id = 9000 - 3899"
        )
        partition_sizes = [
            row["count"]
            for row in component_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 3900 and max(partition_sizes) < 3900 / 3
