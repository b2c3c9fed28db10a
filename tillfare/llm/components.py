"""Distributed connected components for graphs with any number of edges."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillfare.operators.joins import join_many_to_one
from tillfare.sources.scratch import checkpoint, checkpoint_and_aggregate

MAX_TASK_LINKS = 500_000


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node from 0 to ``num_nodes - 1`` with the smallest node in its connected component."""
    parents = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        left, right = parents[left], parents[right]
        left, right = left[left != right], right[left != right]
    return parents


def _resolve_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = np.concatenate(
        [np.empty((2, 0), np.int64), *([batch["a"], batch["b"]] for batch in batches)],
        axis=1,
    )
    nodes, endpoints = np.unique(edges, return_inverse=True)
    yield pa.record_batch(
        {
            "node": nodes,
            "component": nodes[local_connected_components(len(nodes), *endpoints)],
        }
    )


def _contract_graph(
    edges: DataFrame, max_task_links: int, level: int
) -> tuple[DataFrame, bool]:
    """Return a ``component`` per ``node``, and whether each component id is already its smallest node id."""
    edges, num_edges = checkpoint_and_aggregate(edges.filter("a != b"), "count(*)")
    if num_edges <= max_task_links:
        return (
            checkpoint(
                edges.coalesce(1).mapInArrow(
                    _resolve_local_components, "node long, component long"
                )
            ),
            True,
        )

    neighbours = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, other)")
    leaders = checkpoint(
        neighbours.groupBy("node").agg(
            expr(f"min_by(other, xxhash64({level}, other)) AS leader")
        )
    )
    for endpoint_col, other_col in ("ab", "ba"):
        with_leader = join_many_to_one(
            edges, leaders.withColumnRenamed("node", endpoint_col), [endpoint_col]
        )
        edges = with_leader.selectExpr(f"leader AS {endpoint_col}", other_col)
    contracted_edges = edges.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    ).distinct()
    leader_components, _ = _contract_graph(contracted_edges, max_task_links, level + 1)
    node_components = join_many_to_one(
        leaders,
        leader_components.withColumnRenamed("node", "leader"),
        ["leader"],
        "left",
    )
    return (
        checkpoint(
            node_components.selectExpr(
                "node", "coalesce(component, leader) AS component"
            )
        ),
        False,
    )


def connected_components(
    edges: DataFrame, max_task_links: int = MAX_TASK_LINKS
) -> DataFrame:
    """Return each ``node`` of a two-column integer edge list with its ``component``: the smallest reachable node id.

    Each iteration contracts every node into the neighbour with the lowest hash. This shrinks any graph by a constant
    factor, including long chains and large stars. Once at most ``max_task_links`` edges remain, the rest is solved in
    a single task. Nodes that only have self-loops are excluded.
    """
    typed_edges = edges.toDF("a", "b").selectExpr("bigint(a) AS a", "bigint(b) AS b")
    components, has_min_labels = _contract_graph(typed_edges, max_task_links, level=0)
    if has_min_labels:
        return components
    min_nodes = components.groupBy("component").agg(F.min("node").alias("smallest"))
    return checkpoint(
        join_many_to_one(components, min_nodes, ["component"]).selectExpr(
            "node", "smallest AS component"
        )
    )
