"""Scalable connected components using randomized graph contraction."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import materialize

MAX_TASK_EDGES = 1_000_000


def connected_components(
    links: DataFrame, max_task_links: int = MAX_TASK_EDGES, seed: int = 0
) -> DataFrame:
    """Return each node and its component's root, given an edge list (a, b) without self-loops.

    The graph is contracted until at most `max_task_links` edges remain, then solved in a single
    task. Each iteration shrinks it by a roughly constant factor, regardless of its diameter.
    """
    links = materialize(links)
    if links.count() <= max_task_links:
        return links.groupBy().applyInArrow(
            _find_roots_in_single_task, "node long, root long"
        )

    # Label each node with the lowest-hashing node among itself and its neighbours.
    labels = materialize(
        links.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, near)")
        .groupBy("node")
        .agg(
            F.min(F.struct(F.xxhash64("near", F.lit(seed)), "near"))["near"].alias(
                "name"
            )
        )
    )
    contracted = (
        links.join(labels.toDF("a", "name_a"), "a")
        .join(labels.toDF("b", "name_b"), "b")
        .where("name_a != name_b")
        .selectExpr("least(name_a, name_b) AS a", "greatest(name_a, name_b) AS b")
        .distinct()
    )
    roots = connected_components(contracted, max_task_links, seed + 1).toDF(
        "name", "root"
    )
    return materialize(
        labels.join(roots, "name", "left").selectExpr(
            "node", "coalesce(root, name) AS root"
        )
    )


def find_local_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node ID in each node's component, for nodes 0 to `n_nodes` - 1."""
    parent = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return parent


def _find_roots_in_single_task(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(np.append(links["a"], links["b"]), return_inverse=True)
    return pa.table(
        {
            "node": nodes,
            "root": nodes[find_local_roots(*np.split(endpoints, 2), len(nodes))],
        }
    )
