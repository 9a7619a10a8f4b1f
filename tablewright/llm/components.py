"""Distributed connected components for graphs too large for a single task.

Iterations alternate the two steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014). The first step also runs a local union-find over the edges available to each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.tasks import rebatch_by_key
from tablewright.sources.steps import Store

EDGES_PER_BATCH = 500_000


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place. ``roots`` maps each element to its set's minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _build_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node to the smallest node reachable from it within its batch.

    ``home`` flags the nodes whose edges to smaller nodes are all in that batch.
    """
    for edges in rebatch_by_key(batches, "node", EDGES_PER_BATCH):
        endpoints = np.concatenate(
            [edges["node"].to_numpy(), edges["parent"].to_numpy()]
        )
        nodes, endpoint_indices = np.unique(endpoints, return_inverse=True)
        children, parents = np.split(endpoint_indices, 2)
        node_indices = np.arange(len(nodes))
        roots = node_indices.copy()
        is_home = np.zeros(len(nodes), bool)
        union_sets(roots, children, parents)
        is_home[children] = True
        star_edges = pa.record_batch(
            {"node": nodes, "parent": nodes[roots], "home": is_home}
        )
        yield star_edges.filter(pa.array(roots != node_indices))


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has the long columns ``node`` and ``parent``, where ``parent`` is the smaller. The
    edge list never grows. Both sides of the only join are materialized, so adaptive query execution
    can split partitions skewed by a high-degree parent.
    """
    while True:
        partitioned_edges = (
            edges.select("node", "parent")
            .repartition("node")
            .sortWithinPartitions("node")
        )
        star_edges = store(
            partitioned_edges.mapInArrow(
                _build_star_edges, "node LONG, parent LONG, home BOOLEAN"
            )
        )
        grandparents = star_edges.filter("home").selectExpr(
            "node AS parent", "parent AS grandparent"
        )
        edges = store(
            star_edges.join(grandparents, "parent", "left").select(
                "node",
                F.coalesce("grandparent", "parent").alias("parent"),
                F.expr("home AND grandparent IS NULL").alias("settled"),
            )
        )
        if edges.filter("NOT settled").isEmpty():
            return edges.selectExpr("node", "parent AS root")
