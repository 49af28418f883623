"""Distributed connected components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, posexplode

from tripgauge.llm.frames import materialise, task_count
from tripgauge.operators.skew import salted_lookup_join, aggregate_for_skew_join

_EDGES_SCHEMA = "node bigint, root bigint"


def connected_components(
    input_edges: DataFrame, edges_per_task: int = 250_000
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``input_edges`` must have two non-null bigint columns. Each iteration redirects every edge to
    the smallest neighbour of its smaller endpoint, then contracts each partition's edges into
    stars. The number of iterations is logarithmic in component size, and each one is materialised.
    """
    edges = materialise(input_edges.mapInArrow(_contract_batches, _EDGES_SCHEMA))
    while not _is_star_forest(edges):
        parents = aggregate_for_skew_join(edges, ["node"], F.min("root")).toDF(
            "root", "parent"
        )
        redirected = salted_lookup_join(edges, parents, ["root"], "left").select(
            "node", coalesce("parent", "root").alias("root")
        )
        repartitioned = redirected.repartition(
            task_count(edges.count(), edges_per_task), "node"
        )
        edges = materialise(repartitioned.mapInArrow(_contract, _EDGES_SCHEMA))
    return edges


def with_component_leaders(
    nodes: DataFrame, node_col: str, edges: DataFrame, rank: Column
) -> DataFrame:
    """Add a ``leader`` column holding the minimum ``rank`` in each node's component."""
    roots = connected_components(edges).toDF(node_col, "root")
    members = materialise(
        nodes.join(roots, node_col, "left").withColumn(
            "root", coalesce("root", node_col)
        )
    )
    leaders = aggregate_for_skew_join(members, ["root"], F.min(rank).alias("leader"))
    return salted_lookup_join(members, leaders, ["root"]).drop("root")


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each ``left[i]`` with ``right[i]`` and return every index's component minimum."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple roots and no root has a root of its own."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("is_root", "end"))
    role_counts = endpoints.groupBy("end").agg(
        (count_if(col("is_root") == 0) + F.max("is_root")).alias("roles")
    )
    return role_counts.where("roles > 1").count() == 0


def _contract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _contract([batch])


def _contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if edge_arrays:
        nodes, endpoints = np.unique(
            np.hstack(edge_arrays).ravel(), return_inverse=True
        )
        roots = nodes[
            union_components(np.arange(len(nodes)), *endpoints.reshape(2, -1))
        ]
        is_leaf = nodes != roots
        yield pa.record_batch({"node": nodes[is_leaf], "root": roots[is_leaf]})
