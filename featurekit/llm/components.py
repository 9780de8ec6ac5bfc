"""Distributed connected components for graphs that may not fit on one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekit.llm.frames import Columns, map_batches, salted_join, store

EDGE_SCHEMA = "a long, b long"


def connected_components(edges: DataFrame, task_links: int = 1_000_000) -> DataFrame:
    """Label each ``node`` in the edge list ``(a, b)`` with the smallest node in its ``component``.

    Self-loops are ignored. Each iteration contracts every node into whichever of itself and its
    neighbours has the lowest random rank. This shrinks any graph, even a long chain, by a constant
    factor, so at most ``task_links`` edges remain after a logarithmic number of iterations. A
    single task labels the remaining graph, and the labels are propagated back through the merges.
    """
    edges = store(edges.select("a", "b").where(F.col("a") != F.col("b")))
    merges: list[DataFrame] = []
    while edges.count() > task_links:
        merges.append(store(_select_leaders(edges, seed=len(merges))))
        # Each pass relabels one endpoint of every edge and swaps the endpoints.
        for _ in range(2):
            relabelled = salted_join(edges.toDF("node", "b"), merges[-1], "node")
            edges = store(relabelled.select("b", "leader").toDF("a", "b").distinct())
        edges = edges.where(F.col("a") != F.col("b"))
    labels = store(
        map_batches(
            edges.coalesce(1), _resolve_local_components, "node long, component long"
        )
    )
    if not merges:
        return labels
    for merge in reversed(merges):
        joined = salted_join(
            merge, labels.toDF("leader", "component"), "leader", "left"
        )
        labels = store(
            joined.select("node", F.coalesce("component", "leader").alias("component"))
        )
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    with_min_node = salted_join(labels, min_nodes, "component")
    return store(with_min_node.select("node", F.col("smallest").alias("component")))


def to_star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge per node, pointing to the smallest node in its connected component."""
    nodes, node_indices = np.unique(np.concatenate([a, b]), return_inverse=True)
    return (
        nodes,
        nodes[merge_components(np.arange(len(nodes)), *node_indices.reshape(2, -1))],
    )


def merge_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the components in ``roots`` along the edges; return each row's root (lowest index)."""
    parent = roots.copy()
    endpoints = roots[np.stack([a, b])]
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, np.maximum(*endpoints), np.minimum(*endpoints))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    return parent


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    a_ranks_lower = F.xxhash64(F.lit(seed), "a") < F.xxhash64(F.lit(seed), "b")
    candidate = F.when(a_ranks_lower, F.col("a")).otherwise(F.col("b"))
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), candidate.alias("winner")
        )
        .groupBy("node")
        .agg(F.min_by("winner", F.xxhash64(F.lit(seed), "winner")).alias("leader"))
    )


def _resolve_local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if edge_batches := list(batches):
        edges = pa.Table.from_batches(edge_batches)
        yield to_star_edges(edges["a"].to_numpy(), edges["b"].to_numpy())
