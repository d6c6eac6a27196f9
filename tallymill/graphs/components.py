"""Connected components by iterative graph contraction.

Each task labels the local components of each block of edges in its partition. Labels that share a
vertex are then connected to form a much smaller graph, and this repeats until no edges remain. A vertex
produces one row per block regardless of its degree, so hubs cause no skew. Labels are chosen in hash
order, so even a long chain of consecutive ids shrinks by a constant factor in each iteration.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.graphs.graph import canonical_edges
from tallymill.operators.joins import lookup_join
from tallymill.plans.snapshot import Snapshot

_BATCHES_PER_BLOCK = 200


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``vertex, component, component_size``, identifying each component by its smallest integer vertex id."""
    edges = canonical_edges(edge_list).selectExpr(
        "bigint(v1) AS v1", "bigint(v2) AS v2"
    )
    contractions = [_contract_edges(edges)]
    while contractions[-1].metrics["n_links"]:
        edges = contractions[-1].df.selectExpr(
            "explode(other_labels) AS v1", "label AS v2"
        )
        contractions.append(_contract_edges(edges.distinct().repartition("v1")))

    roots = contractions.pop().select("vertex", "label")
    for contraction in reversed(contractions):
        joined = lookup_join(
            contraction.df,
            roots.select("vertex AS label", "label AS root"),
            "label",
            "left",
        )
        roots = Snapshot(joined.selectExpr("vertex", "coalesce(root, label) AS label"))
    components = roots.df.groupBy("label").agg(
        F.expr("min(vertex) AS component"), F.expr("count(*) AS component_size")
    )
    return lookup_join(roots.df, components, "label").drop("label")


def _contract_edges(edges: DataFrame) -> Snapshot:
    """Return ``vertex, label, other_labels``: each vertex's lowest-hash block label and its remaining labels."""
    # Sort so that a retried task builds the same blocks and assigns the same labels as its first attempt.
    hashed_edges = edges.sortWithinPartitions("v1", "v2").selectExpr(
        "v1", "v2", "xxhash64(v1)", "xxhash64(v2)"
    )
    labels = (
        hashed_edges.mapInArrow(_label_blocks, "vertex bigint, label bigint")
        .groupBy("vertex")
        .agg(
            F.expr("min_by(label, xxhash64(label)) AS label"),
            F.expr("collect_set(label) AS labels"),
        )
        .selectExpr("vertex", "label", "array_remove(labels, label) AS other_labels")
    )
    return Snapshot(labels, n_links="sum(size(other_labels))")


def _label_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in itertools.batched(batches, _BATCHES_PER_BLOCK):
        v1, v2, hash1, hash2 = (
            column.to_numpy() for column in pa.Table.from_batches(block).columns
        )
        # xxhash64 is collision-free on a single 64-bit integer, so hashes uniquely identify vertices.
        _, first_indices, endpoint_indices = np.unique(
            np.concatenate([hash1, hash2]), return_index=True, return_inverse=True
        )
        vertices = np.concatenate([v1, v2])[first_indices]
        roots = _find_component_roots(len(vertices), *np.split(endpoint_indices, 2))
        yield pa.record_batch([vertices, vertices[roots]], names=["vertex", "label"])


def _find_component_roots(
    n_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the root of each vertex 0 to n - 1, using vectorised union-find with path compression."""
    parent = np.arange(n_vertices)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return parent
