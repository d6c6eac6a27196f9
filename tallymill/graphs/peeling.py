"""Dense subgraphs (k-core and k-truss), computed by iteratively peeling vertices or edges until convergence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.graphs.graph import Graph
from tallymill.graphs.triangles import triangles
from tallymill.operators.aggregates import top_n_per_group
from tallymill.operators.joins import lookup_join
from tallymill.operators.relational import union_all
from tallymill.plans.sizing import SizedDataFrame
from tallymill.plans.snapshot import Snapshot, with_size_bound
from tallymill.sources.layouts import build_range_filter

_TRIANGLE_COLUMNS = ["a", "b", "c"]
_EDGE_COLUMNS = ["v1", "v2"]
_PASSES_PER_TRIANGLE_LIST = 8


def k_core(graph: Graph, k: int = 5) -> DataFrame:
    """Return ``vertex, degree, core_degree`` for the maximal subgraph in which every vertex has at least k neighbours.

    Each iteration processes only the edges of the vertices being removed.
    """

    def peel_vertices(state: SizedDataFrame) -> Snapshot:
        removed = with_size_bound(
            state.n_bytes, state.df.where(f"core_degree < {k}").select("vertex")
        )
        degree_deltas = graph.attach(
            graph.arcs, removed, "vertex", "left_semi"
        ).selectExpr("neighbour", "NULL", "-1")
        remaining = (
            state.df.where(f"core_degree >= {k}")
            .union(degree_deltas)
            .groupBy("vertex")
            .agg(
                F.expr("max(degree) AS degree"),
                F.expr("sum(core_degree) AS core_degree"),
            )
        )
        return Snapshot(
            remaining.where("degree IS NOT NULL"),
            n_leaving=f"count_if(core_degree < {k})",
        )

    degrees = graph.degrees
    core = peel_vertices(
        SizedDataFrame(
            degrees.df.withColumn("core_degree", F.col("degree")), 2 * degrees.n_bytes
        )
    )
    while core.metrics["n_leaving"]:
        core = core.replaced_by(peel_vertices(core))
    return core.df


def k_truss(graph: Graph, min_triangles: int = 2) -> DataFrame:
    """Return ``v1, v2, n_triangles`` for the maximal subgraph whose edges are each in at least ``min_triangles`` triangles.

    Triangles are stored once per edge in a sorted index, and are deleted when an edge falls below the threshold.
    Each iteration recounts only the edges of newly deleted triangles, scans only their index ranges and writes
    only new tombstones. The index is compacted periodically, or when the tombstones are too large to broadcast.
    """
    if min_triangles < 1:
        raise ValueError("min_triangles must be at least 1")

    def find_triangles_to_delete(triangle_edges: DataFrame) -> Snapshot:
        capped_counts = top_n_per_group(
            triangle_edges, _EDGE_COLUMNS, min_triangles
        ).selectExpr("*", "count(*) OVER (PARTITION BY v1, v2) AS n")
        return Snapshot(
            capped_counts.where(f"n < {min_triangles}").select(_TRIANGLE_COLUMNS),
            low="min(a)",
            high="max(b)",
        )

    sorted_vertex_exprs = [
        "least(apex, lo) AS a",
        "greatest(lo, least(apex, hi)) AS b",
        "greatest(apex, hi) AS c",
    ]
    triangle_index = Snapshot(triangles(graph).selectExpr(*sorted_vertex_exprs))
    triangle_index = triangle_index.replaced_by(
        Snapshot(_cluster_by_edge(_explode_triangle_edges(triangle_index.df)))
    )
    remaining, tombstones, new_tombstones = (
        triangle_index.df,
        [],
        find_triangles_to_delete(triangle_index.df),
    )
    while new_tombstones.n_rows:
        tombstones.append(new_tombstones)
        all_tombstones = SizedDataFrame(
            union_all(*[batch.df for batch in tombstones]),
            sum(batch.n_bytes for batch in tombstones),
        )
        remaining = lookup_join(
            triangle_index.df, all_tombstones, _TRIANGLE_COLUMNS, "left_anti"
        )
        affected_edges = SizedDataFrame(
            _explode_triangle_edges(new_tombstones.df).select(_EDGE_COLUMNS),
            3 * new_tombstones.n_bytes,
        )
        if (
            not all_tombstones.fits_broadcast
            or len(tombstones) == _PASSES_PER_TRIANGLE_LIST
        ):
            triangle_index = triangle_index.replaced_by(
                Snapshot(_cluster_by_edge(remaining))
            )
            remaining, tombstones = triangle_index.df, []
        candidates = remaining.where(
            build_range_filter(affected_edges.df, "v1", **new_tombstones.metrics)
        )
        edges = (
            affected_edges
            if affected_edges.fits_broadcast
            else affected_edges.df.distinct()
        )
        new_tombstones = find_triangles_to_delete(
            lookup_join(candidates, edges, _EDGE_COLUMNS, "left_semi")
        )
    return remaining.groupBy(_EDGE_COLUMNS).agg(F.expr("count(*) AS n_triangles"))


def _explode_triangle_edges(triangles_df: DataFrame) -> DataFrame:
    return triangles_df.selectExpr(
        *_TRIANGLE_COLUMNS, "stack(3, a, b, a, c, b, c) AS (v1, v2)"
    )


def _cluster_by_edge(triangle_edges: DataFrame) -> DataFrame:
    """Sort by edge so that each file covers a range of edges and selective reads can skip most files."""
    return triangle_edges.orderBy(*_EDGE_COLUMNS, *_TRIANGLE_COLUMNS)
