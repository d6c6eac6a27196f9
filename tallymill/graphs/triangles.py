"""Triangle enumeration by adjacency list intersection.

Vertices are ordered by (degree, id), and each adjacency list holds only the forward neighbours, those
later in that order. In a graph with m edges this bounds every list at sqrt(2m) entries and leaves the
lists of high-degree vertices nearly empty. Each triangle is emitted once, at its first vertex, the
``apex``: for each forward neighbour ``mid``, the remainder of the apex's list is intersected with
mid's list (Chiba and Nishizeki, 1985).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.graphs.graph import EDGE_LIST_SCHEMA, Graph
from tallymill.operators.joins import JoinType
from tallymill.plans.snapshot import Snapshot
from tallymill.sources.delimited import Dialect, read_delimited
from tallymill.sources.quarantine import REASON_COLUMN
from tallymill.sources.text import print_records, require_one_destination, write_records

_TRIANGLE_EXPRS = ["apex", "least(mid, last) AS lo", "greatest(mid, last) AS hi"]


def triangles(graph: Graph) -> DataFrame:
    """Return one ``apex, lo, hi`` row per triangle, with ``lo < hi``."""
    adjacency = _build_forward_adjacency(graph)
    joined_df = _join_mid_adjacency(
        graph, _explode_forward_edges(adjacency.df), adjacency
    )
    return joined_df.withColumn(
        "last", F.expr("explode(array_intersect(rest, after_mid))")
    ).selectExpr(*_TRIANGLE_EXPRS)


def triads(graph: Graph) -> DataFrame:
    """Return ``apex, lo, hi, is_closed`` for every pair of forward neighbours of each vertex."""
    adjacency = _build_forward_adjacency(graph)
    joined_df = _join_mid_adjacency(
        graph, _explode_forward_edges(adjacency.df), adjacency, "left"
    )
    closed_expr = "array_intersect(rest, after_mid)"
    open_expr = "array_except(rest, coalesce(after_mid, array()))"
    return (
        joined_df.selectExpr(
            "apex",
            "mid",
            f"stack(2, true, {closed_expr}, false, {open_expr}) AS (is_closed, lasts)",
        )
        .withColumn("last", F.explode("lasts"))
        .selectExpr(*_TRIANGLE_EXPRS, "is_closed")
    )


def weighted_triangles(graph: Graph) -> DataFrame:
    """Return ``apex, lo, hi, min_weight`` for each triangle. The edges must have a ``weight`` column."""
    adjacency = _build_forward_adjacency(graph, "sorted.weight AS weights")
    mid_adjacency = adjacency.select(
        "apex AS mid", "later AS after_mid", "weights AS mid_weights"
    )
    min_weight_expr = """least(
        weights[position],
        weights[array_position(later, last) - 1],
        mid_weights[array_position(after_mid, last) - 1]
    ) AS min_weight"""
    return (
        graph.attach(_explode_forward_edges(adjacency.df), mid_adjacency, "mid")
        .withColumn("last", F.expr("explode(array_intersect(rest, after_mid))"))
        .selectExpr(*_TRIANGLE_EXPRS, min_weight_expr)
    )


def clustering_coefficients(graph: Graph) -> DataFrame:
    """Return ``vertex, degree, n_triangles, coefficient``: the fraction of neighbour pairs that share an edge."""
    counts_df = (
        triangles(graph)
        .selectExpr("explode(array(apex, lo, hi)) AS vertex")
        .groupBy("vertex")
        .count()
    )
    return graph.degrees.df.join(counts_df, "vertex", "left").selectExpr(
        "vertex",
        "degree",
        "coalesce(count, 0) AS n_triangles",
        "coalesce(try_divide(count, double(degree) * (degree - 1) / 2), 0) AS coefficient",
    )


def estimate_triangles(graph: Graph, relative_error: float = 0.01) -> DataFrame:
    """Estimate the triangle count by sampling and return ``n_vertices, n_edges, estimated_triangles``.

    An intersection that could yield k triangles is sampled with probability ``rate * k``, which bounds
    the variance by T / rate for any graph with T triangles. The rate is increased until the relative
    standard error is at most about ``relative_error``; at a rate of 1 the count is exact. Sampling is
    hash-based, so results are deterministic.
    """
    adjacency = _build_forward_adjacency(graph)
    target_samples = 1 / relative_error**2
    # The initial sampling rate assumes that one triad in eight is closed.
    rate = min(1.0, 8 * target_samples / (adjacency.metrics["n_triads"] or 1))
    while True:
        # Integer weights keep the sum independent of aggregation order.
        edges_df = _explode_forward_edges(adjacency.df).withColumn(
            "weight", F.expr(f"greatest(1, floor(1 / ({rate}D * size(rest))))")
        )
        sampled_df = _join_mid_adjacency(
            graph, edges_df.where("pmod(xxhash64(apex, mid), weight) = 0"), adjacency
        )
        estimate = (
            sampled_df.agg(
                F.expr("sum(weight * size(array_intersect(rest, after_mid)))")
            ).first()[0]
            or 0
        )
        if rate == 1 or estimate * rate >= target_samples:
            break
        rate = min(1.0, 8 * rate)
    return graph.edges.sparkSession.range(1).selectExpr(
        f"{graph.degrees.n_rows}L AS n_vertices",
        f"{graph.n_edges}L AS n_edges",
        f"{estimate}L AS estimated_triangles",
    )


def run_triangles(
    spark: SparkSession,
    edges_path: str,
    output: str | None = None,
    preview: int | None = None,
    delimiter: str = ",",
) -> None:
    """Read a delimited edge list and output its triangles as ``(apex, lo, hi)`` lines.

    Either write all triangles to ``output``, which must not already exist, or print up to ``preview``
    of them with a notice if the result is truncated. Empty fields are read as null; any other line
    that is not two integers raises BadLineError.
    """
    require_one_destination(output, preview)
    parsed = read_delimited(
        spark,
        edges_path,
        EDGE_LIST_SCHEMA,
        Dialect(delimiter, escaped=False, null_text=""),
    )
    # Malformed lines collapse into one edge with null endpoints, so the deduplication pass also detects them.
    lines_df = parsed.checked.select(*parsed.fields, REASON_COLUMN).where(
        f"{REASON_COLUMN} IS NOT NULL OR src != dst"
    )
    endpoint_exprs = [
        f"if({REASON_COLUMN} IS NULL, {func}(src, dst), NULL)"
        for func in ("least", "greatest")
    ]
    edges = Snapshot(
        lines_df.selectExpr(*endpoint_exprs).toDF("v1", "v2").distinct(),
        has_bad_lines="any(v1 IS NULL)",
    )
    if edges.metrics["has_bad_lines"]:
        parsed.strict()
    triangles_df = triangles(Graph(edges))
    if output is None:
        print_records(triangles_df, preview)
    else:
        write_records(triangles_df, output)


def _build_forward_adjacency(graph: Graph, *extra_exprs: str) -> Snapshot:
    """Return ``apex, later``: each vertex and its forward neighbours, sorted by (degree, id)."""
    endpoints = "struct(degree1 AS degree, v1 AS vertex), struct(degree2 AS degree, v2 AS vertex)"
    entry_fields = ", ".join(["head", *graph.edges.columns[2:]])
    adjacency_df = (
        graph.edges_with_degrees()
        .selectExpr(
            "*", f"least({endpoints}).vertex AS apex", f"greatest({endpoints}) AS head"
        )
        .groupBy("apex")
        .agg(F.expr(f"sort_array(collect_list(struct({entry_fields}))) AS sorted"))
        .selectExpr("apex", "sorted.head.vertex AS later", *extra_exprs)
    )
    return Snapshot(
        adjacency_df, n_triads="sum(double(size(later)) * (size(later) - 1) / 2)"
    )


def _explode_forward_edges(adjacency_df: DataFrame) -> DataFrame:
    """Return one row per apex and forward neighbour ``mid``, except the last, with the remaining list in ``rest``."""
    edges_df = adjacency_df.selectExpr(
        "*", "posexplode(later) AS (position, mid)"
    ).where("position < size(later) - 1")
    return edges_df.withColumn(
        "rest", F.expr("slice(later, position + 2, size(later))")
    )


def _join_mid_adjacency(
    graph: Graph, edges_df: DataFrame, adjacency: Snapshot, how: JoinType = "inner"
) -> DataFrame:
    return graph.attach(
        edges_df, adjacency.select("apex AS mid", "later AS after_mid"), "mid", how
    )
