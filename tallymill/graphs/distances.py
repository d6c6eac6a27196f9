"""Single-source shortest paths using breadth-first search (BFS)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.graphs.graph import Graph
from tallymill.operators.iteration import iterate_delta
from tallymill.plans.snapshot import Snapshot, with_size_bound

_PRUNING_SHRINK_FACTOR = 4


def hop_distances(
    graph: Graph, start: int | None = None, max_hops: int | None = None
) -> DataFrame:
    """Return ``vertex, hops, previous_vertex`` for every vertex. The last two are null for unreached vertices.

    ``start`` defaults to the highest-degree vertex. ``previous_vertex`` is the smallest
    neighbour one hop closer to the start, so following it reconstructs a shortest path.
    """
    start = graph.degrees.metrics["top_vertex"] if start is None else start
    vertices = graph.degrees.df.select("vertex")
    source = vertices.where(F.col("vertex") == start).selectExpr(
        "vertex", "0 AS hops", "nullif(vertex, vertex) AS previous_vertex"
    )
    visited = iterate_delta(
        source, source, _BreadthFirstSearch(graph).advance, "vertex", max_hops
    )
    return vertices.join(visited, "vertex", "left")


class _BreadthFirstSearch:
    """Stateful BFS step that expands the frontier by one hop.

    The first few hops visit most of a graph, followed by a long tail of hops with small frontiers. To keep
    those cheap, arcs into visited vertices are pruned whenever most of the remaining vertices have been visited.
    """

    def __init__(self, graph: Graph) -> None:
        self._graph, self._arcs = graph, graph.arcs
        self._n_unreached = self._n_unreached_when_pruned = graph.degrees.n_rows
        self._last_levels: list[DataFrame] = []

    def advance(
        self, visited: DataFrame, frontier: Snapshot
    ) -> tuple[DataFrame, DataFrame]:
        self._n_unreached -= frontier.n_rows
        if self._n_unreached * _PRUNING_SHRINK_FACTOR < self._n_unreached_when_pruned:
            visited_neighbours = with_size_bound(
                self._graph.degrees.n_bytes, visited.selectExpr("vertex AS neighbour")
            )
            self._arcs = Snapshot(
                self._graph.attach(
                    self._arcs, visited_neighbours, "neighbour", "left_anti"
                )
            ).df
            self._n_unreached_when_pruned = self._n_unreached

        # Edges are undirected, so any visited neighbour of the frontier is in one of the last two levels.
        self._last_levels = [
            *self._last_levels[-1:],
            frontier.df.selectExpr("vertex", "0", "NULL"),
        ]
        candidates = self._graph.attach(self._arcs, frontier, "vertex").selectExpr(
            "neighbour AS vertex", "hops + 1 AS hops", "vertex AS previous_vertex"
        )
        next_frontier = (
            reduce(DataFrame.union, self._last_levels, candidates)
            .groupBy("vertex")
            .agg(
                F.expr("min(hops) AS hops"),
                F.expr("min(previous_vertex) AS previous_vertex"),
            )
            .where("hops > 0")
        )
        return next_frontier, next_frontier
