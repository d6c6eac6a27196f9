"""PageRank on an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.graphs.graph import Graph
from tallymill.operators.joins import salted_join
from tallymill.plans.limits import tile_size
from tallymill.plans.snapshot import Snapshot, with_size_bound

_ITERATIONS_PER_CHECKPOINT = 5


def vertex_ranks(
    graph: Graph, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Run PageRank for a fixed number of iterations and return ``vertex, score``. Scores sum to 1.

    Several iterations share one query plan, so the adjacency lists are shuffled once per plan and each
    iteration shuffles only per-vertex sums. A hub's adjacency list is split into tiles spread across tasks.
    """
    n_vertices = max(graph.degrees.n_rows, 1)
    adjacency_lists = _build_adjacency_lists(graph)
    scores = graph.degrees.df.withColumn("score", F.lit(1 / n_vertices))
    score_expr = ((1 - damping) / n_vertices + damping * F.sum("share")).alias("score")
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = Snapshot(scores).df
        contributions = scores.selectExpr("vertex", "score / degree AS share").hint(
            "merge"
        )
        outgoing = salted_join(
            adjacency_lists, contributions, "vertex", hot_left=graph.hubs
        )
        incoming = outgoing.selectExpr(
            "explode(neighbours) AS vertex", "share"
        ).groupBy("vertex")
        scores = incoming.agg(F.expr("count(*) AS degree"), score_expr)
    return scores.select("vertex", "score")


def _build_adjacency_lists(graph: Graph) -> DataFrame:
    neighbours_per_tile = tile_size(graph.edges.sparkSession)
    hubs = with_size_bound(
        graph.degrees.n_bytes, graph.degrees.df.where(f"degree > {neighbours_per_tile}")
    )
    arcs = graph.attach(graph.arcs, hubs, "vertex", "left")
    tiles = arcs.groupBy(
        "vertex",
        F.expr(f"pmod(hash(neighbour), ceil(degree / {neighbours_per_tile})) AS tile"),
    )
    return Snapshot(
        tiles.agg(F.expr("collect_list(neighbour) AS neighbours")).drop("tile")
    ).df
