"""An undirected graph of deduplicated edges, with joins that handle the skew caused by hub vertices."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import JoinType, salted_join
from tallymill.plans.limits import hot_key_rows
from tallymill.plans.sizing import SizedDataFrame
from tallymill.plans.skew import find_hot_keys
from tallymill.plans.snapshot import Snapshot

EDGE_LIST_SCHEMA = "src bigint, dst bigint"


def canonical_edges(edge_list: DataFrame) -> DataFrame:
    """Normalise the first two columns to ``v1 < v2``, dropping self-loops and null endpoints but not duplicates."""
    endpoints = edge_list.select(edge_list.columns[:2]).toDF("a", "b")
    return endpoints.where("a != b").selectExpr(
        "least(a, b) AS v1", "greatest(a, b) AS v2"
    )


class Graph:
    """A graph of distinct edges ``v1 < v2`` with optional extra columns. Derived tables are computed once."""

    def __init__(self, edges: DataFrame | Snapshot) -> None:
        snapshot = edges if isinstance(edges, Snapshot) else Snapshot(edges)
        self.edges = snapshot.df
        self.n_edges = snapshot.n_rows

    @classmethod
    def from_edge_list(cls, edge_list: DataFrame) -> Graph:
        """Build a graph from a raw edge list, deduplicating repeated and reversed edges."""
        return cls(canonical_edges(edge_list).distinct())

    @cached_property
    def arcs(self) -> DataFrame:
        """Every edge in both directions, as ``vertex, neighbour``."""
        return self.edges.selectExpr("stack(2, v1, v2, v2, v1) AS (vertex, neighbour)")

    @cached_property
    def degrees(self) -> Snapshot:
        """``vertex, degree``, with metrics ``max_degree`` and ``top_vertex`` (the smallest vertex of that degree)."""
        return Snapshot(
            self.arcs.groupBy("vertex").agg(F.expr("count(*) AS degree")),
            max_degree="coalesce(max(degree), 0)",
            top_vertex="min(struct(-degree, vertex)).vertex",
        )

    @cached_property
    def hubs(self) -> DataFrame | None:
        """Vertices with too many edges for one task, as returned by ``find_hot_keys``, or None if there are none."""
        if self.degrees.metrics["max_degree"] <= hot_key_rows(self.edges.sparkSession):
            return None
        return find_hot_keys(self.arcs, ["vertex"])

    def attach(
        self,
        df: DataFrame,
        vertex_attrs: SizedDataFrame,
        on: str,
        how: JoinType = "inner",
    ) -> DataFrame:
        """Join vertex attributes to edge-level rows like ``lookup_join``, using the hubs as hot keys."""
        if vertex_attrs.fits_broadcast:
            return df.join(F.broadcast(vertex_attrs.df), on, how)
        hubs = None if self.hubs is None else self.hubs.withColumnRenamed("vertex", on)
        return salted_join(df, vertex_attrs.df.hint("merge"), on, how, hot_left=hubs)

    def edges_with_degrees(self) -> DataFrame:
        """Return ``v1, degree1, v2, degree2``, followed by any extra edge columns."""
        edges = self.attach(
            self.edges, self.degrees.select("vertex AS v1", "degree AS degree1"), "v1"
        )
        edges = self.attach(
            edges, self.degrees.select("vertex AS v2", "degree AS degree2"), "v2"
        )
        return edges.select("v1", "degree1", "v2", "degree2", *self.edges.columns[2:])
