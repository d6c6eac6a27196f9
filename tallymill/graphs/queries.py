"""Queries over the ``graph_edges`` table (``src, dst``) in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.graphs import components, distances, peeling, ranking, triangles
from tallymill.graphs.communities import find_communities
from tallymill.graphs.graph import EDGE_LIST_SCHEMA, Graph
from tallymill.graphs.link_prediction import LinkModel
from tallymill.sources.tables import read_table


def _read_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "graph_edges", EDGE_LIST_SCHEMA)


def _graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph.from_edge_list(_read_edge_list(spark, data_dir))


def all_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct triangle."""
    return triangles.triangles(_graph(spark, data_dir))


def edge_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct edge with the degrees of its endpoints."""
    return _graph(spark, data_dir).edges_with_degrees()


def triads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two-edge paths that are triangle candidates, and whether each one is closed."""
    return triangles.triads(_graph(spark, data_dir))


def clustering_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local clustering coefficient of each vertex."""
    return triangles.clustering_coefficients(_graph(spark, data_dir))


def estimated_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graph size and an approximate triangle count."""
    return triangles.estimate_triangles(_graph(spark, data_dir))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected component of each vertex."""
    return components.connected_components(_read_edge_list(spark, data_dir))


def hop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's hop distance from the highest-degree vertex."""
    return distances.hop_distances(_graph(spark, data_dir))


def vertex_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's PageRank after ten iterations."""
    return ranking.vertex_ranks(_graph(spark, data_dir))


def five_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices of the 5-core, in which every vertex has at least five neighbours."""
    return peeling.k_core(_graph(spark, data_dir), k=5)


def two_triangle_truss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of the truss in which every edge belongs to at least two triangles."""
    return peeling.k_truss(_graph(spark, data_dir), min_triangles=2)


def communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the community of each vertex."""
    return find_communities(_graph(spark, data_dir))


def suggested_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three predicted links for each vertex."""
    graph = _graph(spark, data_dir)
    return LinkModel.fit(graph).suggest(graph)
