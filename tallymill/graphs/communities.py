"""Modularity-based community detection: multilevel merging followed by vertex-level refinement.

Merging groups with volumes (degree sums) x and y that are connected by w edges changes modularity in
proportion to ``w - x * y / 2m``. The penalty term stops a hub from absorbing the whole graph.
"""

from __future__ import annotations

import itertools
import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.graphs.components import connected_components
from tallymill.graphs.graph import Graph
from tallymill.operators.joins import lookup_join
from tallymill.plans.sizing import SizedDataFrame
from tallymill.plans.snapshot import Snapshot, with_size_bound, create_snapshots

_MIN_MOVE_GAIN = 0.01

logger = logging.getLogger(__name__)


def find_communities(
    graph: Graph, min_gain: float = 0.05, max_levels: int | None = None
) -> DataFrame:
    """Return ``vertex, community, community_size``, identifying each community by its smallest vertex.

    Merging stops when a level's estimated relative modularity gain is at most ``min_gain``.
    Each level runs on the contracted graph from the previous level, which shrinks quickly. A warning
    is logged if ``max_levels`` is reached before convergence. Every community is connected.
    """
    total_degree = max(2 * graph.n_edges, 1)
    edges = graph.arcs.selectExpr(
        "vertex AS group", "neighbour AS other", "1L AS weight"
    )
    volumes = graph.degrees.select("vertex AS group", "degree AS volume")
    members = graph.degrees.df.withColumn("group", F.col("vertex"))
    best_modularity = 0.0
    for level in itertools.count():
        partners = _find_best_merge_partners(edges, volumes, total_degree)
        if partners.metrics["promised_gain"] <= min_gain * best_modularity:
            break
        if level == max_levels:
            logger.warning(
                "Communities were still merging when the limit of %d levels was reached.",
                max_levels,
            )
            break
        merges = _resolve_merge_targets(partners)
        merged_edges, merged_members = create_snapshots(
            _contract_graph(edges, merges), _apply_merges(members, "group", merges)
        )
        volumes = _compute_volumes(merged_edges.df, total_degree)
        if level and volumes.metrics["modularity"] <= best_modularity:
            break
        edges = merged_edges.df
        members = merged_members.df
        best_modularity = volumes.metrics["modularity"]
    gain = math.inf
    while gain > _MIN_MOVE_GAIN:
        refined_members = Snapshot(_move_vertices(graph, members, total_degree)).df
        gain = (
            modularity(graph, refined_members.withColumnRenamed("group", "community"))
            - best_modularity
        )
        # Vertices move simultaneously, which can lower modularity even if each move alone would raise it.
        if gain > 0:
            members = refined_members
            best_modularity = best_modularity + gain
    return _split_disconnected_communities(
        graph, members.selectExpr("vertex", "group AS community")
    )


def modularity(graph: Graph, communities: DataFrame) -> float:
    """Compute the modularity of ``vertex, community``: the observed minus expected intra-community edge fraction."""
    labels = Snapshot(communities.select("vertex", "community"))
    arcs = graph.attach(
        graph.arcs, labels.select("vertex", "community AS group"), "vertex"
    )
    arcs = graph.attach(
        arcs, labels.select("vertex AS neighbour", "community AS other"), "neighbour"
    )
    return (
        _compute_volumes(
            arcs.withColumn("weight", F.lit(1)), max(2 * graph.n_edges, 1)
        ).metrics["modularity"]
        or 0.0
    )


def _split_disconnected_communities(graph: Graph, communities: DataFrame) -> DataFrame:
    """Split each community into its connected components, which never lowers modularity."""
    labels = SizedDataFrame(communities, graph.degrees.n_bytes)
    edges = graph.attach(graph.edges, labels.select("vertex AS v1", "community"), "v1")
    edges = graph.attach(
        edges, labels.select("vertex AS v2", "community AS other"), "v2"
    )
    components = connected_components(
        edges.where("community = other").select("v1", "v2")
    )
    return communities.join(components, "vertex", "left").selectExpr(
        "vertex",
        "coalesce(component, vertex) AS community",
        "coalesce(component_size, 1) AS community_size",
    )


def _compute_volumes(edges: DataFrame, total_degree: int) -> Snapshot:
    groups = edges.groupBy("group").agg(
        F.expr("sum(weight) AS volume"),
        F.expr("sum(if(group = other, weight, 0)) AS inside"),
    )
    sum_squares_expr = "double(sum(cast(volume AS decimal(18)) * volume))"
    return Snapshot(
        groups,
        modularity=f"sum(inside) / {total_degree} - {sum_squares_expr} / {total_degree} / {total_degree}",
    )


def _find_best_merge_partners(
    edges: DataFrame, volumes: SizedDataFrame, total_degree: int
) -> Snapshot:
    """Return the best merge as ``group, partner`` for each group that has one with a positive modularity gain."""
    candidates = lookup_join(
        edges.where("group != other"), volumes.select("group", "volume"), "group"
    )
    candidates = lookup_join(
        candidates,
        volumes.select("group AS other", "volume AS other_volume"),
        "other",
        skewed_like=edges,
    )
    best_partners = (
        candidates.withColumn(
            "gain", F.expr(f"weight - volume / {total_degree} * other_volume")
        )
        .where("gain > 0")
        .groupBy("group")
        .agg(F.expr("max(struct(gain, other AS partner)) AS best"))
    )
    # Sum as decimals so that the stopping condition is deterministic across runs.
    estimated_gain_expr = (
        f"2 * double(coalesce(sum(cast(gain AS decimal(24, 6))), 0)) / {total_degree}"
    )
    return Snapshot(
        best_partners.select("group", "best.*"), promised_gain=estimated_gain_expr
    )


def _resolve_merge_targets(partners: Snapshot) -> SizedDataFrame:
    """Return ``group, target`` by following each group's partner pointer for up to two hops.

    If two groups point to each other, the smaller id is the target.
    """
    chains = lookup_join(
        partners.df,
        partners.select("group AS partner", "partner AS second"),
        "partner",
        "left",
    )
    chains = lookup_join(
        chains, partners.select("group AS second", "partner AS third"), "second", "left"
    )
    target_expr = """CASE WHEN second = group THEN least(group, partner)
                     WHEN third = partner THEN least(partner, second)
                     ELSE coalesce(second, partner) END AS target"""
    return with_size_bound(partners.n_bytes, chains.selectExpr("group", target_expr))


def _apply_merges(
    df: DataFrame,
    column: str,
    merges: SizedDataFrame,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    joined = lookup_join(
        df,
        merges.select(f"group AS {column}", "target"),
        column,
        "left",
        skewed_like=skewed_like,
    )
    return joined.withColumn(column, F.coalesce("target", column)).drop("target")


def _contract_graph(edges: DataFrame, merges: SizedDataFrame) -> DataFrame:
    relabelled = _apply_merges(
        _apply_merges(edges, "group", merges), "other", merges, skewed_like=edges
    )
    return relabelled.groupBy("group", "other").agg(F.expr("sum(weight) AS weight"))


def _move_vertices(graph: Graph, members: DataFrame, total_degree: int) -> DataFrame:
    """Return ``vertex, degree, group``, assigning each vertex to its own or a neighbour's group by highest gain."""
    neighbour_groups = SizedDataFrame(
        members.selectExpr("vertex AS neighbour", "group"), 2 * graph.degrees.n_bytes
    )
    group_weights = (
        graph.attach(graph.arcs, neighbour_groups, "neighbour")
        .selectExpr("vertex", "group", "1 AS weight", "false AS is_own")
        .union(members.selectExpr("vertex", "group", "0", "true"))
        .groupBy("vertex", "group")
        .agg(F.expr("sum(weight) AS weight"), F.expr("any(is_own) AS is_own"))
    )
    volumes = with_size_bound(
        graph.degrees.n_bytes,
        members.groupBy("group").agg(F.expr("sum(degree) AS volume")),
    )
    candidates = graph.attach(
        lookup_join(group_weights, volumes, "group", skewed_like=members),
        graph.degrees,
        "vertex",
    )
    gain_expr = f"weight - degree / {total_degree} * (volume - if(is_own, degree, 0))"
    return candidates.groupBy("vertex", "degree").agg(
        F.expr(f"max(struct({gain_expr}, is_own, group)).group AS group")
    )
