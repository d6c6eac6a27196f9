"""Link prediction with a model trained on held-out edges.

Each vertex gets its top candidates among *all* non-adjacent vertices two hops away. Pairs that share a
non-hub neighbour are enumerated and shuffled once. The pairs around a *hub* are never enumerated: candidates
reachable only through hubs differ only in their hub set and degree, so they can be ranked once for all
vertices with the same hub set, and each vertex needs only the top of that ranking.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.graphs.graph import Graph
from tallymill.operators.aggregates import top_n_per_group
from tallymill.operators.co_occurrence import meetings
from tallymill.operators.joins import lookup_join
from tallymill.operators.sorted_groups import with_running_sums
from tallymill.plans.limits import shuffle_partitions, tile_size
from tallymill.plans.snapshot import Snapshot, with_size_bound

# Fixed-point scale for the resource allocation index, so that its sums are order-independent.
_UNITS = 2**40
_PAIR = ["vertex", "degree", "partner", "partner_degree", "shared", "units"]
_QUEUE = ["of_hub", "queue"]
# Number of two-hop paths that one task can aggregate and rank in memory.
_PATHS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class LinkModel:
    """A logistic regression model that predicts missing edges from three log-transformed features.

    The features are the common neighbour count, the resource allocation index (the sum of 1 / degree over
    common neighbours) and the product of the two degrees. The first two weights must be non-negative.
    """

    shared_weight: float = 0.0
    resource_weight: float = 1.0
    degree_weight: float = 0.0
    intercept: float = 0.0

    def __post_init__(self) -> None:
        if min(self.shared_weight, self.resource_weight) < 0:
            raise ValueError(
                "A further shared neighbour must not make a link less likely."
            )

    @classmethod
    def fit(
        cls, graph: Graph, holdout_modulus: int = 10, hub_degree: int = 512
    ) -> LinkModel:
        """Hold out about one in ``holdout_modulus`` edges by hash and learn to distinguish them from non-edges.

        The training examples are all non-adjacent pairs with a common neighbour of degree at most ``hub_degree``.
        They are binned by the three features and counted, so the estimator trains on a small weighted table.
        """
        is_held_out = F.expr(f"pmod(xxhash64(v1, v2), {holdout_modulus}) = 0")
        holdout_edges = graph.edges.where(is_held_out).selectExpr(
            "v1 AS vertex", "v2 AS partner"
        )
        train_graph = Graph(graph.edges.where(~is_held_out))
        pairs = _find_non_hub_pairs(
            train_graph,
            _with_hub_neighbours(train_graph, hub_degree),
            hub_degree,
            "vertex < partner",
            holdout_edges,
        )
        features_expr = f"array(ln(shared), rint(8 * ln(units / {_UNITS})) / 8, rint(8 * ln(degree * partner_degree)) / 8)"
        bin_counts = pairs.groupBy(
            F.expr(f"{features_expr} AS features"), F.expr("double(is_hidden) AS label")
        ).count()
        examples = Snapshot(bin_counts, n_positive="count_if(label = 1)")
        if not 0 < examples.metrics["n_positive"] < examples.n_rows:
            return cls()
        lower_bounds = Matrices.dense(1, 3, [0, 0, -math.inf])
        estimator = LogisticRegression(
            weightCol="count",
            regParam=1e-5,
            tol=1e-5,
            lowerBoundsOnCoefficients=lower_bounds,
        )
        sorted_examples = examples.df.coalesce(1).sortWithinPartitions(
            "features", "label"
        )
        model = estimator.fit(
            sorted_examples.withColumn("features", array_to_vector("features"))
        )
        return cls(
            *[
                round(float(weight), 4)
                for weight in [*model.coefficients, model.intercept]
            ]
        )

    def suggest(self, graph: Graph, count: int = 3) -> DataFrame:
        """Return up to ``count`` top links per vertex as ``vertex, place, partner, shared_neighbours, probability``.

        Ties are broken by the smaller partner id.
        """
        hub_degree = tile_size(graph.edges.sparkSession)
        vertices = _with_hub_neighbours(graph, hub_degree)
        pairs = _find_non_hub_pairs(graph, vertices, hub_degree).select(_PAIR)
        if graph.degrees.metrics["max_degree"] > hub_degree:
            # An enumerated pair may reappear with only its hubs counted; deduplicate with max to keep the full counts.
            pairs = (
                self._best(pairs, count)
                .select(_PAIR)
                .union(self._through_hubs(graph, vertices.df, count))
            )
            pairs = pairs.groupBy(_PAIR[:4]).agg(
                F.expr("max(shared) AS shared"), F.expr("max(units) AS units")
            )
        logit = self.intercept + self._affinity() + self.degree_weight * F.log("degree")
        top_pairs = self._best(pairs, count).withColumn(
            "probability", 1 / (1 + F.exp(-logit))
        )
        return top_pairs.selectExpr(
            "vertex", "place", "partner", "shared AS shared_neighbours", "probability"
        )

    def _affinity(self) -> Column:
        """Return the logit terms that vary between the candidates of a single vertex."""
        neighbour_score = self.shared_weight * F.log(
            "shared"
        ) + self.resource_weight * F.log(F.col("units") / _UNITS)
        return neighbour_score + self.degree_weight * F.log("partner_degree")

    def _best(self, pairs: DataFrame, count: int) -> DataFrame:
        return top_n_per_group(
            pairs, "vertex", count, [self._affinity().desc(), "partner"]
        )

    def _through_hubs(self, graph: Graph, vertices: DataFrame, count: int) -> DataFrame:
        """Return at least the top ``count`` non-adjacent candidates per vertex, scored on common hubs only.

        A ``circle`` is a group of vertices with the same hub set. A vertex skips at most itself and its
        neighbours in its group's ranking, which bounds the scan depth (``reach``). The ranking merges the top
        entries of each ``queue``: a hub's neighbours or a group's members, sorted by descending degree score.
        """
        members = vertices.where("size(hubs) > 0").withColumn(
            "reach", F.col("degree") + count + 1
        )
        agg_exprs = (
            F.expr("min(vertex) AS circle"),
            F.expr("max(reach) AS reach"),
            F.expr("count(*) AS size"),
        )
        hub_groups = Snapshot(members.groupBy("hubs").agg(*agg_exprs))
        members = Snapshot(
            lookup_join(members, hub_groups.select("hubs", "circle"), "hubs")
        )

        by_hub = members.df.selectExpr(
            "true AS of_hub", "explode(hubs.hub) AS queue", "vertex", "degree"
        )
        by_group = members.df.where("size(hubs) > 1").selectExpr(
            "false", "circle", "vertex", "degree"
        )
        order_by = [(self.degree_weight * F.log("degree")).desc(), "vertex"]
        queues = Snapshot(
            with_running_sums(by_hub.union(by_group), _QUEUE, order_by, rank=F.lit(1))
        )
        partners = queues.select(
            *_QUEUE, "rank", "vertex AS partner", "degree AS partner_degree"
        )

        candidates = _build_candidate_queues(hub_groups.df).selectExpr(
            "*", "explode(sequence(1L, least(reach, size))) AS rank"
        )
        candidates = lookup_join(candidates, partners, [*_QUEUE, "rank"]).groupBy(
            "circle", "reach", "partner", "partner_degree"
        )
        # A candidate within the scan depth of a hub's queue is also within that of its group's, which counts all common hubs.
        candidates = Snapshot(
            candidates.agg(
                F.expr("max(shared) AS shared"), F.expr("max(units) AS units")
            )
        ).df
        ranking = with_running_sums(
            candidates, "circle", [self._affinity().desc(), "partner"], rank=F.lit(1)
        )
        required_ranks = members.df.selectExpr(
            "vertex", "degree", "circle", "explode(sequence(1L, reach)) AS rank"
        )
        pairs = lookup_join(
            required_ranks,
            ranking.where("rank <= reach").drop("reach"),
            ["circle", "rank"],
        )
        pairs = pairs.selectExpr(
            *_PAIR, "least(vertex, partner) AS v1", "greatest(vertex, partner) AS v2"
        )
        return (
            pairs.where("v1 != v2")
            .join(graph.edges, ["v1", "v2"], "left_anti")
            .select(_PAIR)
        )


def _build_candidate_queues(hub_groups: DataFrame) -> DataFrame:
    """Return each hub group's candidate queues as ``circle, reach, of_hub, queue, size, shared, units``.

    Candidates that share one hub come from that hub's queue. Two groups that share several hubs have one in
    common that is not their largest, so the many groups around a dominant hub are never paired on that hub.
    """
    group_hubs = hub_groups.selectExpr(
        "circle", "reach", "size", "element_at(hubs, -1).hub AS largest", "inline(hubs)"
    )
    group_hubs = Snapshot(
        group_hubs.withColumn("units", F.expr(f"{_UNITS} DIV degree"))
    )
    members = group_hubs.df.selectExpr(
        "hub", "struct(circle, reach, size, units, largest) AS member"
    )
    overlaps = Snapshot(
        meetings(members, "hub", "member", second_if="hub != member.largest")
        .union(members.where("hub != member.largest").select("hub", "member", "member"))
        .groupBy(
            "first.circle",
            "first.reach",
            F.expr("second.circle AS queue"),
            "second.size",
            "second.largest",
        )
        .agg(F.expr("count(*) AS shared"), F.expr("sum(first.units) AS units"))
    )
    largest_hub_lookup = group_hubs.select("circle", "hub AS largest", "units AS more")
    feature_exprs = (
        "shared + nvl2(more, 1, 0) AS shared",
        "units + nvl(more, 0) AS units",
    )
    group_queues = lookup_join(
        overlaps.df, largest_hub_lookup, ["circle", "largest"], "left"
    )
    group_queues = group_queues.selectExpr(
        "circle", "reach", "false AS of_hub", "queue", "size", *feature_exprs
    )
    hub_queues = group_hubs.df.selectExpr(
        "circle", "reach", "true", "hub", "degree", "1L", "units"
    )
    return group_queues.where("shared > 1").union(hub_queues)


def _with_hub_neighbours(graph: Graph, hub_degree: int) -> Snapshot:
    """Return ``vertex, degree, hubs``, listing neighbours with degree above ``hub_degree`` by ascending degree.

    The ``n_paths`` metric counts the two-hop paths through non-hub vertices.
    """
    hubs = graph.degrees.df.where(f"degree > {hub_degree}").selectExpr(
        "vertex AS neighbour", "degree"
    )
    hub_lists = graph.attach(
        graph.arcs, with_size_bound(graph.degrees.n_bytes, hubs), "neighbour"
    ).groupBy("vertex")
    hub_lists = hub_lists.agg(
        F.expr("sort_array(collect_list(struct(degree, neighbour AS hub))) AS hubs")
    )
    return Snapshot(
        graph.degrees.df.join(hub_lists, "vertex", "left").withColumn(
            "hubs", F.expr("nvl(hubs, array())")
        ),
        n_paths=f"nvl(sum(if(degree <= {hub_degree}, degree * (degree - 1), 0)), 0)",
    )


def _find_non_hub_pairs(
    graph: Graph,
    vertices: Snapshot,
    hub_degree: int,
    pair_filter: str = "true",
    holdout_edges: DataFrame | None = None,
) -> DataFrame:
    """Return the non-adjacent ``vertex, partner`` pairs that share a non-hub neighbour, with their features.

    Pairs appear in both orders unless ``pair_filter`` selects one. ``is_hidden`` flags those in ``holdout_edges``.

    Pairs far outnumber edges, so they are never shuffled just for a join: each endpoint carries its degree
    and hubs into pair generation, and edges are aggregated together with the paths. A non-hub vertex's pairs
    land in one partition, where they can be reduced to the top N; a hub's pairs are spread across all partitions.
    """
    n_partitions = max(
        shuffle_partitions(graph.edges.sparkSession),
        math.ceil(vertices.metrics["n_paths"] / _PATHS_PER_TASK),
    )
    hubs = with_size_bound(
        vertices.n_bytes, vertices.df.where(f"degree > {hub_degree}")
    )
    non_hubs = graph.degrees.where(f"degree <= {hub_degree}").select(
        "vertex AS neighbour", "degree AS via_degree"
    )
    # A hub's own hub list is unbounded, so join it later instead of replicating it on each of its edges.
    members = graph.attach(
        graph.attach(graph.arcs, non_hubs, "neighbour"), vertices, "vertex"
    ).selectExpr(
        "struct(neighbour, via_degree) AS via",
        f"struct(vertex, degree, if(degree <= {hub_degree}, hubs, array()) AS hubs) AS member",
    )
    paths = meetings(
        members, "via", "member", largest_group=hub_degree, n_partitions=n_partitions
    )
    paths = paths.select("via.via_degree", "first.*", "second.*")
    paths = paths.toDF(
        "via_degree",
        "vertex",
        "degree",
        "hubs",
        "partner",
        "partner_degree",
        "partner_hubs",
    )
    edges = graph.arcs.selectExpr("vertex", "neighbour AS partner", "true AS is_known")
    if holdout_edges is not None:
        edges = edges.union(holdout_edges.selectExpr("vertex", "partner", "false"))
    combined = paths.unionByName(edges, allowMissingColumns=True).where(pair_filter)
    combined = graph.attach(
        combined,
        hubs.select("vertex AS partner", "hubs AS of_partner"),
        "partner",
        "left",
    )
    combined = graph.attach(
        combined, hubs.select("vertex", "hubs AS of_vertex"), "vertex", "left"
    )
    vertex_hubs = "nvl(of_vertex, hubs)"
    partner_hubs = "nvl(of_partner, partner_hubs)"
    common_hubs = f"if(size({vertex_hubs}) > 0 AND size({partner_hubs}) > 0, array_intersect({vertex_hubs}, {partner_hubs}), array())"
    combined = combined.withColumn("both", F.expr(common_hubs)).selectExpr(
        *_PAIR[:4],
        "size(both) AS n_hubs",
        f"aggregate(both, 0L, (total, hub) -> total + {_UNITS} DIV hub.degree) AS hub_units",
        "nvl2(of_vertex, partner, NULL) AS part",
        "is_known",
        "via_degree",
    )
    agg_exprs = [
        "max(degree) AS degree",
        "max(partner_degree) AS partner_degree",
        "count(via_degree) + max(n_hubs) AS shared",
        f"sum({_UNITS} DIV via_degree) + max(hub_units) AS units",
        "max(is_known) AS is_known",
    ]
    pairs = (
        combined.repartition(n_partitions, "vertex", "part")
        .groupBy("vertex", "part", "partner")
        .agg(*map(F.expr, agg_exprs))
    )
    return pairs.where("shared > 0 AND is_known IS NOT TRUE").selectExpr(
        *_PAIR, "is_known IS FALSE AS is_hidden"
    )
