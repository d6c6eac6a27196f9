import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallymill.graphs import link_prediction, queries, triangles
from tallymill.graphs.communities import find_communities, modularity
from tallymill.graphs.components import connected_components
from tallymill.graphs.distances import hop_distances
from tallymill.graphs.graph import Graph
from tallymill.graphs.link_prediction import LinkModel
from tallymill.graphs.peeling import k_core, k_truss
from tallymill.graphs.ranking import vertex_ranks
from tallymill.plans import limits
from tallymill.sources.quarantine import BadLineError
from tallymill.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    data_dir,
    rows,
    settings,
    collect_shuffle_metrics,
    make_df,
    write_text_file,
    read_output_lines,
)


def generate_sample_edges():
    """Generate a graph with two hubs, random edges, a pendant path and a disconnected triangle."""
    rng = random.Random(7)
    edges = [(0, v) for v in range(1, 50)] + [(1, v) for v in range(20, 45)]
    edges += [tuple(rng.sample(range(2, 60), 2)) for _ in range(150)]
    edges += [(59, 60), (60, 61), (61, 62), (-5, 2**40), (2**40, 99), (99, -5)]
    return sorted({tuple(sorted(edge)) for edge in edges})


def build_adjacency_sets(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    return dict(neighbours)


EDGES = generate_sample_edges()
NEIGHBOURS = build_adjacency_sets(EDGES)


def create_noisy_edges_df(spark, edges):
    """Create an edge DataFrame with added reversed edges, duplicates, self-loops and null endpoints."""
    noisy_edges = (
        [(b, a) for a, b in edges[::3]]
        + edges[::5]
        + [(0, 0), (777, 777), (None, 1), (1, None)]
    )
    return make_df(spark, edges + noisy_edges, "src bigint, dst bigint")


@pytest.fixture
def graph(spark, any_scale):
    return Graph.from_edge_list(create_noisy_edges_df(spark, EDGES))


@pytest.fixture(scope="module")
def sample_graph(spark):
    return Graph.from_edge_list(read_table(spark, data_dir("sf0.01"), "graph_edges"))


def test_triangle_job(spark, tmp_path, capsys):
    edges_path = write_text_file(
        tmp_path / "edges", *"5,6 6,7 7,5 5,7 7,8 8,5 8,9 9,9 4,".split()
    )
    triangles.run_triangles(spark, edges_path, f"{tmp_path}/out")
    triangles.run_triangles(spark, edges_path, preview=2)
    stdout_lines = capsys.readouterr().out.splitlines()
    assert (
        sorted(read_output_lines(tmp_path / "out"))
        == sorted(stdout_lines)
        == ["(5, 7, 8)", "(6, 5, 7)"]
    )


def test_triangle_preview_is_opt_in_and_reports_truncation(spark, tmp_path, capsys):
    clique_path = write_text_file(
        tmp_path / "edges",
        *(f"{a},{b}" for a, b in itertools.combinations(range(12), 2)),
    )
    with pytest.raises(ValueError, match="either"):
        triangles.run_triangles(spark, clique_path)
    for preview, is_truncated in (220, False), (100, True):
        triangles.run_triangles(spark, clique_path, preview=preview)
        captured = capsys.readouterr()
        assert (
            len(set(captured.out.splitlines())) == preview
            and ("there are more" in captured.err) == is_truncated
        )
    with pytest.raises(BadLineError):
        triangles.run_triangles(
            spark, write_text_file(tmp_path / "bad", "1,2", "3,3,3"), preview=1
        )


def test_triads_and_triangles(graph):
    def degree_sort_key(vertex):
        return len(NEIGHBOURS[vertex]), vertex

    successors = {
        v: sorted(u for u in NEIGHBOURS[v] if degree_sort_key(u) > degree_sort_key(v))
        for v in NEIGHBOURS
    }
    triads = [
        (v, a, b, b in NEIGHBOURS[a])
        for v in successors
        for a, b in itertools.combinations(successors[v], 2)
    ]
    closed_triads = [triad[:3] for triad in triads if triad[3]]
    assert_rows_equal(triangles.triads(graph), triads)
    assert_rows_equal(triangles.triangles(graph), closed_triads)
    assert rows(triangles.estimate_triangles(graph)) == [
        (len(NEIGHBOURS), len(EDGES), len(closed_triads))
    ]


def test_sampled_triangle_count_is_within_tolerance_and_deterministic(spark):
    clique_df = spark.range(300**2).selectExpr("id DIV 300", "id % 300")
    estimates = {
        triangles.estimate_triangles(
            Graph.from_edge_list(clique_df.repartition(n))
        ).first()[2]
        for n in (1, 5)
    }
    assert (
        len(estimates) == 1 and 0 < abs(estimates.pop() / math.comb(300, 3) - 1) < 0.05
    )


def test_connected_components_of_long_paths(spark, any_scale):
    edges = [(v, v + 1) for v in range(-50, 5000) if v % 2000]
    random.Random(8).shuffle(edges)
    component_ranges = [(-50, 1), (1, 2001), (2001, 4001), (4001, 5001)]
    expected = [
        (v, start, end - start)
        for start, end in component_ranges
        for v in range(start, end)
    ]
    assert_rows_equal(
        connected_components(create_noisy_edges_df(spark, edges)), expected
    )


def test_hop_distances_match_bfs(graph):
    visited, frontier = {0: (0, None)}, {0}
    for hops in range(1, 20):
        predecessors = {
            v: neighbours & frontier
            for v, neighbours in NEIGHBOURS.items()
            if v not in visited
        }
        discovered = {
            v: (hops, min(parents)) for v, parents in predecessors.items() if parents
        }
        visited, frontier = visited | discovered, set(discovered)
    assert_rows_equal(
        hop_distances(graph), [(v, *visited.get(v, (None, None))) for v in NEIGHBOURS]
    )
    assert rows(hop_distances(graph, start=62, max_hops=2).dropna()) == [
        (60, 2, 61),
        (61, 1, 62),
    ]


def test_vertex_ranks_match_pagerank(graph):
    n = len(NEIGHBOURS)
    scores = dict.fromkeys(NEIGHBOURS, 1 / n)
    for _ in range(7):
        scores = {
            v: 0.15 / n
            + 0.85 * sum(scores[u] / len(NEIGHBOURS[u]) for u in NEIGHBOURS[v])
            for v in scores
        }
    assert_rows_equal(vertex_ranks(graph, iterations=7), scores.items())


@pytest.mark.parametrize("k", [1, 5, 50])
def test_k_core(graph, k):
    core = set(NEIGHBOURS)
    while low_degree_vertices := {v for v in core if len(NEIGHBOURS[v] & core) < k}:
        core -= low_degree_vertices
    assert_rows_equal(
        k_core(graph, k),
        [(v, len(NEIGHBOURS[v]), len(NEIGHBOURS[v] & core)) for v in core],
    )


@pytest.mark.parametrize("min_triangles", [1, 2, 3])
def test_k_truss(graph, min_triangles):
    edges = EDGES
    while True:
        adjacency = build_adjacency_sets(edges)
        support = {(a, b): len(adjacency[a] & adjacency[b]) for a, b in edges}
        edges = [edge for edge, n in support.items() if n >= min_triangles]
        if len(edges) == len(support):
            break
    assert_rows_equal(
        k_truss(graph, min_triangles), [(*edge, n) for edge, n in support.items()]
    )


def test_cliques_sharing_a_hub_form_separate_communities(spark, any_scale):
    cliques = [range(start, start + 8) for start in range(0, 80, 8)]
    edges = [edge for clique in cliques for edge in itertools.combinations(clique, 2)]
    edges += [(clique[-1], (clique[-1] + 1) % 80) for clique in cliques] + [
        (100, v) for v in range(0, 80, 3)
    ]
    communities_df = find_communities(
        Graph.from_edge_list(create_noisy_edges_df(spark, edges))
    )
    assert_rows_equal(
        communities_df.where("vertex < 100").drop("community_size"),
        [(v, v - v % 8) for v in range(80)],
    )


def test_dense_planted_communities_are_recovered(spark):
    rng = random.Random(10)
    blocks = [range(start, start + 150) for start in range(0, 600, 150)]
    edges = [
        edge
        for block in blocks
        for edge in itertools.combinations(block, 2)
        if rng.random() < 0.5
    ]
    edges += [tuple(rng.sample(range(600), 2)) for _ in range(300)]
    communities_df = find_communities(
        Graph.from_edge_list(create_noisy_edges_df(spark, edges))
    )
    assert_rows_equal(communities_df, [(v, v - v % 150, 150) for v in range(600)])


def test_communities_of_the_sample_graph_have_high_modularity(spark, sample_graph):
    communities_df = queries.communities(spark, data_dir("sf0.01"))
    labels = {v: community for v, community, _ in communities_df.collect()}
    edges = rows(sample_graph.edges)
    volumes = Counter(labels[v] for edge in edges for v in edge)
    n_internal_edges = sum(labels[a] == labels[b] for a, b in edges)
    expected = n_internal_edges / len(edges) - sum(
        (volume / 2 / len(edges)) ** 2 for volume in volumes.values()
    )
    assert (
        modularity(sample_graph, communities_df) == pytest.approx(expected)
        and expected > 0.72
    )
    assert len(labels) == communities_df.count() == sample_graph.degrees.n_rows


def test_communities_of_the_large_sample_graph_are_connected(spark):
    graph = Graph.from_edge_list(read_table(spark, data_dir("sf0.1"), "graph_edges"))
    communities_df = find_communities(graph)
    labels = {v: community for v, community, _ in rows(communities_df)}
    internal_adjacency = build_adjacency_sets(
        [(a, b) for a, b in rows(graph.edges) if labels[a] == labels[b]]
    )
    visited = frontier = set(labels.values())
    while (
        frontier := {
            neighbour for v in frontier for neighbour in internal_adjacency.get(v, ())
        }
        - visited
    ):
        visited = visited | frontier
    assert visited == set(labels) and modularity(graph, communities_df) >= 0.789


def test_logs_when_max_levels_is_reached_before_convergence(sample_graph, caplog):
    find_communities(sample_graph, max_levels=1)
    assert "still merging" in caplog.text


def test_later_k_truss_iterations_write_only_removed_edges(spark, written):
    strip_edges = [
        (v, v + step) for v in range(12) for step in (1, 2, 3) if v + step < 12
    ]
    isolated_triangle_edges = [
        edge
        for v in range(100, 400, 3)
        for edge in itertools.combinations(range(v, v + 3), 2)
    ]
    assert (
        rows(
            k_truss(
                Graph.from_edge_list(
                    create_noisy_edges_df(spark, strip_edges + isolated_triangle_edges)
                ),
                3,
            )
        )
        == []
    )
    removed_counts = [
        len(set(rows(table.df))) for table in written if "low" in table.metrics
    ]
    assert removed_counts[1] > 0 and sum(removed_counts) == 100 + 28


def compute_expected_link_predictions(adjacency, model):
    for vertex in adjacency:
        scored = []
        for candidate in (
            {u for neighbour in adjacency[vertex] for u in adjacency[neighbour]}
            - adjacency[vertex]
            - {vertex}
        ):
            common_neighbours = adjacency[vertex] & adjacency[candidate]
            resource_allocation = (
                sum(2**40 // len(adjacency[v]) for v in common_neighbours) / 2**40
            )
            logit = model.shared_weight * math.log(
                len(common_neighbours)
            ) + model.resource_weight * math.log(resource_allocation)
            logit += model.intercept + model.degree_weight * math.log(
                len(adjacency[vertex]) * len(adjacency[candidate])
            )
            scored.append(
                (-logit, candidate, len(common_neighbours), 1 / (1 + math.exp(-logit)))
            )
        yield from [
            (vertex, rank, *row[1:]) for rank, row in enumerate(sorted(scored)[:3], 1)
        ]


@pytest.mark.parametrize(
    "model", [LinkModel(0.71, 0.43, -0.29, -1), LinkModel(0.31, 0.17, 0.83, -4)]
)
def test_link_prediction_returns_top_two_hop_candidates_per_vertex(
    spark, any_scale, model
):
    overlapping_hub_edges = [
        (v, hub) for hub in range(200, 212) for v in range(30) if (v + hub) % 7
    ]
    complete_bipartite_edges = list(itertools.product(range(300, 400), range(400, 405)))
    edges = (
        EDGES
        + overlapping_hub_edges
        + complete_bipartite_edges
        + [(300, v) for v in range(301, 306)]
    )
    graph = Graph.from_edge_list(create_noisy_edges_df(spark, edges))
    assert_rows_equal(
        model.suggest(graph),
        compute_expected_link_predictions(build_adjacency_sets(edges), model),
    )


def test_link_prediction_does_not_expand_hub_into_neighbour_pairs(spark, monkeypatch):
    pair_dfs = []
    original_meetings = link_prediction.meetings

    def spy_meetings(*args, **kwargs):
        pair_dfs.append(original_meetings(*args, **kwargs))
        return pair_dfs[-1]

    monkeypatch.setattr(link_prediction, "meetings", spy_meetings)
    suggestions_df = LinkModel().suggest(
        Graph.from_edge_list(spark.range(1, 20_001).selectExpr("0L", "id"))
    )
    assert (
        suggestions_df.count() == 3 * 20_000
        and sum(pairs_df.count() for pairs_df in pair_dfs) == 0
    )


def test_link_prediction_does_not_pair_hub_sets_on_a_hub_common_to_all(
    spark, monkeypatch
):
    pair_dfs = []
    original_meetings = link_prediction.meetings

    def spy_meetings(*args, **kwargs):
        pair_dfs.append(original_meetings(*args, **kwargs))
        return pair_dfs[-1]

    monkeypatch.setattr(link_prediction, "meetings", spy_meetings)
    edges = [(v, hub) for v in range(320) for hub in (1000, 2000 + v % 40)]
    model = LinkModel(0.71, 0.43, -0.29, -1)
    with settings(spark, {limits.TILE_SIZE: "6"}):
        suggestions_df = model.suggest(
            Graph.from_edge_list(create_noisy_edges_df(spark, edges))
        )
        assert_rows_equal(
            suggestions_df,
            compute_expected_link_predictions(build_adjacency_sets(edges), model),
        )
        assert sum(pairs_df.count() for pairs_df in pair_dfs) == 2 * 320


def test_pairs_are_shuffled_once_when_vertices_exceed_broadcast_threshold(spark):
    star_forest = Graph.from_edge_list(
        spark.range(500).selectExpr("id", "1000 + id % 5")
    )
    with settings(spark, {limits.BROADCAST_BYTES: "10000"}):
        shuffle_metrics = collect_shuffle_metrics(LinkModel().suggest(star_forest))
    assert sum(n_rows >= 5 * math.comb(100, 2) for _, n_rows, _ in shuffle_metrics) == 1


def test_fitted_model_outperforms_common_neighbours_on_held_out_edges(sample_graph):
    is_held_out = F.expr("pmod(hash(v1, v2), 10) = 0")
    held_out_edges = set(rows(sample_graph.edges.where(is_held_out)))
    train_graph = Graph(sample_graph.edges.where(~is_held_out))

    def count_hits(model):
        return sum(
            tuple(sorted(pair)) in held_out_edges
            for pair in rows(model.suggest(train_graph).select("vertex", "partner"))
        )

    assert count_hits(LinkModel.fit(train_graph)) > count_hits(
        LinkModel(shared_weight=1, resource_weight=0)
    )


def test_algorithms_handle_empty_graph(spark):
    invalid_edges_df = create_noisy_edges_df(spark, [])
    graph = Graph.from_edge_list(invalid_edges_df)
    assert rows(triangles.estimate_triangles(graph)) == [(0, 0, 0)]
    for algorithm in (
        triangles.triads,
        hop_distances,
        vertex_ranks,
        k_core,
        k_truss,
        find_communities,
    ):
        assert algorithm(graph).collect() == []
    assert (
        connected_components(invalid_edges_df).collect() == []
        and LinkModel.fit(graph) == LinkModel()
    )
