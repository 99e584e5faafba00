"""Check the single-task and join-based graph algorithms against brute-force references."""

import math
import random

import pytest

from tests.support.brute_force import exact_pagerank
from tests.support.compare import sorted_values
from tripframe.graphs.components import connected_components
from tripframe.graphs.pagerank import pagerank
from tripframe.graphs.paths import earliest_paths, shortest_paths

LINK_SCHEMA = "graph int, source string, target string"


def random_links(rng):
    """Generate edges for two graphs, both with self-loops and duplicate edges.

    Graph 0 exceeds the size threshold set by `tight_limits`, and graph 1 stays below it.
    """
    return [
        (graph, f"n{rng.randrange(num_nodes)}", f"n{rng.randrange(1, num_nodes + 1)}")
        for graph, (num_nodes, num_edges) in enumerate([(14, 50), (5, 12)])
        for _ in range(num_edges)
    ]


def test_shortest_paths_match_bellman_ford(spark, any_limits):
    rng = random.Random(1)
    edges = [(*edge, edge[1] == "n0", rng.randint(1, 9)) for edge in random_links(rng)]
    best = {(0, "n0"): (0, ""), (1, "n0"): (0, "")}
    for graph, source, target, _, cost in edges * len(edges):
        if (graph, source) in best:
            candidate = (best[graph, source][0] + cost, source)
            best[graph, target] = min(candidate, best.get((graph, target), candidate))
    expected = sorted(
        (*node, *label) for node, label in best.items() if node[1] != "n0"
    )

    schema = f"{LINK_SCHEMA}, is_start boolean, cost int"
    paths_df = shortest_paths(spark.createDataFrame(edges, schema), ["graph"])
    assert sorted_values(paths_df, "graph", "target", "label", "source") == expected


def test_earliest_paths_match_exhaustive_search(spark, any_limits):
    rng = random.Random(1)
    edges = []
    for edge in random_links(rng):
        deadline = rng.randrange(30)
        edges.append((*edge, edge[1] == "n0", deadline, deadline + rng.randint(-6, 6)))
    reachable = [edge for edge in edges if edge[3]]
    for graph, _, target, _, _, arrival in reachable:
        next_edges = [
            edge for edge in edges if edge[:2] == (graph, target) and arrival <= edge[4]
        ]
        reachable += [edge for edge in next_edges if edge not in reachable]
    expected = {}
    for graph, _, target, _, _, arrival in reachable:
        expected[graph, target] = min(arrival, expected.get((graph, target), math.inf))

    schema = f"{LINK_SCHEMA}, is_start boolean, deadline long, arrival long"
    paths_df = earliest_paths(spark.createDataFrame(edges, schema), ["graph"])
    assert sorted_values(paths_df, "graph", "target", "label") == sorted(
        (*node, t) for node, t in expected.items()
    )


def test_pagerank_matches_exact_solution(spark, any_limits):
    rng = random.Random(1)
    edges = [(*edge, rng.randint(1, 5)) for edge in random_links(rng)]
    edges_df = spark.createDataFrame(edges, f"{LINK_SCHEMA}, weight long")
    ranks_df = pagerank(edges_df, ["graph"], damping=0.3, tolerance=1e-7)
    actual = {(row.graph, row.node): row.score for row in ranks_df.collect()}
    assert actual == pytest.approx(exact_pagerank(edges, damping=0.3), abs=1e-7)


def test_pagerank_converges_on_ring_with_tail_and_star_graphs(spark):
    ring = [(0, f"n{i}", f"n{(i + 1) % 3}", 1) for i in range(4)]
    star = [
        edge
        for i in range(5)
        for edge in ((1, "hub", f"n{i}", i + 1), (1, f"n{i}", "hub", 1))
    ]
    ranks_df = pagerank(
        spark.createDataFrame(ring + star, f"{LINK_SCHEMA}, weight long"), ["graph"]
    )
    actual = {(row.graph, row.node): row.score for row in ranks_df.collect()}
    assert actual == pytest.approx(exact_pagerank(ring + star, damping=0.85), abs=1e-8)


def test_pagerank_handles_disconnected_components_dangling_nodes_and_zero_weights(
    spark,
):
    disconnected = [
        (0, "a", "b", 1),
        (0, "b", "a", 3),
        (0, "c", "c", 1),
        (0, "d", "c", 2),
    ]
    dangling = [(1, "a", "b", 1), (1, "b", "c", 1), (2, "a", "b", 0)]
    edges_df = spark.createDataFrame(
        disconnected + dangling, f"{LINK_SCHEMA}, weight long"
    )
    actual = {
        (row.graph, row.node): row.score
        for row in pagerank(edges_df, ["graph"]).collect()
    }
    assert actual == pytest.approx(
        exact_pagerank(disconnected + dangling, damping=0.85), rel=1e-9
    )
    assert pagerank(edges_df.limit(0), ["graph"]).collect() == []


def test_connected_components_handles_long_chain_star_and_ring(spark):
    chain = random.Random(1).sample(range(200), 200)
    star = [(350, leaf) for leaf in range(300, 350)]
    ring = [(401, 402), (402, 400), (400, 401), (400, 400)]
    edges_df = spark.createDataFrame(
        [*zip(chain, chain[1:]), *star, *ring], "one int, other int"
    )
    components = {0: range(1, 200), 300: range(301, 351), 400: [401, 402]}
    expected = [(node, root) for root, nodes in components.items() for node in nodes]
    assert sorted_values(connected_components(edges_df)) == expected
