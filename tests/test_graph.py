"""Tests comparing graph traversals with pure Python reference implementations."""

import random
from functools import cache

import pytest

from tarnworks.operators import graph
from tests.comparing import assert_rows


def chain_edges(nodes):
    return set(zip(nodes, nodes[1:], strict=False))


def random_edges(seed):
    rng = random.Random(seed)
    return {tuple(f"n{i}" for i in rng.sample(range(40), 2)) for _ in range(52)}


GRAPHS = {
    "deep chain with a shortcut": chain_edges([f"n{i}" for i in range(23)])
    | {("n2", "n5")},
    "cycles joined by a bridge": chain_edges(
        ["n0", "a", "b", "a", "x", "y", "z", "c", "d", "e", "c", "end"]
    ),
    "random": random_edges(5),
}


def bfs_distances(edges, start):
    """Return BFS distances from ``start``, which is included only if a cycle leads back to it."""
    distances, frontier, distance = {}, {start}, 0
    while frontier:
        distance += 1
        frontier = {target for source, target in edges if source in frontier} - set(
            distances
        )
        distances |= dict.fromkeys(frontier, distance)
    return distances


@pytest.fixture(params=GRAPHS)
def edges(request):
    return GRAPHS[request.param]


@pytest.fixture
def edge_frame(frame, edges):
    return frame("source string, target string", *edges)


def test_all_pairs_distances(edges, edge_frame):
    sources = {source for source, _ in edges}
    expected = [
        (src, dst, hops)
        for src in sources
        for dst, hops in bfs_distances(edges, src).items()
        if src != dst
    ]
    assert_rows(graph.all_pairs_distances(edge_frame), expected)


def test_shortest_paths(edges, edge_frame):
    hops = bfs_distances(edges, "n0") | {"n0": 0}

    def get_predecessor(node):
        return min(
            source
            for source, target in edges
            if target == node and hops.get(source) == hops[node] - 1
        )

    assert_rows(
        graph.shortest_paths(edge_frame, "n0"),
        [(node, hops[node], get_predecessor(node)) for node in hops if node != "n0"],
    )


def test_dependency_stages(edges, edge_frame):
    nodes = {node for edge in edges for node in edge}
    cycle_nodes = {node for node in nodes if node in bfs_distances(edges, node)}
    reachable_from_cycle = {
        node for start in cycle_nodes for node in bfs_distances(edges, start)
    }

    @cache
    def get_stage(node):
        return max(
            (get_stage(source) + 1 for source, target in edges if target == node),
            default=0,
        )

    expected = [
        (
            node,
            None if node in reachable_from_cycle else get_stage(node),
            node in cycle_nodes,
        )
        for node in nodes
    ]
    assert_rows(graph.dependency_stages(edge_frame), expected)


def test_start_node_without_outgoing_edges_has_distance_zero(frame):
    edges = frame("source string, target string", ("a", "b"))
    start_nodes = frame("node string", ("lonely",), ("b",))
    assert_rows(graph.distances_from(edges, start_nodes), [("lonely", 0), ("b", 0)])
