"""Tests that the graph operators match a reference breadth-first search from every node."""

from collections import defaultdict
from functools import cache
from random import Random
from unittest.mock import Mock

import pytest

from fleetloom.operators import graphs
from tests.support import assert_same_rows


def random_graph(num_nodes, edges):
    rng = Random(edges)
    return [(rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(edges)]


def cycle_graph(nodes):
    return list(zip(nodes, [*nodes[1:], nodes[0]]))


GRAPHS = {
    "empty": [],
    "loops and repeats": [(1, 1), (1, 1), (2, 1), (3, 4), (3, 4), (4, 3), (4, 4)],
    "sparse": random_graph(60, 55),
    "dense": random_graph(40, 90),
    "chain with a shortcut": [(n, n + 1) for n in range(17)] + [(0, 16)],
    "deep below a ring": [
        *((n + 1, n) for n in range(30)),
        (25, 12),
        *cycle_graph([30, 31, 32]),
    ],
    "rings in a row": [
        *cycle_graph(range(9)),
        *[(8, 50), (50, 10)],
        *cycle_graph([10, 11]),
        (11, 20),
        *cycle_graph([20, 21, 22]),
    ],
    "hub": [(n, 500) for n in range(200)] + [(500, 501), (501, 7)],
}


@pytest.fixture(params=GRAPHS)
def edges(request):
    return GRAPHS[request.param]


@pytest.fixture
def frame(spark, edges):
    return spark.createDataFrame(edges, "src long, dst long").coalesce(2).checkpoint()


def distances(edges):
    """Return the minimum hop count from each source node to every node reachable from it."""
    min_hops = defaultdict(dict)
    for start in {src for src, _ in edges}:
        frontier, hops = {start}, 0
        while frontier:
            hops += 1
            frontier = {
                dst
                for src, dst in edges
                if src in frontier and dst not in min_hops[start]
            }
            min_hops[start] |= dict.fromkeys(frontier, hops)
    return min_hops


def expected_shortest_paths(edges):
    return [
        (a, b, hops)
        for a, reached in distances(edges).items()
        for b, hops in reached.items()
    ]


def collect_components(df):
    members = defaultdict(list)
    for node, component in df.collect():
        members[component].append(node)
    return {tuple(sorted(nodes)) for nodes in members.values()}


def test_shortest_paths(frame, edges):
    assert_same_rows(
        graphs.shortest_paths(frame).collect(), expected_shortest_paths(edges)
    )


def test_paths_to_selected_targets(spark, frame, edges):
    targets_df = spark.createDataFrame([(1,), (7,), (11,)], "dst long").checkpoint()
    expected = [
        path for path in expected_shortest_paths(edges) if path[1] in (1, 7, 11)
    ]
    assert_same_rows(graphs.paths_to(frame, targets_df).collect(), expected)


def test_heights(frame, edges):
    reachable = distances(edges)

    @cache
    def get_height(node):
        return max(
            (1 + get_height(dst) for src, dst in edges if src == node), default=0
        )

    cyclic = {node for node, reached in reachable.items() if node in reached}
    expected = [
        (node, None if cyclic & reachable[node].keys() else get_height(node))
        for node in reachable
    ]
    assert_same_rows(graphs.heights(frame).collect(), expected)


def test_cycles(frame, edges):
    reachable = distances(edges)
    components = {
        tuple(sorted(b for b in reachable[a] if a in reachable.get(b, ())))
        for a in reachable
    }
    assert collect_components(graphs.cycles(frame)) == components - {()}


def test_connected_components(frame, edges):
    non_loop_edges = [(a, b) for a, b in edges if a != b]
    reachable = distances(non_loop_edges + [(b, a) for a, b in non_loop_edges])
    expected = [(node, min(reached)) for node, reached in reachable.items()]
    assert_same_rows(graphs.connected_components(frame).collect(), expected)


@pytest.mark.parametrize("search", [graphs.connected_components, graphs.cycles])
def test_long_cycle_converges_in_few_iterations(spark, monkeypatch, search):
    materialise_spy = Mock(wraps=graphs.materialise)
    monkeypatch.setattr(graphs, "materialise", materialise_spy)
    monkeypatch.setattr(graphs, "checkpoint", materialise_spy)
    components_df = search(
        spark.range(1000).selectExpr("id AS src", "(id + 1) % 1000 AS dst")
    )
    assert collect_components(components_df) == {tuple(range(1000))}
    assert materialise_spy.call_count < 40


def test_long_chain_with_shared_sink_converges_in_few_iterations(spark, monkeypatch):
    materialise_spy = Mock(wraps=graphs.materialise)
    monkeypatch.setattr(graphs, "materialise", materialise_spy)
    chain_df = spark.range(1, 201).selectExpr(
        "id AS src", "explode(array(id - 1, -1L)) AS dst"
    )
    assert dict(graphs.heights(chain_df).collect()) == {n: n for n in range(1, 201)}
    paths_df = graphs.paths_to(chain_df, spark.range(1).toDF("dst"))
    assert_same_rows(paths_df.collect(), [(n, 0, n) for n in range(1, 201)])
    assert materialise_spy.call_count < 40
