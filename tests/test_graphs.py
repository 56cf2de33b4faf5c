"""Test the graph operators against a reference breadth-first search on a batch of small graphs."""

from itertools import pairwise
from random import Random

import pytest

from grantscope.operators.components import connected_components, cyclic_components
from grantscope.operators.graph import (
    detours,
    compute_shortest_distances,
    shortest_paths,
)
from tests.support.results import create_df, rows

SCHEMA = "graph int, source string, target string"


def _generate_graphs():
    rng = Random(7)
    nodes = [f"n{i:02d}" for i in range(20)]
    yield set(pairwise(nodes))
    yield set(pairwise([*nodes[:9], nodes[0]])) | {
        (nodes[0], "leaf"),
        (nodes[6], "leaf"),
    }
    # The shortest path from p to q passes through c, so the detour around edge (p, c) must take the longer path.
    yield {
        ("p", "c"),
        ("c", "q"),
        ("q", "c"),
        ("p", "x"),
        ("x", "y"),
        ("y", "z"),
        ("z", "q"),
        ("c", "z"),
    }
    for _ in range(12):
        yield set(pairwise([*nodes[:12], nodes[0]])) | {
            tuple(rng.sample(nodes[:12], 2)) for _ in range(3)
        }
    for size in [1, 3, 5, 8, 10] * 8:
        yield {
            (rng.choice(nodes[:size]), rng.choice(nodes[:size]))
            for _ in range(rng.randint(1, 2 * size))
        }


GRAPHS = dict(enumerate(_generate_graphs()))


def create_edges_df(spark):
    return create_df(
        spark,
        [
            (graph_id, *edge)
            for graph_id, edges in GRAPHS.items()
            for edge in sorted(edges)
        ]
        * 2,
        SCHEMA,
    )


def reference_shortest_paths(edges, start):
    """Return the shortest path from `start` to each reachable node, breaking ties lexicographically."""
    paths, queue = {start: ()}, [start]
    for node in queue:
        for neighbor in sorted(
            target for source, target in edges if source == node and target not in paths
        ):
            paths[neighbor] = (*paths[node], neighbor)
            queue.append(neighbor)
    return paths


def get_nodes(edges):
    return {node for edge in edges for node in edge}


def test_shortest_paths_with_routes(spark):
    assert rows(shortest_paths(create_edges_df(spark), with_route=True)) == {
        (graph_id, start, end, len(route), route)
        for graph_id, edges in GRAPHS.items()
        for start in get_nodes(edges)
        for end, route in reference_shortest_paths(edges, start).items()
        if route
    }


def test_shortest_paths_has_no_depth_limit(spark):
    chain_df = spark.range(150).selectExpr(
        "0 AS graph", "string(id) AS source", "string(id + 1) AS target"
    )
    assert rows(shortest_paths(chain_df).selectExpr("count(*)", "max(hops)")) == {
        (150 * 151 // 2, 150)
    }


def test_detours(spark):
    assert rows(detours(create_edges_df(spark))) == {
        (graph_id, source, target, len(paths[target]))
        for graph_id, edges in GRAPHS.items()
        for source, target in edges
        if target
        in (paths := reference_shortest_paths(edges - {(source, target)}, source))
    }


def test_shortest_distances(spark):
    pairs = [
        (graph_id, target, source)
        for graph_id, edges in GRAPHS.items()
        for source, target in edges
        if graph_id
    ]
    assert rows(
        compute_shortest_distances(
            create_edges_df(spark), create_df(spark, pairs, SCHEMA)
        )
    ) == {
        (graph_id, source, target, len(paths[target]))
        for graph_id, source, target in pairs
        if target in (paths := reference_shortest_paths(GRAPHS[graph_id], source))
    }


def test_shortest_distances_contracts_long_cycle_and_ignores_dead_end_cycle(spark):
    cycle_df = spark.range(5000).selectExpr(
        "0 AS graph", "string(id) AS source", "string((id + 1) % 5000) AS target"
    )
    edges_df = cycle_df.union(
        create_df(spark, [(0, "7", "a"), (0, "a", "b"), (0, "b", "a")], SCHEMA)
    )
    assert rows(
        compute_shortest_distances(edges_df, create_df(spark, [(0, "1", "0")], SCHEMA))
    ) == {(0, "1", "0", 4999)}


def test_connected_components(spark):
    expected = set()
    for graph_id, edges in GRAPHS.items():
        undirected_edges = edges | {(target, source) for source, target in edges}
        components = {
            node: reference_shortest_paths(undirected_edges, node)
            for node in get_nodes(edges)
        }
        expected |= {
            (graph_id, node, min(component), len(component))
            for node, component in components.items()
        }
    assert rows(connected_components(create_edges_df(spark))) == expected


def test_long_chain_in_name_order_is_one_component(spark):
    chain_df = spark.range(1000, 1400).selectExpr(
        "0 AS graph", "string(id) AS source", "string(id + 1) AS target"
    )
    assert rows(
        connected_components(chain_df).select("component", "size").distinct()
    ) == {("1000", 401)}


def test_cyclic_components(spark):
    expected = set()
    for graph_id, edges in GRAPHS.items():
        reachable = {
            node: reference_shortest_paths(edges, node) for node in get_nodes(edges)
        }
        for node in reachable:
            component = [other for other in reachable[node] if node in reachable[other]]
            if len(component) > 1 or (node, node) in edges:
                expected.add((graph_id, node, min(component), len(component)))
    assert rows(cyclic_components(create_edges_df(spark))) == expected


@pytest.mark.parametrize(
    "operator", [shortest_paths, detours, connected_components, cyclic_components]
)
def test_empty_graph_returns_no_rows(spark, operator):
    assert operator(create_df(spark, [], SCHEMA)).isEmpty()
