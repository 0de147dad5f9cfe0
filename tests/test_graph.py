"""Tests comparing graph traversals with pure Python references on random and edge-case graphs."""

import random
from collections import defaultdict

import pytest

from tablecontext.operators import graph
from tablecontext.operators.frames import create_local_df
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def create_edges_df(spark, edges):
    return create_local_df(spark, edges, "src long, dst long")


def generate_random_edges(num_nodes, count):
    rng = random.Random(num_nodes)
    return [(rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(count)]


def symmetrize_edges(edges):
    return sorted({*edges, *((dst, src) for src, dst in edges)})


def compute_distances(start, edges):
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in adjacency[node]:
            if neighbor not in distances:
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
    return distances


def test_paths_to_root(spark):
    parents = {0: None, **{n: n - 1 for n in range(1, 300)}}
    parents |= {400: 400, 401: 402, 402: 403, 403: 401, 404: 403, 500: 999, 2**40: 3}
    parents |= {n: n - 1 for n in range(501, 700)}
    parents |= {n: 1000 + (n + 1) % 200 for n in range(1000, 1200)}

    def walk_to_root(node):
        path = [node]
        while parents[path[-1]] is not None:
            parent = parents[path[-1]]
            if parent in path or parent not in parents:
                return (
                    node,
                    "looping" if parent in path else "orphaned",
                    None,
                    None,
                    None,
                )
            path.append(parent)
        return (
            node,
            "rooted",
            path[-1],
            len(path) - 1,
            " > ".join(map(str, reversed(path))),
        )

    nodes = [(node, parent, str(node)) for node, parent in parents.items()]
    actual = graph.find_paths_to_root(
        create_local_df(spark, nodes, "id long, parent long, label string")
    )
    assert collect_sorted_rows(actual) == [
        walk_to_root(node) for node in sorted(parents)
    ]


def test_detects_long_cycle_without_full_traversal(spark):
    cycle = spark.range(100_000).selectExpr(
        "id", "(id + 1) % 100000 AS parent", "hex(id) AS label"
    )
    assert collect_sorted_rows(
        graph.find_paths_to_root(cycle).groupBy("outcome").count()
    ) == [("looping", 100_000)]


def test_connected_components(spark):
    edges = (
        generate_random_edges(300, 170)
        + [(n, n + 1) for n in range(300, 500)]
        + [(7, 7), (300, 301)]
    )
    components = graph.connected_components(
        spark.range(510), create_edges_df(spark, edges)
    )
    nodes_by_component = defaultdict(set)
    for node, component in collect_sorted_rows(components, "id", "component"):
        nodes_by_component[component].add(node)
    expected = {
        frozenset(compute_distances(node, symmetrize_edges(edges)))
        for node in range(510)
    }
    assert set(map(frozenset, nodes_by_component.values())) == expected


def test_nearest_seeds(spark):
    edges = generate_random_edges(80, 110) + [
        (3, 100),
        *((n, n + 1) for n in range(100, 109)),
    ]
    seeds = [3, 9, 40]
    seed_distances = defaultdict(list)
    for seed in seeds:
        for node, distance in compute_distances(seed, edges).items():
            seed_distances[node].append((distance, seed))
    actual = graph.find_nearest_seeds(
        create_local_df(spark, zip(seeds), "id long"), create_edges_df(spark, edges)
    )
    assert collect_sorted_rows(actual) == sorted(
        (node, *min(candidates)) for node, candidates in seed_distances.items()
    )


def test_pairs_within_three_hops(spark):
    edges = symmetrize_edges(
        generate_random_edges(60, 70) + [(0, leaf) for leaf in range(100, 400)]
    )
    distances = {node: compute_distances(node, edges) for node, _ in edges}
    expected = []
    for src, src_distances in distances.items():
        neighbors = sorted(node for node, hops in src_distances.items() if hops == 1)
        for dst, hops in src_distances.items():
            if 1 <= hops <= 3:
                expected.append(
                    (
                        src,
                        dst,
                        hops,
                        next(n for n in neighbors if distances[n][dst] < hops),
                    )
                )
    assert collect_sorted_rows(
        graph.find_pairs_within_hops(create_edges_df(spark, edges), 3)
    ) == sorted(expected)


def test_graphs_without_edges(spark):
    empty_edges = create_edges_df(spark, [])
    assert collect_sorted_rows(
        graph.connected_components(spark.range(2), empty_edges)
    ) == [(0, 0), (1, 1)]
    assert collect_sorted_rows(
        graph.find_nearest_seeds(spark.range(1), empty_edges)
    ) == [(0, 0, 0)]
    assert graph.find_pairs_within_hops(empty_edges, 3).isEmpty()
