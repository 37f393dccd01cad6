"""Test graph operators against brute force on long chains, hubs, branches and cycles."""

import random
from collections import Counter

import pytest

from stocktake.operators import components, forests, paths
from stocktake.workspace import save_step
from tests.support import sorted_rows, table


@pytest.fixture
def steps(monkeypatch):
    """Record every intermediate step that the operators materialize."""
    saved_steps = []

    def save_step_spy(*args, **kwargs):
        saved_steps.append(save_step(*args, **kwargs))
        return saved_steps[-1]

    for module in (components, forests, paths):
        monkeypatch.setattr(module, "save_step", save_step_spy)
    return saved_steps


def test_find_roots_returns_roots_depths_and_descendant_counts(spark, steps):
    rng = random.Random(1)
    chain = rng.sample(range(1000), 300)
    parents = dict(zip(chain, [None, *chain]))
    parents |= {node: rng.choice(chain) for node in range(1000, 1200)}
    parents |= {-1: -1, -2: -3, -3: -4, -4: -2, -5: -2, -6: None}

    def get_ancestors(node):
        ancestors = []
        while parents[node] is not None:
            node = parents[node]
            if node in ancestors:
                return None
            ancestors.append(node)
        return ancestors

    ancestors_by_node = {node: get_ancestors(node) for node in sorted(parents)}
    descendant_counts = Counter(
        node for ancestors in ancestors_by_node.values() for node in ancestors or []
    )
    expected = [
        (
            (node, None, None, None, True)
            if ancestors is None
            else (
                node,
                [node, *ancestors][-1],
                len(ancestors),
                descendant_counts[node],
                False,
            )
        )
        for node, ancestors in ancestors_by_node.items()
    ]
    result = forests.find_roots(table(spark, "node long, parent long", parents.items()))
    assert sorted_rows(result) == expected
    assert len(steps) <= 12
    assert [step.folder.exists() for step in steps].count(True) == 1


@pytest.mark.parametrize("shuffled", [False, True])
def test_connected_components_of_long_chain_hub_and_random_edges(
    spark, steps, shuffled
):
    rng = random.Random(2)
    chain = rng.sample(range(400), 400) if shuffled else range(400)
    node_tags = [
        (node, index + offset) for index, node in enumerate(chain) for offset in (0, 1)
    ]
    node_tags += [(node, -1) for node in range(1000, 1500)]
    node_tags += [
        (rng.randrange(2000, 2300), rng.randrange(500, 800)) for _ in range(330)
    ]

    parents = {node: node for node, _ in node_tags}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    first_node_by_tag = {}
    for node, tag in node_tags:
        low, high = sorted(
            (find_root(node), find_root(first_node_by_tag.setdefault(tag, node)))
        )
        parents[high] = low

    result = components.find_components_by_tags(
        table(spark, "node long, tag long", node_tags), "node", ["tag"]
    )
    assert sorted_rows(result) == [
        (node, find_root(node)) for node in sorted(parents) if find_root(node) != node
    ]
    assert len(steps) <= 14


def reference_distances(edges, sources):
    """Compute shortest distances by relaxing every edge until convergence (Bellman-Ford)."""
    distances = {(node, goal): (hops, name) for node, goal, hops, name in sources}
    while True:
        previous = dict(distances)
        for goal in {goal for _, goal, _, _ in sources}:
            for node, target, length in edges:
                if (target, goal) in distances:
                    candidate = (
                        distances[target, goal][0] + length,
                        distances[target, goal][1],
                    )
                    distances[node, goal] = min(
                        candidate, distances.get((node, goal), candidate)
                    )
        if distances == previous:
            return sorted((*key, *value) for key, value in distances.items())


def run_shortest_distances(spark, edges, sources):
    return sorted_rows(
        paths.shortest_distances(
            table(spark, "node long, target long, length long", edges),
            table(spark, "node long, goal long, hops long, name string", sources),
        )
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_shortest_distances_with_branches_and_cycles(spark, seed):
    rng = random.Random(seed)
    edges = [
        (rng.randrange(150), rng.randrange(150), rng.choice([0, 1, 1]))
        for _ in range(220)
    ]
    sources = [
        (node, node % 3, node % 2, f"n{node}") for node in rng.sample(range(150), 25)
    ]
    assert run_shortest_distances(spark, edges, sources) == reference_distances(
        edges, sources
    )


def test_long_cycle_converges_in_few_iterations(spark, steps):
    edges = [(node, (node - 1) % 301, 1) for node in range(301)]
    sources = [(0, 0, 0, "a"), (7, 1, 0, "b")]
    assert run_shortest_distances(spark, edges, sources) == reference_distances(
        edges, sources
    )
    assert len(steps) <= 24


def test_layered_graph_converges_in_few_iterations(spark, steps):
    edges = [
        (node, node // 2 * 2 - offset, 1) for node in range(2, 400) for offset in (1, 2)
    ]
    edges += [(-1, node, 1) for node in range(390, 400)] + [(-2, -1, 1)]
    sources = [(0, 0, 0, "b"), (1, 0, 0, "a")]
    assert run_shortest_distances(spark, edges, sources) == reference_distances(
        edges, sources
    )
    assert len(steps) <= 26
