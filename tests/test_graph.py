"""Test graph operators against Python reference implementations and on graphs too deep for hop-by-hop traversal."""

import random
from collections import defaultdict
from functools import cache

import pytest

from lakeferry.filesystem import HadoopPath
from lakeferry.operators import graph
from lakeferry.session import create_local_dataframe
from tests.support import sort_rows, collect_sorted_rows

CHAIN_LENGTH = 3000


@pytest.fixture(scope="module")
def edges():
    """Generate sparse to dense graphs with self-loops and duplicate edges. Odd workspace IDs get acyclic graphs."""
    rng = random.Random(3)
    candidate_edges = [
        (w, rng.randrange(25), rng.randrange(25))
        for w in range(12)
        for _ in range(5 * w)
    ]
    return [(w, f"n{a}", f"n{b}") for w, a, b in candidate_edges if w % 2 == 0 or a > b]


@pytest.fixture
def passes(monkeypatch):
    """Return a list that records one entry per graph operator iteration."""
    calls = []
    original_measure = graph.materialize_and_measure
    monkeypatch.setattr(
        graph,
        "materialize_and_measure",
        lambda *args: calls.append(1) or original_measure(*args),
    )
    return calls


def create_edges_df(spark, edges):
    return create_local_dataframe(
        spark, edges, "workspace_id bigint, node string, target string"
    )


def build_adjacency_list(edges):
    adjacency = defaultdict(set)
    for workspace_id, node, target in edges:
        adjacency[workspace_id, node].add((workspace_id, target))
    return dict(adjacency)


def compute_distances(adjacency, start):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for target in adjacency.get(node, ()):
            if target not in distances:
                distances[target] = distances[node] + 1
                queue.append(target)
    return distances


def cycle_members(adjacency):
    return {
        node
        for node, successors in adjacency.items()
        if any(node in compute_distances(adjacency, t) for t in successors)
    }


@pytest.mark.parametrize("hop_budget", [700, 10**6])
def test_bitmasked_reachability_tracks_all_origins_and_nearest_origin(
    spark, edges, monkeypatch, hop_budget
):
    monkeypatch.setattr(graph, "_HOP_GROWTH", 0)
    monkeypatch.setattr(graph, "_HOP_FLOOR", hop_budget)
    origin_bits = {"n3": 1, "n11": 2, "n20": 2**62, "n24": -(2**63)}
    seeds = [
        (w, 0, bit, name, name) for w in range(12) for name, bit in origin_bits.items()
    ]
    paths_by_node = defaultdict(list)
    for workspace_id, *_, origin in seeds:
        for node, distance in compute_distances(
            build_adjacency_list(edges), (workspace_id, origin)
        ).items():
            paths_by_node[node].append((distance, origin))
    expected = [
        (*node, sum(origin_bits[origin] for _, origin in paths), *min(paths))
        for node, paths in paths_by_node.items()
    ]
    seeds_df = create_local_dataframe(
        spark,
        seeds,
        "workspace_id bigint, pack int, bits bigint, origin string, node string",
    )
    reachable_df = graph.find_reachable_bitmasked(
        seeds_df, create_edges_df(spark, edges)
    )
    assert collect_sorted_rows(
        reachable_df, "workspace_id", "node", "bits", "nearest.*"
    ) == sort_rows(expected)


@pytest.mark.parametrize("hop_budget", [0, 700, 10**6])
def test_find_reachable_returns_shortest_distances_for_any_hop_budget(
    spark, edges, monkeypatch, hop_budget
):
    monkeypatch.setattr(graph, "_HOP_GROWTH", 0)
    monkeypatch.setattr(graph, "_HOP_FLOOR", hop_budget)
    adjacency = build_adjacency_list(edges)
    edges_df = create_edges_df(spark, edges)
    expected = [
        (*seed, node, d)
        for seed in adjacency
        for (_, node), d in compute_distances(adjacency, seed).items()
    ]
    assert collect_sorted_rows(graph.find_reachable(edges_df, edges_df)) == sort_rows(
        expected
    )


def test_topological_levels_equal_longest_path_lengths(spark, edges):
    adjacency = build_adjacency_list(edges)
    cycle_nodes = cycle_members(adjacency)

    @cache
    def compute_level(node):
        return max(
            (compute_level(target) + 1 for target in adjacency.get(node, ())), default=0
        )

    expected = [
        (
            *node,
            (
                None
                if cycle_nodes & compute_distances(adjacency, node).keys()
                else compute_level(node)
            ),
        )
        for node in adjacency
    ]
    assert collect_sorted_rows(
        graph.compute_topological_levels(create_edges_df(spark, edges))
    ) == sort_rows(expected)


def test_cycle_detection_excludes_nodes_between_cycles(spark, edges):
    bridged_cycle_edges = [
        (99, a, b) for a, b in ["ab", "ba", "bm", "mn", "nx", "xy", "yx"]
    ]
    cycle_nodes_df = graph.find_cycle_nodes(
        create_edges_df(spark, edges + bridged_cycle_edges)
    )
    assert collect_sorted_rows(cycle_nodes_df) == sort_rows(
        cycle_members(build_adjacency_list(edges + bridged_cycle_edges))
    )


def test_connected_components_ignore_edge_direction(spark, edges):
    adjacency = build_adjacency_list(
        edges + [(workspace_id, target, node) for workspace_id, node, target in edges]
    )
    roots = {node: min(compute_distances(adjacency, node)) for node in adjacency}
    expected = [(*node, root[1]) for node, root in roots.items() if node != root]
    assert collect_sorted_rows(
        graph.find_connected_components(create_edges_df(spark, edges))
    ) == sort_rows(expected)


def test_reachability_on_long_chain_converges_in_few_iterations(spark, passes):
    chain_df = create_edges_df(
        spark, [(1, str(i), str(i + 1)) for i in range(CHAIN_LENGTH)]
    )
    reachable_df = graph.find_reachable(chain_df.filter("node = '0'"), chain_df)
    assert collect_sorted_rows(reachable_df, "distance", "node") == [
        (i, str(i)) for i in range(CHAIN_LENGTH + 1)
    ]
    assert len(passes) < 30


def test_topological_levels_on_long_branched_chain_converge_in_few_iterations(
    spark, passes
):
    chain_edges = [
        (1, str(i + 1), target)
        for i in range(CHAIN_LENGTH)
        for target in (str(i), "base")
    ]
    levels = dict(
        collect_sorted_rows(
            graph.compute_topological_levels(
                create_edges_df(spark, [*chain_edges, (1, "loop", "loop")])
            ),
            "node",
            "level",
        )
    )
    assert levels == {str(i): i for i in range(1, CHAIN_LENGTH + 1)} | {"loop": None}
    assert len(passes) < 30


def test_long_cycle_is_detected_in_few_iterations(spark, passes):
    cycle_df = create_edges_df(
        spark,
        [(1, str(i), str((i + 1) % CHAIN_LENGTH)) for i in range(CHAIN_LENGTH)]
        + [(1, "outside", "0")],
    )
    assert (
        collect_sorted_rows(graph.find_connected_components(cycle_df), "root")
        == [("0",)] * CHAIN_LENGTH
    )
    assert graph.find_cycle_nodes(cycle_df).count() == CHAIN_LENGTH
    assert len(passes) < 70


def test_later_iterations_materialize_only_unresolved_edges_of_deep_workspace(
    spark, monkeypatch
):
    writes = []
    original_measure = graph.materialize_and_measure

    def materialize_and_record(*args):
        df, progress = original_measure(*args)
        writes.append(
            (
                collect_sorted_rows(df, "workspace_id"),
                HadoopPath.of_uri(spark, df.inputFiles()[0]),
            )
        )
        return df, progress

    monkeypatch.setattr(graph, "materialize_and_measure", materialize_and_record)
    deep_edges = [
        (0, f"{a}{level + 1}", f"{b}{level}")
        for level in range(12)
        for a in "ab"
        for b in "ab"
    ]
    shallow_edges = [(workspace_id, "view", "table") for workspace_id in range(1, 200)]
    levels = collect_sorted_rows(
        graph.compute_topological_levels(
            create_edges_df(spark, deep_edges + shallow_edges)
        )
    )
    assert levels == sort_rows(
        {
            (w, node, 1 if w else int(node[1:]))
            for w, node, _ in deep_edges + shallow_edges
        }
    )
    assert (
        all(set(workspace_ids) == {(0,)} for workspace_ids, _ in writes[1:])
        and len(writes[-1][0]) <= 4
    )
    assert [file.exists() for _, file in writes] == [False] * 8 + [True] * 4
