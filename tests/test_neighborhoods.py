import random
from collections import Counter, defaultdict

import pytest

from folkscope.operators import neighborhoods, network
from tests.frames import collect_sorted_rows, measure_shuffle_bytes
from tests.test_network import make_network


@pytest.fixture
def several_blocks(monkeypatch):
    monkeypatch.setattr(neighborhoods, "LEAST_ARCS_PER_BLOCK", 1)


@pytest.fixture
def graph(spark, monkeypatch):
    """Return a graph with about 120,000 directed edges in eight blocks, regardless of core count."""
    monkeypatch.setattr(neighborhoods, "ARCS_PER_BLOCK", 17_500)
    return make_network(spark, random_edges(20_000, 60_000))


def random_edges(num_vertices: int, num_edges: int) -> list[tuple]:
    rng = random.Random(1)
    return [tuple(rng.sample(range(num_vertices), 2)) for _ in range(num_edges)]


def build_adjacency_sets(
    edges: list[tuple], isolated_vertices: list[int]
) -> dict[int, set]:
    adjacency = defaultdict(set, {vertex: set() for vertex in isolated_vertices})
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


EDGES_WITH_HUBS = [
    *random_edges(90, 120),
    *((hub, n) for hub in (-5, 2**62) for n in range(0, 90, 2)),
    (-5, 2**62),
]
# Few enough vertices that some blocks are empty.
STAR_EDGES = [(20, leaf) for leaf in range(8)]


@pytest.mark.parametrize("edges", [EDGES_WITH_HUBS, STAR_EDGES])
def test_multi_block_pagerank_matches_power_iteration(
    spark, as_if_large, several_blocks, edges
):
    adjacency = build_adjacency_sets(edges, [100])
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(2):
        base_score = (0.15 + 0.85 * scores[100]) / len(adjacency)
        scores = {
            v: base_score + 0.85 * sum(scores[u] / len(adjacency[u]) for u in neighbors)
            for v, neighbors in adjacency.items()
        }
    assert dict(
        collect_sorted_rows(
            network.compute_pagerank(make_network(spark, edges, [100]), 2)
        )
    ) == pytest.approx(scores, rel=1e-12)


def test_pagerank_iteration_does_not_shuffle_vertex_ids(spark, graph):
    one_iter_bytes, three_iter_bytes = (
        measure_shuffle_bytes(
            spark,
            lambda iterations=iterations: network.compute_pagerank(graph, iterations),
        )
        for iterations in (1, 3)
    )
    assert (three_iter_bytes - one_iter_bytes) / 2 < 6 * 120_000


def test_label_propagation_returns_labels_for_each_requested_iteration(
    spark, as_if_large, several_blocks
):
    adjacency = build_adjacency_sets(EDGES_WITH_HUBS, [100])
    labels = [{vertex: vertex for vertex in adjacency}]
    for _ in range(3):
        label_counts = {
            v: Counter(labels[-1][u] for u in {v, *neighbors})
            for v, neighbors in adjacency.items()
        }
        labels.append(
            {
                v: max(sorted(counts), key=counts.get)
                for v, counts in label_counts.items()
            }
        )
    label_dfs = network.propagate_labels(
        make_network(spark, EDGES_WITH_HUBS, [100]), [0, 1, 3]
    )
    assert [dict(collect_sorted_rows(df)) for df in label_dfs] == [
        labels[0],
        labels[1],
        labels[3],
    ]


def test_label_propagation_iteration_does_not_shuffle_vertex_ids(spark, graph):
    one_iter_bytes, three_iter_bytes = (
        measure_shuffle_bytes(
            spark,
            lambda iterations=iterations: network.detect_circles(graph, iterations),
        )
        for iterations in (1, 3)
    )
    assert (three_iter_bytes - one_iter_bytes) / 2 < 3 * 120_000
