import random
from itertools import combinations, count, islice, pairwise

import pytest
from pyspark.sql import functions as F

from folkscope.operators import age_model, network
from folkscope.operators.network import Network
from folkscope.plans.network import member_age_model
from tests.frames import make_df, largest_partition_share, collect_sorted_rows


def make_network(spark, edges, alone=()) -> Network:
    adjacency = {node: [] for node in alone}
    for src, dst in edges:
        adjacency.setdefault(src, []).append(dst)
    rows = [(node, None, neighbors) for node, neighbors in adjacency.items()]
    return Network(
        make_df(spark, "id bigint, error string, friends array<bigint>", rows)
    )


def test_triangle_counts_match_brute_force(spark):
    rng = random.Random(1)
    edges = {
        (a, b) for a, b in combinations(range(30), 2) if a == 0 or rng.random() < 0.3
    }
    adjacency = {
        node: sorted(sum(edge) - node for edge in edges if node in edge)
        for node in range(30)
    }
    expected = [
        (node, len(edges.intersection(combinations(neighbors, 2))))
        for node, neighbors in adjacency.items()
    ]
    assert (
        collect_sorted_rows(
            network.clustering(make_network(spark, edges)), "id", "triangles"
        )
        == expected
    )


def test_hops_traverse_long_path_in_few_iterations(spark, monkeypatch):
    staged_dfs, original_stage = [], network.stage
    monkeypatch.setattr(
        network, "stage", lambda df: staged_dfs.append(df) or original_stage(df)
    )
    hops_df = network.hops(
        make_network(spark, [*pairwise(range(2_000)), (0, 2), (-1, -2)], alone=[-3]),
        source_id=1,
    )
    assert collect_sorted_rows(hops_df, "id", "hops") == [
        (n, abs(n - 1) if n >= 0 else None) for n in range(-3, 2_000)
    ]
    assert len(staged_dfs) < 20


@pytest.mark.parametrize("salted", [False, True])
def test_hops_match_reference_bfs_on_chains_and_cycles(
    spark, request, monkeypatch, salted
):
    if salted:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(network, "BROADCAST_FRONTIER", 0)
    rng, new_ids = random.Random(3), count(100)
    edges = list(pairwise([50, 51, 52, 53, 54, 50]))
    for _ in range(24):
        edges += pairwise(
            [
                rng.choice([0, rng.randrange(12)]),
                *islice(new_ids, rng.randrange(7)),
                rng.randrange(12),
            ]
        )
    distances, queue = {0: 0}, [0]
    for node in queue:
        for neighbor in {sum(edge) - node for edge in edges if node in edge} - set(
            distances
        ):
            distances[neighbor] = distances[node] + 1
            queue.append(neighbor)
    expected = [
        (node, distances.get(node))
        for node in sorted({endpoint for edge in edges for endpoint in edge})
    ]
    assert (
        collect_sorted_rows(
            network.hops(make_network(spark, edges), source_id=0), "id", "hops"
        )
        == expected
    )


def test_pagerank_sums_to_one_with_isolated_nodes(spark):
    scores = dict(
        collect_sorted_rows(
            network.compute_pagerank(
                make_network(spark, [(1, 2), (1, 3), (1, 4)], alone=[8, 9]), steps=3
            )
        )
    )
    assert sum(scores.values()) == pytest.approx(1)
    assert scores[1] > scores[2] > scores[8] == scores[9]


def test_hub_messages_span_partitions_and_cache_is_released(spark, as_if_large):
    star_graph = make_network(spark, [(leaf, 0) for leaf in range(1, 400)])
    with star_graph.routes() as routes:
        assert (
            largest_partition_share(routes.send(star_graph.degrees.filter("id = 0")))
            < 0.5
        )
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_cleared_cache_is_recomputed_from_staged_edges(spark, as_if_large):
    star_graph = make_network(spark, [(leaf, 0) for leaf in range(1, 40)])
    with star_graph.routes() as routes:
        expected = collect_sorted_rows(routes.send(star_graph.degrees))
        spark.catalog.clearCache()
        assert collect_sorted_rows(routes.send(star_graph.degrees)) == expected


def test_age_estimate_falls_back_from_friends_to_communities_to_global(spark):
    known_ages_df = make_df(
        spark, "id bigint, age int", [(1, 20), (2, 22), (3, 70), (4, 40), (5, 900)]
    )
    people_df = make_df(
        spark, "id bigint, age int", [(10, 99), (11, 0), (12, 0), (13, 0)]
    )
    friend_network = make_network(spark, [(10, 1), (10, 2), (3, 10), (13, 5), (12, 10)])
    memberships_df = make_df(
        spark, "group_id string, id bigint", [("club", 3), ("club", 11), ("empty", 12)]
    )
    estimates_df = age_model.estimate_ages(
        people_df, known_ages_df, friend_network, memberships_df
    )
    assert collect_sorted_rows(estimates_df, "id", "predicted_age") == [
        (10, 22),
        (11, 70),
        (12, 40),
        (13, 125),
    ]


def test_age_model_beats_median_baseline_on_held_out_data(spark, medium_tables, output):
    estimates_df = member_age_model(spark, medium_tables, output.folder)
    metrics = output.read("held_out_error").first()
    assert metrics.people > 400
    assert metrics.mean_error < 0.7 * metrics.baseline_error
    assert (
        estimates_df.filter(F.col("predicted_age").between(0, 125)).count()
        == estimates_df.count()
    )
