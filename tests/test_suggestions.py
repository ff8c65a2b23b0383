import random
from collections import Counter, defaultdict

import pytest

from folkscope.operators.suggestions import suggest_friends
from tests.frames import collect_sorted_rows, measure_shuffle_bytes, list_staged_tables
from tests.test_network import make_network


def reference_suggestions(edges, k: int) -> list[tuple]:
    friends = defaultdict(set)
    for a, b in edges:
        if a != b:
            friends[a].add(b)
            friends[b].add(a)
    rows = []
    for person, direct_friends in friends.items():
        mutual_counts = Counter(
            candidate
            for friend in direct_friends
            for candidate in friends[friend] - direct_friends - {person}
        )
        top_k = sorted(
            mutual_counts, key=lambda candidate: (-mutual_counts[candidate], candidate)
        )[:k]
        rows += [
            (person, candidate, rank, mutual_counts[candidate])
            for rank, candidate in enumerate(top_k, 1)
        ]
    return sorted(rows)


@pytest.mark.parametrize(
    "hub_above, skipped_hubs, salted", [(20, 4, False), (2, 2, True)]
)
def test_skipping_hubs_does_not_change_suggestions(
    spark, request, hub_above, skipped_hubs, salted
):
    if salted:
        request.getfixturevalue("as_if_large")
    rng = random.Random(1)
    edge_prob_by_hub = {150: 0.8, 3: 0.5, 70: 0.4, 299: 0.3, 71: 0.3, 0: 0.1}
    edges = [
        (hub, person)
        for hub, prob in edge_prob_by_hub.items()
        for person in range(300)
        if rng.random() < prob
    ]
    edges += [(rng.randrange(320), rng.randrange(320)) for _ in range(200)] + [
        (400, n) for n in [150, *range(18)]
    ]
    network = make_network(spark, edges, alone=[-1])
    staged_before = list_staged_tables(spark)
    suggestions_df = suggest_friends(network, 3, hub_above, skipped_hubs)
    assert (
        collect_sorted_rows(suggestions_df) == reference_suggestions(edges, 3)
        and len(list_staged_tables(spark) - staged_before) == 1
    )


def test_hub_neighbors_do_not_cause_quadratic_shuffle(spark):
    num_leaves, rows = 5_000, []
    star_network = make_network(
        spark, [(leaf, hub) for leaf in range(num_leaves) for hub in (-1, -2)]
    )
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: rows.extend(collect_sorted_rows(suggest_friends(star_network, 2))),
        )
        < 2_000 * num_leaves
    )
    assert (
        rows[:4]
        == [
            (-2, -1, 1, num_leaves),
            (-1, -2, 1, num_leaves),
            (0, 1, 1, 2),
            (0, 2, 2, 2),
        ]
        and len(rows) == 2 + 2 * num_leaves
    )


def test_two_hop_pairs_are_not_shuffled_individually(spark, eight_cores):
    rng, rows = random.Random(1), []
    edges = [(rng.randrange(3_000), rng.randrange(3_000)) for _ in range(45_000)]
    network = make_network(spark, edges)
    num_two_hop_paths = 3_000 * 30**2
    assert (
        measure_shuffle_bytes(
            spark, lambda: rows.extend(collect_sorted_rows(suggest_friends(network, 2)))
        )
        < 5 * num_two_hop_paths
    )
    assert rows == reference_suggestions(edges, 2)
