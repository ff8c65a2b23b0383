"""Tests for friendship subgraphs computed over many audiences at once. All users, lists and errors are synthetic."""

import random
from collections import Counter, defaultdict

import pytest

from folkscope.operators import friendships
from tests.frames import (
    make_df,
    largest_partition_share,
    get_physical_plan,
    collect_sorted_rows,
    measure_shuffle_bytes,
)

GROUP_KEYS = ["graph"]
MEMBERS_SCHEMA = "graph string, id bigint"
FRIEND_LISTS_SCHEMA = "id bigint, error string, friends array<bigint>"


@pytest.fixture(params=["small", "large"])
def any_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def no_broadcasts(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def make_edge_case_crawl() -> tuple[list[tuple], list[tuple]]:
    """Build memberships and friend lists that cover edge cases.

    Includes more audiences than signature bits, users in many audiences, high-degree users,
    null keys, duplicates and self-loops.
    """
    rng = random.Random(1)
    members = {(f"g{rng.randrange(90)}", rng.randrange(-5, 60)) for _ in range(250)}
    members |= {
        (f"g{n}", hot_user_id) for n in range(90) for hot_user_id in (0, 30)
    } | {("giant", n) for n in range(-5, 70)}
    members |= {(None, 1), (None, 2), ("g1", None), ("lonely", 3), ("", 1), ("", 2)}
    friend_lists = [
        (n, None, list({-3, 20, 65, *rng.sample(range(-5, 80), 4)}))
        for n in range(5, 50)
    ]
    friend_lists += [
        (0, None, [30, 7]),
        (1, None, [1, 2, None]),
        (2, None, [1]),
        (3, None, []),
        (4, "closed", []),
    ]
    return sorted(members, key=str), [
        *friend_lists,
        (None, None, [2]),
        (-4, None, [6, 6, 6]),
    ]


def reference_edges(members: list[tuple], friend_lists: list[tuple]) -> set[tuple]:
    graphs_by_user = defaultdict(set)
    for graph, user_id in members:
        if graph is not None and user_id is not None:
            graphs_by_user[user_id].add(graph)
    directed_edges = {
        (user_id, friend_id)
        for user_id, _, friends in friend_lists
        for friend_id in friends
    }
    return {
        (graph, max(a, b), min(a, b), (b, a) in directed_edges)
        for a, b in directed_edges
        if a != b
        for graph in graphs_by_user[a] & graphs_by_user[b]
    }


def reference_degrees(members: list[tuple], friend_lists: list[tuple]) -> Counter:
    return Counter(
        (graph, vertex)
        for graph, *endpoints, _ in reference_edges(members, friend_lists)
        for vertex in endpoints
    )


def test_induced_edges_and_hubs_match_reference_on_edge_cases(spark, any_size):
    members, friend_lists = make_edge_case_crawl()
    audiences_df = make_df(spark, MEMBERS_SCHEMA, members)
    friend_lists_df = make_df(spark, FRIEND_LISTS_SCHEMA, friend_lists)
    edges_df = friendships.drop_self_loops(
        friendships.induced_edges(audiences_df, GROUP_KEYS, friend_lists_df)
    )
    assert collect_sorted_rows(edges_df) == sorted(
        reference_edges(members, friend_lists)
    )

    ranked = defaultdict(list)
    for (graph, user_id), degree in sorted(
        reference_degrees(members, friend_lists).items(), key=lambda x: (-x[1], x[0])
    ):
        ranked[graph].append((graph, user_id, len(ranked[graph]) + 1, degree))
    assert collect_sorted_rows(
        friendships.hubs(audiences_df, GROUP_KEYS, friend_lists_df, 3)
    ) == sorted(row for rows in ranked.values() for row in rows[:3])


def test_cohesion_counts_readable_and_unreadable_members_on_edge_cases(spark, any_size):
    members, friend_lists = make_edge_case_crawl()
    members.append(("g1", 1_000))
    friend_lists.append((1_000, None, []))
    degrees = reference_degrees(members, friend_lists)
    counts = defaultdict(Counter)
    readable_ids = {
        user_id
        for user_id, error, _ in friend_lists
        if error is None and user_id is not None
    }
    for graph, user_id in members:
        degree = degrees[graph, user_id]
        is_readable = user_id in readable_ids
        counts[graph].update(
            members=1,
            readable=int(is_readable),
            ends=degree,
            isolated=int(is_readable and not degree),
        )
    result_df = friendships.compute_cohesion(
        make_df(spark, MEMBERS_SCHEMA, members),
        GROUP_KEYS,
        make_df(spark, FRIEND_LISTS_SCHEMA, friend_lists),
    )
    assert set(collect_sorted_rows(result_df.drop("density"))) == {
        (
            graph,
            stats["members"],
            stats["readable"],
            stats["ends"] // 2,
            stats["isolated"],
        )
        for graph, stats in counts.items()
    }


def test_cohesion_counts_audiences_per_user_only_once(
    spark, no_broadcasts, monkeypatch
):
    members, friend_lists = make_edge_case_crawl()
    captured_dfs = []
    original_fn = friendships.busy_people
    monkeypatch.setattr(
        friendships,
        "busy_people",
        lambda *args: captured_dfs.append(args[0]) or original_fn(*args),
    )
    result_df = friendships.compute_cohesion(
        make_df(spark, MEMBERS_SCHEMA, members),
        GROUP_KEYS,
        make_df(spark, FRIEND_LISTS_SCHEMA, friend_lists),
    )
    assert [collect_sorted_rows(df, "id") for df in captured_dfs] == [[(0,), (30,)]]
    assert "bit_or" not in get_physical_plan(result_df)


def test_hubs_do_not_reaggregate_memberships_for_signatures(spark, no_broadcasts):
    members, friend_lists = make_edge_case_crawl()
    assert "bit_or" not in get_physical_plan(
        friendships.hubs(
            make_df(spark, MEMBERS_SCHEMA, members),
            GROUP_KEYS,
            make_df(spark, FRIEND_LISTS_SCHEMA, friend_lists),
        )
    )


def test_induced_edges_supports_no_group_keys_and_no_friend_lists(spark):
    audience_df = make_df(spark, "id bigint", [(1,), (2,)])
    assert collect_sorted_rows(
        friendships.induced_edges(
            audience_df, [], make_df(spark, FRIEND_LISTS_SCHEMA, [(1, None, [2, 3])])
        )
    ) == [(2, 1, False)]
    assert (
        collect_sorted_rows(
            friendships.induced_edges(
                audience_df, [], make_df(spark, FRIEND_LISTS_SCHEMA, [])
            )
        )
        == []
    )


def test_edges_are_not_shuffled_once_per_endpoint_audience(spark, no_broadcasts):
    rng = random.Random(1)
    user_ids = range(2_000)
    friends_per_user = 40
    audiences_per_user = 10
    members = [
        (f"g{n}", user_id)
        for user_id in user_ids
        for n in rng.sample(range(500), audiences_per_user)
    ]
    friend_lists = [
        (user_id, None, rng.sample(user_ids, friends_per_user)) for user_id in user_ids
    ]
    audiences_df = make_df(spark, MEMBERS_SCHEMA, members)
    friend_lists_df = make_df(spark, FRIEND_LISTS_SCHEMA, friend_lists)
    naive_join_rows = len(user_ids) * friends_per_user * audiences_per_user
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: friendships.hubs(audiences_df, GROUP_KEYS, friend_lists_df).collect(),
    )
    assert shuffle_bytes < 8 * naive_join_rows


@pytest.mark.parametrize("star", [-1, 10_000])
def test_high_degree_user_does_not_skew_edge_partitions(spark, as_if_large, star):
    friend_lists_df = make_df(
        spark,
        FRIEND_LISTS_SCHEMA,
        [(user_id, None, [star]) for user_id in range(1_000)],
    )
    assert (
        largest_partition_share(
            friendships.undirected_edges(
                friend_lists_df, friendships.find_high_degree_users(friend_lists_df)
            )
        )
        < 0.6
    )
