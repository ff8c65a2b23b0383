"""Tests for cross-community comparisons, checked against brute-force pairwise comparison of Python sets."""

import random
from itertools import combinations

import pytest

from folkscope.operators import reach, similarity
from folkscope.plans import communities, communities_sql, streams_sql
from tests.compare import assert_matches_sql, run_sql
from tests.frames import make_df, collect_sorted_rows


def random_communities(seed: int) -> dict[str, set[int]]:
    """Generate communities with skewed sizes, a few very common members, and some exact and near duplicates."""
    rng = random.Random(seed)
    groups = {
        f"g{i}": {
            user_id for user_id in range(8) if rng.random() < 0.9 / (1 + user_id / 2)
        }
        | set(rng.sample(range(100, 260), rng.choice([0, 0, 1, 1, 2, 5, 30])))
        for i in range(70)
    }
    groups["giant"] = set(range(260))
    for name in rng.sample(sorted(groups), 8):
        groups[f"{name}_copy"] = set(groups[name])
        groups[f"{name}_plus"] = groups[name] | {rng.randrange(1_000)}
    return {name: members for name, members in groups.items() if members}


def memberships(spark, groups: dict[str, set[int]]):
    return make_df(
        spark,
        "group_id string, id bigint",
        [(name, id) for name, ids in groups.items() for id in ids],
    )


def compute_overlap(a: set[int], b: set[int]) -> tuple[int, float]:
    return len(a & b), len(a & b) / len(a | b)


def reference_nearest_communities(groups: dict[str, set[int]], k: int) -> list[tuple]:
    rows = []
    for name, members in groups.items():
        candidates = [
            other for other in groups if other != name and members & groups[other]
        ]
        candidates.sort(key=lambda other: (-len(members & groups[other]), other))
        rows += [
            (name, other, rank, *compute_overlap(members, groups[other]))
            for rank, other in enumerate(candidates[:k], 1)
        ]
    return sorted(rows)


def reference_near_duplicate_pairs(
    groups: dict[str, set[int]], threshold: float
) -> list[tuple]:
    pairs = (
        (a, b, *compute_overlap(groups[a], groups[b]))
        for a, b in combinations(sorted(groups), 2)
    )
    return [pair for pair in pairs if pair[3] >= threshold]


@pytest.mark.parametrize(
    "seed, k, busy_above", [(1, 10, 1_000), (2, 3, 12), (3, 1, 4), (4, 10, 0)]
)
def test_nearest_communities_are_exact_for_any_hot_key_threshold(
    spark, seed, k, busy_above
):
    groups = random_communities(seed)
    assert collect_sorted_rows(
        similarity.find_nearest_communities(memberships(spark, groups), k, busy_above)
    ) == reference_nearest_communities(groups, k)


def test_nearest_communities_are_exact_with_salting(spark, as_if_large):
    groups = random_communities(5)
    assert collect_sorted_rows(
        similarity.find_nearest_communities(memberships(spark, groups), 2, 10)
    ) == reference_nearest_communities(groups, 2)


def test_users_in_every_community_do_not_cause_all_pairs_join(spark):
    groups = {f"g{i:05d}": {1, 2, 3, 100 + i} for i in range(20_000)}
    result_df = similarity.find_nearest_communities(memberships(spark, groups), k=1)
    assert collect_sorted_rows(
        result_df.groupBy("other_group_id", "shared").count()
    ) == [("g00000", 3, 19_999), ("g00001", 3, 1)]


@pytest.mark.parametrize("threshold, crowded_above", [(0.5, 1_000), (0.5, 3), (0.7, 0)])
def test_finds_near_duplicates_by_hashing_and_exact_search(
    spark, threshold, crowded_above
):
    groups = random_communities(6)
    result_df = similarity.find_near_duplicate_communities(
        memberships(spark, groups), threshold, 1e-5, crowded_above
    )
    assert collect_sorted_rows(result_df) == reference_near_duplicate_pairs(
        groups, threshold
    )


def test_finds_near_duplicates_with_salting(spark, as_if_large):
    groups = random_communities(7)
    assert collect_sorted_rows(
        similarity.find_near_duplicate_communities(
            memberships(spark, groups), crowded_above=0
        )
    ) == reference_near_duplicate_pairs(groups, 0.5)


def test_finds_all_near_duplicates_in_sample_data(spark, medium_tables):
    result_df = communities.similar_communities_approx(spark, medium_tables)
    assert_matches_sql(
        result_df, communities_sql.EXACT_NEAR_DUPLICATES_SQL, medium_tables
    )


@pytest.mark.parametrize("picks, shortlist", [(10, 16), (6, 2), (1_000, 16)])
def test_greedy_max_coverage_matches_sequential_reference(
    spark, monkeypatch, picks, shortlist
):
    monkeypatch.setattr(reach, "SHORTLIST", shortlist)
    groups = {
        name: members
        for name, members in random_communities(8).items()
        if not name.startswith("giant")
    }
    expected, covered = [], set()
    while len(expected) < picks and covered != set().union(*groups.values()):
        name = min(groups, key=lambda name: (-len(groups[name] - covered), name))
        marginal_gain, covered = len(groups[name] - covered), covered | groups[name]
        expected.append(
            (len(expected) + 1, name, len(groups[name]), marginal_gain, len(covered))
        )
    assert (
        collect_sorted_rows(
            reach.greedy_max_coverage(memberships(spark, groups), picks)
        )
        == expected
    )


def test_approx_reach_per_city_is_within_tolerance(spark, large_tables):
    exact = {
        row["city_name"]: row
        for row in run_sql(communities_sql.EXACT_REACH_SQL, large_tables).to_pylist()
    }
    estimates = communities.audience_reach_approx(spark, large_tables).collect()
    assert {row.city_name for row in estimates} == set(exact)
    for city, membership_count, estimated_reach in estimates:
        assert membership_count == exact[city]["memberships"]
        assert estimated_reach == pytest.approx(exact[city]["people"], rel=0.03, abs=1)


@pytest.mark.parametrize("folder", ["large_tables", "made_up_tables"])
def test_sketch_overlap_estimates_are_within_tolerance(spark, request, output, folder):
    tables = request.getfixturevalue(folder)
    exact = {
        row["request_id"]: row
        for row in run_sql(streams_sql.OVERLAP_SIZES, tables).to_pylist()
    }
    estimates = communities.overlap_size_approx(spark, tables, output.folder).collect()
    assert sorted(row.request_id for row in estimates) == sorted(exact)
    for request_id, union_size, intersection_size in estimates:
        expected = exact[request_id]
        exact_reach = expected["a_people"] + expected["b_people"] - expected["shared"]
        assert (union_size, intersection_size) == pytest.approx(
            (exact_reach, expected["shared"]), abs=0.03 * exact_reach
        )
    assert output.read("sketches").filter("length(sketch) > 256 * 1024").isEmpty()
