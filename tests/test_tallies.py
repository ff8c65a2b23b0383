import random
from collections import Counter

from pyspark.sql import functions as F

from folkscope.operators import tallies
from folkscope.operators.tallies import (
    BAR,
    NOMINATE,
    VOTE,
    build_votes,
    find_top_k_candidates,
)
from tests.frames import make_df, count_jobs, collect_sorted_rows


def cast(spark, rows: list[tuple], vote_type: int, margin: int = 0):
    df = make_df(spark, "name string, people array<bigint>", rows)
    return build_votes(
        df, F.array(F.struct("name")), F.col("people"), vote_type, margin
    )


def test_prunes_candidates_that_cannot_reach_top_k(spark):
    votes_df = cast(
        spark, [("a", [1, 2, 5, 6]), ("a", [1, 5]), ("a", [1]), ("b", [8, 7])], VOTE
    )
    overrides_df = cast(spark, [("a", [1]), ("c", [1])], BAR).union(
        cast(spark, [("a", [0]), ("d", [4])], NOMINATE, margin=1)
    )
    assert collect_sorted_rows(
        find_top_k_candidates(votes_df.union(overrides_df), 1)
    ) == [("a", 2, 1), ("a", 5, 2), ("b", 7, 1), ("d", 4, 0)]


def test_skewed_key_is_counted_exactly_across_tasks(spark, eight_cores, monkeypatch):
    monkeypatch.setattr(tallies, "ENTRIES_PER_TASK", 200)
    rng = random.Random(1)
    rows = [("giant", rng.sample(range(-200, 200), 20)) for _ in range(100)]
    vote_counts = Counter(person for _, people in rows for person in people)
    actual = collect_sorted_rows(
        find_top_k_candidates(cast(spark, rows, VOTE), 2), "person", "votes"
    )
    assert (
        set(sorted(vote_counts.items(), key=lambda pair: (-pair[1], pair[0]))[:2])
        <= set(actual)
        <= set(vote_counts.items())
    )
    assert len(actual) == 2 * 10


def test_input_is_scanned_twice_even_with_null_key_and_duplicates(spark):
    df = make_df(
        spark,
        "name string, people array<bigint>",
        [("a", [1, 2]), ("a", [1, 2]), (None, [3]), ("b", [])],
    )
    rows_read = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda people: rows_read.add(1) or people, "array<bigint>")
    candidates_df = find_top_k_candidates(
        build_votes(df, F.array(F.struct("name")), counting_udf("people"), VOTE), 1
    )
    assert collect_sorted_rows(candidates_df) == [(None, 3, 1), ("a", 1, 2)]
    assert rows_read.value == 2 * 4


def test_collect_lists_skips_count_job_when_row_count_is_given(spark):
    df = make_df(spark, "id bigint, friend bigint", [(1, 2), (1, 2), (None, 3)])
    results = []
    friends_agg = F.collect_list("friend")
    assert (
        count_jobs(
            spark,
            lambda: results.append(
                tallies.collect_lists_by_key(df, "id", friends_agg, whole=True, count=3)
            ),
        )
        == 0
    )
    assert collect_sorted_rows(results[0]) == [(None, [3]), (1, [2, 2])]
