import pytest
from pyspark.sql import functions as F

from folkscope.operators import sizes, skew
from folkscope.operators.ranking import latest, with_running_total, top_k_per_group
from folkscope.workspace import stage
from tests.frames import (
    make_df,
    largest_partition_share,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture
def lopsided(spark):
    """Return 1,200 skewed rows: half have key 0, a quarter have a null key, and the rest have unique keys."""
    keys = [0] * 600 + [None] * 300 + list(range(1, 301))
    return make_df(
        spark, "key int, serial int", [(key, serial) for serial, key in enumerate(keys)]
    )


@pytest.fixture
def names(spark):
    return make_df(
        spark,
        "key int, name string",
        [(key, f"#{key}") for key in [None, *range(0, 400, 2)]],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_and_balances_partitions(
    as_if_large, lopsided, names, how
):
    salted_df = skew.skew_join(lopsided, names, ["key"], how, spread_by=["serial"])
    unsalted_df = lopsided.join(names, "key", how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(unsalted_df)
    assert (
        largest_partition_share(salted_df) < 0.45 < largest_partition_share(unsalted_df)
    )


def test_hot_keys_beyond_max_hot_keys_are_still_joined(
    as_if_large, monkeypatch, lopsided, names
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    assert skew.HotKeys(skew.compute_key_loads(lopsided, ["key"])).loads.count() == 1
    salted_df = skew.skew_join(lopsided, names, ["key"], "left", spread_by=["serial"])
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        lopsided.join(names, "key", "left")
    )


def test_inaccurate_key_loads_do_not_drop_rows(spark, as_if_large, lopsided, names):
    loads_df = make_df(spark, "key int, load bigint", [(2, 1_000), (999, 1_000)])
    salted_df = skew.skew_join(
        lopsided, names, ["key"], spread_by=["serial"], loads=loads_df
    )
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        lopsided.join(names, "key")
    )


def test_skew_join_rejects_outer_join_on_replicated_side(lopsided, names):
    with pytest.raises(ValueError, match="full"):
        skew.skew_join(lopsided, names, ["key"], "full", spread_by=["serial"])


def test_grid_join_balances_key_skewed_on_both_sides(spark, as_if_large, lopsided):
    right_df = make_df(
        spark,
        "key int, tag int",
        [(0, tag) for tag in range(20)] + [(5, tag) for tag in range(30)],
    )
    joined_df = skew.grid_join(lopsided, right_df, ["key"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        lopsided.join(right_df, "key")
    )
    assert largest_partition_share(joined_df) < 0.4


def test_broadcast_depends_on_measured_input_size(spark, configure, lopsided):
    lookup_df = stage(spark.range(50_000).select(F.col("id").cast("int").alias("key")))

    def uses_sort_merge_join() -> bool:
        return "SortMergeJoin" in get_physical_plan(
            skew.skew_join(lopsided, lookup_df, ["key"], "left", spread_by=["serial"])
        )

    assert not uses_sort_merge_join()
    configure(
        "spark.sql.autoBroadcastJoinThreshold", sizes.get_input_bytes(lookup_df) - 1
    )
    assert uses_sort_merge_join()


def test_exploded_small_table_is_not_broadcast(spark):
    exploded_df = stage(spark.range(1_000)).select(
        F.explode(F.sequence("id", F.col("id") + 400_000)).alias("key")
    )
    left_df = spark.range(10**10).withColumn("key", F.col("id"))
    loads_df = make_df(spark, "key bigint, load bigint", [])
    assert "Broadcast" not in get_physical_plan(
        skew.skew_join(left_df, exploded_df, ["key"], spread_by=["id"], loads=loads_df)
    )
    assert "Broadcast" not in get_physical_plan(
        skew.grid_join(left_df, exploded_df, ["key"], loads_df)
    )


def test_latest_preserves_nulls_in_newest_row(spark):
    df = make_df(
        spark,
        "key int, version int, value string",
        [(1, 2, None), (1, 1, "old"), (1, 2, None)],
    )
    assert collect_sorted_rows(latest(df, ["key"], "version")) == [(1, 2, None)]


def test_top_k_applies_partial_limit_before_shuffle(lopsided):
    top_k_df = top_k_per_group(lopsided, ["key"], [F.desc("serial")], 2)
    assert "row_number(), 2, Partial" in get_physical_plan(top_k_df)
    assert collect_sorted_rows(top_k_df.filter("key = 0")) == [(0, 598, 2), (0, 599, 1)]


def test_running_total_accumulates_across_partitions(as_if_large, lopsided):
    hot_key_df = lopsided.filter("key = 0").withColumn("weight", F.col("serial"))
    totals_df = with_running_total(hot_key_df, ["key"], ["serial"], "weight")
    assert collect_sorted_rows(totals_df, "serial", "before", "total") == [
        (n, sum(range(n)), sum(range(600))) for n in range(600)
    ]
