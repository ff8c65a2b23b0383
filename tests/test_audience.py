from datetime import date

import pytest
from pyspark.sql import functions as F

from folkscope.operators import audience, overlap
from folkscope.plans import communities, members
from tests.frames import make_df, collect_sorted_rows

GROUP_KEYS = ["cohort"]


def make_city_counts_df(spark, counts: dict[str, int]):
    return make_df(
        spark,
        "cohort int, city_name string, n bigint",
        [(1, *count) for count in counts.items()],
    )


@pytest.mark.parametrize(
    "blank, places",
    [(9, dict(zip("ABCDE", range(2, 7)))), (1, dict(zip("ABCDEF", range(1, 7))))],
)
def test_unknown_city_is_ranked_before_being_filtered_out(spark, blank, places):
    counts_df = make_city_counts_df(
        spark, {"": blank, "A": 7, "B": 6, "C": 5, "D": 4, "E": 3, "F": 2}
    )
    assert (
        dict(
            collect_sorted_rows(
                audience.top_values(counts_df, GROUP_KEYS, "city_name"),
                "city_name",
                "place",
            )
        )
        == places
    )


def test_other_bucket_includes_unknown_and_is_distinct_from_city_named_other(spark):
    shares_df = audience.city_shares(
        make_city_counts_df(spark, {"": 4, "Other": 3, "B": 1}), GROUP_KEYS, k=1
    )
    assert collect_sorted_rows(shares_df, "city_name", "is_other", "n", "pct") == [
        ("Other", False, 3, 38),
        ("Other", True, 5, 62),
    ]


def test_sex_share_counts_non_female_values_as_male(spark):
    members_df = make_df(spark, "cohort int, sex int", [(1, 1), (1, 0), (1, None)])
    assert collect_sorted_rows(audience.sex_share(members_df, GROUP_KEYS)) == [
        (1, 3, 1, 33.333, 2, 66.667)
    ]


def test_age_histogram_computes_bin_range_per_sex(spark):
    members_df = make_df(
        spark,
        "cohort int, sex int, age int",
        [(1, 1, 0), (1, 1, 20), (1, 1, 50), (1, 2, 30), (1, None, 9)],
    )
    histogram_df = audience.age_histogram(members_df, GROUP_KEYS)
    assert histogram_df.count() == 50
    assert collect_sorted_rows(
        histogram_df.filter("n > 0"), "sex_label", "bin", "lo", "hi"
    ) == [
        ("Female", 0, 0, 2),
        ("Female", 10, 20, 22),
        ("Female", 24, 48, 50),
        ("Male", 12, 29.98, 30.02),
    ]


def test_project_columns_selects_by_name_or_drops_by_regex(spark):
    df = make_df(spark, "id int, sex int, sex_y int", [])
    assert audience.project_columns(df, drop_regex="_y$").columns == ["id", "sex"]
    assert audience.project_columns(df, keep=["sex_y", "id"]).columns == ["sex_y", "id"]


def test_member_segment_applies_filter_parameters(spark, made_up_tables, output):
    members.member_segment(
        spark,
        made_up_tables,
        output.folder,
        sex=2,
        known_city=False,
        keep=["id", "age"],
    )
    expected_df = members.member_enrich(spark, made_up_tables).filter(
        "sex_label = 'Male' AND age <> 0"
    )
    assert collect_sorted_rows(output.read("segment")) == collect_sorted_rows(
        expected_df, "id", "age"
    )


def test_pairs_are_ordered_smaller_community_first(spark):
    pairs_df = make_df(
        spark,
        "group_a string, group_b string",
        [("giant", "club"), ("club", "giant"), ("giant", "big")],
    )
    sizes_df = make_df(
        spark,
        "group_id string, load bigint",
        [("giant", 10**9), ("big", 10**6), ("club", 5)],
    )
    ordered_df = overlap.order_pairs_by_size(pairs_df, sizes_df)
    assert collect_sorted_rows(ordered_df, "group_id", "larger") == [
        ("big", "giant"),
        ("club", "giant"),
        ("club", "giant"),
    ]


def test_chart_tables_match_reports_computed_from_cohort_members(
    spark, made_up_tables, output
):
    as_of = date(2030, 1, 1)
    communities.audience_report(spark, made_up_tables, output.folder, as_of)

    requests_df = communities.load_requested_overlaps(spark, made_up_tables).requests
    members_df = members.load_members(spark, made_up_tables)
    a_df, b_df = (
        requests_df.join(members_df, F.col(group_col) == F.col("group_id"))
        for group_col in overlap.PAIR_KEYS
    )
    overlap_df = a_df.join(b_df.select("request_id", "id"), ["request_id", "id"])
    cohorts_df = overlap_df.withColumn("cohort", F.lit("overlap"))
    for name, side_df in (("a", a_df), ("b", b_df)):
        cohorts_df = cohorts_df.unionByName(side_df.withColumn("cohort", F.lit(name)))

    for name, report in (
        ("sex_split", audience.sex_distribution),
        ("age_histogram", audience.age_histogram),
        ("city_shares", audience.city_shares),
    ):
        assert collect_sorted_rows(output.read(name)) == collect_sorted_rows(
            report(
                audience.add_demographics(cohorts_df, as_of), ["request_id", "cohort"]
            )
        )
