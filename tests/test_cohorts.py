"""Check cohort reports for two small synthetic communities against hand-computed values."""

import pyarrow.parquet as pq
import pytest

from folkscope.plans import communities, members
from tests.frames import make_arrow_table, collect_sorted_rows


def make_profile(
    user_id: int,
    sex: int | None = None,
    age: int | None = None,
    city: str | None = None,
) -> dict:
    return {
        "id": user_id,
        "sex": sex,
        "bdate": age and f"1.1.{2024 - age}",
        "city": {"title": city},
    }


@pytest.fixture(scope="module")
def folder(session, tmp_path_factory):
    """Write the input tables and return their directory.

    User 1 appears twice in ``b``, so the overlap is users 1, 1, 2 and 3, with profiles taken from ``a``.
    """
    pages = [
        ("a", 0, [make_profile(1), make_profile(9), make_profile(4)]),
        (
            "a",
            0,
            [
                make_profile(1, 1, 20, "Ur"),
                make_profile(2, 1, 45, "Other"),
                make_profile(3),
            ],
        ),
        ("a", 0, None),
        ("a", 1000, [make_profile(4, 2, 30, "Ur")]),
        (
            "b",
            0,
            [
                make_profile(1, 2),
                make_profile(1, 2),
                make_profile(2, 0),
                make_profile(3, 2),
            ],
        ),
    ]
    tables = {
        "member_pages": [
            {
                "fetch_id": fetch_id,
                "group_id": group_id,
                "page_offset": offset,
                "items": items,
            }
            for fetch_id, (group_id, offset, items) in enumerate(pages)
        ],
        "run_requests": [
            (1, "a", "b", None),
            (2, "unknown", "unknown", None),
            (3, "a", None, None),
        ],
    }
    path = tmp_path_factory.mktemp("cohorts")
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), path / f"{name}.parquet")
    return str(path)


def test_sex_split_excludes_members_with_null_sex_in_first_community(spark, folder):
    assert collect_sorted_rows(communities.cohort_sex_split(spark, folder)) == [
        (1, "a", "Female", 2, 67),
        (1, "a", "Male", 1, 33),
        (1, "b", "0", 1, 25),
        (1, "b", "Male", 3, 75),
        (1, "overlap", "Female", 3, 100),
    ]


def test_age_histogram_computes_bin_range_per_cohort_and_sex(spark, folder):
    histogram_df = communities.cohort_age_histogram(spark, folder)
    assert histogram_df.count() == 5 * 25
    assert collect_sorted_rows(
        histogram_df.filter("n > 0 AND cohort != 'b'").drop("request_id")
    ) == [
        ("a", "Female", 0, 20, 21, 1),
        ("a", "Female", 24, 44, 45, 1),
        ("a", "Male", 12, pytest.approx(29.98), pytest.approx(30.02), 1),
        ("overlap", "Female", 0, 20, 21, 2),
        ("overlap", "Female", 24, 44, 45, 1),
    ]


def test_city_named_other_is_distinct_from_other_bucket(spark, folder):
    shares_df = (
        communities.cohort_city_shares(spark, folder)
        .filter("cohort != 'a'")
        .drop("request_id")
    )
    assert collect_sorted_rows(shares_df) == [
        ("b", "Other", True, 4, 100),
        ("overlap", "Other", False, 1, 25),
        ("overlap", "Other", True, 1, 25),
        ("overlap", "Ur", False, 2, 50),
    ]


def test_unknown_age_is_ranked_before_being_filtered_out(spark, folder):
    assert collect_sorted_rows(communities.overlap_top_ages(spark, folder)) == [
        (1, 20, 1, 2),
        (1, 45, 3, 1),
    ]


def test_member_moving_between_pages_is_not_counted_as_churn(spark, folder, output):
    churn_df = members.audience_churn(spark, folder, output.folder)
    assert collect_sorted_rows(churn_df) == [
        ("a", 1, 3, 4, 2, 1, 1 / 3),
        ("b", 0, 3, 3, 0, 0, 0),
    ]
    assert collect_sorted_rows(output.read("moves")) == [
        ("a", 2, "joined"),
        ("a", 3, "joined"),
        ("a", 9, "departed"),
    ]
