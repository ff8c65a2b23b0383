import random

import pytest

from folkscope.operators.key_ranges import (
    MAX_RANGES,
    compute_covering_ranges,
    filter_by_key_ranges,
)
from tests.frames import make_df, collect_sorted_rows


def make_keys_df(spark, values):
    return make_df(spark, "id bigint", [(value,) for value in values])


@pytest.mark.parametrize(
    "values, expected",
    [
        ([None], []),
        ([5, 5, None], [(5, 5)]),
        ([1, 2, 4, 50, 52, 900], [(1, 4), (50, 52), (900, 900)]),
        (
            [-(2**63), -1, 0, 2**63 - 1],
            [(-(2**63), -(2**63)), (-1, 0), (2**63 - 1, 2**63 - 1)],
        ),
    ],
)
def test_covering_ranges_exclude_widest_gaps(spark, values, expected):
    assert (
        compute_covering_ranges(make_keys_df(spark, values), "id", max_ranges=3)
        == expected
    )


@pytest.mark.parametrize("count", [0, 10 * MAX_RANGES])
def test_range_filter_keeps_all_matching_rows_for_scattered_keys(
    spark, as_if_large, count
):
    lookup_keys = random.Random(1).sample(range(-10_000, 10_000), count)
    retained_keys = {
        key
        for (key,) in collect_sorted_rows(
            filter_by_key_ranges(
                spark.range(-10_000, 10_000), make_keys_df(spark, lookup_keys), "id"
            )
        )
    }
    assert retained_keys >= set(lookup_keys) and len(retained_keys) <= 50 * count
