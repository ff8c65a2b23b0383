import pytest
from pyspark.sql import functions as F

from folkscope.operators.bloom import bloom_filter_rows
from tests.frames import make_df, collect_sorted_rows


@pytest.mark.parametrize(
    "max_bytes, strangers", [(2**20, (0, 0.01)), (2**12, (0.2, 0.7))]
)
def test_no_false_negatives_and_low_false_positive_rate_unless_saturated(
    spark, as_if_large, max_bytes, strangers
):
    filtered_df = bloom_filter_rows(
        spark.range(200_000), spark.range(0, 200_000, 10), max_bytes
    )
    true_positives, false_positives = filtered_df.agg(
        F.count_if(F.col("id") % 10 == 0), F.count_if(F.col("id") % 10 > 0)
    ).first()
    assert (
        true_positives == 20_000
        and strangers[0] < false_positives / 180_000 < strangers[1]
    )


def test_handles_composite_keys_mixed_integer_types_and_empty_key_set(
    spark, as_if_large
):
    df = make_df(
        spark,
        "n int, name string, s string",
        [(1, "a", "x"), (1, "a", "y"), (1, "b", ""), (None, "a", "")],
    )
    keys_df = make_df(spark, "name string, n bigint", [("a", 1), ("a", 1), ("c", 2)])
    assert collect_sorted_rows(bloom_filter_rows(df, keys_df)) == [
        (1, "a", "x"),
        (1, "a", "y"),
    ]
    assert collect_sorted_rows(bloom_filter_rows(df, keys_df.limit(0))) == []
