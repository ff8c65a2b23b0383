import numpy as np
import pandas as pd
import pytest

from folkscope.operators import statistics
from folkscope.operators.sentiment import CLASSES
from folkscope.plans import review_feed
from tests.frames import make_df, collect_sorted_rows

XYZ_SCHEMA = "x double, y double, z double"


def test_describe_interpolates_quartiles_and_returns_null_for_too_few_values(spark):
    df = make_df(
        spark,
        XYZ_SCHEMA,
        [(1, 5, None), (2, None, None), (3, None, None), (10, None, None)],
    )
    assert collect_sorted_rows(statistics.describe(df, ["x", "y", "z"])) == [
        ("x", 4, 4, pytest.approx(4.0824829), 1, 1.75, 2.5, 4.75, 10),
        ("y", 1, 5, None, 5, 5, 5, 5, 5),
        ("z", 0, *[None] * 7),
    ]


def test_describe_matches_pandas_across_many_partitions(spark, as_if_large):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {"x": 1e9 + rng.normal(size=1_002), "y": rng.integers(3, size=1_002), "z": 0.1}
    )
    summary_df = statistics.describe(spark.createDataFrame(pdf), ["x", "y", "z"])
    for field, *actual in summary_df.collect():
        assert actual == pytest.approx(list(pdf[field].describe()), rel=1e-12, abs=1e-7)


def test_correlation_is_pairwise_and_null_for_constant_column(spark):
    df = make_df(
        spark,
        XYZ_SCHEMA,
        [(1, 6, 0.1), (2, 4, 0.1), (3, 2, 0.1), (4, None, 0.1), (None, None, 7)],
    )
    matrix = {
        a + b: (n, r)
        for a, b, n, r in statistics.compute_correlations(df, ["x", "y", "z"]).collect()
    }
    upper_triangle = {
        "xx": (4, 1),
        "xy": (3, -1),
        "xz": (4, None),
        "yy": (3, 1),
        "yz": (3, None),
        "zz": (5, 1),
    }
    assert matrix == upper_triangle | {
        pair[::-1]: cell for pair, cell in upper_triangle.items()
    }


def test_regression_matches_numpy(spark, tables):
    complete_pdf = review_feed.review_sentiment(spark, tables).dropna().toPandas()
    design_matrix = np.column_stack(
        [np.ones(len(complete_pdf)), complete_pdf[list(CLASSES)]]
    )
    marks = complete_pdf["mark"].to_numpy(float)
    coefficients, (squared_error,), *_ = np.linalg.lstsq(design_matrix, marks)
    expected = (
        len(complete_pdf),
        *coefficients,
        1 - squared_error / marks.var() / len(marks),
    )
    assert collect_sorted_rows(review_feed.mark_regression(spark, tables)) == [
        pytest.approx(expected, rel=1e-9)
    ]


@pytest.mark.parametrize(
    "rows, fit",
    [
        (
            [(0.1, 0.9, 1), (0.3, 0.7, 0), (0.6, 0.4, 5), (0.7, 0.3, 1)],
            (4, None, None, None, None),
        ),
        ([(0.1, 1, 1), (0.1, 2, 0), (0.1, 4, 5)], (3, None, None, None, None)),
        ([(0, 0, 2), (1, 0, 2), (0, 1, 2), (1, None, 9)], (3, 2, 0, 0, None)),
        ([], (0, None, None, None, None)),
    ],
    ids=["collinear", "constant feature", "constant target", "empty"],
)
def test_regression_handles_degenerate_inputs(spark, rows, fit):
    assert collect_sorted_rows(
        statistics.fit_least_squares(make_df(spark, XYZ_SCHEMA, rows), "z", ["x", "y"])
    ) == [fit]


def test_approximate_quartiles_are_within_rank_error_bound(spark, large_tables):
    scores_pdf = (
        review_feed.review_sentiment(spark, large_tables)
        .dropna(subset=["result"])
        .toPandas()
    )
    groups = {None: scores_pdf, **dict(list(scores_pdf.groupby("film_id")))}
    estimates = review_feed.sentiment_quartiles_approx(spark, large_tables).collect()
    assert len(estimates) == 3 * len(groups)
    for film_id, field, n, *quartiles in estimates:
        sorted_values = np.sort(groups[film_id][field])
        assert n == len(sorted_values)
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert (
                np.abs(
                    np.flatnonzero(sorted_values == estimate) + 1 - quantile * n
                ).min()
                <= 0.005 * n + 1
            )
