"""Scalable descriptive statistics for numeric columns. Results are exact unless marked as approximate."""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folkscope.operators.ranking import with_running_total

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
# A feature is collinear if the other features leave less than this fraction of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-12


def _cast_to_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to double and append an all-null row.

    Aggregates ignore the extra row, but it ensures that every column is reported even for empty input.
    """
    doubles = df.select(*(F.col(name).cast("double") for name in columns))
    return doubles.unionByName(
        df.sparkSession.range(0, 1, 1, 1).select(), allowMissingColumns=True
    )


def _is_non_constant(column: Column | str) -> Column:
    return F.min(column) < F.max(column)


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``field, n, mean, std, lowest, q25, q50, q75, highest`` over each column's non-null values.

    Quartiles are exact and linearly interpolated. Counting and ranking are distributed, and only the two
    values adjacent to each quartile are selected, so no task holds an entire column.
    """
    values = _cast_to_doubles(df, columns).unpivot([], list(columns), "field", "value")
    value_counts = values.groupBy("field", "value").agg(F.count("value").alias("rows"))
    ranked = with_running_total(value_counts, ["field"], ["value"], "rows")
    value, frequency = F.col("value"), F.col("rows")

    def value_at_rank(rank: Column) -> Column:
        return F.max(
            F.when(
                rank.between(F.col("before"), F.col("before") + frequency - 1), value
            )
        )

    def quantile(fraction: float) -> Column:
        position = (F.col("total") - 1) * fraction
        lower = value_at_rank(F.floor(position))
        upper = value_at_rank(F.ceil(position))
        return lower + (upper - lower) * F.max(position % 1)

    # One row per column, so the broadcast size is bounded.
    means = ranked.groupBy("field").agg(
        F.try_divide(F.sum(value * frequency), F.sum(frequency)).alias("mean")
    )
    sum_of_squares = F.sum((value - F.col("mean")) ** 2 * frequency)
    n = F.sum(frequency)
    return (
        ranked.join(F.broadcast(means), "field")
        .groupBy("field")
        .agg(
            n.alias("n"),
            F.first("mean").alias("mean"),
            F.sqrt(F.try_divide(sum_of_squares, n - 1)).alias("std"),
            F.min(value).alias("lowest"),
            *(quantile(fraction).alias(name) for name, fraction in QUARTILES.items()),
            F.max(value).alias("highest"),
        )
    )


def approximate_quartiles(
    df: DataFrame, group_col: str, columns: Sequence[str], accuracy: int = 1_000
) -> DataFrame:
    """Return ``group_col, field, n, q25, q50, q75`` per group, with a relative rank error within ``1 / accuracy``.

    Overall statistics are reported with a null ``group_col``.
    """
    sketches = (
        F.struct(
            F.lit(name).alias("field"),
            F.count(name).alias("n"),
            F.percentile_approx(name, list(QUARTILES.values()), accuracy).alias(
                "quartiles"
            ),
        )
        for name in columns
    )
    field_stats = (
        df.rollup(group_col)
        .agg(F.array(*sketches).alias("fields"))
        .select(group_col, F.inline("fields"))
    )
    quartiles = (
        F.col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    )
    return field_stats.filter(F.col("n") > 0).select(
        group_col, "field", "n", *quartiles
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the Pearson correlation matrix as ``col_a, col_b, n, r``.

    Each pair uses the rows where both values are non-null. ``r`` is null if either column is constant.
    """
    pairs = (
        F.struct(
            F.lit(a).alias("a"),
            F.lit(b).alias("b"),
            F.col(a).alias("x"),
            F.col(b).alias("y"),
        )
        for a, b in combinations_with_replacement(columns, 2)
    )
    x = F.when(F.col("y").isNotNull(), F.col("x"))
    y = F.when(F.col("x").isNotNull(), F.col("y"))
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    clamped_r = (
        F.when((F.col("a") == F.col("b")) | (r > 1), 1.0)
        .when(r < -1, -1.0)
        .otherwise(r)
    )
    upper_triangle = (
        _cast_to_doubles(df, columns)
        .select(F.inline(F.array(*pairs)))
        .groupBy("a", "b")
        .agg(
            F.count(x).alias("n"),
            F.when(_is_non_constant(x) & _is_non_constant(y), clamped_r).alias("r"),
        )
    )
    col_b = F.when(F.col("col_a") == F.col("a"), F.col("b")).otherwise(F.col("a"))
    full_matrix = upper_triangle.withColumn(
        "col_a", F.explode(F.array_distinct(F.array("a", "b")))
    )
    return full_matrix.select("col_a", col_b.alias("col_b"), "n", "r")


def fit_least_squares(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Fit an ordinary least squares model and return one row with ``n``, ``intercept``, ``b_{feature}`` and ``r2``.

    All but ``n`` are null if there is no unique solution. The covariance matrix is aggregated into a single row
    in one pass, then solved by Gauss-Jordan elimination.
    """
    columns = [*features, target]
    target_idx = len(features)
    cell_indices = list(product(range(len(columns)), repeat=2))

    def cell(row: int, column: int) -> Column:
        return F.col(f"cell_{row}_{column}")

    system = df.dropna(subset=columns).agg(
        F.count("*").alias("n"),
        *(F.avg(name).alias(f"mean_{i}") for i, name in enumerate(columns)),
        *(
            F.when(_is_non_constant(name), F.covar_pop(name, name)).alias(
                f"variance_{i}"
            )
            for i, name in enumerate(columns)
        ),
        *(
            F.covar_pop(columns[min(i, j)], columns[max(i, j)]).alias(f"cell_{i}_{j}")
            for i, j in cell_indices
        ),
    )
    for p in range(target_idx):
        pivot = F.when(
            cell(p, p) > COLLINEARITY_TOLERANCE * F.col(f"variance_{p}"), cell(p, p)
        )
        pivot_row = [cell(p, j) / pivot for j in range(len(columns))]
        system = system.withColumns(
            {
                f"cell_{i}_{j}": (
                    pivot_row[j] if i == p else cell(i, j) - cell(i, p) * pivot_row[j]
                )
                for i, j in cell_indices
            }
        )
    intercept = F.col(f"mean_{target_idx}") - sum(
        cell(i, target_idx) * F.col(f"mean_{i}") for i in range(target_idx)
    )
    return system.select(
        "n",
        intercept.alias("intercept"),
        *(cell(i, target_idx).alias(f"b_{name}") for i, name in enumerate(features)),
        (
            1 - F.try_divide(cell(target_idx, target_idx), f"variance_{target_idx}")
        ).alias("r2"),
    )
