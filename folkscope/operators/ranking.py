"""Latest-row, top-k and running-total operators that scale to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folkscope.workspace import stage

SLICE_COLUMN = "_slice"


def latest(rows: DataFrame, keys: Sequence[str], version: Column | str) -> DataFrame:
    """Return the row with the highest ``version`` per key, using partial aggregation before the shuffle."""
    value_columns = [name for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(
        *(F.max_by(name, version).alias(name) for name in value_columns)
    )


def top_k_per_group(
    rows: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(F.col("place") <= k)


def with_range_slices(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition ``rows`` into slices of roughly equal size and add the partition id as ``SLICE_COLUMN``.

    A window partitioned by group and slice stays small however skewed the group's values are. Range boundaries
    are resampled on each evaluation, so stage the result before reusing it.
    """
    return rows.repartitionByRange(*order_by).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )


def with_running_total(
    rows: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    weight: str,
) -> DataFrame:
    """Add ``before``, the sum of ``weight`` over a group's preceding rows, and ``total``, the sum over the group.

    Slices are summed in parallel; only one subtotal per slice is combined across partitions.
    """
    if not group_keys:
        return with_running_total(
            rows.withColumn("_all", F.lit(0)), ["_all"], order_by, weight
        ).drop("_all")
    sliced = stage(with_range_slices(rows, [*group_keys, *order_by]))
    group_window = Window.partitionBy(*group_keys)
    offsets = (
        sliced.groupBy(*group_keys, SLICE_COLUMN)
        .agg(F.sum(weight).alias("_subtotal"))
        .select(
            *group_keys,
            SLICE_COLUMN,
            (
                F.sum("_subtotal").over(group_window.orderBy(SLICE_COLUMN))
                - F.col("_subtotal")
            ).alias("_offset"),
            F.sum("_subtotal").over(group_window).alias("total"),
        )
    )
    running_window = (
        Window.partitionBy(*group_keys, SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_sum = (
        F.col("_offset") + F.sum(weight).over(running_window) - F.col(weight)
    )
    return (
        sliced.join(offsets, [*group_keys, SLICE_COLUMN])
        .withColumn("before", preceding_sum)
        .drop(SLICE_COLUMN, "_offset")
    )
