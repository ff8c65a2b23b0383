"""Data skipping with key range predicates.

A join or a Bloom filter drops rows only after they are read. Range predicates are pushed down to the scan, which uses
statistics to skip whole row groups and pages, to the extent that the table is sorted by the key. Logs usually are.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folkscope.operators.sizes import has_small_inputs

MAX_RANGES = 32
# Keys are aggregated into at most 2**_CELL_BITS equal-width buckets, and only those are collected to the driver.
_CELL_BITS = 12


def filter_by_key_ranges(
    df: DataFrame, keys: DataFrame, key_col: str, max_ranges: int = MAX_RANGES
) -> DataFrame:
    """Filter ``df`` on the integer ``key_col`` to at most ``max_ranges`` ranges that cover all ``keys``.

    The widest gaps between keys are excluded, but rows in other gaps remain. ``keys`` is read twice, so it should be
    stored or staged. A small table is returned unfiltered.
    """
    if has_small_inputs(df):
        return df
    ranges = compute_covering_ranges(keys, key_col, max_ranges)
    return df.filter(
        reduce(
            or_, (F.col(key_col).between(*bounds) for bounds in ranges), F.lit(False)
        )
    )


def compute_covering_ranges(
    keys: DataFrame, key_col: str, max_ranges: int = MAX_RANGES
) -> list[tuple[int, int]]:
    """Return up to ``max_ranges`` sorted, inclusive ranges that cover every non-null value of ``key_col``."""
    non_null_keys = keys.select(F.col(key_col).cast("long").alias("key")).dropna()
    bound_aggs = (F.min("key"), F.max("key"))
    min_key, max_key = non_null_keys.agg(*bound_aggs).first()
    if min_key is None:
        return []
    bucket = F.shiftright(
        "key", max((max_key - min_key).bit_length() - _CELL_BITS + 1, 0)
    )
    buckets = sorted(
        (lower, upper)
        for _, lower, upper in non_null_keys.groupBy(bucket).agg(*bound_aggs).collect()
    )
    gaps_widest_first = sorted(
        range(1, len(buckets)), key=lambda i: buckets[i - 1][1] - buckets[i][0]
    )
    split_indices = sorted(gaps_widest_first[: max_ranges - 1])
    return [
        (buckets[start][0], buckets[stop - 1][1])
        for start, stop in zip([0, *split_indices], [*split_indices, len(buckets)])
    ]
