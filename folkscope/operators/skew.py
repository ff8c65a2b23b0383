"""Salted joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folkscope.operators.sizes import (
    prevent_broadcast,
    has_small_inputs,
    is_small_table,
)

ROWS_PER_SHARD = 20_000
# In a many-to-many join, each task outputs the cross product of two shards, so shards must be smaller.
ROWS_PER_GRID_SHARD = 1_000
MAX_HOT_KEYS = 10_000
# Using more shards than a stage has tasks would only increase replication.
MAX_SHARDS = 100_000
SALT_COLUMN = "_salt"


def compute_key_loads(
    rows: DataFrame, keys: Sequence[str], weight: Column | int = 1
) -> DataFrame:
    """Return ``keys`` and ``load``, the sum of ``weight`` per key (the row count by default)."""
    return rows.groupBy(*keys).agg(F.sum(F.lit(weight)).alias("load"))


class HotKeys:
    """Detects and salts hot keys, whose load exceeds the shard size. Detection is lazy and cached.

    Each hot key gets a shard count proportional to its load. Other keys get one shard and are never replicated.
    Methods expect ``keys`` to be the column names in the DataFrame passed to them.

    At most ``MAX_HOT_KEYS`` are tracked, which bounds the broadcast size, and detection is skipped for small inputs.
    The hot key list only affects partitioning: unlisted keys are joined without being split.
    """

    def __init__(self, loads: DataFrame, rows_per_shard: int | None = None):
        self._all_loads = loads
        self._rows_per_shard = rows_per_shard or ROWS_PER_SHARD

    @classmethod
    def for_grid(cls, loads: DataFrame) -> "HotKeys":
        """Create an instance with the shard size used for either side of :meth:`grid_join`."""
        return cls(loads, ROWS_PER_GRID_SHARD)

    @cached_property
    def loads(self) -> DataFrame | None:
        """The hot keys and their ``load`` with a broadcast hint, or None if there are no hot keys."""
        if has_small_inputs(self._all_loads):
            return None
        keys = self._all_loads.drop("load").columns
        hot_loads = self._all_loads.filter(F.col("load") > self._rows_per_shard).select(
            *keys, "load"
        )
        top_keys = (
            hot_loads.orderBy(F.desc("load"), *keys).limit(MAX_HOT_KEYS).toArrow()
        )
        return (
            F.broadcast(hot_loads.sparkSession.createDataFrame(top_keys))
            if top_keys.num_rows
            else None
        )

    def salts(self, salt_col: str = SALT_COLUMN) -> list[str]:
        """Return the salt column to append to the join keys, or an empty list if there are no hot keys."""
        return [] if self.loads is None else [salt_col]

    def split(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        spread_by: Sequence[str],
        salt_col: str = SALT_COLUMN,
    ) -> DataFrame:
        """Assign each row to one shard of its key by hashing ``spread_by``, so task retries are deterministic."""
        return self._salted(
            rows, keys, salt_col, F.pmod(F.xxhash64(*spread_by), self._shards())
        )

    def replicate(
        self, rows: DataFrame, keys: Sequence[str], salt_col: str = SALT_COLUMN
    ) -> DataFrame:
        """Replicate each row to every shard of its key."""
        return self._salted(
            rows, keys, salt_col, F.explode(F.sequence(F.lit(0), self._shards() - 1))
        )

    def join(
        self,
        rows: DataFrame,
        other: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        *,
        spread_by: Sequence[str],
    ) -> DataFrame:
        """Run :func:`skew_join` using these hot keys."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"A salted join cannot keep unmatched rows of its copied side: {how!r}"
            )
        if is_small_table(other):
            return rows.join(other, list(keys), how)
        replicated = prevent_broadcast(self.replicate(other, keys))
        return (
            self.split(rows, keys, spread_by)
            .join(replicated, [*keys, *self.salts()], how)
            .drop(SALT_COLUMN)
        )

    def grid_join(
        self,
        rows: DataFrame,
        other: DataFrame,
        keys: Sequence[str],
        other_hot_keys: "HotKeys",
    ) -> DataFrame:
        """Run :func:`grid_join` using these hot keys for ``rows`` and ``other_hot_keys`` for ``other``."""
        if is_small_table(other):
            return rows.join(other, list(keys))
        left = other_hot_keys.replicate(
            self.split(rows, keys, rows.columns, "_row"), keys, "_column"
        )
        right = self.replicate(
            other_hot_keys.split(other, keys, other.columns, "_column"), keys, "_row"
        )
        salt_cols = [*self.salts("_row"), *other_hot_keys.salts("_column")]
        return left.join(prevent_broadcast(right), [*keys, *salt_cols]).drop(*salt_cols)

    def _shards(self) -> Column:
        return F.least(
            F.ceil(F.coalesce("_load", F.lit(1)) / self._rows_per_shard),
            F.lit(MAX_SHARDS),
        )

    def _salted(
        self, rows: DataFrame, keys: Sequence[str], salt_col: str, shard_id: Column
    ) -> DataFrame:
        if not self.salts():
            return rows
        hot_loads = self.loads.toDF(*(f"_hot_{key}" for key in keys), "_load")
        join_condition = [F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in keys]
        return (
            rows.join(hot_loads, join_condition, "left")
            .withColumn(salt_col, shard_id)
            .drop(*hot_loads.columns)
        )


def skew_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    loads: DataFrame | None = None,
) -> DataFrame:
    """Compute ``rows.join(other, keys, how)`` where only ``rows`` may have hot keys, including null.

    If ``other`` is a stored table that Spark will broadcast, ``rows`` is not shuffled and a plain join is used.
    Otherwise the keys are counted and hot keys are salted by hashing the ``spread_by`` columns, which should vary
    within a key. Pass ``loads`` to skip that scan of ``rows`` when a cheaper table identifies the hot keys.
    Inaccurate loads affect partition balance, never correctness.
    """
    hot_keys = HotKeys(
        compute_key_loads(rows, keys) if loads is None else loads.select(*keys, "load")
    )
    return hot_keys.join(rows, other, keys, how, spread_by=spread_by)


def grid_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    loads: DataFrame | None = None,
) -> DataFrame:
    """Run an inner :func:`skew_join` in which keys may be hot on either or both sides.

    Each side is split on its own hot keys and replicated for those of the other side, distributing each key
    over a grid of tasks. With accurate ``loads``, replication is small relative to the join output.
    """
    left_hot_keys = HotKeys.for_grid(
        compute_key_loads(rows, keys) if loads is None else loads.select(*keys, "load")
    )
    return left_hot_keys.grid_join(
        rows, other, keys, HotKeys.for_grid(compute_key_loads(other, keys))
    )


def with_group_size(
    rows: DataFrame, keys: Sequence[str], output_col: str, spread_by: Sequence[str]
) -> DataFrame:
    """Add the row count per ``keys`` as ``output_col``, without shuffling an entire group to one task."""
    return skew_join(
        rows,
        compute_key_loads(rows, keys).withColumnRenamed("load", output_col),
        keys,
        spread_by=spread_by,
    )


def with_group_total(
    rows: DataFrame, keys: Sequence[str], column: str, spread_by: Sequence[str]
) -> DataFrame:
    """Like :func:`with_group_size`, but add the group's sum of ``column`` as ``total_{column}``."""
    return skew_join(
        rows,
        rows.groupBy(*keys).agg(F.sum(column).alias(f"total_{column}")),
        keys,
        spread_by=spread_by,
    )
