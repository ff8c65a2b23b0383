"""Merge-on-read upserts for plain Parquet, which does not support in-place updates."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folkscope.sources import versions
from folkscope.workspace import folder_bytes, read_parquet_dirs

Reducer = Callable[[DataFrame], DataFrame]

SNAPSHOT, DELTA = "snapshot", "delta"
# Approximate overhead of opening one more version, expressed as bytes read.
VERSION_BYTES = 2**16


def make_sum_reducer(keys: Sequence[str], keep_zeros: bool = False) -> Reducer:
    """Return a reducer that sums non-key columns by key, dropping all-zero rows unless ``keep_zeros`` is set."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        measure_cols = df.drop(*keys).columns
        totals_df = df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in measure_cols)
        )
        return (
            totals_df
            if keep_zeros
            else totals_df.filter(
                reduce(or_, (F.col(name) != 0 for name in measure_cols))
            )
        )

    return sum_by_key


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table stored as a snapshot plus subsequent deltas, which ``fold`` reduces to the current rows.

    Each merge commits a new version (see :mod:`folkscope.sources.versions`), so an interrupted run leaves the table
    unchanged. A merge writes only a delta until the deltas cost as much to read as the snapshot, at which point they
    are compacted into a new one. The amortized rewrite cost therefore stays within that of the deltas, regardless of
    table size. A table smaller than ``VERSION_BYTES`` is always a single snapshot, readable by any Parquet reader.
    """

    spark: SparkSession
    path: str
    schema: str
    fold: Reducer

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to the keys in ``matching`` before they are reduced."""
        live_versions = self._live()
        df = read_parquet_dirs(self.spark, self.schema, live_versions)
        if matching is not None:
            df = df.join(matching.distinct(), matching.columns, "left_semi")
        return self.fold(df) if len(live_versions) > 1 else df

    def merge(
        self, changes_df: DataFrame, batch_key: str | None = None, afresh: bool = False
    ) -> None:
        """Merge changes, overwriting the table if ``afresh``. No-op if the last merge had the same ``batch_key``."""
        if (
            self._sizes
            and versions.parse_version_labels(max(self._sizes))[-1] == batch_key
        ):
            return
        if afresh or sum(self._sizes.values()) <= VERSION_BYTES:
            self._write(
                SNAPSHOT, batch_key, changes_df, [] if afresh else list(self._sizes)
            )
            return
        self._write(DELTA, batch_key, changes_df, [])
        snapshot_size, *delta_sizes = self._sizes.values()
        if sum(delta_sizes) + VERSION_BYTES * len(delta_sizes) >= snapshot_size:
            self._write(SNAPSHOT, batch_key, changes_df.limit(0), list(self._sizes))

    def _write(
        self,
        kind: str,
        batch_key: str | None,
        changes_df: DataFrame,
        base_versions: list[str],
    ) -> None:
        existing_df = read_parquet_dirs(self.spark, self.schema, base_versions)
        version_path = versions.next_version_path_after(
            self.path, list(self._sizes), kind, batch_key or "batch"
        )
        versions.create_writer(
            self.fold(existing_df.unionByName(changes_df)).to(existing_df.schema)
        ).parquet(version_path)
        if kind == SNAPSHOT:
            self._sizes.clear()
        self._sizes[version_path] = folder_bytes(self.spark, version_path)

    @cached_property
    def _sizes(self) -> dict[str, int]:
        """Size in bytes of each live version. Listed once and then updated in memory, as there is a single writer."""
        return {
            version_path: folder_bytes(self.spark, version_path)
            for version_path in self._live()
        }

    def _live(self) -> list[str]:
        """Return the paths of the latest snapshot and all subsequent deltas."""
        version_paths = versions.list_committed_versions(self.spark, self.path)
        snapshot_indices = [
            index
            for index, path in enumerate(version_paths)
            if SNAPSHOT in versions.parse_version_labels(path)
        ]
        return version_paths[max(snapshot_indices, default=0) :]
