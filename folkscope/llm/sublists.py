"""Second-level posting lists, for datasets that need more centroids than can be broadcast.

Each list gets its own centroids. They are fitted on executors and stored in a table, so their number is unbounded.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folkscope.llm.centroids import fit_centroids, l2_normalize
from folkscope.llm.frames import materialize
from folkscope.llm.vector_scan import as_matrix

ROWS_PER_TASK_GROUP = 16_384

_CELLS_PER_STEP = 2**21
_SUBLIST_BITS = 32


@dataclass(frozen=True)
class Sublists:
    """A materialized table of each ``list`` and its ``centroids``, a float32 matrix of unit vectors."""

    table: DataFrame

    @classmethod
    def fit(cls, postings: DataFrame, size: float, sample_rows: int) -> "Sublists":
        """Fit one centroid per ``size`` postings in each list, sampling about ``sample_rows`` postings per list."""

        def fit_list(sample: pa.Table) -> pa.Table:
            points = l2_normalize(as_matrix(sample.sort_by("draw")["vector"]))
            centroids = fit_centroids(
                points, min(ceil(sample["count"][0].as_py() / size), len(points))
            )
            return pa.table(
                {"list": sample["list"][:1], "centroids": [centroids.tobytes()]}
            )

        hashed_df = postings.withColumn("draw", F.xxhash64("list", "id", "vector"))
        list_stats_df = hashed_df.groupBy("list").agg(
            F.count("*").alias("count"), F.min("draw").alias("first")
        )
        is_sampled = (F.pmod("draw", "count") < sample_rows) | (
            F.col("draw") == F.col("first")
        )
        sample_df = (
            hashed_df.join(F.broadcast(list_stats_df), "list")
            .filter(is_sampled)
            .distinct()
        )
        return cls(
            materialize(
                sample_df.groupBy("list").applyInArrow(
                    fit_list, "list long, centroids binary"
                )
            )
        )

    def route(self, rows: DataFrame, count: int) -> DataFrame:
        """Replicate each ``id, vector, list`` row to its list's ``count`` nearest sublists and materialize them."""

        def assign_sublists(chunk: pa.Table, centroids: np.ndarray) -> pa.Table:
            k = min(count, len(centroids))
            nearest = np.argpartition(
                -l2_normalize(as_matrix(chunk["vector"])) @ centroids.T, k - 1, axis=1
            )[:, :k]
            sublist_ids = chunk["list"].to_numpy()[:, None] << _SUBLIST_BITS | nearest
            replicated = chunk.drop_columns("list").take(
                np.repeat(np.arange(len(chunk)), k)
            )
            return replicated.append_column("list", pa.array(sublist_ids.ravel()))

        return materialize(self._with_centroids(rows, assign_sublists, rows.schema))

    def depths(self, pairs: DataFrame) -> DataFrame:
        """Return ``pair, depth``: how many sublists of its ``list`` a ``query`` must probe to find its ``vector``."""

        def compute_depths(chunk: pa.Table, centroids: np.ndarray) -> pa.Table:
            query_scores, vector_scores = (
                l2_normalize(as_matrix(chunk[name])) @ centroids.T
                for name in ("query", "vector")
            )
            target_scores = np.take_along_axis(
                query_scores, vector_scores.argmax(axis=1, keepdims=True), axis=1
            )
            return pa.table(
                {
                    "pair": chunk["pair"],
                    "depth": (query_scores >= target_scores).sum(axis=1),
                }
            )

        return self._with_centroids(pairs, compute_depths, "pair long, depth long")

    def _with_centroids(
        self, rows: DataFrame, func: Callable[[pa.Table, np.ndarray], pa.Table], schema
    ) -> DataFrame:
        """Apply ``func`` to each list's rows and centroids, sharding large lists and replicating their centroids."""

        def apply_in_chunks(group: pa.Table, centroid_table: pa.Table) -> pa.Table:
            centroids = np.frombuffer(
                centroid_table["centroids"][0].as_py(), np.float32
            ).reshape(-1, len(group["vector"][0]))
            chunk_size = ceil(_CELLS_PER_STEP / len(centroids))
            return pa.concat_tables(
                func(group[start : start + chunk_size], centroids)
                for start in range(0, len(group), chunk_size)
            )

        # Safe to broadcast: there is one row per first-level list, and their number is bounded.
        shard_counts_df = F.broadcast(
            rows.groupBy("list").agg(
                F.ceil(F.count("*") / ROWS_PER_TASK_GROUP).alias("shards")
            )
        )
        shard = F.pmod(F.xxhash64(*rows.columns), "shards").alias("shard")
        sharded_df = rows.join(shard_counts_df, "list").select(*rows.columns, shard)
        shard_keys_df = sharded_df.select("list", "shard").distinct()
        shard_centroids_df = shard_keys_df.join(self.table, "list").toDF(
            "of_list", "of_shard", "centroids"
        )
        cogrouped = sharded_df.groupBy("list", "shard").cogroup(
            shard_centroids_df.groupBy("of_list", "of_shard")
        )
        return cogrouped.applyInArrow(
            lambda group, centroid_table: apply_in_chunks(
                group.drop_columns("shard"), centroid_table
            ),
            schema,
        )
