"""Exact cosine similarity search over the posting lists that each query probes."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from folkscope.llm import arrays
from folkscope.llm.frames import materialize
from folkscope.session import ship_package

# Approximate tile size: how many of a list's vectors and queries a task compares at a time.
VECTORS_PER_TILE = 2_048
QUERIES_PER_TILE = 512

_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_ROUNDING_TOLERANCE = 1e-12
_CELLS_PER_STEP = 2**21


def filter_valid_vectors(
    rows: DataFrame, id_column: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Return ``id, vector`` for rows with a non-null id and a non-zero vector with no null or non-finite values."""
    is_finite = F.forall("vector", lambda x: F.abs(x.cast("double")) < float("inf"))
    projected = rows.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector).alias("vector")
    )
    return projected.filter(
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors into a float64 matrix, scaling each by a power of two so squares cannot overflow."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = vectors.flatten().cast(pa.float64()).to_numpy().reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def drop_excess_duplicates(rows: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Drop duplicate vectors that cannot be in any query's top ``k`` from ``rows``, a subset of ``vectors``.

    Duplicates have equal scores and the smaller id wins ties, so only a vector's first ``k`` ids are needed, plus one
    in case the query is among them. Queries near a heavily duplicated vector then cost no more than any others, and
    results are unchanged.
    """
    id_rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    cutoff_rows = (
        vectors.withColumn("place", id_rank)
        .filter(F.col("place") == k + 1)
        .select("vector", "id")
        .distinct()
    )
    cutoffs = materialize(cutoff_rows.toDF("copied", "last_id"))
    if cutoffs.isEmpty():
        return rows
    return rows.join(
        cutoffs,
        (F.col("vector") == F.col("copied")) & (F.col("id") > F.col("last_id")),
        "left_anti",
    )


def scan_lists(probes: DataFrame, postings: DataFrame, k: int) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's ``k`` nearest neighbours in the lists it probes.

    Both inputs have the columns ``list, id, vector``. Long or frequently probed lists are partitioned into a grid
    of tiles, so a task never loads or compares more than one tile at a time.
    """
    shards = postings.groupBy("list").agg(
        F.ceil(F.count("*") / VECTORS_PER_TILE).alias("shards")
    )
    blocks = probes.groupBy("list").agg(
        F.ceil(F.count("*") / QUERIES_PER_TILE).alias("blocks")
    )
    grids = materialize(shards.join(blocks, "list"))
    return _scan_tiles(probes.join(grids, "list"), postings.join(grids, "list"), k)


def scan_all(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Brute-force version of :func:`scan_lists` that compares each query with every vector of the same dimension."""
    shards = ceil(vectors.count() / VECTORS_PER_TILE)
    blocks = ceil(queries.count() / QUERIES_PER_TILE)
    grid = {
        "shards": F.lit(shards or 1).cast("long"),
        "blocks": F.lit(blocks or 1).cast("long"),
    }
    grid["list"] = F.size("vector")
    return _scan_tiles(queries.withColumns(grid), vectors.withColumns(grid), k)


def rank_top_k(found: DataFrame, k: int) -> DataFrame:
    """Deduplicate the scored pairs in ``found`` and return the top ``k`` for each query."""
    deduplicated = found.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return deduplicated.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _scan_tiles(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Scan each list's tiles, hash-partitioning each side along one grid axis and replicating it along the other."""
    ship_package(queries.sparkSession)

    def group_by_tile(
        df: DataFrame, partition_axis: str, replica_axis: str
    ) -> GroupedData:
        partitioned = df.withColumn(
            partition_axis, F.pmod(F.xxhash64("id", "vector"), f"{partition_axis}s")
        )
        replicated = partitioned.withColumn(
            replica_axis, F.explode(F.sequence(F.lit(0), F.col(f"{replica_axis}s") - 1))
        )
        # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
        columns = [
            F.col(name).alias(name)
            for name in ("list", "shard", "block", "id", "vector")
        ]
        return replicated.select(*columns).groupBy("list", "shard", "block")

    tiles = group_by_tile(queries, "block", "shard").cogroup(
        group_by_tile(vectors, "shard", "block")
    )
    return rank_top_k(
        tiles.applyInArrow(
            lambda left, right: _nearest_in_tile(left, right, k), _MATCH_SCHEMA
        ),
        k,
    )


def _nearest_in_tile(query_table: pa.Table, vector_table: pa.Table, k: int) -> pa.Table:
    """Select candidates with a matrix product, then rescore each pair, as the product's rounding varies by position."""
    if not len(query_table) or not len(vector_table):
        return pa.table(
            {
                "query_id": np.zeros(0, np.int64),
                "vec_id": np.zeros(0, np.int64),
                "score": np.zeros(0),
            }
        )
    queries = as_matrix(query_table["vector"])
    vectors = as_matrix(vector_table["vector"])
    query_ids = query_table["id"].to_numpy()
    vector_ids = vector_table["id"].to_numpy()
    norm_products = np.outer(
        np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    )
    approx_scores = np.where(
        query_ids[:, None] == vector_ids, -np.inf, queries @ vectors.T / norm_products
    )
    # Keep extra candidates, because rows with the same id collapse into a single result.
    num_candidates = min(
        k + len(vector_ids) - len(np.unique(vector_ids)), len(vector_ids)
    )
    threshold = np.partition(approx_scores, -num_candidates, axis=1)[
        :, -num_candidates, None
    ]
    rows, columns = np.nonzero(approx_scores > threshold - _ROUNDING_TOLERANCE)

    chunks = np.array_split(
        np.arange(len(rows)), len(rows) * queries.shape[1] // _CELLS_PER_STEP + 1
    )
    dot_products = np.concatenate(
        [
            (queries[rows[chunk]] * vectors[columns[chunk]]).sum(axis=1)
            for chunk in chunks
        ]
    )
    scores = dot_products / norm_products[rows, columns]
    order = np.lexsort((vector_ids[columns], -scores, rows))
    best = order[arrays.concat_ranges(0, np.bincount(rows)) < num_candidates]
    return pa.table(
        {
            "query_id": query_ids[rows[best]],
            "vec_id": vector_ids[columns[best]],
            "score": scores[best],
        }
    )
