"""Approximate nearest neighbour search by cosine similarity, using balanced posting lists (Chen et al., 2021)."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folkscope.llm.centroids import CentroidGraph, cosines_to_distances, l2_normalize
from folkscope.llm.frames import map_batches, materialize
from folkscope.llm.sublists import Sublists
from folkscope.llm.vector_scan import (
    as_matrix,
    rank_top_k,
    scan_all,
    scan_lists,
    filter_valid_vectors,
    drop_excess_duplicates,
)

_VECTORS_PER_STEP = 1_024


@dataclass(frozen=True)
class IndexSettings:
    """Parameters for building an index.

    One posting list is created per ``vectors_per_list`` vectors. At most ``max_lists`` centroids are broadcast; if more
    are needed, lists are split by a second level. Each set of centroids is fitted on at most about ``sample_rows``
    vectors. Each vector is assigned to at most ``replicas`` lists, whose centroids are within ``boundary_ratio`` times
    the distance to its nearest centroid. The number of lists probed at each level is tuned so that ``tuning_rows``
    indexed vectors reach ``target_recall`` on their ``tuning_neighbors`` true nearest neighbours at that level.
    """

    vectors_per_list: int = 64
    max_lists: int = 16_384
    sample_rows: int = 65_536
    replicas: int = 8
    boundary_ratio: float = 1.25
    target_recall: float = 0.98
    tuning_rows: int = 200
    tuning_neighbors: int = 5


@dataclass(frozen=True)
class PostingLists:
    """The materialized ``postings`` for vectors of one dimension, and the ``graph`` of their list centroids.

    A query probes those of its ``max_probes`` nearest lists that are within ``probe_ratio`` times the distance to the
    nearest one. If the lists have ``sublists``, it probes the nearest ``sublist_probes`` sublists of each instead.
    """

    postings: DataFrame
    graph: CentroidGraph
    max_probes: int = 1
    probe_ratio: float = 1.0
    sublists: Sublists | None = None
    sublist_probes: int = 1

    @classmethod
    def build(
        cls, vectors: DataFrame, num_vectors: int, settings: IndexSettings
    ) -> "PostingLists":
        """Index ``num_vectors`` vectors of the same dimension."""
        sample = _sample_vectors(vectors, num_vectors, settings.sample_rows).toArrow()
        target_lists = ceil(num_vectors / settings.vectors_per_list)
        max_lists = min(settings.max_lists, len(sample))
        graph = CentroidGraph.fit(
            l2_normalize(as_matrix(sample["vector"])), min(target_lists, max_lists)
        )
        lists = cls(
            _assign_to_lists(
                vectors,
                graph,
                CentroidGraph.assign,
                settings.replicas,
                settings.boundary_ratio,
            ),
            graph,
        )
        if target_lists > max_lists:
            sublists = Sublists.fit(
                lists.postings,
                lists.postings.count() / target_lists,
                settings.sample_rows,
            )
            lists = replace(
                lists, postings=sublists.route(lists.postings, 1), sublists=sublists
            )
        pairs = _ground_truth_pairs(
            vectors, sample[: settings.tuning_rows], settings.tuning_neighbors
        )
        return lists._tuned(pairs, settings) if len(pairs) else lists

    def probes(self, queries: DataFrame) -> DataFrame:
        """Return one row per query and probed ``list``, skipping queries of a different dimension."""
        matching_queries = queries.filter(
            F.size("vector") == self.graph.centroids.shape[1]
        )
        probes = _assign_to_lists(
            matching_queries,
            self.graph,
            CentroidGraph.probe,
            self.max_probes,
            self.probe_ratio,
        )
        return (
            self.sublists.route(probes, self.sublist_probes)
            if self.sublists
            else probes
        )

    def _tuned(self, pairs: pa.Table, settings: IndexSettings) -> "PostingLists":
        """Tune probing to the target recall, from the rank and distance of the first list with each true neighbour."""
        distances = cosines_to_distances(
            l2_normalize(as_matrix(pairs["query"])) @ self.graph.centroids.T
        )
        rows, list_ids = self.graph.assign(
            l2_normalize(as_matrix(pairs["vector"])),
            settings.replicas,
            settings.boundary_ratio,
        )
        first_hit_distance = np.full(len(pairs), np.inf)
        np.minimum.at(first_hit_distance, rows, distances[rows, list_ids])
        miss_rate = 1 - settings.target_recall
        num_probes = np.quantile(
            (distances <= first_hit_distance[:, None]).sum(axis=1),
            1 - 0.75 * miss_rate,
            method="higher",
        )
        ratio = (
            np.quantile(
                first_hit_distance / distances.min(axis=1),
                1 - 0.25 * miss_rate,
                method="higher",
            )
            * 1.001
        )
        tuned = replace(self, max_probes=int(num_probes), probe_ratio=float(ratio))
        if not self.sublists:
            return tuned

        is_probed = (
            distances[rows, list_ids]
            <= np.minimum(
                np.sort(distances)[:, num_probes - 1], ratio * distances.min(axis=1)
            )[rows]
        )
        hits = {"pair": rows[is_probed], "list": list_ids[is_probed].astype(np.int64)}
        hits = pa.table(
            hits
            | {
                column: pairs[column].take(rows[is_probed])
                for column in ("query", "vector")
            }
        )
        depths = (
            self.sublists.depths(self.postings.sparkSession.createDataFrame(hits))
            .groupBy("pair")
            .min("depth")
        )
        required_probes = np.quantile(
            [depth for _, depth in depths.collect()],
            settings.target_recall,
            method="higher",
        )
        return replace(tuned, sublist_probes=int(required_probes))


@dataclass(frozen=True)
class VectorIndex:
    """Materialized ``vectors``, and posting lists for each dimension with more vectors than fit in one list."""

    vectors: DataFrame
    by_length: dict[int, PostingLists]

    @classmethod
    def build(
        cls,
        df: DataFrame,
        settings: IndexSettings = IndexSettings(),
        *,
        id_column: str = "vec_id",
        vector: str = "embedding",
    ) -> "VectorIndex":
        """Index every valid row. Ids must be integers; other columns are ignored.

        A row is skipped if its id or vector is null, or its vector is zero or has a null or non-finite component.
        Cosine similarity is undefined across dimensions, so each dimension is indexed separately. An empty index
        returns no results.
        """
        vectors = materialize(filter_valid_vectors(df, id_column, vector))
        dim = F.size("vector")
        dim_counts = (
            vectors.groupBy(dim)
            .count()
            .filter(F.col("count") > settings.vectors_per_list)
            .collect()
        )
        return cls(
            vectors,
            {
                n: PostingLists.build(vectors.filter(dim == n), count, settings)
                for n, count in dim_counts
            },
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        id_column: str = "vec_id",
        vector: str = "embedding",
    ) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for the approximate ``k`` nearest neighbours of each query.

        Scores are exact cosine similarities in double precision, with ties broken by the smaller id. A query matches
        only vectors of its own dimension and never its own id. Invalid queries, as defined in :meth:`build`, return no
        rows. For duplicate ids on either side, the best score is kept.
        """
        valid_queries = filter_valid_vectors(queries, id_column, vector)
        scans = [
            scan_lists(
                lists.probes(valid_queries),
                drop_excess_duplicates(lists.postings, self.vectors, k),
                k,
            )
            for lists in self.by_length.values()
        ]
        if not scans:
            return scan_all(valid_queries, self.vectors, k)
        neighbors = materialize(
            reduce(lambda acc, scan: rank_top_k(acc.union(scan), k), scans)
        )
        # Fall back to a full scan if a query's probed lists hold fewer than k vectors, or its dimension has no lists.
        complete_ids = neighbors.filter(F.col("rank") == k).select(
            F.col("query_id").alias("id")
        )
        has_lists = F.size("vector").isin(list(self.by_length))
        fallback_queries = materialize(
            valid_queries.filter(has_lists)
            .join(complete_ids, "id", "left_anti")
            .union(valid_queries.filter(~has_lists))
        )
        if fallback_queries.isEmpty():
            return neighbors
        return rank_top_k(
            neighbors.union(
                scan_all(
                    fallback_queries,
                    drop_excess_duplicates(self.vectors, self.vectors, k),
                    k,
                )
            ),
            k,
        )

    def exact(
        self,
        queries: DataFrame,
        k: int,
        *,
        id_column: str = "vec_id",
        vector: str = "embedding",
    ) -> DataFrame:
        """Compute the exact result that :meth:`search` approximates, using a tiled brute-force scan per dimension."""
        return scan_all(
            filter_valid_vectors(queries, id_column, vector), self.vectors, k
        )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours present in ``retrieved``, or 1 if ``exact`` is empty."""
    hits = retrieved.select("query_id", "vec_id", F.lit(True).alias("hit"))
    total, num_hits = (
        exact.join(hits, ["query_id", "vec_id"], "left")
        .agg(F.count("*"), F.count("hit"))
        .first()
    )
    return num_hits / total if total else 1.0


def _sample_vectors(
    vectors: DataFrame, num_vectors: int, sample_size: int
) -> DataFrame:
    oversampled = vectors.sample(
        min(1.0, (2 * sample_size + 100) / max(num_vectors, 1)), seed=0
    )
    return oversampled.orderBy(F.xxhash64("id", "vector")).limit(sample_size)


def _ground_truth_pairs(vectors: DataFrame, query_sample: pa.Table, k: int) -> pa.Table:
    """Pair each sampled ``query`` with the ``vector`` of each of its ``k`` true nearest neighbours."""
    queries = vectors.sparkSession.createDataFrame(query_sample, vectors.schema)
    ground_truth = scan_all(queries, vectors, k).join(
        queries.toDF("query_id", "query"), "query_id"
    )
    pairs = vectors.join(
        F.broadcast(ground_truth.withColumnRenamed("vec_id", "id")), "id"
    )
    return pairs.dropDuplicates(["query_id", "id"]).toArrow()


def _assign_to_lists(
    vectors: DataFrame,
    graph: CentroidGraph,
    select_lists: Callable,
    max_lists: int,
    ratio: float,
) -> DataFrame:
    """Materialize one row per vector and ``list`` chosen by ``select_lists``, a :class:`CentroidGraph` method."""
    broadcast_graph = vectors.sparkSession.sparkContext.broadcast(graph)

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _VECTORS_PER_STEP):
                chunk = batch[start : start + _VECTORS_PER_STEP]
                rows, list_ids = select_lists(
                    broadcast_graph.value,
                    l2_normalize(as_matrix(chunk["vector"])),
                    max_lists,
                    ratio,
                )
                yield chunk.take(rows).append_column(
                    "list", pa.array(list_ids, pa.int64())
                )

    vector_type = vectors.schema["vector"].dataType.simpleString()
    return materialize(
        map_batches(
            vectors, assign_batches, f"id long, vector {vector_type}, list long"
        )
    )
