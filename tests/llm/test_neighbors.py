import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from folkscope.llm import queries, sublists, vector_scan
from folkscope.llm.centroids import CentroidGraph, l2_normalize
from folkscope.llm.neighbors import IndexSettings, VectorIndex, recall
from tests.llm.corpus import make_corpus_df

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def test_centroid_graph_finds_nearest_centroids_and_balances_lists():
    points = l2_normalize(np.random.default_rng(0).normal(size=(6_000, 16)))
    graph = CentroidGraph.fit(points, 300)
    centroid_ids, _ = graph.search(points, 1)
    assert (
        centroid_ids[:, 0] == (points @ graph.centroids.T).argmax(axis=1)
    ).mean() > 0.99
    assert np.bincount(centroid_ids[:, 0]).max() < 2.5 * 6_000 / 300
    replica_counts = np.bincount(graph.assign(points, replicas=8, ratio=1.1)[0])
    assert replica_counts.min() == 1 and 1 < replica_counts.max() <= 8


def test_meets_recall_target_with_exact_scores_on_sample_data(spark, large_tables):
    table = pq.read_table(f"{large_tables}/embeddings.parquet").sort_by("vec_id")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = vectors @ vectors.T - 9 * np.eye(len(ids))
    ground_truth = {
        (ids[q], ids[v])
        for q in np.flatnonzero(ids % 50 == 0)
        for v in np.argsort(-similarities[q])[:5]
    }
    rows = queries.nearest_neighbors(spark, large_tables).collect()
    assert len(rows) == len(ground_truth) and sum(
        (row.query_id, row.vec_id) in ground_truth for row in rows
    ) >= 0.9 * len(ground_truth)
    for row in rows:
        assert row.score == pytest.approx(
            similarities[tuple(np.searchsorted(ids, [row.query_id, row.vec_id]))],
            abs=1e-12,
        )


def test_clustered_vectors_need_few_probes_and_skewed_lists_are_tiled(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_scan, "VECTORS_PER_TILE", 200)
    monkeypatch.setattr(vector_scan, "QUERIES_PER_TILE", 40)
    np_rng = np.random.default_rng(0)
    vectors = np_rng.normal(size=(40, 12))[
        np_rng.integers(40, size=3_000)
    ] + np_rng.normal(0, 0.1, (3_000, 12))
    vectors[::3] = vectors[0]
    vectors_df = make_corpus_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    index = VectorIndex.build(vectors_df, IndexSettings(vectors_per_list=30))
    query_df = vectors_df.filter("vec_id % 10 = 0")
    neighbors_df = index.search(query_df, 5)
    assert index.by_length[12].max_probes < len(index.by_length[12].graph.centroids) / 5
    assert recall(neighbors_df, index.exact(query_df, 5)) >= 0.9
    assert [
        row.vec_id
        for row in neighbors_df.filter("query_id = 30").orderBy("rank").collect()
    ] == [0, 3, 6, 9, 12]


def test_two_level_index_bounds_list_size_when_broadcast_centroids_are_capped(
    spark, monkeypatch
):
    monkeypatch.setattr(sublists, "ROWS_PER_TASK_GROUP", 500)
    np_rng = np.random.default_rng(0)
    vectors = np_rng.normal(size=(60, 12))[
        np_rng.integers(60, size=6_000)
    ] + np_rng.normal(0, 0.3, (6_000, 12))
    vectors_df = make_corpus_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    index = VectorIndex.build(
        vectors_df, IndexSettings(vectors_per_list=30, max_lists=4, replicas=2)
    )
    inverted_lists = index.by_length[12]
    query_df = vectors_df.filter("vec_id % 20 = 0")
    list_sizes = [
        size for _, size in inverted_lists.postings.groupBy("list").count().collect()
    ]
    assert (
        len(list_sizes) >= 190
        and max(list_sizes) < 3 * np.mean(list_sizes) <= 3 * 2 * 30
    )
    assert (
        inverted_lists.max_probes * inverted_lists.sublist_probes < len(list_sizes) / 10
    )
    assert recall(index.search(query_df, 5), index.exact(query_df, 5)) >= 0.9


def test_searches_each_dimensionality_separately(spark):
    np_rng = np.random.default_rng(0)
    vectors = [
        np_rng.normal(size=dim)
        for dim, count in {2: 90, 3: 40, 4: 3, 5: 1}.items()
        for _ in range(count)
    ]
    vectors_df = make_corpus_df(
        spark, [(n, vector.tolist()) for n, vector in enumerate(vectors)], VECTOR_SCHEMA
    )
    result = (
        VectorIndex.build(vectors_df, IndexSettings(vectors_per_list=10))
        .search(vectors_df, 3)
        .collect()
    )

    def find_exact_neighbors(query_id: int) -> list[int]:
        candidates = (
            n
            for n, vector in enumerate(vectors)
            if n != query_id and len(vector) == len(vectors[query_id])
        )
        return sorted(
            candidates,
            key=lambda n: -vectors[n] @ vectors[query_id] / np.linalg.norm(vectors[n]),
        )[:3]

    ground_truth = [
        (query_id, neighbor_id)
        for query_id in range(len(vectors))
        for neighbor_id in find_exact_neighbors(query_id)
    ]
    assert sorted(row.query_id for row in result) == [
        query_id for query_id, _ in ground_truth
    ]
    assert sum(
        (row.query_id, row.vec_id) in ground_truth for row in result
    ) >= 0.95 * len(ground_truth)


def test_dropping_excess_duplicates_preserves_top_k_results(spark, as_if_large):
    duplicates = [(vec_id, [1.0, 2.0]) for vec_id in [10, 10, *range(10, 400)]]
    others = [
        (5, [2.0, 4.0]),
        (11, [1.0, 0.0]),
        (300, [1.0, 0.1]),
        *((vec_id, [0.0, 1.0]) for vec_id in (500, 501)),
    ]
    vectors_df = vector_scan.filter_valid_vectors(
        make_corpus_df(spark, duplicates + others, VECTOR_SCHEMA)
    )
    pruned_df = vector_scan.drop_excess_duplicates(vectors_df, vectors_df, 3)
    assert sorted(map(tuple, pruned_df.collect())) == sorted(duplicates[:6] + others)
    pruned_result, full_result = (
        sorted(vector_scan.scan_all(vectors_df, df, 3).collect())
        for df in (pruned_df, vectors_df)
    )
    assert pruned_result == full_result


def test_handles_edge_cases_ties_and_column_collisions(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (5, [1e300, 0.0]),
        (4, [2.0, 0.0]),
        (4, [2.0, 0.0]),
        (3, [-1e-300, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    vectors_df = make_corpus_df(
        spark,
        [
            *valid_rows,
            *enumerate(invalid_vectors, 10),
            (None, [1.0, 0.0]),
            (99, [1.0, 0.0, 0.0]),
        ],
        VECTOR_SCHEMA,
    )
    vectors_df = vectors_df.withColumns(
        {"id": F.lit("mine"), "list": F.lit(1), "score": F.lit(2)}
    )
    result = (
        VectorIndex.build(vectors_df, IndexSettings(vectors_per_list=1))
        .search(vectors_df, 5)
        .collect()
    )
    assert {row.query_id for row in result} == {0, 3, 4, 5} and len(result) == 12
    assert sorted(tuple(row) for row in result if row.query_id == 0) == [
        (0, 1, 4, 1.0),
        (0, 2, 5, 1.0),
        (0, 3, 3, -1.0),
    ]


def test_empty_index_returns_no_neighbors(spark):
    assert (
        VectorIndex.build(make_corpus_df(spark, [], VECTOR_SCHEMA))
        .search(make_corpus_df(spark, [(0, [1.0])], VECTOR_SCHEMA), 5)
        .collect()
        == []
    )
