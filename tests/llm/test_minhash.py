import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from folkscope.llm import queries
from folkscope.llm.components import find_component_roots
from folkscope.llm.minhash import near_duplicate_groups
from folkscope.llm.shingles import TensoredBands, parity_sketches, shingle_sets
from tests.llm.brute_force import find_near_duplicates, shingles, smallest_in_component
from tests.llm.corpus import (
    apply_random_edits,
    make_corpus_df,
    sort_rows,
    make_docs_from_texts,
    generate_text,
)


def test_half_key_collisions_match_binomial_mean_and_variance(rng):
    bands = TensoredBands.for_threshold(0.8, 1e-6)
    assert 2 * (1 - 0.8**bands.rows) ** bands.size <= 1e-6
    texts = [generate_text(rng, 104) for _ in range(1_000)]
    prefixes = [" ".join(text.split()[:84]) for text in texts]
    text_keys, prefix_keys = (
        bands.half_keys(*shingle_sets(pa.array(batch), 5))
        for batch in (texts, prefixes)
    )
    collisions = (text_keys == prefix_keys).sum(axis=1)
    collision_prob = 0.8**bands.rows
    assert collisions.mean() == pytest.approx(2 * bands.size * collision_prob, rel=0.02)
    assert np.var(collisions) == pytest.approx(
        2 * bands.size * collision_prob * (1 - collision_prob), rel=0.15
    )


def test_parity_sketch_distance_is_close_lower_bound_on_symmetric_difference(rng):
    original = generate_text(rng, 300)
    texts = [
        original,
        *(apply_random_edits(rng, original, num_edits) for num_edits in range(12)),
    ]
    sketches = parity_sketches(*shingle_sets(pa.array(texts), 5)).view(np.uint64)
    for text, hamming_distance in zip(
        texts, np.bitwise_count(sketches ^ sketches[0]).sum(axis=1)
    ):
        difference_size = len(shingles(text) ^ shingles(original))
        assert 0.7 * difference_size <= hamming_distance <= difference_size


def test_groups_match_brute_force_near_threshold_and_with_shared_boilerplate(
    spark, rng, as_if_large
):
    text = generate_text(rng, 150)
    boilerplate = generate_text(rng, 60)
    boundary_words = generate_text(rng, 104).split()
    variants = [apply_random_edits(rng, text, rng.randint(1, 6)) for _ in range(60)]
    texts = [
        *variants,
        *(apply_random_edits(rng, variant, 2) for variant in variants),
        *[variants[0].upper()] * 3,
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(5, 30))}" for _ in range(60)
    ]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:84]),
        " ".join(boundary_words[21:]),
    ]
    for _ in range(12):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    rng.shuffle(texts)
    result = (
        near_duplicate_groups(make_docs_from_texts(spark, texts)).drop("text").collect()
    )
    assert sorted(map(tuple, result)) == find_near_duplicates(
        dict(enumerate(texts)), 80
    )


def test_compares_bucket_members_when_leader_is_dissimilar(spark, rng, monkeypatch):
    def assign_single_bucket(df):
        return df.filter("doc > 0").selectExpr(
            "0L AS bucket", "99 AS members", "0L AS leader", "doc"
        )

    monkeypatch.setattr("folkscope.llm.minhash._bucket_followers", assign_single_bucket)
    originals = [generate_text(rng, rng.randint(20, 150)) for _ in range(6)]
    texts = [
        generate_text(rng, 30),
        *(
            apply_random_edits(rng, text, rng.randint(0, 3))
            for text in originals
            for _ in range(10)
        ),
    ]
    result = (
        near_duplicate_groups(make_docs_from_texts(spark, texts)).drop("text").collect()
    )
    assert sorted(map(tuple, result)) == find_near_duplicates(
        dict(enumerate(texts)), 80
    )


def test_handles_edge_cases_and_column_collisions(spark, rng):
    long_text = generate_text(rng, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (3, "Few  words"),
        (4, "few\nWORDS"),
        (5, "é"),
        (6, "É"),
        (None, "few words"),
    ]
    rows += [
        (7, long_text),
        (8, f"{long_text} end"),
        (9, "twice"),
        (9, "twice"),
        (None, "alone"),
    ]
    docs = make_corpus_df(spark, rows).withColumns(
        {"group": F.lit("mine"), "kept": F.lit("old")}
    )
    result = near_duplicate_groups(docs).collect()
    assert {row.group for row in result} == {"mine"}
    expected_kept = [
        (1, 0, 1),
        (2, 0, 2),
        (2, 0, 2),
        (3, 1, 3),
        (5, 1, 5),
        (6, 1, 6),
        (7, 99_996, 7),
        (9, 1, 9),
    ]
    expected_kept += [(None, 1, None)]
    expected_dropped = [(4, 1, 3), (None, 1, 3), (8, 99_997, 7), (9, 1, 9)]
    for is_kept, expected in ((True, expected_kept), (False, expected_dropped)):
        actual = [
            (row.doc_id, row.n_shingles, row.component_id)
            for row in result
            if row.kept == is_kept
        ]
        assert sort_rows(actual) == sort_rows(expected)


def test_handles_empty_input(spark):
    assert near_duplicate_groups(make_docs_from_texts(spark, [])).collect() == []


def test_finds_connected_components_of_chain_and_star_graphs(spark, rng):
    chain = rng.sample(range(20), 20)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 200)),
        (300, 300),
    ]
    roots = smallest_in_component({node for edge in edges for node in edge}, edges)
    actual = find_component_roots(
        make_corpus_df(spark, edges, pa.schema({"a": pa.int64(), "b": pa.int64()}))
    ).collect()
    assert dict(actual) == {node: root for node, root in roots.items() if node != root}


def test_groups_match_brute_force_on_sample_data(spark, medium_tables, sample_texts):
    result = queries.near_duplicates(spark, medium_tables).collect()
    assert sorted(map(tuple, result)) == find_near_duplicates(sample_texts, 85)
