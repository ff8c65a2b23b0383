from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from folkscope.llm import queries, suffixes
from folkscope.llm.suffix_order import longest_previous_factors, suffix_arrays
from folkscope.llm.suffixes import remove_repeated_bytes
from tests.llm.brute_force import find_repeated_positions
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_corpus_df,
    sort_rows,
    make_docs_from_texts,
    generate_text,
)


def by_hand(rows, length, keep_first):
    """Return the expected (id, byte count, removed byte count, removed span count, remaining bytes) for each row.

    ``rows`` must be in corpus order.
    """
    contents = [(text or "").encode() for _, text in rows]
    results = []
    for (doc_id, _), content, removed in zip(
        rows, contents, find_repeated_positions(contents, length, keep_first)
    ):
        kept_bytes = bytes(
            byte for position, byte in enumerate(content) if position not in removed
        )
        results.append(
            (
                doc_id,
                len(content),
                len(removed),
                sum(position - 1 not in removed for position in removed),
                kept_bytes,
            )
        )
    return results


def summarize_result(result):
    return sort_rows(
        (r.doc_id, r.n_bytes, r.n_removed, len(r.removed_spans), bytes(r.kept_bytes))
        for r in result
    )


def compute_lcp_array(sorted_suffixes):
    return [
        0,
        *(
            len(commonprefix(pair))
            for pair in zip(sorted_suffixes, sorted_suffixes[1:])
        ),
    ]


def test_induced_suffix_and_lcp_arrays_match_naive_sort():
    rows = np.random.default_rng(0).choice(np.array([0, 1, 200], np.uint8), (60, 14))
    columns = []
    for column, order, lcp in suffix_arrays(rows, depth=3):
        sorted_suffixes = [bytes(rows[row, column:]) for row in order]
        assert sorted_suffixes == sorted(
            bytes(row[column:]) for row in rows
        ) and lcp.tolist() == compute_lcp_array(sorted_suffixes)
        columns.append(column)
    assert columns == list(range(11, -1, -1))


@settings(database=None, deadline=None)
@given(st.text("ab", min_size=1, max_size=40))
def test_longest_previous_factors_match_brute_force(text):
    positions = sorted(range(len(text)), key=lambda start: text[start:])
    lcp = compute_lcp_array([text[start:] for start in positions])
    for start, factor, source in zip(
        positions, *longest_previous_factors(np.array(positions), np.array(lcp))
    ):
        assert factor == max(
            (len(commonprefix([text[start:], text[other:]])) for other in range(start)),
            default=0,
        )
        assert (
            not factor
            or positions[source] < start
            and text.startswith(text[start:][:factor], positions[source])
        )


@pytest.mark.parametrize("keep_first", [True, False])
def test_sharding_skewed_groups_preserves_all_matches(
    spark, rng, monkeypatch, tiny_batches, keep_first
):
    monkeypatch.setattr(suffixes, "SEGMENTS_PER_SHARD", 8)
    text = generate_text(rng, 60)
    line = generate_text(rng, 5)
    texts = [apply_random_edits(rng, text, 3) for _ in range(30)] + [
        f"{generate_text(rng, 9)} {line} {generate_text(rng, 9)}" for _ in range(60)
    ]
    texts += ["".join(rng.choices(["ab", "abab", "ba"], k=60)) for _ in range(10)]
    result = remove_repeated_bytes(
        make_docs_from_texts(spark, texts), length=30, keep_first=keep_first
    ).collect()
    assert summarize_result(result) == sort_rows(
        by_hand(list(enumerate(texts)), 30, keep_first)
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, rng, as_if_large):
    passage = generate_text(rng, 60, "abcdef")[:200]
    long_text = generate_text(rng, 50_000)
    duplicate_text = generate_text(rng, 80)
    texts = [
        *EDGE_CASE_TEXTS,
        f"é{passage}",
        f"{passage}é",
        f"X{passage[1:]}Y",
        passage[:120],
        passage[120:],
        passage,
    ]
    texts += [
        "z" * 200,
        "y" * 201,
        "w" * 5_000,
        "é" * 150 + "è",
        long_text,
        long_text[130_000:140_000],
    ]
    rows = [
        *enumerate(texts),
        (99, duplicate_text),
        (99, duplicate_text),
        (None, f"{duplicate_text} and more"),
    ]
    docs = make_corpus_df(spark, rows).withColumns(
        {"key": F.lit("mine"), "doc": F.lit(1), "n_bytes": F.lit("old")}
    )
    result = remove_repeated_bytes(docs).collect()
    assert summarize_result(result) == sort_rows(by_hand(rows, 200, keep_first=True))
    assert {(row.key, row.doc) for row in result} == {("mine", 1)}
    assert all(
        row.kept_text == row.kept_bytes.decode(errors="replace") for row in result
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(make_docs_from_texts(spark, [])).collect() == []


def test_sample_matches_reference(spark, small_tables):
    table = pq.read_table(f"{small_tables}/documents.parquet")
    expected = by_hand(
        list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist())),
        200,
        keep_first=False,
    )
    expected_hashed = [
        (*counts, sha256(kept_bytes).hexdigest()) for *counts, kept_bytes in expected
    ]
    assert sort_rows(
        queries.repeated_bytes(spark, small_tables).collect()
    ) == sort_rows(expected_hashed)
