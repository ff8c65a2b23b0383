from collections import defaultdict
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from folkscope.llm import exact_copies, queries
from folkscope.llm.exact_copies import exact_duplicate_groups
from folkscope.workspace import get_shared_dir
from tests.frames import largest_partition_share
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    sort_rows,
    make_docs_from_texts,
    generate_text,
)

DEDUP_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def reference_exact_dedup(
    texts: dict, normalize=bytes.lower, select_id=max
) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[normalize((text or "").encode())].append(doc_id)
    return sorted(
        (
            doc_id,
            select_id(ids),
            len(ids),
            doc_id == select_id(ids),
            sha256(content).hexdigest(),
        )
        for content, ids in groups.items()
        for doc_id in ids
    )


def test_matches_reference_on_sample_data(spark, medium_tables, sample_texts):
    assert sorted(
        map(tuple, queries.exact_duplicates(spark, medium_tables).collect())
    ) == reference_exact_dedup(sample_texts)


@pytest.mark.parametrize("ignore_case, keep_largest", [(True, True), (False, False)])
def test_handles_texts_that_differ_or_end_at_radix_digit_boundaries(
    spark, as_if_large, rng, ignore_case, keep_largest
):
    base_text = generate_text(rng, 60_000, "abc")
    boundaries = [
        boundary + offset
        for boundary in (64, 64 + 512, 64 + 512 + 4096)
        for offset in (-1, 0, 1)
    ]
    variants = [
        base_text[:index] + "#" + base_text[index + 1 :]
        for index in [0, *boundaries, len(base_text) - 1]
    ]
    texts = [
        base_text,
        base_text,
        base_text.upper(),
        *variants,
        variants[-1],
        *(base_text[:end] for end in boundaries * 2),
    ]
    texts += [*EDGE_CASE_TEXTS, "É" * 70, "é" * 70, "é" * 70, "x\0", "x "]
    options = {"ignore_ascii_case": ignore_case, "keep_largest_id": keep_largest}
    actual = (
        exact_duplicate_groups(make_docs_from_texts(spark, texts), **options)
        .select(*DEDUP_COLUMNS)
        .collect()
    )
    normalize = bytes.lower if ignore_case else bytes
    select_id = max if keep_largest else min
    expected = reference_exact_dedup(dict(enumerate(texts)), normalize, select_id)
    assert sorted(map(tuple, actual)) == [row[:-1] for row in expected]


@pytest.mark.parametrize("keep_largest, keeper", [(True, 7), (False, -2)])
def test_handles_null_and_duplicate_ids_and_column_name_collisions(
    spark, keep_largest, keeper
):
    rows = [
        (7, "a"),
        (7, "a"),
        (None, "a"),
        (-2, "a"),
        (-2, "a"),
        (None, "b"),
        (None, "b"),
        (7, "c"),
    ]
    docs_df = make_corpus_df(spark, rows).withColumns(
        {"kept": F.lit("old"), "rest": F.lit(1), "doc": F.lit(2)}
    )
    actual = exact_duplicate_groups(docs_df, keep_largest_id=keep_largest).collect()
    assert sort_rows(
        (row.doc_id, row.text, row.rest, row.doc) for row in actual
    ) == sort_rows((*r, 1, 2) for r in rows)
    assert {(row.text, row.keep_id, row.group_size) for row in actual} == {
        ("a", keeper, 5),
        ("b", None, 2),
        ("c", 7, 1),
    }
    assert sorted((row.text, row.doc_id) for row in actual if row.kept) == [
        ("a", keeper),
        ("b", None),
        ("c", 7),
    ]


def test_invalid_utf8_bytes_remain_distinct(spark):
    docs_df = make_docs_from_texts(spark, ["41FF", "61FF", "61FE"]).withColumn(
        "text", F.unhex("text").cast("string")
    )
    actual = (
        exact_duplicate_groups(docs_df, ignore_ascii_case=True)
        .select("doc_id", "keep_id")
        .collect()
    )
    assert sorted(map(tuple, actual)) == [(0, 0), (1, 0), (2, 2)]


def test_large_duplicate_group_does_not_skew_any_pass(spark, as_if_large, monkeypatch):
    partition_shares = []
    original_split = exact_copies._RadixPartitioner._split

    def spy_split(*args):
        df = original_split(*args)
        partition_shares.append(largest_partition_share(df))
        return df

    monkeypatch.setattr(exact_copies._RadixPartitioner, "_split", spy_split)
    result_df = exact_duplicate_groups(
        make_docs_from_texts(spark, ["same " * 200] * 3_000)
    )
    assert result_df.filter("kept").select(*DEDUP_COLUMNS).collect() == [
        (0, 0, 3_000, True)
    ]
    assert len(partition_shares) == 3 and max(partition_shares) < 0.6


def test_cleans_up_intermediate_staged_tables(spark):
    paths_before = set(Path(get_shared_dir(spark)).iterdir())
    result_df = exact_duplicate_groups(make_docs_from_texts(spark, ["same " * 200] * 2))
    assert (
        len(set(Path(get_shared_dir(spark)).iterdir()) - paths_before) == 1
        and result_df.filter("kept").count() == 1
    )


def test_handles_empty_input(spark):
    result_df = exact_duplicate_groups(make_docs_from_texts(spark, []))
    assert (
        result_df.columns == ["doc_id", "text", *DEDUP_COLUMNS[1:]]
        and result_df.collect() == []
    )
