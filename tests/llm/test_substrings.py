from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from folkscope.llm import queries, substrings
from folkscope.llm.repeats import shared_spans
from folkscope.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.brute_force import find_repeated_positions
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_corpus_df,
    sort_rows,
    make_docs_from_texts,
    generate_text,
    split_words,
)


def by_hand(texts, window):
    """Return the expected (word count, removed word count, space-joined remaining words) for each text."""
    sequences = [tuple(split_words(text)) for text in texts]
    return [
        (
            len(words),
            len(removed),
            " ".join(
                word for position, word in enumerate(words) if position not in removed
            ),
        )
        for words, removed in zip(sequences, find_repeated_positions(sequences, window))
    ]


def assert_matches_reference(result, rows, window):
    actual = [
        (r.doc_id, r.n_words, r.n_removed, " ".join(split_words(r.kept_text)))
        for r in result
    ]
    expected = [
        (row[0], *rest)
        for row, rest in zip(rows, by_hand([text for _, text in rows], window))
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert all(
        r.n_removed == sum(span.end - span.start for span in r.removed_spans)
        for r in result
    )


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_detects_window_length_repeats_at_every_alignment_and_ignores_shorter_ones(
    spark, rng, as_if_large, tiny_batches
):
    texts = []
    for offset_a in range(21):
        for offset_b in range(21):
            passage = generate_text(rng, 35 - (offset_a + offset_b) % 5 // 4)
            texts += [
                f"{generate_text(rng, offset_a)} {passage}",
                f"{generate_text(rng, offset_b)}\n{passage} {generate_text(rng, offset_a % 3)}",
            ]
    result = remove_repeated_passages(
        make_docs_from_texts(spark, texts, partitions=4)
    ).collect()
    assert_matches_reference(result, list(enumerate(texts)), 35)
    assert {0, 35} <= {row.n_removed for row in result}


@pytest.mark.parametrize("partitions", [1, 8])
def test_detects_quote_from_middle_of_duplicated_text(
    spark, rng, tiny_batches, partitions
):
    texts = []
    for shift in range(63):
        original = generate_text(rng, 200)
        quote = " ".join(original.split(" ")[60 + shift : 95 + shift - shift % 4 // 3])
        texts += [
            *[original] * (2 + shift % 3),
            f"{generate_text(rng, rng.randrange(45))} {quote} {generate_text(rng, shift % 30)}",
        ]
    rng.shuffle(texts)
    result = remove_repeated_passages(
        make_docs_from_texts(spark, texts, partitions)
    ).collect()
    assert_matches_reference(result, list(enumerate(texts)), 35)
    assert {0, 35, 200} <= {row.n_removed for row in result}


def test_exact_duplicates_are_resolved_in_anchor_pass(spark, rng, monkeypatch):
    input_counts = []

    def shared_spans_spy(df, *args, **kwargs):
        input_counts.append(df.count())
        return shared_spans(df, *args, **kwargs)

    monkeypatch.setattr(substrings, "shared_spans", shared_spans_spy)
    result = remove_repeated_passages(
        make_docs_from_texts(
            spark, [generate_text(rng, n_words) for n_words in range(35, 85)] * 2
        )
    ).collect()
    assert input_counts == [100, 0] and all(
        row.n_removed == row.n_words for row in result
    )


@pytest.mark.parametrize("window", [2, 12])
def test_handles_edge_case_rows_and_column_name_collisions(spark, rng, window):
    text = generate_text(rng, 200)
    long_text = generate_text(rng, 120_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(apply_random_edits(rng, text, 6) for _ in range(8)),
        "la " * 13,
        long_text,
        long_text[5_000:6_000],
    ]
    texts += [" ".join(rng.choices("ab", k=80)) for _ in range(10)]
    rows = [
        *enumerate(texts),
        (None, text),
        (None, generate_text(rng, 40)),
        (3, generate_text(rng, 40)),
        *[(99, generate_text(rng, 40))] * 2,
    ]
    docs = make_corpus_df(spark, rows).withColumns(
        {"doc": F.lit("mine"), "spans": F.lit(1), "n_words": F.lit("old")}
    )
    result = remove_repeated_passages(docs, window=window).collect()
    assert_matches_reference(result, rows, window)
    assert {(row.doc, row.spans) for row in result} == {("mine", 1)}
    assert all(row.kept_text == (row.text or "") for row in result if not row.n_removed)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_docs_from_texts(spark, [])).collect() == []


def test_sample_matches_reference(spark, medium_tables, sample_texts):
    expected = zip(sample_texts, by_hand(sample_texts.values(), 35))
    expected_hashed = [
        (doc_id, n_words, n_removed, sha256(kept_text.encode()).hexdigest())
        for doc_id, (n_words, n_removed, kept_text) in expected
    ]
    assert sort_rows(
        queries.repeated_passages(spark, medium_tables).collect()
    ) == sort_rows(expected_hashed)
