"""Tests for the corpus pipeline. All email addresses are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from folkscope.workspace import stage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_corpus_df,
    generate_text,
)

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
CONFLICTING_COLUMNS = ("kept", "rest", "copy", "redacted_text", "odd.name")
WIDE_SCHEMA = pa.schema(
    [*DOCUMENT_SCHEMA, *(pa.field(name, pa.string()) for name in CONFLICTING_COLUMNS)]
)


def make_document(doc_id, text):
    return (
        doc_id,
        text,
        None,
        None if doc_id is None else f"source{doc_id % 2}",
        text and len(text) or None,
        *CONFLICTING_COLUMNS,
    )


@pytest.fixture
def folder(tmp_path):
    """Create an input directory with an empty documents table and quality labels (IDs 0-29 good, 30-49 bad)."""
    pq.write_table(
        pa.table({"doc_id": range(50), "quality": [1] * 30 + [0] * 20}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(DOCUMENT_SCHEMA.empty_table(), tmp_path / "documents.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, rng, folder, tokenizer):
    good_texts, bad_texts = [generate_text(rng, 120) for _ in range(30)], [
        generate_text(rng, 60).replace(" ", "### ") for _ in range(21)
    ]
    rows = [
        make_document(doc_id, text)
        for doc_id, text in enumerate(good_texts + bad_texts + EDGE_CASE_TEXTS)
    ]
    email_body = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    rows += [
        rows[0],
        make_document(70, apply_random_edits(rng, good_texts[1], 1)),
        make_document(71, f"{email_body} ann@example.org"),
    ]
    rows += [make_document(None, long_text)]
    docs = make_corpus_df(spark, rows, WIDE_SCHEMA)
    results = {}
    for name, apply_stage in corpus_pipeline.STAGES:
        docs = stage(apply_stage(spark, docs, folder))
        results[name] = docs.collect()
        assert (
            name == "packing"
            or docs.columns == WIDE_SCHEMA.names
            and {row[5:] for row in results[name]} == {CONFLICTING_COLUMNS}
        )

    def get_doc_ids(stage_name):
        return sorted(
            -1 if row.doc_id is None else row.doc_id for row in results[stage_name]
        )

    assert get_doc_ids("quality") == [-1, 0, *range(30), 70, 71]
    assert (
        get_doc_ids("near_duplicates")
        == get_doc_ids("personal_data")
        == [-1, *range(30), 71]
    )
    lengths = {row.text: row.n_chars for row in results["personal_data"]}
    assert lengths == {
        text: len(text) for text in [*good_texts, long_text, f"{email_body} [EMAIL]"]
    }
    assert set(results["mixing"]) < set(results["personal_data"]) and len(
        set(get_doc_ids("mixing"))
    ) < len(get_doc_ids("mixing"))
    mixed_token_count = sum(
        len(tokenizer.encode(row.text)) + 1 for row in results["mixing"]
    )
    assert sum(piece.length for piece in results["packing"]) == mixed_token_count


@pytest.mark.parametrize(
    "name", ["near_duplicates", "personal_data", "mixing", "packing"]
)
def test_downstream_stages_handle_unfiltered_edge_cases(spark, folder, name):
    rows = [
        *(make_document(doc_id, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        (None,) * len(WIDE_SCHEMA),
    ]
    result = dict(corpus_pipeline.STAGES)[name](
        spark, make_corpus_df(spark, rows, WIDE_SCHEMA), folder
    ).collect()
    if name == "packing":
        assert {piece.doc_id for piece in result} == {row[0] for row in rows}
    else:
        assert set(result) <= set(rows) and (
            name == "mixing" or len(result) == len(rows)
        )


@pytest.mark.parametrize("name", ["near_duplicates", "personal_data", "mixing"])
def test_stages_handle_minimal_schema_and_duplicate_rows(spark, folder, name):
    rows = [(1, "to ann@example.org")] * 2 + [
        (doc_id, f"text {doc_id}") for doc_id in range(2, 30)
    ]
    result = sorted(
        map(
            tuple,
            dict(corpus_pipeline.STAGES)[name](
                spark, make_corpus_df(spark, rows), folder
            ).collect(),
        )
    )
    expected = {
        "near_duplicates": rows[1:],
        "personal_data": [(1, "to [EMAIL]")] * 2 + rows[2:],
    }
    assert (
        result == expected[name]
        if name in expected
        else set() < set(result) < set(rows)
    )


def test_cli_runs_end_to_end_on_empty_corpus(spark, folder, output):
    corpus_pipeline.main([folder, output.folder])
    assert [output.read(name).count() for name, _ in corpus_pipeline.STAGES] == [0] * 5
