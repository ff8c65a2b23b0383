import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from folkscope.llm import inputs, queries
from folkscope.llm.calibration import Calibration
from folkscope.llm.quality import BUCKET_BITS, QualityModel, score_quality
from tests.llm.brute_force import compute_ngram_buckets, compute_quality_metrics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_docs_from_texts,
    generate_text,
)

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def assert_quality_metrics(row, text):
    assert tuple(row[name] for name in METRIC_COLUMNS) == compute_quality_metrics(text)
    assert row.base_failed == (
        row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
    )
    assert row.kept == (not row.base_failed and row.quality_probability >= 0.5)


def test_sample_metrics_match_reference(spark, medium_tables, sample_texts):
    rows = queries.quality_verdicts(spark, medium_tables).collect()
    assert len(rows) == len(sample_texts)
    for row in rows:
        assert_quality_metrics(row, sample_texts[row.doc_id])


def test_holdout_predictions_are_accurate_and_calibrated(spark, large_tables):
    docs = inputs.read_documents(spark, large_tables)
    labels = inputs.read_labels(spark, large_tables)
    model = QualityModel.fit(docs, labels.filter("doc_id % 2 = 0"), max_rows=1_500)
    rows = (
        score_quality(docs.join(labels.filter("doc_id % 2 = 1"), "doc_id"), model)
        .filter("not base_failed")
        .collect()
    )
    for label in (0, 1):
        is_correct = [row.kept == label for row in rows if row.quality == label]
        assert sum(is_correct) / len(is_correct) > 0.97
    assert (
        sum((row.quality_probability - row.quality) ** 2 for row in rows) / len(rows)
        < 0.01
    )


def test_handles_edge_case_rows_labels_and_column_name_collisions(spark, rng):
    good_texts = [generate_text(rng, 40) for _ in range(20)]
    junk_texts = [generate_text(rng, 40).replace(" ", "$$$ ") for _ in range(20)]
    phrase = generate_text(rng, 15)
    threshold_text = f"{phrase} {generate_text(rng, 70)} {phrase}"
    texts = [
        *good_texts,
        *junk_texts,
        *EDGE_CASE_TEXTS,
        threshold_text,
        "a b\n \n \na b\na b\r\n",
        generate_text(rng, 150_000),
        "spam " * 50_000,
    ]
    docs = make_corpus_df(
        spark, [*enumerate(texts), (None, good_texts[0]), (1, good_texts[1])]
    )
    docs = docs.withColumns(
        {"kept": F.lit("old"), "good": F.lit("mine"), "quality": F.lit(9)}
    )
    labels = make_corpus_df(
        spark,
        [
            *((i, int(i < 20)) for i in range(42)),
            (None, 1),
            (3, None),
            (4, 1),
            (999, 0),
        ],
        LABEL_SCHEMA,
    )
    rows = score_quality(docs, QualityModel.fit(docs, labels)).collect()
    assert len(rows) == len(texts) + 2 and {row.good for row in rows} == {"mine"}
    for row in rows:
        assert_quality_metrics(row, row.text)
    assert {row.text for row in rows if row.kept} == {
        *good_texts,
        threshold_text,
        texts[-2],
    }


def test_falls_back_to_rules_when_a_label_class_is_missing(spark, rng):
    docs = make_docs_from_texts(spark, [generate_text(rng, 30), "short"])
    model = QualityModel.fit(docs, make_corpus_df(spark, [(0, 0)], LABEL_SCHEMA))
    assert sorted(score_quality(docs, model).select("doc_id", "kept").collect()) == [
        (0, True),
        (1, False),
    ]
    empty_df = make_docs_from_texts(spark, [])
    assert (
        score_quality(
            empty_df,
            QualityModel.fit(empty_df, make_corpus_df(spark, [], LABEL_SCHEMA)),
        ).collect()
        == []
    )


def test_probabilities_match_python_reference(spark, rng, sample_texts):
    weights = np.random.default_rng(0).normal(0, 3, 2**BUCKET_BITS).astype(np.float32)
    texts = [
        *EDGE_CASE_TEXTS,
        "long" * 16,
        "long" * 17,
        generate_text(rng, 500),
        *list(sample_texts.values())[:30],
    ]
    for row in score_quality(
        make_docs_from_texts(spark, texts),
        QualityModel(weights, Calibration(0.7, -0.2)),
    ).collect():
        margin = sum(
            weights[buckets].mean(dtype=float)
            for buckets in compute_ngram_buckets(row.text, BUCKET_BITS)
            if buckets
        )
        assert row.quality_probability == pytest.approx(
            1 / (1 + math.exp(0.2 - 0.7 * margin))
        )
