"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from folkscope.llm import queries
from folkscope.llm.boosting import BoostedTrees
from folkscope.llm.pii import PiiModel, find_personal_data
from folkscope.llm.pii_examples import generate_labeled_examples
from tests.llm.annotated_sentences import parse_annotations
from tests.llm.brute_force import find_validated_pii_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, make_corpus_df, make_docs_from_texts

# Handwritten cases, independent of the model's generated training sentences.
REDACTIONS = {
    "😀 é mail ann.b@mail.example.org, from 192.0.2.17.": "😀 é mail [EMAIL], from [IP].",
    "Paid with 4111 1111 1111 1111 or ring +1 (202) 555-0143": "Paid with [CARD] or ring [PHONE]",
    "user@192.0.2.1 logged in": "[EMAIL] logged in",
    "Reach us on (202) 555-0143 today": "Reach us on [PHONE] today",
    "Please call me at 2025550143.": "Please call me at [PHONE].",
    "Her SSN is 123456789, his is 078-05-1120": "Her SSN is [SSN], his is [SSN]",
    "Send it to DE89 3704 0044 0532 0130 00 soon": "Send it to [IBAN] soon",
    "my card 4111 1111 1111 1112 has a typo": "my card [CARD] has a typo",
    "then 4111111111111111 192.0.2.17 came": "then [CARD] [IP] came",
    "ask bob [at] example [dot] com": "ask [EMAIL]",
    "seen at 2001:db8:85a3::8a2e:370:7334 twice": "seen at [IP] twice",
    'api_key = "0123456789abcdef0123456789abcdef"': 'api_key = "[SECRET]"',
    "log in with password=Tr0ub4dor!": "log in with password=[SECRET]",
    "my password is hunter2x9": "my password is [SECRET]",
}
NON_PII_TEXTS = [
    "Your order 2025550143 ships on 2024-06-15 at 12:30:45.",
    "The war of 1914-1918 cost 20 000 000 lives; pi is 3.14159265.",
    "Fixed in commit 9fceb02d0ae598e95dc970b74767f19372d61af8, version 10.0.19041.1",
    "ISBN 978-3-16-148410-0. Note: something else. See https://www.example.com/page",
]


@pytest.fixture(scope="module")
def model(session):
    return PiiModel.fit(generate_labeled_examples(session))


def proven(row):
    return [(span.kind, span.start, span.end) for span in row.pii_spans if span.proven]


def test_boosted_trees_learn_feature_interaction_and_sql_margins_match(spark):
    features = np.random.default_rng(0).integers(0, 10, (600, 3)).astype(float)
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 5)
    trees = BoostedTrees.fit(features[:400], labels[:400], trees=10)
    assert ((trees.margins(features[400:]) > 0) == labels[400:]).all()
    features_df = make_corpus_df(
        spark,
        [(row,) for row in features.tolist()],
        pa.schema({"x": pa.list_(pa.float64())}),
    )
    inputs, margins = zip(*features_df.selectExpr("x", trees.sql("x")).collect())
    assert margins == pytest.approx(trees.margins(np.array(inputs)))


def test_redacts_based_on_format_and_context(spark, model):
    rows = find_personal_data(
        make_docs_from_texts(spark, [*REDACTIONS, *NON_PII_TEXTS]), model
    ).collect()
    assert {row.text: row.redacted_text for row in rows} == REDACTIONS | {
        text: text for text in NON_PII_TEXTS
    }


def test_precision_and_recall_on_held_out_sentences(spark, model):
    ground_truth = parse_annotations()
    counts = Counter()
    for row in find_personal_data(
        make_docs_from_texts(spark, list(ground_truth)), model
    ).collect():
        predicted = {
            (span.kind, row.text[span.start : span.end]) for span in row.pii_spans
        }
        counts.update(
            right=len(predicted & ground_truth[row.text]),
            found=len(predicted),
            true=len(ground_truth[row.text]),
        )
    assert (
        counts["right"] >= 0.95 * counts["found"]
        and counts["right"] >= 0.85 * counts["true"]
    )


def test_does_not_redact_ordinary_words_after_secret_keywords(spark, model):
    words = "understanding patience Communication self-discipline internationalization CONSISTENCY Übung decade".split()
    templates = (
        "The key: {} matters.",
        "Our secret: {}!",
        "Key takeaway: {}",
        "token = {}",
        "The password is {} here.",
    )
    texts = [template.format(word) for template in templates for word in words]
    assert (
        find_personal_data(make_docs_from_texts(spark, texts), model)
        .where("text != redacted_text")
        .collect()
        == []
    )


def test_validated_spans_match_reference_patterns(spark, rng, model):
    fragments = [
        *"a_@.- +(é😀1",
        "25",
        "256",
        "007",
        "x@y.z",
        "1.2.3",
        "4111111111111111",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(500)] + [
        "a@b.c_d@e.f",
        "1.2.3.999.4.5.6.7",
    ]
    rows = find_personal_data(make_docs_from_texts(spark, texts), model).collect()
    assert {kind for row in rows for kind, *_ in proven(row)} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    for row in rows:
        assert proven(row) == find_validated_pii_spans(row.text)
        redacted_offsets = {
            offset for span in row.pii_spans for offset in range(span.start, span.end)
        }
        remaining_text = "".join(
            char
            for offset, char in enumerate(row.text)
            if offset not in redacted_offsets
        )
        assert re.sub(r"\[[A-Z]+]", "", row.redacted_text) == remaining_text


def test_handles_edge_cases_and_column_collisions(spark, model):
    pathological_texts = [
        "1 " * 100_000,
        "9" * 200_000,
        "a" * 200_000 + " @",
        "+1" + "(" * 100_000,
    ]
    expected_redactions = {
        "é a@b.c " * 20_000: "é [EMAIL] " * 20_000,
        "a@b" + ".c" * 100_000: "[EMAIL]",
    }
    docs = make_corpus_df(
        spark,
        [
            (None, text)
            for text in [
                *EDGE_CASE_TEXTS,
                *pathological_texts,
                *expected_redactions,
                "x",
            ]
        ],
    )
    docs = docs.withColumns(
        {"found": F.lit("mine"), "total": F.lit(1), "pii_spans": F.lit("old")}
    )
    rows = find_personal_data(docs, model).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 7 and {row.found for row in rows} == {
        "mine"
    }
    assert all(
        row.redacted_text == expected_redactions.get(row.text, row.text) for row in rows
    )
    assert sorted(len(row.pii_spans) for row in rows)[-3:] == [0, 1, 20_000]


def test_handles_empty_input_and_empty_training_set(spark):
    untrained_model = PiiModel.fit(generate_labeled_examples(spark, per_format=0))
    assert (
        find_personal_data(make_docs_from_texts(spark, []), untrained_model).collect()
        == []
    )
    row = find_personal_data(
        make_docs_from_texts(spark, ["a@b.c, (202) 555-0143"]), untrained_model
    ).first()
    assert row.redacted_text == "[EMAIL], (202) 555-0143"


def test_detects_pii_in_sample_data_without_python_udfs(
    spark, medium_tables, sample_texts, capsys
):
    result = queries.personal_data(spark, medium_tables)
    result.explain()
    assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)
    rows = result.collect()
    assert len(rows) == len(sample_texts)
    for row in rows:
        spans = find_validated_pii_spans(sample_texts[row.doc_id])
        expected = [":".join(map(str, span)) for span in spans]
        assert row.base_sha256 == sha256(",".join(expected).encode()).hexdigest()
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
        actual = [span for span in row.spans.split(",") if span]
        assert [span for span in actual if span in expected] == expected
        # Any extra span is either a secret or a value that would validate if it were not adjacent to another number.
        for kind, start, end in (
            span.split(":") for span in actual if span not in expected
        ):
            value = sample_texts[row.doc_id][int(start) : int(end)]
            assert kind == "secret" or find_validated_pii_spans(value) == [
                (kind, 0, len(value))
            ]
