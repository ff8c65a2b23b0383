import math
import tracemalloc
from collections import Counter
from itertools import pairwise, product
from string import ascii_lowercase
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from folkscope.llm import inputs, language, queries
from folkscope.llm.language import LanguageModel, identify_languages, viterbi
from tests.llm.corpus import make_corpus_df, make_docs_from_texts, generate_text

LABELLED_SCHEMA = pa.schema({"text": pa.string(), "lang": pa.string()})
# Three synthetic languages, two of which share a script.
ALPHABETS = {"aa": "aeklmnt", "bb": "oubdgrz", "cc": "абвгдеж"}


@pytest.fixture
def model(spark, rng):
    rows = [
        (generate_text(rng, 300, letters), lang) for lang, letters in ALPHABETS.items()
    ]
    edge_cases = [
        (generate_text(rng, 300, ALPHABETS["aa"]), "aa"),
        (None, "bb"),
        ("123", "digits"),
        ("unlabelled", None),
    ]
    return LanguageModel.fit(make_corpus_df(spark, rows + edge_cases, LABELLED_SCHEMA))


@pytest.mark.parametrize("block", [1, 6, 100])
def test_viterbi_finds_optimal_path(block):
    lengths = np.array([5, 0, 1, 7, 3, 7])
    scores = np.random.default_rng(1).normal(0, 2, (3, lengths.sum()))

    def score_path(path, emissions):
        return emissions[list(path), range(len(path))].sum() - 1.5 * np.count_nonzero(
            np.diff(path)
        )

    boundaries = np.cumsum(lengths)[:-1]
    states = viterbi(lambda indices: scores[:, indices], lengths, 1.5, block)
    for path, emissions in zip(
        np.split(states, boundaries), np.split(scores, boundaries, axis=1)
    ):
        best_score = max(
            score_path(candidate, emissions)
            for candidate in product(range(3), repeat=len(path))
        )
        assert score_path(path, emissions) == pytest.approx(best_score)


def test_segments_mixed_text_at_language_changes_but_not_loanwords(spark, rng, model):
    with_loanword = f"{generate_text(rng, 10, ALPHABETS['aa'])} dobuz {generate_text(rng, 10, ALPHABETS['aa'])}"
    segments = {
        "aa": with_loanword,
        "bb": generate_text(rng, 30, ALPHABETS["bb"]).upper(),
        "cc": "где",
    }
    row = identify_languages(
        make_docs_from_texts(spark, ["😀 " + ", 12 ".join(segments.values())]), model
    ).first()
    assert [
        (span.lang, row.text[span.start : span.end]) for span in row.lang_spans
    ] == list(segments.items())
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(30 / 52))


def ngrams(word: str) -> list[str]:
    return [
        f" {word} "[start:end]
        for n in range(len(word))
        for start, end in ((n + 1, n + 2), (n, n + 2), (n, n + 3))
    ]


def test_predictions_and_scores_match_brute_force(spark, rng):
    train_texts = {
        "aa": generate_text(rng, 300, "aab"),
        "bb": generate_text(rng, 200, "abbc"),
        "cc": generate_text(rng, 100, "acc"),
    }
    ngram_counts = {
        lang: Counter(gram for word in text.split() for gram in ngrams(word))
        for lang, text in train_texts.items()
    }

    def score_word(word: str) -> dict[str, float]:
        log_probs = {
            lang: sum(
                math.log(0.99 * counts[gram] / counts.total() + 0.01 / 2**16)
                for gram in ngrams(word)
            )
            / 3
            for lang, counts in ngram_counts.items()
        }
        return {
            lang: max(score - max(log_probs.values()), -6)
            for lang, score in log_probs.items()
        }

    def predict_brute_force(text: str) -> tuple:
        word_scores = list(map(score_word, text.split()))
        path = max(
            product(train_texts, repeat=len(word_scores)),
            key=lambda path: sum(map(dict.get, word_scores, path))
            - 0.7 * sum(a != b for a, b in pairwise(path)),
        )
        top_lang = max(train_texts, key=path.count)
        odds = {
            lang: math.exp(
                sum(
                    scores[lang]
                    for scores, state in zip(word_scores, path)
                    if state == top_lang
                )
            )
            for lang in train_texts
        }
        return top_lang, pytest.approx(
            odds[top_lang] / sum(odds.values()) * path.count(top_lang) / len(path),
            abs=1e-4,
        )

    fitted_model = LanguageModel.fit(
        make_corpus_df(
            spark, [(text, lang) for lang, text in train_texts.items()], LABELLED_SCHEMA
        )
    )
    docs = make_docs_from_texts(
        spark, [generate_text(rng, rng.randint(1, 6), "abc") for _ in range(60)]
    )
    for row in identify_languages(docs, fitted_model, switch_penalty=0.7).collect():
        assert (row.lang_pred, row.score) == predict_brute_force(row.text)


def test_scales_to_300_languages_with_bounded_memory_on_long_text(
    spark, rng, monkeypatch
):
    alphabets = {f"lang{i}": rng.sample(ascii_lowercase, 8) for i in range(300)}
    rows = [
        (generate_text(rng, 300, letters), lang) for lang, letters in alphabets.items()
    ]
    large_model = LanguageModel.fit(
        make_corpus_df(spark, rows, LABELLED_SCHEMA, partitions=2)
    )
    held_out_df = make_corpus_df(
        spark,
        [
            (generate_text(rng, 40, letters), lang)
            for lang, letters in alphabets.items()
        ],
        LABELLED_SCHEMA,
    )
    assert (
        identify_languages(held_out_df, large_model).filter("lang = lang_pred").count()
        == 300
    )

    long_text = f"{generate_text(rng, 20_000, alphabets['lang7'])} {generate_text(rng, 10_000, alphabets['lang299'])}"
    monkeypatch.setattr(language, "_SCORES_HELD", 2**17)
    language._predict_languages(pa.array(["loads the script tables"]), large_model, 10)
    tracemalloc.start()
    (prediction,), (_, peak_bytes) = (
        language._predict_languages(pa.array([long_text]), large_model, 10).to_pylist(),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    assert [span["lang"] for span in prediction["lang_spans"]] == [
        "lang7",
        "lang299",
    ] and peak_bytes < 50 * len(long_text)


def test_handles_edge_cases_and_column_collisions(spark, rng, model):
    long_text = generate_text(rng, 100_000, ALPHABETS["cc"])
    expected = {
        None: "und",
        "": "und",
        "12 ?! ́ 😀": "und",
        "漢字": "aa",
        long_text: "cc",
        "dobu": "bb",
    }
    docs = make_corpus_df(spark, [(None, text) for text in [*expected, "dobu"]])
    rows = identify_languages(
        docs.withColumns({"score": F.lit("old"), "lang": F.lit("cc")}), model
    ).collect()
    assert (
        len(rows) == len(expected) + 1
        and {row.text: row.lang_pred for row in rows} == expected
    )
    scores = {row.text: row.score for row in rows}
    assert (scores[None], scores["漢字"], scores[long_text]) == pytest.approx(
        (0, 1 / 3, 1)
    )


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(make_docs_from_texts(spark, []), model).collect() == []
    row = identify_languages(
        make_docs_from_texts(spark, ["words"]),
        LanguageModel.fit(make_corpus_df(spark, [], LABELLED_SCHEMA)),
    ).first()
    assert (row.lang_pred, row.score, row.lang_spans) == ("und", 0, [])


def test_held_out_accuracy_on_sample_data(spark, medium_tables):
    predictions = queries.language_predictions(spark, medium_tables)
    rows = predictions.join(
        inputs.read_documents(spark, medium_tables), "doc_id"
    ).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98
