"""Tests for sentence splitting, sentiment scoring and classifier training. All review texts are synthetic."""

import random
from statistics import median

import pytest

from folkscope.operators import mark_model, responses
from folkscope.operators.neural import OnnxClassifier
from folkscope.operators.sentences import LearnedSplitter
from folkscope.operators.sentiment import CLASSES, Scorer, WordWeights, label_reviews
from folkscope.plans import crawled_reviews, review_feed
from folkscope.sources import review_csv
from folkscope.sources.tables import Tables
from tests import by_hand, odd_tables, tiny_model
from tests.frames import make_df, collect_sorted_rows

REVIEW_KEY = ["review_id"]
WEIGHTS = {token: weights for token, *weights in odd_tables.WEIGHTS}


def make_texts_df(spark, *texts: str | None):
    return make_df(spark, "review_id int, text string", enumerate(texts))


def test_medians_are_not_renormalized_and_ties_break_by_class_order(spark):
    scores = [(0, 0.8, 0.1, 0.1), (0, 0.1, 0.8, 0.1), (0, 0.1, 0.1, 0.8)]
    scores += [(1, 0.2, 0.4, 0.4 + 1e-12), (2, 0.1, 0.2, 0.7)]
    sentences_df = make_df(
        spark, "review_id int, positive double, neutral double, negative double", scores
    )
    labeled_df = label_reviews(
        make_texts_df(spark, "", "", "", None), sentences_df, REVIEW_KEY
    )
    assert collect_sorted_rows(labeled_df, *REVIEW_KEY, "neutral", "result") == [
        (0, 0.1, 1),
        (1, 0.4, 0),
        (2, 0.2, -1),
        (3, None, None),
    ]


def test_class_order_maps_logits_to_labels(spark):
    model = WordWeights(make_df(spark, "word_weights", odd_tables.WEIGHTS))
    reviews_df = make_texts_df(spark, "Хорошо!")
    assert Scorer(model, CLASSES).reviews(reviews_df, REVIEW_KEY).first().result == 1
    assert (
        Scorer(model, ["neutral", "positive", "negative"])
        .reviews(reviews_df, REVIEW_KEY)
        .first()
        .result
        == 0
    )
    with pytest.raises(ValueError, match="class_order"):
        Scorer(model, ["positive", "positive", "negative"]).reviews(
            reviews_df, REVIEW_KEY
        )


@pytest.fixture(scope="module")
def model_files(tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("model")
    (model_dir / "tiny.onnx").write_bytes(
        tiny_model.build_embedding_sum_model(list(WEIGHTS.values()))
    )
    (model_dir / "tiny.json").write_text(
        tiny_model.build_word_tokenizer(list(WEIGHTS)), encoding="utf-8"
    )
    return str(model_dir / "tiny.onnx"), str(model_dir / "tiny.json")


def test_neural_scores_match_reference_implementation(
    spark, made_up_tables, model_files, output
):
    sentences_df = review_feed.neural_sentiment(
        spark, made_up_tables, *model_files, CLASSES, output.folder
    )
    reviews = collect_sorted_rows(
        responses.get_latest_reviews(Tables(spark, made_up_tables).read("review_feed")),
        *REVIEW_KEY,
        "text",
    )
    labeled_rows = collect_sorted_rows(
        output.read("neural_reviews"), *REVIEW_KEY, *CLASSES, "result"
    )
    assert [row[1:] for row in labeled_rows] == [
        pytest.approx(by_hand.score_review(text, WEIGHTS)) for _, text in reviews
    ]
    assert set(collect_sorted_rows(sentences_df, *REVIEW_KEY, "review_result")) == {
        (row[0], row[-1]) for row in labeled_rows
    }
    assert collect_sorted_rows(sentences_df, "tokens")[-1] == (512,)


def test_batched_inference_scores_rows_independently(spark, model_files):
    sentences_df = make_df(
        spark, "n int, sentence string", [(n, "плохо " * (n % 7)) for n in range(40)]
    )
    logits_df = OnnxClassifier(
        *model_files, max_tokens=5, batch_size=3, partitions=2
    ).logits(sentences_df, ["n"])
    assert collect_sorted_rows(logits_df) == [
        (n, num_tokens := min(n % 7, 5), [-num_tokens, 0, 2 * num_tokens])
        for n in range(40)
    ]


def test_model_cache_distinguishes_overwritten_and_same_named_files(
    spark, model_files, tmp_path
):
    sentences_df = make_df(spark, "n int, sentence string", [(0, "хорошо")])
    for folder, weights in [
        ("one", [1, 0, 0]),
        ("one", [0, 5, 0]),
        ("other", [0, 0, 7]),
        ("one", [1, 0, 0]),
    ]:
        model_path = tmp_path / folder / "model.onnx"
        model_path.parent.mkdir(exist_ok=True)
        model_path.write_bytes(tiny_model.build_embedding_sum_model([weights]))
        assert (
            OnnxClassifier(str(model_path), model_files[1])
            .logits(sentences_df, ["n"])
            .first()
            .logits
            == weights
        )


def test_neural_crawl_scoring_splits_scores_and_writes_csv(
    spark, made_up_tables, model_files, output
):
    scored_df = crawled_reviews.neural_crawl_scoring(
        spark, made_up_tables, *model_files, CLASSES, output.folder
    )
    saved_df = review_csv.read_reviews(spark, output.path("scored_reviews"))
    assert (
        collect_sorted_rows(saved_df)
        == collect_sorted_rows(scored_df.drop("sentences", "probabilities"))
        != []
    )
    for row in scored_df.collect():
        assert " ".join(row.sentences).split() == (row.text or "").split()
        expected = [
            by_hand.score_sentence(sentence, WEIGHTS) for sentence in row.sentences
        ]
        assert row.probabilities == [pytest.approx(scores) for scores in expected]
        assert [row[name] for name in CLASSES] == pytest.approx(
            [*map(median, zip(*expected))] or [None] * 3
        )


def random_sentences(rng: random.Random) -> list[str]:
    words = "фильм был в кино мне и очень нет да долгий сюжет конец актёр".split()
    mid_phrases = [
        "см. ниже",
        "т.е. сюжет",
        "В. Иванов",
        "А. С. Петров",
        "на 7.5 балла",
        "ну... почти",
        "г. Тверь",
        "кино",
    ]
    endings = ["."] * 5 + ["!", "?!", "...", " и др.", " «нет!»"]

    def make_sentence() -> str:
        first, second, last = rng.choices(words, k=3)
        return f"{first.capitalize()} {second}  {rng.choice(mid_phrases)} {last}{rng.choice(endings)}"

    return [make_sentence() for _ in range(rng.randint(1, 6))]


@pytest.mark.parametrize("salted", [False, True])
def test_learned_splitter_recovers_sentences_of_unseen_texts(spark, request, salted):
    if salted:
        request.getfixturevalue("as_if_large")
    rng = random.Random(1)
    train_docs, test_docs = (
        [random_sentences(rng) for _ in range(150)] for _ in range(2)
    )
    splitter = LearnedSplitter.learn(make_texts_df(spark, *map(" ".join, train_docs)))
    assert {row.abbreviation for row in splitter.abbreviations.collect()} == {
        "см",
        "т.е",
        "В",
        "А",
        "С",
        "г",
        "др",
    }

    sentences_df = splitter(
        make_texts_df(spark, *map(" ".join, test_docs), None, "", " \N{THIN SPACE}"),
        REVIEW_KEY,
    )
    assert collect_sorted_rows(sentences_df) == [
        (n, *sentence) for n, doc in enumerate(test_docs) for sentence in enumerate(doc)
    ]


def test_scorer_combines_learned_splitter_with_neural_model(spark, model_files):
    posts_df = make_texts_df(
        spark, *["Так хорошо, см. ниже так и так хорошо. И так плохо!"] * 5
    ).toDF("post_id", "text")
    scorer = Scorer(
        OnnxClassifier(*model_files), CLASSES, LearnedSplitter.learn(posts_df)
    )
    assert set(
        collect_sorted_rows(
            scorer.sentences(posts_df, ["post_id"]), "sentence_pos", "tokens"
        )
    ) == {(0, 8), (1, 3)}
    edge_cases_df = make_df(
        spark,
        "post_id int, mark int, text string",
        [(1, None, "Хорошо, см. ниже"), (2, 1, None), (3, 0, " ")],
    )
    assert collect_sorted_rows(
        scorer.reviews(edge_cases_df, ["post_id"]), "mark", "result"
    ) == [(None, 1), (0, None), (1, None)]


def test_learned_splitter_preserves_all_words(spark, tables):
    words_by_review = {}
    for review_id, _, sentence in collect_sorted_rows(
        review_feed.sentence_split_learned(spark, tables)
    ):
        words_by_review[review_id] = (
            words_by_review.get(review_id, []) + sentence.split()
        )
    cleaned_reviews = collect_sorted_rows(review_feed.review_text_clean(spark, tables))
    assert words_by_review == {
        review_id: text.split()
        for review_id, text in cleaned_reviews
        if text and text.split()
    }


def test_classifier_falls_back_to_majority_class(spark):
    schema = "review_id int, title string, text string, mark int"
    train_rows = [
        ("Отлично", "да", 1),
        (None, "ужасно, ужасно", -1),
        ("", "скучно", -1),
    ]
    train_rows += [("так", "себе", 0), ("", "да", None)]
    model = mark_model.train(
        make_df(spark, schema, [(0, *row) for row in train_rows * 5])
    )
    test_df = make_df(
        spark,
        schema,
        [(1, None, "ОТЛИЧНО!", None), (2, "себе", "", None), (3, None, "новое", None)],
    )
    assert collect_sorted_rows(mark_model.predict(test_df, REVIEW_KEY, model)) == [
        (1, 1),
        (2, 0),
        (3, -1),
    ]


def test_classifier_beats_majority_baseline_on_held_out_reviews(
    spark, medium_tables, output
):
    predictions = review_feed.mark_classifier(
        spark, medium_tables, output.folder
    ).collect()
    labeled_rows = [row for row in predictions if row.mark is not None]
    assert all(row.review_id % 5 == 0 for row in labeled_rows)
    assert {row.predicted for row in predictions} == {1, 0, -1}
    metrics = output.read("held_out_accuracy").first()
    assert metrics.accuracy == pytest.approx(
        sum(row.mark == row.predicted for row in labeled_rows) / len(labeled_rows)
    )
    assert metrics.accuracy > metrics.baseline + 0.25
