"""Sentence splitting, sentiment analysis and statistics for reviews ingested from a web API."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folkscope.functions.text import text_clean
from folkscope.operators import mark_model, responses, statistics, verdicts
from folkscope.operators.neural import OnnxClassifier
from folkscope.operators.sentences import LearnedSplitter, split_by_punctuation
from folkscope.operators.sentiment import CLASSES, Scorer, WordWeights, label_reviews
from folkscope.operators.skew import compute_key_loads, skew_join
from folkscope.sources import review_csv
from folkscope.sources.output import Output
from folkscope.sources.stores import ScoreStore
from folkscope.sources.tables import Tables
from folkscope.workspace import releases_stages

REVIEW_KEYS = ["review_id"]
SENTIMENT_COLUMNS = [*REVIEW_KEYS, "film_id", *verdicts.NUMERIC_COLUMNS]


def load_word_weight_scorer(
    spark: SparkSession, source: str, class_order: Sequence[str] = CLASSES
) -> Scorer:
    """Build a scorer from the ``word_weights`` table in ``source``."""
    return Scorer(WordWeights(Tables(spark, source).read("word_weights")), class_order)


def _reviews(spark: SparkSession, source: str) -> DataFrame:
    return responses.get_latest_reviews(Tables(spark, source).read("review_feed"))


def _read_clean_texts(spark: SparkSession, source: str) -> DataFrame:
    return _reviews(spark, source).select(
        *REVIEW_KEYS, text_clean(F.col("text")).alias("text")
    )


def reviews_csv_roundtrip(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the reviews to the CSV dataset ``reviews`` and read them back. Null strings become empty strings."""
    tables = Tables(spark, source)
    sink = Output.at(spark, output)
    films_df = tables.read("films").select("film_id", "film")
    key_loads = compute_key_loads(tables.read("review_feed"), ["film_id"])
    joined_df = skew_join(
        _reviews(spark, source),
        films_df,
        ["film_id"],
        "left",
        spread_by=REVIEW_KEYS,
        loads=key_loads,
    )
    review_csv.write_reviews(
        joined_df.select(*REVIEW_KEYS, "film", "title", "text", "mark"),
        sink.next_version("reviews"),
    )
    return review_csv.read_reviews(
        spark, sink.path("reviews"), review_csv.EXPORTED_REVIEWS_SCHEMA
    ).fillna("")


def review_text_clean(spark: SparkSession, source: str) -> DataFrame:
    """Normalize whitespace in all review texts."""
    return _read_clean_texts(spark, source).withColumnRenamed("text", "text_clean")


def sentence_split(spark: SparkSession, source: str) -> DataFrame:
    """Split all reviews into numbered sentences by punctuation."""
    return split_by_punctuation(
        _read_clean_texts(spark, source), REVIEW_KEYS
    ).withColumnRenamed("sentence_pos", "pos")


def sentence_split_learned(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train a sentence splitter on the reviews, write its ``abbreviations`` and ``starters``, and apply it.

    The splitter uses these datasets to avoid false sentence boundaries at abbreviations.
    """
    texts_df = _read_clean_texts(spark, source)
    splitter = LearnedSplitter.learn(texts_df)
    saved_datasets = Output.at(spark, output).write_all(
        {"abbreviations": splitter.abbreviations, "starters": splitter.starters}
    )
    return LearnedSplitter(**saved_datasets)(texts_df, REVIEW_KEYS).withColumnRenamed(
        "sentence_pos", "pos"
    )


def sentence_scores(
    spark: SparkSession, source: str, class_order: Sequence[str] = CLASSES
) -> DataFrame:
    """Compute the three sentiment class probabilities for each review sentence."""
    scores_df = load_word_weight_scorer(spark, source, class_order).sentences(
        _reviews(spark, source), REVIEW_KEYS
    )
    return scores_df.withColumnRenamed("sentence_pos", "pos")


def review_sentiment(spark: SparkSession, source: str) -> DataFrame:
    """Compute each review's median sentence scores and label it positive, neutral or negative."""
    reviews_df = _reviews(spark, source).select(*REVIEW_KEYS, "film_id", "mark", "text")
    return load_word_weight_scorer(spark, source).reviews(reviews_df, REVIEW_KEYS)


def save_sentiment(
    reviews_df: DataFrame, scorer: Scorer, output: Output, prefix: str
) -> tuple[DataFrame, DataFrame]:
    """Run inference once, writing sentence scores to ``{prefix}_sentences`` and labels to ``{prefix}_reviews``."""
    scores_df = scorer.sentences(reviews_df, REVIEW_KEYS).withColumnRenamed(
        "sentence_pos", "pos"
    )
    sentences_df = output.write(f"{prefix}_sentences", scores_df)
    labelled_df = label_reviews(reviews_df, sentences_df, REVIEW_KEYS).select(
        *SENTIMENT_COLUMNS
    )
    return sentences_df, output.write(f"{prefix}_reviews", labelled_df)


def neural_sentiment(
    spark: SparkSession,
    source: str,
    model: str,
    tokenizer: str,
    class_order: Sequence[str],
    output: str | None = None,
) -> DataFrame:
    """Score every sentence with a pretrained ONNX classifier, and label every review.

    Inference runs once: the scores are written to ``neural_sentences`` and the labels derived from them to
    ``neural_reviews``. Returns each sentence's scores with its review's label as ``review_result``; a
    review without sentences has one row of nulls.
    """
    scorer = Scorer(OnnxClassifier(model, tokenizer), class_order)
    sentences_df, labelled_df = save_sentiment(
        _reviews(spark, source), scorer, Output.at(spark, output), "neural"
    )
    return sentences_df.join(
        labelled_df.select(*REVIEW_KEYS, F.col("result").alias("review_result")),
        REVIEW_KEYS,
        "right",
    )


def subword_sentiment(
    spark: SparkSession,
    source: str,
    model: str,
    tokenizer: str,
    class_order: Sequence[str],
    output: str | None = None,
) -> DataFrame:
    """Score every sentence with an ONNX classifier, and return the scores with the input subword ``tokens``.

    Writes the scores, including a ``truncated`` flag, to ``subword_sentences`` and the labels to ``subword_reviews``.
    """
    scorer = Scorer(OnnxClassifier(model, tokenizer, with_pieces=True), class_order)
    sentences_df, _ = save_sentiment(
        _reviews(spark, source), scorer, Output.at(spark, output), "subword"
    )
    return sentences_df.select(
        *REVIEW_KEYS, "pos", F.col("pieces").alias("tokens"), "truncated", *CLASSES
    )


def merge_review_scores(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Score the new and updated reviews in a batch and upsert them into ``review_scores``."""
    store = ScoreStore(
        spark,
        Output.at(spark, output).path("review_scores"),
        load_word_weight_scorer(spark, source),
    )
    store.upsert(Tables(spark, source).read("review_feed"))
    return store.read()


def sentiment_corr(spark: SparkSession, source: str) -> DataFrame:
    """Compute pairwise correlations between the author's mark, the three class scores and the predicted label."""
    return statistics.compute_correlations(
        review_sentiment(spark, source), verdicts.NUMERIC_COLUMNS
    )


def sentiment_confusion(spark: SparkSession, source: str) -> DataFrame:
    """Compute the confusion matrix of predicted labels against authors' marks, with recall and precision."""
    return verdicts.compute_confusion_matrix(review_sentiment(spark, source))


def film_sentiment_summary(spark: SparkSession, source: str) -> DataFrame:
    """Compare authors' marks with predicted sentiment for each film."""
    return verdicts.summarize_films(
        review_sentiment(spark, source), Tables(spark, source).read("films")
    )


def sentiment_quartiles_approx(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate quartiles of the three class scores, per film and overall."""
    return statistics.approximate_quartiles(
        review_sentiment(spark, source), "film_id", CLASSES
    )


def mark_regression(spark: SparkSession, source: str) -> DataFrame:
    """Fit a least-squares regression of the author's mark on the review's three class scores."""
    return statistics.fit_least_squares(
        review_sentiment(spark, source), "mark", CLASSES
    )


@releases_stages
def mark_classifier(
    spark: SparkSession, source: str, output: str | None = None, hold_out_every: int = 5
) -> DataFrame:
    """Train and save ``mark_model`` on the authors' marks, and write ``predictions`` for the remaining reviews.

    Reviews whose id is a multiple of ``hold_out_every`` are held out of training and also get a prediction.
    The accuracy on this holdout set is written to ``held_out_accuracy``.
    """
    reviews_df = _reviews(spark, source).filter(F.col("text").isNotNull())
    sink = Output.at(spark, output)
    is_training = F.col("mark").isNotNull() & (F.col("review_id") % hold_out_every != 0)
    model_df = sink.write(
        "mark_model", mark_model.train(reviews_df.filter(is_training))
    )
    predictions_df = sink.write(
        "predictions",
        mark_model.predict(
            reviews_df.filter(~is_training), [*REVIEW_KEYS, "mark"], model_df
        ),
    )
    sink.write("held_out_accuracy", verdicts.accuracy(predictions_df, "predicted"))
    return predictions_df
