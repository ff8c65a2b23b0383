"""Sentence-level sentiment scoring with a three-class model, aggregated into review labels."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folkscope.functions import text
from folkscope.functions.numeric import small_group_median, softmax
from folkscope.operators.sentences import Splitter, split_by_punctuation
from folkscope.operators.skew import compute_key_loads, skew_join

# Class names and their labels, in tie-breaking order.
LABELS = {"positive": 1, "neutral": 0, "negative": -1}
CLASSES = tuple(LABELS)
# Maximum model input length, and the precision used to compare scores so floating-point error cannot affect labels.
MAX_TOKENS = 512
COMPARISON_DECIMALS = 9
# Fraction of sentences sampled to detect hot tokens that need salting.
HOT_TOKEN_SAMPLE_FRACTION = 0.02


class SentenceModel(Protocol):
    """Interface for models that produce three logits per sentence."""

    def logits(self, sentences: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return ``keys``, the ``tokens`` count and the ``logits`` array for each ``sentence``, including nulls."""


@dataclass(frozen=True)
class WordWeights:
    """A linear model stored as a table with one row per lowercase ``token`` and one weight per logit.

    The weights are joined to the tokens, so the table can be any size and scoring runs entirely in the JVM.
    """

    weights: DataFrame
    columns: Sequence[str] = ("w_positive", "w_neutral", "w_negative")
    max_tokens: int = MAX_TOKENS

    def logits(self, sentences: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Sum the token weights for each sentence. Out-of-vocabulary tokens contribute zero."""
        truncated_tokens = F.slice(text.tokens(F.col("sentence")), 1, self.max_tokens)

        def explode_tokens(df: DataFrame) -> DataFrame:
            return df.select(
                *keys, F.explode_outer(truncated_tokens).alias("token")
            ).withColumn("token", F.lower("token"))

        loads = compute_key_loads(
            explode_tokens(sentences.sample(HOT_TOKEN_SAMPLE_FRACTION, 0)),
            ["token"],
            round(1 / HOT_TOKEN_SAMPLE_FRACTION),
        )
        weight_sums = F.array(
            *(F.coalesce(F.sum(column), F.lit(0.0)) for column in self.columns)
        )
        return (
            skew_join(
                explode_tokens(sentences),
                self.weights,
                ["token"],
                "left",
                spread_by=keys,
                loads=loads,
            )
            .groupBy(*keys)
            .agg(
                F.count("token").cast("int").alias("tokens"),
                weight_sums.alias("logits"),
            )
        )


def with_class_probabilities(
    scored: DataFrame, class_order: Sequence[str]
) -> DataFrame:
    """Replace ``logits`` with one probability column per class. ``class_order`` gives the class of each logit."""
    if sorted(class_order) != sorted(CLASSES):
        raise ValueError(
            f"class_order must name each of {CLASSES} once, not {tuple(class_order)}"
        )
    logits = [F.col("logits")[list(class_order).index(name)] for name in CLASSES]
    return scored.withColumns(dict(zip(CLASSES, softmax(logits)))).drop("logits")


def argmax_label(scores: Sequence[Column]) -> Column:
    """Return the label of the highest score, or null if all are null. ``scores`` must be in ``CLASSES`` order."""
    max_score = F.round(F.greatest(*scores), COMPARISON_DECIMALS)
    is_max = (F.round(score, COMPARISON_DECIMALS) == max_score for score in scores)
    return F.coalesce(*map(F.when, is_max, LABELS.values()))


def _aggregate_review_labels(
    sentence_scores: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    medians = sentence_scores.groupBy(*keys).agg(
        *extra_aggs, *(small_group_median(F.col(name)).alias(name) for name in CLASSES)
    )
    return medians.withColumn("result", argmax_label([F.col(name) for name in CLASSES]))


def label_reviews(
    reviews: DataFrame,
    sentence_scores: DataFrame,
    keys: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Add the median sentence score per class, the ``result`` label and any ``extra_aggs`` to each review.

    Medians are computed independently and may not sum to 1. Reviews with no sentences get nulls.
    Each group holds the sentences of a single review, so its size is bounded by that of the source row.
    """
    return reviews.join(
        _aggregate_review_labels(sentence_scores, keys, *extra_aggs).hint("merge"),
        list(keys),
        "left",
    )


@dataclass(frozen=True)
class Scorer:
    """A scoring pipeline combining a sentence model, its output class order and a sentence splitter."""

    model: SentenceModel
    class_order: Sequence[str]
    splitter: Splitter = split_by_punctuation

    def sentences(
        self, reviews: DataFrame, keys: Sequence[str], with_text: bool = False
    ) -> DataFrame:
        """Return ``keys, sentence_pos, tokens, positive, neutral, negative``, plus ``sentence`` if ``with_text``."""
        return self._score(
            reviews.select(*keys, "text"), keys, outer=False, with_text=with_text
        )

    def reviews(self, reviews: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return ``reviews`` with ``text`` replaced by the scores and label described in :func:`label_reviews`.

        The input is scanned once. Its other columns are copied onto every sentence row, so keep them few and small.
        """
        return _aggregate_review_labels(
            self._score(reviews, keys, outer=True, with_text=False),
            reviews.drop("text").columns,
        )

    def _score(
        self, reviews: DataFrame, keys: Sequence[str], outer: bool, with_text: bool
    ) -> DataFrame:
        sentences = self.splitter(
            reviews.withColumn("text", text.text_clean(F.col("text"))), keys, outer
        )
        scored = self.model.logits(
            sentences, (sentences if with_text else sentences.drop("sentence")).columns
        )
        valid_logits = F.when(F.col("sentence_pos").isNotNull(), F.col("logits"))
        return with_class_probabilities(
            scored.withColumn("logits", valid_logits), self.class_order
        )
