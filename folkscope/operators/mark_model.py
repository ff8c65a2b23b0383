"""A sentiment classifier trained on the ratings (``mark``) that authors give in their own reviews.

It uses naive Bayes on binary word-presence features. The model is a table with one row per token, so training and
prediction are aggregations and joins, and the vocabulary never has to fit on one machine.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folkscope.functions import text
from folkscope.operators.sentiment import CLASSES, LABELS, argmax_label
from folkscope.operators.skew import skew_join
from folkscope.workspace import stage

# Sentinel token added to every review, so its weights are the class priors. It cannot collide, as no word is empty.
PRIOR_TOKEN = ""
# Weights are summed as fixed-point integers, so a review's scores do not depend on row order.
WEIGHT_SCALE = 1_000_000


def _explode_features() -> Column:
    words = text.tokens(F.lower(F.concat_ws(" ", "title", "text")))
    return F.explode(F.array_union(words, F.array(F.lit(PRIOR_TOKEN)))).alias("token")


def train(reviews: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Train on ``title``, ``text`` and ``mark``, and return ``token, reviews, w_positive, w_neutral, w_negative``.

    The result can also be used as a :class:`folkscope.operators.sentiment.WordWeights` model.
    """
    token_counts = stage(
        reviews.filter(F.col("mark").isNotNull())
        .select("mark", _explode_features())
        .groupBy("token")
        .agg(
            F.count("*").alias("reviews"),
            *(
                F.count_if(F.col("mark") == mark).alias(name)
                for name, mark in LABELS.items()
            ),
        )
    )
    is_word = F.col("token") != PRIOR_TOKEN
    class_totals = token_counts.filter(is_word).agg(
        F.struct(*(F.sum(F.col(name) + smoothing).alias(name) for name in CLASSES))
    )
    log_probs = [
        F.log(
            (F.col(name) + smoothing)
            / F.when(is_word, F.col("totals")[name]).otherwise(1)
        )
        for name in CLASSES
    ]
    weights = (
        (log_prob - sum(log_probs) / len(log_probs)).alias(f"w_{name}")
        for name, log_prob in zip(CLASSES, log_probs)
    )
    return token_counts.withColumn("totals", class_totals.scalar()).select(
        "token", "reviews", *weights
    )


def predict(reviews: DataFrame, keys: Sequence[str], model: DataFrame) -> DataFrame:
    """Return ``keys`` and the ``predicted`` label for each review, based on its ``title`` and ``text``."""
    token_loads = model.withColumnRenamed("reviews", "load")
    weighted_tokens = skew_join(
        reviews.select(*keys, _explode_features()),
        model,
        ["token"],
        "left",
        spread_by=keys,
        loads=token_loads,
    )
    class_scores = [
        F.coalesce(F.sum((F.col(f"w_{name}") * WEIGHT_SCALE).cast("long")), F.lit(0))
        for name in CLASSES
    ]
    return weighted_tokens.groupBy(*keys).agg(
        argmax_label(class_scores).alias("predicted")
    )
