"""Evaluation metrics comparing a review's author-assigned label (``mark``) with the model's prediction (``result``)."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folkscope.operators.sentiment import CLASSES, LABELS

NUMERIC_COLUMNS = ("mark", *CLASSES, "result")


def label_counts(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count reviews by actual and predicted label, returning three ``label, by_mark, by_result`` rows per group."""
    counts = (
        F.struct(
            F.lit(label).alias("label"),
            F.count_if(F.col("mark") == label).alias("by_mark"),
            F.count_if(F.col("result") == label).alias("by_result"),
        )
        for label in LABELS.values()
    )
    return (
        scored.groupBy(*group_cols)
        .agg(F.array(*counts).alias("counts"))
        .select(*group_cols, F.inline("counts"))
    )


def compute_confusion_matrix(scored: DataFrame) -> DataFrame:
    """Return the 3x3 confusion matrix as ``mark, result, n, share_of_mark, share_of_result``.

    On the diagonal, ``share_of_mark`` is recall and ``share_of_result`` is precision.
    """
    cells = []
    for mark, result in product(LABELS.values(), repeat=2):
        matches_mark = F.col("mark") == mark
        matches_result = F.col("result") == result
        n = F.count_if(matches_mark & matches_result)
        cells.append(
            F.struct(
                F.lit(mark).alias("mark"),
                F.lit(result).alias("result"),
                n.alias("n"),
                F.try_divide(n, F.count_if(matches_mark)).alias("share_of_mark"),
                F.try_divide(n, F.count_if(matches_result)).alias("share_of_result"),
            )
        )
    return (
        scored.dropna(subset=["mark", "result"])
        .agg(F.array(*cells).alias("cells"))
        .select(F.inline("cells"))
    )


def summarize_films(scored: DataFrame, films: DataFrame) -> DataFrame:
    """Return each film's mean mark and result, agreement rate and count of opposite-polarity labels (``opposed``)."""
    mark, result = F.col("mark"), F.col("result")
    summary = scored.groupBy("film_id").agg(
        F.count("*").alias("reviews"),
        F.avg(mark).alias("mean_mark"),
        F.avg(result).alias("mean_result"),
        F.count(mark == result).alias("compared"),
        F.avg((mark == result).cast("int")).alias("agreement"),
        F.count_if(mark * result == -1).alias("opposed"),
    )
    with_titles = summary.join(films.select("film_id", "film"), "film_id", "left")
    return with_titles.select("film_id", "film", *summary.columns[1:])


def accuracy(predictions: DataFrame, prediction_col: str) -> DataFrame:
    """Return ``reviews, accuracy, baseline`` over reviews with a mark. ``baseline`` is the majority-class accuracy."""
    mark = F.col("mark")
    majority_share = F.greatest(
        *(F.avg((mark == label).cast("int")) for label in LABELS.values())
    )
    return predictions.agg(
        F.count(mark).alias("reviews"),
        F.avg((mark == F.col(prediction_col)).cast("int")).alias("accuracy"),
        majority_share.alias("baseline"),
    )
