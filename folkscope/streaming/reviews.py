"""Streaming per-film sentiment counts, updated as reviews are added and edited."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folkscope.operators.sentiment import LABELS, Scorer
from folkscope.sources.append_log import AppendLog
from folkscope.sources.change_table import MergeOnReadTable, make_sum_reducer
from folkscope.sources.output import Output
from folkscope.streaming.job import MicroBatch, StreamStep, StreamJob
from folkscope.streaming.net_state import compute_net_changes

REVISION_KEY = ["review_id", "revision"]

LABELLED_REVIEW_SCHEMA = "review_id bigint, revision int, film_id bigint, result int"
FILM_COUNTS_SCHEMA = "film_id bigint, reviews bigint, n_positive bigint, n_neutral bigint, n_negative bigint, n_unscored bigint"


class FilmSentiment(StreamJob):
    """Maintain review counts per film and label in ``film_sentiment``. An edit retracts the previous revision.

    The first step deduplicates and labels revisions, and the second keeps only the latest revision of each review.
    Its state is sized for the review backlog at first startup or for ``expected_reviews``, whichever is larger.
    """

    def __init__(self, output: Output, scorer: Scorer, expected_reviews: int = 0):
        super().__init__(output)
        self.counts = MergeOnReadTable(
            self.spark,
            output.path("film_sentiment"),
            FILM_COUNTS_SCHEMA,
            make_sum_reducer(["film_id"]),
        )
        self.scorer = scorer
        self.expected_reviews = expected_reviews

    def steps(self, source: DataFrame, intermediate_path: str) -> Iterator[StreamStep]:
        labelled_log = AppendLog(
            self.spark,
            intermediate_path,
            LABELLED_REVIEW_SCHEMA,
            REVISION_KEY,
            compacted=False,
        )
        deduplicated_df = source.select(
            *REVISION_KEY, "film_id", "text"
        ).dropDuplicates(REVISION_KEY)
        yield StreamStep(
            "labels",
            deduplicated_df,
            lambda batch: batch.append(
                labelled_log, self.scorer.reviews(batch.rows, REVISION_KEY)
            ),
        )
        yield StreamStep(
            "counts",
            compute_net_changes(
                labelled_log, "review_id", _get_latest_revisions, self.expected_reviews
            ),
            self._count,
        )

    def result(self) -> DataFrame:
        return self.counts.read()

    def _count(self, batch: MicroBatch) -> None:
        """Merge signed deltas into the film counts, retracting each review's old revision and adding its new one."""
        label_deltas = (
            F.when(F.col("result").eqNullSafe(label), F.col("sign"))
            .otherwise(0)
            .alias(f"n_{name}")
            for name, label in {**LABELS, "unscored": None}.items()
        )
        batch.merge(
            self.counts,
            batch.rows.select("film_id", F.col("sign").alias("reviews"), *label_deltas),
        )


def _get_latest_revisions(versions: pd.DataFrame) -> pd.DataFrame:
    return versions.sort_values("revision", ascending=False).drop_duplicates(
        "review_id"
    )
