"""Profile and review score tables, updated incrementally from batches of new responses."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folkscope.operators import profiles, responses
from folkscope.operators.ranking import latest
from folkscope.operators.sentiment import Scorer
from folkscope.sources.change_table import MergeOnReadTable

SCORE_SCHEMA = (
    "review_id bigint, revision int, film_id bigint, mark int, "
    "positive double, neutral double, negative double, result int"
)


class ProfileStore:
    """Stores the current profile of each user. Upserts are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = MergeOnReadTable(
            spark, path, profiles.OBSERVATION_SCHEMA, profiles.merge_sightings
        )

    def upsert(self, member_pages: DataFrame) -> None:
        """Insert new users and update existing ones. An older page never overwrites a newer stored profile."""
        self.table.merge(profiles.extract_profile_observations(member_pages))

    def read(self) -> DataFrame:
        """Return ``id, sex, bdate, city_title, first_seen, last_seen``."""
        return self.table.read().select(*profiles.PROFILE_COLUMNS)


class ScoreStore:
    """Stores sentiment scores for the latest revision of each review. Stored revisions are never rescored."""

    def __init__(self, spark: SparkSession, path: str, scorer: Scorer):
        self.table = MergeOnReadTable(
            spark,
            path,
            SCORE_SCHEMA,
            partial(latest, keys=["review_id"], version="revision"),
        )
        self.scorer = scorer

    def upsert(self, review_feed: DataFrame) -> None:
        """Score and upsert the reviews that are new or have a higher revision than the stored one."""
        stored = self.table.read(matching=review_feed.select("review_id"))
        incoming = responses.get_latest_reviews(
            review_feed.select("review_id", "revision", "film_id", "mark", "text")
        )
        joined = incoming.join(
            stored.select("review_id", F.col("revision").alias("stored")),
            "review_id",
            "left",
        )
        new_or_updated = joined.filter(
            F.col("stored").isNull() | (F.col("revision") > F.col("stored"))
        ).drop("stored")
        self.table.merge(self.scorer.reviews(new_or_updated, ["review_id"]))

    def read(self) -> DataFrame:
        """Return ``review_id, revision, film_id, mark, positive, neutral, negative, result``."""
        return self.table.read()
