"""Build the latest profile for each user from the full history of member pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE_COLUMNS = ["id", "sex", "bdate", "city_title", "first_seen", "last_seen"]

# Stored profiles keep their source fetch and item index, so that later batches can be compared for recency.
OBSERVATION_SCHEMA = (
    "id bigint, sex int, bdate string, city_title string, first_seen timestamp, last_seen timestamp, "
    "fetch_id bigint, index int"
)


def extract_profile_observations(member_pages: DataFrame) -> DataFrame:
    """Return one row per item with a non-null id, including items from superseded fetches."""
    items = member_pages.select(
        "fetch_id", "fetched_at", F.posexplode("items").alias("index", "item")
    )
    return items.filter(F.col("item.id").isNotNull()).select(
        "item.id",
        "item.sex",
        "item.bdate",
        F.col("item.city.title").alias("city_title"),
        F.col("fetched_at").alias("first_seen"),
        F.col("fetched_at").alias("last_seen"),
        "fetch_id",
        "index",
    )


def merge_sightings(rows: DataFrame) -> DataFrame:
    """Return the latest observation for each user, with the earliest ``first_seen`` timestamp.

    The merge is associative, commutative and idempotent, so batches can arrive out of order or be replayed.
    """
    recency_order = ["last_seen", "fetch_id", (-F.col("index")).alias("earliness")]
    latest_observation = F.max(F.struct(*recency_order, "sex", "bdate", "city_title"))
    return (
        rows.groupBy("id")
        .agg(
            latest_observation.alias("newest"), F.min("first_seen").alias("first_seen")
        )
        .select("id", "first_seen", "newest.*")
        .select(*PROFILE_COLUMNS, "fetch_id", (-F.col("earliness")).alias("index"))
    )


def get_latest_profiles(member_pages: DataFrame) -> DataFrame:
    """Return ``id, sex, bdate, city_title, first_seen, last_seen`` for every user in ``member_pages``."""
    return merge_sightings(extract_profile_observations(member_pages)).select(
        *PROFILE_COLUMNS
    )
