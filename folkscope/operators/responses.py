"""Flatten raw API responses into tables of members, friends, albums, photos and reviews.

Responses are deduplicated to their latest usable fetch while they are still one row each, and only then
exploded. A page holds at most 1,000 items, so a large community or album is distributed across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folkscope.operators.ranking import latest

# Maximum items per page for the social network's listings and for film reviews.
API_PAGE_SIZE = 1_000
REVIEW_PAGE_SIZE = 200
# Maximum number of friends the social network returns per request.
FRIEND_LIST_LIMIT = 10_000

ALBUM_KEYS = ["owner_id", "album_id"]


def get_latest_pages(
    pages: DataFrame, listing_keys: Sequence[str], **columns: Column
) -> DataFrame:
    """Return the latest successful fetch of each page of each listing, with the given derived ``columns``."""
    page_keys = [*listing_keys, "page_offset"]
    successful_pages = pages.filter(F.col("items").isNotNull()).withColumns(columns)
    return latest(
        successful_pages.select(*page_keys, "fetch_id", *columns), page_keys, "fetch_id"
    )


def failed_pages(pages: DataFrame) -> DataFrame:
    """Return the distinct fetches whose ``items`` is null."""
    return pages.filter(F.col("items").isNull()).drop("items").distinct()


def _explode_items(
    pages: DataFrame, listing_keys: Sequence[str], **fields: Column
) -> DataFrame:
    """Return one row per item with its ``pos`` in the listing. Each field is an array with one element per item.

    Fields are shuffled as separate arrays, so column pruning skips reading any that a query does not use.
    """
    first_field, *other_fields = fields
    items = get_latest_pages(pages, listing_keys, **fields).select(
        "*", F.posexplode(first_field).alias("index", "value")
    )
    return items.select(
        *listing_keys,
        (F.col("page_offset").cast("long") + F.col("index")).alias("pos"),
        F.col("value").alias(first_field),
        *(F.get(name, "index").alias(name) for name in other_fields),
    )


def extract_member_items(member_pages: DataFrame) -> DataFrame:
    """Return ``group_id, pos, id, sex, bdate, city_title`` for every item, including those with a null id."""
    return _explode_items(
        member_pages,
        ["group_id"],
        id=F.col("items.id"),
        sex=F.col("items.sex"),
        bdate=F.col("items.bdate"),
        city_title=F.col("items.city.title"),
    )


def members(member_pages: DataFrame) -> DataFrame:
    """Return the rows of :func:`extract_member_items` with a non-null id. Duplicate ids are kept."""
    return extract_member_items(member_pages).filter(F.col("id").isNotNull())


def memberships(member_pages: DataFrame) -> DataFrame:
    """Return the distinct ``group_id, id`` pairs."""
    return members(member_pages).select("group_id", "id").distinct()


def _get_latest_friend_lists(friend_lists: DataFrame, limit: int) -> DataFrame:
    items = F.when(F.col("error").isNull(), F.slice("items", 1, limit))
    return latest(
        friend_lists.select("user_id", "fetch_id", "error", items.alias("items")),
        ["user_id"],
        "fetch_id",
    )


def extract_friend_entries(
    friend_lists: DataFrame, limit: int = FRIEND_LIST_LIMIT
) -> DataFrame:
    """Return ``user_id, pos, friend_id, error`` for each entry in each user's latest list, including duplicates.

    A user whose list is empty or unreadable gets one row with null ``pos`` and ``friend_id``.
    """
    valid_items = F.when(F.array_max("items").isNotNull(), F.col("items"))
    return (
        _get_latest_friend_lists(friend_lists, limit)
        .select(
            "user_id",
            F.posexplode_outer(valid_items).alias("pos", "friend_id"),
            "error",
        )
        .filter(F.col("friend_id").isNotNull() | F.col("pos").isNull())
    )


def extract_friend_sets(
    friend_lists: DataFrame, limit: int = FRIEND_LIST_LIMIT
) -> DataFrame:
    """Return ``id, error, friends`` from each user's latest list. ``friends`` is deduplicated, and empty on error."""
    friends = F.array_except(
        F.coalesce("items", F.array()), F.array(F.lit(None).cast("long"))
    )
    return _get_latest_friend_lists(friend_lists, limit).select(
        F.col("user_id").alias("id"), "error", friends.alias("friends")
    )


def extract_albums(album_pages: DataFrame) -> DataFrame:
    """Return ``owner_id, album_id, size`` for every album in any fetch, using its latest declared size."""
    items = album_pages.select(
        "owner_id", "fetch_id", F.posexplode("items").alias("index", "item")
    )
    recency_order = F.struct("fetch_id", -F.col("index"))
    return (
        items.filter(F.col("item.id").isNotNull())
        .groupBy("owner_id", F.col("item.id").alias("album_id"))
        .agg(F.max_by("item.size", recency_order).alias("size"))
    )


def extract_photos(photo_pages: DataFrame) -> DataFrame:
    """Return ``owner_id, album_id, pos, variants, first_url, last_url`` for every listed photo.

    Size variants are selected by array position only; their dimensions are never compared.
    """
    return _explode_items(
        photo_pages,
        ALBUM_KEYS,
        variants=F.transform(
            "items", lambda photo: F.coalesce(F.array_size(photo.sizes), F.lit(0))
        ),
        first_url=F.transform(
            "items", lambda photo: F.try_element_at(photo.sizes, F.lit(1)).url
        ),
        last_url=F.transform(
            "items", lambda photo: F.try_element_at(photo.sizes, F.lit(-1)).url
        ),
    )


def get_latest_reviews(review_feed: DataFrame) -> DataFrame:
    """Return the latest revision of each review."""
    return latest(review_feed, ["review_id"], "revision")
