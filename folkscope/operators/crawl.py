"""Audit crawl coverage and plan the fetches needed to resume a crawl."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folkscope.functions.numeric import integer_divide
from folkscope.functions.profiles import (
    FEMALE,
    MALE,
    UNKNOWN_CITY,
    parse_birth_date,
    city_name,
)
from folkscope.operators import responses
from folkscope.operators.overlap import PAIR_KEYS, Overlaps
from folkscope.operators.responses import ALBUM_KEYS, API_PAGE_SIZE, REVIEW_PAGE_SIZE

LANDED = "landed"
FAILED = "failed"
MISSING = "missing"

# A birth date shorter than "1.1.1990" cannot include a year.
FULL_DATE_LENGTH = 8
PAGES_PER_BLOCK = 10_000


def page_plan(
    listings: DataFrame, total: Column, page_size: int, extra_page: bool = False
) -> DataFrame:
    """Return one row per 1-based ``page`` needed to cover ``total`` items, with its ``page_offset``.

    With ``extra_page``, a listing that ends exactly on a page boundary gets an additional page to catch
    items added during the crawl. Pages are generated in blocks so that a large total never builds a huge array.
    """
    last_item = F.greatest(total, F.lit(-1)) - (0 if extra_page else 1)
    num_pages = integer_divide(last_item, page_size) + 1
    block = F.explode(F.sequence(F.lit(1), num_pages, F.lit(PAGES_PER_BLOCK)))
    page = F.explode(
        F.sequence("_block", F.least(F.col("_block") + PAGES_PER_BLOCK - 1, num_pages))
    )
    return (
        listings.filter(last_item >= 0)
        .withColumn("_block", block)
        .withColumn("page", page)
        .withColumns(
            {
                "page": F.col("page").cast("int"),
                "page_offset": (F.col("page") - 1) * page_size,
            }
        )
        .drop("_block")
    )


def _add_fetch_status(
    plan: DataFrame, fetches: DataFrame, keys: Sequence[str], payload_column: str
) -> DataFrame:
    attempted = fetches.groupBy(*keys).agg(
        F.bool_or(F.col(payload_column).isNotNull()).alias("_landed")
    )
    status = (
        F.when(F.col("_landed"), LANDED)
        .when(~F.col("_landed"), FAILED)
        .otherwise(MISSING)
    )
    return (
        plan.join(attempted, list(keys), "left")
        .withColumn("status", status)
        .drop("_landed")
    )


def pending_pages(plan: DataFrame) -> DataFrame:
    """Return the pages in ``plan`` that still need to be fetched."""
    return plan.filter(F.col("status") != LANDED)


def _declared_sizes(member_pages: DataFrame) -> DataFrame:
    fetch_id_with_total = F.when(F.col("total_count").isNotNull(), F.col("fetch_id"))
    return member_pages.groupBy("group_id").agg(
        F.max_by("total_count", fetch_id_with_total).alias("declared")
    )


def member_page_plan(
    requests: DataFrame, member_pages: DataFrame, extra_page: bool = False
) -> DataFrame:
    """Return ``group_id, page, page_offset, status``. Only the first page is planned if the size is unknown."""
    requested_groups = requests.select(
        F.explode(F.array(*PAIR_KEYS)).alias("group_id")
    ).dropna()
    communities = _declared_sizes(
        member_pages.unionByName(requested_groups, allowMissingColumns=True)
    )
    plan = page_plan(
        communities, F.coalesce("declared", F.lit(1)), API_PAGE_SIZE, extra_page
    )
    plan = _add_fetch_status(
        plan, member_pages, ["group_id", "page_offset"], "items.id"
    )
    return plan.select("group_id", "page", "page_offset", "status")


def photo_page_plan(albums: DataFrame, photo_pages: DataFrame) -> DataFrame:
    """Return ``owner_id, album_id, page_offset, expected, status``, where ``expected`` is the page's photo count."""
    plan = page_plan(albums, F.col("size"), API_PAGE_SIZE)
    expected = F.least(F.col("size") - F.col("page_offset"), F.lit(API_PAGE_SIZE)).cast(
        "int"
    )
    plan = _add_fetch_status(plan, photo_pages, [*ALBUM_KEYS, "page_offset"], "items")
    return plan.select(*ALBUM_KEYS, "page_offset", expected.alias("expected"), "status")


def review_page_plan(
    films: DataFrame,
    totals: DataFrame,
    review_pages: DataFrame,
    extra_page: bool = False,
) -> DataFrame:
    """Return ``film_id, page, url, status``. A first page fetched without a parsable total is marked as failed."""
    films = films.join(totals.select("film_id", "total"), "film_id", "left")
    plan = page_plan(films, F.coalesce("total", F.lit(1)), REVIEW_PAGE_SIZE, extra_page)
    fetched_without_total = F.col("total").isNull() & (F.col("status") == LANDED)
    return _add_fetch_status(plan, review_pages, ["film_id", "page"], "html").select(
        "film_id",
        "page",
        F.format_string("%spage/%s/", "url", "page").alias("url"),
        F.when(fetched_without_total, FAILED)
        .otherwise(F.col("status"))
        .alias("status"),
    )


def audit_members(member_pages: DataFrame, as_of: date) -> DataFrame:
    """Report declared and listed member counts, duplicate ids and missing or invalid profile fields per community."""
    has_year = F.coalesce(F.length("bdate") >= FULL_DATE_LENGTH, F.lit(False))
    quality_checks = {
        "unknown_sex": ~F.coalesce(F.col("sex").isin(FEMALE, MALE), F.lit(False)),
        "no_city": city_name(F.col("city_title")) == UNKNOWN_CITY,
        "no_year": ~has_year,
        "bad_date": has_year
        & ~F.coalesce(parse_birth_date(F.col("bdate")) <= F.lit(as_of), F.lit(False)),
    }
    has_id = F.col("id").isNotNull()
    counts = {
        "listed": F.count("id"),
        "distinct_ids": F.count_distinct("id"),
        "no_id": F.count_if(~has_id),
        **{
            name: F.count_if(has_id & is_invalid)
            for name, is_invalid in quality_checks.items()
        },
    }
    member_stats = responses.extract_member_items(member_pages).groupBy("group_id")
    member_stats = member_stats.agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return (
        _declared_sizes(member_pages)
        .join(member_stats, "group_id", "left")
        .fillna(0, list(counts))
        .withColumn("complete", F.col("distinct_ids").eqNullSafe(F.col("declared")))
    )


def audit_reviews(totals: DataFrame, reviews: DataFrame) -> DataFrame:
    """Report the ``advertised``, ``extracted``, ``broken`` and ``repeated`` review counts per film.

    A review that shifted to the next page during the crawl appears as a duplicate title and text. The
    crawl is ``complete`` if the deduplicated count equals the advertised count.
    """
    content_hash = F.when(
        F.col("text").isNotNull(), F.sha2(F.to_json(F.struct("title", "text")), 256)
    )
    review_stats = reviews.groupBy("film_id").agg(
        F.count("*").alias("extracted"),
        F.count_if("broken").alias("broken"),
        (F.count("text") - F.count_distinct(content_hash)).alias("repeated"),
    )
    return (
        totals.select("film_id", F.col("total").alias("advertised"))
        .join(review_stats, "film_id", "left")
        .fillna(0, ["extracted", "broken", "repeated"])
        .withColumn(
            "complete",
            (F.col("extracted") - F.col("repeated")).eqNullSafe(F.col("advertised")),
        )
    )


def friend_backlog(overlaps: Overlaps, friend_lists: DataFrame) -> DataFrame:
    """Return ``id, requests, attempts, last_error`` for overlap members whose friend list still needs fetching."""
    attempt_stats = friend_lists.groupBy(F.col("user_id").alias("id")).agg(
        F.count_distinct("fetch_id").alias("attempts"),
        F.max_by("error", "fetch_id").alias("last_error"),
    )
    return (
        overlaps.demand()
        .join(attempt_stats, "id", "left")
        .filter(F.col("attempts").isNull() | F.col("last_error").isNotNull())
        .fillna(0, ["attempts"])
    )
