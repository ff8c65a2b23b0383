"""Crawl audits, and the backlogs a fetcher uses to resume an interrupted crawl."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from folkscope.operators import crawl, downloads, responses
from folkscope.plans import DEFAULT_AS_OF
from folkscope.plans.communities import load_requested_overlaps
from folkscope.plans.photos import requested_manifest
from folkscope.sources.output import Output
from folkscope.sources.review_pages import extract_review_totals, extract_reviews
from folkscope.sources.tables import Tables


def _save_page_plan(plan: DataFrame, name: str, output: str | None) -> DataFrame:
    """Write a page plan to ``{name}_plan`` and its pending pages to ``{name}s_to_fetch``."""
    sink = Output.at(plan.sparkSession, output)
    saved_plan = sink.write(f"{name}_plan", plan)
    sink.write(f"{name}s_to_fetch", crawl.pending_pages(saved_plan))
    return saved_plan


def member_crawl_audit(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Reconcile each community's crawled members with its declared size, and count missing or invalid fields."""
    return crawl.audit_members(Tables(spark, source).read("member_pages"), as_of)


def review_crawl_audit(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each film's extracted reviews with its declared total, and count incomplete and duplicate reviews."""
    tables = Tables(spark, source)
    pages = tables.read("review_pages")
    return crawl.audit_reviews(
        extract_review_totals(tables.read("films"), pages), extract_reviews(pages)
    )


def member_page_plan(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    extra_page: bool = False,
) -> DataFrame:
    """List the pages required for each community, and write the pending ones to ``member_pages_to_fetch``."""
    tables = Tables(spark, source)
    plan = crawl.member_page_plan(
        tables.read("run_requests"), tables.read("member_pages"), extra_page
    )
    return _save_page_plan(plan, "member_page", output)


def photo_page_plan(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List the pages required for each album, and write the pending ones to ``photo_pages_to_fetch``."""
    tables = Tables(spark, source)
    plan = crawl.photo_page_plan(
        responses.extract_albums(tables.read("album_pages")), tables.read("photo_pages")
    )
    return _save_page_plan(plan, "photo_page", output)


def review_page_plan(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    extra_page: bool = False,
) -> DataFrame:
    """List the review pages required for each film, and write the pending ones to ``review_pages_to_fetch``."""
    tables = Tables(spark, source)
    films = tables.read("films")
    pages = tables.read("review_pages")
    plan = crawl.review_page_plan(
        films, extract_review_totals(films, pages), pages, extra_page
    )
    return _save_page_plan(plan, "review_page", output)


def friend_fetch_backlog(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the overlap members whose friend list fetch is missing or failed to ``friend_lists_to_fetch``."""
    backlog = crawl.friend_backlog(
        load_requested_overlaps(spark, source),
        Tables(spark, source).read("friend_lists"),
    )
    return Output.at(spark, output).write("friend_lists_to_fetch", backlog)


def photo_download_resume(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the image URLs that have not been downloaded yet to ``photos_to_fetch``."""
    pending = downloads.pending_downloads(
        requested_manifest(spark, source), Tables(spark, source).read("photo_fetches")
    )
    return Output.at(spark, output).write("photos_to_fetch", pending)
