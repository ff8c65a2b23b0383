"""Extract reviews and review counts from crawled HTML pages."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folkscope.functions.text import strip, text_clean
from folkscope.operators.ranking import latest
from folkscope.session import ship_package
from folkscope.sources import markup

PAGE_KEY = ["film_id", "page"]
REVIEW_KEY = [*PAGE_KEY, "pos"]

REVIEW_PARTS_TYPE = "array<struct<title: string, text: string, good_styled: boolean, bad_styled: boolean>>"


def _parse_html_column(parser: Callable[[str], object], return_type: str) -> Column:
    """Apply ``parser`` to the ``html`` column as a UDF.

    Without Arrow, Spark sends a worker 100 pages at a time. An Arrow batch would hold up to 10,000 and give no
    speedup, because parsing dominates the runtime.
    """
    return F.udf(parser, return_type, useArrow=False)("html")


def _get_latest_pages(review_pages: DataFrame) -> DataFrame:
    return latest(
        review_pages.filter(F.col("html").isNotNull()).select(
            *PAGE_KEY, "fetch_id", "html"
        ),
        PAGE_KEY,
        "fetch_id",
    )


def derive_review_mark(good_styled: Column, bad_styled: Column) -> Column:
    """Derive the author's mark from the styled button, checking "good" first; null if a required button is missing."""
    return (
        F.when(good_styled, 1)
        .when(~good_styled & bad_styled, -1)
        .when(~good_styled & ~bad_styled, 0)
    )


def extract_reviews(review_pages: DataFrame) -> DataFrame:
    """Return ``film_id, page, pos, title, text, mark, broken, missing`` for each review on the latest pages.

    Incomplete reviews are kept with null values, and ``missing`` lists their missing elements.
    """
    ship_package(review_pages.sparkSession)
    parsed_reviews = _parse_html_column(markup.review_parts, REVIEW_PARTS_TYPE)
    good_styled = F.col("review.good_styled")
    bad_styled = F.col("review.bad_styled")
    missing_checks = {
        "title": F.col("review.title").isNull(),
        "text": F.col("review.text").isNull(),
        "good_mark": good_styled.isNull(),
        "bad_mark": ~good_styled & bad_styled.isNull(),
    }
    missing = F.array_compact(
        F.array(
            *(F.when(is_missing, name) for name, is_missing in missing_checks.items())
        )
    )
    return (
        _get_latest_pages(review_pages)
        .select(*PAGE_KEY, F.posexplode(parsed_reviews).alias("pos", "review"))
        .select(
            *REVIEW_KEY,
            "review.title",
            text_clean(F.col("review.text")).alias("text"),
            derive_review_mark(good_styled, bad_styled).alias("mark"),
            (F.size(missing) > 0).alias("broken"),
            missing.alias("missing"),
        )
    )


def extract_review_totals(films: DataFrame, review_pages: DataFrame) -> DataFrame:
    """Return ``film_id, total, status``, parsing the number after the colon in the counter on each film's first page.

    ``status`` is ``ok``, or the reason the total is null: ``no_page``, ``no_counter`` or ``bad_number``.
    """
    ship_package(review_pages.sparkSession)
    counters = _get_latest_pages(review_pages.filter(F.col("page") == 1)).select(
        *PAGE_KEY, _parse_html_column(markup.counter_text, "string").alias("counter")
    )
    total_text = strip(F.split_part("counter", F.lit(":"), F.lit(2)))
    status = (
        F.when(F.col("page").isNull(), "no_page")
        .when(F.col("counter").isNull(), "no_counter")
        .when(F.col("total").isNull(), "bad_number")
        .otherwise("ok")
    )
    return (
        films.join(counters, "film_id", "left")
        .withColumn(
            "total",
            F.when(total_text.rlike(r"\A[0-9]{1,18}\z"), total_text.try_cast("long")),
        )
        .select("film_id", "total", status.alias("status"))
    )
