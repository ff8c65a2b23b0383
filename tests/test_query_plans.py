"""Tests for the physical plan properties that jobs need in order to scale to large tables."""

import re

import pytest

from folkscope.operators import numerals, responses
from folkscope.plans import chat, members, photos, review_feed
from folkscope.sources.tables import Tables
from tests.frames import get_physical_plan


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure("spark.sql.maxMetadataStringLength", 1_000)


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"(?<!Broadcast)Exchange ", plan))


def test_memberships_prune_nested_profile_fields(spark, small_tables):
    plan = get_physical_plan(
        responses.memberships(Tables(spark, small_tables).read("member_pages"))
    )
    assert "items:array<struct<id:bigint>>" in plan


def test_numeral_normalization_does_not_shuffle(spark, small_tables):
    assert (
        count_shuffles(
            get_physical_plan(
                numerals.normalize(Tables(spark, small_tables).read("chapters"))
            )
        )
        == 0
    )


def test_sentence_scoring_shuffles_once_and_prunes_title(spark, small_tables):
    plan = get_physical_plan(review_feed.sentence_scores(spark, small_tables))
    assert count_shuffles(plan) == 1
    assert "title" not in plan


def test_review_sentiment_scans_and_shuffles_feed_once(spark, small_tables):
    plan = get_physical_plan(review_feed.review_sentiment(spark, small_tables))
    assert plan.count("review_feed.parquet") == count_shuffles(plan) == 1


def test_latency_job_prunes_image_content(spark, small_tables):
    assert "content" not in get_physical_plan(
        photos.download_latency_approx(spark, small_tables)
    )


def test_message_filters_are_pushed_down_to_scan(spark, small_tables):
    plan = get_physical_plan(chat.active_senders_approx(spark, small_tables))
    assert "EqualTo(content_type,text)" in plan
    assert "text:string" not in plan


@pytest.mark.parametrize(
    "job",
    [
        members.age_histogram,
        members.city_share_other,
        photos.download_progress,
        photos.album_reconcile,
        review_feed.film_sentiment_summary,
        chat.message_route_backfill,
    ],
)
def test_report_avoids_python_udfs_cross_joins_and_single_partition(
    spark, small_tables, job
):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|SinglePartition",
        get_physical_plan(job(spark, small_tables)),
    )
