"""Membership churn between the first and latest crawl of each community."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_and_last_pages(member_pages: DataFrame) -> DataFrame:
    """Return each page's member ids from its first (``before``) and latest (``now``) successful fetch."""
    successful_fetches = member_pages.filter(F.col("items").isNotNull()).withColumn(
        "ids", F.col("items.id")
    )
    return successful_fetches.groupBy("group_id", "page_offset").agg(
        F.min_by("ids", "fetch_id").alias("before"),
        F.max_by("ids", "fetch_id").alias("now"),
        (F.min("fetch_id") < F.max("fetch_id")).alias("refetched"),
    )


def membership_flags(pages: DataFrame) -> DataFrame:
    """Return ``group_id, id, before, now``, flagging which snapshots of :func:`first_and_last_pages` list each id."""
    ids_by_flags = {
        (True, True): F.array_intersect("before", "now"),
        (True, False): F.array_except("before", "now"),
        (False, True): F.array_except("now", "before"),
    }
    flagged_ids = F.array(
        *(
            F.struct(F.lit(before), F.lit(now), ids)
            for (before, now), ids in ids_by_flags.items()
        )
    )
    id_lists = pages.select(
        "group_id", F.inline(flagged_ids).alias("before", "now", "ids")
    )
    by_member = (
        id_lists.withColumn("id", F.explode("ids"))
        .filter(F.col("id").isNotNull())
        .groupBy("group_id", "id")
    )
    return by_member.agg(
        F.bool_or("before").alias("before"), F.bool_or("now").alias("now")
    )


def membership_changes(flags: DataFrame) -> DataFrame:
    """Return ``group_id, id, change`` for the members in :func:`membership_flags` who ``joined`` or ``departed``."""
    change = F.when(F.col("now"), "joined").otherwise("departed")
    return flags.filter(F.col("before") != F.col("now")).select(
        "group_id", "id", change.alias("change")
    )


def summarize_churn(pages: DataFrame, flags: DataFrame) -> DataFrame:
    """Return each community's first and latest size, its ``joined`` and ``departed`` counts, and its ``churn`` rate."""
    before, now = F.col("before"), F.col("now")
    conditions = {
        "members_before": before,
        "members_now": now,
        "joined": now & ~before,
        "departed": before & ~now,
    }
    counts = flags.groupBy("group_id").agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    communities = pages.groupBy("group_id").agg(
        F.count_if("refetched").alias("refetched_pages")
    )
    summary = communities.join(counts, "group_id", "left").fillna(0)
    return summary.withColumn("churn", F.try_divide("departed", "members_before"))
