"""Reports on the image download log. None of them shuffles the image content."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folkscope.functions import urls
from folkscope.functions.clock import micros_between, truncate_to_utc_hour
from folkscope.operators.responses import ALBUM_KEYS

LATENCY_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def audit_downloads(fetches: DataFrame) -> DataFrame:
    """Report ``attempts``, the ``queued``, ``ok`` and ``failed`` URL counts, and ``elapsed_s`` per album.

    Includes a grand total row with null album keys.
    """
    images = fetches.groupBy(*ALBUM_KEYS, "url").agg(
        F.count_distinct("fetch_id").alias("attempts"),
        F.bool_or(F.col("content").isNotNull()).alias("ok"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    )
    totals = [
        F.coalesce(F.sum("attempts"), F.lit(0)).alias("attempts"),
        F.count("*").alias("queued"),
        F.count_if("ok").alias("ok"),
        F.count_if(~F.col("ok")).alias("failed"),
        F.bround(micros_between(F.min("started_at"), F.max("ended_at")) / 1e6, 1).alias(
            "elapsed_s"
        ),
    ]
    return (
        images.groupBy(*ALBUM_KEYS)
        .agg(*totals)
        .unionByName(images.agg(*totals), allowMissingColumns=True)
    )


def pending_downloads(manifest: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return ``manifest`` URLs with no successful download, their ``paths`` and ``attempts`` counts and last attempt."""
    path_counts = (
        manifest.filter(F.col("url").isNotNull())
        .groupBy("url")
        .agg(F.count_distinct("path").alias("paths"))
    )
    attempt_stats = fetches.groupBy("url").agg(
        F.count_distinct("fetch_id").alias("attempts"),
        F.max_by("error", "fetch_id").alias("last_error"),
        F.max_by("started_at", "fetch_id").alias("last_started_at"),
        F.count("content").alias("successes"),
    )
    joined = path_counts.join(attempt_stats, "url", "left").fillna(
        0, ["attempts", "successes"]
    )
    return joined.filter(F.col("successes") == 0).drop("successes")


def latency_by_host(fetches: DataFrame) -> DataFrame:
    """Return the finished download count ``n`` and approximate latency quantiles per ``host``."""
    durations = fetches.filter(F.col("ended_at").isNotNull()).select(
        "fetch_id",
        urls.host(F.col("url")).alias("host"),
        (micros_between(F.col("started_at"), F.col("ended_at")) / 1000).alias("ms"),
    )
    estimates = F.percentile_approx(
        "ms", list(LATENCY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantiles = (
        estimates[index].alias(name) for index, name in enumerate(LATENCY_QUANTILES)
    )
    return durations.distinct().groupBy("host").agg(F.count("*").alias("n"), *quantiles)


def extract_transfers(fetches: DataFrame) -> DataFrame:
    """Return ``fetch_id, started_at, host, size``, where ``size`` is null for failed downloads."""
    host = urls.host(F.col("url")).alias("host")
    return fetches.select(
        "fetch_id", "started_at", host, F.length("content").alias("size")
    )


def hourly_load(distinct_transfers: DataFrame) -> DataFrame:
    """Aggregate ``attempts, failed, bytes`` by ``host`` and ``hour_start``."""
    return distinct_transfers.groupBy(
        "host", truncate_to_utc_hour(F.col("started_at")).alias("hour_start")
    ).agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("size").isNull()).alias("failed"),
        F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"),
    )
