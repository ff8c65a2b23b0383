"""Entry points for the streaming jobs.

Each job processes the data available in ``source`` and returns its output table. Rerunning it with the same
``output`` resumes from the checkpoint. If ``every`` is set to a trigger interval, such as ``1 minute``, the job
runs continuously instead. ``checkpoint`` is the checkpoint location and defaults to a directory under ``output``.
"""

from pyspark.sql import DataFrame, SparkSession

from folkscope.plans.review_feed import load_word_weight_scorer
from folkscope.sources.output import Output
from folkscope.sources.tables import Tables
from folkscope.streaming.chat import (
    ChatSessions,
    MessageIngest,
    ReplyCounts,
    ReplyOutbox,
)
from folkscope.streaming.downloads import DownloadMonitor
from folkscope.streaming.overlaps import OverlapSizes
from folkscope.streaming.reviews import FilmSentiment
from folkscope.workspace import releases_stages


def ingest_messages(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkpoint: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest deduplicated text messages from the chat stream into ``messages``."""
    job = MessageIngest(Output.at(spark, output))
    return job.run(Tables(spark, source).stream("bot_messages"), checkpoint, every)


def bot_reply_outbox(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkpoint: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Write exactly one rule-based reply to ``outbox`` for each text message in the chat stream."""
    job = ReplyOutbox(Output.at(spark, output))
    return job.run(Tables(spark, source).stream("bot_messages"), checkpoint, every)


def reply_counts_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkpoint: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count the bot's replies per hour and rule as messages arrive."""
    job = ReplyCounts(Output.at(spark, output))
    return job.run(Tables(spark, source).stream("bot_messages"), checkpoint, every)


def chat_sessions_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkpoint: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each sender's messages as they arrive."""
    job = ChatSessions(Output.at(spark, output))
    return job.run(Tables(spark, source).stream("bot_messages"), checkpoint, every)


def download_monitor_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkpoint: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally aggregate download attempts, failures and bytes per host and hour."""
    job = DownloadMonitor(Output.at(spark, output))
    return job.run(Tables(spark, source).stream("photo_fetches"), checkpoint, every)


def film_sentiment_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkpoint: str | None = None,
    every: str | None = None,
    expected_reviews: int = 0,
) -> DataFrame:
    """Score incoming reviews and update each film's sentiment counts, accounting for edited reviews.

    The first run sizes the state from the backlog of reviews. Set ``expected_reviews`` when running continuously
    with ``every``, or when the volume is expected to grow well beyond that backlog.
    """
    job = FilmSentiment(
        Output.at(spark, output),
        load_word_weight_scorer(spark, source),
        expected_reviews,
    )
    return job.run(Tables(spark, source).stream("review_feed"), checkpoint, every)


@releases_stages
def overlap_size_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkpoint: str | None = None,
    every: str | None = None,
    expected_people: int = 0,
) -> DataFrame:
    """Update the sizes of the requested communities and their overlaps as member pages arrive.

    The first run sizes the state from the number of people in the backlog. Set ``expected_people`` when running
    continuously with ``every``, or when the volume is expected to grow well beyond that backlog.
    """
    tables = Tables(spark, source)
    job = OverlapSizes(
        Output.at(spark, output), tables.read("run_requests"), expected_people
    )
    return job.run(tables.stream("member_pages"), checkpoint, every)
