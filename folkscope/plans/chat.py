"""Batch reports on chat message history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from folkscope.operators import messages
from folkscope.operators.messages import HOROSCOPE_BOT, MessageRouter, ReplyRule
from folkscope.sources.tables import Tables


def _texts(spark: SparkSession, source: str) -> DataFrame:
    return messages.extract_text_messages(Tables(spark, source).read("bot_messages"))


def message_route_backfill(
    spark: SparkSession,
    source: str,
    rules: Sequence[ReplyRule] = HOROSCOPE_BOT.rules,
    fallback: ReplyRule = HOROSCOPE_BOT.fallback,
) -> DataFrame:
    """Count rule matches per sender, and how often a fallback reply was followed by a help request."""
    return messages.summarize_sender_history(
        _texts(spark, source), MessageRouter(rules, fallback)
    )


def unmatched_texts_approx(
    spark: SparkSession, source: str, min_share: float = 0.004
) -> DataFrame:
    """Find the most frequent texts that match no rule, as candidates for new rules."""
    return messages.find_frequent_unmatched_texts(
        _texts(spark, source), HOROSCOPE_BOT, min_share
    )


def active_senders_approx(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the bot's daily and weekly active users."""
    return messages.estimate_active_senders(_texts(spark, source))
