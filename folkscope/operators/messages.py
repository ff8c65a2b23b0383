"""Rule-based replies to chat messages, and sender analytics over the message history.

``text_messages`` is the output of :func:`extract_text_messages` and may contain duplicate deliveries of a message.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folkscope.functions.clock import (
    micros_between,
    time_slot,
    utc_date,
    truncate_to_utc_hour,
)
from folkscope.operators.ranking import SLICE_COLUMN, with_range_slices
from folkscope.operators.reach import SKETCH_BITS

SESSION_GAP_SECONDS = 30 * 60
MESSAGE_SORT_KEYS = ["sent_at", "message_id"]


@dataclass(frozen=True)
class ReplyRule:
    """The ``reply`` to a message that exactly matches ``text``. A fallback rule needs no text."""

    name: str
    reply: str
    text: str | None = None


@dataclass(frozen=True)
class MessageRouter:
    """Routes every text to exactly one rule. Matching is on the whole text, case-sensitive and untrimmed."""

    rules: Sequence[ReplyRule]
    fallback: ReplyRule

    def __post_init__(self):
        texts = [rule.text for rule in self.rules]
        if None in texts or len(set(texts)) < len(texts):
            raise ValueError(f"Every rule needs a text of its own: {texts}")

    @property
    def names(self) -> list[str]:
        """The distinct rule names, with the fallback last."""
        return list(dict.fromkeys(rule.name for rule in (*self.rules, self.fallback)))

    def rule(self, text: Column) -> Column:
        """Return the name of the rule that handles ``text``."""
        return self._choose(
            text, {rule.text: rule.name for rule in self.rules}, self.fallback.name
        )

    def reply(self, text: Column) -> Column:
        """Return the reply to ``text``."""
        return self._choose(
            text, {rule.text: rule.reply for rule in self.rules}, self.fallback.reply
        )

    @staticmethod
    def _choose(text: Column, mapping: dict[str, str], default: str) -> Column:
        return F.coalesce(
            *(F.when(text == key, value) for key, value in mapping.items()),
            F.lit(default),
        )


# Reply rules for the horoscope bot.
HOROSCOPE_BOT = MessageRouter(
    rules=(
        ReplyRule(
            "greeting",
            text="Привет",
            reply="Привет, сейчас я расскажу тебе гороскоп на сегодня.",
        ),
        ReplyRule("farewell", text="Пока", reply="Пока, скоро увидимся!"),
        ReplyRule("help", text="/help", reply="Напиши Привет или Пока"),
    ),
    fallback=ReplyRule("fallback", reply="Я тебя не понимаю. Напиши /help."),
)


def extract_text_messages(messages: DataFrame) -> DataFrame:
    """Return ``message_id, chat_id, from_user_id, text, sent_at`` for every delivery of a text message."""
    return messages.filter(F.col("content_type") == "text").select(
        "message_id",
        "chat_id",
        F.col("from_user.id").alias("from_user_id"),
        "text",
        "sent_at",
    )


def filter_messages_with_sender(text_messages: DataFrame) -> DataFrame:
    """Keep messages that have a sender, and rename the sender column to ``user_id``."""
    return text_messages.withColumnRenamed("from_user_id", "user_id").filter(
        F.col("user_id").isNotNull()
    )


def build_replies(text_messages: DataFrame, router: MessageRouter) -> DataFrame:
    """Return ``message_id, to_user_id, reply, sent_at``. Replies go to the sender, even for group chat messages."""
    return filter_messages_with_sender(text_messages).select(
        "message_id",
        F.col("user_id").alias("to_user_id"),
        router.reply(F.col("text")).alias("reply"),
        "sent_at",
    )


def route_messages(text_messages: DataFrame, router: MessageRouter) -> DataFrame:
    """Return ``message_id, user_id, sent_at, rule`` for every delivery. The text is dropped before any shuffle."""
    return filter_messages_with_sender(text_messages).select(
        "message_id", "user_id", "sent_at", router.rule(F.col("text")).alias("rule")
    )


def count_hourly_replies(deduplicated_messages: DataFrame) -> DataFrame:
    """Count ``replies`` per ``hour_start`` and ``rule``."""
    hour = truncate_to_utc_hour(F.col("sent_at")).alias("hour_start")
    return deduplicated_messages.groupBy(hour, "rule").agg(
        F.count("*").alias("replies")
    )


def summarize_sender_history(
    text_messages: DataFrame, router: MessageRouter, hinted_rule: str = "help"
) -> DataFrame:
    """For each ``user_id``, count the messages per rule and the fallbacks immediately followed by ``hinted_rule``.

    To handle skew, a high-volume sender's messages are split into range slices that are aggregated in parallel.
    Only the messages at the boundaries of adjacent slices are then compared.
    """
    is_fallback = F.col("rule") == router.fallback.name
    is_hinted = F.col("rule") == hinted_rule
    rule_counts = {
        f"{name}s": F.count_if(F.col("rule") == name) for name in router.names
    }
    slice_window = Window.partitionBy("user_id", SLICE_COLUMN).orderBy(
        *MESSAGE_SORT_KEYS
    )
    slice_counts = (
        with_range_slices(
            route_messages(text_messages, router).distinct(),
            ["user_id", *MESSAGE_SORT_KEYS],
        )
        .withColumns(
            {
                "hinted_next": F.lead(is_hinted).over(slice_window),
                "number": F.row_number().over(slice_window),
            }
        )
        .groupBy("user_id", SLICE_COLUMN)
        .agg(
            *(count.alias(name) for name, count in rule_counts.items()),
            F.count_if(is_fallback & F.col("hinted_next")).alias("followed"),
            F.count_if(is_fallback & F.col("hinted_next").isNull()).alias(
                "ends_in_fallback"
            ),
            F.count_if(is_hinted & (F.col("number") == 1)).alias("starts_hinted"),
        )
    )
    next_starts_hinted = F.lead("starts_hinted", default=0).over(
        Window.partitionBy("user_id").orderBy(SLICE_COLUMN)
    )
    return (
        slice_counts.withColumn(
            "hints_followed",
            F.col("followed") + F.col("ends_in_fallback") * next_starts_hinted,
        )
        .groupBy("user_id")
        .agg(*(F.sum(name).alias(name) for name in (*rule_counts, "hints_followed")))
    )


def build_partial_sessions(
    deduplicated_messages: DataFrame,
    router: MessageRouter,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Return ``user_id, first, last, messages, fallbacks`` per sender and time bucket of ``gap_seconds``.

    Messages in the same bucket always belong to the same session. Pre-aggregating them leaves even a high-volume
    sender with one row per bucket.
    """
    message = F.struct(*MESSAGE_SORT_KEYS, "rule")
    return deduplicated_messages.groupBy(
        "user_id", time_slot(F.col("sent_at"), gap_seconds).alias("period")
    ).agg(
        F.min(message).alias("first"),
        F.max(message).alias("last"),
        F.count("*").alias("messages"),
        F.count_if(F.col("rule") == router.fallback.name).alias("fallbacks"),
    )


def merge_sessions(
    partial_sessions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge each sender's partial sessions that are at most ``gap_seconds`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("first")
    previous_end = F.max("last.sent_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "opens",
            micros_between(previous_end, F.col("first.sent_at"))
            > gap_seconds * 1_000_000,
        )
        .withColumn(
            "session",
            F.count_if("opens").over(
                user_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("user_id", "session")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("messages").alias("messages"),
            F.sum("fallbacks").alias("fallbacks"),
        )
        .drop("session")
    )


def build_session_report(sessions: DataFrame) -> DataFrame:
    """Return ``user_id, started_at, ended_at, messages, fallbacks, first_rule, last_rule`` for merged sessions."""
    return sessions.select(
        "user_id",
        F.col("first.sent_at").alias("started_at"),
        F.col("last.sent_at").alias("ended_at"),
        "messages",
        "fallbacks",
        F.col("first.rule").alias("first_rule"),
        F.col("last.rule").alias("last_rule"),
    )


def find_frequent_unmatched_texts(
    text_messages: DataFrame, router: MessageRouter, min_share: float = 0.004
) -> DataFrame:
    """Return ``text, messages`` for texts that account for at least ``min_share`` of the messages no rule matches."""
    unmatched = (
        filter_messages_with_sender(text_messages)
        .filter(
            F.col("text").isNotNull()
            & ~F.col("text").isin([rule.text for rule in router.rules])
        )
        .select("message_id", "text")
        .distinct()
    )
    counts = unmatched.groupBy("text").agg(F.count("*").alias("messages"))
    return counts.filter(
        F.col("messages") >= unmatched.agg(F.count("*") * min_share).scalar()
    )


def estimate_active_senders(text_messages: DataFrame, days: int = 7) -> DataFrame:
    """For each date ``sent_on``, count ``messages`` and estimate distinct ``senders`` daily and over trailing ``days``.

    Each date is aggregated into one HyperLogLog sketch, and the rolling window is the union of its daily sketches.
    """
    deduplicated = (
        filter_messages_with_sender(text_messages)
        .select("message_id", "user_id", utc_date(F.col("sent_at")).alias("day"))
        .distinct()
    )
    daily_sketches = deduplicated.groupBy("day").agg(
        F.count("*").alias("n"),
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch"),
    )
    is_same_day = F.col("sent_on") == F.col("day")
    return (
        daily_sketches.withColumn(
            "later", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .withColumn("sent_on", F.date_add("day", "later"))
        .groupBy("sent_on")
        .agg(
            F.sum(F.when(is_same_day, F.col("n"))).alias("messages"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "senders"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(f"senders_{days}d"),
        )
        .filter(F.col("messages").isNotNull())
    )
