"""Streaming jobs for chat messages."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folkscope.operators import messages
from folkscope.operators.messages import (
    HOROSCOPE_BOT,
    SESSION_GAP_SECONDS,
    MessageRouter,
)
from folkscope.operators.ranking import latest
from folkscope.sources.append_log import AppendLog
from folkscope.sources.change_table import MergeOnReadTable
from folkscope.sources.output import Output
from folkscope.streaming.job import MicroBatch, StreamStep, StreamJob

MESSAGE_KEY = ["message_id"]

TEXT_MESSAGE_SCHEMA = "message_id bigint, chat_id bigint, from_user_id bigint, text string, sent_at timestamp"
REPLY_SCHEMA = "message_id bigint, to_user_id bigint, reply string, sent_at timestamp"
REPLY_COUNT_SCHEMA = "hour_start timestamp, rule string, replies bigint"
SESSION_BOUNDARY_TYPE = "struct<sent_at: timestamp, message_id: bigint, rule: string>"
SESSION_FRAGMENT_SCHEMA = f"user_id bigint, period bigint, first {SESSION_BOUNDARY_TYPE}, last {SESSION_BOUNDARY_TYPE}, messages bigint, fallbacks bigint"


def _route_and_deduplicate(source: DataFrame, router: MessageRouter) -> DataFrame:
    return messages.route_messages(
        messages.extract_text_messages(source), router
    ).dropDuplicates(MESSAGE_KEY)


class MessageIngest(StreamJob):
    """Ingests each text message exactly once into the ``messages`` table."""

    def __init__(self, output: Output):
        super().__init__(output)
        self.messages = AppendLog(
            self.spark, output.path("messages"), TEXT_MESSAGE_SCHEMA, MESSAGE_KEY
        )

    def steps(self, source: DataFrame, intermediate_path: str) -> Iterator[StreamStep]:
        text_messages = messages.extract_text_messages(source)
        yield StreamStep(
            "messages",
            text_messages,
            lambda batch: batch.append(self.messages, batch.rows),
            once_in=[self.messages],
        )

    def result(self) -> DataFrame:
        return self.messages.read()


class ReplyOutbox(StreamJob):
    """Writes one reply per text message to ``outbox``, and routes messages without a sender to ``unaddressed``."""

    def __init__(self, output: Output, router: MessageRouter = HOROSCOPE_BOT):
        super().__init__(output)
        self.outbox = AppendLog(
            self.spark, output.path("outbox"), REPLY_SCHEMA, MESSAGE_KEY
        )
        self.unaddressed = AppendLog(
            self.spark, output.path("unaddressed"), TEXT_MESSAGE_SCHEMA, MESSAGE_KEY
        )
        self.router = router

    def steps(self, source: DataFrame, intermediate_path: str) -> Iterator[StreamStep]:
        yield StreamStep(
            "replies",
            messages.extract_text_messages(source),
            self._answer,
            once_in=[self.outbox, self.unaddressed],
        )

    def result(self) -> DataFrame:
        return self.outbox.read().drop("sent_at")

    def _answer(self, batch: MicroBatch) -> None:
        batch.append(self.outbox, messages.build_replies(batch.rows, self.router))
        batch.append(
            self.unaddressed, batch.rows.filter(F.col("from_user_id").isNull())
        )


class ReplyCounts(StreamJob):
    """Maintains the number of replies per hour and rule in ``reply_counts``."""

    def __init__(self, output: Output, router: MessageRouter = HOROSCOPE_BOT):
        super().__init__(output)
        keep_latest = partial(latest, keys=["hour_start", "rule"], version="replies")
        self.counts = MergeOnReadTable(
            self.spark, output.path("reply_counts"), REPLY_COUNT_SCHEMA, keep_latest
        )
        self.router = router

    def steps(self, source: DataFrame, intermediate_path: str) -> Iterator[StreamStep]:
        counts = messages.count_hourly_replies(
            _route_and_deduplicate(source, self.router)
        )
        yield StreamStep(
            "counts",
            counts,
            lambda batch: batch.merge(self.counts, batch.rows),
            "update",
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class ChatSessions(StreamJob):
    """Sessionizes each sender's messages. A late message can extend a session or merge two.

    The ``session_pieces`` table aggregates messages per sender and period, so a message updates only one partial
    session, regardless of session length. Adjacent partial sessions are merged on read.
    """

    def __init__(
        self,
        output: Output,
        router: MessageRouter = HOROSCOPE_BOT,
        gap_seconds: int = SESSION_GAP_SECONDS,
    ):
        super().__init__(output)
        keep_latest = partial(latest, keys=["user_id", "period"], version="messages")
        self.pieces = MergeOnReadTable(
            self.spark,
            output.path("session_pieces"),
            SESSION_FRAGMENT_SCHEMA,
            keep_latest,
        )
        self.router = router
        self.gap_seconds = gap_seconds

    def steps(self, source: DataFrame, intermediate_path: str) -> Iterator[StreamStep]:
        partial_sessions = messages.build_partial_sessions(
            _route_and_deduplicate(source, self.router), self.router, self.gap_seconds
        )
        yield StreamStep(
            "pieces",
            partial_sessions,
            lambda batch: batch.merge(self.pieces, batch.rows),
            "update",
        )

    def result(self) -> DataFrame:
        return messages.build_session_report(
            messages.merge_sessions(self.pieces.read(), self.gap_seconds)
        )
