"""Tests for chat message routing, sessionization and aggregation. All messages are synthetic."""

from datetime import datetime, timedelta, timezone

import pytest

from folkscope.operators import messages
from folkscope.operators.messages import HOROSCOPE_BOT, MessageRouter, ReplyRule
from folkscope.plans import chat, chat_sql
from folkscope.streaming.chat import TEXT_MESSAGE_SCHEMA
from tests.compare import run_sql
from tests.frames import evaluate_column_function, make_df, collect_sorted_rows

NOON = datetime(2024, 6, 1, 12, tzinfo=timezone.utc)


def make_messages_df(spark, *timed_texts: tuple[float, str]):
    rows = [
        (i, 1, 1, text, NOON + timedelta(seconds=offset_seconds))
        for i, (offset_seconds, text) in enumerate(timed_texts)
    ]
    return make_df(spark, TEXT_MESSAGE_SCHEMA, rows)


def test_router_rejects_rules_with_duplicate_text():
    with pytest.raises(ValueError, match="text of its own"):
        MessageRouter(
            [ReplyRule("one", "1", text="hi"), ReplyRule("two", "2", text="hi")],
            ReplyRule("other", "?"),
        )


def test_rule_matching_is_case_and_whitespace_sensitive(spark):
    matched_rules = evaluate_column_function(
        spark, HOROSCOPE_BOT.rule, ["Привет", "Пока", "/help", "привет", "/help ", None]
    )
    assert matched_rules == [
        "greeting",
        "farewell",
        "help",
        "fallback",
        "fallback",
        "fallback",
    ]


def test_counts_hints_across_slices_of_same_second_burst(spark, as_if_large):
    router = MessageRouter(
        [ReplyRule("help", "Try again.", text="?")], ReplyRule("miss", "Send ?")
    )
    for prefix in ([], [(0, "?")]):
        burst_df = make_messages_df(spark, *prefix, *[(0, "what"), (0, "?")] * 101)
        assert collect_sorted_rows(
            messages.summarize_sender_history(burst_df, router)
        ) == [(1, 101 + len(prefix), 101, 101)]


def test_gap_of_exactly_thirty_minutes_continues_session(spark):
    messages_df = make_messages_df(
        spark, (0, "Привет"), (1_800, "?"), (1_800, "Пока"), (3_600.5, "/help")
    )
    partial_sessions_df = messages.build_partial_sessions(
        messages.route_messages(messages_df, HOROSCOPE_BOT), HOROSCOPE_BOT
    )
    sessions_df = messages.build_session_report(
        messages.merge_sessions(partial_sessions_df)
    )
    assert [row[3:] for row in collect_sorted_rows(sessions_df)] == [
        (3, 1, "greeting", "farewell"),
        (1, 0, "help", "help"),
    ]


@pytest.mark.parametrize("folder", ["large_tables", "made_up_tables"])
def test_approx_active_senders_are_within_tolerance(spark, request, folder):
    tables = request.getfixturevalue(folder)
    exact = sorted(
        tuple(row.values())
        for row in run_sql(chat_sql.EXACT_ACTIVE_SENDERS_SQL, tables).to_pylist()
    )
    estimates = collect_sorted_rows(chat.active_senders_approx(spark, tables))
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    assert [row[2:] for row in estimates] == [
        pytest.approx(row[2:], rel=0.03) for row in exact
    ]
