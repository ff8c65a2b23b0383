"""DuckDB SQL equivalents of the :mod:`folkscope.plans.streams` tables after all input has been processed."""

from folkscope.plans.shared_sql import (
    OVERLAPS_CTE,
    ROUTED_MESSAGES_CTE,
    SCORED_REVIEWS_CTE,
)

TEXT_MESSAGES = """
SELECT DISTINCT message_id, chat_id, from_user.id AS from_user_id, text, sent_at
FROM bot_messages WHERE content_type = 'text'"""

OUTBOX = f"""
WITH {ROUTED_MESSAGES_CTE}
SELECT message_id, user_id AS to_user_id,
       CASE rule WHEN 'greeting' THEN 'Привет, сейчас я расскажу тебе гороскоп на сегодня.'
                 WHEN 'farewell' THEN 'Пока, скоро увидимся!'
                 WHEN 'help' THEN 'Напиши Привет или Пока'
                 ELSE 'Я тебя не понимаю. Напиши /help.' END AS reply
FROM routed"""

HOURLY_REPLIES = f"""
WITH {ROUTED_MESSAGES_CTE}
SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start, rule, count(*) AS replies
FROM routed GROUP BY ALL"""

SESSIONS = f"""
WITH {ROUTED_MESSAGES_CTE},
gaps AS (
    SELECT *, epoch(sent_at) - lag(epoch(sent_at)) OVER (PARTITION BY user_id ORDER BY sent_at, message_id) AS gap
    FROM routed),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY sent_at, message_id) AS session
    FROM gaps)
SELECT user_id, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS messages,
       count(*) FILTER (rule = 'fallback') AS fallbacks,
       first(rule ORDER BY sent_at, message_id) AS first_rule, last(rule ORDER BY sent_at, message_id) AS last_rule
FROM numbered GROUP BY user_id, session"""

HOURLY_DOWNLOADS = """
SELECT regexp_extract(url, '://([^/]*)', 1) AS host, to_timestamp(floor(epoch(started_at) / 3600) * 3600) AS hour_start,
       count(*) AS attempts, count(*) - count(content) AS failed,
       coalesce(sum(octet_length(content)), 0)::BIGINT AS bytes
FROM (SELECT DISTINCT * FROM photo_fetches) GROUP BY ALL"""

FILM_LABEL_COUNTS = f"""
WITH {SCORED_REVIEWS_CTE}
SELECT film_id, count(*) AS reviews, count(*) FILTER (result = 1) AS n_positive,
       count(*) FILTER (result = 0) AS n_neutral, count(*) FILTER (result = -1) AS n_negative,
       count(*) - count(result) AS n_unscored
FROM scored GROUP BY film_id"""

OVERLAP_SIZES = f"""
WITH {OVERLAPS_CTE}
SELECT request_id,
       (SELECT count(*) FROM memberships WHERE group_id = group_a) AS a_people,
       (SELECT count(*) FROM memberships WHERE group_id = group_b) AS b_people,
       (SELECT count(*) FROM audience WHERE request_id = c.request_id) AS shared
FROM comparisons c"""
