"""DuckDB reference queries for :mod:`folkscope.plans.chat`. ``EXACT_*`` is the baseline for approximate jobs."""

from folkscope.plans.shared_sql import ROUTED_MESSAGES_CTE

SENDER_HISTORY_SQL = f"""
WITH {ROUTED_MESSAGES_CTE}
SELECT user_id, count(*) FILTER (rule = 'greeting') AS greetings, count(*) FILTER (rule = 'farewell') AS farewells,
       count(*) FILTER (rule = 'help') AS helps, count(*) FILTER (rule = 'fallback') AS fallbacks,
       count(*) FILTER (rule = 'fallback' AND next_rule = 'help') AS hints_followed
FROM (SELECT *, lead(rule) OVER (PARTITION BY user_id ORDER BY sent_at, message_id) AS next_rule FROM routed)
GROUP BY user_id"""

FREQUENT_UNMATCHED_TEXTS_SQL = f"""
WITH {ROUTED_MESSAGES_CTE}
SELECT text, count(*) AS messages FROM routed WHERE rule = 'fallback' AND text IS NOT NULL
GROUP BY text QUALIFY count(*) >= 0.004 * sum(count(*)) OVER ()"""

EXACT_ACTIVE_SENDERS_SQL = f"""
WITH {ROUTED_MESSAGES_CTE},
dated AS (SELECT user_id, make_timestamp(epoch_us(sent_at))::DATE AS sent_on FROM routed)
SELECT sent_on, count(*) AS messages, count(DISTINCT user_id) AS senders,
       (SELECT count(DISTINCT user_id) FROM dated WHERE sent_on BETWEEN day.sent_on - 6 AND day.sent_on) AS senders_7d
FROM dated day GROUP BY sent_on"""
