"""DuckDB SQL fragments shared by the reference queries. They favour readability over performance."""

from folkscope.plans import DEFAULT_AS_OF

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def percent_sql(numerator: str, denominator: str, decimals: int = 0) -> str:
    """Build SQL for a percentage rounded half to even in integer arithmetic; null unless ``denominator`` > 0."""
    scaled = f"(({numerator})::HUGEINT * {100 * 10**decimals})"
    divisor = f"nullif(greatest({denominator}, 0), 0)"
    round_up = f"2 * ({scaled} % {divisor}) + ({scaled} // {divisor}) % 2 > {divisor}"
    return f"(({scaled} // {divisor} + ({round_up})::INT)::DOUBLE / {10**decimals})"


def sex_split(table: str, group_key: str) -> str:
    """Build a query for the count and percentage of each sex in ``table``, per ``group_key``."""
    return f"""
    SELECT {group_key}, sex_label, n, {percent_sql("n", "total")}::INT AS pct
    FROM (SELECT {group_key}, sex_label, count(*) AS n, sum(count(*)) OVER (PARTITION BY {group_key}) AS total
          FROM {table} WHERE sex IS NOT NULL GROUP BY {group_key}, sex_label)"""


def age_histogram_sql(table: str, group_key: str) -> str:
    """Build a query for the age histogram by sex in ``table``, per ``group_key``."""
    return f"""
    WITH panels AS (
        SELECT {group_key}, sex_label, min(age) AS a, max(age) AS b FROM {table} WHERE sex IS NOT NULL GROUP BY ALL),
    binned AS (
        SELECT {group_key}, sex_label, id, CASE WHEN a = b THEN 12 ELSE least(25 * (age - a) // (b - a), 24) END AS bin
        FROM {table} JOIN panels USING ({group_key}, sex_label)),
    bins AS (
        SELECT {group_key}, sex_label, unnest(range(25))::INT AS bin,
               a - (a = b)::INT / 2 AS lowest, b + (a = b)::INT / 2 AS highest
        FROM panels)
    SELECT {group_key}, sex_label, bin, lowest + bin * (highest - lowest) / 25 AS lo,
           lowest + (bin + 1) * (highest - lowest) / 25 AS hi, count(id) AS n
    FROM bins LEFT JOIN binned USING ({group_key}, sex_label, bin) GROUP BY ALL"""


def top_cities_sql(table: str, group_key: str) -> str:
    """Build a query for the five most common cities in ``table`` plus an ``Other`` bucket, per ``group_key``."""
    return f"""
    WITH biggest AS (
        SELECT {group_key}, city_name, count(*) AS n FROM {table} WHERE city_name <> '' GROUP BY {group_key}, city_name
        QUALIFY row_number() OVER (PARTITION BY {group_key} ORDER BY count(*) DESC, city_name) <= 5),
    totals AS (SELECT {group_key}, count(*) AS total FROM {table} GROUP BY {group_key}),
    slices AS (
        SELECT {group_key}, city_name, false AS is_other, n FROM biggest
        UNION ALL
        SELECT {group_key}, 'Other', true, (total - coalesce(sum(n), 0))::BIGINT
        FROM totals LEFT JOIN biggest USING ({group_key}) GROUP BY {group_key}, total)
    SELECT slices.*, {percent_sql("n", "total")}::INT AS pct FROM slices JOIN totals USING ({group_key})"""


BIRTH_DATE_EXPR = r"""
    CASE WHEN regexp_full_match(bdate, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') AND bdate NOT LIKE '%.0000'
         THEN try_strptime(bdate, '%d.%m.%Y')::DATE END"""

AGE_EXPR = f"greatest(coalesce(date_sub('year', {BIRTH_DATE_EXPR}, DATE '{DEFAULT_AS_OF}'), 0), 0)::INT"

MEMBERS_CTE = f"""
member_items AS (
    SELECT group_id, page_offset::BIGINT + number - 1 AS pos,
           item.id AS id, item.sex AS sex, item.bdate AS bdate, item.city.title AS city_title
    FROM (SELECT group_id, page_offset, unnest(items) AS item, generate_subscripts(items, 1) AS number
          FROM (SELECT * FROM member_pages WHERE items IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY group_id, page_offset ORDER BY fetch_id DESC) = 1))),
members AS (
    SELECT *, coalesce(city_title, '') AS city_name, {AGE_EXPR} AS age,
           CASE sex WHEN 1 THEN 'Female' WHEN 2 THEN 'Male' ELSE sex::VARCHAR END AS sex_label
    FROM member_items WHERE id IS NOT NULL),
memberships AS (SELECT DISTINCT group_id, id FROM members)"""

OVERLAPS_CTE = f"""{MEMBERS_CTE},
comparisons AS (SELECT * FROM run_requests WHERE group_a IS NOT NULL AND group_b IS NOT NULL),
side_a AS (SELECT request_id, members.* FROM comparisons JOIN members ON group_id = group_a),
side_b AS (SELECT request_id, members.* FROM comparisons JOIN members ON group_id = group_b),
pairings AS (SELECT side_a.* FROM side_a JOIN side_b USING (request_id, id)),
audience AS (SELECT DISTINCT request_id, id FROM pairings)"""

PROFILES_CTE = """
profiles AS (
    SELECT item.id AS id, item.sex AS sex, item.bdate AS bdate, item.city.title AS city_title,
           min(fetched_at) OVER (PARTITION BY item.id) AS first_seen, fetched_at AS last_seen
    FROM (SELECT fetch_id, fetched_at, unnest(items) AS item, generate_subscripts(items, 1) AS number
          FROM member_pages)
    WHERE item.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item.id ORDER BY fetched_at DESC, fetch_id DESC, number) = 1)"""

FRIEND_LISTS_CTE = """
lists AS (
    SELECT user_id, error, items[1:10000] AS items FROM friend_lists
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY fetch_id DESC) = 1),
readable AS (SELECT user_id AS id FROM lists WHERE error IS NULL),
entries AS (
    SELECT * FROM (SELECT user_id, generate_subscripts(items, 1) - 1 AS pos, unnest(items) AS friend_id
                   FROM lists WHERE error IS NULL)
    WHERE friend_id IS NOT NULL),
listings AS (SELECT DISTINCT user_id, friend_id FROM entries),
links AS (SELECT user_id AS id, friend_id AS neighbor FROM listings UNION SELECT friend_id, user_id FROM listings)"""

ALBUMS_CTE = """
albums AS (
    SELECT owner_id, item.id AS album_id, item.size AS size
    FROM (SELECT owner_id, fetch_id, unnest(items) AS item, generate_subscripts(items, 1) AS number FROM album_pages)
    WHERE item.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY owner_id, item.id ORDER BY fetch_id DESC, number) = 1)"""

PHOTOS_CTE = """
photos AS (
    SELECT owner_id, album_id, page_offset::BIGINT + number - 1 AS pos, coalesce(len(item.sizes), 0)::INT AS variants,
           item.sizes[1].url AS first_url, item.sizes[-1].url AS last_url
    FROM (SELECT owner_id, album_id, page_offset, unnest(items) AS item, generate_subscripts(items, 1) AS number
          FROM (SELECT * FROM photo_pages WHERE items IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY owner_id, album_id, page_offset
                                           ORDER BY fetch_id DESC) = 1)))"""

ROUTED_MESSAGES_CTE = """
routed AS (
    SELECT DISTINCT message_id, from_user.id AS user_id, sent_at, text,
           CASE text WHEN 'Привет' THEN 'greeting' WHEN 'Пока' THEN 'farewell' WHEN '/help' THEN 'help'
                ELSE 'fallback' END AS rule
    FROM bot_messages WHERE content_type = 'text' AND from_user.id IS NOT NULL)"""

SENTENCES_CTE = rf"""
reviews AS (
    SELECT *, translate(text, chr(160) || chr(10) || chr(9), '   ') AS text_clean FROM review_feed
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY revision DESC) = 1),
pieces AS (
    SELECT review_id, generate_subscripts(found, 1) AS number,
           regexp_replace(unnest(found), '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g') AS sentence
    FROM (SELECT review_id, regexp_extract_all(text_clean, '[^.!?]+[.!?]*') AS found FROM reviews)),
sentences AS (
    SELECT review_id, (row_number() OVER (PARTITION BY review_id ORDER BY number) - 1)::INT AS pos, sentence
    FROM pieces WHERE sentence <> '')"""

SCORED_REVIEWS_CTE = rf"""{SENTENCES_CTE},
tokens AS (
    SELECT review_id, pos, lower(unnest(regexp_extract_all(sentence, '[\p{{L}}\p{{N}}]+')[1:512])) AS token
    FROM sentences),
logits AS (
    SELECT review_id, pos, count(token)::INT AS tokens, coalesce(sum(w_positive), 0) AS a,
           coalesce(sum(w_neutral), 0) AS b, coalesce(sum(w_negative), 0) AS c
    FROM sentences LEFT JOIN tokens USING (review_id, pos) LEFT JOIN word_weights USING (token)
    GROUP BY review_id, pos),
probabilities AS (
    SELECT review_id, pos, tokens, x / (x + y + z) AS positive, y / (x + y + z) AS neutral, z / (x + y + z) AS negative
    FROM (SELECT *, exp(a - greatest(a, b, c)) AS x, exp(b - greatest(a, b, c)) AS y, exp(c - greatest(a, b, c)) AS z
          FROM logits)),
medians AS (
    SELECT review_id, median(positive) AS positive, median(neutral) AS neutral, median(negative) AS negative
    FROM probabilities GROUP BY review_id),
scored AS (
    SELECT review_id, revision, film_id, mark, positive, neutral, negative,
           CASE round(greatest(positive, neutral, negative), 9)
                WHEN round(positive, 9) THEN 1 WHEN round(neutral, 9) THEN 0 WHEN round(negative, 9) THEN -1
           END AS result
    FROM reviews LEFT JOIN medians USING (review_id))"""
