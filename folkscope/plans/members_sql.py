"""DuckDB reference queries for :mod:`folkscope.plans.members`."""

from folkscope.plans.shared_sql import (
    MEMBERS_CTE,
    PROFILES_CTE,
    age_histogram_sql,
    top_cities_sql,
    percent_sql,
    sex_split,
)

MEMBER_TABLE_SQL = (
    f"WITH {MEMBERS_CTE} SELECT group_id, pos, id, sex, bdate, city_title FROM members"
)

CURRENT_PROFILES_SQL = f"WITH {PROFILES_CTE} SELECT * FROM profiles"

ENRICHED_MEMBERS_SQL = f"WITH {MEMBERS_CTE} SELECT group_id, pos, id, city_name, age, sex_label FROM members"

WOMEN_WITH_CITY_AND_AGE_SQL = f"""
WITH {MEMBERS_CTE}
SELECT group_id, pos, id, city_name, age FROM members WHERE sex = 1 AND city_name <> '' AND age <> 0"""

HIGHEST_IDS_SQL = f"""
WITH {MEMBERS_CTE}
SELECT group_id, row_number() OVER (PARTITION BY group_id ORDER BY id DESC, pos)::INT AS place,
       id, sex, bdate, city_title
FROM members QUALIFY place <= 5"""

TOP_CITIES_SQL = f"""
WITH {MEMBERS_CTE}
SELECT group_id, city_name, row_number() OVER (PARTITION BY group_id ORDER BY count(*) DESC, city_name)::INT AS place,
       count(*) AS n
FROM members GROUP BY group_id, city_name QUALIFY place <= 6 AND city_name <> ''"""

TOP_AGES_SQL = f"""
WITH {MEMBERS_CTE}
SELECT group_id, age, row_number() OVER (PARTITION BY group_id ORDER BY count(*) DESC, age)::INT AS place,
       count(*) AS n
FROM members GROUP BY group_id, age QUALIFY place <= 6 AND age <> 0"""

VALUE_COUNTS_SQL = f"""
WITH {MEMBERS_CTE}
SELECT group_id, 'city' AS field, city_name AS value, count(*) AS n FROM members GROUP BY group_id, city_name
UNION ALL
SELECT group_id, 'age', age::VARCHAR, count(*) FROM members GROUP BY group_id, age"""

SEX_SHARE_SQL = f"""
WITH {MEMBERS_CTE}
SELECT group_id, n, female, {percent_sql("female", "n", 3)} AS female_pct,
       n - female AS male, {percent_sql("n - female", "n", 3)} AS male_pct
FROM (SELECT group_id, count(*) AS n, count(*) FILTER (sex = 1) AS female FROM members GROUP BY group_id)"""

SEX_DISTRIBUTION_SQL = f"WITH {MEMBERS_CTE} FROM ({sex_split('members', 'group_id')})"

AGE_HISTOGRAM_SQL = (
    f"WITH {MEMBERS_CTE} FROM ({age_histogram_sql('members', 'group_id')})"
)

CITY_SHARES_SQL = f"WITH {MEMBERS_CTE} FROM ({top_cities_sql('members', 'group_id')})"

CHURN_SQL = """
WITH landed AS (
    SELECT *, min(fetch_id) OVER page AS first, max(fetch_id) OVER page AS last
    FROM member_pages WHERE items IS NOT NULL WINDOW page AS (PARTITION BY group_id, page_offset)),
people AS (
    SELECT group_id, item.id, bool_or(fetch_id = first) AS was_in, bool_or(fetch_id = last) AS is_in
    FROM (SELECT *, unnest(items) AS item FROM landed) WHERE item.id IS NOT NULL GROUP BY ALL),
communities AS (
    SELECT group_id, count(DISTINCT page_offset) FILTER (first < last) AS refetched_pages FROM landed GROUP BY ALL)
SELECT *, departed / nullif(members_before, 0) AS churn
FROM (SELECT group_id, refetched_pages, count(*) FILTER (was_in) AS members_before,
             count(*) FILTER (is_in) AS members_now, count(*) FILTER (is_in AND NOT was_in) AS joined,
             count(*) FILTER (was_in AND NOT is_in) AS departed
      FROM communities LEFT JOIN people USING (group_id) GROUP BY ALL)"""
