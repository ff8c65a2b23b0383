"""DuckDB reference queries for :mod:`folkscope.plans.communities`. ``EXACT_*`` are baselines for approximate jobs."""

from folkscope.plans.shared_sql import (
    MEMBERS_CTE,
    OVERLAPS_CTE,
    age_histogram_sql,
    top_cities_sql,
    percent_sql,
    sex_split,
)


def _build_top_list_sql(column: str, sentinel: str) -> str:
    return f"""
    SELECT request_id, cohort, list({column} ORDER BY place) AS top
    FROM (SELECT request_id, cohort, {column},
                 row_number() OVER (PARTITION BY request_id, cohort ORDER BY count(*) DESC, {column}) AS place
          FROM people GROUP BY request_id, cohort, {column})
    WHERE place <= 6 AND {column} <> {sentinel} GROUP BY request_id, cohort"""


_COHORT_MEMBERS_CTE = f"""{OVERLAPS_CTE},
people AS (
    SELECT 'a' AS cohort, * FROM side_a
    UNION ALL SELECT 'b', * FROM side_b
    UNION ALL SELECT 'overlap', * FROM pairings)"""

COHORT_SEX_SPLIT_SQL = (
    f"WITH {_COHORT_MEMBERS_CTE} FROM ({sex_split('people', 'request_id, cohort')})"
)

COHORT_AGE_HISTOGRAM_SQL = f"WITH {_COHORT_MEMBERS_CTE} FROM ({age_histogram_sql('people', 'request_id, cohort')})"

COHORT_CITY_SHARES_SQL = f"WITH {_COHORT_MEMBERS_CTE} FROM ({top_cities_sql('people', 'request_id, cohort')})"

AUDIENCE_REPORT_SQL = f"""
WITH {_COHORT_MEMBERS_CTE},
cohorts AS (SELECT request_id, unnest(['a', 'b', 'overlap']) AS cohort FROM comparisons),
sizes AS (
    SELECT request_id, cohort, count(id) AS n, count(*) FILTER (sex = 1) AS female
    FROM cohorts LEFT JOIN people USING (request_id, cohort) GROUP BY request_id, cohort),
cities AS ({_build_top_list_sql("city_name", "''")}),
ages AS ({_build_top_list_sql("age", "0")})
SELECT request_id, cohort, n, female, {percent_sql("female", "n", 3)} AS female_pct,
       n - female AS male, {percent_sql("n - female", "n", 3)} AS male_pct,
       coalesce(cities.top, []) AS top_cities, coalesce(ages.top, []) AS top_ages
FROM sizes LEFT JOIN cities USING (request_id, cohort) LEFT JOIN ages USING (request_id, cohort)"""

OVERLAP_MEMBERS_SQL = (
    f"WITH {OVERLAPS_CTE} SELECT request_id, id, sex, bdate, city_title FROM pairings"
)

OVERLAP_TOP_CITIES_SQL = f"""
WITH {OVERLAPS_CTE}
SELECT request_id, city_name,
       row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, city_name)::INT AS place, count(*) AS n
FROM pairings GROUP BY request_id, city_name QUALIFY place <= 6 AND city_name <> ''"""

OVERLAP_TOP_AGES_SQL = f"""
WITH {OVERLAPS_CTE}
SELECT request_id, age,
       row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, age)::INT AS place, count(*) AS n
FROM pairings GROUP BY request_id, age QUALIFY place <= 6 AND age <> 0"""

CITY_LIFT_SQL = f"""
WITH {OVERLAPS_CTE},
cities AS (
    SELECT a.request_id, city_name, count(*) AS members, count(audience.id) AS shared
    FROM side_a a LEFT JOIN audience ON audience.request_id = a.request_id AND audience.id = a.id GROUP BY ALL)
SELECT *, (shared / nullif(sum(shared) OVER request, 0)) / (members / sum(members) OVER request) AS lift
FROM cities WINDOW request AS (PARTITION BY request_id) QUALIFY shared > 0"""

_ALL_PAIRS_CTE = f"""{MEMBERS_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY group_id) AS size FROM memberships),
pairs AS (
    SELECT a.group_id AS group_a, b.group_id AS group_b, count(*) AS shared,
           count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM sized a JOIN sized b ON a.id = b.id AND a.group_id <> b.group_id
    GROUP BY a.group_id, b.group_id, a.size, b.size)"""

NEAREST_COMMUNITIES_SQL = f"""
WITH {_ALL_PAIRS_CTE}
SELECT group_a AS group_id, group_b AS other_group_id,
       row_number() OVER (PARTITION BY group_a ORDER BY shared DESC, group_b)::INT AS place, shared, jaccard
FROM pairs QUALIFY place <= 10"""

EXACT_NEAR_DUPLICATES_SQL = f"WITH {_ALL_PAIRS_CTE} SELECT * FROM pairs WHERE group_a < group_b AND jaccard >= 0.5"

EXACT_REACH_SQL = f"""
WITH {MEMBERS_CTE}
SELECT city_name, count(*) AS memberships, count(DISTINCT id) AS people FROM members GROUP BY ROLLUP (city_name)"""
