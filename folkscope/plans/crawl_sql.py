"""DuckDB reference queries for :mod:`folkscope.plans.crawl`."""

from folkscope.plans import DEFAULT_AS_OF
from folkscope.plans.photos_sql import MANIFEST_SQL
from folkscope.plans.shared_sql import (
    ALBUMS_CTE,
    BIRTH_DATE_EXPR,
    MEMBERS_CTE,
    OVERLAPS_CTE,
)

_DECLARED_COUNTS_CTE = """
declarations AS (
    SELECT group_id, total_count AS declared FROM member_pages
    QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY total_count IS NULL, fetch_id DESC) = 1)"""

_FETCH_STATUS_EXPR = "CASE WHEN count(items) > 0 THEN 'landed' WHEN count(fetch_id) > 0 THEN 'failed' ELSE 'missing' END"

MEMBER_AUDIT_SQL = f"""
WITH {MEMBERS_CTE}, {_DECLARED_COUNTS_CTE}
SELECT group_id, declared, count(id) AS listed, count(DISTINCT id) AS distinct_ids, count(pos) - count(id) AS no_id,
       count(id) FILTER (sex IS NULL OR sex NOT IN (1, 2)) AS unknown_sex,
       count(id) FILTER (coalesce(city_title, '') = '') AS no_city,
       count(id) FILTER (coalesce(length(bdate), 0) < 8) AS no_year,
       count(id) FILTER (length(bdate) >= 8 AND ({BIRTH_DATE_EXPR} <= DATE '{DEFAULT_AS_OF}') IS NOT TRUE) AS bad_date,
       coalesce(count(DISTINCT id) = declared, false) AS complete
FROM declarations LEFT JOIN member_items USING (group_id) GROUP BY group_id, declared"""

MEMBER_PAGE_PLAN_SQL = f"""
WITH {_DECLARED_COUNTS_CTE},
communities AS (SELECT group_id FROM member_pages UNION SELECT unnest([group_a, group_b]) FROM run_requests),
needed AS (
    SELECT group_id, unnest(range(0, coalesce(declared, 1), 1000)) AS page_offset
    FROM communities LEFT JOIN declarations USING (group_id) WHERE group_id IS NOT NULL)
SELECT group_id, (page_offset // 1000 + 1)::INT AS page, page_offset, {_FETCH_STATUS_EXPR} AS status
FROM needed LEFT JOIN member_pages USING (group_id, page_offset) GROUP BY group_id, page_offset"""

PHOTO_PAGE_PLAN_SQL = f"""
WITH {ALBUMS_CTE},
needed AS (SELECT *, unnest(range(0, size, 1000)) AS page_offset FROM albums)
SELECT owner_id, album_id, page_offset, least(1000, size - page_offset)::INT AS expected, {_FETCH_STATUS_EXPR} AS status
FROM needed LEFT JOIN photo_pages USING (owner_id, album_id, page_offset)
GROUP BY owner_id, album_id, page_offset, size"""

FRIEND_BACKLOG_SQL = f"""
WITH {OVERLAPS_CTE},
needed AS (SELECT id, count(*) AS requests FROM audience GROUP BY id)
SELECT id, requests, count(DISTINCT fetch_id) AS attempts, first(error ORDER BY fetch_id DESC) AS last_error
FROM needed LEFT JOIN friend_lists ON user_id = id
GROUP BY id, requests HAVING attempts = 0 OR last_error IS NOT NULL"""

OUTSTANDING_DOWNLOADS_SQL = f"""
SELECT url, count(DISTINCT path) AS paths, count(DISTINCT fetch_id) AS attempts,
       first(error ORDER BY fetch_id DESC) AS last_error, first(started_at ORDER BY fetch_id DESC) AS last_started_at
FROM ({MANIFEST_SQL}) LEFT JOIN photo_fetches USING (url)
WHERE url IS NOT NULL GROUP BY url HAVING count(content) = 0"""
