"""DuckDB SQL reference queries for :mod:`folkscope.plans.photos`."""

from folkscope.plans.shared_sql import ALBUMS_CTE, PHOTOS_CTE, percent_sql

_ALBUM_REFS_CTE = """
refs AS (
    SELECT request_id,
           try_cast(regexp_extract(replace(pieces[1], 'album', ''), '^-?[0-9]+$') AS BIGINT) AS owner_id,
           try_cast(regexp_extract(pieces[2], '^-?[0-9]+$') AS BIGINT) AS album_id
    FROM (SELECT request_id, string_split(string_split(album_url, '/')[-1], '_') AS pieces
          FROM run_requests WHERE album_url IS NOT NULL))"""

_FOLDER_EXPR = "'saved/album' || owner_id || '_' || album_id"
_FILE_NAME_EXPR = "string_split(string_split(last_url, '/')[-1], '?')[1]"

_MANIFEST_CTE = f"""{_ALBUM_REFS_CTE}, {ALBUMS_CTE}, {PHOTOS_CTE},
known AS (SELECT * FROM photos JOIN albums USING (owner_id, album_id)),
manifest AS (
    SELECT 'album' AS flow, owner_id, album_id, pos, first_url AS url,
           {_FOLDER_EXPR} || '/' || string_split(first_url, '/')[-1] AS path
    FROM known SEMI JOIN refs USING (owner_id, album_id)
    UNION ALL
    SELECT 'owner', owner_id, album_id, pos, last_url, {_FOLDER_EXPR} || '/' || {_FILE_NAME_EXPR}
    FROM known SEMI JOIN refs USING (owner_id))"""

_DOWNLOAD_OUTCOMES_CTE = f"""{_MANIFEST_CTE},
images AS (
    SELECT url, arg_max(octet_length(content), fetch_id) AS length FROM photo_fetches
    WHERE content IS NOT NULL GROUP BY url),
outcomes AS (
    SELECT *, pos = max(if(length IS NULL, NULL, pos)) OVER (PARTITION BY flow, path) AS stored
    FROM manifest LEFT JOIN images USING (url))"""

_FILE_TOTALS_EXPR = """
       count(pos) - count(length) AS failed, count(*) FILTER (stored) AS files,
       coalesce(sum(length) FILTER (stored), 0)::BIGINT AS bytes"""

ALBUM_REFS_SQL = f"WITH {_ALBUM_REFS_CTE} SELECT * FROM refs"

ALBUM_CATALOGUE_SQL = f"WITH {ALBUMS_CTE} SELECT * FROM albums"

PHOTO_CATALOGUE_SQL = f"WITH {PHOTOS_CTE} SELECT * FROM photos"

MANIFEST_SQL = f"WITH {_MANIFEST_CTE} SELECT * FROM manifest"

ALBUM_ARCHIVE_TOTALS_SQL = f"""
WITH {_DOWNLOAD_OUTCOMES_CTE}
SELECT owner_id, album_id, {_FOLDER_EXPR} AS folder, coalesce(size, 0)::BIGINT AS queued,
       coalesce(size, 0) - count(pos) + count(length) AS ok, {_FILE_TOTALS_EXPR}
FROM albums SEMI JOIN refs USING (owner_id, album_id)
LEFT JOIN (FROM outcomes WHERE flow = 'album') USING (owner_id, album_id) GROUP BY owner_id, album_id, size"""

ALBUM_ARCHIVE_FILES_SQL = f"""
WITH {_DOWNLOAD_OUTCOMES_CTE},
newest AS (
    SELECT url, max(fetch_id) AS fetch_id, arg_max(sha256(content), fetch_id) AS sha256 FROM photo_fetches
    WHERE content IS NOT NULL GROUP BY url)
SELECT owner_id, album_id, string_split(url, '/')[-1] AS file_name, fetch_id, length AS bytes, sha256
FROM outcomes JOIN newest USING (url) WHERE flow = 'album' AND stored"""

OWNER_ARCHIVE_TOTALS_SQL = f"""
WITH {_DOWNLOAD_OUTCOMES_CTE},
owners AS (
    SELECT owner_id, count(album_id) AS albums
    FROM (SELECT DISTINCT owner_id FROM refs WHERE owner_id IS NOT NULL) LEFT JOIN albums USING (owner_id)
    GROUP BY owner_id)
SELECT owner_id, albums, count(pos) AS queued, count(length) AS ok, {_FILE_TOTALS_EXPR}
FROM owners LEFT JOIN (FROM outcomes WHERE flow = 'owner') USING (owner_id) GROUP BY owner_id, albums"""

PROGRESS_SQL = f"""
WITH {ALBUMS_CTE}, {PHOTOS_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY owner_id, album_id ORDER BY pos) AS n
    FROM photos JOIN albums USING (owner_id, album_id))
SELECT *, lag(pct, 1, 0) OVER (PARTITION BY owner_id, album_id ORDER BY pos) AS prev_pct
FROM (SELECT owner_id, album_id, pos, n, {percent_sql("n", "size", 2)} AS pct FROM numbered)"""

RECONCILIATION_SQL = f"""
WITH {ALBUMS_CTE}, {PHOTOS_CTE},
images AS (SELECT url FROM photo_fetches WHERE content IS NOT NULL),
checked AS (SELECT *, first_url IN (FROM images) OR last_url IN (FROM images) AS found FROM photos),
counts AS (
    SELECT owner_id, album_id, size AS declared, count(pos) AS listed, count(*) FILTER (found) AS fetched
    FROM albums FULL JOIN checked USING (owner_id, album_id) GROUP BY ALL)
SELECT *, CASE WHEN declared IS NULL THEN 'undeclared' WHEN listed < declared THEN 'short'
               WHEN listed > declared THEN 'over' WHEN fetched < listed THEN 'unfetched' ELSE 'complete' END AS status
FROM counts"""

PATH_COLLISIONS_SQL = f"""
WITH {PHOTOS_CTE}
SELECT owner_id, album_id, {_FILE_NAME_EXPR} AS file_name,
       count(*) AS photos, count(DISTINCT last_url) AS urls, max(pos) AS last_pos
FROM photos WHERE last_url IS NOT NULL GROUP BY ALL HAVING urls > 1"""

DOWNLOAD_TOTALS_SQL = f"""
WITH totals AS (
    SELECT owner_id, album_id, count(DISTINCT fetch_id) AS attempts, count(DISTINCT image) AS queued,
           count(DISTINCT image) FILTER (content IS NOT NULL) AS ok,
           epoch_us(max(ended_at)) - epoch_us(min(started_at)) AS micros
    FROM (SELECT *, concat_ws(' ', owner_id, album_id, url) AS image FROM photo_fetches)
    GROUP BY GROUPING SETS ((owner_id, album_id), ()))
SELECT owner_id, album_id, attempts, queued, ok, queued - ok AS failed,
       sign(micros) * {percent_sql("abs(micros)", "100 * 1000000", 1)} AS elapsed_s
FROM totals"""

DURATIONS_BY_HOST_SQL = """
SELECT regexp_extract(url, '://([^/]*)', 1) AS host,
       list_sort(list((epoch_us(ended_at) - epoch_us(started_at)) / 1000)) AS durations
FROM (SELECT DISTINCT * FROM photo_fetches WHERE ended_at IS NOT NULL) GROUP BY host"""
