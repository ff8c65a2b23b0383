"""DuckDB SQL reference queries for :mod:`folkscope.plans.review_feed`."""

from folkscope.plans.shared_sql import SCORED_REVIEWS_CTE, SENTENCES_CTE

EXPORTED_REVIEWS = f"""
WITH {SENTENCES_CTE}
SELECT review_id, coalesce(film, '') AS film, coalesce(title, '') AS title, coalesce(text, '') AS text, mark
FROM reviews LEFT JOIN films USING (film_id)"""

CLEAN_TEXTS = f"WITH {SENTENCES_CTE} SELECT review_id, text_clean FROM reviews"

NUMBERED_SENTENCES = f"WITH {SENTENCES_CTE} SELECT * FROM sentences"

SENTENCE_SCORES = f"WITH {SCORED_REVIEWS_CTE} SELECT * FROM probabilities"

REVIEW_SENTIMENT = f"WITH {SCORED_REVIEWS_CTE} SELECT * EXCLUDE (revision) FROM scored"

CURRENT_SCORES = f"WITH {SCORED_REVIEWS_CTE} SELECT * FROM scored"

CORRELATIONS = f"""
WITH {SCORED_REVIEWS_CTE},
stacked AS (
    SELECT review_id, unnest(['mark', 'positive', 'neutral', 'negative', 'result']) AS name,
           unnest([mark, positive, neutral, negative, result]) AS value
    FROM (SELECT * FROM scored UNION ALL BY NAME SELECT NULL AS review_id))
SELECT a.name AS col_a, b.name AS col_b, count(a.value + b.value) AS n,
       nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS r
FROM stacked a JOIN stacked b ON a.review_id IS NOT DISTINCT FROM b.review_id GROUP BY a.name, b.name"""

CONFUSION = f"""
WITH {SCORED_REVIEWS_CTE},
grid AS (SELECT mark, unnest([1, 0, -1]) AS result FROM (SELECT unnest([1, 0, -1]) AS mark)),
cells AS (SELECT mark, result, count(review_id) AS n FROM grid LEFT JOIN scored USING (mark, result) GROUP BY ALL)
SELECT *, n / nullif(sum(n) OVER (PARTITION BY mark), 0) AS share_of_mark,
       n / nullif(sum(n) OVER (PARTITION BY result), 0) AS share_of_result
FROM cells"""

FILM_SUMMARY = f"""
WITH {SCORED_REVIEWS_CTE}
SELECT film_id, film, count(*) AS reviews, avg(mark) AS mean_mark, avg(result) AS mean_result,
       count(mark + result) AS compared, count(*) FILTER (mark = result) / nullif(count(mark + result), 0) AS agreement,
       count(*) FILTER (abs(mark - result) = 2) AS opposed
FROM scored LEFT JOIN films USING (film_id) GROUP BY film_id, film"""
