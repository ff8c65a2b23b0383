"""DuckDB SQL reference queries for :mod:`folkscope.plans.numerals`, using a lookup table of all 3,999 numerals."""

_TOKENS_CTE = r"""
digits AS (SELECT ['', 'I', 'II', 'III', 'IV', 'V', 'VI', 'VII', 'VIII', 'IX'] AS spelling),
spelled AS (
    SELECT value::INT AS value,
           repeat('M', value // 1000) || translate(spelling[value // 100 % 10 + 1], 'IVX', 'CDM')
           || translate(spelling[value // 10 % 10 + 1], 'IVX', 'XLC') || spelling[value % 10 + 1] AS numeral
    FROM (SELECT spelling, unnest(range(1, 4000)) AS value FROM digits)),
numerals AS (
    SELECT numeral, value, sum([1, 5, 10, 50, 100, 500, 1000][strpos('IVXLCDM', letter)]) AS letter_sum
    FROM (SELECT *, unnest(string_split(numeral, '')) AS letter FROM spelled) GROUP BY numeral, value),
pieces AS (
    SELECT * FROM (
        SELECT doc_id, generate_subscripts(found, 1) AS number, unnest(found) AS piece
        FROM (SELECT doc_id, regexp_extract_all(text, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+') AS found FROM chapters)
    ) LEFT JOIN numerals ON numeral = piece)"""


def _build_rewrite_sql(value_col: str, count_col: str) -> str:
    return f"""
WITH {_TOKENS_CTE},
rewritten AS (
    SELECT doc_id, string_agg(coalesce({value_col}::VARCHAR, piece), '' ORDER BY number) AS joined,
           count(numeral) AS replaced, count(*) FILTER (value <> letter_sum) AS differing
    FROM pieces GROUP BY doc_id)
SELECT doc_id, coalesce(joined, text) AS text_norm, coalesce({count_col}, 0) AS {count_col}
FROM chapters LEFT JOIN rewritten USING (doc_id)"""


NORMALIZED_SQL = _build_rewrite_sql("value", "replaced")

NORMALIZED_ADDITIVE_SQL = _build_rewrite_sql("letter_sum", "differing")

MENTIONS_SQL = rf"""
WITH {_TOKENS_CTE}
SELECT doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY number) - 1)::INT AS pos, numeral, value
FROM pieces WHERE regexp_matches(piece, '[\p{{L}}\p{{N}}_]') QUALIFY numeral IS NOT NULL"""

FREQUENCY_SQL = f"""
WITH {_TOKENS_CTE}
SELECT numeral, value, count(*) AS mentions, count(DISTINCT doc_id) AS docs, min(doc_id) AS first_doc_id
FROM pieces WHERE numeral IS NOT NULL GROUP BY numeral, value"""
