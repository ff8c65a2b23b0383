"""DuckDB SQL reference queries for :mod:`folkscope.plans.network`."""

from folkscope.plans.shared_sql import AGE_EXPR, FRIEND_LISTS_CTE, PROFILES_CTE

_NETWORK_CTE = f"""{FRIEND_LISTS_CTE},
arcs AS MATERIALIZED (SELECT * FROM links WHERE id <> neighbor),
edges AS (SELECT * FROM arcs WHERE id < neighbor),
degrees AS MATERIALIZED (
    SELECT id, count(neighbor) AS degree
    FROM (SELECT id FROM readable UNION SELECT id FROM arcs) LEFT JOIN arcs USING (id) GROUP BY id)"""


def _build_iteration_ctes(initial_sql: str, step_sql: str, num_steps: int) -> str:
    """Build CTEs ``step_0`` to ``step_{num_steps}``; ``step_sql`` refers to the preceding CTE as ``previous``."""
    step_ctes = (
        f"step_{n} AS MATERIALIZED ({step_sql.replace('previous', f'step_{n - 1}')})"
        for n in range(1, num_steps + 1)
    )
    return ",\n".join([f"step_0 AS MATERIALIZED ({initial_sql})", *step_ctes])


DEGREE_DISTRIBUTION_SQL = f"""
WITH {_NETWORK_CTE}
SELECT degree, count(*) AS people,
       sum(count(*)) OVER (ORDER BY degree DESC) / sum(count(*)) OVER () AS share_at_least
FROM degrees GROUP BY degree"""

CLUSTERING_SQL = f"""
WITH {_NETWORK_CTE},
neighborhoods AS (SELECT id, list(neighbor) AS around FROM arcs GROUP BY id),
tried AS (
    SELECT if(len(a.around) <= len(b.around), b.id, a.id) AS id,
           unnest(if(len(a.around) <= len(b.around), a.around, b.around)) AS neighbor
    FROM edges JOIN neighborhoods a ON a.id = edges.id JOIN neighborhoods b ON b.id = edges.neighbor),
corners AS (SELECT neighbor AS id, count(*) AS found FROM tried SEMI JOIN arcs USING (id, neighbor) GROUP BY neighbor)
SELECT id, degree, coalesce(found, 0) AS triangles, coalesce(found / (degree * (degree - 1) / 2), 0) AS clustering
FROM degrees LEFT JOIN corners USING (id)"""

HOMOPHILY_SQL = f"""
WITH {_NETWORK_CTE}, {PROFILES_CTE},
people AS (SELECT id, city_title AS city, sex, {AGE_EXPR} AS age FROM profiles),
ends AS (SELECT a, b FROM edges JOIN people a ON a.id = edges.id JOIN people b ON b.id = edges.neighbor),
traits AS (
    SELECT 'city' AS trait, count(*) AS edges, count(*) FILTER (a.city = b.city) AS alike
    FROM ends WHERE a.city <> '' AND b.city <> ''
    UNION ALL
    SELECT 'sex', count(*), count(*) FILTER (a.sex = b.sex) FROM ends WHERE a.sex IN (1, 2) AND b.sex IN (1, 2)
    UNION ALL
    SELECT 'age', count(*), count(*) FILTER (abs(a.age - b.age) <= 2) FROM ends WHERE a.age <> 0 AND b.age <> 0)
SELECT *, alike / nullif(edges, 0) AS share FROM traits"""

_PAGERANK_STEP_SQL = """
    SELECT id, degree, 0.15 / count(*) OVER () + 0.85 * (
        coalesce(received, 0) + sum(if(degree = 0, score, 0)) OVER () / count(*) OVER ()) AS score
    FROM previous LEFT JOIN (
        SELECT neighbor AS id, sum(score / degree) AS received FROM previous JOIN arcs USING (id) GROUP BY neighbor
    ) USING (id)"""

PAGERANK_SQL = f"""
WITH {_NETWORK_CTE}, {_build_iteration_ctes("SELECT *, 1 / count(*) OVER () AS score FROM degrees", _PAGERANK_STEP_SQL, 20)}
SELECT id, score FROM step_20"""

_LABEL_PROPAGATION_STEP_SQL = """
    SELECT neighbor AS id, circle FROM previous JOIN voters USING (id) GROUP BY neighbor, circle
    QUALIFY row_number() OVER (PARTITION BY neighbor ORDER BY count(*) DESC, circle) = 1"""

CIRCLES_SQL = f"""
WITH {_NETWORK_CTE},
voters AS MATERIALIZED (SELECT * FROM arcs UNION ALL SELECT id, id FROM degrees),
{_build_iteration_ctes("SELECT id, id AS circle FROM degrees", _LABEL_PROPAGATION_STEP_SQL, 10)}
SELECT *, count(*) OVER (PARTITION BY circle) AS circle_size FROM step_10"""

HOPS_SQL = f"""
WITH RECURSIVE {_NETWORK_CTE},
source AS (SELECT id FROM degrees ORDER BY degree DESC, id LIMIT 1),
reached (id, hops) USING KEY (id) AS (
    SELECT id, 0 FROM source
    UNION ALL
    SELECT DISTINCT neighbor, hops + 1 FROM reached JOIN arcs USING (id)
    WHERE neighbor NOT IN (SELECT id FROM recurring.reached))
SELECT id, (SELECT id FROM source) AS source_id, hops FROM degrees LEFT JOIN reached USING (id)"""

SUGGESTIONS_SQL = f"""
WITH {_NETWORK_CTE},
shared AS (
    SELECT a.id, b.id AS neighbor, count(*) AS mutual_friends
    FROM arcs a JOIN arcs b USING (neighbor) WHERE a.id <> b.id GROUP BY a.id, b.id)
SELECT id, neighbor AS suggested_id,
       CAST(row_number() OVER (PARTITION BY id ORDER BY mutual_friends DESC, neighbor) AS INT) AS place, mutual_friends
FROM shared ANTI JOIN arcs USING (id, neighbor) QUALIFY place <= 10"""
