"""DuckDB reference queries for :mod:`folkscope.plans.graphs`."""

from folkscope.plans.shared_sql import FRIEND_LISTS_CTE, MEMBERS_CTE, OVERLAPS_CTE

FRIEND_ENTRIES_SQL = f"""
WITH {FRIEND_LISTS_CTE} SELECT user_id, pos::INT AS pos, friend_id, error FROM lists LEFT JOIN entries USING (user_id)"""

_OVERLAP_GRAPHS_CTE = f"""{OVERLAPS_CTE}, {FRIEND_LISTS_CTE},
inside AS (
    SELECT a.request_id, a.id, neighbor
    FROM audience a JOIN links USING (id)
    WHERE EXISTS (FROM audience b WHERE b.request_id = a.request_id AND b.id = neighbor)),
vertices AS (SELECT request_id, id FROM audience JOIN readable USING (id) UNION SELECT request_id, id FROM inside)"""

GRAPH_NODES_SQL = f"""
WITH {_OVERLAP_GRAPHS_CTE}
SELECT request_id, id,
       concat(id, ' Neighbors:<br>', string_agg(neighbor::VARCHAR, '<br>' ORDER BY neighbor)) AS title,
       count(neighbor) AS value
FROM vertices LEFT JOIN inside USING (request_id, id) GROUP BY request_id, id"""

RUN_SUMMARY_SQL = f"""
WITH {_OVERLAP_GRAPHS_CTE}
SELECT request_id,
       (SELECT count(*) FROM side_a WHERE request_id = c.request_id) AS a_members,
       (SELECT count(*) FROM side_b WHERE request_id = c.request_id) AS b_members,
       (SELECT count(*) FROM pairings WHERE request_id = c.request_id) AS overlap_members,
       (SELECT count(*) FROM audience WHERE request_id = c.request_id) AS audience,
       (SELECT count(*) FROM audience ANTI JOIN readable USING (id) WHERE request_id = c.request_id) AS unread,
       (SELECT count(*) FROM inside WHERE request_id = c.request_id AND id >= neighbor) AS edges,
       (SELECT count(*) FROM vertices WHERE request_id = c.request_id) AS vertices
FROM comparisons c"""

OVERLAP_EDGES_SQL = f"""
WITH {_OVERLAP_GRAPHS_CTE}
SELECT request_id, id AS user_id, neighbor AS friend_id,
       EXISTS (FROM listings l WHERE l.user_id = id AND l.friend_id = neighbor)
       AND EXISTS (FROM listings l WHERE l.user_id = neighbor AND l.friend_id = id) AS mutual
FROM inside WHERE id >= neighbor"""

ISOLATED_MEMBERS_SQL = f"""
WITH {_OVERLAP_GRAPHS_CTE}
SELECT request_id, id, (SELECT count(*) FROM listings WHERE user_id = id) AS outside_friends
FROM vertices ANTI JOIN inside USING (request_id, id)"""

OVERLAP_COMPONENTS_SQL = f"""
WITH RECURSIVE {_OVERLAP_GRAPHS_CTE},
spread (request_id, id, component) USING KEY (request_id, id) AS (
    SELECT request_id, id, id FROM vertices
    UNION ALL
    SELECT inside.request_id, neighbor, min(spread.component)
    FROM spread JOIN inside USING (request_id, id)
    JOIN recurring.spread known ON known.request_id = inside.request_id AND known.id = neighbor
    WHERE spread.component < known.component GROUP BY inside.request_id, neighbor)
SELECT *, count(*) OVER (PARTITION BY request_id, component) AS component_size FROM spread"""

_COMMUNITY_DEGREES_CTE = f"""{MEMBERS_CTE}, {FRIEND_LISTS_CTE},
degrees AS (
    SELECT a.group_id, a.id, count(*) AS degree
    FROM memberships a JOIN links USING (id)
    WHERE a.id <> neighbor AND EXISTS (FROM memberships b WHERE b.group_id = a.group_id AND b.id = neighbor)
    GROUP BY ALL)"""

COMMUNITY_COHESION_SQL = f"""
WITH {_COMMUNITY_DEGREES_CTE}
SELECT *, edges / nullif(members * (members - 1) / 2, 0) AS density
FROM (SELECT group_id, count(*) AS members, count(r.id) AS readable, (coalesce(sum(degree), 0) // 2)::BIGINT AS edges,
             count(r.id) FILTER (degree IS NULL) AS isolated
      FROM memberships m LEFT JOIN degrees USING (group_id, id) LEFT JOIN readable r ON r.id = m.id
      GROUP BY group_id)"""

COMMUNITY_HUBS_SQL = f"""
WITH {_COMMUNITY_DEGREES_CTE}
SELECT group_id, id, row_number() OVER (PARTITION BY group_id ORDER BY degree DESC, id)::INT AS place, degree
FROM degrees QUALIFY place <= 10"""

COMMUNITY_PROSPECTS_SQL = f"""
WITH {MEMBERS_CTE}, {FRIEND_LISTS_CTE},
friends AS (SELECT group_id, neighbor AS id, count(*) AS n FROM memberships JOIN links USING (id) GROUP BY ALL)
SELECT group_id, id, row_number() OVER (PARTITION BY group_id ORDER BY n DESC, id)::INT AS place, n AS friends_inside
FROM friends ANTI JOIN memberships USING (group_id, id) QUALIFY place <= 10"""
