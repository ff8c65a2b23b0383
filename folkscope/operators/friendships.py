"""Friendship graphs within audiences.

Many graphs share one table, keyed by the ``by`` columns. A graph is stored as *edge rows*
``user_id, friend_id``: one row per friendship with the larger id first, and a null ``friend_id`` to declare
a vertex. ``friend_sets`` is the output of :func:`folkscope.operators.responses.extract_friend_sets`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folkscope.functions.numeric import count_unordered_pairs, integer_divide
from folkscope.operators.ranking import top_k_per_group
from folkscope.operators.sizes import prevent_broadcast
from folkscope.operators.skew import HotKeys, grid_join, compute_key_loads
from folkscope.operators.tallies import (
    BAR,
    VOTE,
    build_votes,
    collect_lists_by_key,
    find_top_k_candidates,
)
from folkscope.workspace import compute_with_cleanup, stage

EDGE_COLUMNS = ["user_id", "friend_id"]

# A node's title is its id, this heading, and its neighbours' ids joined by this separator.
TITLE_HEADING = " Neighbors:<br>"
TITLE_SEPARATOR = "<br>"

# Each of a user's audiences is joined with all of that user's friendships, so a few audiences fill a task.
AUDIENCES_PER_SHARD = 64

_ALL_BITS = -1


def canonical_edge_columns(endpoint: Column, other: Column) -> list[Column]:
    """Return the edge columns for two endpoints, larger id first. A null ``other`` stays null."""
    return [
        F.greatest(endpoint, other).alias("user_id"),
        F.when(endpoint < other, endpoint).otherwise(other).alias("friend_id"),
    ]


def drop_self_loops(edge_rows: DataFrame) -> DataFrame:
    """Keep only the edges between two different users."""
    return edge_rows.filter(F.col("user_id") != F.col("friend_id"))


def filter_audience_fetches(friend_lists: DataFrame, audiences: DataFrame) -> DataFrame:
    """Keep the friend list fetches of users who belong to at least one audience."""
    return friend_lists.join(
        audiences.select(F.col("id").alias("user_id")).distinct(),
        "user_id",
        "left_semi",
    )


def busy_people(audiences: DataFrame, weight: Column | int = 1) -> HotKeys:
    """Find hot users, who belong to very many audiences. Each row counts as ``weight`` audiences of its ``id``."""
    return HotKeys(compute_key_loads(audiences, ["id"], weight), AUDIENCES_PER_SHARD)


def find_high_degree_users(friend_sets: DataFrame) -> HotKeys:
    """Find users who appear on very many friend lists. Each shard replicates only one row, so shards are small."""
    return HotKeys.for_grid(
        compute_key_loads(friend_sets.select(F.explode("friends").alias("id")), ["id"])
    )


def undirected_edges(
    friend_sets: DataFrame, high_degree_users: HotKeys | None = None
) -> DataFrame:
    """Return one row per friendship, with ``mutual`` if both users list it and one user who does as ``lister``.

    Given the result of :func:`find_high_degree_users`, rows keep the salt of their ``user_id`` and are partitioned by
    ``user_id`` and salt, so a join on those keys needs no further shuffle.
    """
    pairs = friend_sets.select("id", F.explode("friends").alias("friend"))
    pairs = pairs.select("id", *canonical_edge_columns(F.col("id"), F.col("friend")))
    salts = []
    if high_degree_users is not None:
        salts = high_degree_users.salts()
        pairs = high_degree_users.split(pairs, ["user_id"], ["friend_id"]).repartition(
            "user_id", *salts
        )
    # A window shares its sort with the downstream join, whereas an aggregation would also hold hash tables.
    edge_window = Window.partitionBy("user_id", *salts, "friend_id").orderBy(
        "friend_id"
    )
    is_mutual = (F.count("*").over(edge_window) == 2) | (
        F.col("user_id") == F.col("friend_id")
    )
    window_cols = {
        "mutual": is_mutual,
        "lister": F.min("id").over(edge_window),
        "side": F.row_number().over(edge_window),
    }
    return (
        pairs.withColumns(window_cols)
        .filter(F.col("side") == 1)
        .select(*EDGE_COLUMNS, *salts, "mutual", "lister")
    )


def induced_edges(
    audiences: DataFrame,
    by: Sequence[str],
    friend_sets: DataFrame,
    hot_users: HotKeys | None = None,
    large_audiences: HotKeys | None = None,
    signatures: DataFrame | None = None,
) -> DataFrame:
    """Return the edges of each audience's induced subgraph, with ``mutual``. Each ``id`` must be unique per audience.

    An edge is a candidate in every audience of one endpoint and is kept where the other endpoint is also a member.
    Most candidates do not match, so they are pre-filtered on the other endpoint's signature before the shuffle. Pass
    ``hot_users`` (from :func:`busy_people`), ``large_audiences`` or ``signatures`` to avoid recomputing them.
    """
    hot_users = hot_users or busy_people(audiences)
    large_audiences = large_audiences or HotKeys(compute_key_loads(audiences, by))
    high_degree_users = find_high_degree_users(friend_sets)
    signatures = (
        _compute_signatures(audiences, by) if signatures is None else signatures
    )
    user_signatures = signatures.select(F.col("id").alias("user_id"), "signature")
    replicated_signatures = prevent_broadcast(
        high_degree_users.replicate(user_signatures, ["user_id"])
    )
    edges = undirected_edges(friend_sets, high_degree_users).join(
        replicated_signatures, ["user_id", *high_degree_users.salts()]
    )
    candidates = hot_users.join(
        audiences,
        _orient_edges(edges, hot_users, high_degree_users),
        ["id"],
        spread_by=by,
    )
    prefiltered = candidates.filter(
        F.col("signature").bitwiseAND(_audience_bitmask(by)) != 0
    )
    matched = _look_up(
        prefiltered,
        audiences.withColumnRenamed("id", "other"),
        by,
        high_degree_users,
        large_audiences,
    )
    return matched.select(
        *by, *canonical_edge_columns(F.col("id"), F.col("other")), "mutual"
    )


def _compute_signatures(audiences: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each user's ``id``, audience bitmask as ``signature``, and audience count as ``load``."""
    return audiences.groupBy("id").agg(
        F.bit_or(_audience_bitmask(by)).alias("signature"), F.count("*").alias("load")
    )


def _compute_hot_keys_and_signatures(
    audiences: DataFrame, by: Sequence[str]
) -> tuple[HotKeys, DataFrame]:
    """Compute :func:`busy_people` and all user signatures with a single shuffle of the memberships."""
    signatures = stage(_compute_signatures(audiences, by))
    return (
        busy_people(
            signatures.filter(F.col("load") > AUDIENCES_PER_SHARD), F.col("load")
        ),
        signatures,
    )


def _audience_bitmask(by: Sequence[str]) -> Column:
    """Return the audience's signature bit. Audiences can share a bit, so only an unset bit is conclusive."""
    bit_index = F.pmod(F.xxhash64(F.struct(*by)), F.lit(64)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)


def _orient_edges(
    edges: DataFrame, hot_users: HotKeys, high_degree_users: HotKeys
) -> DataFrame:
    """Orient each edge from the ``id`` whose audiences are probed to the ``other`` endpoint and its ``signature``.

    ``edges`` carries the signature of ``user_id``, so ``friend_id`` is the source unless it has the higher audience
    load or, on a tie, is a high-degree user. In that case ``user_id`` is the source and no pre-filtering applies.
    """
    is_reversed = F.lit(False)
    if high_degree_users.loads is not None:
        edges = edges.join(
            high_degree_users.loads.toDF("friend_id", "listers"), "friend_id", "left"
        )
        is_reversed = F.col("listers").isNotNull()
    if hot_users.loads is not None:
        for endpoint in EDGE_COLUMNS:
            edges = edges.join(
                hot_users.loads.toDF(endpoint, f"{endpoint}_load"), endpoint, "left"
            ).fillna(0, [f"{endpoint}_load"])
        load_diff = F.col("friend_id_load") - F.col("user_id_load")
        is_reversed = (load_diff > 0) | ((load_diff == 0) & is_reversed)
    return edges.select(
        F.when(is_reversed, F.col("user_id")).otherwise(F.col("friend_id")).alias("id"),
        F.when(is_reversed, F.col("friend_id"))
        .otherwise(F.col("user_id"))
        .alias("other"),
        F.when(is_reversed, _ALL_BITS).otherwise(F.col("signature")).alias("signature"),
        "mutual",
    )


def _look_up(
    candidates: DataFrame,
    members: DataFrame,
    by: Sequence[str],
    high_degree_users: HotKeys,
    large_audiences: HotKeys,
) -> DataFrame:
    """Keep candidates whose ``other`` is in the audience. Only high-degree members of large audiences cause skew."""
    if large_audiences.loads is None or high_degree_users.loads is None:
        return candidates.join(members, [*by, "other"], "left_semi")
    load_bounds = members.join(
        high_degree_users.loads.toDF("other", "listers"), "other"
    ).join(large_audiences.loads, list(by))
    hot_keys = HotKeys(
        load_bounds.select(*by, "other", F.least("load", "listers").alias("load"))
    )
    return hot_keys.join(
        candidates, members, [*by, "other"], "left_semi", spread_by=["id"]
    )


def with_fetch_status(
    audiences: DataFrame,
    by: Sequence[str],
    friend_sets: DataFrame,
    hot_users: HotKeys | None = None,
) -> DataFrame:
    """Add ``readable``, the ``error`` if the fetch failed, and the friend count as ``listed``."""
    readable = F.col("error").isNull().alias("readable")
    fetch_status = friend_sets.select(
        "id", readable, "error", F.size("friends").cast("long").alias("listed")
    )
    joined = (hot_users or busy_people(audiences)).join(
        audiences, fetch_status, ["id"], "left", spread_by=by
    )
    return joined.fillna(False, ["readable"])


def to_directed_edges(edge_rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``id, neighbor``: edges in both directions, self-loops once, and a null neighbour for declared vertices."""
    user = F.col("user_id")
    friend = F.col("friend_id")
    endpoints = F.when(user != friend, F.array(user, friend)).otherwise(F.array(user))
    neighbor = F.when(F.col("id") == user, friend).otherwise(user)
    return edge_rows.withColumn("id", F.explode(endpoints)).select(
        *by, "id", neighbor.alias("neighbor")
    )


def vertices(edge_rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the distinct vertex ``id`` values of each graph."""
    return to_directed_edges(edge_rows, by).drop("neighbor").distinct()


def degrees(edge_rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``id, degree`` for every vertex, without building adjacency lists."""
    return (
        to_directed_edges(edge_rows, by)
        .groupBy(*by, "id")
        .agg(F.count("neighbor").alias("degree"))
    )


def isolated(people: DataFrame, edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the readable rows of :func:`with_fetch_status` that have no edges."""
    return people.filter("readable").join(vertices(edges, by), [*by, "id"], "left_anti")


def with_vertices(edges: DataFrame, people: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``edges`` as edge rows, plus a row declaring each ``id`` in ``people`` as a vertex."""
    vertex_rows = people.select(*by, F.col("id").alias("user_id"))
    return edges.select(*by, *EDGE_COLUMNS).unionByName(
        vertex_rows, allowMissingColumns=True
    )


def build_adjacency_lists(edge_rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``id`` and its sorted ``neighbors``. Rows grow with degree, so analyses use :func:`to_directed_edges`."""
    return (
        to_directed_edges(edge_rows, by)
        .groupBy(*by, "id")
        .agg(F.sort_array(F.collect_list("neighbor")).alias("neighbors"))
    )


def build_node_labels(adjacency_lists: DataFrame) -> DataFrame:
    """Convert :func:`build_adjacency_lists` rows to graph viewer labels: a hover ``title`` and a ``value`` for size."""
    neighbor_text = F.array_join(
        F.col("neighbors").cast("array<string>"), TITLE_SEPARATOR
    )
    title = F.concat(F.col("id").cast("string"), F.lit(TITLE_HEADING), neighbor_text)
    return adjacency_lists.withColumns(
        {"title": title, "value": F.size("neighbors").cast("long")}
    ).drop("neighbors")


def compute_cohesion(
    audiences: DataFrame, by: Sequence[str], friend_sets: DataFrame
) -> DataFrame:
    """Compute ``members, readable, edges, isolated, density`` for each audience. Self-loops are ignored."""
    hot_users, signatures = _compute_hot_keys_and_signatures(audiences, by)
    member_degrees = degrees(
        drop_self_loops(
            induced_edges(audiences, by, friend_sets, hot_users, signatures=signatures)
        ),
        by,
    )
    # Only readable members can be isolated, so the rest are counted without being joined to their degrees.
    readable_members = (
        with_fetch_status(audiences, by, friend_sets, hot_users)
        .filter("readable")
        .select(*by, "id", "readable")
    )
    return (
        readable_members.join(member_degrees, [*by, "id"], "full")
        .unionByName(
            audiences.select(*by, F.lit(True).alias("member")), allowMissingColumns=True
        )
        .fillna(0, ["degree"])
        .groupBy(*by)
        .agg(
            F.count_if("member").alias("members"),
            F.count_if("readable").alias("readable"),
            integer_divide(F.sum("degree"), 2).alias("edges"),
            F.count_if(F.col("readable") & (F.col("degree") == 0)).alias("isolated"),
        )
        .withColumn(
            "density", F.try_divide("edges", count_unordered_pairs(F.col("members")))
        )
    )


def hubs(
    audiences: DataFrame, by: Sequence[str], friend_sets: DataFrame, k: int = 10
) -> DataFrame:
    """Return ``id, place, degree`` for the ``k`` members with the most friends inside each audience."""
    hot_users, signatures = _compute_hot_keys_and_signatures(audiences, by)
    member_degrees = degrees(
        drop_self_loops(
            induced_edges(audiences, by, friend_sets, hot_users, signatures=signatures)
        ),
        by,
    )
    return top_k_per_group(member_degrees, by, [F.desc("degree"), "id"], k).select(
        *by, "id", "place", "degree"
    )


def find_top_prospects(
    audiences: DataFrame, by: Sequence[str], friend_sets: DataFrame, k: int = 10
) -> DataFrame:
    """Return ``id, place, friends_inside`` for the ``k`` non-members with the most friends in each audience.

    ``audiences`` and ``friend_sets`` are read several times, so they should be stored or staged.
    """
    candidates = compute_with_cleanup(
        friend_sets.sparkSession,
        lambda: stage(
            find_top_k_candidates(_build_friend_votes(audiences, by, friend_sets), k)
        ),
    )
    top_prospects = top_k_per_group(
        candidates.toDF(*by, "id", "friends_inside"),
        by,
        [F.desc("friends_inside"), "id"],
        k,
    )
    return top_prospects.select(*by, "id", "place", "friends_inside")


def _build_friend_votes(
    audiences: DataFrame, by: Sequence[str], friend_sets: DataFrame
) -> DataFrame:
    """Build a vote for each member's friends, and an exclusion for the member, in each of the member's audiences."""
    directed_edges = to_directed_edges(
        drop_self_loops(
            friend_sets.select("id", F.explode("friends")).toDF(*EDGE_COLUMNS)
        ),
        [],
    )
    friends_by_user = stage(
        collect_lists_by_key(
            directed_edges, "id", F.collect_set("neighbor").alias("friends")
        )
    )
    audiences_by_user = stage(
        collect_lists_by_key(
            audiences.select(*by, "id"),
            "id",
            F.collect_list(F.struct(*by)).alias("audiences"),
        )
    )
    members = stage(grid_join(friends_by_user, audiences_by_user, ["id"]))
    # Match join semantics: an audience with a null key matches no members, so it excludes nobody.
    non_null_audiences = F.filter(
        "audiences",
        lambda key: F.least(F.lit(True), *(key[name].isNotNull() for name in by)),
    )
    votes = build_votes(members, F.col("audiences"), F.col("friends"), VOTE)
    return votes.union(build_votes(members, non_null_audiences, F.array("id"), BAR))
