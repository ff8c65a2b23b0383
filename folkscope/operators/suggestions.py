"""Exact "people you may know" suggestions by mutual friend count, without enumerating all pairs of a hub's friends.

A full two-hop traversal is quadratic in a hub's degree, so each user skips their highest-degree hubs. Candidates
reached through other friends are then checked against the skipped hubs. Candidates reachable only through those hubs
can rank only by the id tie-break, so only a prefix of the hubs' sorted common friend lists is needed.

Adjacency lists are shuffled as arrays and counted in the receiving task, which prunes candidates that cannot rank.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folkscope.operators import friendships
from folkscope.operators.network import Network
from folkscope.operators.ranking import with_running_total, top_k_per_group
from folkscope.operators.skew import HotKeys, grid_join, skew_join
from folkscope.operators.tallies import (
    BAR,
    NOMINATE,
    VOTE,
    build_votes,
    collect_lists_by_key,
    find_top_k_candidates,
)
from folkscope.workspace import compute_with_cleanup, stage

HUB_DEGREE_THRESHOLD = 256
MAX_SKIPPED_HUBS = 4

_PAIR_KEYS = ["id", "suggested_id"]
# Prefixes of common friend lists are joined in blocks of this many users.
_BLOCK_SIZE = 8


def suggest_friends(
    network: Network,
    k: int = 10,
    hub_threshold: int = HUB_DEGREE_THRESHOLD,
    max_skipped_hubs: int = MAX_SKIPPED_HUBS,
) -> DataFrame:
    """Find each user's top ``k`` non-friends by mutual friend count, breaking ties by id.

    Returns ``id, suggested_id, place, mutual_friends``.

    A hub has more than ``hub_threshold`` friends, and each user skips up to ``max_skipped_hubs`` hubs. Both affect
    only performance: remaining hubs are traversed with a grid join. Only the result remains staged.
    """
    return compute_with_cleanup(
        network.edges.sparkSession,
        lambda: stage(
            _compute_suggestions(network, k, hub_threshold, max_skipped_hubs)
        ),
    )


def _compute_suggestions(
    network: Network, k: int, hub_threshold: int, max_skipped_hubs: int
) -> DataFrame:
    directed_edges = friendships.to_directed_edges(network.edges, [])
    hubs = stage(network.degrees.filter(F.col("degree") > hub_threshold))
    hub_edges = stage(
        network.attach(directed_edges, "neighbor", hubs, ["id"]).withColumnRenamed(
            "neighbor", "hub"
        )
    )
    skipped_edges = stage(
        top_k_per_group(hub_edges, ["id"], [F.desc("degree"), "hub"], max_skipped_hubs)
    )

    non_hub_edges = network.hubs.join(
        directed_edges, hubs, ["id"], "left_anti", spread_by=["neighbor"]
    )
    non_hub_edge_count = (
        network.degrees.filter(F.col("degree") <= hub_threshold)
        .agg(F.sum("degree"))
        .first()[0]
        or 0
    )
    non_hub_lists = stage(
        collect_lists_by_key(
            non_hub_edges,
            "id",
            F.collect_list("neighbor").alias("friends"),
            whole=True,
            count=non_hub_edge_count,
        )
    )
    hub_lists = stage(
        collect_lists_by_key(
            hub_edges.select("hub", "id"), "hub", F.collect_list("id").alias("friends")
        )
    )
    remaining_edges = stage(
        hub_edges.join(skipped_edges, ["id", "hub"], "left_anti").select("hub", "id")
    )
    hub_paths = stage(
        grid_join(
            collect_lists_by_key(
                remaining_edges, "hub", F.collect_list("id").alias("walkers")
            ),
            hub_lists,
            ["hub"],
        )
    )
    hub_candidates = stage(
        _find_shared_hub_candidates(network, hub_edges, skipped_edges, k).select(
            *_PAIR_KEYS, F.size("hubs").alias("skipped")
        )
    )

    friends = F.col("friends")
    self_owner = _to_owner_structs(F.array("id"))
    votes = (
        build_votes(non_hub_lists, _to_owner_structs(friends), friends, VOTE)
        .union(
            build_votes(hub_paths, _to_owner_structs(F.col("walkers")), friends, VOTE)
        )
        .union(
            build_votes(
                hub_candidates,
                self_owner,
                F.array("suggested_id"),
                NOMINATE,
                margin=F.col("skipped"),
            )
        )
        .union(
            build_votes(
                non_hub_lists.union(hub_lists),
                self_owner,
                F.array_append(friends, F.col("id")),
                BAR,
            )
        )
    )
    candidates = stage(
        find_top_k_candidates(votes, k).toDF(*_PAIR_KEYS, "mutual_friends")
    )

    with_skipped_hubs = network.attach(
        candidates, "id", skipped_edges.select("id", "hub"), ["suggested_id"]
    )
    hub_friends = hub_edges.select(F.col("id").alias("suggested_id"), "hub")
    mutual_hubs = skew_join(
        with_skipped_hubs,
        hub_friends,
        ["suggested_id", "hub"],
        "left_semi",
        spread_by=["id"],
    )
    updated_counts = mutual_hubs.groupBy(*_PAIR_KEYS).agg(
        (F.max("mutual_friends") + F.count("*")).alias("mutual_friends")
    )
    combined = candidates.union(_top_k_candidates(updated_counts, k).drop("place"))
    # Each pair appears at most twice, so the top 2k rows contain the top k distinct candidates.
    return _top_k_candidates(
        _top_k_candidates(combined, 2 * k)
        .groupBy(*_PAIR_KEYS)
        .agg(F.max("mutual_friends").alias("mutual_friends")),
        k,
    )


def _top_k_candidates(candidates: DataFrame, k: int) -> DataFrame:
    top_k = top_k_per_group(
        candidates, ["id"], [F.desc("mutual_friends"), "suggested_id"], k
    )
    return top_k.select(*_PAIR_KEYS, "place", "mutual_friends")


def _to_owner_structs(ids: Column) -> Column:
    return F.arrays_zip(ids).cast("array<struct<id: long>>")


def _find_shared_hub_candidates(
    network: Network, hub_edges: DataFrame, skipped_edges: DataFrame, k: int
) -> DataFrame:
    """For each user and each subset of their skipped hubs, return the lowest-id common friends of those hubs.

    Every such candidate shares at least that subset with the user, so ``k`` candidates suffice after excluding the
    user and their friends. Each distinct subset's list is computed once, from the friends of its lowest-degree hub.
    """
    hubs_by_degree = F.sort_array(F.collect_list(F.struct("degree", "hub")))["hub"]
    user_hubs = (
        skipped_edges.groupBy("id")
        .agg(hubs_by_degree.alias("own"))
        .join(network.degrees, "id")
    )
    user_subsets = stage(
        user_hubs.select(
            "id", "degree", F.explode(_non_empty_subsets(F.col("own"))).alias("hubs")
        )
    )

    distinct_subsets = (
        user_subsets.select("hubs").distinct().withColumn("hub", F.col("hubs")[0])
    )
    required_edges = grid_join(
        hub_edges.select("id", "hub"), distinct_subsets, ["hub"]
    ).withColumn("hub", F.explode("hubs"))
    match_counts = (
        required_edges.join(hub_edges, ["id", "hub"], "left_semi")
        .groupBy("hubs", F.col("id").alias("suggested_id"))
        .count()
    )
    common_friends = stage(
        match_counts.filter(F.col("count") == F.size("hubs")).withColumn(
            "count", F.lit(1)
        )
    )
    ranked = with_running_total(common_friends, ["hubs"], ["suggested_id"], "count")
    blocks = stage(
        ranked.select(
            "hubs",
            "suggested_id",
            F.floor(F.col("before") / _BLOCK_SIZE).alias("block"),
        )
    )

    required_blocks = user_subsets.withColumn(
        "block",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("degree") + k) / _BLOCK_SIZE))),
    )
    return skew_join(required_blocks, blocks, ["hubs", "block"], spread_by=["id"])


def _non_empty_subsets(items: Column) -> Column:
    """Return all non-empty subsets of a short array, preserving element order."""
    masks = F.sequence(F.lit(1), F.pow(2, F.size(items)).cast("int") - 1)
    return F.transform(
        masks,
        lambda mask: F.filter(items, lambda _, index: F.bit_get(mask, index) == 1),
    )
