"""Similarity search across communities without an all-pairs comparison.

Both operators take ``memberships``, with one row per ``group_id, id``.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folkscope.functions.numeric import jaccard
from folkscope.operators.overlap import PAIR_KEYS, join_to_pair_sides, shared_ids
from folkscope.operators.ranking import with_running_total, top_k_per_group
from folkscope.operators.skew import (
    grid_join,
    compute_key_loads,
    skew_join,
    with_group_size,
)
from folkscope.workspace import stage

# Members and hash buckets with more communities than these thresholds are never expanded into all pairs.
HOT_MEMBER_THRESHOLD = 200
HOT_BUCKET_THRESHOLD = 32
# Maximum hot members per community to exclude from candidate generation. A lower value only affects run time.
MAX_EXCLUDED_MEMBERS = 500
HASHES_PER_BAND = 2


def _fingerprint() -> Column:
    """Return an aggregate that computes an order-independent 128-bit hash of a set of ids."""
    high, low = (F.bit_xor(F.xxhash64(F.lit(seed), "id")) for seed in (-1, -2))
    return F.struct(high.alias("high"), low.alias("low")).alias("fingerprint")


def _count_shared_members(
    pairs: DataFrame, memberships: DataFrame, loads: DataFrame
) -> DataFrame:
    shared_members = shared_ids(pairs, memberships.select("group_id", "id"), loads)
    return shared_members.groupBy(*PAIR_KEYS).agg(F.count("*").alias("shared"))


def _top_k_neighbors(shared_counts: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(shared_counts, ["group_a"], [F.desc("shared"), "group_b"], k)


def find_nearest_communities(
    memberships: DataFrame, k: int = 10, hot_threshold: int = HOT_MEMBER_THRESHOLD
) -> DataFrame:
    """Find each community's exact top ``k`` neighbours by number of shared members.

    Returns ``group_id, other_group_id, place, shared, jaccard``.

    Members of at most ``hot_threshold`` communities are expanded directly into community pairs, at a cost linear
    in the number of memberships. Expanding the remaining (hot) members would be quadratic in their community
    count, so they are counted only for pairs that can still reach the top ``k``.
    """
    memberships = stage(memberships)
    hot_members = stage(
        compute_key_loads(memberships, ["id"]).filter(F.col("load") > hot_threshold)
    )
    if hot_members.isEmpty():
        shared_counts = _count_cooccurrences(memberships)
    else:
        flagged = skew_join(
            memberships,
            hot_members,
            ["id"],
            "left",
            spread_by=["group_id"],
            loads=hot_members,
        )
        non_hot_counts = stage(
            _count_cooccurrences(flagged.filter(F.col("load").isNull()))
        )
        shared_counts = _add_hot_member_counts(
            non_hot_counts, stage(flagged.filter(F.col("load").isNotNull())), k
        )

    sizes = memberships.groupBy("group_id").agg(F.count("*").alias("size"))
    return join_to_pair_sides(
        stage(_top_k_neighbors(shared_counts, k)), sizes, "size"
    ).select(
        F.col("group_a").alias("group_id"),
        F.col("group_b").alias("other_group_id"),
        "place",
        "shared",
        jaccard(F.col("shared"), F.col("a_size"), F.col("b_size")).alias("jaccard"),
    )


def _count_cooccurrences(memberships: DataFrame) -> DataFrame:
    """Count shared members as ``group_a, group_b, shared``. Assumes each member belongs to few communities."""
    return (
        memberships.groupBy("id")
        .agg(F.collect_list("group_id").alias("groups"))
        .select(F.explode("groups").alias("group_a"), "groups")
        .select("group_a", F.explode("groups").alias("group_b"))
        .filter(F.col("group_a") != F.col("group_b"))
        .groupBy(*PAIR_KEYS)
        .agg(F.count("*").alias("shared"))
    )


def _add_hot_member_counts(
    non_hot_counts: DataFrame, hot_memberships: DataFrame, k: int
) -> DataFrame:
    """Add shared hot members to ``non_hot_counts`` for the pairs that can affect the top ``k``.

    A community's ``bar`` is its k-th highest non-hot count, a lower bound on the count of any final neighbour.
    """
    lower_bounds = _top_k_neighbors(non_hot_counts, k).filter(F.col("place") == k)
    communities = stage(
        hot_memberships.groupBy("group_id")
        .agg(F.count("*").alias("load"), _fingerprint())
        .join(
            lower_bounds.select(
                F.col("group_a").alias("group_id"), F.col("shared").alias("bar")
            ),
            "group_id",
            "left",
        )
        .fillna(0, ["bar"])
    )
    min_counts = communities.select("group_id", F.col("bar") - F.col("load")).toDF(
        "group_a", "needed"
    )
    viable_pairs = skew_join(
        non_hot_counts, min_counts, ["group_a"], "left", spread_by=["group_b"]
    )
    viable_pairs = viable_pairs.filter(
        F.col("shared") >= F.coalesce("needed", F.lit(0))
    ).drop("needed")
    hot_pairs = _find_hot_member_candidates(hot_memberships, communities, k).withColumn(
        "shared", F.lit(0)
    )
    candidates = stage(
        viable_pairs.unionByName(hot_pairs)
        .groupBy(*PAIR_KEYS)
        .agg(F.max("shared").alias("shared"))
    )
    counts = candidates.unionByName(
        _count_shared_members(
            candidates, hot_memberships, communities.select("group_id", "load")
        )
    )
    return counts.groupBy(*PAIR_KEYS).agg(F.sum("shared").alias("shared"))


def _find_hot_member_candidates(
    hot_memberships: DataFrame, communities: DataFrame, k: int
) -> DataFrame:
    """Return a superset of the top neighbours that share only hot members, pruned by three rules.

    * To reach the lower bound ``bar``, a neighbour must share a member other than the ``bar - 1`` hottest.
    * A neighbour sharing only the hottest member must be in that member's first ``k + 1`` communities by ``group_id``.
    * Among communities with identical hot members, only the first ``k + 1`` by ``group_id`` can win the tie-break.
    """
    loads = communities.select("group_id", "load")
    unresolved = communities.filter(F.col("load") >= F.col("bar")).select(
        "group_id", "bar"
    )
    probe_members = skew_join(
        hot_memberships, unresolved, ["group_id"], spread_by=["id"], loads=loads
    )
    excluded = top_k_per_group(
        probe_members, ["group_id"], [F.desc("load"), "id"], MAX_EXCLUDED_MEMBERS
    )
    excluded = excluded.filter(F.col("place") < F.greatest("bar", F.lit(2)))
    representatives = top_k_per_group(
        communities, ["fingerprint"], ["group_id"], k + 1
    ).select("group_id")

    def join_on_member(left: DataFrame, right: DataFrame) -> DataFrame:
        left = left.select(F.col("group_id").alias("group_a"), "id")
        right = right.select(F.col("group_id").alias("group_b"), "id")
        return (
            grid_join(left, right, ["id"])
            .filter(F.col("group_a") != F.col("group_b"))
            .select(*PAIR_KEYS)
        )

    hottest_member_pairs = join_on_member(
        excluded.filter(F.col("place") == 1),
        top_k_per_group(hot_memberships, ["id"], ["group_id"], k + 1),
    )
    other_member_pairs = join_on_member(
        probe_members.join(excluded, ["group_id", "id"], "left_anti"),
        skew_join(
            hot_memberships,
            representatives,
            ["group_id"],
            "left_semi",
            spread_by=["id"],
            loads=loads,
        ),
    )
    return hottest_member_pairs.unionByName(other_member_pairs)


def find_near_duplicate_communities(
    memberships: DataFrame,
    threshold: float = 0.5,
    miss_rate: float = 0.002,
    crowded_above: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return ``group_a, group_b, shared, jaccard`` for pairs with a Jaccard similarity of at least ``threshold``.

    Identical member sets are deduplicated by fingerprint. Distinct sets become candidates when they match
    on a MinHash LSH band (Broder, 1997). The false negative rate is ``miss_rate`` at the threshold and lower
    for more similar pairs. Every candidate is then verified with an exact count.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"threshold must lie between 0 and 1, not {threshold}")
    num_bands = math.ceil(
        math.log(miss_rate) / math.log(1 - threshold**HASHES_PER_BAND)
    )
    minhashes = [
        F.min(F.xxhash64(F.lit(seed), "id"))
        for seed in range(num_bands * HASHES_PER_BAND)
    ]
    buckets = F.array(
        *(F.xxhash64(*minhashes[band::num_bands]) for band in range(num_bands))
    )

    memberships = stage(memberships)
    communities = stage(
        memberships.groupBy("group_id").agg(
            F.count("*").alias("load"), _fingerprint(), buckets.alias("buckets")
        )
    )
    member_sets = communities.groupBy("fingerprint", "load", "buckets").agg(
        F.min("group_id").alias("group_id")
    )
    loads = communities.select("group_id", "load")
    candidates = stage(
        _find_candidate_pairs(member_sets, memberships, loads, threshold, crowded_above)
    )

    similarity = jaccard(F.col("shared"), F.col("a.load"), F.col("b.load"))
    keyed_candidates = candidates.withColumns(
        {"group_a": F.col("a.group_id"), "group_b": F.col("b.group_id")}
    )
    similar_pairs = (
        keyed_candidates.join(
            _count_shared_members(keyed_candidates, memberships, loads), PAIR_KEYS
        )
        .filter(similarity >= threshold)
        .select(
            "a.fingerprint",
            F.col("b.fingerprint").alias("mirror"),
            "shared",
            similarity.alias("jaccard"),
        )
    )
    return _expand_to_community_pairs(stage(similar_pairs), communities)


def _find_candidate_pairs(
    member_sets: DataFrame,
    memberships: DataFrame,
    loads: DataFrame,
    threshold: float,
    crowded_above: int,
) -> DataFrame:
    """Return candidate pairs ``a, b`` of member sets, with the smaller set first.

    A popular member can cause many sets to hash to one bucket. Sets in such hot buckets use exact prefix filtering.
    """
    set_struct = F.struct("load", "group_id", "fingerprint").alias("a")
    entries = stage(
        member_sets.select(set_struct, F.explode("buckets").alias("bucket"))
    )
    hot_buckets = stage(
        compute_key_loads(entries, ["bucket"]).filter(F.col("load") > crowded_above)
    )

    def join_hot_buckets(how: str) -> DataFrame:
        return skew_join(
            entries, hot_buckets, ["bucket"], how, spread_by=["a"], loads=hot_buckets
        )

    non_hot_entries = join_hot_buckets("left_anti")
    pairs = non_hot_entries.join(
        non_hot_entries.withColumnRenamed("a", "b"), "bucket"
    ).select("a", "b")
    if not hot_buckets.isEmpty():
        hot_bucket_sets = (
            join_hot_buckets("left_semi").select("a", "a.group_id").distinct()
        )
        members = skew_join(
            memberships, hot_bucket_sets, ["group_id"], spread_by=["id"], loads=loads
        )
        pairs = pairs.unionByName(_prefix_filter_pairs(stage(members), threshold))
    return pairs.filter(
        (F.col("a") < F.col("b")) & (F.col("a.load") / F.col("b.load") >= threshold)
    ).distinct()


def _prefix_filter_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Generate pairs by prefix filtering (Xiao et al., 2008): similar sets must overlap in their rarest members."""
    with_popularity = with_group_size(
        members, ["id"], "popularity", ["group_id"]
    ).withColumn("one", F.lit(1))
    ranked = stage(
        with_running_total(with_popularity, ["group_id"], ["popularity", "id"], "one")
    )

    def select_prefix(overlap_ratio: float) -> DataFrame:
        min_overlap = F.ceil(F.round(F.col("total") * overlap_ratio, 6))
        return ranked.filter(F.col("before") <= F.col("total") - min_overlap).select(
            "id", "a"
        )

    index_prefixes = select_prefix(2 * threshold / (1 + threshold))
    probe_prefixes = select_prefix(threshold).withColumnRenamed("a", "b")
    return grid_join(probe_prefixes, index_prefixes, ["id"]).select("a", "b")


def _expand_to_community_pairs(
    similar_pairs: DataFrame, communities: DataFrame
) -> DataFrame:
    """Expand fingerprint pairs into community pairs, and add pairs of communities with identical members."""
    fingerprint_counts = communities.groupBy(
        "fingerprint", F.col("load").alias("shared")
    ).count()
    exact_duplicates = fingerprint_counts.filter(F.col("count") > 1).select(
        "fingerprint",
        F.col("fingerprint").alias("mirror"),
        "shared",
        F.lit(1.0).alias("jaccard"),
    )

    def join_group_ids(pairs: DataFrame, output_col: str) -> DataFrame:
        group_ids = communities.select(
            "fingerprint", F.col("group_id").alias(output_col)
        )
        return grid_join(pairs, group_ids, ["fingerprint"])

    with_first_group = join_group_ids(
        similar_pairs.unionByName(exact_duplicates), "one"
    )
    return (
        join_group_ids(
            with_first_group.withColumn("fingerprint", F.col("mirror")), "other"
        )
        .filter((F.col("jaccard") < 1) | (F.col("one") < F.col("other")))
        .select(
            F.least("one", "other"), F.greatest("one", "other"), "shared", "jaccard"
        )
        .toDF(*PAIR_KEYS, "shared", "jaccard")
    )
