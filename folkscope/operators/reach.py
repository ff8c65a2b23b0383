"""Compute reach: the number of distinct users across a set of communities."""

from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folkscope.functions.profiles import city_name
from folkscope.operators.overlap import (
    PAIR_KEYS,
    get_distinct_pairs,
    filter_complete_requests,
    order_pairs_by_size,
)
from folkscope.operators.skew import compute_key_loads, skew_join
from folkscope.workspace import stage

# Sketches of 2^14 entries have a standard error under 1%, and take at most 8 KiB (HLL) or 256 KiB (theta).
SKETCH_BITS = 14
# Subsets of the shortlist are encoded as bitmasks, so each pass collects at most 2^16 counts to the driver.
SHORTLIST = 16


def estimate_reach_by_city(members: DataFrame) -> DataFrame:
    """Return ``city_name, memberships, people``, plus a total row with a null city. ``people`` is an HLL estimate."""
    cities = members.groupBy(city_name(F.col("city_title")).alias("city_name")).agg(
        F.count("*").alias("memberships"),
        F.hll_sketch_agg("id", SKETCH_BITS).alias("sketch"),
    )
    overall = cities.agg(
        F.sum("memberships").alias("memberships"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    combined = cities.unionByName(overall.fillna(0), allowMissingColumns=True)
    return combined.select(
        "city_name", "memberships", F.hll_sketch_estimate("sketch").alias("people")
    )


def build_community_sketches(members: DataFrame) -> DataFrame:
    """Return ``group_id, sketch``: a theta sketch per community, which is exact until its capacity is exceeded."""
    return members.groupBy("group_id").agg(
        F.theta_sketch_agg("id", SKETCH_BITS).alias("sketch")
    )


def estimate_overlaps(requests: DataFrame, sketches: DataFrame) -> DataFrame:
    """Return ``request_id, reach, shared``: each pair's union and intersection sizes, estimated from sketches.

    The smaller sketch is joined first, so a large, frequently requested sketch is never shuffled once per pair.
    """
    sizes = sketches.select("group_id", F.length("sketch").alias("load"))
    pairs = pair_sketches = order_pairs_by_size(get_distinct_pairs(requests), sizes)
    for join_key, sketch_column in (("group_id", "one"), ("larger", "other")):
        side_sketches = sketches.select("group_id", "sketch").toDF(
            join_key, sketch_column
        )
        pair_sketches = skew_join(
            pair_sketches,
            side_sketches,
            [join_key],
            "left",
            spread_by=PAIR_KEYS,
            loads=compute_key_loads(pairs, [join_key]),
        )

    def estimate_size(sketch: Column | str) -> Column:
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0))

    overlap_size = F.least(
        estimate_size(F.theta_intersection("one", "other")),
        estimate_size("one"),
        estimate_size("other"),
    )
    estimates = pair_sketches.select(
        *PAIR_KEYS,
        (estimate_size("one") + estimate_size("other")).alias("listed"),
        overlap_size.alias("shared")
    )
    request_estimates = skew_join(
        filter_complete_requests(requests),
        estimates,
        PAIR_KEYS,
        spread_by=["request_id"],
    )
    return request_estimates.select(
        "request_id", (F.col("listed") - F.col("shared")).alias("reach"), "shared"
    )


def greedy_max_coverage(memberships: DataFrame, max_picks: int = 10) -> DataFrame:
    """Greedily pick communities, each time choosing the one that adds the most uncovered users.

    One pass over the uncovered members usually yields several picks. It shortlists the communities with the
    highest marginal gain and counts users by the subset of the shortlist they belong to. Gains never increase,
    so picks made from those counts are exact as long as they outrank the best community outside the shortlist.
    """
    all_memberships = uncovered = stage(memberships)
    selected: dict[str, int] = {}
    while True:
        gains = (
            uncovered.groupBy("group_id")
            .count()
            .orderBy(F.desc("count"), "group_id")
            .take(SHORTLIST + 1)
        )
        sort_keys = [(-count, group_id) for group_id, count in gains]
        if not sort_keys:
            break
        shortlist = [group_id for _, group_id in sort_keys[:SHORTLIST]]
        cutoff = sort_keys[SHORTLIST] if len(sort_keys) > SHORTLIST else (0, "")
        new_picks = _select_next_picks(
            uncovered, shortlist, cutoff, max_picks - len(selected)
        )
        selected.update(new_picks)
        if len(selected) == max_picks:
            break
        covered = uncovered.filter(F.col("group_id").isin(*new_picks)).select("id")
        uncovered = stage(
            skew_join(uncovered, covered, ["id"], "left_anti", spread_by=["group_id"])
        )

    pick_order = F.lit(list(selected)).cast("array<string>")
    pick_gains = F.lit(list(selected.values())).cast("array<bigint>")
    pick_number = F.array_position(pick_order, F.col("group_id")).cast("int")
    return (
        all_memberships.filter(F.col("group_id").isin(list(selected)))
        .groupBy(pick_number.alias("pick"), "group_id")
        .agg(F.count("*").alias("members"))
        .withColumn("gained", F.element_at(pick_gains, F.col("pick")))
        .withColumn(
            "reached",
            F.aggregate(
                F.slice(pick_gains, 1, F.col("pick")), F.lit(0).cast("long"), add
            ),
        )
    )


def _select_next_picks(
    uncovered: DataFrame, shortlist: list[str], cutoff: tuple[int, str], max_picks: int
) -> dict[str, int]:
    """Return the next picks and their gains, stopping once ``(-gain, group_id)`` no longer sorts before ``cutoff``."""
    group_bits = {group_id: 1 << index for index, group_id in enumerate(shortlist)}
    bit = F.map_from_arrays(F.lit(list(group_bits)), F.lit(list(group_bits.values())))[
        F.col("group_id")
    ]
    user_masks = (
        uncovered.filter(F.col("group_id").isin(shortlist))
        .groupBy("id")
        .agg(F.bit_or(bit).alias("mask"))
    )
    masks, counts = np.array(user_masks.groupBy("mask").count().collect()).T

    new_picks: dict[str, int] = {}
    while len(new_picks) < max_picks:
        best = min(
            (-int(counts[masks & bit != 0].sum()), group_id)
            for group_id, bit in group_bits.items()
        )
        if best >= cutoff:
            break
        new_picks[best[1]] = -best[0]
        counts = np.where(masks & group_bits[best[1]], 0, counts)
    return new_picks
