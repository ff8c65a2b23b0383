"""Compute the members common to two communities, for a table of comparison requests.

Overlaps are computed once per distinct pair of communities and joined back to the requests at the end. The smaller
community of a pair is looked up in the larger, so a large, frequently requested community is never replicated.
"""

from collections.abc import Callable
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folkscope.functions.profiles import age_on, city_name
from folkscope.operators import audience, responses
from folkscope.operators.bloom import bloom_filter_rows
from folkscope.operators.responses import API_PAGE_SIZE
from folkscope.operators.sizes import prevent_broadcast
from folkscope.operators.skew import (
    HotKeys,
    grid_join,
    compute_key_loads,
    skew_join,
    with_group_total,
)
from folkscope.session import configured
from folkscope.workspace import stage

PAIR_KEYS = ["group_a", "group_b"]
# Maps each of a request's three cohorts to the communities whose intersection defines it.
COHORT_KEYS = {"a": ["group_a"], "b": ["group_b"], "overlap": PAIR_KEYS}
PROFILE_FIELDS = ["sex", "bdate", "city_title"]
MEMBERSHIP_SCHEMA = (
    "group_id string, id bigint, copies bigint, "
    "profiles array<struct<sex: int, bdate: string, city_title: string, times: bigint>>"
)
# Maximum number of requests to broadcast when joining to stored memberships.
BROADCAST_REQUESTS = 500_000


def filter_complete_requests(requests: DataFrame) -> DataFrame:
    """Return ``request_id, group_a, group_b`` for requests where both communities are non-null."""
    return requests.select("request_id", *PAIR_KEYS).filter(
        F.col("group_a").isNotNull() & F.col("group_b").isNotNull()
    )


def get_distinct_pairs(requests: DataFrame) -> DataFrame:
    """Return the distinct requested ``group_a, group_b`` pairs."""
    return filter_complete_requests(requests).select(*PAIR_KEYS).distinct()


def estimate_community_sizes(member_pages: DataFrame) -> DataFrame:
    """Return an upper bound on each community's size from its fetch count, without reading any members."""
    return compute_key_loads(member_pages, ["group_id"], API_PAGE_SIZE)


def memberships_with_profiles(member_pages: DataFrame) -> DataFrame:
    """Return one row per ``group_id, id`` with its occurrence count, in total (``copies``) and per profile (``times``)."""
    profile_counts = (
        responses.members(member_pages)
        .groupBy("group_id", "id", *PROFILE_FIELDS)
        .agg(F.count("*").alias("times"))
    )
    profiles = F.collect_list(F.struct(*PROFILE_FIELDS, "times")).alias("profiles")
    return profile_counts.groupBy("group_id", "id").agg(
        F.sum("times").alias("copies"), profiles
    )


def get_requested_communities(pairs: DataFrame) -> DataFrame:
    """Explode each pair into two ``group_id`` rows, one per community."""
    return pairs.select(F.explode(F.array(*PAIR_KEYS)).alias("group_id"))


def join_to_pair_sides(
    pairs: DataFrame, communities: DataFrame, column: str, hot: HotKeys | None = None
) -> DataFrame:
    """Left-join ``column`` to both sides of each pair as ``a_{column}`` and ``b_{column}``; null if unmatched."""
    hot = hot or _find_hot_communities(pairs)
    for side, group in zip("ab", PAIR_KEYS):
        side_values = communities.select(
            F.col("group_id").alias(group), F.col(column).alias(f"{side}_{column}")
        )
        pairs = hot.join(pairs, side_values, [group], "left", spread_by=PAIR_KEYS)
    return pairs


def _find_hot_communities(pairs: DataFrame) -> HotKeys:
    return HotKeys.for_grid(
        compute_key_loads(get_requested_communities(pairs), ["group_id"])
    )


def order_pairs_by_size(
    pairs: DataFrame, loads: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Return each pair with its smaller community (``group_id``), that community's ``load``, and the ``larger`` one.

    ``loads`` holds the estimated size of each community. The result is staged so that joins have size statistics.
    """
    pairs_with_loads = join_to_pair_sides(
        pairs.select(*PAIR_KEYS), loads, "load", hot
    ).fillna(0)
    a_is_smaller = F.col("a_load") <= F.col("b_load")
    ordered_pairs = pairs_with_loads.select(
        *PAIR_KEYS,
        F.when(a_is_smaller, F.col("group_a"))
        .otherwise(F.col("group_b"))
        .alias("group_id"),
        F.when(a_is_smaller, F.col("group_b"))
        .otherwise(F.col("group_a"))
        .alias("larger"),
        F.least("a_load", "b_load").alias("load"),
    )
    return stage(ordered_pairs)


def shared_ids(
    pairs: DataFrame,
    listings: DataFrame,
    loads: DataFrame,
    giants: HotKeys | None = None,
) -> DataFrame:
    """Return ``group_a, group_b, id`` for each id present in both communities of a pair.

    ``loads`` holds the estimated size of each community, and ``giants`` the hot ones if already known. ``listings`` has
    one row per ``group_id, id``; any other column is returned for both sides, as ``a_{column}`` and ``b_{column}``.
    """
    hot_communities = _find_hot_communities(pairs)
    ordered_pairs = order_pairs_by_size(pairs, loads, hot_communities).drop("load")
    giants = giants or HotKeys.for_grid(loads.select("group_id", "load"))
    candidates = giants.grid_join(
        listings, ordered_pairs, ["group_id"], hot_communities
    )
    value_columns = [
        name for name in listings.columns if name not in ("group_id", "id")
    ]
    larger_side = listings.withColumnsRenamed(
        {"group_id": "larger", **{name: f"larger_{name}" for name in value_columns}}
    )
    side_columns = (
        F.when(F.col("larger") == F.col(group), F.col(f"larger_{name}"))
        .otherwise(F.col(name))
        .alias(f"{side}_{name}")
        for side, group in zip("ab", PAIR_KEYS)
        for name in value_columns
    )
    return candidates.join(prevent_broadcast(larger_side), ["larger", "id"]).select(
        *PAIR_KEYS, "id", *side_columns
    )


class Overlaps:
    """Community overlaps for ``requests``, computed once from ids only and staged.

    Set ``profiles`` if profile columns will be needed: the members are then staged too, so that their pages
    are read and deduplicated only once. ``large`` holds the pairs whose overlap size makes them hot keys.
    """

    def __init__(
        self, requests: DataFrame, member_pages: DataFrame, profiles: bool = False
    ):
        pairs = get_distinct_pairs(requests)
        loads = estimate_community_sizes(member_pages)
        requested_groups = stage(
            get_requested_communities(filter_complete_requests(requests)).distinct()
        )
        giants = HotKeys.for_grid(loads)
        members = responses.members(
            giants.join(
                member_pages,
                requested_groups,
                ["group_id"],
                "left_semi",
                spread_by=["fetch_id"],
            )
        )
        self.requests = filter_complete_requests(requests)
        self.listed = stage(members) if profiles else members
        listings = self.listed.groupBy("group_id", "id").agg(
            F.count("*").alias("copies")
        )
        self._keep(shared_ids(pairs, listings, loads, giants))

    def _keep(self, shared_members: DataFrame) -> None:
        self._shared = stage(shared_members)
        self.large = HotKeys.for_grid(compute_key_loads(self._shared, PAIR_KEYS))
        self._much_requested = HotKeys.for_grid(
            compute_key_loads(self.requests, PAIR_KEYS)
        )

    def ids(self) -> DataFrame:
        """Return one ``group_a, group_b, id`` row per shared member of each pair."""
        return self._shared.select(*PAIR_KEYS, "id")

    def audiences(self) -> DataFrame:
        """Return each request with its pair, its distinct shared member count (``audience``) and a ``digest`` of the ids."""
        digest = F.bit_xor(F.xxhash64("id"))
        sizes = (
            self.ids()
            .groupBy(*PAIR_KEYS)
            .agg(F.count("*").alias("audience"), digest.alias("digest"))
        )
        return self._much_requested.join(
            self.requests, sizes, PAIR_KEYS, "left", spread_by=["request_id"]
        ).fillna(0)

    def demand(self) -> DataFrame:
        """Return ``id, requests``: the number of requests whose overlap contains each shared member."""
        request_counts = self.requests.groupBy(*PAIR_KEYS).agg(
            F.count("*").alias("requests")
        )
        ids_with_counts = skew_join(
            self.ids(), request_counts, PAIR_KEYS, spread_by=["id"]
        )
        return ids_with_counts.groupBy("id").agg(F.sum("requests").alias("requests"))

    def members(self) -> DataFrame:
        """Return each shared member with its ``group_a`` profile and its occurrence count in ``group_b`` (``copies``)."""
        a_members = self.listed.select(
            F.col("group_id").alias("group_a"), "pos", "id", *PROFILE_FIELDS
        )
        loads = self._shared.groupBy("group_a", "id").agg(
            F.max("a_copies").alias("load")
        )
        members = grid_join(a_members, self._shared, ["group_a", "id"], loads)
        return members.select(
            *PAIR_KEYS, "id", *PROFILE_FIELDS, F.col("b_copies").alias("copies")
        )

    def pairings(self) -> DataFrame:
        """Return the inner join of both member lists on id for each request, so duplicate ids multiply rows."""
        members = self.per_request(self.members())
        return members.withColumn(
            "copies", F.explode(F.sequence(F.lit(1), "copies"))
        ).drop("copies")

    def per_request(
        self, rows: DataFrame, size_reference: DataFrame | None = None
    ) -> DataFrame:
        """Join ``rows`` to every request for their pair, replacing the pair keys with ``request_id``.

        Row counts per pair are estimated from ``size_reference``, defaulting to one row per shared member.
        """
        large_pairs = (
            self.large
            if size_reference is None
            else HotKeys.for_grid(compute_key_loads(size_reference, PAIR_KEYS))
        )
        value_columns = [name for name in rows.columns if name not in PAIR_KEYS]
        return large_pairs.grid_join(
            rows, self.requests, PAIR_KEYS, self._much_requested
        ).select("request_id", *value_columns)

    def top_cities(self, k: int = audience.NUM_TOP_VALUES) -> DataFrame:
        """Return ``request_id, city_name, place, n``: the top ``k`` cities among each request's :meth:`pairings`."""
        return self._top_values("city_name", city_name(F.col("city_title")), k)

    def top_ages(self, as_of: date, k: int = audience.NUM_TOP_VALUES) -> DataFrame:
        """Return ``request_id, age, place, n``: the top ``k`` ages among each request's :meth:`pairings`."""
        return self._top_values("age", age_on(F.col("bdate"), as_of), k)

    def city_lift(self) -> DataFrame:
        """Return ``request_id, city_name, members, shared, lift``.

        ``lift`` is a city's share of the overlap divided by its share of all ``group_a`` members.
        """
        city = city_name(F.col("city_title")).alias("city_name")
        a_counts = self.listed.groupBy(F.col("group_id").alias("group_a"), city)
        a_counts = with_group_total(
            stage(a_counts.agg(F.count("*").alias("members"))),
            ["group_a"],
            "members",
            ["city_name"],
        )
        shared_counts = stage(
            self.members().groupBy(*PAIR_KEYS, city).agg(F.count("*").alias("shared"))
        )
        cities = with_group_total(shared_counts, PAIR_KEYS, "shared", ["city_name"])
        join_keys = ["group_a", "city_name"]
        cities = skew_join(
            cities,
            a_counts,
            join_keys,
            spread_by=["group_b"],
            loads=compute_key_loads(shared_counts, join_keys),
        )
        lift = (F.col("shared") / F.col("total_shared")) / (
            F.col("members") / F.col("total_members")
        )
        return self.per_request(
            cities.select(
                *PAIR_KEYS, "city_name", "members", "shared", lift.alias("lift")
            ),
            shared_counts,
        )

    def _top_values(self, name: str, value: Column, k: int) -> DataFrame:
        top_k = audience.top_values(
            self.members().withColumns({name: value, "n": F.col("copies")}),
            PAIR_KEYS,
            name,
            k,
        )
        return self._much_requested.join(
            self.requests, top_k, PAIR_KEYS, spread_by=["request_id"]
        ).drop(*PAIR_KEYS)


class BucketedOverlaps(Overlaps):
    """:class:`Overlaps` computed from :func:`memberships_with_profiles` bucketed by ``id``, and community ``sizes``.

    The requests are broadcast and each bucket is self-joined, so no members are shuffled. Above
    ``BROADCAST_REQUESTS`` requests, this falls back to the join used for member pages, with the same result.
    """

    def __init__(self, requests: DataFrame, memberships: DataFrame, sizes: DataFrame):
        self.requests = filter_complete_requests(requests)
        self._memberships = memberships
        self._few = self.requests.count() <= BROADCAST_REQUESTS
        find_shared_ids = _find_shared_ids_bucketed if self._few else shared_ids
        shared_members = find_shared_ids(
            get_distinct_pairs(requests), memberships, sizes
        )
        with configured(
            requests.sparkSession,
            {"spark.sql.requireAllClusterKeysForCoPartition": "false"},
        ):
            self._keep(
                shared_members.select(*PAIR_KEYS, "id", "a_profiles", "b_copies")
            )

    @cached_property
    def listed(self) -> DataFrame:
        """Members of the requested communities, one row per occurrence. May include Bloom filter false positives."""
        return _explode_profiles(
            bloom_filter_rows(
                self._memberships, get_requested_communities(self.requests)
            ),
            "profiles",
        )

    def members(self) -> DataFrame:
        return _explode_profiles(self._shared, "a_profiles").select(
            *PAIR_KEYS, "id", *PROFILE_FIELDS, F.col("b_copies").alias("copies")
        )

    def per_request(
        self, rows: DataFrame, size_reference: DataFrame | None = None
    ) -> DataFrame:
        if not self._few:
            return super().per_request(rows, size_reference)
        return rows.join(F.broadcast(self.requests), PAIR_KEYS).select(
            "request_id", *rows.drop(*PAIR_KEYS).columns
        )


def _find_shared_ids_bucketed(
    pairs: DataFrame, memberships: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Variant of :func:`shared_ids` for when ``pairs`` is small enough to broadcast."""
    side_sizes = sizes.join(
        F.broadcast(pairs.withColumn("group_id", F.explode(F.array(*PAIR_KEYS)))),
        "group_id",
    )
    ordered_pairs = side_sizes.groupBy(*PAIR_KEYS).agg(
        F.min(F.struct("load", "group_id"))["group_id"].alias("group_id")
    )
    a_is_smaller = F.col("group_id") == F.col("group_a")
    ordered_pairs = ordered_pairs.withColumn(
        "larger", F.when(a_is_smaller, F.col("group_b")).otherwise(F.col("group_a"))
    )
    larger_side = memberships.toDF("larger", "id", "larger_copies", "larger_profiles")
    joined = memberships.join(F.broadcast(ordered_pairs), "group_id").hint("merge")
    joined = joined.join(
        larger_side.join(
            F.broadcast(ordered_pairs.select("larger")), "larger", "left_semi"
        ),
        ["larger", "id"],
    )
    a_profiles = F.when(a_is_smaller, F.col("profiles")).otherwise(
        F.col("larger_profiles")
    )
    b_copies = F.when(a_is_smaller, F.col("larger_copies")).otherwise(F.col("copies"))
    return joined.withColumns({"a_profiles": a_profiles, "b_copies": b_copies})


def _explode_profiles(rows: DataFrame, profiles: str) -> DataFrame:
    return rows.select("*", F.inline(profiles)).withColumn(
        "times", F.explode(F.sequence(F.lit(1), "times"))
    )


def _audience_key(group: str, shared_with: str | None = None) -> Column:
    other_group = F.col(shared_with) if shared_with else F.lit(None).cast("string")
    return F.struct(
        F.col(group).alias("group_id"), other_group.alias("shared_with")
    ).alias("audience")


class CohortReports:
    """Reports keyed by ``request_id`` and ``cohort``: ``a``, ``b`` or ``overlap``.

    Member counts are aggregated once for all reports, and once per community however often it is requested.
    """

    def __init__(self, overlaps: Overlaps, as_of: date):
        community_members = overlaps.listed.select(
            _audience_key("group_id"), *PROFILE_FIELDS, F.lit(1).alias("n")
        )
        shared_members = overlaps.members().select(
            _audience_key(*PAIR_KEYS), *PROFILE_FIELDS, F.col("copies").alias("n")
        )
        members = audience.add_demographics(
            community_members.unionByName(shared_members), as_of
        )
        self._tally = stage(
            audience.value_counts(members, ["audience"], "sex", "age", "city_name")
        )
        cohorts = F.array(
            *(
                F.struct(F.lit(name).alias("cohort"), _audience_key(*keys))
                for name, keys in COHORT_KEYS.items()
            )
        )
        self._cohorts = overlaps.requests.select("request_id", F.inline(cohorts))
        self._much_requested = HotKeys(compute_key_loads(self._cohorts, ["audience"]))

    def table(
        self, report: Callable[[DataFrame, list[str]], DataFrame], how: str = "inner"
    ) -> DataFrame:
        """Compute a report from :mod:`folkscope.operators.audience` for every cohort."""
        rows = report(self._tally, ["audience"])
        joined = self._much_requested.join(
            self._cohorts, rows, ["audience"], how, spread_by=["request_id"]
        )
        return joined.drop("audience")

    def all_tables(self) -> dict[str, DataFrame]:
        """Return ``report`` and the three chart tables, keyed by name. ``report`` includes empty cohorts."""
        report = self.table(audience.summary, "left").fillna(0, ["n", "female", "male"])
        return {
            "report": report.withColumns(
                {
                    name: F.coalesce(name, F.array())
                    for name in ("top_cities", "top_ages")
                }
            ),
            "sex_split": self.table(audience.sex_distribution),
            "age_histogram": self.table(audience.age_histogram),
            "city_shares": self.table(audience.city_shares),
        }
