"""Streaming job that updates community sizes and overlaps as member pages arrive."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from folkscope.operators import overlap
from folkscope.operators.overlap import PAIR_KEYS
from folkscope.operators.skew import compute_key_loads, skew_join
from folkscope.session import ship_package
from folkscope.sources.append_log import AppendLog
from folkscope.sources.change_table import MergeOnReadTable, make_sum_reducer
from folkscope.sources.output import Output
from folkscope.streaming.job import MicroBatch, StreamStep, StreamJob
from folkscope.streaming.net_state import compute_net_changes
from folkscope.workspace import stage

PAGE_KEY = ["group_id", "page_offset"]
MEMBER_KEY = ["group_id", "id"]
NO_TIMEOUT = GroupStateTimeout.NoTimeout

PAGE_STATE_SCHEMA = "fetch_id bigint, ids array<bigint>"
MEMBERSHIP_DELTA_SCHEMA = "group_id string, id bigint, pages bigint"
OVERLAP_SIZES_SCHEMA = (
    "request_id bigint, a_people bigint, b_people bigint, shared bigint"
)


class OverlapSizes(StreamJob):
    """Maintains ``a_people``, ``b_people`` and ``shared`` for a static table of requests in ``overlap_sizes``.

    A refetched page replaces its previous version, so members can be removed as well as added. The first step converts
    pages into membership deltas, and the second sums them into each user's net memberships. Every size is a sum over
    users, so only users with deltas are recounted, before and after, and only for requests that reference a community
    whose membership changed. The membership state is sized on first start, for the larger of ``expected_users`` and
    the number of users in the backlog.
    """

    def __init__(self, output: Output, requests: DataFrame, expected_users: int = 0):
        super().__init__(output)
        reducer = make_sum_reducer(["request_id"], keep_zeros=True)
        self.sizes = MergeOnReadTable(
            self.spark, output.path("overlap_sizes"), OVERLAP_SIZES_SCHEMA, reducer
        )
        self.requests = overlap.filter_complete_requests(requests)
        self.expected_people = expected_users

    def steps(self, source: DataFrame, intermediate_path: str) -> Iterator[StreamStep]:
        ship_package(self.spark)
        successful_fetches = source.where(F.col("items").isNotNull())
        pages = successful_fetches.select(
            *PAGE_KEY, "fetch_id", F.array_compact("items.id").alias("ids")
        )
        requested_communities = stage(
            overlap.get_requested_communities(self.requests).distinct()
        )
        by_page = pages.join(requested_communities, "group_id", "left_semi").groupBy(
            *PAGE_KEY
        )
        deltas = by_page.applyInPandasWithState(
            _update_page_state,
            MEMBERSHIP_DELTA_SCHEMA,
            PAGE_STATE_SCHEMA,
            "append",
            NO_TIMEOUT,
        )
        delta_log = AppendLog(
            self.spark,
            intermediate_path,
            MEMBERSHIP_DELTA_SCHEMA,
            MEMBER_KEY,
            compacted=False,
        )
        yield StreamStep(
            "moves",
            deltas,
            lambda batch: batch.append(
                delta_log, make_sum_reducer(MEMBER_KEY)(batch.rows)
            ),
        )
        yield StreamStep(
            "memberships",
            compute_net_changes(
                delta_log, "id", _sum_membership_deltas, self.expected_people
            ),
            self._recount,
        )

    def result(self) -> DataFrame:
        return (
            self.requests.drop(*PAIR_KEYS)
            .join(self.sizes.read(), "request_id", "left")
            .fillna(0)
        )

    def _recount(self, batch: MicroBatch) -> None:
        """Update the sizes by counting each changed user's current memberships with sign 1 and previous ones with -1."""
        signed_memberships = stage(
            batch.rows.where(F.col("pages") > 0).select(
                F.struct("id", "sign").alias("id"), "group_id"
            )
        )
        net_changes = (
            signed_memberships.groupBy("group_id", "id.id")
            .agg(F.sum("id.sign").alias("change"))
            .where(F.col("change") != 0)
        )
        size_deltas = stage(
            net_changes.groupBy("group_id").agg(F.sum("change").alias("people"))
        )

        requests = self.requests
        for side, group_column in zip("ab", PAIR_KEYS):
            requests = requests.join(
                size_deltas.toDF(group_column, f"{side}_people"), group_column, "left"
            )
        # The first batch also initializes unaffected requests with a row of zeros.
        affected_requests = stage(
            requests.dropna("all", subset=["a_people", "b_people"])
            if batch.number
            else requests
        )
        shared = overlap.shared_ids(
            affected_requests.select(*PAIR_KEYS).distinct(),
            signed_memberships,
            compute_key_loads(signed_memberships, ["group_id"]),
        )
        shared = shared.groupBy(*PAIR_KEYS).agg(F.sum("id.sign").alias("shared"))
        changes = skew_join(
            affected_requests, shared, PAIR_KEYS, "left", spread_by=["request_id"]
        )
        batch.merge(self.sizes, changes.drop(*PAIR_KEYS).fillna(0))


def _update_page_state(
    page: tuple[str, int], fetches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Store a page's latest fetch, and emit a delta of 1 for each added member and -1 for each removed member."""
    stored_fetch = latest_fetch = state.get if state.exists else (None, [])
    for chunk in fetches:
        candidate = chunk.loc[chunk["fetch_id"].idxmax()]
        if latest_fetch[0] is None or candidate["fetch_id"] > latest_fetch[0]:
            latest_fetch = int(candidate["fetch_id"]), candidate["ids"].tolist()
    state.update(latest_fetch)
    previous_ids = set(stored_fetch[1])
    current_ids = set(latest_fetch[1])
    for member_ids, sign in (
        (current_ids - previous_ids, 1),
        (previous_ids - current_ids, -1),
    ):
        if member_ids:
            yield pd.DataFrame(
                {"group_id": page[0], "id": sorted(member_ids), "pages": sign}
            )


def _sum_membership_deltas(moves: pd.DataFrame) -> pd.DataFrame:
    """Sum deltas into a page count per community and user, dropping memberships that net to zero."""
    page_counts = moves.groupby(MEMBER_KEY, as_index=False, sort=False)["pages"].sum()
    return page_counts[page_counts["pages"] != 0]
