"""Top-k counting of the most frequent person ids in the lists assigned to each owner, such as a user or community.

Owner-person pairs far outnumber friendships, so the pairs are never shuffled or stored. Lists are instead shuffled
to their owners as arrays, and fixed-size tasks count them and keep only the top candidates.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from folkscope.operators.sizes import get_input_bytes
from folkscope.operators.skew import SALT_COLUMN, HotKeys, compute_key_loads
from folkscope.session import ship_package
from folkscope.workspace import stage

ENTRIES_PER_TASK = 1_000_000
# List kinds: BAR excludes its ids, NOMINATE adds them as candidates without a vote, and VOTE adds one vote each.
BAR, NOMINATE, VOTE = range(3)

# A task that only routes lists handles this many times more entries than a task that counts them.
_PASSING = 8
# An owner is sharded if its lists exceed this fraction of a task's capacity.
_SHARD_SHARE = 0.25
# Estimated stored bytes per entry, used until the actual list lengths are known.
_BYTES_PER_ENTRY = 2


def collect_lists_by_key(
    rows: DataFrame,
    key: str,
    listed: Column,
    whole: bool = False,
    count: int | None = None,
) -> DataFrame:
    """Compute the ``listed`` aggregate per ``key`` of staged ``rows``. Long lists span several rows unless ``whole``.

    Pass the row ``count``, if known, to avoid an extra scan. It only affects the number of partitions.
    """
    num_partitions = _tasks(rows, rows.count() if count is None else count)
    partition_cols = [key]
    if not whole:
        hot_keys = HotKeys.for_grid(compute_key_loads(rows, [key]))
        rows = hot_keys.split(rows, [key], rows.columns)
        partition_cols = [key, *hot_keys.salts()]
    return (
        rows.repartition(num_partitions, *partition_cols)
        .groupBy(*partition_cols)
        .agg(listed)
        .drop(SALT_COLUMN)
    )


def build_votes(
    rows: DataFrame, owners: Column, people: Column, kind: int, margin: Column | int = 0
) -> DataFrame:
    """Build vote records that assign each row's ``people`` to all of its ``owners``, an array of key structs.

    ``margin`` is the maximum number of votes the caller may later add to any candidate of these owners.
    """
    return rows.select(owners, people, F.lit(kind), F.lit(margin)).toDF(
        "owners", "people", "kind", "margin"
    )


def find_top_k_candidates(votes: DataFrame, k: int) -> DataFrame:
    """Count the output of :func:`build_votes` and return the owner key columns, ``person`` and ``votes``.

    The input is scanned twice, so build it from staged rows. The result includes every candidate that could reach
    an owner's top ``k`` (by votes descending, then id ascending) after adding up to the owner's largest margin.
    It may include a few extra candidates, so the caller must do the final ranking.
    """
    ship_package(votes.sparkSession)
    owner_schema = votes.schema["owners"].dataType.elementType
    owner_cols = owner_schema.names

    num_sizing_tasks = _tasks(votes, get_input_bytes(votes) / _BYTES_PER_ENTRY)
    lengths = votes.select("owners", F.size("people").alias("length")).repartition(
        num_sizing_tasks
    )
    loads = compute_key_loads(
        lengths.select(F.inline("owners"), "length"), owner_cols, F.col("length")
    )
    num_shards = F.ceil(F.col("load") / (ENTRIES_PER_TASK * _SHARD_SHARE))
    # Group all non-hot owners under a null key so that the same pass also yields the total entry count.
    keyed_loads = loads.select(
        F.when(num_shards > 1, F.struct(*owner_cols)).alias("owner"), "load"
    )
    totals = stage(compute_key_loads(keyed_loads, ["owner"], F.col("load")))
    hot_owners = totals.filter(F.col("owner").isNotNull()).select(
        "owner", num_shards.alias("shards")
    )
    num_entries = totals.agg(F.sum("load")).first()[0] or 0
    num_routing_tasks = _tasks(votes, num_entries / _PASSING)
    num_counting_tasks = _tasks(votes, num_entries)

    # Explode the lists of hot owners so that all votes for the same person hash to the same shard.
    owner_lists = (
        votes.repartition(num_routing_tasks)
        .withColumn("owner", F.explode("owners"))
        .join(F.broadcast(hot_owners), "owner", "left")
    )
    is_unsharded = F.col("shards").isNull()
    people = F.col("people")
    owner_lists = owner_lists.withColumns(
        {"apart": F.when(~is_unsharded, people), "people": F.when(is_unsharded, people)}
    )
    shard_id = F.zeroifnull(F.pmod(F.xxhash64("person"), "shards"))
    routed = owner_lists.withColumn("person", F.explode_outer("apart")).select(
        "owner.*",
        F.coalesce(people, F.array("person")).alias("_people"),
        F.col("kind").alias("_kind"),
        F.col("margin").alias("_margin"),
        F.pmod(F.hash("owner") + shard_id, F.lit(num_counting_tasks))
        .cast("int")
        .alias("_task"),
    )
    schema = StructType(
        [*owner_schema.toNullable(), *StructType.fromDDL("person long, votes long")]
    )
    grouped = routed.repartitionById(num_counting_tasks, "_task").groupBy("_task")
    return grouped.applyInArrow(lambda table: _count(table, owner_cols, k), schema)


def _tasks(rows: DataFrame, num_entries: float) -> int:
    return max(
        math.ceil(num_entries / ENTRIES_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def _count(table: pa.Table, owner_cols: Sequence[str], k: int) -> pa.Table:
    # Identify each owner by the index of one of its rows.
    indexed = table.select(owner_cols).append_column(
        "_row", pa.array(np.arange(len(table)))
    )
    owner_rows = (
        indexed.group_by(owner_cols, use_threads=False)
        .aggregate([("_row", "list")])["_row_list"]
        .combine_chunks()
    )
    row_owners = np.empty(len(table), int)
    margins = np.zeros(len(table), int)
    row_indices = owner_rows.flatten().to_numpy()
    row_owners[row_indices] = np.repeat(
        row_indices[owner_rows.offsets.to_numpy()[:-1]],
        owner_rows.value_lengths().to_numpy(),
    )
    np.maximum.at(margins, row_owners, table["_margin"].to_numpy().astype(int))

    people = table["_people"].combine_chunks()
    unique_ids, entries = np.unique(people.flatten().to_numpy(), return_inverse=True)
    # Pack each entry into a single integer that sorts by owner, person and kind.
    base_keys = row_owners * len(unique_ids) * 4 + table["_kind"].to_numpy()
    entries = np.sort(
        entries * 4 + np.repeat(base_keys, people.value_lengths().to_numpy())
    )
    pair_starts = np.flatnonzero(np.diff(entries >> 2, prepend=-1))
    is_eligible = entries[pair_starts] & 3 != BAR
    votes = np.add.reduceat(entries & 3 == VOTE, pair_starts, dtype=np.int64)[
        is_eligible
    ]
    owner_idx, person_idx = np.divmod(
        entries[pair_starts[is_eligible]] >> 2, len(unique_ids)
    )

    sort_order = np.lexsort((-votes, owner_idx))
    votes = votes[sort_order]
    person_idx = person_idx[sort_order]
    cutoff_idx = (
        np.minimum(np.searchsorted(owner_idx, owner_idx) + k, len(owner_idx)) - 1
    )
    max_lead = votes + margins[owner_idx] - votes[cutoff_idx]
    keep_mask = (
        (np.arange(len(owner_idx)) <= cutoff_idx)
        | (max_lead > 0)
        | ((max_lead == 0) & (person_idx < person_idx[cutoff_idx]))
    )
    owner_keys = table.select(owner_cols).take(owner_idx[keep_mask])
    return pa.table(
        [*owner_keys.columns, unique_ids[person_idx[keep_mask]], votes[keep_mask]],
        [*owner_cols, "person", "votes"],
    )
