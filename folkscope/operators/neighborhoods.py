"""Pregel-style message passing: in each superstep, every vertex computes a new value from its neighbors' values.

Vertices are hash-partitioned into blocks sized by arc (directed edge) count. A pair of blocks exchanges values for the
same vertices in every superstep, so the order is precomputed and arrays are sent without ids: at most 8 bytes per arc.

To avoid skew, a hub's arcs stay in the blocks of its neighbors. Those blocks pre-aggregate their messages to the hub,
the counts are reduced in shards across the cluster, and only one result per shard is sent to the hub's own block.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from folkscope.operators.skew import HotKeys
from folkscope.session import ship_package
from folkscope.workspace import stage

ARCS_PER_BLOCK = 2_000_000
# Leave cores idle rather than create blocks with fewer arcs than this.
LEAST_ARCS_PER_BLOCK = 100_000
STEPS_PER_CHECKPOINT = 5

Messages = tuple[np.ndarray, np.ndarray, np.ndarray]

_TOPOLOGY_FIELDS = (
    "ids",
    "degrees",
    "sent",
    "cuts",
    "fans",
    "their_hubs",
    "slots",
    "hearers",
)
_MESSAGE_BATCH_FIELDS = ("values", "hubs", "hub_values", "weights")
_MESSAGE_BATCH_SCHEMA = "block int, sender int, " + ", ".join(
    f"`{name}` binary" for name in _MESSAGE_BATCH_FIELDS
)


@dataclass(frozen=True)
class VertexProgram:
    """Rules for propagating a vertex value of ``dtype`` (``np.int64`` or ``np.float64``), initialized by ``first(ids)``.

    ``tell(values, degrees)`` returns the message value that each vertex sends to all of its neighbors.

    ``reduce(receivers, values, weights)`` returns one message per receiver; a weight is the number of neighbors that
    sent the value. For a hub it is applied a second time, to its own partial results over disjoint sets of values.

    ``update(reduced, step)`` computes the new vertex values from the reduced values, which are 0 for isolated vertices.
    """

    dtype: type
    first: Callable[[np.ndarray], np.ndarray]
    reduce: Callable[[np.ndarray, np.ndarray, np.ndarray], Messages]
    tell: Callable[[np.ndarray, np.ndarray], np.ndarray] = (
        lambda values, _degrees: values
    )
    update: Callable[[np.ndarray, int], np.ndarray] = lambda reduced, _step: reduced


class PartitionedGraph:
    """A graph cached in blocks, built from the staged ``id, degree`` of its vertices and its ``arcs`` in both directions.

    A lost block is recomputed from the staged tables.
    """

    def __init__(self, degrees: DataFrame, arcs: DataFrame, hubs: HotKeys):
        spark = degrees.sparkSession
        ship_package(spark)
        graph_size = degrees.agg(F.sum(F.col("degree") + 1)).first()[0] or 1
        parallelism = min(
            graph_size // LEAST_ARCS_PER_BLOCK, spark.sparkContext.defaultParallelism
        )
        self._blocks = blocks = max(math.ceil(graph_size / ARCS_PER_BLOCK), parallelism)

        def hash_to_block(id_col: str) -> Column:
            return F.pmod(F.xxhash64(id_col), F.lit(blocks)).cast("int")

        hub_rows = (
            []
            if hubs.loads is None
            else sorted(hubs.loads.select("id", hash_to_block("id")).collect())
        )
        self._hubs = hub_ids, hub_blocks = np.array(hub_rows, np.int64).reshape(-1, 2).T
        if hub_rows:
            arcs = arcs.filter(
                ~F.col("id").isin(hub_ids.tolist())
                | F.col("neighbor").isin(hub_ids.tolist())
            )

        def build_topology(
            key: tuple, vertices: pa.Table, block_arcs: pa.Table
        ) -> pa.Table:
            topology = _build_block_topology(
                vertices, block_arcs, hub_ids, hub_blocks, blocks
            )
            return pa.table(
                [pa.array(key), *([array.tobytes()] for array in topology)],
                ["block", *_TOPOLOGY_FIELDS],
            )

        vertices = self._by_block(degrees.withColumn("block", hash_to_block("id")))
        arcs = self._by_block(
            arcs.withColumns(
                {"block": hash_to_block("id"), "other": hash_to_block("neighbor")}
            )
        )
        schema = "block int, " + ", ".join(
            f"{name} binary" for name in _TOPOLOGY_FIELDS
        )
        self._wiring = (
            vertices.cogroup(arcs)
            .applyInArrow(build_topology, schema)
            .repartitionById(blocks, "block")
            .persist()
        )
        self._wiring.count()

    def spread(
        self, program: VertexProgram, snapshot_steps: Sequence[int]
    ) -> list[DataFrame]:
        """Run ``program`` and stage every vertex's ``id, value`` after each superstep in ``snapshot_steps``."""
        state = self._wiring.sparkSession.createDataFrame(
            [], _MESSAGE_BATCH_SCHEMA
        ).limit(0)
        snapshots = {}
        for step in range(max(snapshot_steps) + 1):
            if step:
                state = self._receive(self._send(state, program, step - 1), program)
                state = (
                    stage(state)
                    if step < max(snapshot_steps)
                    and (step in snapshot_steps or step % STEPS_PER_CHECKPOINT == 0)
                    else state
                )
            if step in snapshot_steps:
                snapshots[step] = stage(self._rows(state, program, step))
        return [snapshots[step] for step in snapshot_steps]

    def close(self) -> None:
        """Unpersist the cached topology."""
        self._wiring.unpersist()

    def _send(self, state: DataFrame, program: VertexProgram, step: int) -> DataFrame:
        hub_ids, blocks = self._hubs[0], self._blocks

        def send_messages(
            key: tuple, topology: pa.Table, batches: pa.Table
        ) -> pa.Table:
            values = program.tell(
                _compute_vertex_values(topology, batches, hub_ids, program, step),
                _get_topology_array(topology, "degrees"),
            )
            hub_neighbors = _get_topology_array(topology, "fans", np.int32)
            hub_messages = combine_messages(
                _get_topology_array(topology, "their_hubs"),
                values[hub_neighbors],
                np.ones(len(hub_neighbors), np.int64),
            )
            hub_shards = _partition_messages(
                hub_messages, _hash_hub_values(*hub_messages[:2]) % blocks, blocks
            )
            outgoing = np.split(
                values[_get_topology_array(topology, "sent", np.int32)],
                _get_topology_array(topology, "cuts"),
            )
            return _build_message_batches(
                key[0].as_py(),
                {
                    block: [part, *hub_shards[block]]
                    for block, part in enumerate(outgoing)
                },
            )

        return self._in_blocks(
            ["ids", "degrees", "sent", "cuts", "fans", "their_hubs"],
            state,
            send_messages,
        )

    def _receive(self, messages: DataFrame, program: VertexProgram) -> DataFrame:
        hub_blocks, blocks = self._hubs[1], self._blocks

        def receive_messages(
            key: tuple, topology: pa.Table, batches: pa.Table
        ) -> pa.Table:
            incoming = _deserialize_array(
                batches.sort_by("sender"), "values", program.dtype
            )[_get_topology_array(topology, "slots", np.int32)]
            unit_weights = np.broadcast_to(1, len(incoming))
            receivers, reduced, _ = program.reduce(
                _get_topology_array(topology, "hearers", np.int32),
                incoming,
                unit_weights,
            )
            local_block = key[0].as_py()
            values = np.zeros(
                len(_get_topology_array(topology, "degrees")), program.dtype
            )
            values[receivers] = reduced
            hub_results = _reduce_hub_messages(batches, program)
            hub_shards = _partition_messages(
                hub_results, hub_blocks[hub_results[0]], blocks
            )
            target_blocks = (
                block
                for block in range(blocks)
                if block == local_block or len(hub_shards[block][0])
            )
            return _build_message_batches(
                local_block,
                {
                    block: [values if block == local_block else [], *hub_shards[block]]
                    for block in target_blocks
                },
            )

        return self._in_blocks(
            ["degrees", "slots", "hearers"], messages, receive_messages
        )

    def _rows(self, state: DataFrame, program: VertexProgram, step: int) -> DataFrame:
        hub_ids = self._hubs[0]

        def to_vertex_rows(topology: pa.Table, batches: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "id": _get_topology_array(topology, "ids"),
                    "value": _compute_vertex_values(
                        topology, batches, hub_ids, program, step
                    ),
                }
            )

        value_type = "double" if program.dtype is np.float64 else "long"
        return self._in_blocks(
            ["ids"], state, to_vertex_rows, f"id long, value {value_type}"
        )

    def _in_blocks(
        self,
        topology_fields: list[str],
        batches: DataFrame,
        func: Callable,
        schema: str = _MESSAGE_BATCH_SCHEMA,
    ) -> DataFrame:
        """Cogroup the message ``batches`` with each block's ``topology_fields`` and apply ``func`` per block."""
        topology = self._wiring.select("block", *topology_fields).toDF(
            "block", *topology_fields
        )
        return (
            topology.groupBy("block")
            .cogroup(self._by_block(batches))
            .applyInArrow(func, schema)
        )

    def _by_block(self, rows: DataFrame) -> GroupedData:
        return rows.repartitionById(self._blocks, "block").groupBy("block")


def combine_messages(
    receivers: np.ndarray, values: np.ndarray, weights: np.ndarray
) -> Messages:
    """Sum the weights of each distinct (receiver, value) pair, sorted by receiver and then value."""
    uniques, codes = _factorize(values)
    pair_keys = receivers.astype(np.int64) * len(uniques) + codes
    order = np.argsort(pair_keys)
    pair_keys = pair_keys[order]
    group_starts = np.flatnonzero(np.diff(pair_keys, prepend=-1))
    weights = np.add.reduceat(weights[order], group_starts)
    pair_keys = pair_keys[group_starts]
    return pair_keys // len(uniques), uniques[pair_keys % len(uniques)], weights


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each value's index in them. ``np.unique`` alone uses several times the memory."""
    encoded = pa.array(values).dictionary_encode()
    uniques, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return uniques, inverse.astype(np.int32)[encoded.indices.to_numpy()]


def _build_block_topology(
    vertices: pa.Table,
    arcs: pa.Table,
    hub_ids: np.ndarray,
    hub_blocks: np.ndarray,
    blocks: int,
) -> list:
    """Build the arrays named in ``_TOPOLOGY_FIELDS``. Vertices are referenced by index into the block's sorted ``ids``.

    ``sent`` lists the vertices whose values go to each target block, in id order: all hubs, and vertices with a non-hub
    neighbor in that block. Arcs are symmetric, so the target block can derive the same order from its own arcs, which
    map positions in the incoming values (``slots``) to receiving vertices (``hearers``).
    """
    ids, degrees = (
        column.to_numpy()
        for column in vertices.sort_by("id").select(["id", "degree"]).columns
    )
    endpoint_ids, codes = _factorize(arcs["id"].to_numpy())
    local_indices = np.searchsorted(ids, endpoint_ids).astype(np.int32)[codes]
    neighbors = arcs["neighbor"].to_numpy()
    neighbor_blocks = arcs["other"].to_numpy()
    is_hub = np.isin(ids, hub_ids)
    neighbor_is_hub = np.isin(neighbors, hub_ids)

    block_offsets = np.arange(blocks) * len(ids)
    send_indices = np.sort(
        np.append(
            (block_offsets[neighbor_blocks] + local_indices)[~neighbor_is_hub],
            block_offsets[:, None] + np.flatnonzero(is_hub),
        )
    )
    send_indices = send_indices[np.diff(send_indices, prepend=-1) > 0]
    send_indices, split_points = (send_indices % len(ids)).astype(
        np.int32
    ), np.searchsorted(send_indices, block_offsets[1:])

    senders, codes = _factorize(np.append(neighbors, hub_ids))
    sender_blocks = np.empty(len(senders), np.int32)
    sender_slots = np.empty(len(senders), np.int32)
    sender_blocks[codes] = np.append(neighbor_blocks, hub_blocks)
    sender_slots[np.argsort(sender_blocks, kind="stable")] = np.arange(len(senders))
    slots = sender_slots[codes[: len(local_indices)]]
    is_non_hub = ~is_hub[local_indices]
    hub_indices = np.searchsorted(hub_ids, neighbors[neighbor_is_hub])
    return [
        ids,
        degrees,
        send_indices,
        split_points,
        local_indices[neighbor_is_hub],
        hub_indices,
        slots[is_non_hub],
        local_indices[is_non_hub],
    ]


def _compute_vertex_values(
    topology: pa.Table,
    state: pa.Table,
    hub_ids: np.ndarray,
    program: VertexProgram,
    step: int,
) -> np.ndarray:
    """Return the values of a block's vertices after superstep ``step``."""
    ids = _get_topology_array(topology, "ids")
    if not step:
        return program.first(ids)
    reduced = _deserialize_array(state, "values", program.dtype)
    hub_indices, hub_values, _ = _reduce_hub_messages(state, program)
    reduced[np.searchsorted(ids, hub_ids[hub_indices])] = hub_values
    return program.update(reduced, step)


def _reduce_hub_messages(batches: pa.Table, program: VertexProgram) -> Messages:
    values = _deserialize_array(batches, "hub_values", program.dtype)
    return program.reduce(
        _deserialize_array(batches, "hubs"),
        values,
        _deserialize_array(batches, "weights"),
    )


def _hash_hub_values(hub_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Compute a multiplicative hash of each (hub, value) pair."""
    return (
        (
            (values.view(np.uint64) + hub_indices.astype(np.uint64))
            * np.uint64(0x9E3779B97F4A7C15)
        )
        >> 33
    ).astype(np.int64)


def _partition_messages(
    messages: Messages, target_blocks: np.ndarray, blocks: int
) -> list[Messages]:
    order = np.argsort(target_blocks, kind="stable")
    split_points = np.searchsorted(target_blocks[order], np.arange(1, blocks))
    return list(zip(*(np.split(column[order], split_points) for column in messages)))


def _get_topology_array(
    topology: pa.Table, name: str, dtype: type = np.int64
) -> np.ndarray:
    """Read a topology field as an array. A block without vertices has no topology row, so its arrays are empty."""
    return np.frombuffer(topology[name][0].as_buffer() if len(topology) else b"", dtype)


def _build_message_batches(sender: int, payloads: dict[int, list]) -> pa.Table:
    payload_columns = (
        [_serialize_array(array) for array in column]
        for column in zip(*payloads.values())
    )
    routing_columns = (
        pa.array(block_ids, pa.int32())
        for block_ids in (list(payloads), [sender] * len(payloads))
    )
    return pa.table(
        [*routing_columns, *payload_columns],
        ["block", "sender", *_MESSAGE_BATCH_FIELDS],
    )


def _serialize_array(array: np.ndarray) -> bytes:
    """Encode an array as its length followed by its zstd-compressed byte planes, least significant first.

    The two most significant planes vary little, so they are compressed separately.
    """
    if not len(array):
        return b""
    byte_planes = np.ascontiguousarray(array).view(np.uint8).reshape(-1, 8).T
    frames = (
        pa.compress(part.tobytes(), "zstd", asbytes=True)
        for part in np.split(byte_planes, [6, 7])
    )
    return b"".join([len(array).to_bytes(4, "little"), *frames])


def _deserialize_array(
    batches: pa.Table, name: str, dtype: type = np.int64
) -> np.ndarray:
    payloads = filter(None, batches[name].to_pylist())
    decompressed = (
        pa.decompress(payload[4:], 8 * int.from_bytes(payload[:4], "little"), "zstd")
        for payload in payloads
    )
    byte_planes = [
        np.frombuffer(buffer, np.uint8).reshape(8, -1)
        for buffer in [b"", *decompressed]
    ]
    return np.hstack(byte_planes).T.flatten().view(dtype)
