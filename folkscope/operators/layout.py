"""Multilevel layout for friendship graphs that are too large to lay out in a browser.

Each connected component is coarsened repeatedly until a few vertices remain, and each level is initialised from the
next coarser layout, so the global shape is settled before the details (Walshaw, 2003). At every level, vertices are
attracted to their neighbours and the component is rescaled to full size (Koren, 2005). Finally, repulsion spreads out
the vertices in crowded grid cells, and each component is placed on its own square tile.

Large components are laid out with joins and aggregations. Once a component fits in one task, initially or after
coarsening, its remaining levels run there to avoid shuffles. Both paths use the same arithmetic and give the same result.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folkscope.functions.hashing import xxhash64
from folkscope.operators import friendships
from folkscope.operators.components import connected_components
from folkscope.operators.friendships import EDGE_COLUMNS
from folkscope.operators.multilevel import (
    MAX_TASK_EDGES,
    choose_parents,
    contract_edges,
)
from folkscope.operators.ranking import with_running_total
from folkscope.operators.skew import (
    HotKeys,
    compute_key_loads,
    skew_join,
    with_group_size,
)
from folkscope.session import run_concurrently, ship_package
from folkscope.workspace import compute_with_cleanup, stage

# A component with at most this many vertices is not coarsened further.
COARSEST_GRAPH_SIZE = 8
DEFAULT_ROUNDS = 2
# Fraction of the distance to its neighbours' centroid that a vertex moves in each attraction step of a round. These
# are the reciprocal roots of a Chebyshev polynomial, so four steps smooth as much as seven equally weighted ones.
ATTRACTION_WEIGHTS = (0.52, 0.68, 1.21, 2.74)
# A cell is crowded if its vertices need more than this multiple of their current width.
REPULSION_STRENGTH = 2.0
# Fraction of a tile's width that its component may occupy.
TILE_FILL_RATIO = 0.9
# A component fits in one task if its vertex and edge counts sum to at most this.
MAX_TASK_ROWS = 1_000_000

# Area covered by uniformly distributed points with unit variance on each axis.
_AREA = 12.0
_FIXED_POINT_SCALE = 2**28
# During layout, a component is keyed by its tile id, which is more compact than its graph's keys.
_TILE_KEYS = ["tile"]
_VERTEX_KEYS = ["tile", "id"]
_VERTEX_ATTRIBUTES = ["tile", "component_size", "id"]


def compute_layout(
    edge_rows: DataFrame,
    by: Sequence[str],
    rounds: int = DEFAULT_ROUNDS,
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Compute and stage ``id, component, x, y`` for every vertex. ``edge_rows`` should be stored or staged.

    Friends are placed close together, components never overlap, and the largest one is next to the origin.
    More ``rounds`` spread dense regions more evenly. ``max_task_rows`` affects only performance.
    """
    return compute_with_cleanup(
        edge_rows.sparkSession,
        lambda: stage(_compute_coordinates(edge_rows, by, rounds, max_task_rows)),
    )


def _compute_coordinates(
    edge_rows: DataFrame, by: Sequence[str], rounds: int, max_task_rows: int
) -> DataFrame:
    components = stage(connected_components(edge_rows, by))
    component_keys = [*by, "component"]
    tiles = stage(
        _tiles(components, by).withColumn("tile", F.monotonically_increasing_id())
    )
    vertices = stage(
        skew_join(
            components,
            tiles.select(*component_keys, "tile"),
            component_keys,
            spread_by=["id"],
        )
    )
    user_tiles = vertices.select(*by, F.col("id").alias("user_id"), "tile")
    edges = skew_join(
        friendships.drop_self_loops(edge_rows),
        user_tiles,
        [*by, "user_id"],
        spread_by=EDGE_COLUMNS,
    )
    positions = _layout_level(
        vertices.select(*_VERTEX_ATTRIBUTES),
        stage(edges.select("tile", *EDGE_COLUMNS)),
        0,
        rounds,
        max_task_rows,
    )
    return _scale_to_tiles(positions, tiles).select(*by, "id", "component", "x", "y")


def _layout_level(
    vertices: DataFrame, edges: DataFrame, level: int, rounds: int, max_task_rows: int
) -> DataFrame:
    """Lay out one level and stage its vertices with ``x`` and ``y``."""
    edge_rows = friendships.with_vertices(edges, vertices, _TILE_KEYS)
    fits_in_task = F.col("load") <= max_task_rows
    # Safe to collect: there are fewer large components than tasks, which the driver already tracks.
    size_summary = compute_key_loads(edge_rows, _TILE_KEYS).agg(
        F.collect_list(F.when(~fits_in_task, F.col("tile"))),
        F.sum(F.when(fits_in_task, F.col("load"))),
    )
    large_tiles, small_row_count = size_summary.first()
    is_large = F.col("tile").isin(large_tiles)
    positions = _layout_in_tasks(
        edge_rows.filter(~is_large), small_row_count or 0, level, rounds
    )
    if large_tiles:
        distributed_layout = _Drawing(
            vertices.filter(is_large), edges.filter(is_large), max_task_rows
        )
        positions = positions.union(
            _refine_positions(distributed_layout, level, rounds).select(
                positions.columns
            )
        )
    return stage(positions)


def _refine_positions(
    layout: "_Drawing | _TaskDrawing", level: int, rounds: int = 0
) -> DataFrame | np.ndarray:
    """Relax a coarsened level once, or apply relaxation and repulsion to the full graph in every round."""
    positions = layout.sketch(level)
    if level:
        return layout.relax(positions)
    for round_number in range(1, rounds + 1):
        positions = layout.push(layout.relax(positions), round_number / rounds)
    return positions


def _layout_in_tasks(
    edge_rows: DataFrame, row_count: int, level: int, rounds: int
) -> DataFrame:
    ship_package(edge_rows.sparkSession)
    num_batches = max(
        math.ceil(row_count / MAX_TASK_EDGES),
        edge_rows.sparkSession.sparkContext.defaultParallelism,
    )

    def layout_batch(batch: pa.Table) -> pa.Table:
        vertices = batch.filter(batch["friend_id"].is_null()).drop_columns("friend_id")
        indexed_vertices = vertices.append_column(
            "number", pa.array(np.arange(len(vertices)))
        )
        edges = batch.drop_null()
        for endpoint in EDGE_COLUMNS:
            index_lookup = indexed_vertices.select(
                ["tile", "user_id", "number"]
            ).rename_columns(["tile", endpoint, f"{endpoint}_number"])
            edges = edges.join(index_lookup, ["tile", endpoint], use_threads=False)
        ends = np.array(
            [edges[f"{endpoint}_number"].to_numpy() for endpoint in EDGE_COLUMNS]
        )
        tiles = vertices["tile"].to_numpy()
        ids = vertices["user_id"].to_numpy()
        return pa.table(
            [
                tiles,
                ids,
                *_refine_positions(_LocalLayout(tiles, ids, ends), level, rounds),
            ],
            [*_VERTEX_KEYS, "x", "y"],
        )

    batched_rows = edge_rows.withColumn(
        "batch", F.pmod(F.xxhash64("tile"), F.lit(num_batches)).cast("int")
    )
    batches = batched_rows.repartitionById(num_batches, "batch").groupBy("batch")
    return batches.applyInArrow(layout_batch, "tile long, id long, x double, y double")


def _scale_to_tiles(positions: DataFrame, tiles: DataFrame) -> DataFrame:
    """Scale each component to fit its tile."""
    midpoints = (
        ((F.min(axis) + F.max(axis)) / 2).alias(f"mid_{axis}") for axis in "xy"
    )
    extent = F.greatest(
        *(F.max(axis) - F.min(axis) for axis in "xy"), F.lit(1e-9)
    ).alias("extent")
    bounding_boxes = stage(
        positions.groupBy("tile")
        .agg(extent, *midpoints, F.count("*").alias("load"))
        .join(tiles, "tile")
    )
    scale = F.col("side") * TILE_FILL_RATIO / F.col("extent")
    scaled_coords = {
        a: F.col(f"tile_{a}") + scale * (F.col(a) - F.col(f"mid_{a}")) for a in "xy"
    }
    return skew_join(
        positions, bounding_boxes, _TILE_KEYS, spread_by=["id"], loads=bounding_boxes
    ).withColumns(scaled_coords)


class _Drawing:
    """Distributed steps of :func:`compute_layout`. Positions are rows of ``tile, component_size, id, x, y``."""

    def __init__(self, vertices: DataFrame, edges: DataFrame, max_task_rows: int):
        self._vertices = vertices
        self._edges = edges
        self._max_task_rows = max_task_rows
        self._arcs = stage(
            friendships.to_directed_edges(edges, _TILE_KEYS).union(
                vertices.select("tile", "id", "id")
            )
        )
        self._hubs = HotKeys(compute_key_loads(self._arcs, _VERTEX_KEYS))

    def sketch(self, level: int) -> DataFrame:
        """Return initial positions: next to each vertex's parent in the coarser level, or random if it has none."""
        jitter = {axis: _spacing() * _noise(f"{axis}{level}") / 4 for axis in "xy"}
        vertices_to_coarsen = self._vertices.filter(
            F.col("component_size") > COARSEST_GRAPH_SIZE
        )
        if vertices_to_coarsen.isEmpty():
            return self._vertices.withColumns(jitter)
        parents = stage(
            choose_parents(self._edges, _TILE_KEYS, level).join(
                vertices_to_coarsen.drop("component_size"), _VERTEX_KEYS
            )
        )
        coarse_positions = compute_with_cleanup(
            parents.sparkSession, lambda: self._draw_contracted(parents, level + 1)
        )
        coarse_positions = coarse_positions.withColumnRenamed("id", "parent")
        parent_positions = skew_join(
            parents.select(*_VERTEX_KEYS, "parent"),
            coarse_positions,
            ["tile", "parent"],
            spread_by=["id"],
        )
        jittered_coords = (
            (F.zeroifnull(axis) + jitter[axis]).alias(axis) for axis in "xy"
        )
        return self._vertices.join(parent_positions, _VERTEX_KEYS, "left").select(
            *_VERTEX_ATTRIBUTES, *jittered_coords
        )

    def relax(self, positions: DataFrame) -> DataFrame:
        """Apply the attraction steps, then normalise and stage the result."""
        for weight in ATTRACTION_WEIGHTS:
            positions = self.pull(positions, weight)
        return stage(self.stretch(stage(positions)))

    def pull(self, positions: DataFrame, weight: float) -> DataFrame:
        """Apply attraction along edges. Each vertex has a self-loop that supplies its own position."""
        messages = self._hubs.join(
            self._arcs, positions, _VERTEX_KEYS, spread_by=["neighbor"]
        )
        is_self_loop = F.col("id") == F.col("neighbor")

        def update_coord(axis: str) -> Column:
            current = F.max(F.when(is_self_loop, F.col(axis)))
            return (
                current
                + weight
                * F.coalesce(
                    _deterministic_mean(F.when(~is_self_loop, F.col(axis))) - current,
                    F.lit(0),
                )
            ).alias(axis)

        updated = messages.groupBy("tile", "component_size", "neighbor").agg(
            update_coord("x"), update_coord("y")
        )
        return updated.withColumnRenamed("neighbor", "id")

    def stretch(self, positions: DataFrame) -> DataFrame:
        """Centre each component and whiten it to unit variance, so it cannot collapse to a point or a line.

        A small jitter separates vertices that have the same neighbours.
        """
        x, y = F.col("x"), F.col("y")
        slope = F.coalesce(
            F.try_divide(
                _deterministic_covariance(x, y), _deterministic_covariance(x, x)
            ),
            F.lit(0),
        )
        variances = {
            "var_x": _deterministic_covariance(x, x),
            "var_y": _deterministic_covariance(y, y)
            - slope * _deterministic_covariance(x, y),
        }
        with_stats = self._with_totals(
            positions,
            [],
            mid_x=_deterministic_mean(x),
            mid_y=_deterministic_mean(y),
            slope=slope,
            **variances,
        )
        centered_x = x - F.col("mid_x")
        offsets = {
            "x": centered_x,
            "y": y - F.col("mid_y") - F.col("slope") * centered_x,
        }
        scaled = {
            axis: offsets[axis] / F.sqrt(F.greatest(f"var_{axis}", F.lit(1e-7)))
            for axis in "xy"
        }
        return with_stats.select(
            *_VERTEX_ATTRIBUTES,
            *((scaled[a] + _spacing() * _noise(a) / 50).alias(a) for a in "xy"),
        )

    def push(self, positions: DataFrame, progress: float) -> DataFrame:
        """Apply repulsion: move the vertices of a crowded cell away from their centroid to reach the target spacing.

        As ``progress`` grows, cells shrink from half the layout to a few vertices and shift so no boundary persists.
        """
        x, y = F.col("x"), F.col("y")
        cell_size = 2 * F.pow(_spacing(), progress)
        with_cells = positions.withColumns(
            {
                f"cell_{axis}": F.floor(F.col(axis) / cell_size + math.e * progress)
                for axis in "xy"
            }
        )
        variance = _deterministic_covariance(x, x) + _deterministic_covariance(y, y)
        cell_aggs = {
            "mid_x": _deterministic_mean(x),
            "mid_y": _deterministic_mean(y),
            "spread": variance,
            "crowd": F.count("*"),
        }
        target_variance = (F.col("crowd") - 1) * _spacing() ** 2 / (2 * math.pi)
        required_scale = F.sqrt(target_variance / F.greatest("spread", F.lit(1e-7)))
        scale = F.when(required_scale > REPULSION_STRENGTH, required_scale).otherwise(1)
        scaled_coords = (
            (F.col(f"mid_{a}") + scale * (F.col(a) - F.col(f"mid_{a}"))).alias(a)
            for a in "xy"
        )
        return self._with_totals(with_cells, ["cell_x", "cell_y"], **cell_aggs).select(
            *_VERTEX_ATTRIBUTES, *scaled_coords
        )

    def _draw_contracted(self, parents: DataFrame, level: int) -> DataFrame:
        """Lay out and stage the coarser graph in which every vertex is merged into its parent."""
        coarse_vertices = parents.select("tile", F.col("parent").alias("id")).distinct()
        vertices, edges = run_concurrently(
            parents.sparkSession,
            lambda: stage(
                with_group_size(coarse_vertices, _TILE_KEYS, "component_size", ["id"])
            ),
            lambda: stage(contract_edges(self._edges, parents, _TILE_KEYS)),
        )
        return _layout_level(vertices, edges, level, 0, self._max_task_rows)

    def _with_totals(
        self, positions: DataFrame, subgroup_keys: list[str], **aggs: Column
    ) -> DataFrame:
        """Add aggregates per component and ``subgroup_keys``. Staging them lets the join split a hot key."""
        keys = ["tile", *subgroup_keys]
        return positions.join(
            stage(
                positions.groupBy(*keys).agg(
                    *(agg.alias(name) for name, agg in aggs.items())
                )
            ),
            keys,
        )


class _LocalLayout:
    """NumPy version of :class:`_Drawing`. ``ends`` has two rows of vertex indices; positions have an x and a y row."""

    def __init__(self, tiles: np.ndarray, ids: np.ndarray, ends: np.ndarray):
        _, self._tiles, sizes = np.unique(
            tiles, return_inverse=True, return_counts=True
        )
        self._ids, self._ends, self._sizes = ids, ends, sizes[self._tiles]
        self._sources = ends.ravel()
        self._targets = ends[::-1].ravel()
        self._spacing = np.sqrt(_AREA / self._sizes)

    def sketch(self, level: int) -> np.ndarray:
        positions = self._spacing * self._noise(level) / 4
        is_large = self._sizes > COARSEST_GRAPH_SIZE
        if is_large.any():
            hash_order = np.argsort(xxhash64(level.to_bytes(4, "little"), self._ids))
            min_rank = np.argsort(hash_order)
            np.minimum.at(min_rank, self._targets, min_rank[self._sources])
            coarse_vertices = np.unique(hash_order[min_rank[is_large]])
            parents = np.searchsorted(coarse_vertices, hash_order[min_rank])
            src, dst = np.sort(parents[self._ends[:, is_large[self._ends[0]]]], axis=0)
            ends = np.array(
                np.divmod(
                    np.unique((src * len(coarse_vertices) + dst)[src != dst]),
                    len(coarse_vertices),
                )
            )
            coarse_layout = _LocalLayout(
                self._tiles[coarse_vertices], self._ids[coarse_vertices], ends
            )
            positions[:, is_large] += _refine_positions(coarse_layout, level + 1)[
                :, parents[is_large]
            ]
        return positions

    def relax(self, positions: np.ndarray) -> np.ndarray:
        has_neighbors = np.bincount(self._targets, minlength=len(self._ids)) > 0
        for weight in ATTRACTION_WEIGHTS:
            centroids = np.array(
                [
                    _group_means(coords[self._sources], self._targets, len(coords))
                    for coords in positions
                ]
            )
            positions = positions + weight * np.where(
                has_neighbors, centroids - positions, 0
            )
        (x, y), tiles = positions, self._tiles
        var_x = _group_covariances_per_row(x, x, tiles)
        cov_xy = _group_covariances_per_row(x, y, tiles)
        slope = np.divide(cov_xy, var_x, out=np.zeros(len(x)), where=var_x != 0)
        centered_x = x - _group_means_per_row(x, tiles)
        offsets = np.array(
            [centered_x, y - _group_means_per_row(y, tiles) - slope * centered_x]
        )
        variances = np.maximum(
            [var_x, _group_covariances_per_row(y, y, tiles) - slope * cov_xy], 1e-7
        )
        return offsets / np.sqrt(variances) + self._spacing * self._noise("") / 50

    def push(self, positions: np.ndarray, progress: float) -> np.ndarray:
        cells = self._tiles
        for grid_indices in np.floor(
            positions / (2 * self._spacing**progress) + math.e * progress
        ).astype(np.int64):
            cells = np.unique(
                cells * (np.ptp(grid_indices) + 1) + grid_indices, return_inverse=True
            )[1]
        variance = sum(
            _group_covariances_per_row(coords, coords, cells) for coords in positions
        )
        target_variance = (
            (np.bincount(cells)[cells] - 1) * self._spacing**2 / (2 * math.pi)
        )
        required_scale = np.sqrt(target_variance / np.maximum(variance, 1e-7))
        centroids = np.array(
            [_group_means_per_row(coords, cells) for coords in positions]
        )
        return centroids + np.where(
            required_scale > REPULSION_STRENGTH, required_scale, 1
        ) * (positions - centroids)

    def _noise(self, salt: int | str) -> np.ndarray:
        return np.array(
            [xxhash64(self._ids, f"{axis}{salt}".encode()) for axis in "xy"]
        ) / float(2**63)


def _group_means(
    values: np.ndarray, groups: np.ndarray, group_count: int
) -> np.ndarray:
    """Return the :func:`_deterministic_mean` of each group, or 0 for an empty group."""
    sums = np.zeros(group_count, np.int64)
    np.add.at(sums, groups, (values * _FIXED_POINT_SCALE).astype(np.int64))
    return (
        sums
        / np.maximum(np.bincount(groups, minlength=group_count), 1)
        / _FIXED_POINT_SCALE
    )


def _group_means_per_row(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    return _group_means(values, groups, groups.max() + 1)[groups]


def _group_covariances_per_row(
    x: np.ndarray, y: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    return _group_means_per_row(x * y, groups) - _group_means_per_row(
        x, groups
    ) * _group_means_per_row(y, groups)


def _deterministic_mean(value: Column) -> Column:
    """Compute the mean with a fixed-point sum, so the result does not depend on row order."""
    return (
        F.try_divide(F.sum((value * _FIXED_POINT_SCALE).cast("long")), F.count(value))
        / _FIXED_POINT_SCALE
    )


def _deterministic_covariance(x: Column, y: Column) -> Column:
    return _deterministic_mean(x * y) - _deterministic_mean(x) * _deterministic_mean(y)


def _spacing() -> Column:
    """Return the distance between a component's vertices if they were evenly spaced."""
    return F.sqrt(_AREA / F.col("component_size"))


def _noise(salt: str) -> Column:
    """Return a pseudo-random number between -1 and 1 that depends only on the vertex id and ``salt``."""
    return F.xxhash64("id", F.lit(salt)) / float(2**63)


def _deinterleave_bits(value: Column, start_bit: int) -> Column:
    """Return the integer formed by every second bit of ``value``, starting at ``start_bit``."""
    bit_positions = F.sequence(F.lit(60 + start_bit), F.lit(start_bit), F.lit(-2))
    return F.aggregate(
        bit_positions,
        F.lit(0).cast("long"),
        lambda acc, bit: acc * 2 + F.bit_get(value, bit),
    )


def _tiles(vertices: DataFrame, by: Sequence[str]) -> DataFrame:
    """Assign each component a square tile with a power-of-two side and at least one unit of area per vertex.

    Sorted largest first, these squares follow a Z-order curve without gaps or overlaps, so a
    running total of their areas is enough to pack them.
    """
    side = F.pow(2, F.ceil(F.log2("component_size") / 2)).cast("long")
    squares = vertices.filter(F.col("id") == F.col("component")).withColumns(
        {"side": side, "area": side * side}
    )
    packed = with_running_total(
        squares, by, [F.desc("component_size"), "component"], "area"
    )
    x, y = (
        _deinterleave_bits(F.col("before"), start_bit) + F.col("side") / 2
        for start_bit in (0, 1)
    )
    return packed.select(*by, "component", "side", x.alias("tile_x"), y.alias("tile_y"))
