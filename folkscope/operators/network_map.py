"""A 2D layout of the entire friendship network in which every circle (community) occupies a compact area.

Force-directed layouts collapse a social network into a dense cluster around its hubs. Instead, users are sorted by
region, circle and clique, and placed in that order along a Hilbert curve. Any contiguous range of the curve covers a
compact area, so friends stay close together and users are evenly spaced.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folkscope.operators.network import (
    LABEL_PROPAGATION_STEPS,
    Network,
    propagate_labels,
)
from folkscope.operators.ranking import with_running_total
from folkscope.operators.skew import skew_join
from folkscope.workspace import stage

# Labels after this many propagation steps identify the cliques (tight-knit subgroups) within a circle.
CLIQUE_STEPS = 2
# Each level roughly doubles the number of circles per region.
REGION_LEVELS = 5

LINK_KEYS = ["circle_a", "circle_b"]


class NetworkMap:
    """The staged tables of a network layout.

    * ``people``: ``id, degree, circle, x, y``. Positions are unique, and both axes range from 0 to 1.
    * ``links``: ``circle_a, circle_b, edges`` for each pair of connected circles, with ``circle_a < circle_b``.
    """

    def __init__(self, network: Network, region_levels: int = REGION_LEVELS):
        cliques, labels = propagate_labels(
            network, [CLIQUE_STEPS, LABEL_PROPAGATION_STEPS]
        )
        circle_edges = (
            network.with_both_ends(labels)
            .select("user.circle", "friend.circle", F.lit(1))
            .toDF(*LINK_KEYS, "edges")
        )
        self.links = stage(_aggregate_links(circle_edges))
        regions = _build_region_hierarchy(labels, self.links, region_levels)
        people = skew_join(labels, regions, ["circle"], spread_by=["id"])
        people = stage(
            people.join(cliques.toDF("id", "clique"), "id").join(network.degrees, "id")
        )
        self.people = stage(
            _with_hilbert_coordinates(people, ["regions", "clique", "id"]).drop(
                "regions", "clique"
            )
        )

    def overview(self) -> DataFrame:
        """Return ``circle, size, x, y``: one node per circle, positioned at the centroid of its members."""
        return self.people.groupBy("circle").agg(
            F.count("*").alias("size"), *(F.avg(axis).alias(axis) for axis in "xy")
        )


def hilbert_point(index: Column, levels: int) -> Column:
    """Map an ``index`` along a Hilbert curve to an ``x, y`` struct in a square grid of side ``2 ** levels``."""

    def map_to_quadrant(point: Column, side: Column) -> Column:
        x = point["x"]
        y = point["y"]
        quadrant = F.floor(index / (side * side)) % 4
        quadrant_points = [
            (y, x),
            (x, y + side),
            (x + side, y + side),
            (2 * side - 1 - y, side - 1 - x),
        ]
        return F.array(
            *(F.struct(x.alias("x"), y.alias("y")) for x, y in quadrant_points)
        )[quadrant.cast("int")]

    side_lengths = F.lit([2**level for level in range(levels)]).cast("array<long>")
    return F.aggregate(
        side_lengths,
        F.struct(*(F.lit(0).cast("long").alias(axis) for axis in "xy")),
        map_to_quadrant,
    )


def _aggregate_links(circle_edges: DataFrame) -> DataFrame:
    cross_circle_edges = circle_edges.filter(F.col("circle_a") != F.col("circle_b"))
    grouped = cross_circle_edges.groupBy(
        F.least(*LINK_KEYS).alias("circle_a"), F.greatest(*LINK_KEYS).alias("circle_b")
    )
    return grouped.agg(F.sum("edges").alias("edges"))


def _build_region_hierarchy(
    labels: DataFrame, links: DataFrame, levels: int
) -> DataFrame:
    """Return each ``circle`` with its ``regions``, ordered from the top-level region down to the circle itself.

    At each level, a hash selects about half of the regions as merge targets (hosts). Every other region merges into the
    host it shares the most edges with, normalized by host size so that one very large host does not absorb them all.
    """
    circle_sizes = labels.groupBy("circle").agg(F.count("*").alias("size"))
    hierarchy = stage(circle_sizes.withColumn("regions", F.array("circle")))
    for level in range(levels):
        current_regions = hierarchy.withColumn("region", F.col("regions")[0])
        host_sizes = current_regions.groupBy(F.col("region").alias("host")).agg(
            F.sum("size").alias("size")
        )
        candidates = links.toDF("region", "host", "edges").unionByName(
            links.toDF("host", "region", "edges")
        )
        candidates = candidates.filter(
            (F.xxhash64("host", F.lit(level)) < 0)
            & (F.xxhash64("region", F.lit(level)) >= 0)
        )
        best_host = F.max_by(
            "host", F.struct(F.col("edges") / F.sqrt("size"), "host")
        ).alias("host")
        merges = stage(
            skew_join(candidates, host_sizes, ["host"], spread_by=["region"])
            .groupBy("region")
            .agg(best_host)
        )

        region_path = F.array_prepend("regions", F.col("region"))
        hierarchy = stage(
            _remap_regions(current_regions, "region", merges, ["circle"]).select(
                "circle", "size", region_path.alias("regions")
            )
        )
        if level < levels - 1:
            links = stage(
                _aggregate_links(
                    _remap_regions(
                        _remap_regions(links, "circle_a", merges, LINK_KEYS),
                        "circle_b",
                        merges,
                        LINK_KEYS,
                    )
                )
            )
    return hierarchy.drop("size")


def _remap_regions(
    df: DataFrame, column: str, merges: DataFrame, spread_by: list[str]
) -> DataFrame:
    """Replace each region in ``column`` with the host it was merged into, if any."""
    joined = skew_join(
        df, merges.toDF(column, "host"), [column], "left", spread_by=spread_by
    )
    return joined.withColumn(column, F.coalesce("host", column)).drop("host")


def _with_hilbert_coordinates(people: DataFrame, order_by: list[str]) -> DataFrame:
    """Add ``x`` and ``y``, spacing the rows evenly along the smallest Hilbert curve that has a cell for each row."""
    row_count = people.count()
    levels = max(((row_count - 1).bit_length() + 1) // 2, 1)
    ranked = with_running_total(people.withColumn("one", F.lit(1)), [], order_by, "one")
    indexed = ranked.withColumn(
        "index", F.expr(f"cast(before AS decimal(19)) * {4**levels} div total")
    )
    cells = stage(
        indexed.select(
            *people.columns, hilbert_point(F.col("index"), levels).alias("cell")
        )
    )
    # The curve starts at the origin, so the minimum is 0 on both axes.
    max_coords = cells.agg(
        *(F.max(f"cell.{axis}").alias(axis) for axis in "xy")
    ).first()
    return cells.withColumns(
        {axis: F.col(f"cell.{axis}") / (max_coords[axis] or 1) for axis in "xy"}
    ).drop("cell")
