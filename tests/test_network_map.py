import math
from collections import Counter
from itertools import pairwise
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from folkscope.operators.network_map import NetworkMap, hilbert_point
from folkscope.plans import network_sql
from folkscope.plans.network import friend_network_map
from tests.compare import assert_matches_sql
from tests.frames import collect_sorted_rows
from tests.test_network import make_network


def test_hilbert_curve_visits_every_cell_in_unit_steps(spark):
    cells = [
        tuple(row[0])
        for row in spark.range(4**4).select(hilbert_point(F.col("id"), 4)).collect()
    ]
    assert sorted(cells) == [(x, y) for x in range(16) for y in range(16)]
    assert all(math.dist(*step) == 1 for step in pairwise(cells))


def test_sample_layout_is_readable_and_consistent_across_zoom_levels(
    spark, large_tables, output
):
    nodes_df = friend_network_map(spark, large_tables, output.folder)
    assert_matches_sql(
        nodes_df.select("id", "circle"),
        f"SELECT id, circle FROM ({network_sql.CIRCLES_SQL})",
        large_tables,
    )
    nodes = nodes_df.toArrow().to_pydict()
    positions = dict(zip(nodes["id"], zip(nodes["x"], nodes["y"])))
    circle_by_id = dict(zip(nodes["id"], nodes["circle"]))
    edges = list(zip(*output.read("map_edges", "json").toArrow().to_pydict().values()))
    assert Counter(endpoint for edge in edges for endpoint in edge) == Counter(
        dict(zip(nodes["id"], nodes["degree"]))
    )

    grid_size = math.ceil(math.sqrt(len(positions)))
    assert len(set(positions.values())) == len(positions) and all(
        (min(nodes[axis]), max(nodes[axis])) == (0, 1) for axis in "xy"
    )
    assert len(
        {(int(x * grid_size), int(y * grid_size)) for x, y in positions.values()}
    ) > 0.6 * len(positions)
    assert median(math.dist(positions[a], positions[b]) for a, b in edges) < 0.03

    expected_link_counts = Counter(
        tuple(sorted((circle_by_id[a], circle_by_id[b])))
        for a, b in edges
        if circle_by_id[a] != circle_by_id[b]
    )
    circle_links = output.read("circle_links", "json").collect()
    assert {
        (link.circle_a, link.circle_b): link.edges for link in circle_links
    } == expected_link_counts
    circle_nodes = output.read("circle_nodes", "json").collect()
    assert {node.circle: node["size"] for node in circle_nodes} == Counter(
        nodes["circle"]
    )
    assert circle_nodes[0].x == pytest.approx(
        mean(
            positions[node_id][0]
            for node_id in positions
            if circle_by_id[node_id] == circle_nodes[0].circle
        )
    )


@pytest.mark.parametrize(
    "people, places", [([], []), ([7], [(0, 0)]), ([7, 8], [(0, 0), (1, 1)])]
)
def test_layout_handles_zero_one_and_two_nodes(spark, people, places):
    assert (
        collect_sorted_rows(
            NetworkMap(make_network(spark, [], alone=people), region_levels=1).people,
            "x",
            "y",
        )
        == places
    )
