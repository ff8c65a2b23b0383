import math
import random
import shutil
from itertools import combinations, pairwise
from pathlib import Path
from statistics import mean

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError

from folkscope.operators import friendships
from folkscope.operators.components import connected_components
from folkscope.operators.layout import compute_layout
from folkscope.plans import graphs
from folkscope.sources import graph_files, versions
from folkscope.sources.tables import Tables
from tests.frames import (
    make_df,
    count_jobs,
    collect_sorted_rows,
    measure_shuffle_bytes,
    list_staged_tables,
)

GROUP_KEYS = ["graph"]
FRIEND_LISTS_SCHEMA = "id bigint, error string, friends array<bigint>"


def edge_rows(spark, edges_by_graph: dict[str, list[tuple]]):
    rows = {
        (name, *(edge if edge[1] is None else sorted(edge, reverse=True)))
        for name, edges in edges_by_graph.items()
        for edge in edges
    }
    return make_df(
        spark, "graph string, user_id bigint, friend_id bigint", sorted(rows, key=str)
    )


def test_unreadable_users_appear_only_when_listed_by_readable_user(spark):
    audience_df = make_df(
        spark, "graph string, id bigint", [("g", user_id) for user_id in range(1, 7)]
    )
    friend_lists = [
        (1, None, [2, 3, 99]),
        (2, None, [1]),
        (3, "closed", []),
        (4, None, [99]),
        (6, None, [6]),
    ]
    friend_lists_df = make_df(spark, FRIEND_LISTS_SCHEMA, friend_lists)
    edges_df = friendships.induced_edges(audience_df, GROUP_KEYS, friend_lists_df)
    assert collect_sorted_rows(edges_df.drop(*GROUP_KEYS)) == [
        (2, 1, True),
        (3, 1, False),
        (6, 6, True),
    ]

    isolated_df = friendships.isolated(
        friendships.with_fetch_status(audience_df, GROUP_KEYS, friend_lists_df),
        edges_df,
        GROUP_KEYS,
    )
    graph_df = friendships.with_vertices(edges_df, isolated_df, GROUP_KEYS)
    assert collect_sorted_rows(
        friendships.degrees(graph_df, GROUP_KEYS).drop(*GROUP_KEYS)
    ) == [(1, 2), (2, 1), (3, 1), (4, 0), (6, 1)]


def test_node_titles_list_neighbors_in_numeric_order(spark):
    nodes_df = friendships.build_node_labels(
        friendships.build_adjacency_lists(
            edge_rows(spark, {"g": [(1, 10), (1, 9), (4, None)]}), GROUP_KEYS
        )
    )
    assert collect_sorted_rows(nodes_df.filter("id < 9"), "title", "value") == [
        ("1 Neighbors:<br>9<br>10", 2),
        ("4 Neighbors:<br>", 0),
    ]


def test_read_edges_resolves_columns_by_name_in_both_csv_layouts(spark, tmp_path):
    (tmp_path / "old.csv").write_text(
        ",request_id,user_id,friend_id\n0,7,2,1\n1,7,2,-1\n2,7,-1,-1\n3,7,4,-1\n"
    )
    (tmp_path / "new.csv").write_text("friend_id,request_id,user_id\n2,7,1\n5,8,5\n")
    edges_df = graph_files.read_edges(
        spark, ["request_id"], str(tmp_path / "old.csv"), str(tmp_path / "new.csv")
    )
    assert collect_sorted_rows(edges_df) == [
        (7, 2, None),
        (7, 2, 1),
        (7, 4, None),
        (8, 5, 5),
    ]


def test_read_edges_fails_on_mismatched_headers_under_one_path(spark, tmp_path):
    (tmp_path / "a.csv").write_text("user_id,friend_id\n2,1\n")
    (tmp_path / "b.csv").write_text(",user_id,friend_id\n0,4,3\n")
    with pytest.raises(Py4JJavaError, match="header"):
        graph_files.read_edges(spark, [], str(tmp_path)).collect()


def test_rerun_reuses_saved_edges_and_is_idempotent(
    spark, made_up_tables, output, tmp_path
):
    requests_df = (
        Tables(spark, made_up_tables).read("run_requests").filter("group_a = 'giant'")
    )
    first_run_rows = collect_sorted_rows(
        graphs.community_comparison_run(
            spark, made_up_tables, output.folder, requests=requests_df
        )
    )
    published = {
        name: collect_sorted_rows(output.read(name, "json"))
        for name in ("nodes", "edges")
    }

    saved_edges_df = spark.read.csv(
        versions.current(spark, output.path("edge_list")), header=True, inferSchema=True
    )
    assert saved_edges_df.columns == ["request_id", "user_id", "friend_id"]
    assert saved_edges_df.filter("user_id < friend_id").isEmpty()
    assert (
        saved_edges_df.filter("friend_id = -1").count()
        == sum(degree == 0 for *_, degree in published["nodes"])
        > 0
    )
    assert ("profile is closed",) in collect_sorted_rows(
        output.read("unreadable"), "error"
    )

    shutil.copy(Path(made_up_tables, "member_pages.parquet"), tmp_path)
    rerun_df = graphs.community_comparison_run(
        spark, str(tmp_path), output.folder, reuse_edges=True, requests=requests_df
    )
    assert collect_sorted_rows(rerun_df) == first_run_rows
    assert {
        name: collect_sorted_rows(output.read(name, "json")) for name in published
    } == published
    assert output.read("report").count() == 3 * len(first_run_rows)


def test_reuse_edges_requires_subset_of_saved_requests(spark, made_up_tables, output):
    def run_comparison(*requests: tuple, reuse_edges: bool = True) -> list[tuple]:
        requests_df = make_df(
            spark, "request_id bigint, group_a string, group_b string", requests
        )
        options = {"reuse_edges": reuse_edges, "requests": requests_df}
        return collect_sorted_rows(
            graphs.community_comparison_run(
                spark, made_up_tables, output.folder, **options
            )
        )

    with pytest.raises(ValueError, match="no edges"):
        run_comparison((1, "giant", "giant"))
    first_run_rows = run_comparison(
        (1, "giant", "giant"), (2, "twin_a", "twin_b"), reuse_edges=False
    )
    for uncovered_request in ((3, "giant", "club_1"), (2, "giant", "club_1")):
        with pytest.raises(
            ValueError, match=f"do not cover request {uncovered_request[0]}"
        ):
            run_comparison((1, "giant", "giant"), uncovered_request)
    assert collect_sorted_rows(output.read("summary")) == first_run_rows
    assert run_comparison((2, "twin_a", "twin_b")) == first_run_rows[1:]
    assert set(collect_sorted_rows(output.read("nodes", "json"), "request_id")) == {
        (2,)
    }


def test_publishes_graphs_from_edge_files_with_or_without_request_id(
    spark, tmp_path, output
):
    (tmp_path / "net.csv").write_bytes(
        b",user_id,friend_id\r\n0,2,1\r\n1,1,2\r\n2,-1,-1\r\n3,4,-1\r\n4,2,2\r\n"
    )
    nodes_df = graphs.import_edge_file(spark, str(tmp_path / "net.csv"), output.folder)
    assert collect_sorted_rows(nodes_df) == [
        (1, "1 Neighbors:<br>2", 1),
        (2, "2 Neighbors:<br>1<br>2", 2),
        (4, "4 Neighbors:<br>", 0),
    ]
    assert collect_sorted_rows(
        output.read("edges", "json"), "user_id", "friend_id"
    ) == [(2, 1), (2, 2)]

    (tmp_path / "saved.csv").write_text("request_id,user_id,friend_id\n7,2,1\n8,2,-1\n")
    nodes_df = graphs.publish_saved_graph(spark, str(tmp_path / "saved.csv"))
    assert collect_sorted_rows(nodes_df, "request_id", "id", "value") == [
        (7, 1, 1),
        (7, 2, 1),
        (8, 2, 0),
    ]


def test_prospects_are_non_members_ranked_by_distinct_friends_in_audience(spark):
    audience_df = make_df(spark, "graph string, id bigint", [("g", 1), ("g", 2)])
    friend_lists_df = make_df(
        spark,
        FRIEND_LISTS_SCHEMA,
        [(1, None, [1, 2, 8, 9]), (9, None, [1, 2]), (7, None, [2]), (6, None, [9])],
    )
    assert collect_sorted_rows(
        friendships.find_top_prospects(audience_df, GROUP_KEYS, friend_lists_df, k=2)
    ) == [("g", 7, 2, 1), ("g", 9, 1, 2)]


def test_prospects_do_not_shuffle_every_audience_non_member_pair(spark, eight_cores):
    members = [(f"g{n:02}", member) for n in range(80) for member in range(20)]
    friend_lists_df = make_df(
        spark,
        FRIEND_LISTS_SCHEMA,
        [(member, None, [99, *range(100 + member, 6_100, 20)]) for member in range(20)],
    )
    audience_df = make_df(spark, "graph string, id bigint", members)
    rows = []
    num_pairs = 80 * 6_000
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: rows.extend(
            collect_sorted_rows(
                friendships.find_top_prospects(
                    audience_df, GROUP_KEYS, friend_lists_df, 2
                )
            )
        ),
    )
    assert shuffle_bytes < 3 * num_pairs
    assert rows == [
        (f"g{n:02}", *prospect)
        for n in range(80)
        for prospect in [(99, 1, 20), (100, 2, 1)]
    ]


def make_edge_case_graphs() -> dict[str, list[tuple]]:
    rng = random.Random(1)
    return {
        "path": list(pairwise(range(2**62, 2**62 + 120))),
        "star": [(500, leaf) for leaf in range(1, 80)] + [(900, None), (901, 901)],
        "sparse": [(rng.randrange(150), rng.randrange(150)) for _ in range(100)],
        "small": [(1, 2), (3, 4), (4, 5), (6, None), (1, None)],
    }


def reference_components(edges: list[tuple]) -> list[set[int]]:
    components = []
    for edge in edges:
        endpoints = set(edge) - {None}
        components = [
            component for component in components if not component & endpoints
        ] + [endpoints.union(*(c for c in components if c & endpoints))]
    return components


@pytest.mark.parametrize(
    "max_task_edges, salted", [(10_000, False), (10, False), (70, True)]
)
def test_single_task_and_contraction_components_match_reference(
    spark, request, max_task_edges, salted
):
    if salted:
        request.getfixturevalue("as_if_large")
    expected = [
        (name, vertex, min(component), len(component))
        for name, edges in make_edge_case_graphs().items()
        for component in reference_components(edges)
        for vertex in component
    ]
    assert collect_sorted_rows(
        connected_components(
            edge_rows(spark, make_edge_case_graphs()), GROUP_KEYS, max_task_edges
        )
    ) == sorted(expected)


def test_layout_keeps_neighbors_close_and_components_apart(spark):
    mesh = [
        (100 * x + y, 100 * x + y + step)
        for x in range(12)
        for y in range(12)
        for step in (1, 100)
    ]
    edges = [
        *mesh,
        *combinations(range(5_000, 5_005), 2),
        (6_000, 6_001),
        (7_000, None),
        (7_001, 7_001),
    ]
    edges_df = edge_rows(spark, {"g": edges})
    staged_before = list_staged_tables(spark)
    layout_rows = compute_layout(edges_df, GROUP_KEYS).collect()
    assert len(list_staged_tables(spark) - staged_before) == 1
    positions = {row.id: (row.x, row.y) for row in layout_rows}
    components = reference_components(edges)
    assert len(layout_rows) == len(set(positions.values())) == sum(map(len, components))

    mean_edge_length = mean(math.dist(positions[a], positions[b]) for a, b in mesh)
    mean_pairwise_distance = mean(
        math.dist(positions[a], positions[b])
        for a, b in combinations(max(components, key=len), 2)
    )
    assert mean_edge_length < mean_pairwise_distance / 3
    mean_nearest_distance = mean(
        min(math.dist(positions[a], positions[b]) for b in positions if b != a)
        for a in max(components, key=len)
    )
    assert mean_nearest_distance > mean_edge_length / 4

    def precedes_on_any_axis(first: set[int], second: set[int]) -> bool:
        return any(
            max(positions[v][axis] for v in first)
            < min(positions[v][axis] for v in second)
            for axis in (0, 1)
        )

    assert all(
        precedes_on_any_axis(a, b) or precedes_on_any_axis(b, a)
        for a, b in combinations(components, 2)
    )


def count_edge_crossings(edges: list[tuple], positions: dict[int, complex]) -> int:
    starts, ends = np.array([(positions[a], positions[b]) for a, b in edges]).T

    def on_opposite_sides(start, end, point_a, point_b):
        direction_conj = np.conj(end - start)
        return (direction_conj * (point_a - start)).imag * (
            direction_conj * (point_b - start)
        ).imag < -1e-18

    crossing_masks = (
        on_opposite_sides(*edge, starts, ends) & on_opposite_sides(starts, ends, *edge)
        for edge in zip(starts, ends)
    )
    return sum(map(np.count_nonzero, crossing_masks)) // 2


def test_layout_has_few_edge_crossings_for_large_grid_and_long_path(spark):
    grid_lines = [range(100 * n, 100 * n + 60) for n in range(60)] + [
        range(n, 6_000, 100) for n in range(60)
    ]
    planar_graphs = {
        "grid": [edge for line in grid_lines for edge in pairwise(line)],
        "path": list(pairwise(range(1_000))),
    }
    layout_rows = compute_layout(edge_rows(spark, planar_graphs), GROUP_KEYS).collect()
    for name, edges in planar_graphs.items():
        positions = {
            row.id: complex(row.x, row.y) for row in layout_rows if row.graph == name
        }
        assert (
            len(set(positions.values())) == len(positions)
            and count_edge_crossings(edges, positions) < len(edges) / 2
        )


def test_layout_does_not_depend_on_partitioning(spark):
    edges_df = edge_rows(spark, make_edge_case_graphs())
    assert collect_sorted_rows(
        compute_layout(edges_df.repartition(5), GROUP_KEYS)
    ) == collect_sorted_rows(compute_layout(edges_df.coalesce(1), GROUP_KEYS))


def test_in_task_layout_matches_join_based_layout_with_fewer_jobs(spark):
    edges_df = edge_rows(spark, make_edge_case_graphs())
    in_task_rows = []
    join_based_rows = []
    in_task_jobs = count_jobs(
        spark,
        lambda: in_task_rows.extend(
            collect_sorted_rows(compute_layout(edges_df, GROUP_KEYS))
        ),
    )
    join_based_jobs = count_jobs(
        spark,
        lambda: join_based_rows.extend(
            collect_sorted_rows(compute_layout(edges_df, GROUP_KEYS, max_task_rows=140))
        ),
    )
    assert in_task_rows == join_based_rows and in_task_jobs < join_based_jobs / 2
