"""Run an algorithm over a table of graphs that range from a few edges to far more than fits in one task.

Small graphs, the great majority, are solved in batches after a single shuffle. A larger graph is
coarsened with distributed joins until it fits in a task, and its solution is then refined level by level.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from folkscope.operators import friendships
from folkscope.operators.friendships import EDGE_COLUMNS
from folkscope.operators.skew import compute_key_loads, skew_join
from folkscope.session import ship_package
from folkscope.workspace import stage

MAX_TASK_EDGES = 200_000


@dataclass(frozen=True)
class GraphProblem:
    """An algorithm that computes ``columns``, given as a DDL string, for every vertex that has an edge.

    ``solve(vertices, src, dst)`` receives a batch of small graphs: their vertices sorted by graph and id, and
    each edge as two row indices, in a deterministic order. It returns the vertices with the new columns.

    ``refine(children, edges)`` receives the vertices of large graphs, each with the ``parent`` it was merged
    into and that parent's columns, which are null if the parent had no edges after contraction.
    """

    by: Sequence[str]
    columns: str
    solve: Callable[[pd.DataFrame, np.ndarray, np.ndarray], pd.DataFrame]
    refine: Callable[[DataFrame, DataFrame], DataFrame]


def solve_graphs(
    edges: DataFrame,
    problem: GraphProblem,
    max_edges: int = MAX_TASK_EDGES,
    level: int = 0,
) -> DataFrame:
    """Solve ``problem`` for staged ``edges`` without self-loops. No task receives a graph larger than ``max_edges``."""
    by = list(problem.by)
    graph_sizes = compute_key_loads(edges, by)
    is_oversized = F.col("load") > max_edges
    large_graph_count, small_edge_count = graph_sizes.agg(
        F.count_if(is_oversized), F.sum(F.when(~is_oversized, F.col("load")))
    ).first()
    if not large_graph_count:
        return _solve_in_tasks(edges, problem, (small_edge_count or 0) / max_edges)

    def join_oversized_graphs(how: str) -> DataFrame:
        return skew_join(
            edges,
            graph_sizes.where(is_oversized),
            by,
            how,
            spread_by=EDGE_COLUMNS,
            loads=graph_sizes,
        )

    large_graph_edges = (
        stage(join_oversized_graphs("left_semi")) if small_edge_count else edges
    )
    parents = stage(choose_parents(large_graph_edges, by, level))
    coarse_solution = solve_graphs(
        stage(contract_edges(large_graph_edges, parents, by)),
        problem,
        max_edges,
        level + 1,
    )
    children = skew_join(
        parents.drop("load"),
        coarse_solution.withColumnRenamed("id", "parent"),
        [*by, "parent"],
        "left",
        spread_by=["id"],
    )
    solution = stage(problem.refine(children, large_graph_edges))
    if small_edge_count:
        solution = solution.unionByName(
            _solve_in_tasks(
                join_oversized_graphs("left_anti"),
                problem,
                small_edge_count / max_edges,
            )
        )
    return solution


def choose_parents(edges: DataFrame, by: list[str], seed: int) -> DataFrame:
    """Assign each vertex a parent: the vertex with the lowest hash among itself and its neighbors.

    In expectation this removes a constant fraction of the vertices, regardless of their ids (Bögeholz et al., 2020).
    """
    vertex_hash, neighbor_hash = (
        F.xxhash64(F.lit(seed), id_col) for id_col in ("id", "neighbor")
    )
    parent = F.when(
        F.min(neighbor_hash) < vertex_hash, F.min_by("neighbor", neighbor_hash)
    ).otherwise(F.col("id"))
    return (
        friendships.to_directed_edges(edges, by)
        .groupBy(*by, "id")
        .agg(parent.alias("parent"), F.count("*").alias("load"))
    )


def contract_edges(edges: DataFrame, parents: DataFrame, by: list[str]) -> DataFrame:
    """Replace each endpoint with its parent, then drop self-loops and duplicate edges."""
    for endpoint in EDGE_COLUMNS:
        endpoint_parents = parents.withColumnsRenamed(
            {"id": endpoint, "parent": f"{endpoint}_parent"}
        )
        edges = skew_join(
            edges,
            endpoint_parents.drop("load"),
            [*by, endpoint],
            spread_by=EDGE_COLUMNS,
            loads=endpoint_parents,
        )
    contracted = edges.select(
        *by,
        *friendships.canonical_edge_columns(
            F.col("user_id_parent"), F.col("friend_id_parent")
        ),
    )
    return friendships.drop_self_loops(contracted).distinct()


def _solve_in_tasks(
    edges: DataFrame, problem: GraphProblem, min_batches: float
) -> DataFrame:
    ship_package(edges.sparkSession)
    by, solve = list(problem.by), problem.solve
    num_batches = max(
        math.ceil(min_batches), edges.sparkSession.sparkContext.defaultParallelism
    )
    key_schema = edges.select(*by, F.col("user_id").alias("id")).schema
    schema = StructType(
        [*key_schema.toNullable(), *StructType.fromDDL(problem.columns)]
    )

    def solve_batch(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values([*by, *EDGE_COLUMNS])
        endpoints = pd.concat(
            [batch[by].assign(id=batch[endpoint]) for endpoint in EDGE_COLUMNS],
            ignore_index=True,
        )
        vertex_indices = endpoints.groupby([*by, "id"]).ngroup().to_numpy()
        vertices = endpoints.iloc[
            np.unique(vertex_indices, return_index=True)[1]
        ].reset_index(drop=True)
        return solve(vertices, *np.split(vertex_indices, 2))

    batched_edges = edges.select(
        *by,
        *EDGE_COLUMNS,
        F.pmod(F.xxhash64(*by), F.lit(num_batches)).cast("int").alias("batch"),
    )
    return (
        batched_edges.repartitionById(num_batches, "batch")
        .groupBy("batch")
        .applyInPandas(solve_batch, schema)
    )
