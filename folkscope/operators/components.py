"""Connected components of the friendship graph."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folkscope.operators import friendships
from folkscope.operators.multilevel import MAX_TASK_EDGES, GraphProblem, solve_graphs
from folkscope.operators.skew import skew_join
from folkscope.workspace import stage


def _find_roots(
    vertices: pd.DataFrame, one_end: np.ndarray, other_end: np.ndarray
) -> pd.DataFrame:
    """Run union-find, linking larger roots to smaller and compressing paths until each edge's ends share a root."""
    root = np.arange(len(vertices))
    while (root[one_end] != root[other_end]).any():
        smaller, larger = np.sort([root[one_end], root[other_end]], axis=0)
        np.minimum.at(root, larger, smaller)
        while (root != root[root]).any():
            root = root[root]
    return vertices.assign(root=vertices["id"].to_numpy()[root])


def _inherit_roots(children: DataFrame, _edges: DataFrame) -> DataFrame:
    return children.withColumn("root", F.coalesce("root", "parent")).drop("parent")


def connected_components(
    edges: DataFrame, by: Sequence[str], max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Return ``id, component, component_size`` for every vertex, where ``component`` is the smallest reachable id.

    ``edges`` is read several times, so it should be stored or staged.
    """
    problem = GraphProblem(by, "root bigint", _find_roots, _inherit_roots)
    roots = solve_graphs(friendships.drop_self_loops(edges), problem, max_task_edges)
    all_vertices = friendships.vertices(edges, by).join(roots, [*by, "id"], "left")
    vertex_roots = stage(all_vertices.withColumn("root", F.coalesce("root", "id")))
    components = vertex_roots.groupBy(*by, "root").agg(
        F.min("id").alias("component"), F.count("*").alias("load")
    )
    return skew_join(
        vertex_roots, components, [*by, "root"], spread_by=["id"], loads=components
    ).select(*by, "id", "component", F.col("load").alias("component_size"))
