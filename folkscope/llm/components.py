"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folkscope.llm.frames import materialize


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node in the two-column ``edge_list``.

    ``root`` is the smallest node in the connected component. Each iteration is an aggregation and a join of two
    materialized tables, so adjacency lists are never collected and adaptive query execution splits the skewed
    partitions of high-degree nodes. The number of iterations is logarithmic in the path length.
    """
    edges = edge_list.toDF("one", "other")
    for star_step in cycle((_large_star, _small_star)):
        oriented_edges = edges.select(
            F.greatest(*edges.columns).alias("high"),
            F.least(*edges.columns).alias("low"),
        )
        edges = materialize(
            oriented_edges.filter(F.col("high") != F.col("low")).distinct()
        )
        endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
        nodes = endpoints.groupBy("node").agg(
            F.min("low").alias("root"), F.count("*").alias("degree")
        )
        parents = materialize(nodes.filter(F.col("root") < F.col("node")))
        if parents.filter(F.col("degree") > 1).isEmpty():
            return parents.drop("degree")
        edges = star_step(edges, parents)


def _large_star(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the smallest node in its neighborhood, including itself."""
    return edges.join(parents.withColumnRenamed("node", "low"), "low", "left").select(
        "high", F.coalesce("root", "low").alias("low")
    )


def _small_star(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its smallest neighbor."""
    return edges.join(parents.withColumnRenamed("node", "high"), "high").select(
        F.explode(F.array("high", "low")).alias("node"), "root"
    )
