"""Read and write edge lists, and export node and edge datasets for a graph viewer."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from folkscope.operators import friendships
from folkscope.operators.friendships import EDGE_COLUMNS
from folkscope.sources import versions
from folkscope.sources.output import Output

# In an edge file, a row (id, -1) declares a vertex without an edge, and a row (-1, -1) is ignored.
PLACEHOLDER_ID = -1


def write_edges(edges_df: DataFrame, group_cols: Sequence[str], path: str) -> None:
    """Write edges to a new directory as CSV with a header."""
    versions.create_writer(
        edges_df.select(*group_cols, *EDGE_COLUMNS).fillna(
            PLACEHOLDER_ID, ["friend_id"]
        )
    ).csv(path, header=True)


def read_edges(
    spark: SparkSession, group_cols: Sequence[str], *paths: str
) -> DataFrame:
    """Read edges from CSV files and deduplicate them regardless of direction.

    Columns are resolved by name, so an extra index column is ignored. Each path may have its own schema, but
    the read fails if files under the same path have different headers.
    """
    required_cols = [*group_cols, *EDGE_COLUMNS]

    def read_dataset(dataset: str) -> DataFrame:
        path = versions.current(spark, dataset)
        header_schema = spark.read.csv(path, header=True, inferSchema=False).schema
        schema = StructType(
            [
                StructField(c.name, LongType()) if c.name in required_cols else c
                for c in header_schema
            ]
        )
        return spark.read.csv(
            path, schema, header=True, enforceSchema=False, mode="FAILFAST"
        ).select(*required_cols)

    edges_df = reduce(DataFrame.union, map(read_dataset, paths)).filter(
        F.col("user_id") != PLACEHOLDER_ID
    )
    friend_id = F.nullif("friend_id", F.lit(PLACEHOLDER_ID))
    return edges_df.select(
        *group_cols, *friendships.canonical_edge_columns(F.col("user_id"), friend_id)
    ).distinct()


def publish_graph(
    edges_df: DataFrame, group_cols: Sequence[str], output: Output
) -> dict[str, DataFrame]:
    """Write the JSON datasets ``nodes`` (``id, title, value``) and ``edges``, and return them by name."""
    nodes_df = friendships.build_node_labels(
        friendships.build_adjacency_lists(edges_df, group_cols)
    )
    return output.write_all(
        {"nodes": nodes_df, "edges": edges_df.filter(F.col("friend_id").isNotNull())},
        "json",
    )
