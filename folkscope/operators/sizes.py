"""DataFrame size estimates from plan statistics. Used to skip work on small inputs, never to force a broadcast."""

from pyspark.sql import DataFrame, SparkSession


def get_input_bytes(df: DataFrame) -> int:
    """Return the stored size in bytes of the largest source table of ``df``."""
    leaves = _get_analyzed_plan(df).collectLeaves()
    return max(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def has_small_inputs(df: DataFrame) -> bool:
    """Return whether every source table of ``df`` is within the session's broadcast threshold."""
    return (
        get_input_bytes(df)
        <= _get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    )


def is_small_table(df: DataFrame) -> bool:
    """Return whether ``df`` is bounded by a single small stored table, which Spark broadcasts automatically."""
    return has_small_inputs(df) and not _has_plan_node(df, "GENERATE", "JOIN", "UNION")


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Prevent an exploded join side from being broadcast, since Spark estimates each exploded array as one row."""
    return df.hint("merge") if _has_plan_node(df, "GENERATE") else df


def get_max_split_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes that one task reads from a splittable file."""
    return _get_sql_conf(spark).filesMaxPartitionBytes()


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few input splits to use the available cores. Large tables are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_splits = get_input_bytes(df) / get_max_split_bytes(df.sparkSession)
    return df.repartition(parallelism) if num_splits < parallelism / 2 else df


def estimate_task_count(df: DataFrame, bytes_per_task: int) -> int:
    """Estimate the task count for ``df``: at least one per core, capped at the session's shuffle partitions."""
    num_tasks = max(
        get_input_bytes(df) // bytes_per_task,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return min(num_tasks, _get_sql_conf(df.sparkSession).numShufflePartitions())


def _get_analyzed_plan(df: DataFrame):
    return df._jdf.queryExecution().analyzed()


def _has_plan_node(df: DataFrame, *pattern_names: str) -> bool:
    """Check the analyzed plan for any of the given tree patterns. Raises if Spark no longer defines a checked one."""
    plan = _get_analyzed_plan(df)
    tree_pattern = getattr(
        df.sparkSession._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
    )
    return any(
        plan.containsPattern(tree_pattern.withName(name)) for name in pattern_names
    )


def _get_sql_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().conf()
