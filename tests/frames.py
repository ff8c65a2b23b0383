"""Test helpers for building, collecting and inspecting small DataFrames."""

from collections.abc import Callable, Iterable
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from folkscope.sources.schemas import SCHEMAS
from folkscope.workspace import get_shared_dir


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table. ``schema`` is a DDL string or an input table name. Columns omitted from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def evaluate_column_function(
    spark: SparkSession, function, values: Iterable, data_type: str = "string"
) -> list:
    """Apply a column function to each of ``values`` and collect the results."""
    input_df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    result_col: Column = function(F.col("value"))
    return [row[0] for row in input_df.select(result_col).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def measure_shuffle_bytes(spark: SparkSession, action: Callable) -> int:
    """Return the shuffle bytes written by ``action``, as reported by the local executor's metrics."""
    metrics_source = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    counter = metrics_source.metricRegistry().counter("shuffleBytesWritten")
    bytes_before = counter.getCount()
    action()
    return counter.getCount() - bytes_before


def measure_bytes_read(spark: SparkSession, action: Callable) -> int:
    """Return the bytes ``action`` reads from local files. Disable vectored reads first, as they are not counted."""
    storage_stats = (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
            "file"
        )
    )
    bytes_before = storage_stats.getLong("bytesRead")
    action()
    return storage_stats.getLong("bytesRead") - bytes_before


def list_staged_tables(spark: SparkSession) -> set[Path]:
    """Return the paths of the staged tables in the shared directory."""
    return set(Path(get_shared_dir(spark)).glob("stage-*"))


def count_jobs(spark: SparkSession, action: Callable) -> int:
    """Return the number of Spark jobs triggered by ``action``."""
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))
