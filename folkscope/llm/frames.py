"""DataFrame helpers shared by the corpus operators: surrogate keys, Arrow UDFs and materialization."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from folkscope.llm.texts import SLICE_BYTES, slice_by_bytes
from folkscope.session import configured, ship_package
from folkscope.workspace import stage

_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` with :func:`~folkscope.workspace.stage`, optimizing skewed joins even if that adds a shuffle.

    Spark deletes the shuffle files after the write, so a job only needs enough disk space for its largest step.
    """
    with configured(rows.sparkSession, _SKEW_JOIN_CONF):
        return stage(rows)


def materialize_with_safe_names(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but supports user-supplied column names that Parquet may reject."""
    return materialize(_rename_by_position(rows)).toDF(*rows.columns)


def skew_join_aggregate(
    rows: DataFrame,
    aggregate: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, whose join key may be skewed, to an ``aggregate`` with one row per key.

    Adaptive query execution only splits a skewed partition when both sides of the join are plain shuffles, which an
    aggregate is not. Materializing it first fixes that, and also lets Spark broadcast it if its stored size is small.
    """
    return rows.join(materialize(aggregate), on, how)


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with any input column."""
    return f"_{uuid4().hex}"


def with_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Flatten ``struct`` into top-level columns, replacing any existing columns with the same names."""
    temp_col = temp_column_name()
    rows = rows.withColumn(temp_col, struct)
    return rows.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in rows.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def add_computed_columns(
    rows: DataFrame,
    func: Callable[..., pa.StructArray],
    fields: str,
    *inputs: Column,
    slice_bytes=SLICE_BYTES,
) -> DataFrame:
    """Add the ``fields`` computed by applying ``func`` to slices of ``inputs``. The first input must be text."""
    ship_package(rows.sparkSession)

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = slice_by_bytes(columns[0], slice_bytes)
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    return with_fields(rows, F.arrow_udf(process_batch, fields)(*inputs))


def replace_text_with_columns(
    rows: DataFrame, text: str, func: Callable[[pa.Array], pa.StructArray], fields: str
) -> DataFrame:
    """Like :func:`add_computed_columns`, but drops ``text`` and streams each slice, for output larger than the text."""
    passthrough = rows.drop(text)
    temp_col = temp_column_name()
    inputs = _rename_by_position(
        rows.withColumn(temp_col, F.col(text).cast("string")).drop(text)
    )
    schema = StructType(
        [*inputs.schema[:-1], StructField(temp_col, StructType.fromDDL(fields))]
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch.columns[-1]):
                *other_columns, texts = batch[chunk].columns
                yield pa.record_batch([*other_columns, func(texts)], schema.names)

    return with_fields(
        map_batches(inputs, process_batches, schema).toDF(
            *passthrough.columns, temp_col
        ),
        F.col(temp_col),
    ).drop(temp_col)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, after shipping this package to the executors."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(lambda batches: func(batches), schema)


def slice_text_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of their ``text`` column, using :func:`~folkscope.llm.texts.slice_by_bytes`."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_bytes(batch["text"], slice_bytes)
    )


@dataclass(frozen=True)
class Keyed:
    """A DataFrame with a unique integer surrogate key, in the column named by ``key``, that increases with the id."""

    rows: DataFrame
    key: str

    @classmethod
    def by(cls, rows: DataFrame, id_column: str, tie_breaker: Column) -> "Keyed":
        """Use unique integer ids as keys. Otherwise sort by id, nulls last, and assign keys in a materialized copy."""
        key = temp_column_name()
        if isinstance(rows.select(id_column).schema[0].dataType, IntegralType):
            row_count, distinct_count = rows.agg(
                F.count("*"), F.count_distinct(id_column)
            ).first()
            if row_count == distinct_count:
                return cls(rows.withColumn(key, F.col(id_column).cast("long")), key)
        numbered = rows.orderBy(F.asc_nulls_last(id_column), tie_breaker).withColumn(
            key, F.monotonically_increasing_id()
        )
        return cls(materialize_with_safe_names(numbered), key)

    def select(self, **columns: Column) -> DataFrame:
        """Select the key, aliased as ``doc``, and the given named expressions."""
        return self.rows.select(
            F.col(self.key).alias("doc"),
            *(value.alias(name) for name, value in columns.items()),
        )

    def finish(
        self,
        results: DataFrame,
        add_columns: Callable[[DataFrame, Column], DataFrame] = with_fields,
    ) -> DataFrame:
        """Left join ``results`` to the original rows on ``doc`` and drop the surrogate key.

        ``add_columns`` derives the output columns from a struct of each row's results, which is null if unmatched.
        """
        temp_col = temp_column_name()
        result_structs = results.select(
            F.col("doc").alias(self.key),
            F.struct(*results.drop("doc").columns).alias(temp_col),
        )
        return add_columns(
            self.rows.join(result_structs, self.key, "left"), F.col(temp_col)
        ).drop(self.key, temp_col)


def _rename_by_position(rows: DataFrame) -> DataFrame:
    return rows.toDF(*(f"c{i}" for i in range(len(rows.columns))))
