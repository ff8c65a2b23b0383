"""Splittable reader for multiline CSV, which Spark's built-in reader processes with only one task per file.

Quotes inside a field are doubled (RFC 4180), so a line break ends a record if and only if an even number of quotes
precedes it. The first pass counts quotes per split; the running total shows which splits start inside a quoted field.
In the second pass, each task joins its lines into records. Only records that cross a split boundary are shuffled.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from folkscope.session import configured, ship_package
from folkscope.workspace import stage

# Approximate size of the Arrow batches sent to Python. Joining lines into records copies each batch several times.
BATCH_BYTES = 2**20

_SPLIT_KEY = ["file", "split"]
# A complete record, or the fragment of one within a split. The record is complete if both begins and ends are true.
_FRAGMENT_SCHEMA = (
    "file string, split long, place long, begins boolean, ends boolean, record string"
)
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'


def read_split_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read and stage the UTF-8 CSV files in ``path``. Each file must have a header matching ``schema``.

    Records end in LF or CRLF, and blank lines between them are skipped. An empty field is null and ``""`` is the
    empty string; all other values are preserved exactly. Reading fails on a header mismatch, a wrong field count,
    a quote in an unquoted field, or a file that ends inside a quoted field.
    """
    ship_package(spark)
    row_schema = StructType.fromDDL(schema)
    line = F.col("value")
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        line.alias("line"),
        (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))).alias(
            "quotes"
        ),
    )
    # Safe to broadcast: one row per split, comparable to the task list that the driver already holds.
    lines_with_state = lines.join(
        F.broadcast(_get_split_quote_states(lines)), _SPLIT_KEY, "left"
    )
    fragments = _drop_header(
        lines_with_state.mapInArrow(_join_lines, _FRAGMENT_SCHEMA), row_schema
    )

    is_complete = F.col("begins") & F.col("ends")
    classified = fragments.withColumns(
        {
            "part": F.when(~is_complete, F.col("record")),
            "record": F.when(is_complete, F.col("record")),
        }
    )
    # Both passes must use the same split boundaries, even if the cluster scales up between them.
    min_partitions = (
        spark.conf.get("spark.sql.files.minPartitionNum", None)
        or spark.sparkContext.defaultParallelism
    )
    arrow_conf = {"spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES}
    with configured(
        spark, {"spark.sql.files.minPartitionNum": min_partitions, **arrow_conf}
    ):
        parsed = stage(_parse_records(classified, row_schema))
    reassembled = stage(
        _parse_records(_reassemble_records(parsed.filter(~is_complete)), row_schema)
    )
    return (
        parsed.select("row")
        .union(reassembled)
        .filter(F.col("row").isNotNull())
        .select("row.*")
    )


def _get_split_quote_states(lines: DataFrame) -> DataFrame:
    """Return one row per split, with ``inside`` set if the split starts inside a quoted field."""
    splits = lines.groupBy(*_SPLIT_KEY).agg(F.sum("quotes").alias("quotes"))
    file_window = Window.partitionBy("file")
    preceding_quotes = F.sum("quotes").over(file_window.orderBy("split")) - F.col(
        "quotes"
    )
    unmatched_quote_error = F.raise_error(
        F.format_string("Malformed CSV: a quote in %s has no partner.", "file")
    )
    starts_in_quotes = F.when(
        F.sum("quotes").over(file_window) % 2 == 0, preceding_quotes % 2 == 1
    ).otherwise(unmatched_quote_error)
    return splits.select(*_SPLIT_KEY, starts_in_quotes.alias("inside"))


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def get_split_info(lines: pa.RecordBatch) -> list:
        return [lines[name][0].as_py() for name in (*_SPLIT_KEY, "inside")]

    for split_info, split_batches in groupby(
        (chunk for batch in batches for chunk in _slice_at_split_boundaries(batch)),
        get_split_info,
    ):
        yield from _pieces(split_batches, *split_info)


def _slice_at_split_boundaries(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    run_ends = {
        end
        for name in _SPLIT_KEY
        for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
    }
    return (batch[start:end] for start, end in pairwise(sorted({0, *run_ends})))


def _pieces(
    batches: Iterator[pa.RecordBatch], file: str, split: int, starts_in_quotes: bool
) -> Iterator[pa.RecordBatch]:
    """Join the lines of one split into complete records and record fragments."""

    def build_batch(
        lines: pa.Array, offsets: np.ndarray, ends_record: bool
    ) -> pa.RecordBatch:
        positions = record_count + np.arange(len(offsets) - 1)
        records = pc.binary_join(
            pa.ListArray.from_arrays(offsets.astype(np.int32), lines),
            pa.scalar("\n", lines.type),
        )
        files, splits, end_flags = (
            pa.repeat(value, len(positions)) for value in (file, split, ends_record)
        )
        columns = [
            files,
            splits,
            positions,
            (positions > 0) | (not starts_in_quotes),
            end_flags,
            records,
        ]
        return pa.record_batch(
            columns, [*_SPLIT_KEY, "place", "begins", "ends", "record"]
        )

    record_count, in_quotes, pending_lines = 0, starts_in_quotes, []
    for batch in batches:
        ends_in_quotes = (batch["quotes"].to_numpy().cumsum() + in_quotes) % 2 == 1
        lines = pa.concat_arrays([*pending_lines, batch["line"]])
        offsets = np.append(
            0, np.flatnonzero(~ends_in_quotes) + 1 + len(lines) - len(batch)
        )
        yield build_batch(lines, offsets, ends_record=True)
        record_count, in_quotes, pending_lines = (
            record_count + len(offsets) - 1,
            ends_in_quotes[-1],
            [lines[offsets[-1] :]],
        )
    if in_quotes:
        yield build_batch(
            *pending_lines, np.array([0, len(*pending_lines)]), ends_record=False
        )


def _drop_header(pieces: DataFrame, row_schema: StructType) -> DataFrame:
    expected_header = ",".join(row_schema.names)
    actual_header = F.translate("record", '"\r', "")
    error_message = F.format_string(
        "The CSV header of %s is %.200s, not %s.",
        "file",
        actual_header,
        F.lit(expected_header),
    )
    is_data = (F.col("split") > 0) | (F.col("place") > 0)
    record = F.when(is_data, F.col("record")).when(
        actual_header != expected_header, F.raise_error(error_message)
    )
    return pieces.withColumn("record", record)


def _reassemble_records(parts: DataFrame) -> DataFrame:
    """Concatenate consecutive fragments into a complete ``record``. Each split has at most two fragments."""
    record_number = F.count_if("begins").over(
        Window.partitionBy("file").orderBy("split", "place")
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("split", "part")))["part"]
    by_record = parts.withColumn("number", record_number).groupBy("file", "number")
    return by_record.agg(F.array_join(sorted_parts, "\n").alias("record")).select(
        "record"
    )


def _parse_records(records: DataFrame, row_schema: StructType) -> DataFrame:
    """Replace ``record`` with the parsed struct ``row``, which is null for a null or blank record.

    ``from_csv`` is not used because it accepts stray quotes, which would hide two records incorrectly merged into one.
    """
    record = F.col("record")
    raw_fields = F.col("written")
    trimmed = F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
    tokenized = records.withColumn("record", trimmed).withColumn(
        "written",
        F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD_PATTERN)),
    )
    is_valid = (F.size(raw_fields) == len(row_schema)) & (
        F.octet_length(F.array_join(raw_fields, ",")) == F.octet_length(record)
    )
    values = (
        _unquote_field(raw_fields[index]).cast(field.dataType).alias(field.name)
        for index, field in enumerate(row_schema)
    )
    malformed_error = F.raise_error(
        F.format_string("Malformed CSV record: %.200s", record)
    )
    row = F.when(
        record != "", F.when(is_valid, F.struct(*values)).otherwise(malformed_error)
    )
    return tokenized.withColumn("row", row).drop("record", "written")


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).when(field != "", field)
