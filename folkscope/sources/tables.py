"""Batch and streaming readers for the input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from folkscope.sources.schemas import SCHEMAS
from folkscope.workspace import find_paths

FORMATS = ("parquet", "orc", "json")
# A stream processes a large backlog in micro-batches of about this size, checkpointing after each one.
BYTES_PER_BATCH = 256 * 2**30
CORRUPT_RECORD_COLUMN = "corrupt_line"


@dataclass(frozen=True)
class Tables:
    """Input tables stored as ``{folder}/{name}.{format}``, each a single file or a directory of files.

    JSON tables hold one response per line. Batch reads fail on a line that does not match the declared schema,
    to prevent silent data loss. Streams must keep running, so they return such lines in ``corrupt_line``.
    """

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        file_format = self._format(name)
        return self.spark.read.load(
            f"{self.folder}/{name}.{file_format}",
            file_format,
            SCHEMAS[name],
            mode="FAILFAST",
        )

    def stream(self, name: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
        """Read the table as a stream that picks up new files as they arrive."""
        file_format = self._format(name)
        # The file stream source rejects a path to a single file, but accepts a glob that matches one.
        glob = f"{self.folder}/{{{name}.{file_format}}}"
        schema = SCHEMAS[name] + (
            f", {CORRUPT_RECORD_COLUMN} string" if file_format == "json" else ""
        )
        options = {
            "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
            "maxBytesPerTrigger": bytes_per_batch,
        }
        return self.spark.readStream.load(glob, file_format, schema, **options)

    def _format(self, name: str) -> str:
        for file_format in FORMATS:
            if find_paths(self.spark, f"{self.folder}/{name}.{file_format}"):
                return file_format
        raise FileNotFoundError(
            f"{self.folder} has no table {name} in any of the formats {FORMATS}"
        )
