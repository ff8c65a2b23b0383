"""An index of successful downloads and their sizes, stored separately from the log to avoid rescanning old images.

In the log, both can only be derived from the image content, which accounts for nearly all of its size.
"""

import posixpath
from collections.abc import Collection
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folkscope.operators.key_ranges import filter_by_key_ranges
from folkscope.operators.photos import get_download_sizes
from folkscope.operators.sizes import has_small_inputs, get_input_bytes
from folkscope.sources.catalogue import FULL_FILE_WEIGHT, ManifestCatalog
from folkscope.workspace import stage, temporary_stages

INDEX_SCHEMA = "url string, fetch_id bigint, bytes bigint, log_file bigint"


class DownloadIndex:
    """A narrow projection of a download log, with a hash of each row's source file path, size and modification time.

    Files added or modified since the last use are indexed, and rows from deleted files are dropped. The index
    therefore returns the same results as the log and can be rebuilt with one full scan. For Parquet and ORC files
    that are already indexed only the footer is read; a JSON log is still scanned in full.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._catalogue = ManifestCatalog(spark, path)

    def sizes(self, log_df: DataFrame) -> DataFrame:
        """Return :func:`~folkscope.operators.photos.get_download_sizes` for a file-backed log. Small logs skip the index."""
        if has_small_inputs(log_df):
            return get_download_sizes(log_df)
        with temporary_stages(self.spark):
            return get_download_sizes(
                self._catalogue.read(INDEX_SCHEMA, self._catch_up(log_df))
            )

    def superseded(self) -> list[str]:
        """List files that were replaced or never committed. A retention job may delete them between runs."""
        unreferenced_files = (
            self._catalogue.find("_parts/*").keys() - self._catalogue.current().files
        )
        return sorted(f"{self.path}/{name}" for name in unreferenced_files)

    def _catch_up(self, log_df: DataFrame) -> Collection[str]:
        """Incrementally update the index and return the index files that cover ``log_df``."""
        manifest = self._catalogue.current()
        sizes_df = _get_sizes_with_file_metadata(log_df)
        index_df = self._catalogue.read(INDEX_SCHEMA, manifest.files)
        parts_df = index_df.select(
            "log_file", F.col("_metadata.file_name").alias("part")
        ).distinct()
        joined_df = (
            sizes_df.select("log_file", "landed")
            .distinct()
            .join(parts_df, "log_file", "full")
        )
        diff_df = stage(
            joined_df.filter(F.col("landed").isNull() | F.col("part").isNull())
        )
        stale_parts = {part for (part,) in diff_df.select("part").distinct().collect()}
        if not stale_parts:
            return manifest.files

        removed_files = {
            *manifest.crowded(),
            *(
                name
                for name in manifest.files
                if posixpath.basename(name) in stale_parts
            ),
        }
        # Safe to broadcast: one row per file, comparable to the file listing already held by the driver.
        changed_files_df = F.broadcast(diff_df.select("log_file"))
        retained_df = self._catalogue.read(INDEX_SCHEMA, removed_files).join(
            changed_files_df, "log_file", "left_anti"
        )
        new_df = filter_by_key_ranges(sizes_df, diff_df, "landed").join(
            changed_files_df, "log_file", "left_semi"
        )
        output_df = stage(retained_df.unionByName(new_df.drop("landed")))
        output_dir = self._catalogue.new_folder()
        # Each log partition yields only a few rows, so coalesce to avoid committing many small files.
        output_df.coalesce(
            get_input_bytes(output_df) // FULL_FILE_WEIGHT + 1
        ).write.parquet(f"{self.path}/{output_dir}")
        added_files = self._catalogue.find(output_dir)
        # If a concurrent run commits first, this run's files are still valid for the log as it was read.
        with suppress(FileExistsError):
            self._catalogue.publish(manifest, INDEX_SCHEMA, added_files, removed_files)
        return [*(manifest.files.keys() - removed_files), *added_files]


def _get_sizes_with_file_metadata(log_df: DataFrame) -> DataFrame:
    """Return download sizes with each source file's fingerprint (``log_file``) and modification time (``landed``)."""
    modified_at = F.unix_micros("_metadata.file_modification_time")
    file_fingerprint = F.xxhash64(
        "_metadata.file_path", "_metadata.file_size", modified_at
    )
    return get_download_sizes(
        log_df, file_fingerprint.alias("log_file"), modified_at.alias("landed")
    )
