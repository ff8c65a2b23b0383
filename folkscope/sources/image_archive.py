"""Incremental image storage, where the cost of a run is proportional to the data it changes."""

import posixpath
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folkscope.operators.bloom import bloom_filter_rows
from folkscope.operators.photos import FILE_KEYS, with_content
from folkscope.sources import versions
from folkscope.sources.catalogue import FULL_FILE_WEIGHT, ManifestCatalog, Manifest
from folkscope.workspace import stage, temporary_stages

FILE_SCHEMA = (
    "owner_id bigint, album_id bigint, file_name string, path string, url string, fetch_id bigint, "
    "bytes bigint, content binary"
)
IMAGES_PER_BUCKET = 1_000


class ImageArchive:
    """A copy-on-write table of images keyed by owner, album and file name, stored in individually versioned buckets.

    Each run hash-partitions its new images into buckets: Parquet files of up to ``images_per_bucket`` images and about
    128 MB. It rewrites the existing buckets that contain a replaced image, and compacts some small buckets if many
    have accumulated. All other buckets are left untouched and their image content is not read.

    A run commits all of its buckets atomically, so an interrupted run changes nothing and reruns are
    idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, images_per_bucket: int = IMAGES_PER_BUCKET
    ):
        self.spark = spark
        self.path = path
        self._catalogue = ManifestCatalog(spark, path)
        self._images_per_bucket = images_per_bucket

    def read(self) -> DataFrame:
        """Return one row per image file, without a shuffle."""
        return self._catalogue.read(FILE_SCHEMA, self._edition().files)

    def add(self, files_df: DataFrame, fetches_df: DataFrame) -> None:
        """Upsert rows of :func:`folkscope.operators.photos.select_files_to_store` with a new key or ``fetch_id``."""
        with temporary_stages(self.spark):
            manifest = self._edition()
            changed_df = self._changed(stage(files_df), manifest)
            bucket_stats = (
                changed_df.groupBy("bucket")
                .agg(F.count("*").alias("images"), self._weight())
                .collect()
            )
            if manifest.number and not bucket_stats:
                return
            image_count, total_weight = (
                sum(row[name] for row in bucket_stats) for name in ("images", "weight")
            )
            stale_buckets = {row.bucket for row in bucket_stats}
            removed_files = {
                name
                for name in manifest.files
                if posixpath.basename(name) in stale_buckets
            }
            removed_files.update(
                manifest.crowded(budget=max(total_weight, FULL_FILE_WEIGHT))
            )

            retained_df = self._catalogue.read(FILE_SCHEMA, removed_files).join(
                changed_df, FILE_KEYS, "left_anti"
            )
            upserts_df = with_content(changed_df, fetches_df).select(
                *retained_df.columns
            )
            output_df = (
                retained_df.repartition(
                    manifest.fills(removed_files), *FILE_KEYS
                ).union(upserts_df)
                if removed_files
                else upserts_df
            )
            output_dir = self._catalogue.new_folder()
            rows_per_file = max(
                image_count * FULL_FILE_WEIGHT // max(total_weight, 1), 1
            )
            writer = output_df.sortWithinPartitions(*FILE_KEYS).write.option(
                "maxRecordsPerFile", rows_per_file
            )
            writer.parquet(f"{self.path}/{output_dir}")
            self._catalogue.publish(
                manifest, FILE_SCHEMA, self._buckets_in(output_dir), removed_files
            )

    def superseded(self) -> list[str]:
        """List buckets that were replaced or never committed. A retention job may delete them between runs."""
        return sorted(
            f"{self.path}/{name}"
            for name in self._catalogue.find("_parts/*").keys() - self._edition().files
        )

    def _edition(self) -> Manifest:
        """Return the current manifest. An archive saved as a plain version without a manifest is adopted in place."""
        manifest = self._catalogue.current()
        plain_versions = (
            []
            if manifest.number
            else versions.list_committed_versions(self.spark, self.path)
        )
        return (
            replace(
                manifest, files=self._buckets_in(posixpath.basename(plain_versions[-1]))
            )
            if plain_versions
            else manifest
        )

    def _changed(self, files_df: DataFrame, manifest: Manifest) -> DataFrame:
        """Return the new and updated files, each with the ``bucket`` of the row it replaces (null for inserts)."""
        if not manifest.files:
            return files_df.withColumn("bucket", F.lit(None).cast("string"))
        existing_df = self._catalogue.read(FILE_SCHEMA, manifest.files).select(
            *FILE_KEYS,
            F.col("fetch_id").alias("stored"),
            F.col("_metadata.file_name").alias("bucket"),
        )
        joined_df = files_df.join(
            bloom_filter_rows(existing_df, files_df.select(*FILE_KEYS)),
            FILE_KEYS,
            "left",
        )
        return stage(
            joined_df.filter(~F.col("fetch_id").eqNullSafe(F.col("stored"))).drop(
                "stored"
            )
        )

    def _buckets_in(self, directory: str) -> dict[str, int]:
        weights_df = (
            self._catalogue.read(FILE_SCHEMA, [directory])
            .groupBy("_metadata.file_name")
            .agg(self._weight())
        )
        return {f"{directory}/{name}": weight for name, weight in weights_df.collect()}

    def _weight(self) -> Column:
        return F.sum(
            F.greatest("bytes", F.lit(FULL_FILE_WEIGHT // self._images_per_bucket))
        ).alias("weight")
