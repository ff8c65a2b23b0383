"""An append-only Parquet table with idempotent micro-batch writes."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from folkscope.sources import versions
from folkscope.sources.catalogue import ManifestCatalog, Manifest
from folkscope.workspace import find_paths, read_parquet_dirs

_BATCH_GLOB = "run=*/batch=*"


@dataclass(frozen=True)
class AppendLog:
    """A log of rows identified by ``key`` and partitioned by streaming ``run`` and ``batch``.

    Streaming consumers read the partition directories. For batch readers, small files are compacted as they
    accumulate and a manifest tracks the live files, so the number of files to open does not grow with the batch count.
    ``compacted`` can be disabled if the log only has streaming consumers.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    compacted: bool = True

    def read(self) -> DataFrame:
        """Read all rows from committed batches."""
        manifest = self._catalogue.current()
        files = manifest.files if manifest.number else self._catalogue.find(_BATCH_GLOB)
        return self._catalogue.read(self.schema, files)

    def stream(self) -> DataFrame:
        """Read the log as a stream for downstream consumers."""
        return self.spark.readStream.schema(self.schema).parquet(
            f"{self.path}/run=*", recursiveFileLookup=True
        )

    def recovered(self) -> DataFrame:
        """Recover interrupted batches already visible to streaming consumers, then read all rows. Writer only."""
        self._list_new(_BATCH_GLOB)
        return self.read()

    def append(self, df: DataFrame, run_id: str, batch_id: int) -> None:
        """Append a micro-batch. ``run_id`` stays the same for the lifetime of the stream's checkpoint.

        The first batch of a run is deduplicated against earlier runs. Later batches must contain only new rows. They
        read no existing data unless replayed after an interruption, in which case they skip rows they already wrote.
        """
        manifest = self._catalogue.current()
        batch_dir = f"run={run_id}/batch={batch_id}"
        if batch_id and manifest.note.get("writer") not in (None, run_id):
            raise RuntimeError(
                f"Another run has written to {self.path} since this checkpoint; start from a new one."
            )
        prior_attempt_df = read_parquet_dirs(
            self.spark, self.schema, find_paths(self.spark, f"{self.path}/{batch_dir}")
        )
        existing_df = prior_attempt_df if batch_id else self.recovered()
        new_df = df.join(existing_df, list(self.key), "left_anti").to(
            existing_df.schema
        )
        versions.create_append_writer(new_df).parquet(f"{self.path}/{batch_dir}")
        if self.compacted:
            self._merge_light_files()
            self._list_new(batch_dir if manifest.number else _BATCH_GLOB, run_id)

    def superseded(self) -> list[str]:
        """List files replaced by compaction. A retention job may delete them once streaming consumers are past them."""
        manifest = self._catalogue.current()
        progress = manifest.note.get("reached", {})
        older_files = (
            name
            for name in self._catalogue.find(_BATCH_GLOB)
            if _parse_batch_id(name) < _get_run_progress(progress, name)[0]
        )
        unreferenced_files = {
            *older_files,
            *self._catalogue.find("_parts/*"),
        }.difference(manifest.files)
        return sorted(f"{self.path}/{name}" for name in unreferenced_files)

    @property
    def _catalogue(self) -> ManifestCatalog:
        return ManifestCatalog(self.spark, self.path)

    def _list_new(self, dir_glob: str, writer_id: str | None = None) -> None:
        """Commit files in ``dir_glob`` that no manifest has listed, recording each run's latest batch and its files."""
        manifest = self._catalogue.current()
        added_files = {}
        progress = dict(manifest.note.get("reached", {}))
        file_sizes = self._catalogue.find(dir_glob) if self.compacted else {}
        for name in sorted(file_sizes, key=_parse_batch_id):
            if _parse_batch_id(name) > _get_run_progress(progress, name)[0]:
                progress[_run(name)] = _parse_batch_id(name), {}
            last_batch_id, tracked_files = progress[_run(name)]
            if _parse_batch_id(name) == last_batch_id and name not in tracked_files:
                added_files[name] = tracked_files[name] = file_sizes[name]
        if added_files or writer_id:
            self._catalogue.publish(
                manifest,
                self.schema,
                added_files,
                reached=progress,
                writer=writer_id or _get_writer_id(manifest),
            )

    def _merge_light_files(self) -> None:
        manifest = self._catalogue.current()
        output_dir = self._catalogue.new_folder()
        if small_files := manifest.crowded():
            df = self._catalogue.read(self.schema, small_files)
            df.coalesce(manifest.fills(small_files)).write.parquet(
                f"{self.path}/{output_dir}"
            )
            self._catalogue.publish(
                manifest,
                self.schema,
                self._catalogue.find(output_dir),
                small_files,
                **manifest.note,
            )


def _get_writer_id(manifest: Manifest) -> str | None:
    return manifest.note.get("writer")


def _run(name: str) -> str:
    return name.partition("/")[0]


def _parse_batch_id(name: str) -> int:
    return int(re.search(r"/batch=(\d+)/", name)[1])


def _get_run_progress(progress: dict, name: str) -> tuple[int, dict]:
    return progress.get(_run(name), (-1, {}))
