"""Parquet tables with file-level replacement, tracked by a versioned manifest of live files.

Data files are immutable. A commit writes new files and then atomically writes the next manifest, so readers see
either the whole change or none of it, and an interrupted run commits nothing. Only one writer at a time is supported.
"""

import json
import posixpath
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field
from itertools import accumulate
from textwrap import wrap
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from folkscope.workspace import (
    get_file_sizes,
    find_paths,
    read_file,
    read_parquet_dirs,
    write_file,
)

# Target file weight in bytes, large enough to justify a dedicated task.
FULL_FILE_WEIGHT = 2**27
# Compact small files once this many are in the same size tier (order of magnitude).
MERGE_AT = 10


@dataclass(frozen=True)
class Manifest:
    """A table version. ``files`` maps relative paths to weights in bytes, and ``note`` holds writer metadata."""

    number: int = 0
    schema: str = ""
    files: Mapping[str, int] = field(default_factory=dict)
    note: Mapping = field(default_factory=dict)

    def crowded(self, budget: float = float("inf")) -> list[str]:
        """Return the files eligible for compaction, smallest first, up to a total weight of ``budget``.

        Size-tiered compaction rewrites a row once per tenfold growth of its file, and leaves fewer than
        ``MERGE_AT`` files per tier in addition to the full-size files.
        """
        tier_by_file = {
            name: len(str(weight))
            for name, weight in self.files.items()
            if weight < FULL_FILE_WEIGHT / 2
        }
        tier_counts = Counter(tier_by_file.values())
        candidates = sorted(
            (
                name
                for name in tier_by_file
                if tier_counts[tier_by_file[name]] >= MERGE_AT
            ),
            key=self.files.get,
        )
        return [
            name
            for name, total in zip(
                candidates, accumulate(map(self.files.get, candidates))
            )
            if total <= budget
        ]

    def fills(self, file_names: Collection[str]) -> int:
        """Return the number of output files to use when rewriting the given files."""
        return max(round(sum(map(self.files.get, file_names)) / FULL_FILE_WEIGHT), 1)


@dataclass(frozen=True)
class ManifestCatalog:
    """Manages the manifests of the table at ``path``. Internal directories start with ``_`` so plain readers skip them."""

    spark: SparkSession
    path: str

    def current(self) -> Manifest:
        """Return the latest manifest, or an empty one numbered 0 if none exists."""
        latest_path = self._newest(f"{self.path}/_catalogue")
        return (
            Manifest(**json.loads(read_file(self.spark, latest_path)))
            if latest_path
            else Manifest()
        )

    def read(self, schema: str, file_names: Collection[str]) -> DataFrame:
        """Read the given files, specified relative to the table root."""
        return read_parquet_dirs(
            self.spark, schema, [f"{self.path}/{name}" for name in file_names]
        )

    def new_folder(self) -> str:
        """Return a unique directory path relative to the table root."""
        return f"_parts/{uuid4().hex}"

    def find(self, dir_glob: str) -> dict[str, int]:
        """Map the relative path of each Parquet file in ``dir_glob``, committed or not, to its size in bytes."""
        file_sizes = get_file_sizes(self.spark, f"{self.path}/{dir_glob}/*.parquet")
        return {
            "/".join(path.split("/")[-2 - dir_glob.count("/") :]): size
            for path, size in file_sizes.items()
        }

    def publish(
        self,
        previous: Manifest,
        schema: str,
        added_files: Mapping[str, int],
        removed_files: Collection[str] = (),
        **note,
    ) -> Manifest:
        """Commit the manifest that follows ``previous``. Fails if a concurrent writer has already committed it."""
        retained_files = {
            name: previous.files[name]
            for name in sorted(previous.files.keys() - removed_files)
        }
        manifest = Manifest(
            previous.number + 1, schema, retained_files | dict(added_files), note
        )
        # Nest manifests at most 100 entries per directory so the latest can be found without a full listing.
        manifest_path = posixpath.join(
            self.path, "_catalogue", *wrap(f"{manifest.number:010d}", 2)
        )
        write_file(
            self.spark, f"{manifest_path}.json", json.dumps(asdict(manifest)).encode()
        )
        return manifest

    def _newest(self, directory: str) -> str | None:
        entries = reversed(find_paths(self.spark, f"{directory}/[0-9]*"))
        return next(
            filter(
                None,
                (
                    path if path.endswith(".json") else self._newest(path)
                    for path in entries
                ),
            ),
            None,
        )
