"""Read and write images as regular files, one directory per album, so that an archive can be browsed.

Tasks access the files through PyArrow because Spark's file source skips empty files and names that start
with a dot or an underscore, and does not support colons in file names.
"""

import posixpath
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folkscope.functions import urls
from folkscope.session import get_fixed_partition_count, ship_package
from folkscope.workspace import to_qualified_uri

INVALID_NAMES = ("", ".", "..")
MAX_NAME_BYTES = 255
FILES_PER_BATCH = 64


def write_images(files_df: DataFrame, root: str) -> DataFrame:
    """Write each ``content`` to ``{root}/{path}`` from the executors and return ``path, error`` for every file.

    Writes are lazy and happen when the result is evaluated. Files that cannot be written are reported and
    skipped. Reruns and task retries are idempotent because they overwrite existing files.
    """
    uri = _resolve_arrow_uri(files_df.sparkSession, root)

    def write_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file_system, base_path = fs.FileSystem.from_uri(uri)

        def write_image(path: str, content: bytes) -> str | None:
            if not all(map(_is_valid_name, path.split("/"))):
                return "not a usable file name"
            try:
                file_system.create_dir(posixpath.dirname(f"{base_path}/{path}"))
                with file_system.open_output_stream(
                    f"{base_path}/{path}", compression=None
                ) as stream:
                    stream.write(content)
            except (OSError, ValueError) as error:
                return str(error)
            return None

        for batch in batches:
            yield batch[["path"]].assign(
                error=list(map(write_image, batch["path"], batch["content"]))
            )

    return files_df.select("path", "content").mapInPandas(
        write_batches, "path string, error string"
    )


def read_images(
    spark: SparkSession, root: str, albums_df: DataFrame | None = None
) -> DataFrame:
    """Return ``owner_id, album_id, file_name, content`` for every file in the album directories under ``root``.

    Albums are listed in parallel and their files are repartitioned, so a very large album is read by many tasks.
    Discovering the album directories takes a single listing that cannot be parallelized. If there are too many, pass
    the ``owner_id, album_id`` pairs to read as ``albums_df``. Albums without a directory produce no rows.
    """
    uri = _resolve_arrow_uri(spark, root)

    def list_entries(dirs_df: DataFrame, file_type: fs.FileType) -> DataFrame:
        def list_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            file_system, base_path = fs.FileSystem.from_uri(uri)
            for directory in (
                directory for batch in batches for directory in batch["path"]
            ):
                entries = file_system.get_file_info(
                    fs.FileSelector(f"{base_path}/{directory}", allow_not_found=True)
                )
                yield pd.DataFrame(
                    {
                        "path": [
                            f"{directory}/{e.base_name}"
                            for e in entries
                            if e.type == file_type
                        ]
                    },
                    dtype=object,
                )

        return dirs_df.mapInPandas(list_batches, "path string").repartition(
            get_fixed_partition_count(spark), "path"
        )

    def read_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file_system, base_path = fs.FileSystem.from_uri(uri)

        def read_image(path: str) -> bytes:
            with file_system.open_input_stream(
                f"{base_path}/{path}", compression=None
            ) as stream:
                return stream.read()

        for batch in batches:
            for _, chunk in batch.groupby(batch.index // FILES_PER_BATCH):
                yield chunk.assign(content=chunk["path"].map(read_image))

    if albums_df is None:
        parent_dir_df = spark.range(1, numPartitions=1).select(
            F.lit(posixpath.dirname(urls.ALBUM_FOLDER_TEMPLATE)).alias("path")
        )
        album_dirs_df = list_entries(parent_dir_df, fs.FileType.Directory)
    else:
        requested_dirs_df = albums_df.select(
            urls.album_folder(F.col("owner_id"), F.col("album_id")).alias("path")
        )
        album_dirs_df = requested_dirs_df.repartition(
            get_fixed_partition_count(spark), "path"
        ).distinct()
    paths_df = list_entries(album_dirs_df, fs.FileType.File)
    album_dir = F.regexp_replace("path", r"/[^/]*\z", "")
    owner_id = urls.extract_owner_id(album_dir)
    album_id = urls.extract_album_id(album_dir)
    files_df = paths_df.where(owner_id.isNotNull() & album_id.isNotNull()).mapInPandas(
        read_batches, "path string, content binary"
    )
    file_name = urls.last_segment(F.col("path"))
    return files_df.select(
        owner_id.alias("owner_id"),
        album_id.alias("album_id"),
        file_name.alias("file_name"),
        "content",
    )


def _resolve_arrow_uri(spark: SparkSession, root: str) -> str:
    """Ship the package to the Python workers and return ``root`` as a PyArrow-compatible URI."""
    ship_package(spark)
    return to_qualified_uri(spark, root).replace("s3a://", "s3://", 1)


def _is_valid_name(name: str) -> bool:
    return (
        name not in INVALID_NAMES
        and "\0" not in name
        and len(name.encode()) <= MAX_NAME_BYTES
    )
