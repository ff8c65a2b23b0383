"""Working storage that outlives an executor: the folder named by ``spark.checkpoint.dir``."""

import os
import posixpath
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

LOCAL_DIR_ENV_VAR = "FOLKSCOPE_LOCAL_DIR"

_temp_stage_paths: ContextVar[list[str]] = ContextVar("temporary_stages")
_staged_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which is required on a cluster.

    In local mode, fall back to ``FOLKSCOPE_LOCAL_DIR`` and then to a directory under the Spark warehouse.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        shared_dir = (
            os.environ.get(LOCAL_DIR_ENV_VAR)
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/folkscope-work"
        )
    return shared_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid4().hex}"


def stage(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared directory and read them back in their own session or ``reader``.

    This truncates lineage in a way that survives executor loss. Unlike a checkpoint, the table is
    compressed, supports column pruning, and provides accurate size statistics for downstream joins.
    """
    path = new_folder(rows.sparkSession, "stage")
    _temp_stage_paths.get([]).append(path)
    rows.write.parquet(path)
    staged_df = (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)
    _staged_paths[staged_df] = path
    return staged_df


def drop_staged_table(staged_df: DataFrame) -> None:
    """Delete a table returned by :func:`stage`. It must not be read afterwards."""
    _remove_stage(staged_df.sparkSession, _staged_paths.pop(staged_df))


def compute_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Return the staged table produced by ``compute`` and delete any intermediate tables it staged."""
    with temporary_stages(spark):
        staged_df = compute()
        _temp_stage_paths.get().remove(_staged_paths[staged_df])
    _temp_stage_paths.get([]).append(_staged_paths[staged_df])
    return staged_df


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Delete the tables written by :func:`stage` within this context on exit."""
    paths: list[str] = []
    token = _temp_stage_paths.set(paths)
    try:
        yield
    finally:
        _temp_stage_paths.reset(token)
        for path in paths:
            _remove_stage(spark, path)


def releases_stages(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to delete its staged tables on return. Its result must read only from saved output."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with temporary_stages(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def ship_file(spark: SparkSession, path: str) -> str:
    """Distribute a file to every executor and return the name to pass to ``SparkFiles.get``.

    Spark distributes each name only once, so the name is a content hash: a modified file is redistributed,
    and files with the same name in different directories do not collide.
    """
    fs, source_path = _get_fs_and_path(spark, path)
    with closing(fs.open(source_path)) as stream:
        name = (
            spark._jvm.org.apache.commons.codec.digest.DigestUtils.sha256Hex(stream)
            + posixpath.splitext(path)[1]
        )
    if not any(
        added_file.endswith(name) for added_file in spark.sparkContext.listFiles
    ):
        target_path = f"{new_folder(spark, 'shipped')}/{name}"
        file_util = spark._jvm.org.apache.hadoop.fs.FileUtil
        file_util.copy(
            fs,
            source_path,
            *_get_fs_and_path(spark, target_path),
            False,
            spark._jsc.hadoopConfiguration(),
        )
        spark.sparkContext.addFile(to_qualified_uri(spark, target_path))
    return name


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern, on any file system the session can read."""
    fs, glob_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(glob_path) or []
    )


def get_file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each file matching a glob pattern, keyed by path."""
    fs, glob_path = _get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(glob_path) or []
    return {
        status.getPath().toString(): status.getLen()
        for status in statuses
        if status.isFile()
    }


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically. Raise ``FileExistsError`` if it already exists."""
    fs, target_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, f"{posixpath.dirname(path)}/.{uuid4().hex}.draft"
    )
    with closing(fs.create(temp_path)) as stream:
        stream.write(content)
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(path)


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, adding the scheme and working directory if omitted."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path (see :func:`qualify_path`) as a percent-encoded URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def read_parquet_dirs(spark: SparkSession, schema: str, paths: list[str]) -> DataFrame:
    """Read Parquet directories recursively. If ``paths`` is empty, the optimizer knows the result is empty."""
    df = spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
    return df if paths else df.limit(0)


def _remove_stage(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
