"""Versioned datasets, replaced by writing a new numbered directory rather than deleting the old one.

A version is committed once Spark writes its ``_SUCCESS`` marker, so an interrupted run leaves readers on the
previous version. Concurrent writers are not supported.
"""

import posixpath
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from folkscope.workspace import find_paths

VERSION_DIGITS = 9


def list_committed_versions(spark: SparkSession, dataset_path: str) -> list[str]:
    """Return the paths of the committed versions, oldest first."""
    return [
        posixpath.dirname(marker)
        for marker in find_paths(
            spark, f"{dataset_path}/v{'[0-9]' * VERSION_DIGITS}.*/_SUCCESS"
        )
    ]


def current(spark: SparkSession, dataset_path: str) -> str:
    """Return the path of the latest committed version, or ``dataset_path`` if there is none."""
    return max(list_committed_versions(spark, dataset_path), default=dataset_path)


def next_version_path(spark: SparkSession, dataset_path: str, *labels: str) -> str:
    """Return a unique path for the next version, with ``labels`` in its directory name."""
    return next_version_path_after(
        dataset_path, list_committed_versions(spark, dataset_path), *labels
    )


def next_version_path_after(
    dataset_path: str, known_versions: list[str], *labels: str
) -> str:
    """Like :func:`next_version_path`, for callers that already know the latest versions."""
    version_number = (
        max(
            (
                int(posixpath.basename(path)[1 : 1 + VERSION_DIGITS])
                for path in known_versions
            ),
            default=0,
        )
        + 1
    )
    return f"{dataset_path}/" + ".".join(
        [f"v{version_number:0{VERSION_DIGITS}d}", *labels, uuid4().hex[:8]]
    )


def parse_version_labels(version: str) -> list[str]:
    """Return the labels encoded in a version's directory name."""
    return posixpath.basename(version).split(".")[1:-1]


def create_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer that writes a ``_SUCCESS`` marker even if the cluster has disabled them."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Like :func:`create_writer`, but append ``df`` without committing files left by earlier attempts.

    Tasks stage their files under an application attempt ID, 0 by default, and the job commits everything found there.
    A random attempt ID prevents it from also committing duplicate rows left by a killed run.
    """
    return (
        create_writer(df)
        .mode("append")
        .option("mapreduce.job.application.attempt.id", 1 + uuid4().int % (2**31 - 1))
    )
