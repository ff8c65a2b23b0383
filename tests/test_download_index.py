"""Tests that the download index matches the log and reads only new files. All images are synthetic bytes."""

import os
import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from folkscope.operators.photos import get_download_sizes
from folkscope.plans.photos import (
    album_download,
    album_reconcile,
    archive_inventory,
    owner_photo_archive,
)
from folkscope.plans.photos_sql import (
    ALBUM_ARCHIVE_FILES_SQL,
    ALBUM_ARCHIVE_TOTALS_SQL,
    OWNER_ARCHIVE_TOTALS_SQL,
    RECONCILIATION_SQL,
)
from folkscope.sources import catalogue
from folkscope.sources.catalogue import ManifestCatalog, Manifest
from folkscope.sources.download_index import DownloadIndex
from folkscope.sources.tables import Tables
from tests.compare import assert_matches_sql
from tests.frames import (
    make_arrow_table,
    measure_bytes_read,
    collect_sorted_rows,
    list_staged_tables,
)

IMAGE_BYTES = 20_000


class Log:
    """A landing directory for download log Parquet files."""

    def __init__(self, spark, base_dir: Path):
        self.tables = Tables(spark, str(base_dir))
        self.files = base_dir / "photo_fetches.parquet"
        self.files.mkdir(parents=True)

    def land(self, name: str, rows: list[dict], second: int) -> Path:
        path = self.files / f"{name}.parquet"
        pq.write_table(
            make_arrow_table("photo_fetches", rows), path, write_statistics=["fetch_id"]
        )
        os.utime(path, (second, second))
        return path

    def read(self):
        return self.tables.read("photo_fetches")


def make_downloads(start_id: int, count: int) -> list[dict]:
    fetch_ids = range(start_id, start_id + count)
    return [
        {
            "fetch_id": n,
            "url": f"u{n}",
            "content": random.Random(n).randbytes(IMAGE_BYTES),
        }
        for n in fetch_ids
    ]


def index_matches_log(index: DownloadIndex, log: Log) -> bool:
    return collect_sorted_rows(index.sizes(log.read())) == collect_sorted_rows(
        get_download_sizes(log.read())
    )


@pytest.fixture
def log(spark, as_if_large, configure, tmp_path):
    configure("parquet.hadoop.vectored.io.enabled", False)
    return Log(spark, tmp_path / "log")


@pytest.fixture
def index(spark, output):
    return DownloadIndex(spark, output.path("index"))


def test_reads_only_new_files_even_if_backdated(spark, log, index):
    def count_images_read() -> int:
        return (
            measure_bytes_read(spark, lambda: index.sizes(log.read()).collect())
            // IMAGE_BYTES
        )

    staged_before = list_staged_tables(spark)
    log.land("history", make_downloads(0, 300), second=1_000)
    assert 300 <= count_images_read() < 310
    assert count_images_read() < 5
    log.land("later", make_downloads(300, 20), second=2_000)
    log.land("restored", make_downloads(320, 10), second=5)
    assert 30 <= count_images_read() < 40
    assert index_matches_log(index, log) and list_staged_tables(spark) == staged_before


def test_drops_rows_from_replaced_or_deleted_files(log, index):
    edge_case_rows = [
        {"fetch_id": 1, "url": "failed"},
        {"fetch_id": 2, "url": "empty", "content": b""},
        {"content": b"x"},
    ]
    assert index.sizes(log.read()).collect() == []
    rows_by_file = {
        "a": edge_case_rows * 2,
        "b": make_downloads(5, 3),
        "without rows": [],
    }
    paths = [log.land(name, rows, second=1) for name, rows in rows_by_file.items()]
    assert index_matches_log(index, log)
    log.land("b", make_downloads(6, 3), second=2)
    assert index_matches_log(index, log)
    for path in [paths.pop(0), *map(Path, index.superseded())]:
        path.unlink()
    assert collect_sorted_rows(index.sizes(log.read())) == [
        (f"u{n}", n, IMAGE_BYTES) for n in (6, 7, 8)
    ]


def test_compacts_small_index_files(log, index, monkeypatch):
    monkeypatch.setattr(catalogue, "MERGE_AT", 2)
    for i in range(4):
        log.land(str(i), make_downloads(i, 1), second=7)
        sizes_df = index.sizes(log.read())
    assert len(sizes_df.inputFiles()) <= 2 and index_matches_log(index, log)


def test_returns_correct_sizes_after_concurrent_commit(log, index, monkeypatch):
    log.land("a", make_downloads(0, 2), second=1)
    index.sizes(log.read())
    log.land("b", make_downloads(2, 2), second=2)
    with monkeypatch.context() as patch:
        patch.setattr(ManifestCatalog, "current", lambda _: Manifest())
        assert index_matches_log(index, log)
    assert index_matches_log(index, log)


def test_incremental_album_and_owner_runs_skip_old_images(
    spark, log, made_up_tables, output
):
    def measure_job_bytes_read(job) -> int:
        return measure_bytes_read(
            spark,
            lambda: job(spark, made_up_tables, output.folder, log=log.tables.folder),
        )

    log.land("other albums", make_downloads(10**9, 1_000), second=1)
    assert (
        measure_job_bytes_read(album_download) > 1_000 * IMAGE_BYTES
        and archive_inventory(spark, output.folder).isEmpty()
    )
    shutil.copy(f"{made_up_tables}/photo_fetches.parquet", log.files)
    assert (
        max(
            measure_job_bytes_read(album_download),
            measure_job_bytes_read(owner_photo_archive),
        )
        < 100 * IMAGE_BYTES
    )
    assert_matches_sql(
        output.read("album_totals"), ALBUM_ARCHIVE_TOTALS_SQL, made_up_tables
    )
    assert_matches_sql(
        output.read("owner_totals"), OWNER_ARCHIVE_TOTALS_SQL, made_up_tables
    )
    assert_matches_sql(
        archive_inventory(spark, output.folder), ALBUM_ARCHIVE_FILES_SQL, made_up_tables
    )


def test_album_reconciliation_reads_index_instead_of_log(
    spark, as_if_large, made_up_tables, output
):
    reconciled_df = album_reconcile(spark, made_up_tables, archived_in=output.folder)
    assert not any("photo_fetches" in path for path in reconciled_df.inputFiles())
    assert_matches_sql(reconciled_df, RECONCILIATION_SQL, made_up_tables)
