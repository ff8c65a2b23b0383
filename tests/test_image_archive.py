"""Tests that the cost of an archive run scales with the data it changes. All images are synthetic bytes."""

import random
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from folkscope.plans.photos import album_download
from folkscope.plans.photos_sql import ALBUM_ARCHIVE_TOTALS_SQL
from folkscope.sources import catalogue, versions
from folkscope.sources.catalogue import ManifestCatalog
from folkscope.sources.image_archive import FILE_SCHEMA, ImageArchive
from tests.compare import assert_matches_sql
from tests.frames import (
    make_arrow_table,
    measure_bytes_read,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    measure_shuffle_bytes,
)

IMAGE_BYTES = 4_000
LOG_SCHEMA = "fetch_id bigint, content binary"


def make_image_bytes(fetch_id: int) -> bytes:
    return random.Random(fetch_id).randbytes(IMAGE_BYTES)


def files(spark, downloads: dict[int, int]):
    rows = [
        {
            "owner_id": 1,
            "album_id": name % 7,
            "file_name": str(name),
            "fetch_id": fetch_id,
            "bytes": IMAGE_BYTES,
        }
        for name, fetch_id in downloads.items()
    ]
    return make_df(spark, FILE_SCHEMA, rows).drop("content")


def make_initial_downloads(count: int) -> dict[int, int]:
    return {name: name for name in range(count)}


def archive_matches_downloads(archive: ImageArchive, downloads: dict[int, int]) -> bool:
    expected = sorted(
        (str(name), make_image_bytes(fetch_id)) for name, fetch_id in downloads.items()
    )
    return collect_sorted_rows(archive.read(), "file_name", "content") == expected


def bytes_on_disk(archive: ImageArchive) -> int:
    return sum(path.stat().st_size for path in Path(archive.path).rglob("*.parquet"))


@pytest.fixture
def fetches(spark, tmp_path):
    pq.write_table(
        make_arrow_table(
            LOG_SCHEMA,
            [(fetch_id, make_image_bytes(fetch_id)) for fetch_id in range(2_000)],
        ),
        tmp_path / "log.parquet",
    )
    return spark.read.parquet(str(tmp_path / "log.parquet"))


@pytest.fixture
def archive(spark, output):
    return ImageArchive(spark, output.path("files"), images_per_bucket=50)


@pytest.mark.parametrize("large", [False, True])
def test_single_upsert_rewrites_one_bucket_and_rerun_rewrites_none(
    spark, request, archive, fetches, large
):
    if large:
        request.getfixturevalue("as_if_large")
    downloads = make_initial_downloads(1_000)
    archive.add(files(spark, downloads), fetches)
    bytes_before = bytes_on_disk(archive)
    snapshot_df = archive.read()
    for _ in range(2):
        archive.add(files(spark, downloads | {7: 1_999}), fetches)
    assert (
        len(set(snapshot_df.inputFiles()) - set(archive.read().inputFiles()))
        == len(archive.superseded())
        == 1
    )
    assert bytes_on_disk(archive) - bytes_before < 60 * IMAGE_BYTES
    assert snapshot_df.filter("file_name = '7'").first().content == make_image_bytes(7)

    Path(*archive.superseded()).unlink()
    assert archive_matches_downloads(
        archive, downloads | {7: 1_999}
    ) and "Exchange" not in get_physical_plan(archive.read())


def test_shuffle_bytes_scale_with_new_images_not_log_size(
    spark, as_if_large, archive, fetches
):
    for total_count, new_count in [(40, 40), (440, 400), (460, 20)]:
        shuffle_bytes = measure_shuffle_bytes(
            spark,
            lambda: archive.add(
                files(spark, make_initial_downloads(total_count)), fetches
            ),
        )
        assert (
            new_count * IMAGE_BYTES
            < shuffle_bytes
            < (1.05 * new_count + 20) * IMAGE_BYTES
        )
    assert archive_matches_downloads(archive, make_initial_downloads(460))


def test_reads_only_log_row_groups_containing_new_images(
    spark, as_if_large, configure, archive, tmp_path
):
    configure("parquet.hadoop.vectored.io.enabled", False)
    log_path = tmp_path / "grouped.parquet"
    log_table = make_arrow_table(
        LOG_SCHEMA,
        [(fetch_id, make_image_bytes(fetch_id)) for fetch_id in range(4_000)],
    )
    # Limit statistics to fetch_id: images this small would otherwise be copied into the footer, which every task reads.
    pq.write_table(
        log_table, log_path, row_group_size=100, write_statistics=["fetch_id"]
    )
    fetches_df = spark.read.parquet(str(log_path))
    downloads = {name: name for name in (3, 4, 2_050, 3_998, 3_999)}
    bytes_read = measure_bytes_read(
        spark, lambda: archive.add(files(spark, downloads), fetches_df)
    )
    assert (
        300 * IMAGE_BYTES < bytes_read < 400 * IMAGE_BYTES
        and archive_matches_downloads(archive, downloads)
    )


def test_album_download_does_not_shuffle_unrelated_urls(
    spark, configure, made_up_tables, tmp_path, output
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    source_dir = str(shutil.copytree(made_up_tables, tmp_path / "source"))
    rng = random.Random(1)
    log_path = f"{source_dir}/photo_fetches.parquet"
    urls = [rng.randbytes(50).hex() for _ in range(50_000)]
    unrelated_rows = [
        {"fetch_id": 10**9 + n, "url": url, "content": b"x"}
        for n, url in enumerate(urls)
    ]
    pq.write_table(
        pa.concat_tables(
            [pq.read_table(log_path), make_arrow_table("photo_fetches", unrelated_rows)]
        ),
        log_path,
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: album_download(spark, source_dir, output.folder)
    )
    assert shuffle_bytes < sum(map(len, urls)) / 20
    assert_matches_sql(
        output.read("album_totals"), ALBUM_ARCHIVE_TOTALS_SQL, source_dir
    )


def test_failure_before_commit_publishes_nothing(spark, archive, fetches):
    def fail_write(*_):
        raise RuntimeError("killed by the test")

    archive.add(files(spark, {0: 0, 1: 1}), fetches)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="killed"
    ):
        patch.setattr(catalogue, "write_file", fail_write)
        archive.add(files(spark, {1: 5, 2: 2}), fetches)
    assert archive.superseded() and archive_matches_downloads(archive, {0: 0, 1: 1})
    archive.add(files(spark, {1: 5, 2: 2}), fetches)
    assert archive_matches_downloads(archive, {0: 0, 1: 5, 2: 2})


def test_compacts_buckets_from_many_small_runs(spark, archive, fetches, monkeypatch):
    monkeypatch.setattr(catalogue, "MERGE_AT", 3)
    for name in range(7):
        archive.add(files(spark, {name: name}), fetches)
    assert len(archive.read().inputFiles()) <= 3 and archive_matches_downloads(
        archive, make_initial_downloads(7)
    )


def test_migrates_archive_saved_as_plain_parquet_version(spark, archive, fetches):
    files(spark, {0: 0, 1: 1}).join(fetches, "fetch_id").write.parquet(
        versions.next_version_path(spark, archive.path)
    )
    assert archive_matches_downloads(archive, {0: 0, 1: 1})
    archive.add(files(spark, {1: 5}), fetches)
    assert archive_matches_downloads(archive, {0: 0, 1: 5})


def test_empty_input_creates_empty_archive(spark, archive, fetches, output):
    archive.add(files(spark, {}), fetches)
    assert output.read("files").select("path", "content").collect() == []


def test_rejects_concurrent_commit_of_same_manifest_version(spark, output):
    catalog = ManifestCatalog(spark, output.path("table"))
    base_manifest = catalog.current()
    catalog.publish(base_manifest, LOG_SCHEMA, {"first": 1})
    with pytest.raises(FileExistsError):
        catalog.publish(base_manifest, LOG_SCHEMA, {"second": 1})
    assert catalog.current().files == {"first": 1}
