import os
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from folkscope.operators import crawl, photos
from folkscope.plans import crawl as crawl_jobs
from folkscope.plans import photos as photo_jobs
from folkscope.plans import photos_sql
from folkscope.sources import image_files
from folkscope.sources.catalogue import ManifestCatalog
from folkscope.sources.image_archive import FILE_SCHEMA, ImageArchive
from folkscope.sources.tables import Tables
from tests.compare import run_sql
from tests.frames import make_df, get_physical_plan, collect_sorted_rows


def make_photo_page(offset: int, *urls: str | None) -> dict:
    items = [{"sizes": [{"url": url}]} for url in urls]
    return {
        "fetch_id": offset,
        "owner_id": -7,
        "album_id": 42,
        "page_offset": offset,
        "items": items,
    }


@pytest.fixture
def album(spark):
    return make_df(spark, "owner_id bigint, album_id bigint, size int", [(-7, 42, 3)])


def test_progress_continues_across_missing_page(spark, album):
    progress_df = photos.compute_progress(
        album,
        make_df(
            spark,
            "photo_pages",
            [make_photo_page(0, "a", None), make_photo_page(2000, "c")],
        ),
    )
    expected = [(0, 1, 33.33, 0), (1, 2, 66.67, 33.33), (2000, 3, 100, 66.67)]
    assert collect_sorted_rows(progress_df, "pos", "n", "pct", "prev_pct") == expected


def test_stores_last_successful_photo_per_file_name_with_latest_content(spark, album):
    pages_df = make_df(
        spark,
        "photo_pages",
        [make_photo_page(0, "x/a.jpg", "y/a.jpg", "z/a.jpg", "x/empty.jpg")],
    )
    fetch_rows = [
        (1, "x/a.jpg", b"first"),
        (2, "y/a.jpg", b"old"),
        (3, "y/a.jpg", b"new"),
        (3, "y/a.jpg", b"new"),
    ]
    fetch_rows += [(4, "y/a.jpg", None), (5, "z/a.jpg", None), (6, "x/empty.jpg", b"")]
    fetches_df = make_df(
        spark, "fetch_id bigint, url string, content binary", fetch_rows
    )
    manifest_df = photos.with_fetches(
        photos.build_manifest(album, pages_df, photos.SINGLE_ALBUM), fetches_df
    )
    assert collect_sorted_rows(
        photos.with_content(photos.select_files_to_store(manifest_df), fetches_df),
        "path",
        "content",
    ) == [
        ("saved/album-7_42/a.jpg", b"new"),
        ("saved/album-7_42/empty.jpg", b""),
    ]


def test_archive_jobs_are_idempotent_and_archive_unpacks_into_folders(
    spark, made_up_tables, output, tmp_path
):
    links_df = make_df(spark, "album_url string", [("album-7_1",), ("album-7_2",)])
    for _ in range(2):
        albums = photo_jobs.album_download(
            spark, made_up_tables, output.folder, links_df
        ).collect()
        (totals,) = photo_jobs.owner_photo_archive(
            spark, made_up_tables, output.folder, links_df
        ).collect()
    assert (
        output.read("album_files").count() == sum(album.files for album in albums) > 0
    )
    stored_files = output.read("owner_files").collect()
    assert (
        len(stored_files) == len({file.path for file in stored_files}) == totals.files
    )
    assert output.read("owner_failed_photos").count() == totals.failed > 0

    errors = dict(
        collect_sorted_rows(
            photo_jobs.unpack_archive(
                spark, output.folder, str(tmp_path / "images"), "owner"
            )
        )
    )
    assert {path for path, error in errors.items() if error} == {
        file.path for file in stored_files if not file.file_name
    }
    assert all(
        Path(tmp_path, "images", file.path).read_bytes() == file.content
        for file in stored_files
        if file.file_name
    )


def test_archive_upserts_newer_downloads_and_keeps_existing_files(
    spark, as_if_large, output
):
    archive = ImageArchive(spark, output.path("files"))
    fetches_df = make_df(
        spark,
        "fetch_id bigint, content binary",
        [(1, b"blank"), (1, b"blank"), (2, b"real")],
    )
    for batch in (
        {f"{i}.jpg": 1 for i in range(30)},
        {"0.jpg": 2, "1.jpg": 1},
        {"new.jpg": 2},
    ):
        rows = [
            {"owner_id": 1, "album_id": 1, "file_name": name, "fetch_id": fetch_id}
            for name, fetch_id in batch.items()
        ]
        archive.add(make_df(spark, FILE_SCHEMA, rows).drop("content"), fetches_df)
    assert collect_sorted_rows(output.read("files").groupBy("content").count()) == [
        (b"blank", 29),
        (b"real", 2),
    ]
    assert ManifestCatalog(spark, archive.path).current().number == 3
    assert "Exchange" not in get_physical_plan(archive.read())


def test_write_images_rejects_invalid_paths_and_round_trips_valid_files(
    spark, tmp_path
):
    files = [("saved/album-7_42/a b.jpg.gz", b"1"), ("saved/album-7_42/..", b"2")]
    files += [("saved/album1_1/" + "long" * 100, b"3")]
    root = os.path.relpath(tmp_path / "my images")
    write_results_df = image_files.write_images(
        make_df(spark, "path string, content binary", files), root
    )
    assert [error is None for _, error in write_results_df.collect()] == [
        True,
        False,
        False,
    ]
    assert collect_sorted_rows(image_files.read_images(spark, root)) == [
        (-7, 42, "a b.jpg.gz", b"1")
    ]


def test_empty_hidden_and_special_character_files_round_trip(spark, tmp_path):
    contents = {
        ".hidden": b"1",
        "_under": b"2",
        "a:b*[c]?w=1%2F": b"3",
        "empty.jpg": b"",
        "я" * 127: b"4",
    }
    valid_files = [
        (f"saved/album1_2/{name}", content) for name, content in contents.items()
    ]
    invalid_files = [
        (f"saved/album1_2/{name}", b"5") for name in ("", ".", "nul\0", "я" * 128)
    ]
    assert image_files.read_images(spark, str(tmp_path)).collect() == []
    write_results_df = image_files.write_images(
        make_df(spark, "path string, content binary", valid_files + invalid_files),
        str(tmp_path),
    )
    assert {path for path, error in write_results_df.collect() if error} == set(
        dict(invalid_files)
    )
    assert (
        dict(
            collect_sorted_rows(
                image_files.read_images(spark, str(tmp_path)), "file_name", "content"
            )
        )
        == contents
    )


def test_linked_albums_are_read_without_listing_all_folders(spark, tmp_path):
    files = [
        (f"saved/album-1_{album_id}/{name}", b"1")
        for album_id in (2, 3)
        for name in "ab"
    ]
    image_files.write_images(
        make_df(spark, "path string, content binary", files), str(tmp_path)
    ).collect()
    links_df = make_df(
        spark,
        "album_url string",
        [(link,) for link in ("x/album-1_2", "album-1_2", "album5_5", "", None)],
    )
    linked_albums_df, all_albums_df = (
        photo_jobs.load_album_folders(spark, str(tmp_path), album_filter)
        for album_filter in (links_df, None)
    )
    assert (
        get_physical_plan(linked_albums_df).count("MapInPandas")
        == get_physical_plan(all_albums_df).count("MapInPandas") - 1
    )
    assert collect_sorted_rows(linked_albums_df) == [
        (-1, 2, "a", b"1"),
        (-1, 2, "b", b"1"),
    ]


def test_album_folders_match_archive_across_reruns(spark, small_tables, output):
    photo_jobs.album_download(spark, small_tables, output.folder)
    archived_files = collect_sorted_rows(
        output.read("album_files").where("file_name != ''"),
        *photos.FILE_KEYS,
        "bytes",
        "content",
    )
    for _ in range(2):
        listed_files = collect_sorted_rows(
            photo_jobs.album_folder_roundtrip(spark, small_tables, output.folder)
        )
        assert (
            listed_files
            == [
                (*metadata, sha256(content).hexdigest())
                for *metadata, content in archived_files
            ]
            != []
        )


def test_approx_latency_quantiles_are_within_rank_error(spark, large_tables):
    durations_by_host = dict(
        row.values()
        for row in run_sql(photos_sql.DURATIONS_BY_HOST_SQL, large_tables).to_pylist()
    )
    estimates = photo_jobs.download_latency_approx(spark, large_tables).collect()
    assert {row.host: row.n for row in estimates} == {
        host: len(durations) for host, durations in durations_by_host.items()
    }
    for host, n, *quantiles in estimates:
        for fraction, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = (
                rank
                for rank, duration in enumerate(durations_by_host[host], 1)
                if duration == estimate
            )
            assert min(abs(rank - fraction * n) for rank in ranks) <= 0.001 * n + 1


@pytest.mark.parametrize(
    "extra_page, pages", [(False, [1, 1, 2, 25_000]), (True, [1, 1, 2, 2, 25_001])]
)
def test_page_plan_covers_total_item_count(spark, extra_page, pages):
    totals_df = make_df(
        spark,
        "total bigint",
        [(n,) for n in (None, -(2**63), -1, 0, 999, 1000, 1001, 25_000_000)],
    )
    page_plan_df = crawl.page_plan(totals_df, F.col("total"), 1000, extra_page)
    counts_df = page_plan_df.groupBy("total").agg(
        F.count_distinct("page"), F.max("page"), F.count("*")
    )
    assert [row[1:] for row in collect_sorted_rows(counts_df)] == [
        (n, n, n) for n in pages
    ]


@pytest.mark.parametrize("kind", ["member", "photo", "review"])
def test_pages_to_fetch_lists_failed_and_missing_pages(
    spark, made_up_tables, output, kind
):
    page_plan_df = getattr(crawl_jobs, f"{kind}_page_plan")(
        spark, made_up_tables, output.folder
    )
    pending_pages = collect_sorted_rows(
        page_plan_df.where("status IN ('failed', 'missing')")
    )
    assert (
        collect_sorted_rows(output.read(f"{kind}_pages_to_fetch"))
        == pending_pages
        != []
    )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="photo_pages"):
        Tables(spark, str(tmp_path)).read("photo_pages")
