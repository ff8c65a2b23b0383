"""Photo catalogues, archives and download reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folkscope.functions.urls import album_folder
from folkscope.operators import downloads, photos, responses
from folkscope.operators.photos import (
    FILE_KEYS,
    PHOTO_KEYS,
    SINGLE_ALBUM,
    WHOLE_OWNER,
    ArchiveStrategy,
)
from folkscope.operators.responses import ALBUM_KEYS
from folkscope.session import run_concurrently
from folkscope.sources import image_files
from folkscope.sources.download_index import DownloadIndex
from folkscope.sources.image_archive import ImageArchive
from folkscope.sources.output import Output
from folkscope.sources.tables import Tables
from folkscope.workspace import releases_stages, stage


def _get_image_archive(flow: str, output: Output) -> ImageArchive:
    if flow not in (SINGLE_ALBUM.name, WHOLE_OWNER.name):
        raise ValueError(f"There is no flow called {flow!r}")
    return ImageArchive(output.spark, output.path(f"{flow}_files"))


def _read_album_refs(tables: Tables, links: DataFrame | None = None) -> DataFrame:
    return photos.parse_album_refs(
        tables.read("run_requests") if links is None else links
    )


def _build_albums_and_manifest(
    tables: Tables, refs_df: DataFrame, flow: ArchiveStrategy, sizes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    albums_df = stage(
        photos.select_albums(
            refs_df, responses.extract_albums(tables.read("album_pages")), flow
        )
    )
    manifest_df = photos.build_manifest(albums_df, tables.read("photo_pages"), flow)
    return albums_df, photos.stage_with_fetches(manifest_df, sizes)


def _get_indexed_download_sizes(fetches_df: DataFrame, output: Output) -> DataFrame:
    return DownloadIndex(output.spark, output.path("download_index")).sizes(fetches_df)


def _with_checksums(files: DataFrame) -> DataFrame:
    size = F.length("content").cast("long")
    checksum = F.sha2("content", 256)
    return files.withColumns({"bytes": size, "sha256": checksum}).drop("content")


def archive_albums(
    tables: Tables,
    refs_df: DataFrame,
    flow: ArchiveStrategy,
    output: Output,
    log: str | None = None,
) -> DataFrame:
    """Archive the selected albums' images, record failed downloads, and return per-album totals.

    The two flows map different size variants of a photo to the same path, so each writes its own datasets:
    ``album_files`` and ``album_failed_photos``, or ``owner_files`` and ``owner_failed_photos``. Both use the same
    ``download_index``.
    """
    fetches_df = Tables(tables.spark, log or tables.folder).read("photo_fetches")
    albums_df, manifest_df = _build_albums_and_manifest(
        tables, refs_df, flow, _get_indexed_download_sizes(fetches_df, output)
    )
    failed_df = manifest_df.filter(F.col("fetch_id").isNull()).select(
        *PHOTO_KEYS, "url"
    )
    run_concurrently(
        output.spark,
        lambda: _get_image_archive(flow.name, output).add(
            photos.select_files_to_store(manifest_df), fetches_df
        ),
        lambda: output.write(f"{flow.name}_failed_photos", failed_df),
    )
    return photos.compute_archive_totals(albums_df, manifest_df)


@releases_stages
def album_download(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    links: DataFrame | None = None,
    log: str | None = None,
) -> DataFrame:
    """Archive each linked album using each photo's first size variant. ``queued`` is the album's declared size.

    ``links`` is any DataFrame with an ``album_url`` column and defaults to ``run_requests`` in ``source``. ``log`` is
    the directory containing ``photo_fetches`` and defaults to ``source``.
    """
    tables = Tables(spark, source)
    sink = Output.at(spark, output)
    totals_df = archive_albums(
        tables, _read_album_refs(tables, links), SINGLE_ALBUM, sink, log
    ).select(
        *ALBUM_KEYS,
        album_folder(F.col("owner_id"), F.col("album_id")).alias("folder"),
        F.col("declared").alias("queued"),
        (F.col("declared") - F.col("failed")).alias("ok"),
        "failed",
        "files",
        "bytes",
    )
    return sink.write("album_totals", totals_df)


@releases_stages
def owner_photo_archive(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    links: DataFrame | None = None,
    log: str | None = None,
) -> DataFrame:
    """Archive all albums of each linked owner using each photo's last size variant, and return per-owner totals.

    See :func:`album_download` for ``links`` and ``log``.
    """
    tables = Tables(spark, source)
    sink = Output.at(spark, output)
    refs_df = _read_album_refs(tables, links)
    album_totals_df = archive_albums(tables, refs_df, WHOLE_OWNER, sink, log)
    owner_totals_df = album_totals_df.groupBy("owner_id").agg(
        F.count("*").alias("albums"),
        F.sum("listed").alias("queued"),
        F.sum(F.col("listed") - F.col("failed")).alias("ok"),
        *(F.sum(col_name).alias(col_name) for col_name in ("failed", "files", "bytes")),
    )
    owners_df = refs_df.select("owner_id").dropna().distinct()
    return sink.write(
        "owner_totals", owners_df.join(owner_totals_df, "owner_id", "left").fillna(0)
    )


def archive_inventory(
    spark: SparkSession, source: str, flow: str = "album"
) -> DataFrame:
    """List the files of the ``album`` or ``owner`` archive in ``source``, with checksums of their stored bytes."""
    return _with_checksums(
        _get_image_archive(flow, Output(spark, source))
        .read()
        .select(*FILE_KEYS, "fetch_id", "content")
    )


def unpack_archive(
    spark: SparkSession, source: str, output: str | None = None, flow: str = "album"
) -> DataFrame:
    """Extract the ``album`` or ``owner`` archive in ``source`` to album folders and log the results to ``unpacked``."""
    files_df = _get_image_archive(flow, Output(spark, source)).read()
    sink = Output.at(spark, output)
    return sink.write("unpacked", image_files.write_images(files_df, sink.folder))


def load_album_folders(
    spark: SparkSession, source: str, links: DataFrame | None = None
) -> DataFrame:
    """Load the files in the album folders under ``source`` as a DataFrame of owner, album, file name and content.

    If ``links`` (a DataFrame with an ``album_url`` column) is given, only the linked albums are read, so no task
    has to list every folder.
    """
    return image_files.read_images(
        spark, source, None if links is None else photos.parse_album_refs(links)
    )


@releases_stages
def album_folder_roundtrip(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    links: DataFrame | None = None,
) -> DataFrame:
    """Write each linked album to a folder of image files, then read the folders back and list files with checksums.

    Failed writes are recorded in ``unwritten``. See :func:`album_download` for ``links``.
    """
    tables = Tables(spark, source)
    sink = Output.at(spark, output)
    fetches_df = tables.read("photo_fetches")
    _, manifest_df = _build_albums_and_manifest(
        tables,
        _read_album_refs(tables, links),
        SINGLE_ALBUM,
        _get_indexed_download_sizes(fetches_df, sink),
    )
    files_df = photos.with_content(
        stage(photos.select_files_to_store(manifest_df)), fetches_df
    )
    sink.write(
        "unwritten",
        image_files.write_images(files_df, sink.folder).filter(
            F.col("error").isNotNull()
        ),
    )
    return _with_checksums(load_album_folders(spark, sink.folder))


def album_refs(spark: SparkSession, source: str) -> DataFrame:
    """Parse each request's album URL into owner and album ids."""
    return _read_album_refs(Tables(spark, source)).select("request_id", *ALBUM_KEYS)


def load_albums(spark: SparkSession, source: str) -> DataFrame:
    """Load the catalogue of every owner's albums and their declared sizes."""
    return responses.extract_albums(Tables(spark, source).read("album_pages"))


def load_photos(spark: SparkSession, source: str) -> DataFrame:
    """Load photo listings in album order, with each photo's first and last size variant."""
    return responses.extract_photos(Tables(spark, source).read("photo_pages"))


def requested_manifest(spark: SparkSession, source: str) -> DataFrame:
    """List the source URL and target path of every requested photo, for both the ``album`` and ``owner`` flows."""
    tables = Tables(spark, source)
    refs_df = _read_album_refs(tables)
    albums_df = load_albums(spark, source)
    pages_df = tables.read("photo_pages")

    def build_flow_manifest(flow: ArchiveStrategy) -> DataFrame:
        manifest_df = photos.build_manifest(
            photos.select_albums(refs_df, albums_df, flow), pages_df, flow
        )
        return manifest_df.select(
            F.lit(flow.name).alias("flow"), *PHOTO_KEYS, "url", "path"
        )

    return build_flow_manifest(SINGLE_ALBUM).union(build_flow_manifest(WHOLE_OWNER))


def photo_manifest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the source URL and target path of every requested photo to ``manifest``."""
    return Output.at(spark, output).write("manifest", requested_manifest(spark, source))


def download_progress(spark: SparkSession, source: str) -> DataFrame:
    """Number the photos within each album and compute the progress percentage before and after each photo."""
    return photos.compute_progress(
        load_albums(spark, source), Tables(spark, source).read("photo_pages")
    )


def album_reconcile(
    spark: SparkSession, source: str, archived_in: str | None = None
) -> DataFrame:
    """Reconcile each album's declared size with its listed and fetched photo counts.

    ``archived_in`` is the output directory of earlier archive runs on the same download log. Its download index is
    reused to avoid rereading the images.
    """
    fetches_df = Tables(spark, source).read("photo_fetches")
    if archived_in:
        fetches_df = _get_indexed_download_sizes(fetches_df, Output(spark, archived_in))
    return photos.reconcile_albums(
        load_albums(spark, source), load_photos(spark, source), fetches_df
    )


def photo_path_collisions(spark: SparkSession, source: str) -> DataFrame:
    """Find distinct photos that would overwrite each other in an album's folder."""
    return photos.find_path_collisions(load_photos(spark, source))


def download_audit(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate the download log per album and overall."""
    return downloads.audit_downloads(Tables(spark, source).read("photo_fetches"))


def download_latency_approx(spark: SparkSession, source: str) -> DataFrame:
    """Estimate typical and tail download latency per image host."""
    return downloads.latency_by_host(Tables(spark, source).read("photo_fetches"))
