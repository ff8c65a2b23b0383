"""Build an image manifest from album links and resolve it to the files to store."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folkscope.functions import urls
from folkscope.functions.numeric import percent
from folkscope.operators import responses
from folkscope.operators.bloom import bloom_filter_rows
from folkscope.operators.key_ranges import filter_by_key_ranges
from folkscope.operators.ranking import latest
from folkscope.operators.responses import ALBUM_KEYS, API_PAGE_SIZE
from folkscope.operators.sizes import has_small_inputs
from folkscope.operators.skew import HotKeys, compute_key_loads, skew_join
from folkscope.workspace import drop_staged_table, stage

PHOTO_KEYS = [*ALBUM_KEYS, "pos"]
FILE_KEYS = [*ALBUM_KEYS, "file_name"]


@dataclass(frozen=True)
class ArchiveStrategy:
    """Archiving options: which albums a link selects, which size variant is used and how files are named."""

    name: str
    all_albums: bool
    variant: str
    strip_query: bool


SINGLE_ALBUM = ArchiveStrategy(
    "album", all_albums=False, variant="first_url", strip_query=False
)
WHOLE_OWNER = ArchiveStrategy(
    "owner", all_albums=True, variant="last_url", strip_query=True
)


def parse_album_refs(links: DataFrame, column: str = "album_url") -> DataFrame:
    """Drop rows with a null link and add the parsed ``owner_id`` and ``album_id``; null if parsing fails."""
    link = F.col(column)
    return links.filter(link.isNotNull()).withColumns(
        {
            "owner_id": urls.extract_owner_id(link),
            "album_id": urls.extract_album_id(link),
        }
    )


def select_albums(
    album_refs: DataFrame, albums: DataFrame, strategy: ArchiveStrategy
) -> DataFrame:
    """Filter ``albums`` to those selected by at least one link. Repeated links do not duplicate an album."""
    join_keys = ["owner_id"] if strategy.all_albums else ALBUM_KEYS
    return skew_join(
        albums,
        album_refs.select(*join_keys).distinct(),
        join_keys,
        "left_semi",
        spread_by=["album_id"],
    )


def get_album_photos(albums: DataFrame, photo_pages: DataFrame) -> DataFrame:
    """Return the photos in ``albums``. Pages of other albums are filtered out before the explode."""
    loads = compute_key_loads(photo_pages, ALBUM_KEYS, API_PAGE_SIZE)
    return responses.extract_photos(
        skew_join(
            photo_pages,
            albums,
            ALBUM_KEYS,
            "left_semi",
            spread_by=["fetch_id"],
            loads=loads,
        )
    )


def build_manifest(
    albums: DataFrame, photo_pages: DataFrame, strategy: ArchiveStrategy
) -> DataFrame:
    """Return ``owner_id, album_id, pos, url, file_name, path`` for every photo in ``albums``, even without a URL."""
    file_name = urls.file_name(F.col(strategy.variant), strategy.strip_query)
    path = F.concat(
        urls.album_folder(F.col("owner_id"), F.col("album_id")), F.lit("/"), file_name
    )
    return get_album_photos(albums, photo_pages).select(
        *PHOTO_KEYS,
        F.col(strategy.variant).alias("url"),
        file_name.alias("file_name"),
        path.alias("path"),
    )


def get_download_sizes(fetches: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return ``url, fetch_id, bytes`` for each attempt in a fetch log or its index. ``bytes`` is null on failure."""
    size = (
        F.length("content").cast("long")
        if "content" in fetches.columns
        else F.col("bytes")
    )
    return fetches.select("url", "fetch_id", size.alias("bytes"), *extra_columns)


def with_fetches(photos: DataFrame, fetches: DataFrame) -> DataFrame:
    """Add ``fetch_id`` and ``bytes`` from the latest successful download of each ``url``; null if there is none."""
    sizes = get_download_sizes(fetches).dropna()
    return skew_join(
        photos,
        latest(sizes, ["url"], "fetch_id"),
        ["url"],
        "left",
        spread_by=PHOTO_KEYS,
    )


def stage_with_fetches(photos: DataFrame, fetches: DataFrame) -> DataFrame:
    """Stage :func:`with_fetches` for a subset of photos. A large fetch log is Bloom-filtered by URL before any shuffle."""
    if has_small_inputs(fetches):
        return stage(with_fetches(photos, fetches))
    staged_photos = stage(photos)
    fetched_photos = stage(
        with_fetches(
            staged_photos, bloom_filter_rows(fetches, staged_photos.select("url"))
        )
    )
    drop_staged_table(staged_photos)
    return fetched_photos


def select_files_to_store(fetched_manifest: DataFrame) -> DataFrame:
    """Deduplicate successfully downloaded photos by path, keeping the one with the highest ``pos``."""
    return latest(
        fetched_manifest.filter(F.col("fetch_id").isNotNull()), FILE_KEYS, "pos"
    )


def with_content(files: DataFrame, fetches: DataFrame) -> DataFrame:
    """Join the image ``content`` to the staged ``files`` on ``fetch_id``.

    Downloads were already matched to files on narrow rows. Only the key ranges of the log that contain those
    downloads are read, and a Bloom filter drops the other rows in those ranges. So only the required images are
    shuffled, and just once. An image shared by many files, such as a placeholder, is replicated across tasks.
    """
    pruned_fetches = filter_by_key_ranges(
        fetches.select("fetch_id", "content").dropna(), files, "fetch_id"
    )
    candidate_fetches = bloom_filter_rows(pruned_fetches, files.select("fetch_id"))
    images = candidate_fetches.dropDuplicates(["fetch_id"])
    hot_keys = HotKeys(compute_key_loads(files, ["fetch_id"]))
    if hot_keys.loads is None:
        return images.hint("merge").join(files, "fetch_id")
    non_skewed = images.hint("merge").join(
        files.join(hot_keys.loads, "fetch_id", "left_anti"), "fetch_id"
    )
    hot_files, hot_images = (
        df.join(hot_keys.loads, "fetch_id", "left_semi") for df in (files, images)
    )
    return non_skewed.unionByName(
        hot_keys.join(hot_files, hot_images, ["fetch_id"], spread_by=FILE_KEYS)
    )


def compute_archive_totals(albums: DataFrame, fetched_manifest: DataFrame) -> DataFrame:
    """Return each album's ``declared`` size, ``listed`` and ``failed`` photo counts, and total ``files`` and ``bytes``."""
    photo_counts = fetched_manifest.groupBy(*ALBUM_KEYS).agg(
        F.count("*").alias("listed"),
        F.count_if(F.col("fetch_id").isNull()).alias("failed"),
    )
    files = select_files_to_store(fetched_manifest)
    file_totals = files.groupBy(*ALBUM_KEYS).agg(
        F.count("*").alias("files"), F.sum("bytes").alias("bytes")
    )
    declared_sizes = albums.select(
        *ALBUM_KEYS, F.col("size").cast("long").alias("declared")
    )
    return (
        declared_sizes.join(photo_counts, ALBUM_KEYS, "left")
        .join(file_totals, ALBUM_KEYS, "left")
        .fillna(0)
    )


def compute_progress(albums: DataFrame, photo_pages: DataFrame) -> DataFrame:
    """Return each photo's number ``n`` within its album, with the percent complete after and before it.

    The running count is computed over pages rather than photos, and pages are repartitioned before the explode.
    """
    page_keys = [*ALBUM_KEYS, "page_offset"]
    page_sizes = responses.get_latest_pages(
        photo_pages, ALBUM_KEYS, photos=F.array_size("items")
    )
    preceding_count = F.sum("photos").over(
        Window.partitionBy(*ALBUM_KEYS).orderBy("page_offset")
    ) - F.col("photos")
    n = F.col("earlier") + F.col("index") + 1
    size = F.col("size")
    return (
        page_sizes.filter(F.col("photos") > 0)
        .withColumn("earlier", preceding_count)
        .join(albums, ALBUM_KEYS)
        .repartition(*page_keys)
        .withColumn(
            "index", F.explode(F.sequence(F.lit(0).cast("long"), F.col("photos") - 1))
        )
        .select(
            *ALBUM_KEYS,
            (F.col("page_offset") + F.col("index")).alias("pos"),
            n.alias("n"),
            percent(n, size, 2).alias("pct"),
            F.when(n == 1, 0.0).otherwise(percent(n - 1, size, 2)).alias("prev_pct"),
        )
    )


def reconcile_albums(
    albums: DataFrame, photos: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Compare each album's ``declared`` size with its ``listed`` and ``fetched`` counts and assign a ``status``."""
    variants = photos.select(
        *PHOTO_KEYS,
        F.explode(F.array_distinct(F.array("first_url", "last_url"))).alias("url"),
    )
    counts = (
        with_fetches(variants, fetches)
        .groupBy(*PHOTO_KEYS)
        .agg(F.max("fetch_id").alias("fetch_id"))
        .groupBy(*ALBUM_KEYS)
        .agg(F.count("*").alias("listed"), F.count("fetch_id").alias("fetched"))
    )
    declared = F.col("declared")
    listed = F.col("listed")
    status = (
        F.when(declared.isNull(), "undeclared")
        .when(listed < declared, "short")
        .when(listed > declared, "over")
        .when(F.col("fetched") < listed, "unfetched")
        .otherwise("complete")
    )
    joined = albums.withColumnRenamed("size", "declared").join(
        counts, ALBUM_KEYS, "full"
    )
    return joined.fillna(0, ["listed", "fetched"]).withColumn("status", status)


def find_path_collisions(
    photos: DataFrame, strategy: ArchiveStrategy = WHOLE_OWNER
) -> DataFrame:
    """Find file names shared by distinct URLs within an album. ``last_pos`` is the photo that would be kept."""
    url = F.col(strategy.variant)
    return (
        photos.filter(url.isNotNull())
        .groupBy(
            *ALBUM_KEYS, urls.file_name(url, strategy.strip_query).alias("file_name")
        )
        .agg(
            F.count("*").alias("photos"),
            F.count_distinct(url).alias("urls"),
            F.max("pos").alias("last_pos"),
        )
        .filter(F.col("urls") > 1)
    )
