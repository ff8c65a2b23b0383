"""Expressions for parsing album and image URLs and building image storage paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Directory for an album's images, formatted with the owner id and album id.
ALBUM_FOLDER_TEMPLATE = "saved/album%s_%s"


def last_segment(url: Column) -> Column:
    """Return the substring after the last ``/``, or the whole string if there is none."""
    return F.substring_index(url, "/", -1)


def _parse_id(text: Column) -> Column:
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("long"))


def _extract_link_part(url: Column, part_number: int) -> Column:
    return F.split_part(last_segment(url), F.lit("_"), F.lit(part_number))


def extract_owner_id(url: Column) -> Column:
    """Extract the owner id from a URL ending in ``album{owner}_{album}``. Communities have negative ids."""
    return _parse_id(F.replace(_extract_link_part(url, 1), F.lit("album")))


def extract_album_id(url: Column) -> Column:
    """Extract the album id from a URL ending in ``album{owner}_{album}``."""
    return _parse_id(_extract_link_part(url, 2))


def album_folder(owner_id: Column, album_id: Column) -> Column:
    """Return the directory path for an album's images."""
    return F.format_string(ALBUM_FOLDER_TEMPLATE, owner_id, album_id)


def file_name(url: Column, strip_query: bool) -> Column:
    """Return the last segment of an image URL, truncated before its first ``?`` if ``strip_query`` is set."""
    name = last_segment(url)
    return F.substring_index(name, "?", 1) if strip_query else name


def host(url: Column) -> Column:
    """Return the substring between the first ``://`` and the next ``/``, or ``''`` if the URL has no scheme."""
    return F.regexp_extract(url, "://([^/]*)", 1)
