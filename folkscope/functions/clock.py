"""UTC hour and date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400


def time_slot(instant: Column, seconds: int) -> Column:
    """Return the number of whole ``seconds``-long intervals between the Unix epoch and ``instant``."""
    return F.floor(F.unix_seconds(instant) / seconds)


def truncate_to_utc_hour(instant: Column) -> Column:
    """Truncate ``instant`` to the start of its UTC hour."""
    return F.timestamp_seconds(time_slot(instant, HOUR_SECONDS) * HOUR_SECONDS)


def utc_date(instant: Column) -> Column:
    """Return the UTC date of ``instant``."""
    return F.date_from_unix_date(time_slot(instant, DAY_SECONDS).cast("int"))


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)
