"""Streaming job for monitoring image downloads."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame

from folkscope.operators import downloads
from folkscope.operators.ranking import latest
from folkscope.sources.change_table import MergeOnReadTable
from folkscope.sources.output import Output
from folkscope.streaming.job import StreamStep, StreamJob

HOURLY_LOAD_SCHEMA = (
    "host string, hour_start timestamp, attempts bigint, failed bigint, bytes bigint"
)


class DownloadMonitor(StreamJob):
    """Maintains attempt, failure and byte counts per host and hour in ``download_load``."""

    def __init__(self, output: Output):
        super().__init__(output)
        keep_latest = partial(latest, keys=["host", "hour_start"], version="attempts")
        self.load = MergeOnReadTable(
            self.spark, output.path("download_load"), HOURLY_LOAD_SCHEMA, keep_latest
        )

    def steps(self, source: DataFrame, intermediate_path: str) -> Iterator[StreamStep]:
        hourly_load = downloads.hourly_load(
            downloads.extract_transfers(source).dropDuplicates(["fetch_id"])
        )
        yield StreamStep(
            "load",
            hourly_load,
            lambda batch: batch.merge(self.load, batch.rows),
            "update",
        )

    def result(self) -> DataFrame:
        return self.load.read()
