"""Base classes for streaming jobs: query lifecycle and exactly-once micro-batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from folkscope.session import configured, get_fixed_partition_count
from folkscope.sources import versions
from folkscope.sources.append_log import AppendLog
from folkscope.sources.change_table import MergeOnReadTable
from folkscope.sources.output import Output
from folkscope.sources.tables import CORRUPT_RECORD_COLUMN
from folkscope.workspace import find_paths, stage, temporary_stages

STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class MicroBatch:
    """The staged ``rows`` of a micro-batch. On restart, Spark replays it with the same ``run`` (query ID) and ``number``."""

    rows: DataFrame
    run: str
    number: int

    def append(self, log: AppendLog, df: DataFrame) -> None:
        """Append ``df`` to ``log`` idempotently."""
        log.append(df, self.run, self.number)

    def merge(self, table: MergeOnReadTable, changes: DataFrame) -> None:
        """Merge ``changes`` into ``table`` idempotently. A stream without a checkpoint starts over and resets the table."""
        table.merge(changes, f"{self.run}-{self.number}", afresh=self.number == 0)


@dataclass(frozen=True)
class StreamStep:
    """One streaming query: its ``rows``, their output ``mode``, and the handler to ``apply`` to each micro-batch.

    ``once_in`` lists the step's target logs, which must share a key. Rows are deduplicated on that key, even across runs.
    """

    name: str
    rows: DataFrame
    apply: Callable[[MicroBatch], None]
    mode: str = "append"
    once_in: Sequence[AppendLog] = ()


class StreamJob(ABC):
    """A streaming job with one or more steps. Source lines that cannot be parsed are quarantined in ``corrupt_lines``."""

    def __init__(self, output: Output):
        self.output = output
        self.spark = output.spark

    @abstractmethod
    def steps(self, source: DataFrame, intermediate_path: str) -> Iterator[StreamStep]:
        """Yield the steps in order. A step can pass rows to the next via ``intermediate_path``, inside the checkpoint."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed micro-batch."""

    @contextmanager
    def started(
        self,
        source: DataFrame,
        checkpoint: str | None = None,
        trigger_interval: str | None = None,
    ) -> Iterator[list[StreamingQuery]]:
        """Start or resume the steps.

        With ``trigger_interval``, they run until the context exits. Otherwise each processes all available data in turn.
        """
        checkpoint = checkpoint or self.output.path(
            f"checkpoints/{type(self).__name__}"
        )
        queries = []
        try:
            for step in self._all_steps(source, f"{checkpoint}/handover"):
                queries.append(
                    self._start(step, f"{checkpoint}/{step.name}", trigger_interval)
                )
                if not trigger_interval:
                    queries[-1].awaitTermination()
            yield queries
        finally:
            for query in queries:
                query.stop()

    def run(
        self,
        source: DataFrame,
        checkpoint: str | None = None,
        trigger_interval: str | None = None,
    ) -> DataFrame:
        """Process all available data or, with ``trigger_interval``, run until a query stops. Return :meth:`result`."""
        with self.started(source, checkpoint, trigger_interval) as queries:
            while not any(query.awaitTermination(1) for query in queries):
                continue
        return self.result()

    def _all_steps(
        self, source: DataFrame, intermediate_path: str
    ) -> Iterator[StreamStep]:
        if CORRUPT_RECORD_COLUMN in source.columns:
            corrupt_log = AppendLog(
                self.spark,
                self.output.path("corrupt_lines"),
                f"{CORRUPT_RECORD_COLUMN} string",
                [CORRUPT_RECORD_COLUMN],
            )
            is_corrupt = F.col(CORRUPT_RECORD_COLUMN).isNotNull()
            yield StreamStep(
                "set_aside",
                source.filter(is_corrupt),
                lambda batch: batch.append(corrupt_log, batch.rows),
                once_in=[corrupt_log],
            )
            source = source.filter(~is_corrupt).drop(CORRUPT_RECORD_COLUMN)
        yield from self.steps(source, intermediate_path)

    def _start(
        self, step: StreamStep, checkpoint: str, trigger_interval: str | None
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with temporary_stages(self.spark):
                # Stage the batch: state must be updated exactly once, and the stream's session plans without runtime statistics.
                step.apply(MicroBatch(stage(batch_df, self.spark), query_id, batch_id))

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        stream_df = (
            self._first_arrivals(step.rows, step.once_in, checkpoint)
            if step.once_in
            else step.rows
        )
        writer = stream_df.writeStream.outputMode(step.mode).foreachBatch(process_batch)
        with configured(
            self.spark,
            STATE_STORE_CONF
            | {"spark.sql.shuffle.partitions": get_fixed_partition_count(self.spark)},
        ):
            return (
                writer.option("checkpointLocation", checkpoint)
                .trigger(**trigger)
                .start()
            )

    def _first_arrivals(
        self, df: DataFrame, logs: Sequence[AppendLog], checkpoint: str
    ) -> DataFrame:
        """Deduplicate the stream by key, seeding a new checkpoint's state with the keys already in ``logs``.

        The seed keys are saved in the checkpoint and read as a second source, which the first batch consumes in full.
        Within that batch a row may be processed before its seed, so only that batch is also checked against the logs.
        """
        key_columns = list(logs[0].key)
        seeds_path = f"{checkpoint}/seeds"
        is_new_checkpoint = not find_paths(
            self.spark, f"{checkpoint}/offsets"
        ) and not versions.list_committed_versions(self.spark, seeds_path)
        if is_new_checkpoint and any(find_paths(self.spark, log.path) for log in logs):
            existing_keys = reduce(
                DataFrame.union, (log.recovered().select(*key_columns) for log in logs)
            )
            versions.create_writer(existing_keys).parquet(
                versions.next_version_path(self.spark, seeds_path)
            )
        if not versions.list_committed_versions(self.spark, seeds_path):
            return df.dropDuplicates(key_columns)
        seed_keys = self.spark.readStream.schema(
            df.select(*key_columns).schema
        ).parquet(versions.current(self.spark, seeds_path))
        combined = df.unionByName(
            seed_keys.withColumn("_seed", F.lit(True)), allowMissingColumns=True
        )
        return (
            combined.dropDuplicates(key_columns)
            .filter(F.col("_seed").isNull())
            .drop("_seed")
        )
