"""Streaming state that stores only net rows, discarding rows that are canceled out or superseded.

Spark's built-in aggregations cannot evict part of a key's state or expose its value before a batch, and a Python state
function costs milliseconds per call. Keys are therefore hashed into buckets, and each call reduces a whole bucket.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from folkscope.session import get_fixed_partition_count, ship_package
from folkscope.sources.append_log import AppendLog
from folkscope.workspace import find_paths, read_file, write_file

# Target maximum number of keys per bucket, kept small because a batch rewrites every bucket it updates.
KEYS_PER_BUCKET = 64
# Minimum number of buckets per state partition, leaving room for growth even when few keys are expected.
BUCKETS_PER_PARTITION = 256

PandasReducer = Callable[[pd.DataFrame], pd.DataFrame]


def compute_net_changes(
    log: AppendLog, key: str, reducer: PandasReducer, expected_keys: int = 0
) -> DataFrame:
    """Emit the net rows of each ``key`` in a batch: the previous rows with ``sign`` -1 and the updated rows with 1.

    ``reducer`` reduces rows to their net rows per key. It is applied chunk by chunk, so a key's full history is never
    held and the result must not depend on how rows are chunked. A key with no net rows uses no state.
    64-bit integer columns must not contain nulls, because pandas would cast them to float and lose precision.

    The bucket count is fixed on first start, based on the larger of ``expected_keys`` and the number of keys in
    ``log`` at that time. It is persisted with the log, which is part of the checkpoint.
    """
    ship_package(log.spark)
    stream = log.stream()
    columns = stream.columns

    def merge_rows(acc: pd.DataFrame, chunk: pd.DataFrame) -> pd.DataFrame:
        return reducer(_concat_rows(acc, chunk))

    def update_bucket(
        _: tuple[int], chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        incoming = reduce(merge_rows, (chunk[columns] for chunk in chunks))
        stored = deserialize_bucket(*state.get) if state.exists else incoming[:0]
        is_affected = stored[key].isin(incoming[key])
        before = stored[is_affected]
        after = merge_rows(before, incoming)
        if len(net_rows := _concat_rows(stored[~is_affected], after)):
            state.update(
                (
                    pa.ipc.serialize_pandas(
                        net_rows, nthreads=1, preserve_index=False
                    ).to_pybytes(),
                )
            )
        else:
            state.remove()
        yield _concat_rows(before.assign(sign=-1), after.assign(sign=1))

    bucket_id = F.pmod(
        F.xxhash64(key), F.lit(_resolve_bucket_count(log, key, expected_keys))
    )
    output_schema = StructType(
        [*stream.schema.toNullable(), *StructType.fromDDL("sign int")]
    )
    by_bucket = stream.withColumn("_bucket", bucket_id).groupBy("_bucket")
    return by_bucket.applyInPandasWithState(
        update_bucket,
        output_schema,
        "rows binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )


def deserialize_bucket(serialized: bytes) -> pd.DataFrame:
    """Deserialize the net rows in one state value, such as one returned by Spark's ``statestore`` reader."""
    return pa.ipc.deserialize_pandas(serialized, use_threads=False)


def _concat_rows(first: pd.DataFrame, second: pd.DataFrame) -> pd.DataFrame:
    return pd.concat([first, second], ignore_index=True) if len(first) else second


def _resolve_bucket_count(log: AppendLog, key: str, expected_keys: int) -> int:
    """Return the bucket count, persisting it on first use so keys keep their buckets after a restart on a resized cluster."""
    spark = log.spark
    bucket_count_path = f"{log.path}/buckets"
    if not find_paths(spark, bucket_count_path):
        key_count = max(
            expected_keys, *log.read().agg(F.approx_count_distinct(key)).first()
        )
        write_file(
            spark,
            bucket_count_path,
            b"%d"
            % max(
                key_count // KEYS_PER_BUCKET,
                BUCKETS_PER_PARTITION * get_fixed_partition_count(spark),
            ),
        )
    return int(read_file(spark, bucket_count_path))
