"""Remove repeated byte strings using suffix arrays and longest previous factors.

A single suffix array would be several times the size of the corpus. Only suffixes that share a long prefix need to
be compared, so they are partitioned by a substring of that prefix, and each task sorts a few groups at a time.
"""

from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folkscope.llm import arrays
from folkscope.llm.frames import (
    Keyed,
    add_computed_columns,
    skew_join_aggregate,
    map_batches,
    materialize,
)
from folkscope.llm.repeats import (
    shared_spans,
    to_span_lists,
    group_spans_by_document,
    unpack_spans,
)
from folkscope.llm.suffix_segments import SEGMENT_SCHEMA, Segmenter, SuffixSorter
from folkscope.llm.texts import TextBuffer
from folkscope.session import get_fixed_partition_count
from folkscope.workspace import compute_with_cleanup

# Skewed groups are sorted in shards. The shard size is the average partition size, clamped to these bounds.
MIN_SEGMENTS_PER_SHARD = 64
SEGMENTS_PER_SHARD = 1_024
# Segment width shrinks by this factor on each pass, which also makes the groups smaller.
NARROWING_FACTOR = 6

_RESULT_SCHEMA = "n_bytes long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept_bytes binary"


def remove_repeated_bytes(
    docs: DataFrame,
    *,
    length: int = 200,
    keep_first: bool = True,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs earlier in the corpus.

    The corpus is ordered by id. Matches are detected on the original input and may overlap, but never span document
    boundaries. If ``keep_first`` is false, the first occurrences, which previous factors point to, are removed too.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal, end exclusive) and ``kept_bytes``. ``kept_text``
    is those bytes decoded as a string, with U+FFFD replacing any partially removed character.

    1. Suffixes are grouped by the minimizer of their first ``length`` bytes. Adjacent suffixes usually share one
       and are shuffled together as a segment. Singleton groups have no long match, so their content is not shuffled.
    2. Tasks sort the remaining suffixes by their actual bytes and derive earlier matches from the suffix order.
    3. Skewed groups are sorted in shards. Unresolved suffixes go through another pass, grouped by a longer substring.

    Null text is treated as empty, and text shorter than ``length`` is left unchanged. Every row counts as a document:
    null ids sort last, ties on id are broken by a hash of the text, and one of any duplicate rows counts as first.
    """
    if length < 1:
        raise ValueError("A repeated string has at least one byte.")
    keyed = Keyed.by(docs, id_column, F.xxhash64(text))

    def find_spans() -> DataFrame:
        matches_df = _find_duplicate_spans(
            keyed.select(text=F.col(text)), Segmenter(length)
        )
        to_remove_df = matches_df.filter("later") if keep_first else matches_df
        packed_span = F.shiftleft("start", 32) + F.col("count")
        return materialize(
            group_spans_by_document(
                to_remove_df.select("doc", packed_span.alias("span"))
            )
        )

    spans_df = compute_with_cleanup(docs.sparkSession, find_spans)
    remove_spans = partial(_remove_spans, length=length)
    result_df = keyed.finish(
        spans_df,
        lambda df, matches: add_computed_columns(
            df, remove_spans, _RESULT_SCHEMA, F.col(text), matches["spans"]
        ),
    )
    return result_df.withColumn(
        "kept_text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )


def _find_duplicate_spans(texts_df: DataFrame, segmenter: Segmenter) -> DataFrame:
    candidates_df = shared_spans(texts_df, segmenter.cores)
    pass_dfs = [
        materialize(
            map_batches(
                texts_df.join(candidates_df, "doc"), segmenter.segments, SEGMENT_SCHEMA
            )
        )
    ]
    is_match = F.col("key").isNull()
    width = segmenter.width
    while not (segments_df := pass_dfs[-1].filter(~is_match)).isEmpty():
        width = ceil(width / NARROWING_FACTOR)
        pass_dfs.append(
            materialize(
                map_batches(
                    _partition_by_key(segments_df),
                    SuffixSorter(segmenter.length, width),
                    SEGMENT_SCHEMA,
                )
            )
        )
    return reduce(DataFrame.union, pass_dfs).filter(is_match)


def _partition_by_key(segments_df: DataFrame) -> DataFrame:
    """Repartition and sort segments by key, salting skewed keys with ``shard``. Other keys get a ``shard`` of -1."""
    partition_size = max(
        segments_df.count() // get_fixed_partition_count(segments_df.sparkSession),
        MIN_SEGMENTS_PER_SHARD,
    )
    shard_counts_df = segments_df.groupBy("key").agg(
        F.ceil(F.count("*") / min(partition_size, SEGMENTS_PER_SHARD)).alias("shards")
    )
    joined_df = skew_join_aggregate(
        segments_df, shard_counts_df.filter(F.col("shards") > 1), "key", "left"
    )
    shard = F.coalesce(F.pmod(F.xxhash64("doc", "start"), "shards"), F.lit(-1))
    sharded_df = joined_df.withColumn("shard", shard).drop("shards", "later")
    return sharded_df.repartition("key", "shard").sortWithinPartitions("key", "shard")


def _remove_spans(column: pa.Array, spans: pa.Array, length: int) -> pa.StructArray:
    texts = TextBuffer(column)
    span_starts, span_ends = unpack_spans(spans, texts.offsets)
    starts, ends = arrays.merge_spans(span_starts, span_ends + length - 1)
    return arrays.to_struct_array(
        n_bytes=texts.ends - texts.starts,
        n_removed=arrays.segment_sums(
            ends - starts, np.searchsorted(starts, texts.offsets)
        ),
        removed_spans=to_span_lists(starts, ends, texts.offsets),
        kept_bytes=texts.without(starts, ends),
    )
