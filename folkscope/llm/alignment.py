"""Token alignment between two tokenizers, for transferring logits, labels or embeddings across vocabularies.

A text's tokens are split into groups at the token boundaries that both tokenizers share. Within a group, every A token
is linked to every B token. Texts are aligned within their partitions; only counts of linked ids are shuffled.

Null and empty texts have no tokens, nor do texts whose bytes fail to round-trip through either tokenizer, such as
those containing U+2581. Texts are never truncated, and duplicate rows are treated as separate documents.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folkscope.llm import arrays
from folkscope.llm.frames import (
    Keyed,
    map_batches,
    replace_text_with_columns,
    materialize,
    materialize_with_safe_names,
    temp_column_name,
    slice_text_batches,
)
from folkscope.llm.token_groups import ID_BITS, TokenGroups
from folkscope.llm.tokenizer_pair import TokenizerPair

# Maximum number of frequent pairs whose counts are broadcast, at 17 bytes each.
MAX_BROADCAST_PAIRS = 2**20
# Number of pair counts a task buffers before pre-aggregating and flushing them.
PAIRS_PER_FLUSH = 2**21

_GROUPS_SCHEMA = (
    "groups array<struct<start: long, end: long, a_ids: array<int>, b_ids: array<int>>>"
)
_SCORES_SCHEMA = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def align_tokens(
    docs: DataFrame, tokenizers: TokenizerPair, *, text: str = "text"
) -> DataFrame:
    """Replace the text column with ``groups``, an array of ``start, end, a_ids, b_ids``, without a shuffle.

    ``start`` and ``end`` (exclusive) are UTF-8 byte offsets into the text prefixed with a space.
    """
    tokenizers_bc = docs.sparkSession.sparkContext.broadcast(tokenizers)

    def align_batch(texts: pa.Array) -> pa.StructArray:
        return arrays.to_struct_array(
            groups=TokenGroups.of(*tokenizers_bc.value.encode(texts)).as_lists()
        )

    return replace_text_with_columns(docs, text, align_batch, _GROUPS_SCHEMA)


def count_links(
    docs: DataFrame, tokenizers: TokenizerPair, *, text: str = "text"
) -> DataFrame:
    """Count the documents that link each pair of token ids, materialized as ``a_id, b_id, docs, best``.

    ``best`` flags the most frequent pairs for each ``a_id``, including ties. These rows map vocabulary A to B.
    """
    tokenizers_bc = docs.sparkSession.sparkContext.broadcast(tokenizers)

    def count_partition_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        aligned = (
            TokenGroups.of(*tokenizers_bc.value.encode(batch["text"]))
            for batch in slice_text_batches(batches)
        )
        return _merge_partial_counts(map(_count_docs_per_pair, aligned))

    partial_counts = map_batches(
        docs.select(F.col(text).cast("string").alias("text")),
        count_partition_pairs,
        "pair long, n long",
    )
    totals = partial_counts.groupBy("pair").agg(F.sum("n").alias("docs"))
    a_id = F.shiftright("pair", ID_BITS).cast("int")
    b_id = (F.col("pair") % 2**ID_BITS).cast("int")
    counts = totals.select(a_id.alias("a_id"), b_id.alias("b_id"), "docs")
    # Each window partition has at most one row per id in vocabulary B, regardless of corpus size.
    return materialize(
        counts.withColumn(
            "best", F.col("docs") == F.max("docs").over(Window.partitionBy("a_id"))
        )
    )


def score_alignments(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    link_counts: DataFrame,
    *,
    keep: Callable[[Column], Column] = lambda groups: groups,
    broadcast_pairs: int = MAX_BROADCAST_PAIRS,
    text: str = "text",
) -> DataFrame:
    """Replace the text column with ``groups``, formatted as ``a1,a2|b1;a3|b2,b3``, and add link frequency scores.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` are each text's token, group and link counts. ``link_counts`` is the
    output of :func:`count_links` for this or another corpus: ``n_best`` counts the links flagged ``best`` there, and
    ``count_sum`` sums ``docs`` over all links. A text without tokens gets zeros and ``''``.

    Up to ``broadcast_pairs`` of the most frequent pairs are broadcast and looked up map-side. The remaining links are
    joined, which needs no salting because the hot keys are already removed. The limit does not affect the result.
    Rows are materialized for the join, and ``groups`` is several times longer than its text, so ``keep`` can be used
    to reduce that column first.
    """
    pair_key = F.shiftleft(F.col("a_id").cast("long"), ID_BITS) + F.col("b_id")
    counts = link_counts.select(pair_key.alias("pair"), "docs", "best")
    frequent_pairs = _collect_frequent_pairs(counts, broadcast_pairs)
    lookup_bc = docs.sparkSession.sparkContext.broadcast((tokenizers, frequent_pairs))
    rare_col = temp_column_name()
    key_col = temp_column_name()

    def score_batch(texts: pa.Array) -> pa.StructArray:
        return _score_texts(texts, *lookup_bc.value, rare_col)

    partial_scores = replace_text_with_columns(
        docs,
        text,
        score_batch,
        f"{_SCORES_SCHEMA}, {rare_col} array<struct<pair: long, times: long>>",
    )
    partial_scores = materialize_with_safe_names(
        partial_scores.withColumns(
            {"groups": keep(F.col("groups")), key_col: F.monotonically_increasing_id()}
        )
    )

    occurrences = F.col("times")
    rare_links = (
        partial_scores.select(F.col(key_col).alias("doc"), F.inline(rare_col))
        .hint("merge")
        .join(counts, "pair")
    )
    rare_scores = rare_links.groupBy("doc").agg(
        F.sum(F.when(F.col("best"), occurrences)).alias("n_best"),
        F.sum(occurrences * F.col("docs")).alias("count_sum"),
    )

    def add_rare_scores(df: DataFrame, increments: Column) -> DataFrame:
        return df.withColumns(
            {
                name: F.col(name) + F.zeroifnull(increments[name])
                for name in ("n_best", "count_sum")
            }
        )

    return Keyed(partial_scores.drop(rare_col), key_col).finish(
        rare_scores, add_rare_scores
    )


@dataclass(frozen=True)
class _PairCounts:
    pairs: np.ndarray
    docs: np.ndarray
    best: np.ndarray

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ``docs`` and ``best`` for each pair, or 0 for pairs missing from the lookup table."""
        packed_values = self._packed.take(self._index.get_indexer(pairs))
        return packed_values >> 1, packed_values & 1

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.pairs)

    @cached_property
    def _packed(self) -> np.ndarray:
        return np.append(self.docs << 1 | self.best, 0)


def _collect_frequent_pairs(counts: DataFrame, limit: int) -> _PairCounts:
    """Collect up to ``limit`` pairs, each more frequent than any omitted pair. A log2 histogram sets the cutoff."""
    magnitude = F.length(F.bin("docs")).alias("magnitude")
    histogram = counts.groupBy(magnitude).count().collect()
    selected_buckets = [
        cutoff
        for cutoff, _ in histogram
        if sum(count for bucket, count in histogram if bucket >= cutoff) <= limit
    ]
    table = counts.where(magnitude.isin(selected_buckets)).toArrow()
    return _PairCounts(*(column.to_numpy() for column in table.columns))


def _count_docs_per_pair(groups: TokenGroups) -> pa.RecordBatch:
    """Return each linked ``pair`` with its document frequency ``n``."""
    pairs, _, offsets = groups.links()
    doc_index_bits = len(offsets).bit_length()
    keys = np.sort(
        pairs << doc_index_bits | arrays.lengths_to_segment_ids(np.diff(offsets))
    )
    doc_pairs = keys[arrays.mark_run_starts(keys)] >> doc_index_bits
    run_starts = np.flatnonzero(arrays.mark_run_starts(doc_pairs))
    return pa.record_batch(
        {"pair": doc_pairs[run_starts], "n": np.diff(run_starts, append=len(doc_pairs))}
    )


def _merge_partial_counts(
    partial_counts: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def sum_by_pair(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        sums = (
            pa.Table.from_batches(batches)
            .group_by("pair", use_threads=False)
            .aggregate([("n", "sum")])
        )
        return sums.rename_columns({"n_sum": "n"}).to_batches()

    buffer = []
    for batch in partial_counts:
        buffer.append(batch)
        if sum(map(len, buffer)) >= PAIRS_PER_FLUSH:
            yield from sum_by_pair(buffer)
            buffer = []
    if buffer:
        yield from sum_by_pair(buffer)


def _score_texts(
    texts: pa.Array,
    tokenizers: TokenizerPair,
    frequent_pairs: _PairCounts,
    rare_col: str,
) -> pa.StructArray:
    """Score each text's links against ``frequent_pairs`` and return the unmatched links in the ``rare_col`` field."""
    tokens_a, tokens_b = tokenizers.encode(texts)
    groups = TokenGroups.of(tokens_a, tokens_b)
    pairs, occurrences, offsets = groups.links()
    doc_counts, is_best = frequent_pairs.look_up(pairs)
    rare_indices = np.flatnonzero(doc_counts == 0)
    rare_links = arrays.to_struct_array(
        pair=pairs[rare_indices], times=occurrences[rare_indices]
    )
    return arrays.to_struct_array(
        n_a=np.diff(tokens_a.offsets),
        n_b=np.diff(tokens_b.offsets),
        n_groups=np.diff(groups.offsets),
        n_links=arrays.segment_sums(occurrences, offsets),
        n_best=arrays.segment_sums(occurrences * is_best, offsets),
        count_sum=arrays.segment_sums(occurrences * doc_counts, offsets),
        groups=groups.as_strings(max(tokenizers.sizes)),
        **{
            rare_col: arrays.to_list_array(
                np.searchsorted(rare_indices, offsets), rare_links
            )
        },
    )
