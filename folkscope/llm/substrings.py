"""Remove word sequences that occur more than once in a corpus, using difference-cover anchors.

A difference cover is a set of residues whose differences produce every residue modulo a period. For any two copies
of a passage, some shift smaller than the period puts both on cover positions (Burkhardt and Kärkkäinen, 2003).
It is therefore enough to hash a short *anchor* at those positions and compare further only where anchors match.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folkscope.llm import arrays
from folkscope.llm.frames import (
    Keyed,
    add_computed_columns,
    skew_join_aggregate,
    materialize,
)
from folkscope.llm.repeats import Occurrences, shared_spans, to_span_lists, unpack_spans
from folkscope.llm.texts import TextBuffer

# Perfect difference sets (Singer, 1938), which are the minimal covers for their periods.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

_RESULT_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept_text string"


def remove_repeated_passages(
    docs: DataFrame, *, window: int = 35, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs elsewhere, in the same document or another one.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected on the original
    input, and all occurrences are removed. Adds ``n_words``, ``n_removed``, ``removed_spans`` (word offsets, end
    exclusive) and ``kept_text``, the text without the removed words and their trailing whitespace.

    1. Anchors are hashed at difference-cover positions, about one word in four, and shuffled.
    2. Each anchor is shuffled with a second hash, its extension, which verifies all the windows it represents at
       once. This resolves the interior of every long match, and exact duplicates entirely.
    3. Where an anchor's extensions differ, such as at the ends of a match, one or two occurrences of each variant
       are matched window by window. This uses 128-bit fingerprints rather than pairwise comparison, so the cost is
       linear in the number of copies of a passage.

    Null text is treated as empty, and text shorter than a window is left unchanged. Every row counts as a document,
    even if its id is null or duplicated, so duplicate rows match each other and all lose their text.
    """
    if window < 2:
        raise ValueError("A window has at least two words.")
    cover = _DifferenceCover(
        window, max(period for period in DIFFERENCE_COVERS if 3 * period <= 2 * window)
    )
    keyed = Keyed.by(docs, id_column, F.xxhash64(text))
    repeated_df = _find_repeated_windows(keyed.select(text=F.col(text)), cover)
    return keyed.finish(
        repeated_df,
        lambda df, matches: add_computed_columns(
            df, cover.cut, _RESULT_SCHEMA, F.col(text), matches["spans"]
        ),
    )


@dataclass(frozen=True)
class _DifferenceCover:
    window: int
    period: int

    def anchors(self, batch: pa.RecordBatch) -> Iterator[Occurrences]:
        """Yield anchors. Each represents the windows starting less than a period before it, which all contain it."""
        texts = TextBuffer(batch["text"])
        doc_offsets = texts.words.offsets
        anchor_length = self.window - self.period + 1
        starts, doc_indices = texts.words.windows(anchor_length)
        on_cover = np.isin(
            (starts - doc_offsets[doc_indices]) % self.period,
            DIFFERENCE_COVERS[self.period],
        )
        is_anchor = on_cover & (texts.words.counts[doc_indices] >= self.window)
        starts = starts[is_anchor]
        doc_indices = doc_indices[is_anchor]
        first_window = np.maximum(starts - self.period + 1, doc_offsets[doc_indices])
        last_window = np.minimum(starts, doc_offsets[doc_indices + 1] - self.window)
        rolling_hash = arrays.RollingHash(texts.word_hashes)
        # Extensions are truncated at text boundaries, so the anchor's offset within the extension must match too.
        anchor_offsets = (starts - first_window).astype(np.uint64)
        extension_hashes = (
            rolling_hash.at(first_window, last_window - first_window + self.window)
            + anchor_offsets
        )
        yield Occurrences(
            [rolling_hash.at(starts, anchor_length), extension_hashes],
            first_window,
            last_window + 1,
            doc_offsets,
        )

    def windows(self, batch: pa.RecordBatch) -> Iterator[Occurrences]:
        """Yield a fingerprint for each individual window within ``spans``."""
        texts = TextBuffer(batch["text"])
        span_starts, span_ends = unpack_spans(batch["spans"], texts.words.offsets)
        starts = arrays.concat_ranges(span_starts, span_ends - span_starts)
        fingerprint = [
            arrays.RollingHash(texts.word_hashes, variant).at(starts, self.window)
            for variant in (0, 1)
        ]
        yield Occurrences(fingerprint, starts, starts + 1, texts.words.offsets)

    def cut(self, column: pa.Array, spans: pa.Array) -> pa.StructArray:
        """Remove the words covered by repeated windows."""
        texts = TextBuffer(column)
        words = texts.words
        span_starts, span_ends = unpack_spans(spans, words.offsets)
        next_word_starts = np.append(words.starts, len(texts.data))[
            span_ends + self.window - 1
        ]
        text_ends = texts.ends[np.searchsorted(words.offsets, span_starts, "right") - 1]
        byte_starts, byte_ends = arrays.merge_spans(
            words.starts[span_starts], np.minimum(next_word_starts, text_ends)
        )
        span_starts = np.searchsorted(words.starts, byte_starts)
        span_ends = np.searchsorted(words.starts, byte_ends)
        return arrays.to_struct_array(
            n_words=words.counts,
            n_removed=arrays.segment_sums(
                span_ends - span_starts, np.searchsorted(span_starts, words.offsets)
            ),
            removed_spans=to_span_lists(span_starts, span_ends, words.offsets),
            kept_text=texts.without(byte_starts, byte_ends).view(pa.string()),
        )


def _find_repeated_windows(texts_df: DataFrame, cover: _DifferenceCover) -> DataFrame:
    """Return ``doc, spans`` for the windows that occur more than once."""
    anchor_matches_df = shared_spans(texts_df, cover.anchors, parts=2)
    unresolved_spans = F.transform(F.filter("spans", lambda span: span < 0), F.negative)
    unresolved_df = anchor_matches_df.withColumn("spans", unresolved_spans).filter(
        F.size("spans") > 0
    )
    window_matches_df = shared_spans(
        skew_join_aggregate(texts_df, unresolved_df, "doc"), cover.windows, parts=2
    )
    confirmed_spans = F.collect_list(F.filter("spans", lambda span: span > 0))
    return materialize(
        anchor_matches_df.union(window_matches_df)
        .groupBy("doc")
        .agg(F.flatten(confirmed_spans).alias("spans"))
    )
