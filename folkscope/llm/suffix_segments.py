"""Executor-side logic for :mod:`folkscope.llm.suffixes`.

A *window* is the first ``length`` bytes of a suffix. A *segment* is ``count`` consecutive windows of a document,
beginning at ``start``, that all contain the same *core*, ``lead`` bytes after ``start``. A window's core depends only
on its own bytes, so equal windows fall in segments with the same ``key``, at the same offset from the core.

A row with a null key is a match result instead. Its windows duplicate earlier ones if ``later`` is true, and are
the sources of later duplicates otherwise.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from folkscope.llm import arrays
from folkscope.llm.frames import slice_text_batches
from folkscope.llm.repeats import Occurrences, unpack_spans
from folkscope.llm.suffix_order import longest_previous_factors, suffix_arrays
from folkscope.llm.texts import TextBuffer

SEGMENT_SCHEMA = "key long, doc long, start long, count long, lead long, content binary, later boolean"

_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(["key", "doc", "start", "count", "lead"], pa.int64())
    | {"content": pa.binary(), "later": pa.bool_()}
)
_BYTE_HASHES = arrays.mix64(np.arange(1, 257, dtype=np.uint64))
_WINDOWS_PER_STEP = 2**17


@dataclass(frozen=True)
class Segmenter:
    """Splits texts into segments. A window's core is its minimizer, the lowest-hashing quarter-length substring."""

    length: int

    @property
    def width(self) -> int:
        """The maximum number of windows in a segment."""
        return self.length - max(self.length // 4, 1) + 1

    def cores(self, batch: pa.RecordBatch) -> Iterator[Occurrences]:
        """Yield the key and window range of every segment."""
        texts = TextBuffer(batch["text"])
        for keys, starts, ends, _ in self._minimizers(texts):
            yield Occurrences([keys], starts, ends, texts.offsets)

    def segments(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the segments within each document's ``spans``, including their content."""
        for batch in slice_text_batches(batches):
            batch = batch.sort_by("doc")
            texts = TextBuffer(batch["text"])
            candidate_spans = unpack_spans(batch["spans"], texts.offsets)
            for minimizers in self._minimizers(texts):
                in_spans = arrays.within_spans(minimizers[1], *candidate_spans)
                keys, starts, ends, core_starts = (
                    column[in_spans] for column in minimizers
                )
                doc_indices = np.searchsorted(texts.offsets, starts, "right") - 1
                yield from _deduplicate_segments(
                    _rows(
                        key=keys.view(np.int64),
                        doc=batch["doc"].take(doc_indices),
                        start=starts - texts.starts[doc_indices],
                        count=ends - starts,
                        lead=core_starts - starts,
                        content=texts.cut(starts, ends + self.length - 1),
                    )
                )

    def _minimizers(self, texts: TextBuffer) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each minimizer's hash, the start and end of the range of windows that share it, and its position."""
        boundaries = np.sort(
            np.concatenate([texts.starts, texts.ends - self.length + 1])
        )
        for chunk_start in range(
            texts.starts[0], texts.ends[-1] - self.length + 1, _WINDOWS_PER_STEP
        ):
            chunk = texts.data[
                chunk_start : min(
                    chunk_start + _WINDOWS_PER_STEP + self.length - 1, texts.ends[-1]
                )
            ]
            hashes = arrays.RollingHash(_BYTE_HASHES.take(chunk)).everywhere(
                self.length - self.width + 1
            )
            minima = _sliding_minimum(
                hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64), self.width
            )
            is_start = arrays.mark_run_starts(minima)
            is_start[
                boundaries[
                    (boundaries >= chunk_start)
                    & (boundaries < chunk_start + len(is_start))
                ]
                - chunk_start
            ] = True
            starts = np.flatnonzero(is_start)
            ends = np.append(starts[1:], len(is_start))
            core_starts = (minima[starts] & 0xFFFFFFFF).view(np.int64)
            text_ends = texts.ends[
                np.searchsorted(texts.starts, chunk_start + starts, "right") - 1
            ]
            in_bounds = chunk_start + starts + self.length <= text_ends
            yield hashes[core_starts[in_bounds]], chunk_start + starts[
                in_bounds
            ], chunk_start + ends[in_bounds], chunk_start + core_starts[in_bounds]


@dataclass(frozen=True)
class SuffixSorter:
    """Finds earlier occurrences of windows in segments sorted by ``key`` and ``shard``.

    When a key is sharded, a window's earlier occurrence may be in another shard. Unresolved windows are split into
    new segments of at most ``next_width`` windows, whose longer cores partition them more finely.
    """

    length: int
    next_width: int

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_groups(batches):
            batch = batch.sort_by([("doc", "ascending"), ("start", "ascending")])
            core_offsets = batch["lead"].to_numpy()
            counts = batch["count"].to_numpy()
            core_column = int(core_offsets.max())
            first_columns = core_column - core_offsets
            window_mask = _range_mask(first_columns, counts, core_column + 1)
            is_duplicate, is_source = self._match(
                batch["content"], first_columns, window_mask
            )
            column_origins = batch["start"].to_numpy() - first_columns

            for is_later, mask in (
                (True, is_duplicate),
                (False, is_source & ~is_duplicate),
            ):
                rows, columns, run_lengths = _find_label_runs(mask)
                matches = {
                    "doc": batch["doc"].take(rows),
                    "start": column_origins[rows] + columns,
                    "count": run_lengths,
                }
                yield _rows(**matches, later=np.full(len(rows), is_later))

            bands, new_core_offsets = np.divmod(
                np.arange(core_column, -1, -1, dtype=np.int32), self.next_width
            )
            sharded_rows = np.flatnonzero(batch["shard"].to_numpy() >= 0)
            rows, columns, run_lengths = _find_label_runs(
                (window_mask & ~is_duplicate)[sharded_rows] * (bands + 1)
            )
            rows = sharded_rows[rows]
            yield self._narrow(
                batch.take(rows),
                columns - first_columns[rows],
                run_lengths,
                new_core_offsets[columns],
            )

    def _match(
        self, contents: pa.Array, first_columns: np.ndarray, window_mask: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return masks of the duplicate windows and of their earlier sources. Rows are aligned on their cores."""
        width = window_mask.shape[1] + self.length - 1
        left_padded = (
            bytes(padding) + content
            for padding, content in zip(first_columns.tolist(), contents.to_pylist())
        )
        aligned = np.frombuffer(
            b"".join(row.ljust(width) for row in left_padded), np.uint8
        ).reshape(-1, width)
        is_window = np.ascontiguousarray(window_mask.T)
        is_duplicate, is_source = np.zeros((2, *is_window.shape), bool)
        for column, order, lcp in suffix_arrays(aligned, self.length):
            ranks = np.flatnonzero(is_window[column].take(order))
            # Shorter matches are irrelevant. Setting them to 0 ends the search for a smaller position early.
            is_group_start = arrays.mark_run_starts(
                np.cumsum(lcp < self.length).take(ranks)
            )
            rows = order.take(ranks)
            match_lengths, sources = longest_previous_factors(
                rows, np.where(is_group_start, 0, self.length)
            )
            full_matches = np.flatnonzero(match_lengths >= self.length)
            is_duplicate[column, rows[full_matches]] = is_source[
                column, rows[sources[full_matches]]
            ] = True
        return is_duplicate.T, is_source.T

    def _narrow(
        self,
        segments: pa.RecordBatch,
        window_offsets: np.ndarray,
        counts: np.ndarray,
        core_offsets: np.ndarray,
    ) -> pa.RecordBatch:
        """Slice ``counts`` windows from each segment at ``window_offsets``, and rekey them by their longer core."""
        texts = TextBuffer(segments["content"])
        starts = texts.starts + window_offsets
        keys = texts.fingerprints(
            starts + core_offsets,
            starts + core_offsets + self.length - self.next_width + 1,
        )
        return _rows(
            key=keys.view(np.int64),
            doc=segments["doc"],
            start=segments["start"].to_numpy() + window_offsets,
            count=counts,
            lead=core_offsets,
            content=texts.cut(starts, starts + counts + self.length - 1),
        )


def _rows(**columns) -> pa.RecordBatch:
    num_rows = len(columns["doc"])
    column_arrays = (
        (
            pa.array(columns[f.name], f.type)
            if f.name in columns
            else pa.nulls(num_rows, f.type)
        )
        for f in _ARROW_SCHEMA
    )
    return pa.record_batch(list(column_arrays), schema=_ARROW_SCHEMA)


def _deduplicate_segments(segments: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Keep the first of each set of identical segments and report the rest as duplicates. Requires corpus order."""
    content_ids = segments["content"].dictionary_encode().indices.to_numpy()
    _, first_indices, frequencies = np.unique(
        content_ids, return_index=True, return_counts=True
    )
    yield segments.take(first_indices)
    repeated_indices = np.flatnonzero(frequencies[content_ids] > 1)
    docs, starts, counts = (
        segments[name].to_numpy()[repeated_indices]
        for name in ("doc", "start", "count")
    )
    is_later = repeated_indices != first_indices[content_ids[repeated_indices]]
    window_offsets = arrays.lengths_to_offsets(counts)
    # Merge contiguous matches, such as those throughout a periodic text, into a single row.
    run_starts = np.flatnonzero(
        arrays.mark_run_starts(docs, is_later, starts - window_offsets[:-1])
    )
    yield _rows(
        doc=docs[run_starts],
        start=starts[run_starts],
        count=np.diff(window_offsets[[*run_starts, -1]]),
        later=is_later[run_starts],
    )


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no ``(key, shard)`` group is split across batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group_start = np.flatnonzero(
            arrays.mark_run_starts(
                combined["key"].to_numpy(), combined["shard"].to_numpy()
            )
        )[-1]
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _range_mask(starts: np.ndarray, counts: np.ndarray, width: int) -> np.ndarray:
    columns = np.arange(width)
    return (columns >= starts[:, None]) & (columns < (starts + counts)[:, None])


def _find_label_runs(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start column and length of each run of equal nonzero labels in a matrix."""
    flat = np.pad(labels, ((0, 0), (0, 1))).ravel()
    starts = np.flatnonzero(arrays.mark_run_starts(flat))
    nonzero_runs = np.flatnonzero(flat[starts])
    return (
        *np.divmod(starts[nonzero_runs], labels.shape[1] + 1),
        starts[nonzero_runs + 1] - starts[nonzero_runs],
    )
