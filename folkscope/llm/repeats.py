"""Find corpus positions with duplicate fingerprints, without generating pairs of matches.

A *span* is a range of window start positions in one document, packed into an integer as ``start << 32 | length``.
A negated span marks a *collision*: its fingerprint matches another in the first part but differs in a later part.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folkscope.llm import arrays
from folkscope.llm.frames import map_batches, materialize, slice_text_batches


@dataclass(frozen=True)
class Occurrences:
    """Fingerprints, in one or more 64-bit parts, and the range of window start positions that each represents.

    Positions are relative to a batch of texts, and ``origins`` holds the start offset of each text.
    """

    fingerprint: Sequence[np.ndarray]
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray


def shared_spans(
    rows: DataFrame,
    find: Callable[[pa.RecordBatch], Iterable[Occurrences]],
    parts: int = 1,
) -> DataFrame:
    """Apply ``find`` to batches of ``rows`` and return ``doc, spans`` for occurrences with duplicate fingerprints.

    Duplicates within a batch are resolved map-side, and only one representative is shuffled by fingerprint. A
    passage in a third of all documents therefore costs one row per batch. After the shuffle and sort, equal
    fingerprints are adjacent, so a task holds one batch at a time regardless of how many duplicates there are.

    When fingerprints match in the first part but differ in another, each has an occurrence flagged as a collision.
    That occurrence may be reported only as a collision even if its full fingerprint is also duplicated.
    """
    keys = [f"part{index}" for index in range(parts)]
    schema = ", ".join(f"{name} long" for name in [*keys, "doc", "span"])
    representatives_df = map_batches(
        rows, partial(_emit_representatives, find=find, keys=keys), schema
    )
    sorted_df = representatives_df.repartition(
        F.coalesce(keys[0], F.xxhash64("doc", "span"))
    ).sortWithinPartitions(*keys)
    return group_spans_by_document(
        map_batches(
            sorted_df,
            partial(_drop_unique_fingerprints, keys=keys),
            "doc long, span long",
        )
    )


def group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Aggregate ``doc, span`` rows into one sorted ``spans`` array per document and materialize the result."""
    return materialize(
        spans.repartition("doc")
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def unpack_spans(
    spans: pa.ListArray, origins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack each text's ``spans``, if any, into merged starts and ends in a batch whose texts begin at ``origins``."""
    packed = spans.flatten().to_numpy()
    starts = (packed >> 32) + origins[
        arrays.lengths_to_segment_ids(spans.value_lengths().fill_null(0).to_numpy())
    ]
    return arrays.merge_spans(starts, starts + (packed & 0xFFFFFFFF))


def to_span_lists(
    starts: np.ndarray, ends: np.ndarray, origins: np.ndarray
) -> pa.ListArray:
    """Convert a batch's sorted ranges to one list of ``start, end`` per text, relative to the start of that text."""
    offsets = np.searchsorted(starts, origins)
    text_starts = np.repeat(origins[:-1], np.diff(offsets))
    return arrays.to_list_array(
        offsets,
        arrays.to_struct_array(start=starts - text_starts, end=ends - text_starts),
    )


def _emit_representatives(
    batches: Iterator[pa.RecordBatch], find: Callable, keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Per batch, yield one occurrence of each first fingerprint part, plus locally resolved spans with null keys."""
    for batch in slice_text_batches(batches):
        for occurrences in find(batch):
            order = np.argsort(occurrences.fingerprint[0])
            is_run_start = arrays.mark_run_starts(occurrences.fingerprint[0][order])
            representatives, duplicates = (
                np.sort(order[is_run_start]),
                order[arrays.mark_duplicate_rows(is_run_start)],
            )
            encode_spans = partial(
                _encode_doc_spans, batch["doc"].to_numpy(), occurrences.origins
            )

            fingerprint = {
                key: part[representatives].view(np.int64)
                for key, part in zip(keys, occurrences.fingerprint)
            }
            yield pa.record_batch(
                fingerprint
                | encode_spans(
                    occurrences.starts[representatives],
                    occurrences.ends[representatives],
                )
            )
            duplicates = duplicates[
                np.lexsort(
                    [part[duplicates] for part in reversed(occurrences.fingerprint)]
                )
            ]
            for sign, mask in _classify_adjacent_fingerprints(
                [part[duplicates] for part in occurrences.fingerprint]
            ):
                indices = duplicates[mask]
                resolved_spans = encode_spans(
                    *arrays.merge_spans(
                        occurrences.starts[indices], occurrences.ends[indices]
                    ),
                    sign,
                )
                yield pa.record_batch(
                    dict.fromkeys(
                        keys, pa.nulls(len(resolved_spans["doc"]), pa.int64())
                    )
                    | resolved_spans
                )


def _encode_doc_spans(
    docs: np.ndarray,
    origins: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    sign: int = 1,
) -> dict:
    doc_indices = np.searchsorted(origins, starts, "right") - 1
    return {
        "doc": docs[doc_indices],
        "span": sign * ((starts - origins[doc_indices]) << 32 | (ends - starts)),
    }


def _classify_adjacent_fingerprints(
    fingerprint: list[np.ndarray],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(sign, mask)`` pairs over sorted fingerprints: sign 1 for duplicates, then sign -1 for collisions."""
    is_run_start = arrays.mark_run_starts(*fingerprint)
    yield 1, arrays.mark_duplicate_rows(is_run_start)
    is_collision = is_run_start & ~arrays.mark_run_starts(fingerprint[0])
    yield -1, is_collision | np.roll(is_collision, -1)


def _drop_unique_fingerprints(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield a sorted partition's already resolved rows, and rows that duplicate or collide with an adjacent row.

    The last row of a batch may be emitted twice.
    """
    carryover = []
    for batch in batches:
        num_resolved = batch[keys[0]].null_count
        yield batch[:num_resolved].drop_columns(keys)
        rows = pa.concat_batches([*carryover, batch[num_resolved:]])
        docs = rows["doc"].to_numpy()
        spans = rows["span"].to_numpy()
        for sign, mask in _classify_adjacent_fingerprints(
            [rows[key].to_numpy() for key in keys]
        ):
            yield pa.record_batch({"doc": docs[mask], "span": sign * spans[mask]})
        carryover = [rows[-1:]]
