"""A contiguous buffer holding a batch of texts, for vectorized splitting and hashing within a task."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from folkscope.llm.arrays import (
    MULTIPLIERS,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    mark_run_starts,
)

# Texts are processed in slices of about this size, which keeps a task's arrays small enough for the CPU cache.
SLICE_BYTES = 2**19
# Padding before, between and after texts, so that no word, n-gram or eight-byte read crosses into an adjacent text.
TEXT_SEPARATOR = "\n" * 8

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_SPAN_BYTES = 64


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into consecutive slices of whole texts, each exceeding ``slice_bytes`` by at most one text."""
    starts = lengths_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + len(TEXT_SEPARATOR)
    )[:-1]
    boundaries = np.flatnonzero(mark_run_starts(starts // slice_bytes)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*boundaries, len(texts)]))


@dataclass(frozen=True)
class WordSpans:
    """Byte ranges of the words in a batch of texts. Text ``i`` has words ``offsets[i]`` up to ``offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the text index of every ``width``-word window within a single text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], window_counts), lengths_to_segment_ids(
            window_counts
        )


class TextBuffer:
    """The UTF-8 bytes of a batch of texts. Text ``i`` is ``data[starts[i]:ends[i]]``; nulls are treated as empty."""

    def __init__(self, texts: pa.Array):
        self._each = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        self.raw = TEXT_SEPARATOR.encode().join([b"", *self._each, b""])
        self.data = np.frombuffer(self.raw, np.uint8)
        self.offsets = _padded_offsets(self._each)
        self.starts, self.ends = self.offsets[:-1], self.offsets[1:] - len(
            TEXT_SEPARATOR
        )

    def __len__(self) -> int:
        return len(self._each)

    @cached_property
    def words(self) -> WordSpans:
        """The word spans, split on ASCII whitespace."""
        is_whitespace = (self.data == 0x20) | (self.data - 0x09 <= 0x0D - 0x09)
        starts, ends = (
            (np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1)
            .reshape(-1, 2)
            .T.copy()
        )
        return WordSpans(starts, ends, np.searchsorted(starts, self.offsets))

    @cached_property
    def word_hashes(self) -> np.ndarray:
        """The fingerprint of each word in :attr:`words`."""
        return self.fingerprints(self.words.starts, self.words.ends)

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the equivalents of ``data`` and ``offsets`` in Unicode code points."""
        decoded = [text.decode(errors="replace") for text in self._each]
        return np.frombuffer(
            TEXT_SEPARATOR.join(["", *decoded, ""]).encode("utf-32-le"), "<u4"
        ), _padded_offsets(decoded)

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range. Short ranges use vectorized reads of eight bytes at a time."""
        blocks = np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=(1,))
        lengths = ends - starts
        hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_SPAN_BYTES, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ (
                    blocks[starts[pending] + offset]
                    & _LOW_BYTE_MASKS.take(remaining, mode="clip")
                )
            )
            pending = pending[remaining > 8]
        digests = (
            blake2b(span, digest_size=8).digest()
            for span in self.cut(starts[pending], ends[pending])
        )
        hashes[pending] = np.frombuffer(b"".join(digests), "<u8")
        return mix64(hashes + lengths.astype(np.uint64))

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the bytes in each range."""
        return [
            self.raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Return each text with the given byte ranges removed. Ranges must be sorted, disjoint and non-empty."""
        fragments = self.cut(
            np.sort(np.concatenate([self.starts, ends])),
            np.sort(np.concatenate([starts, self.ends])),
        )
        fragment_offsets = np.searchsorted(starts, self.offsets) + np.arange(
            len(self) + 1
        )
        return pa.array(
            [
                b"".join(fragments[start:stop])
                for start, stop in pairwise(fragment_offsets)
            ],
            pa.binary(),
        )


def ngram_buckets(code_points: np.ndarray, width: int, bits: int) -> np.ndarray:
    """Hash the n-gram of ``width`` code points at each position into one of ``2 ** bits`` buckets."""
    num_ngrams = len(code_points) - width + 1
    hashes = np.full(num_ngrams, width, np.uint32)
    for offset in range(width):
        hashes ^= hashes >> 15
        hashes += code_points[offset : offset + num_ngrams]
        hashes *= MULTIPLIERS[width % len(MULTIPLIERS)] >> 32
    return hashes >> (32 - bits)


def _padded_offsets(texts: list) -> np.ndarray:
    return lengths_to_offsets(
        np.fromiter(map(len, texts), np.int64, len(texts)) + len(TEXT_SEPARATOR)
    ) + len(TEXT_SEPARATOR)
