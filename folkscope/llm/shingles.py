"""Word shingle sets and their MinHash keys for tensored LSH banding."""

from dataclasses import dataclass
from itertools import pairwise
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from folkscope.llm import arrays
from folkscope.llm.texts import TextBuffer

PARITY_WORDS = 16


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    ASCII letters are lowercased. A non-empty text with fewer than ``width`` words forms a single shingle.
    """
    texts = TextBuffer(pc.ascii_lower(column))
    word_counts = texts.words.counts
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    starts = arrays.concat_ranges(texts.words.offsets[:-1], shingle_counts)
    widths = np.repeat(np.minimum(word_counts, width), shingle_counts)
    hashes = arrays.mix64(arrays.RollingHash(texts.word_hashes).at(starts, widths))
    offsets = arrays.lengths_to_offsets(shingle_counts)
    for start, stop in pairwise(offsets):
        hashes[start:stop].sort()
    is_distinct = arrays.mark_run_starts(
        hashes, arrays.lengths_to_segment_ids(shingle_counts)
    )
    return (
        arrays.lengths_to_offsets(arrays.segment_sums(is_distinct, offsets)),
        hashes[is_distinct],
    )


def parity_sketches(offsets: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Build a sketch of ``PARITY_WORDS`` 64-bit words per set, where each shingle toggles one bit.

    The Hamming distance of two sketches is a lower bound on the size of the sets' symmetric difference
    (Sandes et al., 2020).
    """
    sketches = np.zeros((len(offsets) - 1, PARITY_WORDS), np.uint64)
    np.bitwise_xor.at(
        sketches,
        (arrays.lengths_to_segment_ids(np.diff(offsets)), (hashes >> 6) % PARITY_WORDS),
        1 << hashes % 64,
    )
    return sketches.view(np.int64)


@dataclass(frozen=True)
class TensoredBands:
    """Two collections of ``size`` half keys, each built from ``rows`` MinHash values (Christiani, 2019).

    Each pair of half keys, one from each collection, is the key of an LSH table. This gives ``size ** 2`` tables of
    ``2 * rows`` MinHash values for the hashing cost of ``size`` tables.
    """

    size: int
    rows: int = 3

    @classmethod
    def for_threshold(
        cls, threshold: float, miss_probability: float, rows: int = 3
    ) -> "TensoredBands":
        """Return the smallest collections that miss a pair at ``threshold`` with at most ``miss_probability``."""
        mismatch_probability = 1 - threshold**rows
        return cls(
            (
                ceil(log(miss_probability / 2) / log(mismatch_probability))
                if mismatch_probability
                else 1
            ),
            rows,
        )

    def half_keys(self, offsets: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Compute one row of ``2 * size`` half keys per set. The lowest bit of a key identifies its collection."""
        non_empty = np.flatnonzero(np.diff(offsets))
        set_starts = offsets[non_empty]
        values = (hashes >> 32).astype(np.uint32)
        seeds = arrays.mix64(
            np.arange(1, 2 * self.size * self.rows + 1, dtype=np.uint64)
        ).reshape(-1, self.rows)
        keys = np.zeros((len(offsets) - 1, 2 * self.size), np.uint64)
        for key_index, key_seeds in enumerate(seeds.tolist()):
            key = np.full(len(non_empty), key_seeds[0], np.uint64)
            for seed in key_seeds:
                permuted = (values ^ np.uint32(seed >> 32)) * np.uint32(
                    seed & 0xFFFFFFFF | 1
                )
                key = arrays.mix64(key + np.minimum.reduceat(permuted, set_starts))
            keys[non_empty, key_index] = key << 1 | key_index % 2
        return keys.view(np.int64)
