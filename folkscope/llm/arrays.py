"""Index arithmetic and hashing for the NumPy code that runs inside tasks."""

import numpy as np
import pyarrow as pa

# Odd 64-bit multipliers with well-spread bits: the golden ratio and the two of the SplitMix64 finaliser.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, so that every bit depends on all the others."""
    values = values ^ (values >> 30)
    values *= MULTIPLIERS[1]
    values ^= values >> 27
    values *= MULTIPLIERS[2]
    values ^= values >> 31
    return values


class RollingHash:
    """Polynomial hashes of any stretch of a sequence of well-mixed symbols, each in constant time.

    Equal stretches hash alike wherever they lie. Each ``variant`` is a different hash function.
    """

    def __init__(self, symbols: np.ndarray, variant: int = 0):
        base = MULTIPLIERS[variant]
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(
            symbols * np.full(len(symbols), base, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._shifts = np.full(len(symbols), pow(base, -1, 2**64), np.uint64).cumprod()

    def at(self, starts: np.ndarray, width: int | np.ndarray) -> np.ndarray:
        """The hashes of the stretches of ``width`` symbols that begin at ``starts``."""
        return (self._sums[starts + width] - self._sums[starts]) * self._shifts[starts]

    def everywhere(self, width: int) -> np.ndarray:
        """The hashes of all stretches of ``width`` symbols, in order."""
        sums = self._sums[width:] - self._sums[:-width]
        return sums * self._shifts[: len(sums)]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive segments of these lengths begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive segments of these lengths, the number of its segment."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` of each pair, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """The sum of ``values`` between each offset and the next; 0 where there are none."""
    sums = np.zeros(len(offsets) - 1, dtype)
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values[: offsets[-1]], offsets[filled], dtype=dtype)
    return sums


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first or differs from the one before it."""
    heads = np.ones(len(columns[0]), bool)
    heads[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return heads


def mark_duplicate_rows(heads: np.ndarray) -> np.ndarray:
    """Given :func:`run_heads`, whether each row equals one of its neighbours."""
    return ~(heads & np.roll(heads, -1))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal stretches that half-open spans cover, in order. Spans that touch are joined."""
    starts, ends = np.sort(starts), np.sort(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    return starts[opens], ends[np.roll(opens, -1)]


def within_spans(
    points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Whether each point lies in one of some merged spans."""
    return np.searchsorted(starts, points, "right") > np.searchsorted(
        ends, points, "right"
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """The Arrow lists that ``offsets`` cut out of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """One Arrow list for each row."""
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Arrow structs with these fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
