"""Suffix arrays and longest previous factors (LPF) for aligned byte strings."""

from collections.abc import Iterator

import numpy as np


def suffix_arrays(
    matrix: np.ndarray, depth: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Sort the suffixes starting in each column of a byte matrix, considering those at least ``depth`` bytes long.

    Yields, from right to left: the column index, the row indices in suffix order, and each suffix's longest common
    prefix (LCP) length with its predecessor. Only the shortest suffixes are compared directly. Each later order is
    induced from the previous one by a stable sort on one byte, and its LCP array by range minima (Durbin, 2014).
    """
    last_column = matrix.shape[1] - depth
    shortest_suffixes = np.ascontiguousarray(matrix[:, last_column:])
    order = np.argsort(shortest_suffixes.view(f"S{depth}").ravel(), kind="stable")
    mismatches = np.diff(shortest_suffixes[order], axis=0) != 0
    lcp = np.zeros(len(matrix) + 1, np.int32)
    lcp[1:-1] = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth)
    yield last_column, order, lcp[:-1].copy()

    columns = np.ascontiguousarray(matrix[:, :last_column].T)
    for column in reversed(range(last_column)):
        first_bytes = columns[column].take(order)
        permutation = np.argsort(first_bytes, kind="stable")
        first_bytes = first_bytes.take(permutation)
        order = order.take(permutation)
        lcp[1:-1] = (np.minimum.reduceat(lcp, permutation + 1)[:-1] + 1) * (
            first_bytes[1:] == first_bytes[:-1]
        )
        yield column, order, lcp[:-1].copy()


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each suffix, the length of its longest prefix that also occurs earlier, and that match's index.

    ``positions`` is a suffix array and ``lcp`` its LCP array, starting with 0. The best earlier match is the
    nearest suffix with a smaller position on either side in the array (Crochemore and Ilie, 2008).
    The index is meaningless where the length is 0.
    """
    left_lcp, left_indices = _nearest_smaller(positions, lcp)
    right_lcp, right_indices = _nearest_smaller(positions[::-1], np.roll(lcp, -1)[::-1])
    right_lcp = right_lcp[::-1]
    right_indices = len(positions) - 1 - right_indices[::-1]
    return np.maximum(left_lcp, right_lcp), np.where(
        left_lcp >= right_lcp, left_indices, right_indices
    )


def _nearest_smaller(
    positions: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the LCP length with the previous smaller position, and its index, using pointer jumping."""
    min_lcp = lcp.copy()
    nearest = np.arange(-1, len(positions) - 1)
    active = np.flatnonzero((min_lcp > 0) & (np.roll(positions, 1) > positions))
    while len(active):
        skipped = nearest[active]
        min_lcp[active], nearest[active] = (
            np.minimum(min_lcp[active], min_lcp[skipped]),
            nearest[skipped],
        )
        active = active[
            (min_lcp[active] > 0) & (positions[nearest[active]] > positions[active])
        ]
    return min_lcp, nearest
