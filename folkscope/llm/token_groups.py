"""Align two tokenizations of the same texts into groups split at shared token boundaries. Runs on executors."""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from folkscope.llm import arrays
from folkscope.llm.tokenizer_pair import Tokens

# Maximum bits per token id, so that a pair of ids and a text index can be packed into one 64-bit integer.
ID_BITS = 22


def coalesce(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Group overlapping half-open intervals and return each interval's group id, numbered in position order."""
    order = np.lexsort((starts,))
    max_ends = np.maximum.accumulate(ends.take(order))
    group_ids = np.zeros(len(order), np.int64)
    group_ids[order[1:]] = np.cumsum(starts.take(order[1:]) >= max_ends[:-1])
    return group_ids


@dataclass(frozen=True)
class GroupedTokens:
    """One tokenizer's ``tokens`` and their group ids. The tokens of group ``g`` start at ``offsets[g]``."""

    tokens: Tokens
    groups: np.ndarray
    offsets: np.ndarray

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the group id, token id and occurrence count of each distinct token in each group."""
        keys = np.sort(self.groups << ID_BITS | self.tokens.ids)
        run_starts = np.flatnonzero(arrays.mark_run_starts(keys))
        unique_keys = keys.take(run_starts)
        return (
            unique_keys >> ID_BITS,
            unique_keys & (2**ID_BITS - 1),
            np.diff(run_starts, append=len(keys)),
        )


@dataclass(frozen=True)
class TokenGroups:
    """The aligned token groups of a batch of texts. The groups of text ``i`` start at ``offsets[i]``."""

    a: GroupedTokens
    b: GroupedTokens
    offsets: np.ndarray

    @classmethod
    def of(cls, a: Tokens, b: Tokens) -> "TokenGroups":
        """Group tokens by overlapping byte ranges. Texts are concatenated, and no token crosses a text boundary."""
        ends = np.concatenate(
            [a.widths.cumsum(dtype=np.int64), b.widths.cumsum(dtype=np.int64)]
        )
        groups = np.split(
            coalesce(ends - np.concatenate([a.widths, b.widths]), ends), [len(a.ids)]
        )
        sides = [
            GroupedTokens(
                tokens, group_ids, arrays.lengths_to_offsets(np.bincount(group_ids))
            )
            for tokens, group_ids in zip((a, b), groups)
        ]
        return cls(*sides, np.searchsorted(sides[0].offsets, a.offsets))

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each group's packed pairs ``a_id << ID_BITS | b_id``, their link counts, and per-text offsets.

        Repeated ids are aggregated before pairing, because the two tokenizers may stay misaligned throughout
        a long run of a single character.
        """
        (a_groups, a_ids, a_counts), (b_groups, b_ids, b_counts) = (
            self.a.distinct(),
            self.b.distinct(),
        )
        b_group_sizes = np.bincount(b_groups)
        fanouts = b_group_sizes.take(a_groups)
        b_indices = arrays.concat_ranges(
            arrays.lengths_to_offsets(b_group_sizes).take(a_groups), fanouts
        )
        pairs = np.repeat(a_ids << ID_BITS, fanouts) | b_ids.take(b_indices)
        offsets = arrays.lengths_to_offsets(fanouts)[
            np.searchsorted(a_groups, self.offsets)
        ]
        return pairs, np.repeat(a_counts, fanouts) * b_counts.take(b_indices), offsets

    def as_lists(self) -> pa.ListArray:
        """Return each text's groups as structs of ``start`` and ``end`` byte offsets, ``a_ids`` and ``b_ids``."""
        boundaries = arrays.lengths_to_offsets(self.a.tokens.widths)[self.a.offsets]
        text_starts = np.repeat(boundaries[self.offsets[:-1]], np.diff(self.offsets))
        a_ids, b_ids = (
            arrays.to_list_array(side.offsets, side.tokens.ids.astype(np.int32))
            for side in (self.a, self.b)
        )
        groups = arrays.to_struct_array(
            start=boundaries[:-1] - text_starts,
            end=boundaries[1:] - text_starts,
            a_ids=a_ids,
            b_ids=b_ids,
        )
        return arrays.to_list_array(self.offsets, groups)

    def as_strings(self, id_count: int) -> pa.StringArray:
        """Serialize each text's groups as ``a1,a2|b1;a3|b2,b3``. All ids must be below ``id_count``.

        Each token's digits and trailing delimiter are written to an eight-byte cell, then the padding is stripped.
        """
        cells = np.empty(len(self.a.groups) + len(self.b.groups), "<u8")
        for side, other_offsets in (
            (self.a, self.b.offsets),
            (self.b, self.a.offsets[1:]),
        ):
            cell_indices = np.arange(len(side.groups)) + other_offsets.take(side.groups)
            cells[cell_indices] = _decimal_lookup_table(id_count).take(side.tokens.ids)
        boundaries = self.a.offsets + self.b.offsets
        delimiters = cells.view(np.uint8)[7::8]
        delimiters[self.a.offsets[1:] + self.b.offsets[:-1] - 1] = ord("|")
        delimiters[boundaries[1:] - 1] = ord(";")
        cells_by_text = np.split(cells, boundaries[self.offsets[1:-1]])
        return pa.array(
            [
                text_cells.tobytes().translate(None, b"\0")[:-1]
                for text_cells in cells_by_text
            ],
            pa.binary(),
        ).view(pa.string())


@lru_cache(maxsize=1)
def _decimal_lookup_table(id_count: int) -> np.ndarray:
    return np.frombuffer(
        b"".join(
            (b"%d" % token_id).ljust(7, b"\0") + b"," for token_id in range(id_count)
        ),
        "<u8",
    )
