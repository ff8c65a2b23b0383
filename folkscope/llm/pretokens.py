"""Splitting, encoding and caching of pre-tokens, the text spans a byte-level BPE tokenizer encodes independently."""

import json
import re
import string
from collections.abc import Iterable
from itertools import chain, pairwise

import numpy as np
from tokenizers import Tokenizer

from folkscope.llm import arrays
from folkscope.llm.texts import TextBuffer

# No code point above this one is whitespace.
_MAX_WHITESPACE_CODE_POINT = 0x3000
# A word of common Latin, Greek or Cyrillic letters, with an optional leading space, is a single pre-token.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-џ]+")
# Byte-level models map printable bytes to their Latin-1 characters, and all other bytes to U+0100 onwards.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_CODE_POINT = [
    0x100 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


class PreTokenizer:
    """Splits texts only at guaranteed tokenizer boundaries, so encoding the pieces equals encoding the whole text.

    Splits occur where whitespace begins, and where an ASCII letter is followed by an ASCII digit or punctuation.
    A piece may still contain several of the tokenizer's own pre-tokens, which it separates during encoding.
    Added tokens and the ``unbroken`` strings are never split.
    """

    def __init__(self, definition: str, unbroken: Iterable[bytes] = ()):
        added_tokens = [
            token["content"].encode()
            for token in _validate_settings(json.loads(definition))["added_tokens"]
        ]
        whitespace, letters, digits_and_punctuation = (
            list(characters.encode())
            for characters in (
                string.whitespace,
                string.ascii_letters,
                string.digits + string.punctuation,
            )
        )
        can_split = np.zeros((256, 256), bool)
        can_split[np.ix_(np.setdiff1d(np.arange(256), whitespace), whitespace)] = True
        can_split[np.ix_(letters, digits_and_punctuation)] = True
        for pair in {
            pair for token in chain(added_tokens, unbroken) for pair in pairwise(token)
        }:
            can_split[pair] = False
        self._cut_between = can_split.ravel()
        multibyte_spaces = (
            chr(code_point).encode()
            for code_point in range(0x80, _MAX_WHITESPACE_CODE_POINT + 1)
            if chr(code_point).isspace()
        )
        self._may_end_space = np.zeros(2**16, bool)
        self._may_end_space[
            [int.from_bytes(space[-2:], "big") for space in multibyte_spaces]
        ] = True

    def split(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of all pre-tokens, in order."""
        byte_pairs = texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        boundaries = np.flatnonzero(self._cut_between.take(byte_pairs)) + 1
        is_boundary = np.zeros(len(texts.data), bool)
        is_boundary[
            boundaries[~self._may_end_space.take(byte_pairs[boundaries - 2])]
        ] = True
        is_boundary[texts.starts] = is_boundary[texts.ends] = True
        boundaries = np.flatnonzero(is_boundary)
        return np.delete(
            boundaries, np.searchsorted(boundaries, texts.ends)
        ), np.delete(boundaries, np.searchsorted(boundaries, texts.starts))


class Encoder:
    """Tokenizer wrapper that encodes without truncation, padding or adding special tokens."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._words_hide_tokens = any(
            _PLAIN_WORD_PATTERN.fullmatch(f"{token.content}a") for token in added_tokens
        )

    def encode(self, pretokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each pre-token and a flat array of all their token ids."""
        encoded = list(map(self._ids, pretokens))
        return np.fromiter(map(len, encoded), np.int64), np.fromiter(
            chain.from_iterable(encoded), np.uint32
        )

    def _ids(self, pretoken: bytes) -> list[int]:
        """Encode one pre-token. Plain words need no splitting and go straight to the BPE model, which is 3x faster."""
        text = pretoken.decode(errors="replace")
        if _PLAIN_WORD_PATTERN.fullmatch(text) and not self._words_hide_tokens:
            return [
                token.id
                for token in self._merge(
                    pretoken.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                )
            ]
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class TokenCountCache:
    """An open-addressing hash table that maps 64-bit pre-token fingerprints to token counts.

    Allocates two nine-byte slots for each of its ``capacity`` entries. ``with_ids`` also stores the token ids.
    """

    IDS_PER_ENTRY = 6

    def __init__(self, capacity: int, with_ids: bool):
        num_slots = 2 << (max(capacity, 1) - 1).bit_length()
        self._capacity, self.with_ids = capacity, with_ids
        self._keys = np.zeros(num_slots, np.uint64)
        self.counts = np.zeros(num_slots, np.uint8)
        self.starts = np.zeros(num_slots * with_ids, np.int32)
        self.ids = np.zeros(capacity * self.IDS_PER_ENTRY * with_ids, np.uint32)
        self.entries = self._ids_used = 0

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. A missing key gets the empty slot it would be inserted into, whose count is 0."""
        slot_mask = len(self._keys) - 1
        slots = (keys & slot_mask).view(np.int64)
        stored_keys = self._keys.take(slots)
        probing = np.flatnonzero((stored_keys != keys) & (stored_keys != 0))
        while len(probing):
            slots[probing] = (slots[probing] + 1) & slot_mask
            stored_keys = self._keys.take(slots[probing])
            probing = probing[(stored_keys != keys[probing]) & (stored_keys != 0)]
        return slots

    def has_room(
        self, num_entries: int | np.ndarray, num_ids: int | np.ndarray
    ) -> bool | np.ndarray:
        """Return whether ``num_entries`` more entries, with ``num_ids`` token ids in total, would fit."""
        return (self.entries + num_entries <= self._capacity) & (
            self._ids_used + num_ids * self.with_ids <= len(self.ids)
        )

    def add(self, keys: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        """Insert distinct new pre-tokens until the cache is full, skipping any whose token count overflows a byte."""
        pending = np.flatnonzero((counts < 256) & (keys != 0))
        pending = pending[
            self.has_room(np.arange(1, len(pending) + 1), np.cumsum(counts[pending]))
        ]
        offsets = arrays.lengths_to_offsets(counts)
        while len(pending):
            slots, first_indices = np.unique(
                self.find(keys[pending]), return_index=True
            )
            inserted = pending[first_indices]
            pending = np.delete(pending, first_indices)
            self._keys[slots], self.counts[slots] = keys[inserted], counts[inserted]
            self.entries += len(inserted)
            if self.with_ids:
                starts = self._ids_used + arrays.lengths_to_offsets(counts[inserted])
                self.ids[starts[0] : starts[-1]] = ids[
                    arrays.concat_ranges(offsets[inserted], counts[inserted])
                ]
                self.starts[slots], self._ids_used = starts[:-1], starts[-1]

    def clear(self) -> None:
        """Remove all entries."""
        self._keys[:] = self.counts[:] = self.entries = self._ids_used = 0


def decode_vocab_entries(entries: Iterable[str]) -> list[bytes]:
    """Decode byte-level vocabulary entries to raw bytes."""
    code_point_to_byte = {
        code_point: byte for byte, code_point in enumerate(_BYTE_TO_CODE_POINT)
    }
    return [
        entry.translate(code_point_to_byte).encode("latin-1", errors="replace")
        for entry in entries
    ]


def _validate_settings(settings: dict) -> dict:
    pre_tokenizer = settings.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_context_dependent_tokens = any(
        t["lstrip"] or t["rstrip"] or t["single_word"] for t in settings["added_tokens"]
    )
    if (
        not is_byte_level
        or pre_tokenizer.get("add_prefix_space")
        or settings.get("normalizer")
        or has_context_dependent_tokens
    ):
        raise ValueError(
            "Pre-tokens can be looked up one by one only for a byte-level tokenizer without a normalizer, "
            "a prefix space, or added tokens that depend on their surroundings."
        )
    return settings
