"""Encode the same bytes with two tokenizers. Requires ``tokenizers`` and ``sentencepiece``."""

import json
from dataclasses import dataclass
from functools import lru_cache
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from folkscope.llm import arrays
from folkscope.llm.pretokens import (
    Encoder,
    PreTokenizer,
    TokenCountCache,
    decode_vocab_entries,
)
from folkscope.llm.texts import TextBuffer

WORKER_CACHE_ENTRIES = 2**21
# SentencePiece's whitespace marker.
PIECE_SPACE = "▁"

# Each cache entry holds a pre-token's ids from both tokenizers. This bit is set on the second tokenizer's ids.
_SECOND_TOKENIZER_OFFSET = 2**31
# Replaces the first id of a pre-token that does not round-trip through one or both tokenizers.
_MISMATCH_SENTINEL = 2**31 - 1


@dataclass(frozen=True)
class Tokens:
    """Concatenated token ids for a batch of texts, with ``widths`` in bytes. Text ``i`` starts at ``offsets[i]``."""

    ids: np.ndarray
    widths: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class TokenizerPair:
    """A byte-level BPE tokenizer (A) and a SentencePiece model (B) that adds a leading space but does not normalise.

    Both encode the text with a leading space. Special token strings within a text are treated as ordinary text.
    """

    a_definition: str
    b_model: bytes

    @classmethod
    def load(cls, byte_level_file: str, piece_model_file: str) -> "TokenizerPair":
        """Load a ``tokenizers`` JSON file and a SentencePiece model. The files only need to exist on the driver."""
        config = json.loads(Path(byte_level_file).read_text(encoding="utf-8")) | {
            "added_tokens": []
        }
        return cls(json.dumps(config), Path(piece_model_file).read_bytes())

    @property
    def sizes(self) -> tuple[int, int]:
        """The vocabulary sizes of A and B."""
        return len(_loaded(self).spellings[0]), len(_loaded(self).spellings[1])

    def encode(self, texts: pa.Array) -> tuple[Tokens, Tokens]:
        """Encode with A and B. A text yields no tokens if it is null, empty or fails to round-trip through either."""
        prefixed = [
            text and b" " + text for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return _loaded(self).encode(TextBuffer(pa.array(prefixed, pa.large_binary())))


class _LoadedPair:
    """Splits texts at boundaries that no token of either vocabulary spans, and encodes each distinct pre-token once."""

    def __init__(self, pair: TokenizerPair):
        self._a = Encoder(pair.a_definition)
        self._b = SentencePieceProcessor(model_proto=pair.b_model)
        id_to_token = {
            token_id: token
            for token, token_id in json.loads(pair.a_definition)["model"][
                "vocab"
            ].items()
        }
        a_bytes = decode_vocab_entries(
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        )
        b_bytes = list(map(self._piece_bytes, range(self._b.get_piece_size())))
        self.spellings = [pa.array(vocab, pa.binary()) for vocab in (a_bytes, b_bytes)]
        self._widths = [pc.binary_length(vocab).to_numpy() for vocab in self.spellings]
        self._splitter = PreTokenizer(pair.a_definition, unbroken=b_bytes)
        self._cache = TokenCountCache(WORKER_CACHE_ENTRIES, with_ids=True)
        # B prepends a space to every input, so isolate each pre-token from it with a character that never merges.
        mergeable_chars = set(
            b"".join(piece for piece in b_bytes if len(piece) > 1).decode(
                errors="ignore"
            )
        )
        self._fence = next(
            character
            for character in map(chr, count(1))
            if character not in mergeable_chars
        )
        self._fence_tokens = len(self._b.encode(self._fence))
        if self._b.normalize("a  ﬁ ") != " a  ﬁ ".replace(" ", PIECE_SPACE):
            raise ValueError(
                "The SentencePiece model must add a leading space and leave the text as it is."
            )

    def encode(self, texts: TextBuffer) -> tuple[Tokens, Tokens]:
        starts, ends = self._splitter.split(texts)
        offsets, combined_ids = self._look_up(texts, starts, ends)
        offsets = offsets[np.searchsorted(starts, texts.offsets)]
        is_valid = np.repeat(
            arrays.segment_sums(combined_ids == _MISMATCH_SENTINEL, offsets) == 0,
            np.diff(offsets),
        )

        def select_tokens(mask: np.ndarray, widths: np.ndarray) -> Tokens:
            indices = np.flatnonzero(mask & is_valid)
            ids = (combined_ids.take(indices) & (_SECOND_TOKENIZER_OFFSET - 1)).astype(
                np.int64
            )
            return Tokens(ids, widths.take(ids), np.searchsorted(indices, offsets))

        return select_tokens(
            combined_ids < _SECOND_TOKENIZER_OFFSET, self._widths[0]
        ), select_tokens(combined_ids >= _SECOND_TOKENIZER_OFFSET, self._widths[1])

    def _look_up(
        self, texts: TextBuffer, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and concatenated ids of the pre-tokens, encoding and caching any cache misses."""
        keys = texts.fingerprints(starts, ends)
        cache = self._cache
        slots = cache.find(keys)
        counts = cache.counts.take(slots).astype(np.int64)
        missing = np.flatnonzero(counts == 0)
        new_keys, first_indices, inverse = np.unique(
            keys[missing], return_index=True, return_inverse=True
        )
        new_counts, new_ids = self._encode_pieces(
            texts.cut(starts[missing[first_indices]], ends[missing[first_indices]])
        )
        counts[missing] = new_counts[inverse]

        offsets = arrays.lengths_to_offsets(counts)
        ids = cache.ids.take(
            arrays.concat_ranges(cache.starts.take(slots), counts), mode="clip"
        )
        missing_ids = new_ids.take(
            arrays.concat_ranges(
                arrays.lengths_to_offsets(new_counts)[inverse], counts[missing]
            )
        )
        ids[arrays.concat_ranges(offsets[missing], counts[missing])] = missing_ids
        if not cache.has_room(len(new_keys), len(new_ids)):
            cache.clear()
        cache.add(new_keys, new_counts, new_ids)
        return offsets, ids

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode pre-tokens with both tokenizers, returning the id count of each and the concatenated ids to cache."""
        a_counts, a_ids = self._a.encode(pieces)
        prefixed_ids = self._b.encode(
            [self._fence + piece.decode(errors="replace") for piece in pieces],
            num_threads=1,
        )
        b_id_lists = pc.list_slice(
            pa.array(prefixed_ids, pa.list_(pa.uint32())), self._fence_tokens
        )
        b_counts = b_id_lists.value_lengths().to_numpy()
        b_ids = b_id_lists.flatten().to_numpy()
        starts = arrays.lengths_to_offsets(a_counts + b_counts)[:-1]
        combined_ids = np.empty(len(a_ids) + len(b_ids), np.uint32)
        combined_ids[arrays.concat_ranges(starts, a_counts)] = a_ids
        combined_ids[arrays.concat_ranges(starts + a_counts, b_counts)] = (
            b_ids | _SECOND_TOKENIZER_OFFSET
        )

        for counts, ids, vocab in zip(
            (a_counts, b_counts), (a_ids, b_ids), self.spellings
        ):
            decoded = pc.binary_join(
                arrays.to_list_array(
                    arrays.lengths_to_offsets(counts), vocab.take(ids)
                ),
                b"",
            )
            combined_ids[
                starts[np.asarray(pc.not_equal(decoded, pa.array(pieces, pa.binary())))]
            ] = _MISMATCH_SENTINEL
        return a_counts + b_counts, combined_ids

    def _piece_bytes(self, number: int) -> bytes:
        piece = self._b.id_to_piece(number)
        if self._b.is_byte(number):
            return bytes.fromhex(piece[len("<0x") : -len(">")])
        is_text = not self._b.is_control(number) and not self._b.is_unknown(number)
        return piece.replace(PIECE_SPACE, " ").encode() if is_text else b""


@lru_cache(maxsize=1)
def _loaded(pair: TokenizerPair) -> _LoadedPair:
    """Return the per-process instance of the tokenizers and their pre-token cache."""
    return _LoadedPair(pair)
