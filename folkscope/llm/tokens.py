"""Count tokens without shuffling the texts, caching pre-tokens to avoid re-encoding them."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folkscope.llm import arrays
from folkscope.llm.frames import add_computed_columns, map_batches, slice_text_batches
from folkscope.llm.pretokens import Encoder, PreTokenizer, TokenCountCache
from folkscope.llm.texts import TextBuffer

WORKER_CACHE_ENTRIES = 2**20
SAMPLE_TASKS = 4
MAX_FREQUENT_BYTES = 64


@dataclass(frozen=True)
class TokenLookup:
    """A tokenizer with a two-tier pre-token cache.

    The first tier is the broadcast ``frequent`` table. The second is a cache that each Python worker populates and
    reuses across tasks. Only pre-tokens that miss both are encoded. Caching affects performance, never results.
    """

    definition: str
    splitter: PreTokenizer
    frequent: TokenCountCache

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        tokenizer_file: str,
        *,
        with_ids: bool = False,
        table_entries: int = 2**16,
        sample_docs: int = 4_000,
        text: str = "text",
    ) -> "TokenLookup":
        """Load a ``tokenizers`` JSON file, which only needs to exist on the driver, and populate the first tier.

        The tier holds the ``table_entries`` most frequent pre-tokens from a sample of about ``sample_docs``
        documents. A few tasks count and encode them and return the results directly to the driver, so pre-tokens
        are never shuffled. :meth:`encode` requires ``with_ids``.
        """
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        splitter = PreTokenizer(definition)
        sample = docs.select(F.col(text).alias("text")).sample(
            min(1.0, sample_docs / max(docs.count(), 1)), seed=0
        )
        count_task = partial(
            _count_frequent_pieces,
            definition=definition,
            splitter=splitter,
            limit=table_entries,
        )
        candidates = map_batches(
            sample.repartition(SAMPLE_TASKS),
            count_task,
            "key long, n long, ids array<int>",
        ).toArrow()
        keys, first_indices, inverse = np.unique(
            candidates["key"].to_numpy(), return_index=True, return_inverse=True
        )
        top_indices = np.argsort(
            -np.bincount(inverse, candidates["n"].to_numpy()), kind="stable"
        )[:table_entries]
        ids = candidates["ids"].combine_chunks().take(first_indices[top_indices])
        table = TokenCountCache(table_entries, with_ids)
        table.add(
            keys[top_indices].view(np.uint64),
            ids.value_lengths().to_numpy(),
            ids.flatten().to_numpy(),
        )
        return cls(definition, splitter, table)

    def count(self, texts: TextBuffer) -> np.ndarray:
        """Return the token count of each text."""
        starts, ends = self.splitter.split(texts)
        counts, _ = self._resolve(texts, starts, ends)
        return arrays.segment_sums(counts, np.searchsorted(starts, texts.offsets))

    def encode(self, texts: TextBuffer) -> list[np.ndarray]:
        """Return the token ids of each text."""
        if not self.frequent.with_ids:
            raise ValueError("This lookup was built without ids, so it can only count.")
        starts, ends = self.splitter.split(texts)
        counts, sources = self._resolve(texts, starts, ends)
        offsets = arrays.lengths_to_offsets(counts)
        ids = np.empty(offsets[-1], "<u4")
        for indices, id_buffer, id_starts in sources:
            ids[arrays.concat_ranges(offsets[indices], counts[indices])] = (
                id_buffer.take(arrays.concat_ranges(id_starts, counts[indices]))
            )
        return np.split(ids, offsets[np.searchsorted(starts, texts.starts[1:])])

    def _resolve(
        self, texts: TextBuffer, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, list[tuple]]:
        """Return each pre-token's token count and, per source, ``(pre-token indices, id buffer, start offsets)``."""
        keys = texts.fingerprints(starts, ends)
        counts = np.zeros(len(keys), np.int64)
        missing = np.arange(len(keys))
        sources = []
        cache = _worker_cache(self.definition, self.frequent.with_ids)
        for table in (self.frequent, cache):
            slots = table.find(keys[missing])
            counts[missing] = cached_counts = table.counts.take(slots)
            if table.with_ids:
                sources.append(
                    (
                        missing[cached_counts > 0],
                        table.ids,
                        table.starts.take(slots[cached_counts > 0]),
                    )
                )
            missing = missing[cached_counts == 0]

        new_keys, first_indices, inverse = np.unique(
            keys[missing], return_index=True, return_inverse=True
        )
        new_indices = missing[first_indices]
        new_counts, new_ids = _get_encoder(self.definition).encode(
            texts.cut(starts[new_indices], ends[new_indices])
        )
        counts[missing] = new_counts[inverse]
        sources.append(
            (missing, new_ids, arrays.lengths_to_offsets(new_counts)[inverse])
        )
        # Clear a full cache but leave refilling to later calls, because the caller still needs to read its ids.
        if cache.has_room(len(new_keys), len(new_ids)):
            cache.add(new_keys, new_counts, new_ids)
        else:
            cache.clear()
        return counts, sources


def count_tokens(
    docs: DataFrame, lookup: TokenLookup, *, text: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each full text, without a shuffle.

    Counts match the tokenizer's output, excluding BOS and EOS tokens. A special token string within a text counts
    as one token. Null and empty texts get 0 in both columns, and rows are not deduplicated.
    """
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(lookup)

    def count_batch(column: pa.Array) -> pa.StructArray:
        texts = TextBuffer(column)
        return arrays.to_struct_array(
            n_bytes=texts.ends - texts.starts,
            n_tokens=broadcast_lookup.value.count(texts),
        )

    return add_computed_columns(
        docs, count_batch, "n_bytes long, n_tokens long", F.col(text)
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    return Encoder(definition)


@lru_cache(maxsize=1)
def _worker_cache(definition: str, with_ids: bool) -> TokenCountCache:
    """Return the per-process cache for the given tokenizer ``definition``."""
    return TokenCountCache(WORKER_CACHE_ENTRIES, with_ids)


def _count_frequent_pieces(
    batches: Iterator[pa.RecordBatch],
    definition: str,
    splitter: PreTokenizer,
    limit: int,
) -> Iterator[pa.RecordBatch]:
    frequencies = Counter()
    for batch in slice_text_batches(batches):
        texts = TextBuffer(batch["text"])
        starts, ends = splitter.split(texts)
        is_short = ends - starts <= MAX_FREQUENT_BYTES
        frequencies.update(texts.cut(starts[is_short], ends[is_short]))
        if len(frequencies) > 8 * limit:
            frequencies = Counter(dict(frequencies.most_common(limit)))
    top = dict(frequencies.most_common(limit))
    pieces, (counts, ids) = TextBuffer(pa.array(list(top), pa.binary())), _get_encoder(
        definition
    ).encode(list(top))
    yield pa.record_batch(
        {
            "key": pieces.fingerprints(pieces.starts, pieces.ends).view(np.int64),
            "n": np.fromiter(top.values(), np.int64),
            "ids": arrays.to_list_array(
                arrays.lengths_to_offsets(counts), ids.view(np.int32)
            ),
        }
    )
