"""Packing tokenized documents into training sequences using online, bounded-space best-fit bin packing."""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count, islice
from operator import attrgetter
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from folkscope.llm.frames import map_batches, materialize, slice_text_batches
from folkscope.llm.texts import TextBuffer
from folkscope.llm.tokens import TokenLookup

TOKEN_ID_BYTES = 4
# Number of partitions whose unfinished sequences are merged by one task.
MERGE_FAN_IN = 8

_PIECE_SCHEMA = "row_id long, doc_tokens long, start long, token_ids binary, length long, sequence_id long, offset long"
# Row and sequence ids store a per-partition counter in this many low bits, and the partition id in the high bits.
_PARTITION_SHIFT = 34
_MERGED_FLAG = 1 << (_PARTITION_SHIFT - 1)
_PIECES_PER_BATCH = 1_000
_room = attrgetter("room")


class Piece(NamedTuple):
    """A contiguous slice of one document's tokens, beginning at offset ``start``."""

    doc_id: Any
    row_id: int
    doc_tokens: int
    start: int
    token_ids: bytes

    @property
    def length(self) -> int:
        """The number of tokens."""
        return len(self.token_ids) // TOKEN_ID_BYTES

    def part(self, first: int, stop: int) -> "Piece":
        """Return the slice of this piece from token ``first`` (inclusive) to ``stop`` (exclusive)."""
        return self._replace(
            start=self.start + first,
            token_ids=self.token_ids[first * TOKEN_ID_BYTES : stop * TOKEN_ID_BYTES],
        )


@dataclass
class OpenSequence:
    """A partially filled sequence with ``room`` tokens of remaining capacity."""

    room: int
    pieces: list[Piece] = field(default_factory=list)

    def take(self, piece: Piece) -> Piece | None:
        """Append as much of ``piece`` as fits and return the remainder, if any."""
        remainder = None
        if piece.length > self.room:
            piece, remainder = piece.part(0, self.room), piece.part(
                self.room, piece.length
            )
        self.pieces.append(piece)
        self.room -= piece.length
        return remainder


@dataclass(frozen=True)
class BestFitPacker:
    """Best-fit bin packer that keeps at most ``open_windows`` sequences open.

    Each piece goes to the fullest open sequence that can hold it. If none can and the limit is reached, the fullest
    is closed. If that would leave more than ``max_padding`` tokens unused, the piece is split and its prefix fills
    the gap. With ``max_padding >= capacity``, a document that fits in one sequence is never split.
    """

    capacity: int = 1024
    open_windows: int = 64
    max_padding: int = 32

    def __post_init__(self):
        if self.capacity < 1 or self.open_windows < 1 or self.max_padding < 0:
            raise ValueError(
                "Packing needs a positive capacity and number of windows, and no negative padding."
            )

    def place(
        self, pieces: Iterable[Piece], open_sequences: list[OpenSequence]
    ) -> Iterator[OpenSequence]:
        """Yield sequences as they close. Unfinished ones stay in ``open_sequences``, which is sorted fullest first."""
        for piece in pieces:
            none_fits = (
                len(open_sequences) == self.open_windows
                and open_sequences[-1].room < piece.length
            )
            if none_fits and piece.length < self.capacity:
                fullest = open_sequences.pop(0)
                if fullest.room > self.max_padding:
                    piece = fullest.take(piece)
                yield fullest
            best_index = bisect_left(open_sequences, piece.length, key=_room)
            sequence = (
                open_sequences.pop(best_index)
                if best_index < len(open_sequences)
                else OpenSequence(self.capacity)
            )
            sequence.take(piece)
            if sequence.room:
                insort(open_sequences, sequence, key=_room)
            else:
                yield sequence

    def merge(self, leftovers: list[Piece]) -> Iterator[OpenSequence]:
        """Repack leftover pieces by best-fit decreasing, then fill the fullest sequences from the emptiest ones."""
        open_sequences: list[OpenSequence] = []
        longest_first = sorted(
            leftovers, key=lambda piece: (-piece.length, piece.row_id, piece.start)
        )
        yield from BestFitPacker(self.capacity, len(leftovers) + 1).place(
            longest_first, open_sequences
        )
        while open_sequences:
            fullest = open_sequences.pop(0)
            while open_sequences and fullest.room > self.max_padding:
                emptiest = open_sequences[-1]
                piece = emptiest.pieces.pop()
                emptiest.room += piece.length
                if remainder := fullest.take(piece):
                    emptiest.take(remainder)
                elif not emptiest.pieces:
                    open_sequences.pop()
            yield fullest


def pack_documents(
    docs: DataFrame,
    lookup: TokenLookup,
    rules: BestFitPacker = BestFitPacker(),
    *,
    end_id: int = 0,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize the documents, append ``end_id`` to each, and pack them. Return one row per document piece with:

    * ``doc_id``, the document's total ``doc_tokens``, and ``row_id``, which distinguishes rows with the same id;
    * ``start`` and ``length`` of the piece in the document, and its ``token_ids`` as little-endian 32-bit integers;
    * its ``sequence_id`` and its ``offset`` in that sequence, where pieces are contiguous from 0.

    A long document fills whole sequences, and only its tail is bin-packed. Each partition is packed in input order in
    one streaming pass; only its unfinished sequences are shuffled, to be merged with those of adjacent partitions.
    Sequence ids are unique but not consecutive. ``lookup`` must have been built ``with_ids``.

    Every token belongs to exactly one piece. A null or empty text produces only ``end_id``. Every row is packed,
    even if its id is null or duplicated. Other columns are ignored.
    """
    input_df = docs.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"))
    schema_ddl = (
        f"doc_id {input_df.schema['doc_id'].dataType.simpleString()}, {_PIECE_SCHEMA}"
    )
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(lookup)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_id = TaskContext.get().partitionId() << _PARTITION_SHIFT
        open_sequences = []
        pieces = _pieces(
            batches, broadcast_lookup.value, end_id, rules.capacity, count(base_id)
        )
        yield from _to_record_batches(
            enumerate(rules.place(pieces, open_sequences), base_id), schema
        )
        yield from _to_record_batches(
            ((None, sequence) for sequence in open_sequences), schema
        )

    def merge_leftovers(table: pa.Table) -> pa.Table:
        pieces = [Piece(**row) for row in table.select(Piece._fields).to_pylist()]
        partition_id = min(piece.row_id for piece in pieces) >> _PARTITION_SHIFT
        sequences = enumerate(
            rules.merge(pieces), partition_id << _PARTITION_SHIFT | _MERGED_FLAG
        )
        return pa.Table.from_batches(_to_record_batches(sequences, schema), schema)

    packed = materialize(map_batches(input_df, pack_partition, schema_ddl))
    is_open = F.col("sequence_id").isNull()
    merge_group = F.floor(F.shiftright("row_id", _PARTITION_SHIFT) / MERGE_FAN_IN)
    leftovers = packed.where(is_open).withColumn("neighbourhood", merge_group)
    return packed.where(~is_open).unionByName(
        leftovers.groupBy("neighbourhood").applyInArrow(merge_leftovers, schema_ddl)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Group :func:`pack_documents` output into one row per sequence, with unpadded ``token_ids`` and piece offsets."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.aggregate(
            "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("token_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _pieces(
    batches: Iterator[pa.RecordBatch],
    lookup: TokenLookup,
    end_id: int,
    capacity: int,
    row_ids: Iterator[int],
) -> Iterator[Piece]:
    end_bytes = end_id.to_bytes(TOKEN_ID_BYTES, "little")
    for batch in slice_text_batches(batches):
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), lookup.encode(TextBuffer(batch["text"]))
        ):
            document = Piece(
                doc_id,
                next(row_ids),
                len(token_ids) + 1,
                0,
                token_ids.tobytes() + end_bytes,
            )
            for start in range(0, document.length, capacity):
                yield document.part(start, start + capacity)


def _to_record_batches(
    sequences: Iterable[tuple[int | None, OpenSequence]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for sequence_id, sequence in sequences:
            offset = 0
            for piece in sequence.pieces:
                yield (*piece, piece.length, sequence_id, offset)
                offset += piece.length

    rows = iter_rows()
    while batch_rows := list(islice(rows, _PIECES_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch_rows)), schema=schema)
