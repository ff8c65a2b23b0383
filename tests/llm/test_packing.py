from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from folkscope.llm import inputs, packing, queries
from folkscope.llm.packing import (
    BestFitPacker,
    Piece,
    assemble_sequences,
    pack_documents,
)
from folkscope.llm.tokens import TokenLookup
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    sort_rows,
    make_docs_from_texts,
    generate_text,
)


def make_pieces(*lengths):
    return [
        Piece(row_id, row_id, length, 0, bytes(4 * length))
        for row_id, length in enumerate(lengths)
    ]


def get_piece_lengths(windows):
    return [[piece.length for piece in window.pieces] for window in windows]


def group_contiguous_rows(rows, group_col, offset_col):
    """Group rows in offset order, asserting that each group starts at 0 and has no gaps or overlaps."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[offset_col]):
        assert row.length > 0 and row[offset_col] == sum(
            previous.length for previous in groups[row[group_col]]
        )
        groups[row[group_col]].append(row)
    return groups


def test_places_pieces_by_best_fit_and_closes_fullest_window_when_none_fits():
    open_windows = []
    closed_windows = BestFitPacker(10, open_windows=2, max_padding=10).place(
        make_pieces(5, 7, 2, 10, 6, 5), open_windows
    )
    assert (get_piece_lengths(closed_windows), get_piece_lengths(open_windows)) == (
        [[10], [7, 2], [5, 5]],
        [[6]],
    )


def test_splits_piece_to_fill_window_exceeding_max_padding():
    packer = BestFitPacker(10, open_windows=1, max_padding=1)
    assert get_piece_lengths(packer.place(make_pieces(6, 6, 7, 6), [])) == [
        [6, 4],
        [2, 7],
    ]
    assert get_piece_lengths(packer.merge(make_pieces(6, 6, 6, 3))) == [
        [6, 3],
        [6, 4],
        [2],
    ]


def test_edge_cases_round_trip_through_packed_sequences(
    spark, rng, tokenizer, monkeypatch
):
    monkeypatch.setattr(packing, "MERGE_FAN_IN", 2)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        *(generate_text(rng, rng.randint(1, 30)) for _ in range(200)),
    ]
    input_rows = [*enumerate(texts), (None, "no id"), (3, "x"), (3, "same id")]
    docs = make_corpus_df(spark, input_rows, partitions=5).withColumns(
        {"start": F.lit("mine"), "row_id": F.lit(1)}
    )
    pieces_df = pack_documents(
        docs,
        TokenLookup.build(docs, inputs.resolve_tokenizer_path(), with_ids=True),
        BestFitPacker(64, 4, 2),
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4")
        for row in assemble_sequences(pieces_df).collect()
    }
    rows = pieces_df.collect()
    assert (
        group_contiguous_rows(rows, "sequence_id", "offset").keys() == sequences.keys()
    )
    assert (
        max(map(len, sequences.values())) == 64
        and sum(len(ids) < 62 for ids in sequences.values()) <= 3
    )
    restored = [
        (
            doc_pieces[0].doc_id,
            [
                int(i)
                for p in doc_pieces
                for i in sequences[p.sequence_id][p.offset : p.offset + p.length]
            ],
        )
        for doc_pieces in group_contiguous_rows(rows, "row_id", "start").values()
    ]
    assert sort_rows(restored) == sort_rows(
        (doc_id, [*tokenizer.encode(text or "").ids, 0]) for doc_id, text in input_rows
    )


def test_handles_empty_input_and_rejects_zero_capacity(spark):
    empty_df = make_docs_from_texts(spark, [])
    assert (
        pack_documents(
            empty_df,
            TokenLookup.build(empty_df, inputs.resolve_tokenizer_path(), with_ids=True),
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        BestFitPacker(capacity=0)


def test_packs_sample_data_with_little_padding(
    spark, medium_tables, sample_texts, tokenizer
):
    rows = queries.packed_pieces(spark, medium_tables).collect()
    pieces_by_doc = group_contiguous_rows(rows, "doc_id", "start")
    for doc_id, text in sample_texts.items():
        ids = np.array([*tokenizer.encode(text).ids, 0], "<u4")
        assert (
            {len(ids)}
            == {sum(piece.length for piece in pieces_by_doc[doc_id])}
            == {p.doc_tokens for p in pieces_by_doc[doc_id]}
        )
        assert all(
            p.ids_crc32 == crc32(ids[p.start : p.start + p.length].tobytes())
            for p in pieces_by_doc[doc_id]
        )
    sequence_lengths = [
        sum(piece.length for piece in pieces)
        for pieces in group_contiguous_rows(rows, "sequence_id", "offset").values()
    ]
    assert max(sequence_lengths) == 1024 and np.mean(sequence_lengths) > 0.99 * 1024
