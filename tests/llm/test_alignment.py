from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from folkscope.llm import inputs, queries, tokenizer_pair
from folkscope.llm.alignment import align_tokens, count_links, score_alignments
from folkscope.llm.token_groups import ID_BITS, TokenGroups, coalesce
from folkscope.llm.tokenizer_pair import TokenizerPair, Tokens
from tests.frames import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    sort_rows,
    make_docs_from_texts,
    generate_text,
)

SCORE_COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
FRAGMENTS = [
    *" \n\t\r\0\1'.,1aZé漢😀\xa0 ▁",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
    "<s>",
    "</s>",
    "<0x41>",
]


class ReferenceAligner:
    """Reference aligner that runs both tokenizers on the full text and groups tokens at shared end offsets."""

    def __init__(self, a_path: str, b_path: str):
        self.a = Tokenizer.from_file(a_path)
        self.b = SentencePieceProcessor(model_file=b_path)
        self.a.encode_special_tokens = True

    def groups(self, text: str | None) -> list[tuple]:
        a_tokens = self.a.encode(f" {text}", add_special_tokens=False)
        b_ids = self.b.encode(text or "")
        b_bytes = [
            (
                bytes([int(piece[1:-1], 16)])
                if self.b.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )
            for token_id, piece in zip(b_ids, map(self.b.id_to_piece, b_ids))
        ]
        if not text or b"".join(b_bytes) != f" {text}".encode():
            return []
        a_ends = dict(zip(accumulate(map(len, a_tokens.tokens)), a_tokens.ids))
        b_ends = dict(zip(accumulate(map(len, b_bytes)), b_ids))
        return [
            (
                start,
                end,
                *(
                    [
                        ends[offset]
                        for offset in range(start + 1, end + 1)
                        if offset in ends
                    ]
                    for ends in (a_ends, b_ends)
                ),
            )
            for start, end in pairwise([0, *sorted(a_ends.keys() & b_ends.keys())])
        ]

    def scores(self, rows: list[tuple]) -> list[tuple]:
        aligned = [[group[2:] for group in self.groups(text)] for _, text in rows]
        links = [
            [link for group in groups for link in product(*group)] for groups in aligned
        ]
        counts = Counter(link for doc_links in links for link in set(doc_links))
        max_counts = defaultdict(int)
        for (a_id, _), count in counts.items():
            max_counts[a_id] = max(max_counts[a_id], count)
        return [
            (
                doc_id,
                *(sum(len(group[side]) for group in groups) for side in (0, 1)),
                len(groups),
                len(doc_links),
                sum(counts[link] == max_counts[link[0]] for link in doc_links),
                sum(counts[link] for link in doc_links),
                ";".join(
                    "|".join(",".join(map(str, ids)) for ids in group)
                    for group in groups
                ),
            )
            for (doc_id, _), groups, doc_links in zip(rows, aligned, links)
        ]


@pytest.fixture(scope="module")
def files():
    return inputs.resolve_tokenizer_path(), inputs.resolve_tokenizer_path(
        default=inputs.DEFAULT_PIECE_MODEL
    )


@pytest.fixture(scope="module")
def pair(files):
    return TokenizerPair.load(*files)


@pytest.fixture(scope="module")
def whole(files):
    return ReferenceAligner(*files)


def get_alignment_groups(pair: TokenizerPair, texts: list) -> list[list[tuple]]:
    aligned = (
        TokenGroups.of(*pair.encode(pa.array(texts, pa.string())))
        .as_lists()
        .to_pylist()
    )
    return [[tuple(group.values()) for group in groups] for groups in aligned]


def test_adjacent_intervals_are_not_coalesced():
    assert coalesce(
        np.array([9, 0, 1, 3, 5, 8]), np.array([10, 5, 2, 4, 9, 9])
    ).tolist() == [2, 0, 0, 0, 1, 1]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
            "".join
        ),
        max_size=5,
    )
)
def test_cached_tokenization_matches_full_text_tokenization(pair, whole, texts):
    assert get_alignment_groups(pair, texts) == list(map(whole.groups, texts))


def test_cache_overflow_does_not_change_results(pair, whole, rng, monkeypatch):
    monkeypatch.setattr(tokenizer_pair, "WORKER_CACHE_ENTRIES", 64)
    monkeypatch.setattr(
        tokenizer_pair, "_loaded", {pair: tokenizer_pair._LoadedPair(pair)}.get
    )
    for text in (
        generate_text(rng, num_words, "ab")
        for num_words in (10, 10, 300, 20, 20, 20, 20)
    ):
        assert get_alignment_groups(pair, [text]) == [whole.groups(text)]


def test_misaligned_token_boundaries_do_not_cause_pair_explosion():
    offsets = np.array([0, 100_001])
    a = Tokens(np.array([1] + [2] * 100_000), np.array([1] + [2] * 100_000), offsets)
    b = Tokens(np.array([3] * 100_000 + [4]), np.array([2] * 100_000 + [1]), offsets)
    pairs, counts, _ = TokenGroups.of(a, b).links()
    actual = {
        divmod(int(packed_pair), 2**ID_BITS): n for packed_pair, n in zip(pairs, counts)
    }
    assert actual == {(1, 3): 10**5, (1, 4): 1, (2, 3): 10**10, (2, 4): 10**5}


def test_matches_reference_on_sample_data(spark, medium_tables, sample_texts, whole):
    scores = whole.scores(list(sample_texts.items()))
    expected = [(*row, sha256(groups.encode()).hexdigest()) for *row, groups in scores]
    assert sort_rows(
        queries.token_alignment(spark, medium_tables).collect()
    ) == sort_rows(expected)


@pytest.mark.parametrize("broadcast_pairs", [0, 200, 10**6])
def test_edge_case_scores_are_independent_of_broadcast_limit(
    spark, tiny_batches, rng, pair, whole, broadcast_pairs
):
    texts = [
        *EDGE_CASE_TEXTS,
        *FRAGMENTS,
        "lost ▁ sign",
        "=" * 700,
        generate_text(rng, 100_000, "abé"),
    ]
    rows = list(enumerate([*texts, *(generate_text(rng, 30) for _ in range(90))]))
    rows += [rows[-1], (None, "no id")]
    docs_df = make_corpus_df(spark, rows).withColumns(
        {"n_best": F.lit("old"), "a.b": F.lit(1), "pair": F.lit(2)}
    )
    scored_df = score_alignments(
        docs_df, pair, count_links(docs_df, pair), broadcast_pairs=broadcast_pairs
    )
    result_df = scored_df.select("doc_id", *SCORE_COLUMNS, "groups", "`a.b`", "pair")
    assert sort_rows(result_df.collect()) == sort_rows(
        (*row, 1, 2) for row in whole.scores(rows)
    )


def test_text_without_tokens_has_empty_digest(spark, tmp_path):
    make_docs_from_texts(spark, [None, "", "▁"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [(doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in range(3)]
    assert (
        sort_rows(queries.token_alignment(spark, str(tmp_path)).collect()) == expected
    )


def test_align_tokens_does_not_shuffle(spark, small_tables, pair, whole):
    docs_df = spark.read.parquet(f"{small_tables}/documents.parquet").selectExpr(
        "text", "text AS original"
    )
    aligned_df = align_tokens(docs_df, pair)
    assert "Exchange" not in get_physical_plan(aligned_df)
    assert all(
        list(map(tuple, row.groups)) == whole.groups(row.original)
        for row in aligned_df.collect()
    )


def test_handles_empty_input_and_counts_from_another_corpus(spark, pair):
    empty_counts_df = count_links(make_docs_from_texts(spark, []), pair)
    assert (
        empty_counts_df.collect()
        == score_alignments(
            make_docs_from_texts(spark, []), pair, empty_counts_df
        ).collect()
        == []
    )
    row = score_alignments(
        make_docs_from_texts(spark, ["the"]), pair, empty_counts_df
    ).first()
    assert (row.n_links, row.n_best, row.count_sum) == (1, 0, 0)
