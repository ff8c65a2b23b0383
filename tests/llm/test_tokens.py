import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from folkscope.llm import inputs, queries, tokens
from folkscope.llm.pretokens import Encoder, PreTokenizer, TokenCountCache
from folkscope.llm.texts import TextBuffer
from folkscope.llm.tokens import TokenLookup, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_docs_from_texts,
    generate_text,
)

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　'.,|<1é漢😀\0",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    "word",
    "The",
    "<|endoftext|>",
]


def test_two_tier_lookup_matches_tokenizer_when_cache_overflows(
    spark, rng, tokenizer, monkeypatch
):
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 30))) for _ in range(3_000)
    ]
    lookup = TokenLookup.build(
        make_docs_from_texts(spark, texts),
        inputs.resolve_tokenizer_path(),
        with_ids=True,
        table_entries=32,
    )
    cache = TokenCountCache(256, with_ids=True)
    monkeypatch.setattr(tokens, "_worker_cache", lambda *_: cache)
    assert lookup.frequent.entries == 32
    for start in range(0, len(texts), 10):
        batch = texts[start : start + 10]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [
            ids.tolist() for ids in lookup.encode(TextBuffer(pa.array(batch)))
        ] == expected


def test_encoder_fast_path_matches_tokenizer(tokenizer):
    words = [
        f"{space}a{chr(code_point)}b"
        for code_point in range(0x500)
        for space in ("", " ")
    ]
    counts, ids = Encoder(tokenizer.to_str()).encode([word.encode() for word in words])
    assert [
        word_ids.tolist() for word_ids in np.split(ids, np.cumsum(counts)[:-1])
    ] == [tokenizer.encode(w).ids for w in words]


def test_cache_resolves_hash_collisions():
    cache = TokenCountCache(4, with_ids=False)
    keys = np.array([7, 15, 23, 31, 39], np.uint64)
    cache.add(keys, np.array([1, 2, 3, 4, 5]), np.zeros(15, np.uint32))
    assert cache.counts[cache.find(keys)].tolist() == [1, 2, 3, 4, 0]


def test_rejects_tokenizer_with_normalizer():
    config = json.loads(
        Path(inputs.resolve_tokenizer_path()).read_text(encoding="utf-8")
    )
    with pytest.raises(ValueError, match="byte-level"):
        PreTokenizer(json.dumps(config | {"normalizer": {"type": "NFC"}}))


def test_handles_edge_case_rows_and_column_name_collisions(spark, rng, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        "x",
        generate_text(rng, 120_000),
        "q" * 30_000,
        " " * 5_000,
    ]
    docs = make_corpus_df(spark, [(None, text) for text in texts]).withColumns(
        {"n_tokens": F.lit("old"), "n": F.lit("mine")}
    )
    rows = count_tokens(
        docs, TokenLookup.build(docs, inputs.resolve_tokenizer_path())
    ).collect()
    assert len(rows) == len(texts) and {row.n for row in rows} == {"mine"}
    for row in rows:
        assert (row.n_bytes, row.n_tokens) == (
            len((row.text or "").encode()),
            len(tokenizer.encode(row.text or "")),
        )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_docs_from_texts(spark, [])
    assert (
        count_tokens(
            empty_df, TokenLookup.build(empty_df, inputs.resolve_tokenizer_path())
        ).collect()
        == []
    )


def test_sample_token_counts_match_tokenizer(
    spark, medium_tables, sample_texts, tokenizer
):
    counts = {
        doc_id: len(tokenizer.encode(text)) for doc_id, text in sample_texts.items()
    }
    expected = [
        (doc_id, len(sample_texts[doc_id].encode()), n, n > 1024)
        for doc_id, n in sorted(counts.items())
    ]
    assert (
        sorted(map(tuple, queries.token_counts(spark, medium_tables).collect()))
        == expected
    )
