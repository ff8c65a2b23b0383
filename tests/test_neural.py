"""End-to-end inference tests for a BERT-style classifier, using a synthetic model and synthetic sentences."""

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from folkscope.operators.neural import OnnxClassifier, loaded_model
from tests.frames import make_df, collect_sorted_rows
from tests.tiny_model import Transformer, build_subword_tokenizer

VOCAB = [
    "[UNK]",
    "[PAD]",
    "[CLS]",
    "[SEP]",
    "кино",
    "хорош",
    "плох",
    "##о",
    "##ее",
    "!",
    ",",
]
MODEL = Transformer(len(VOCAB), positions=512)


def save_model_files(folder, masked: bool = True) -> tuple[str, str]:
    (folder / "model.onnx").write_bytes(MODEL.exported(masked))
    (folder / "tokenizer.json").write_text(
        build_subword_tokenizer(VOCAB), encoding="utf-8"
    )
    return str(folder / "model.onnx"), str(folder / "tokenizer.json")


def sentences(spark, texts):
    return make_df(spark, "n int, sentence string", enumerate(texts))


@pytest.mark.parametrize("masked", [True, False])
def test_batched_logits_match_single_sentence_reference(spark, tmp_path, masked):
    rng = random.Random(1)
    words = ["кино", "хорошее", "плохо,", "хорошо!", "иное"]
    texts = [
        None,
        "",
        "хорошее кино, иное!",
        *(" ".join(rng.choices(words, k=n % 9)) for n in range(40)),
    ]
    classifier = OnnxClassifier(
        *save_model_files(tmp_path, masked),
        batch_size=16,
        partitions=1,
        with_pieces=True,
    )
    rows = classifier.logits(sentences(spark, texts), ["n"]).orderBy("n").collect()
    assert rows[0].pieces == ["[CLS]", "[SEP]"]
    assert rows[2].pieces == [
        "[CLS]",
        "хорош",
        "##ее",
        "кино",
        ",",
        "[UNK]",
        "!",
        "[SEP]",
    ]
    for row in rows:
        assert row.logits == pytest.approx(
            MODEL.by_hand([*map(VOCAB.index, row.pieces)]), abs=1e-4
        )


def test_truncation_counts_subwords_and_preserves_special_tokens(spark, tmp_path):
    texts = ["хорошо " * 255, "кино " + "хорошо " * 255, "хорошо " * 5_000]
    classifier = OnnxClassifier(
        *save_model_files(tmp_path), partitions=1, with_pieces=True
    )
    scored_df = classifier.logits(sentences(spark, texts), ["n"]).withColumn(
        "end", F.slice("pieces", -2, 2)
    )
    assert collect_sorted_rows(scored_df, "n", "tokens", "truncated", "end") == [
        (0, 512, False, ["##о", "[SEP]"]),
        (1, 512, True, ["хорош", "[SEP]"]),
        (2, 512, True, ["##о", "[SEP]"]),
    ]


def test_model_is_loaded_once_per_worker(spark, tmp_path):
    @F.arrow_udf("string")
    def get_pid_and_load_count(ids):
        return pa.repeat(f"{os.getpid()} {loaded_model.cache_info().misses}", len(ids))

    def collect_load_counts() -> dict[str, int]:
        rows = (
            spark.range(0, num_tasks, 1, num_tasks)
            .select(get_pid_and_load_count("id"))
            .collect()
        )
        return {pid: int(count) for pid, count in (text.split() for (text,) in rows)}

    num_tasks = 6 * spark.sparkContext.defaultParallelism
    scored_df = OnnxClassifier(
        *save_model_files(tmp_path), max_tokens=77, partitions=num_tasks
    ).logits(sentences(spark, ["кино"] * 20 * num_tasks), ["n"])
    loads_before = collect_load_counts()
    _ = scored_df.collect()
    loads_after = collect_load_counts()
    assert (
        max(
            loads_after[pid] - loads_before[pid]
            for pid in loads_after.keys() & loads_before
        )
        == 1
    )
