"""Helpers for building small synthetic corpora for the corpus operator tests."""

import random
import re

import pyarrow as pa

ROWS = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "nul\0inside",
    "no break space",
    "😀 é ß İ",
    "a\x0bb\x0cc\x1cd",
]


def make_corpus_df(spark, rows, schema=ROWS, partitions=3):
    table = pa.table(
        [
            pa.array([row[i] for row in rows], field.type)
            for i, field in enumerate(schema)
        ],
        schema=schema,
    )
    return spark.createDataFrame(table).repartition(partitions)


def make_docs_from_texts(spark, texts, partitions=3):
    return make_corpus_df(spark, list(enumerate(texts)), partitions=partitions)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghiklmnoprstuéß"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 9))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = generate_text(rng, rng.randint(0, 2)).split()
    return " ".join(words)


def sort_rows(rows):
    """Return the rows as tuples in a deterministic, null-safe order for comparison."""
    return sorted(map(tuple, rows), key=repr)
