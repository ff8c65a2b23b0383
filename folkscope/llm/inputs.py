"""Readers for the corpus tables, and the default tokenizers for corpus jobs."""

import os

from pyspark.sql import DataFrame, SparkSession

from folkscope.operators.sizes import ensure_min_parallelism

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
DEFAULT_PIECE_MODEL = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id, text, lang, source, n_chars``."""
    return ensure_min_parallelism(spark.read.parquet(f"{input_dir}/documents.parquet"))


def read_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``doc_id``, ``quality`` and ``toxic`` (1 or 0) for the labeled documents."""
    return spark.read.parquet(f"{input_dir}/labels.parquet")


def read_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id, embedding``."""
    return ensure_min_parallelism(spark.read.parquet(f"{input_dir}/embeddings.parquet"))


def resolve_tokenizer_path(
    path: str | None = None, default: str = DEFAULT_TOKENIZER
) -> str:
    """Return ``path`` if given, otherwise the ``default`` file under the ``TOKENIZER_DIR`` environment variable."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], default)
