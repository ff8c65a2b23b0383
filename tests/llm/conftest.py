import random

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from folkscope.llm import inputs


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture(scope="session")
def sample_texts(medium_tables):
    table = pq.read_table(f"{medium_tables}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(inputs.resolve_tokenizer_path())


@pytest.fixture
def tiny_batches(configure):
    """Reduce the Arrow batch size so that rows with the same key span batch boundaries."""
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
