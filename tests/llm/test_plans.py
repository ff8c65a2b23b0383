"""Physical plan checks that ensure the corpus operators scale to large tables."""

import re

import numpy as np
import pytest

from folkscope.llm import inputs
from folkscope.llm.language import LanguageModel, identify_languages
from folkscope.llm.quality import BUCKET_BITS, QualityModel, score_quality
from folkscope.llm.tokens import TokenLookup, count_tokens
from folkscope.llm.vector_scan import scan_all, filter_valid_vectors
from tests.frames import get_physical_plan

SCORERS = {
    "quality": lambda docs: score_quality(
        docs, QualityModel(np.zeros(2**BUCKET_BITS, np.float32))
    ),
    "language": lambda docs: identify_languages(docs, LanguageModel.fit(docs)),
    "tokens": lambda docs: count_tokens(
        docs, TokenLookup.build(docs, inputs.resolve_tokenizer_path())
    ),
}


@pytest.mark.parametrize("name", SCORERS)
def test_scorer_runs_udf_once_without_shuffle_and_prunes_columns(
    spark, small_tables, name
):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    plan = get_physical_plan(SCORERS[name](docs).drop(*docs.columns))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert "ReadSchema: struct<text:string>" in plan


def test_exact_vector_scan_avoids_cross_join(spark, small_tables):
    vectors = filter_valid_vectors(inputs.read_embeddings(spark, small_tables))
    assert not re.search(
        "Cartesian|NestedLoop", get_physical_plan(scan_all(vectors, vectors, 5))
    )
