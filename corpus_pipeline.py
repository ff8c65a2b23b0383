"""Pipeline from raw documents to packed training sequences: ``spark-submit corpus_pipeline.py SOURCE OUTPUT``.

Each stage takes the previous stage's output and the input table directory. Only ``doc_id`` and ``text`` are required.
All stages except the last preserve the input columns, even those whose names collide with an operator's output
columns. Texts are never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folkscope.llm import inputs
from folkscope.llm.minhash import near_duplicate_groups
from folkscope.llm.mixing import mix_sources, compute_sampling_rates
from folkscope.llm.packing import pack_documents
from folkscope.llm.pii import PiiModel, find_personal_data
from folkscope.llm.pii_examples import generate_labeled_examples
from folkscope.llm.quality import QualityModel, score_quality
from folkscope.llm.tokens import TokenLookup
from folkscope.session import build_session
from folkscope.sources.output import Output
from folkscope.workspace import temporary_stages


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules or a classifier trained on the ``labels`` table in ``sf_dir``.

    Null and empty texts are dropped. Duplicate rows get the same result, null ids are scored normally, and ties
    are kept.
    """
    model = QualityModel.fit(docs, inputs.read_labels(spark, sf_dir))
    return _restore_column_names(
        score_quality(_mask_column_names(docs), model).filter("kept"), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents connected by a similarity of at least 0.8, keeping the smallest id in each group.

    Null ids sort last, and duplicate rows collapse to one. Texts that are null or contain no words are all kept.
    """
    return _restore_column_names(
        near_duplicate_groups(_mask_column_names(docs), threshold=0.8).filter("kept"),
        docs,
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``, if present, for the redacted texts.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    pii_df = find_personal_data(
        _mask_column_names(docs), PiiModel.fit(generate_labeled_examples(spark))
    )
    updates = {"text": F.col("redacted_text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.when(
            F.size("pii_spans") > 0, F.length("redacted_text")
        ).otherwise(F.col("n_chars"))
    return _restore_column_names(pii_df.withColumns(updates), docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents so that each source's share is proportional to the square root of its size.

    Rows without a ``source`` are treated as a single source. Null and empty texts have size zero, and duplicate rows
    are sampled equally often.
    """
    with_source_df = (
        _mask_column_names(docs)
        if "source" in docs.columns
        else _mask_column_names(docs).withColumn("source", F.lit(""))
    )
    return _restore_column_names(
        mix_sources(
            with_source_df, compute_sampling_rates(with_source_df, temperature=2.0)
        ),
        docs,
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into 1,024-token sequences. Return one row per chunk, with its token ids.

    Long texts are split, null or empty texts produce only the end token, and duplicate rows are packed separately.
    """
    return pack_documents(
        docs, TokenLookup.build(docs, inputs.resolve_tokenizer_path(), with_ids=True)
    )


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result as Parquet under its stage name for the next."""
    docs = inputs.read_documents(spark, sf_dir)
    sink = Output.at(spark, output)
    for name, apply_stage in STAGES:
        with temporary_stages(spark):
            docs = sink.write(name, apply_stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "source", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    args = parser.parse_args(argv)
    run(SparkSession.getActiveSession() or build_session(), args.source, args.output)


def _placeholder_column_names(docs: DataFrame) -> list[str]:
    """Return the column names with passthrough columns aliased, so they cannot collide with operator output."""
    used_columns = ("doc_id", "text", "source", "n_chars")
    return [
        name if name in used_columns else f"carried_{index}"
        for index, name in enumerate(docs.columns)
    ]


def _mask_column_names(docs: DataFrame) -> DataFrame:
    return docs.toDF(*_placeholder_column_names(docs))


def _restore_column_names(df: DataFrame, original_df: DataFrame) -> DataFrame:
    return df.select(*_placeholder_column_names(original_df)).toDF(*original_df.columns)


if __name__ == "__main__":
    main()
