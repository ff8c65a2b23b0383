"""Roman numeral extraction and normalization for a text corpus."""

from pyspark.sql import DataFrame, SparkSession

from folkscope.operators import numerals
from folkscope.operators.sizes import ensure_min_parallelism
from folkscope.sources.output import Output
from folkscope.sources.tables import Tables


def _read_chapters(spark: SparkSession, source: str) -> DataFrame:
    return ensure_min_parallelism(Tables(spark, source).read("chapters"))


def rewrite_corpus(corpus_df: DataFrame, output: Output) -> DataFrame:
    """Convert Roman numerals to digits in any ``doc_id, text`` DataFrame and write the result to ``normalized``."""
    return output.write(
        "normalized",
        numerals.normalize(corpus_df).select("doc_id", "text_norm", "replaced"),
    )


def roman_normalize(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Convert the Roman numerals in all chapters to Arabic numerals and write the result to ``normalized``."""
    return rewrite_corpus(_read_chapters(spark, source), Output.at(spark, output))


def roman_normalize_additive(spark: SparkSession, source: str) -> DataFrame:
    """Replace each numeral with the sum of its letter values, and count those that differ from the standard value."""
    return numerals.normalize(_read_chapters(spark, source), "additive").select(
        "doc_id", "text_norm", "differing"
    )


def roman_mentions(spark: SparkSession, source: str) -> DataFrame:
    """Extract every numeral occurrence with its position and value."""
    return numerals.extract_mentions(_read_chapters(spark, source))


def roman_frequency(spark: SparkSession, source: str) -> DataFrame:
    """Count each numeral across the corpus, to help find abbreviations that normalization would treat as numbers."""
    return numerals.compute_numeral_frequency(_read_chapters(spark, source))
