"""Extract and normalize Roman numerals in a corpus of ``doc_id, text`` rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folkscope.functions.numerals import (
    NUMERAL_WORD_PATTERN,
    WORD_PATTERN,
    additive_value,
    is_numeral,
    standard_value,
    sum_subtractive_letters,
)
from folkscope.functions.text import extract_matches

VALUE_FUNCTIONS = {"standard": standard_value, "additive": additive_value}


def normalize(docs: DataFrame, mode: str = "standard") -> DataFrame:
    """Add ``text_norm``, the text with every Roman numeral converted to digits and everything else unchanged.

    ``replaced`` counts the numerals, and ``differing`` counts those on which the two modes disagree. The text is
    split on its numerals and rejoined, so other words are never processed individually. No shuffle is required.
    """
    value_fn = VALUE_FUNCTIONS[mode]

    def append_value(segment: Column, numeral: Column) -> Column:
        return F.concat_ws("", segment, value_fn(numeral).cast("string"))

    normalized_segments = F.zip_with(
        F.split("text", NUMERAL_WORD_PATTERN), "_numerals", append_value
    )
    subtractive_numerals = F.filter(
        "_numerals", lambda numeral: sum_subtractive_letters(numeral) > 0
    )
    return (
        docs.withColumn(
            "_numerals",
            extract_matches(F.coalesce("text", F.lit("")), NUMERAL_WORD_PATTERN),
        )
        .withColumns(
            {
                "text_norm": F.array_join(normalized_segments, ""),
                "replaced": F.size("_numerals").cast("long"),
                "differing": F.size(subtractive_numerals).cast("long"),
            }
        )
        .drop("_numerals")
    )


def extract_mentions(docs: DataFrame, mode: str = "standard") -> DataFrame:
    """Return ``doc_id, pos, numeral, value`` for every numeral, where ``pos`` is its word index in the text."""
    words = docs.select(
        "doc_id",
        F.posexplode(extract_matches(F.col("text"), WORD_PATTERN)).alias(
            "pos", "numeral"
        ),
    )
    return words.filter(is_numeral(F.col("numeral"))).withColumn(
        "value", VALUE_FUNCTIONS[mode](F.col("numeral"))
    )


def compute_numeral_frequency(docs: DataFrame) -> DataFrame:
    """Return ``numeral, value, mentions, docs, first_doc_id``, to help spot abbreviations that look like numerals."""
    return (
        docs.select(
            "doc_id",
            F.explode(extract_matches(F.col("text"), NUMERAL_WORD_PATTERN)).alias(
                "numeral"
            ),
        )
        .groupBy("numeral")
        .agg(
            standard_value(F.col("numeral")).alias("value"),
            F.count("*").alias("mentions"),
            F.count_distinct("doc_id").alias("docs"),
            F.min("doc_id").alias("first_doc_id"),
        )
    )
