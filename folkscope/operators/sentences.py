"""Split texts into sentences, by punctuation alone or using abbreviations learned from the corpus.

A splitter takes rows with a ``text`` column, identified by ``keys``. It replaces the text with one row per
``sentence`` and its 0-based ``sentence_pos``. With ``outer``, a text with no sentences yields one row with both null.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folkscope.functions import text
from folkscope.operators.skew import skew_join
from folkscope.workspace import stage

Splitter = Callable[[DataFrame, Sequence[str], bool], DataFrame]

CLOSING_PUNCTUATION = "\"'»”’)\\]"
SENTENCE_END_PATTERN = f"[.!?…][{CLOSING_PUNCTUATION}]{{0,3}}"
CANDIDATE_BREAK_PATTERN = rf"(?U)(?=\s)(?<={SENTENCE_END_PATTERN})"
# Words may contain internal periods, as some abbreviations do.
WORD_PATTERN = r"(?<![\p{L}\p{N}])\p{L}++(?:\.\p{L}++)*+(?!\p{N})"
# Matches the first word of a text segment, unless it is an initial.
FIRST_WORD_PATTERN = r"(?U)\A[\s\p{P}]*+(?!\p{Lu}\.)(\p{L}+)"

# The modelled probability that an abbreviation ends in a period, and the minimum observed rate to qualify as one.
ABBREVIATION_PERIOD_RATE = 0.99
MIN_PERIOD_SHARE = 0.9
MIN_ABBREVIATION_SCORE = 0.3
# A capitalised word signals a new sentence if its mid-sentence ratio of lowercase to capitalised uses exceeds this.
LOWER_CASE_ODDS = 10


def _explode_sentences(sentences: Column, outer: bool) -> Column:
    return (F.posexplode_outer if outer else F.posexplode)(sentences).alias(
        "sentence_pos", "sentence"
    )


def split_by_punctuation(
    texts: DataFrame, keys: Sequence[str], outer: bool = False
) -> DataFrame:
    """Split at every run of ``.``, ``!`` or ``?``, including within initials and decimals."""
    return texts.select(
        *texts.drop("text").columns,
        _explode_sentences(text.sentences(F.col("text")), outer),
    )


def _is_capitalised(word: Column) -> Column:
    return word.rlike(r"\A\p{Lu}")


def _normalize_abbreviation(word: Column) -> Column:
    """Lowercase the word unless it is a single letter, to keep initials distinct from one-letter words."""
    return F.when(F.length(word) == 1, word).otherwise(F.lower(word))


@dataclass(frozen=True)
class LearnedSplitter:
    """A Punkt-style sentence splitter that handles abbreviations (Kiss and Strunk, 2006).

    ``abbreviations`` lists them, including initials, in its ``abbreviation`` column. ``starters`` lists, in its
    ``starter`` column, the words that signal a new sentence when capitalised, even after an abbreviation.
    """

    abbreviations: DataFrame
    starters: DataFrame

    @classmethod
    def learn(cls, texts: DataFrame) -> "LearnedSplitter":
        """Learn abbreviations and sentence starters from a single word count. No labelled data is needed."""
        segments = texts.select(
            F.explode(F.split("text", CANDIDATE_BREAK_PATTERN)).alias("piece")
        )
        tokens = segments.select(
            F.posexplode(
                text.extract_matches(F.col("piece"), rf"{WORD_PATTERN}\.*+")
            ).alias("index", "written")
        )
        token_counts = stage(
            tokens.groupBy("written", (F.col("index") > 0).alias("inside"))
            .count()
            .withColumn("word", F.rtrim("written", F.lit(".")))
            .withColumn("periods", F.length("written") - F.length("word"))
        )
        return cls(
            _learn_abbreviations(token_counts), _learn_sentence_starters(token_counts)
        )

    def __call__(
        self, texts: DataFrame, keys: Sequence[str], outer: bool = False
    ) -> DataFrame:
        """Split at every candidate break, then merge segments across breaks that do not end a sentence.

        Only the words on either side of an ambiguous break are shuffled, never the text segments.
        """
        segments = F.col("_pieces")
        passthrough_columns = texts.drop("text").columns
        segmented = texts.select(
            *passthrough_columns,
            F.split(F.coalesce("text", F.lit("")), CANDIDATE_BREAK_PATTERN).alias(
                "_pieces"
            ),
        )
        false_breaks = (
            self._false_breaks(segmented, keys)
            .groupBy(*keys)
            .agg(F.collect_list("piece").alias("_undone"))
        )
        boundaries = F.array_except(
            F.sequence(F.lit(0), F.size(segments)), F.coalesce("_undone", F.array())
        )

        def merge_segments(start: Column, end: Column) -> Column:
            return F.array_join(
                F.slice(segments, start + 1, F.coalesce(end, start) - start), ""
            )

        ends = F.slice("_bounds", 2, F.size("_bounds"))
        with_boundaries = segmented.join(false_breaks, list(keys), "left").withColumn(
            "_bounds", boundaries
        )
        return with_boundaries.select(
            *passthrough_columns,
            _explode_sentences(
                text.strip_and_drop_blanks(F.zip_with("_bounds", ends, merge_segments)),
                outer,
            ),
        )

    def _false_breaks(self, segmented: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the index (``piece``) of each segment that continues the previous segment's sentence."""
        before = F.col("before")
        after = F.get("_pieces", F.col("index") + 1)
        next_word = F.regexp_extract(after, FIRST_WORD_PATTERN, 1)
        breaks = stage(
            segmented.select("*", F.posexplode("_pieces").alias("index", "before"))
            .filter(after.isNotNull())
            .select(
                *keys,
                (F.col("index") + 1).alias("piece"),
                _normalize_abbreviation(
                    F.regexp_extract(before, rf"({WORD_PATTERN})\.\z", 1)
                ).alias("abbreviation"),
                F.when(_is_capitalised(next_word), F.lower(next_word)).alias("starter"),
                (
                    next_word.rlike(r"\A\p{Ll}")
                    & before.rlike(rf"(?:\.\.|[…{CLOSING_PUNCTUATION}])\z")
                ).alias("trails_on"),
            )
        )
        spread_by = [*keys, "piece"]
        abbreviation_breaks = skew_join(
            breaks,
            self.abbreviations,
            ["abbreviation"],
            "left_semi",
            spread_by=spread_by,
        )
        continuations = skew_join(
            abbreviation_breaks,
            self.starters,
            ["starter"],
            "left_anti",
            spread_by=spread_by,
        )
        return continuations.unionByName(breaks.filter("trails_on"))


def _learn_abbreviations(token_counts: DataFrame) -> DataFrame:
    """Return words whose period rate fits ``ABBREVIATION_PERIOD_RATE`` better than the corpus baseline.

    The log-likelihood ratio is scaled down by word length and up by internal periods. The paper's penalty for each
    occurrence without a period rejects every word in a large corpus, so ``MIN_PERIOD_SHARE`` is enforced instead.
    """
    word = F.col("word")
    has_period = F.col("periods") == 1
    is_leading_letter = (F.length(word) == 1) & ~F.col("inside") & ~has_period
    counts = (
        token_counts.filter((F.col("periods") <= 1) & ~is_leading_letter)
        .groupBy(_normalize_abbreviation(word).alias("abbreviation"))
        .agg(
            F.sum(F.col("count") * has_period.cast("int")).alias("with_period"),
            F.sum("count").alias("uses"),
        )
    )
    period_count = F.col("with_period")
    total_count = F.col("uses")
    baseline_rate = F.col("usual_rate")
    baseline_subquery = counts.agg(
        (F.sum(period_count) + 1) / (F.sum(total_count) + 2)
    ).scalar()
    log_likelihood = 2 * (
        period_count * (math.log(ABBREVIATION_PERIOD_RATE) - F.log(baseline_rate))
        + (total_count - period_count)
        * (math.log1p(-ABBREVIATION_PERIOD_RATE) - F.log1p(-baseline_rate))
    )
    letter_count = F.length(F.replace("abbreviation", F.lit(".")))
    score = (
        log_likelihood
        * F.exp(-letter_count)
        * (F.length("abbreviation") - letter_count + 1)
    )
    return (
        counts.filter(period_count >= MIN_PERIOD_SHARE * total_count)
        .withColumn("usual_rate", baseline_subquery)
        .select("abbreviation", period_count, total_count, score.alias("score"))
        .filter(F.col("score") >= MIN_ABBREVIATION_SCORE)
    )


def _learn_sentence_starters(token_counts: DataFrame) -> DataFrame:
    lowercase_score = F.col("count") * F.when(
        _is_capitalised(F.col("word")), -LOWER_CASE_ODDS
    ).otherwise(1)
    mid_sentence_counts = token_counts.filter(F.col("inside") & (F.col("periods") == 0))
    word_scores = mid_sentence_counts.groupBy(F.lower("word").alias("starter")).agg(
        F.sum(lowercase_score).alias("evidence")
    )
    return word_scores.filter(F.col("evidence") > 0).select("starter")
