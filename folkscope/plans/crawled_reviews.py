"""Jobs that extract, score and write reviews from crawled film pages, and report on the resulting files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folkscope.operators import statistics, verdicts
from folkscope.operators.neural import OnnxClassifier
from folkscope.operators.ranking import top_k_per_group
from folkscope.operators.sentences import (
    LearnedSplitter,
    Splitter,
    split_by_punctuation,
)
from folkscope.operators.sentiment import (
    CLASSES,
    Scorer,
    SentenceModel,
    WordWeights,
    label_reviews,
)
from folkscope.operators.skew import compute_key_loads, skew_join
from folkscope.operators.verdicts import NUMERIC_COLUMNS
from folkscope.sources import review_csv
from folkscope.sources.output import Output
from folkscope.sources.review_pages import (
    REVIEW_KEY,
    extract_review_totals,
    extract_reviews,
)
from folkscope.sources.tables import Tables
from folkscope.workspace import releases_stages, stage

SCORED_REVIEWS_DATASET = "scored_reviews"


def _extract_reviews(pages: DataFrame, output: Output) -> DataFrame:
    """Parse the pages once, and write the missing fields of each incomplete review to ``broken_reviews``."""
    reviews = stage(extract_reviews(pages))
    output.write(
        "broken_reviews", reviews.filter("broken").select(*REVIEW_KEY, "missing")
    )
    return reviews.drop("missing")


def score_crawl(
    pages: DataFrame,
    films: DataFrame,
    model: SentenceModel,
    class_order: Sequence[str],
    output: Output,
    splitter: Splitter | None = split_by_punctuation,
    with_sentences: bool = False,
) -> DataFrame:
    """Extract and score the reviews of ``films``, and write them to the CSV dataset ``scored_reviews``.

    If ``splitter`` is None, one is first trained on all extracted texts. ``with_sentences`` also writes and
    returns ``review_sentences``: the same rows with their ``sentences`` and three class ``probabilities`` per sentence.
    """
    reviews = _extract_reviews(
        skew_join(pages, films, ["film_id"], "left_semi", spread_by=["fetch_id"]),
        output,
    )
    scorer = Scorer(model, class_order, splitter or LearnedSplitter.learn(reviews))
    ordered = F.sort_array(
        F.collect_list(
            F.struct("sentence_pos", "sentence", F.array(*CLASSES).alias("scores"))
        )
    )
    array_cols = (
        {"sentences": ordered["sentence"], "probabilities": ordered["scores"]}
        if with_sentences
        else {}
    )
    sentences = scorer.sentences(reviews, REVIEW_KEY, with_text=with_sentences)
    scored = label_reviews(
        reviews,
        sentences,
        REVIEW_KEY,
        *(col.alias(name) for name, col in array_cols.items())
    )

    titles = films.select("film_id", "film")
    key_loads = compute_key_loads(reviews, ["film_id"])
    with_titles = skew_join(
        scored, titles, ["film_id"], spread_by=REVIEW_KEY, loads=key_loads
    )
    non_null_arrays = (F.coalesce(name, F.array()).alias(name) for name in array_cols)
    result = with_titles.select(
        *REVIEW_KEY,
        "film",
        "title",
        "text",
        "mark",
        *non_null_arrays,
        *CLASSES,
        "result"
    )
    if with_sentences:
        result = output.write("review_sentences", result)
    review_csv.write_reviews(
        result.drop(*array_cols), output.next_version(SCORED_REVIEWS_DATASET)
    )
    return (
        result
        if with_sentences
        else review_csv.read_reviews(output.spark, output.path(SCORED_REVIEWS_DATASET))
    )


def reviews_extract(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Extract each review's title, text and mark, and record incomplete reviews in ``broken_reviews``."""
    return _extract_reviews(
        Tables(spark, source).read("review_pages"), Output.at(spark, output)
    )


def reviews_head(spark: SparkSession, source: str, rows: int = 5) -> DataFrame:
    """Return the first ``rows`` reviews of each film in page order."""
    reviews = extract_reviews(Tables(spark, source).read("review_pages"))
    first_reviews = top_k_per_group(reviews, ["film_id"], ["page", "pos"], rows)
    return first_reviews.select("film_id", "place", "title", "text", "mark")


def review_totals(spark: SparkSession, source: str) -> DataFrame:
    """Extract each film's declared review count from its first page."""
    tables = Tables(spark, source)
    return extract_review_totals(tables.read("films"), tables.read("review_pages"))


@releases_stages
def review_crawl_scoring(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    class_order: Sequence[str] = CLASSES,
) -> DataFrame:
    """Score the crawled reviews with the ``word_weights`` table, and write them to ``scored_reviews``."""
    tables = Tables(spark, source)
    model = WordWeights(tables.read("word_weights"))
    return score_crawl(
        tables.read("review_pages"),
        tables.read("films"),
        model,
        class_order,
        Output.at(spark, output),
    )


@releases_stages
def neural_crawl_scoring(
    spark: SparkSession,
    source: str,
    model: str,
    tokenizer: str,
    class_order: Sequence[str],
    output: str | None = None,
    splitter: Splitter | None = None,
) -> DataFrame:
    """Split the crawled reviews with a trained splitter, score them with an ONNX classifier, and write the results."""
    tables = Tables(spark, source)
    classifier = OnnxClassifier(model, tokenizer)
    pages = tables.read("review_pages")
    films = tables.read("films")
    return score_crawl(
        pages,
        films,
        classifier,
        class_order,
        Output.at(spark, output),
        splitter,
        with_sentences=True,
    )


def _build_reports(scored: DataFrame) -> dict[str, DataFrame]:
    return {
        "label_counts": verdicts.label_counts(scored, ["film"]),
        "correlations": statistics.compute_correlations(scored, NUMERIC_COLUMNS),
    }


@releases_stages
def report_saved_reviews(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write ``label_counts`` per film title and ``correlations`` for the scored CSV files in ``source``."""
    scored = stage(
        review_csv.read_reviews(spark, source).select("film", *NUMERIC_COLUMNS)
    )
    return Output.at(spark, output).write_all(_build_reports(scored))["label_counts"]


@releases_stages
def import_review_file(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Import the eight-column CSV of scored reviews in ``source``, which has no ids, and build its reports.

    Writes and returns ``imported_reviews``. Also writes ``label_counts``, ``correlations`` and ``description``.
    """
    sink = Output.at(spark, output)
    reviews = sink.write(
        "imported_reviews", review_csv.read_plain_reviews(spark, source)
    )
    sink.write_all(
        _build_reports(reviews)
        | {"description": statistics.describe(reviews, NUMERIC_COLUMNS)}
    )
    return reviews


def describe_saved_reviews(spark: SparkSession, source: str) -> DataFrame:
    """Compute summary statistics of the mark, class scores and result for the scored CSV files in ``source``."""
    return statistics.describe(review_csv.read_reviews(spark, source), NUMERIC_COLUMNS)
