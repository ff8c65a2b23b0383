"""Read and write reviews as CSV compatible with spreadsheets and pandas, preserving free text exactly."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folkscope.operators.sizes import get_max_split_bytes
from folkscope.sources import versions
from folkscope.sources.split_csv import read_split_csv
from folkscope.workspace import get_file_sizes

SCORED_REVIEWS_SCHEMA = (
    "film_id bigint, page int, pos int, film string, title string, text string, mark int, "
    "positive double, neutral double, negative double, result int"
)
# Schema without ID columns. Integers may be formatted as floats, such as 1.0.
PLAIN_REVIEWS_SCHEMA = (
    "film string, title string, text string, mark double, "
    "positive double, neutral double, negative double, result double"
)
EXPORTED_REVIEWS_SCHEMA = (
    "review_id bigint, film string, title string, text string, mark int"
)

# RFC 4180 quoting. By default, the parser normalizes line breaks inside fields and treats NUL as an escape character.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Splitting a multiline CSV file requires a second pass, so keep files small.
ROWS_PER_FILE = 100_000


def write_reviews(reviews: DataFrame, path: str) -> None:
    """Write reviews to a new directory, with a header and no index column."""
    versions.create_writer(reviews).options(
        **CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_reviews(
    spark: SparkSession, path: str, schema: str = SCORED_REVIEWS_SCHEMA
) -> DataFrame:
    """Read saved reviews, failing on any header or row that does not match ``schema``.

    If every file fits in one split, a single pass is used. Otherwise :func:`read_split_csv` returns the same rows.
    An empty field is null and ``""`` is the empty string. Spark distinguishes them only when ``nullValue``
    is set explicitly, so it is set to a random sentinel that does not occur in the data.
    """
    path = versions.current(spark, path)
    if any(
        size > get_max_split_bytes(spark)
        for glob in (path, f"{path}/*")
        for size in get_file_sizes(spark, glob).values()
    ):
        return read_split_csv(spark, path, schema)
    options = {
        **CSV_OPTIONS,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "nullValue": uuid4().hex,
    }
    return spark.read.schema(schema).options(**options).csv(path)


def read_plain_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read ``film, title, text, mark, positive, neutral, negative, result`` as written by pandas on any platform.

    pandas writes a single file regardless of size, so it is read in splits. Empty strings become ``''``, empty numbers null.
    """
    df = read_split_csv(
        spark, versions.current(spark, path), PLAIN_REVIEWS_SCHEMA
    ).fillna("")
    return df.withColumns(
        {name: F.col(name).cast("int") for name in ("mark", "result")}
    )
