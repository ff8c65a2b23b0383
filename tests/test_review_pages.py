"""Tests for parsing, scoring and saving crawled reviews. All pages are synthetic, and many are deliberately malformed."""

import html
import random
from collections import Counter

import pandas as pd
import pytest

from folkscope.operators.verdicts import NUMERIC_COLUMNS
from folkscope.plans import crawl, crawled_reviews
from folkscope.sources import markup, review_csv, split_csv
from folkscope.sources.review_pages import extract_reviews
from tests import by_hand, odd_tables
from tests.frames import make_df, get_physical_plan, collect_sorted_rows

TITLE = '<p class="sub_title">T</p>'
TEXT = "<table><tr><td>B</td></tr></table>"


def make_review_html(*parts: str) -> str:
    return f'<div class="wide reviewItem">{"".join(parts)}</div>'


def make_buttons_html(good_styled: bool | None, bad_styled: bool | None) -> str:
    styled_by_id = {"li_good_7_a": good_styled, "li_bad7_a": bad_styled}
    return "".join(
        f"<li id={button_id} {'style' * styled}>x</li>"
        for button_id, styled in styled_by_id.items()
        if styled is not None
    )


def extract_page_reviews(spark, page_html: str):
    return extract_reviews(
        make_df(
            spark,
            "review_pages",
            [{"fetch_id": 1, "film_id": 1, "page": 1, "html": page_html}],
        )
    )


@pytest.mark.parametrize(
    "page, texts",
    [
        (
            make_review_html("<table>a<table>b</table>c</table><table>d</table>"),
            ["abc"],
        ),
        (
            make_review_html(
                '<table>a<!-- </table> --><img alt="a > b"><br>b<script>"</table>"</script>c</table>'
            ),
            ["abc"],
        ),
        (make_review_html("<TABLE>&laquo;&#x27;&amp;lt;</TABLE>"), ["«'&lt;"]),
        (make_review_html("<div>head</div></span>", TEXT), ["B"]),
        (make_review_html("<table>open") + "after", ["open"]),
        (make_review_html() + TEXT, [None]),
        ('<div class="reviewItem"><table>cut &amp; short', ["cut & short"]),
        ('<div class="reviewItem">' + make_review_html(TEXT), ["B", "B"]),
        (
            f'<div class="reviewItems"><!-- {make_review_html(TEXT)} --><script>{make_review_html(TEXT)}</script></div>',
            [],
        ),
    ],
)
def test_review_text_is_extracted_from_first_table(page, texts):
    assert [parts["text"] for parts in markup.review_parts(page)] == texts


def test_counter_is_found_across_read_ahead_boundary():
    counter_html = '<li class="small">1</li><li class="on all">Всего&nbsp;<b>: 18</b></li><li class="all">2</li>'
    for offset in range(markup.READ_AHEAD - len(counter_html), markup.READ_AHEAD):
        assert (
            markup.counter_text("x" * offset + counter_html + "y" * 5_000)
            == "Всего\N{NO-BREAK SPACE}: 18"
        )
    assert markup.counter_text('<!-- <li class="all">: 1</li> -->') is None


def test_good_button_takes_precedence_and_missing_button_is_recorded(spark):
    cases = {
        (True, False): (1, []),
        (False, True): (-1, []),
        (True, True): (1, []),
        (False, False): (0, []),
        (True, None): (1, []),
        (False, None): (None, ["bad_mark"]),
        (None, True): (None, ["good_mark"]),
    }
    page_html = "".join(
        make_review_html(TITLE, TEXT, make_buttons_html(*styled)) for styled in cases
    ) + make_review_html(make_buttons_html(True, True))
    actual = collect_sorted_rows(
        extract_page_reviews(spark, page_html), "pos", "mark", "missing", "broken"
    )
    expected = [*cases.values(), (1, ["title", "text"])]
    assert actual == [
        (pos, mark, missing, bool(missing))
        for pos, (mark, missing) in enumerate(expected)
    ]


def test_html_escaped_titles_round_trip(spark):
    rng = random.Random(1)
    titles = [
        "".join(rng.choices("<>&\"' /;#aЯ\r\n\N{GRINNING FACE}", k=rng.randrange(30)))
        for _ in range(200)
    ]
    page_html = "".join(
        make_review_html(f'<p class="sub_title">{html.escape(title)}</p>')
        for title in titles
    )
    assert collect_sorted_rows(
        extract_page_reviews(spark, page_html), "pos", "title"
    ) == list(enumerate(titles))


def test_review_totals_report_reason_for_missing_values(spark, made_up_tables):
    assert collect_sorted_rows(
        crawled_reviews.review_totals(spark, made_up_tables)
    ) == [
        (1, 401, "ok"),
        (2, 200, "ok"),
        (3, None, "bad_number"),
        (4, None, "no_page"),
        (5, 0, "ok"),
        (6, None, "no_counter"),
    ]


def test_page_plan_is_derived_from_review_totals(spark, made_up_tables):
    page_plan_df = crawl.review_page_plan(spark, made_up_tables)
    expected = [(1, 1, "landed"), (1, 2, "failed"), (1, 3, "missing"), (2, 1, "landed")]
    expected += [(3, 1, "failed"), (4, 1, "missing"), (6, 1, "failed")]
    assert collect_sorted_rows(page_plan_df) == [
        (film_id, page, f"https://films.example/{film_id}/%s/page/{page}/", status)
        for film_id, page, status in expected
    ]


def test_audit_and_preview_match_extracted_reviews(spark, made_up_tables):
    reviews = collect_sorted_rows(
        crawled_reviews.reviews_extract(spark, made_up_tables)
    )
    previews = collect_sorted_rows(
        crawled_reviews.reviews_head(spark, made_up_tables, rows=3)
    )
    audit = collect_sorted_rows(crawl.review_crawl_audit(spark, made_up_tables))
    assert [row[0] for row in audit] == [1, 2, 3, 4, 5, 6]
    for film_id, reported_total, *counts in audit:
        film_reviews = [row for row in reviews if row[0] == film_id]
        title_text_pairs = [row[3:5] for row in film_reviews if row[4] is not None]
        num_duplicates = len(title_text_pairs) - len(set(title_text_pairs))
        assert counts == [
            len(film_reviews),
            sum(row[6] for row in film_reviews),
            num_duplicates,
            len(film_reviews) - num_duplicates == reported_total,
        ]
        assert [row[2:] for row in previews if row[0] == film_id] == [
            row[3:6] for row in film_reviews[:3]
        ]


def test_crawled_reviews_are_scored_saved_and_reported_end_to_end(
    spark, tables, output
):
    film_titles = dict(
        pd.read_parquet(f"{tables}/films.parquet")[["film_id", "film"]].values
    )
    weights = {
        token: row
        for token, *row in pd.read_parquet(f"{tables}/word_weights.parquet").values
    }
    extracted = [
        row
        for row in collect_sorted_rows(crawled_reviews.reviews_extract(spark, tables))
        if row[0] in film_titles
    ]
    expected = [
        (
            *row[:3],
            film_titles[row[0]],
            *row[3:6],
            *by_hand.score_review(row[4], weights),
        )
        for row in extracted
    ]

    for _ in range(2):
        crawled_reviews.review_crawl_scoring(spark, tables, output.folder)
    counts = collect_sorted_rows(
        crawled_reviews.report_saved_reviews(
            spark, output.path("scored_reviews"), output.folder
        )
    )
    summary_df = crawled_reviews.describe_saved_reviews(
        spark, output.path("scored_reviews")
    )

    saved_df = review_csv.read_reviews(spark, output.path("scored_reviews"))
    assert collect_sorted_rows(saved_df) == [pytest.approx(row) for row in expected]
    assert collect_sorted_rows(output.read("broken_reviews").drop("missing")) == [
        row[:3] for row in extracted if row[6]
    ]

    by_mark, by_result = (
        Counter((row[3], row[column]) for row in expected) for column in (6, 10)
    )
    group_keys = sorted({(row[3], label) for row in expected for label in (1, 0, -1)})
    assert counts == [(*key, by_mark[key], by_result[key]) for key in group_keys]

    numeric_pdf = pd.DataFrame(
        [row[6:] for row in expected], columns=NUMERIC_COLUMNS, dtype=float
    )
    assert {field: values for field, *values in summary_df.collect()} == {
        field: pytest.approx(list(values))
        for field, values in numeric_pdf.describe().items()
    }
    correlations = {(a, b): r for a, b, _, r in output.read("correlations").collect()}
    assert correlations == pytest.approx(numeric_pdf.corr().stack().to_dict())


def test_free_text_round_trips_through_csv_in_spark_and_pandas(spark, tmp_path):
    rng = random.Random(1)
    characters = ',"\\\r\n\t\0 #a\N{ZERO WIDTH NO-BREAK SPACE}\N{LINE SEPARATOR}\N{GRINNING FACE}'
    texts = [
        *odd_tables.TEXTS,
        *("".join(rng.choices(characters, k=rng.randrange(7))) for _ in range(3_000)),
    ]
    rows = [
        (review_id, *rng.choices(texts, k=3), rng.choice([None, -1]))
        for review_id in range(5_000)
    ]
    path = tmp_path / "reviews"
    review_csv.write_reviews(
        make_df(spark, review_csv.EXPORTED_REVIEWS_SCHEMA, rows), str(path)
    )

    assert (
        collect_sorted_rows(
            review_csv.read_reviews(
                spark, str(path), review_csv.EXPORTED_REVIEWS_SCHEMA
            )
        )
        == rows
    )
    reviews_pdf = pd.concat(
        pd.read_csv(file, keep_default_na=False, engine="python")
        for file in path.glob("*.csv")
    )
    assert reviews_pdf.sort_values("review_id")["text"].tolist() == [
        row[3] or "" for row in rows
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_imports_pandas_csv_without_ids_and_writes_reports(
    spark, tmp_path, output, line_end
):
    rows = [('Один, "два"', "NULL", " a\r\nb\n\\ ", 1, 0.5, 0.25, 0.25, 1)] * 2
    rows += [
        ("Три", "", "", None, None, None, None, None),
        ("Три", "\N{GRINNING FACE}", '"', -1, 0.1, 0.2, 0.7, -1),
    ]
    reviews_pdf = pd.DataFrame(
        rows, columns=["film", "title", "text", *NUMERIC_COLUMNS]
    )
    reviews_pdf.to_csv(tmp_path / "data.csv", index=False, lineterminator=line_end)

    assert (
        collect_sorted_rows(
            crawled_reviews.import_review_file(
                spark, str(tmp_path / "data.csv"), output.folder
            )
        )
        == rows
    )
    assert collect_sorted_rows(output.read("label_counts").where("by_mark > 0")) == [
        ('Один, "два"', 1, 2, 2),
        ("Три", -1, 1, 1),
    ]
    assert output.read("correlations").count() == 25
    assert collect_sorted_rows(output.read("description"), "n") == [(3,)] * 5


def test_pages_are_not_parsed_in_arrow_batches(spark):
    pages = [
        {
            "fetch_id": n,
            "film_id": 1,
            "page": n,
            "html": make_review_html(TITLE, f"<table>{n}</table>"),
        }
        for n in range(250)
    ]
    reviews_df = extract_reviews(make_df(spark, "review_pages", pages))
    assert "BatchEvalPython" in get_physical_plan(
        reviews_df
    ) and "ArrowEvalPython" not in get_physical_plan(reviews_df)
    assert collect_sorted_rows(reviews_df, "page", "text") == [
        (n, str(n)) for n in range(250)
    ]


@pytest.fixture
def long_reviews(spark, monkeypatch):
    """Return about 6 MB of scored reviews, and patch the CSV reader to fail on Arrow batches over 2 MiB."""
    original_join_lines = split_csv._join_lines

    def check_batch_size(batch):
        if batch.nbytes > 2 * 2**20:
            raise MemoryError(f"A batch of {batch.nbytes} bytes")
        return batch

    monkeypatch.setattr(
        split_csv,
        "_join_lines",
        lambda batches: original_join_lines(map(check_batch_size, batches)),
    )
    rows = [
        (1, 1, pos, "F", "T", "word " * 4_000, 1, 0.5, 0.25, 0.25, 1)
        for pos in range(300)
    ]
    return make_df(spark, review_csv.SCORED_REVIEWS_SCHEMA, rows).coalesce(1)


def test_long_reviews_are_imported_in_small_batches(spark, long_reviews, output):
    review_csv.write_reviews(
        long_reviews.drop("film_id", "page", "pos"), output.path("old")
    )
    imported_df = crawled_reviews.import_review_file(
        spark, output.path("old"), output.folder
    )
    assert collect_sorted_rows(imported_df, "text") == collect_sorted_rows(
        long_reviews, "text"
    )


def test_report_reads_large_csv_in_small_batches(
    spark, long_reviews, output, configure
):
    configure("spark.sql.files.maxPartitionBytes", "4m")
    review_csv.write_reviews(long_reviews, output.path("saved"))
    counts_df = crawled_reviews.report_saved_reviews(
        spark, output.path("saved"), output.folder
    )
    assert collect_sorted_rows(counts_df, "label", "by_mark", "by_result") == [
        (-1, 0, 0),
        (0, 0, 0),
        (1, 300, 300),
    ]


def test_audit_does_not_parse_pages_in_arrow_batches(spark, made_up_tables):
    plan = get_physical_plan(crawl.review_crawl_audit(spark, made_up_tables))
    assert plan.count("BatchEvalPython") == 2 and "ArrowEvalPython" not in plan
