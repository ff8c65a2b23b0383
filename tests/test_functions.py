from datetime import date, datetime, timezone
from functools import partial

import pytest
from pyspark.sql import functions as F

from folkscope.functions import clock, numeric, profiles, text, urls
from tests.frames import evaluate_column_function


def test_age_is_completed_years_and_zero_when_unknown(spark):
    cases = {
        "15.6.1990": 34,
        "16.6.1990": 33,
        "01.01.2000": 24,
        "15.12": 0,
        "31.2.1990": 0,
        "01.01.90": 0,
    }
    cases |= {"1.1.2030": 0, "1990-06-15": 0, "1.1.1990 ": 0, None: 0}
    assert evaluate_column_function(
        spark, partial(profiles.age_on, as_of=date(2024, 6, 15)), cases
    ) == list(cases.values())


@pytest.mark.parametrize(
    "as_of, age",
    [(date(2023, 2, 27), 22), (date(2023, 2, 28), 23), (date(2024, 2, 28), 23)],
)
def test_leap_day_birthday_falls_on_last_day_of_february(spark, as_of, age):
    assert evaluate_column_function(
        spark, partial(profiles.age_on, as_of=as_of), ["29.2.2000"]
    ) == [age]


def test_unknown_sex_codes_are_cast_to_string(spark):
    assert evaluate_column_function(
        spark, profiles.sex_label, [1, 2, 0, -3, None], "int"
    ) == ["Female", "Male", "0", "-3", None]


def test_percent_rounds_half_to_even(spark):
    assert evaluate_column_function(
        spark, lambda numerator: numeric.percent(numerator, F.lit(8)), [1, 3, 8], "int"
    ) == [12, 38, 100]
    assert evaluate_column_function(
        spark,
        lambda denominator: numeric.percent(F.lit(1), denominator, 3),
        [64, 0, -1],
        "int",
    ) == [1.562, None, None]


def test_softmax_is_numerically_stable_for_large_logits(spark):
    def to_probabilities(logits):
        return F.array(*numeric.softmax([logits[i] for i in range(3)]))

    logits = [[1e6, 1e6, -1e6], [0.0, 0.0, 0.0]]
    assert evaluate_column_function(
        spark, to_probabilities, logits, "array<double>"
    ) == [[0.5, 0.5, 0.0], [1 / 3] * 3]


def test_text_clean_preserves_length_and_other_whitespace(spark):
    texts = ["a\n\tb", "\N{NO-BREAK SPACE}\r\N{THIN SPACE}", "", None]
    assert evaluate_column_function(spark, text.text_clean, texts) == [
        "a  b",
        " \r\N{THIN SPACE}",
        "",
        None,
    ]


def test_sentences_split_after_each_run_of_terminal_punctuation(spark):
    cases = {
        "A. . B": ["A.", ".", "B"],
        "3.5… so?! ": ["3.", "5… so?!"],
        "...": [],
        " \N{THIN SPACE}": [],
    }
    assert evaluate_column_function(spark, text.sentences, cases) == list(
        cases.values()
    )


def test_owner_and_album_ids_are_parsed_independently(spark):
    cases = {
        "https://social.example/album-7_42": [-7, 42],
        "album007_1_old": [7, 1],
        "album-7": [-7, None],
        "album-7_42?rev=1": [-7, None],
        "Album7_42": [None, 42],
        "album7_42/": [None, None],
        f"album{2**63}_{-(2**63)}": [None, -(2**63)],
        "album 7_4.0": [None, None],
    }
    actual = evaluate_column_function(
        spark,
        lambda url: F.array(urls.extract_owner_id(url), urls.extract_album_id(url)),
        cases,
    )
    assert actual == list(cases.values())


def test_file_name_splits_on_last_slash_before_stripping_query(spark):
    image_urls = [
        "https://img.example/p/a.jpg?w=1",
        "https://img.example/a.jpg?from=feed/top",
    ]
    assert evaluate_column_function(
        spark, partial(urls.file_name, strip_query=False), image_urls
    ) == ["a.jpg?w=1", "top"]
    assert evaluate_column_function(
        spark, partial(urls.file_name, strip_query=True), image_urls
    ) == ["a.jpg", "top"]


def test_utc_date_and_hour_ignore_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Kolkata")
    timestamps = [
        datetime(1970, 1, 1, 23, 45, tzinfo=timezone.utc),
        datetime(1969, 12, 31, 23, 59, tzinfo=timezone.utc),
    ]
    assert evaluate_column_function(spark, clock.utc_date, timestamps, "timestamp") == [
        date(1970, 1, 1),
        date(1969, 12, 31),
    ]
    assert evaluate_column_function(
        spark,
        lambda ts: F.unix_seconds(clock.truncate_to_utc_hour(ts)),
        timestamps,
        "timestamp",
    ) == [82_800, -3_600]
