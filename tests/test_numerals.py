from itertools import product

from folkscope.operators import numerals
from tests.frames import make_df, collect_sorted_rows

ROMAN_UNITS = ["", "I", "II", "III", "IV", "V", "VI", "VII", "VIII", "IX"]


def all_numerals() -> list[str]:
    hundreds, tens = (
        [digit.translate(str.maketrans("IVX", symbols)) for digit in ROMAN_UNITS]
        for symbols in ("CDM", "XLC")
    )
    return [
        "".join(parts)
        for parts in product(["", "M", "MM", "MMM"], hundreds, tens, ROMAN_UNITS)
    ][1:]


def test_converts_all_3999_roman_numerals(spark):
    corpus_df = make_df(spark, "chapters", [(1, ", ".join(all_numerals()))])
    expected = ", ".join(map(str, range(1, 4000)))
    assert collect_sorted_rows(
        numerals.normalize(corpus_df), "text_norm", "replaced"
    ) == [(expected, 3999)]
    assert collect_sorted_rows(
        numerals.extract_mentions(corpus_df), "pos", "value"
    ) == list(enumerate(range(1, 4000)))


def test_additive_mode_never_subtracts(spark):
    corpus_df = make_df(spark, "chapters", [(1, "IV XL MCMXCIV LX MMIII")])
    assert collect_sorted_rows(
        numerals.normalize(corpus_df, "additive"), "text_norm", "differing"
    ) == [("6 60 2216 60 2003", 3)]


def test_non_numerals_are_unchanged(spark):
    non_numerals = "Moscow  IIII\txiv aXI V2 II_b XXвек ХХ MMMM\n"
    corpus_df = make_df(spark, "chapters", [(1, non_numerals), (2, ""), (3, None)])
    assert collect_sorted_rows(
        numerals.normalize(corpus_df), "text_norm", "replaced"
    ) == [(None, 0), ("", 0), (non_numerals, 0)]


def test_normalize_is_idempotent(spark):
    first_pass_df = numerals.normalize(
        make_df(spark, "chapters", [(1, "X-XII, (MIX) I.I")])
    ).select("doc_id", "text_norm")
    second_pass_df = numerals.normalize(first_pass_df.toDF("doc_id", "text"))
    assert collect_sorted_rows(second_pass_df, "text", "text_norm", "replaced") == [
        ("10-12, (1009) 1.1", "10-12, (1009) 1.1", 0)
    ]
