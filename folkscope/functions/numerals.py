"""Expressions for matching Roman numerals in text and converting them to integers."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Roman letter values, and the pairs in which the first letter is subtracted.
LETTER_VALUES = {"I": 1, "V": 5, "X": 10, "L": 50, "C": 100, "D": 500, "M": 1000}
SUBTRACTIVE_PAIRS = ("IV", "IX", "XL", "XC", "CD", "CM")

# Canonical numerals from 1 to 3999: thousands, hundreds, tens and units.
CANONICAL_NUMERAL_PATTERN = (
    "M{0,3}(?:C[MD]|D?C{0,3})(?:X[CL]|L?X{0,3})(?:I[XV]|V?I{0,3})"
)

WORD_CHARACTER = r"[\p{L}\p{N}_]"
WORD_PATTERN = f"{WORD_CHARACTER}+"
# Java lookbehind counts UTF-16 code units, and a letter outside the Basic Multilingual Plane takes two.
NUMERAL_WORD_PATTERN = f"(?=[{''.join(LETTER_VALUES)}])(?<!{WORD_CHARACTER}{{1,2}}){CANONICAL_NUMERAL_PATTERN}(?!{WORD_CHARACTER})"


def is_numeral(word: Column) -> Column:
    """Return whether the entire word is a canonical, uppercase Roman numeral."""
    return word.rlike(rf"\A{NUMERAL_WORD_PATTERN}\z")


def additive_value(numeral: Column) -> Column:
    """Sum a numeral's letter values, ignoring subtractive notation, e.g. 6 for ``IV``."""
    terms = (
        (F.octet_length(numeral) - F.octet_length(F.replace(numeral, F.lit(letter))))
        * value
        for letter, value in LETTER_VALUES.items()
    )
    return reduce(add, terms)


def sum_subtractive_letters(numeral: Column) -> Column:
    """Sum the subtracted letters of a canonical numeral, e.g. 1 for ``XIV`` and 0 for ``XVI``."""
    terms = (
        numeral.contains(pair).cast("int") * LETTER_VALUES[pair[0]]
        for pair in SUBTRACTIVE_PAIRS
    )
    return reduce(add, terms)


def standard_value(numeral: Column) -> Column:
    """Return the standard integer value of a canonical numeral, e.g. 4 for ``IV``."""
    return additive_value(numeral) - 2 * sum_subtractive_letters(numeral)
