"""Whitespace normalization, sentence splitting and tokenization for free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Characters that text_clean replaces with a space: no-break space, line feed and tab.
LAYOUT_SPACES = "\u00a0\n\t"

SENTENCE_PATTERN = r"[^.!?]+[.!?]*"
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def extract_matches(text: Column, pattern: str) -> Column:
    """Return all matches of ``pattern`` in ``text``, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def text_clean(text: Column) -> Column:
    """Replace each ``LAYOUT_SPACES`` character with a space, without collapsing runs or trimming."""
    for character in LAYOUT_SPACES:
        text = F.replace(text, F.lit(character), F.lit(" "))
    return text


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_and_drop_blanks(strings: Column) -> Column:
    """Trim each string in an array and drop the resulting empty strings."""
    return F.array_remove(F.transform(strings, strip), "")


def sentences(text: Column) -> Column:
    """Split ``text`` into trimmed sentences after each run of ``.``, ``!`` or ``?``."""
    return strip_and_drop_blanks(extract_matches(text, SENTENCE_PATTERN))


def tokens(text: Column) -> Column:
    """Tokenize ``text`` into maximal runs of letters and numbers, preserving case."""
    return extract_matches(text, TOKEN_PATTERN)
