"""Synthetic training sentences for the PII classifier, for users who have no annotated texts.

All values are random. The sentences cover formats that are PII on their own and formats that need a context keyword.
"""

import string
from enum import IntEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folkscope.llm.expressions import let
from folkscope.llm.pii_candidates import (
    CREDENTIAL_NAMES,
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    KEY_PREFIXES,
    iban_remainder,
    is_card,
)


class PiiLikelihood(IntEnum):
    """Number of contexts in which a format is labeled as PII.

    The four contexts, in order: explicitly named, after a context keyword, with no keyword, after a non-PII keyword.
    """

    NEVER = 0
    IF_NAMED = 1
    IF_ANNOUNCED = 2
    UNLESS_EXPLAINED = 3
    ALWAYS = 4


# Each of these placeholders in a format mask is replaced with a random character from its alphabet.
MASK_ALPHABETS = {
    "#": string.digits,
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}
# For these PII kinds, the listed placeholders may be dropped or doubled so the trees cannot overfit to exact lengths.
VARIABLE_LENGTH_SYMBOLS = {"email": "~", "secret": "~^%*"}
FORMATS = [
    (
        "email",
        PiiLikelihood.ALWAYS,
        ["~~~~ [at] ~~~~~ [dot] ~~~", "~~~.~~~~(at)~~~~.~~", "~~~~##[at]~~~~~~.~~~"],
    ),
    (
        "ip",
        PiiLikelihood.ALWAYS,
        [
            "2%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
            "2%%%:%%%::%%%%:%%",
            "2%%%:%%%:%%::#",
        ],
    ),
    ("ip", PiiLikelihood.ALWAYS, ["2###:%%%:#:%%:#:#:#:%%", "f%%#::%:%%%%"]),
    (
        "ip",
        PiiLikelihood.NEVER,
        ["##:##:##", "#:##:##", "#.#.9###.#", "##.#.3####.###"],
    ),
    (
        "ip",
        PiiLikelihood.NEVER,
        [
            "20##:0#:1#",
            "20##:0#:2#:1#:##:##",
            "0#:##:##:###",
            "#:#:#:#",
            "####:#:##:###:##",
        ],
    ),
    (
        "card",
        PiiLikelihood.ALWAYS,
        ["4### #### #### ###<", "5###-####-####-###<", "#" * 15 + "<", "#" * 14 + "<"],
    ),
    (
        "card",
        PiiLikelihood.IF_ANNOUNCED,
        ["#### #### #### ###>", "####-####-####-###>", "#" * 15 + ">", "#" * 13],
    ),
    (
        "card",
        PiiLikelihood.NEVER,
        [
            "978-#-##-######-#",
            "## ## ## ## ## ## ## ## ## ##",
            "20##-0#-1# ##",
            "#" * 24,
        ],
    ),
    (
        "phone",
        PiiLikelihood.ALWAYS,
        ["(###) ###-####", "(0##) #### ####", "+## ### ####"],
    ),
    (
        "phone",
        PiiLikelihood.UNLESS_EXPLAINED,
        ["###-###-####", "###.###.####", "0# ## ## ## ##", "0## #### ####"],
    ),
    (
        "phone",
        PiiLikelihood.IF_ANNOUNCED,
        ["#" * 10, "0" + "#" * 10, "###-####", "### ### ####", "### ## ## ##"],
    ),
    (
        "phone",
        PiiLikelihood.NEVER,
        [
            "20##-0#-1#",
            "2#.0#.19##",
            "19##-20##",
            "## ### ###",
            "###.###.###",
            "##.######",
        ],
    ),
    ("phone", PiiLikelihood.NEVER, ["+#.##", "+##.#", "+# ###", "#" * 7, "#####-####"]),
    (
        "iban",
        PiiLikelihood.ALWAYS,
        ["^^?? #### #### #### #### ##", "^^??" + "#" * 20, "^^?? ^^^^ #### #### ##"],
    ),
    (
        "iban",
        PiiLikelihood.IF_ANNOUNCED,
        ["^^## #### #### #### #### ##", "^^" + "#" * 18, "^^## ^^^^ #### #### ##"],
    ),
    ("ssn", PiiLikelihood.UNLESS_EXPLAINED, ["###-##-####"]),
    ("ssn", PiiLikelihood.IF_ANNOUNCED, ["#" * 9, "### ## ####"]),
    (
        "secret",
        PiiLikelihood.ALWAYS,
        [*(prefix + "*" * 28 for prefix in KEY_PREFIXES), KEY_PREFIXES[0] + "^" * 16],
    ),
    ("secret", PiiLikelihood.ALWAYS, [KEY_PREFIXES[0] + "^^#^^^^#^^^^^#^^"]),
    (
        "secret",
        PiiLikelihood.IF_ANNOUNCED,
        ["%" * 16, "%" * 24, "%" * 40, "%" * 64, "*" * 20, "*" * 32],
    ),
    (
        "secret",
        PiiLikelihood.IF_NAMED,
        ["^~~~~~##!", "~~~~~~#", "^~~~~~~##", "~^~~~~##", "^~#~~#~~~!", "~~~~#~#~~#~~"],
    ),
    (
        "secret",
        PiiLikelihood.IF_NAMED,
        ["^~~~~~~~~~20##", "^@~~~#~~", "~~~###", "*#*^*~#***", "^^^###", "~~~~_~~~~#"],
    ),
    (
        "secret",
        PiiLikelihood.IF_NAMED,
        [*("~" * (n + 1) + "#" * n for n in (3, 4, 6)), "^~~~#^~~~", "~~~~~~##~~~~~~"],
    ),
    (
        "secret",
        PiiLikelihood.NEVER,
        ["~" * 6, "~" * 9, "~" * 13, "~" * 18, "^" + "~" * 6, "^" + "~" * 14, "^" * 9],
    ),
    (
        "secret",
        PiiLikelihood.NEVER,
        [
            "~~~~~~~~!",
            "(~~~~~~~)",
            "~~~~-~~~~~~~~",
            "~~~^~~~^~~~~",
            "^^^_^^^^_^^^^^^^^^",
        ],
    ),
    (
        "secret",
        PiiLikelihood.NEVER,
        [
            "~~~~-~~~~~~-~~~-20##",
            "//~~~.~~~~~~.~~~/~~~~",
            "~~~~.~~~()",
            "~~~~_~~~~~.~~~",
        ],
    ),
    (
        "secret",
        PiiLikelihood.NEVER,
        ["20##-0#-1#", "/~~~/~~~~~/~~~~", "${^^_^^^^}", "~~é~~~~~", "~#.##.#"],
    ),
]
SENTENCE_PREFIXES = (
    "",
    "and so ",
    "Here is my ",
    "It was there. ",
    "see below\n",
    "the ",
)
# Separators between a keyword and its value. The last two insert a word, which is not allowed after a credential name.
KEYWORD_SEPARATORS = (" ", ": ", "=", ' = "', " is ", '": "', " number ", " here: ")
SENTENCE_SUFFIXES = ("", " and more", ", thanks", ". Then", "\nnext line", '" ')


def generate_labeled_examples(spark: SparkSession, per_format: int = 80) -> DataFrame:
    """Generate ``per_format`` deterministic rows of ``text, spans, template`` for each mask in ``FORMATS``."""
    formats = [
        (kind, int(likelihood), mask)
        for kind, likelihood, masks in FORMATS
        for mask in masks
    ]
    kind, likelihood, mask = (
        F.lit(list(column))[F.col("id") % len(formats)] for column in zip(*formats)
    )
    context_index = F.floor(F.col("id") / len(formats)) % int(PiiLikelihood.ALWAYS)
    base_df = spark.range(per_format * len(formats)).select(
        "id",
        kind.alias("kind"),
        (context_index < likelihood).alias("personal"),
        context_index.alias("setting"),
        mask.alias("mask"),
    )
    kind_keywords = _look_up(
        {name: list(words) for name, words in CONTEXT_KEYWORDS.items()}, F.col("kind")
    )
    keywords = F.array(
        kind_keywords,
        kind_keywords,
        F.lit(["", "of", "that", "und"]),
        F.lit(list(NON_PII_KEYWORDS)),
    )[F.col("setting")]
    is_credential = (F.col("kind") == "secret") & (F.col("setting") == 0)
    keyword = F.when(is_credential, _random_choice(CREDENTIAL_NAMES, "cue")).otherwise(
        _random_choice(keywords, "cue")
    )
    separator = F.when(
        is_credential, _random_choice(KEYWORD_SEPARATORS[:-2], "joint")
    ).otherwise(_random_choice(KEYWORD_SEPARATORS, "joint"))
    prefix = F.concat(_random_choice(SENTENCE_PREFIXES, "opening"), keyword, separator)
    value = _fill_mask(
        _randomize_mask_length(
            F.col("mask"), _look_up(VARIABLE_LENGTH_SYMBOLS, F.col("kind"))
        )
    )
    parts_df = base_df.withColumns(
        {"lead": prefix, "value": value, "template": F.concat(separator, "mask")}
    )
    span = F.struct(
        "kind",
        F.length("lead").alias("start"),
        (F.length("lead") + F.length("value")).alias("end"),
    )
    return parts_df.select(
        F.concat("lead", "value", _random_choice(SENTENCE_SUFFIXES, "ending")).alias(
            "text"
        ),
        F.when(F.col("personal"), F.array(span)).otherwise(F.array()).alias("spans"),
        "template",
    )


def _random_choice(choices: tuple | Column, salt: str | Column) -> Column:
    choices = choices if isinstance(choices, Column) else F.lit(list(choices))
    return choices[F.pmod(F.xxhash64("id", F.lit(salt)), F.size(choices))]


def _look_up(mapping: dict, key: Column) -> Column:
    return F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair))[
        key
    ]


def _randomize_mask_length(mask: Column, variable_symbols: Column) -> Column:
    def repeat_symbol(symbol: Column, index: Column) -> Column:
        return F.when(
            variable_symbols.contains(symbol),
            F.repeat(symbol, _random_choice((0, 1, 1, 1, 2), -1 - index)),
        ).otherwise(symbol)

    return F.array_join(F.transform(F.split(mask, ""), repeat_symbol), "")


def _fill_mask(mask: Column) -> Column:
    """Generate a random value from a format mask.

    ``??`` becomes the IBAN check digits, ``<`` a valid card check digit, and ``>`` an invalid one.
    """

    def sample_char(symbol: Column, index: Column) -> Column:
        return F.coalesce(
            _random_choice(F.split(_look_up(MASK_ALPHABETS, symbol), ""), index), symbol
        )

    def fill_check_digits(value: Column) -> Column:
        check_digits = F.format_string(
            "%02d", 98 - iban_remainder(F.replace(value, F.lit("??"), F.lit("00")))
        )
        candidates = F.transform(
            F.lit(list(string.digits)),
            lambda digit: F.regexp_replace(value, "[<>]", digit),
        )
        card = F.filter(
            candidates, lambda number: is_card(number) == value.endswith("<")
        )[0]
        iban = F.replace(value, F.lit("??"), check_digits)
        return (
            F.when(value.contains("??"), iban)
            .when(value.rlike("[<>]"), card)
            .otherwise(value)
        )

    return let(
        F.array_join(F.transform(F.split(mask, ""), sample_char), ""), fill_check_digits
    )
