"""Column expressions that generate candidate PII spans and extract their features for a classifier."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import add, attrgetter, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from folkscope.llm.expressions import let, prefix_scan

PII_KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "secret")
CONTEXT_CHARACTERS = 32

# Keywords that typically precede each kind of PII, and keywords that suggest a false positive.
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "contact", "write to"),
    "ip": ("ip", "host", "client", "server"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "dial",
        "reach",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "ssn": ("ssn", "social security", "taxpayer"),
    "secret": ("secret", "token", "key", "credentials"),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "isbn",
    "version",
    "build",
    "serial",
    "part",
    "ticket",
    "total",
    "commit",
    "sha",
)
# "Key" and "secret" are common in ordinary text, so only these names indicate a credential directly before a value.
PASSWORD_NAMES = (
    "password",
    "passwd",
    "pwd",
    "passphrase",
    "passcode",
    "passwort",
    "contraseña",
)
CREDENTIAL_NAMES = (
    *PASSWORD_NAMES,
    "api_key",
    "secret_key",
    "access_token",
    "auth_token",
    "client_secret",
    "bearer",
)
# Access key prefixes of some well-known services.
KEY_PREFIXES = ("AKIA", "AIza", "ghp_", "sk_live_", "xoxb-")

_DIGITS = tuple("0123456789")
# Matches a value in prose or in a config setting. A full stop is part of the value unless it ends the sentence.
_SECRET_VALUE_PATTERN = r"""(?:[^\s"',;=:.]|\.(?=\w)){6,}+"""


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def is_address(value: Column) -> Column:
    """Check that every octet of a dotted IPv4 address is at most 255."""
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def is_card(value: Column) -> Column:
    """Check that the value has 14 to 19 digits and passes the Luhn check."""

    def luhn_term(digit: Column, i: Column) -> Column:
        product = digit.cast("int") * (1 + i % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    checksum = F.aggregate(
        F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(
        F.length(_extract_digits(value)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


def is_phone(value: Column) -> Column:
    """Check that the value has 10 to 15 digits."""
    return F.length(_extract_digits(value)).between(10, 15)


def iban_remainder(value: Column) -> Column:
    """Return the ISO 7064 mod-97 remainder of an IBAN, which is 1 if its check digits are valid."""
    compact = F.replace(value, F.lit(" "))
    rotated = F.split(
        F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4))), ""
    )
    numbers = F.transform(rotated, lambda character: F.conv(character, 36, 10))
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, number: F.concat(acc.cast("string"), number).cast("int") % 97,
    )


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from the leftmost non-overlapping ``pattern`` matches of at least ``min_length`` characters.

    A match that passes the ``proof`` validator is treated as PII regardless of the classifier. Every match contains
    one of the ``hints`` substrings, so texts without any are skipped. Patterns are possessive and match only from the
    start of a character run, which keeps matching linear and avoids stack overflows on very long runs.
    """

    kind: str
    pattern: str
    hints: tuple[str, ...]
    proof: Callable[[Column], Column] = lambda _: F.lit(False)
    min_length: int = 1


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        ("@",),
        lambda _: F.lit(True),
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _DIGITS, is_address),
    CandidateGenerator(
        "card", r"[0-9](?:[ -]?[0-9])++", _DIGITS, is_card, min_length=12
    ),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", _DIGITS, is_phone),
    CandidateGenerator(
        "phone",
        r"(?<!\w)(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ .-]?[0-9]{2,4}){2,4}(?!\w)",
        _DIGITS,
        min_length=7,
    ),
    CandidateGenerator(
        "card",
        r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])",
        _DIGITS,
    ),
    CandidateGenerator(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
        _DIGITS,
    ),
    CandidateGenerator(
        "ssn", r"(?<![\w-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])", _DIGITS
    ),
    CandidateGenerator(
        "secret",
        rf"(?<![\w-])(?={'|'.join(KEY_PREFIXES)}|[A-Za-z_-]*+[0-9])[\w-]{{16,}}+",
        (*_DIGITS, *KEY_PREFIXES),
    ),
    CandidateGenerator(
        "secret", rf"""(?<=[=:][ "']{{0,2}}){_SECRET_VALUE_PATTERN}""", ("=", ":")
    ),
    CandidateGenerator(
        "secret",
        rf"""(?<=[ "'])(?<=(?i:{"|".join(PASSWORD_NAMES)})(?: is| was| to)? ["']?){_SECRET_VALUE_PATTERN}""",
        ("assw", "pwd", "assphrase", "asscode", "ontraseña", "PASS"),
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])\p{XDigit}{1,4}(?::\p{XDigit}{0,4}){2,7}(?![\w:])", (":",)
    ),
    CandidateGenerator(
        "email",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        ("[at", "(at"),
    ),
)


def generate_candidates(text: Column) -> Column:
    """Return the candidates of all generators for a non-null text. Candidates of different generators may overlap.

    Each has a ``kind``, a ``value``, a ``proven`` flag, the context ``before`` and ``after`` it, and its end offset
    in code points (``end``) and in UTF-8 bytes (``byte_end``).
    """
    prefiltered_searches = (
        F.when(
            reduce(or_, map(text.contains, hints)),
            F.array(*(_find_matches(text, generator) for generator in group)),
        )
        for hints, group in groupby(CANDIDATE_GENERATORS, attrgetter("hints"))
    )
    searches = F.concat(*(group.otherwise(F.array()) for group in prefiltered_searches))
    return F.flatten(F.transform(F.filter(searches, F.isnotnull), _add_match_offsets))


def describe(candidate: Column) -> Column:
    """Extract a candidate's format and context features as an array of doubles."""
    kind, value, before, after = (
        candidate[field] for field in ("kind", "value", "before", "after")
    )

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern))

    def is_preceded_by(keywords: tuple[str, ...]) -> Column:
        return before.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{'|'.join(keywords)})(?:\P{{L}}+\p{{L}}+){{0,2}}\P{{L}}*\z"
        )

    format_features = [
        *(kind == name for name in PII_KINDS),
        F.length(value),
        *map(
            count_matches,
            (
                "[0-9]",
                "[A-Z]",
                "[a-z]",
                "[0-9]+",
                " ",
                "-",
                r"\.",
                ":",
                "[+(]",
                r"[^\w .:+()-]",
            ),
        ),
        F.length(F.regexp_extract(value, r"\A[0-9]*", 0)),
        *map(count_matches, (r"\p{L}(?=[0-9])|[0-9](?=\p{L})", "[a-z][A-Z]", "::")),
        value.rlike(
            r"\A[(\[*]*+(?:[-_./’]?(?:\p{Lu}?\p{Ll}++|\p{Lu}{2,}+(?!\p{Ll})))++[!?()\]*]*+\z"
        ),
        value.rlike(r"\A\p{XDigit}++\z"),
        value.rlike(rf"\A(?:{'|'.join(KEY_PREFIXES)})"),
        value.rlike(
            r"\A(?:(?:19|20)\d\d[.-][01]\d[.-][0-3]\d|[0-3]\d[.-][0-3]\d[.-](?:19|20)\d\d)"
        ),
        F.when(kind == "iban", iban_remainder(value) == 1)
        .when(kind == "card", is_card(value))
        .otherwise(False),
    ]
    context_features = [
        reduce(
            or_,
            (
                (kind == name) & is_preceded_by(keywords)
                for name, keywords in CONTEXT_KEYWORDS.items()
            ),
        ),
        is_preceded_by(NON_PII_KEYWORDS),
        before.rlike(
            rf"""(?iu)(?:{"|".join(CREDENTIAL_NAMES).replace("_", "[ _-]?")})(?: is| was| to)?[ =:"']++\z"""
        ),
        before.rlike(r"""[=:][ "']*\z"""),
        before.rlike(r"[\w/.$€£-]\z|[0-9)] \z"),
        after.rlike(r"\A(?:[\w/%]|[ .,-][0-9])"),
    ]
    return F.array(
        *(feature.cast("double") for feature in format_features + context_features)
    )


def _find_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Return the matched ``values``, their validation results (``proofs``) and surrounding ``gaps``; null if none."""

    def build_result(values: Column) -> Column:
        result = F.struct(
            F.lit(generator.kind).alias("kind"),
            F.lit(generator.min_length).alias("min_length"),
            values.alias("values"),
            F.transform(values, generator.proof).alias("proofs"),
            F.split(text, generator.pattern).alias("gaps"),
        )
        return F.when(F.size(values) > 0, result)

    return let(F.regexp_extract_all(text, F.lit(generator.pattern), 0), build_result)


def _add_match_offsets(search: Column) -> Column:
    """Convert matches to candidates. Spark returns no match offsets, so they are derived from match and gap lengths."""
    values, gaps = search["values"], search["gaps"]

    def pack_lengths(value: Column, i: Column) -> Column:
        segment = F.concat(gaps[i], value)
        return F.shiftleft(F.octet_length(segment).cast("long"), 32) + F.length(segment)

    def build_candidate(packed_ends: Column, i: Column) -> Column:
        return F.struct(
            search["kind"].alias("kind"),
            values[i].alias("value"),
            search["proofs"][i].alias("proven"),
            F.right(gaps[i], F.lit(CONTEXT_CHARACTERS)).alias("before"),
            F.left(gaps[i + 1], F.lit(CONTEXT_CHARACTERS)).alias("after"),
            (packed_ends % 2**32).cast("int").alias("end"),
            F.shiftright(packed_ends, 32).cast("int").alias("byte_end"),
        )

    candidates = F.transform(
        prefix_scan(F.transform(values, pack_lengths), add), build_candidate
    )
    return F.filter(
        candidates,
        lambda candidate: F.length(candidate["value"]) >= search["min_length"],
    )
