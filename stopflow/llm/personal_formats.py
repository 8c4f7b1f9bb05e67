"""PII patterns: strict formats, high-recall candidate patterns, and features for classifying the candidates.

The patterns use lookbehinds and possessive quantifiers, so long runs of letters or digits are scanned in linear time
without overflowing the stack.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from stopflow.functions.once import bind_once

CONTEXT_CHARS = 32
IPV4_PATTERN = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Validate the Luhn checksum, which replaces every second digit from the right with the digit sum of its double."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .try_cast("long")
        )

    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    return F.aggregate(terms, F.lit(0).cast("long"), lambda acc, x: acc + x) % 10 == 0


def _is_card(value: Column) -> Column:
    return bind_once(
        extract_digits(value),
        lambda digits: F.length(digits).between(16, 19) & passes_luhn(digits),
    )


@dataclass(frozen=True)
class Format:
    """A regex `pattern` and a `valid` check for its matches. Only texts containing one of `clues` can match."""

    kind: str
    pattern: str
    clues: tuple[str, ...]
    valid: Callable[[Column], Column] = F.isnotnull


DIGITS = tuple("0123456789")

STRICT_FORMATS = (
    Format(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        ("@",),
    ),
    Format(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        DIGITS,
        lambda value: value.rlike(IPV4_PATTERN),
    ),
    Format("card", r"[0-9](?:[\x20-]?[0-9])++", DIGITS, _is_card),
    Format(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        ("+",),
        lambda value: F.length(extract_digits(value)).between(8, 15),
    ),
)

_NAME = r"[\p{L}\p{N}._%+'-]"
_LABEL = r"[\p{L}\p{N}-]++"
CANDIDATE_FORMATS = (
    Format(
        "email",
        rf"(?<!{_NAME}){_NAME}++ ?(?:@|[\[(]at[\])]) ?{_LABEL}(?:(?:\.| ?[\[(]dot[\])] ?){_LABEL})*+",
        ("@", "[at]", "(at)"),
    ),
    Format(
        "email", rf"(?<!{_NAME}){_NAME}++ at {_LABEL}(?: dot {_LABEL})++", (" dot ",)
    ),
    Format(
        "ip", r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])", DIGITS
    ),
    Format(
        "ip", r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}(?!\w)", (":",)
    ),
    Format(
        "card",
        r"(?<![0-9])[0-9]{4}([ .-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
        DIGITS,
    ),
    Format("card", r"(?<![0-9])[0-9]{4}([ .-]?)[0-9]{6}\1[0-9]{3,5}(?![0-9])", DIGITS),
    Format(
        "phone",
        r"(?<![0-9])(?:\+?1[ .-]?)?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
        DIGITS,
    ),
    Format(
        "phone", r"(?<![0-9])[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?![0-9])", DIGITS
    ),
    Format(
        "national_id", r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])", DIGITS
    ),
)

# Context keywords for each PII kind, and negative keywords that indicate non-PII numbers.
CUES = {
    "email": "e-?mail|contact|write|reach",
    "ip": "ip|host|client|address|login|server",
    "card": "card|visa|mastercard|amex|credit|debit|paid",
    "phone": "phone|tel|telephone|call|mobile|cell|fax|reach",
    "national_id": "ssn|social|taxpayer",
}
NEGATIVE_CUES = "order|invoice|isbn|serial|ticket|tracking|part|ref|version|release|build|section|total|install"


def features(kind: Column, match: Column) -> Column:
    """Build a feature vector from the format of a match's `value` and the context `before` and `after` it."""
    value = match.value
    before = F.lower(match.before)
    after = match.after
    cue_map = F.create_map(
        *[
            F.lit(item)
            for name, words in CUES.items()
            for item in (name, rf"\b(?:{words})\b")
        ]
    )
    format_features = [
        F.length(value),
        F.length(extract_digits(value)),
        *[
            F.regexp_count(value, F.lit(pat))
            for pat in ("[0-9]+", r"\p{L}", r"\.", "-", " ", ":", "/", "[+(]", "::")
        ],
        F.length(F.regexp_extract(value, "[0-9]+", 0)),
        F.length(F.regexp_extract(F.reverse(value), "[0-9]+", 0)),
        F.ascii(extract_digits(value)),
        passes_luhn(extract_digits(value)),
        F.translate(value, "[]", "").rlike(IPV4_PATTERN),
        value.rlike(r"(?:\.|dot\W{1,2})\p{L}{2,12}$"),
        value.rlike(r"^(?:19|20)[0-9]{2}[ ./-]|[./-][01]?[0-9][./-](?:19|20)[0-9]{2}"),
    ]
    context_features = [
        F.regexp_like(before, cue_map[kind]),
        before.rlike(rf"\b(?:{NEGATIVE_CUES})\b"),
        before.rlike(r"(?:[\w$€£#+(]|[0-9)][ .,:/-])\z"),
        after.rlike(r"^(?:[\w%]|[.,:/-][0-9])"),
        after.rlike(r"^ [0-9]"),
    ]
    columns = [*[kind == name for name in CUES], *format_features, *context_features]
    return F.array(
        *[F.coalesce(column.cast("double"), F.lit(0.0)) for column in columns]
    )
