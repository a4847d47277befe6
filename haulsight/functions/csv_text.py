"""Strict validation and parsing of a single CSV line.

Spark's CSV reader accepts stray quotes and loose number formats, and cannot report which field is invalid.
Lines that need a rejection reason are therefore validated with these regular expressions, whose
possessive quantifiers keep matching linear in the length of the line.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_LEAP_YEAR = r"(?:\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00)"
_DAY_OF_ANY_YEAR = r"(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# A valid `YYYY-MM-DD` calendar date with an optional ` HH:MM:SS`.
DATE_PATTERN = (
    rf"(?!0000)(?:\d{{4}}-{_DAY_OF_ANY_YEAR}|{_LEAP_YEAR}-02-29)(?: {_TIME})?"
)
# A plain decimal number, or `NaN`.
AMOUNT_PATTERN = r"-?\d++(?:\.\d++)?|NaN"
# A field is either quoted, with inner quotes doubled, or contains no quotes or commas.
ANY_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
# Options that make a doubled quote the only escape sequence in Spark's CSV parser.
QUOTE_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}


def matches(text: Column, pattern: str) -> Column:
    """Return whether `text` fully matches `pattern`."""
    return text.rlike(rf"\A(?:{pattern})\z")


def field_pattern(value_pattern: str | None = None, required: bool = False) -> str:
    """Build a regex for an optionally quoted field matching `value_pattern` (default: any value).

    The field may also be empty unless `required` is true.
    """
    pattern = (
        ANY_FIELD_PATTERN
        if value_pattern is None
        else f'{value_pattern}|"(?:{value_pattern})?"|'
    )
    return rf'(?!(?:"")?(?:,|\z))(?:{pattern})' if required else f"(?:{pattern})"


def has_fields(line: Column, field_patterns: Iterable[str]) -> Column:
    """Return whether the line consists of exactly the given fields, each a regex from `field_pattern`."""
    return matches(line, ",".join(field_patterns))


def split_fields(line: Column, field_names: Iterable[str]) -> Column:
    """Parse a well-formed line into a struct of untrimmed strings. Empty fields, quoted or not, become null."""
    return F.from_csv(
        line, ", ".join(f"{name} string" for name in field_names), QUOTE_ESCAPE_OPTIONS
    )
