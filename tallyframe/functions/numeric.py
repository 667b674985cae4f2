"""Parsing of dirty numeric text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.functions.text import WHITESPACE_CLASS

# An underscore that is not between two ASCII digits.
MISPLACED_UNDERSCORE = r"(?:^|[^0-9])_|_(?:[^0-9]|$)"
# Digits that single underscores may part. The possessive ``+`` keeps Java from recursing once per group.
_DIGITS = r"[0-9]++(?:_[0-9]++)*+"
# Optional sign, digits with an optional decimal point (at least one digit), optional exponent;
# whitespace around the number stays outside the group.
DECIMAL_LINE = (
    rf"^{WHITESPACE_CLASS}*([+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?){WHITESPACE_CLASS}*$"
)
# Optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def without_underscores(text: Column) -> Column:
    """``text`` without the underscores that may part digits, or null if one is misplaced."""
    return F.when(~text.rlike(MISPLACED_UNDERSCORE), F.regexp_replace(text, "_", ""))


def parse_double(raw: Column) -> Column:
    """The finite double a line holds, or null.

    The pattern is checked first because Spark's own cast accepts forms such as ``1d``,
    ``0x1p3``, ``nan`` and ``inf``. The cast rounds overflow to infinity, which becomes null. Each
    step names the one before it once, so a line is matched once.
    """
    number = F.translate(F.regexp_extract(raw, DECIMAL_LINE, 1), "_", "").try_cast("double")
    return F.nullif(F.nullif(number, F.lit(float("inf"))), F.lit(float("-inf")))
