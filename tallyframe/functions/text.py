"""Whitespace handling that matches Python's ``str.split()`` and ``str.strip()``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python treats as whitespace, as a Java regex class: tab, line feed,
# vertical tab, form feed, carriage return, the separators U+001C-U+001F, space, U+0085,
# no-break space U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and
# ideographic space U+3000. Zero-width characters are not whitespace.
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"


def strip_unicode(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def split_tokens(text: Column) -> Column:
    """Array of the tokens between runs of Unicode whitespace, empty pieces dropped."""
    pieces = F.split(text, f"{WHITESPACE_CLASS}+")
    return F.filter(pieces, lambda piece: piece != F.lit(""))
