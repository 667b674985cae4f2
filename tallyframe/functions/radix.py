"""Binary and hexadecimal forms of integers of any length, in fixed-width two's complement."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.functions.numeric import INTEGER_PATTERN, without_underscores
from tallyframe.functions.text import strip_unicode

# Marker written in place of a conversion for a line that is not an integer.
INVALID_MARK = "#VALUE!"


def residue(raw: Column, bits: int) -> Column:
    """``v mod 2**bits`` of the integer a line holds, or null when it is not an integer.

    Up to 18 digits the value is cast to a long; longer digit strings are folded digit by
    digit modulo ``2**bits``, so no length overflows.
    """
    modulus = 1 << bits
    text = without_underscores(strip_unicode(raw))
    valid = text.rlike(INTEGER_PATTERN)
    negative = text.startswith("-")
    digits = F.regexp_replace(text, "^[+-]", "")
    folded = F.aggregate(
        F.split(digits, ""),
        F.lit(0).cast("long"),
        lambda acc, d: (acc * 10 + d.cast("long")) % F.lit(modulus),
    )
    magnitude = F.when(F.length(digits) <= 18, digits.cast("long") % F.lit(modulus)).otherwise(folded)
    signed = F.when(negative, F.pmod(-magnitude, F.lit(modulus))).otherwise(magnitude)
    return F.when(valid, signed)


def radix_columns(raw: Column, bin_bits: int = 10, hex_bits: int = 40) -> tuple[Column, Column]:
    """(bin, hex) strings: low ``bin_bits`` in binary, low ``hex_bits`` in upper-case hex."""
    if hex_bits < bin_bits:
        raise ValueError("hex_bits must be at least bin_bits")
    r = residue(raw, hex_bits)
    bin_str = F.bin(F.pmod(r, F.lit(1 << bin_bits)))
    hex_str = F.upper(F.hex(r))
    return (
        F.coalesce(bin_str, F.lit(INVALID_MARK)),
        F.coalesce(hex_str, F.lit(INVALID_MARK)),
    )
