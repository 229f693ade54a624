"""Numeric expressions: the duration parser and Python-compatible rounding.

Durations are parsed the way ``int(float(text))`` reads them: a decimal number
with optional sign, fraction and exponent, digits from any script, single
underscores between digits, truncated toward zero.  The result must fit BIGINT.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number after digits are mapped to ASCII: sign, integer part and/or
# fraction, optional exponent; underscores only singly between two digits.
_DIGITS = r"[0-9]++(?:_[0-9]++)*+"
DECIMAL_NUMBER = rf"^[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?\z"

PLAIN_INTEGER = r"^[+-]?[0-9]{1,19}\z"

# 2**63 as a double: values at or above it, or below -2**63, do not fit BIGINT.
_TWO_POW_63 = 9.223372036854775808e18


@functools.lru_cache(maxsize=1)
def unicode_digit_table() -> tuple[str, str]:
    """Pairs of strings for ``translate``: every non-ASCII Unicode decimal digit and its ASCII value.

    Built from the Unicode database by rule (category Nd) rather than listed.
    """
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def ascii_digits(c: Column) -> Column:
    """Map decimal digits of every script to ASCII ``0``-``9`` (text that is all ASCII is returned as is)."""
    src, dst = unicode_digit_table()
    return F.when(F.length(c) == F.octet_length(c), c).otherwise(F.translate(c, src, dst))


def parse_duration(stripped: Column) -> Column:
    """BIGINT minutes from an already stripped duration field, or null when it is not a valid number.

    ``nan``, ``inf``, hexadecimal floats, type suffixes and values outside BIGINT
    give null; ``12.9`` gives 12 and ``-3.9`` gives -3.
    """
    text = ascii_digits(stripped)
    digits = F.regexp_replace(text, "_", "")
    value = digits.try_cast("double")
    fits = (value >= F.lit(-_TWO_POW_63)) & (value < F.lit(_TWO_POW_63))
    exact = digits.try_cast("decimal(38,18)").try_cast("bigint")
    general = F.when(text.rlike(DECIMAL_NUMBER) & fits, F.coalesce(exact, value.try_cast("bigint")))
    # Plain integers are cast directly: doubles are exact only up to 15 digits.
    return F.when(text.rlike(PLAIN_INTEGER), text.try_cast("bigint")).otherwise(general)


def round_half_even_exact(x: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals from its exact binary value, halves to even.

    This is what Python's ``round(x, d)`` and ``'%.Nf'`` formatting do; Spark's
    ``round`` rounds halves up and ``bround`` rounds the decimal text, so both
    differ on some quotients (81/8 must give 10.12, 107/40 must give 2.67).
    ``format_number`` formats the exact value half-even; its grouping commas are removed.
    """
    return F.translate(F.format_number(x, digits), ",", "").cast("double")


def fixed_text(x: Column, digits: int) -> Column:
    """Text of a double with exactly ``digits`` decimals, rounded as ``round_half_even_exact``, no separators."""
    return F.translate(F.format_number(x, digits), ",", "")


def hours_2dp(minutes: Column) -> Column:
    """Minutes as hours rounded to 2 decimals (whole minutes over 60 never tie)."""
    return F.round(minutes / F.lit(60.0), 2).cast("double")
