"""Strict number grammars for the quantity and price fields.

Spark's casts accept more than the order format allows (``nan``, ``inf``,
trailing control characters), so a regular-expression guard decides what is a
number and ``try_cast`` computes its value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal integer: optional sign, one or more ASCII digits, nothing else.
INT_PATTERN = r"\A[+-]?[0-9]+\z"

# Floating literal as accepted for prices: an optionally signed decimal number
# (digits with an optional point, at least one digit, optional exponent) with
# an optional d/D/f/F suffix, or a hexadecimal float with a binary exponent,
# or NaN / Infinity in exactly that case.
DOUBLE_PATTERN = (
    r"\A[+-]?(?:NaN|Infinity"
    r"|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?"
    r"|0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?"
    r")\z"
)


def parse_int(c: Column) -> Column:
    """32-bit integer, or null when the text is not a plain decimal integer in range."""
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def parse_double(c: Column) -> Column:
    """Nearest double of a strict floating literal, or null when it is not one."""
    return F.when(c.rlike(DOUBLE_PATTERN), c.try_cast("double"))
