"""Text handling of order lines: whitespace trimming and comma splitting."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as the line parser sees it: the 33 characters U+0000 to U+0020
# (control characters, tab, CR, LF and space). U+00A0 and U+FEFF are content.
WS = "".join(chr(code) for code in range(0x21))


def strip_ws(c: Column) -> Column:
    """Remove every leading and trailing character in U+0000..U+0020.

    Spark's one-argument ``trim`` strips spaces only, so tabs, CR and other
    control characters need the explicit trim set.
    """
    return F.btrim(c, F.lit(WS))


def is_blank(line: Column) -> Column:
    """True when nothing is left of the line after stripping whitespace.

    Stripping the left end is enough, and stops at the first other character.
    """
    return F.ltrim(line, F.lit(WS)) == F.lit("")


def split_fields(line: Column) -> Column:
    """Split on every comma, keeping empty and trailing fields.

    Quotes are ordinary characters: ``"a,b"`` gives two fields.
    """
    return F.split(line, ",", -1)


def fold(c: Column) -> Column:
    """Text without regard to the case of A-Z and to outer white space, U+00A0 included."""
    return F.btrim(F.translate(c, ascii_uppercase, ascii_lowercase), F.lit(WS + "\u00a0"))


def computed_once(c: Column) -> Column:
    """``c`` unchanged, but opaque to filter push-down.

    Spark pushes a filter below the projection that computes its column by
    substituting the column's expression, once per reference. For the chained
    checks of an order line that copies the whole chain hundreds of times into
    the filter. Guarding the value with an always-true condition on
    ``spark_partition_id()`` (never negative) makes the projection
    non-deterministic, so a filter on the column is applied after it is
    computed, once per row.
    """
    return F.when(F.spark_partition_id() >= F.lit(0), c)
