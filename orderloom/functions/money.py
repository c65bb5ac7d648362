"""Line totals, value tiers and conversion to the stored decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderloom.schema import LOW_LIMIT, MEDIUM_LIMIT, PRICE_TYPE, TOTAL_TYPE


def total_amount(quantity: Column, unit_price: Column) -> Column:
    """Quantity times unit price in double arithmetic, unrounded."""
    return quantity.cast("double") * unit_price


def order_tier(total: Column, low_limit: float = LOW_LIMIT, medium_limit: float = MEDIUM_LIMIT) -> Column:
    """LOW below 100, MEDIUM below 1000 (unless other limits are given), else HIGH (NaN and infinity are HIGH).

    Uses the unrounded total: 3 x 33.3333 is LOW though it is stored as 100.00.
    """
    return (
        F.when(total < F.lit(low_limit), F.lit("LOW"))
        .when(total < F.lit(medium_limit), F.lit("MEDIUM"))
        .otherwise(F.lit("HIGH"))
    )


def to_stored_decimal(c: Column, dtype: T.DecimalType) -> Column:
    """Convert a double as a database does when storing it in NUMERIC(p, s).

    The double is first written with 15 significant digits, then rounded half
    away from zero to the scale, so 3.3449999999999998 is stored as 3.35. A
    plain cast rounds the binary value and would give 3.34. NaN, infinities
    and values too large for the precision become null.

    A text of up to 16 characters, point included, has no more than 15 digits,
    so formatting would not change it. That holds for nearly all prices.
    """
    text = c.cast("string")
    return F.when(F.length(text) <= F.lit(16), text).otherwise(F.format_string("%.15g", c)).try_cast(dtype)


def stored_price(c: Column) -> Column:
    """Unit price as stored: decimal(12,4)."""
    return to_stored_decimal(c, PRICE_TYPE)


def stored_total(c: Column) -> Column:
    """Line total as stored: decimal(14,2)."""
    return to_stored_decimal(c, TOTAL_TYPE)
