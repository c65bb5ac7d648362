"""Derived fields of valid lines: the line total and the value tier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import order_tier, total_amount


def with_total_and_tier(valid: DataFrame) -> DataFrame:
    """Replace the placeholders with the unrounded total and its tier.

    The tier is per line, not per order, and reads the price column as a unit
    price even where it already looks like a line total.
    """
    total = total_amount(F.col("quantity"), F.col("unit_price"))
    return valid.withColumn("total_amount", total).withColumn("order_tier", order_tier(F.col("total_amount")))


def enrich_orders(valid: DataFrame) -> DataFrame:
    """Valid order lines with total and tier; the other fields pass through."""
    return with_total_and_tier(valid).select(
        "object_key",
        "line_no",
        "order_id",
        "category",
        "sub_category",
        "quantity",
        "unit_price",
        "total_amount",
        "order_tier",
    )
