"""Column -> Column expressions used by the load; all run inside the JVM."""

from orderloom.functions.money import order_tier, stored_price, stored_total, to_stored_decimal, total_amount
from orderloom.functions.numbers import parse_double, parse_int
from orderloom.functions.text import WS, is_blank, split_fields, strip_ws

__all__ = [
    "WS",
    "is_blank",
    "order_tier",
    "parse_double",
    "parse_int",
    "split_fields",
    "stored_price",
    "stored_total",
    "strip_ws",
    "to_stored_decimal",
    "total_amount",
]
