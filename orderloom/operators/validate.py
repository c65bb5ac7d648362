"""Row rules for parsed order lines, and the quarantine of dropped lines.

The rules run in a fixed order and the first failure names the reason. Text
rules test the trimmed fields, so a field of spaces or tabs is empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import computed_once, split_fields
from orderloom.operators.parse import with_parsed_fields


def rules() -> list[tuple[str, Column]]:
    """(reason, failing condition) pairs in the order they are checked.

    Each condition is false for a passing row; a price of zero, -0.0, NaN or
    positive infinity passes, negative infinity fails.
    """
    return [
        ("empty_order_id", F.col("order_id") == F.lit("")),
        ("empty_category", F.col("category") == F.lit("")),
        ("empty_sub_category", F.col("sub_category") == F.lit("")),
        ("non_positive_quantity", F.col("quantity") <= F.lit(0)),
        ("negative_unit_price", F.col("unit_price") < F.lit(0.0)),
    ]


RULE_REASONS = {
    "require_order_id": "empty_order_id",
    "require_category": "empty_category",
    "require_sub_category": "empty_sub_category",
    "require_positive_quantity": "non_positive_quantity",
    "require_non_negative_price": "negative_unit_price",
}


def rule_failure() -> Column:
    """The first failing rule's reason, or null when every rule passes."""
    chain = None
    for reason, failing in rules():
        chain = F.when(failing, F.lit(reason)) if chain is None else chain.when(failing, F.lit(reason))
    return chain


def check_rule(parsed: DataFrame, rule: str, *extra: str) -> DataFrame:
    """Apply one named rule to every parsed line: ``passes`` per line."""
    reason = RULE_REASONS[rule]
    failing = dict(rules())[reason]
    return parsed.select("object_key", "line_no", *extra, (~failing).alias("passes"))


def validate_orders(parsed_ok: DataFrame) -> DataFrame:
    """Parsed lines that pass all five rules, columns unchanged."""
    return parsed_ok.where(rule_failure().isNull())


def with_reject_reason(lines: DataFrame, split: Callable[[Column], Column] = split_fields) -> DataFrame:
    """Parse the lines and name the first failed check, or null for valid lines."""
    parsed = with_parsed_fields(lines, split)
    reason = F.coalesce(F.col("parse_error"), rule_failure())
    return parsed.withColumn("reject_reason", computed_once(reason))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every header-skipped line that parsing or validation drops, with its reason.

    The line text is kept exactly as stored, so the quarantine can be replayed.
    """
    return (
        with_reject_reason(lines.select("object_key", "line_no", "line"))
        .where(F.col("reject_reason").isNotNull())
        .select("object_key", "line_no", "line", "reject_reason")
    )
