"""Conform valid lines to the order table: limits, stored decimals, one line per key."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.money import order_tier, stored_price, stored_total, total_amount
from orderloom.functions.text import computed_once, split_fields
from orderloom.operators.validate import with_reject_reason
from orderloom.schema import ARRIVAL_ORDER, CONTRACT_VIOLATION, KEY, LOW_LIMIT, MEDIUM_LIMIT, TEXT_LIMITS, VALID

INF = float("inf")


def _not_finite(c: Column) -> Column:
    return F.isnan(c) | (F.abs(c) == F.lit(INF))


def contract_violation() -> Column:
    """First limit of the order table a valid line breaks, or null.

    Needs the columns order_id, category, sub_category, unit_price,
    total_amount (doubles) and stored_price, stored_total (decimals).
    Lengths count code points.
    """
    return (
        F.when(F.length("order_id") > F.lit(TEXT_LIMITS["order_id"]), F.lit("too_long_order_id"))
        .when(F.length("category") > F.lit(TEXT_LIMITS["category"]), F.lit("too_long_category"))
        .when(F.length("sub_category") > F.lit(TEXT_LIMITS["sub_category"]), F.lit("too_long_sub_category"))
        .when(_not_finite(F.col("unit_price")), F.lit("bad_price"))
        .when(F.col("stored_price").isNull(), F.lit("price_out_of_range"))
        .when(_not_finite(F.col("total_amount")), F.lit("bad_total"))
        .when(F.col("stored_total").isNull(), F.lit("total_out_of_range"))
    )


def classify_lines(
    lines: DataFrame, split: Callable[[Column], Column] = split_fields, tier_limits: tuple[float, float] = (LOW_LIMIT, MEDIUM_LIMIT)
) -> DataFrame:
    """Run every check of the load on header-skipped lines in one pass.

    All input columns pass through. Added: the five parsed fields, the
    unrounded ``total_amount`` and ``order_tier``, ``stored_price`` and
    ``stored_total`` (the decimals the table would hold), ``parse_error``,
    ``reject_reason`` (first failed parse or row rule), ``violation`` (first
    broken table limit of an otherwise valid line) and ``outcome``: the
    reject reason, ``contract_violation``, or ``valid``.
    """
    df = with_reject_reason(lines, split)
    ok = F.col("reject_reason").isNull()
    df = df.withColumn("total_amount", F.when(ok, total_amount(F.col("quantity"), F.col("unit_price"))))
    df = df.withColumns(
        {
            "order_tier": F.when(ok, order_tier(F.col("total_amount"), *tier_limits)),
            "stored_price": F.when(ok, stored_price(F.col("unit_price"))),
            "stored_total": F.when(ok, stored_total(F.col("total_amount"))),
        }
    )
    df = df.withColumn("violation", computed_once(F.when(ok, contract_violation())))
    outcome = F.coalesce(
        F.col("reject_reason"),
        F.when(F.col("violation").isNotNull(), F.lit(CONTRACT_VIOLATION)),
        F.lit(VALID),
    )
    return df.withColumn("outcome", computed_once(outcome))


def check_table_contract(enriched: DataFrame) -> DataFrame:
    """Valid, enriched lines the order table could not store, with the first broken limit."""
    df = enriched.withColumns(
        {"stored_price": stored_price(F.col("unit_price")), "stored_total": stored_total(F.col("total_amount"))}
    )
    return (
        df.withColumn("violation", computed_once(contract_violation()))
        .where(F.col("violation").isNotNull())
        .select("object_key", "line_no", "order_id", "violation")
    )


def round_money(enriched: DataFrame) -> DataFrame:
    """Price and total as stored decimals, each rounded on its own; null when not storable."""
    return enriched.select(
        "object_key",
        "line_no",
        stored_price(F.col("unit_price")).alias("unit_price"),
        stored_total(F.col("total_amount")).alias("total_amount"),
    )


def arrival_rank(order: list[str] = ARRIVAL_ORDER) -> Column:
    """1 for the latest line of each key in arrival order, 2 for the one before, ...

    Compared exactly: case, inner spaces and U+00A0 are part of the key.
    Filtering this to 1 lets Spark keep one row per key on each map task
    before the shuffle, so a key that holds a large share of all lines
    still sends only one row per task across the network.
    """
    window = Window.partitionBy(*KEY).orderBy(*[F.col(c).desc() for c in order])
    return F.row_number().over(window)


def latest_per_key(candidates: DataFrame, order: list[str] = ARRIVAL_ORDER) -> DataFrame:
    """The last valid, storable line of each (order_id, sub_category); nothing is summed."""
    return candidates.withColumn("_rank", arrival_rank(order)).where(F.col("_rank") == F.lit(1)).drop("_rank")


def overwritten_lines(candidates: DataFrame, order: list[str] = ARRIVAL_ORDER, hot_share: float = 0.001) -> DataFrame:
    """Lines that a later line of the same key displaces, with the line that wins.

    One aggregation per key yields the winning position (the greatest
    arrival-order struct) and the key's line count, combining map-side first.
    Keys holding more than ``hot_share`` of all lines are hot: there are at
    most ``1 / hot_share`` of them, so their winners are broadcast and their
    lines are matched where they are, without a shuffle. All other lines are
    joined to their winners through an ordinary shuffle, in which no key holds
    more than ``hot_share`` of the lines.
    """
    position = F.struct(*[F.col(c) for c in order])
    stats = candidates.groupBy(*KEY).agg(F.max(position).alias("_winner"), F.count(F.lit(1)).alias("_lines"))
    total = stats.select(F.sum("_lines")).scalar()
    is_hot = F.col("_lines") > total * F.lit(hot_share)
    winners = stats.select(
        *KEY,
        F.col("_winner.object_key").alias("winner_object_key"),
        F.col("_winner.line_no").alias("winner_line_no"),
        is_hot.alias("_hot"),
    )
    hot = F.broadcast(winners.where(F.col("_hot")).drop("_hot"))
    lines = candidates.select("object_key", "line_no", *KEY)
    matched = lines.join(hot, KEY, "inner").unionByName(
        lines.join(hot.select(*KEY), KEY, "left_anti").join(winners.where(~F.col("_hot")).drop("_hot"), KEY, "inner")
    )
    displaced = (F.col("object_key") != F.col("winner_object_key")) | (F.col("line_no") != F.col("winner_line_no"))
    return matched.where(displaced).select(
        "object_key",
        "line_no",
        "order_id",
        "sub_category",
        "winner_object_key",
        "winner_line_no",
        (F.col("object_key") == F.col("winner_object_key")).alias("same_object"),
    )
