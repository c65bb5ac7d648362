"""Keyed merge of conformed order rows into the order table, and what it changes."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.schema import KEY, TARGET_COLUMNS, TARGET_SCHEMA, TEXT_LIMITS


def run_stamp(run_ts: dt.datetime | str | Column) -> Column:
    """One ``processed_at`` value for a whole load (or micro-batch).

    A datetime or text without a zone is taken as UTC, whatever the session's
    time zone.
    """
    if isinstance(run_ts, Column):
        return run_ts.cast("timestamp")
    if isinstance(run_ts, dt.datetime):
        if run_ts.tzinfo is not None:
            run_ts = run_ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
        run_ts = run_ts.strftime("%Y-%m-%d %H:%M:%S.%f")
    text = str(run_ts)
    if not _has_zone(text):
        text += "+00:00"
    return F.lit(text).cast("timestamp")


def _has_zone(text: str) -> bool:
    tail = text[10:]
    return tail.endswith("Z") or "+" in tail or tail.count("-") > 0


def to_table_rows(winners: DataFrame, run_ts) -> DataFrame:
    """Winning lines in the order table's shape, stamped with the load time.

    Expects ``stored_price`` and ``stored_total`` next to the order fields, as
    produced by ``classify_lines``.
    """
    return winners.select(
        "order_id",
        "category",
        "sub_category",
        "quantity",
        F.col("stored_price").alias("unit_price"),
        F.col("stored_total").alias("total_amount"),
        "order_tier",
        run_stamp(run_ts).alias("processed_at"),
    )


def required(c: str) -> Column:
    """The column, failing the job if it holds a null; typed as non-nullable.

    The fallback literal after the null check is never used; it only lets
    Spark type the column NOT NULL.
    """
    dtype = TARGET_SCHEMA[c].dataType
    guarded = F.when(F.col(c).isNull(), F.raise_error(F.lit(f"null in NOT NULL column {c}")).cast(dtype)).otherwise(
        F.col(c)
    )
    return F.coalesce(guarded, _placeholder(dtype)).alias(c)


def _placeholder(dtype) -> Column:
    """A non-null literal of ``dtype`` whose cast cannot fail."""
    name = dtype.simpleString()
    if name == "string":
        return F.lit("")
    if name == "timestamp":
        return F.lit(dt.datetime(1970, 1, 1))
    if name.startswith("decimal"):
        return F.lit(decimal.Decimal("0")).cast(dtype)
    return F.lit(0).cast(dtype)


def as_table(df: DataFrame) -> DataFrame:
    """Order-table columns in table order, with the table's NOT NULL typing."""
    return df.select(*[required(c) for c in TARGET_COLUMNS])


def upsert(target: DataFrame, incoming: DataFrame) -> DataFrame:
    """Insert new keys, overwrite matched keys entirely, keep every other row.

    ``incoming`` must hold one row per key. A left anti join keeps the target
    rows no incoming row replaces; adaptive execution broadcasts the incoming
    side when it is small, so the target is then read once without a shuffle.
    """
    kept = target.select(*TARGET_COLUMNS).join(incoming.select(*KEY), KEY, "left_anti")
    return kept.select(*TARGET_COLUMNS).unionByName(incoming.select(*TARGET_COLUMNS))


def checked_rows(incoming: DataFrame) -> DataFrame:
    """Incoming table rows, failing the job on a row the table could not store.

    The check runs inside the write itself (``raise_error``), so it costs no
    extra pass over the data.
    """
    too_long = None
    for column, limit in TEXT_LIMITS.items():
        cond = F.length(column) > F.lit(limit)
        too_long = cond if too_long is None else (too_long | cond)
    message = F.raise_error(F.lit("incoming row breaks a text limit of the order table")).cast("string")
    checked_id = F.when(too_long, message).otherwise(F.col("order_id")).alias("order_id")
    return incoming.select(checked_id, *[c for c in TARGET_COLUMNS if c != "order_id"])


def upsert_in_one_pass(target: DataFrame, incoming: DataFrame) -> DataFrame:
    """The same merge as ``upsert`` with ``incoming`` evaluated once.

    Table and incoming rows are unioned and each key keeps its incoming row
    if it has one. This shuffles the table too, but when ``incoming`` is an
    expensive lazy plan (a whole feed's winners) and cannot be persisted, it
    avoids computing that plan twice.
    """
    both = target.select(*TARGET_COLUMNS, F.lit(0).alias("_incoming")).unionByName(
        incoming.select(*TARGET_COLUMNS, F.lit(1).alias("_incoming"))
    )
    first = Window.partitionBy(*KEY).orderBy(F.col("_incoming").desc())
    return both.withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") == 1).select(*TARGET_COLUMNS)


def assert_unique_keys(incoming: DataFrame) -> None:
    """Fail when two incoming rows share a key, instead of picking one of them."""
    dup = incoming.groupBy(*KEY).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"incoming rows repeat key {tuple(dup[0][k] for k in KEY)}")


def stamp_processed_at(target: DataFrame, winners: DataFrame, run_ts) -> DataFrame:
    """processed_at per key after the load: the load time where a line won, else the stored stamp."""
    w = winners.select(*KEY).withColumn("_won", F.lit(True))
    joined = target.select(*KEY, "processed_at").join(w, KEY, "full_outer")
    stamp = F.when(F.col("_won"), run_stamp(run_ts)).otherwise(F.col("processed_at"))
    return joined.select(*KEY, stamp.alias("processed_at"))


def merge_outcome(target: DataFrame, incoming: DataFrame) -> DataFrame:
    """Each key of the load or the table as inserted, updated, same or untouched.

    ``incoming`` holds the load's winners with stored decimals as
    ``unit_price`` and ``total_amount``.
    """
    old = target.select(
        *KEY,
        F.col("category").alias("old_category"),
        F.col("quantity").alias("old_quantity"),
        F.col("unit_price").alias("old_price"),
        F.col("total_amount").alias("old_total"),
        F.col("order_tier").alias("old_tier"),
        F.lit(True).alias("_old"),
    )
    new = incoming.select(
        *KEY,
        F.col("category").alias("new_category"),
        F.col("quantity").alias("new_quantity"),
        F.col("unit_price").alias("new_price"),
        F.col("total_amount").alias("new_total"),
        F.col("order_tier").alias("new_tier"),
        F.lit(True).alias("_new"),
    )
    joined = old.join(new, KEY, "full_outer")
    same = (
        (F.col("old_category") == F.col("new_category"))
        & (F.col("old_quantity") == F.col("new_quantity"))
        & (F.col("old_price") == F.col("new_price"))
        & (F.col("old_total") == F.col("new_total"))
        & (F.col("old_tier") == F.col("new_tier"))
    )
    outcome = (
        F.when(F.col("_old").isNull(), F.lit("inserted"))
        .when(F.col("_new").isNull(), F.lit("untouched"))
        .when(same, F.lit("same"))
        .otherwise(F.lit("updated"))
    )
    return joined.select(
        *KEY,
        outcome.alias("outcome"),
        "old_category",
        "new_category",
        "old_total",
        "new_total",
        "old_tier",
        "new_tier",
    )


def category_changes(target: DataFrame, winners: DataFrame) -> DataFrame:
    """Keys in both the table and the load whose category the upsert overwrites."""
    old = target.select(*KEY, F.col("category").alias("old_category"))
    new = winners.select(*KEY, F.col("category").alias("new_category"))
    return old.join(new, KEY, "inner").where(F.col("old_category") != F.col("new_category"))
