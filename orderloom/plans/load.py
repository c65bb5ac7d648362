"""The order load: inbox objects in, a new version of the keyed order table out.

Steps, in order:

1. read every object below the inbox as text lines with their places;
2. set each object's first physical line (the header slot) aside;
3. classify each remaining line: parse error, failed row rule, broken table
   limit, or valid (one pass of JVM expressions, no Python per row);
4. write the dropped lines to the quarantine with their reason;
5. keep the last valid line of each (order_id, sub_category) in arrival order
   (object time, object key, place in the object);
6. convert amounts to the stored decimals and stamp the load time;
7. merge into the newest published table version and publish the result as
   the next version.

The classified lines feed both the quarantine and the merge, so they are
persisted once; a lost executor's share is recomputed from the inbox, which
gives the same lines and the same places. Only dropped lines of large objects
are joined to anything, to learn their line numbers.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators import conform, merge
from orderloom.schema import ARRIVAL_ORDER, FIRST_LINE, LOW_LIMIT, MEDIUM_LIMIT, VALID
from orderloom.sinks.quarantine import write_quarantine
from orderloom.sinks.table import VersionedTable
from orderloom.sources.text_lines import WHOLE_FILE_LIMIT, number_placed, placed_lines

# Columns of a classified line that the quarantine and the merge need.
STAGED_COLUMNS = [
    "object_key",
    "place",
    "line_no",
    "split",
    "modified_at",
    "line",
    "outcome",
    "order_id",
    "category",
    "sub_category",
    "quantity",
    "unit_price",
    "total_amount",
    "order_tier",
    "stored_price",
    "stored_total",
]


@dataclass
class LoadResult:
    """What a load published: the table version, and its rows for inspection."""

    version: int
    table: DataFrame


def classify_inbox_lines(
    spark: SparkSession, inbox: str, whole_file_limit: int = WHOLE_FILE_LIMIT, tier_limits: tuple[float, float] = (LOW_LIMIT, MEDIUM_LIMIT)
) -> DataFrame:
    """Placed lines of every inbox object with their outcome and conformed values.

    An object's first line has the outcome ``first_line``, whatever it holds.
    """
    classified = conform.classify_lines(placed_lines(spark, inbox, whole_file_limit=whole_file_limit), tier_limits=tier_limits)
    outcome = F.when(F.col("place") == F.lit(0), F.lit(FIRST_LINE)).otherwise(F.col("outcome"))
    classified = classified.withColumn("outcome", outcome)
    # Only dropped lines need their text (for the quarantine); valid lines are
    # kept as typed fields, which keeps the persisted frame small.
    kept_text = F.when(~F.col("outcome").isin(VALID, FIRST_LINE), F.col("line")).alias("line")
    return classified.select(*[kept_text if c == "line" else c for c in STAGED_COLUMNS])


def dropped_lines(classified: DataFrame) -> DataFrame:
    """Quarantine rows: every line that is not valid, with its first failed check."""
    return classified.where(F.col("outcome") != F.lit(VALID)).select(
        "object_key", "line_no", "line", F.col("outcome").alias("reject_reason")
    )


def dropped_placed_lines(classified: DataFrame) -> DataFrame:
    """Quarantine rows of placed lines, with their line numbers."""
    return dropped_lines(number_placed(classified.where(~F.col("outcome").isin(VALID, FIRST_LINE)), classified))


def by_place(order: list[str]) -> list[str]:
    """An arrival order that goes by the lines' places instead of their numbers."""
    return ["place" if name == "line_no" else name for name in order]


def incoming_rows(classified: DataFrame, run_ts, order: list[str] = ARRIVAL_ORDER) -> DataFrame:
    """One table row per key: its last valid line, with stored decimals and the load stamp."""
    valid = classified.where(F.col("outcome") == F.lit(VALID))
    return merge.to_table_rows(conform.latest_per_key(valid, order), run_ts)


def merge_into(table: VersionedTable, incoming: DataFrame, base: DataFrame | None = None, is_new: bool = False) -> int:
    """Upsert ``incoming`` (one row per key) into the newest version and publish the next.

    A table that was just made (``is_new``) has no rows to keep or replace, so
    the incoming ones are all of the next version.

    The incoming rows feed both the anti join and the union of the merge, so
    they are persisted for the write: the shuffle that picks them runs once.
    """
    if is_new:
        return table.publish(incoming)
    target = table.read() if base is None else base
    incoming = incoming.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return table.publish(merge.upsert(target, incoming))
    finally:
        incoming.unpersist()


def load_orders(
    spark: SparkSession,
    inbox: str,
    table_location: str,
    run_ts: dt.datetime | str,
    quarantine_location: str | None = None,
    create_if_absent: bool = True,
    order: list[str] = ARRIVAL_ORDER,
    base: DataFrame | None = None,
    whole_file_limit: int = WHOLE_FILE_LIMIT,
    tier_limits: tuple[float, float] = (LOW_LIMIT, MEDIUM_LIMIT),
) -> LoadResult:
    """Load every object below ``inbox`` into the order table at ``table_location``.

    ``run_ts`` stamps every row the load writes. When ``quarantine_location``
    is given, dropped lines are written there (replacing an earlier attempt of
    the same load). Running the same load again changes only processed_at.
    ``base`` replaces the newest version as the table the load merges into,
    for a first load on top of an existing order table stored elsewhere.
    Objects over ``whole_file_limit`` bytes are shared by several tasks.
    ``tier_limits`` are the totals from which a line is MEDIUM and HIGH; after
    changing them, ``upkeep.retier`` brings the rows of earlier loads in line.
    """
    table = VersionedTable(spark, table_location)
    is_new = create_if_absent and base is None and table.create_if_absent()
    classified = classify_inbox_lines(spark, inbox, whole_file_limit, tier_limits).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if quarantine_location:
            write_quarantine(dropped_placed_lines(classified), quarantine_location)
        version = merge_into(table, incoming_rows(classified, run_ts, by_place(order)), base=base, is_new=is_new)
    finally:
        classified.unpersist()
    return LoadResult(version, table.read(version))


def upsert_rows(
    spark: SparkSession, table_location: str, incoming: DataFrame, check_unique: bool = True
) -> LoadResult:
    """Merge conformed rows (the table's eight columns) into the table as a new version.

    Incoming keys must be unique; with ``check_unique`` a repeated key fails
    the write instead of picking one row. Rows breaking the table's limits
    or holding nulls fail the write as well.
    """
    table = VersionedTable(spark, table_location)
    checked = merge.checked_rows(incoming).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if check_unique:
            merge.assert_unique_keys(checked)
        version = merge_into(table, checked)
    finally:
        checked.unpersist()
    return LoadResult(version, table.read(version))


def load_orders_jdbc(
    spark: SparkSession,
    inbox: str,
    target,
    run_ts: dt.datetime | str,
    quarantine_location: str | None = None,
    batch_size: int = 100,
    max_retries: int = 3,
) -> int:
    """The load with a database table as target: same checks, merge inside the database.

    ``target`` is a ``orderloom.sinks.jdbc.JdbcTarget``. Returns the write
    attempts used.
    """
    from orderloom.sinks.jdbc import upsert_jdbc

    classified = classify_inbox_lines(spark, inbox).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if quarantine_location:
            write_quarantine(dropped_placed_lines(classified), quarantine_location)
        rows = merge.checked_rows(incoming_rows(classified, run_ts, by_place(ARRIVAL_ORDER)))
        return upsert_jdbc(spark, rows, target, batch_size=batch_size, max_retries=max_retries)
    finally:
        classified.unpersist()
