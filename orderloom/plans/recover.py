"""Replay the quarantine: repair rejected lines whose meaning is plain and load them late.

A repaired line is loaded as if it had been right from the start: it competes
with all valid lines of its key by its own place in the feed, so it never
displaces a later one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.text import strip_ws
from orderloom.operators import conform, merge
from orderloom.plans import feed, reports
from orderloom.schema import ARRIVAL_ORDER, CONTRACT_VIOLATION, KEY, VALID
from orderloom.session import scratch_path
from orderloom.sinks.quarantine import write_quarantine
from orderloom.sinks.table import VersionedTable

REPLAY_TS = "2024-06-03 00:00:00"
QUOTE = '"'


def split_outside_quotes(line: Column) -> Column:
    """Split at the commas that an even number of double quotes stands before.

    Every second part between quotes is outside of them. Its commas become line
    breaks, which a line has none of, and the line is split there.
    """
    parts = F.transform(F.split(line, QUOTE, -1), lambda part, k: F.when(k % 2 == 0, F.replace(part, F.lit(","), F.lit("\n"))).otherwise(part))
    return F.split(F.array_join(parts, QUOTE), "\n", -1)


def _unquoted(field: Column) -> Column:
    quoted = (F.length(field) >= 2) & field.startswith(QUOTE) & field.endswith(QUOTE)
    inner = F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit(QUOTE * 2), F.lit(QUOTE))
    return F.when(quoted, strip_ws(inner)).otherwise(field)


def repaired_fields(line: Column) -> Column:
    """The fields of a line as it was meant.

    Quotes group and are taken off, an empty sixth field goes, a whole quantity
    may have zeros after a point, and a price a dollar sign before it.
    """
    fields = F.transform(split_outside_quotes(line), strip_ws)
    extra = (F.size(fields) == 6) & (F.get(fields, F.lit(5)) == "")
    fields = F.transform(F.when(extra, F.slice(fields, 1, 5)).otherwise(fields), _unquoted)

    def mended(field: Column, place: Column) -> Column:
        whole = F.regexp_replace(field, r"\A([+-]?[0-9]+)\.0+\z", "$1")
        return F.when(place == 3, whole).when(place == 4, F.regexp_replace(field, r"\A\$", "")).otherwise(field)

    return F.transform(fields, mended)


def recheck(quarantine: DataFrame) -> DataFrame:
    """Run every check of the load on the repaired fields of quarantined lines; see ``classify_lines``."""
    return conform.classify_lines(quarantine.select("object_key", "line_no", "line"), repaired_fields)


@dataclass
class Recovery:
    """What a replay of the quarantine changes."""

    rows: DataFrame  # for the order table, stamped with the replay's time
    quarantine: DataFrame  # lines that still fail, with their reason


def recover(quarantine: DataFrame, valid: DataFrame, objects: DataFrame, replay_ts) -> Recovery:
    """Find the repaired lines that win their key, and the lines that still fail.

    ``valid`` has the valid lines of the load that the quarantine comes from:
    their keys and places in arrival order. ``objects`` has each object's time.
    Only keys with a repaired line are compared.
    """
    checked = recheck(quarantine)
    repaired = checked.where(F.col("outcome") == VALID).join(objects.select("object_key", "modified_at"), "object_key")
    place = F.struct(*ARRIVAL_ORDER)
    winners = conform.latest_per_key(repaired)
    last_valid = valid.join(winners.select(*KEY), KEY, "left_semi").groupBy(*KEY).agg(F.max(place).alias("_last"))
    winning = winners.join(last_valid, KEY, "left").where(F.col("_last").isNull() | (place > F.col("_last"))).drop("_last")
    failed = checked.where(F.col("outcome") != VALID).select("object_key", "line_no", "line", F.col("outcome").alias("reject_reason"))
    return Recovery(merge.to_table_rows(winning, replay_ts), failed)


def recover_rejected_lines(spark: SparkSession, tables_dir: str, replay_ts=REPLAY_TS) -> DataFrame:
    """The order table after the feed's load and a replay of its quarantine, published as a new version each."""
    classified = feed.classified_copies(spark, tables_dir)
    rejected = classified.where(~F.col("outcome").isin(VALID, CONTRACT_VIOLATION)).select("object_key", "line_no", "line")
    found = recover(rejected.dropDuplicates(feed.POSITION), feed.upsert_candidates(spark, tables_dir), feed.object_times(spark, tables_dir), replay_ts)
    table = VersionedTable(spark, scratch_path(spark, "recovered"))
    table.publish(reports.table_after_load(spark, tables_dir))
    write_quarantine(found.quarantine, scratch_path(spark, "still-rejected"))
    table.publish_changes(found.rows)
    return table.read()
