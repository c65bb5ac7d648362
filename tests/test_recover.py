"""Replaying the quarantine: repairs, and lines that must not displace later ones. All lines are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderloom.operators import conform
from orderloom.plans import feed, recover, reports
from orderloom.schema import KEY, VALID
from orderloom.sources.tables import read_table
from tests.conftest import spark_rows, tables_dir

LINES = {
    'A1,"Paper, fine",Office,2,3.5': ("A1", "Paper, fine", "Office", 2, 3.5),
    'A2,Paper,Office,2.0,$3.5': ("A2", "Paper", "Office", 2, 3.5),
    "A3,Paper,Office,+2.00,3.5, ": ("A3", "Paper", "Office", 2, 3.5),
    '" A4 ",""" Pens""",Office,"2","$4"': ("A4", '" Pens"', "Office", 2, 4.0),
    "A5,Paper,Office,2.5,3.5": "non_numeric",
    "A6,Paper,Office,2.0,$$3.5": "non_numeric",
    "A7,Paper,Office,2,3.5,x": "wrong_field_count",
    'A8,"Paper,Office,2,3.5': "wrong_field_count",
    '"",Paper,Office,2,3.5': "empty_order_id",
    "A9,Paper,Office,0.0,3.5": "non_positive_quantity",
    ' "': "wrong_field_count",
    " ": "blank_line",
    "B1," + '"' + "x" * 101 + '",Office,2,3.5': "contract_violation",
}


def test_repairs(spark):
    lines = spark.createDataFrame([("o", k, line) for k, line in enumerate(LINES)], "object_key string, line_no long, line string")
    for row in recover.recheck(lines).collect():
        want = LINES[row.line]
        assert (row.order_id, row.category, row.sub_category, row.quantity, row.unit_price) == want if row.outcome == VALID else row.outcome == want


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_equals_a_load_in_which_the_repaired_lines_pass(spark, tables):
    folder = tables_dir(tables)
    classified = feed.classified_copies(spark, folder)
    rejected = classified.where(~F.col("outcome").isin(VALID, "contract_violation"))
    repaired = recover.recheck(rejected).where(F.col("outcome") == VALID).withColumn("late", F.lit(True))
    lines = classified.where(F.col("outcome") == VALID).withColumn("late", F.lit(False)).unionByName(repaired, allowMissingColumns=True)
    winners = {}
    for row in lines.join(feed.object_times(spark, folder), "object_key").collect():
        place = (row.modified_at, row.object_key, row.line_no)
        if place >= winners.get((row.order_id, row.sub_category), (place,))[0]:
            winners[row.order_id, row.sub_category] = (place, row)
    want = {tuple(row[k] for k in KEY): tuple(row) for row in read_table(spark, folder, "stored_orders").collect()}
    for key, (_, row) in winners.items():
        stamp = dt.datetime(2024, 6, 3 if row.late else 1)
        want[key] = (row.order_id, row.category, row.sub_category, row.quantity, row.stored_price, row.stored_total, row.order_tier, stamp)
    assert any(row.late for _, row in winners.values())
    assert {tuple(row[k] for k in KEY): tuple(row) for row in recover.recover_rejected_lines(spark, folder).collect()} == want


def test_a_second_replay_changes_nothing(spark):
    folder = tables_dir("odd")
    rejected = feed.classified_copies(spark, folder).where(~F.col("outcome").isin(VALID, "contract_violation"))
    valid, times = feed.upsert_candidates(spark, folder), feed.object_times(spark, folder)
    first = recover.recover(rejected, valid, times, reports.DEFAULT_RUN_TS)
    again = recover.recover(first.quarantine, valid, times, reports.DEFAULT_RUN_TS)
    assert first.rows.count() and again.rows.count() == 0 and spark_rows(again.quarantine) == spark_rows(first.quarantine)
    assert conform.classify_lines(first.quarantine).where(F.col("outcome") == VALID).count() == 0
