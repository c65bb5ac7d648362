"""Whole loads over small inbox folders: header handling, last-line-wins, reloads.

Every object and line here is made up for the test.
"""

from __future__ import annotations

import os
import time

import pytest

from pyspark.sql import functions as F

from orderloom.plans import load
from orderloom.schema import HEADER_LINE, TARGET_SCHEMA
from orderloom.sinks.table import VersionedTable

RUN_1 = "2024-06-01 00:00:00"
RUN_2 = "2024-06-02 00:00:00"


def write_object(root: str, key: str, lines: list[str], mtime: float, end: str = "\n") -> None:
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + end for line in lines))
    os.utime(path, (mtime, mtime))


def table_rows(df):
    return {(r.order_id, r.sub_category): r for r in df.collect()}


def _load(spark, inbox, location, run_ts, quarantine=None):
    return load.load_orders(spark, inbox, location, run_ts, quarantine_location=quarantine)


def test_header_rules_and_last_line_wins(spark, scratch):
    inbox = os.path.join(scratch, "inbox")
    t0 = 1_700_000_000
    write_object(inbox, "1.csv", [HEADER_LINE, "A,C,S,1,5", "A,C,S,2,5", "B,C,S,1,5"], t0)
    write_object(inbox, "2.csv", ["A,C2,S,3,5", "B,C,S,4,5"], t0 + 10)  # no header: first line lost
    write_object(inbox, "3.csv", ["", HEADER_LINE, "B,C,S,-1,5"], t0 + 20)  # blank first, header is data
    write_object(inbox, "4.csv", [HEADER_LINE], t0 + 30)
    write_object(inbox, "5.csv", [], t0 + 40)
    location = os.path.join(scratch, "orders")
    quarantine = os.path.join(scratch, "quarantine")
    result = table_rows(_load(spark, inbox, location, RUN_1, quarantine).table)
    assert set(result) == {("A", "S"), ("B", "S")}
    assert result[("A", "S")].quantity == 2 and result[("A", "S")].category == "C"
    assert result[("B", "S")].quantity == 4
    reasons = {(r.object_key, r.line_no): r.reject_reason for r in spark.read.parquet(quarantine).collect()}
    assert reasons == {("3.csv", 2): "non_numeric", ("3.csv", 3): "non_positive_quantity"}


def test_first_load_of_many_objects_writes_few_quarantine_files(spark, scratch):
    inbox, quarantine = os.path.join(scratch, "inbox"), os.path.join(scratch, "quarantine")
    for i in range(30):
        write_object(inbox, f"{i}.csv", [HEADER_LINE, "no fields", f"O-{i % 10},C,S,{i + 1},2"], 1_700_000_000 + i)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")  # a task for each object
    try:
        loaded = table_rows(_load(spark, inbox, os.path.join(scratch, "orders"), RUN_1, quarantine).table)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {key: row.quantity for key, row in loaded.items()} == {(f"O-{i}", "S"): i + 21 for i in range(10)}
    assert spark.read.parquet(quarantine).count() == 30
    assert len([name for name in os.listdir(quarantine) if name.startswith("part-")]) < 5


@pytest.mark.parametrize("split_bytes", ["300"])
def test_large_objects_load_like_small_ones(spark, scratch, split_bytes):
    inbox = os.path.join(scratch, "inbox")
    body = [f"O-{i % 40},C{i},S,1,{i}.5" if i % 9 else ["", "broken", "O,C,S,x,1", ""][i // 9 % 4] for i in range(900)]
    write_object(inbox, "1.csv", ["FIRST,C,S,1,1", *body], 1_700_000_000)
    write_object(inbox, "2.csv", ["\ufeffO-1,C,S,1,1", *body[:300], "O-2,late,S,7,7", *[""] * 200], 1_700_000_000, end="\r\n")
    write_object(inbox, "3.csv", [""] * 300, 1_700_000_000)
    with open(os.path.join(inbox, "4.csv"), "w", newline="") as fh:
        fh.write("O-3,C,S,1,1\nO-3,new,S,1,1\n" + "O-4,C,S,0,1\n" * 30 + "cut off\r")
    found = []
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        for limit in (1 << 20, 1):
            quarantine = os.path.join(scratch, f"quarantine-{limit}")
            table = load.load_orders(spark, inbox, os.path.join(scratch, f"orders-{limit}"), RUN_1, quarantine, whole_file_limit=limit).table
            found.append((table_rows(table), sorted(map(tuple, spark.read.parquet(quarantine).collect()))))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] == found[1]
    rows, dropped = found[1]
    assert rows[("O-2", "S")].category == "late" and rows[("O-3", "S")].category == "new" and ("FIRST", "S") not in rows
    assert ("4.csv", 33, "cut off\r", "wrong_field_count") in dropped


def test_load_joins_no_lines_to_splits(spark, scratch):
    inbox = os.path.join(scratch, "inbox")
    write_object(inbox, "1.csv", [HEADER_LINE, "A,C,S,1,5"], 1_700_000_000)
    classified = load.classify_inbox_lines(spark, inbox, whole_file_limit=1)
    plan = load.incoming_rows(classified, RUN_1, load.by_place(load.ARRIVAL_ORDER))._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange") == 1


def test_reload_changes_only_stamps_and_keeps_untouched_rows(spark, scratch):
    inbox = os.path.join(scratch, "inbox")
    write_object(inbox, "1.csv", [HEADER_LINE, "A,C,S,1,5", "A,New,T,1,5"], 1_700_000_000)
    location = os.path.join(scratch, "orders")
    table = VersionedTable(spark, location)
    old = spark.createDataFrame(
        [("A", "Old", "T", 9, 1, 9, "LOW", RUN_1), ("Z", "C", "S", 1, 1, 1, "LOW", RUN_1)],
        "order_id string, category string, sub_category string, quantity int, unit_price int,"
        " total_amount int, order_tier string, processed_at string",
    ).select(*[F.col(f.name).cast(f.dataType) for f in TARGET_SCHEMA.fields])
    table.publish(old)
    first = table_rows(_load(spark, inbox, location, RUN_2).table)
    assert first[("A", "T")].category == "New" and first[("A", "T")].quantity == 1
    assert str(first[("Z", "S")].processed_at).startswith("2024-06-01")
    second = table_rows(_load(spark, inbox, location, "2024-06-03 00:00:00").table)
    assert set(second) == set(first)
    for key, row in first.items():
        other = second[key]
        assert row[:-1] == other[:-1]
    assert str(second[("Z", "S")].processed_at).startswith("2024-06-01")
    assert str(second[("A", "S")].processed_at).startswith("2024-06-03")


def test_unfinished_version_is_invisible_and_skipped(spark, scratch):
    location = os.path.join(scratch, "orders")
    table = VersionedTable(spark, location)
    assert table.create_if_absent()
    assert not table.create_if_absent()
    empty = table.read()
    assert empty.count() == 0 and all(not f.nullable for f in empty.schema.fields)
    os.makedirs(os.path.join(location, "v-00000001"))
    with open(os.path.join(location, "v-00000001", "part-00000.parquet"), "w") as fh:
        fh.write("left over by a killed attempt")
    assert table.current_version() == 0
    inbox = os.path.join(scratch, "inbox")
    write_object(inbox, "1.csv", [HEADER_LINE, "A,C,S,1,5"], time.time())
    result = _load(spark, inbox, location, RUN_1)
    assert result.version == 2 and result.table.count() == 1


def test_duplicate_incoming_keys_fail_the_upsert(spark, scratch):
    import pytest

    location = os.path.join(scratch, "orders")
    VersionedTable(spark, location).create_if_absent()
    rows = spark.createDataFrame(
        [("A", "C", "S", 1, 1, 1, "LOW", RUN_1), ("A", "D", "S", 2, 1, 2, "LOW", RUN_1)],
        "order_id string, category string, sub_category string, quantity int, unit_price int,"
        " total_amount int, order_tier string, processed_at string",
    ).select(*[F.col(f.name).cast(f.dataType) for f in TARGET_SCHEMA.fields])
    with pytest.raises(ValueError):
        load.upsert_rows(spark, location, rows)
    assert VersionedTable(spark, location).current_version() == 0
