"""Exports with quoted line breaks, read by several tasks, equal Spark's own multi-line reader."""

from __future__ import annotations

import os
import random

import pytest

from orderloom.sources import csv_records
from orderloom.sources.export_csv import EXPORT_COLUMNS, read_export
from tests.conftest import spark_rows

HEADER = ",".join(header for header, _ in EXPORT_COLUMNS)


def _field(rng: random.Random) -> str:
    text = "".join(rng.choice(["a", "b c", ",", '"', "\n", "\r\n", "\n\n", "ä", "é", "'", " "]) for _ in range(rng.randrange(7)))
    return '"' + text.replace('"', '""') + '"' if any(c in text for c in ',"\n\r') else text


def _write(folder: str, end: str, rows: int, seed: int) -> None:
    rng = random.Random(seed)
    records = [HEADER] + [f"{k}," + ",".join(_field(rng) for _ in EXPORT_COLUMNS[1:-4]) + ",1.5,2,0,0" for k in range(rows)]
    if rows > 20:
        records[9] = '8,"' + "line\n" * 300 + '"' + "," * (len(EXPORT_COLUMNS) - 2)  # a field longer than several splits
        records.insert(15, "")
    with open(os.path.join(folder, f"part-{seed}.csv"), "w", encoding="latin-1", newline="") as file:
        file.write(end.join(records) + end)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_shared_files_equal_the_multi_line_reader(spark, scratch, end):
    for seed, rows in enumerate([60, 0, 1, 200]):
        _write(scratch, end, rows, seed)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    options = {"header": "true", "encoding": "ISO-8859-1", "quote": '"', "escape": '"', "multiLine": "true"}
    options |= {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "inferSchema": "false"}
    whole = spark.read.options(**options).csv(scratch)
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "400")
        lines = csv_records._lines(spark, scratch, "ISO-8859-1")
        assert lines.select("file", "block").distinct().count() > 20 and csv_records.splits_inside_quotes(lines)
        got = read_export(spark, scratch, multiline=True)
        texts = [name for _, name in EXPORT_COLUMNS[1:-4]]
        assert spark_rows(got.select(*texts)) == spark_rows(whole.select(*[f"`{header}`" for header, _ in EXPORT_COLUMNS[1:-4]]))
        last = [row.row_id for row in got.filter("file_order.file like '%part-3%'").orderBy("file_order").collect()]
        assert last == list(range(200))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
