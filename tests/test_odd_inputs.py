"""Odd but legal inputs: byte order marks, open last lines, unusual keys, quoted line breaks, several streams.

All objects, lines and export rows here are made up for the test.
"""

from __future__ import annotations

import csv
import math
import os

import pytest
from orderloom.plans import extract, feed
from orderloom.schema import HEADER_LINE
from orderloom.sources.export_csv import EXPORT_COLUMNS


def test_negative_zero_price_is_kept(spark, scratch):
    lines = [("a", k, line) for k, line in enumerate([HEADER_LINE, "A,C,S,1,-0.0", "A,C,S,1,-0.0"], 1)]
    spark.createDataFrame(lines * 2, "object_key string, line_no long, line string").write.parquet(f"{scratch}/feed_lines.parquet")
    prices = [r.unit_price for r in feed.drop_unparsed(spark, scratch).collect()]
    assert [math.copysign(1, price) for price in prices] == [-1, -1]


def test_export_with_quoted_line_breaks(spark, scratch):
    headers = [header for header, _ in EXPORT_COLUMNS]
    odd = {"Category": 'Möbel, "neu"\nalt', "Product Name": "two\nlines", "Order ID": "A", "Sub-Category": "S", "Sales": "1.5", "Quantity": "2"}
    with open(f"{scratch}/export.csv", "w", encoding="latin-1", newline="") as file:
        rows = csv.DictWriter(file, headers, lineterminator="\n")
        rows.writeheader()
        rows.writerow(odd | {"Row ID": "1"})
        rows.writerow(odd | {"Row ID": "2", "Order ID": "B", "Category": "C"})
    head = extract.prepare_extract(spark, f"{scratch}/export.csv", f"{scratch}/head")
    want = [("A", odd["Category"], "S", 2, 1.5), ("B", "C", "S", 2, 1.5)]
    assert [tuple(r) for r in head.orderBy("seq").collect()] == [(k + 1, *row) for k, row in enumerate(want)]
    extract.write_full_extract(spark, f"{scratch}/export.csv", f"{scratch}/all")
    assert sorted(map(tuple, extract.read_extract(spark, f"{scratch}/all").collect())) == want
