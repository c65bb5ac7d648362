"""Approximate and first-line reports against exact computations on the same tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from orderloom.operators import conform
from orderloom.plans import reports
from orderloom.schema import HEADER_LINE
from tests.conftest import tables_dir


def test_quantiles_within_one_percent_of_rank(spark):
    folder = tables_dir("sf0.001")
    table = reports.table_after_load(spark, folder)
    got = {r.order_tier: r for r in reports.total_quantiles_by_tier(table).collect()}
    totals: dict[str, list[float]] = {}
    for r in table.select("order_tier", F.col("total_amount").cast("double").alias("t")).collect():
        totals.setdefault(r.order_tier, []).append(r.t)
    for tier, values in totals.items():
        values.sort()
        n = len(values)
        assert got[tier].rows == n
        for q, value in [(0.5, got[tier].p50), (0.9, got[tier].p90), (0.99, got[tier].p99)]:
            target = math.ceil(q * n)
            lo = values.index(value) + 1
            hi = n - values[::-1].index(value)
            assert min(abs(lo - target), abs(hi - target)) <= max(1, 0.01 * n) or lo <= target <= hi


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_lost_first_lines_brute_force(spark, tables):
    folder = tables_dir(tables)
    got = {(r.object_key, r.first_line, r.first_line_valid) for r in reports.lost_first_lines(spark, folder).collect()}
    firsts = spark.read.parquet(f"{folder}/feed_lines.parquet").where("line_no = 1").distinct().collect()
    want = set()
    for r in firsts:
        if r.line == HEADER_LINE:
            continue
        one = spark.createDataFrame([(r.object_key, 2, r.line)], "object_key string, line_no bigint, line string")
        reason = conform.classify_lines(one).first().reject_reason
        want.add((r.object_key, r.line, reason is None))
    assert got == want
