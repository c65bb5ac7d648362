"""A task's share of the lines stays the same, however large the table is."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderloom.functions import money
from orderloom.plans import feed


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(feed, "LINES_PER_TASK", 1000)


def test_lines_are_dealt_to_more_tasks_as_the_table_grows(spark, scratch, small_tasks):
    for size in (4_000, 16_000):
        lines = spark.range(size, numPartitions=1).select(F.lit("a.csv").alias("object_key"), (F.col("id") + 1).alias("line_no"), F.lit("A,B,C,1,2.5").alias("line"))
        lines.unionByName(lines.limit(100)).coalesce(1).write.parquet(f"{scratch}/{size}/feed_lines.parquet")
        split = feed.split_fields(spark, f"{scratch}/{size}")
        shares = split.groupBy(F.spark_partition_id()).count().collect()
        assert sum(row["count"] for row in shares) == size - 1
        assert max(row["count"] for row in shares) < 1500


def test_stored_decimals_equal_those_of_fifteen_digits(spark):
    numbers = [0.0, -0.0, 12.5, 3.3449999999999998, 2.675, 1e8, -1.5e-7, 99999999.99995, 1234567.890625, 1e300, 5e-324, float("nan"), float("inf"), None]
    rows = spark.createDataFrame([(x,) for x in numbers], "x double").unionByName(spark.range(2000).select((F.col("id") * 0.1 * F.pow(F.lit(10.0), F.col("id") % 9)).alias("x")))
    for dtype in (money.PRICE_TYPE, money.TOTAL_TYPE):
        slow = F.format_string("%.15g", F.col("x")).try_cast(dtype)
        assert rows.where(~money.to_stored_decimal(F.col("x"), dtype).eqNullSafe(slow)).count() == 0
