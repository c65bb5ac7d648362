"""A key holding a third of all lines: the displaced-lines join never sends it to one task.

Lines are generated for the test.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from orderloom.operators import conform

SKEW_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}


def _candidates(spark, n: int = 30000):
    ids = spark.range(n).select(
        F.concat(F.lit("obj-"), (F.col("id") % 40).cast("string")).alias("object_key"),
        (F.col("id") + 2).alias("line_no"),
        F.when(F.col("id") % 3 == 0, F.lit("HOT-ORDER")).otherwise(F.concat(F.lit("O-"), (F.col("id") % 997).cast("string"))).alias("order_id"),
        F.lit("Pens").alias("sub_category"),
        F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") % 40).alias("modified_at"),
    )
    return ids


def test_hot_key_join_is_split_and_correct(spark):
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    try:
        candidates = _candidates(spark)
        displaced = conform.overwritten_lines(candidates)
        rows = displaced.collect()
        plan = displaced._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    # The hot key is matched against a broadcast of the few hot winners, the
    # rest through a shuffle in which no key holds more than 0.1% of lines.
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" in plan
    local = candidates.collect()
    best: dict[tuple, tuple] = {}
    for r in local:
        key = (r.order_id, r.sub_category)
        order = (r.modified_at, r.object_key, r.line_no)
        if key not in best or order > best[key]:
            best[key] = order
    expected = sum(1 for r in local if (r.modified_at, r.object_key, r.line_no) != best[(r.order_id, r.sub_category)])
    assert len(rows) == expected
    assert all((r.winner_object_key, r.winner_line_no) == best[(r.order_id, r.sub_category)][1:] for r in rows)


def test_hot_object_join_is_split_by_adaptive_execution(spark):
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    try:
        lines = spark.range(30000).select(
            F.when(F.col("id") % 3 == 0, F.lit("hot.csv"))
            .otherwise(F.concat(F.lit("obj-"), (F.col("id") % 500).cast("string")))
            .alias("object_key"),
            (F.col("id") + 2).alias("line_no"),
        )
        objects = spark.range(500).select(
            F.concat(F.lit("obj-"), F.col("id").cast("string")).alias("object_key"), F.col("id").alias("load_id")
        ).unionByName(spark.createDataFrame([("hot.csv", 999)], "object_key string, load_id long"))
        joined = lines.join(objects, "object_key", "inner")
        assert joined.count() == 30000
        plan = joined._jdf.queryExecution().executedPlan().toString()
        joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "skew=true" in plan
