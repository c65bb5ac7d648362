"""Reports on a load: outcomes, objects, producers, keys and the merged table.

Each report is a distributed aggregation over the landed lines (deduplicated
on their position), the object listing and the run table. Line-level work is
never pulled to the driver; only top-k results are limited, and only because
a top-k is what they report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.operators import conform, merge
from orderloom.plans import feed
from orderloom.plans.loads import objects_by_run, run_intervals
from orderloom.schema import HEADER_LINE, KEY, PARSE_ERRORS, RULE_ERRORS, VALID
from orderloom.sources.tables import read_table

# The load time stamped by reports that show the table after a load of the feed.
DEFAULT_RUN_TS = "2024-06-01 00:00:00"

REJECT_OUTCOMES = [*PARSE_ERRORS, *RULE_ERRORS]



def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per outcome of one full load; valid plus rejected equals input."""
    outcomes = feed.line_outcomes(spark, tables_dir)
    return outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("lines"))


def incoming_rows(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """The feed's winners in the table's shape, stamped with ``run_ts``."""
    return merge.to_table_rows(feed.load_winners(spark, tables_dir), run_ts)


def table_after_load(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """stored_orders after one load of the whole feed (as the load job writes it)."""
    return merge.upsert_in_one_pass(feed.stored_orders(spark, tables_dir), incoming_rows(spark, tables_dir, run_ts))


def summary_by_tier(table: DataFrame, run_ts) -> DataFrame:
    """Rows, quantity, exact total and rows written by the load at ``run_ts``, per tier."""
    return table.groupBy("order_tier").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("quantity").cast("bigint")).alias("quantity"),
        F.sum("total_amount").cast("decimal(24,2)").alias("total_amount"),
        F.count_if(F.col("processed_at") == merge.run_stamp(run_ts)).alias("written_rows"),
    )


def load_summary_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows, quantity and total per tier after the flagship load."""
    return summary_by_tier(table_after_load(spark, tables_dir), DEFAULT_RUN_TS)


def total_quantiles_by_tier(table: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line totals per tier.

    ``percentile_approx`` keeps a bounded sketch per tier and merges sketches
    across tasks, so a tier holding most rows costs no more than others.
    With the default accuracy the rank error is at most 1/10000 of the rows.
    """
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = table.groupBy("order_tier").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return agg.select(
        "order_tier", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_total_quantiles_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of stored totals per tier after the flagship load."""
    return total_quantiles_by_tier(table_after_load(spark, tables_dir))


def merge_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each key of the load or the table as inserted, updated, same or untouched."""
    return merge.merge_outcome(feed.stored_orders(spark, tables_dir), incoming_rows(spark, tables_dir))


def category_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose stored category the load's winning line overwrites."""
    return merge.category_changes(feed.stored_orders(spark, tables_dir), feed.load_winners(spark, tables_dir))


def stamp_processed_at(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """processed_at per key after the load: ``run_ts`` where a line won, else the stored stamp."""
    return merge.stamp_processed_at(feed.stored_orders(spark, tables_dir), feed.load_winners(spark, tables_dir), run_ts)


def _position_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landed position: copies, header check, key, and outcome (null for line 1)."""
    classified = conform.classify_lines(feed.landed_lines(spark, tables_dir))
    first = F.col("line_no") == F.lit(1)
    return classified.groupBy(
        "object_key",
        "line_no",
        F.when(first, F.lit(None).cast("string")).otherwise(F.col("outcome")).alias("outcome"),
        (first & (F.col("line") == F.lit(HEADER_LINE))).alias("is_header"),
        *KEY,
    ).agg(F.count(F.lit(1)).alias("copies"))


def object_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed object: lines by outcome of one full load, first line included."""
    pos = _position_outcomes(spark, tables_dir).checkpoint()  # the line checks run once for both counts below
    per_object = pos.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max(F.col("copies") > 1).alias("landed_twice"),
        F.max("is_header").alias("header_ok"),
        F.count_if(F.col("outcome") == F.lit(VALID)).alias("valid"),
        F.count_if(F.col("outcome").isin(*REJECT_OUTCOMES)).alias("rejected"),
        F.count_if(F.col("outcome") == F.lit("contract_violation")).alias("contract_violations"),
    )
    valid = pos.where(F.col("outcome") == F.lit(VALID)).join(feed.object_times(spark, tables_dir), "object_key", "inner")
    won = conform.latest_per_key(valid).groupBy("object_key").agg(F.count(F.lit(1)).alias("won"))
    objects = read_table(spark, tables_dir, "feed_objects").select("object_key", "producer", "load_id")
    joined = objects.join(per_object, "object_key", "left").join(won, "object_key", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "object_key",
        "producer",
        "load_id",
        F.coalesce("lines", zero).alias("lines"),
        F.coalesce("landed_twice", F.lit(False)).alias("landed_twice"),
        F.coalesce("header_ok", F.lit(False)).alias("header_ok"),
        F.coalesce("valid", zero).alias("valid"),
        F.coalesce("rejected", zero).alias("rejected"),
        F.coalesce("contract_violations", zero).alias("contract_violations"),
        (F.coalesce("valid", zero) - F.coalesce("won", zero)).alias("superseded"),
    )


def _outcomes_with_producer(spark: SparkSession, tables_dir: str) -> DataFrame:
    objects = read_table(spark, tables_dir, "feed_objects").select("object_key", "producer")
    return feed.line_outcomes(spark, tables_dir).join(objects, "object_key", "inner")


def worst_objects_top10(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k objects with the most rejected lines, for follow-up with their producers."""
    outcomes = feed.line_outcomes(spark, tables_dir)
    per_object = outcomes.groupBy("object_key").agg(
        F.count_if(F.col("outcome").isin(*REJECT_OUTCOMES)).alias("rejected"),
        F.count(F.lit(1)).alias("lines"),
    )
    top = per_object.where(F.col("rejected") > 0).orderBy(F.desc("rejected"), F.asc("object_key")).limit(k)
    objects = read_table(spark, tables_dir, "feed_objects").select("object_key", "producer")
    ranked = top.join(objects, "object_key", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("rejected"), F.asc("object_key"))).cast("int")
    )
    return ranked.select(
        "rank",
        "object_key",
        "producer",
        "rejected",
        "lines",
        (F.col("rejected") / F.col("lines")).alias("reject_share"),
    )


def reject_rate_by_producer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per producer and outcome: lines and their share of the producer's lines."""
    counts = _outcomes_with_producer(spark, tables_dir).groupBy("producer", "outcome").agg(
        F.count(F.lit(1)).alias("lines")
    )
    total = F.sum("lines").over(Window.partitionBy("producer"))
    return counts.select("producer", "outcome", "lines", (F.col("lines") / total).alias("share"))


def lost_first_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects whose skipped first line is not the exact header, and whether it was an order line."""
    first = read_table(spark, tables_dir, "feed_lines").where(F.col("line_no") == F.lit(1))
    first = first.where(F.col("line") != F.lit(HEADER_LINE))
    classified = conform.classify_lines(first.select("object_key", "line_no", "line"))
    return classified.select(
        "object_key",
        F.col("line").alias("first_line"),
        F.col("reject_reason").isNull().alias("first_line_valid"),
    ).distinct()


def late_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects that landed before an earlier run started but were first listed by a later run.

    For each object, the earliest run starting after it landed is found by an
    interval join: run ``r`` covers object times in ``[previous start, start of r)``.
    Intervals are cut into day buckets so the join is an equi-join plus a
    range filter, never a comparison of every object with every run.
    """
    loads = read_table(spark, tables_dir, "feed_loads")
    objects = read_table(spark, tables_dir, "feed_objects").where(F.col("load_id").isNotNull())
    runs = run_intervals(loads)
    # The first run covers every object time before it; its span starts at the
    # earliest object time (a scalar subquery), so no day range is cut short.
    first_seen = objects.select(F.min("modified_at")).scalar()
    low = F.coalesce(F.col("previous_start"), F.least(first_seen, F.col("started_at")))
    buckets = runs.select(
        F.col("load_id").alias("earliest_load_id"),
        F.col("position").alias("earliest_position"),
        low.alias("span_start"),
        F.col("started_at").alias("span_end"),
        F.explode(F.sequence(F.to_date(low), F.to_date("started_at"))).alias("day"),
    )
    located = objects.withColumn("day", F.to_date("modified_at")).join(F.broadcast(buckets), "day", "inner")
    located = located.where((F.col("modified_at") >= F.col("span_start")) & (F.col("modified_at") < F.col("span_end")))
    positions = runs.select(F.col("load_id"), F.col("position").alias("own_position"))
    result = located.join(F.broadcast(positions), "load_id", "inner").withColumn(
        "loads_missed", (F.col("own_position") - F.col("earliest_position")).cast("bigint")
    )
    return result.where(F.col("loads_missed") > 0).select(
        "object_key", "modified_at", "load_id", "earliest_load_id", "loads_missed"
    )


def approx_distinct_keys_per_load(spark: SparkSession, tables_dir: str, log_buckets: int = 14) -> DataFrame:
    """Estimated distinct (order_id, sub_category) among each run's valid lines.

    HyperLogLog sketches, which count small sets exactly, are merged across tasks, so the cost is one small
    sketch per run per task, whatever the number of keys.
    """
    objects = read_table(spark, tables_dir, "feed_objects")
    runs = objects_by_run(objects, read_table(spark, tables_dir, "feed_loads")).select(
        "object_key", "effective_load_id"
    )
    valid = feed.classified_copies(spark, tables_dir).where(F.col("outcome") == F.lit(VALID))
    keyed = valid.join(runs, "object_key", "inner")
    return keyed.groupBy(F.col("effective_load_id").alias("load_id")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat_ws("\x1f", *KEY), log_buckets)).alias("approx_keys")
    )
