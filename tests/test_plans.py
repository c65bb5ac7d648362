"""Plan properties that matter at scale: JVM-only expressions, pushed filters, pruned reads."""

from __future__ import annotations

from orderloom.plans import feed, reports
from orderloom.sources.tables import read_table
from orderloom.operators import conform, lines
from tests.conftest import tables_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_checks_run_without_python(spark):
    plan = _plan(feed.upsert_candidates(spark, tables_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_header_skip_is_pushed_to_the_scan_and_reads_are_pruned(spark):
    df = conform.classify_lines(lines.skip_header_line(read_table(spark, tables_dir("sf0.001"), "feed_lines")))
    plan = _plan(df.select("object_key", "outcome"))
    assert "PushedFilters: [IsNotNull(line_no), Not(EqualTo(line_no,1))]" in plan
    counts = _plan(reports.worst_objects_top10(spark, tables_dir("sf0.001")))
    assert "TakeOrderedAndProject" in counts


def test_filters_do_not_copy_the_check_chain(spark):
    plan = feed.upsert_candidates(spark, tables_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_last_line_per_key_limits_rows_before_the_shuffle(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(feed.latest_per_key(spark, tables_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("WindowGroupLimit") >= 2
