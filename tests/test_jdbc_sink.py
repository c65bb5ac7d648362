"""The JDBC upsert: generated SQL, batching options and bounded retries.

No database runs in the test environment, so staging and statement execution
are replaced by recording stand-ins.
"""

from __future__ import annotations

import pytest

from orderloom.sinks.jdbc import JdbcTarget, upsert_jdbc, with_retries


def test_create_table_sql_has_key_and_limits():
    sql = JdbcTarget("jdbc:postgresql://db/orders").create_table_sql()
    assert sql.startswith("CREATE TABLE IF NOT EXISTS sales_orders")
    assert "order_id VARCHAR(50) NOT NULL" in sql
    assert "unit_price NUMERIC(12, 4) NOT NULL" in sql
    assert "PRIMARY KEY (order_id, sub_category)" in sql


def test_merge_sql_overwrites_all_non_key_columns():
    sql = JdbcTarget("jdbc:postgresql://db/orders").merge_sql("stage_1")
    assert "ON CONFLICT (order_id, sub_category) DO UPDATE SET" in sql
    for col in ["category", "quantity", "unit_price", "total_amount", "order_tier", "processed_at"]:
        assert f"{col} = EXCLUDED.{col}" in sql
    assert "SELECT DISTINCT" in sql
    merge = JdbcTarget("jdbc:other://db", dialect="ansi").merge_sql("stage_1")
    assert merge.startswith("MERGE INTO sales_orders t") and "WHEN NOT MATCHED THEN INSERT" in merge


@pytest.mark.parametrize("failures, ok", [(0, True), (1, True), (3, True), (4, False)])
def test_retries_bound(failures, ok):
    calls = []

    def attempt():
        calls.append(1)
        if len(calls) <= failures:
            raise RuntimeError("injected write failure")

    if ok:
        assert with_retries(attempt, 3) == failures + 1
    else:
        with pytest.raises(RuntimeError):
            with_retries(attempt, 3)
        assert len(calls) == 4


def test_upsert_restages_every_attempt_and_passes_batch_size(spark):
    staged, executed = [], []
    failures = {"left": 2}

    def stage(rows, target, staging, batch_size, num_partitions):
        staged.append((staging, batch_size))

    def execute(spark_, target, statements):
        if any(s.startswith("INSERT") for s in statements) and failures["left"]:
            failures["left"] -= 1
            raise RuntimeError("injected merge failure")
        executed.append(statements)

    rows = spark.range(0)
    attempts = upsert_jdbc(spark, rows, JdbcTarget("jdbc:postgresql://db/x"), stage=stage, execute=execute)
    assert attempts == 3
    assert len(staged) == 3 and all(b == 100 for _, b in staged)
    assert len({s for s, _ in staged}) == 1
    assert executed[0][0].startswith("CREATE TABLE IF NOT EXISTS")
    assert executed[-1][1].startswith("DROP TABLE IF EXISTS")
