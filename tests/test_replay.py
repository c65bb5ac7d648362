"""Replaying recorded runs: one table version per run, the same end state as one pass."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from orderloom.schema import TARGET_SCHEMA
from orderloom.sinks.table import VersionedTable


def test_fold_lays_changes_on_the_table_without_a_join(spark, scratch, monkeypatch):
    def rows(*values):
        made = [(key, "C", "S", quantity, Decimal(1), Decimal(1), "LOW", dt.datetime(2024, 1, 1)) for key, quantity in values]
        return spark.createDataFrame(made, TARGET_SCHEMA)

    table = VersionedTable(spark, f"{scratch}/orders", fold_after=2)
    table.publish(rows(("A", 1), ("B", 1), ("D", 1)))
    table.publish_changes(rows(("A", 2), ("C", 2)))
    plans, publish = [], VersionedTable.publish

    def noted(self, whole, tag=None):
        plans.append(whole._jdf.queryExecution().optimizedPlan().toString())
        return publish(self, whole, tag)

    monkeypatch.setattr(VersionedTable, "publish", noted)
    table.publish_changes(rows(("B", 3), ("C", 3)))
    assert len(plans) == 1 and "Join" not in plans[0]
    assert sorted((row.order_id, row.quantity) for row in table.read().collect()) == [("A", 2), ("B", 3), ("C", 3), ("D", 1)]
