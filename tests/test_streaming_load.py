"""The streaming load over a small inbox: batches, a replayed batch, and the batch result.

Every object and line here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import gzip
import os
from decimal import Decimal

import pytest

from orderloom.plans import load
from orderloom.schema import HEADER_LINE, TARGET_SCHEMA
from orderloom.sinks.table import VersionedTable

WAVES = [
    {"a.csv": [HEADER_LINE, "A,C,S,1,5", "B,C,S,2,50", "B,C,S,x,1"], "b.csv": [HEADER_LINE, "A,C,S,3,5"]},
    {"c.csv": [HEADER_LINE, "", "A,D,S,4,500", "C,C,S,1,2000"], "d.csv": ["A,C,T,1,1"]},
]


def _rows(df):
    return sorted(tuple(r)[:-1] for r in df.collect())


def lose_last_commit(checkpoint):
    """Make the last batch look written but not committed, as after a crash; returns its number."""
    commits = os.path.join(checkpoint, "commits")
    last = max((name for name in os.listdir(commits) if name.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        os.remove(os.path.join(commits, name))
    return last


def test_small_upserts_write_only_their_rows(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "orders"), fold_after=3)
    stamp = dt.datetime(2024, 6, 1)

    def rows(quantities):
        return spark.createDataFrame([(key, "C", "S", n, Decimal(1), Decimal(n), "LOW", stamp) for key, n in quantities.items()], TARGET_SCHEMA)

    def at(version=None):
        return {r.order_id: r.quantity for r in table.read(version).collect()}

    table.publish(rows({"A": 1, "B": 1}))
    second = table.publish_changes(rows({"B": 2, "C": 2}), tag="second")
    assert spark.read.parquet(table.path_of(second, "c-")).count() == 2 and table.has_tag("second")
    third = table.publish_changes(rows({"C": 3}))
    assert at(second) == {"A": 1, "B": 2, "C": 2} and at(third) == at() == {"A": 1, "B": 2, "C": 3}
    os.makedirs(table.path_of(third + 1, "c-"))  # left by a killed attempt
    folded = table.publish_changes(rows({"A": 4})) + 1
    assert table.versions() == [0, second, third, folded - 1, folded]
    assert spark.read.parquet(table.path_of(folded)).count() == 3 and at() == {"A": 4, "B": 2, "C": 3}
    with pytest.raises(FileNotFoundError):
        table.read(third + 1)
