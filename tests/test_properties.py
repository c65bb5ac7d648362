"""Properties over generated lines: every line gets exactly one outcome, whatever the partitioning.

Lines are generated for the test.
"""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.operators import conform

FIELD = st.one_of(
    st.sampled_from(["", " ", "A", "B ", "\tC", '"q"', "x" * 60]),
    st.integers(-5, 20).map(str),
    st.sampled_from(["1.5", "-0.0", "NaN", "inf", "1e3", "0x1p3", "2.0", "+7", "$1"]),
)
LINE = st.one_of(
    st.lists(FIELD, min_size=1, max_size=7).map(",".join),
    st.text(alphabet=" \t\r,ab1", max_size=8),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(LINE, min_size=1, max_size=40), st.integers(1, 6))
def test_each_line_has_one_outcome_independent_of_partitions(spark, lines, parts):
    rows = [("o", i + 2, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "object_key string, line_no bigint, line string")
    one = {(r.line_no, r.outcome) for r in conform.classify_lines(df.coalesce(1)).collect()}
    many = {(r.line_no, r.outcome) for r in conform.classify_lines(df.repartition(parts)).collect()}
    assert one == many
    assert len(one) == len(lines)
    valid = sum(1 for _, o in one if o == "valid")
    assert valid + sum(1 for _, o in one if o != "valid") == len(lines)
