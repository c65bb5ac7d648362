"""Single order lines through parsing, rules, enrichment and the table's limits.

Every line here is made up for the test.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from orderloom.operators import conform

# (line, expected): expected is a reject reason, or (unit_price, total_amount, tier)
# as stored, or ("violation", name) for valid lines the table cannot store.
CASES = [
    ("A,C,S,2,10.5", (Decimal("10.5000"), Decimal("21.00"), "LOW")),
    (" A ,\tC\t, S ,2, 10.5 ", (Decimal("10.5000"), Decimal("21.00"), "LOW")),
    ('A,"C",S,1,5', (Decimal("5.0000"), Decimal("5.00"), "LOW")),
    ("A,C,S,+007,1e2", (Decimal("100.0000"), Decimal("700.00"), "MEDIUM")),
    ("A,C,S,2,1.5d", (Decimal("1.5000"), Decimal("3.00"), "LOW")),
    ("A,C,S,1,0x1p3", (Decimal("8.0000"), Decimal("8.00"), "LOW")),
    ("A,C,S,1,0", (Decimal("0.0000"), Decimal("0.00"), "LOW")),
    ("A,C,S,1,-0.0", (Decimal("0.0000"), Decimal("0.00"), "LOW")),
    ("A,C,S,1,99.99", (Decimal("99.9900"), Decimal("99.99"), "LOW")),
    ("A,C,S,1,100", (Decimal("100.0000"), Decimal("100.00"), "MEDIUM")),
    ("A,C,S,1,999.99", (Decimal("999.9900"), Decimal("999.99"), "MEDIUM")),
    ("A,C,S,1,1000", (Decimal("1000.0000"), Decimal("1000.00"), "HIGH")),
    ("A,C,S,3,33.3333", (Decimal("33.3333"), Decimal("100.00"), "LOW")),
    ("A,C,S,1,999.996", (Decimal("999.9960"), Decimal("1000.00"), "MEDIUM")),
    ("A,C,S,3,1.115", (Decimal("1.1150"), Decimal("3.35"), "LOW")),
    ("A,C,S,1000,0.00005", (Decimal("0.0001"), Decimal("0.05"), "LOW")),
    ("A,C,S,1,5\r", (Decimal("5.0000"), Decimal("5.00"), "LOW")),
    ("A,C, S,1,5", (Decimal("5.0000"), Decimal("5.00"), "LOW")),
    ("", "blank_line"),
    ("  \t ", "blank_line"),
    ("\r", "blank_line"),
    ("A,C,S,1", "wrong_field_count"),
    ("A,C,S,1,5,", "wrong_field_count"),
    ('A,"C,D",S,1,5', "wrong_field_count"),
    ("A,C,S,1,", "non_numeric"),
    (",,,,", "non_numeric"),
    ("Order ID,Category,Sub-Category,Quantity,Sales", "non_numeric"),
    ("A,C,S,2.0,5", "non_numeric"),
    ("A,C,S,2147483648,5", "non_numeric"),
    ("A,C,S,1,inf", "non_numeric"),
    ("A,C,S,1,nan", "non_numeric"),
    ("A,C,S,1,$12.50", "non_numeric"),
    ("A,C,S,٣,5", "non_numeric"),
    (",C,S,1,5", "empty_order_id"),
    ("A, ,S,1,5", "empty_category"),
    ("A,,S,-1,-5", "empty_category"),
    ("A,C,,1,5", "empty_sub_category"),
    ("A,C,S,0,5", "non_positive_quantity"),
    ("A,C,S,-3,5", "non_positive_quantity"),
    ("A,C,S,1,-0.01", "negative_unit_price"),
    ("A,C,S,1,-Infinity", "negative_unit_price"),
    ("A,C,S,1,100000000", ("violation", "price_out_of_range")),
    ("A,C,S,1,Infinity", ("violation", "bad_price")),
    ("A,C,S,1,NaN", ("violation", "bad_price")),
    ("A,C,S,100000,10000000", ("violation", "total_out_of_range")),
    ("X" * 51 + ",C,S,1,5", ("violation", "too_long_order_id")),
    ("X" * 50 + ",C,S,1,5", (Decimal("5.0000"), Decimal("5.00"), "LOW")),
    ("A," + "c" * 101 + ",S,1,5", ("violation", "too_long_category")),
    ("A,C," + "s" * 101 + ",1,5", ("violation", "too_long_sub_category")),
]


@pytest.fixture(scope="module")
def classified(spark):
    rows = [("obj", i + 2, line) for i, (line, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "object_key string, line_no bigint, line string")
    return {r.line_no: r for r in conform.classify_lines(df).collect()}


@pytest.mark.parametrize("index", range(len(CASES)))
def test_line(classified, index):
    line, expected = CASES[index]
    row = classified[index + 2]
    if isinstance(expected, str):
        assert row.outcome == expected, (line, row.outcome)
    elif expected[0] == "violation":
        assert row.outcome == "contract_violation" and row.violation == expected[1], (line, row.violation)
    else:
        assert row.outcome == "valid", (line, row.outcome)
        assert (row.stored_price, row.stored_total, row.order_tier) == expected


def test_nan_price_is_high_tier(classified):
    nan_row = next(r for r in classified.values() if r.line == "A,C,S,1,NaN")
    assert nan_row.order_tier == "HIGH"


def test_text_keeps_inner_characters(classified):
    row = next(r for r in classified.values() if r.line == 'A,"C",S,1,5')
    assert row.category == '"C"'
    nbsp = next(r for r in classified.values() if r.line == "A,C, S,1,5")
    assert nbsp.sub_category == " S"
