"""Cut the five load columns out of the wide export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOAD_COLUMNS = ["order_id", "category", "sub_category", "quantity", "sales"]


def select_order_columns(export: DataFrame) -> DataFrame:
    """The five load columns in load order; values, nulls and spaces unchanged."""
    return export.select(*LOAD_COLUMNS)


def extract_all_rows(export: DataFrame) -> DataFrame:
    """Every export row with its row id and the five load columns."""
    return export.select("row_id", *LOAD_COLUMNS)


def first_rows(rows: DataFrame, n: int, order: list[Column], columns: list[str]) -> DataFrame:
    """The first ``n`` rows in ``order`` with ``seq``, their 1-based position.

    Spark plans this as a per-task top-n and a merge of the partial results,
    so only n rows per task move; numbering runs on those n rows alone.
    """
    head = rows.orderBy(*order).limit(n)
    seq = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return head.select(seq.alias("seq"), *columns)


def head_rows(export: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` export rows in file order (row id ascending), repeated rows counted."""
    return first_rows(export, n, [F.col("row_id")], ["row_id", *LOAD_COLUMNS])
