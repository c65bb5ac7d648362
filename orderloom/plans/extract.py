"""Extract jobs: cut the five load columns from the wide export and write them as CSV.

``prepare_extract`` cuts the first N rows of an export file into a small CSV
extract; ``write_full_extract`` writes every row, in file order, as the input
of a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.operators import extract
from orderloom.session import scratch_path
from orderloom.sinks.csv import read_extract, write_extract
from orderloom.sources.export_csv import read_export
from orderloom.sources.tables import read_table


def prepare_extract(spark: SparkSession, export_path: str, out_path: str, n: int = 100) -> DataFrame:
    """Write the first ``n`` data rows of the Latin-1 export as a UTF-8 extract.

    Returns the rows read back from the extract, with ``seq``, their 1-based
    data row number. The few rows are written as one file, in order.
    """
    export = read_export(spark, export_path, multiline=True)
    head = extract.first_rows(export, n, ["file_order"], extract.LOAD_COLUMNS)
    write_extract(head.coalesce(1).sortWithinPartitions("seq"), out_path)
    seq = F.row_number().over(Window.orderBy(F.monotonically_increasing_id()))
    return read_extract(spark, out_path).select(seq.alias("seq"), *extract.LOAD_COLUMNS)


def write_full_extract(spark: SparkSession, export_path: str, out_path: str) -> None:
    """Write every export row's five load columns, keeping file order.

    Rows are range-partitioned on their file position, so part files named
    in order hold consecutive rows in order; reading the parts by name and
    line restores the export order without funnelling it through one task.
    """
    export = read_export(spark, export_path, multiline=True)
    write_extract(export.orderBy("file_order"), out_path)


def select_order_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export table's five load columns."""
    return extract.select_order_columns(read_table(spark, tables_dir, "export_rows"))


def extract_all_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export table row with its row id and five load columns."""
    return extract.extract_all_rows(read_table(spark, tables_dir, "export_rows"))


def head_rows(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` export table rows in row id order."""
    return extract.head_rows(read_table(spark, tables_dir, "export_rows"), n)


def sink_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole five-column extract as CSV to a scratch folder and read it back."""
    out = scratch_path(spark, "extract")
    write_extract(extract.select_order_columns(read_table(spark, tables_dir, "export_rows")), out)
    return read_extract(spark, out)


# Reference SQL (DuckDB) over the export_rows table.
SELECT_ORDER_COLUMNS_SQL = "SELECT order_id, category, sub_category, quantity, sales FROM export_rows"

EXTRACT_ALL_ROWS_SQL = "SELECT row_id, order_id, category, sub_category, quantity, sales FROM export_rows"

HEAD_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY row_id) AS seq, row_id, order_id, category, sub_category, quantity, sales
FROM export_rows
QUALIFY seq <= 100
"""
