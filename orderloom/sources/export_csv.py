"""Read the wide store export: a Latin-1 CSV with a header line.

Fields holding a comma, quote or line break are quoted with doubled quotes.
Only the five load columns are typed; the others stay text. The position of
each data row in the file is kept as an orderable ``file_order`` struct (file,
split start, scan id), which restores file order without a global numbering
pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.sources.csv_records import csv_records, parsed_records

# Export header names and the column names used here, in export order.
EXPORT_COLUMNS = [
    ("Row ID", "row_id"),
    ("Order ID", "order_id"),
    ("Order Date", "order_date"),
    ("Ship Date", "ship_date"),
    ("Ship Mode", "ship_mode"),
    ("Customer ID", "customer_id"),
    ("Customer Name", "customer_name"),
    ("Segment", "segment"),
    ("Country", "country"),
    ("City", "city"),
    ("State", "state"),
    ("Postal Code", "postal_code"),
    ("Region", "market_area"),
    ("Product ID", "product_id"),
    ("Category", "category"),
    ("Sub-Category", "sub_category"),
    ("Product Name", "product_name"),
    ("Sales", "sales"),
    ("Quantity", "quantity"),
    ("Discount", "discount"),
    ("Profit", "profit"),
]

TYPED = {"row_id": "bigint", "quantity": "int", "sales": "double", "discount": "double", "profit": "double"}


def read_export(spark: SparkSession, path: str, encoding: str = "ISO-8859-1", multiline: bool = False) -> DataFrame:
    """The export as rows with snake-case columns and a ``file_order`` position.

    Empty fields read as null; text is not trimmed. ``multiline`` must be on
    when quoted fields hold line breaks. Large files are shared by several
    tasks either way.
    """
    options = {
        "quote": '"',
        "escape": '"',
        "multiLine": str(multiline).lower(),
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    raw = spark.read.options(header="true", encoding=encoding, inferSchema="false", **options).csv(path)
    if multiline:
        raw = parsed_records(csv_records(spark, path, encoding), raw.columns, options)
    else:
        order = F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
        )
        raw = raw.select("*", order.alias("file_order"))
    present = set(raw.columns)
    cols = []
    for header, name in EXPORT_COLUMNS:
        if header not in present:
            continue
        c = F.col(f"`{header}`")
        cols.append((c.try_cast(TYPED[name]) if name in TYPED else c).alias(name))
    return raw.select(*cols, "file_order")
