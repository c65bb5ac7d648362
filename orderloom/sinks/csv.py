"""CSV extracts of the five load columns, and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderloom.operators.extract import LOAD_COLUMNS
from orderloom.schema import EXTRACT_HEADER

EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("Order ID", T.StringType()),
        T.StructField("Category", T.StringType()),
        T.StructField("Sub-Category", T.StringType()),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("Sales", T.DoubleType()),
    ]
)


def _csv_options() -> dict[str, str]:
    return {
        "header": "true",
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": "",
        "encoding": "UTF-8",
    }


def write_extract(rows: DataFrame, path: str) -> None:
    """Write the five load columns as UTF-8 CSV part files with a header, replacing ``path``.

    Values keep their spaces; fields holding a comma, quote or line break are quoted
    with doubled quotes; nulls are written empty. There is no index column.
    """
    named = rows.select(*[F.col(c).alias(h) for c, h in zip(LOAD_COLUMNS, EXTRACT_HEADER)])
    named.write.mode("overwrite").options(**_csv_options()).csv(path)


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read an extract folder back: order_id, category, sub_category, quantity, sales."""
    df = spark.read.options(**_csv_options(), multiLine="true").schema(EXTRACT_SCHEMA).csv(path)
    return df.select(*[F.col(f"`{h}`").alias(c) for c, h in zip(LOAD_COLUMNS, EXTRACT_HEADER)])
