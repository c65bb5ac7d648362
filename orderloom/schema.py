"""Names, types and limits shared by every stage of the order load."""

from __future__ import annotations

from pyspark.sql import types as T

# The header line producers are asked to write at the top of every object.
HEADER_LINE = "Order ID,Category,Sub-Category,Quantity,Sales"

# Export header names of the five load columns, in load order.
EXTRACT_HEADER = ["Order ID", "Category", "Sub-Category", "Quantity", "Sales"]

# The upsert key of the order table.
KEY = ["order_id", "sub_category"]

# Arrival order of lines across objects: object time, then object, then line.
ARRIVAL_ORDER = ["modified_at", "object_key", "line_no"]

# Position of a line: which object, which 1-based physical line.
LINE_POS = ["object_key", "line_no"]

# Tier limits on the unrounded line total: below LOW_LIMIT is LOW, below
# MEDIUM_LIMIT is MEDIUM, anything else (NaN and infinity included) is HIGH.
LOW_LIMIT = 100.0
MEDIUM_LIMIT = 1000.0

# Stored decimal shapes and text limits of the order table.
PRICE_TYPE = T.DecimalType(12, 4)
TOTAL_TYPE = T.DecimalType(14, 2)
TEXT_LIMITS = {"order_id": 50, "category": 100, "sub_category": 100, "order_tier": 20}

# Default batch size and retry count of the JDBC writer.
JDBC_BATCH_SIZE = 100
JDBC_MAX_RETRIES = 3

# Outcome names, in the order the checks run; the first failure decides.
PARSE_ERRORS = ["blank_line", "wrong_field_count", "non_numeric"]
RULE_ERRORS = [
    "empty_order_id",
    "empty_category",
    "empty_sub_category",
    "non_positive_quantity",
    "negative_unit_price",
]
CONTRACT_VIOLATION = "contract_violation"
VALID = "valid"
FIRST_LINE = "first_line"  # the header slot, which no check looks at

TARGET_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType(), False),
        T.StructField("category", T.StringType(), False),
        T.StructField("sub_category", T.StringType(), False),
        T.StructField("quantity", T.IntegerType(), False),
        T.StructField("unit_price", PRICE_TYPE, False),
        T.StructField("total_amount", TOTAL_TYPE, False),
        T.StructField("order_tier", T.StringType(), False),
        T.StructField("processed_at", T.TimestampType(), False),
    ]
)

TARGET_COLUMNS = [f.name for f in TARGET_SCHEMA.fields]

# Column types of the target in SQL DDL form, used for JDBC table creation.
TARGET_DDL_TYPES = {
    "order_id": "VARCHAR(50)",
    "category": "VARCHAR(100)",
    "sub_category": "VARCHAR(100)",
    "quantity": "INTEGER",
    "unit_price": "NUMERIC(12, 4)",
    "total_amount": "NUMERIC(14, 2)",
    "order_tier": "VARCHAR(20)",
    "processed_at": "TIMESTAMP",
}
