"""Turn text lines into typed order fields, or a parse error.

The checks run in a fixed order and the first failure decides: a blank line,
then a field count other than five, then a quantity or price that is not a
number. One bad number voids the whole line.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numbers import parse_double, parse_int
from orderloom.functions.text import computed_once, is_blank, split_fields, strip_ws

FIELD_NAMES = ["order_id", "category", "sub_category", "quantity", "unit_price"]


def split_lines(lines: DataFrame) -> DataFrame:
    """Positional fields of each line; quotes do not group, nothing is trimmed."""
    return lines.select(
        "object_key",
        "line_no",
        split_fields(F.col("line")).alias("fields"),
    ).withColumn("n_fields", F.size("fields"))


def field_count(split: DataFrame) -> DataFrame:
    """Whether each split line has exactly five fields."""
    return split.select("object_key", "line_no", "n_fields", (F.col("n_fields") == 5).alias("has_five"))


def trim_fields(split: DataFrame) -> DataFrame:
    """The five fields of five-field lines, whitespace-stripped at both ends."""
    return split.where(F.col("n_fields") == 5).select(
        "object_key",
        "line_no",
        *[strip_ws(F.get(F.col("fields"), i)).alias(f"f{i + 1}") for i in range(5)],
    )


def parse_quantity(trimmed: DataFrame) -> DataFrame:
    """Quantity from the fourth field: a strict 32-bit decimal integer or null."""
    return trimmed.select("object_key", "line_no", "f4", parse_int(F.col("f4")).alias("quantity"))


def parse_unit_price(trimmed: DataFrame) -> DataFrame:
    """Unit price from the fifth field under the strict floating-literal grammar."""
    price = parse_double(F.col("f5"))
    return trimmed.select("object_key", "line_no", "f5", price.alias("unit_price"), price.isNotNull().alias("parsed"))


def with_parsed_fields(lines: DataFrame, split: Callable[[Column], Column] = split_fields) -> DataFrame:
    """Add the typed fields and ``parse_error`` to a frame of lines.

    ``split`` makes the array of fields from the line text. Every other input
    column passes through. When ``parse_error`` is set, the
    five order fields are null.
    """
    df = lines.withColumns({"_blank": is_blank(F.col("line")), "_fields": split(F.col("line"))})
    five = F.size(F.col("_fields")) == F.lit(5)
    # Trimming the fields in one higher-order function keeps the generated
    # code of the whole check chain small, and the projection holding it
    # starts a new code-generation stage.
    df = df.withColumns({"_five": five, "_trimmed": F.transform(F.col("_fields"), strip_ws)})
    df = df.withColumns({f"_f{i + 1}": F.when(F.col("_five"), F.get(F.col("_trimmed"), i)) for i in range(5)})
    df = df.withColumns({"_q": parse_int(F.col("_f4")), "_p": parse_double(F.col("_f5"))})
    error: Column = (
        F.when(F.col("_blank"), F.lit("blank_line"))
        .when(~F.col("_five"), F.lit("wrong_field_count"))
        .when(F.col("_q").isNull() | F.col("_p").isNull(), F.lit("non_numeric"))
    )
    df = df.withColumn("parse_error", computed_once(error))
    ok = F.col("parse_error").isNull()
    typed = {
        "order_id": F.when(ok, F.col("_f1")),
        "category": F.when(ok, F.col("_f2")),
        "sub_category": F.when(ok, F.col("_f3")),
        "quantity": F.when(ok, F.col("_q")),
        "unit_price": F.when(ok, F.col("_p")),
    }
    return df.withColumns(typed).drop("_blank", "_fields", "_five", "_trimmed", "_f1", "_f2", "_f3", "_f4", "_f5", "_q", "_p")


def parse_orders(lines: DataFrame) -> DataFrame:
    """Typed order rows of header-skipped lines, with placeholders for the derived fields.

    ``total_amount`` is 0.0 and ``order_tier`` is empty until enrichment; both
    are null when the line did not parse.
    """
    parsed = with_parsed_fields(lines.select("object_key", "line_no", "line"))
    ok = F.col("parse_error").isNull()
    return parsed.select(
        "object_key",
        "line_no",
        *FIELD_NAMES,
        F.when(ok, F.lit(0.0)).alias("total_amount"),
        F.when(ok, F.lit("")).alias("order_tier"),
        "parse_error",
    )


def drop_unparsed(parsed: DataFrame) -> DataFrame:
    """Only the lines that parsed, without the error column."""
    return parsed.where(F.col("parse_error").isNull()).drop("parse_error")
