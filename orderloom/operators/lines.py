"""Line-level preparation: collapse repeated landings, skip headers, mark blanks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import is_blank


def dedupe_landed_lines(lines: DataFrame) -> DataFrame:
    """One row per (object_key, line_no).

    Landing is at least once, so an object's lines can occur more than once;
    the copies are identical, so a distinct over the three columns keeps one
    of each. The distinct aggregates map-side first, so a line landed many
    times shrinks before the shuffle.
    """
    return lines.select("object_key", "line_no", "line").distinct()


def skip_header_line(lines: DataFrame) -> DataFrame:
    """Drop the first physical line of every object, whatever it holds.

    Header text on a later line is kept and later fails as non-numeric.
    """
    return lines.where(F.col("line_no") != F.lit(1))


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Mark lines that hold nothing but characters U+0000..U+0020."""
    return lines.select("object_key", "line_no", "line", is_blank(F.col("line")).alias("is_blank"))
