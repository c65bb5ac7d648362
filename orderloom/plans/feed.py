"""Line-level stages of the load, run over the ``feed_lines`` table of landed lines.

Each function takes a session and the folder holding the project's tables and
returns the stage's output for every landed line, so each stage can be
inspected, tested and monitored on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators import conform, enrich, lines, merge, parse, validate
from orderloom.schema import KEY, VALID
from orderloom.session import allow_small_shuffle_tasks, scratch_path
from orderloom.sinks.quarantine import write_quarantine
from orderloom.sources.tables import read_table


# Copies of a position are alike. Comparing only the position also keeps a price of -0.0, which distinct() makes 0.0.
POSITION = ["object_key", "line_no"]


# Lines that one task checks. Stored lines are compressed so well that a task of the scan may hold millions.
LINES_PER_TASK = 250_000

# Up to so many parts Spark's shuffle writes lines straight to files, without holding them in memory first.
MOST_PARTS = 200


def landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line, dealt to tasks by position, copies to the same one.

    The number of tasks grows with the table up to ``MOST_PARTS``, so a task sorts
    a small share of the lines, and leaving out copies needs no other shuffle.
    """
    allow_small_shuffle_tasks(spark)
    lines = read_table(spark, tables_dir, "feed_lines")
    tasks = min(1 + lines.count() // LINES_PER_TASK, MOST_PARTS)
    return lines.repartition(tasks, *POSITION) if tasks > 1 else lines


def object_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_objects").select("object_key", "modified_at")


def dedupe_landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each landed (object_key, line_no)."""
    return lines.dedupe_landed_lines(landed_lines(spark, tables_dir))


def header_skipped_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines without each object's first line, repeated landings still present.

    Every stage below is a function of the line text alone and copies of a
    position are identical, so the stages run on the copies and each output
    is deduplicated at the end, over only the columns it returns. That keeps
    the deduplicating shuffle narrow and after any filter.
    """
    return lines.skip_header_line(landed_lines(spark, tables_dir))


def skip_header_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct landed lines without each object's first line."""
    return lines.dedupe_landed_lines(header_skipped_copies(spark, tables_dir))


def drop_blank_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header-skipped lines with a blank flag."""
    return lines.drop_blank_lines(header_skipped_copies(spark, tables_dir)).dropDuplicates(POSITION)


def _split_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    marked = lines.drop_blank_lines(header_skipped_copies(spark, tables_dir))
    return parse.split_lines(marked.where(~F.col("is_blank")))


def split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comma-split fields of every non-blank line."""
    return _split_copies(spark, tables_dir).dropDuplicates(POSITION)


def filter_field_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field count of every non-blank line and whether it is five."""
    return parse.field_count(_split_copies(spark, tables_dir)).dropDuplicates(POSITION)


def _trimmed_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.trim_fields(_split_copies(spark, tables_dir))


def trim_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five stripped fields of every five-field line."""
    return _trimmed_copies(spark, tables_dir).dropDuplicates(POSITION)


def parse_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity parsed from every five-field line."""
    return parse.parse_quantity(_trimmed_copies(spark, tables_dir)).dropDuplicates(POSITION)


def parse_unit_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit price parsed from every five-field line."""
    return parse.parse_unit_price(_trimmed_copies(spark, tables_dir)).dropDuplicates(POSITION)


def _parsed_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.parse_orders(header_skipped_copies(spark, tables_dir))


def parse_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed order rows or a parse error for every header-skipped line."""
    return _parsed_copies(spark, tables_dir).dropDuplicates(POSITION)


def _unparsed_dropped_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.drop_unparsed(_parsed_copies(spark, tables_dir))


def drop_unparsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that parsed into order rows."""
    return _unparsed_dropped_copies(spark, tables_dir).dropDuplicates(POSITION)


def _rule(spark: SparkSession, tables_dir: str, rule: str, *extra: str) -> DataFrame:
    return validate.check_rule(_unparsed_dropped_copies(spark, tables_dir), rule, *extra).dropDuplicates(POSITION)


def require_order_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule check: non-empty order id."""
    return _rule(spark, tables_dir, "require_order_id")


def require_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule check: non-empty category."""
    return _rule(spark, tables_dir, "require_category")


def require_sub_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule check: non-empty sub-category."""
    return _rule(spark, tables_dir, "require_sub_category")


def require_positive_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule check: quantity above zero."""
    return _rule(spark, tables_dir, "require_positive_quantity", "quantity")


def require_non_negative_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule check: price not below zero."""
    return _rule(spark, tables_dir, "require_non_negative_price", "unit_price")


def _valid_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.validate_orders(_unparsed_dropped_copies(spark, tables_dir))


def validate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed lines passing all five rules."""
    return _valid_copies(spark, tables_dir).dropDuplicates(POSITION)


def rejected_lines(spark: SparkSession, tables_dir: str, quarantine_location: str | None = None) -> DataFrame:
    """Quarantine of header-skipped lines with their first failed check, written as a table.

    The table goes to ``quarantine_location`` (default: a new folder under the
    shared checkpoint folder) and is returned as read back.
    """
    location = quarantine_location or scratch_path(spark, "quarantine")
    write_quarantine(validate.rejected_lines(header_skipped_copies(spark, tables_dir)).dropDuplicates(POSITION), location)
    return spark.read.parquet(location)


def _enriched_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.enrich_orders(_valid_copies(spark, tables_dir))


def enrich_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines with total and tier."""
    return _enriched_copies(spark, tables_dir).dropDuplicates(POSITION)


def total_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded line total of every valid line."""
    cols = ["object_key", "line_no", "quantity", "unit_price", "total_amount"]
    return _enriched_copies(spark, tables_dir).select(*cols).dropDuplicates(POSITION)


def order_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier of every valid line from its unrounded total."""
    cols = ["object_key", "line_no", "total_amount", "order_tier"]
    return _enriched_copies(spark, tables_dir).select(*cols).dropDuplicates(POSITION)


def round_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored decimals of every valid line's price and total."""
    return conform.round_money(_enriched_copies(spark, tables_dir)).dropDuplicates(POSITION)


def check_table_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines the order table's limits could not store."""
    return conform.check_table_contract(_enriched_copies(spark, tables_dir)).dropDuplicates(POSITION)


def classified_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every header-skipped landed line with all checks applied (see ``classify_lines``).

    Repeated landings are still present; deduplicate over the columns needed.
    """
    return conform.classify_lines(header_skipped_copies(spark, tables_dir))


def line_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(object_key, line_no, outcome) once per distinct header-skipped line."""
    return classified_copies(spark, tables_dir).select("object_key", "line_no", "outcome").distinct()


def upsert_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, storable lines with their object's time, ready for last-line-wins.

    Repeated landings are kept: identical copies tie in arrival order, and
    whichever copy wins carries the same values.
    """
    valid = classified_copies(spark, tables_dir).where(F.col("outcome") == F.lit(VALID))
    return valid.join(object_times(spark, tables_dir), "object_key", "inner")


def load_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last storable line per key over the whole feed, with stored decimals."""
    return conform.latest_per_key(upsert_candidates(spark, tables_dir))


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line that wins each (order_id, sub_category) in one load of the whole feed."""
    return load_winners(spark, tables_dir).select(
        *KEY,
        "object_key",
        "line_no",
        "category",
        "quantity",
        "unit_price",
        "total_amount",
        "order_tier",
    )


def overwritten_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines a later line of the same key displaces, with their winner."""
    candidates = upsert_candidates(spark, tables_dir)
    # The positions feed three plans (key statistics, hot keys, other keys);
    # checkpointing them to the shared folder classifies the feed once.
    positions = candidates.select("object_key", "line_no", "modified_at", *KEY).distinct().checkpoint()
    return conform.overwritten_lines(positions)


def stored_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order table as it stood before the feed, with its NOT NULL typing."""
    return merge.as_table(read_table(spark, tables_dir, "stored_orders"))
