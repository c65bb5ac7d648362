"""Read CSV records with quoted line breaks from files that several tasks share.

Spark splits a text file between tasks at line ends, but a quoted field may hold
line breaks, so a line need not be a record. A line starts one exactly if an even
number of quotes stands before it in its file; doubled quotes change nothing
about that. A first pass counts the quotes of each split and carries odd or even
forward, which gives the few splits that start inside a quoted field. A second
pass puts the lines of each split together to records. What crosses the end of a
split, one record at most, is joined to its rest afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

HEADER = -1  # row of a file's first record

_RECORDS = pa.schema(
    {"file": pa.string(), "block": pa.int64(), "row": pa.int64(), "record": pa.string(), "continues": pa.bool_(), "open": pa.bool_()}
)
_RECORDS_SPARK = "file string, block long, row long, record string, continues boolean, open boolean"


def _lines(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """file, block (where the split starts), line and whether it holds an odd number of quotes, in file order within a split."""
    scan = spark.read.option("lineSep", "\n").text(path)
    line = F.decode(F.col("value").cast("binary"), encoding)
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    return scan.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), line.alias("line"), (quotes % 2 == 1).alias("odd")
    )


def splits_inside_quotes(lines: DataFrame) -> set[tuple[str, int]]:
    """The splits that start inside a quoted field; there are no more of them than splits."""
    odd = lines.groupBy("file", "block").agg(F.count_if("odd").alias("odd"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    inside = odd.withColumn("before", F.sum("odd").over(before)).filter("before % 2 = 1")
    return {(row.file, row.block) for row in inside.select("file", "block").collect()}


def _joined_lines(inside: set[tuple[str, int]]):
    def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, held, row, continues, is_open = None, [], HEADER, False, False
        for batch in batches:
            found = []
            for file, block, line, odd in zip(*(column.to_pylist() for column in batch.columns)):
                if (file, block) != split:
                    if held:
                        found.append((*split, row, "\n".join(held), continues, True))
                    split, held, row = (file, block), [], 0 if block else HEADER
                    continues = is_open = split in inside
                if not is_open and line in ("", "\r"):
                    continue  # an empty line between records
                held.append(line)
                is_open ^= odd
                if not is_open:
                    found.append((file, block, row, "\n".join(held), continues, False))
                    held, row, continues = [], row + 1, False
            yield pa.RecordBatch.from_pylist([dict(zip(_RECORDS.names, one)) for one in found], _RECORDS)
        if held:
            yield pa.RecordBatch.from_pylist([dict(zip(_RECORDS.names, (*split, row, "\n".join(held), continues, True)))], _RECORDS)

    return join_lines


def csv_records(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """file, block, row and record: the text of every record but each file's first, its header; (file, block, row) gives their order.

    Where a CR and an LF end the record, they are a line break inside it too,
    and read as LF. Empty lines between records are left out.
    """
    lines = _lines(spark, path, encoding)
    records = lines.mapInArrow(_joined_lines(splits_inside_quotes(lines)), _RECORDS_SPARK)
    cut = F.col("continues") | F.col("open")
    number = F.count_if(~F.col("continues")).over(Window.partitionBy("file").orderBy("block", "row"))
    parts = records.filter(cut).withColumn("number", number).groupBy("file", "number")
    whole = parts.agg(F.array_sort(F.collect_list(F.struct("block", "row", "record"))).alias("parts"))
    joined = whole.select("file", F.col("parts")[0]["block"].alias("block"), F.col("parts")[0]["row"].alias("row"), F.concat_ws("\n", "parts.record").alias("record"))
    every = records.filter(~cut).select("file", "block", "row", "record").unionByName(joined)
    ended = F.col("record").endswith("\r")
    plain = F.replace(F.regexp_replace("record", "\r\\z", ""), F.lit("\r\n"), F.lit("\n"))
    return every.filter(F.col("row") != HEADER).withColumn("record", F.when(ended, plain).otherwise(F.col("record")))


def parsed_records(records: DataFrame, columns: list[str], options: dict[str, str]) -> DataFrame:
    """The fields of each record as text columns, and the record's place as a struct `file_order`."""
    schema = ", ".join(f"`{name}` string" for name in columns)
    fields = F.from_csv("record", F.lit(schema), options)
    return records.select(fields.alias("fields"), F.struct("file", "block", "row").alias("file_order")).select("fields.*", "file_order")
