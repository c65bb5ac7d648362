"""Group documents whose SimHash fingerprints differ in at most two bits.

Distances to fixed reference fingerprints are worked out for every different
fingerprint, once. Two fingerprints that differ in d bits have distances to any
reference that differ by d at most, so pairs with a larger difference are
discarded by the table alone; the others are verified.

The table also decides which pairs meet. One set of references consists of zero
and, for each of 32 pairs of neighbouring bits, the fingerprint with just these
bits set. How much nearer a fingerprint is to one of them than to zero depends
on these two bits alone, so fingerprints that differ in two bits differ in at
most two of these 32 values. Dealt into five groups, at least three groups are
equal; three equal groups make a cell, and only fingerprints of a cell are
compared.

Many fingerprints in one cell are near copies of one text. To compare them all
would take the square of their number. They are linked by the fingerprints one
bit away instead: two fingerprints differ in at most two bits exactly if both
are at most one bit away from a third. At most 65 fingerprints share such a
neighbour, and all of them are linked to one another.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderloom.llm.components import components
from orderloom.llm.tables import small_batches, with_values, written
from orderloom.llm.words import mix
from orderloom.llm.worker_memory import forget

WORDS = 3
SEED = 42
BITS_APART = 2
GROUPS = 5
# Fingerprints of a cell that are compared pair by pair.
CROWD = 200
# References far from each other and from all others, for discarding pairs.
FAR_REFERENCES = [int(x) for x in mix(np.arange(1, 9, dtype=np.uint64)).view(np.int64)]


def fingerprint_of(text: str | None, block: int = 1 << 16) -> int:
    """SimHash of a text's runs of three words, as an unsigned 64-bit number.

    A bit is 1 if it is set in over half of the runs' hashes, repeats counted.
    A text with fewer words has one run, all its words; without words it is 0.
    """
    joined = b" ".join((text or "").encode().lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    runs = max(1, len(gaps) + 2 - WORDS)
    starts, ends = np.concatenate([[0], gaps + 1])[:runs], np.concatenate([gaps, [len(joined)]])[-runs:]
    ones = np.zeros(64, np.int64)
    for at in range(0, runs, block):
        own = zip(starts[at : at + block].tolist(), ends[at : at + block].tolist())
        hashes = np.array([xxh64_intdigest(joined[start:end], SEED) for start, end in own], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > runs, bitorder="little").view("<u8")[0])


def with_fingerprint(spark: SparkSession, documents: DataFrame, column: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of every whole text as a signed long; a column of that name is replaced."""
    small_batches(spark)

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        forget()
        return pd.Series(np.array([fingerprint_of(text) for text in texts], np.uint64).view(np.int64))

    return documents.withColumn(column, fingerprint("text"))


def _distance(reference: int):
    return F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(reference)))


def _cells():
    """The cells of a fingerprint, one for each choice of three of the five groups."""
    turns = []  # 0, 1 or 2 for each pair of neighbouring bits, from the distances to its reference and to zero
    for pair in range(32):
        reference = int(np.uint64(3 << 2 * pair).view(np.int64))
        turns.append(F.shiftright(_distance(reference) - _distance(0) + 2, 1).cast("long"))
    groups = [sum((turn * 3**place for place, turn in enumerate(turns[k::GROUPS])), F.lit(0)) for k in range(GROUPS)]
    size = 3**7
    same = GROUPS - BITS_APART
    return F.array(*[((k * size + groups[a]) * size + groups[b]) * size + groups[c] for k, (a, b, c) in enumerate(combinations(range(GROUPS), same))])


def pivot_table(fingerprints: DataFrame) -> DataFrame:
    """fingerprint, cell and far (distances to the far references), a row for each of the ten cells."""
    far = F.array(*[_distance(reference).cast("tinyint") for reference in FAR_REFERENCES])
    return fingerprints.select("fingerprint", far.alias("far"), F.explode(_cells()).alias("cell"))


def near_links(spark: SparkSession, fingerprints: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that connect all fingerprints differing in at most two bits; the input has each once."""
    table = pivot_table(fingerprints)
    shared = table.groupBy("cell").agg(F.count("*").alias("size")).filter("size > 1")
    table = written(spark, table.join(shared, "cell"), "cells")

    a, b = table.filter(F.col("size") <= crowd).alias("a"), table.alias("b")
    coordinates = [F.abs(F.col("a.far")[k] - F.col("b.far")[k]) for k in range(len(FAR_REFERENCES))]
    may_be_near = F.greatest(*coordinates) <= BITS_APART
    near = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= BITS_APART
    pairs = a.join(b, (F.col("a.cell") == F.col("b.cell")) & (F.col("a.fingerprint") > F.col("b.fingerprint")) & may_be_near & near)

    crowded = table.filter(F.col("size") > crowd).select("fingerprint").distinct()
    flips = [0, *(int(np.uint64(1 << bit).view(np.int64)) for bit in range(64))]
    around = F.explode(F.array(*[F.col("fingerprint").bitwiseXOR(F.lit(flip)) for flip in flips]))
    sharing = crowded.select("fingerprint", around.alias("between")).groupBy("between").agg(F.collect_list("fingerprint").alias("all"))
    stars = sharing.filter(F.size("all") > 1).select(F.explode("all").alias("a"), F.array_min("all").alias("b")).filter("a != b")
    return pairs.select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")).unionAll(stars).distinct()


def near_fingerprints(spark: SparkSession, documents: DataFrame, crowd: int = CROWD) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id for every row of documents.

    component_id is the smallest doc_id that can be reached over fingerprints
    that differ in at most two bits, the row's own included. Null texts count
    as empty, and texts without words have fingerprint zero, which is linked
    like any other. Rows without a doc_id link others but name no component;
    where no row of a component has one, component_id is null.
    """
    rows = written(spark, with_fingerprint(spark, documents.select(F.col("doc_id").cast("long"), "text")).drop("text"), "fingerprints")
    different = written(spark, rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("uses")), "different")
    below = components(spark, written(spark, near_links(spark, different, crowd), "links"))
    rooted = different.join(below.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    rooted = written(spark, rooted, "rooted")
    roots = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count("*").alias("uses"))
    named = with_values(rooted.select("fingerprint", "root", F.col("uses").alias("rows")), roots, "root").select("fingerprint", "component_id", F.col("rows").alias("uses"))
    out = with_values(rows, written(spark, named, "named"), "fingerprint")
    return out.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
