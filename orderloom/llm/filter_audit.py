"""Audit how quality filters interact: what each removes, in every order they could run in.

The filters play a cooperative game: a coalition's value is the number of
documents that its filters remove together, and 32 coalitions say everything
about 120 orders. What a filter removes at a step is the difference between two
coalitions. Its share over all orders, the Shapley value, is the difference of
two Hart-Mas-Colell potentials: that of all filters, less that of all but this.
The potentials follow from one another, from small coalitions to large ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.tables import small_batches, written
from orderloom.llm.worker_memory import forget

FILTERS = "ABCDE"  # too short, repetitive, capitals, marks, copy of an earlier document
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2
MARKS = b"#$%&*|"
COPY = 1 << 4

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_COALITIONS = np.arange(1 << len(FILTERS))
# Whether a document that fails the filters of a column is removed by the coalition of a row.
_REMOVES = (_COALITIONS[:, None] & _COALITIONS != 0).astype(np.int64)
_MEASURES = ("documents", "good", "toxic")


def failed_filters(text: str) -> int:
    """Filters A to D that a text fails, a bit for each; words stand between ASCII white space."""
    data = text.encode()
    words = data.split()
    too_short = len(words) < LEAST_WORDS
    repetitive = 100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words)
    capitals = 100 * (len(data) - len(data.translate(None, _CAPITALS))) > MOST_CAPITALS_PERCENT * len(text)
    marks = len(data.translate(None, MARKS)) < len(data)
    return too_short | repetitive << 1 | capitals << 2 | marks << 3


def document_failures(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """doc_id, part (the source) and failed (a bit for each filter) for every row of documents.

    A null text counts as empty and a null source as the empty one. A document
    fails filter E if one with a smaller doc_id has just the same text; rows
    without a doc_id never do, nor do rows that repeat a document's doc_id.
    """
    small_batches(spark)

    @F.pandas_udf("failed int, same binary")
    def judge(texts: pd.Series) -> pd.DataFrame:
        forget()
        texts = texts.fillna("")
        return pd.DataFrame({"failed": [failed_filters(text) for text in texts], "same": [hashlib.sha256(text.encode()).digest() for text in texts]})

    own = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), judge("text").alias("judged"))
    rows = written(spark, own.select("doc_id", "part", "judged.*"), "failures")
    first = rows.groupBy("same").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    marked = rows.join(first, ["same", "doc_id"], "left")
    return marked.select("doc_id", "part", F.col("failed").bitwiseOR(F.when(copy, COPY).otherwise(0)).alias("failed"))


def failure_counts(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """part, failed and the number of documents, of good ones (quality 1) and of toxic ones with just these failures."""
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    known = failures.join(marks, "doc_id", "left")
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("good", "toxic")]
    return known.groupBy("part", "failed").agg(F.count("*").alias("documents"), *sums)


def potentials(removed: np.ndarray) -> np.ndarray:
    """Hart-Mas-Colell potential of every coalition, times the number of orders, which makes them whole numbers."""
    out = np.zeros(len(removed), np.int64)
    for coalition in range(1, len(removed)):  # each comes after all that it holds
        without = [coalition & ~(1 << k) for k in range(len(FILTERS)) if coalition >> k & 1]
        out[coalition] = (factorial(len(FILTERS)) * removed[coalition] + out[without].sum()) // len(without)
    return out


def _steps() -> pd.DataFrame:
    """Every step of every order, with the coalitions before and after it."""
    rows = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, k in enumerate(order, 1):
            rows.append(("".join(FILTERS[i] for i in order), step, 1 << k, before, before | 1 << k))
            before |= 1 << k
    return pd.DataFrame(rows, columns=["filter_order", "step", "own", "before", "after"])


def order_report(counts: np.ndarray) -> pd.DataFrame:
    """What every step of every order removes; `counts` has a row for each set of failures, and a column for each measure."""
    steps, every = _steps(), len(_COALITIONS) - 1
    removed, good, toxic = (_REMOVES @ counts).T
    potential = potentials(removed)
    own, before, after = (steps.pop(name).to_numpy() for name in ("own", "before", "after"))
    here = removed[after] - removed[before]
    return steps.assign(
        kept=counts[:, 0].sum() - removed[after],
        removed=here,
        redundant=removed[own] - here,
        unique_fails=removed[every] - removed[every & ~own],
        good_lost=good[after] - good[before],
        toxic_lost=toxic[after] - toxic[before],
        shapley=potential[every] - potential[every & ~own],
    )


def audit_filters(spark: SparkSession, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """For each part, order of the filters and step: what is kept, removed and lost there.

    redundant counts documents that fail the step's filter but went before,
    unique_fails those that fail no other filter, and shapley what the filter
    removes, summed over all orders. Without documents there are no rows;
    unlabelled documents count as neither good nor toxic.
    """
    counts = failure_counts(document_failures(spark, documents), labels)
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("failed", *_MEASURES)).alias("counts"))
    numbers = "kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, own in zip(batch["part"], batch["counts"]):
                table = np.zeros((len(_COALITIONS), len(_MEASURES)), np.int64)
                for row in own:
                    table[row["failed"]] = [row[name] for name in _MEASURES]
                found = order_report(table)
                found.insert(0, "part", part)
                yield found

    return parts.mapInPandas(report, f"part string, filter_order string, step int, {numbers}")
