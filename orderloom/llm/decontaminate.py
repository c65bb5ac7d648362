"""Find passages of benchmark items in documents by Wu-Manber search over words.

Every run of 13 consecutive words of an item is a window (an item with fewer
words is one window). Windows of one length are searched together. A table of
two-word blocks tells how far the search may jump; a block that ends a window
leads to the windows that end in it, and comparing them with the text confirms
an occurrence. Overlapping occurrences are all found.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.tables import small_batches
from orderloom.llm.words import words_of
from orderloom.llm.worker_memory import forget

WINDOW = 13
# Benchmark text held by one search table; larger sets are searched in several passes.
TABLE_BYTES = 32 << 20

HITS = "n_words int, spans array<struct<start: int, end: int>>, items array<string>"


@dataclass
class WindowTable:
    """Windows of one length, with their jump table and their buckets by last block."""

    length: int
    jumps: dict[tuple, int]
    buckets: dict[tuple, dict[tuple, set]]

    def search(self, words: list[bytes], found: dict[int, set]) -> None:
        """Add the items of each occurrence to `found`, by the position of its first word."""
        length, block = self.length, min(2, self.length)
        jump, furthest = self.jumps.get, self.length - block + 1
        at, end = length, len(words)
        while at <= end:
            last = (words[at - 2], words[at - 1]) if block == 2 else (words[at - 1],)
            step = jump(last, furthest)
            if not step:
                items = self.buckets[last].get(tuple(words[at - length : at]))
                if items is not None:
                    found.setdefault((at - length, at), set()).update(items)
                step = 1
            at += step


def window_tables(items: Iterable[tuple[str | None, str | None]], window: int = WINDOW) -> list[WindowTable]:
    """Search tables for (item id, text) pairs, one for each window length."""
    tables: dict[int, WindowTable] = {}
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        if not length:
            continue
        table = tables.setdefault(length, WindowTable(length, {}, {}))
        block = min(2, length)
        for first in range(len(words) - length + 1):
            run = tuple(words[first : first + length])
            table.buckets.setdefault(run[-block:], {}).setdefault(run, set()).update([] if item is None else [item])
            for end in range(block, length + 1):
                key = run[end - block : end]
                table.jumps[key] = min(table.jumps.get(key, length), length - end)
    return list(tables.values())


def find_windows(text: str | None, tables: list[WindowTable]) -> tuple[int, list[tuple[int, int]], list[str]]:
    """Number of words, merged spans of hit words, and ids of the items found."""
    words, found = words_of(text), {}
    for table in tables:
        table.search(words, found)
    return len(words), merge_spans(found), sorted(set().union(*found.values()))


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def with_benchmark_hits(
    spark: SparkSession, documents: DataFrame, benchmark: DataFrame, column: str = "hits", table_bytes: int = TABLE_BYTES
) -> DataFrame:
    """Add a struct of n_words, spans (hit words, end exclusive) and items (sorted ids found) to every document.

    The benchmark's size is measured first. What fits `table_bytes` is one
    broadcast table; more is split by item and searched in one pass for each
    part, so a table never outgrows a worker. Null texts have no words. Items
    with a null id mark words as hit but are not listed; repeated items count
    once.
    """
    small_batches(spark)
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // table_bytes))
    out = documents
    for part in range(parts):
        own = items if parts == 1 else items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        shared = spark.sparkContext.broadcast(window_tables((r.item, r.text) for r in own.collect()))
        found = _search(shared)("text")
        out = out.withColumn(column, found if part == 0 else _joined(F.col(column), found))
        if parts > 1:
            out = out.checkpoint()  # one table in a worker at a time
    return out


def _search(shared):
    @F.pandas_udf(HITS)
    def search(texts: pd.Series) -> pd.DataFrame:
        forget()
        rows = [find_windows(text, shared.value) for text in texts]
        return pd.DataFrame({
            "n_words": [n for n, _, _ in rows],
            "spans": [[{"start": a, "end": b} for a, b in spans] for _, spans, _ in rows],
            "items": [items for _, _, items in rows],
        })

    return search


def _joined(old: Column, new: Column) -> Column:
    @F.pandas_udf("array<struct<start: int, end: int>>")
    def merged(spans: pd.Series) -> pd.Series:
        return spans.map(lambda own: [{"start": a, "end": b} for a, b in merge_spans((s["start"], s["end"]) for s in own)])

    return F.struct(
        old["n_words"].alias("n_words"),
        merged(F.concat(old["spans"], new["spans"])).alias("spans"),
        F.array_sort(F.array_union(old["items"], new["items"])).alias("items"),
    )


def hit_words(hits: Column) -> Column:
    """Number of words inside any occurrence."""
    return F.aggregate(hits["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def contaminated(hits: Column) -> Column:
    """Whether at least a twentieth of the words, and not none, are hit."""
    return (hit_words(hits) > 0) & (20 * hit_words(hits) >= hits["n_words"])
