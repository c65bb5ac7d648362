"""Count the tokens of every document without writing out their ids.

Each distinct word is tokenized once, wherever it occurs. The most frequent
words' counts are broadcast and added up where the documents are read; the
other words of each document are joined to their counts.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.tables import small_batches
from orderloom.llm.word_tokens import read_definition, shared_tokenizer, words_between_spaces
from orderloom.session import scratch_path

# Words whose counts are broadcast, and the longest such word: about 12 MB at most on the wire.
BROADCAST_WORDS = 400_000
BROADCAST_LETTERS = 24
# Different words that a task gathers before it passes them on.
GATHERED = 400_000


_USES = pa.schema({"word": pa.string(), "uses": pa.int64()})
_PARTS = pa.schema({"doc_id": pa.int64(), "n_bytes": pa.int64(), "check": pa.int64(), "word": pa.string(), "n": pa.int64()})


def _rows(columns: dict[str, list], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns, schema)


def word_table(spark: SparkSession, texts: DataFrame, tokenizer_path: str) -> DataFrame:
    """word, uses (in all texts) and n_tokens for every distinct word of the column `text`."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                uses.update(words_between_spaces(text.as_py()))
                if len(uses) >= GATHERED:
                    yield _rows({"word": list(uses), "uses": list(uses.values())}, _USES)
                    uses.clear()
        yield _rows({"word": list(uses), "uses": list(uses.values())}, _USES)

    small_batches(spark)
    shared = spark.sparkContext.broadcast(read_definition(tokenizer_path))

    @F.pandas_udf("int")
    def n_tokens(words: pd.Series) -> pd.Series:
        return pd.Series(shared_tokenizer(shared.value).count(words.tolist()))

    uses = texts.select("text").mapInArrow(count_words, "word string, uses long").groupBy("word").agg(F.sum("uses").alias("uses"))
    path = scratch_path(spark, "words")
    uses.withColumn("n_tokens", n_tokens("word")).write.parquet(path)
    return spark.read.schema("word string, uses long, n_tokens int").parquet(path)


def frequent_counts(words: DataFrame, most: int = BROADCAST_WORDS) -> dict[str, int]:
    """Token counts of the most frequent short words, at most `most` of them.

    The words are counted by steps of their frequency, to find the lowest step
    that still fits.
    """
    step = F.floor(4 * F.log2("uses"))
    short = words.filter(F.length("word") <= BROADCAST_LETTERS)
    total, lowest = 0, None
    for row in short.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        total += row["count"]
        if total > most:
            break
        lowest = row["step"]
    if lowest is None:
        return {}
    frequent = short.filter(step >= lowest).select("word", "n_tokens").toArrow()
    return dict(zip(frequent["word"].to_pylist(), frequent["n_tokens"].to_pylist()))


def count_tokens(spark: SparkSession, documents: DataFrame, tokenizer_path: str, broadcast_words: int = BROADCAST_WORDS) -> DataFrame:
    """doc_id, n_bytes and n_tokens for every row of documents.

    Null texts count as empty. Rows that are alike in doc_id and text are
    summed together and come out once each, with the same count.
    """
    words = word_table(spark, documents, tokenizer_path)
    shared = spark.sparkContext.broadcast(frequent_counts(words, broadcast_words))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with the sum over frequent words for each text, and one for each of its other words.

        The sum stands under a made-up word with a space in it, which joins nothing and spreads the rows.
        """
        counts = shared.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                data = (text := text.as_py() or "").encode()
                check, total, others = zlib.crc32(data), 0, Counter()
                for word in words_between_spaces(text):
                    if word in counts:
                        total += counts[word]
                    else:
                        others[word] += 1
                rows.append((doc_id, len(data), check, f" {check}", total))
                rows += [(doc_id, len(data), check, word, uses) for word, uses in others.items()]
            if rows:
                yield _rows(dict(zip(_PARTS.names, zip(*rows))), _PARTS)

    key = ["doc_id", "n_bytes", "check"]
    parts = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(add_up, "doc_id long, n_bytes long, check long, word string, n long")
    joined = parts.join(words.select("word", "n_tokens"), "word", "left")
    totals = joined.groupBy(*key).agg(F.sum(F.col("n") * F.coalesce("n_tokens", F.lit(1))).alias("n"), F.count_if(F.col("word").startswith(" ")).alias("rows"))
    one_each = F.explode(F.sequence(F.lit(1), F.col("rows")))
    return totals.select("doc_id", "n_bytes", F.expr("n div rows").alias("n_tokens"), one_each.alias("copy")).drop("copy")
