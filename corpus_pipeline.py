"""Prepare a corpus of documents for language-model training.

`run(spark, tables)` applies the stages in their order to the table
`documents`. Each stage is written as Parquet and read back as the documents of
the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import byte_bpe, decontaminate, language, quality, shingle_join
from orderloom.llm.queries import GOOD_QUALITY
from orderloom.llm.tables import written

# A prediction of a language less sure than this rejects the document.
SURE_LANGUAGE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the classifier learnt from `labels` takes for good ones."""
    model = quality.train_quality(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    if model is None:
        return docs  # nothing to judge by
    return quality.with_quality(spark, docs, model, "_quality").filter(F.col("_quality") >= GOOD_QUALITY).drop("_quality")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with letters whose language the classifier recognises."""
    model = language.train_language(docs)
    if model is None:
        return docs
    found = language.with_language(spark, docs, model, "_language")
    known = (F.col("_language.lang_pred") != language.UNKNOWN) & (F.col("_language.score") >= SURE_LANGUAGE)
    return found.filter(known).drop("_language")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return shingle_join.one_of_each_class(spark, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that don't hold passages of `benchmark`."""
    found = decontaminate.with_benchmark_hits(spark, docs, spark.read.parquet(f"{tables}/benchmark.parquet"), "_hits")
    return found.filter(~decontaminate.contaminated(F.col("_hits"))).drop("_hits")


def encode_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    coded = byte_bpe.with_bpe_ids(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "_coded")
    return coded.select("doc_id", "lang", "source", F.size("_coded.ids").alias("n_tokens"), "_coded.ids", "_coded.intact")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language identification", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", encode_documents),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The encoded documents that pass all stages."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(spark, stage(spark, docs, tables), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)
