"""Each corpus operator applied to its whole table, with production settings.

Every function takes a session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import (
    byte_bpe, decontaminate, filter_audit, language, licences, quality, shingle_join, simhash, token_alignment, token_counts, token_files, url_filter,
    vector_search,
)
from orderloom.llm.sampling import fold_of
from orderloom.session import scratch_path

# Texts with more tokens don't fit a training sequence.
SEQUENCE_TOKENS = 2048
# Scores from here on count as good quality.
GOOD_QUALITY = 0.7


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside the held-out fold."""
    documents = _table(spark, tables, "documents")
    model = quality.train_quality(documents, _table(spark, tables, "labels"))
    scored = quality.with_quality(spark, documents.select("doc_id", "text"), model)
    return scored.select("doc_id", (fold_of("doc_id") == 2).alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Class and number of links of every document under the n-gram similarity join."""
    return shingle_join.similar_documents(spark, _table(spark, tables, "documents"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = _table(spark, tables, "embeddings")
    return vector_search.nearest(vectors.filter("vec_id % 50 = 0"), vectors)


def document_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write every document's token ids to shard files and list what the files hold."""
    folder = scratch_path(spark, "token-files")
    token_files.write_token_files(spark, _table(spark, tables, "documents"), _tokenizer("word_bpe_49k.json"), folder)
    return token_files.read_token_files(spark, folder)


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every page by its address."""
    judged = url_filter.with_url_verdict(_table(spark, tables, "pages").select("page_id", "url"))
    return judged.select("page_id", *[F.col("judged")[name].alias(name) for name in ("host", "path", "rule", "verdict", "strict_terms", "soft_terms")])


def document_bpe_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of what they decode to."""
    coded = byte_bpe.with_bpe_round_trip(spark, _table(spark, tables, "documents").select("doc_id", "text"), _tokenizer("byte_bpe_50k.tiktoken"))
    return coded.select("doc_id", "coded.*")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learnt outside the held-out fold."""
    documents = _table(spark, tables, "documents")
    found = language.with_language(spark, documents.select("doc_id", "text"), language.train_language(documents))
    return found.select("doc_id", (fold_of("doc_id") == 2).alias("held_out"), "language.*")


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licence families that each document's paragraphs name."""
    documents = _table(spark, tables, "documents").select("doc_id", "text")
    return licences.with_licences(documents, licences.train_licences(spark, documents)).select("doc_id", "licences")


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document belong to passages of benchmark items."""
    documents = _table(spark, tables, "documents").select("doc_id", "text")
    hits, found = F.col("hits"), decontaminate.with_benchmark_hits(spark, documents, _table(spark, tables, "benchmark"))
    return found.select(
        "doc_id",
        hits["n_words"].cast("long").alias("n_words"),
        decontaminate.hit_words(hits).alias("n_hit"),
        F.size(hits["items"]).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", hits["items"]), 256).alias("items_sha256"),
        decontaminate.contaminated(hits).alias("contaminated"),
    )


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a training sequence."""
    counted = token_counts.count_tokens(spark, _table(spark, tables, "documents"), _tokenizer("word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def simhash_components(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint of every document and the component of near fingerprints that it belongs to."""
    return simhash.near_fingerprints(spark, _table(spark, tables, "documents"))


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What five quality filters remove from each source, in every order and at every step."""
    return filter_audit.audit_filters(spark, _table(spark, tables, "documents"), _table(spark, tables, "labels"))


def token_alignments(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer meet in every document."""
    return token_alignment.align_documents(spark, _table(spark, tables, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
