"""The corpus pipeline over whole tables, and over empty ones."""

import os

import corpus_pipeline


def test_pipeline_keeps_clean_documents_once(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = {row.doc_id: row.text for row in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()}
    kept = corpus_pipeline.run(spark, tables).collect()
    ids = [row.doc_id for row in kept]
    assert 0 < len(ids) == len(set(ids)) < len(documents) and all(row.intact for row in kept)
    assert len({documents[doc_id] for doc_id in ids}) == len(ids)


def test_pipeline_of_empty_tables(spark, scratch):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
