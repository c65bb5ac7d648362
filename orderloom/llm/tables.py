"""Helpers for jobs of several steps: written intermediate tables and joins against sets of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.session import scratch_path

# Ids that may be broadcast: at most 32 MB of 8-byte keys.
BROADCAST_IDS = 4_000_000


def written(spark: SparkSession, table: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the cluster's shared scratch folder and read it back, which cuts its lineage."""
    path = scratch_path(spark, purpose)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def by_id(rows: DataFrame, ids: DataFrame, column: str, how: str = "left_semi") -> DataFrame:
    """Rows whose `column` is among the written, distinct `ids` (or, for left_anti, isn't).

    The ids are counted first. A few are broadcast, so the rows aren't moved;
    more than BROADCAST_IDS of them are joined by a shuffle instead.
    """
    few = ids.count() <= BROADCAST_IDS
    return rows.join(F.broadcast(ids) if few else ids, column, how)


def with_values(rows: DataFrame, values: DataFrame, key: str, hot: int = 1000) -> DataFrame:
    """Join to each row the values of its key; every key has one row in `values`, with its number of `uses` in rows.

    Keys that hold more than one in `hot` of all rows are fewer than `hot`.
    Their values are broadcast, so their rows aren't moved; all other keys are
    joined by a shuffle, in which none is large.
    """
    total = values.agg(F.sum("uses")).first()[0] or 0
    frequent = values.filter(F.col("uses") * hot > total)
    others = values.filter(F.col("uses") * hot <= total)
    here = rows.join(F.broadcast(frequent.drop("uses")), key)
    elsewhere = rows.join(F.broadcast(frequent.select(key)), key, "left_anti")
    return here.unionByName(elsewhere.join(others.drop("uses"), key))


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Have Spark hand texts to its Python workers `rows` at a time, unless the session asks for fewer.

    Spark's own number suits short rows; as many long texts, with what is made
    of them, take much of a worker's memory.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, str(rows))
