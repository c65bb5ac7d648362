"""Upsert into a relational order table over JDBC.

Executors write the incoming rows in parallel into a staging table, in JDBC
batches of ``batch_size`` rows. One set-based statement then merges staging
into the target on (order_id, sub_category) inside the database, in one
transaction, and the staging table is dropped. Staging is rewritten on every
attempt and the merge is atomic, so a retried attempt leaves no duplicate or
partial rows; a failed attempt is retried up to ``max_retries`` times.
"""

from __future__ import annotations

import contextlib
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from orderloom.schema import JDBC_BATCH_SIZE, JDBC_MAX_RETRIES, KEY, TARGET_COLUMNS, TARGET_DDL_TYPES


@dataclass
class JdbcTarget:
    """Where the order table lives: JDBC URL, table name and connection properties."""

    url: str
    table: str = "sales_orders"
    properties: dict[str, str] = field(default_factory=dict)
    dialect: str = "postgresql"

    def create_table_sql(self) -> str:
        """Create the typed eight-column table with its key, only if it is absent."""
        cols = ",\n    ".join(f"{c} {TARGET_DDL_TYPES[c]} NOT NULL" for c in TARGET_COLUMNS)
        return f"CREATE TABLE IF NOT EXISTS {self.table} (\n    {cols},\n    PRIMARY KEY ({', '.join(KEY)})\n)"

    def merge_sql(self, staging: str) -> str:
        """Insert new keys and overwrite all six other columns of matched keys."""
        cols = ", ".join(TARGET_COLUMNS)
        others = [c for c in TARGET_COLUMNS if c not in KEY]
        if self.dialect == "postgresql":
            updates = ", ".join(f"{c} = EXCLUDED.{c}" for c in others)
            return (
                f"INSERT INTO {self.table} ({cols})\n"
                f"SELECT DISTINCT {cols} FROM {staging}\n"
                f"ON CONFLICT ({', '.join(KEY)}) DO UPDATE SET {updates}"
            )
        on = " AND ".join(f"t.{k} = s.{k}" for k in KEY)
        updates = ", ".join(f"{c} = s.{c}" for c in others)
        values = ", ".join(f"s.{c}" for c in TARGET_COLUMNS)
        return (
            f"MERGE INTO {self.table} t\n"
            f"USING (SELECT DISTINCT {cols} FROM {staging}) s\nON {on}\n"
            f"WHEN MATCHED THEN UPDATE SET {updates}\n"
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({values})"
        )

    def drop_sql(self, staging: str) -> str:
        return f"DROP TABLE IF EXISTS {staging}"


def with_retries(attempt: Callable[[], None], max_retries: int = JDBC_MAX_RETRIES, pause_s: float = 0.0) -> int:
    """Run ``attempt``, retrying a failure up to ``max_retries`` times; returns attempts used.

    The last failure is raised when every attempt failed.
    """
    for n in range(max_retries + 1):
        try:
            attempt()
            return n + 1
        except Exception:
            if n == max_retries:
                raise
            if pause_s:
                time.sleep(pause_s * (2**n))
    return max_retries + 1


def execute_sql(spark: SparkSession, target: JdbcTarget, statements: list[str]) -> None:
    """Run statements in one transaction through a driver-side JDBC connection."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in target.properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(target.url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def stage_rows(rows: DataFrame, target: JdbcTarget, staging: str, batch_size: int, num_partitions: int | None) -> None:
    """Write rows in parallel into a fresh staging table, ``batch_size`` rows per JDBC batch."""
    options = dict(target.properties)
    options["batchsize"] = str(batch_size)
    options["createTableColumnTypes"] = ", ".join(
        f"{c} {TARGET_DDL_TYPES[c]}" for c in TARGET_COLUMNS if TARGET_DDL_TYPES[c].startswith("VARCHAR")
    )
    if num_partitions:
        options["numPartitions"] = str(num_partitions)
    rows.select(*TARGET_COLUMNS).write.mode("overwrite").jdbc(target.url, staging, properties=options)


def upsert_jdbc(
    spark: SparkSession,
    rows: DataFrame,
    target: JdbcTarget,
    batch_size: int = JDBC_BATCH_SIZE,
    max_retries: int = JDBC_MAX_RETRIES,
    num_partitions: int | None = None,
    stage: Callable[..., None] = stage_rows,
    execute: Callable[..., None] = execute_sql,
) -> int:
    """Upsert one row per key into the database table; returns the attempts used.

    The table is created first if absent. Each attempt restages all rows and
    merges them in one transaction; the load fails after the last retry.
    """
    staging = f"{target.table}_stage_{uuid.uuid4().hex[:12]}"

    def attempt() -> None:
        stage(rows, target, staging, batch_size, num_partitions)
        execute(spark, target, [target.merge_sql(staging), target.drop_sql(staging)])

    execute(spark, target, [target.create_table_sql()])
    try:
        return with_retries(attempt, max_retries)
    except Exception:
        with contextlib.suppress(Exception):  # the load's own failure is the one to report
            execute(spark, target, [target.drop_sql(staging)])
        raise
