"""The order table as a folder of immutable Parquet versions.

A version is either the whole table (``v-<n>``) or the rows that changed since
the version before it (``c-<n>``), one row per key. Reading starts from the
newest whole table and lays the changes after it on top, the latest row of each
key winning. So a small load writes only its own rows; after ``FOLD_AFTER``
changes in a row the table is written whole again, which bounds what a reader
has to merge.

Written versions are never touched. A version counts as published once Spark's
committer has written its ``_SUCCESS`` marker, so readers never see a partial
load, and the leftovers of a killed attempt (a version folder without the
marker) are skipped by readers and never reused by writers. One writer at a
time is assumed; on a catalog with a transactional table format the same
merge is ``DataFrame.mergeInto``.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.operators.conform import latest_per_key
from orderloom.operators.merge import as_table, required, upsert
from orderloom.schema import KEY, TARGET_COLUMNS, TARGET_SCHEMA

WHOLE = "v-"
CHANGES = "c-"
SUCCESS = "_SUCCESS"
TAGS = "_tags"
FOLD_AFTER = 100


class VersionedTable:
    """A keyed order table stored as numbered Parquet versions under ``location``."""

    def __init__(self, spark: SparkSession, location: str, fold_after: int = FOLD_AFTER):
        self.spark = spark
        self.location = location.rstrip("/")
        self.fold_after = fold_after
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._root = self._Path(self.location)
        self._fs = self._root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    @cached_property
    def _typed_columns(self) -> list[Column]:
        """The table's columns with its NOT NULL typing; made once, as many small writes need them."""
        return [required(c) for c in TARGET_COLUMNS]

    def _folders(self) -> list[tuple[int, str]]:
        """Number and name of every version folder, published or not, newest first."""
        if not self._fs.exists(self._root):
            return []
        names = [status.getPath().getName() for status in self._fs.listStatus(self._root) if status.isDirectory()]
        return sorted(((int(n[2:]), n) for n in names if n[:2] in (WHOLE, CHANGES) and n[2:].isdigit()), reverse=True)

    def _is_published(self, name: str) -> bool:
        return bool(self._fs.exists(self._Path(f"{self.location}/{name}/{SUCCESS}")))

    def versions(self) -> list[int]:
        """Published version numbers, oldest first."""
        return sorted(number for number, name in self._folders() if self._is_published(name))

    def current_version(self) -> int | None:
        return next((number for number, name in self._folders() if self._is_published(name)), None)

    def exists(self) -> bool:
        return self.current_version() is not None

    def path_of(self, version: int, kind: str = WHOLE) -> str:
        return f"{self.location}/{kind}{version:08d}"

    def _layers(self, version: int | None) -> list[str]:
        """Folders that make up the table at a version: its changes, newest first, then the whole table below them."""
        layers: list[str] = []
        for number, name in self._folders():
            if (version is None or number <= version) and self._is_published(name):
                if not layers and version not in (None, number):
                    break
                layers.append(name)
                if name.startswith(WHOLE):
                    return layers
        wanted = "published version" if version is None else f"version {version}"
        raise FileNotFoundError(f"no {wanted} of the order table at {self.location}")

    def read(self, version: int | None = None) -> DataFrame:
        """The table at a published version (default: the newest), typed NOT NULL."""
        table, changes = self._parts(version)
        return as_table(table if changes is None else upsert(table, latest_per_key(changes, ["_version"])))

    def _parts(self, version: int | None) -> tuple[DataFrame, DataFrame | None]:
        """The whole table below a version, and the changed rows since then with their ``_version``."""
        *changes, whole = self._layers(version)
        reader = self.spark.read.schema(TARGET_SCHEMA)
        table = reader.parquet(f"{self.location}/{whole}")
        if not changes:
            return table, None
        number = F.regexp_extract("_metadata.file_path", rf".*/{CHANGES}(\d+)/", 1).cast("long")
        return table, reader.parquet(*[f"{self.location}/{name}" for name in changes]).select("*", number.alias("_version"))

    def create_if_absent(self) -> bool:
        """Publish an empty first version unless a published version exists.

        Returns True when the table was created. An existing table and its rows
        are left untouched.
        """
        if self.exists():
            return False
        self.publish(self.spark.createDataFrame([], TARGET_SCHEMA))
        return True

    def publish(self, rows: DataFrame, tag: str | None = None) -> int:
        """Write ``rows`` as the whole table of the next version and return its number.

        A ``tag`` (such as a micro-batch id) is recorded after the version is
        published, so a writer can tell that its change is already in.
        """
        return self._write(rows, WHOLE, tag)

    def publish_changes(self, rows: DataFrame, tag: str | None = None) -> int:
        """Upsert ``rows``, one per key, by writing only them as the next version; returns its number."""
        number = self._write(rows, CHANGES, tag)
        self._fold(number)
        return number

    def publish_each(self, rows: DataFrame, by: str, tag_prefix: str) -> list[int]:
        """Upsert the rows of each value of the whole-number column ``by`` as a version of its own, in ascending order.

        One job writes the rows of all versions to a folder that readers pass
        over; then each version's files are moved to their place. A value's
        rows are one per key. Its version is tagged with the prefix and the
        value; values whose tag is there already are left out. Returns the
        new versions' numbers.
        """
        staged = f"{self.location}/_staged-{uuid.uuid4().hex}"
        typed = rows.select(by, *self._typed_columns)
        typed.hint("rebalance", F.col(by)).write.partitionBy(by).parquet(staged)
        names = [status.getPath().getName() for status in self._fs.listStatus(self._Path(staged)) if status.isDirectory()]
        taken = self._folders()
        number = taken[0][0] + 1 if taken else 0
        published = []
        for value in sorted(int(name.partition("=")[2]) for name in names):
            if self.has_tag(f"{tag_prefix}{value}"):
                continue
            folder = self.path_of(number, CHANGES)
            if not self._fs.rename(self._Path(f"{staged}/{by}={value}"), self._Path(folder)):
                raise OSError(f"could not move version {number} to {folder}")
            self._fs.create(self._Path(f"{folder}/{SUCCESS}"), False).close()
            self.note_tag(f"{tag_prefix}{value}", number)
            published.append(number)
            number += 1
        self._fs.delete(self._Path(staged), True)
        if published:
            self._fold(published[-1])
        return published

    def _fold(self, number: int) -> None:
        """Write the table whole if its newest version lays too many changes on top of each other.

        All rows are written anew, so one shuffle of them all costs less than
        finding the latest changes and then the rows that these don't replace.
        """
        if len(self._layers(number)) > self.fold_after:
            table, changes = self._parts(number)
            rows = table if changes is None else table.withColumn("_version", F.lit(-1).cast("long")).unionByName(changes)
            newest = F.max("_version").over(Window.partitionBy(*KEY))
            self.publish(rows.withColumn("_newest", newest).where("_version = _newest"))

    def _write(self, rows: DataFrame, kind: str, tag: str | None) -> int:
        """The number is one above every version folder present, published or
        not, so a killed attempt's leftovers are never overwritten or mixed in.
        """
        taken = self._folders()
        number = taken[0][0] + 1 if taken else 0
        rows.select(*self._typed_columns).write.mode("errorifexists").parquet(self.path_of(number, kind))
        if tag is not None:
            self.note_tag(tag, number)
        return number

    def note_tag(self, tag: str, number: int) -> None:
        """Record that the change named ``tag`` is in since version ``number``."""
        out = self._fs.create(self._Path(f"{self.location}/{TAGS}/{tag}"), True)
        out.write(bytearray(str(number).encode()))
        out.close()

    def has_tag(self, tag: str) -> bool:
        """Whether a version carrying ``tag`` was published."""
        return bool(self._fs.exists(self._Path(f"{self.location}/{TAGS}/{tag}")))

    def base_of(self, tag: str) -> int:
        """The version that was the newest when work under ``tag`` began; a repeated attempt gets the same answer."""
        note = self._Path(f"{self.location}/{TAGS}/{tag}.base")
        if not self._fs.exists(note):
            out = self._fs.create(note, True)
            out.write(bytearray(str(self.current_version()).encode()))
            out.close()
        return int(self.spark.read.text(note.toString()).first().value)
