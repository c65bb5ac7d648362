"""Token ids in binary shard files with a minimal perfect hash index.

A folder of shards holds every document's ids in ascending order of doc_id. For
each shard there are two files:

- `shard-N.ids`: the raw ids, little-endian, one document after another;
- `shard-N.index`: a NumPy archive with the documents' keys and offsets, and
  the index: a minimal perfect hash that gives each key its own slot, where a
  fingerprint tells other keys apart and a record number leads to the ids.

`manifest.json` lists the shards with the number of ids before each.
"""

from __future__ import annotations

import io
import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.tables import small_batches
from orderloom.llm.word_tokens import read_definition, shared_tokenizer
from orderloom.llm.words import mix

_ROOM = 1.6  # positions for each key that a level of the hash offers
_SHARD = pa.schema({"shard": pa.int32(), "name": pa.string(), "documents": pa.int64(), "tokens": pa.int64()})
_WHOLE = {pa.int64(): pd.Int64Dtype()}


class PerfectHash:
    """Gives n different 64-bit keys the slots 0 to n-1, each in constant time.

    Keys alone at their position of a level's bit array stay there; the others
    go on to the next level. A key's slot is the number of set bits before its.
    """

    def __init__(self, bits: np.ndarray, ends: np.ndarray) -> None:
        self.bits, self.ends = bits, ends  # 64-bit words of all levels; where each level ends, in words
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels: list[np.ndarray] = []
        while len(keys):
            size = -(-int(len(keys) * _ROOM + 1) // 64) * 64
            at = _position(keys, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[at]]
        return cls(np.concatenate(levels) if levels else np.empty(0, "<u8"), np.cumsum([len(level) for level in levels], dtype=np.int64))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of every key; unknown keys get any slot or -1."""
        out, start = np.full(len(keys), -1, np.int64), 0
        for level, end in enumerate(self.ends):
            open_ = np.flatnonzero(out < 0)
            at = _position(keys[open_], level, int(end - start) * 64)
            word, bit = start + at // 64, (at % 64).astype(np.uint64)
            own = self.bits[word]
            here = (own >> bit) & np.uint64(1) == 1
            lower = np.bitwise_count(own & ((np.uint64(1) << bit) - np.uint64(1)))
            out[open_[here]] = (self.before[word] + lower)[here]
            start = end
        return out


def _position(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) & (1 << 64) - 1)) % np.uint64(size)).astype(np.int64)


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(32)).astype("<u4")


@dataclass
class Shard:
    """One shard opened for reading."""

    store: fs.FileSystem
    path: str

    @cached_property
    def index(self) -> dict[str, np.ndarray]:
        with self.store.open_input_file(f"{self.path}.index") as file, np.load(io.BytesIO(file.read())) as parts:
            return dict(parts)

    @cached_property
    def hash(self) -> PerfectHash:
        return PerfectHash(self.index["bits"], self.index["ends"])

    def records(self, doc_ids: np.ndarray) -> np.ndarray:
        """The first record of every document key, or -1 for keys that the shard lacks."""
        keys = np.asarray(doc_ids, np.int64).view(np.uint64)
        slots = self.hash.slots(keys)
        known = slots >= 0
        known[known] = self.index["fingerprints"][slots[known]] == _fingerprint(keys[known])
        return np.where(known, self.index["slot_records"][slots] if len(self.index["slot_records"]) else -1, -1)

    def read(self, start: int, end: int) -> np.ndarray:
        """Ids from offset `start` to `end`."""
        dtype = np.dtype(str(self.index["dtype"]))
        with self.store.open_input_file(f"{self.path}.ids") as file:
            return np.frombuffer(file.read_at((end - start) * dtype.itemsize, start * dtype.itemsize), dtype)

    def ids_of(self, doc_id: int) -> np.ndarray | None:
        """The ids of one document, by its key; None if it isn't here."""
        record = int(self.records(np.array([doc_id]))[0])
        offsets = self.index["offsets"]
        return None if record < 0 else self.read(int(offsets[record]), int(offsets[record + 1]))


def write_token_files(spark: SparkSession, documents: DataFrame, tokenizer_path: str, folder: str, end_id: int = 2) -> None:
    """Write every whole text's ids, each text ended by `end_id`, to a new folder that all executors share.

    Documents are ordered by doc_id, null first; rows with the same doc_id stay
    side by side, and the index leads to the first in a shard. Null texts count
    as empty. A shard is written under a name of its task's attempt and renamed
    when whole, so a repeated task leaves no half-written shard.
    """
    small_batches(spark, 2000)
    shared = spark.sparkContext.broadcast(read_definition(tokenizer_path))

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, number = shared_tokenizer(shared.value), TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        name, attempt = f"shard-{number:06d}", uuid.uuid4().hex
        end, keys, sizes = np.array([end_id], coder.dtype).tobytes(), [], []
        with store.open_output_stream(f"{root}/{attempt}.ids") as file:
            for batch in batches:
                keys.append(batch["doc_id"].to_pandas(types_mapper=_WHOLE.get))
                for ids in coder.encode(batch["text"]):
                    file.write(ids)
                    file.write(end)
                    sizes.append(len(ids) // coder.dtype.itemsize + 1)
        doc_ids = pd.concat(keys) if keys else pd.Series([], dtype="Int64")
        with store.open_output_stream(f"{root}/{attempt}.index") as file:
            file.write(_index(doc_ids, sizes, coder.dtype))
        for kind in ("ids", "index"):
            store.move(f"{root}/{attempt}.{kind}", f"{root}/{name}.{kind}")
        yield pa.RecordBatch.from_pydict({"shard": [number], "name": [name], "documents": [len(sizes)], "tokens": [sum(sizes)]}, _SHARD)

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    tie = F.xxhash64("text")
    ordered = rows.repartitionByRange(F.col("doc_id"), tie).sortWithinPartitions("doc_id", tie)
    shards, first = [], 0
    for row in sorted(ordered.mapInArrow(write_shard, "shard int, name string, documents long, tokens long").collect()):
        if row.documents:
            shards.append({"name": row.name, "first": first, "documents": row.documents, "tokens": row.tokens})
            first += row.tokens
    with store.open_output_stream(f"{root}/manifest.json") as file:
        file.write(json.dumps({"shards": shards}, indent=1).encode())


def _index(doc_ids: pd.Series, sizes: list[int], dtype: np.dtype) -> bytes:
    null = doc_ids.isna().to_numpy()
    keys = doc_ids.fillna(0).to_numpy(np.int64)
    known, first = np.unique(keys[~null], return_index=True)
    own = known.view(np.uint64)
    found = PerfectHash.build(own)
    slots = found.slots(own)
    fingerprints, records = np.empty(len(own), "<u4"), np.empty(len(own), np.int64)
    fingerprints[slots], records[slots] = _fingerprint(own), first + null.sum()
    out = io.BytesIO()
    np.savez(
        out, dtype=np.array(dtype.str), keys=keys, null=null, offsets=np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]).astype(np.int64),
        bits=found.bits, ends=found.ends, fingerprints=fingerprints, slot_records=records,
    )
    return out.getvalue()


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document in the files.

    `start` counts the ids of all documents before it, and the checksum is over
    the ids as little-endian unsigned 32-bit integers. Every key is looked up
    in the index, which leads to its ids.
    """
    store, root = fs.FileSystem.from_uri(folder)
    with store.open_input_file(f"{root}/manifest.json") as file:
        shards = json.loads(file.read())["shards"]

    def read_shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, first in zip(batch["name"], batch["first"]):
                yield from _documents(Shard(store, f"{root}/{name}"), first)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    if not shards:
        return spark.createDataFrame([], schema)
    rows = [(shard["name"], shard["first"]) for shard in shards]
    return spark.createDataFrame(rows, "name string, first long").repartition(len(rows)).mapInPandas(read_shard, schema)


def _documents(shard: Shard, first: int, block: int = 4096) -> Iterator[pd.DataFrame]:
    keys, null, offsets = (shard.index[name] for name in ("keys", "null", "offsets"))
    record = np.arange(len(keys))
    # rows that repeat a key follow the record that the index gives
    again = np.concatenate([[False], (keys[1:] == keys[:-1]) & (null[1:] == null[:-1])]) | null
    lead = np.where(null, record, shard.records(keys))
    run = record - np.maximum.accumulate(np.where(again & ~null, 0, record))
    at = lead + np.where(null, 0, run)
    if (lead < 0).any():
        raise ValueError(f"the index of {shard.path} lacks some of its documents")
    for k in range(0, len(keys), block):
        own = at[k : k + block]
        low = int(offsets[own[0]])
        ids = shard.read(low, int(offsets[own[-1] + 1])).astype("<u4")
        starts, ends = offsets[own] - low, offsets[own + 1] - low
        yield pd.DataFrame({
            "doc_id": pd.Series(keys[k : k + block], dtype="Int64").mask(null[k : k + block]),
            "start": first + offsets[own],
            "n_tokens": ends - starts,
            "ids_crc32": [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)],
        })
