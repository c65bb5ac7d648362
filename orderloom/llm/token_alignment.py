"""Align the tokens of two tokenizers, and count how often they stand for the same text.

Where a token of A and one of B end at the same byte, the text is cut; the
tokens of both sides between two cuts form a group and are linked to one
another. For every linked pair of ids the documents that hold it are counted.

The counting spills to runs. Texts are aligned in chunks. Each chunk's links are
sorted, A's id first, dealt out by the last bits of that id, and written as
zstd-compressed runs. A heap merges the runs of one part of the ids, many at a
time and level by level, which adds up every pair's documents. As the pairs come
out by A's ids, each id's highest count is known when its pairs end. The totals
are then held against each chunk's runs, and what they add to each document is
summed up.

Texts are aligned word by word. A's tokens never span a space that a visible
character follows, and neither do B's, so what a word gives is remembered.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import compress
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from orderloom.llm.tables import small_batches, written
from orderloom.llm.word_tokens import different_words, joined_parts, plain_tokenizer, read_definition
from orderloom.llm.worker_memory import kept

CHUNK_LETTERS = 4_000_000
PARTS = 16  # of A's ids
RUNS_AT_ONCE = 64
# Words whose alignment a worker remembers; when there are more, it starts anew.
REMEMBERED = 250_000
# Links of a group that are listed one by one; larger groups are counted by id.
LISTED = 4096
# Compressed totals that may be broadcast.
BROADCAST_BYTES = 32 << 20

_SPACE = "▁"
_ID_BITS = 20  # of a token id, and of a document's place in its chunk
_LOW = (1 << _ID_BITS) - 1
_NOTHING = (0, 0, 0, 0, "")


def _byte_letters() -> dict[str, int]:
    """Bytes by the letters that stand for them in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the others for the
    characters from 256 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + k): byte for k, byte in enumerate(hidden)}


class Aligner:
    """Both tokenizers, and the alignment of the words seen so far."""

    def __init__(self, definition: str, model: bytes) -> None:
        self.a, self.b = plain_tokenizer(definition), SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True
        letters, vocabulary = _byte_letters(), self.a.get_vocab(with_added_tokens=False)
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, k in vocabulary.items():
            self.bytes_a[k] = bytes(letters.get(c, 0x3F) for c in token)
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(piece[1:-1], 16)]) if self.b.is_byte(k) else piece.replace(_SPACE, " ").encode() for k, piece in enumerate(pieces)]
        self.sizes_a, self.sizes_b = np.array(list(map(len, self.bytes_a))), np.array(list(map(len, self.bytes_b)))
        self.ids = max(len(self.bytes_a), len(self.bytes_b))
        self.written = [f"{k}{end}" for end in ",|;" for k in range(self.ids)]
        self.by_word = not any(_SPACE in piece[1:] and piece.strip(_SPACE) for piece in pieces)
        self.known: dict[str, tuple | None] = {}
        self.long: list[str] = []  # what is too long to remember beyond its chunk

    def learn(self, units: list[str]) -> None:
        """Align all different units that aren't remembered; those that a tokenizer alters are remembered as None."""
        for unit in self.long:
            self.known.pop(unit, None)
        new = [unit for unit in units if unit and unit not in self.known]
        if len(self.known) + len(new) > REMEMBERED:  # what is in use now stays
            self.known = {unit: self.known[unit] for unit in units if unit in self.known}
        self.long = [unit for unit in new if len(unit) > 64]
        words = [unit for unit in new if self._is_word(unit)]
        if words:
            self._learn(words)
        for unit in new:
            if not self._is_word(unit):
                self._learn([unit])

    def _is_word(self, unit: str) -> bool:
        """Whether a unit gives the same tokens wherever it stands between single spaces."""
        return self.by_word and " " not in unit and not unit[:1].isspace() and unit != ""

    def _learn(self, units: list[str]) -> None:
        """Align units as one text; if that is altered, look for the unit to blame in each half."""
        text = " ".join(units)
        ids_a, ids_b = self.a.encode(" " + text, add_special_tokens=False).ids, self.b.encode(text)
        if b"".join(map(self.bytes_a.__getitem__, ids_a)) == b"".join(map(self.bytes_b.__getitem__, ids_b)) == b" " + text.encode():
            ends = np.cumsum([len(unit.encode()) + 1 for unit in units])
            self.known.update(zip(units, self._aligned(np.array(ids_a), np.array(ids_b), ends)))
        elif len(units) == 1:
            self.known[text] = None
        else:
            self._learn(units[: len(units) // 2])
            self._learn(units[len(units) // 2 :])

    def _aligned(self, ids_a: np.ndarray, ids_b: np.ndarray, ends: np.ndarray) -> Iterator[tuple]:
        """For each unit: numbers of tokens and groups, the groups as text, listed links, and counted links of large groups.

        The units follow one another; `ends` has the byte where each ends.
        """
        ends_a, ends_b = np.cumsum(self.sizes_a[ids_a]), np.cumsum(self.sizes_b[ids_b])
        first = np.append(0, np.searchsorted(ends_a, ends[:-1]) + 1)
        n_a, n_b = np.diff(first, append=len(ids_a)).tolist(), np.diff(np.searchsorted(ends_b, ends), prepend=-1).tolist()
        cut_a, cut_b = ends_b[np.searchsorted(ends_b, ends_a)] == ends_a, ends_a[np.searchsorted(ends_a, ends_b)] == ends_b
        group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
        size_a, size_b = np.bincount(group_a), np.bincount(group_b)
        to_a, to_b = np.cumsum(size_a), np.cumsum(size_b)

        signs = np.empty(len(ids_a) + len(ids_b), np.int64)  # each group's ids of A, then those of B
        signs[np.arange(len(ids_a)) + (to_b - size_b)[group_a]] = ids_a + self.ids * cut_a
        signs[np.arange(len(ids_b)) + to_a[group_b]] = ids_b + 2 * self.ids * cut_b
        written = list(map(self.written.__getitem__, signs.tolist()))

        listed = size_a * size_b <= LISTED
        partners = (size_b * listed)[group_a]
        before = np.cumsum(partners) - partners
        partner = np.arange(partners.sum()) + np.repeat((to_b - size_b)[group_a] - before, partners)
        links = (np.repeat(ids_a, partners) << _ID_BITS | ids_b[partner]).tobytes()

        large: dict[int, Counter] = {}
        for group in np.flatnonzero(~listed):
            text = int(np.searchsorted(first, to_a[group] - 1, "right")) - 1
            many = Counter(ids_b[to_b[group] - size_b[group] : to_b[group]].tolist())
            for a, n in Counter(ids_a[to_a[group] - size_a[group] : to_a[group]].tolist()).items():
                large.setdefault(text, Counter()).update({a << _ID_BITS | b: n * m for b, m in many.items()})
        groups, sizes = np.add.reduceat(cut_a.astype(np.int64), first).tolist(), (8 * np.add.reduceat(partners, first)).tolist()
        at = link = 0
        for text, (a, b, n_groups, size) in enumerate(zip(n_a, n_b, groups, sizes)):
            yield a, b, n_groups, "".join(written[at : at + a + b]).encode(), links[link : link + size], large.get(text)
            at, link = at + a + b, link + size

    def _units(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """The words of each text, as `different_words` gives them; a text in which white space follows a space is one word."""
        bounds, places, words = different_words(texts, lambda own: pc.split_pattern(own, " "))
        odd = np.array([not self.by_word or not word or word[0].isspace() for word in words], bool)
        whole = np.logical_or.reduceat(odd[places], bounds[:-1])
        if not whole.any():
            return bounds, places, words
        sizes = np.diff(bounds)
        one_each = np.where(whole, 1, sizes)
        out = np.repeat(np.where(whole, len(words) + np.cumsum(whole) - 1, 0), one_each)
        out[np.repeat(~whole, one_each)] = places[np.repeat(~whole, sizes)]
        return np.concatenate([[0], np.cumsum(one_each)]), out, words + texts.filter(pa.array(whole)).fill_null("").to_pylist()

    def align(self, texts: pa.Array) -> tuple[list[tuple], list[memoryview], list[Counter]]:
        """For each text n_a, n_b, n_groups, n_links and the groups' digest, its listed links and its counted links."""
        bounds, places, units = self._units(texts)
        used = np.zeros(len(units), bool)
        used[places] = True
        self.learn(list(compress(units, used)))
        known = [self.known.get(unit) for unit in units]
        altered = np.logical_or.reduceat(np.array([own is None for own in known])[places], bounds[:-1])
        n_a, n_b, n_groups, groups, links, large = zip(*(own or (0, 0, 0, b"", b"", None) for own in known))
        sums = [np.add.reduceat(np.array(n)[places], bounds[:-1]).tolist() for n in (n_a, n_b, n_groups)]
        groups, links = joined_parts(groups, places, bounds), joined_parts(links, places, bounds)
        counted = [Counter() for _ in groups]
        for word in np.flatnonzero([own is not None for own in large]):
            for text in np.searchsorted(bounds, np.flatnonzero(places == word), "right") - 1:
                counted[text].update(large[word])
        rows = []
        for text, own in enumerate(zip(*sums)):
            if altered[text]:
                links[text], counted[text] = memoryview(b""), Counter()
                rows.append(_NOTHING)
            else:
                rows.append((*own, len(links[text]) // 8 + counted[text].total(), sha256(groups[text][:-1]).hexdigest()))
        return rows, links, counted


def _pack(values: np.ndarray, kind: str) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(values.astype(kind).tobytes())


def _unpack(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)


def _pack_sorted(values: np.ndarray) -> bytes:
    return _pack(np.diff(values, prepend=0), "<i8")


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, "<i8"))


def runs_of(links: list[memoryview], large: list[Counter]) -> list[dict]:
    """A run for each part of A's ids from the links of a chunk's documents.

    `pairs` are the different pairs of ids in order, `documents` how many hold
    each, `places` which ones, and `links` how often each of these does.
    """
    sizes = [len(own) // 8 for own in links]
    keys = np.frombuffer(b"".join(links), np.int64) << _ID_BITS
    keys |= np.repeat(np.arange(len(links)), sizes)
    keys, times = np.unique(keys, return_counts=True)
    counted = [(pair << _ID_BITS | place, n) for place, own in enumerate(large) for pair, n in own.items()]
    if counted:
        more, n = np.array(counted, np.int64).T
        keys, at = np.unique(np.concatenate([keys, more]), return_inverse=True)
        every = np.concatenate([times, n])
        times = np.zeros(len(keys), np.int64)
        np.add.at(times, at, every)
    part, out = (keys >> 2 * _ID_BITS) % PARTS, []
    for number in range(PARTS):
        own = part == number
        pairs, places = keys[own] >> _ID_BITS, keys[own] & _LOW
        if len(pairs):
            different, documents = np.unique(pairs, return_counts=True)
            out.append({"part": number, "pairs": _pack_sorted(different), "documents": _pack(documents, "<i8"), "places": _pack(places, "<u4"), "links": _pack(times[own], "<u4")})
    return out


def merge_runs(runs: pd.DataFrame) -> tuple[bytes, bytes]:
    """Merge sorted runs of pairs with a heap, adding up the documents of each pair."""
    pairs, documents = [], []
    for pair, n in heapq.merge(*(zip(_unpack_sorted(a).tolist(), _unpack(b, "<i8").tolist()) for a, b in zip(runs["pairs"], runs["documents"]))):
        if pairs and pairs[-1] == pair:
            documents[-1] += n
        else:
            pairs.append(pair)
            documents.append(n)
    return _pack_sorted(np.array(pairs, np.int64)), _pack(np.array(documents, np.int64), "<i8")


_ALIGNED = pa.schema({
    "chunk": pa.int64(), "place": pa.int32(), "doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(), "groups_sha256": pa.string(),
    "part": pa.int32(), "pairs": pa.binary(), "documents": pa.binary(), "places": pa.binary(), "links": pa.binary(),
})
_ALIGNED_SPARK = "chunk long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, part int, pairs binary, documents binary, places binary, links binary"


def aligned_chunks(spark: SparkSession, documents: DataFrame, definition_path: str, model_path: str, letters_at_once: int = CHUNK_LETTERS) -> DataFrame:
    """The written table of aligned documents (rows with a place) and runs of links (rows with a part)."""
    small_batches(spark)
    with open(model_path, "rb") as file:
        shared = spark.sparkContext.broadcast((read_definition(definition_path), file.read()))

    def rows_of(chunk: int, doc_ids: list, texts: list[str]) -> Iterator[pa.RecordBatch]:
        aligner = kept(("aligner", hash(shared.value)), lambda: Aligner(*shared.value))
        found, links, large = aligner.align(pa.array(texts, pa.string()))
        own = [dict(zip(_ALIGNED.names, (chunk, place, doc_id, *row))) for place, (doc_id, row) in enumerate(zip(doc_ids, found))]
        yield pa.RecordBatch.from_pylist(own, _ALIGNED)
        yield pa.RecordBatch.from_pylist([{"chunk": chunk} | run for run in runs_of(links, large)], _ALIGNED)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, doc_ids, texts, letters = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                doc_ids.append(doc_id)
                texts.append(text.as_py() or "")
                letters += len(texts[-1])
                if letters >= letters_at_once or len(texts) > _LOW:
                    yield from rows_of(chunk, doc_ids, texts)
                    chunk, doc_ids, texts, letters = chunk + 1, [], [], 0
        if texts:
            yield from rows_of(chunk, doc_ids, texts)

    return written(spark, documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, _ALIGNED_SPARK), "aligned")


def merged_totals(spark: SparkSession, runs: DataFrame) -> DataFrame:
    """part, all_pairs and totals: each pair of ids with its documents in the whole corpus, a row for each part."""

    def merge(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(*key, *merge_runs(own))], columns=["part", "chunk", "pairs", "documents"])

    runs = runs.select("part", "chunk", "pairs", "documents")
    left = runs.groupBy("part").count().agg(F.max("count")).first()[0] or 1
    while True:
        left = ceil(left / RUNS_AT_ONCE)
        together = F.pmod(F.xxhash64("chunk"), F.lit(left)).alias("chunk")
        runs = written(spark, runs.groupBy("part", together).applyInPandas(merge, "part int, chunk long, pairs binary, documents binary"), "merged")
        if left == 1:
            return runs.select("part", F.col("pairs").alias("all_pairs"), F.col("documents").alias("totals"))


def _highest(pairs: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """For each pair, in order, the highest total among the pairs with the same id of A."""
    starts = np.flatnonzero(np.diff(pairs >> _ID_BITS, prepend=-1))
    return np.repeat(np.maximum.reduceat(totals, starts), np.diff(starts, append=len(pairs)))


def document_sums(runs: DataFrame, totals: DataFrame) -> DataFrame:
    """chunk, place, n_best (links with their A id's highest total) and count_sum (totals over all links)."""
    size, chunks = totals.agg(F.sum(F.length("all_pairs") + F.length("totals"))).first()[0] or 0, 1
    keys = ["part"]
    if size <= BROADCAST_BYTES:
        totals = F.broadcast(totals)
    else:  # so that the few parts make many tasks
        chunks = ceil(runs.select("chunk").distinct().count() / 256)
        runs = runs.withColumn("slice", F.pmod(F.xxhash64("chunk"), F.lit(chunks)).cast("int"))
        totals, keys = totals.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))), ["part", "slice"]

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                pairs, total = _unpack_sorted(row.all_pairs), _unpack(row.totals, "<i8")
                at = np.searchsorted(pairs, _unpack_sorted(row.pairs))
                at = np.repeat(at, _unpack(row.documents, "<i8"))
                places, links = _unpack(row.places, "<u4"), _unpack(row.links, "<u4").astype(np.int64)
                best, sums = np.zeros(places.max() + 1, np.int64), np.zeros(places.max() + 1, np.int64)
                np.add.at(best, places, links * (total == _highest(pairs, total))[at])
                np.add.at(sums, places, links * total[at])
                held = np.flatnonzero(sums)
                yield pd.DataFrame({"chunk": row.chunk, "place": held, "n_best": best[held], "count_sum": sums[held]})

    joined = runs.join(totals, keys).select("chunk", "pairs", "documents", "places", "links", "all_pairs", "totals")
    sums = joined.mapInPandas(add_up, "chunk long, place int, n_best long, count_sum long")
    return sums.groupBy("chunk", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def token_pairs(totals: DataFrame) -> DataFrame:
    """id_a, id_b and documents of every pair of linked ids, from merged totals."""

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for all_pairs, total in zip(batch["all_pairs"], batch["totals"]):
                pairs = _unpack_sorted(all_pairs)
                yield pd.DataFrame({"id_a": pairs >> _ID_BITS, "id_b": pairs & _LOW, "documents": _unpack(total, "<i8")})

    return totals.select("all_pairs", "totals").mapInPandas(unpack, "id_a int, id_b int, documents long")


def align_documents(spark: SparkSession, documents: DataFrame, definition_path: str, model_path: str, letters_at_once: int = CHUNK_LETTERS) -> DataFrame:
    """How the tokens of both tokenizers meet in every row of documents.

    n_a and n_b count the tokens, n_groups the groups, n_links all pairs of
    tokens that share a group. n_best counts the links whose pair of ids occurs
    in as many documents as any pair with the same id of A; count_sum adds up
    these documents over all links. groups_sha256 is the digest of the groups'
    ids. Null and empty texts have no tokens, and neither have texts that one
    of the tokenizers alters: all their numbers are 0 and the digest is empty.
    """
    table = aligned_chunks(spark, documents, definition_path, model_path, letters_at_once)
    runs = table.filter("part is not null").select("chunk", "part", "pairs", "documents", "places", "links")
    sums = document_sums(runs, merged_totals(spark, runs))
    own = table.filter("place is not null").select("chunk", "place", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
    numbers = [F.coalesce(name, F.lit(0)).alias(name) for name in ("n_best", "count_sum")]
    return own.join(sums, ["chunk", "place"], "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", *numbers, "groups_sha256")
