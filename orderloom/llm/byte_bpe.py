"""Exact byte-level BPE, without replaying merges over whole pieces.

A piece of text is read as Latin-1, one character for each byte, so that an
Aho-Corasick automaton over the vocabulary finds every token in it. The encoder
takes the longest token, and shortens it or steps back while it doesn't go with
the token before. Two tokens go together if merging their joined bytes gives
just these two; that answer is remembered. A row of tokens in which all
neighbours go together is the one that merging by rank gives.
"""

from __future__ import annotations

import base64
import hashlib
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.tables import small_batches
from orderloom.llm.worker_memory import kept

# How a text is split into pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces, words and pairs that a worker remembers, each; what comes later is worked out every time.
REMEMBERED = 300_000


def read_ranks(text: str) -> dict[bytes, int]:
    """Ranks by token from lines of base64 and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, text.splitlines())}


class ByteBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.pieces = regex.compile(pattern)
        self.finder = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.finder.add_word(token.decode("latin-1"), (len(token), rank))
        self.finder.make_automaton()
        self.whole: dict[int, bool] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.known_pieces: dict[str, tuple[int, ...]] = {}
        self.known_words: dict[str, tuple[int, ...]] = {}

    def merge(self, data: bytes) -> list[int]:
        """Merge the lowest-ranked neighbours until none is left; for short byte strings."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def goes_after(self, before: int | None, token: int) -> bool:
        """Whether merging leaves this token as it is, after the one before it."""
        if before is None:
            if (answer := self.whole.get(token)) is None:
                answer = self.whole[token] = self.merge(self.tokens[token]) == [token]
            return answer
        if (answer := self.pairs.get((before, token))) is None:
            answer = self.merge(self.tokens[before] + self.tokens[token]) == [before, token]
            if len(self.pairs) < REMEMBERED:
                self.pairs[before, token] = answer
        return answer

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        """Ids of one piece; a piece that is itself a token is that token."""
        if (rank := self.ranks.get(piece)) is not None:
            return (rank,)
        starting: list[list[tuple[int, int]]] = [[] for _ in piece]
        for end, found in self.finder.iter(piece.decode("latin-1")):
            starting[end - found[0] + 1].append(found)  # shortest first
        row: list[int] = []
        ends, tried, dead = [0], [len(starting[0])], bytearray(len(piece) + 1)
        while ends[-1] < len(piece):
            at, left = ends[-1], tried[-1]
            before = row[-1] if row else None
            while left:
                left -= 1
                size, token = starting[at][left]
                if not dead[at + size] and self.goes_after(before, token):
                    break
            else:
                dead[at] = 1  # no row of tokens reaches the end from here
                ends.pop(), tried.pop(), row.pop()
                continue
            tried[-1] = left
            row.append(token)
            ends.append(at + size)
            tried.append(len(starting[at + size]) if at + size < len(piece) else 0)
        return tuple(row)

    def _encode_split(self, text: str) -> tuple[int, ...]:
        known, out = self.known_pieces, []
        for piece in self.pieces.findall(text):
            if (ids := known.get(piece)) is None:
                ids = self.encode_piece(piece.encode())
                if len(piece) <= 64 and len(known) < REMEMBERED:
                    known[piece] = ids
            out += ids
        return tuple(out)

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text.

        A piece never spans a space that a visible character follows, so
        words are looked up with their marks. Texts where white space follows
        a space are split as a whole.
        """
        first, *words = text.split(" ")
        known = self.known_words
        rows = list(map(known.get, words))
        if None in rows:
            for place, ids in enumerate(rows):
                if ids is None:
                    word = words[place]
                    if not word or word[0].isspace():
                        return list(self._encode_split(text))
                    ids = rows[place] = self._encode_split(" " + word)
                    if len(word) <= 64 and len(known) < REMEMBERED:
                        known[word] = ids
        return list(chain(self._encode_split(first), chain.from_iterable(rows)))

    def decode(self, ids) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


def _coder(shared) -> ByteBpe:
    """The worker's coder for this vocabulary, with what it remembers from earlier tasks."""
    return kept(("byte bpe", hash(shared.value)), lambda: ByteBpe(read_ranks(shared.value)))


def with_bpe_round_trip(spark: SparkSession, documents: DataFrame, ranks_path: str, column: str = "coded") -> DataFrame:
    """Encode every whole text, decode the ids, and add a struct of what came out.

    n_tokens; ids_sha256 of the ids as little-endian unsigned 32-bit integers;
    decoded_sha256 of the decoded bytes. Null counts as empty. `ranks_path` is
    a file that the driver can read; its content is broadcast.
    """
    shared = _shared_ranks(spark, ranks_path)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def round_trip(texts: pd.Series) -> pd.DataFrame:
        coder, rows = _coder(shared), []
        for text in texts:
            ids = np.array(coder.encode(text or ""), "<u4")
            rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(coder.decode(ids.tolist())).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.withColumn(column, round_trip("text"))


def with_bpe_ids(spark: SparkSession, documents: DataFrame, ranks_path: str, column: str = "coded") -> DataFrame:
    """Add a struct of every whole text's ids, and whether they decode to just that text; null counts as empty."""
    shared = _shared_ranks(spark, ranks_path)

    @F.pandas_udf("ids array<int>, intact boolean")
    def encode(texts: pd.Series) -> pd.DataFrame:
        coder, rows, intact = _coder(shared), [], []
        for text in texts:
            ids = coder.encode(text or "")
            intact.append(coder.decode(ids) == (text or "").encode())
            rows.append(np.array(ids, np.int32))
        return pd.DataFrame({"ids": rows, "intact": intact})

    return documents.withColumn(column, encode("text"))


def _shared_ranks(spark: SparkSession, path: str):
    small_batches(spark)
    with open(path, encoding="ascii") as file:
        return spark.sparkContext.broadcast(file.read())
