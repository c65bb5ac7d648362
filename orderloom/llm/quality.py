"""Quality scores by nearest-neighbour voting in a latent space.

Every text becomes a vector: counts of character-shape trigrams and of words
that repeat the word before them, and beside these its hashed words, weighted by
rarity and projected on the leading singular vectors of a labelled sample
(latent semantic analysis). Form and wording have the same weight. The
labelled vectors are broadcast, every document is compared with all of them by
exact blocked cosine products, and its nearest neighbours vote with their
labels, weighted by similarity.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.sampling import bounded_sample, fold_of
from orderloom.llm.tables import small_batches
from orderloom.llm.words import shingles
from orderloom.llm.worker_memory import forget

SHAPES = 16
REPEATS = 16  # terms for the share of words equal to the word before
FORM = SHAPES**3 + REPEATS
WORD_BITS = 12  # of a word's hash
TERMS = FORM + (1 << WORD_BITS)


def _shape_table() -> np.ndarray:
    """Shape of each UTF-8 byte: letter case, digit, beyond ASCII, white space or kind of mark."""
    table = np.zeros(256, np.int32)
    for byte in range(256):
        c = chr(byte)
        if byte >= 0x80:
            table[byte] = 4
        elif c.isupper():
            table[byte] = 1
        elif c.islower():
            table[byte] = 2
        elif c.isdigit():
            table[byte] = 3
        elif c == "\n":
            table[byte] = 5
        elif c in ".,":
            table[byte] = 6
        elif c in "!?":
            table[byte] = 7
        elif c in ";:'\"-()":
            table[byte] = 8
        elif c in "|":
            table[byte] = 9
        elif c in "*#&%$@":
            table[byte] = 10
        elif c in "<>{}[]":
            table[byte] = 11
        elif c in "/\\_=+~^`":
            table[byte] = 12
        elif byte < 0x20:
            table[byte] = 13
    return table


_SHAPE = _shape_table()


def term_weights(texts: pd.Series) -> np.ndarray:
    """Log counts of every term, one row for each text; null counts as empty."""
    out = np.zeros((len(texts), TERMS), np.float32)
    for i, text in enumerate(texts):
        text = text or ""
        shape = _SHAPE[np.frombuffer(b"  " + text.encode() + b"  ", np.uint8)]
        out[i, : SHAPES**3] = np.bincount((shape[:-2] * SHAPES + shape[1:-1]) * SHAPES + shape[2:], minlength=SHAPES**3)
        words = text.split()
        repeated = sum(map(eq, words, words[1:])) / max(1, len(words))
        out[i, SHAPES**3 + min(REPEATS - 1, int(repeated * REPEATS))] = 1 + len(words) * (repeated > 0.05)
        out[i, FORM:] = np.bincount((shingles(text, 1) >> np.uint64(64 - WORD_BITS)).astype(np.int64), minlength=1 << WORD_BITS)
    return np.log1p(out)


@dataclass
class NeighbourVote:
    """Rarity weights, projection, and the labelled vectors that vote."""

    rarity: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, weights: np.ndarray) -> np.ndarray:
        return _unit(_balanced(weights * self.rarity) @ self.projection)

    def scores(self, texts: pd.Series, block: int = 256) -> np.ndarray:
        """Share of similarity-weighted votes for label 1, block by block."""
        out = np.empty(len(texts))
        for at in range(0, len(texts), block):
            cosines = self.embed(term_weights(texts.iloc[at : at + block])) @ self.vectors.T
            k = min(self.neighbours, cosines.shape[1])
            nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            votes = np.clip(np.take_along_axis(cosines, nearest, 1), 1e-6, None).astype(np.float64) ** 8
            out[at : at + block] = (votes * self.labels[nearest]).sum(1) / votes.sum(1)
        return np.clip(out, 0.0, 1.0)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _balanced(rows: np.ndarray) -> np.ndarray:
    """The same rows, scaled in place so that the terms of form and of wording each have length 1."""
    for part in (rows[:, :FORM], rows[:, FORM:]):
        part /= np.maximum(np.linalg.norm(part, axis=1, keepdims=True), 1e-12)
    return rows


class SparseRows:
    """Term weights of many texts, kept without their zeros; a slice gives them in full."""

    def __init__(self, packed: list[bytes]) -> None:
        self.packed = packed

    def __len__(self) -> int:
        return len(self.packed)

    def __getitem__(self, part: slice) -> np.ndarray:
        rows = self.packed[part]
        out = np.zeros((len(rows), TERMS), np.float32)
        for row, data in zip(out, rows):
            terms, values = np.frombuffer(data, np.uint16).reshape(2, -1)
            row[terms] = values.view(np.float16)
        return out

    @staticmethod
    def pack(row: np.ndarray) -> bytes:
        terms = np.flatnonzero(row)
        return terms.astype(np.uint16).tobytes() + row[terms].astype(np.float16).tobytes()


def fit_neighbour_vote(weights: np.ndarray | SparseRows, labels: np.ndarray, dimensions: int = 96, neighbours: int = 15, block: int = 256) -> NeighbourVote:
    """Fit the latent space on the term weights of labelled texts, which are gone through block by block."""
    blocks = [slice(at, at + block) for at in range(0, len(weights), block)]
    rarity = np.log((1 + len(weights)) / (1 + sum((weights[part] > 0).sum(0) for part in blocks))).astype(np.float32) + 0.1
    dimensions = min(dimensions, len(weights), TERMS)
    basis = np.random.default_rng(0).standard_normal((TERMS, min(TERMS, dimensions + 16))).astype(np.float32)
    for _ in range(4):  # subspace iteration
        turned = np.zeros_like(basis)
        for part in blocks:
            rows = _balanced(weights[part] * rarity)
            turned += rows.T @ (rows @ basis)
        basis, _ = np.linalg.qr(turned)
    _, _, turn = np.linalg.svd(np.vstack([_balanced(weights[part] * rarity) @ basis for part in blocks]), full_matrices=False)
    model = NeighbourVote(rarity, (basis @ turn[:dimensions].T).astype(np.float32), np.empty(0), labels.astype(np.float64), neighbours)
    model.vectors = np.vstack([model.embed(weights[part]) for part in blocks])
    return model


def train_quality(documents: DataFrame, labels: DataFrame, per_label: int = 1500) -> NeighbourVote | None:
    """Fit on about `per_label` labelled texts of each label outside fold 2; None if there are none.

    The chosen ids are few, so they are broadcast to the scan of documents.
    Labels other than 0 and 1 are ignored; of repeated labels one is used.
    """
    usable = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).filter("quality in (0, 1)")
    chosen = bounded_sample(usable.filter(fold_of("doc_id") != 2), "doc_id", "quality", per_label)
    chosen = chosen.groupBy("doc_id").agg(F.min("quality").alias("quality"))

    @F.pandas_udf("binary")
    def weights(texts: pd.Series) -> pd.Series:
        return pd.Series([SparseRows.pack(row) for at in range(0, len(texts), 256) for row in term_weights(texts.iloc[at : at + 256])])

    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", weights("text").alias("w")).toPandas()
    if rows.empty:
        return None
    rows = rows.sort_values(["doc_id", "w"])
    return fit_neighbour_vote(SparseRows(rows.w.to_list()), rows.quality.to_numpy())


def with_quality(spark: SparkSession, documents: DataFrame, model: NeighbourVote | None, column: str = "score") -> DataFrame:
    """Add the score of every whole text, from 0 to 1; higher means label 1 is likelier.

    Null and empty texts are scored like any text without words. Without a
    model, for want of labelled rows, every score is 0.5.
    """
    if model is None:
        return documents.withColumn(column, F.lit(0.5))
    small_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        forget()
        return pd.Series(shared.value.scores(texts))

    return documents.withColumn(column, score("text"))
