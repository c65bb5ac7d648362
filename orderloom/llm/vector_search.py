"""Nearest neighbours by cosine with vantage-point trees, one for each shard of the vectors.

A tree splits its vectors by their distance to a vantage point. The side
farther from a query is skipped if the triangle inequality says that nothing
nearer can be there. A factor below one relaxes that test and skips more;
factor one searches exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vectors in a tree, and queries that a task holds at a time.
SHARD_VECTORS = 4096
BLOCK_QUERIES = 20_000
LEAF = 64
# Cosines that agree in so many digits are ties; the rest of a double is rounding.
DIGITS = 12
# Share of the present search radius within which the far side is still searched.
FACTOR = 0.2


class VantageTree:
    """A tree over unit vectors; their straight-line distance orders them as the cosine does."""

    def __init__(self, points: np.ndarray, leaf: int = LEAF) -> None:
        self.points, self.leaf = points, leaf
        self.root = self._build(np.arange(len(points)), np.random.default_rng(0))

    def _build(self, own: np.ndarray, rng: np.random.Generator):
        if len(own) <= self.leaf:
            return own
        vantage = self.points[own[rng.integers(len(own))]]
        apart = np.linalg.norm(self.points[own] - vantage, axis=1)
        radius = float(np.median(apart))
        inside = apart <= radius
        if inside.all():  # many equal distances
            return own
        return vantage, radius, self._build(own[inside], rng), self._build(own[~inside], rng)

    def search(self, queries: np.ndarray, barred: np.ndarray, own_ids: np.ndarray, wanted: int, spare: int, factor: float) -> np.ndarray:
        """Positions of the `wanted` nearest points of each query and `spare` more, -1 where there are none.

        Of points that are equally near, the first ones are found. Points with
        the id in `barred` don't count for their query.
        """
        found = np.full((len(queries), wanted + spare), -1)
        apart = np.full(found.shape, np.inf)

        def visit(node, asked: np.ndarray) -> None:
            if not len(asked):
                return
            if isinstance(node, np.ndarray):
                away = np.sqrt(np.maximum(0, 2 - 2 * (queries[asked] @ self.points[node].T).round(DIGITS)))
                away[own_ids[node][None] == barred[asked][:, None]] = np.inf
                both = np.concatenate([apart[asked], away], 1)
                places = np.concatenate([found[asked], np.broadcast_to(node, away.shape)], 1)
                best = np.lexsort((places, both))[:, : found.shape[1]]
                apart[asked] = np.take_along_axis(both, best, 1)
                found[asked] = np.take_along_axis(places, best, 1)
                return
            vantage, radius, inner, outer = node
            off = np.linalg.norm(queries[asked] - vantage, axis=1) - radius
            for near, far, side in ((inner, outer, off <= 0), (outer, inner, off > 0)):
                here = asked[side]
                visit(near, here)
                visit(far, here[np.abs(off[side]) <= factor * apart[here, wanted - 1] + 1e-9])

        visit(self.root, np.arange(len(queries)))
        return np.where(np.isfinite(apart), found, -1)


def _rows(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(np.float64)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of a with the same row of b, the same for equal rows wherever they stand."""
    return (a * b).sum(1) / (np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1)))


def usable(vectors: DataFrame) -> DataFrame:
    """Vectors that have a direction: not null, not zero, every component a finite number."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long"), "embedding").filter(finite & F.exists("embedding", lambda x: x != 0))


def nearest(
    queries: DataFrame, vectors: DataFrame, k: int = 5, factor: float = FACTOR, shard_vectors: int = SHARD_VECTORS
) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k nearest vectors found for each query.

    The score is the cosine in double precision; ties go to the smaller vec_id.
    A query never finds a vector with its own vec_id. Vectors of different
    length aren't compared. Of vectors with the same components only the k + 1
    with the smallest ids can be among the nearest, so the others are left out
    before the search. Queries are dealt to the shards in blocks.
    """
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    candidates = usable(vectors).withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).drop("copy")
    asked = usable(queries).distinct()
    shards, blocks = max(1, -(-vectors.count() // shard_vectors)), max(1, -(-queries.count() // BLOCK_QUERIES))
    length, shard, block = F.size("embedding").alias("length"), _part("shard", shards).alias("shard"), _part("block", blocks).alias("block")
    candidates = candidates.select("*", length, shard, F.explode(_all_of(blocks)).alias("block"))
    asked = asked.select("*", length, block, F.explode(_all_of(shards)).alias("shard"))

    def search(own: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if own.empty or asking.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        own = own.sort_values("vec_id", ignore_index=True)
        ids, query_ids = own["vec_id"].to_numpy(), asking["vec_id"].to_numpy()
        points, wanted = _rows(own["embedding"]), _rows(asking["embedding"])
        found = VantageTree(_unit(points)).search(_unit(wanted), query_ids, ids, k, k + 1, factor)
        query, place = np.nonzero(found >= 0)
        point = found[query, place]
        return pd.DataFrame({"query_id": query_ids[query], "vec_id": ids[point], "score": cosines(wanted[query], points[point])})

    keys = ["length", "shard", "block"]
    found = candidates.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", DIGITS)), "vec_id")
    best = found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")


def _part(salt: str, parts: int):
    return F.pmod(F.xxhash64(F.lit(salt), "vec_id"), F.lit(parts)).cast("int")


def _all_of(parts: int):
    return F.sequence(F.lit(0), F.lit(parts - 1))
