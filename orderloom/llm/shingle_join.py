"""Join documents whose sets of five-word n-grams have a Jaccard similarity of 0.8 or more.

MinHash banding finds the candidates: texts that agree in all rows of a band
share a bucket. Band and row counts are chosen for the recall wanted at the
threshold. Texts with equal sets count as one. Within a bucket, every text is
first compared with the bucket's pivot, the text that shares most buckets with
others, on the full sets, and linked to it if similar. Two texts that are both
linked to the pivot are connected by that. A pair in which one isn't can only
be similar if both differ from the pivot in the same n-grams, and in many of
them; so such pairs are looked up by the first of the n-grams in which each
differs from the pivot, and compared on the full sets too. That keeps the number
of pairs low where thousands of texts are alike, and loses no connection.

All texts similar to a text are in its class. So the links of each text are
counted class by class, every member against every other: the members are dealt
into blocks, and each pair of blocks gives a count for each of its texts, not
the pairs themselves.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.components import components
from orderloom.llm.tables import by_id, small_batches, written
from orderloom.llm.words import mix, shingles
from orderloom.llm.worker_memory import forget

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.995  # of pairs just at the threshold; more similar pairs are found more surely
ROWS = 8
# Texts and n-grams of a block whose texts are compared at once.
BLOCK_TEXTS = 1000
BLOCK_GRAMS = 1_000_000


def bands_for(similarity: float, recall: float, rows: int = ROWS) -> int:
    """Bands of `rows` rows needed to bring a pair of this similarity together with this chance."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows)))


def band_hashes(grams: np.ndarray, bands: int, rows: int = ROWS, block: int = 2048) -> np.ndarray:
    """One 64-bit hash for each band of the MinHash signature of 32-bit n-gram hashes."""
    seeds = mix(np.arange(1, bands * rows + 1, dtype=np.uint64))
    factor, shift = (seeds.astype(np.uint32) | np.uint32(1))[:, None], (seeds >> np.uint64(32)).astype(np.uint32)[:, None]
    lowest = np.full(bands * rows, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(grams), block):
        np.minimum(lowest, (grams[at : at + block] * factor + shift).min(1), out=lowest)
    out = np.arange(bands, dtype=np.uint64)
    for row in lowest.reshape(bands, rows).T:
        out = mix(out + row)
    return out.view(np.int64)


def sketches(documents: DataFrame, words: int, bands: int) -> DataFrame:
    """row, doc_id, same (digest of the n-gram set), bands and grams for every document.

    Texts without words have no digest, no bands and no n-grams.
    """

    @F.pandas_udf("same binary, bands array<long>, grams array<int>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        forget()
        rows = []
        for text in texts:
            grams = shingles(text, words)
            short = np.unique((grams >> np.uint64(32)).astype(np.uint32))
            rows.append((hashlib.blake2b(grams.tobytes(), digest_size=16).digest(), band_hashes(short, bands), short.view(np.int32)) if len(grams) else (None, [], []))
        return pd.DataFrame(rows, columns=["same", "bands", "grams"])

    return documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", sketch("text").alias("s")).select("row", "doc_id", "s.*")


def _compared(pairs: DataFrame, grams: DataFrame) -> DataFrame:
    """The pairs (a, b) with their full sets and similarity."""
    both = F.size(F.array_intersect("grams_a", "grams_b"))
    joined = pairs.join(grams.toDF("a", "grams_a"), "a").join(grams.toDF("b", "grams_b"), "b")
    return joined.withColumn("similarity", both / (F.size("grams_a") + F.size("grams_b") - both))


def _telling_grams(similarity: float):
    """The first of the n-grams in which text a differs from its pivot b; similar texts share one of them.

    Write D for the n-grams in which a text differs from the pivot. Texts x and
    y are similar if they differ from each other in at most c(|x| + |y|)
    n-grams, c = (1 - s) / (1 + s), so Dx and Dy must have at least
    (|Dx| + |Dy| - c(|x| + |y|)) / 2 in common. If x isn't similar to the pivot
    p, |Dx| > c(|x| + |p|), which gives the bounds below for either text. Of two
    sets in one order that have n in common, the first |D| - n + 1 of each do
    share one. The order puts n-grams that the pivot lacks ("added") first: few
    texts have the same.
    """
    c = (1 - similarity) / (1 + similarity)
    own, pivot, differing = F.size("grams_a"), F.size("grams_b"), F.size("differing")
    as_far = F.greatest(differing - (1 - similarity) / similarity * own, (differing - c * (own + pivot)) / 2)
    as_other = (differing + c * (pivot - own)) / 2
    common = F.when(F.col("similarity") < similarity, F.least(as_far, as_other)).otherwise(as_other)
    return F.slice("differing", 1, F.greatest(differing + 1 - F.greatest(F.ceil(common - 1e-6), F.lit(1)), F.lit(0)).cast("int"))


def _may_be_similar(similarity: float):
    """Whether texts a and b, which share a telling n-gram, can be similar by their sizes.

    If they share an added one, one of these comes first in their order. Where
    the shared one is missing from both, it is enough to look at pairs that
    have only such n-grams in common, and enough of them.
    """
    x, y = F.col("sizes"), F.col("sizes_b")
    apart = (1 - similarity) / (1 + similarity) * (x["all"] + y["all"]) + 1e-6
    enough = 2 * F.least(x["missing"], y["missing"]) >= x["differing"] + y["differing"] - apart
    return (F.abs(x["differing"] - y["differing"]) <= apart) & (F.col("added") | enough)


def _links(spark: SparkSession, texts: DataFrame, grams: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that connect all similar texts; `texts` has node and bands of each different text."""
    members = texts.select("node", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    members = written(spark, members.join(shared, "bucket"), "buckets")
    known = members.groupBy("node").agg(F.sum("size").alias("known"))
    grams = by_id(grams, written(spark, known.select("node"), "nodes"), "node")

    rank = F.struct("known", F.negative("node"))
    pivots = members.join(known, "node").groupBy("bucket").agg(F.max_by("node", rank).alias("pivot"))
    to_pivot = members.join(pivots, "bucket").filter("node != pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct()
    differing = F.concat(F.array_sort(F.array_except("grams_a", "grams_b")), F.array_sort(F.array_except("grams_b", "grams_a")))
    first = _compared(to_pivot, grams).withColumn("differing", differing)
    sizes = F.struct(F.size("grams_a").alias("all"), F.size("differing").alias("differing"), F.size(F.array_except("grams_b", "grams_a")).alias("missing"))
    first = written(spark, first.select("a", "b", "similarity", sizes.alias("sizes"), _telling_grams(similarity).alias("telling")), "to-pivot")

    told = first.select(F.col("b").alias("pivot"), F.posexplode("telling").alias("place", "gram"), "a", "sizes", "similarity")
    told = told.withColumn("added", F.col("place") < F.col("sizes.differing") - F.col("sizes.missing")).drop("place")
    far = told.filter(F.col("similarity") < similarity).drop("similarity")
    other = told.select("pivot", "gram", F.col("a").alias("b"), F.col("sizes").alias("sizes_b"))
    open_ = far.join(other, ["pivot", "gram"]).filter((F.col("a") != F.col("b")) & _may_be_similar(similarity))
    rest = open_.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    found = first.select("a", "b", "similarity").unionAll(_compared(rest, grams).select("a", "b", "similarity"))
    return found.filter(F.col("similarity") >= similarity).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def similar_counts(sizes_a: np.ndarray, grams_a: np.ndarray, sizes_b: np.ndarray, grams_b: np.ndarray, similarity: float, same: bool) -> np.ndarray:
    """For each text of block a, then each of block b, how many texts of the other block are similar to it.

    A block's sets of n-grams follow each other in `grams`, each as long as
    `sizes` says. With `same`, b is a itself: its texts are counted once, and
    not against themselves.
    """
    if same:
        values, held = np.unique(grams_a, return_counts=True)
        values = values[held > 1]
    else:
        values = np.intersect1d(grams_a, grams_b)
    both = np.zeros((len(sizes_a), len(sizes_b)), np.float32)
    places_a, places_b = _places(sizes_a, grams_a, values), _places(sizes_b, grams_b, values)
    for at in range(0, len(values), 4096):
        both += _held(places_a, len(sizes_a), at) @ _held(places_b, len(sizes_b), at).T
    both = both.astype(np.float64)
    similar = both / (sizes_a[:, None] + sizes_b[None] - both) >= similarity
    if same:
        np.fill_diagonal(similar, False)
        return similar.sum(1)
    return np.concatenate([similar.sum(1), similar.sum(0)])


def _places(sizes: np.ndarray, grams: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Column (place in the sorted `values`) and row (text) of every n-gram that is among the values, by column."""
    if not len(values):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    columns = np.minimum(np.searchsorted(values, grams), len(values) - 1)
    found = values[columns] == grams
    columns, rows = columns[found], np.repeat(np.arange(len(sizes)), sizes)[found]
    order = np.argsort(columns, kind="stable")
    return columns[order], rows[order]


def _held(places: tuple[np.ndarray, np.ndarray], texts: int, at: int, width: int = 4096) -> np.ndarray:
    """Which texts hold which of the values from `at` on, as ones and zeros."""
    columns, rows = places
    part = slice(*np.searchsorted(columns, [at, at + width]))
    out = np.zeros((texts, width), np.float32)
    out[rows[part], columns[part] - at] = 1
    return out


def _link_counts(spark: SparkSession, members: DataFrame, grams: DataFrame, similarity: float) -> DataFrame:
    """node and links, the number of similar texts in its class; `members` has the node and root of each text of a class."""
    members = members.join(grams, "node")
    needed = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum(F.size("grams")) / BLOCK_GRAMS))
    large = members.groupBy("root").agg(needed.alias("blocks")).filter("blocks > 1")
    dealt = members.join(F.broadcast(large), "root", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    packed = dealt.groupBy("root", "blocks", F.pmod(F.xxhash64("node"), "blocks").alias("block")).agg(F.collect_list(F.struct("node", "grams")).alias("texts"))
    block = F.struct(F.col("texts.node").alias("nodes"), F.transform("texts.grams", F.size).alias("sizes"), F.flatten("texts.grams").alias("grams"))
    packed = written(spark, packed.select("root", "blocks", "block", block.alias("texts")), "blocks")

    parts, keys = int(spark.conf.get("spark.sql.shuffle.partitions")), ["root", "low", "high"]
    low = packed.select("root", F.col("block").alias("low"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("high"), F.col("texts").alias("a"))
    high = packed.select("root", F.explode(F.sequence(F.lit(0).cast("long"), "block")).alias("low"), F.col("block").alias("high"), F.col("texts").alias("b"))
    pairs = low.repartition(parts, *keys).join(high.repartition(parts, *keys), keys)

    @F.pandas_udf("array<long>")
    def counts(sizes_a: pd.Series, grams_a: pd.Series, sizes_b: pd.Series, grams_b: pd.Series, same: pd.Series) -> pd.Series:
        return pd.Series([similar_counts(*pair[:4], similarity, pair[4]) for pair in zip(sizes_a, grams_a, sizes_b, grams_b, same)], dtype=object)

    same = F.col("low") == F.col("high")
    nodes = F.when(same, F.col("a.nodes")).otherwise(F.concat("a.nodes", "b.nodes"))
    counted = pairs.select(nodes.alias("node"), counts("a.sizes", "a.grams", "b.sizes", "b.grams", same).alias("links"))
    each = counted.select(F.explode(F.arrays_zip("node", "links")).alias("one")).select("one.*")
    return each.groupBy("node").agg(F.sum("links").alias("links"))


@dataclass
class Classes:
    """Written tables of a similarity join: every document's sketch, and every different text with its class."""

    table: DataFrame
    texts: DataFrame  # same, node, first_id and root
    below: DataFrame  # node and root of every text but the roots

    def named(self) -> DataFrame:
        """same, node and class_id, the smallest doc_id of the class."""
        ids = self.texts.groupBy("root").agg(F.min("first_id").alias("class_id"))
        return self.texts.join(ids, "root").select("same", "node", "class_id")

    def of_documents(self, values: DataFrame) -> DataFrame:
        """Every document with the values of its text; texts without words match nothing and are spread by a made-up digest."""
        own = F.coalesce("same", F.col("row").cast("string").cast("binary"))
        return self.table.select("doc_id", own.alias("same")).join(values, "same", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))


def similar_classes(spark: SparkSession, documents: DataFrame, words: int = WORDS, similarity: float = SIMILARITY, recall: float = RECALL) -> Classes:
    """Find which documents a chain of similar texts connects."""
    small_batches(spark)
    table = written(spark, sketches(documents, words, bands_for(similarity, recall)), "sketches")
    copies = written(spark, table.filter("same is not null").groupBy("same").agg(F.min("row").alias("node"), F.min("doc_id").alias("first_id")), "copies")
    leaders = copies.select(F.col("node").alias("row"))
    texts = table.select("row", "bands").join(leaders, "row", "left_semi").withColumnRenamed("row", "node")
    grams = table.select(F.col("row").alias("node"), "grams")
    below = components(spark, written(spark, _links(spark, texts, grams, similarity), "links"))
    return Classes(table, copies.join(below, "node", "left").withColumn("root", F.coalesce("root", "node")), below)


def similar_documents(
    spark: SparkSession, documents: DataFrame, words: int = WORDS, similarity: float = SIMILARITY, recall: float = RECALL
) -> DataFrame:
    """doc_id, class_id and links for every row of documents.

    Documents are in one class if a chain of similar texts connects them;
    class_id is the smallest doc_id in it. `links` counts all other texts of the
    class that are similar to this one, copies of one text counting once. Texts
    with fewer words than an n-gram have all their words as one. Texts without
    words, null ones included, are alone in their class.
    """
    found = similar_classes(spark, documents, words, similarity, recall)
    members = found.below.unionAll(found.below.select(F.col("root").alias("node"), "root").distinct())
    degree = _link_counts(spark, members, found.table.select(F.col("row").alias("node"), "grams"), similarity)
    out = found.of_documents(found.named().join(degree, "node", "left"))
    return out.select("doc_id", "class_id", F.coalesce("links", F.lit(0)).alias("links"))


def one_of_each_class(spark: SparkSession, documents: DataFrame, **settings) -> DataFrame:
    """Documents without near duplicates: of each class, the one with the smallest doc_id stays.

    Rows that share a doc_id stay or go together. Rows without a doc_id stay.
    """
    found = similar_classes(spark, documents, **settings)
    gone = written(spark, found.of_documents(found.named()).filter("doc_id != class_id").select("doc_id").distinct(), "gone")
    return by_id(documents, gone, "doc_id", "left_anti")
