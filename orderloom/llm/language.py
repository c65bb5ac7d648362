"""Language identification with error-correcting output codes.

Each language has a codeword. One binary classifier over hashed character
n-grams predicts each bit; decoding adds up, for every codeword, the loss of
the predicted margins weighted by how reliable their bits are, and takes the
codeword with the least loss. A small gap to the next codeword marks the text
as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.sampling import bounded_sample, fold_of
from orderloom.llm.tables import small_batches
from orderloom.llm.worker_memory import forget

UNKNOWN = "und"
TERMS = 4096
_LETTER = regex.compile(r"\p{L}")


def _letter_table() -> np.ndarray:
    keep = [b if b >= 0x80 or chr(b).isalpha() else 32 for b in range(256)]
    return np.array(keep, np.uint32)


_LETTERS = _letter_table()


def ngram_weights(texts: pd.Series) -> np.ndarray:
    """Unit vectors of hashed two- and three-byte n-grams of lower-cased letters, one row for each text."""
    out = np.zeros((len(texts), TERMS), np.float32)
    for i, text in enumerate(texts):
        data = _LETTERS[np.frombuffer(b" " + (text or "").lower().encode() + b" ", np.uint8)]
        two = data[:-1] * np.uint32(257) + data[1:]
        three = two[:-1] * np.uint32(263) + data[2:]
        codes = np.concatenate([two * np.uint32(2654435761), three * np.uint32(2246822519)]) >> np.uint32(20)
        out[i] = np.bincount(codes, minlength=TERMS)
    out = np.sqrt(out)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-12)


def codewords(classes: int, seed: int = 0) -> np.ndarray:
    """A -1/+1 codeword for each class: every way to halve up to five classes, else well-spread random ones."""
    if classes <= 5:
        bits = np.array([[1] + [1 - 2 * (k >> c & 1) for c in range(classes - 1)] for k in range(1, 2 ** (classes - 1))])
        return bits.T if classes > 1 else np.ones((1, 1), int)
    rng, best, best_gap = np.random.default_rng(seed), None, -1
    length = int(np.ceil(10 * np.log2(classes)))
    for _ in range(200):
        code = rng.choice([-1, 1], (classes, length))
        code[:, np.abs(code.sum(0)) == classes] = np.where(np.arange(classes) % 2, 1, -1)[:, None]
        gap = (length - (code @ code.T - np.eye(classes, dtype=int) * 2 * length).max()) // 2
        if gap > best_gap:
            best, best_gap = code, gap
    return best


@dataclass
class CodewordModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray  # of each bit, adding up to 1

    def predict(self, texts: pd.Series, block: int = 512) -> pd.DataFrame:
        """lang_pred, score and ambiguous for each text."""
        names, found, scores, unsure = np.array(self.languages, object), [], [], []
        for at in range(0, len(texts), block):
            part = texts.iloc[at : at + block]
            margins = ngram_weights(part) @ self.weights + self.bias
            loss = np.logaddexp(0, -margins[:, None, :] * self.code[None]) @ self.trust
            chance = np.exp(-4 * (loss - loss.min(1, keepdims=True)))
            chance /= chance.sum(1, keepdims=True)
            ranked = np.sort(chance, 1)[:, ::-1]
            lettered = np.array([bool(t and _LETTER.search(t)) for t in part])
            found += np.where(lettered, names[chance.argmax(1)], UNKNOWN).tolist()
            scores += np.where(lettered, ranked[:, 0], 0.0).tolist()
            unsure += (~lettered | (ranked[:, 0] < 2 * ranked[:, 1] if ranked.shape[1] > 1 else False)).tolist()
        return pd.DataFrame({"lang_pred": pd.Series(found, dtype=object), "score": scores, "ambiguous": unsure})


def fit_codewords(rows: np.ndarray, languages: np.ndarray, steps: int = 150) -> CodewordModel:
    """Logistic regression for every bit at once, by accelerated gradient descent."""
    names = sorted(set(languages))
    code = codewords(len(names)).astype(np.float32)
    at = np.searchsorted(names, languages)
    wanted = code[at]
    balance = (1.0 / np.bincount(at))[at][:, None].astype(np.float32) / len(names)  # every language counts the same
    weights, bias = np.zeros((rows.shape[1], code.shape[1]), np.float32), np.zeros(code.shape[1], np.float32)
    ahead_w, ahead_b, rate = weights, bias, 8.0
    for step in range(steps):
        margins = np.clip((rows @ ahead_w + ahead_b) * wanted, -30, 30)
        pull = wanted * balance / (1 + np.exp(margins))
        new_w, new_b = ahead_w + rate * (rows.T @ pull - 1e-5 * ahead_w), ahead_b + rate * 0.1 * pull.sum(0)
        push = step / (step + 3)
        ahead_w, ahead_b = new_w + push * (new_w - weights), new_b + push * (new_b - bias)
        weights, bias = new_w, new_b
    right = ((rows @ weights + bias) * wanted > 0).astype(np.float32)
    trust = np.clip((right * balance).sum(0) - 0.5, 0.01, None)
    return CodewordModel(names, code, weights, bias, trust / trust.sum())


def train_language(documents: DataFrame, per_language: int = 800) -> CodewordModel | None:
    """Fit on about `per_language` texts of each language outside fold 2; None if no row has a language and a letter."""
    known = documents.select("doc_id", "text", "lang").filter("text is not null")
    chosen = bounded_sample(known.filter(fold_of("doc_id") != 2), "doc_id", "lang", per_language)

    @F.pandas_udf("binary")
    def weights(texts: pd.Series) -> pd.Series:
        return pd.Series([row.tobytes() for row in ngram_weights(texts).astype(np.float16)])

    rows = chosen.filter(F.col("text").rlike(r"\p{L}")).select("doc_id", "lang", weights("text").alias("w")).toPandas()
    if rows.empty:
        return None
    rows = rows.sort_values(["doc_id", "w"])
    return fit_codewords(np.stack([np.frombuffer(w, np.float16) for w in rows.w]).astype(np.float32), rows.lang.to_numpy(object))


def with_language(spark: SparkSession, documents: DataFrame, model: CodewordModel | None, column: str = "language") -> DataFrame:
    """Add a struct of lang_pred, score (0 to 1) and ambiguous for every whole text.

    Texts that are null or have no letter are `und` with score 0, as is every
    text when there is no model for want of rows with a language.
    """
    if model is None:
        return documents.withColumn(column, F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous")))
    small_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        forget()
        return shared.value.predict(texts)

    return documents.withColumn(column, predict("text"))
