"""Rank documents by quality with a Bradley-Terry model.

Labelled documents give preference pairs: a good one is preferred to a bad one.
The chance of a preference is the logistic function of the two scores'
difference, and a score is a weighted sum of text features, so fitting is
logistic regression without intercept on feature differences.  A document
passes if its score reaches a quantile of the labelled documents' scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from roadsense.llm.arrow_text import shingles, text_slices, word_hashes

#: The score at which a document passes.
PASS = 0.3

#: Byte classes, in the order of their features; what is in none comes last.
CLASSES = {"capital": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "small": b"abcdefghijklmnopqrstuvwxyz",
           "digit": b"0123456789", "blank": b" \t\v\f\r", "line": b"\n", "stop": b".,;:'-()",
           "shout": b"!?", "rule": b"|_=+~*/\\<>[]{}", "symbol": b"#$%&@^`\"", "beyond": bytes(range(128, 256))}


def _features(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A row of features for every text."""
    texts, kinds = len(at) - 1, len(CLASSES) + 1
    table = np.full(256, kinds - 1, np.int64)
    for k, members in enumerate(CLASSES.values()):
        table[list(members)] = k
    size = np.diff(at)
    counts = np.bincount(np.repeat(np.arange(texts) * kinds, size) + table[data],
                         minlength=texts * kinds).reshape(texts, kinds)
    words, text = word_hashes(data, at)
    n_words = np.bincount(text, minlength=texts)

    def share_new(length):
        _, own = shingles(words, text, texts, length)
        return np.bincount(own, minlength=texts) / np.maximum(n_words - length + 1, 1)
    shares = counts / np.maximum(size, 1)[:, None]
    return np.column_stack([
        np.log1p(100 * shares), np.sqrt(shares[:, 0]), np.log1p(n_words), np.log1p(n_words) ** 2 / 10,
        np.log1p(size / np.maximum(n_words, 1)), share_new(1), np.minimum(share_new(4), 1.0)])


@F.arrow_udf(ArrayType(DoubleType()))
def text_features(texts: pa.Array) -> pa.Array:
    """Features of each whole text: shares of character classes, length, word
    length, and how much of its words and passages is new.  Null is empty."""
    rows = [_features(*part) for part in text_slices(texts)]
    flat = np.concatenate(rows) if rows else np.zeros((0, 1))
    return pa.ListArray.from_arrays(
        np.arange(0, flat.size + 1, flat.shape[1], dtype=np.int32), flat.ravel())


@dataclass(frozen=True)
class Ranking:
    """Weights of the features, and the raw score at which documents pass."""

    weights: tuple[float, ...]
    cut: float

    def score(self, text: Column) -> Column:
        """Score of a text from 0 to 1; it passes from PASS on."""
        if not self.weights:
            return F.lit(1.0)
        terms = F.zip_with(text_features(text), F.lit(list(self.weights)), lambda x, w: x * w)
        raw = F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)
        return 1 / (1 + F.exp(-(raw - self.cut + float(np.log(PASS / (1 - PASS))))))


def fit(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality", sample: int = 20_000, pairs: int = 200_000) -> Ranking:
    """Learn a ranking from at most ``sample`` labelled documents, picked by a
    hash of their ids, and ``pairs`` preference pairs among them.

    Labels are 1 (good) and 0 (bad); other labels and labels of unknown
    documents are left out.  Unless both kinds are there, everything passes.
    """
    picked = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "label").limit(sample))
    rows = (documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(picked, "id")
            .select("id", "label", text_features("text").alias("x")).limit(2 * sample)
            .toPandas().sort_values(["id", "label"]))
    x, good = np.array(rows["x"].tolist(), float), rows["label"].to_numpy() == 1
    if not len(x) or good.all() or not good.any():
        return Ranking((), 0.0)
    scale = x.std(axis=0)
    x = (x - x.mean(axis=0)) / np.where(scale > 0, scale, 1)
    draw = np.random.default_rng(0)
    weights = _fit_pairs(draw.choice(x[good], pairs) - draw.choice(x[~good], pairs))
    weights /= np.where(scale > 0, scale, 1)
    raw = np.array(rows["x"].tolist(), float) @ weights
    return Ranking(tuple(map(float, weights)), _best_quantile(raw, good))


def _fit_pairs(ahead: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights that minimise the mean logistic loss of preference pairs, given
    the features of the preferred minus those of the other, by Newton's method."""
    w, n = np.zeros(ahead.shape[1]), len(ahead)
    for _ in range(30):
        wrong = 1 / (1 + np.exp(np.clip(ahead @ w, -500, 500)))
        slope = ridge * w - ahead.T @ wrong / n
        curve = (ahead * (wrong * (1 - wrong))[:, None]).T @ ahead / n + ridge * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _best_quantile(raw: np.ndarray, good: np.ndarray) -> float:
    """The score quantile that sets bad apart from good with the fewest errors
    (the middle, where several do)."""
    cuts = np.quantile(raw, np.linspace(0, 1, 2001))
    bad_kept = len(raw[~good]) - np.searchsorted(np.sort(raw[~good]), cuts)
    errors = bad_kept + np.searchsorted(np.sort(raw[good]), cuts)
    best = np.flatnonzero(errors == errors.min())
    return float((cuts[best[0]] + cuts[best[-1]]) / 2)
