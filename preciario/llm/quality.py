"""A text quality classifier learned from good texts and unlabelled ones.

Only trusted good documents carry a label; the rest of the web text is a mix of
good and bad. With the share of good ones in it (the class prior) estimated
first, the risk of calling bad documents good can be written without a single
bad example: what unlabelled text costs as bad, less what its good share costs.
Where that difference falls below zero the model has begun to learn the sample by
heart, and the step is taken back instead.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from preciario.llm.rows import keep_rows, map_column
from preciario.llm.rules import measure

# Documents of each kind that a model is fitted on at most, within a few percent.
SAMPLE = 20_000
THRESHOLD = 0.3
BINS = 12
PUNCTUATION = '!?|,.;:"-_=+/\\'


def describe(texts: list[str | None]) -> np.ndarray:
    """Numbers about each whole text that don't depend on its language."""
    rows = []
    for text in texts:
        words, chars, symbols, copied, repeated, lines, capitals = measure(text)
        text = text or ""
        marks = [text.count(c) / max(words, 1) for c in "!|"]
        distinct = len(set(text.split())) / max(words, 1)
        other = sum(map(text.count, PUNCTUATION)) / max(chars, 1)
        rows.append([np.log1p(words), chars / max(words, 1), symbols / max(words, 1), copied / max(lines, 1), repeated / max(words, 1), capitals / max(chars, 1), *marks, distinct, other])
    return np.array(rows, float).reshape(len(texts), 10)


class Model(NamedTuple):
    """Each feature's bins have a weight of their own, so that too much can be as bad as too little."""

    edges: list[np.ndarray]
    weights: np.ndarray
    prior: float

    def design(self, features: np.ndarray) -> np.ndarray:
        return spread(features, self.edges)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """How likely each text is a good one, from 0 to 1."""
        return sigmoid(self.design(describe(texts)) @ self.weights)


def spread(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """A 1 for the bin each feature is in, and one for the constant."""
    columns = [np.eye(len(e) + 1)[np.searchsorted(e, x, "right")] for e, x in zip(edges, features.T)]
    return np.hstack([np.ones((len(features), 1)), *columns])


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-values))


def minimise(good: np.ndarray, unlabelled: np.ndarray, prior: float | None, steps: int = 400, rate: float = 0.05) -> np.ndarray:
    """Weights of least non-negative risk; without a prior, those that best tell labelled from unlabelled texts.

    The risk counts a text by its chance of being called wrongly (sigmoid
    loss), so a few extreme texts can't outweigh all others.
    """
    weights, mean, square = np.zeros(good.shape[1]), 0.0, 0.0
    for step in range(1, steps + 1):
        p, u = sigmoid(good @ weights), sigmoid(unlabelled @ weights)
        if prior is None:
            slope = unlabelled.T @ u / len(unlabelled) - good.T @ (1 - p) / len(good)
        else:
            good_slope = prior * good.T @ (p * (1 - p)) / len(good)
            bad_slope = unlabelled.T @ (u * (1 - u)) / len(unlabelled) - good_slope
            slope = bad_slope - good_slope if u.mean() >= prior * p.mean() else -bad_slope
        slope = slope + 1e-4 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights = weights - rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among unlabelled ones, from scores that tell the two samples apart.

    Among the highest scores there are hardly any bad texts, so there unlabelled
    texts are as much rarer than good ones as the share says. The smallest
    ratio over all cuts counts, with an allowance for chance in small tails.
    """
    good, unlabelled = np.sort(good), np.sort(unlabelled)
    cuts = np.quantile(good, np.linspace(0, 0.9, 91))
    above_good = 1 - np.searchsorted(good, cuts) / len(good)
    above = 1 - np.searchsorted(unlabelled, cuts) / len(unlabelled)
    allowance = np.sqrt(np.log(40) / 2) * (1 / np.sqrt(len(good)) + 1 / np.sqrt(len(unlabelled)))
    best = np.argmin((above + allowance) / above_good)
    return float(np.clip(above[best] / above_good[best], 0.05, 0.99))


def fit(good: np.ndarray, unlabelled: np.ndarray) -> Model:
    """A model from the features of both samples; without good texts it finds all texts equally good."""
    both = np.vstack([good, unlabelled])
    edges = [np.unique(np.concatenate([np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1]), x.max() * np.array([0.1, 0.3, 0.6])])) for x in both.T] if len(both) else [np.zeros(1)] * good.shape[1]
    if not len(good) or not len(unlabelled):
        return Model(edges, np.zeros(1 + sum(len(e) + 1 for e in edges)), 0.5)
    p, u = spread(good, edges), spread(unlabelled, edges)
    # Fitted on one half of the samples, the prior's scores are taken on the other.
    apart = minimise(p[::2], u[::2], None)
    prior = estimate_prior(p[1::2] @ apart, u[1::2] @ apart) if len(good) > 1 and len(unlabelled) > 1 else 0.5
    return Model(edges, minimise(p, u, prior), prior)


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in five, by its id, is never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def drawn(rows: int, sample: int, seed: int) -> Column:
    """True for about ``sample`` of so many rows, by a hash of ``doc_id``. All 64 bits of it count, so the share is right for any number of rows."""
    least = -(1 << 63)
    return F.xxhash64("doc_id", F.lit(seed)) <= F.lit(least + min((1 << 64) - 1, sample * (1 << 64) // max(rows, 1)))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on good documents (``quality`` 1) and on documents of unknown quality, both outside the held-out fifth.

    About ``sample`` documents of each kind are used, chosen by a hash of their
    id; labels of bad documents aren't looked at.
    """
    learnable = F.coalesce(~held_out(), F.lit(False))
    trusted = labels.where((F.col("quality") == 1) & learnable).select("doc_id").distinct()

    good = trusted.where(drawn(trusted.count(), sample, 1)).withColumn("good", F.lit(True))  # as many rows as the sample
    marked = docs.select("doc_id", "text").where(learnable).join(F.broadcast(good), "doc_id", "left")
    marked = marked.withColumn("unlabelled", drawn(docs.count(), sample, 2)).where("good or unlabelled")
    rows = map_column(marked, "text", "features array<double>", lambda t: [list(describe(t))], ["good", "unlabelled"]).toArrow()
    features = np.array(rows["features"].to_pylist(), float).reshape(-1, 10)
    good_rows, others = (np.array(rows[c].fill_null(False).to_pylist(), bool) for c in ("good", "unlabelled"))
    return fit(features[good_rows], features[others])


def score(docs: DataFrame, model: Model, keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` to each document; null texts are scored as empty."""
    return map_column(docs, "text", "score double", lambda texts: [model.score(texts).tolist()], keep)


def keep_good(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The documents scored ``threshold`` or more, with their own columns only."""
    return keep_rows(docs, "text", lambda texts: (model.score(texts) >= threshold).tolist())
