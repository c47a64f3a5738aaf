"""Text quality: a factorisation machine over hashed words, structure statistics and metadata.

Every feature has a weight and a short vector, and every pair of features interacts through the product of their vectors.
The sum over all pairs comes from the square of the vectors' sum less the sum of their squares, so a text is scored in
time proportional to its number of distinct words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from localpulse.llm.text import SPACED, text_bytes, word_bounds, word_hashes

WORD_BITS = 14
FACTORS = 4
SAMPLE_DOCUMENTS = 2000  # of each class, at most
_SEED = 11
_CLASSES = np.zeros((256, 6))  # of bytes: upper case, lower case, digits, white space, ASCII punctuation, non-ASCII
for _b in range(256):
    _c = chr(_b) if _b < 128 else ""
    _CLASSES[_b, 5 if not _c else 0 if _c.isupper() else 1 if _c.islower() else 2 if _c.isdigit() else 3 if _c.isspace() else 4] = 1
_KIND = _CLASSES.argmax(axis=1)


def structure(text: str | None, n_chars: float | None) -> np.ndarray:
    """Statistics of a text's bytes, words and lines, and of the character count that its row states."""
    data = text_bytes(text)
    size = max(1, len(data))
    shares = np.bincount(_KIND[data], minlength=6) / size
    starts, ends = word_bounds(data, SPACED)
    lengths = ends - starts
    lines = (text or "").split("\n")
    ends_in = _KIND[data[ends - 1]] if len(ends) else np.zeros(0)
    stated = 0.0 if n_chars is None or n_chars != n_chars else max(0.0, float(n_chars))
    return np.array([
        *shares,
        np.log1p(len(starts)),
        lengths.mean() if len(lengths) else 0,
        lengths.std() if len(lengths) else 0,
        (lengths == 1).mean() if len(lengths) else 0,
        (ends_in == 4).mean() if len(lengths) else 0,
        (_KIND[data[starts]] == 0).mean() if len(lengths) else 0,
        1 - len(set(lines)) / len(lines),
        np.log1p(size / len(lines)),
        np.log1p(stated),
        abs(np.log1p(stated) - np.log1p(len(text or ""))),
    ])


N_STRUCTURE = 16


def _words(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the distinct words, and the square root of each one's share of the text."""
    buckets = (word_hashes(text, SPACED) >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    if not len(buckets):
        return buckets, np.zeros(0)
    counts = np.bincount(buckets)
    found = np.flatnonzero(counts)
    return found, np.sqrt(counts[found] / len(buckets))


@dataclass(frozen=True)
class QualityModel:
    """``weights`` and ``vectors`` have a row for each word bucket, then one for each structure statistic."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def features(self, text: str | None, n_chars: float | None) -> tuple[np.ndarray, np.ndarray]:
        buckets, shares = _words(text)
        stats = np.clip((structure(text, n_chars) - self.mean) / self.spread, -4, 4)
        return np.concatenate([buckets, (1 << WORD_BITS) + np.arange(N_STRUCTURE)]), np.concatenate([shares, stats])

    def score(self, text: str | None, n_chars: float | None) -> float:
        """Between 0 and 1, higher for better texts."""
        ids, values = self.features(text, n_chars)
        scaled = self.vectors[ids] * values[:, None]
        pairs = 0.5 * (scaled.sum(axis=0) ** 2 - (scaled**2).sum(axis=0)).sum()
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[ids] @ values + pairs, -50, 50))))


def fit(sample: pd.DataFrame, steps: int = 80, rate: float = 0.05) -> QualityModel:
    """A model from ``text``, ``n_chars`` and ``label`` (1: good), both classes counting the same in all."""
    rng = np.random.default_rng(_SEED)
    size = (1 << WORD_BITS) + N_STRUCTURE
    stats = np.array([structure(t, n) for t, n in zip(sample["text"], sample["n_chars"])]).reshape(-1, N_STRUCTURE)
    labels = sample["label"].to_numpy(np.float64)
    weights, vectors = np.zeros(size), rng.normal(0, 0.01, (size, FACTORS))
    if len(set(labels)) < 2:
        return QualityModel(8.0 if len(labels) and labels[0] else 0.0, weights, np.zeros_like(vectors), np.zeros(N_STRUCTURE), np.ones(N_STRUCTURE))
    model = QualityModel(0.0, weights, vectors, stats.mean(axis=0), stats.std(axis=0) + 1e-6)
    rows = [model.features(t, n) for t, n in zip(sample["text"], sample["n_chars"])]
    ids, values = np.concatenate([r[0] for r in rows]), np.concatenate([r[1] for r in rows])
    lengths = np.array([len(r[0]) for r in rows])
    starts, owner = np.cumsum(lengths) - lengths, np.repeat(np.arange(len(rows)), lengths)
    importance = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())
    bias, seen_bias, seen_w, seen_v = 0.0, 1e-8, np.full(size, 1e-8), np.full(vectors.shape, 1e-8)
    for _ in range(steps):
        linear = np.bincount(owner, weights[ids] * values, len(rows))
        sums = np.stack([np.bincount(owner, vectors[ids, f] * values, len(rows)) for f in range(FACTORS)], axis=1)
        squares = np.bincount(owner, (vectors**2).sum(axis=1)[ids] * values**2, len(rows))
        margin = bias + linear + 0.5 * ((sums**2).sum(axis=1) - squares)
        error = (1 / (1 + np.exp(-np.clip(margin, -50, 50))) - labels) * importance
        pull = error[owner] * values
        slope_w = np.bincount(ids, pull, size) + 1e-5 * weights
        own = np.bincount(ids, pull * values, size)
        seen_w += slope_w**2
        for f in range(FACTORS):
            slope = np.bincount(ids, pull * sums[owner, f], size) - own * vectors[:, f] + 1e-5 * vectors[:, f]
            seen_v[:, f] += slope**2
            vectors[:, f] -= rate * slope / np.sqrt(seen_v[:, f])
        weights -= 4 * rate * slope_w / np.sqrt(seen_w)
        seen_bias += error.sum() ** 2
        bias -= rate * error.sum() / np.sqrt(seen_bias)
    return QualityModel(bias, weights, vectors, model.mean, model.spread)


def train(documents: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """A model from ``labels`` (``doc_id, label``) of at most ``sample_documents`` documents of each class.

    They are chosen by a hash of their ids. Labels that are NULL or name no document are ignored.
    """
    known = labels.select("doc_id", F.col("label").cast("int").alias("label"))
    chosen = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_documents) for k in (0, 1)]
    sample = F.broadcast(chosen[0].unionByName(chosen[1]))  # at most 2 * sample_documents ids
    return fit(documents.where(F.col("text").isNotNull()).select("doc_id", "text", "n_chars").join(sample, "doc_id").drop("doc_id").toPandas())


def score_quality(documents: DataFrame, model: QualityModel, output: str = "quality_score") -> DataFrame:
    """``documents`` with a score from 0 to 1 in the column ``output``; NULL and empty texts are scored by their statistics."""

    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, sizes in batches:
            yield pd.Series([model.score(t, n) for t, n in zip(texts, sizes)], dtype="float64")

    return documents.withColumn(output, F.pandas_udf(score, "double")("text", F.col("n_chars").cast("double")))
