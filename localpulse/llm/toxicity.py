"""Toxicity: bags of subword embeddings under a linear softmax, trained jointly in numpy.

A word is the average of the embeddings of its character n-grams, so a spelling that was never seen shares most of its
vectors with the ones that were. The softmax is linear: each n-gram's embedding folds into one number, and a text is
scored by lookups and running sums over its bytes, without a Python step for each word.

A document is as toxic as its most toxic word: an average over a long text would hide a single insult. Labels are for
whole documents, so training first has to find the words that earned them. It starts from how much more often n-grams
occur in toxic documents, and then takes turns: fit the model, and pick each toxic document's worst words with it. A
third of the sample is kept from the fit and sets the scale of the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from localpulse.llm.text import TO_ALPHANUMERIC, alphanumeric_words

GRAMS = (3, 4, 5)
BUCKET_BITS = 18
DIMENSIONS = 8
SAMPLE_DOCUMENTS = 1500  # of each class, at most
SAMPLE_WORDS = 60_000  # of clean documents in the fit, at most
STRETCH_WORDS = 10_000  # whose n-grams are summed at once, to save memory
_SEED = 7


def _subwords(data: bytes) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Where words start and end, and for each n-gram length the buckets at every byte and which of them count.

    ``data`` holds words between single-byte blanks, with one at either end. An n-gram belongs to the word of its second
    byte and may reach one blank beyond the word at each side.
    """
    text = np.frombuffer(data, np.uint8)
    word = text != 32
    edges = np.flatnonzero(word[1:] != word[:-1]) + 1
    blanks = np.cumsum(~word, dtype=np.int32)
    wide = text.astype(np.uint32)
    code, grams = wide, []
    for n in range(2, max(GRAMS) + 1):
        code = code[: len(text) - n + 1] * np.uint32(0x01000193) + wide[n - 1 :]
        if n in GRAMS:
            bucket = (code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(32 - BUCKET_BITS)
            valid = word[1 : len(code) + 1] & (blanks[n - 2 : n - 2 + len(code)] == blanks[: len(code)] + ~word[1 : len(code) + 1])
            grams.append((bucket, valid))
    return edges[::2], edges[1::2], grams


def _padded(text: str | None) -> bytes:
    return b" " + (text or "").encode("utf-8").translate(TO_ALPHANUMERIC) + b"    "


@dataclass(frozen=True)
class ToxicityModel:
    """``weights``: what each n-gram bucket adds to a word; ``scale`` and ``shift`` turn the worst word into a score."""

    weights: np.ndarray
    scale: float
    shift: float

    def worst_word(self, text: str | None) -> float:
        starts, ends, grams = _subwords(_padded(text))
        if not len(starts):
            return float("nan")
        total, count = np.zeros(len(starts)), np.zeros(len(starts))
        for n, (buckets, valid) in zip(GRAMS, grams):
            sums = np.zeros(len(buckets) + 1)
            np.cumsum(np.where(valid, self.weights[buckets], 0), out=sums[1:])
            last = np.minimum(ends - 1, len(buckets))
            total += sums[last] - sums[np.minimum(starts - 1, len(buckets))]
            count += np.maximum(ends - starts - n + 3, 0)
        return float((total / np.maximum(count, 1)).max())

    def score(self, text: str | None) -> float:
        """Between 0 and 1; texts without words get 0."""
        worst = self.worst_word(text)
        return 0.0 if np.isnan(worst) else float(1 / (1 + np.exp(-np.clip(self.scale * worst + self.shift, -50, 50))))


def _fit_softmax(owners, buckets, labels, weights, rng, steps=50, rate=0.3):
    """Embeddings and softmax fitted together, in AdaGrad steps over all words; returns each bucket's pull to class 1.

    ``owners`` and ``buckets`` pair every n-gram's word with its bucket, in order of the words. With two classes the
    errors at both are opposite, so only one number for each n-gram and word has to be gathered in a step.
    """
    used, columns = np.unique(buckets, return_inverse=True)
    table = rng.normal(0, 0.1, (len(used), DIMENSIONS)).astype(np.float32)
    out = rng.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    seen, out_seen = np.full(table.shape, 1e-8, np.float32), np.full(out.shape, 1e-8, np.float32)
    by_bucket = np.argsort(columns, kind="stable")
    owners_by_bucket = owners[by_bucket]
    bucket_starts = np.searchsorted(columns[by_bucket], np.arange(len(used)))
    word_starts = np.searchsorted(owners, np.arange(len(labels)))
    lengths = np.bincount(owners, minlength=len(labels)).astype(np.float32)
    weights = (weights / weights.sum()).astype(np.float32)
    for _ in range(steps):
        toward = out[:, 1] - out[:, 0]
        logits = np.add.reduceat((table @ toward)[columns], word_starts) / lengths
        error = weights * (1 / (1 + np.exp(-np.clip(logits, -50, 50))) - labels)
        errors = np.add.reduceat((error / lengths)[owners_by_bucket], bucket_starts)
        out_slope = np.outer(errors @ table, (-1, 1))
        slope = np.outer(errors, toward)
        out_seen += out_slope**2
        seen += slope**2
        out -= rate * out_slope / np.sqrt(out_seen)
        table -= rate * slope / np.sqrt(seen)
    pull = np.zeros(1 << BUCKET_BITS, np.float32)
    pull[used] = table @ (out[:, 1] - out[:, 0])
    return pull


def fit(sample: pd.DataFrame) -> ToxicityModel:
    """A model from ``text`` and ``label`` (1: toxic). With one class only, every text gets 0."""
    rng = np.random.default_rng(_SEED)
    sample = sample.sample(frac=1, random_state=_SEED)
    labels = sample["label"].to_numpy()
    held = np.arange(len(sample)) % 3 == 0
    if not ((labels == 1) & ~held).any() or not ((labels == 0) & ~held).any():
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), 0.0, -50.0)
    numbers: dict[bytes, int] = {}
    coded = []
    for text in sample["text"]:  # one at a time, to save memory
        bag = set(alphanumeric_words(text))
        coded.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in bag), np.int32, len(bag)))
    starts, ends, grams = _subwords(b" " + b" ".join(numbers) + b"    ")
    del numbers
    owners = np.concatenate([(np.searchsorted(starts, np.flatnonzero(v) + 1, side="right") - 1).astype(np.int32) for _, v in grams])
    order = np.argsort(owners, kind="stable")
    owners, buckets = owners[order], np.concatenate([b[v] for b, v in grams])[order]
    del grams, order
    offsets = np.searchsorted(owners, np.arange(len(starts) + 1))
    lengths = np.maximum(np.diff(offsets), 1)

    bounds = [*range(0, max(1, len(starts)), STRETCH_WORDS), len(starts)]
    stretches = [(low, high, slice(offsets[low], offsets[high])) for low, high in zip(bounds[:-1], bounds[1:])]

    def by_word(per_bucket: np.ndarray) -> np.ndarray:
        sums = [np.bincount(owners[at] - low, per_bucket[buckets[at]], high - low) for low, high, at in stretches]
        return np.concatenate(sums) / lengths

    def by_bucket(per_word: np.ndarray) -> np.ndarray:
        return sum(np.bincount(buckets[at], per_word[owners[at]], 1 << BUCKET_BITS) for _, _, at in stretches)

    seen = {k: np.bincount(np.concatenate([c for c, y, h in zip(coded, labels, held) if y == k and not h]), minlength=len(starts)) for k in (0, 1)}
    share = {k: by_bucket(seen[k]) / sum((labels == k) & ~held) for k in (0, 1)}
    margin = by_word(np.log((share[1] + 1e-3) / (share[0] + 1e-3)))
    filled = np.diff(offsets) > 0
    plain = np.flatnonzero(filled & (seen[0] > 0))
    plain = plain[np.argsort(-seen[0][plain] - rng.random(len(plain)))][:SAMPLE_WORDS]  # the most widespread ones
    for _ in range(3):
        positive = np.zeros(len(starts), bool)
        for words, label, out in zip(coded, labels, held):
            free = words[(seen[0][words] == 0) & filled[words]] if label == 1 and not out else words[:0]
            if len(free):
                top = margin[free]
                positive[free[top >= top.max() - 0.25 * abs(top.max())]] = True
        rows = np.union1d(plain, np.flatnonzero(positive))
        picked = positive[rows].astype(np.int64)
        inside = np.zeros(len(starts), bool)
        inside[rows] = True
        chosen = inside[owners]
        balance = np.where(picked == 1, 0.2 * len(plain) / max(1, picked.sum()), 1.0)
        weights = _fit_softmax(np.searchsorted(rows, owners[chosen]), buckets[chosen], picked, balance, rng)
        margin = by_word(weights)
    model = ToxicityModel(weights.astype(np.float32), 1.0, 0.0)
    worst = np.array([margin[c].max() if len(c) else np.nan for c in coded])
    check = held & ~np.isnan(worst)
    clean, toxic = worst[check & (labels == 0)], worst[check & (labels == 1)]
    if not len(clean) or not len(toxic):
        return model
    return ToxicityModel(model.weights, *_scale(clean, toxic))


def _scale(clean: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """A scale and shift that put 0.5 where the fewest held-back documents are misjudged, clean ones counting more."""
    cuts = np.unique(np.concatenate([clean, toxic]))
    cuts = (cuts[1:] + cuts[:-1]) / 2 if len(cuts) > 1 else cuts
    wrong = [3 * (clean >= c).mean() + (toxic < c).mean() for c in cuts]
    best = np.flatnonzero(np.isclose(wrong, min(wrong)))
    cut = (cuts[best[0]] + cuts[best[-1]]) / 2
    scale = 4 / max(1e-3, np.median(toxic) - cut)
    return float(scale), float(-scale * cut)


def train(documents: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """A model from ``labels`` (``doc_id, label``) of at most ``sample_documents`` documents of each class.

    They are chosen by a hash of their ids. Labels that are NULL or name no document are ignored.
    """
    known = labels.select("doc_id", F.col("label").cast("int").alias("label"))
    chosen = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_documents) for k in (0, 1)]
    sample = F.broadcast(chosen[0].unionByName(chosen[1]))  # at most 2 * sample_documents ids
    return fit(documents.where(F.col("text").isNotNull()).select("doc_id", "text").join(sample, "doc_id").drop("doc_id").toPandas())


def score_toxicity(documents: DataFrame, model: ToxicityModel, output: str = "toxicity") -> DataFrame:
    """``documents`` with a score from 0 to 1 in the column ``output``. NULL and empty texts get 0."""

    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([model.score(t) for t in batch], dtype="float64")

    return documents.withColumn(output, F.pandas_udf(score, "double")("text"))
