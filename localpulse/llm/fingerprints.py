"""Document fingerprints from Lempel-Ziv phrases: texts that compress alike share phrases.

A text is parsed from left to right, character by character, into the shortest phrases that it hasn't had before (LZ78). The
set of its phrases stands for what a compressor would learn from it, and the smallest phrase hashes of 128 ranges sum the
set up. The share of ranges on which two fingerprints agree estimates the likeness (Jaccard) of the two phrase sets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from localpulse.llm.text import distinct, mix

RANGES = 128
_RANGE_STARTS = np.arange(RANGES, dtype=np.uint64) << np.uint64(57)
EMPTY = "0000" * RANGES
STRETCH = 1 << 16  # characters read at once
_CODE_BITS = 21  # of a character's number in Unicode

# Phrases are numbered from 1 and kept by their last step: the phrase before it (0 for none), shifted, plus a character.
Phrases = dict[int, int]


def _parse(text: str, phrases: Phrases, last: int = 0) -> int:
    """Adds the text's phrases, the first one going on from the known phrase ``last``; returns the one open at the end.

    A-Z count as lower case.
    """
    find = phrases.get
    for start in range(0, len(text), STRETCH):
        characters = np.frombuffer(text[start : start + STRETCH].encode("utf-32-le", "surrogatepass"), np.uint32)
        lower = characters + np.uint32(32) * ((characters >= 65) & (characters <= 90))
        for character in lower.tolist():
            step = last + character
            last = find(step)
            if last is None:
                phrases[step] = len(phrases) + 1 << _CODE_BITS
                last = 0
    return last


def _sum_up(phrases: Phrases) -> str:
    if not phrases:
        return EMPTY
    steps = np.fromiter(phrases, np.uint64, len(phrases))
    before, characters = (steps >> np.uint64(_CODE_BITS)).astype(np.int64), steps & np.uint64((1 << _CODE_BITS) - 1)
    hashes = np.zeros(len(steps), np.uint64)
    rows, at = np.arange(len(steps)), np.arange(len(steps))
    while len(rows):  # from each phrase's last character to its first
        hashes[rows] = mix(hashes[rows] + characters[at] + np.uint64(1))
        going = before[at] > 0
        rows, at = rows[going], before[at][going] - 1
    hashes = distinct(hashes)
    first = np.searchsorted(hashes, _RANGE_STARTS)
    filled = first < np.append(first[1:], len(hashes))
    values = hashes[np.minimum(first, len(hashes) - 1)] % np.uint64(65535) + np.uint64(1)
    return np.where(filled, values, 0).astype(">u2").tobytes().hex()


def fingerprint(text: str | None) -> str:
    """Four hexadecimal digits for each range; all zero for NULL and empty texts."""
    return version_fingerprints(text or "", [""])[0]


def version_fingerprints(beginning: str, endings: list[str]) -> list[str]:
    """The fingerprints of versions of a text that differ in their ``endings`` only; what they share is parsed once."""
    shared: Phrases = {}
    last = _parse(beginning, shared)
    found = []
    for ending in endings:
        phrases = dict(shared)
        _parse(ending, phrases, last)
        found.append(_sum_up(phrases))
    return found


def likeness(left: pd.Series, right: pd.Series) -> np.ndarray:
    """From 0 to 1 for each pair of fingerprints; 1 for those of equal texts, empty ones included."""
    a, b = (np.frombuffer(bytes.fromhex("".join(s.fillna(EMPTY))), ">u2").reshape(-1, RANGES) for s in (left, right))
    filled = ((a > 0) | (b > 0)).sum(axis=1)
    return np.where(filled == 0, 1.0, ((a == b) & (a > 0)).sum(axis=1) / np.maximum(filled, 1))


def with_fingerprint(
    documents: DataFrame, text_column: str, output: str, compare: dict[str, tuple[str, str]] | None = None
) -> DataFrame:
    """``documents`` with the fingerprint of a text column, and the likeness of pairs of fingerprints.

    ``compare`` names a new column for each pair of fingerprint columns; ``output`` can be one of a pair. A NULL fingerprint
    counts as that of an empty text.
    """
    compare = compare or {}
    known = sorted({c for pair in compare.values() for c in pair} - {output})

    def make(texts: pd.Series, *others: pd.Series) -> pd.DataFrame:
        prints = dict(zip(known, others)) | {output: pd.Series([fingerprint(t) for t in texts], dtype=object)}
        return pd.DataFrame({output: prints[output]} | {n: likeness(prints[a], prints[b]) for n, (a, b) in compare.items()})

    schema = ", ".join([f"{output} string", *(f"{name} double" for name in compare)])
    added = F.pandas_udf(make, schema)(text_column, *known)
    return documents.withColumn("_prints", added).select(*documents.columns, "_prints.*")
