"""Licence notices and names in texts, through a positional index of their rarest words.

Every pattern (a licence's name, or a notice) is posted under its rarest words, rarity being measured over the whole corpus
that is scanned. A text looks up only the words that have postings. Each posting says where the pattern would start, so
postings of one pattern that agree on the start support each other, and the pattern's mandatory phrases are verified there
word by word. Most texts have no such word and are done after one look at their words.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from localpulse.llm.text import alphanumeric_words

# Names of licences, and the labels that they stand for.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Notices: label, words of the notice, and phrases of it that must be there.
NOTICES = (
    ("gpl-3.0", "licensed under the gnu general public license version 3", ("gnu general public license version 3",)),
    ("gpl-2.0", "licensed under the gnu general public license version 2", ("gnu general public license version 2",)),
    ("apache-2.0", "licensed under the apache license version 2 0", ("apache license version 2 0",)),
    ("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    ("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    ("cc-by-nd", "licensed under cc by nd 4 0", ("cc by nd",)),
    ("lgpl", "licensed under the gnu lesser general public license", ("gnu lesser general public license",)),
    ("agpl", "licensed under the gnu affero general public license", ("gnu affero general public license",)),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     ("permission is hereby granted free of charge", "copy of this software")),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee",
     ("permission to use copy modify", "with or without fee")),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     ("redistribution and use in source and binary forms",)),
)
RARE_WORDS = 4  # of each notice that are posted


@dataclass(frozen=True)
class Pattern:
    label: str
    words: tuple[bytes, ...]
    phrases: tuple[tuple[int, tuple[bytes, ...]], ...]  # the mandatory ones, and where they stand in the words
    is_name: bool


def _pattern(label: str, text: str, phrases: tuple[str, ...], is_name: bool) -> Pattern:
    words = tuple(alphanumeric_words(text))
    placed = []
    for phrase in map(tuple, map(alphanumeric_words, phrases)):
        placed.append((next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase), phrase))
    return Pattern(label, words, tuple(placed), is_name)


PATTERNS = tuple(_pattern(label, name, (name,), True) for name, label in NAMES.items()) + tuple(
    _pattern(*notice, False) for notice in NOTICES
)


def word_rarity(documents: DataFrame) -> dict[bytes, float]:
    """Inverse document frequency of each word of the patterns, over all texts."""
    vocabulary = {word for pattern in PATTERNS for word in pattern.words}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, texts = Counter(), 0
        for batch in batches:
            texts += len(batch)
            for text in batch["text"]:
                found.update(vocabulary.intersection(alphanumeric_words(text)))
        yield pd.DataFrame([("", texts), *((w.decode(), n) for w, n in found.items())], columns=["word", "n"])

    counts = documents.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    seen = {row.word.encode(): row.n for row in counts.collect()}  # one row for each word of the patterns at most
    return {word: math.log((1 + seen.get(b"", 0)) / (1 + seen.get(word, 0))) for word in vocabulary}


class LicenseIndex:
    """Postings of the patterns' rarest words: the one rarest of a name, and a few of a notice's mandatory phrases."""

    def __init__(self, rarity: dict[bytes, float]):
        self.rarity = rarity
        self.postings = defaultdict(list)
        for number, pattern in enumerate(PATTERNS):
            places = [start + i for start, phrase in pattern.phrases for i in range(len(phrase))]
            places.sort(key=lambda i: (-rarity.get(pattern.words[i], 0), i))
            for place in places[: 1 if pattern.is_name else RARE_WORDS]:
                self.postings[pattern.words[place]].append((number, place))

    def scan(self, text: str | None) -> tuple[int, list[tuple[int, int]], dict[int, float]]:
        """The number of words, (start, pattern) of every name, and the best match of each notice found.

        A match is the share of the notice's rarity that stands in its place.
        """
        words = alphanumeric_words(text)
        if self.postings.keys().isdisjoint(words):
            return len(words), [], {}
        starts = Counter(
            (number, i - place) for i, word in enumerate(words) if word in self.postings for number, place in self.postings[word]
        )
        names, notices = [], {}
        for (number, start), votes in starts.items():
            pattern = PATTERNS[number]
            if not pattern.is_name and votes < 2:
                continue
            if any(start + at < 0 or tuple(words[start + at : start + at + len(p)]) != p for at, p in pattern.phrases):
                continue
            if pattern.is_name:
                names.append((start, number))
                continue
            weights = [1e-3 + max(0.0, self.rarity.get(word, 0)) for word in pattern.words]
            there = [0 <= start + i < len(words) and words[start + i] == word for i, word in enumerate(pattern.words)]
            match = sum(w for w, t in zip(weights, there) if t) / sum(weights)
            notices[number] = max(match, notices.get(number, 0.0))
        return len(words), names, notices


def scan_licenses(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, names, notices`` for every row.

    ``names`` lists each place of a licence's name as (start, label), ``notices`` each notice found as (label, match) with
    a match from 0 to 1. Words are runs of ASCII letters and digits and of non-ASCII characters, A-Z in lower case, counted
    from 0. A NULL text is an empty one.
    """
    index = LicenseIndex(word_rarity(documents))

    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            found = [index.scan(text) for text in batch]
            yield pd.DataFrame({
                "n_words": [n for n, _, _ in found],
                "names": [[{"start": s, "label": PATTERNS[p].label} for s, p in sorted(names)] for _, names, _ in found],
                "notices": [[{"label": PATTERNS[p].label, "match": m} for p, m in sorted(x.items())] for _, _, x in found],
            })

    schema = "n_words long, names array<struct<start: long, label: string>>, notices array<struct<label: string, match: double>>"
    return documents.select("doc_id", F.pandas_udf(scan, schema)("text").alias("found")).select("doc_id", "found.*")
