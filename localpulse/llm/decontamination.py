"""Benchmark passages in documents: winnowed fingerprints of both sides are joined, and hits extended.

A passage of ``span`` consecutive words holds span - run + 1 runs of ``run`` words. Keeping the run with the smallest
hash of each such window, on both sides, makes sure that every shared passage of that length shares a kept run. Each
kept run travels with the hashes of the words around it, as far as a passage that holds it can reach, so a joined pair
can be extended to the whole shared stretch without going back to the texts.

Benchmark items shorter than the span form levels of their own, with a passage as long as the item. A bitmap of the
items' fingerprints, of a fixed size however many items there are, goes to the tasks that read the documents; only runs
that pass it are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from localpulse.llm.text import ALPHANUMERIC, word_hashes, word_runs
from localpulse.sources.staging import stage

RUN = 6
FILTER_BITS = 1 << 22

_PRINT = "struct<span: int, print: long, position: long, around: array<long>>"


def winnow(runs: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest run of every ``window`` consecutive ones, the last of equals."""
    if len(runs) < window:
        return np.empty(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(runs[::-1], window)
    chosen = len(runs) - 1 - (np.arange(len(views)) + views.argmin(axis=1))
    return np.unique(chosen)


def _prints(hashes: np.ndarray, span: int, passes: np.ndarray | None) -> list[dict]:
    run = min(span, RUN)
    runs = word_runs(hashes, run)
    positions = winnow(runs, span - run + 1)
    if passes is not None:
        positions = positions[passes[(runs[positions] % np.uint64(FILTER_BITS)).astype(np.int64)]]
    reach = span - run
    padded = np.concatenate([np.zeros(reach, np.uint64), hashes, np.zeros(reach, np.uint64)]).view(np.int64)
    prints = runs.view(np.int64)
    return [
        {"span": span, "print": int(prints[p]), "position": int(p), "around": padded[p : p + run + 2 * reach].tolist()}
        for p in positions
    ]


def _reader(spans: list[int] | None, span: int, packed: np.ndarray | None):
    """Words and kept runs of each text: at all of ``spans``, or at the text's own if there are none."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        passes = None if packed is None else np.unpackbits(packed).astype(bool)
        for batch in batches:
            counts, found = [], []
            for text in batch["text"]:
                hashes = word_hashes(text, ALPHANUMERIC)
                counts.append(len(hashes))
                levels = ([min(span, len(hashes))] if len(hashes) else []) if spans is None else spans
                found.append([x for level in levels for x in _prints(hashes, level, passes)])
            yield pd.DataFrame({"row": batch["row"], "n_words": counts, "prints": found})

    return read


def _extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The shared stretch around each joined run, if it is as long as a passage."""
    for pairs in batches:
        kept = []
        for span, group in pairs.groupby("span"):
            run, reach = min(span, RUN), span - min(span, RUN)
            left, right = (np.array(group[c].tolist(), np.int64).reshape(len(group), -1) for c in ("around", "item_around"))
            equal = (left == right) & (left != 0)
            before = np.cumprod(equal[:, :reach][:, ::-1], axis=1).sum(axis=1)
            after = np.cumprod(equal[:, reach + run :], axis=1).sum(axis=1)
            whole = equal[:, reach : reach + run].all(axis=1) & (before + run + after >= span)
            group = group.assign(start=group["position"] - before, end=group["position"] + run + after)
            kept.append(group.loc[whole, ["row", "item", "start", "end"]])
        yield pd.concat(kept) if kept else pd.DataFrame({"row": [], "item": [], "start": [], "end": []})


def _covered(stretches):
    """Number of words in at least one of the stretches."""
    state = F.struct(F.lit(0).cast("long").alias("covered"), F.lit(0).cast("long").alias("reach"))

    def add(so_far, stretch):
        fresh = F.greatest(stretch["end"] - F.greatest(stretch["start"], so_far["reach"]), F.lit(0).cast("long"))
        return F.struct(
            (so_far["covered"] + fresh).alias("covered"), F.greatest(so_far["reach"], stretch["end"]).alias("reach")
        )

    return F.aggregate(F.array_sort(stretches), state, add, lambda x: x["covered"])


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, span: int = 10) -> DataFrame:
    """``doc_id, n_words, n_hit, items, contaminated`` for every row of ``documents``.

    Words are runs of ASCII letters and digits and of non-ASCII characters, A-Z in lower case. ``n_hit`` counts the
    document's words inside any stretch of ``span`` or more consecutive words that a benchmark item has too; items with
    fewer words must occur whole. ``items`` has the ids of those items as sorted text. NULL and empty texts have no
    words and match nothing; items without an id count as hits but aren't listed. Repeated rows give repeated rows.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("row"), "text")
    items = items.mapInPandas(_reader(None, span, None), f"row string, n_words long, prints array<{_PRINT}>")
    items = stage(items.select(F.col("row").alias("item"), F.explode("prints").alias("p")).select("item", "p.*"), "items")
    spans = [r[0] for r in items.select("span").distinct().collect()]
    # At most FILTER_BITS numbers, whatever the size of the benchmark.
    bits = items.select(F.expr(f"cast(print & {FILTER_BITS - 1} as int)").alias("bit")).distinct().toPandas()["bit"]
    passes = np.zeros(FILTER_BITS, bool)
    passes[bits.to_numpy(np.int64)] = True

    read = documents.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    read = read.select("text", F.struct("row", "doc_id").alias("row"))
    kind = dict(documents.dtypes)["doc_id"]
    marked = stage(_marked(read, _reader(spans, span, np.packbits(passes)), kind), "passages")
    pairs = marked.select("row", F.explode("prints").alias("p")).select("row", "p.*").join(
        items.select("span", "print", "item", F.col("around").alias("item_around")), ["span", "print"]
    )
    hits = pairs.mapInPandas(_extend, "row long, item string, start long, end long")
    hits = hits.groupBy("row").agg(
        _covered(F.collect_set(F.struct("start", "end"))).alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items")
    )
    return marked.select("row", "doc_id", "n_words").join(hits, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def _marked(read: DataFrame, reader, kind: str) -> DataFrame:
    schema = f"row struct<row: long, doc_id: {kind}>, n_words long, prints array<{_PRINT}>"
    return read.mapInPandas(reader, schema).select("row.row", "row.doc_id", "n_words", "prints")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, span: int = 10) -> DataFrame:
    """The rows of ``documents`` that share no passage with the benchmark.

    Each row is judged by its own text, whatever its ``doc_id``: rows that repeat an id or have none go only if their own text
    is hit. Rows with a NULL or empty text stay.
    """
    digest = F.sha2("text", 256)  # equal texts are hit alike
    read = find_benchmark_passages(documents.select(digest.alias("doc_id"), "text"), benchmark, span)
    hit = read.where("contaminated").select(F.col("doc_id").alias("digest")).distinct()
    return documents.join(hit, F.sha2(documents["text"], 256) == hit["digest"], "left_anti")
