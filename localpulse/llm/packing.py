"""Best-fit packing: pieces of tokenised documents laid into sequences of a fixed length with little padding.

Best-fit decreasing takes the pieces from the longest to the shortest and puts each into the open sequence that it fills
best. It looks at nothing but lengths, so it runs on the number of pieces of each length: equal pieces that go to equally
full sequences move together, and a segment tree over the remaining capacities finds the tightest ones in logarithmic
time. The plan's size depends on the sequence length, not on the corpus. Spark then numbers the pieces of each length and
looks up their places.
"""

from __future__ import annotations

import base64
import json
import os
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from localpulse.sources.staging import stage

# How byte-level BPE vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_DOCUMENT = 2


def _encoder(path: str) -> Callable[[str], list[int]]:
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, "rb") as ranks:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks)}
    tokenizer_file = f"{os.path.splitext(path)[0]}.json"
    with open(tokenizer_file, encoding="utf-8") as tokenizer:
        special = {token["content"]: token["id"] for token in json.load(tokenizer)["added_tokens"]}
    fast = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens=special)

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:  # its pattern gives up on about a million blanks in a row; the slower tokenizer reads them
            return Tokenizer.from_file(tokenizer_file).encode(text, add_special_tokens=False).ids

    return encode


def token_pieces(documents: DataFrame, vocabulary: str, length: int = 1024) -> DataFrame:
    """``doc_id, piece, start, length, ids``: each document's token ids and an end mark, cut where they exceed ``length``.

    ``vocabulary`` is a file of byte-level BPE ranks that every executor can read; the tokenizer's JSON file of the same name
    lies beside it and lists the special tokens. All pieces but a document's first one are full. ``ids`` holds unsigned 32-bit
    little-endian numbers. A NULL text is an empty one: it has the end mark only. A special token in a text has its one id.
    Rows that repeat an id, and rows without one, are cut like any others. Other columns are ignored.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _encoder(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array(encode(text or "") + [END_OF_DOCUMENT], "<u4")
                ends = range(len(ids) % length or length, len(ids) + 1, length)
                for piece, end in enumerate(ends):
                    start = max(0, end - length)
                    rows.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"]).astype({"doc_id": "object"})

    kind = dict(documents.dtypes)["doc_id"]
    rows = documents.select(F.struct("doc_id").alias("doc_id"), "text")  # a struct keeps large and NULL ids exact
    schema = f"doc_id struct<doc_id: {kind}>, piece int, start long, length long, ids binary"
    return rows.mapInPandas(cut, schema).withColumn("doc_id", F.col("doc_id.doc_id"))


class _Capacities:
    """A segment tree with the number of open sequences of each remaining capacity."""

    def __init__(self, largest: int):
        self.width = 1 << largest.bit_length()
        self.counts = [0] * (2 * self.width)

    def add(self, capacity: int, number: int) -> None:
        node = self.width + capacity
        while node:
            self.counts[node] += number
            node //= 2

    def tightest(self, needed: int) -> int | None:
        """The smallest capacity of an open sequence that is at least ``needed``."""
        node = self.width + needed
        while not self.counts[node]:
            while node & 1:  # a right child: nothing further to the right under this parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.width:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        return node - self.width


def plan_best_fit(pieces_of_length: dict[int, int], length: int) -> np.ndarray:
    """Rows of (piece length, first piece, number of pieces, first sequence, offset), sorted.

    Pieces of a length are numbered from 0; those of a row go to consecutive sequences, all at the same offset.
    """
    open_, tree, plan, used = defaultdict(list), _Capacities(length), [], 0

    def leave(capacity: int, first: int, number: int) -> None:
        if capacity and number:
            open_[capacity].append((first, number))
            tree.add(capacity, number)

    for size in sorted(pieces_of_length, reverse=True):
        placed, total = 0, pieces_of_length[size]
        while placed < total:
            capacity = tree.tightest(size)
            if capacity is not None:
                first, number = open_[capacity].pop()
                tree.add(capacity, -number)
                taken = min(number, total - placed)
                plan.append((size, placed, taken, first, length - capacity))
                leave(capacity - size, first, taken)
                leave(capacity, first + taken, number - taken)
                placed += taken
                continue
            fitting = min(length // size, total - placed)  # pieces for each new sequence
            opened = (total - placed) // fitting
            for slot in range(fitting):
                plan.append((size, placed, opened, used, slot * size))
                placed += opened
            leave(length - fitting * size, used, opened)
            used += opened
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def _numberer(length: int):
    """Numbers the pieces of each size within the task."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(length + 1, np.int64)
        for batch in batches:
            sizes = batch.column(2).to_numpy()
            order = np.argsort(sizes, kind="stable")
            ordered, within = sizes[order], np.empty(len(sizes), np.int64)
            within[order] = np.arange(len(sizes)) - np.searchsorted(ordered, ordered) + seen[ordered]
            seen += np.bincount(sizes, minlength=length + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(within)], names=["piece", "task", "size", "within"])

    return number


def pack(pieces: DataFrame, length: int = 1024) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: as few sequences of ``length`` as best-fit decreasing needs.

    Sequences have no gaps. Rows whose ``length`` is NULL, below 1 or above the sequence length get no place (NULL). Columns
    that have the names of the new ones already are replaced. Repeated rows get places of their own.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    size = F.when(F.col("length").between(1, length), F.col("length").cast("int")).otherwise(F.lit(0))
    rows = pieces.select(F.struct(*kept).alias("piece"), F.spark_partition_id().alias("task"), size.alias("size"))
    schema = StructType([*rows.schema.fields, StructField("within", LongType())])
    numbered = stage(rows.mapInArrow(_numberer(length), schema), "pieces")
    counts = numbered.where("size > 0").groupBy("task", "size").agg(F.count(F.lit(1)).alias("n"))
    # One row for each length at most.
    plan = plan_best_fit({size: n for size, n in counts.groupBy("size").agg(F.sum("n")).collect()}, length)
    keys = plan[:, 0] << 44 | plan[:, 1]

    def look_up(sizes: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        numbers = numbers.to_numpy(np.int64)
        row = plan[np.searchsorted(keys, sizes.to_numpy(np.int64) << 44 | numbers, side="right") - 1]
        return pd.DataFrame({"sequence_id": row[:, 3] + numbers - row[:, 1], "offset": row[:, 4]})

    before = Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("task", "size", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.pandas_udf(look_up, "sequence_id long, offset long")
    placed = numbered.join(starts, ["task", "size"]).withColumn("place", place("size", F.col("start") + F.col("within")))
    nowhere = numbered.where("size = 0").select("piece.*", F.lit(None).cast("long").alias("sequence_id"), F.lit(None).cast("long").alias("offset"))
    return placed.select("piece.*", "place.sequence_id", "place.offset").unionByName(nowhere)
