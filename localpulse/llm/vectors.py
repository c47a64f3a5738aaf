"""Embedding vectors as rows of whole numbers: read with Arrow, summed over all tasks, and searched block by block.

Vectors travel as binary columns of 32-bit whole numbers. A shorter vector counts as one that ends in zeros.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LIMIT = 2**31 - 1


def whole_vectors(rows: DataFrame, factor: float, vector_column: str = "embedding", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns, ``x`` and ``norm`` of every row whose vector and all its components are present and finite.

    Each component becomes the largest whole number up to ``factor`` times it, at most 2^31 - 1 either way. ``norm`` is
    the length of ``x``. An empty vector is one of zeros.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(len(keep))
            batch, lists = batch.filter(lists.is_valid()), lists.filter(lists.is_valid())
            values = lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # missing components become NaN
            ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))).astype(np.int64)
            faults = np.append(0, np.cumsum(~np.isfinite(values)))
            good = faults[ends[1:]] == faults[ends[:-1]]
            values = values[np.repeat(good, np.diff(ends))]
            whole = np.clip(np.floor(factor * values), -_LIMIT, _LIMIT)
            offsets = np.append(0, np.cumsum(np.diff(ends)[good]))
            squares = np.append(0.0, np.cumsum(whole * whole))
            norms = np.sqrt(squares[offsets[1:]] - squares[offsets[:-1]])
            buffers = [None, pa.py_buffer((4 * offsets).astype(np.int32)), pa.py_buffer(whole.astype("<i4"))]
            kept = batch.filter(pa.array(good))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns[: len(keep)], pa.Array.from_buffers(pa.binary(), int(good.sum()), buffers), pa.array(norms)],
                names=[*keep, "x", "norm"],
            )

    kinds = dict(rows.dtypes)
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in keep), "x binary", "norm double"])
    return rows.select(*keep, vector_column).mapInArrow(convert, schema)


def unique_vectors(
    rows: DataFrame, factor: float, id_column: str, vector_column: str = "embedding", label: Column | None = None
) -> DataFrame:
    """``id, x, norm`` of ``whole_vectors``, and ``label`` if there is one: of rows that repeat an id, the smallest ``x``.

    Rows without an id are left out.
    """
    named = rows.where(F.col(id_column).isNotNull())
    named = named.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), *([] if label is None else [label.alias("label")])
    )
    keep = tuple(c for c in named.columns if c != "vector")
    whole = whole_vectors(named, factor, "vector", keep)
    values = F.struct("x", "norm", *keep[1:])
    return whole.groupBy("id").agg(F.min(values).alias("v")).select("id", "v.*")


def dimensions(rows: DataFrame) -> int:
    """The length of the longest ``x``; 0 without rows."""
    return (rows.agg(F.max(F.octet_length("x"))).first()[0] or 0) // 4


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors of an ``x`` column as rows of whole numbers."""
    cells = column.to_pylist()
    if any(len(cell) != 4 * width for cell in cells):
        cells = [cell.ljust(4 * width, b"\0") for cell in cells]
    return np.frombuffer(b"".join(cells), "<i4").reshape(len(cells), width)


def summed(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], width: int, kind: str = "double") -> np.ndarray:
    """The sum of ``measure`` over all vectors: it turns a matrix of some of them into an array of one shape.

    Each task adds up its own part, so what is shuffled and returned depends on that shape alone.
    """
    shape = measure(np.zeros((0, width), np.int32)).shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(matrix(batch.column(0), width)) for batch in batches if batch.num_rows)
        cells = np.ravel(total) if np.ndim(total) or shape == () else np.empty(0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(cells), dtype=np.int32)), pa.array(cells, pa.int64() if kind == "long" else pa.float64())],
            names=["cell", "part"],
        )

    parts = rows.select("x").mapInArrow(add, f"cell int, part {kind}").groupBy("cell").agg(F.sum("part").alias("total"))
    total = np.zeros(int(np.prod(shape)), np.int64 if kind == "long" else np.float64)
    for cell, value in parts.collect():
        total[cell] = value
    return total.reshape(shape)


def search_pairs(
    queries: DataFrame, candidates: DataFrame, pairs: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """``search`` for every pair of a block of queries and a chunk of candidates in ``pairs``, each in a group of its own."""
    left, right = queries.join(pairs.select("block", "chunk"), "block"), candidates.join(pairs.select("block", "chunk"), "chunk")
    left, right = left.toDF(*left.columns), right.toDF(*right.columns)  # columns of their own, though both come from the pairs
    return left.groupBy("block", "chunk").cogroup(right.groupBy("block", "chunk")).applyInArrow(search, schema)
