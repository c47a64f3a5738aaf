"""Exact top-k search by inner product, from the longest vectors to the shortest.

No inner product exceeds the product of both lengths, so once a query has k results, chunks of candidates that are too
short for it are never read. Within a chunk, vectors are rotated to the candidates' singular directions, where the first few
components hold most of each length. The partial sum over these, plus the product of what is left of both lengths
(Cauchy-Schwarz), bounds the whole inner product. Only pairs whose bound reaches the query's k-th best score so far are
computed in full, from the unrotated whole numbers.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from localpulse.llm.vectors import dimensions, matrix, search_pairs, summed, unique_vectors
from localpulse.sources.staging import stage

QUERY_BLOCK = 4096
CHUNK = 16_384  # candidates, about
SLICE = 1024  # candidates between two looks at the best scores
HEAD_SHARE = 0.8  # of the squared lengths, held by the components of the partial sums
DENSE = 0.05  # share of open pairs from which one matrix product is cheaper than single ones
_RESULT = "query_id long, vec_id long, score long"


class _Best:
    """The k best results of each query, of those with equal scores the ones with the smallest ids."""

    def __init__(self, floors: np.ndarray, k: int):
        self.floors, self.k = floors, k
        self.rows = np.empty((3, 0), np.int64)  # query number, candidate id, score

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        rows = np.hstack([self.rows, np.array([queries, ids, scores], np.int64)])
        rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        starts = np.searchsorted(rows[0], rows[0])
        rank = np.arange(rows.shape[1]) - starts
        last = rank == self.k - 1
        self.floors[rows[0, last]] = np.maximum(self.floors[rows[0, last]], rows[2, last])
        self.rows = rows[:, rank < self.k]


def best_products(
    queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int,
    rotation: np.ndarray, head: int,
) -> np.ndarray:
    """Rows of query number, candidate id and score: each query's ``k`` best candidates that reach its floor.

    Candidates with the query's own id are left out. ``rotation`` has the directions as columns; partial sums take the first
    ``head`` of them.
    """
    norms, query_norms = (np.sqrt((m.astype(np.float64) ** 2).sum(axis=1)) for m in (candidates, queries))
    order = np.lexsort((ids, -norms))
    candidates, ids, norms = candidates[order], ids[order], norms[order]
    queries, turned = queries.astype(np.float64), queries @ rotation
    rest = np.sqrt((turned[:, head:] ** 2).sum(axis=1))
    best = _Best(floors.astype(np.float64), k)
    for start in range(0, len(candidates), SLICE):
        slack = 1e-9 * query_norms * norms[start] + 1e-6
        able = np.flatnonzero(query_norms * norms[start] >= best.floors - slack)
        if not len(able):
            break  # all later candidates are shorter
        by_id = start + np.argsort(ids[start : start + SLICE])
        part, part_ids, part_turned = candidates[by_id].astype(np.float64), ids[by_id], candidates[by_id] @ rotation
        bounds = turned[able, :head] @ part_turned[:, :head].T
        bounds += np.outer(rest[able], np.sqrt((part_turned[:, head:] ** 2).sum(axis=1)))
        open_ = bounds >= (best.floors - slack)[able, None]
        if open_.mean() > DENSE:
            scores = queries[able] @ part.T
            own = np.minimum(np.searchsorted(part_ids, query_ids[able]), len(part_ids) - 1)
            open_[part_ids[own] == query_ids[able], own[part_ids[own] == query_ids[able]]] = False
            lowest = np.where(open_, scores, -np.inf)
            if len(part_ids) > k:
                lowest = np.partition(lowest, -k, axis=1)[:, -k:]
            least = np.maximum(lowest.min(axis=1), best.floors[able])[:, None]
            ties = open_ & (scores == least)  # columns are in the order of ids, so the first k ties are enough
            row, column = np.nonzero(open_ & (scores > least) | ties & (np.cumsum(ties, axis=1) <= k))
            found = scores[row, column]
        else:
            row, column = np.nonzero(open_)
            found = np.einsum("ij,ij->i", queries[able[row]], part[column])
            wanted = (found >= best.floors[able[row]]) & (part_ids[column] != query_ids[able[row]])
            row, column, found = row[wanted], column[wanted], found[wanted]
        best.offer(able[row], part_ids[column], found)
    return best.rows


def _searcher(width: int, k: int, rotation: np.ndarray, head: int):
    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        query_ids = queries["id"].to_numpy()
        number, ids, scores = best_products(
            matrix(queries["x"], width), query_ids, queries["floor"].to_numpy(),
            matrix(candidates["x"], width), candidates["id"].to_numpy(), k, rotation, head,
        )
        return pa.table({"query_id": query_ids[number], "vec_id": ids, "score": scores})

    return search


def _directions(candidates: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """The candidates' singular directions as columns, and how many of them hold most of the squared lengths."""
    products = summed(candidates, lambda x: x.T.astype(np.float64) @ x, width)
    squares, directions = np.linalg.eigh(products)
    held = np.cumsum(squares[::-1])
    return directions[:, ::-1], int(np.searchsorted(held, HEAD_SHARE * held[-1]) + 1) if width else 0


def _best_of(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int = 5, factor: float = 256.0, id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """``query_id, rank, vec_id, score``: for every query, the ``k`` vectors with the highest inner products, ranked from 1.

    Ids are whole numbers. Components are multiplied by ``factor`` and rounded down first, so scores are exact; they must fit
    a long. Equal scores are ranked by the smaller id. A query is no result of itself. If there are fewer than ``k`` others,
    all are returned. Rows without an id, without a vector or with a missing or non-finite component take no part. Rows that
    repeat an id count once, with the smallest of their vectors. Other columns are ignored.
    """
    n_chunks = max(1, math.ceil(vectors.count() / CHUNK))
    ranked = unique_vectors(vectors, factor, id_column, vector_column).repartitionByRange(n_chunks, F.desc("norm"), "id")
    candidates = stage(ranked.withColumn("chunk", F.spark_partition_id()), "candidates")
    n_blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    asked = unique_vectors(queries, factor, id_column, vector_column).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)))
    asked = stage(asked, "queries")
    width = max(dimensions(candidates), dimensions(asked))
    search = _searcher(width, k, *_directions(candidates, width))

    # The longest candidates give every query its first floor.
    longest = candidates.agg(F.min("chunk")).first()[0] or 0
    first = stage(asked.select("block").distinct().withColumn("chunk", F.lit(longest)), "pairs")
    head = stage(search_pairs(asked.withColumn("floor", F.lit(-math.inf)), candidates, first, search, _RESULT), "first")
    floors = head.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least")).where(F.col("n") >= k)
    floors = floors.select(F.col("query_id").alias("id"), F.col("least").cast("double").alias("least"))
    asked = stage(asked.join(floors, "id", "left").withColumn("floor", F.coalesce("least", F.lit(-math.inf))), "floors")

    # A block goes on to the chunks whose longest vector can reach the floor of one of its queries.
    needed = F.when(F.col("norm") > 0, F.col("floor") / F.col("norm")).otherwise(F.lit(0.0))
    chunks = candidates.where(F.col("chunk") != longest).groupBy("chunk").agg(F.max("norm").alias("longest"))
    every = F.explode(F.sequence(F.lit(0), F.lit(candidates.agg(F.max("chunk")).first()[0] or 0)))
    pairs = asked.groupBy("block").agg(F.min(needed).alias("needed")).select("block", "needed", every.alias("chunk"))
    pairs = pairs.join(chunks, "chunk").where(F.col("longest") * (1 + 1e-9) >= F.col("needed"))
    further = search_pairs(asked, candidates, pairs, search, _RESULT)
    return _best_of(head.unionByName(further), k).select("query_id", "rank", "vec_id", "score")
