"""Hard negatives for contrastive training: vectors of other labels that are nearly as close to an anchor as its positives.

Candidates are ordered by label and cut into chunks, each with a cover tree of its own, so a label may hold any share of the
rows and there may be any number of labels. Anchors meet the trees twice: first those with their own label, for the
positives, then those with other labels, for the best scores within each positive's window.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from localpulse.llm.cover_tree import CoverTree, build, descend
from localpulse.llm.vectors import dimensions, matrix, search_pairs, unique_vectors
from localpulse.sources.staging import stage

TREE_ROWS = 4096  # about
ANCHOR_BLOCK = 2048
_TREE = "chunk int, ids binary, labels binary, x binary, first_child binary, reach binary"
_FOUND = "anchor_id long, positive int, found_id long, score long"


def _builder(width: int, length: float):
    def make(rows: pa.Table) -> pa.Table:
        vectors = matrix(rows["x"], width)
        tree = build(vectors, length)
        parts = {
            "ids": rows["id"].to_numpy()[tree.order],
            "labels": rows["label"].to_numpy()[tree.order],
            "x": vectors[tree.order],
            "first_child": tree.first,
            "reach": tree.reach,
        }
        chunk = pa.array([rows["chunk"][0].as_py()], pa.int32())
        return pa.table({"chunk": chunk} | {name: pa.array([part.tobytes()], pa.binary()) for name, part in parts.items()})

    return make


def _searcher(width: int, length: float, k: int, share: tuple[int, int] | None):
    """Looks for an anchor's own label, or, given the window's ends as percentages of a positive's score, for all others."""

    def search(anchors: pa.Table, trees: pa.Table) -> pa.Table:
        found = []
        for stored in trees.to_pylist():
            ids, labels, first = (np.frombuffer(stored[c], np.int64) for c in ("ids", "labels", "first_child"))
            vectors = np.frombuffer(stored["x"], "<i4").reshape(-1, width).astype(np.float64)
            tree = CoverTree(np.arange(len(ids)), first, np.frombuffer(stored["reach"]), length)
            queries = matrix(anchors["x"], width).astype(np.float64)
            scores = anchors["scores"].to_pylist() if share else [None] * len(queries)
            for query, anchor, label, positives in zip(queries, anchors["id"].to_pylist(), anchors["label"].to_pylist(), scores):
                if share:
                    valid = labels != label
                    windows = [(-(-share[0] * p // 100), share[1] * p // 100) for p in positives]
                else:
                    valid, windows = (labels == label) & (ids != anchor), [(-math.inf, math.inf)]
                for number, (best, best_ids) in enumerate(descend(tree, vectors, ids, valid, query, windows, k)):
                    found.extend((anchor, number, i, int(s)) for s, i in zip(best, best_ids.tolist()))
        columns = list(zip(*found)) or [()] * 4
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
        names = ("anchor_id", "positive", "found_id", "score")
        return pa.table({name: pa.array(column, kind) for name, column, kind in zip(names, columns, kinds)})

    return search


def _best(found: DataFrame, k: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 3, share: tuple[int, int] = (50, 95),
    factor: float = 256.0, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for each anchor and positive.

    A score is the inner product of two vectors whose components were multiplied by ``factor`` and rounded down; it must stay
    below 2^53. Higher scores come first, and of equal ones the smaller id. The anchor's positives are its first ``positives``
    other rows of the same label. Its negatives for one of them are the first ``negatives`` rows of other labels whose score is
    from ``share[0]`` to ``share[1]`` percent of the positive's. If there are fewer, all are returned; a positive without
    any has no row. Ids are whole numbers. Rows without an id, a label or a vector, or with a missing or non-finite component,
    take no part. Rows that repeat an id count once, with the smallest of their vectors. Other columns are ignored.
    """

    def read(rows: DataFrame) -> DataFrame:
        labelled = rows.where(F.col(label_column).isNotNull())
        return unique_vectors(labelled, factor, id_column, vector_column, F.xxhash64(label_column))

    n_chunks = max(1, math.ceil(vectors.count() / TREE_ROWS))
    # Within a label, rows are dealt out by a hash of their id.
    ordered = read(vectors).withColumn("place", F.xxhash64("id")).repartitionByRange(n_chunks, "label", "place")
    candidates = stage(ordered.drop("place").withColumn("chunk", F.spark_partition_id()), "labelled")
    n_blocks = max(1, math.ceil(anchors.count() / ANCHOR_BLOCK))
    asked = read(anchors).withColumn("place", F.xxhash64("id")).repartitionByRange(n_blocks, "label", "place")
    asked = stage(asked.drop("place").withColumn("block", F.spark_partition_id()), "anchors")
    width = max(dimensions(candidates), dimensions(asked))
    length = max(candidates.agg(F.max("norm")).first()[0] or 0.0, 1.0)
    trees = stage(candidates.groupBy("chunk").applyInArrow(_builder(width, length), _TREE), "trees")

    chunks = candidates.groupBy("chunk").agg(F.min("label").alias("from"), F.max("label").alias("to"))
    blocks = asked.groupBy("block").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    last = candidates.agg(F.max("chunk")).first()[0] or 0
    met = blocks.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(last)))).join(chunks, "chunk")
    met = stage(met, "meetings")

    own = met.where((F.col("from") <= F.col("high")) & (F.col("low") <= F.col("to")))
    found = search_pairs(asked, trees, own, _searcher(width, length, positives, None), _FOUND)
    best = stage(_best(found, positives, "anchor_id"), "positives").select(
        "anchor_id", (F.col("rank") - 1).alias("positive"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    scores = best.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(F.struct("positive", "positive_score"))).alias("p"))
    scored = stage(asked.join(scores, "id").withColumn("scores", F.col("p.positive_score")).drop("p"), "scored")

    # A chunk with a single label has no negatives for a block with that label only.
    same = (F.col("from") == F.col("to")) & (F.col("low") == F.col("high")) & (F.col("from") == F.col("low"))
    found = search_pairs(scored, trees, met.where(~same), _searcher(width, length, negatives, share), _FOUND)
    return _best(found, negatives, "anchor_id", "positive").join(best, ["anchor_id", "positive"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
