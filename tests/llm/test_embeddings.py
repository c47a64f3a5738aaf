"""Searches and whitening of embeddings against plain versions in numpy, on small rows made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from localpulse.llm import cover_tree, eigenpairs, exact_search, hard_negatives, vectors, whitening

SCHEMA = "vec_id long, embedding array<double>, label string, x int, norm string, chunk string"


def _rows(seed: int, n: int, width: int = 6):
    """Vectors with ties, copies, zeros, shorter and longer ones, and rows that take no part."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        vector = (rng.integers(-9, 10, width) / 8 * rng.choice([0.5, 1, 3])).tolist()
        rows.append([i, vector, str(rng.integers(4))])
    for i in range(0, n, 5):
        rows[i][1] = rows[i // 2][1]
    rows[3][1], rows[4][1], rows[6][1] = [0.0] * width, [1.5, -2.0], []
    odd = [
        (n, None, "1"), (n + 1, [1.0, None], "1"), (n + 2, [math.nan] * width, "1"), (n + 3, [math.inf, 1.0], "1"),
        (None, [3.0] * width, "1"), (n + 4, [2.0] * width, None), (5, rows[5][1], rows[5][2]),
    ]
    return [(*row, 1, "a", None) for row in [*rows, *odd]]


def _plain(rows, factor):
    kept = {}
    for i, vector, label, *_ in rows:
        if i is not None and vector is not None and all(c is not None and math.isfinite(c) for c in vector):
            kept[i] = (np.floor(factor * np.array([*vector, *[0.0] * (6 - len(vector))])), label)
    return kept


@pytest.fixture()
def small_parts(monkeypatch):
    """Several blocks, chunks, slices and trees for few rows."""
    monkeypatch.setattr(exact_search, "CHUNK", 60)
    monkeypatch.setattr(exact_search, "SLICE", 16)
    monkeypatch.setattr(exact_search, "QUERY_BLOCK", 20)
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", 70)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 30)


def test_best_products_match_all_products(spark, small_parts):
    rows = _rows(1, 300)
    table = spark.createDataFrame(rows, SCHEMA)
    found = exact_search.top_inner_products(table.where("vec_id % 4 = 0 or vec_id is null"), table, k=7)
    known, expected = _plain(rows, 256), []
    for i in [i for i in known if i % 4 == 0]:
        scores = sorted((-int(known[i][0] @ x), j) for j, (x, _) in known.items() if j != i)[:7]
        expected += [(i, rank + 1, j, -score) for rank, (score, j) in enumerate(scores)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame(_rows(2, 20), SCHEMA)
    three = table.where("vec_id in (1, 2, 7)")
    assert exact_search.top_inner_products(three, three).groupBy("query_id").count().collect() == [(1, 2), (2, 2), (7, 2)]
    for rows in (table.where("vec_id < 0"), table.where("embedding is null")):
        assert exact_search.top_inner_products(rows, rows).count() == 0
        assert exact_search.top_inner_products(table, rows).count() == 0
        assert hard_negatives.hard_negatives(rows, rows).count() == 0
        assert whitening.whiten(rows).count() == 0


def test_hard_negatives_match_all_products(spark, small_parts):
    rows = _rows(3, 300)
    table = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives.hard_negatives(table.where("vec_id % 3 = 0"), table)
    known, expected = {i: v for i, v in _plain(rows, 256).items() if v[1] is not None}, []
    for i in [i for i in known if i % 3 == 0]:
        scores = sorted((-int(known[i][0] @ x), j) for j, (x, _) in known.items() if j != i)
        for score, j in [s for s in scores if known[s[1]][1] == known[i][1]][:5]:
            fitting = [s for s in scores if known[s[1]][1] != known[i][1] and 50 * -score <= 100 * -s[0] <= 95 * -score]
            expected += [(i, j, rank + 1, other, -score, -s) for rank, (s, other) in enumerate(fitting[:3])]
    assert len(expected) > 500 and sorted(map(tuple, found.collect())) == sorted(expected)


def test_cover_tree_covers_and_skips():
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((20, 8)) * 100
    points = np.floor(np.repeat(centres, 100, axis=0) + rng.standard_normal((2000, 8)))
    length = float(np.linalg.norm(points, axis=1).max())
    tree = cover_tree.build(points, length)
    assert sorted(tree.order) == list(range(2000)) and tree.first[-1] == 2000
    added = np.sqrt(np.maximum(length**2 - (points**2).sum(axis=1), 0))
    whole = np.hstack([points, added[:, None]])[tree.order]
    below = [{i} for i in range(2000)]
    for i in reversed(range(2000)):
        for child in range(tree.first[i], tree.first[i + 1]):
            below[i] |= below[child]
        assert np.linalg.norm(whole[list(below[i])] - whole[i], axis=1).max() <= tree.reach[i]
    assert len(below[0]) == 2000

    looked = []

    class Counted(np.ndarray):
        def __getitem__(self, rows):
            looked.append(rows.stop - rows.start)
            return np.asarray(self)[rows]

    ordered, ids = points[tree.order], np.arange(2000)
    scores = ordered @ points[0]
    [(best, _)] = cover_tree.descend(tree, ordered.view(Counted), ids, ids >= 0, points[0], [(-math.inf, math.inf)], 5)
    assert best.tolist() == sorted(scores, reverse=True)[:5] and sum(looked) < 1000


@pytest.mark.parametrize("width, wanted", [(1, 4), (10, 4), (120, 8), (400, 12)])
def test_eigenpairs_match_a_dense_solver(width, wanted):
    rng = np.random.default_rng(width)
    turn, _ = np.linalg.qr(rng.standard_normal((width, width)))
    spectrum = np.concatenate([rng.uniform(1, 2, width - width // 4), np.full(width // 4, 2.5)])  # a repeated one on top
    dense = (turn * spectrum) @ turn.T
    values, directions = eigenpairs.largest_eigenpairs(lambda v: dense @ v, width, wanted)
    assert np.allclose(values, np.sort(spectrum)[::-1][:wanted], atol=1e-11)
    assert np.allclose(dense @ directions, directions * values, atol=1e-10)
    assert np.allclose(directions.T @ directions, np.eye(len(values)), atol=1e-12)


def test_whitening_matches_a_dense_solver(spark):
    rows = _rows(5, 200)
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA), components=4).toPandas()
    x = [(i, np.floor(64 * np.array([*v, *[0.0] * (6 - len(v))]))) for i, v, *_ in rows
         if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    fit = np.unique([v for _, v in x], axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(found) == 4 * len(x) and set(found["n"]) == {len(fit)} and found["identity_error"].max() < 1e-10
    assert np.allclose(found["explained"][:4], values[::-1][:4] / values.sum())
    key = lambda pair: (pair[0] is None, pair[0] or 0)
    away = {i: (int(((len(fit) * v - fit.sum(axis=0)) ** 2).sum()), np.abs((v - fit.mean(axis=0)) @ directions[:, ::-1] / np.sqrt(values[::-1])))
            for i, v in sorted(x, key=key)}
    for row in found.itertuples():
        deviation, white = away[None if math.isnan(row.vec_id) else int(row.vec_id)]
        assert row.deviation == deviation and abs(abs(row.whitened) - white[row.component - 1]) < 1e-8


def test_components_without_variance(spark):
    table = spark.createDataFrame([(i, [float(i % 2), 1.0, 2.0]) for i in range(6)], "vec_id long, embedding array<float>")
    found = whitening.whiten(table).orderBy("vec_id", "component").collect()
    assert [(r.component, r.n, r.whitened and abs(round(r.whitened, 9)), round(r.explained, 9)) for r in found[:3]] == [
        (1, 2, 1.0, 1.0), (2, 2, None, 0.0), (3, 2, None, 0.0)
    ]
    same = whitening.whiten(table.where("vec_id % 2 = 0")).collect()
    assert {(r.deviation, r.whitened, r.explained) for r in same} == {(0, None, None)} and len(same) == 9


def test_sums_of_no_rows_are_zero(spark):
    rows = vectors.whole_vectors(spark.createDataFrame([], SCHEMA), 1.0)
    assert vectors.dimensions(rows) == 0 and vectors.summed(rows, lambda x: x.T @ x, 3).tolist() == np.zeros((3, 3)).tolist()
