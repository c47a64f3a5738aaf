"""Adjusted ratings against the same equations solved at once, on rows made up for the tests and on the data sets."""

from __future__ import annotations

import random

import numpy as np
import pytest

from helpers import data_dir
from localpulse.plans import ratings, warehouse

RATING = "business_id string, user_id string, stars double"


def _solved(rows, weight=5.0) -> dict:
    """business -> (number of ratings, plain mean, adjusted stars)."""
    businesses, users = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    b, u = {k: i for i, k in enumerate(businesses)}, {k: len(businesses) + i for i, k in enumerate(users)}
    mean = sum(r[2] for r in rows) / len(rows)
    matrix, right = np.eye(len(b) + len(u)) * weight, np.zeros(len(b) + len(u))
    for business, user, stars in rows:
        i, j = b[business], u[user]
        matrix[i, i] += 1
        matrix[j, j] += 1
        matrix[i, j] += 1
        matrix[j, i] += 1
        right[[i, j]] += stars - mean
    effects = np.linalg.solve(matrix, right)
    own = {k: [r[2] for r in rows if r[0] == k] for k in businesses}
    return {k: (len(own[k]), sum(own[k]) / len(own[k]), mean + effects[b[k]]) for k in businesses}


def _check(df, rows):
    expected, got = _solved(rows), df.collect()
    assert sorted(r.business_id for r in got) == sorted(expected)
    for r in got:
        n, mean, adjusted = expected[r.business_id]
        assert r.n_ratings == n and r.mean_stars == pytest.approx(mean)
        assert r.adjusted_stars == pytest.approx(adjusted, abs=ratings.TOLERANCE)


def test_strict_users_and_a_busy_business(spark):
    """One business has a third of all ratings, some users rate it often, and each user has a bias."""
    rng = random.Random(5)
    bias = {f"u{i}": rng.choice([-2, -1, 0, 1]) for i in range(40)}
    rows = []
    for _ in range(1500):
        business, user = rng.choice(["busy", f"b{rng.randrange(30)}", f"b{rng.randrange(30)}"]), rng.choice(list(bias))
        rows.append((business, user, float(min(5, max(1, 3 + len(business) % 3 + bias[user])))))
    rows.append(("alone", "stranger", 5.0))
    _check(ratings.adjust_ratings(spark.createDataFrame(rows, RATING)), rows)


def test_equal_ratings_need_no_adjustment(spark):
    rows = [("a", "u", 4.0), ("a", "v", 4.0), ("b", "u", 4.0)]
    got = ratings.adjust_ratings(spark.createDataFrame(rows, RATING)).collect()
    assert len(got) == 2 and all(r.adjusted_stars == r.mean_stars == 4 for r in got)
    assert ratings.adjust_ratings(spark.createDataFrame([], RATING)).count() == 0


def test_weight_must_be_positive(spark):
    with pytest.raises(ValueError):
        ratings.adjust_ratings(spark.createDataFrame([], RATING), weight=0)


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_reviews_of_a_data_set(spark, dataset):
    facts = {tuple(r) for r in warehouse.build_review_fact(spark, data_dir(dataset)).collect()}
    rows = [(business, user, stars) for _, user, business, stars, _ in facts if stars is not None and 1 <= stars <= 5]
    _check(ratings.adjusted_business_ratings(spark, data_dir(dataset)), rows)
