"""Reviewers of any period against exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from localpulse.plans import reviewers, warehouse

REVIEW = "date_id bigint, city string, main_category string, user_id string"


def _counts(df) -> dict:
    return {(r.city, r.main_category): r.n_reviewers for r in df.collect()}


def test_new_days_join_the_stored_ones(spark, scratch):
    """Someone who reviews on several days counts once, and reviews that are added again change nothing."""
    first = [(20200101, "x", "food", f"u{i}") for i in range(3000)] + [(20200101, None, None, "u1")]
    second = [(20200102, "x", "food", f"u{i}") for i in range(1500, 4500)] + [(20210101, "x", "food", "later")]
    summaries = reviewers.ReviewerSummaries(spark, scratch)
    assert summaries.count(20200101, 20201231).count() == 0
    summaries.add_new_days(spark.createDataFrame(first, REVIEW))
    stored = {r.file for r in summaries.read().select(F.input_file_name().alias("file")).distinct().collect()}
    summaries.add_new_days(spark.createDataFrame(first + second, REVIEW))
    assert summaries.read().count() == 4  # no day was summarised twice
    assert stored < {r.file for r in summaries.read().select(F.input_file_name().alias("file")).distinct().collect()}
    for _ in range(2):
        assert _counts(summaries.count(20200101, 20201231)) == {("x", "food"): pytest.approx(4500, rel=0.05), (None, None): 1}
        assert _counts(summaries.count(20200102, 20200102)) == {("x", "food"): pytest.approx(3000, rel=0.05)}
        summaries.add(spark.createDataFrame(second, REVIEW))


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("period", [(20180701, 20200630), (20040101, 20251231)])
def test_counts_of_a_data_set(spark, scratch, dataset, period):
    source = data_dir(dataset)
    listing = warehouse.build_business_dimension(spark, source).select("business_id", "city", "main_category")
    exact = (
        warehouse.build_review_fact(spark, source).where(F.col("date_id").between(*period)).join(listing, "business_id")
        .groupBy("city", "main_category").agg(F.count_distinct("user_id").alias("n_reviewers"))
    )
    got = _counts(reviewers.unique_reviewers_any_period(spark, source, *period, work=scratch))
    assert got and got == {key: pytest.approx(n, rel=0.05) for key, n in _counts(exact).items()}
