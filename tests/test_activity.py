"""Words of reviews and monthly activity on small rows made up for the tests."""

from __future__ import annotations

import pytest

from localpulse.plans import activity


def test_words_count_once_for_each_review(spark):
    rows = [("food", 1.0, "Cold, COLD soup"), ("food", 2.0, "12 !"), ("food", 5.0, "soup été"), ("food", 3.0, "unseen"), (None, 4.0, "l'eau")]
    got = {(r.main_category, r.word): r for r in activity.word_leanings(spark.createDataFrame(rows, "main_category string, stars double, text string")).collect()}
    assert set(got) == {("food", "cold"), ("food", "soup"), ("food", "été"), (None, "l"), (None, "eau")}
    cold, soup, eau = got["food", "cold"], got["food", "soup"], got[None, "eau"]
    assert (cold.n_low, cold.n_high, cold.low_share, cold.high_share, cold.leaning) == (1, 0, 0.5, 0, 1)
    assert (soup.low_share, soup.high_share) == (0.5, 1) and soup.leaning == pytest.approx(1 / 3)
    assert (eau.n_high, eau.low_share, eau.high_share, eau.leaning) == (1, None, 1, None)


def test_events_without_a_day_keep_a_month_of_their_own(spark):
    visits = spark.createDataFrame([("a", 20200131, 2), ("a", 20200101, 1), ("a", -1, 4)], "business_id string, date_id long, nb_visits long")
    reviews = spark.createDataFrame(
        [("r", "a", 20200115, 4.0), ("r", "a", 20200115, 4.0), ("s", "b", 20200201, None)],
        "review_id string, business_id string, date_id long, stars double",
    )
    tips = spark.createDataFrame([("a", None), (None, 20200101), ("b", 20200229)], "business_id string, date_id long")
    got = sorted(tuple(r) for r in activity.monthly_activity(visits, reviews, tips).collect())
    assert got == [("a", -1, 4, 0, 0, 0, None, 1), ("a", 202001, 3, 2, 1, 2, 8.0, 0), ("b", 202002, 0, 1, 1, 0, None, 1)]
