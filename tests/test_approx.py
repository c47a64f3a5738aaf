"""The approximate distinct count stays within its stated error of the exact count, over the same groups."""

from __future__ import annotations

from helpers import data_dir
from localpulse.plans import dashboards


def test_approx_within_bounds(spark):
    for dataset in ("odd", "sf0.01"):
        source = data_dir(dataset)
        exact = {
            (r.year, r.main_category): r.n_distinct_reviews
            for r in dashboards.city_reviews_by_year_category(spark, source).collect()
        }
        approx = {
            (r.year, r.main_category): r.approx_distinct_reviews
            for r in dashboards.approx_distinct_reviews_by_year_category(spark, source).collect()
        }
        assert set(approx) == set(exact)
        for key, count in exact.items():
            estimate = approx[key]
            assert abs(estimate - count) <= 1 if count < 20 else abs(estimate - count) <= 0.05 * count
