"""Physical plans: no Python in the hot path, no pair-generating joins, pruning on the dashboard layout."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, data_dir, plan_text, spark_rows
from localpulse.plans import dashboards
from localpulse.plans.refresh import write_warehouse_layout
from localpulse.plans.warehouse import Warehouse

QUERIES = [
    "city_visits_cube_year_category",
    "city_reviews_by_year_category",
    "category_busiest_postal",
    "postal_top_restaurants",
    "compare_stars_by_month",
]


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_python_or_cartesian(spark, name):
    plan = plan_text(getattr(dashboards, name)(spark, data_dir("odd")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in plan


def test_unused_enrichment_is_pruned(spark):
    # Counting a city's businesses needs only the city column: the visit and tip totals joined to the
    # dimension are unused and unique per business, so Catalyst removes those joins and their scans.
    plan = plan_text(dashboards.city_business_count(spark, data_dir("odd")))
    scans = [line.strip() for line in plan.splitlines() if line.strip().startswith("ReadSchema")]
    assert scans == ["ReadSchema: struct<city:string>"]


def test_layout_prunes_year_folders_and_matches(spark, scratch):
    odd = data_dir("odd")
    summary = {r.table_name: r for r in write_warehouse_layout(spark, odd, scratch).collect()}
    assert set(summary) == {"date_detail", "review", "visit", "business", "consumer"}
    stored = Warehouse.load(spark, scratch)
    one_year = dashboards.compare_reviews_by_category(spark, stored, year=2015)
    assert "PartitionFilters: [isnotnull(year" in plan_text(one_year)
    for name in ("compare_reviews_by_category", "compare_visits_by_month", "city_visits_cube_year_month"):
        fn = getattr(dashboards, name)
        kwargs = {"year": 2015} if name.startswith("compare") else {}
        assert_same_rows(spark_rows(fn(spark, stored, **kwargs)), spark_rows(fn(spark, odd, **kwargs)))


def test_write_warehouse_lays_out_any_tables(spark, scratch):
    from localpulse.sources.layout import write_warehouse

    planned = Warehouse.from_sources(spark, data_dir("odd"))
    write_warehouse(planned.tables(), scratch)
    stored = Warehouse.load(spark, scratch)
    assert "year" in stored.review.columns and "year" not in planned.review.columns
    for name in ("business", "visit", "review", "date_detail", "consumer"):
        assert_same_rows(spark_rows(getattr(stored, name).select(*getattr(planned, name).columns)),
                         spark_rows(getattr(planned, name)))
