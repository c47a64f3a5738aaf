"""Hand-worked dashboard cases on a small made-up warehouse: ties, NULL ordering, cubes, labels, years."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from localpulse.plans import dashboards
from localpulse.plans.warehouse import Warehouse
from localpulse.schemas import BUSINESS_DIMENSION_COLUMNS, DATE_DETAIL, REVIEW_FACT, VISIT_FACT

BUSINESS_SCHEMA = (
    "business_id string, name string, main_category string, address string, postal_code string, city string, "
    "state string, latitude double, longitude double, avg_stars double, review_count bigint, is_open bigint, "
    "nb_visits bigint, nb_tips bigint, is_open_monday int, is_open_tuesday int, is_open_wednesday int, "
    "is_open_thursday int, is_open_friday int, is_open_saturday int, is_open_sunday int"
)


def _row(bid, category, postal, stars, reviews, visits, city="cleveland", sunday=0):
    return (bid, f"name {bid}", category, None, postal, city, "OH", 41.0, -81.0, stars, reviews, 1, visits, 0,
            1, 1, 1, 1, 1, 1, sunday)


@pytest.fixture(scope="module")
def small(spark):
    # Made-up dimension and fact rows for the test.
    restaurants = [_row(f"r{i:02d}", "restaurant", "44101", 4.0, 10, 5) for i in range(11)]
    others = [
        _row("n01", "restaurant", "44101", None, 1, 0),
        _row("s01", "shopping", "44102", 3.0, None, 50),
        _row("s02", "shopping", "44103", 5.0, 7, 50),
        _row("x01", None, "44102", 2.0, 3, 1, sunday=1),
        _row("o01", "restaurant", "44101", 5.0, 99, 500, city="elsewhere"),
    ]
    business = spark.createDataFrame(restaurants + others, BUSINESS_SCHEMA)
    visit = spark.createDataFrame(
        [("x01", 20200105, "x01:20200105", 3), ("x01", -1, "x01:-1", 2), ("s01", 20210301, "s01:20210301", 4),
         ("zz", 20200105, "zz:20200105", 9)],
        VISIT_FACT,
    )
    review = spark.createDataFrame(
        [("a", "u", "x01", 4.0, 20200105), ("a", "u", "x01", 4.0, 20200105), ("b", "u", "s01", None, 20210301)],
        REVIEW_FACT,
    )
    dates = spark.createDataFrame([], DATE_DETAIL)
    return Warehouse(business=business, review=review, visit=visit, date_detail=dates, consumer=dates)


def test_top_restaurants_null_first_then_ties_by_id(spark, small):
    rows = dashboards.city_top_restaurants(spark, small).collect()
    names = [r.name for r in rows]
    assert len(rows) == 10
    assert names[0] == "name n01"
    assert names[1:] == [f"name r{i:02d}" for i in range(9)]


def test_busiest_postal_keeps_ties(spark, small):
    rows = dashboards.category_busiest_postal(spark, small, category="shopping").collect()
    assert sorted(r.postal_code for r in rows) == ["44102", "44103"]


def test_most_visited_is_scoped_to_city(spark, small):
    rows = dashboards.city_most_visited(spark, small).collect()
    assert "name o01" not in {r.name for r in rows}
    assert [r.nb_visits for r in rows[:2]] == [50, 50]


def test_null_category_cube_keeps_cells_apart(spark, small):
    rows = dashboards.city_visits_cube_year_category(spark, small).collect()
    cells = {(r.year, r.main_category, r.grouping_id): r.visits for r in rows}
    assert cells[(2020, None, 0)] == 3
    assert cells[(None, None, 0)] == 2
    assert cells[(2020, None, 1)] == 3
    assert cells[(None, None, 3)] == 9
    assert all(r.main_category != "non communiqué" for r in rows)


def test_grouped_output_labels_missing_category(spark, small):
    rows = dashboards.city_businesses_by_category(spark, small).collect()
    assert {r.main_category: r.n_businesses for r in rows}["non communiqué"] == 1


def test_distinct_and_repeated_reviews(spark, small):
    distinct = dashboards.city_reviews_by_year(spark, small).collect()
    cube = dashboards.city_reviews_cube_year_category(spark, small).where(F.col("grouping_id") == 3).first()
    assert {r.year: r.n_distinct_reviews for r in distinct} == {2020: 1, 2021: 1}
    assert cube.n_reviews == 3


def test_optional_year(spark, small):
    pair = ("44102", "44103")
    all_years = dashboards.compare_visits_by_month(spark, small, pair=pair).collect()
    one_year = dashboards.compare_visits_by_month(spark, small, pair=pair, year=2021).collect()
    assert {(r.month, r.postal_code): r.visits for r in all_years} == {(1, "44102"): 3, (None, "44102"): 2,
                                                                       (3, "44102"): 4}
    assert {(r.month, r.postal_code): r.visits for r in one_year} == {(3, "44102"): 4}


def test_sunday_filter_and_postal_rank_any_city(spark, small):
    sunday = dashboards.city_sunday_open_by_category(spark, small).collect()
    assert [(r.main_category, r.n_businesses) for r in sunday] == [("non communiqué", 1)]
    busiest = dashboards.postal_busiest_category(spark, small, postal_code="44101").collect()
    assert [r.main_category for r in busiest] == ["restaurant"]


def test_full_rows_keep_every_column(spark, small):
    df = dashboards.postal_businesses(spark, small, postal_code="44103")
    assert tuple(df.columns) == BUSINESS_DIMENSION_COLUMNS
    assert df.count() == 1
