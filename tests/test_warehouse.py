"""Warehouse build: hand-worked edge cases on small made-up rows, and invariants on the test data."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from localpulse.plans import dashboards
from localpulse.plans.warehouse import (
    Warehouse,
    business_dimension,
    business_visit_totals,
    checkin_visit_totals,
    consumer_dimension,
    date_dimension,
    review_fact,
    visit_fact,
)
from localpulse.schemas import BUSINESS_SOURCE, CHECKIN_SOURCE, REVIEW_SOURCE, USER_SOURCE
from localpulse.sources import raw

D = datetime.date


def _business(spark, rows):
    # Made-up listings for the test.
    full = [
        (bid, name, None, city, None, postal, 41.0, -81.0, stars, 10, 1, categories, hours)
        for bid, name, city, postal, stars, categories, hours in rows
    ]
    return spark.createDataFrame(full, BUSINESS_SOURCE)


def test_visit_fact_counts_same_day_items(spark):
    # Made-up check-in lines, one deliberately malformed.
    checkins = spark.createDataFrame(
        [
            ("b1", "2020-01-01 10:00:00, 2020-01-01 10:00:00, 2020-01-02 09:00:00"),
            ("b1", "2020-01-02 11:00:00"),
            ("b2", None),
            ("b3", "junk"),
            ("b3", ""),
            (None, "2020-03-03 10:00:00"),
        ],
        CHECKIN_SOURCE,
    )
    rows = {(r.business_id, r.date_id): (r.nb_visits, r.visit_id) for r in visit_fact(checkins).collect()}
    assert rows == {
        ("b1", 20200101): (2, "b1:20200101"),
        ("b1", 20200102): (2, "b1:20200102"),
        ("b3", -1): (2, "b3:-1"),
    }


def test_date_dimension_sources_and_malformed_row(spark):
    # Made-up check-ins and reviews, one item deliberately malformed.
    checkins = spark.createDataFrame(
        [("b1", "2020-01-01 10:00:00"), (None, "2021-01-03 08:00:00"), ("b2", "junk")], CHECKIN_SOURCE
    )
    reviews = spark.createDataFrame(
        [
            ("r1", None, "b1", 4.0, D(2019, 5, 6)),
            ("r2", "u1", None, 3.0, D(2018, 1, 1)),
            ("r3", "u1", "b1", 3.0, None),
        ],
        REVIEW_SOURCE,
    )
    rows = {r.date_id: r for r in date_dimension(checkins, reviews).collect()}
    assert set(rows) == {20200101, 20210103, 20190506, -1}
    assert (rows[20210103].year, rows[20210103].week_number, rows[20210103].day_of_week) == (2021, 53, 1)
    assert rows[-1].date is None and rows[-1].year is None
    visit = visit_fact(checkins)
    with_visit = {r.date_id for r in date_dimension(checkins, reviews, visit=visit).collect()}
    assert with_visit == set(rows)


def test_review_fact_and_consumer_keys(spark):
    # Made-up reviews and users with missing keys.
    reviews = spark.createDataFrame(
        [
            ("r1", "u1", "b1", None, D(2020, 1, 1)),
            ("r1", "u1", "b1", None, D(2020, 1, 1)),
            ("r2", None, "b1", 5.0, D(2020, 1, 2)),
            ("r3", "u2", None, 5.0, D(2020, 1, 3)),
            ("r4", "u9", "bx", 2.0, D(2020, 1, 4)),
        ],
        REVIEW_SOURCE,
    )
    fact = review_fact(reviews).collect()
    assert sorted((r.review_id, r.date_id) for r in fact) == [("r1", 20200101), ("r1", 20200101), ("r4", 20200104)]
    assert fact[0].stars is None
    users = spark.createDataFrame(
        [("u1", 3, D(2010, 1, 1)), ("u2", 1, D(2011, 1, 1)), ("u3", 0, D(2012, 1, 1))], USER_SOURCE
    )
    assert sorted(r.user_id for r in consumer_dimension(users, reviews).collect()) == ["u1", "u2"]


def test_business_dimension_totals_and_cleaning(spark):
    # Made-up listings, check-ins and tips.
    businesses = _business(
        spark,
        [
            ("b1", "One", " Cleve Land ", "44101", 4.5, "Pizza, Restaurants", {"Sunday": "9:0-17:0"}),
            ("b2", "", "Cleveland Heights", "", None, None, None),
            ("b3", "Three", " ", None, 3.0, ",", None),
        ],
    )
    checkins = spark.createDataFrame([("b1", "2020-01-01 10:00:00, junk"), ("bx", "2020-01-01 10:00:00")],
                                     CHECKIN_SOURCE)
    tips = spark.createDataFrame([("b1",), ("b1",), (None,), ("b3",)], "business_id string")
    from_fact = business_dimension(businesses, business_visit_totals(visit_fact(checkins)), tips)
    from_lines = business_dimension(businesses, checkin_visit_totals(checkins), tips)
    assert sorted(from_fact.collect()) == sorted(from_lines.collect())
    rows = {r.business_id: r for r in from_fact.collect()}
    assert len(rows) == 3
    assert (rows["b1"].city, rows["b1"].main_category, rows["b1"].nb_visits, rows["b1"].nb_tips) == (
        "cleveland", "restaurant", 2, 2,
    )
    assert rows["b1"].is_open_sunday == 1 and rows["b1"].is_open_monday == 0
    assert (rows["b2"].name, rows["b2"].postal_code, rows["b2"].city, rows["b2"].nb_visits) == (
        None, None, "clevelandheights", 0,
    )
    assert (rows["b3"].city, rows["b3"].main_category, rows["b3"].nb_tips) == (None, None, 1)


@pytest.fixture(scope="module")
def odd_warehouse(spark):
    return Warehouse.from_sources(spark, data_dir("odd"))


def test_keys_are_unique(odd_warehouse):
    assert odd_warehouse.business.groupBy("business_id").count().where("count > 1").count() == 0
    assert odd_warehouse.visit.groupBy("business_id", "date_id").count().where("count > 1").count() == 0
    assert odd_warehouse.date_detail.groupBy("date_id").count().where("count > 1").count() == 0


def test_every_fact_day_is_in_the_calendar(odd_warehouse):
    days = odd_warehouse.date_detail.select("date_id")
    facts = odd_warehouse.visit.select("date_id").unionByName(odd_warehouse.review.select("date_id"))
    assert facts.join(days, "date_id", "left_anti").count() == 0


def test_business_rows_and_visit_totals_are_kept(spark, odd_warehouse):
    source = data_dir("odd")
    assert odd_warehouse.business.count() == raw.load_business_source(spark, source).count()
    items = (
        raw.load_checkin_source(spark, source)
        .where(F.col("business_id").isNotNull() & F.col("date").isNotNull())
        .select(F.size(F.split("date", ",")).alias("n"))
        .agg(F.sum("n"))
        .first()[0]
    )
    assert odd_warehouse.visit.agg(F.sum("nb_visits")).first()[0] == items


def test_cube_grand_total_equals_plain_total(spark):
    source = data_dir("odd")
    cube = dashboards.city_visits_cube_year_category(spark, source)
    grand = cube.where(F.col("grouping_id") == 3).first().visits
    by_year = dashboards.city_visits_by_year(spark, source).agg(F.sum("visits")).first()[0]
    assert grand == by_year


def test_repartitioned_input_changes_nothing(spark):
    checkins = raw.load_checkin_source(spark, data_dir("odd"))
    a = sorted(visit_fact(checkins).collect())
    b = sorted(visit_fact(checkins.repartition(7)).collect())
    assert a == b


def test_empty_scope(spark):
    source = data_dir("odd")
    count = dashboards.category_business_count(spark, source, category="no such category").first()
    visits = dashboards.category_total_visits(spark, source, category="no such category").first()
    assert count.n_businesses == 0 and visits.total_visits is None
    assert dashboards.category_businesses_by_postal(spark, source, category="no such category").count() == 0
    assert dashboards.city_visits_cube_year_month(spark, source, city="nowhere").count() == 0
