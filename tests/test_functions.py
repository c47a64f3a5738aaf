"""Hand-worked cases for the column expressions and the category classifier."""

from __future__ import annotations

import datetime

import pytest

from localpulse.functions.classify import CATEGORY_RULES, category_label, classify_category, rules_from_records
from localpulse.functions.columns import (
    calendar_attributes,
    explode_delimited,
    item_day_key,
    normalize_city,
    open_day_flags,
)
from helpers import plan_text
from localpulse.schemas import HOURS

# (raw categories, expected label): every rule is hit once, plus substring traps and empty inputs.
CLASSIFIER_CASES = [
    ("Restaurants, Food Delivery Services", "service"),
    ("Carpeting", "animal"),
    ("Food, Automotive", "automotive"),
    ("Pizza, Restaurants", "restaurant"),
    ("Shopping, Pharmacy", "medical"),
    ("Dance Studios", "education"),
    ("Fashion, Shopping", "shopping"),
    ("Churches", "religion"),
    ("Transportation", "entertainment"),
    ("Nail Salons", "beauty"),
    ("Tires", "automotive"),
    ("Shoe Repair", "service"),
    ("Dog Walkers", "animal"),
    ("Bars, Nightlife", "entertainment"),
    ("Lawyers", "other"),
    (None, None),
    ("Public Art", "restaurant"),
    ("", "other"),
    (",", None),
    (",,,", None),
    ("RESTAURANTS", "restaurant"),
    ("Lawyers, Restaurants", "restaurant"),
]


def test_classifier_cases(spark):
    df = spark.createDataFrame(CLASSIFIER_CASES, "categories string, expected string")
    rows = df.select("expected", category_label("categories").alias("label")).collect()
    assert [r.label for r in rows] == [r.expected for r in rows]


def test_rules_are_data(spark):
    rules = rules_from_records([{"label": "legal", "keywords": ["lawyer", "notar"]}])
    df = spark.createDataFrame([("Lawyers",), ("Pizza",), (None,)], "categories string")
    rows = classify_category(df, rules=rules, default="misc").collect()
    assert [r.main_category for r in rows] == ["legal", "misc", None]


def test_keywords_with_regex_characters_match_literally(spark):
    rules = [("dotted", ["a.b"]), ("plus", ["c++"])]
    df = spark.createDataFrame([("axb",), ("a.b",), ("c++ shop",)], "categories string")
    rows = df.select(category_label("categories", rules).alias("label")).collect()
    assert [r.label for r in rows] == ["other", "dotted", "plus"]


def test_rule_table_has_fourteen_ordered_rules():
    assert len(CATEGORY_RULES) == 14
    assert {label for label, _ in CATEGORY_RULES} == {
        "service", "animal", "automotive", "restaurant", "medical", "education", "shopping", "religion",
        "entertainment", "beauty",
    }


# Made-up check-in items, some deliberately malformed.
@pytest.mark.parametrize(
    "item, expected",
    [
        ("2020-01-01 10:00:00", 20200101),
        (" 2020-01-02 09:30:00", 20200102),
        ("2021-01-03", 20210103),
        ("junk", -1),
        ("", -1),
        ("2019-02-30 10:00:00", -1),
        ("2016-7-4 9:00:00", -1),
        ("2016-07-04 9:00:00", -1),
    ],
)
def test_item_day_key(spark, item, expected):
    df = spark.createDataFrame([(item,)], "item string")
    assert df.select(item_day_key("item").alias("k")).first().k == expected


def test_explode_keeps_repeats_and_empty_items(spark):
    # Made-up packed lines.
    df = spark.createDataFrame([("b1", "x, x,y"), ("b2", None), ("b3", "")], "id string, date string")
    rows = explode_delimited(df, "date").groupBy("id").count().collect()
    assert {r.id: r["count"] for r in rows} == {"b1": 3, "b3": 1}


def test_normalize_city(spark):
    # Made-up city spellings.
    df = spark.createDataFrame(
        [(" Cleve Land ",), ("Cleveland Heights",), (" ",), ("",), (None,), ("CLEVELAND\t",)], "city string"
    )
    rows = df.select(normalize_city("city").alias("c")).collect()
    assert [r.c for r in rows] == ["cleveland", "clevelandheights", None, None, None, "cleveland\t"]


def test_open_day_flags(spark):
    schema = f"hours {HOURS.simpleString()}"
    monday_only = {"Monday": "0:0-0:0"}
    df = spark.createDataFrame([(monday_only,), (None,)], schema)
    rows = df.select(*open_day_flags("hours")).collect()
    assert list(rows[0]) == [1, 0, 0, 0, 0, 0, 0]
    assert list(rows[1]) == [0] * 7


def test_calendar_attributes_year_boundary(spark):
    df = spark.createDataFrame([(datetime.date(2021, 1, 3),)], "date date")
    row = calendar_attributes(df).first()
    assert (row.year, row.month, row.day, row.week_number, row.day_of_week) == (2021, 1, 3, 53, 1)


def test_classifier_stays_native(spark):
    df = spark.createDataFrame([("Pizza",)], "categories string").select(category_label("categories"))
    plan = plan_text(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
