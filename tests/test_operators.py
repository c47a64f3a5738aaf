"""Relational helpers on small made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from localpulse.functions.columns import truncated_total
from localpulse.operators.relational import (
    aggregate_by,
    aggregate_total,
    count_by,
    count_distinct_by,
    cube_by,
    distinct_rows,
    enrich_left,
    fill_zero,
    filter_in,
    filter_optional,
    filter_scope,
    join_composite_left,
    lookup_dimension_key,
    project_columns,
    require_keys,
    semi_join,
    sort_by,
    sum_by,
    top_k,
    top_ranked,
    union_distinct,
)


def _people(spark):
    # Made-up rows for the test.
    return spark.createDataFrame(
        [("a", "x", 1, 2.5), ("b", "x", 2, None), ("c", "y", None, 1.0), ("d", None, 4, 4.0), ("d", None, 4, 4.0)],
        "business_id string, city string, n bigint, v double",
    )


def test_projection_keys_and_fill(spark):
    df = _people(spark)
    assert project_columns(df, ["id2", "n"], {"business_id": "id2"}).columns == ["id2", "n"]
    assert require_keys(df, ["city", "n"]).count() == 2
    assert [r.n for r in fill_zero(df, ["n"]).orderBy("business_id").collect()] == [1, 2, 0, 4, 4]


def test_filters(spark):
    df = _people(spark)
    assert filter_scope(df, city="x").count() == 2
    assert filter_scope(df).count() == 5
    assert filter_in(df, "business_id", ["a", "d"]).count() == 3
    assert filter_optional(df, "city", None).count() == 5
    assert filter_optional(df, "city", "y").count() == 1


def test_joins(spark):
    df = _people(spark)
    totals = sum_by(df, ["business_id"], "n", "total")
    counts = count_by(df, ["business_id"], "rows")
    enriched = {r.business_id: (r.total, r.rows) for r in enrich_left(df.select("business_id").distinct(),
                                                                          [totals, counts], "business_id").collect()}
    assert enriched == {"a": (1, 1), "b": (2, 1), "c": (None, 1), "d": (8, 2)}
    left = join_composite_left(df, df.select("business_id", "city", F.lit(1).alias("hit")).distinct(),
                               ["business_id", "city"])
    assert left.where(F.col("hit").isNull()).count() == 2
    other = spark.createDataFrame([("a",), ("a",), (None,)], "business_id string")  # made-up keys
    assert [r.business_id for r in semi_join(df, other, "business_id").collect()] == ["a"]


def test_aggregates(spark):
    df = _people(spark)
    total = aggregate_total(df, [F.count(F.lit(1)).alias("n"), F.sum("v").alias("s")]).first()
    assert (total.n, total.s) == (5, 11.5)
    empty = aggregate_total(df.where("false"), [F.count(F.lit(1)).alias("n"), F.sum("v").alias("s")]).first()
    assert (empty.n, empty.s) == (0, None)
    grouped = {r.city: r.c for r in aggregate_by(df, ["city"], [F.count(F.lit(1)).alias("c")]).collect()}
    assert grouped == {"x": 2, "y": 1, None: 2}
    distinct = {r.city: r.d for r in count_distinct_by(df, ["city"], "business_id", "d").collect()}
    assert distinct == {"x": 2, "y": 1, None: 1}
    cube = cube_by(df, ["city"], [F.count(F.lit(1)).alias("c")]).collect()
    assert {(r.city, r.grouping_id): r.c for r in cube} == {("x", 0): 2, ("y", 0): 1, (None, 0): 2, (None, 1): 5}
    assert df.agg(truncated_total("v", "n")).first()[0] == 11 + 11


def test_ranking_and_ordering(spark):
    df = _people(spark)
    tops = top_ranked(aggregate_by(df, ["city", "business_id"], [F.sum("n").alias("t")]), ["city"], "t")
    assert sorted((r.city, r.business_id) for r in tops.collect() if r.city) == [("x", "b"), ("y", "c")]
    ordered = sort_by(df, [F.col("n").desc_nulls_first(), F.col("business_id").asc()]).collect()
    assert [r.business_id for r in ordered] == ["c", "d", "d", "b", "a"]
    assert [r.business_id for r in top_k(df, [F.col("v").desc_nulls_first()], 2).collect()] == ["b", "d"]


def test_set_operations(spark):
    df = _people(spark)
    assert distinct_rows(df, ["business_id"]).count() == 4
    assert union_distinct(df.select("city"), df.select("city")).count() == 3


def test_dimension_key_lookup(spark):
    import datetime

    # Made-up facts and calendar.
    facts = spark.createDataFrame(
        [("r1", datetime.date(2020, 1, 1)), ("r2", None), ("r3", datetime.date(2020, 1, 2))],
        "review_id string, date date",
    )
    dates = spark.createDataFrame([(datetime.date(2020, 1, 1), 7)], "date date, date_id bigint")
    rows = lookup_dimension_key(facts, dates, "date", "date_id").collect()
    assert [(r.review_id, r.date_id) for r in rows] == [("r1", 7)]
    assert "date" not in lookup_dimension_key(facts, dates, "date", "date_id").columns
