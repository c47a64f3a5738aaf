"""A business holding most of the reviews: the star join is split by the skew handling and results stay whole."""

from __future__ import annotations

import contextlib

from pyspark.sql import functions as F

from helpers import plan_text
from localpulse.plans import dashboards
from localpulse.plans.warehouse import Warehouse
from localpulse.schemas import DATE_DETAIL

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextlib.contextmanager
def settings(spark, values):
    old = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in old.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def test_hot_business_is_split_and_counted_whole(spark):
    # Made-up data: business b000 has 40,000 reviews, 99 others have 5 each.
    ids = spark.range(100).select(F.format_string("b%03d", "id").alias("business_id"))
    business = ids.select(
        "business_id", F.lit("name").alias("name"), F.lit("restaurant").alias("main_category"),
        F.lit(None).cast("string").alias("address"), F.lit("44101").alias("postal_code"),
        F.lit("cleveland").alias("city"), F.lit("OH").alias("state"), F.lit(41.0).alias("latitude"),
        F.lit(-81.0).alias("longitude"), F.lit(4.0).alias("avg_stars"), F.lit(1).cast("long").alias("review_count"),
        F.lit(1).cast("long").alias("is_open"), F.lit(0).cast("long").alias("nb_visits"),
        F.lit(0).cast("long").alias("nb_tips"), *[F.lit(1).alias(f"is_open_{d}") for d in
                                                  ("monday", "tuesday", "wednesday", "thursday", "friday",
                                                   "saturday", "sunday")],
    )
    hot = spark.range(40000).select(
        F.concat(F.lit("h"), F.col("id").cast("string")).alias("review_id"), F.lit("u").alias("user_id"),
        F.lit("b000").alias("business_id"), F.lit(5.0).alias("stars"),
        (F.lit(20150101) + F.col("id") % 28).cast("long").alias("date_id"),
    )
    cold = spark.range(99 * 5).select(
        F.concat(F.lit("c"), F.col("id").cast("string")).alias("review_id"), F.lit("u").alias("user_id"),
        F.format_string("b%03d", (F.col("id") % 99 + 1)).alias("business_id"), F.lit(3.0).alias("stars"),
        F.lit(20160101).cast("long").alias("date_id"),
    )
    dates = spark.createDataFrame([], DATE_DETAIL)
    wh = Warehouse(business=business, review=hot.unionByName(cold).repartition(8), visit=dates, date_detail=dates,
                   consumer=dates)
    with settings(spark, SKEW_SETTINGS):
        result = dashboards.city_stars_by_year_category(spark, wh)
        rows = {(r.year, r.main_category): (r.n_reviews, r.mean_review_stars) for r in result.collect()}
        plan = plan_text(result)
    assert rows == {(2015, "restaurant"): (40000, 5.0), (2016, "restaurant"): (495, 3.0)}
    assert "SortMergeJoin" in plan and "skew=true" in plan
