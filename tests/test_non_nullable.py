"""Exports whose columns are declared NOT NULL (as database reads can be) go through every job."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import assert_same_rows, spark_rows
from localpulse.operators.dedupe import ADDRESS_KEY, LOCATION_KEY, duplicate_clusters, merge_duplicates
from localpulse.plans import dashboards
from localpulse.plans.refresh import key_violations, refresh_warehouse
from localpulse.plans.warehouse import Warehouse
from localpulse.schemas import HOURS
from localpulse.sources.raw import RawExports


def _exports(spark) -> RawExports:
    # Made-up exports built from literals and ranges, so every column is non-nullable.
    businesses = spark.range(40).select(
        F.format_string("b%02d", "id").alias("business_id"), F.format_string("Shop %d", F.col("id") % 10).alias("name"),
        F.format_string("%d Main", F.col("id") % 5).alias("address"),
        F.when(F.col("id") % 2 == 0, F.lit("Cleveland")).otherwise(F.lit(" cleve land")).alias("city"),
        F.lit("OH").alias("state"), F.format_string("4410%d", F.col("id") % 3).alias("postal_code"),
        (F.col("id") % 2).cast("double").alias("latitude"), F.lit(-81.0).alias("longitude"),
        (F.col("id") % 5 + 1).cast("double").alias("stars"), F.col("id").alias("review_count"),
        F.lit(1).cast("long").alias("is_open"),
        F.element_at(F.array(F.lit("Pizza, Restaurants"), F.lit("Tires"), F.lit("Lawyers")),
                     (F.col("id") % 3 + 1).cast("int")).alias("categories"),
        F.struct(*[F.lit("9:0-17:0").alias(day) for day in HOURS.names]).alias("hours"),
    )
    checkins = spark.range(40).select(
        F.format_string("b%02d", "id").alias("business_id"),
        F.lit("2020-01-01 10:00:00, 2020-01-02 11:00:00, junk").alias("date"),
    )
    tips = spark.range(80).select(F.format_string("b%02d", F.col("id") % 40).alias("business_id"))
    reviews = spark.range(200).select(
        F.format_string("r%03d", F.col("id") % 190).alias("review_id"), F.format_string("u%d", F.col("id") % 7).alias(
            "user_id"), F.format_string("b%02d", F.col("id") % 45).alias("business_id"),
        (F.col("id") % 5 + 1).cast("double").alias("stars"), F.expr("date_add(date'2019-01-01', cast(id as int))")
        .alias("date"),
    )
    users = spark.range(6).select(
        F.format_string("u%d", "id").alias("user_id"), F.col("id").alias("review_count"),
        F.lit("2015-05-05").cast("date").alias("member_since"),
    )
    return RawExports(businesses, checkins, tips, reviews, users)


def test_every_stage_accepts_non_nullable_inputs(spark, scratch):
    exports = _exports(spark)
    planned = Warehouse.from_exports(exports)
    written = refresh_warehouse(spark, exports, scratch)
    for name in ("business", "review", "visit", "date_detail", "consumer"):
        assert_same_rows(spark_rows(getattr(written, name)), spark_rows(getattr(planned, name)))
    assert {r.check_name: r.n_violations for r in key_violations(written).collect()}["fact_unknown_date"] == 0
    for name in ("city_visits_cube_year_category", "city_reviews_by_year_category", "category_busiest_postal",
                 "city_top_restaurants", "compare_stars_by_month", "category_rating_gap"):
        assert getattr(dashboards, name)(spark, planned).count() > 0
    for key in (ADDRESS_KEY, LOCATION_KEY):
        assert merge_duplicates(exports.businesses, key).count() < 40
    assert duplicate_clusters(exports.businesses).select("cluster_id").distinct().count() < 40
