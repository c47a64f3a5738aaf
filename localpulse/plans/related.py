"""Businesses whose reviewers overlap.

A user with few reviews in a city relates few businesses, so the pairs are listed. Users with many, up to the whole city, would
relate nearly all of them. Their part is added to listed pairs by comparing sets. A pair that has nothing but such users in
common is the more alike the fewer reviewers the other business has, so of all businesses with the same busy users, only the
few smallest can be among anyone's best.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from localpulse.functions.columns import normalize_city
from localpulse.plans.warehouse import review_fact, warehouse_sql
from localpulse.sources import raw
from localpulse.sources.staging import stage

BUSY_USER = 200  # businesses of one city; beyond that, a user's pairs aren't listed


def most_alike(members: DataFrame, k: int = 10, busy: int = BUSY_USER) -> DataFrame:
    """``business_id, related_id, position, n_shared, similarity``: the ``k`` most similar businesses of the same group.

    ``members`` has a row for each different ``city, business_id, user_id``. Similarity is the number of users of both over
    that of users of either. Ties go to the larger number of users of both, then to the smaller id.
    """
    counted = members.groupBy("city", "user_id").agg(F.count(F.lit(1)).alias("n"))
    marked = members.join(counted, ["city", "user_id"]).withColumn("busy", F.col("n") > busy)
    sets = marked.groupBy("city", "business_id").agg(
        F.count(F.lit(1)).alias("size"), F.array_sort(F.collect_list(F.when(F.col("busy"), F.col("user_id")))).alias("users")
    )
    sets = stage(sets, "reviewers")

    together = marked.where(~F.col("busy")).groupBy("city", "user_id").agg(F.array_sort(F.collect_list("business_id")).alias("all"))
    pairs = together.select("all", F.posexplode("all").alias("at", "a"))
    pairs = pairs.select("a", F.explode(F.slice("all", F.col("at") + 2, F.size("all"))).alias("b"))
    listed = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_listed"))

    by_size = Window.partitionBy("city", "users").orderBy("size", "business_id")
    smallest = sets.where(F.size("users") > 0).withColumn("place", F.row_number().over(by_size)).where(F.col("place") <= k + 1)
    reached = smallest.select("city", F.col("business_id").alias("b"), F.explode("users").alias("user"))
    seekers = sets.select("city", F.col("business_id").alias("a"), F.explode("users").alias("user"))
    busy_only = seekers.join(reached, ["city", "user"]).where("a <> b").select("a", "b").distinct()

    # Busy-only pairs may be listed ones too; then the listed count is the right one.
    directed = listed.unionByName(listed.select(F.col("b").alias("a"), F.col("a").alias("b"), "n_listed"))
    directed = directed.unionByName(busy_only.withColumn("n_listed", F.lit(0).cast("long")))
    directed = directed.groupBy("a", "b").agg(F.max("n_listed").alias("n_listed"))
    one, other = (
        sets.select(F.col("business_id").alias(c), F.col("size").alias(f"{c}_size"), F.col("users").alias(f"{c}_users")) for c in "ab"
    )
    shared = F.col("n_listed") + F.size(F.array_intersect("a_users", "b_users"))
    scored = directed.join(one, "a").join(other, "b").withColumn("n_shared", shared)
    scored = scored.withColumn("similarity", F.col("n_shared") / (F.col("a_size") + F.col("b_size") - F.col("n_shared")))
    order = Window.partitionBy("a").orderBy(F.desc("similarity"), F.desc("n_shared"), "b")
    return scored.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k).select(
        F.col("a").alias("business_id"), F.col("b").alias("related_id"), "position", "n_shared", "similarity"
    )


def related_businesses(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """For each business, the ``k`` businesses of the same city whose reviewers overlap most with its own."""
    listing = raw.load_business_source(spark, source_dir).select("business_id", normalize_city("city").alias("city"))
    reviewers = review_fact(raw.load_all_reviews(spark, source_dir)).select("business_id", "user_id").distinct()
    return most_alike(reviewers.join(listing.where(F.col("city").isNotNull()), "business_id"), k)


RELATED_BUSINESSES_SQL = warehouse_sql(
    """, reviewer AS (
    SELECT DISTINCT b.city, r.business_id, r.user_id FROM review r JOIN business b USING (business_id) WHERE b.city IS NOT NULL
),
size AS (SELECT business_id, count(*) AS n FROM reviewer GROUP BY business_id),
pair AS (
    SELECT a.business_id, b.business_id AS related_id, count(*) AS n_shared
    FROM reviewer a JOIN reviewer b ON a.city = b.city AND a.user_id = b.user_id AND a.business_id <> b.business_id
    GROUP BY a.business_id, b.business_id
),
scored AS (
    SELECT p.*, n_shared / (s.n + t.n - n_shared) AS similarity
    FROM pair p JOIN size s ON s.business_id = p.business_id JOIN size t ON t.business_id = p.related_id
)
SELECT business_id, related_id,
       CAST(row_number() OVER (PARTITION BY business_id ORDER BY similarity DESC, n_shared DESC, related_id) AS INTEGER) AS position,
       n_shared, similarity
FROM scored QUALIFY position <= 10"""
)
