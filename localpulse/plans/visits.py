"""Jobs over each business's history of visits: the rating visitors could know, recent trends, and listings gone silent.

Facts are first added up to one row per business and day, so even the busiest business has a few thousand rows in its window.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from localpulse.functions.columns import date_of_key
from localpulse.plans.warehouse import review_fact, visit_fact, warehouse_sql
from localpulse.sources import raw


def _dated_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """The visit fact without unreadable days."""
    return visit_fact(raw.load_checkin_source(spark, source_dir)).where(F.col("date_id") != -1)


def ratings_before_visits(visits: DataFrame, reviews: DataFrame) -> DataFrame:
    """``business_id, date_id, nb_visits, n_ratings, known_stars, last_rating_id`` for each row of ``visits``.

    The last three describe the business's rated ``reviews`` of earlier days: how many there are, their mean stars and the
    latest day with one. Reviews of the same day or later don't count.
    """
    rated = reviews.where(F.col("stars").isNotNull()).groupBy("business_id", "date_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("stars")
    )
    days = visits.select("business_id", "date_id", "nb_visits").unionByName(rated, allowMissingColumns=True)
    before = Window.partitionBy("business_id").orderBy("date_id").rangeBetween(Window.unboundedPreceding, -1)
    rating_day = F.when(F.col("n").isNotNull(), F.col("date_id"))
    known = days.select(
        "business_id", "date_id", "nb_visits", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_ratings"),
        F.sum("stars").over(before).alias("stars"), F.max(rating_day).over(before).alias("last_rating_id"),
    )
    return known.where(F.col("nb_visits").isNotNull()).select(
        "business_id", "date_id", "nb_visits", "n_ratings", (F.col("stars") / F.col("n_ratings")).alias("known_stars"), "last_rating_id"
    )


def rating_at_visit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each day's visits beside the rating that visitors could know that day."""
    return ratings_before_visits(_dated_visits(spark, source_dir), review_fact(raw.load_all_reviews(spark, source_dir)))


RATING_AT_VISIT_SQL = warehouse_sql(
    """SELECT v.business_id, v.date_id, v.nb_visits, count(r.stars) AS n_ratings, avg(r.stars) AS known_stars,
       max(r.date_id) AS last_rating_id
FROM visit v LEFT JOIN review r ON r.business_id = v.business_id AND r.date_id < v.date_id AND r.stars IS NOT NULL
WHERE v.date_id <> -1 GROUP BY v.business_id, v.date_id, v.nb_visits"""
)


def visit_trends(spark: SparkSession, source_dir: str, days: int = 28) -> DataFrame:
    """For each business and day with a visit: its visits of the last ``days`` days, of as many days before, and the change.

    Windows go by the calendar, so days without a visit count as 0.
    """
    by_day = Window.partitionBy("business_id").orderBy("day")
    dated = _dated_visits(spark, source_dir).withColumn("day", F.unix_date(date_of_key("date_id")))
    recent = F.sum("nb_visits").over(by_day.rangeBetween(1 - days, 0))
    earlier = F.coalesce(F.sum("nb_visits").over(by_day.rangeBetween(1 - 2 * days, -days)), F.lit(0))
    counted = dated.select("business_id", "date_id", recent.alias("visits_28"), earlier.alias("visits_before"))
    change = F.when(F.col("visits_before") > 0, F.col("visits_28") / F.col("visits_before") - 1)
    return counted.withColumn("change", change)


VISIT_TRENDS_SQL = warehouse_sql(
    """, dated AS (SELECT *, strptime(CAST(date_id AS VARCHAR), '%Y%m%d')::DATE AS d FROM visit WHERE date_id <> -1)
SELECT a.business_id, a.date_id, CAST(sum(b.nb_visits) FILTER (WHERE b.d > a.d - 28) AS BIGINT) AS visits_28,
       CAST(coalesce(sum(b.nb_visits) FILTER (WHERE b.d <= a.d - 28), 0) AS BIGINT) AS visits_before,
       CASE WHEN visits_before > 0 THEN visits_28 / visits_before - 1 END AS change
FROM dated a JOIN dated b ON b.business_id = a.business_id AND b.d BETWEEN a.d - 55 AND a.d
GROUP BY a.business_id, a.date_id, a.d"""
)


def silent_businesses(
    spark: SparkSession, source_dir: str, as_of: datetime.date | None = None, min_days: int = 90
) -> DataFrame:
    """Listings marked open without a check-in for more than ``min_days`` days up to ``as_of``, with all their pauses so long.

    ``as_of`` is the latest day with a visit to any business, unless given. ``next_visit`` is NULL for the pause that
    reaches it.
    """
    visits = _dated_visits(spark, source_dir).select("business_id", date_of_key("date_id").alias("day"))
    if as_of is None:
        visits = visits.crossJoin(F.broadcast(visits.agg(F.max("day").alias("as_of"))))  # a single row
    else:
        visits = visits.withColumn("as_of", F.lit(as_of))
    listed = raw.load_business_source(spark, source_dir).where(F.col("is_open") == 1).select("business_id")
    known = visits.where(F.col("day") <= F.col("as_of")).join(listed, "business_id", "left_semi")
    following = F.lead("day").over(Window.partitionBy("business_id").orderBy("day"))
    pauses = known.select("business_id", F.col("day").alias("last_visit"), following.alias("next_visit"), "as_of")
    pauses = pauses.withColumn("n_days", F.date_diff(F.coalesce("next_visit", "as_of"), "last_visit")).where(F.col("n_days") > min_days)
    silent = F.count_if(F.col("next_visit").isNull()).over(Window.partitionBy("business_id")) > 0
    return pauses.withColumn("silent", silent).where("silent").select("business_id", "last_visit", "next_visit", "n_days")


SILENT_BUSINESSES_SQL = warehouse_sql(
    """, dated AS (
    SELECT business_id, strptime(CAST(date_id AS VARCHAR), '%Y%m%d')::DATE AS last_visit FROM visit WHERE date_id <> -1
),
pause AS (
    SELECT business_id, last_visit, lead(last_visit) OVER (PARTITION BY business_id ORDER BY last_visit) AS next_visit,
           CAST(coalesce(next_visit, (SELECT max(last_visit) FROM dated)) - last_visit AS INTEGER) AS n_days
    FROM dated WHERE business_id IN (SELECT business_id FROM businesses WHERE is_open = 1)
)
SELECT * FROM pause WHERE n_days > 90
   AND business_id IN (SELECT business_id FROM pause WHERE next_visit IS NULL AND n_days > 90)"""
)
