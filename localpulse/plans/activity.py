"""What happened at each business by month, and the words that reviewers use in each category."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from localpulse.functions.columns import MALFORMED_DAY_ID, date_key
from localpulse.plans.warehouse import cleaned_listing, review_fact, visit_fact, warehouse_sql
from localpulse.session import work_path
from localpulse.sources import raw
from localpulse.sources.layout import TableLayout, write_table
from localpulse.sources.staging import stage

_MONTH_KEY = ["business_id", "month_id"]
_COUNTS = ["nb_visits", "nb_reviews", "nb_distinct_reviews", "nb_rated", "nb_tips"]
_DATED_TIP = "business_id string, date timestamp_ntz"
_REVIEW_TEXT = "review_id string, business_id string, stars double, text string"
WORD = r"\p{L}[\p{L}\p{M}]*"


def _by_month(fact: DataFrame, *measures) -> DataFrame:
    day = F.coalesce("date_id", F.lit(MALFORMED_DAY_ID))
    month = F.when(day == MALFORMED_DAY_ID, day).otherwise(F.floor(day / 100)).cast("long")
    return fact.groupBy("business_id", month.alias("month_id")).agg(*measures)


def monthly_activity(visits: DataFrame, reviews: DataFrame, tips: DataFrame) -> DataFrame:
    """One row for each business and month with a visit, review or tip.

    ``visits`` and ``reviews`` are the facts; ``tips`` has ``business_id, date_id``. What has no readable day counts in month -1.
    Each input is added up by itself first, so only one row of each meets the others.
    """
    parts = [
        _by_month(visits, F.sum("nb_visits").alias("nb_visits")),
        _by_month(
            reviews, F.count(F.lit(1)).alias("nb_reviews"), F.count_distinct("review_id").alias("nb_distinct_reviews"),
            F.count("stars").alias("nb_rated"), F.sum("stars").alias("sum_stars"),
        ),
        _by_month(tips.where(F.col("business_id").isNotNull()), F.count(F.lit(1)).alias("nb_tips")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    sums = {c: F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in _COUNTS} | {"sum_stars": F.sum("sum_stars").alias("sum_stars")}
    order = ["nb_visits", "nb_reviews", "nb_distinct_reviews", "nb_rated", "sum_stars", "nb_tips"]
    return rows.groupBy(*_MONTH_KEY).agg(*(sums[c] for c in order))


def build_monthly_activity(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Writes the monthly fact, in place of its earlier version, and returns it; dashboards read it instead of daily facts."""
    tips = raw.read_declared(spark, raw.source_path(source_dir, "tips"), _DATED_TIP)
    activity = monthly_activity(
        visit_fact(raw.load_checkin_source(spark, source_dir)), review_fact(raw.load_all_reviews(spark, source_dir)),
        tips.select("business_id", date_key("date").alias("date_id")),
    )
    path = target or work_path(spark, "monthly_activity", source_dir)
    write_table(activity, path, TableLayout(sort_by=tuple(_MONTH_KEY)))
    return spark.read.schema(activity.schema).parquet(path)


BUILD_MONTHLY_ACTIVITY_SQL = warehouse_sql(
    """, event AS (
    SELECT business_id, date_id, nb_visits, NULL AS review_id, NULL AS stars, 0 AS is_review, 0 AS is_tip FROM visit
    UNION ALL SELECT business_id, date_id, 0, review_id, stars, 1, 0 FROM review
    UNION ALL SELECT business_id, coalesce(year("date") * 10000 + month("date") * 100 + 1, -1), 0, NULL, NULL, 0, 1
    FROM tips WHERE business_id IS NOT NULL
)
SELECT business_id, CASE WHEN date_id = -1 THEN -1 ELSE date_id // 100 END AS month_id,
       CAST(sum(nb_visits) AS BIGINT) AS nb_visits, CAST(sum(is_review) AS BIGINT) AS nb_reviews,
       count(DISTINCT review_id) AS nb_distinct_reviews, count(stars) AS nb_rated, sum(stars) AS sum_stars,
       CAST(sum(is_tip) AS BIGINT) AS nb_tips
FROM event GROUP BY ALL"""
)


def word_leanings(reviews: DataFrame) -> DataFrame:
    """``main_category, word, n_low, n_high, low_share, high_share, leaning`` from ``main_category, stars, text``.

    Reviews of 1 to 2 stars are low, those of 4 to 5 high, others don't count. A word is a letter with the letters and combining
    marks after it, in lower case. ``leaning`` is 1 for words of low reviews only and 0 for those of high ones; it is NULL in a category without reviews of
    either kind.
    """
    words = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lower))
    judged = reviews.where(F.col("stars").between(1, 2) | F.col("stars").between(4, 5))
    # Each review also has a NULL word, which counts the category's reviews along with its words.
    rows = judged.select("main_category", "stars", F.explode(F.concat(words, F.array(F.lit(None).cast("string")))).alias("word"))
    counts = stage(
        rows.groupBy("main_category", "word").agg(F.count_if(F.col("stars") <= 2).alias("n_low"), F.count_if(F.col("stars") >= 4).alias("n_high")),
        "words",
    )
    totals = counts.where(F.col("word").isNull()).select(F.col("main_category").alias("category"), F.col("n_low").alias("low"), F.col("n_high").alias("high"))
    found = counts.where(F.col("word").isNotNull()).join(F.broadcast(totals), F.col("main_category").eqNullSafe(F.col("category")))
    found = found.withColumn("low_share", F.try_divide("n_low", "low")).withColumn("high_share", F.try_divide("n_high", "high"))
    leaning = F.col("low_share") / (F.col("low_share") + F.col("high_share"))
    return found.select("main_category", "word", "n_low", "n_high", "low_share", "high_share", leaning.alias("leaning"))


def review_words_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which words mark bad and good reviews in each main category; a review that is delivered twice counts once."""
    reviews = raw.read_declared(spark, raw.source_path(source_dir, "reviews"), _REVIEW_TEXT).where(F.col("text").isNotNull())
    listing = cleaned_listing(raw.load_business_source(spark, source_dir)).select("business_id", "main_category")
    return word_leanings(reviews.distinct().join(listing, "business_id"))


REVIEW_WORDS_BY_CATEGORY_SQL = warehouse_sql(
    r""", judged AS (
    SELECT row_number() OVER () AS id, main_category, stars <= 2 AS low, text
    FROM (SELECT DISTINCT review_id, business_id, stars, text FROM reviews WHERE text IS NOT NULL) JOIN business USING (business_id)
    WHERE stars BETWEEN 1 AND 2 OR stars BETWEEN 4 AND 5
),
total AS (SELECT main_category, count(*) FILTER (low) AS low, count(*) FILTER (NOT low) AS high FROM judged GROUP BY ALL),
used AS (
    SELECT DISTINCT id, main_category, low, lower(unnest(regexp_extract_all(text, '\p{L}[\p{L}\p{M}]*'))) AS word FROM judged
),
counted AS (
    SELECT main_category, word, count(*) FILTER (low) AS n_low, count(*) FILTER (NOT low) AS n_high FROM used GROUP BY ALL
)
SELECT c.main_category, word, n_low, n_high, n_low / nullif(t.low, 0) AS low_share, n_high / nullif(t.high, 0) AS high_share,
       low_share / (low_share + high_share) AS leaning
FROM counted c JOIN total t ON c.main_category IS NOT DISTINCT FROM t.main_category"""
)
