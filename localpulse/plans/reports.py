"""Data-quality reports on the raw business listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from localpulse.functions.columns import MALFORMED_DAY_ID, item_day_key, year_of_key
from localpulse.operators.dedupe import ADDRESS_KEY, LOCATION_KEY
from localpulse.plans.warehouse import consumer_dimension, review_fact, warehouse_sql
from localpulse.sources import raw

# Text fields of the listing whose missing and empty values are counted.
TEXT_FIELDS = ("name", "address", "city", "state", "postal_code", "categories")


def business_missing_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per text field of the raw listing: rows where it is NULL and rows where it is exactly ''.

    One scan computes every count; the single result row is then unpivoted to one row per field.
    """
    businesses = raw.load_business_source(spark, source_dir)
    measures = []
    for field in TEXT_FIELDS:
        measures.append(F.count_if(F.col(field).isNull()).alias(f"{field}__null"))
        measures.append(F.count_if(F.col(field) == F.lit("")).alias(f"{field}__empty"))
    wide = businesses.agg(*measures)
    entries = ", ".join(f"'{f}', `{f}__null`, `{f}__empty`" for f in TEXT_FIELDS)
    return wide.selectExpr(f"stack({len(TEXT_FIELDS)}, {entries}) AS (column_name, n_null, n_empty)").select(
        "column_name", F.col("n_null").cast("long"), F.col("n_empty").cast("long")
    )


BUSINESS_MISSING_FIELDS_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS column_name, count(*) FILTER (WHERE {f} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE {f} = '') AS n_empty FROM businesses"
    for f in TEXT_FIELDS
)


def duplicate_listing_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicate listings by (name, address) and by (name, latitude, longitude).

    For each match key: groups of two or more rows, rows in them, and the rows a merge would remove. Rows with a
    NULL in the key are left out. Group sizes are counted map-side first, so a very large group costs no more
    than a small one.
    """
    businesses = raw.load_business_source(spark, source_dir)
    reports = []
    for name, keys in (("address", ADDRESS_KEY), ("location", LOCATION_KEY)):
        sizes = businesses.dropna(subset=list(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("size"))
        repeated = sizes.where(F.col("size") >= 2)
        reports.append(
            repeated.agg(
                F.count(F.lit(1)).alias("n_groups"), F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("n_rows")
            ).select(
                F.lit(name).alias("match_key"),
                "n_groups",
                "n_rows",
                (F.col("n_rows") - F.col("n_groups")).alias("n_extra"),
            )
        )
    return reports[0].unionByName(reports[1])


DUPLICATE_LISTING_REPORT_SQL = """
SELECT 'address' AS match_key, count(*) AS n_groups, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows,
       CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS n_extra
FROM (SELECT count(*) AS n FROM businesses WHERE name IS NOT NULL AND address IS NOT NULL
      GROUP BY name, address HAVING count(*) >= 2)
UNION ALL
SELECT 'location', count(*), CAST(coalesce(sum(n), 0) AS BIGINT), CAST(coalesce(sum(n), 0) - count(*) AS BIGINT)
FROM (SELECT count(*) AS n FROM businesses WHERE name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
      GROUP BY name, latitude, longitude HAVING count(*) >= 2)
"""


def business_review_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per listing: the review count it shows against the reviews actually delivered for it.

    ``review_rows`` counts review-fact rows (repeats included), ``distinct_reviews`` distinct review ids, and
    ``gap`` is the shown count minus the distinct reviews. Reviews are counted per business map-side before the
    shuffle, then joined to the listings (one row per listing, none lost).
    """
    listings = raw.load_business_source(spark, source_dir).select(
        "business_id", F.col("review_count").alias("listed_reviews")
    )
    counted = review_fact(raw.load_all_reviews(spark, source_dir)).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("review_rows"), F.count_distinct("review_id").alias("distinct_reviews")
    )
    joined = listings.join(counted, "business_id", "left").fillna(0, subset=["review_rows", "distinct_reviews"])
    return joined.select(
        "business_id",
        "listed_reviews",
        "review_rows",
        "distinct_reviews",
        (F.col("listed_reviews") - F.col("distinct_reviews")).alias("gap"),
    )


BUSINESS_REVIEW_RECONCILIATION_SQL = warehouse_sql(
    """SELECT b.business_id, b.review_count AS listed_reviews, coalesce(r.n, 0) AS review_rows,
       coalesce(r.d, 0) AS distinct_reviews, b.review_count - coalesce(r.d, 0) AS gap
FROM businesses b
LEFT JOIN (SELECT business_id, count(*) AS n, count(DISTINCT review_id) AS d FROM review GROUP BY business_id) r
       ON r.business_id = b.business_id"""
)


def user_review_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per consumer: the review count on the user's profile against the reviews delivered for that user.

    ``review_rows`` counts review-fact rows (repeats included), ``distinct_reviews`` distinct review ids, and
    ``gap`` is the profile count minus the distinct reviews.
    """
    reviews = raw.load_all_reviews(spark, source_dir)
    consumers = consumer_dimension(raw.load_user_source(spark, source_dir), reviews)
    counted = review_fact(reviews).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("review_rows"), F.count_distinct("review_id").alias("distinct_reviews")
    )
    joined = consumers.join(counted, "user_id", "left").fillna(0, subset=["review_rows", "distinct_reviews"])
    return joined.select(
        "user_id",
        F.col("review_count").alias("listed_reviews"),
        "review_rows",
        "distinct_reviews",
        (F.col("review_count") - F.col("distinct_reviews")).alias("gap"),
    )


USER_REVIEW_RECONCILIATION_SQL = warehouse_sql(
    """SELECT c.user_id, c.review_count AS listed_reviews, coalesce(r.n, 0) AS review_rows,
       coalesce(r.d, 0) AS distinct_reviews, c.review_count - coalesce(r.d, 0) AS gap
FROM consumer c
LEFT JOIN (SELECT user_id, count(*) AS n, count(DISTINCT review_id) AS d FROM review GROUP BY user_id) r
       ON r.user_id = c.user_id"""
)


def checkin_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row of check-in export quality: lines, lines without business or times, empty lines, items, bad items.

    Each line is unpacked with its item positions (a line without times keeps one row), and line measures are
    counted on a line's first row. The whole report is one global aggregate, so every task sends a single row of
    partial counts and no item is shuffled.
    """
    lines = raw.load_checkin_source(spark, source_dir)
    items = lines.select("business_id", "date", F.posexplode_outer(F.split(F.col("date"), ",")).alias("pos", "item"))
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    present = F.col("item").isNotNull()
    return items.agg(
        F.count_if(first).alias("n_lines"),
        F.count_if(first & F.col("business_id").isNull()).alias("n_lines_without_business"),
        F.count_if(F.col("date").isNull()).alias("n_lines_without_times"),
        F.count_if(first & (F.col("date") == F.lit(""))).alias("n_empty_lines"),
        F.count_if(present).alias("n_items"),
        F.count_if(present & (item_day_key("item") == MALFORMED_DAY_ID)).alias("n_malformed_items"),
    )


CHECKIN_QUALITY_REPORT_SQL = warehouse_sql(
    """SELECT (SELECT count(*) FROM checkins) AS n_lines,
       (SELECT count(*) FROM checkins WHERE business_id IS NULL) AS n_lines_without_business,
       (SELECT count(*) FROM checkins WHERE "date" IS NULL) AS n_lines_without_times,
       (SELECT count(*) FROM checkins WHERE "date" = '') AS n_empty_lines,
       (SELECT count(*) FROM checkin_day) AS n_items,
       (SELECT count(*) FROM checkin_day WHERE d IS NULL) AS n_malformed_items"""
)


def review_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review export quality, one row per measure: rows, missing keys, repeated ids, references to unknown ids.

    Repeated ids and unknown references are counted from keys aggregated map-side first (one row per key and
    task), so a business or user with a very large share of the reviews costs no more than any other.
    """
    reviews = raw.load_all_reviews(spark, source_dir)
    business_ids = raw.load_business_source(spark, source_dir).select("business_id")
    user_ids = raw.load_user_source(spark, source_dir).select("user_id")

    def measure(name: str, df: DataFrame, value) -> DataFrame:
        return df.agg(value.cast("long").alias("n")).select(F.lit(name).alias("measure"), "n")

    def rows_of_unknown(key: str, known: DataFrame) -> DataFrame:
        per_key = reviews.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("k"))
        return per_key.join(known, key, "left_anti")

    basics = reviews.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("user_id").isNull()).alias("rows_without_user"),
        F.count_if(F.col("business_id").isNull()).alias("rows_without_business"),
        F.count_if(F.col("stars").isNull()).alias("rows_without_stars"),
        F.count_if(F.col("date").isNull()).alias("rows_without_date"),
    )
    names = ["rows", "rows_without_user", "rows_without_business", "rows_without_stars", "rows_without_date"]
    entries = ", ".join(f"'{n}', `{n}`" for n in names)
    one_scan = basics.selectExpr(f"stack({len(names)}, {entries}) AS (measure, n)").select(
        "measure", F.col("n").cast("long")
    )
    per_id = reviews.groupBy("review_id").agg(F.count(F.lit(1)).alias("k"))
    parts = [
        one_scan,
        measure("repeated_review_ids", per_id, F.count_if(F.col("k") > 1)),
        measure("rows_of_unknown_business", rows_of_unknown("business_id", business_ids),
                F.coalesce(F.sum("k"), F.lit(0))),
        measure("rows_of_unknown_user", rows_of_unknown("user_id", user_ids), F.coalesce(F.sum("k"), F.lit(0))),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


REVIEW_QUALITY_REPORT_SQL = """
SELECT 'rows' AS measure, count(*) AS n FROM reviews
UNION ALL SELECT 'rows_without_user', count(*) FROM reviews WHERE user_id IS NULL
UNION ALL SELECT 'rows_without_business', count(*) FROM reviews WHERE business_id IS NULL
UNION ALL SELECT 'rows_without_stars', count(*) FROM reviews WHERE stars IS NULL
UNION ALL SELECT 'rows_without_date', count(*) FROM reviews WHERE "date" IS NULL
UNION ALL SELECT 'repeated_review_ids', count(*) FROM (SELECT review_id FROM reviews GROUP BY review_id HAVING count(*) > 1)
UNION ALL SELECT 'rows_of_unknown_business', count(*) FROM reviews
    WHERE business_id IS NOT NULL AND business_id NOT IN (SELECT business_id FROM businesses)
UNION ALL SELECT 'rows_of_unknown_user', count(*) FROM reviews
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM reviewers)
"""


def consumer_cohort_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sign-up year and review year: consumers of that cohort who still write, their reviews and their share.

    ``cohort_size`` counts all consumers who signed up that year; those without a sign-up day are a cohort of their own.
    Repeated reviews count once, and reviews dated before the sign-up count like any other.
    """
    reviews = raw.load_all_reviews(spark, source_dir)
    consumers = consumer_dimension(raw.load_user_source(spark, source_dir), reviews).select(
        "user_id", F.year("member_since").alias("cohort_year")
    )
    sizes = consumers.groupBy(F.col("cohort_year").alias("size_year")).agg(F.count_distinct("user_id").alias("cohort_size"))
    written = review_fact(reviews).select("user_id", "review_id", year_of_key("date_id").alias("activity_year"))
    active = written.join(consumers, "user_id").groupBy("cohort_year", "activity_year").agg(
        F.count_distinct("user_id").alias("n_active"), F.count_distinct("review_id").alias("n_reviews")
    )
    return active.join(sizes, F.col("cohort_year").eqNullSafe(F.col("size_year"))).select(
        "cohort_year", "activity_year", "cohort_size", "n_active", "n_reviews",
        (F.col("n_active") / F.col("cohort_size")).alias("active_share"),
    )


CONSUMER_COHORT_ACTIVITY_SQL = warehouse_sql(
    """, cohort AS (SELECT user_id, year(member_since) AS y FROM consumer)
SELECT CAST(c.y AS INTEGER) AS cohort_year, CAST(r.date_id // 10000 AS INTEGER) AS activity_year,
       any_value(s.n) AS cohort_size, count(DISTINCT r.user_id) AS n_active, count(DISTINCT r.review_id) AS n_reviews,
       count(DISTINCT r.user_id) / any_value(s.n) AS active_share
FROM review r JOIN cohort c ON c.user_id = r.user_id
JOIN (SELECT y, count(*) AS n FROM cohort GROUP BY y) s ON s.y IS NOT DISTINCT FROM c.y
GROUP BY c.y, r.date_id // 10000"""
)
