"""Duplicate-listing jobs: merges by one match key, fact re-pointing, clusters, and a deduplicated warehouse.

The regular warehouse keeps duplicates as they are; these jobs are run on demand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from localpulse.functions.classify import CATEGORY_RULES, Rules
from localpulse.operators.dedupe import (
    ADDRESS_KEY,
    LOCATION_KEY,
    duplicate_clusters,
    match_key,
    merge_duplicates,
    merge_groups,
    regroup_visits,
    remap_business_ids,
    survivor_map,
)
from localpulse.plans.warehouse import (
    TABLE_NAMES,
    business_dimension,
    business_visit_totals,
    consumer_dimension,
    date_dimension,
    open_exports,
    review_fact,
    visit_fact,
    warehouse_sql,
)
from localpulse.session import work_path
from localpulse.sources import raw
from localpulse.sources.layout import REFRESH_LAYOUT, row_counts, run_concurrently, write_table


def merge_duplicates_by_address(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merges listings that share name and address (exact text)."""
    return merge_duplicates(raw.load_business_source(spark, source_dir), ADDRESS_KEY)


def merge_duplicates_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merges listings that share name and exact coordinates."""
    return merge_duplicates(raw.load_business_source(spark, source_dir), LOCATION_KEY)


def _merge_sql(key_present: str, key: str) -> str:
    return f"""
WITH keyed AS (SELECT * FROM businesses WHERE {key_present}),
g AS (
    SELECT min(business_id) AS survivor, avg(stars) AS stars, CAST(avg(review_count) AS DOUBLE) AS review_count,
           string_agg(categories, ',' ORDER BY categories) AS categories
    FROM keyed GROUP BY {key}
)
SELECT f.business_id, f.name, f.address, f.city, f.state, f.postal_code, f.latitude, f.longitude, g.stars,
       g.review_count, f.is_open, g.categories, f.hours
FROM g JOIN businesses f ON f.business_id = g.survivor
UNION ALL
SELECT business_id, name, address, city, state, postal_code, latitude, longitude, stars,
       CAST(review_count AS DOUBLE), is_open, categories, hours
FROM businesses WHERE NOT ({key_present})
"""


MERGE_DUPLICATES_BY_ADDRESS_SQL = _merge_sql("name IS NOT NULL AND address IS NOT NULL", "name, address")
MERGE_DUPLICATES_BY_LOCATION_SQL = _merge_sql(
    "name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL", "name, latitude, longitude"
)


def remap_review_keys(spark: SparkSession, source_dir: str, match: str = "address") -> DataFrame:
    """Review facts pointed at the surviving listing of their business's duplicate group."""
    moved = survivor_map(raw.load_business_source(spark, source_dir), match_key(match))
    return remap_business_ids(review_fact(raw.load_all_reviews(spark, source_dir)), moved)


def remap_visit_keys(spark: SparkSession, source_dir: str, match: str = "address") -> DataFrame:
    """Visit facts pointed at the surviving listing, daily counts re-added per (business_id, date_id)."""
    moved = survivor_map(raw.load_business_source(spark, source_dir), match_key(match))
    return regroup_visits(remap_business_ids(visit_fact(raw.load_checkin_source(spark, source_dir)), moved))


_SURVIVOR_SQL = """
survivor AS (
    SELECT business_id, min(business_id) OVER (PARTITION BY name, address) AS survivor_id
    FROM businesses WHERE name IS NOT NULL AND address IS NOT NULL
)"""

REMAP_REVIEW_KEYS_SQL = warehouse_sql(
    f""",{_SURVIVOR_SQL}
SELECT r.review_id, r.user_id, coalesce(s.survivor_id, r.business_id) AS business_id, r.stars, r.date_id
FROM review r LEFT JOIN survivor s ON s.business_id = r.business_id"""
)

REMAP_VISIT_KEYS_SQL = warehouse_sql(
    f""",{_SURVIVOR_SQL}
SELECT business_id, date_id, business_id || ':' || CAST(date_id AS VARCHAR) AS visit_id,
       CAST(sum(nb_visits) AS BIGINT) AS nb_visits
FROM (SELECT coalesce(s.survivor_id, v.business_id) AS business_id, v.date_id, v.nb_visits
      FROM visit v LEFT JOIN survivor s ON s.business_id = v.business_id)
GROUP BY business_id, date_id"""
)


def duplicate_business_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicate clusters linked by shared name plus address or shared name plus position, chained."""
    return duplicate_clusters(raw.load_business_source(spark, source_dir), (ADDRESS_KEY, LOCATION_KEY))


def build_deduplicated_warehouse(
    spark: SparkSession, source, target: str | None = None, rules: Rules = CATEGORY_RULES
) -> DataFrame:
    """Writes a warehouse in which each duplicate cluster is one listing; one row per table with its rows.

    Clusters chain both match keys. Each cluster becomes one listing (merged as in ``merge_groups``, its review
    count rounded to a whole number) under the cluster's smallest id, and reviews, check-ins and tips of the
    other members are re-pointed to it before the facts and totals are built. Calendar and consumers are the
    same as in the regular warehouse. ``source`` is a folder of Parquet exports or a ``RawExports``.
    """
    exports = open_exports(spark, source)
    root = (target or work_path(spark, "deduplicated_warehouse", str(source))).rstrip("/")
    businesses = exports.businesses
    clusters = duplicate_clusters(businesses, (ADDRESS_KEY, LOCATION_KEY))
    write_table(clusters, f"{root}/_clusters")
    clusters = spark.read.parquet(f"{root}/_clusters")
    moved = clusters.where(F.col("cluster_id") != F.col("business_id")).select(
        "business_id", F.col("cluster_id").alias("survivor_id")
    )
    merged = merge_groups(businesses.join(clusters.select("business_id", "cluster_id"), "business_id"), ["cluster_id"])
    merged = merged.withColumn("review_count", F.round("review_count").cast("long"))

    checkins, reviews = exports.checkins, exports.reviews
    tips = remap_business_ids(exports.tips, moved)

    def write(name: str, df: DataFrame) -> DataFrame:
        write_table(df, f"{root}/{name}", REFRESH_LAYOUT[name])
        return spark.read.parquet(f"{root}/{name}")

    visit = write("visit", regroup_visits(remap_business_ids(visit_fact(checkins), moved)))
    rest = {
        "review": remap_business_ids(review_fact(reviews), moved),
        "date_detail": date_dimension(checkins, reviews, visit=visit),
        "business": business_dimension(merged, business_visit_totals(visit), tips, rules),
        "consumer": consumer_dimension(exports.users, reviews),
    }
    run_concurrently({name: (lambda n=name, df=df: write(n, df)) for name, df in rest.items()})
    return row_counts(spark, root, TABLE_NAMES)
