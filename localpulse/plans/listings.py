"""Jobs that complete and compare the listings themselves: missing locations, and probable duplicates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from localpulse.functions.columns import empty_to_null, normalize_city
from localpulse.operators.nearest import AXES, has_position, nearest_with_value, sphere_point
from localpulse.sources import raw

LOCATION_FIELDS = ("city", "postal_code")


def fill_from_nearest(listing: DataFrame, fields: tuple[str, ...] = LOCATION_FIELDS) -> DataFrame:
    """``business_id``, and each field with the id of the business it came from in ``<field>_from``.

    A missing value is taken from the nearest business that has one, whatever the distance; each field may come from another
    business. Rows without a usable position neither give nor receive. Values that are present never change.
    """
    columns = ["business_id", *fields]
    placed = listing.where(has_position()).select(*columns, *sphere_point())
    kinds = [
        placed.select(F.lit(field).alias("kind"), *AXES, F.col("business_id").alias("from_id"), F.col(field).alias("value"))
        for field in fields
    ]
    rows = reduce(DataFrame.unionByName, kinds)
    missing = rows.where(F.col("value").isNull()).drop("value")
    nearest = nearest_with_value(missing, rows.where(F.col("value").isNotNull()))
    found = missing.withColumnRenamed("from_id", "business_id").join(nearest, ["kind", *AXES])
    filled = listing.select(*columns)
    for field in fields:
        given = found.where(F.col("kind") == field).select(
            "business_id", F.col("value").alias(f"{field}_given"), F.col("from_id").alias(f"{field}_from")
        )
        filled = filled.join(given, "business_id", "left")
    values = [F.coalesce(field, f"{field}_given").alias(field) for field in fields]
    return filled.select("business_id", *values, *(f"{field}_from" for field in fields))


def fill_missing_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing cities and postal codes of businesses, each recovered from the nearest business that has one."""
    listing = raw.load_business_source(spark, source_dir)
    cleaned = listing.withColumns({"city": normalize_city("city"), "postal_code": empty_to_null("postal_code")})
    return fill_from_nearest(cleaned)


FILL_MISSING_LOCATIONS_SQL = """
WITH place AS (
    SELECT business_id, nullif(replace(lower(city), ' ', ''), '') AS city, nullif(postal_code, '') AS postal_code,
           latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AS placed,
           cos(radians(latitude)) * cos(radians(longitude)) AS x, cos(radians(latitude)) * sin(radians(longitude)) AS y,
           sin(radians(latitude)) AS z
    FROM businesses
),
pair AS (
    SELECT a.business_id, b.business_id AS other, b.city, b.postal_code,
           round(sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2 + (a.z - b.z) ** 2), 13) AS distance
    FROM place a JOIN place b ON a.placed AND b.placed AND (a.city IS NULL OR a.postal_code IS NULL)
),
nearest AS (
    SELECT business_id,
           first(other ORDER BY distance, other) FILTER (WHERE city IS NOT NULL) AS city_from,
           first(other ORDER BY distance, other) FILTER (WHERE postal_code IS NOT NULL) AS postal_from
    FROM pair GROUP BY business_id
)
SELECT p.business_id, coalesce(p.city, c.city) AS city, coalesce(p.postal_code, d.postal_code) AS postal_code,
       CASE WHEN p.city IS NULL THEN n.city_from END AS city_from,
       CASE WHEN p.postal_code IS NULL THEN n.postal_from END AS postal_code_from
FROM place p LEFT JOIN nearest n ON n.business_id = p.business_id
LEFT JOIN place c ON c.business_id = n.city_from LEFT JOIN place d ON d.business_id = n.postal_from
"""
