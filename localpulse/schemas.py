"""Declared schemas of the raw exports and of the warehouse tables.

Raw exports are always read with these schemas, never inferred: a field missing from every record then reads
as NULL instead of failing to resolve, and fields outside the schema (such as business attributes) are ignored.
"""

from __future__ import annotations

from pyspark.sql import types as T

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

HOURS = T.StructType([T.StructField(day, T.StringType()) for day in WEEKDAYS])

BUSINESS_SOURCE = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("is_open", T.LongType()),
        T.StructField("categories", T.StringType()),
        T.StructField("hours", HOURS),
    ]
)

CHECKIN_SOURCE = T.StructType(
    [T.StructField("business_id", T.StringType()), T.StructField("date", T.StringType())]
)

TIP_SOURCE = T.StructType([T.StructField("business_id", T.StringType())])

REVIEW_SOURCE = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("date", T.DateType()),
    ]
)

USER_SOURCE = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("member_since", T.DateType()),
    ]
)

DATE_DETAIL = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("date_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("week_number", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
    ]
)

REVIEW_FACT = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("date_id", T.LongType()),
    ]
)

VISIT_FACT = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("date_id", T.LongType()),
        T.StructField("visit_id", T.StringType()),
        T.StructField("nb_visits", T.LongType()),
    ]
)

OPEN_DAY_COLUMNS = tuple(f"is_open_{day.lower()}" for day in WEEKDAYS)

BUSINESS_DIMENSION_COLUMNS = (
    "business_id",
    "name",
    "main_category",
    "address",
    "postal_code",
    "city",
    "state",
    "latitude",
    "longitude",
    "avg_stars",
    "review_count",
    "is_open",
    "nb_visits",
    "nb_tips",
    *OPEN_DAY_COLUMNS,
)

CONSUMER_COLUMNS = ("user_id", "review_count", "member_since")

# File name of each raw export inside a source folder, by format.
RAW_TABLES = ("businesses", "reviewers", "reviews", "checkins", "tips")
