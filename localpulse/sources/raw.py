"""Readers of the five raw exports, always with their declared schemas.

A source folder holds one file or folder per export, named after the export with the format as extension
(``businesses.parquet``, ``checkins.json``, ``tips.csv`` ...). Production exports arrive as JSON Lines (business
listing, check-ins), CSV (tips) and database tables (reviews, users, see ``jdbc``); Parquet copies of any of them
read the same way.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from localpulse.schemas import BUSINESS_SOURCE, CHECKIN_SOURCE, REVIEW_SOURCE, TIP_SOURCE, USER_SOURCE
from localpulse.sources import jdbc


def source_path(source_dir: str, table: str, fmt: str = "parquet") -> str:
    """Location of one raw export inside a source folder."""
    return f"{source_dir.rstrip('/')}/{table}.{fmt}"


def read_declared(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Reads a JSON Lines or Parquet export with a declared schema: no inference, unknown fields ignored."""
    reader = spark.read.schema(schema)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    return reader.format(fmt).load(path)


def read_business_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Business listing: ids, names, address parts, position, rating, counts, categories and opening hours.

    ``hours`` is read as a struct of seven nullable weekday strings, so a weekday absent from every record
    reads as NULL rather than failing to resolve; ``attributes`` and other fields are not read.
    """
    return read_declared(spark, path, BUSINESS_SOURCE, fmt)


def read_checkin_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Check-in export: a business id and its packed, comma-separated list of check-in times."""
    return read_declared(spark, path, CHECKIN_SOURCE, fmt)


def read_tip_export(spark: SparkSession, path: str, fmt: str = "parquet", multi_line: bool = True) -> DataFrame:
    """Tip export reduced to the business each tip is about; one row per tip record.

    CSV exports take their column names from the header. Quoted values may hold commas, doubled quotes and
    newlines, so multi-line parsing is on by default; such a file cannot be split between tasks, so exports
    known to be single-line can turn it off to parallelise the read.
    """
    if fmt == "csv":
        df = (
            spark.read.option("header", True)
            .option("multiLine", multi_line)
            .option("quote", '"')
            .option("escape", '"')
            .option("inferSchema", False)
            .csv(path)
        )
        return df.select(F.col("business_id").cast("string").alias("business_id"))
    return read_declared(spark, path, TIP_SOURCE, fmt)


def read_review_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Review table copy: review, user and business ids, stars and day."""
    return read_declared(spark, path, REVIEW_SOURCE, fmt)


def read_user_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """User table copy: user id, the profile's review count and the sign-up day."""
    return read_declared(spark, path, USER_SOURCE, fmt)


def load_business_source(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """The business listing of a source folder, with its declared schema."""
    return read_business_export(spark, source_path(source_dir, "businesses", fmt), fmt)


def load_checkin_source(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """The check-in export of a source folder, with its declared schema; repeated lines are kept."""
    return read_checkin_export(spark, source_path(source_dir, "checkins", fmt), fmt)


def load_tip_source(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """The business id of every tip of a source folder, repeats and NULLs kept."""
    return read_tip_export(spark, source_path(source_dir, "tips", fmt), fmt)


def load_review_source(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Reviews that name a business.

    The ``business_id IS NOT NULL`` filter reaches the Parquet scan as a pushed filter; against the operational
    database the same selection is sent as a subquery (see ``jdbc.read_reviews_jdbc``).
    """
    reviews = read_review_export(spark, source_path(source_dir, "reviews", fmt), fmt)
    return reviews.where(F.col("business_id").isNotNull())


def load_user_source(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """The user accounts of a source folder: user id, review count and sign-up day."""
    return read_user_export(spark, source_path(source_dir, "reviewers", fmt), fmt)


def load_all_reviews(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Every review record, including those with no business (they still prove their author is active)."""
    return read_review_export(spark, source_path(source_dir, "reviews", fmt), fmt)


@dataclass(frozen=True)
class RawExports:
    """The five raw inputs of the warehouse as DataFrames with their declared schemas.

    ``reviews`` holds every review record (also those without a business); build it with ``read`` from a source
    folder, or from any readers, e.g. ``jdbc.read_all_reviews_jdbc``.
    """

    businesses: DataFrame
    checkins: DataFrame
    tips: DataFrame
    reviews: DataFrame
    users: DataFrame

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        source_dir: str,
        formats: Mapping[str, str] | None = None,
        locations: Mapping[str, str] | None = None,
    ) -> RawExports:
        """Reads each export in its format (``parquet`` unless named in ``formats``) from ``source_dir``.

        ``formats`` maps export names (businesses, checkins, tips, reviews, reviewers) to ``json``, ``csv`` or
        ``parquet``, e.g. ``{"businesses": "json", "checkins": "json", "tips": "csv"}`` for production exports.
        ``locations`` maps those that stand elsewhere to their own path. Reviews and reviewers in the operational
        database have the format ``jdbc`` and its URL as location.
        """
        formats, locations = dict(formats or {}), dict(locations or {})

        def read(name: str, reader, database_reader=None) -> DataFrame:
            fmt = formats.get(name, "parquet")
            if fmt == "jdbc":
                if database_reader is None or name not in locations:
                    raise ValueError(f"{name}: only reviews and reviewers are read from a database, given by its URL")
                return database_reader(spark, locations[name])
            return reader(spark, locations.get(name) or source_path(source_dir, name, fmt), fmt)

        return cls(
            businesses=read("businesses", read_business_export),
            checkins=read("checkins", read_checkin_export),
            tips=read("tips", read_tip_export),
            reviews=read("reviews", read_review_export, jdbc.read_all_reviews_jdbc),
            users=read("reviewers", read_user_export, jdbc.read_users_jdbc),
        )

    def named(self) -> dict[str, DataFrame]:
        """The exports by the names of their files."""
        return {
            "businesses": self.businesses,
            "reviewers": self.users,
            "reviews": self.reviews,
            "checkins": self.checkins,
            "tips": self.tips,
        }


# Reference SQL (DuckDB) of the load jobs over the exports registered as views named after them.
LOAD_BUSINESS_SOURCE_SQL = (
    "SELECT business_id, name, address, city, state, postal_code, latitude, longitude, stars, review_count, "
    "is_open, categories, hours FROM businesses"
)
LOAD_CHECKIN_SOURCE_SQL = "SELECT business_id, \"date\" FROM checkins"
LOAD_TIP_SOURCE_SQL = "SELECT business_id FROM tips"
LOAD_REVIEW_SOURCE_SQL = (
    "SELECT review_id, user_id, business_id, stars, \"date\" FROM reviews WHERE business_id IS NOT NULL"
)
