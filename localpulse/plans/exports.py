"""Exports: the category audit for people who tune the classifier, and the typed business table for a database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from localpulse.functions.classify import CATEGORY_RULES, Rules, category_label
from localpulse.plans.refresh import refresh_warehouse
from localpulse.plans.warehouse import build_business_dimension, warehouse_sql
from localpulse.session import work_path
from localpulse.sources import raw
from localpulse.sources.jdbc import typed_business_export, write_jdbc_typed, write_warehouse_jdbc
from localpulse.sources.layout import REFRESH_LAYOUT, write_warehouse

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("categories", T.StringType()),
        T.StructField("main_category", T.StringType()),
    ]
)


def export_category_audit(
    spark: SparkSession, source_dir: str, target: str | None = None, rules: Rules = CATEGORY_RULES
) -> DataFrame:
    """Writes each listing's raw categories beside its main category as JSON Lines; returns the rows written.

    Listings without categories are left out. The audit replaces any earlier one at ``target``.
    """
    path = target or work_path(spark, "category_audit", source_dir)
    businesses = raw.load_business_source(spark, source_dir).where(F.col("categories").isNotNull())
    audit = businesses.select("business_id", "categories", category_label("categories", rules).alias("main_category"))
    audit.write.mode("overwrite").json(path)
    return spark.read.schema(AUDIT_SCHEMA).json(path)


EXPORT_CATEGORY_AUDIT_SQL = warehouse_sql(
    """SELECT b.business_id, s.categories, b.main_category
FROM business b JOIN businesses s USING (business_id) WHERE s.categories IS NOT NULL"""
)


def export_warehouse_typed(
    spark: SparkSession,
    source_dir: str,
    url: str | None = None,
    table: str = "business",
    properties: Mapping[str, str] | None = None,
    target: str | None = None,
) -> DataFrame:
    """Exports the business dimension with fixed column types and returns the rows as written.

    With a JDBC ``url`` the target table is replaced and created with the declared types (decimal(20,10)
    coordinates and rating, bigint counts, int flags). Without one, the typed table is written as Parquet at
    ``target``, which keeps the same types.
    """
    business = build_business_dimension(spark, source_dir)
    if url:
        write_jdbc_typed(business, url, table, properties)
        return spark.read.jdbc(url, table, properties=dict(properties or {}))
    path = target or work_path(spark, "typed_export", source_dir)
    typed_business_export(business).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


EXPORT_WAREHOUSE_TYPED_SQL = warehouse_sql(
    """SELECT business_id, name, main_category, address, postal_code, city, state,
       CAST(latitude AS DECIMAL(20,10)) AS latitude, CAST(longitude AS DECIMAL(20,10)) AS longitude,
       CAST(avg_stars AS DECIMAL(20,10)) AS avg_stars, review_count, is_open, nb_visits, nb_tips,
       is_open_monday, is_open_tuesday, is_open_wednesday, is_open_thursday, is_open_friday, is_open_saturday,
       is_open_sunday
FROM business"""
)


def _described(name: str, published: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """One row per column of a published table: its type, the table's rows and those where it is NULL."""
    columns = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(kind).alias("column_type"),
            F.count_if(F.col(column).isNull()).alias("n_null"),
        )
        for column, kind in types.items()
    ]
    counted = published.agg(F.count(F.lit(1)).alias("n_rows"), F.array(*columns).alias("columns"))
    return counted.select("n_rows", F.explode("columns").alias("c")).select(
        F.lit(name).alias("table_name"), "c.column_name", "c.column_type", "n_rows", "c.n_null"
    )


def publish_warehouse(
    spark: SparkSession,
    source,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
    target: str | None = None,
) -> DataFrame:
    """Publishes the five warehouse tables for the dashboards; one row per published column with its type and counts.

    The tables are built and written once, then published from there. With a JDBC ``url`` each replaces the database
    table of its name; without one, the Parquet table of its name in ``target``. Coordinates and the rating in
    ``business`` become decimal(20,10). ``source`` is a folder of Parquet exports or a ``RawExports``, which needs a
    ``target`` of its own.
    """
    if target is None and not isinstance(source, str):
        raise ValueError("name a target: only a source folder has a work folder of its own")
    root = (target or work_path(spark, "published_warehouse", source)).rstrip("/")
    built = refresh_warehouse(spark, source, f"{root}_build").tables()
    tables = built | {"business": typed_business_export(built["business"])}
    if url:
        write_warehouse_jdbc(built, url, properties)
        published = {name: spark.read.jdbc(url, name, properties=dict(properties or {})) for name in tables}
    else:
        write_warehouse(tables, root, REFRESH_LAYOUT)
        published = {name: spark.read.parquet(f"{root}/{name}") for name in tables}
    manifests = [_described(name, published[name], dict(df.dtypes)) for name, df in tables.items()]
    result = manifests[0]
    for manifest in manifests[1:]:
        result = result.unionByName(manifest)
    return result


_PUBLISHED_COLUMNS = {
    "date_detail": "date date, date_id bigint, year int, month int, day int, week_number int, day_of_week int",
    "review": "review_id string, user_id string, business_id string, stars double, date_id bigint",
    "visit": "business_id string, date_id bigint, visit_id string, nb_visits bigint",
    "business": "business_id string, name string, main_category string, address string, postal_code string, city string, "
    "state string, latitude decimal(20.10), longitude decimal(20.10), avg_stars decimal(20.10), review_count bigint, "
    "is_open bigint, nb_visits bigint, nb_tips bigint, is_open_monday int, is_open_tuesday int, is_open_wednesday int, "
    "is_open_thursday int, is_open_friday int, is_open_saturday int, is_open_sunday int",
    "consumer": "user_id string, review_count bigint, member_since date",
}
PUBLISH_WAREHOUSE_SQL = warehouse_sql(
    " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{kind.replace('.', ',')}' AS column_type, "
        f'count(*) AS n_rows, count(*) - count("{column}") AS n_null FROM {table}'
        for table, columns in _PUBLISHED_COLUMNS.items()
        for column, kind in (entry.split(" ") for entry in columns.split(", "))
    )
)
