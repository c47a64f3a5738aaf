"""Jobs that write the warehouse: full refresh, dashboard layout, key validation and SQL over the tables.

A full refresh writes ``visit`` first and reads it back, so the calendar and the business totals reuse the
counted check-ins instead of unpacking every check-in line again. Every table is replaced in full and its
content depends only on the inputs (day keys are computed, not numbered), so a run restarted after a failure
leaves the same tables as an uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from localpulse.functions.classify import CATEGORY_RULES, Rules
from localpulse.functions.columns import MALFORMED_DAY_ID
from localpulse.plans.warehouse import (
    TABLE_NAMES,
    Warehouse,
    business_dimension,
    business_visit_totals,
    consumer_dimension,
    date_dimension,
    open_exports,
    open_warehouse,
    review_fact,
    visit_fact,
    warehouse_sql,
)
from localpulse.session import work_path
from localpulse.sources.layout import (
    DASHBOARD_LAYOUT,
    REFRESH_LAYOUT,
    TableLayout,
    row_counts,
    run_concurrently,
    with_year_partition,
    write_table,
)


def refresh_warehouse(
    spark: SparkSession,
    source,
    root: str,
    layout: Mapping[str, TableLayout] = REFRESH_LAYOUT,
    rules: Rules = CATEGORY_RULES,
    parallel: int = 4,
) -> Warehouse:
    """Builds all five tables and writes them under ``root``.

    ``source`` is a folder of Parquet exports or a ``RawExports`` (any formats, database reads included). The
    visit fact is written first; the other four tables depend only on it and the exports, so they are written
    as ``parallel`` concurrent jobs.
    """
    root = root.rstrip("/")
    exports = open_exports(spark, source)
    checkins, reviews = exports.checkins, exports.reviews

    def write(name: str, df: DataFrame) -> DataFrame:
        table_layout = layout.get(name, TableLayout())
        if "year" in table_layout.partition_by:
            df = with_year_partition(df)
        write_table(df, f"{root}/{name}", table_layout)
        return spark.read.parquet(f"{root}/{name}")

    visit = write("visit", visit_fact(checkins))
    totals = business_visit_totals(visit)
    rest = {
        "review": review_fact(reviews),
        "date_detail": date_dimension(checkins, reviews, visit=visit.select("date_id")),
        "business": business_dimension(exports.businesses, totals, exports.tips, rules),
        "consumer": consumer_dimension(exports.users, reviews),
    }
    run_concurrently({name: (lambda n=name, df=df: write(n, df)) for name, df in rest.items()}, parallel)
    return Warehouse.load(spark, root)


def build_warehouse(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Full refresh of the five warehouse tables; one row per written table with its row count.

    ``target`` defaults to a folder of this job under the session's shared work folder.
    """
    root = target or work_path(spark, "warehouse", source_dir)
    refresh_warehouse(spark, source_dir, root)
    return row_counts(spark, root, TABLE_NAMES)


def refresh_from_exports(
    spark: SparkSession, source, target: str, layout: Mapping[str, TableLayout] = REFRESH_LAYOUT
) -> DataFrame:
    """Full refresh from exports in any format; ``stage, name, n_rows`` of each source read and each table written.

    ``source`` is a folder of Parquet exports or a ``RawExports``. Sources are counted with every record they hold.
    """
    exports = open_exports(spark, source)
    refresh_warehouse(spark, exports, target, layout)
    result = row_counts(spark, target, TABLE_NAMES).select(F.lit("written").alias("stage"), F.col("table_name").alias("name"), "n_rows")
    for name, df in exports.named().items():
        counted = df.agg(F.count(F.lit(1)).alias("n_rows"))
        result = result.unionByName(counted.select(F.lit("read").alias("stage"), F.lit(name).alias("name"), "n_rows"))
    return result


def write_warehouse_layout(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Writes the warehouse laid out for the dashboards; one row per table: rows written and layout.

    Facts get a folder per year, the business dimension is clustered by city. Read it back with
    ``Warehouse.load`` and pass that to any dashboard query.
    """
    root = target or work_path(spark, "warehouse_layout", source_dir)
    refresh_warehouse(spark, source_dir, root, layout=DASHBOARD_LAYOUT)
    counts = row_counts(spark, root, TABLE_NAMES)
    described = [
        F.when(F.col("table_name") == name, F.lit(DASHBOARD_LAYOUT[name].describe())) for name in TABLE_NAMES
    ]
    return counts.withColumn("layout", F.coalesce(*described))


# ---------------------------------------------------------------------------------------------------------------
# Key validation


def _pre_counted(df: DataFrame, key: str) -> DataFrame:
    """Rows per key, aggregated map-side so that anti-joins shuffle one row per key and task."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def _violations(name: str, df: DataFrame, counted: bool = False) -> DataFrame:
    measure = F.coalesce(F.sum("n"), F.lit(0)).cast("long") if counted else F.count(F.lit(1))
    return df.agg(measure.alias("n_violations")).select(F.lit(name).alias("check_name"), "n_violations")


def key_violations(wh: Warehouse) -> DataFrame:
    """One row per check with its number of violations; 0 means the warehouse keeps that rule."""
    business_ids = wh.business.select("business_id")
    user_ids = wh.consumer.select("user_id")
    days = wh.date_detail.select("date_id")
    review_by_business = _pre_counted(wh.review, "business_id")
    review_by_user = _pre_counted(wh.review, "user_id")
    visit_by_business = _pre_counted(wh.visit, "business_id")
    fact_days = _pre_counted(wh.review.select("date_id").unionByName(wh.visit.select("date_id")), "date_id")
    checks = [
        _violations("review_unknown_business", review_by_business.join(business_ids, "business_id", "left_anti"), True),
        _violations("review_unknown_user", review_by_user.join(user_ids, "user_id", "left_anti"), True),
        _violations("review_repeated_id", _pre_counted(wh.review, "review_id").where(F.col("n") > 1)),
        _violations("visit_unknown_business", visit_by_business.join(business_ids, "business_id", "left_anti"), True),
        _violations("visit_malformed_day", wh.visit.where(F.col("date_id") == MALFORMED_DAY_ID)),
        _violations("fact_unknown_date", fact_days.join(days, "date_id", "left_anti"), True),
        _violations("business_repeated_id", _pre_counted(wh.business, "business_id").where(F.col("n") > 1)),
        _violations(
            "visit_repeated_key",
            wh.visit.groupBy("business_id", "date_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1),
        ),
    ]
    result = checks[0]
    for check in checks[1:]:
        result = result.unionByName(check)
    return result


def validate_warehouse_keys(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Builds and writes the warehouse, then checks keys and references on the written tables.

    ``target`` defaults to this job's own folder under the shared work folder, apart from ``build_warehouse``'s.
    """
    root = target or work_path(spark, "validated_warehouse", source_dir)
    wh = refresh_warehouse(spark, source_dir, root)
    return key_violations(wh)


VALIDATE_WAREHOUSE_KEYS_SQL = warehouse_sql(
    """SELECT 'review_unknown_business' AS check_name, count(*) AS n_violations FROM review
    WHERE business_id NOT IN (SELECT business_id FROM business WHERE business_id IS NOT NULL)
UNION ALL SELECT 'review_unknown_user', count(*) FROM review
    WHERE user_id NOT IN (SELECT user_id FROM consumer WHERE user_id IS NOT NULL)
UNION ALL SELECT 'review_repeated_id', count(*) FROM (SELECT review_id FROM review GROUP BY review_id HAVING count(*) > 1)
UNION ALL SELECT 'visit_unknown_business', count(*) FROM visit
    WHERE business_id NOT IN (SELECT business_id FROM business WHERE business_id IS NOT NULL)
UNION ALL SELECT 'visit_malformed_day', count(*) FROM visit WHERE date_id = -1
UNION ALL SELECT 'fact_unknown_date', count(*) FROM (SELECT date_id FROM review UNION ALL SELECT date_id FROM visit)
    WHERE date_id NOT IN (SELECT date_id FROM date_detail)
UNION ALL SELECT 'business_repeated_id', count(*) FROM (SELECT business_id FROM business GROUP BY business_id HAVING count(*) > 1)
UNION ALL SELECT 'visit_repeated_key', count(*) FROM (SELECT business_id, date_id FROM visit GROUP BY business_id, date_id HAVING count(*) > 1)"""
)

BUILD_WAREHOUSE_SQL = warehouse_sql(
    """SELECT 'date_detail' AS table_name, count(*) AS n_rows FROM date_detail
UNION ALL SELECT 'review', count(*) FROM review
UNION ALL SELECT 'visit', count(*) FROM visit
UNION ALL SELECT 'business', count(*) FROM business
UNION ALL SELECT 'consumer', count(*) FROM consumer"""
)


# ---------------------------------------------------------------------------------------------------------------
# SQL over the warehouse tables

# Default statement of query_views_sql: visits per main category and year in one city, through the views.
CITY_VISITS_BY_CATEGORY_VIEWS_SQL = """
SELECT d.year, b.main_category, sum(v.nb_visits) AS visits
FROM visit v
JOIN business b ON b.business_id = v.business_id
JOIN date_detail d ON d.date_id = v.date_id
WHERE b.city = :city
GROUP BY d.year, b.main_category
"""


def register_views(wh: Warehouse, prefix: str = "") -> list[str]:
    """Registers the five tables as session temporary views named after them (with an optional prefix)."""
    names = []
    for name, df in wh.tables().items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names


def query_views_sql(
    spark: SparkSession,
    source,
    sql: str = CITY_VISITS_BY_CATEGORY_VIEWS_SQL,
    args: Mapping[str, object] | None = None,
    prefix: str = "",
) -> DataFrame:
    """Runs caller-given Spark SQL over the warehouse tables registered as views (named ``prefix`` + table).

    Parameters are bound by name (``:city``), never pasted into the text. The statement is planned by Catalyst
    like any DataFrame query.
    """
    register_views(open_warehouse(spark, source), prefix)
    bound = dict(args) if args is not None else ({"city": "cleveland"} if ":city" in sql else None)
    return spark.sql(sql, args=bound)


QUERY_VIEWS_SQL_SQL = warehouse_sql(
    """SELECT d.year, b.main_category, CAST(sum(v.nb_visits) AS BIGINT) AS visits
FROM visit v JOIN business b ON b.business_id = v.business_id JOIN date_detail d ON d.date_id = v.date_id
WHERE b.city = 'cleveland' GROUP BY d.year, b.main_category"""
)
