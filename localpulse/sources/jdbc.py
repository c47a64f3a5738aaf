"""Database sources and sinks over JDBC.

Reads push work into the database: the caller's SQL is sent as a subquery, so the database evaluates filters and
joins and only the selected rows travel. A read is split into parallel tasks either by ranges of a numeric
column (``partitioning``) or by a list of WHERE clauses (``predicates``, the way to split on string keys).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Subquery selecting the reviews that name a business, evaluated by the operational database.
REVIEWS_WITH_BUSINESS_SQL = (
    "SELECT review_id, user_id, business_id, stars, date FROM {table} WHERE business_id IS NOT NULL"
)

# The same of every review: one without a business still shows that its author is active.
ALL_REVIEWS_SQL = "SELECT review_id, user_id, business_id, stars, date FROM {table}"

USERS_SQL = "SELECT user_id, review_count, member_since FROM {table}"

# Subquery selecting the users who wrote at least one review, evaluated by the operational database.
ACTIVE_USERS_SQL = (
    "SELECT DISTINCT u.user_id, u.review_count, u.member_since FROM {users} u "
    "JOIN {reviews} r ON r.user_id = u.user_id"
)


@dataclass(frozen=True)
class RangePartitioning:
    """Parallel read by ranges of a numeric, date or timestamp column."""

    column: str
    lower_bound: int | str
    upper_bound: int | str
    num_partitions: int


def hash_bucket_predicates(expression: str, buckets: int) -> list[str]:
    """WHERE clauses that split a read into ``buckets`` disjoint parts by a database-side hash.

    ``expression`` must give a non-negative integer per row in the database's own SQL, for example
    ``abs(hashtext(review_id))`` in PostgreSQL or ``ora_hash(review_id)`` in Oracle; the clauses are
    ``mod(expression, buckets) = i``. Together they cover every row exactly once, which is how string keys such as
    review ids are read in parallel.
    """
    return [f"mod({expression}, {buckets}) = {i}" for i in range(buckets)]


def read_jdbc_query(
    spark: SparkSession,
    url: str,
    sql: str,
    properties: Mapping[str, str] | None = None,
    partitioning: RangePartitioning | None = None,
    predicates: Sequence[str] | None = None,
    fetch_size: int = 10000,
) -> DataFrame:
    """Rows of ``sql`` as evaluated by the database, read by one task or in parallel.

    Range bounds only decide the split, never filter: every row is read exactly once whatever the bounds.
    """
    props = {"fetchsize": str(fetch_size), **dict(properties or {})}
    table = f"({sql}) q"
    if predicates:
        return spark.read.jdbc(url, table, predicates=list(predicates), properties=props)
    if partitioning:
        return spark.read.jdbc(
            url,
            table,
            column=partitioning.column,
            lowerBound=partitioning.lower_bound,
            upperBound=partitioning.upper_bound,
            numPartitions=partitioning.num_partitions,
            properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)


def read_reviews_jdbc(
    spark: SparkSession,
    url: str,
    properties: Mapping[str, str] | None = None,
    table: str = "review",
    partitioning: RangePartitioning | None = None,
    predicates: Sequence[str] | None = None,
) -> DataFrame:
    """Reviews that name a business, filtered by the database."""
    sql = REVIEWS_WITH_BUSINESS_SQL.format(table=table)
    return read_jdbc_query(spark, url, sql, properties, partitioning, predicates)


def read_all_reviews_jdbc(
    spark: SparkSession,
    url: str,
    properties: Mapping[str, str] | None = None,
    table: str = "review",
    partitioning: RangePartitioning | None = None,
    predicates: Sequence[str] | None = None,
) -> DataFrame:
    """Every review, as ``RawExports`` needs them for the consumer table."""
    return read_jdbc_query(spark, url, ALL_REVIEWS_SQL.format(table=table), properties, partitioning, predicates)


def read_users_jdbc(
    spark: SparkSession,
    url: str,
    properties: Mapping[str, str] | None = None,
    table: str = "users",
    partitioning: RangePartitioning | None = None,
    predicates: Sequence[str] | None = None,
) -> DataFrame:
    """Every user account."""
    return read_jdbc_query(spark, url, USERS_SQL.format(table=table), properties, partitioning, predicates)


def read_active_users_jdbc(
    spark: SparkSession,
    url: str,
    properties: Mapping[str, str] | None = None,
    users: str = "users",
    reviews: str = "review",
    predicates: Sequence[str] | None = None,
) -> DataFrame:
    """Users with at least one review, the join evaluated by the database."""
    sql = ACTIVE_USERS_SQL.format(users=users, reviews=reviews)
    return read_jdbc_query(spark, url, sql, properties, predicates=predicates)


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    column_types: str | None = None,
    batch_size: int = 10000,
    num_partitions: int | None = None,
) -> None:
    """Replaces ``table`` with the rows of ``df``; ``column_types`` declares column types at creation.

    ``num_partitions`` caps the number of concurrent connections writing to the database.
    """
    if num_partitions:
        df = df.repartition(num_partitions)  # coalesce would also slow down what computes ``df``
    writer = df.write.mode("overwrite").option("batchsize", str(batch_size))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=dict(properties or {}))


# Target column types of the exported business dimension: decimals for coordinates and ratings, 64-bit counts,
# 32-bit flags.
BUSINESS_EXPORT_DECIMALS = ("latitude", "longitude", "avg_stars")
BUSINESS_EXPORT_LONGS = ("review_count", "is_open", "nb_visits", "nb_tips")
BUSINESS_EXPORT_COLUMN_TYPES = ", ".join(
    [f"{c} DECIMAL(20,10)" for c in BUSINESS_EXPORT_DECIMALS] + [f"{c} BIGINT" for c in BUSINESS_EXPORT_LONGS]
)


def typed_business_export(business: DataFrame) -> DataFrame:
    """The business dimension with export types: coordinates and rating as decimal(20,10), rounded half up."""
    return business.withColumns(
        {c: F.col(c).cast("decimal(20,10)") for c in BUSINESS_EXPORT_DECIMALS}
        | {c: F.col(c).cast("long") for c in BUSINESS_EXPORT_LONGS}
    )


def write_jdbc_typed(
    business: DataFrame,
    url: str,
    table: str = "business",
    properties: Mapping[str, str] | None = None,
    num_partitions: int | None = None,
) -> None:
    """Exports the business dimension with its declared column types, replacing the target table."""
    write_jdbc(
        typed_business_export(business),
        url,
        table,
        properties,
        column_types=BUSINESS_EXPORT_COLUMN_TYPES,
        num_partitions=num_partitions,
    )


def write_warehouse_jdbc(
    tables: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str] | None = None,
    num_partitions: int | None = None,
) -> None:
    """Publishes warehouse tables (``Warehouse.tables()``) under their names, replacing earlier versions.

    The business dimension gets its declared column types.
    """
    for name, df in tables.items():
        if name == "business":
            write_jdbc_typed(df, url, name, properties, num_partitions)
        else:
            write_jdbc(df, url, name, properties, num_partitions=num_partitions)
