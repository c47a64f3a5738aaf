"""Reusable relational steps: projections, scoped filters, left enrichment, grouped measures, cubes, ranks, top-k.

Each is a thin, named composition of DataFrame calls so that warehouse jobs and dashboards read as declarations.
Aggregations keep Spark's partial (map-side) aggregation, so a hot key is reduced to one row per task before the
shuffle; nothing collects a group into one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def project_columns(df: DataFrame, columns: Sequence[str], renames: Mapping[str, str] | None = None) -> DataFrame:
    """Renames, then selects ``columns`` in that order (everything else is dropped)."""
    if renames:
        df = df.withColumnsRenamed(dict(renames))
    return df.select(*columns)


def require_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drops rows with a NULL in any of ``keys``; the IS NOT NULL filters reach the scan."""
    return df.dropna(how="any", subset=list(keys))


def fill_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Turns NULL counts left by an outer join into 0."""
    return df.fillna(0, subset=list(columns))


def filter_scope(
    df: DataFrame,
    city: str | None = None,
    category: str | None = None,
    postal_code: str | None = None,
) -> DataFrame:
    """Keeps rows equal to every given scope value (normalized city, main category, postal code)."""
    conditions = []
    if city is not None:
        conditions.append(F.col("city") == F.lit(city))
    if category is not None:
        conditions.append(F.col("main_category") == F.lit(category))
    if postal_code is not None:
        conditions.append(F.col("postal_code") == F.lit(postal_code))
    if not conditions:
        return df
    return df.where(reduce(lambda a, b: a & b, conditions))


def filter_in(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Keeps rows whose ``column`` is one of ``values``."""
    return df.where(F.col(column).isin(list(values)))


def filter_optional(df: DataFrame, column: str, value=None) -> DataFrame:
    """Filters on ``column == value`` only when a value is given."""
    return df if value is None else df.where(F.col(column) == F.lit(value))


def lookup_dimension_key(fact: DataFrame, dim: DataFrame, natural: str, key: str) -> DataFrame:
    """Replaces a fact's natural key column by the dimension's surrogate key (inner join on the natural key).

    Fact rows whose natural key is NULL or absent from the dimension drop out. The dimension must hold one row per
    natural key. The warehouse itself computes its day keys from the day and needs no such lookup.
    """
    keys = dim.select(F.col(natural), F.col(key)).where(F.col(natural).isNotNull())
    return fact.join(keys, natural, "inner").drop(natural)


def join_composite_left(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on several key columns; left rows without a match keep NULLs."""
    return left.join(right, list(keys), "left")


def enrich_left(dim: DataFrame, others: Sequence[DataFrame], key: str) -> DataFrame:
    """Adds the columns of each keyed table to ``dim`` without losing ``dim`` rows.

    The other tables must hold one row per key (aggregates grouped by ``key``); they are then already
    hash-partitioned on ``key`` and the joins add only the shuffle of ``dim``.
    """
    return reduce(lambda acc, other: acc.join(other, key, "left"), others, dim)


def semi_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` occurs in ``other``.

    The keys of ``other`` are de-duplicated first, so map-side aggregation shrinks a large or skewed ``other``
    to one row per key and task before anything is shuffled.
    """
    keys = other.where(F.col(key).isNotNull()).select(key).distinct()
    return df.join(keys, key, "left_semi")


def count_by(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Number of rows per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: Sequence[str], column: str, name: str | None = None) -> DataFrame:
    """Sum of ``column`` per key."""
    return df.groupBy(*keys).agg(F.sum(column).alias(name or column))


def aggregate_total(df: DataFrame, measures: Sequence[Column]) -> DataFrame:
    """One row over the whole input, even an empty one (counts 0, sums and means NULL)."""
    return df.agg(*measures)


def aggregate_by(df: DataFrame, dims: Sequence[str], measures: Sequence[Column]) -> DataFrame:
    """One row per distinct key tuple; a NULL key is a group of its own."""
    return df.groupBy(*dims).agg(*measures)


def count_distinct_by(df: DataFrame, dims: Sequence[str], column: str, name: str) -> DataFrame:
    """Exact number of distinct ``column`` values per key."""
    return df.groupBy(*dims).agg(F.count_distinct(column).alias(name))


def cube_by(df: DataFrame, dims: Sequence[str], measures: Sequence[Column]) -> DataFrame:
    """Every cell, every margin and the grand total, told apart by ``grouping_id``.

    A real NULL key and a subtotal both show NULL; ``grouping_id`` (one bit per key, first key highest) says
    which it is. No input rows give no output rows.
    """
    return df.cube(*dims).agg(*measures, F.grouping_id().alias("grouping_id"))


def top_ranked(df: DataFrame, partition: Sequence[str], measure: str) -> DataFrame:
    """Rows holding the largest ``measure`` within each partition, ties included.

    The input is an aggregate (one row per group), so each window partition is small; Spark plans the
    ``rank = 1`` filter as a per-partition group limit before the window.
    """
    window = Window.partitionBy(*partition).orderBy(F.col(measure).desc())
    return df.withColumn("_rank", F.rank().over(window)).where(F.col("_rank") == 1).drop("_rank")


def sort_by(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Orders rows; callers spell out NULL placement (``asc_nulls_last``, ``desc_nulls_first``)."""
    return df.orderBy(*keys)


def top_k(df: DataFrame, order: Sequence[Column], k: int = 10, tiebreak: str = "business_id") -> DataFrame:
    """The first ``k`` rows by ``order``, ties broken by ``tiebreak`` ascending, so the selection is fixed.

    Planned as a distributed top-k: each task keeps its best ``k`` rows and only those are merged.
    """
    return df.orderBy(*order, F.col(tiebreak).asc()).limit(k)


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unique combinations of ``columns``."""
    return df.select(*columns).distinct()


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Unique rows of several inputs matched by column name."""
    return reduce(lambda a, b: a.unionByName(b), dfs).distinct()
