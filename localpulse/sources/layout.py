"""Writing warehouse tables as Parquet laid out for the dashboards' filters and joins.

The dashboards filter the business dimension on city, postal code and category, and join facts on business id
and day. Instead of database indexes, the layout clusters rows so that Parquet min/max statistics skip what a
filter excludes:

- ``business``: rows of one city kept together and sorted by (city, postal_code, main_category);
- ``visit`` and ``review``: a folder per calendar year (so a year filter prunes folders), sorted by
  (business_id, date_id) inside; reviews also carry Parquet Bloom filters on review_id and user_id, which skip
  row groups on lookups by those unsorted ids;
- ``date_detail``: one small file (one row per day of the covered span);
- ``consumer``: sorted by user_id.

Writes use the REBALANCE hint rather than a fixed repartition: adaptive execution then cuts the output into
partitions of the advisory size and splits skewed ones (a year or a city holding most rows), so no single task
writes an oversized file.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from localpulse.functions.columns import year_of_key


@dataclass(frozen=True)
class TableLayout:
    """How one table is laid out: folder partition columns, clustering columns and in-file sort order.

    ``sort_by`` has to start with the folder columns: Spark sorts by them before it writes, and keeps an order that
    begins so.
    """

    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    single_file: bool = False
    bloom_filters: tuple[str, ...] = ()

    def describe(self) -> str:
        parts = []
        if self.partition_by:
            parts.append("folders by " + ", ".join(self.partition_by))
        if self.cluster_by:
            parts.append("clustered by " + ", ".join(self.cluster_by))
        if self.sort_by:
            parts.append("sorted by " + ", ".join(self.sort_by))
        if self.single_file:
            parts.append("one file")
        if self.bloom_filters:
            parts.append("bloom filters on " + ", ".join(self.bloom_filters))
        return "; ".join(parts) or "as computed"


# Layout of each warehouse table for the dashboards.
DASHBOARD_LAYOUT: Mapping[str, TableLayout] = {
    "business": TableLayout(cluster_by=("city",), sort_by=("city", "postal_code", "main_category", "business_id")),
    "visit": TableLayout(partition_by=("year",), cluster_by=("year",), sort_by=("year", "business_id", "date_id")),
    "review": TableLayout(
        partition_by=("year",),
        cluster_by=("year",),
        sort_by=("year", "business_id", "date_id"),
        bloom_filters=("review_id", "user_id"),
    ),
    "date_detail": TableLayout(sort_by=("date_id",), single_file=True),
    "consumer": TableLayout(sort_by=("user_id",)),
}

# Plain layout of the full refresh: exactly the table's columns, facts sorted by day so that day-range filters
# skip row groups.
REFRESH_LAYOUT: Mapping[str, TableLayout] = {
    "business": TableLayout(cluster_by=("city",), sort_by=("city", "postal_code", "main_category", "business_id")),
    "visit": TableLayout(sort_by=("date_id", "business_id")),
    "review": TableLayout(sort_by=("date_id", "business_id")),
    "date_detail": TableLayout(sort_by=("date_id",), single_file=True),
    "consumer": TableLayout(sort_by=("user_id",)),
}


def with_year_partition(fact: DataFrame) -> DataFrame:
    """Adds the ``year`` folder column of a fact (NULL for the malformed day)."""
    return fact.withColumn("year", year_of_key("date_id"))


def write_table(df: DataFrame, path: str, layout: TableLayout = TableLayout(), mode: str = "overwrite") -> None:
    """Writes one table as Parquet with the given layout, replacing what is at ``path``."""
    if layout.single_file:
        df = df.repartition(1)  # unlike coalesce, leaves what comes before in parallel
    elif layout.cluster_by:
        df = df.hint("rebalance", *layout.cluster_by)
    if layout.sort_by:
        df = df.sortWithinPartitions(*layout.sort_by)
    writer = df.write.mode(mode)
    for column in layout.bloom_filters:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    if layout.partition_by:
        writer = writer.partitionBy(*layout.partition_by)
    writer.parquet(path)


def write_warehouse(
    tables: Mapping[str, DataFrame],
    root: str,
    layout: Mapping[str, TableLayout] = DASHBOARD_LAYOUT,
    order: Sequence[str] | None = None,
) -> None:
    """Writes each table under ``root/<name>`` with its layout; facts get their ``year`` folder column."""
    for name in order or list(tables):
        df = tables[name]
        table_layout = layout.get(name, TableLayout())
        if "year" in table_layout.partition_by and "year" not in df.columns:
            df = with_year_partition(df)
        write_table(df, f"{root.rstrip('/')}/{name}", table_layout)


def row_counts(spark: SparkSession, root: str, names: Sequence[str]) -> DataFrame:
    """``table_name, n_rows`` of tables written under ``root``, counted from the written files."""
    counts = [
        spark.read.parquet(f"{root.rstrip('/')}/{name}")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(name).alias("table_name"), "n_rows")
        for name in names
    ]
    result = counts[0]
    for other in counts[1:]:
        result = result.unionByName(other)
    return result


def run_concurrently(jobs: Mapping[str, Callable[[], object]], parallel: int = 4) -> dict[str, object]:
    """Runs independent Spark actions from a few threads so that their jobs share the cluster.

    Spark schedules jobs submitted from different threads side by side; a small job (the calendar) then no
    longer waits for a large one (the review fact). The first failure is raised once every job has finished.
    """
    if parallel <= 1:
        return {name: job() for name, job in jobs.items()}
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
    return {name: future.result() for name, future in futures.items()}
