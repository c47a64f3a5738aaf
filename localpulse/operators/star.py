"""Star joins: a fact table joined to a scoped business dimension and to the calendar.

Both facts carry ``date_id`` as the yyyymmdd day key, and the warehouse build puts every fact day into the
calendar (``validate_warehouse_keys`` reports any exception). The calendar join is therefore answered from the
key itself: year and month come from ``date_id`` arithmetic, which gives the same rows as the inner join and
leaves one join, not two, on the largest tables. When a fact is stored partitioned by ``year``, that partition
column is used so that a year filter prunes folders.

The business side is the scoped dimension (one city, category or postal code). Its size is not bounded in
advance, so no broadcast is forced: adaptive execution measures the scoped side at run time and broadcasts it
only under ``spark.sql.adaptive.autoBroadcastJoinThreshold``; otherwise it stays a sort-merge join whose skewed
fact partitions (a very busy business) are split by the skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from localpulse.functions.columns import month_of_key, year_of_key
from localpulse.operators.relational import filter_optional


def with_calendar(fact: DataFrame) -> DataFrame:
    """Adds ``year`` and ``month`` of the fact's day key (NULL for the malformed day)."""
    columns = {"month": month_of_key("date_id")}
    if "year" not in fact.columns:
        columns["year"] = year_of_key("date_id")
    return fact.withColumns(columns)


def visit_star(visit: DataFrame, business: DataFrame) -> DataFrame:
    """Visit rows of the given businesses with their dimension columns, year and month.

    The dimension's own all-time ``nb_visits`` is dropped so that ``nb_visits`` is the fact's daily count.
    Visits of businesses outside ``business`` (unknown or out of scope) drop out.
    """
    return with_calendar(visit).join(business.drop("nb_visits"), "business_id", "inner")


def review_star(review: DataFrame, business: DataFrame) -> DataFrame:
    """Review rows of the given businesses with their dimension columns, year and month; repeats stay."""
    return with_calendar(review).join(business, "business_id", "inner")


def year_filter(star: DataFrame, year: int | None) -> DataFrame:
    """Keeps one calendar year when given, all rows otherwise.

    The year is also stated as a day-key range, which reaches the Parquet scan as a pushed filter (row groups of
    facts stored in day order are skipped); on facts stored with a ``year`` folder, the year test prunes folders.
    """
    if year is None:
        return star
    first, last = int(year) * 10000 + 101, int(year) * 10000 + 1231
    return filter_optional(star, "year", int(year)).where(F.col("date_id").between(first, last))
