"""Dashboard queries over the warehouse: a whole city, one category, one postal code, or two postal codes.

Every query takes a session and a source (a folder of raw Parquet exports, ``RawExports`` in any format, or a
``Warehouse`` such as one read back with ``Warehouse.load``) plus its parameters, and returns a lazy DataFrame.
Three relations recur:

- B: the business dimension restricted to the scope (normalized city, and category or postal code);
- V: visit facts of B's businesses with year and month of their day;
- R: review facts of B's businesses with year and month of their day; repeated rows stay.

Grouped outputs show a missing main category as ``non communiqué``, applied after grouping; cubes never relabel
and carry ``grouping_id`` instead, so a real NULL key and a subtotal stay apart. Row order is left to the
caller except where it selects rows (top ten, best-ranked).

Each query is followed by its reference SQL for DuckDB over the raw exports (see ``warehouse.WAREHOUSE_SQL_VIEWS``);
the tests compare both.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from localpulse.functions.columns import MISSING_LABEL, date_of_key, label_missing, truncated_total
from localpulse.operators.relational import (
    aggregate_by,
    aggregate_total,
    cube_by,
    filter_in,
    filter_scope,
    top_k,
    top_ranked,
)
from localpulse.operators.star import review_star, visit_star, year_filter
from localpulse.plans.warehouse import Source, open_warehouse, scoped_tables, warehouse_sql
from localpulse.schemas import BUSINESS_DIMENSION_COLUMNS, OPEN_DAY_COLUMNS

DEFAULT_CITY = "cleveland"
DEFAULT_CATEGORY = "restaurant"
DEFAULT_POSTAL_CODE = "44101"
DEFAULT_PAIR = ("44101", "44102")


# ---------------------------------------------------------------------------------------------------------------
# Measures


def n_businesses() -> Column:
    return F.count(F.lit(1)).alias("n_businesses")


def total_visits() -> Column:
    return F.sum("nb_visits").alias("total_visits")


def total_feedback() -> Column:
    return truncated_total("review_count", "nb_tips").alias("total_feedback")


def total_reviews() -> Column:
    return F.sum("review_count").alias("total_reviews")


def mean_business_stars() -> Column:
    return F.avg("avg_stars").alias("mean_business_stars")


def mean_reviews() -> Column:
    return F.avg("review_count").alias("mean_reviews")


def mean_visits() -> Column:
    return F.avg("nb_visits").alias("mean_visits")


def visits() -> Column:
    return F.sum("nb_visits").alias("visits")


def n_distinct_reviews() -> Column:
    return F.count_distinct("review_id").alias("n_distinct_reviews")


def mean_review_stars() -> Column:
    return F.avg("stars").alias("mean_review_stars")


def n_reviews() -> Column:
    return F.count(F.lit(1)).alias("n_reviews")


# ---------------------------------------------------------------------------------------------------------------
# Scopes


@dataclass(frozen=True)
class Scope:
    """The businesses of one dashboard scope, and the facts that hold their visits and reviews."""

    business: DataFrame
    visit: DataFrame
    review: DataFrame

    def visits(self, year: int | None = None) -> DataFrame:
        """V: visit facts of the scope's businesses, with year and month; one year when given."""
        return year_filter(visit_star(self.visit, self.business), year)

    def reviews(self, year: int | None = None) -> DataFrame:
        """R: review facts of the scope's businesses, with year and month; one year when given."""
        return year_filter(review_star(self.review, self.business), year)


def _scope(spark: SparkSession, source: Source, keep: Callable[[DataFrame], DataFrame]) -> Scope:
    return Scope(*scoped_tables(spark, source, keep))


def city_scope(spark: SparkSession, source: Source, city: str = DEFAULT_CITY) -> Scope:
    return _scope(spark, source, lambda business: filter_scope(business, city=city))


def category_scope(
    spark: SparkSession, source: Source, city: str = DEFAULT_CITY, category: str = DEFAULT_CATEGORY
) -> Scope:
    return _scope(spark, source, lambda business: filter_scope(business, city=city, category=category))


def postal_scope(
    spark: SparkSession, source: Source, city: str = DEFAULT_CITY, postal_code: str = DEFAULT_POSTAL_CODE
) -> Scope:
    return _scope(spark, source, lambda business: filter_scope(business, city=city, postal_code=postal_code))


def pair_scope(
    spark: SparkSession, source: Source, city: str = DEFAULT_CITY, pair: Sequence[str] = DEFAULT_PAIR
) -> Scope:
    return _scope(spark, source, lambda business: filter_in(filter_scope(business, city=city), "postal_code", pair))


def labelled(df: DataFrame, column: str = "main_category") -> DataFrame:
    """Shows a NULL main category as its display label (after grouping)."""
    return df.withColumn(column, label_missing(column))


# Ranking and top-ten orders (NULL counts as the largest value, as in the dashboards' database).
def _best_rated() -> tuple[Column, ...]:
    return F.col("avg_stars").desc_nulls_first(), F.col("review_count").desc_nulls_first()


def _most_visited() -> tuple[Column, ...]:
    return (F.col("nb_visits").desc_nulls_first(),)


_TOP_RESTAURANT_COLUMNS = ("name", "review_count", "avg_stars", "latitude", "longitude")


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL building blocks


def _scoped_sql(where: str, body: str) -> str:
    return warehouse_sql(
        f""",
B AS (SELECT * FROM business WHERE {where}),
V AS (
    SELECT v.business_id, v.date_id, v.nb_visits, d.year, d.month, b.main_category, b.postal_code
    FROM visit v JOIN B b ON b.business_id = v.business_id JOIN date_detail d ON d.date_id = v.date_id
),
R AS (
    SELECT r.review_id, r.business_id, r.stars, d.year, d.month, b.main_category, b.postal_code
    FROM review r JOIN B b ON b.business_id = r.business_id JOIN date_detail d ON d.date_id = r.date_id
)
{body}"""
    )


_CITY = "city = 'cleveland'"
_CATEGORY = "city = 'cleveland' AND main_category = 'restaurant'"
_POSTAL = "city = 'cleveland' AND postal_code = '44101'"
_PAIR = "city = 'cleveland' AND postal_code IN ('44101', '44102')"
_LABEL = "coalesce(main_category, 'non communiqué')"


# ---------------------------------------------------------------------------------------------------------------
# Whole city


def city_business_count(spark: SparkSession, source: Source, city: str = DEFAULT_CITY) -> DataFrame:
    """Number of businesses in a city."""
    return aggregate_total(city_scope(spark, source, city).business, [n_businesses()])


CITY_BUSINESS_COUNT_SQL = _scoped_sql(_CITY, "SELECT count(*) AS n_businesses FROM B")


def city_total_visits(spark: SparkSession, source: Source, city: str = DEFAULT_CITY) -> DataFrame:
    """Total check-in visits of a city's businesses."""
    return aggregate_total(city_scope(spark, source, city).business, [total_visits()])


CITY_TOTAL_VISITS_SQL = _scoped_sql(_CITY, "SELECT CAST(sum(nb_visits) AS BIGINT) AS total_visits FROM B")


def city_total_feedback(spark: SparkSession, source: Source, city: str = DEFAULT_CITY) -> DataFrame:
    """Total listed reviews plus tips of a city's businesses."""
    return aggregate_total(city_scope(spark, source, city).business, [total_feedback()])


CITY_TOTAL_FEEDBACK_SQL = _scoped_sql(
    _CITY, "SELECT CAST(sum(review_count) + sum(nb_tips) AS BIGINT) AS total_feedback FROM B"
)


def city_mean_stars(spark: SparkSession, source: Source, city: str = DEFAULT_CITY) -> DataFrame:
    """Mean listing rating of a city's businesses (a plain mean of listing ratings)."""
    return aggregate_total(city_scope(spark, source, city).business, [mean_business_stars()])


CITY_MEAN_STARS_SQL = _scoped_sql(_CITY, "SELECT avg(avg_stars) AS mean_business_stars FROM B")


def city_mean_reviews(spark: SparkSession, source: Source, city: str = DEFAULT_CITY) -> DataFrame:
    """Mean listed review count per business in a city."""
    return aggregate_total(city_scope(spark, source, city).business, [mean_reviews()])


CITY_MEAN_REVIEWS_SQL = _scoped_sql(_CITY, "SELECT avg(review_count) AS mean_reviews FROM B")


def city_mean_visits(spark: SparkSession, source: Source, city: str = DEFAULT_CITY) -> DataFrame:
    """Mean visits per business in a city, businesses without visits counting as zero."""
    return aggregate_total(city_scope(spark, source, city).business, [mean_visits()])


CITY_MEAN_VISITS_SQL = _scoped_sql(_CITY, "SELECT avg(nb_visits) AS mean_visits FROM B")


def city_businesses_by_category(spark: SparkSession, source: Source, city: str = DEFAULT_CITY) -> DataFrame:
    """Number of a city's businesses per main category."""
    return labelled(aggregate_by(city_scope(spark, source, city).business, ["main_category"], [n_businesses()]))


CITY_BUSINESSES_BY_CATEGORY_SQL = _scoped_sql(
    _CITY, f"SELECT {_LABEL} AS main_category, count(*) AS n_businesses FROM B GROUP BY B.main_category"
)


def city_businesses_by_postal(spark: SparkSession, source: Source, city: str = DEFAULT_CITY) -> DataFrame:
    """Number of a city's businesses per postal code."""
    return aggregate_by(city_scope(spark, source, city).business, ["postal_code"], [n_businesses()])


CITY_BUSINESSES_BY_POSTAL_SQL = _scoped_sql(
    _CITY, "SELECT postal_code, count(*) AS n_businesses FROM B GROUP BY postal_code"
)


def city_visits_cube_year_month(spark: SparkSession, source: Source, city: str = DEFAULT_CITY) -> DataFrame:
    """A city's visits by year and month with both subtotals and the grand total."""
    return cube_by(city_scope(spark, source, city).visits(), ["year", "month"], [visits()])


CITY_VISITS_CUBE_YEAR_MONTH_SQL = _scoped_sql(
    _CITY,
    """SELECT year, month, CAST(sum(nb_visits) AS BIGINT) AS visits, CAST(grouping(year, month) AS BIGINT) AS grouping_id
FROM V GROUP BY CUBE (year, month) HAVING count(*) > 0""",
)


def city_visits_by_year(spark: SparkSession, source: Source, city: str = DEFAULT_CITY) -> DataFrame:
    """A city's visits per calendar year."""
    return aggregate_by(city_scope(spark, source, city).visits(), ["year"], [visits()])


CITY_VISITS_BY_YEAR_SQL = _scoped_sql(
    _CITY, "SELECT year, CAST(sum(nb_visits) AS BIGINT) AS visits FROM V GROUP BY year"
)


def city_visits_by_year_category(spark: SparkSession, source: Source, city: str = DEFAULT_CITY) -> DataFrame:
    """A city's visits per year and main category."""
    return labelled(aggregate_by(city_scope(spark, source, city).visits(), ["year", "main_category"], [visits()]))


CITY_VISITS_BY_YEAR_CATEGORY_SQL = _scoped_sql(
    _CITY,
    f"""SELECT year, {_LABEL} AS main_category, CAST(sum(nb_visits) AS BIGINT) AS visits
FROM V GROUP BY year, V.main_category""",
)


def city_reviews_by_year(spark: SparkSession, source: Source, city: str = DEFAULT_CITY) -> DataFrame:
    """Distinct reviews of a city's businesses per year."""
    return aggregate_by(city_scope(spark, source, city).reviews(), ["year"], [n_distinct_reviews()])


CITY_REVIEWS_BY_YEAR_SQL = _scoped_sql(
    _CITY, "SELECT year, count(DISTINCT review_id) AS n_distinct_reviews FROM R GROUP BY year"
)


def city_reviews_by_year_category(spark: SparkSession, source: Source, city: str = DEFAULT_CITY) -> DataFrame:
    """Distinct reviews of a city's businesses per year and main category."""
    scope = city_scope(spark, source, city)
    return labelled(aggregate_by(scope.reviews(), ["year", "main_category"], [n_distinct_reviews()]))


CITY_REVIEWS_BY_YEAR_CATEGORY_SQL = _scoped_sql(
    _CITY,
    f"""SELECT year, {_LABEL} AS main_category, count(DISTINCT review_id) AS n_distinct_reviews
FROM R GROUP BY year, R.main_category""",
)


def city_stars_by_year(spark: SparkSession, source: Source, city: str = DEFAULT_CITY) -> DataFrame:
    """Mean review rating of a city's businesses per year."""
    return aggregate_by(city_scope(spark, source, city).reviews(), ["year"], [mean_review_stars()])


CITY_STARS_BY_YEAR_SQL = _scoped_sql(_CITY, "SELECT year, avg(stars) AS mean_review_stars FROM R GROUP BY year")


def city_visits_cube_year_category(spark: SparkSession, source: Source, city: str = DEFAULT_CITY) -> DataFrame:
    """A city's visits by year and main category with subtotals; the flagship dashboard query."""
    return cube_by(city_scope(spark, source, city).visits(), ["year", "main_category"], [visits()])


CITY_VISITS_CUBE_YEAR_CATEGORY_SQL = _scoped_sql(
    _CITY,
    """SELECT year, main_category, CAST(sum(nb_visits) AS BIGINT) AS visits,
       CAST(grouping(year, main_category) AS BIGINT) AS grouping_id
FROM V GROUP BY CUBE (year, main_category) HAVING count(*) > 0""",
)


def city_visits_cube_year_postal(spark: SparkSession, source: Source, city: str = DEFAULT_CITY) -> DataFrame:
    """A city's visits by year and postal code with subtotals."""
    return cube_by(city_scope(spark, source, city).visits(), ["year", "postal_code"], [visits()])


CITY_VISITS_CUBE_YEAR_POSTAL_SQL = _scoped_sql(
    _CITY,
    """SELECT year, postal_code, CAST(sum(nb_visits) AS BIGINT) AS visits,
       CAST(grouping(year, postal_code) AS BIGINT) AS grouping_id
FROM V GROUP BY CUBE (year, postal_code) HAVING count(*) > 0""",
)


def city_sunday_open_by_category(spark: SparkSession, source: Source, city: str = DEFAULT_CITY) -> DataFrame:
    """Number of a city's businesses open on Sunday per main category."""
    open_sunday = city_scope(spark, source, city).business.where(F.col("is_open_sunday") == 1)
    return labelled(aggregate_by(open_sunday, ["main_category"], [n_businesses()]))


CITY_SUNDAY_OPEN_BY_CATEGORY_SQL = _scoped_sql(
    _CITY,
    f"""SELECT {_LABEL} AS main_category, count(*) AS n_businesses FROM B WHERE is_open_sunday = 1
GROUP BY B.main_category""",
)


def city_reviews_cube_year_category(spark: SparkSession, source: Source, city: str = DEFAULT_CITY) -> DataFrame:
    """Review rows of a city's businesses by year and main category with subtotals."""
    return cube_by(city_scope(spark, source, city).reviews(), ["year", "main_category"], [n_reviews()])


CITY_REVIEWS_CUBE_YEAR_CATEGORY_SQL = _scoped_sql(
    _CITY,
    """SELECT year, main_category, count(*) AS n_reviews, CAST(grouping(year, main_category) AS BIGINT) AS grouping_id
FROM R GROUP BY CUBE (year, main_category) HAVING count(*) > 0""",
)


def city_reviews_cube_year_postal(spark: SparkSession, source: Source, city: str = DEFAULT_CITY) -> DataFrame:
    """Review rows of a city's businesses by year and postal code with subtotals."""
    return cube_by(city_scope(spark, source, city).reviews(), ["year", "postal_code"], [n_reviews()])


CITY_REVIEWS_CUBE_YEAR_POSTAL_SQL = _scoped_sql(
    _CITY,
    """SELECT year, postal_code, count(*) AS n_reviews, CAST(grouping(year, postal_code) AS BIGINT) AS grouping_id
FROM R GROUP BY CUBE (year, postal_code) HAVING count(*) > 0""",
)


def city_stars_by_postal(spark: SparkSession, source: Source, city: str = DEFAULT_CITY) -> DataFrame:
    """Mean listing rating per known postal code in a city."""
    known = city_scope(spark, source, city).business.where(F.col("postal_code").isNotNull())
    return aggregate_by(known, ["postal_code"], [mean_business_stars()])


CITY_STARS_BY_POSTAL_SQL = _scoped_sql(
    _CITY,
    """SELECT postal_code, avg(avg_stars) AS mean_business_stars FROM B WHERE postal_code IS NOT NULL
GROUP BY postal_code""",
)


def city_top_restaurants(spark: SparkSession, source: Source, city: str = DEFAULT_CITY) -> DataFrame:
    """Ten best-rated restaurants of a city: rating, then review count, NULL first; ties by id."""
    restaurants = city_scope(spark, source, city).business.where(F.col("main_category") == "restaurant")
    return top_k(restaurants, _best_rated(), 10).select(*_TOP_RESTAURANT_COLUMNS)


CITY_TOP_RESTAURANTS_SQL = _scoped_sql(
    _CITY,
    """SELECT name, review_count, avg_stars, latitude, longitude FROM B WHERE main_category = 'restaurant'
ORDER BY avg_stars DESC NULLS FIRST, review_count DESC NULLS FIRST, business_id ASC LIMIT 10""",
)


def city_most_visited(spark: SparkSession, source: Source, city: str = DEFAULT_CITY) -> DataFrame:
    """Ten most visited businesses of a city; ties by id."""
    business = city_scope(spark, source, city).business
    return top_k(business, _most_visited(), 10).select(
        "name", "main_category", "postal_code", "nb_visits", "latitude", "longitude"
    )


CITY_MOST_VISITED_SQL = _scoped_sql(
    _CITY,
    """SELECT name, main_category, postal_code, nb_visits, latitude, longitude FROM B
ORDER BY nb_visits DESC NULLS FIRST, business_id ASC LIMIT 10""",
)


def city_stars_by_year_category(spark: SparkSession, source: Source, city: str = DEFAULT_CITY) -> DataFrame:
    """Mean review rating and review rows per year and main category in a city."""
    scope = city_scope(spark, source, city)
    return labelled(aggregate_by(scope.reviews(), ["year", "main_category"], [mean_review_stars(), n_reviews()]))


CITY_STARS_BY_YEAR_CATEGORY_SQL = _scoped_sql(
    _CITY,
    f"""SELECT year, {_LABEL} AS main_category, avg(stars) AS mean_review_stars, count(*) AS n_reviews
FROM R GROUP BY year, R.main_category""",
)


def city_stars_by_category(spark: SparkSession, source: Source, city: str = DEFAULT_CITY) -> DataFrame:
    """Mean listing rating per main category in a city."""
    business = city_scope(spark, source, city).business
    return labelled(aggregate_by(business, ["main_category"], [mean_business_stars()]))


CITY_STARS_BY_CATEGORY_SQL = _scoped_sql(
    _CITY, f"SELECT {_LABEL} AS main_category, avg(avg_stars) AS mean_business_stars FROM B GROUP BY B.main_category"
)


def city_stars_and_volume_by_category(spark: SparkSession, source: Source, city: str = DEFAULT_CITY) -> DataFrame:
    """Mean listing rating and total listed reviews per known main category in a city."""
    known = city_scope(spark, source, city).business.where(F.col("main_category").isNotNull())
    return aggregate_by(known, ["main_category"], [mean_business_stars(), total_reviews()])


CITY_STARS_AND_VOLUME_BY_CATEGORY_SQL = _scoped_sql(
    _CITY,
    """SELECT main_category, avg(avg_stars) AS mean_business_stars, CAST(sum(review_count) AS BIGINT) AS total_reviews
FROM B WHERE main_category IS NOT NULL GROUP BY main_category""",
)


def city_business_map(spark: SparkSession, source: Source, city: str = DEFAULT_CITY) -> DataFrame:
    """Positions and labels of a city's businesses for a map (category not relabelled)."""
    business = city_scope(spark, source, city).business
    return business.select("business_id", "name", "main_category", "latitude", "longitude")


CITY_BUSINESS_MAP_SQL = _scoped_sql(_CITY, "SELECT business_id, name, main_category, latitude, longitude FROM B")


def city_visits_by_weekday(spark: SparkSession, source: Source, city: str = DEFAULT_CITY) -> DataFrame:
    """A city's visits per weekday (Sunday = 1 to Saturday = 7); unreadable check-in days form a NULL group.

    The weekday comes from the day key, as the calendar's ``day_of_week`` does.
    """
    star = city_scope(spark, source, city).visits()
    with_weekday = star.withColumn("day_of_week", F.dayofweek(date_of_key("date_id")))
    return aggregate_by(with_weekday, ["day_of_week"], [visits()])


CITY_VISITS_BY_WEEKDAY_SQL = _scoped_sql(
    _CITY,
    """SELECT d.day_of_week, CAST(sum(v.nb_visits) AS BIGINT) AS visits
FROM V v JOIN date_detail d ON d.date_id = v.date_id GROUP BY d.day_of_week""",
)


def category_rating_gap(spark: SparkSession, source: Source, city: str = DEFAULT_CITY) -> DataFrame:
    """Per main category of a city: mean listing rating, mean rating of delivered reviews, and their gap.

    Both sides are aggregated to one row per category before they meet, so the join is between two small
    tables; NULL categories match each other (a null-safe join) and are labelled after the join.
    """
    scope = city_scope(spark, source, city)
    listed = aggregate_by(scope.business, ["main_category"], [mean_business_stars()])
    delivered = aggregate_by(scope.reviews(), ["main_category"], [mean_review_stars(), n_reviews()])
    delivered = delivered.withColumnRenamed("main_category", "delivered_category")
    joined = listed.join(
        delivered, listed["main_category"].eqNullSafe(delivered["delivered_category"]), "left"
    )
    return labelled(
        joined.select(
            "main_category",
            "mean_business_stars",
            "mean_review_stars",
            F.coalesce(F.col("n_reviews"), F.lit(0).cast("long")).alias("n_reviews"),
            (F.col("mean_business_stars") - F.col("mean_review_stars")).alias("rating_gap"),
        )
    )


CATEGORY_RATING_GAP_SQL = _scoped_sql(
    _CITY,
    f"""SELECT coalesce(b.main_category, 'non communiqué') AS main_category, b.m AS mean_business_stars,
       r.m AS mean_review_stars, coalesce(r.n, 0) AS n_reviews, b.m - r.m AS rating_gap
FROM (SELECT main_category, avg(avg_stars) AS m FROM B GROUP BY main_category) b
LEFT JOIN (SELECT main_category, avg(stars) AS m, count(*) AS n FROM R GROUP BY main_category) r
       ON b.main_category IS NOT DISTINCT FROM r.main_category""",
)


def city_open_hours_coverage(spark: SparkSession, source: Source, city: str = DEFAULT_CITY) -> DataFrame:
    """Per main category of a city: businesses, and the share of them listing opening hours on each weekday."""
    business = city_scope(spark, source, city).business
    shares = [F.avg(c).alias(f"{c[len('is_open_'):]}_share") for c in OPEN_DAY_COLUMNS]
    return labelled(aggregate_by(business, ["main_category"], [n_businesses(), *shares]))


CITY_OPEN_HOURS_COVERAGE_SQL = _scoped_sql(
    _CITY,
    f"""SELECT {_LABEL} AS main_category, count(*) AS n_businesses,
       avg(is_open_monday) AS monday_share, avg(is_open_tuesday) AS tuesday_share,
       avg(is_open_wednesday) AS wednesday_share, avg(is_open_thursday) AS thursday_share,
       avg(is_open_friday) AS friday_share, avg(is_open_saturday) AS saturday_share,
       avg(is_open_sunday) AS sunday_share
FROM B GROUP BY B.main_category""",
)


# ---------------------------------------------------------------------------------------------------------------
# One category in a city


def category_business_count(
    spark: SparkSession, source: Source, city: str = DEFAULT_CITY, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Number of businesses of one main category in a city."""
    return aggregate_total(category_scope(spark, source, city, category).business, [n_businesses()])


CATEGORY_BUSINESS_COUNT_SQL = _scoped_sql(_CATEGORY, "SELECT count(*) AS n_businesses FROM B")


def category_total_visits(
    spark: SparkSession, source: Source, city: str = DEFAULT_CITY, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Total visits of one category's businesses in a city."""
    return aggregate_total(category_scope(spark, source, city, category).business, [total_visits()])


CATEGORY_TOTAL_VISITS_SQL = _scoped_sql(_CATEGORY, "SELECT CAST(sum(nb_visits) AS BIGINT) AS total_visits FROM B")


def category_total_reviews(
    spark: SparkSession, source: Source, city: str = DEFAULT_CITY, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Total listed reviews of one category's businesses in a city; tips not included."""
    return aggregate_total(category_scope(spark, source, city, category).business, [total_reviews()])


CATEGORY_TOTAL_REVIEWS_SQL = _scoped_sql(
    _CATEGORY, "SELECT CAST(sum(review_count) AS BIGINT) AS total_reviews FROM B"
)


def category_mean_stars(
    spark: SparkSession, source: Source, city: str = DEFAULT_CITY, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Mean listing rating of one category's businesses in a city."""
    return aggregate_total(category_scope(spark, source, city, category).business, [mean_business_stars()])


CATEGORY_MEAN_STARS_SQL = _scoped_sql(_CATEGORY, "SELECT avg(avg_stars) AS mean_business_stars FROM B")


def category_mean_visits(
    spark: SparkSession, source: Source, city: str = DEFAULT_CITY, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Mean visits per business of one category in a city."""
    return aggregate_total(category_scope(spark, source, city, category).business, [mean_visits()])


CATEGORY_MEAN_VISITS_SQL = _scoped_sql(_CATEGORY, "SELECT avg(nb_visits) AS mean_visits FROM B")


def category_businesses(
    spark: SparkSession, source: Source, city: str = DEFAULT_CITY, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """All dimension rows of one category's businesses in a city."""
    return category_scope(spark, source, city, category).business.select(*BUSINESS_DIMENSION_COLUMNS)


CATEGORY_BUSINESSES_SQL = _scoped_sql(_CATEGORY, "SELECT * FROM B")


def category_businesses_by_postal(
    spark: SparkSession, source: Source, city: str = DEFAULT_CITY, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Number of one category's businesses per postal code in a city."""
    return aggregate_by(category_scope(spark, source, city, category).business, ["postal_code"], [n_businesses()])


CATEGORY_BUSINESSES_BY_POSTAL_SQL = _scoped_sql(
    _CATEGORY, "SELECT postal_code, count(*) AS n_businesses FROM B GROUP BY postal_code"
)


def category_busiest_postal(
    spark: SparkSession, source: Source, city: str = DEFAULT_CITY, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Postal codes with the most visits for one category in a city, ties kept (a NULL code can be one)."""
    business = category_scope(spark, source, city, category).business
    totals = aggregate_by(business, ["main_category", "postal_code"], [total_visits()])
    return top_ranked(totals, ["main_category"], "total_visits").select("postal_code")


CATEGORY_BUSIEST_POSTAL_SQL = _scoped_sql(
    _CATEGORY,
    """SELECT postal_code FROM (
    SELECT postal_code, rank() OVER (PARTITION BY main_category ORDER BY sum(nb_visits) DESC) AS rnk
    FROM B GROUP BY main_category, postal_code
) WHERE rnk = 1""",
)


def category_visits_by_year(
    spark: SparkSession, source: Source, city: str = DEFAULT_CITY, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Visits of one category's businesses per year in a city."""
    return aggregate_by(category_scope(spark, source, city, category).visits(), ["year"], [visits()])


CATEGORY_VISITS_BY_YEAR_SQL = _scoped_sql(
    _CATEGORY, "SELECT year, CAST(sum(nb_visits) AS BIGINT) AS visits FROM V GROUP BY year"
)


def category_visits_by_year_postal(
    spark: SparkSession, source: Source, city: str = DEFAULT_CITY, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Visits of one category per year and postal code in a city."""
    return aggregate_by(category_scope(spark, source, city, category).visits(), ["year", "postal_code"], [visits()])


CATEGORY_VISITS_BY_YEAR_POSTAL_SQL = _scoped_sql(
    _CATEGORY,
    "SELECT year, postal_code, CAST(sum(nb_visits) AS BIGINT) AS visits FROM V GROUP BY year, postal_code",
)


def category_visits_cube_year_postal(
    spark: SparkSession, source: Source, city: str = DEFAULT_CITY, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Visits of one category by year and postal code with subtotals."""
    return cube_by(category_scope(spark, source, city, category).visits(), ["year", "postal_code"], [visits()])


CATEGORY_VISITS_CUBE_YEAR_POSTAL_SQL = _scoped_sql(
    _CATEGORY,
    """SELECT year, postal_code, CAST(sum(nb_visits) AS BIGINT) AS visits,
       CAST(grouping(year, postal_code) AS BIGINT) AS grouping_id
FROM V GROUP BY CUBE (year, postal_code) HAVING count(*) > 0""",
)


def category_visits_cube_year_month(
    spark: SparkSession, source: Source, city: str = DEFAULT_CITY, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Visits of one category by year and month with subtotals."""
    return cube_by(category_scope(spark, source, city, category).visits(), ["year", "month"], [visits()])


CATEGORY_VISITS_CUBE_YEAR_MONTH_SQL = _scoped_sql(
    _CATEGORY,
    """SELECT year, month, CAST(sum(nb_visits) AS BIGINT) AS visits, CAST(grouping(year, month) AS BIGINT) AS grouping_id
FROM V GROUP BY CUBE (year, month) HAVING count(*) > 0""",
)


def category_reviews_by_year(
    spark: SparkSession, source: Source, city: str = DEFAULT_CITY, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Review rows of one category's businesses per year in a city."""
    return aggregate_by(category_scope(spark, source, city, category).reviews(), ["year"], [n_reviews()])


CATEGORY_REVIEWS_BY_YEAR_SQL = _scoped_sql(_CATEGORY, "SELECT year, count(*) AS n_reviews FROM R GROUP BY year")


def category_stars_by_year(
    spark: SparkSession, source: Source, city: str = DEFAULT_CITY, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Mean review rating of one category's businesses per year in a city."""
    return aggregate_by(category_scope(spark, source, city, category).reviews(), ["year"], [mean_review_stars()])


CATEGORY_STARS_BY_YEAR_SQL = _scoped_sql(
    _CATEGORY, "SELECT year, avg(stars) AS mean_review_stars FROM R GROUP BY year"
)


# ---------------------------------------------------------------------------------------------------------------
# One postal code


def postal_busiest_category(spark: SparkSession, source: Source, postal_code: str = DEFAULT_POSTAL_CODE) -> DataFrame:
    """Main categories with the most visits in one postal code of any city, ties kept; NULL category left out."""
    wh = open_warehouse(spark, source)
    business = filter_scope(wh.business, postal_code=postal_code).where(F.col("main_category").isNotNull())
    totals = aggregate_by(business, ["postal_code", "main_category"], [total_visits()])
    return top_ranked(totals, ["postal_code"], "total_visits").select("main_category")


POSTAL_BUSIEST_CATEGORY_SQL = _scoped_sql(
    "postal_code = '44101' AND main_category IS NOT NULL",
    """SELECT main_category FROM (
    SELECT main_category, rank() OVER (PARTITION BY postal_code ORDER BY sum(nb_visits) DESC) AS rnk
    FROM B GROUP BY postal_code, main_category
) WHERE rnk = 1""",
)


def postal_business_count(
    spark: SparkSession, source: Source, city: str = DEFAULT_CITY, postal_code: str = DEFAULT_POSTAL_CODE
) -> DataFrame:
    """Number of businesses in one postal code of a city."""
    return aggregate_total(postal_scope(spark, source, city, postal_code).business, [n_businesses()])


POSTAL_BUSINESS_COUNT_SQL = _scoped_sql(_POSTAL, "SELECT count(*) AS n_businesses FROM B")


def postal_mean_visits(
    spark: SparkSession, source: Source, city: str = DEFAULT_CITY, postal_code: str = DEFAULT_POSTAL_CODE
) -> DataFrame:
    """Mean visits per business in one postal code of a city."""
    return aggregate_total(postal_scope(spark, source, city, postal_code).business, [mean_visits()])


POSTAL_MEAN_VISITS_SQL = _scoped_sql(_POSTAL, "SELECT avg(nb_visits) AS mean_visits FROM B")


def postal_mean_reviews(
    spark: SparkSession, source: Source, city: str = DEFAULT_CITY, postal_code: str = DEFAULT_POSTAL_CODE
) -> DataFrame:
    """Mean listed reviews per business in one postal code of a city."""
    return aggregate_total(postal_scope(spark, source, city, postal_code).business, [mean_reviews()])


POSTAL_MEAN_REVIEWS_SQL = _scoped_sql(_POSTAL, "SELECT avg(review_count) AS mean_reviews FROM B")


def postal_total_reviews(
    spark: SparkSession, source: Source, city: str = DEFAULT_CITY, postal_code: str = DEFAULT_POSTAL_CODE
) -> DataFrame:
    """Total listed reviews in one postal code of a city."""
    return aggregate_total(postal_scope(spark, source, city, postal_code).business, [total_reviews()])


POSTAL_TOTAL_REVIEWS_SQL = _scoped_sql(_POSTAL, "SELECT CAST(sum(review_count) AS BIGINT) AS total_reviews FROM B")


def postal_total_visits(
    spark: SparkSession, source: Source, city: str = DEFAULT_CITY, postal_code: str = DEFAULT_POSTAL_CODE
) -> DataFrame:
    """Total visits in one postal code of a city."""
    return aggregate_total(postal_scope(spark, source, city, postal_code).business, [total_visits()])


POSTAL_TOTAL_VISITS_SQL = _scoped_sql(_POSTAL, "SELECT CAST(sum(nb_visits) AS BIGINT) AS total_visits FROM B")


def postal_businesses(
    spark: SparkSession, source: Source, city: str = DEFAULT_CITY, postal_code: str = DEFAULT_POSTAL_CODE
) -> DataFrame:
    """All dimension rows of the businesses in one postal code of a city."""
    return postal_scope(spark, source, city, postal_code).business.select(*BUSINESS_DIMENSION_COLUMNS)


POSTAL_BUSINESSES_SQL = _scoped_sql(_POSTAL, "SELECT * FROM B")


def postal_businesses_by_category(
    spark: SparkSession, source: Source, city: str = DEFAULT_CITY, postal_code: str = DEFAULT_POSTAL_CODE
) -> DataFrame:
    """Number of businesses per main category in one postal code of a city."""
    business = postal_scope(spark, source, city, postal_code).business
    return labelled(aggregate_by(business, ["main_category"], [n_businesses()]))


POSTAL_BUSINESSES_BY_CATEGORY_SQL = _scoped_sql(
    _POSTAL, f"SELECT {_LABEL} AS main_category, count(*) AS n_businesses FROM B GROUP BY B.main_category"
)


def postal_top_restaurants(
    spark: SparkSession, source: Source, city: str = DEFAULT_CITY, postal_code: str = DEFAULT_POSTAL_CODE
) -> DataFrame:
    """Ten best-rated restaurants in one postal code of a city."""
    business = postal_scope(spark, source, city, postal_code).business
    restaurants = business.where(F.col("main_category") == "restaurant")
    return top_k(restaurants, _best_rated(), 10).select(*_TOP_RESTAURANT_COLUMNS)


POSTAL_TOP_RESTAURANTS_SQL = _scoped_sql(
    _POSTAL,
    """SELECT name, review_count, avg_stars, latitude, longitude FROM B WHERE main_category = 'restaurant'
ORDER BY avg_stars DESC NULLS FIRST, review_count DESC NULLS FIRST, business_id ASC LIMIT 10""",
)


def postal_most_visited(
    spark: SparkSession, source: Source, city: str = DEFAULT_CITY, postal_code: str = DEFAULT_POSTAL_CODE
) -> DataFrame:
    """Ten most visited businesses in one postal code of a city."""
    business = postal_scope(spark, source, city, postal_code).business
    return top_k(business, _most_visited(), 10).select("name", "main_category", "nb_visits", "latitude", "longitude")


POSTAL_MOST_VISITED_SQL = _scoped_sql(
    _POSTAL,
    """SELECT name, main_category, nb_visits, latitude, longitude FROM B
ORDER BY nb_visits DESC NULLS FIRST, business_id ASC LIMIT 10""",
)


def postal_visits_by_year(
    spark: SparkSession, source: Source, city: str = DEFAULT_CITY, postal_code: str = DEFAULT_POSTAL_CODE
) -> DataFrame:
    """Visits per year in one postal code of a city."""
    return aggregate_by(postal_scope(spark, source, city, postal_code).visits(), ["year"], [visits()])


POSTAL_VISITS_BY_YEAR_SQL = _scoped_sql(
    _POSTAL, "SELECT year, CAST(sum(nb_visits) AS BIGINT) AS visits FROM V GROUP BY year"
)


def postal_visits_cube_year_category(
    spark: SparkSession, source: Source, city: str = DEFAULT_CITY, postal_code: str = DEFAULT_POSTAL_CODE
) -> DataFrame:
    """Visits by year and main category with subtotals in one postal code."""
    return cube_by(postal_scope(spark, source, city, postal_code).visits(), ["year", "main_category"], [visits()])


POSTAL_VISITS_CUBE_YEAR_CATEGORY_SQL = _scoped_sql(
    _POSTAL,
    """SELECT year, main_category, CAST(sum(nb_visits) AS BIGINT) AS visits,
       CAST(grouping(year, main_category) AS BIGINT) AS grouping_id
FROM V GROUP BY CUBE (year, main_category) HAVING count(*) > 0""",
)


def postal_reviews_by_year(
    spark: SparkSession, source: Source, city: str = DEFAULT_CITY, postal_code: str = DEFAULT_POSTAL_CODE
) -> DataFrame:
    """Distinct reviews per year in one postal code of a city."""
    return aggregate_by(postal_scope(spark, source, city, postal_code).reviews(), ["year"], [n_distinct_reviews()])


POSTAL_REVIEWS_BY_YEAR_SQL = _scoped_sql(
    _POSTAL, "SELECT year, count(DISTINCT review_id) AS n_distinct_reviews FROM R GROUP BY year"
)


def postal_reviews_cube_year_category(
    spark: SparkSession, source: Source, city: str = DEFAULT_CITY, postal_code: str = DEFAULT_POSTAL_CODE
) -> DataFrame:
    """Review rows by year and main category with subtotals in one postal code."""
    return cube_by(postal_scope(spark, source, city, postal_code).reviews(), ["year", "main_category"], [n_reviews()])


POSTAL_REVIEWS_CUBE_YEAR_CATEGORY_SQL = _scoped_sql(
    _POSTAL,
    """SELECT year, main_category, count(*) AS n_reviews, CAST(grouping(year, main_category) AS BIGINT) AS grouping_id
FROM R GROUP BY CUBE (year, main_category) HAVING count(*) > 0""",
)


def postal_stars_by_year(
    spark: SparkSession, source: Source, city: str = DEFAULT_CITY, postal_code: str = DEFAULT_POSTAL_CODE
) -> DataFrame:
    """Mean review rating per year in one postal code of a city."""
    return aggregate_by(postal_scope(spark, source, city, postal_code).reviews(), ["year"], [mean_review_stars()])


POSTAL_STARS_BY_YEAR_SQL = _scoped_sql(_POSTAL, "SELECT year, avg(stars) AS mean_review_stars FROM R GROUP BY year")


def postal_stars_by_year_category(
    spark: SparkSession, source: Source, city: str = DEFAULT_CITY, postal_code: str = DEFAULT_POSTAL_CODE
) -> DataFrame:
    """Mean review rating and review rows per year and category in one postal code."""
    scope = postal_scope(spark, source, city, postal_code)
    return labelled(aggregate_by(scope.reviews(), ["year", "main_category"], [mean_review_stars(), n_reviews()]))


POSTAL_STARS_BY_YEAR_CATEGORY_SQL = _scoped_sql(
    _POSTAL,
    f"""SELECT year, {_LABEL} AS main_category, avg(stars) AS mean_review_stars, count(*) AS n_reviews
FROM R GROUP BY year, R.main_category""",
)


def postal_stars_by_category(
    spark: SparkSession, source: Source, city: str = DEFAULT_CITY, postal_code: str = DEFAULT_POSTAL_CODE
) -> DataFrame:
    """Mean listing rating per main category in one postal code of a city."""
    business = postal_scope(spark, source, city, postal_code).business
    return labelled(aggregate_by(business, ["main_category"], [mean_business_stars()]))


POSTAL_STARS_BY_CATEGORY_SQL = _scoped_sql(
    _POSTAL,
    f"SELECT {_LABEL} AS main_category, avg(avg_stars) AS mean_business_stars FROM B GROUP BY B.main_category",
)


def postal_stars_and_volume_by_category(
    spark: SparkSession, source: Source, city: str = DEFAULT_CITY, postal_code: str = DEFAULT_POSTAL_CODE
) -> DataFrame:
    """Mean listing rating and total listed reviews per known category in one postal code."""
    business = postal_scope(spark, source, city, postal_code).business
    known = business.where(F.col("main_category").isNotNull())
    return aggregate_by(known, ["main_category"], [mean_business_stars(), total_reviews()])


POSTAL_STARS_AND_VOLUME_BY_CATEGORY_SQL = _scoped_sql(
    _POSTAL,
    """SELECT main_category, avg(avg_stars) AS mean_business_stars, CAST(sum(review_count) AS BIGINT) AS total_reviews
FROM B WHERE main_category IS NOT NULL GROUP BY main_category""",
)


# ---------------------------------------------------------------------------------------------------------------
# Two postal codes compared


def compare_visits_by_year(
    spark: SparkSession, source: Source, city: str = DEFAULT_CITY, pair: Sequence[str] = DEFAULT_PAIR
) -> DataFrame:
    """Visits per year in each of two postal codes of a city."""
    return aggregate_by(pair_scope(spark, source, city, pair).visits(), ["year", "postal_code"], [visits()])


COMPARE_VISITS_BY_YEAR_SQL = _scoped_sql(
    _PAIR, "SELECT year, postal_code, CAST(sum(nb_visits) AS BIGINT) AS visits FROM V GROUP BY year, postal_code"
)


def compare_reviews_by_year(
    spark: SparkSession, source: Source, city: str = DEFAULT_CITY, pair: Sequence[str] = DEFAULT_PAIR
) -> DataFrame:
    """Distinct reviews per year in each of two postal codes."""
    scope = pair_scope(spark, source, city, pair)
    return aggregate_by(scope.reviews(), ["year", "postal_code"], [n_distinct_reviews()])


COMPARE_REVIEWS_BY_YEAR_SQL = _scoped_sql(
    _PAIR,
    "SELECT year, postal_code, count(DISTINCT review_id) AS n_distinct_reviews FROM R GROUP BY year, postal_code",
)


def compare_stars_by_year(
    spark: SparkSession, source: Source, city: str = DEFAULT_CITY, pair: Sequence[str] = DEFAULT_PAIR
) -> DataFrame:
    """Mean review rating per year in each of two postal codes."""
    scope = pair_scope(spark, source, city, pair)
    return aggregate_by(scope.reviews(), ["year", "postal_code"], [mean_review_stars()])


COMPARE_STARS_BY_YEAR_SQL = _scoped_sql(
    _PAIR, "SELECT year, postal_code, avg(stars) AS mean_review_stars FROM R GROUP BY year, postal_code"
)


def compare_business_stars_by_category(
    spark: SparkSession, source: Source, city: str = DEFAULT_CITY, pair: Sequence[str] = DEFAULT_PAIR
) -> DataFrame:
    """Mean listing rating per main category in each of two postal codes."""
    business = pair_scope(spark, source, city, pair).business
    return labelled(aggregate_by(business, ["main_category", "postal_code"], [mean_business_stars()]))


COMPARE_BUSINESS_STARS_BY_CATEGORY_SQL = _scoped_sql(
    _PAIR,
    f"""SELECT {_LABEL} AS main_category, postal_code, avg(avg_stars) AS mean_business_stars
FROM B GROUP BY B.main_category, postal_code""",
)


def compare_businesses_by_category(
    spark: SparkSession, source: Source, city: str = DEFAULT_CITY, pair: Sequence[str] = DEFAULT_PAIR
) -> DataFrame:
    """Number of businesses per main category in each of two postal codes."""
    business = pair_scope(spark, source, city, pair).business
    return labelled(aggregate_by(business, ["main_category", "postal_code"], [n_businesses()]))


COMPARE_BUSINESSES_BY_CATEGORY_SQL = _scoped_sql(
    _PAIR,
    f"""SELECT {_LABEL} AS main_category, postal_code, count(*) AS n_businesses
FROM B GROUP BY B.main_category, postal_code""",
)


def compare_visits_by_category(
    spark: SparkSession,
    source: Source,
    city: str = DEFAULT_CITY,
    pair: Sequence[str] = DEFAULT_PAIR,
    year: int | None = None,
) -> DataFrame:
    """Visits per main category in each of two postal codes, optionally for one year."""
    star = pair_scope(spark, source, city, pair).visits(year)
    return labelled(aggregate_by(star, ["main_category", "postal_code"], [visits()]))


COMPARE_VISITS_BY_CATEGORY_SQL = _scoped_sql(
    _PAIR,
    f"""SELECT {_LABEL} AS main_category, postal_code, CAST(sum(nb_visits) AS BIGINT) AS visits
FROM V GROUP BY V.main_category, postal_code""",
)


def compare_reviews_by_category(
    spark: SparkSession,
    source: Source,
    city: str = DEFAULT_CITY,
    pair: Sequence[str] = DEFAULT_PAIR,
    year: int | None = None,
) -> DataFrame:
    """Review rows per main category in each of two postal codes, optionally for one year."""
    star = pair_scope(spark, source, city, pair).reviews(year)
    return labelled(aggregate_by(star, ["main_category", "postal_code"], [n_reviews()]))


COMPARE_REVIEWS_BY_CATEGORY_SQL = _scoped_sql(
    _PAIR,
    f"""SELECT {_LABEL} AS main_category, postal_code, count(*) AS n_reviews
FROM R GROUP BY R.main_category, postal_code""",
)


def compare_review_stars_by_category(
    spark: SparkSession,
    source: Source,
    city: str = DEFAULT_CITY,
    pair: Sequence[str] = DEFAULT_PAIR,
    year: int | None = None,
) -> DataFrame:
    """Mean review rating and review rows per category in two postal codes, optionally one year."""
    star = pair_scope(spark, source, city, pair).reviews(year)
    return labelled(aggregate_by(star, ["main_category", "postal_code"], [mean_review_stars(), n_reviews()]))


COMPARE_REVIEW_STARS_BY_CATEGORY_SQL = _scoped_sql(
    _PAIR,
    f"""SELECT {_LABEL} AS main_category, postal_code, avg(stars) AS mean_review_stars, count(*) AS n_reviews
FROM R GROUP BY R.main_category, postal_code""",
)


def compare_visits_by_month(
    spark: SparkSession,
    source: Source,
    city: str = DEFAULT_CITY,
    pair: Sequence[str] = DEFAULT_PAIR,
    year: int | None = None,
) -> DataFrame:
    """Visits per month in each of two postal codes, one year or all years pooled."""
    star = pair_scope(spark, source, city, pair).visits(year)
    return aggregate_by(star, ["month", "postal_code"], [visits()])


COMPARE_VISITS_BY_MONTH_SQL = _scoped_sql(
    _PAIR, "SELECT month, postal_code, CAST(sum(nb_visits) AS BIGINT) AS visits FROM V GROUP BY month, postal_code"
)


def compare_reviews_by_month(
    spark: SparkSession,
    source: Source,
    city: str = DEFAULT_CITY,
    pair: Sequence[str] = DEFAULT_PAIR,
    year: int | None = None,
) -> DataFrame:
    """Distinct reviews per month in each of two postal codes, one year or all years pooled."""
    star = pair_scope(spark, source, city, pair).reviews(year)
    return aggregate_by(star, ["month", "postal_code"], [n_distinct_reviews()])


COMPARE_REVIEWS_BY_MONTH_SQL = _scoped_sql(
    _PAIR,
    "SELECT month, postal_code, count(DISTINCT review_id) AS n_distinct_reviews FROM R GROUP BY month, postal_code",
)


def compare_stars_by_month(
    spark: SparkSession,
    source: Source,
    city: str = DEFAULT_CITY,
    pair: Sequence[str] = DEFAULT_PAIR,
    year: int | None = None,
) -> DataFrame:
    """Mean review rating per month in each of two postal codes, one year or all years pooled."""
    star = pair_scope(spark, source, city, pair).reviews(year)
    return aggregate_by(star, ["month", "postal_code"], [mean_review_stars()])


COMPARE_STARS_BY_MONTH_SQL = _scoped_sql(
    _PAIR, "SELECT month, postal_code, avg(stars) AS mean_review_stars FROM R GROUP BY month, postal_code"
)


# ---------------------------------------------------------------------------------------------------------------
# Approximate variant for very large scopes


def approx_distinct_reviews_by_year_category(
    spark: SparkSession, source: Source, city: str = DEFAULT_CITY, relative_error: float = 0.01
) -> DataFrame:
    """Approximate distinct reviews per year and category in a city.

    The groups are exact; each count is a HyperLogLog estimate, which needs one fixed-size sketch per group
    instead of the two shuffles and per-value state of an exact distinct count.
    """
    star = city_scope(spark, source, city).reviews()
    bits = min(21, max(4, math.ceil(2 * math.log2(1.04 / relative_error))))  # of the sketch's register numbers
    counts = star.groupBy("year", "main_category").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("review_id", bits)).alias("approx_distinct_reviews")
    )
    return counts.withColumn("main_category", F.coalesce(F.col("main_category"), F.lit(MISSING_LABEL)))
