"""The warehouse build: five raw exports in, a star schema out.

Tables (one row per ...):

- ``date_detail``: day seen in a check-in or in a review that names a business (plus one ``date_id = -1`` row
  when some check-in item is unreadable).
- ``review``: review with review, user and business ids and a day; repeats are kept.
- ``visit``: business and day with at least one check-in, with the number of check-ins.
- ``business``: listing with a cleaned city, a main category, visit and tip totals and open-day flags.
- ``consumer``: user account with at least one review record.

Day keys are the yyyymmdd number of the day, so facts need no lookup join to get their key and the keys are the
same in every run, whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from localpulse.functions.classify import CATEGORY_RULES, Rules, category_label
from localpulse.functions.columns import (
    calendar_attributes,
    date_key,
    date_of_key,
    empty_to_null,
    explode_delimited,
    item_day_key,
    normalize_city,
    open_day_flags,
    visit_id,
)
from localpulse.operators.relational import (
    count_by,
    distinct_rows,
    enrich_left,
    fill_zero,
    project_columns,
    require_keys,
    semi_join,
    sum_by,
    union_distinct,
)
from localpulse.schemas import BUSINESS_DIMENSION_COLUMNS, CONSUMER_COLUMNS
from localpulse.sources import raw

TABLE_NAMES = ("date_detail", "review", "visit", "business", "consumer")

# What a query reads: a folder of Parquet exports, exports already read, or a warehouse (e.g. Warehouse.load).
Source = "str | raw.RawExports | Warehouse"


# ---------------------------------------------------------------------------------------------------------------
# DataFrame-level steps


def checkin_items(checkins: DataFrame) -> DataFrame:
    """One row per packed check-in item: ``business_id`` and the item's day key (-1 when unreadable)."""
    items = explode_delimited(checkins.select("business_id", "date"), "date", ",", "item")
    return items.select("business_id", item_day_key("item").alias("date_id"))


def visit_fact(checkins: DataFrame) -> DataFrame:
    """Check-ins counted per business and day.

    Every item of a line with a business id is one visit, repeated and late lines included. The count is
    aggregated map-side first, so a business with tens of thousands of check-ins per line sends one row per
    day and task to the shuffle.
    """
    items = checkin_items(checkins.where(F.col("business_id").isNotNull()))
    counted = count_by(items, ["business_id", "date_id"], "nb_visits")
    return counted.select(
        "business_id", "date_id", visit_id("business_id", "date_id").alias("visit_id"), "nb_visits"
    )


def review_fact(reviews: DataFrame) -> DataFrame:
    """Reviews keyed by day; rows missing a review, user or business id or a day are dropped, NULL stars kept."""
    kept = require_keys(reviews, ["review_id", "user_id", "business_id", "date"])
    return kept.select("review_id", "user_id", "business_id", "stars", date_key("date").alias("date_id"))


def review_days(reviews: DataFrame) -> DataFrame:
    """Distinct day keys of reviews that name a business."""
    named = reviews.where(F.col("business_id").isNotNull() & F.col("date").isNotNull())
    return distinct_rows(named.withColumn("date_id", date_key("date")), ["date_id"])


def date_dimension(checkins: DataFrame, reviews: DataFrame, visit: DataFrame | None = None) -> DataFrame:
    """Calendar of every day seen in a check-in item (any line) or in a review that names a business.

    Given an already built ``visit`` fact, its days are reused and only lines without a business id are
    unpacked again; otherwise every line is unpacked. Either way each side is reduced to distinct day keys
    map-side, so the union is tiny.
    """
    if visit is None:
        checkin_days = checkin_items(checkins).select("date_id")
    else:
        orphan_lines = checkins.where(F.col("business_id").isNull())
        checkin_days = visit.select("date_id").unionByName(checkin_items(orphan_lines).select("date_id"))
    days = union_distinct(distinct_rows(checkin_days, ["date_id"]), review_days(reviews))
    dated = days.withColumn("date", date_of_key("date_id"))
    return calendar_attributes(dated, "date").select(
        "date", "date_id", "year", "month", "day", "week_number", "day_of_week"
    )


def business_visit_totals(visit: DataFrame) -> DataFrame:
    """All-time visits per business from the visit fact, the malformed day included."""
    return sum_by(visit, ["business_id"], "nb_visits")


def checkin_visit_totals(checkins: DataFrame) -> DataFrame:
    """All-time visits per business counted straight from check-in lines.

    Equal to summing the visit fact per business, with one shuffle instead of two (no per-day grouping first);
    counts are still combined map-side, so a very busy business sends one row per task.
    """
    items = explode_delimited(checkins.where(F.col("business_id").isNotNull()).select("business_id", "date"), "date")
    return count_by(items, ["business_id"], "nb_visits")


def business_tip_counts(tips: DataFrame) -> DataFrame:
    """Tips per business, repeats counted."""
    return count_by(tips.where(F.col("business_id").isNotNull()), ["business_id"], "nb_tips")


def cleaned_listing(businesses: DataFrame, rules: Rules = CATEGORY_RULES) -> DataFrame:
    """The listing's own columns of the business dimension: cleaned text, main category, seven open-day flags.

    ``avg_stars`` and ``review_count`` are the listing's own figures. The city is normalized before empty strings
    become NULL, so a city of spaces only is NULL.
    """
    return businesses.select(
        "business_id",
        empty_to_null("name").alias("name"),
        category_label("categories", rules).alias("main_category"),
        empty_to_null("address").alias("address"),
        empty_to_null("postal_code").alias("postal_code"),
        normalize_city("city").alias("city"),
        empty_to_null("state").alias("state"),
        "latitude",
        "longitude",
        F.col("stars").alias("avg_stars"),
        "review_count",
        "is_open",
        *open_day_flags("hours"),
    )


def with_totals(listing: DataFrame, totals: Sequence[DataFrame]) -> DataFrame:
    """The business dimension from a ``cleaned_listing`` and tables that hold ``nb_visits`` and ``nb_tips`` by business."""
    enriched = enrich_left(listing, totals, "business_id")
    return project_columns(fill_zero(enriched, ["nb_visits", "nb_tips"]), BUSINESS_DIMENSION_COLUMNS)


def business_dimension(
    businesses: DataFrame, visit_totals: DataFrame, tips: DataFrame, rules: Rules = CATEGORY_RULES
) -> DataFrame:
    """One row per listing: its cleaned columns with visit and tip totals.

    ``visit_totals`` holds ``business_id, nb_visits`` (``business_visit_totals`` of a visit fact, or
    ``checkin_visit_totals`` of raw check-ins).
    """
    return with_totals(cleaned_listing(businesses, rules), [visit_totals, business_tip_counts(tips)])


def business_categories(businesses: DataFrame, rules: Rules = CATEGORY_RULES) -> DataFrame:
    """``business_id, category, main_category``: every distinct category a listing names, in lower case.

    Spaces around an item are removed and empty items dropped, so a listing without categories has no row.
    """
    items = F.transform(F.split(F.lower("categories"), ","), lambda item: F.trim(item))
    named = F.array_distinct(F.filter(items, lambda item: item != ""))
    return businesses.select(
        "business_id", F.explode(named).alias("category"), category_label("categories", rules).alias("main_category")
    )


def consumer_dimension(users: DataFrame, reviews: DataFrame) -> DataFrame:
    """Users with at least one review record of any kind (even one the review fact rejects)."""
    active = semi_join(users.select(*CONSUMER_COLUMNS), reviews, "user_id")
    return active.distinct()


# ---------------------------------------------------------------------------------------------------------------
# The warehouse as a set of tables


@dataclass(frozen=True)
class Warehouse:
    """The five warehouse tables as DataFrames, built lazily from raw exports or read from a written layout.

    ``exports`` and ``rules`` are what a lazily built warehouse comes from.
    """

    business: DataFrame
    review: DataFrame
    visit: DataFrame
    date_detail: DataFrame
    consumer: DataFrame
    exports: raw.RawExports | None = None
    rules: Rules | None = None

    @classmethod
    def from_exports(cls, exports: raw.RawExports, rules: Rules = CATEGORY_RULES) -> Warehouse:
        """Plans (without running) every table from raw exports already read."""
        return cls(
            business=business_dimension(
                exports.businesses, checkin_visit_totals(exports.checkins), exports.tips, rules
            ),
            review=review_fact(exports.reviews),
            visit=visit_fact(exports.checkins),
            date_detail=date_dimension(exports.checkins, exports.reviews),
            consumer=consumer_dimension(exports.users, exports.reviews),
            exports=exports,
            rules=rules,
        )

    @classmethod
    def from_sources(
        cls, spark: SparkSession, source_dir: str, rules: Rules = CATEGORY_RULES, formats=None
    ) -> Warehouse:
        """Plans (without running) every table from the raw exports of ``source_dir`` (see ``RawExports.read``)."""
        return cls.from_exports(raw.RawExports.read(spark, source_dir, formats), rules)

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> Warehouse:
        """Reads a warehouse written by ``build_warehouse`` or ``write_warehouse``.

        Facts written with a ``year`` folder per year keep that column, so year filters prune folders.
        """
        root = root.rstrip("/")
        return cls(**{name: spark.read.parquet(f"{root}/{name}") for name in TABLE_NAMES})

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_NAMES}


def open_warehouse(spark: SparkSession, source: Source) -> Warehouse:
    """A ``Warehouse`` as given, or one planned from ``RawExports`` or from the Parquet exports of a folder."""
    if isinstance(source, Warehouse):
        return source
    if isinstance(source, raw.RawExports):
        return Warehouse.from_exports(source)
    return Warehouse.from_sources(spark, str(source))


def scoped_tables(
    spark: SparkSession, source: Source, keep: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The business dimension of the listings that ``keep`` selects, and the visit and review facts; these may name others.

    ``keep`` filters by the listing's own columns. From raw exports nothing else is planned, and the check-ins and tips of
    other businesses are dropped before they are unpacked and counted.
    """
    rules = CATEGORY_RULES
    if isinstance(source, Warehouse):
        if source.exports is None:
            return keep(source.business), source.visit, source.review
        source, rules = source.exports, source.rules
    exports = open_exports(spark, source)
    listing = keep(cleaned_listing(exports.businesses, rules))
    ids = listing.select("business_id")
    checkins = exports.checkins.join(ids, "business_id", "left_semi")
    tips = exports.tips.join(ids, "business_id", "left_semi")
    business = with_totals(listing, [checkin_visit_totals(checkins), business_tip_counts(tips)])
    return business, visit_fact(checkins), review_fact(exports.reviews)


def open_exports(spark: SparkSession, source) -> raw.RawExports:
    """``RawExports`` as given, or read from the Parquet exports of a folder."""
    return source if isinstance(source, raw.RawExports) else raw.RawExports.read(spark, str(source))


# ---------------------------------------------------------------------------------------------------------------
# Jobs over a source folder


def build_date_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar of every day seen in a check-in or in a review that names a business."""
    return date_dimension(raw.load_checkin_source(spark, source_dir), raw.load_all_reviews(spark, source_dir))


def build_review_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review fact keyed by day, keeping only reviews with all keys present."""
    return review_fact(raw.load_all_reviews(spark, source_dir))


def build_visit_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visit fact: check-ins counted per business and day."""
    return visit_fact(raw.load_checkin_source(spark, source_dir))


def build_business_dimension(spark: SparkSession, source_dir: str, rules: Rules = CATEGORY_RULES) -> DataFrame:
    """Business dimension: cleaned listing with category, visit and tip totals and open-day flags."""
    totals = checkin_visit_totals(raw.load_checkin_source(spark, source_dir))
    return business_dimension(
        raw.load_business_source(spark, source_dir), totals, raw.load_tip_source(spark, source_dir), rules
    )


def build_consumer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users who wrote at least one raw review."""
    return consumer_dimension(raw.load_user_source(spark, source_dir), raw.load_all_reviews(spark, source_dir))


def classify_main_category(spark: SparkSession, source_dir: str, rules: Rules = CATEGORY_RULES) -> DataFrame:
    """Each listing's id, raw categories and main category by the ordered keyword rules."""
    businesses = raw.load_business_source(spark, source_dir)
    return businesses.select("business_id", "categories", category_label("categories", rules).alias("main_category"))


def build_business_categories(spark: SparkSession, source_dir: str, rules: Rules = CATEGORY_RULES) -> DataFrame:
    """Every category of each business beside its main one, for dashboards that ask for secondary categories."""
    return business_categories(raw.load_business_source(spark, source_dir), rules)


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw exports registered as views named businesses, reviewers, reviews,
# checkins and tips. It states what each table holds independently of the DataFrame code above, and the tests
# compare the two. WAREHOUSE_SQL_VIEWS is the shared chain of named subqueries.

WAREHOUSE_SQL_VIEWS = r"""
checkin_item AS (
    SELECT business_id, unnest(string_split("date", ',')) AS item FROM checkins
),
checkin_day AS (
    SELECT business_id,
           CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN try_cast(t AS DATE) END AS d
    FROM (SELECT business_id,
                 replace(regexp_replace(item, '\d{2}:\d{2}:\d{2}', '', 'g'), ' ', '') AS t
          FROM checkin_item)
),
visit AS (
    SELECT business_id, date_id, business_id || ':' || CAST(date_id AS VARCHAR) AS visit_id,
           CAST(count(*) AS BIGINT) AS nb_visits
    FROM (SELECT business_id,
                 coalesce(CAST(year(d) * 10000 + month(d) * 100 + day(d) AS BIGINT), -1) AS date_id
          FROM checkin_day WHERE business_id IS NOT NULL)
    GROUP BY business_id, date_id
),
review AS (
    SELECT review_id, user_id, business_id, stars,
           CAST(year("date") * 10000 + month("date") * 100 + day("date") AS BIGINT) AS date_id
    FROM reviews
    WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND "date" IS NOT NULL
),
seen_day AS (
    SELECT d FROM checkin_day
    UNION
    SELECT "date" AS d FROM reviews WHERE business_id IS NOT NULL AND "date" IS NOT NULL
),
date_detail AS (
    SELECT d AS "date",
           coalesce(CAST(year(d) * 10000 + month(d) * 100 + day(d) AS BIGINT), -1) AS date_id,
           CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
           CAST(weekofyear(d) AS INTEGER) AS week_number, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week
    FROM seen_day
),
labelled AS (
    SELECT *, lower(categories) AS s FROM businesses
),
business AS (
    SELECT b.business_id,
           nullif(b.name, '') AS name,
           CASE
               WHEN b.s IS NULL OR regexp_full_match(b.s, ',+') THEN NULL
               WHEN regexp_matches(b.s, 'service') THEN 'service'
               WHEN regexp_matches(b.s, 'pet') THEN 'animal'
               WHEN regexp_matches(b.s, 'automotive') THEN 'automotive'
               WHEN regexp_matches(b.s, 'restau|food|drink|cafe|coffee|tea|breakfast|brunch|lunch|dinner|bistro|pub|brewery|beer|wine|bakery|cuisine|caterer') THEN 'restaurant'
               WHEN regexp_matches(b.s, 'health|medica|sante|clinic|clinique|hospital|doctor|dentist|pharma|medicin') THEN 'medical'
               WHEN regexp_matches(b.s, 'school|university|college|campus|ecole|academy|educat|stud') THEN 'education'
               WHEN regexp_matches(b.s, 'shop|store|market|boutique|commerce|commercial|retail|sale|buy|purchase|sell|vendor|dealer|mall|grocery|pharmacy|drugstore|bookstore|library|florist') THEN 'shopping'
               WHEN regexp_matches(b.s, 'church|temple|mosque|synagogue|religio|spiritual|faith|worship') THEN 'religion'
               WHEN regexp_matches(b.s, 'entertainment|karaoke|fun|leisure|recreation|game|hotel|event|play|sport|fitness|gym|hobby|activity|party|dance|music|concert|movie|film|theater|cinema|show|amusement|park|zoo|museum|art|gallery|exhibit|exhibition|tourism|tourist|travel|voyage|vacation|holiday|trip|visit|sightseeing|sightsee|attraction|tour|excursion|cruise|cruising|carnival|festival') THEN 'entertainment'
               WHEN regexp_matches(b.s, 'beauty|spa|hair|barber|nail|tattoo|piercing|wax|massage') THEN 'beauty'
               WHEN regexp_matches(b.s, 'auto|moto|car|garage|mechanic|tire|wheel') THEN 'automotive'
               WHEN regexp_matches(b.s, 'event|planning|photo|repair|mobile|electronics|computer|clean|wash|laundry|dry|cleaning|delivery|shipping|transport|moving|storage|logistic') THEN 'service'
               WHEN regexp_matches(b.s, 'pet|animal|veterinar|zoo|dog|cat') THEN 'animal'
               WHEN regexp_matches(b.s, 'life') THEN 'entertainment'
               ELSE 'other'
           END AS main_category,
           nullif(b.address, '') AS address,
           nullif(b.postal_code, '') AS postal_code,
           nullif(replace(lower(b.city), ' ', ''), '') AS city,
           nullif(b.state, '') AS state,
           b.latitude, b.longitude, b.stars AS avg_stars, b.review_count, b.is_open,
           CAST(coalesce(vt.n, 0) AS BIGINT) AS nb_visits,
           CAST(coalesce(tt.n, 0) AS BIGINT) AS nb_tips,
           CASE WHEN b.hours.Monday IS NOT NULL THEN 1 ELSE 0 END AS is_open_monday,
           CASE WHEN b.hours.Tuesday IS NOT NULL THEN 1 ELSE 0 END AS is_open_tuesday,
           CASE WHEN b.hours.Wednesday IS NOT NULL THEN 1 ELSE 0 END AS is_open_wednesday,
           CASE WHEN b.hours.Thursday IS NOT NULL THEN 1 ELSE 0 END AS is_open_thursday,
           CASE WHEN b.hours.Friday IS NOT NULL THEN 1 ELSE 0 END AS is_open_friday,
           CASE WHEN b.hours.Saturday IS NOT NULL THEN 1 ELSE 0 END AS is_open_saturday,
           CASE WHEN b.hours.Sunday IS NOT NULL THEN 1 ELSE 0 END AS is_open_sunday
    FROM labelled b
    LEFT JOIN (SELECT business_id, sum(nb_visits) AS n FROM visit GROUP BY business_id) vt
           ON vt.business_id = b.business_id
    LEFT JOIN (SELECT business_id, count(*) AS n FROM tips WHERE business_id IS NOT NULL GROUP BY business_id) tt
           ON tt.business_id = b.business_id
),
consumer AS (
    SELECT DISTINCT user_id, review_count, member_since FROM reviewers
    WHERE user_id IN (SELECT user_id FROM reviews WHERE user_id IS NOT NULL)
)
"""


def warehouse_sql(body: str) -> str:
    """A DuckDB statement with the warehouse subqueries in scope."""
    return "WITH " + WAREHOUSE_SQL_VIEWS.strip() + "\n" + body


BUILD_DATE_DIMENSION_SQL = warehouse_sql("SELECT * FROM date_detail")
BUILD_REVIEW_FACT_SQL = warehouse_sql("SELECT * FROM review")
BUILD_VISIT_FACT_SQL = warehouse_sql("SELECT * FROM visit")
BUILD_BUSINESS_DIMENSION_SQL = warehouse_sql("SELECT * FROM business")
BUILD_CONSUMER_DIMENSION_SQL = warehouse_sql("SELECT * FROM consumer")
CLASSIFY_MAIN_CATEGORY_SQL = warehouse_sql(
    "SELECT b.business_id, s.categories, b.main_category FROM business b JOIN businesses s USING (business_id)"
)
BUILD_BUSINESS_CATEGORIES_SQL = warehouse_sql(
    """SELECT DISTINCT i.business_id, i.category, b.main_category
FROM (SELECT business_id, trim(unnest(string_split(lower(categories), ',')), ' ') AS category FROM businesses) i
JOIN business b USING (business_id) WHERE i.category <> ''"""
)
