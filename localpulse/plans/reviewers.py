"""How many different people reviewed each city and category, in any period, from stored daily summaries.

A day's summary is a HyperLogLog sketch of the reviewers of each city and category. Sketches of several days merge into that
of the whole period without counting anyone twice. For the same reason reviews may be summarised again, or late: new
sketches are put beside the earlier ones, which are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from localpulse.plans.warehouse import cleaned_listing, review_fact
from localpulse.session import work_path
from localpulse.sources import raw
from localpulse.sources.staging import folder_exists

SKETCH_BITS = 14  # a standard error of 0.8 %
_STORED = "date_id bigint, city string, main_category string, reviewers binary, year int"


class ReviewerSummaries:
    """Daily summaries in the folder ``root``, by year."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._path = spark, f"{root}/reviewers"

    def read(self) -> DataFrame:
        """``date_id, city, main_category, reviewers, year``; a day may have several rows for a city and category."""
        if not folder_exists(self._spark, self._path):
            return self._spark.createDataFrame([], _STORED)
        return self._spark.read.schema(_STORED).parquet(self._path)

    def add(self, reviews: DataFrame) -> None:
        """Summarises ``date_id, city, main_category, user_id`` and keeps the result beside what is stored."""
        sketches = reviews.groupBy("date_id", "city", "main_category").agg(
            F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("reviewers")
        )
        dated = sketches.withColumn("year", F.expr("int(date_id div 10000)"))
        dated.repartitionByRange("date_id").sortWithinPartitions("date_id").write.mode("append").partitionBy("year").parquet(self._path)

    def add_new_days(self, reviews: DataFrame) -> None:
        """Adds the reviews of the days that have no summary yet."""
        self.add(reviews.join(self.read().select("date_id").distinct(), "date_id", "left_anti"))

    def count(self, first_day: int, last_day: int) -> DataFrame:
        """``city, main_category, n_reviewers`` from ``first_day`` to ``last_day`` (``yyyymmdd``), both included."""
        years = F.col("year").between(first_day // 10000, last_day // 10000)
        period = self.read().where(years & F.col("date_id").between(first_day, last_day))
        merged = F.hll_sketch_estimate(F.hll_union_agg("reviewers")).cast("double")
        return period.groupBy("city", "main_category").agg(merged.alias("n_reviewers"))


def unique_reviewers_any_period(
    spark: SparkSession, source_dir: str, first_day: int = 20180701, last_day: int = 20200630, work: str | None = None
) -> DataFrame:
    """The different reviewers of each city and main category in a period, within about 2 %.

    Only days without a stored summary are read from the reviews. ``work`` is the folder of the summaries. A summary keeps the
    city and category that a business had when the day was added.
    """
    summaries = ReviewerSummaries(spark, work or work_path(spark, "reviewers", source_dir))
    listing = cleaned_listing(raw.load_business_source(spark, source_dir)).select("business_id", "city", "main_category")
    summaries.add_new_days(review_fact(raw.load_all_reviews(spark, source_dir)).join(listing, "business_id"))
    return summaries.count(first_day, last_day)
