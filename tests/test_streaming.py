"""Streaming jobs over a folder of arriving files: results equal the batch jobs, restarts count nothing twice."""

from __future__ import annotations

import glob
import os
import shutil

from pyspark.sql import functions as F

from helpers import assert_same_rows, data_dir, spark_rows
from localpulse.plans.warehouse import build_business_dimension, review_fact, visit_fact
from localpulse.sources import raw
from localpulse.streaming import facts


def _split_export(spark, source, table, folder, parts):
    """Writes an export as several files, oldest rows first, and returns the file paths in order."""
    df = spark.read.parquet(f"{source}/{table}.parquet")
    df.repartitionByRange(parts, F.monotonically_increasing_id()).write.parquet(folder)
    return sorted(glob.glob(f"{folder}/part-*.parquet"))


def _arrive(files, source, table):
    os.makedirs(f"{source}/{table}.parquet", exist_ok=True)
    for path in files:
        shutil.copy(path, f"{source}/{table}.parquet/")


def test_visit_stream_with_restarts(spark, scratch):
    odd = data_dir("odd")
    files = _split_export(spark, odd, "checkins", f"{scratch}/staged", 5)
    source, work = f"{scratch}/source", f"{scratch}/work"
    _arrive(files[:2], source, "checkins")
    partial = facts.stream_visit_fact(spark, source, work=work)
    assert partial.count() > 0
    _arrive(files[2:], source, "checkins")
    expected = spark_rows(visit_fact(raw.load_checkin_source(spark, odd)))
    assert_same_rows(spark_rows(facts.stream_visit_fact(spark, source, work=work)), expected)
    assert_same_rows(spark_rows(facts.stream_visit_fact(spark, source, work=work)), expected)


def test_review_streams_with_restarts(spark, scratch):
    odd = data_dir("odd")
    files = _split_export(spark, odd, "reviews", f"{scratch}/staged", 4)
    source = f"{scratch}/source"
    _arrive(files[:1], source, "reviews")
    facts.stream_review_fact(spark, source, work=f"{scratch}/fact")
    facts.stream_daily_review_stats(spark, source, work=f"{scratch}/stats")
    _arrive(files[1:], source, "reviews")
    appended = facts.stream_review_fact(spark, source, work=f"{scratch}/fact")
    reviews = raw.load_all_reviews(spark, odd)
    assert_same_rows(spark_rows(appended), spark_rows(review_fact(reviews)))
    stats = facts.stream_daily_review_stats(spark, source, work=f"{scratch}/stats")
    named = reviews.where(F.col("business_id").isNotNull() & F.col("date").isNotNull())
    expected = named.groupBy("business_id", "date").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("mean_stars")
    )
    assert_same_rows(spark_rows(stats), spark_rows(expected))


def test_tip_stream(spark, scratch):
    odd = data_dir("odd")
    files = _split_export(spark, odd, "tips", f"{scratch}/staged", 3)
    source = f"{scratch}/source"
    _arrive(files, source, "tips")
    counts = facts.stream_tip_counts(spark, source, work=f"{scratch}/work")
    tips = raw.load_tip_source(spark, odd).where(F.col("business_id").isNotNull())
    assert_same_rows(spark_rows(counts), spark_rows(tips.groupBy("business_id").agg(F.count(F.lit(1)))))


def test_business_totals_stream_with_restarts(spark, scratch):
    odd = data_dir("odd")
    checkin_files = _split_export(spark, odd, "checkins", f"{scratch}/staged_checkins", 3)
    tip_files = _split_export(spark, odd, "tips", f"{scratch}/staged_tips", 3)
    source, work = f"{scratch}/source", f"{scratch}/work"
    _arrive(checkin_files[:1], source, "checkins")
    _arrive(tip_files[:2], source, "tips")
    facts.stream_business_totals(spark, source, work=work)
    _arrive(checkin_files[1:], source, "checkins")
    _arrive(tip_files[2:], source, "tips")
    totals = facts.stream_business_totals(spark, source, work=work)
    visits = visit_fact(raw.load_checkin_source(spark, odd)).groupBy("business_id").agg(
        F.sum("nb_visits").alias("nb_visits")
    )
    tips = raw.load_tip_source(spark, odd).where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("nb_tips")
    )
    expected = visits.join(tips, "business_id", "full").fillna(0, subset=["nb_visits", "nb_tips"])
    assert_same_rows(spark_rows(totals), spark_rows(expected.select("business_id", "nb_visits", "nb_tips")))


def test_running_stream_keeps_its_output_current(spark, scratch):
    odd = data_dir("odd")
    files = _split_export(spark, odd, "tips", f"{scratch}/staged", 3)
    source, work = f"{scratch}/source", f"{scratch}/work"
    _arrive(files[:1], source, "tips")
    current = facts.stream_tip_counts(spark, source, work=work, trigger="1 second")
    query = next(q for q in spark.streams.active if q.name == "stream_tip_counts")
    try:
        first = current.agg(F.sum("nb_tips")).first()[0]
        _arrive(files[1:], source, "tips")
        query.processAllAvailable()
        tips = raw.load_tip_source(spark, odd).where(F.col("business_id").isNotNull())
        expected = tips.groupBy("business_id").agg(F.count(F.lit(1)).alias("nb_tips"))
        assert first < tips.count()
        later = facts.read_counts(spark, f"{work}/counts", facts.TIP_COUNTS)
        assert_same_rows(spark_rows(later), spark_rows(expected))
    finally:
        query.stop()


def test_a_batch_that_is_replayed_counts_once(spark, scratch):
    """The last batch's counts were written, but its commit was lost with the job."""
    odd = data_dir("odd")
    files = _split_export(spark, odd, "tips", f"{scratch}/staged", 4)
    source, work = f"{scratch}/source", f"{scratch}/work"
    _arrive(files[:3], source, "tips")
    facts.stream_tip_counts(spark, source, work=work, files_per_batch=1)
    batches = sorted(glob.glob(f"{work}/counts/batch_id=*"))
    assert len(batches) == 3
    os.remove(f"{work}/counts_checkpoint/commits/2")
    os.remove(f"{work}/counts_checkpoint/commits/.2.crc")
    before = os.listdir(batches[-1])
    _arrive(files[3:], source, "tips")
    current = facts.stream_tip_counts(spark, source, work=work, files_per_batch=1)
    assert os.listdir(batches[-1]) != before
    tips = raw.load_tip_source(spark, odd).where(F.col("business_id").isNotNull())
    expected = tips.groupBy("business_id").agg(F.count(F.lit(1)).alias("nb_tips"))
    assert_same_rows(spark_rows(current), spark_rows(expected))


def test_visit_stream_from_json_lines(spark, scratch):
    odd = data_dir("odd")
    raw.load_checkin_source(spark, odd).repartition(3).write.json(f"{scratch}/source/checkins.json")
    streamed = facts.stream_visit_fact(spark, f"{scratch}/source", work=f"{scratch}/work", fmt="json")
    assert_same_rows(spark_rows(streamed), spark_rows(visit_fact(raw.load_checkin_source(spark, odd))))


def test_streams_before_any_file_arrives(spark, scratch):
    source = f"{scratch}/source"
    os.makedirs(f"{source}/reviews.parquet")
    os.makedirs(f"{source}/tips.parquet")
    assert facts.stream_review_fact(spark, source, work=f"{scratch}/fact").count() == 0
    assert facts.stream_tip_counts(spark, source, work=f"{scratch}/tips").count() == 0


def test_business_dimension_stream_takes_up_new_listings(spark, scratch):
    odd = data_dir("odd")
    checkin_files = _split_export(spark, odd, "checkins", f"{scratch}/staged_checkins", 3)
    tip_files = _split_export(spark, odd, "tips", f"{scratch}/staged_tips", 2)
    source, work = f"{scratch}/source", f"{scratch}/work"
    listing = spark.read.parquet(f"{odd}/businesses.parquet")
    first = listing.where(F.crc32("business_id") % 2 == 0).withColumn("name", F.lit("old name"))
    first.write.parquet(f"{source}/businesses.parquet")
    _arrive(checkin_files[:1], source, "checkins")
    _arrive(tip_files[:1], source, "tips")
    early = facts.stream_business_dimension(spark, source, work=work, files_per_batch=1)
    assert early.count() == first.count()
    assert {r[0] for r in early.select("name").distinct().collect()} == {"old name"}

    listing.write.mode("overwrite").parquet(f"{source}/businesses.parquet")
    _arrive(checkin_files[1:], source, "checkins")
    _arrive(tip_files[1:], source, "tips")
    expected = spark_rows(build_business_dimension(spark, odd))
    assert_same_rows(spark_rows(facts.stream_business_dimension(spark, source, work=work, files_per_batch=1)), expected)
    assert_same_rows(spark_rows(facts.read_business_dimension(spark, work)), expected)

    first.write.mode("overwrite").parquet(f"{source}/businesses.parquet")  # a new listing and nothing else
    late = facts.stream_business_dimension(spark, source, work=work)
    assert late.count() == first.count()
