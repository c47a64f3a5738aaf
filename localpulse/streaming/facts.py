"""Structured Streaming jobs that keep warehouse facts current as export files arrive.

Sources are file streams over a folder of arriving export files (Parquet or JSON Lines), read with the declared
schemas, oldest file first. Each job either processes what has arrived and stops (the default, for scheduled
runs), or keeps running on a processing-time ``trigger``. The returned DataFrame reads the result as of the call
(its file listing is fixed when it is created); call ``read_counts`` again for a later view. Progress lives in a checkpoint
folder: a stopped job restarted with the same checkpoint resumes after the last committed micro-batch, so no input row is lost
or counted twice.

Counts and sums need no running state, because they add up. Each micro-batch is counted by itself, and ``foreachBatch`` writes
its counts as one partition of an ordinary Parquet table, which a batch replayed after a failure replaces. Readers add up the
partitions. So rows arriving years late count like any others, without a watermark and without state that grows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from localpulse.functions.columns import explode_delimited, visit_id
from localpulse.plans.warehouse import checkin_items, cleaned_listing, review_fact, warehouse_sql, with_totals
from localpulse.schemas import CHECKIN_SOURCE, REVIEW_FACT, REVIEW_SOURCE
from localpulse.session import work_path
from localpulse.sources.raw import load_business_source, source_path

# Schema of the tip export as far as the streams read it.
_TIP_STREAM_SCHEMA = "business_id string"

# Stored counts: the key columns, then what is added up.
VISIT_COUNTS = (("business_id string", "date_id bigint"), ("nb_visits bigint",))
TIP_COUNTS = (("business_id string",), ("nb_tips bigint",))
REVIEW_COUNTS = (("business_id string", "date date"), ("n_reviews bigint", "n_rated bigint", "sum_stars double"))
BUSINESS_COUNTS = (("business_id string",), ("nb_visits bigint", "nb_tips bigint"))

FILES_PER_BATCH = 100  # of each stream, at most


def stream_glob(source_dir: str, table: str, fmt: str = "parquet") -> str:
    """Path pattern of an export for a file stream: matches a single export file or a folder of arriving files."""
    path = source_path(source_dir, table, fmt)
    return path[:-1] + "[" + path[-1] + "]"


def read_export_stream(
    spark: SparkSession, source_dir: str, table: str, schema, fmt: str = "parquet", files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """An export read as an unbounded stream, ``files_per_batch`` files per micro-batch, oldest first.

    ``fmt`` is ``parquet``, ``json`` (JSON Lines) or ``csv``. CSV files start with a header, which has to be the same in
    all of them and names the columns in place of ``schema``; at least one has to be there at the start. A file is
    read once: new rows have to arrive in a file with a new name.
    """
    path = stream_glob(source_dir, table, fmt)
    reader = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .option("maxFileAge", "36500d")  # files that arrive late count, however old they are
    )
    if fmt == "csv":
        options = {"header": True, "multiLine": True, "escape": '"', "enforceSchema": False}
        reader = reader.schema(spark.read.options(**options).csv(path).schema).options(**options)
    return reader.format(fmt).load(path)


def _added_up(rows: DataFrame, counts: tuple) -> DataFrame:
    keys, sums = ([column.split()[0] for column in part] for part in counts)
    return rows.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in sums))


def start_stream(writer, trigger: str | None = None, name: str | None = None):
    """Runs a configured stream writer.

    Without ``trigger`` the query processes every file present, then stops, and the call waits for it. With a
    processing-time ``trigger`` such as ``"1 minute"`` the query keeps running (named ``name``, so it can be found
    in ``spark.streams.active`` and stopped); the call returns once the files present have been processed.
    """
    if trigger is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(processingTime=trigger).start()
    query.processAllAvailable()
    return query


def run_counting_stream(
    rows: DataFrame,
    counts: tuple,
    path: str,
    checkpoint: str,
    trigger: str | None = None,
    name: str | None = None,
    after: Callable[[SparkSession], None] | None = None,
):
    """Adds up the streamed ``rows`` of each micro-batch by the keys of ``counts`` and writes them as the batch's partition.

    ``rows`` has the columns of ``counts``. ``after`` is called once each batch is written.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        _added_up(batch, counts).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        if after:
            after(batch.sparkSession)

    return start_stream(rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), trigger, name)


NOTHING_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")  # no folder, or no file in it yet


def _read_or_none(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in NOTHING_WRITTEN:
            raise
        return None


def read_counts(spark: SparkSession, path: str, counts: tuple) -> DataFrame:
    """The totals of all micro-batches written to ``path`` so far; before the first one, an empty table."""
    schema = ", ".join([*counts[0], *counts[1]])
    written = _read_or_none(spark, path, schema)
    return _added_up(spark.createDataFrame([], schema) if written is None else written, counts)


def _job_folders(spark: SparkSession, job: str, source_dir: str, work: str | None) -> tuple[str, str]:
    """Where the job keeps its table and its progress."""
    root = (work or work_path(spark, job, source_dir)).rstrip("/")
    return f"{root}/counts", f"{root}/counts_checkpoint"


def stream_visit_fact(
    spark: SparkSession,
    source_dir: str,
    work: str | None = None,
    fmt: str = "parquet",
    trigger: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Keeps the visit fact current from check-in lines arriving as a stream.

    Each line's items are counted per business and day; late lines add to days already
    counted and repeated lines count again. Returns the current visit fact.
    """
    output, checkpoint = _job_folders(spark, "stream_visit_fact", source_dir, work)
    lines = read_export_stream(spark, source_dir, "checkins", CHECKIN_SOURCE, fmt, files_per_batch)
    items = checkin_items(lines.where(F.col("business_id").isNotNull()))
    visits = items.select("business_id", "date_id", F.lit(1).alias("nb_visits"))
    run_counting_stream(visits, VISIT_COUNTS, output, checkpoint, trigger, "stream_visit_fact")
    return read_counts(spark, output, VISIT_COUNTS).select(
        "business_id", "date_id", visit_id("business_id", "date_id").alias("visit_id"), "nb_visits"
    )


STREAM_VISIT_FACT_SQL = warehouse_sql("SELECT * FROM visit")


def stream_tip_counts(
    spark: SparkSession,
    source_dir: str,
    work: str | None = None,
    fmt: str = "parquet",
    trigger: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Keeps tip counts per business current from tips arriving as a stream; repeats count."""
    output, checkpoint = _job_folders(spark, "stream_tip_counts", source_dir, work)
    tips = read_export_stream(spark, source_dir, "tips", _TIP_STREAM_SCHEMA, fmt, files_per_batch)
    named = tips.where(F.col("business_id").isNotNull()).withColumn("nb_tips", F.lit(1))
    run_counting_stream(named, TIP_COUNTS, output, checkpoint, trigger, "stream_tip_counts")
    return read_counts(spark, output, TIP_COUNTS)


STREAM_TIP_COUNTS_SQL = (
    "SELECT business_id, count(*) AS nb_tips FROM tips WHERE business_id IS NOT NULL GROUP BY business_id"
)


def stream_review_fact(
    spark: SparkSession,
    source_dir: str,
    work: str | None = None,
    fmt: str = "parquet",
    trigger: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Appends arriving reviews to the review fact; rows missing a key are dropped, repeats kept.

    The Parquet file sink commits each micro-batch in its metadata log together with the checkpoint, so a
    replayed batch is never appended twice; readers of the output folder see committed files only.
    """
    root = (work or work_path(spark, "stream_review_fact", source_dir)).rstrip("/")
    output, checkpoint = f"{root}/output", f"{root}/checkpoint"
    reviews = read_export_stream(spark, source_dir, "reviews", REVIEW_SOURCE, fmt, files_per_batch)
    writer = (
        review_fact(reviews)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    start_stream(writer, trigger, "stream_review_fact")
    written = _read_or_none(spark, output, REVIEW_FACT)
    return spark.createDataFrame([], REVIEW_FACT) if written is None else written


STREAM_REVIEW_FACT_SQL = warehouse_sql("SELECT * FROM review")


def stream_daily_review_stats(
    spark: SparkSession,
    source_dir: str,
    work: str | None = None,
    fmt: str = "parquet",
    trigger: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Per business and day, review count and mean rating, kept current from a review stream with late rows."""
    output, checkpoint = _job_folders(spark, "stream_daily_review_stats", source_dir, work)
    reviews = read_export_stream(spark, source_dir, "reviews", REVIEW_SOURCE, fmt, files_per_batch)
    named = reviews.where(F.col("business_id").isNotNull() & F.col("date").isNotNull())
    rows = named.select(
        "business_id", "date", F.lit(1).alias("n_reviews"), F.col("stars").isNotNull().cast("int").alias("n_rated"),
        F.col("stars").alias("sum_stars"),
    )
    run_counting_stream(rows, REVIEW_COUNTS, output, checkpoint, trigger, "stream_daily_review_stats")
    mean = F.try_divide("sum_stars", "n_rated").alias("mean_stars")
    return read_counts(spark, output, REVIEW_COUNTS).select("business_id", "date", "n_reviews", mean)


def stream_business_totals(
    spark: SparkSession,
    source_dir: str,
    work: str | None = None,
    fmt: str = "parquet",
    trigger: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Keeps each business's all-time visits and tips current from the check-in and tip streams together.

    Both streams are mapped to ``business_id, nb_visits, nb_tips`` contributions and unioned, so one
    table has both totals of a business; a business seen in only one stream has 0 for the other.
    """
    return _run_business_totals(
        spark, source_dir, _job_folders(spark, "stream_business_totals", source_dir, work), {"checkins": fmt, "tips": fmt},
        trigger, "stream_business_totals", files_per_batch,
    )


def _run_business_totals(
    spark, source_dir, folders, formats, trigger, name, files_per_batch, after=None
) -> DataFrame:
    output, checkpoint = folders
    lines = read_export_stream(spark, source_dir, "checkins", CHECKIN_SOURCE, formats["checkins"], files_per_batch)
    visits = explode_delimited(lines.where(F.col("business_id").isNotNull()).select("business_id", "date"), "date")
    tips = read_export_stream(spark, source_dir, "tips", _TIP_STREAM_SCHEMA, formats["tips"], files_per_batch).where(
        F.col("business_id").isNotNull()
    )
    rows = visits.select("business_id", F.lit(1).alias("nb_visits"), F.lit(0).alias("nb_tips")).unionByName(
        tips.select("business_id", F.lit(0).alias("nb_visits"), F.lit(1).alias("nb_tips"))
    )
    run_counting_stream(rows, BUSINESS_COUNTS, output, checkpoint, trigger, name, after)
    return read_counts(spark, output, BUSINESS_COUNTS)


STREAM_BUSINESS_TOTALS_SQL = warehouse_sql(
    """SELECT coalesce(v.business_id, t.business_id) AS business_id, CAST(coalesce(v.n, 0) AS BIGINT) AS nb_visits,
       CAST(coalesce(t.n, 0) AS BIGINT) AS nb_tips
FROM (SELECT business_id, sum(nb_visits) AS n FROM visit GROUP BY business_id) v
FULL OUTER JOIN (SELECT business_id, count(*) AS n FROM tips WHERE business_id IS NOT NULL GROUP BY business_id) t
     ON v.business_id = t.business_id"""
)


def read_business_dimension(spark: SparkSession, work: str) -> DataFrame:
    """The business dimension that ``stream_business_dimension`` stored last under its ``work`` folder."""
    return spark.read.parquet(f"{work.rstrip('/')}/business")


def stream_business_dimension(
    spark: SparkSession,
    source_dir: str,
    work: str | None = None,
    fmt: str = "parquet",
    trigger: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    tip_fmt: str | None = None,
) -> DataFrame:
    """Keeps the business dimension current from the listing export and the check-in and tip streams.

    After every micro-batch the totals so far are joined to the listing export as it stands then, and the stored dimension
    is replaced; so it is in a run that finds nothing new. Totals of businesses that aren't listed are kept until they are.
    ``fmt`` is the format of the listing and the check-ins, and of the tips unless ``tip_fmt`` names theirs. Dashboards read
    the stored table with ``read_business_dimension``; one that reads during an update has to try again.
    """
    root = (work or work_path(spark, "stream_business_dimension", source_dir)).rstrip("/")
    folders = _job_folders(spark, "stream_business_dimension", source_dir, root)
    updates = 0

    def store(session: SparkSession) -> None:
        nonlocal updates
        listing = cleaned_listing(load_business_source(session, source_dir, fmt))
        totals = read_counts(session, folders[0], BUSINESS_COUNTS)
        with_totals(listing, [totals]).write.mode("overwrite").parquet(f"{root}/business")
        updates += 1

    _run_business_totals(
        spark, source_dir, folders, {"checkins": fmt, "tips": tip_fmt or fmt}, trigger, "stream_business_dimension",
        files_per_batch, store,
    )
    if not updates:
        store(spark)
    return read_business_dimension(spark, root)


STREAM_BUSINESS_DIMENSION_SQL = warehouse_sql("SELECT * FROM business")


STREAM_DAILY_REVIEW_STATS_SQL = """
SELECT business_id, "date", count(*) AS n_reviews, avg(stars) AS mean_stars
FROM reviews WHERE business_id IS NOT NULL AND "date" IS NOT NULL GROUP BY business_id, "date"
"""

__all__ = [
    "read_business_dimension",
    "read_counts",
    "read_export_stream",
    "run_counting_stream",
    "start_stream",
    "stream_business_dimension",
    "stream_business_totals",
    "stream_daily_review_stats",
    "stream_review_fact",
    "stream_tip_counts",
    "stream_visit_fact",
]
