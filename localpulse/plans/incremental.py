"""The visit fact kept current from successive check-in exports, rewriting only the days that change.

The stored fact has a folder for each day, or for each month where days would be files of a few rows. A row counts a business's
visits of one day. What each line said is kept beside it, so that a line that is delivered again changes the fact only by the
difference. One folder of lines for each export applied is the saved progress.

An export first replaces the folders of the days that change, then saves its lines. Each folder of the fact also lists the exports
that it counts, in rows without a business. If an export is interrupted, it is applied again, and folders that list it stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from localpulse.functions.columns import visit_id
from localpulse.plans.warehouse import checkin_items, warehouse_sql
from localpulse.session import work_path
from localpulse.sources.raw import read_declared, source_path
from localpulse.sources.staging import Staged, folder_exists

DELIVERY_SCHEMA = "line_id string, exported_at timestamp_ntz, business_id string, date string"
_FACT = "business_id string, date_id bigint, nb_visits bigint, export string, period bigint"
PERIODS = {"day": 1, "month": 100}  # what a day key is divided by


def _latest(deliveries: DataFrame) -> DataFrame:
    """The delivery of each line that counts: the greatest time, then the greatest date, then business; NULL is the lowest."""
    order = Window.partitionBy("line_id").orderBy(
        F.desc_nulls_last("exported_at"), F.desc_nulls_last("date"), F.desc_nulls_last("business_id")
    )
    first = deliveries.withColumn("place", F.row_number().over(order)).where(F.col("place") == 1)
    return first.select("line_id", "exported_at", "business_id", "date")


def _changes(lines: DataFrame) -> DataFrame:
    """``business_id, date_id, nb_visits``: by how much lines that replace what they ``said`` before change each day's visits."""
    now = F.struct("business_id", "date", F.lit(1).alias("sign"))
    before = F.struct("said.business_id", "said.date", F.lit(-1).alias("sign"))
    versions = lines.select(F.explode(F.array(now, before)).alias("version")).where("version.business_id is not null")
    # The items keep the business column, which carries the sign along.
    packed = versions.select(F.struct("version.business_id", "version.sign").alias("business_id"), "version.date")
    visits = checkin_items(packed).select("business_id.*", "date_id").groupBy("business_id", "date_id")
    return visits.agg(F.sum("sign").alias("nb_visits")).where(F.col("nb_visits") != 0)


class StoredVisits:
    """A visit fact in the folder ``root`` that takes in check-in exports one after the other.

    ``period``, "day" or "month", is what one folder holds and what is replaced as a whole. It stays the same for a ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, period: str = "day"):
        self._spark, self._fact, self._lines = spark, f"{root}/visits", f"{root}/lines"
        self._period = F.expr(f"date_id div {PERIODS[period]}").alias("period")

    def _known(self) -> DataFrame:
        """The lines of all exports that were applied to the end."""
        target = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._lines}/*/*/_SUCCESS")
        saved = target.getFileSystem(self._spark._jsc.hadoopConfiguration()).globStatus(target) or []
        return self._read([file.getPath().getParent().toString() for file in saved], DELIVERY_SCHEMA)

    def _read(self, folders: list[str], schema: str) -> DataFrame:
        if not folders:
            return self._spark.createDataFrame([], schema)
        return self._spark.read.schema(schema).option("basePath", self._fact if schema == _FACT else self._lines).parquet(*folders)

    def applied(self, name: str) -> bool:
        """Whether the export of this name was applied to the end."""
        return folder_exists(self._spark, f"{self._lines}/{name}/0/_SUCCESS")

    def apply(self, name: str, deliveries: DataFrame) -> int:
        """Brings the fact up to date with an export's ``line_id, exported_at, business_id, date``; returns the folders rewritten.

        Deliveries that are older than what a line last said change nothing. A name can be used again for other deliveries.
        """
        times = 0
        while folder_exists(self._spark, f"{self._lines}/{name}/{times}/_SUCCESS"):
            times += 1
        export = f"{name}/{times}"
        arrived, known = Staged(_latest(deliveries), "arrived"), self._known()
        # Ids first: few lines are delivered again, and only their times are needed.
        again = Staged(known.select("line_id").join(arrived.df.select("line_id"), "line_id", "left_semi").distinct(), "again")
        before = _latest(known.join(again.df, "line_id", "left_semi"))
        version = F.struct("exported_at", "date", "business_id")  # NULL is the lowest here too
        lines = arrived.df.join(before.select("line_id", version.alias("said")), "line_id", "left")
        changed = Staged(lines.where(F.col("said").isNull() | (version > F.col("said"))), "lines")
        changes = Staged(_changes(changed.df).withColumn("period", self._period), "changes")
        touched = [row.period for row in changes.df.select("period").distinct().collect()]  # of the calendar
        if touched:
            self._rewrite(export, changes.df, touched)
        changed.df.drop("said").write.mode("overwrite").parquet(f"{self._lines}/{export}")
        for part in (arrived, again, changed, changes):
            part.drop()
        return len(touched)

    def _rewrite(self, export: str, changes: DataFrame, touched: list[int]) -> None:
        """Adds the changes to the stored rows of these periods; no other folder is looked at."""
        folders = [f"{self._fact}/period={period}" for period in touched]
        stored = self._read([folder for folder in folders if folder_exists(self._spark, folder)], _FACT)
        done = {row.period for row in stored.where(F.col("export") == export).select("period").distinct().collect()}
        left = [(None, None, None, export, period) for period in touched if period not in done]
        if not left:
            return
        listed = self._spark.createDataFrame(left, _FACT)
        rows = stored.unionByName(changes, allowMissingColumns=True).where(~F.col("period").isin(list(done)))
        # Counted where it is written, so that the stored rows are shuffled once.
        rows = rows.unionByName(listed).repartition("period").groupBy("period", "business_id", "date_id", "export")
        rows = rows.agg(F.sum("nb_visits").alias("nb_visits")).where(F.col("export").isNotNull() | (F.col("nb_visits") != 0))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("period").parquet(self._fact)

    def fact(self) -> DataFrame:
        """``business_id, date_id, visit_id, nb_visits`` as of the last export applied."""
        rows = self._read([self._fact] if folder_exists(self._spark, self._fact) else [], _FACT).where(F.col("business_id").isNotNull())
        return rows.select("business_id", "date_id", visit_id("business_id", "date_id").alias("visit_id"), "nb_visits")


def refresh_changed_days(
    spark: SparkSession, source_dir: str, work: str | None = None, period: str = "month"
) -> DataFrame:
    """The visit fact after all check-in exports, applied in the order of their time; lines delivered again count once.

    A restarted job goes on after the last export that was applied. ``work`` is the folder of the stored fact, and
    ``period`` is what it replaces as a whole: "day" for facts with enough visits a day.
    """
    deliveries = read_declared(spark, source_path(source_dir, "checkin_deliveries"), DELIVERY_SCHEMA)
    stored = StoredVisits(spark, work or work_path(spark, "changed-visits", source_dir, period), period)
    times = deliveries.select("exported_at").distinct().orderBy(F.asc_nulls_first("exported_at")).collect()  # one for each export
    for (time,) in times:
        name = "export-" + ("without-time" if time is None else time.strftime("%Y%m%dT%H%M%S%f"))
        if not stored.applied(name):
            stored.apply(name, deliveries.where(F.col("exported_at").eqNullSafe(F.lit(time).cast("timestamp_ntz"))))
    return stored.fact()


REFRESH_CHANGED_DAYS_SQL = warehouse_sql("SELECT * FROM visit").replace(
    "FROM checkins",
    """FROM (SELECT business_id, "date" FROM checkin_deliveries QUALIFY row_number() OVER (
        PARTITION BY line_id ORDER BY exported_at DESC NULLS LAST, "date" DESC NULLS LAST, business_id DESC NULLS LAST) = 1)""",
)
