"""Cross-site boilerplate: lines that stand on many sites are removed from the documents that quote them.

A line's spread is its number of distinct sites. Short phrases recur on unrelated sites by chance, so they need many; a
passage of more than 50 words does not, so a few are enough for it. Every line hash gets a HyperLogLog sketch of its sites, and sketches merge
while they are aggregated, so a line that half of all documents share costs no more than its sketch. Estimates near the
threshold are replaced by exact counts before anything is removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from localpulse.sources.staging import stage

SKETCH_BITS = 10
BAND = 0.2  # estimates this near the threshold are counted exactly; over six standard errors of the sketch
LEAST_SITES = 10
LONG_LINE_WORDS = 50
LEAST_SITES_LONG = 3  # for lines of more words than that


def _lines(documents: DataFrame, site_column: str) -> DataFrame:
    """``document, site, doc_id, position, long, line`` for every line that isn't blank.

    ``line`` is a hash without case and outer space; ``long`` tells whether the line has more than ``LONG_LINE_WORDS`` words.
    """
    return (
        documents.select(_document(), F.col(site_column).alias("site"), "doc_id", F.posexplode(F.split("text", "\n")))
        .select("document", "site", "doc_id", F.col("pos").alias("position"), F.lower(F.trim("col")).alias("line"))
        .where(F.col("line") != "")
        .withColumn("long", F.size(F.split("line", r"\s+")) > LONG_LINE_WORDS)
        .withColumn("line", F.xxhash64("line"))
    )


def _document() -> Column:
    return F.xxhash64("doc_id", "text").alias("document")


def spread_lines(
    documents: DataFrame,
    site_column: str = "source",
    least_sites: int = LEAST_SITES,
    least_sites_long: int = LEAST_SITES_LONG,
) -> DataFrame:
    """``line, first``: hashes of lines on at least ``least_sites`` sites, and where each one stands first.

    Lines of more than ``LONG_LINE_WORDS`` words need only ``least_sites_long`` sites.
    ``first`` has the smallest ``doc_id`` and position. Documents without a site add none.
    """
    lines = _lines(documents, site_column)
    sketched = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
        F.min(F.struct("doc_id", "position")).alias("first"),
        F.when(F.first("long"), least_sites_long).otherwise(least_sites).alias("least"),
    )
    wide = stage(sketched.where(F.col("sites") >= (1 - BAND) * F.col("least")), "lines")
    near = wide.where(F.col("sites") <= (1 + BAND) * F.col("least"))
    exact = (
        lines.where(F.col("site").isNotNull()).join(near.select("line"), "line", "left_semi")
        .select("line", "site").distinct().groupBy("line").agg(F.count(F.lit(1)).alias("n"))
    )
    enough = near.join(exact, "line").where(F.col("n") >= F.col("least")).select(*near.columns)
    return wide.where(F.col("sites") > (1 + BAND) * F.col("least")).unionByName(enough).select("line", "first")


def remove_boilerplate(
    documents: DataFrame,
    site_column: str = "source",
    least_sites: int = LEAST_SITES,
    least_sites_long: int = LEAST_SITES_LONG,
) -> DataFrame:
    """``documents`` with boilerplate lines taken out of ``text``, and the new column ``removed_lines``.

    A line's first place in the corpus keeps it, so no content is lost altogether. A document that
    would have no line left is a copy rather than a page with boilerplate: it is left whole, for document deduplication to
    judge. NULL and empty texts and blank lines stay as they are.
    """
    spread = stage(spread_lines(documents, site_column, least_sites, least_sites_long), "boilerplate")
    repeated = _lines(documents, site_column).join(spread, "line")
    repeated = repeated.where(~F.struct("doc_id", "position").eqNullSafe(F.col("first")))
    drops = repeated.groupBy("document").agg(F.collect_set("position").alias("drop"))
    drops = stage(drops, "drops")
    columns = [c for c in documents.columns if c != "removed_lines"]
    joined = documents.select(*columns, _document().alias("_document")).join(
        drops.select(F.col("document").alias("_document"), F.col("drop").alias("_drop")).hint("merge"), "_document", "left"
    )  # ``drops`` grows with the documents, so it is never broadcast
    kept = F.array_join(
        F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_drop", i)), "\n"
    )
    cleaned = joined.withColumn("_kept", F.when(F.col("_drop").isNotNull(), kept))
    changed = F.col("_kept").isNotNull() & (F.trim(F.translate("_kept", "\n", " ")) != "")
    return cleaned.select(
        *[F.when(changed, F.col("_kept")).otherwise(F.col("text")).alias("text") if c == "text" else c for c in columns],
        F.when(changed, F.size("_drop")).otherwise(0).alias("removed_lines"),
    )
