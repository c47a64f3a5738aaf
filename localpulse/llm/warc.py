"""WARC archives of web pages: written with revisit records for equal payloads, and read back record by record.

The reader finds every place where the version line of a record stands, in parallel and with Spark's own text reader, so
archives can be in any store that Spark reads. Payloads may hold that line too. Each candidate therefore states where its
successor must start, and following these links from the start of the file, by pointer jumping, keeps the real records;
anything between them is payload.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from localpulse.sources.staging import stage

VERSION = "1.1"
BREAK = "\r\n\r\n"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
RECORDS_PER_FILE = 20_000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _version_line(version: str) -> str:
    return f"WARC/{version}\r\n"


def base32_sha1(payload: Column) -> Column:
    """The upper-case base32 form of a SHA-1 digest: four characters for every five hexadecimal digits."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_warc(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Writes one record for every row of ``page_id, url, html`` to gzip files in the new folder ``path``.

    Of equal payloads of at least ``least_bytes`` bytes, the page with the largest ``page_id`` is the response and the
    others revisit it. Rows that repeat that id with that payload are responses too. A NULL html is an empty payload, a
    NULL url an empty one; pages without an id are responses if no equal page has one.
    """
    payload = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", base32_sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    shared = hashed.where(F.col("size") >= least_bytes).groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")
    )
    shared = stage(shared.where("n > 1").select("digest", "original"), "payloads")  # its size is known before the join
    rows = pages.select("page_id", "url", payload.alias("html"), base32_sha1(payload).alias("digest"))
    rows = rows.join(shared, "digest", "left")
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    block = F.concat(F.lit(HTTP_HEADER + BREAK), F.when(revisit, "").otherwise(F.col("html")))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", " ")
    header = F.concat_ws(
        "\r\n",
        F.concat(F.lit(_version_line(VERSION) + "WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("original").cast("string"), F.lit(">"))),
        F.when(revisit, F.lit(f"WARC-Profile: {_PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    )
    writer = rows.select(F.concat(header, F.lit(BREAK), block).alias("value")).write
    writer.option("lineSep", BREAK).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _chain(pieces: pd.DataFrame) -> pd.DataFrame:
    """Of one file's pieces, those that don't make up a record alone: with the record that they belong to, if any."""
    pieces = pieces.sort_values(["block", "row"], ignore_index=True)
    mark = len(_version_line(VERSION))  # all versions are equally long
    ends = (pieces["size"] + mark).cumsum().to_numpy()
    starts = ends - pieces["size"].to_numpy() - 2 * mark  # of the version line before each piece
    following = np.searchsorted(starts, starts + mark + pieces["record_size"].fillna(-1).to_numpy(np.int64))
    exact = np.append(starts, ends[-1] - mark)[following] == starts + mark + pieces["record_size"].fillna(-1).to_numpy(np.int64)
    last = len(pieces)
    jump = np.append(np.where(exact, following, last), last)
    reached = np.zeros(last + 1, bool)
    if last < 2 or starts[1] != 0:
        raise ValueError(f"{pieces['file'][0]} does not start with a record of the given WARC version")
    reached[1] = True
    while True:  # after each round, everything within twice as many records of the start is reached
        before = reached.sum()
        reached[jump[np.flatnonzero(reached)]] = True
        jump = jump[jump]
        if reached.sum() == before:
            break
    real = reached[:last] & exact
    owner = np.maximum.accumulate(np.where(real, np.arange(last), -1))
    inside = (owner >= 0) & (starts < np.where(owner >= 0, np.append(starts, ends[-1])[np.where(owner >= 0, following[owner], 0)], 0))
    parts = np.bincount(owner[inside], minlength=last)
    odd = ~inside | (parts[np.maximum(owner, 0)] > 1)
    found = pieces.loc[odd, ["file", "row"]].assign(owner=pd.array(pieces["row"].to_numpy()[np.maximum(owner, 0)][odd], "Int64"))
    return found.assign(owner=found["owner"].where(inside[odd]))


def _field(name: str) -> Column:
    return F.nullif(F.regexp_extract("header", rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def read_warc(spark: SparkSession, path: str, version: str = VERSION) -> DataFrame:
    """``record_type, record_id, url, payload_digest, refers_to, payload`` of every record in the archives under ``path``.

    ``payload`` is the binary body after the HTTP header. Reading a file ends at a record whose stated length doesn't lead
    to another record or to the end of the file. One file's record lengths are followed in one task; payloads never are.
    All archives must be of the ``version``, "1.0" or "1.1"; a file that starts with anything else is an error.
    """
    mark = _version_line(version)
    text = spark.read.option("lineSep", mark).text(path)
    header = F.substring_index("value", BREAK, 1)
    pieces = text.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.octet_length("value").cast("long").alias("size"),
        header.alias("header"),
        F.col("value").cast("binary").alias("value"),
    )
    length = _field("Content-Length").try_cast("long")
    record_size = F.octet_length("header") + length + 2 * len(BREAK)
    pieces = stage(pieces.withColumn("record_size", record_size), "records")
    odd = stage(
        pieces.select("file", "block", "row", "size", "record_size")
        .groupBy("file")
        .applyInPandas(_chain, "file string, row long, owner long"),
        "chains",
    )
    plain = pieces.join(odd, ["file", "row"], "left_anti").select("header", "value")
    torn = odd.where("owner is not null").join(pieces, ["file", "row"]).groupBy("file", "owner").agg(
        F.min_by("header", "row").alias("header"), F.array_sort(F.collect_list(F.struct("row", "value"))).alias("parts")
    )
    joined = F.aggregate(
        F.slice("parts", 2, F.size("parts")),
        F.element_at("parts", 1)["value"],
        lambda whole, part: F.concat(whole, F.lit(mark).cast("binary"), part["value"]),
    )
    records = plain.unionByName(torn.select("header", joined.alias("value")))
    block = F.substring(F.col("value"), F.octet_length("header") + len(BREAK) + 1, _field("Content-Length").cast("int"))
    records = records.withColumn("block", block)
    http = F.octet_length(F.substring_index(F.col("block").cast("string"), BREAK, 1)) + len(BREAK)
    return records.select(
        _field("WARC-Type").alias("record_type"),
        _field("WARC-Record-ID").alias("record_id"),
        _field("WARC-Target-URI").alias("url"),
        F.regexp_replace(_field("WARC-Payload-Digest"), "^sha1:", "").alias("payload_digest"),
        _field("WARC-Refers-To").alias("refers_to"),
        F.substring(F.col("block"), http + 1, F.octet_length("block")).alias("payload"),
    )
