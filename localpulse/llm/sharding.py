"""Shards of bounded size by extendible hashing.

A directory is indexed by the leading bits of a hash of each document's id. It starts with one shard, and only shards
over the byte limit split on another bit, so a growing corpus moves few documents and shards stay evenly filled. The
directory is built from sums of bytes; texts are never shuffled.

Repeated rows of one id have the same hash, and one id may hold a large share of all bytes. The first half of the bits
comes from the id; a row's own number gives the second half, which is reached only when the id's bits can't split a shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from localpulse.sources.staging import stage

SHARD_BYTES = 64 << 20
ID_BITS, ROW_BITS = 32, 30
BITS = ID_BITS + ROW_BITS
LEVELS = 8  # bits looked at in one pass over the documents that are still in oversized shards


def _prefix(bits: str, depth: Column) -> Column:
    """The first ``depth`` of the hash bits, followed by zeros."""
    rest = (F.lit(BITS) - depth).cast("int")
    return F.call_function("shiftleft", F.call_function("shiftright", F.col(bits), rest), rest)


def assign_shards(documents: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """``doc_id, text_bytes, shard, shard_bits, shard_bytes`` for every row of ``documents``.

    ``shard`` names the leading bits that its documents share, ``shard_bits`` is their number, and ``shard_bytes`` the
    UTF-8 size of all its texts: at most ``limit`` unless a single text is larger, which then has a shard to itself. A NULL
    text has no bytes, and rows without an id are treated as one id.
    """
    hashed = documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("text_bytes"),
        (
            F.shiftleft(F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - ID_BITS), ROW_BITS)
            + F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 64 - ROW_BITS)
        ).alias("bits"),
    )
    hashed = stage(hashed, "hashes")
    directory, waiting, depth = None, hashed, 0
    while True:
        last = min(depth + LEVELS, BITS)
        finest = waiting.groupBy(_prefix("bits", F.lit(last)).alias("bits")).agg(
            F.sum("text_bytes").alias("size"), F.count(F.lit(1)).alias("n")
        )
        sums = (
            finest.select("*", F.explode(F.sequence(F.lit(depth), F.lit(last))).alias("depth"))
            .groupBy("depth", _prefix("bits", F.col("depth")).alias("prefix"))
            .agg(F.sum("size").alias("shard_bytes"), F.sum("n").alias("n"))
        )
        fitting = sums.where((F.col("shard_bytes") <= limit) | (F.col("n") == 1) | (F.col("depth") == BITS))
        # A shard splits no further than it must: one whose parent fits already isn't part of the directory.
        parents = fitting.select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
        own_parent = _prefix("prefix", F.col("depth") - 1)
        shards = fitting.withColumn("parent", F.when(F.col("depth") > 0, own_parent)).join(parents, ["depth", "parent"], "left_anti")
        found = stage(shards.select("depth", "prefix", "shard_bytes"), "shards")
        directory = found if directory is None else directory.unionByName(found)
        if last == BITS:
            break
        over = sums.where((F.col("depth") == last) & (F.col("shard_bytes") > limit) & (F.col("n") > 1)).select("prefix")
        over = stage(over, "oversized")
        if over.isEmpty():
            break
        waiting = waiting.join(over, _prefix("bits", F.lit(last)) == over["prefix"], "left_semi")
        depth = last
    depths = [row.depth for row in directory.select("depth").distinct().collect()]  # at most one for each bit
    places = [F.struct(F.lit(d).alias("depth"), _prefix("bits", F.lit(d)).alias("prefix")) for d in depths or [0]]
    places = hashed.select("doc_id", "text_bytes", F.explode(F.array(*places)).alias("at"))
    return places.select("doc_id", "text_bytes", "at.*").join(directory, ["depth", "prefix"]).select(
        "doc_id",
        "text_bytes",
        F.substring(F.lpad(F.bin("prefix"), BITS, "0"), F.lit(1), F.col("depth")).alias("shard"),
        F.col("depth").alias("shard_bits"),
        "shard_bytes",
    )
