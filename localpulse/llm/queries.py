"""Queries over a folder of Parquet tables: each applies one operator to a whole table and returns its full result."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from localpulse.llm import (
    decontamination,
    exact_search,
    licenses,
    line_dedup,
    near_duplicates,
    packing,
    quality,
    sharding,
    toxicity,
    warc,
    whitening,
)
from localpulse.session import work_root

VOCABULARY = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _fold(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def _page_id(record: str) -> Column:
    return F.regexp_extract(record, "<urn:page:(.*)>", 1).try_cast("long")


def _labels(spark: SparkSession, sf_dir: str, name: str, learns: Column) -> DataFrame:
    """``doc_id, label`` of the rows that may be learned from."""
    return _table(spark, sf_dir, "labels").where(learns).select("doc_id", F.col(name).alias("label"))


def vocabulary_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labels."""
    held_out = _fold(3) == 1
    documents = _table(spark, sf_dir, "documents")
    model = toxicity.train(documents, _labels(spark, sf_dir, "toxic", ~held_out))
    scored = toxicity.score_toxicity(documents.select("doc_id", "text"), model, "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of documents that share at least 80 % of their four-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, sf_dir, "documents"), words=4)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document stand in passages of ten words that a benchmark item has too, and which items."""
    found = decontamination.find_benchmark_passages(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence names and notices in every document; the score is 1 for a whole notice and 0.5 for a bare name."""
    found = licenses.scan_licenses(_table(spark, sf_dir, "documents"))
    named, noticed = F.col("names.label"), F.col("notices.label")
    return found.select(
        "doc_id",
        "n_words",
        F.size("names").cast("long").alias("n_base"),
        F.array_min("names.start").alias("first_word"),
        F.array_max("names.start").alias("last_word"),
        _joined(named).alias("base_labels"),
        _joined(F.concat(named, noticed)).alias("labels"),
        F.greatest(F.coalesce(F.array_max("notices.match"), F.lit(0.0)), F.when(F.size("names") > 0, 0.5).otherwise(0.0)).alias("score"),
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 1024 tokens."""
    pieces = packing.token_pieces(_table(spark, sf_dir, "documents"), vocabulary_path())
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labels."""
    held_out = _fold(4) == 2
    documents = _table(spark, sf_dir, "documents")
    model = quality.train(documents, _labels(spark, sf_dir, "quality", ~held_out))
    scored = quality.score_quality(documents.select("doc_id", "text", "n_chars"), model, "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A shard of at most 64 MB of text for every document."""
    return sharding.assign_shards(_table(spark, sf_dir, "documents"))


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the lines that stand on ten sources or more, or on three if they are long."""
    return line_dedup.remove_boilerplate(_table(spark, sf_dir, "documents"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes every page to WARC archives in the shared work folder and describes the records read back from them."""
    path = f"{work_root(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_warc(_table(spark, sf_dir, "pages"), path)
    records = warc.read_warc(spark, path).select(
        _page_id("record_id").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        warc.base32_sha1(F.col("payload")).alias("payload_digest"),
        "record_type",
        F.col("payload_digest").alias("stated_digest"),
        _page_id("refers_to").alias("refers_to"),
    )
    originals = records.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("payload_digest").alias("stated_digest"), F.col("payload_bytes").alias("full")
    ).distinct()
    revisit = F.col("record_type") == "revisit"
    return records.join(originals, ["refers_to", "stated_digest"], "left").select(
        "page_id",
        F.when(revisit, F.col("full")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("stated_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five vectors with the highest inner products with every fiftieth embedding, of all others."""
    vectors = _table(spark, sf_dir, "embeddings")
    return exact_search.top_inner_products(vectors.where("vec_id % 50 = 0"), vectors)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding on the table's 16 leading principal components, scaled to a variance of 1."""
    return whitening.whiten(_table(spark, sf_dir, "embeddings"))
