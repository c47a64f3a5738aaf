"""Duplicate merging, survivor remapping and clusters, checked against brute-force versions."""

from __future__ import annotations

import collections
import math
import random

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from localpulse.operators import components
from localpulse.operators.dedupe import (
    ADDRESS_KEY,
    LOCATION_KEY,
    duplicate_clusters,
    merge_duplicates,
    regroup_visits,
    remap_business_ids,
    survivor_map,
)
from localpulse.plans import deduplicate
from localpulse.plans.warehouse import review_fact, visit_fact
from localpulse.schemas import BUSINESS_SOURCE
from localpulse.sources import raw


def _listing(bid, name, address, lat, lon, stars=3.0, reviews=10, categories=None):
    return (bid, name, address, "Cleveland", "OH", "44101", lat, lon, stars, reviews, 1, categories, None)


def brute_force_clusters(rows):
    """Union-find over every pair of listings (fine for a few hundred rows)."""
    parent = {r["business_id"]: r["business_id"] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    def linked(a, b):
        if a["name"] is None or a["name"] != b["name"]:
            return False
        same_address = a["address"] is not None and a["address"] == b["address"]
        same_place = (
            a["latitude"] is not None and a["longitude"] is not None
            and (a["latitude"], a["longitude"]) == (b["latitude"], b["longitude"])
        )
        return same_address or same_place

    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            if linked(a, b):
                ra, rb = find(a["business_id"]), find(b["business_id"])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    members = collections.defaultdict(list)
    for r in rows:
        members[find(r["business_id"])].append(r["business_id"])
    result = {}
    for group in members.values():
        for bid in group:
            result[bid] = (min(group), len(group))
    return result


def test_clusters_chain_both_keys(spark):
    # Made-up listings: a-b share an address, b-c share a position, c-d share an address; e stands alone.
    rows = [
        _listing("a", "Cafe", "1 Main", 1.0, 1.0),
        _listing("b", "Cafe", "1 Main", 2.0, 2.0),
        _listing("c", "Cafe", "9 Side", 2.0, 2.0),
        _listing("d", "Cafe", "9 Side", 3.0, 3.0),
        _listing("e", "Cafe", None, 4.0, 4.0),
        _listing("f", None, "1 Main", 1.0, 1.0),
        _listing("g", "cafe", "1 Main", 1.0, 1.0),
    ]
    df = spark.createDataFrame(rows, BUSINESS_SOURCE)
    got = {r.business_id: (r.cluster_id, r.cluster_size) for r in duplicate_clusters(df).collect()}
    assert got == brute_force_clusters([r.asDict() for r in df.collect()])
    assert got["d"] == ("a", 4) and got["e"] == ("e", 1) and got["f"] == ("f", 1)


def test_clusters_match_brute_force_on_test_data(spark):
    businesses = raw.load_business_source(spark, data_dir("odd"))
    got = {r.business_id: (r.cluster_id, r.cluster_size) for r in duplicate_clusters(businesses).collect()}
    assert got == brute_force_clusters([r.asDict() for r in businesses.collect()])


def test_long_chain_settles(spark):
    # Made-up chain of 40 listings alternating address and position links.
    rows = []
    for i in range(40):
        rows.append(_listing(f"k{i:03d}", "Chain", f"addr {i // 2}", float((i + 1) // 2), 0.0))
    df = spark.createDataFrame(rows, BUSINESS_SOURCE)
    got = {r.business_id: (r.cluster_id, r.cluster_size) for r in duplicate_clusters(df).collect()}
    assert set(got.values()) == {("k000", 40)}


def test_merge_by_address(spark):
    rows = [
        _listing("b2", "Cafe", "1 Main", 1.0, 1.0, stars=4.0, reviews=10, categories="Food"),
        _listing("b1", "Cafe", "1 Main", 2.0, 2.0, stars=None, reviews=20, categories="Bars, Food"),
        _listing("b3", "Cafe", "1 Main", 3.0, 3.0, stars=2.0, reviews=None, categories="Food"),
        _listing("b4", "Cafe", None, 3.0, 3.0, stars=1.0, reviews=5, categories=None),
    ]
    merged = {r.business_id: r for r in merge_duplicates(spark.createDataFrame(rows, BUSINESS_SOURCE), ADDRESS_KEY).collect()}
    assert set(merged) == {"b1", "b4"}
    b1 = merged["b1"]
    assert (b1.latitude, b1.stars, b1.review_count, b1.categories) == (2.0, 3.0, 15.0, "Bars, Food,Food,Food")
    assert (merged["b4"].review_count, merged["b4"].categories) == (5.0, None)


def test_remap_laws(spark):
    source = data_dir("odd")
    businesses = raw.load_business_source(spark, source)
    for key in (ADDRESS_KEY, LOCATION_KEY):
        moved = survivor_map(businesses, key)
        reviews = review_fact(raw.load_all_reviews(spark, source))
        assert remap_business_ids(reviews, moved).count() == reviews.count()
        visits = visit_fact(raw.load_checkin_source(spark, source))
        remapped = regroup_visits(remap_business_ids(visits, moved))
        total = F.sum("nb_visits")
        assert remapped.agg(total).first()[0] == visits.agg(total).first()[0]
        assert remapped.join(moved, "business_id", "left_semi").count() == 0


def test_deduplicated_warehouse_keeps_totals(spark, scratch):
    source = data_dir("odd")
    counts = {r.table_name: r.n_rows for r in deduplicate.build_deduplicated_warehouse(spark, source, scratch).collect()}
    clusters = deduplicate.duplicate_business_clusters(spark, source)
    assert counts["business"] == clusters.select("cluster_id").distinct().count()
    business = spark.read.parquet(f"{scratch}/business")
    visits = visit_fact(raw.load_checkin_source(spark, source))
    assert business.agg(F.sum("nb_visits")).first()[0] == visits.join(
        clusters, "business_id"
    ).agg(F.sum("nb_visits")).first()[0]


def test_large_duplicate_group(spark):
    # Made-up listings: 3,000 share one name and address, with three category texts repeated.
    n = 3000
    big = spark.range(n).select(
        F.format_string("g%05d", "id").alias("business_id"), F.lit("Cafe").alias("name"),
        F.lit("1 Main").alias("address"), F.lit("Cleveland").alias("city"), F.lit("OH").alias("state"),
        F.lit("44101").alias("postal_code"), (F.col("id") % 7).cast("double").alias("latitude"),
        F.lit(1.0).alias("longitude"), (F.col("id") % 5 + 1).cast("double").alias("stars"),
        F.col("id").alias("review_count"), F.lit(1).cast("long").alias("is_open"),
        F.element_at(F.array(F.lit("Food"), F.lit("Bars"), F.lit("Art")), (F.col("id") % 3 + 1).cast("int"))
        .alias("categories"),
        F.lit(None).cast(BUSINESS_SOURCE["hours"].dataType).alias("hours"),
    )
    merged = merge_duplicates(big, ADDRESS_KEY).collect()
    assert len(merged) == 1
    row = merged[0]
    assert row.business_id == "g00000" and row.review_count == (n - 1) / 2 and row.stars == 3.0
    assert row.categories == ",".join(["Art"] * 1000 + ["Bars"] * 1000 + ["Food"] * 1000)
    clusters = duplicate_clusters(big).groupBy("cluster_id", "cluster_size").count().collect()
    assert [(r.cluster_id, r.cluster_size, r["count"]) for r in clusters] == [("g00000", n, n)]


def _chain_links(spark, length, order):
    ids = list(range(length))
    if order == "descending":
        ids.reverse()
    elif order == "shuffled":
        random.Random(length).shuffle(ids)
    elif order == "smallest last":
        ids = ids[1:] + ids[:1]
    return spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long")


@pytest.mark.parametrize("order", ["ascending", "descending", "shuffled", "smallest last"])
@pytest.mark.parametrize("length", [150, 2000])
def test_components_settle_long_chains(spark, length, order, monkeypatch):
    rounds = []
    inner = components._small_star
    monkeypatch.setattr(components, "_small_star", lambda links: rounds.append(1) or inner(links))
    found = components.connected_components(_chain_links(spark, length, order), "a", "b")
    assert found.groupBy("component").count().collect() == [(0, length)]
    assert found.select("node").distinct().count() == length
    assert len(rounds) <= 2 * math.log2(length)


def test_components_ignore_nulls_self_links_and_repeats(spark):
    links = spark.createDataFrame([(1, 2), (2, 1), (1, 2), (3, 3), (None, 4), (5, None), (7, 6)], "a long, b long")
    found = components.connected_components(links, "a", "b")
    assert {tuple(r) for r in found.collect()} == {(1, 1), (2, 1), (6, 6), (7, 6)} and found.count() == 4
    assert components.connected_components(links.limit(0), "a", "b").count() == 0
