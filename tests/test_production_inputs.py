"""Exports in the formats they arrive in, database reads and writes by their statements, and the order of stored facts."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from helpers import assert_same_rows, data_dir, plan_text, spark_rows
from localpulse.cli import main
from localpulse.plans import dashboards
from localpulse.plans.refresh import refresh_warehouse
from localpulse.plans.warehouse import Warehouse
from localpulse.sources import jdbc
from localpulse.sources.layout import DASHBOARD_LAYOUT
from localpulse.streaming import facts


def test_stored_facts_are_sorted_inside_each_file(spark, scratch):
    refresh_warehouse(spark, data_dir("sf0.01"), scratch, layout=DASHBOARD_LAYOUT)
    for table in ("visit", "review"):
        files = list(Path(scratch, table).rglob("*.parquet"))
        assert len(files) > 1
        for file in files:
            columns = pq.ParquetFile(file).read(columns=["business_id", "date_id"]).to_pydict()
            keys = list(zip(columns["business_id"], columns["date_id"]))
            assert keys == sorted(keys)


def test_refresh_reads_json_and_csv_exports(spark, scratch):
    odd = data_dir("odd")
    for table in ("businesses", "checkins"):
        spark.read.parquet(f"{odd}/{table}.parquet").write.json(f"{scratch}/in/{table}.json")
    spark.read.parquet(f"{odd}/tips.parquet").select("business_id").write.csv(f"{scratch}/in/tips.csv", header=True)
    for table in ("reviews", "reviewers"):
        spark.read.parquet(f"{odd}/{table}.parquet").write.parquet(f"{scratch}/in/{table}.parquet")
    formats = ["--format", "businesses=json", "--format", "checkins=json", "--format", "tips=csv"]
    main(["refresh", "--source", f"{scratch}/in", "--target", f"{scratch}/wh", *formats], spark=spark)
    written, expected = Warehouse.load(spark, f"{scratch}/wh"), Warehouse.from_sources(spark, odd)
    assert_same_rows(spark_rows(written.visit), spark_rows(expected.visit))
    counts = ("business_id", "nb_visits", "nb_tips")
    assert_same_rows(spark_rows(written.business.select(*counts)), spark_rows(expected.business.select(*counts)))


def test_tips_stream_from_csv(spark, scratch):
    # Made-up tips: quoted text with commas, doubled quotes and a line break.
    rows = [("u1", 'good, "really"\nsecond line', "b1"), ("u2", "fine", "b1"), ("u3", None, "b2"), ("u4", "x", None)]
    tips = spark.createDataFrame(rows, "user_id string, text string, business_id string")
    tips.write.csv(f"{scratch}/in/tips.csv", header=True, escape='"')
    counted = facts.stream_tip_counts(spark, f"{scratch}/in", work=f"{scratch}/work", fmt="csv")
    assert {r.business_id: r.nb_tips for r in counted.collect()} == {"b1": 2, "b2": 1}


def test_checkins_of_other_businesses_are_dropped_before_unpacking(spark):
    plan = plan_text(dashboards.city_visits_by_year(spark, data_dir("sf0.01")), "simple")
    unpacked = plan[plan.index("Generate explode"):]
    assert "LeftSemi" in unpacked
    assert plan.count("Generate explode") == 1


def test_database_reads_and_writes(spark, monkeypatch):
    asked, written = [], []
    monkeypatch.setattr(jdbc, "read_jdbc_query", lambda spark, url, sql, *more, **named: asked.append(sql))
    jdbc.read_all_reviews_jdbc(spark, "jdbc:none", table="r")
    jdbc.read_reviews_jdbc(spark, "jdbc:none", table="r")
    assert asked == [
        "SELECT review_id, user_id, business_id, stars, date FROM r",
        "SELECT review_id, user_id, business_id, stars, date FROM r WHERE business_id IS NOT NULL",
    ]
    monkeypatch.setattr(jdbc, "write_jdbc", lambda df, url, table, *more, **named: written.append((table, named.get("column_types"))))
    jdbc.write_warehouse_jdbc(Warehouse.from_sources(spark, data_dir("odd")).tables(), "jdbc:none")
    assert dict(written) == {
        "date_detail": None, "review": None, "visit": None, "consumer": None,
        "business": jdbc.BUSINESS_EXPORT_COLUMN_TYPES,
    }
