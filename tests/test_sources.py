"""Readers of the raw exports: declared schemas, unknown and missing fields, quoted multi-line CSV, round trips."""

from __future__ import annotations

import json

from helpers import assert_same_rows, data_dir, plan_text, spark_rows
from localpulse.plans.exports import export_category_audit
from localpulse.sources import raw


def test_business_json_missing_weekday_and_unknown_fields(spark, scratch):
    # Made-up listing records: no record has a Sunday field, and there are fields outside the schema.
    records = [
        {"business_id": "b1", "name": "Café Ünï", "city": " Cleve Land ", "stars": 4.5, "review_count": 3,
         "hours": {"Monday": "0:0-0:0"}, "attributes": {"WiFi": "free"}, "extra": [1, 2]},
        {"business_id": "b2", "categories": "", "hours": None},
    ]
    path = f"{scratch}/businesses.json"
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("\n".join(json.dumps(r, ensure_ascii=False) for r in records))
    rows = {r.business_id: r for r in raw.load_business_source(spark, scratch, fmt="json").collect()}
    assert rows["b1"].hours.Sunday is None and rows["b1"].hours.Monday == "0:0-0:0"
    assert rows["b1"].name == "Café Ünï" and rows["b1"].city == " Cleve Land "
    assert rows["b2"].hours is None and rows["b2"].categories == ""
    assert "attributes" not in raw.load_business_source(spark, scratch, fmt="json").columns


def test_tip_csv_with_quoted_newlines(spark, scratch):
    # Made-up tip export with commas, doubled quotes and newlines inside quoted text.
    text = (
        'user_id,business_id,text,date,compliment_count\n'
        'u1,b1,"Great, really ""great""\nsecond line",2020-01-01 10:00:00,0\n'
        'u2,,"plain",2020-01-02 10:00:00,1\n'
        'u3,b1,"line one\n\nline three, end",2020-01-03 10:00:00,0\n'
    )
    with open(f"{scratch}/tips.csv", "w", encoding="utf-8") as handle:
        handle.write(text)
    rows = [r.business_id for r in raw.load_tip_source(spark, scratch, fmt="csv").collect()]
    assert rows == ["b1", None, "b1"]


def test_json_round_trip_of_test_exports(spark, scratch):
    odd = data_dir("odd")
    for table, loader in (("businesses", raw.load_business_source), ("checkins", raw.load_checkin_source)):
        loader(spark, odd).write.json(f"{scratch}/{table}.json")
        assert_same_rows(spark_rows(loader(spark, scratch, fmt="json")), spark_rows(loader(spark, odd)))


def test_csv_round_trip_of_tips(spark, scratch):
    odd = data_dir("odd")
    tips = spark.read.parquet(f"{odd}/tips.parquet")
    tips.write.option("header", True).option("escape", '"').csv(f"{scratch}/tips.csv")
    assert_same_rows(spark_rows(raw.load_tip_source(spark, scratch, fmt="csv")), spark_rows(raw.load_tip_source(spark, odd)))


def test_review_filter_reaches_the_scan(spark):
    plan = plan_text(raw.load_review_source(spark, data_dir("odd")))
    assert "PushedFilters: [IsNotNull(business_id)]" in plan


def test_category_audit_replaces_previous(spark, scratch):
    odd = data_dir("odd")
    first = export_category_audit(spark, odd, target=f"{scratch}/audit").count()
    second = export_category_audit(spark, odd, target=f"{scratch}/audit").count()
    assert first == second > 0


def test_database_helpers_without_a_database(spark):
    from localpulse.plans.warehouse import build_business_dimension
    from localpulse.sources.jdbc import BUSINESS_EXPORT_COLUMN_TYPES, hash_bucket_predicates, typed_business_export

    assert hash_bucket_predicates("abs(hashtext(review_id))", 3) == [
        "mod(abs(hashtext(review_id)), 3) = 0",
        "mod(abs(hashtext(review_id)), 3) = 1",
        "mod(abs(hashtext(review_id)), 3) = 2",
    ]
    typed = typed_business_export(build_business_dimension(spark, data_dir("odd")))
    types = dict(typed.dtypes)
    assert types["latitude"] == types["avg_stars"] == "decimal(20,10)"
    assert types["nb_tips"] == "bigint" and types["is_open_sunday"] == "int"
    assert "latitude DECIMAL(20,10)" in BUSINESS_EXPORT_COLUMN_TYPES


def test_warehouse_from_production_formats(spark, scratch):
    from localpulse.plans.refresh import refresh_warehouse
    from localpulse.plans.warehouse import TABLE_NAMES, Warehouse

    odd = data_dir("odd")
    raw.load_business_source(spark, odd).write.json(f"{scratch}/src/businesses.json")
    raw.load_checkin_source(spark, odd).write.json(f"{scratch}/src/checkins.json")
    spark.read.parquet(f"{odd}/tips.parquet").write.option("header", True).option("escape", '"').csv(
        f"{scratch}/src/tips.csv"
    )
    for table in ("reviews", "reviewers"):
        spark.read.parquet(f"{odd}/{table}.parquet").write.parquet(f"{scratch}/src/{table}.parquet")
    exports = raw.RawExports.read(spark, f"{scratch}/src", {"businesses": "json", "checkins": "json", "tips": "csv"})
    written = refresh_warehouse(spark, exports, f"{scratch}/warehouse")
    planned = Warehouse.from_sources(spark, odd)
    for name in TABLE_NAMES:
        assert_same_rows(spark_rows(getattr(written, name)), spark_rows(getattr(planned, name)))


def test_tip_csv_newline_before_business_column(spark, scratch):
    # Made-up tip export whose quoted multi-line text comes before the business column.
    text = (
        'text,business_id,user_id\n'
        '"first line\nsecond, with comma\n""quoted"" end",b7,u1\n'
        '"",b8,u2\n'
        '"one\r\nmore",,u3\n'
    )
    with open(f"{scratch}/tips.csv", "w", encoding="utf-8", newline="") as handle:
        handle.write(text)
    rows = [r.business_id for r in raw.load_tip_source(spark, scratch, fmt="csv").collect()]
    assert rows == ["b7", "b8", None]


def test_tip_json_reads_declared_column_only(spark, scratch):
    odd = data_dir("odd")
    spark.read.parquet(f"{odd}/tips.parquet").write.json(f"{scratch}/tips.json")
    tips = raw.load_tip_source(spark, scratch, fmt="json")
    assert tips.columns == ["business_id"]
    assert_same_rows(spark_rows(tips), spark_rows(raw.load_tip_source(spark, odd)))
