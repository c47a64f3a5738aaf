"""Full refresh: written tables equal the planned ones, reruns replace them, keys validate."""

from __future__ import annotations

from helpers import assert_same_rows, data_dir, plan_text, spark_rows
from localpulse.plans import dashboards
from localpulse.plans.refresh import build_warehouse, query_views_sql, validate_warehouse_keys
from localpulse.plans.warehouse import TABLE_NAMES, Warehouse


def test_refresh_twice_gives_the_same_tables(spark, scratch):
    odd = data_dir("odd")
    first = {r.table_name: r.n_rows for r in build_warehouse(spark, odd, scratch).collect()}
    stored = {name: spark_rows(spark.read.parquet(f"{scratch}/{name}")) for name in TABLE_NAMES}
    second = {r.table_name: r.n_rows for r in build_warehouse(spark, odd, scratch).collect()}
    assert first == second
    planned = Warehouse.from_sources(spark, odd)
    for name in TABLE_NAMES:
        again = spark_rows(spark.read.parquet(f"{scratch}/{name}"))
        assert again == stored[name]
        assert_same_rows(again, spark_rows(getattr(planned, name)))


def test_dashboards_over_written_warehouse(spark, scratch):
    odd = data_dir("odd")
    build_warehouse(spark, odd, scratch).collect()
    stored = Warehouse.load(spark, scratch)
    for name in ("city_stars_by_year_category", "postal_visits_cube_year_category", "category_busiest_postal"):
        fn = getattr(dashboards, name)
        assert_same_rows(spark_rows(fn(spark, stored)), spark_rows(fn(spark, odd)))
    # The stored city is already normalized, so scope filters reach the Parquet scan and skip row groups.
    plan = plan_text(dashboards.postal_reviews_by_year(spark, stored))
    assert "EqualTo(city,cleveland)" in plan and "EqualTo(postal_code,44101)" in plan


def test_key_checks(spark, scratch):
    rows = {r.check_name: r.n_violations for r in validate_warehouse_keys(spark, data_dir("odd"), scratch).collect()}
    assert rows["business_repeated_id"] == 0 and rows["visit_repeated_key"] == 0 and rows["fact_unknown_date"] == 0
    assert rows["review_unknown_business"] > 0 and rows["review_repeated_id"] > 0


def test_sql_over_views_binds_parameters(spark):
    odd = data_dir("odd")
    rows = query_views_sql(
        spark, odd, "SELECT count(*) AS n FROM business WHERE city = :city", {"city": "cleveland"}
    ).first()
    assert rows.n == dashboards.city_business_count(spark, odd).first().n_businesses
