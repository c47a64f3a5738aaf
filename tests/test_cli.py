"""The command line runs the same jobs as the library functions."""

from __future__ import annotations

from helpers import assert_same_rows, data_dir, spark_rows
from localpulse.cli import main
from localpulse.plans import dashboards
from localpulse.plans.warehouse import Warehouse


def test_refresh_then_query_the_written_warehouse(spark, scratch):
    odd = data_dir("odd")
    assert main(["refresh", "--source", odd, "--target", f"{scratch}/wh"], spark=spark) == 0
    main(["query", "city_visits_by_year", "--warehouse", f"{scratch}/wh", "--out", f"{scratch}/q1"], spark=spark)
    expected = dashboards.city_visits_by_year(spark, Warehouse.load(spark, f"{scratch}/wh"))
    assert_same_rows(spark_rows(spark.read.parquet(f"{scratch}/q1")), spark_rows(expected))


def test_query_parameters(spark, scratch):
    odd = data_dir("odd")
    main(["query", "compare_visits_by_month", "--source", odd, "--param", "pair=44101,44102", "--param", "year=2015",
          "--out", f"{scratch}/q2"], spark=spark)
    expected = dashboards.compare_visits_by_month(spark, odd, pair=("44101", "44102"), year=2015)
    assert_same_rows(spark_rows(spark.read.parquet(f"{scratch}/q2")), spark_rows(expected))
