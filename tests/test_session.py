"""Session settings and the shared work folder."""

from __future__ import annotations

from helpers import data_dir
from localpulse.plans.refresh import query_views_sql
from localpulse.session import SCALE_SETTINGS, build_session, work_path, work_root


def test_build_session_applies_runtime_settings(spark):
    session = build_session(shuffle_partitions=8)
    assert session.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    assert session.conf.get("spark.sql.shuffle.partitions") == "8"
    assert "spark.sql.adaptive.autoBroadcastJoinThreshold" in SCALE_SETTINGS


def test_work_path_is_stable_per_job_and_input(spark):
    root = work_root(spark).rsplit("/", 1)[0]  # without the part that is new in each session
    a = work_path(spark, "job", "/data/a")
    assert a.startswith(root) and a == work_path(spark, "job", "/data/a")
    assert a != work_path(spark, "job", "/data/b") and a != work_path(spark, "other", "/data/a")


def test_views_take_a_prefix(spark):
    rows = query_views_sql(spark, data_dir("odd"), "SELECT count(*) AS n FROM wh_consumer", prefix="wh_").first()
    assert rows.n > 0
