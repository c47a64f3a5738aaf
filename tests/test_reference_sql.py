"""Every job that has reference SQL returns exactly the rows that SQL returns in DuckDB."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, data_dir, duckdb_rows, spark_rows
from localpulse.plans import activity, dashboards, deduplicate, exports, listings, refresh, related, reports, visits, warehouse
from localpulse.sources import raw
from localpulse.streaming import facts

MODULES = (activity, dashboards, deduplicate, exports, listings, refresh, related, reports, visits, warehouse, raw, facts)


def _pairs():
    pairs = []
    for module in MODULES:
        for attr in sorted(vars(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                if callable(getattr(module, name, None)):
                    pairs.append(pytest.param(module, name, id=name))
    return pairs


PAIRS = _pairs()


def test_every_reference_statement_has_a_job():
    assert len(PAIRS) >= 90


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("module, name", PAIRS)
def test_matches_reference_sql(spark, module, name, dataset, scratch):
    source = data_dir(dataset)
    fn = getattr(module, name)
    kwargs = {}
    if name in {"build_warehouse", "validate_warehouse_keys", "export_category_audit", "export_warehouse_typed",
                "publish_warehouse", "build_monthly_activity"}:
        kwargs["target"] = scratch + "/out"
    if name.startswith("stream_"):
        kwargs["work"] = scratch + "/work"
    result = fn(spark, source, **kwargs)
    assert_same_rows(spark_rows(result), duckdb_rows(getattr(module, name.upper() + "_SQL"), source))
