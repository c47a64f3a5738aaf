"""Location filling, related and similar businesses, and the incremental visit fact, on small rows made up for the tests."""

from __future__ import annotations

import collections
import math
import random

import pytest

from helpers import assert_same_rows, data_dir, duckdb_rows, spark_rows
from localpulse.plans import incremental, listings, related

LISTING = "business_id string, city string, postal_code string, latitude double, longitude double"


def _point(latitude, longitude):
    lat, lon = math.radians(latitude), math.radians(longitude)
    return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)


def test_missing_values_come_from_the_nearest_business(spark):
    """Across the date line, at the poles, from far away, and out of a dense cell."""
    rng = random.Random(1)
    rows = [("east", "a", None, 10.0, 179.9), ("west", None, "1", 10.0, -179.9), ("line", None, None, 10.0, 180.0),
            ("same line", "b", None, 10.0, -180.0), ("pole", None, None, 90.0, 17.0), ("pole too", "c", "2", 90.0, -100.0),
            ("south", None, None, -90.0, 0.0), ("nan", None, None, math.nan, 0.0), ("out", "d", "3", 91.0, 0.0), ("none", None, "9", None, 1.0)]
    for i in range(600):  # one dense cell, a metre across
        rows.append((f"dense{i}", f"c{i}" if i % 3 else None, f"p{i}" if i % 5 else None, 41 + rng.random() / 1e5, -81 + rng.random() / 1e5))
    for i in range(60):
        rows.append((f"wide{i}", rng.choice([None, "x"]), None, rng.uniform(-90, 90), rng.uniform(-180, 180)))
        rows.append((f"copy{i}", None, rng.choice([None, "y"]), *rows[-1][3:]))
    got = {r.business_id: r for r in listings.fill_from_nearest(spark.createDataFrame(rows, LISTING)).collect()}
    placed = [r for r in rows if r[3] is not None and -90 <= r[3] <= 90]
    assert len(got) == len(rows)
    for row in rows:
        for at, field in ((1, "city"), (2, "postal_code")):
            source = None
            if row[at] is None and row in placed:
                here = _point(*row[3:])
                near = [(round(math.dist(here, _point(*o[3:])), 13), o[0], o[at]) for o in placed if o[at] is not None]
                _, source, value = min(near)
            assert got[row[0]][f"{field}_from"] == source
            assert got[row[0]][field] == (value if source else row[at])


def test_nobody_to_ask(spark):
    rows = spark.createDataFrame([("a", None, "1", 1.0, 1.0), ("b", None, None, None, None)], LISTING)
    assert sorted(map(tuple, listings.fill_from_nearest(rows).collect())) == [("a", None, "1", None, None), ("b", None, None, None, None)]
    assert listings.fill_from_nearest(rows.limit(0)).count() == 0


@pytest.mark.parametrize("busy", [1, 4, 1000])
def test_most_alike_with_users_who_reviewed_everything(spark, busy):
    rng = random.Random(2)
    members = {(f"c{b % 2}", f"b{b:02}", f"u{rng.randrange(40)}") for b in range(60) for _ in range(rng.randrange(6))}
    members |= {(f"c{b % 2}", f"b{b:02}", "everywhere") for b in range(60)} | {("c0", f"b{b:02}", "often") for b in range(0, 60, 4)}
    got = related.most_alike(spark.createDataFrame(sorted(members), "city string, business_id string, user_id string"), 5, busy)
    users, cities = collections.defaultdict(set), {}
    for city, business, user in members:
        users[business].add(user)
        cities[business] = city
    expected = []
    for a in users:
        scored = [(-len(users[a] & users[b]) / len(users[a] | users[b]), -len(users[a] & users[b]), b) for b in users
                  if a != b and cities[a] == cities[b] and users[a] & users[b]]
        expected += [(a, b, i + 1, -n, round(-s, 9)) for i, (s, n, b) in enumerate(sorted(scored)[:5])]
    assert sorted((*r[:4], round(r[4], 9)) for r in got.collect()) == sorted(expected)


def _visits(stored):
    return sorted((r.business_id, r.date_id, r.nb_visits) for r in stored.fact().collect())


def test_exports_rewrite_only_the_days_they_change(spark, scratch):
    day = "2020-01-0{} 10:00:00".format
    first = spark.createDataFrame(
        [("l1", None, "a", f"{day(1)}, {day(1)}, {day(2)}"), ("l2", None, "a", day(2)), ("l3", None, "b", "junk"), ("l4", None, None, day(5))],
        incremental.DELIVERY_SCHEMA,
    )
    stored = incremental.StoredVisits(spark, scratch)
    assert not stored.applied("1") and stored.apply("1", first) == 3 and stored.applied("1")
    before = [("a", 20200101, 2), ("a", 20200102, 2), ("b", -1, 1)]
    assert _visits(stored) == before and stored.apply("1", first) == 0 and _visits(stored) == before

    later = first.selectExpr("line_id", "timestamp_ntz'2021-01-01 00:00:00' as exported_at", "business_id", "date")
    assert stored.apply("2", later) == 0  # delivered again, unchanged
    moved = spark.sql(
        f"""select * from values ('l2', timestamp_ntz'2021-02-01 00:00:00', 'b', '{day(2)}'),
        ('l3', timestamp_ntz'2021-02-01 00:00:00', 'b', null), ('l5', timestamp_ntz'2021-02-01 00:00:00', 'a', '{day(3)}')
        as t(line_id, exported_at, business_id, date)"""
    )
    assert stored.apply("3", moved) == 3
    after = [("a", 20200101, 2), ("a", 20200102, 1), ("a", 20200103, 1), ("b", 20200102, 1)]
    assert _visits(stored) == after and stored.apply("2", later) == 0 and _visits(stored) == after


def test_an_interrupted_export_is_applied_again(spark, scratch, monkeypatch):
    day = "2020-01-0{} 10:00:00".format
    stored = incremental.StoredVisits(spark, scratch, "month")
    stored.apply("1", spark.createDataFrame([("l1", None, "a", day(1)), ("l2", None, "a", day(1))], incremental.DELIVERY_SCHEMA))
    again = spark.sql(f"select 'l1' line_id, timestamp_ntz'2021-01-01 00:00:00' exported_at, 'b' business_id, '{day(2)}' date")
    rewrite = incremental.StoredVisits._rewrite

    def stop(*parts):
        rewrite(*parts)
        raise KeyboardInterrupt  # after the fact was written, before the progress is saved

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(incremental.StoredVisits, "_rewrite", stop)
        stored.apply("2", again)
    assert not stored.applied("2")
    stored.apply("2", again)
    assert _visits(stored) == [("a", 20200101, 1), ("b", 20200102, 1)]


def test_lines_that_swap_their_visits_rewrite_nothing(spark, scratch):
    day = "2020-01-0{} 10:00:00".format
    stored = incremental.StoredVisits(spark, scratch)
    rows = [("l1", None, "a", day(1)), ("l2", None, "b", day(1)), ("l3", None, "b", day(2))]
    assert stored.apply("1", spark.createDataFrame(rows, incremental.DELIVERY_SCHEMA)) == 2
    swapped = spark.sql(
        f"""select line_id, timestamp_ntz'2021-01-01 00:00:00' exported_at, business_id, date
        from values ('l1', 'b', '{day(1)}'), ('l2', 'a', '{day(1)}') as t(line_id, business_id, date)"""
    )
    assert stored.apply("2", swapped) == 0 and _visits(stored) == [("a", 20200101, 1), ("b", 20200101, 1), ("b", 20200102, 1)]


def test_all_exports_give_the_fact_of_the_lines_that_count(spark, scratch):
    got = incremental.refresh_changed_days(spark, data_dir("odd"), work=scratch)
    assert_same_rows(spark_rows(got), duckdb_rows(incremental.REFRESH_CHANGED_DAYS_SQL, data_dir("odd")))
