"""Property checks with generated inputs: the fast check-in path and the classifier against plain references."""

from __future__ import annotations

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from localpulse.functions.classify import CATEGORY_RULES, DEFAULT_LABEL, category_label
from localpulse.functions.columns import MALFORMED_DAY_ID, date_key, day_of_item, item_day_key

DIGITS = st.text(alphabet="0123456789", min_size=1, max_size=3)


@st.composite
def checkin_items(draw):
    """Made-up check-in items: well-formed, nearly well-formed and deliberately malformed."""
    kind = draw(st.sampled_from(["standard", "padded", "unpadded", "bad_day", "junk", "empty", "date_only"]))
    day = draw(st.dates(min_value=datetime.date(1990, 1, 1), max_value=datetime.date(2030, 12, 31)))
    time = f"{draw(st.integers(0, 99)):02d}:{draw(st.integers(0, 99)):02d}:{draw(st.integers(0, 99)):02d}"
    lead = draw(st.sampled_from(["", " ", "  "]))
    if kind == "standard":
        return f"{lead}{day.isoformat()} {time}"
    if kind == "padded":
        return f"{lead}{day.isoformat()}  {time} "
    if kind == "unpadded":
        return f"{day.year}-{day.month}-{day.day} {draw(st.integers(0, 23))}:00:00"
    if kind == "bad_day":
        return f"{day.year}-{draw(DIGITS)}-{draw(DIGITS)} {time}"
    if kind == "date_only":
        return f"{lead}{day.isoformat()}"
    if kind == "empty":
        return ""
    return draw(st.text(alphabet="0123456789-: abcx", max_size=22))


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(items=st.lists(checkin_items(), min_size=1, max_size=40))
def test_fast_item_path_matches_exact_rule(spark, items):
    df = spark.createDataFrame([(i,) for i in items], "item string")
    exact = F.coalesce(date_key(day_of_item("item")), F.lit(MALFORMED_DAY_ID).cast("long"))
    rows = df.select(item_day_key("item").alias("fast"), exact.alias("exact")).collect()
    assert [r.fast for r in rows] == [r.exact for r in rows]


def python_label(categories):
    """The ordered keyword rules read directly: first rule with a keyword inside the lower-cased text."""
    if categories is None:
        return None
    text = categories.lower()
    if text and set(text) == {","}:
        return None
    for label, words in CATEGORY_RULES:
        if any(word in text for word in words):
            return label
    return DEFAULT_LABEL


# Made-up category names.
WORDS = st.sampled_from(
    ["Pizza", "Carpeting", "Lawyers", "Public Art", "Nightlife", "Dentists", "Tires", "Zoos", "Dog Parks",
     "Accountants", "École", "Yoga", "RESTAURANTS", "Pet Groomers", "Notaries", "", " "]
)


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(lists=st.lists(st.one_of(st.none(), st.lists(WORDS, max_size=4).map(", ".join), st.just(",,")), min_size=1,
                      max_size=30))
def test_classifier_matches_plain_rules(spark, lists):
    df = spark.createDataFrame([(c,) for c in lists], "categories string")
    rows = df.select("categories", category_label("categories").alias("label")).collect()
    assert [r.label for r in rows] == [python_label(r.categories) for r in rows]


@st.composite
def listings(draw):
    """Made-up listings drawn from tiny alphabets so that shared names, addresses and positions are common."""
    n = draw(st.integers(min_value=1, max_value=30))
    rows = []
    for i in range(n):
        name = draw(st.sampled_from(["Cafe", "cafe", "Bar", None]))
        address = draw(st.sampled_from(["1 Main", "2 Main", "", None]))
        position = draw(st.sampled_from([(1.0, 1.0), (1.0, 2.0), (2.0, 1.0), (None, 1.0), (None, None)]))
        rows.append((f"id{i:02d}", name, address, "Cleveland", "OH", "44101", position[0], position[1], 3.0, 1, 1,
                     None, None))
    return rows


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=listings())
def test_clusters_match_union_find(spark, rows):
    from localpulse.operators.dedupe import duplicate_clusters
    from localpulse.schemas import BUSINESS_SOURCE
    from test_dedupe import brute_force_clusters

    df = spark.createDataFrame(rows, BUSINESS_SOURCE)
    got = {r.business_id: (r.cluster_id, r.cluster_size) for r in duplicate_clusters(df).collect()}
    assert got == brute_force_clusters([r.asDict() for r in df.collect()])
