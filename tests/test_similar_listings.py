"""Similar listings against a comparison of all pairs, on rows made up for the tests and on the data sets."""

from __future__ import annotations

import math
import random

import pandas as pd
import pytest

from helpers import data_dir
from localpulse.plans import similar

LISTING = "business_id string, name string, latitude double, longitude double"


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _metres(a, b) -> float:
    lat, other = math.radians(a[2]), math.radians(b[2])
    half = math.sin((lat - other) / 2) ** 2 + math.cos(lat) * math.cos(other) * math.sin(math.radians(a[3] - b[3]) / 2) ** 2
    return 2 * 6371000 * math.asin(math.sqrt(min(1, half)))


def _all_pairs(rows) -> dict:
    """(smaller id, larger id) -> (edits, metres)."""
    usable = []
    for key, name, lat, lon in rows:
        cleaned = (name or "").lower().replace(" ", "")
        if cleaned and lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180:
            usable.append((key, cleaned, lat, lon))
    usable.sort()
    found = {}
    for i, a in enumerate(usable):
        for b in usable[i + 1 :]:
            far = max(len(a[1]), len(b[1])) // 5
            if a[0] == b[0] or abs(len(a[1]) - len(b[1])) > far or abs(a[2] - b[2]) > 0.001 or _metres(a, b) > 100:
                continue
            edits = _edits(a[1], b[1])
            if edits <= far:
                found[a[0], b[0]] = min(found.get((a[0], b[0]), (math.inf,)), (edits, round(_metres(a, b), 4)))
    return found


def _pairs(df) -> dict:
    rows = df.collect()
    found = {(r.business_id, r.similar_id): (r.name_distance, round(r.metres, 4)) for r in rows}
    assert len(found) == len(rows)
    return found


def _misspelt(rng: random.Random, name: str, edits: int) -> str:
    for _ in range(edits):
        at, letter = rng.randrange(len(name)), rng.choice("abcé𝄞 ")
        name = rng.choice([name[:at] + letter + name[at:], name[:at] + name[at + 1 :], name[:at] + letter + name[at + 1 :]]) or "a"
    return name


@pytest.mark.parametrize("crowded", [0, 1000])
def test_a_crowded_place_gives_the_pairs_of_a_full_comparison(spark, crowded):
    """Names of 1 to 60 characters with up to the edits allowed and one more, at one place and around it."""
    rng, rows = random.Random(3), []
    for i in range(70):
        name = "".join(rng.choice("abcdefgh é𝄞") for _ in range(rng.choice([1, 2, 4, 5, 6, 9, 10, 14, 19, 20, 25, 37, 60])))
        for j in range(4):
            spelt = _misspelt(rng, name, rng.randint(0, len(name) // 5 + 1))
            rows.append((f"{i}-{j}", spelt.upper() if j == 3 else spelt, 41.0 + rng.choice([0, 0, 0.0004]), -81.0 + rng.choice([0, 0.0008])))
    expected = _all_pairs(rows)
    assert len(expected) > 100
    assert _pairs(similar.similar_pairs(spark.createDataFrame(rows, LISTING), crowded=crowded)) == expected


def test_edges_of_the_map_and_unusable_rows(spark):
    rows = [("east", "Cafe Rio", 10.0, 179.9999), ("west", "cafe río", 10.0, -179.9999), ("pole", "Ice", 90.0, 10.0),
            ("pole too", "I C E", 90.0, -170.0), ("far", "Ice", 89.9, 0.0), ("none", None, 10.0, 180.0), ("blank", "  ", 10.0, 180.0),
            ("nan", "Ice", math.nan, 0.0), ("out", "Ice", 90.5, 0.0), ("null", "Ice", 90.0, None), ("pole", "Ice", 90.0, 10.0)]
    found = _pairs(similar.similar_pairs(spark.createDataFrame(rows, LISTING)))
    assert {pair: edits for pair, (edits, _) in found.items()} == {("east", "west"): 1, ("pole", "pole too"): 0}
    assert similar.similar_pairs(spark.createDataFrame([], LISTING)).count() == 0


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_published_and_submitted_listings(spark, dataset):
    columns = ["business_id", "name", "latitude", "longitude"]
    published, submitted = (
        pd.read_parquet(f"{data_dir(dataset)}/{table}.parquet", columns=columns) for table in ("businesses", "listing_submissions")
    )
    submitted = submitted[~submitted["business_id"].isin(published["business_id"])]
    expected = _all_pairs(pd.concat([published, submitted]).astype(object).where(lambda t: t.notna(), None).values.tolist())
    assert expected and _pairs(similar.similar_listings(spark, data_dir(dataset))) == expected
