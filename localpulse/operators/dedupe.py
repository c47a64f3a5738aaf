"""Duplicate listings: merging, re-pointing facts at the surviving listing, and duplicate clusters.

Two listings are duplicates under a match key when they agree exactly on it: (name, address) or
(name, latitude, longitude). Rows with a NULL in the key never match. The survivor of a group is its smallest
``business_id`` (binary string order), so the outcome does not depend on row order or partitioning.

Scale notes. Group sizes are unbounded (one name and address could cover a large share of all rows), so nothing
here gathers a group's rows into one task: merges aggregate in two levels (first per group and distinct category
text, then per group), survivors come from a grouped minimum joined back on the key (adaptive execution splits
a skewed key's join partitions), and clusters are found by star contraction over grouped minima.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from localpulse.functions.columns import visit_id
from localpulse.operators.components import connected_components

ADDRESS_KEY = ("name", "address")
LOCATION_KEY = ("name", "latitude", "longitude")
MATCH_KEYS = {"address": ADDRESS_KEY, "location": LOCATION_KEY}

# Columns of a merged listing, in output order.
MERGED_COLUMNS = (
    "business_id",
    "name",
    "address",
    "city",
    "state",
    "postal_code",
    "latitude",
    "longitude",
    "stars",
    "review_count",
    "is_open",
    "categories",
    "hours",
)
# Columns taken from the group's row with the smallest business_id.
_FIRST_ROW_COLUMNS = ("business_id", "name", "address", "city", "state", "postal_code", "latitude", "longitude",
                      "is_open", "hours")


def match_key(match: str) -> tuple[str, ...]:
    """Key columns of a match kind, ``address`` or ``location``."""
    try:
        return MATCH_KEYS[match]
    except KeyError:
        raise ValueError(f"unknown match kind {match!r}; use one of {sorted(MATCH_KEYS)}") from None


def _all_present(columns: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def merge_groups(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """One merged listing per group of ``rows`` (every row must have a non-NULL group key).

    business_id and the descriptive columns come from the row with the smallest business_id; stars is the mean
    of non-NULL stars; review_count the mean review count as a double; categories the group's non-NULL category
    texts sorted (binary) and joined with ``,``.

    Level one aggregates per (group, category text), so a group's repeated texts travel as one row with a count;
    level two combines those partial results per group.
    """
    group = list(group)
    first = F.struct(*[F.col(c) for c in _FIRST_ROW_COLUMNS])
    level_one = rows.groupBy(*group, "categories").agg(
        F.min_by(first, F.col("business_id")).alias("first"),
        F.sum("stars").alias("stars_sum"),
        F.count("stars").alias("stars_n"),
        F.sum("review_count").alias("reviews_sum"),
        F.count("review_count").alias("reviews_n"),
        F.count(F.lit(1)).alias("n"),
    )
    texts = F.array_sort(
        F.collect_list(F.when(F.col("categories").isNotNull(), F.struct(F.col("categories"), F.col("n"))))
    )
    repeated = F.transform(texts, lambda t: F.array_repeat(t["categories"], t["n"].cast("int")))
    level_two = level_one.groupBy(*group).agg(
        F.min_by(F.col("first"), F.col("first.business_id")).alias("first"),
        (F.sum("stars_sum") / F.sum("stars_n")).alias("stars"),
        (F.sum("reviews_sum").cast("double") / F.sum("reviews_n")).alias("review_count"),
        F.concat_ws(",", F.flatten(repeated)).alias("categories"),
        F.max(F.col("categories").isNotNull()).alias("has_categories"),
    )
    return level_two.select(
        *[F.col("first").getField(c).alias(c) for c in _FIRST_ROW_COLUMNS],
        "stars",
        "review_count",
        F.when(F.col("has_categories"), F.col("categories")).alias("categories"),
    ).select(*MERGED_COLUMNS)


def merge_duplicates(businesses: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merges listings equal on every ``key`` column; rows with a NULL key column pass through alone."""
    present = _all_present(key)
    merged = merge_groups(businesses.where(present), key)
    lone = businesses.where(~present).select(
        *[F.col(c) if c != "review_count" else F.col(c).cast("double").alias(c) for c in MERGED_COLUMNS]
    )
    return merged.unionByName(lone)


def survivor_map(businesses: DataFrame, key: Sequence[str]) -> DataFrame:
    """``business_id, survivor_id`` for listings that are not their group's survivor.

    Survivors themselves and listings with a NULL key column are left out: facts of those keep their id.
    """
    keyed = businesses.where(_all_present(key)).select("business_id", *key)
    survivors = keyed.groupBy(*key).agg(F.min("business_id").alias("survivor_id"))
    mapped = keyed.join(survivors, list(key), "inner")
    return mapped.where(F.col("business_id") != F.col("survivor_id")).select("business_id", "survivor_id")


def remap_business_ids(fact: DataFrame, moved: DataFrame) -> DataFrame:
    """Replaces each fact's business_id by its survivor; ids without a survivor entry stay.

    ``moved`` holds only listings that change id (a small share of all listings), which keeps the join side
    small; adaptive execution broadcasts it when its measured size allows.
    """
    columns = fact.columns
    joined = fact.join(moved, "business_id", "left")
    return joined.withColumn("business_id", F.coalesce(F.col("survivor_id"), F.col("business_id"))).select(*columns)


def regroup_visits(visit: DataFrame) -> DataFrame:
    """Re-adds daily counts after a remap so that each (business_id, date_id) appears once."""
    summed = visit.groupBy("business_id", "date_id").agg(F.sum("nb_visits").alias("nb_visits"))
    return summed.select("business_id", "date_id", visit_id("business_id", "date_id").alias("visit_id"), "nb_visits")


# ---------------------------------------------------------------------------------------------------------------
# Duplicate clusters (connected components)


def _link_keys(businesses: DataFrame, keys: Sequence[Sequence[str]]) -> DataFrame:
    """``business_id, key`` for every present match key, from one pass over the listings.

    Every key is a struct over the union of all key columns plus the key's kind, unused columns NULL, so keys of
    different kinds never collide and equality stays typed (exact text, exact doubles). A listing's keys are
    built as one array and exploded; building the array also gives the struct one common, nullable type.
    """
    all_columns = list(dict.fromkeys(c for key in keys for c in key))
    types = dict(businesses.dtypes)
    candidates = []
    for kind, key in enumerate(keys):
        fields = [F.lit(kind).alias("kind")] + [
            (F.col(c) if c in key else F.lit(None).cast(types[c])).alias(c) for c in all_columns
        ]
        candidates.append(F.when(_all_present(key), F.struct(*fields)))
    exploded = businesses.select("business_id", F.explode(F.array(*candidates)).alias("key"))
    return exploded.where(F.col("key").isNotNull())


def duplicate_clusters(
    businesses: DataFrame,
    keys: Sequence[Sequence[str]] = (ADDRESS_KEY, LOCATION_KEY),
) -> DataFrame:
    """``business_id, cluster_id, cluster_size`` for every listing.

    Listings are linked when they share any match key; clusters are the connected components of those links,
    so links chain transitively. ``cluster_id`` is the smallest business_id of the cluster.

    Each key links its listings to its smallest one, which connects the same listings as all pairs would. Star
    contraction (:mod:`localpulse.operators.components`) settles chains of any length.
    """
    links = _link_keys(businesses, keys)
    key_label = links.groupBy("key").agg(F.min("business_id").alias("key_label"), F.count(F.lit(1)).alias("n"))
    shared = key_label.where(F.col("n") >= 2).select("key", "key_label")
    labels = connected_components(links.join(shared, "key"), "business_id", "key_label").select(
        F.col("node").alias("business_id"), F.col("component").alias("label")
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    linked = labels.join(sizes, "label").select("business_id", F.col("label").alias("cluster_id"), "cluster_size")
    return (
        businesses.select("business_id")
        .join(linked, "business_id", "left")
        .select(
            "business_id",
            F.coalesce("cluster_id", "business_id").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1).cast("long")).alias("cluster_size"),
        )
    )
