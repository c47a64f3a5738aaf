"""Connected components of a link table, by alternating star contraction.

Every round makes two grouped passes over the links. The large-star pass points the larger neighbours of a node at
the smallest node it knows; the small-star pass does the same for the smaller neighbours. Both keep components
apart and never add links, and long chains fold up in a number of rounds that grows with the logarithm of their
length, so no round limit is needed. Each pass takes grouped minima and joins them back, which adaptive execution
can split when one node holds a large share of all links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from localpulse.sources.staging import Staged


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    both = both.select(F.col("high").alias("node"), F.col("low").alias("near"))
    nearest = both.groupBy("node").agg(F.min("near").alias("nearest"))
    joined = both.join(nearest, "node").where(F.col("near") > F.col("node"))
    return joined.select(F.col("near").alias("high"), F.least("node", "nearest").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    nearest = links.groupBy("high").agg(F.min("low").alias("nearest"))
    others = links.join(nearest, "high").where(F.col("low") > F.col("nearest"))
    return (
        nearest.select("high", F.col("nearest").alias("low"))
        .unionByName(others.select(F.col("low").alias("high"), F.col("nearest").alias("low")))
        .distinct()
    )


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(high, low))")).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node that a link joins to another one.

    ``component`` is the smallest node of the component. Links with a NULL end and links of a node to itself join
    nothing; repeated links count once. Nodes without links are left out.
    """
    ends = links.where(F.col(left) != F.col(right))
    current = Staged(
        ends.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low")).distinct(), "links"
    )
    state = _state(current.df)
    while state[0]:
        following = Staged(_small_star(_large_star(current.df)), "links")
        current.drop()
        current, before, state = following, state, _state(following.df)
        if state == before:
            break
    members = current.df.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return members.unionByName(current.df.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
