"""Positions on a sphere, and the exact nearest row that has a value, by a search from large cells to small ones.

Latitude and longitude become points of the unit sphere in space, where the straight distance grows with the great-circle
distance and neither the date line nor the poles are special. Space is cut into cubes, and each search keeps the cubes that
can still hold the nearest point: those whose near side is no farther than the far side of the best cube. These are
replaced by the smaller cubes within them that hold any points, until few points are left to compare. The work for one
search depends neither on how far away the nearest point is nor on how densely points lie.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from localpulse.sources.staging import stage

AXES = ("x", "y", "z")
EARTH_RADIUS = 6_371_000.0  # metres
_BITS = 31  # of a cell's number on each axis, at the finest level
_STEP = 3  # bits, so a cube has at most 8 x 8 x 8 parts
_DIRECT = 200  # points compared one by one
_UNIT = 1e13  # distances are equal if they agree to 1 / _UNIT of the radius


def has_position(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Whether both are numbers within -90 to 90 and -180 to 180 degrees. NaN isn't."""
    within = F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180)
    return F.coalesce(within & ~F.isnan(latitude) & ~F.isnan(longitude), F.lit(False))


def sphere_point(latitude: str = "latitude", longitude: str = "longitude") -> list[Column]:
    """``x, y, z`` on the unit sphere; positions that name the same place in different ways give the same point."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    parts = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [(F.round(part, 15) + 0.0).alias(axis) for part, axis in zip(parts, AXES)]


def _total(parts) -> Column:
    return reduce(lambda a, b: a + b, parts)


def chord(left: str = "", right: str = "other_") -> Column:
    """The straight distance of two points whose columns have these prefixes."""
    return F.sqrt(_total((F.col(f"{left}{a}") - F.col(f"{right}{a}")) ** 2 for a in AXES))


def _cell(axis: str, bits: int) -> Column:
    finest = F.least(F.floor((F.col(axis) + 1) * 2 ** (_BITS - 1)), F.lit(2**_BITS - 1))
    return F.shiftright(finest, _BITS - bits)


def _sides(axis: str, bits: int) -> tuple[Column, Column]:
    """How far the point lies outside the cell on the axis at least, and from its farther side."""
    low = F.col(f"c{axis}") * 2.0 ** (1 - bits) - 1
    high = low + 2.0 ** (1 - bits)
    point = F.col(axis)
    return F.greatest(low - point, point - high, F.lit(0.0)), F.greatest(F.abs(point - low), F.abs(point - high))


def nearest_with_value(seekers: DataFrame, givers: DataFrame) -> DataFrame:
    """``kind, x, y, z, from_id, value``: for each different point of ``seekers``, the nearest of the ``givers`` of its kind.

    ``seekers`` has ``kind, x, y, z`` and ``givers`` also ``from_id, value``. Of equally near ones, the smallest id counts.
    Kinds without givers have no rows. Points that many rows share are searched for, and compared with, once.
    """
    key = ["kind", *AXES]
    givers = stage(givers.groupBy(*key).agg(F.min(F.struct("from_id", "value")).alias("giver")), "givers")
    parents = [f"c{a}" for a in AXES]
    open_ = seekers.select(*key).distinct().withColumns({p: F.lit(0).cast("long") for p in parents})
    each, found = Window.partitionBy(*key), []
    for bits in [*range(_STEP, _BITS, _STEP), _BITS]:
        before = max(b for b in range(0, bits, _STEP))
        cells = givers.groupBy("kind", *(_cell(a, bits).alias(f"n{a}") for a in AXES)).agg(F.count(F.lit(1)).alias("points"))
        cells = cells.withColumns({f"c{a}": F.shiftright(f"n{a}", bits - before) for a in AXES})
        met = open_.join(cells, ["kind", *parents]).select(*key, "points", *(F.col(f"n{a}").alias(f"c{a}") for a in AXES))
        sides = [_sides(a, bits) for a in AXES]
        met = met.withColumns({"near": F.sqrt(_total(s[0] ** 2 for s in sides)), "far": F.sqrt(_total(s[1] ** 2 for s in sides))})
        met = met.withColumn("least", F.min("far").over(each)).where(F.col("near") <= F.col("least") + 2 / _UNIT)
        met = stage(met.withColumn("left", F.sum("points").over(each)).select(*key, *parents, "left"), "cells")
        last = bits == _BITS
        ready = met if last else met.where(F.col("left") <= _DIRECT)
        points = givers.select(
            "kind", "giver", *(F.col(a).alias(f"other_{a}") for a in AXES), *(_cell(a, bits).alias(f"c{a}") for a in AXES)
        )
        distance = F.round(chord() * _UNIT).cast("long").alias("distance")
        compared = ready.join(points, ["kind", *parents]).groupBy(*key).agg(F.min(F.struct(distance, "giver")).alias("best"))
        found.append(stage(compared.select(*key, "best.giver.*"), "nearest"))
        open_ = met.where(F.col("left") > _DIRECT).drop("left")
        if last or open_.isEmpty():
            return reduce(DataFrame.unionByName, found)
    raise AssertionError("the finest level ends every search")
