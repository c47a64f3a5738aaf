"""Probable duplicates among listings: names that differ by a few characters, at nearly the same place.

Space is cut into cubes a few times as wide as the distance that counts, and a listing stands in every cube within its reach.
Only listings of one cube are compared, each different name once. A crowded cube, such as a mall or the position that
stands for an unknown address, may hold a large share of all listings, so its names aren't all compared with each other: a
name of ``n`` characters may differ in at most ``n / 5`` of them, so of ``n / 5 + 1`` separate pieces of it one must stand
unchanged in the other name, at nearly the same place. Names are looked up by these pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from localpulse.operators.nearest import AXES, EARTH_RADIUS, has_position, sphere_point
from localpulse.sources.raw import load_business_source, read_declared, source_path
from localpulse.sources.staging import stage

SUBMISSION_SCHEMA = "business_id string, name string, latitude double, longitude double"
CUBE_REACHES = 4  # a cube's side, in units of the distance that counts
CROWDED = 200  # names of one cube; beyond that, names are looked up by their pieces


def great_circle(left: str, right: str) -> Column:
    """Metres between the positions of two struct columns with ``latitude`` and ``longitude``."""
    lat, other_lat = F.radians(f"{left}.latitude"), F.radians(f"{right}.latitude")
    turn = F.radians(F.col(f"{left}.longitude") - F.col(f"{right}.longitude"))
    half = F.sin((lat - other_lat) / 2) ** 2 + F.cos(lat) * F.cos(other_lat) * F.sin(turn / 2) ** 2
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _in_cubes(listings: DataFrame, metres: float) -> DataFrame:
    """``cube, own, name, listing``: each listing once for every cube within its reach; ``own`` marks the cube it lies in."""
    reach = metres / EARTH_RADIUS * (1 + 1e-6)
    side = CUBE_REACHES * reach

    def number(axis: str, shift: float) -> Column:
        return F.floor((F.col(axis) + shift) / side)

    rows = listings.withColumns(dict(zip(AXES, sphere_point())))
    rows = rows.withColumn("home", F.struct(*(number(a, 0.0).alias(a) for a in AXES)))
    for axis in AXES:
        rows = rows.withColumn(f"c{axis}", F.explode(F.sequence(number(axis, -reach), number(axis, reach))))
    cube = F.struct(*(F.col(f"c{a}").alias(a) for a in AXES))
    listing = F.struct("business_id", "latitude", "longitude").alias("listing")
    return rows.select(cube.alias("cube"), (cube == F.col("home")).alias("own"), "name", listing)


def _piece_length(n: str) -> str:
    return f"{n} div ({n} div 5 + 1)"


def _zone_width(n: str) -> str:
    """A power of two that is at least the number of edits, so a piece moves into the next zone at most."""
    return f"cast(pow(2, ceil(log2(greatest(1, {n} div 5)))) as int)"


def _by_pieces(names: DataFrame) -> DataFrame:
    """``cube, longer, shorter``: names of a cube with a piece in common that lets them be similar."""
    sized = names.withColumn("n", F.length("name"))
    cut = sized.withColumns({"size": F.expr(_piece_length("n")), "width": F.expr(_zone_width("n"))})
    cut = cut.withColumn("at", F.explode(F.expr("transform(sequence(0, n div 5), i -> int(i * size))")))
    pieces = cut.select(
        "cube", F.col("name").alias("longer"), "size", "width", F.expr("at div width").alias("zone"),
        F.expr("substring(name, at + 1, size)").alias("piece"),
    )
    # The longer name has at most a quarter more characters.
    kinds = f"transform(sequence(n, n * 5 div 4), m -> struct(int({_piece_length('m')}) as size, {_zone_width('m')} as width))"
    looked = sized.select("cube", "name", "n", F.explode(F.array_distinct(F.expr(kinds))).alias("kind")).where("kind.size <= n")
    looked = looked.select("cube", "name", "kind.*", F.explode(F.expr("sequence(0, n - kind.size)")).alias("at"))
    looked = looked.select(
        "cube", F.col("name").alias("shorter"), "size", "width", F.expr("substring(name, at + 1, size)").alias("piece"),
        F.explode(F.expr("sequence(at div width - 1, at div width + 1)")).alias("zone"),
    ).distinct()
    met = pieces.join(looked, ["cube", "size", "width", "zone", "piece"])
    return met.where(F.length("longer") >= F.length("shorter")).select("cube", "longer", "shorter").distinct()


def _similar_names(placed: DataFrame, crowded: int) -> DataFrame:
    """``cube, name, other_name, name_distance`` in both directions, for names of one cube that are similar or equal."""
    names = stage(placed.select("cube", "name").distinct(), "names")
    counts = names.groupBy("cube").agg(F.count(F.lit(1)).alias("names")).where("names > 1")
    few = names.join(counts.where(F.col("names") <= crowded), "cube")
    direct = few.select("cube", F.col("name").alias("longer")).join(few.select("cube", F.col("name").alias("shorter")), "cube")
    many = names.join(counts.where(F.col("names") > crowded).select("cube"), "cube")
    met = direct.unionByName(_by_pieces(many))
    size, other = F.length("longer"), F.length("shorter")
    met = met.where((size > other) | ((size == other) & (F.col("longer") > F.col("shorter"))))
    met = met.where(size - other <= F.expr("length(longer) div 5"))
    met = met.withColumn("name_distance", F.levenshtein("longer", "shorter")).where("name_distance <= length(longer) div 5")
    met = stage(met, "similar")
    return (
        met.select("cube", F.col("longer").alias("name"), F.col("shorter").alias("other_name"), "name_distance")
        .unionByName(met.select("cube", F.col("shorter").alias("name"), F.col("longer").alias("other_name"), "name_distance"))
        .unionByName(names.select("cube", "name", F.col("name").alias("other_name"), F.lit(0).alias("name_distance")))
    )


def similar_pairs(listings: DataFrame, metres: float = 100.0, crowded: int = CROWDED) -> DataFrame:
    """``business_id, similar_id, name_distance, metres`` for every two listings with similar names within ``metres``.

    ``listings`` has ``business_id, name, latitude, longitude``. Names are compared in lower case without spaces. They are
    similar if at most a fifth of the longer one's characters must be inserted, deleted or replaced. Listings without a name or
    a valid position take no part. Of rows that repeat an id, the ones most alike count; they don't pair with each other.
    """
    name = F.translate(F.lower("name"), " ", "")
    usable = listings.where(has_position()).select("business_id", name.alias("name"), "latitude", "longitude")
    placed = stage(_in_cubes(usable.where(F.col("name") != ""), metres), "placed")
    first = placed.where("own").select("cube", "name", F.col("listing").alias("a"))
    second = placed.select("cube", F.col("name").alias("other_name"), F.col("listing").alias("b"))
    met = first.join(_similar_names(placed, crowded), ["cube", "name"]).join(second, ["cube", "other_name"])
    met = met.where("a.business_id < b.business_id").withColumn("metres", great_circle("a", "b")).where(F.col("metres") <= metres)
    best = F.min(F.struct("name_distance", "metres")).alias("best")
    pairs = met.groupBy(F.col("a.business_id").alias("business_id"), F.col("b.business_id").alias("similar_id")).agg(best)
    return pairs.select("business_id", "similar_id", "best.*")


def similar_listings(spark: SparkSession, source_dir: str, metres: float = 100.0) -> DataFrame:
    """Probable duplicates with differently spelt names, among published listings and those handed in for publication."""
    columns = ["business_id", "name", "latitude", "longitude"]
    published = load_business_source(spark, source_dir).select(*columns)
    submitted = read_declared(spark, source_path(source_dir, "listing_submissions"), SUBMISSION_SCHEMA)
    new = submitted.join(published.select("business_id"), "business_id", "left_anti").select(*columns)
    return similar_pairs(published.unionByName(new), metres)
