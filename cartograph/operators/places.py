"""Join points by distance, whatever borders of areas or cells lie between them.

Points are placed on a globe in space and cut into cubes. A point looks into
every cube that its radius touches, so no border hides a neighbour, not even a
pole or the 180th meridian. Equal points are joined once for all their rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS = 6_371_008.8
# Side of a cube in radii: a point touches about three cubes.
CUBE_RADII = 4


def distance(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in metres."""
    a, b = F.radians(lat1), F.radians(lat2)
    half = F.sin((b - a) / 2) ** 2 + F.cos(a) * F.cos(b) * F.sin(F.radians(lng2 - lng1) / 2) ** 2
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _in_space(points: DataFrame) -> DataFrame:
    lat, lng = F.radians("lat"), F.radians("lng")
    return points.withColumns({"x": EARTH_RADIUS * F.cos(lat) * F.cos(lng), "y": EARTH_RADIUS * F.cos(lat) * F.sin(lng), "z": EARTH_RADIUS * F.sin(lat)})


def points_within(left: DataFrame, right: DataFrame, metres: float) -> DataFrame:
    """(lat, lng, other_lat, other_lng, metres) for every two different points of `left` and `right` within a distance."""
    side = CUBE_RADII * metres

    def cubes(*offsets: float) -> list[Column]:
        return [F.array_distinct(F.array(*[F.floor((F.col(c) + o) / side) for o in offsets])).alias(f"c{c}") for c in "xyz"]

    reach = metres * (1 + 1e-6)  # rounding must not hide a point at the very edge
    near = _in_space(left.select("lat", "lng").distinct()).select("lat", "lng", *cubes(-reach, reach))
    for c in "xyz":
        near = near.withColumn(f"c{c}", F.explode(f"c{c}"))
    placed = _in_space(right.select("lat", "lng").distinct())
    placed = placed.select(F.col("lat").alias("other_lat"), F.col("lng").alias("other_lng"), *[F.floor(F.col(c) / side).alias(f"c{c}") for c in "xyz"])
    pairs = near.join(placed, ["cx", "cy", "cz"])
    return pairs.select("lat", "lng", "other_lat", "other_lng", distance(*map(F.col, ("lat", "lng", "other_lat", "other_lng"))).alias("metres")).where(F.col("metres") <= metres)


def nearest_places(rows: DataFrame, places: DataFrame, metres: float) -> DataFrame:
    """Rows of (id, lat, lng) with a place of (name, lat, lng) nearby: id, nearest name, its distance, and how many names are near.

    Equally near places, to a thousandth of a millimetre, go by name. A name that occurs at several points within
    reach counts once. Rows without a point have no place.
    """
    found = points_within(rows.dropna(subset=["lat", "lng"]), places.dropna(subset=["lat", "lng"]), metres)
    named = places.select("name", F.col("lat").alias("other_lat"), F.col("lng").alias("other_lng")).distinct()
    by_name = found.join(named, ["other_lat", "other_lng"]).groupBy("lat", "lng", "name").agg(F.min("metres").alias("metres"))
    by_point = by_name.groupBy("lat", "lng").agg(F.min(F.struct(F.round("metres", 6), "name", "metres")).alias("nearest"), F.count(F.lit(1)).alias("near"))
    return rows.join(by_point, ["lat", "lng"]).select("id", "nearest.name", "nearest.metres", "near")
