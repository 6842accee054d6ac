"""Find latitude, longitude pairs in text and bucket them into S2 cells.

The S2 cell id follows the public S2 geometry definition: project the point on
the unit cube, apply the quadratic transform, and walk the Hilbert curve of the
face from the top level down. The walk takes up to four levels in one look at a
table, so it is a few array reads of generated code.
"""

from __future__ import annotations

from functools import cache
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# First match anywhere: number, optional degree sign, comma, optional white space, number.
LOCATION_PATTERN = r"(-?\d+(?:\.\d+)?)°?,\s*(-?\d+(?:\.\d+)?)°?"
DEFAULT_LEVEL = 10
MAX_LEVEL = 30

# Hilbert curve tables of the S2 definition.
# Position of the (i, j) quadrant for each orientation, flattened as 4 * orientation + 2 * i + j.
IJ_TO_POS = [0, 1, 3, 2, 0, 3, 1, 2, 2, 3, 1, 0, 2, 1, 3, 0]
# Orientation change after descending into each position.
POS_TO_ORIENTATION = [1, 0, 0, 3]
WALK_LEVELS = 4


@cache
def walk_table(levels: int) -> list[int]:
    """Several levels of the walk at once: 4 * position + orientation at its end, by start orientation and the bits of i and j."""
    out = []
    for orientation, i, j in product(range(4), range(1 << levels), range(1 << levels)):
        position, o = 0, orientation
        for shift in reversed(range(levels)):
            step = IJ_TO_POS[4 * o + 2 * (i >> shift & 1) + (j >> shift & 1)]
            position, o = 4 * position + step, o ^ POS_TO_ORIENTATION[step]
        out.append(4 * position + o)
    return out


def location_match(text: Column) -> Column:
    """The first coordinate-pair match of a text, or empty text."""
    return F.when(text.contains(","), F.regexp_extract(text, LOCATION_PATTERN, 0)).when(text.isNotNull(), F.lit(""))


def parse_point(text: Column) -> Column:
    """struct<lat, lng> of the first match in range (|lat| <= 90, |lng| <= 180), else null."""
    lat = F.regexp_extract(text, LOCATION_PATTERN, 1).try_cast("double")
    lng = F.regexp_extract(text, LOCATION_PATTERN, 2).try_cast("double")
    # Most cells have no comma and need no search.
    ok = text.contains(",") & (F.abs(lat) <= 90) & (F.abs(lng) <= 180)
    return F.when(ok, F.struct(lat.alias("lat"), lng.alias("lng")))


def is_location_text(text: Column) -> Column:
    return F.coalesce(parse_point(text).isNotNull(), F.lit(False))


def _st(u: Column) -> Column:
    return F.when(u >= 0, F.lit(0.5) * F.sqrt(F.lit(1.0) + F.lit(3.0) * u)).otherwise(
        F.lit(1.0) - F.lit(0.5) * F.sqrt(F.lit(1.0) - F.lit(3.0) * u)
    )


def _leaf(st: Column) -> Column:
    return F.least(F.lit((1 << MAX_LEVEL) - 1), F.greatest(F.lit(0), F.floor(st * F.lit(float(1 << MAX_LEVEL))))).cast("bigint")


def with_cell(df: DataFrame, lat: str, lng: str, out: str, level: int = DEFAULT_LEVEL) -> DataFrame:
    """Append the S2 cell token of point (lat, lng) as column `out`, null when either is null.

    Each intermediate value is its own projection, so Catalyst evaluates it once
    (it does not inline expensive expressions that are used more than once).
    """
    tmp = f"__cell_{out}_"
    names = []

    def put(frame: DataFrame, name: str, expr: Column) -> DataFrame:
        names.append(tmp + name)
        return frame.withColumn(tmp + name, expr)

    def c(name: str) -> Column:
        return F.col(tmp + name)

    phi = F.radians(F.col(lat))
    theta = F.radians(F.col(lng))
    df = put(df, "x", F.cos(phi) * F.cos(theta))
    df = put(df, "y", F.cos(phi) * F.sin(theta))
    df = put(df, "z", F.sin(phi))
    ax, ay, az = F.abs(c("x")), F.abs(c("y")), F.abs(c("z"))
    df = put(df, "axis", F.when(ax > ay, F.when(ax > az, 0).otherwise(2)).otherwise(F.when(ay > az, 1).otherwise(2)))
    comp = F.when(c("axis") == 0, c("x")).when(c("axis") == 1, c("y")).otherwise(c("z"))
    df = put(df, "face", F.when(comp < 0, c("axis") + 3).otherwise(c("axis")))
    x, y, z, face = c("x"), c("y"), c("z"), c("face")
    u = (
        F.when(face == 0, y / x).when(face == 1, -x / y).when(face == 2, -x / z)
        .when(face == 3, z / x).when(face == 4, z / y).otherwise(-y / z)
    )
    v = (
        F.when(face == 0, z / x).when(face == 1, z / y).when(face == 2, -y / z)
        .when(face == 3, y / x).when(face == 4, -x / y).otherwise(-x / z)
    )
    df = put(df, "u", u)
    df = put(df, "v", v)
    df = put(df, "i", F.shiftright(_leaf(_st(c("u"))), MAX_LEVEL - level))
    df = put(df, "j", F.shiftright(_leaf(_st(c("v"))), MAX_LEVEL - level))
    # Where the walk has come to: 4 * position + orientation.
    walked = face.cast("bigint") * 4 + face.bitwiseAND(F.lit(1))
    position = face.cast("bigint")
    for done in range(0, level, WALK_LEVELS):
        levels = min(WALK_LEVELS, level - done)
        i, j = (F.shiftright(c(name), level - done - levels).bitwiseAND(F.lit((1 << levels) - 1)) for name in ("i", "j"))
        table = F.split(F.lit(" ".join(map(str, walk_table(levels)))), " ").cast("array<int>")
        step = F.get(table, ((walked.bitwiseAND(F.lit(3)) * (1 << levels) + i) * (1 << levels) + j).cast("int"))
        before = F.shiftright(walked, 2) * (1 << 2 * levels)
        if done + levels < level:
            df = put(df, f"walk{done}", before * 4 + step)
            walked = c(f"walk{done}")
        else:
            position = before + F.shiftright(step, 2)
    df = put(df, "p", position)
    # Shifts wrap instead of overflowing: faces 4 and 5 set the sign bit.
    cid = F.shiftleft(F.shiftleft(c("p"), 1).bitwiseOR(F.lit(1)), 60 - 2 * level)
    token = F.rtrim(F.lower(F.lpad(F.hex(cid), 16, "0")), F.lit("0"))
    df = df.withColumn(out, F.when(F.col(lat).isNotNull() & F.col(lng).isNotNull(), token))
    return df.drop(*names)


def with_location_cell(df: DataFrame, text: str, out: str, level: int = DEFAULT_LEVEL, keep_point: bool = False) -> DataFrame:
    """Append the cell token of the first in-range coordinate pair of text column `text`."""
    tmp = f"__pt_{out}_"
    df = df.withColumn(tmp, parse_point(F.col(text).cast("string")))
    df = df.withColumn(tmp + "lat", F.col(tmp)["lat"]).withColumn(tmp + "lng", F.col(tmp)["lng"])
    df = with_cell(df, tmp + "lat", tmp + "lng", out, level)
    if keep_point:
        df = df.withColumnRenamed(tmp + "lat", "lat").withColumnRenamed(tmp + "lng", "lng")
    return df.drop(tmp, tmp + "lat", tmp + "lng")
