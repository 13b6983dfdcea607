"""British National Grid positions (EPSG:27700) of satellite latitudes and longitudes (WGS 84)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Half axes in metres of the WGS 84 and Airy 1830 ellipsoids.
WGS84 = (6378137.0, 6356752.314245)
AIRY = (6377563.396, 6356256.909)
# From WGS 84 to the grid's datum: shifts in metres, turns in seconds of arc, scale in parts per million.
SHIFT = (-446.448, 125.157, -542.060)
TURN = (-0.1502, -0.2470, -0.8421)
SCALE = 20.4894
# The projection's true origin in degrees, its grid coordinates in metres and the scale on its meridian.
ORIGIN = (49.0, -2.0)
ORIGIN_AT = (400000.0, -100000.0)
MERIDIAN_SCALE = 0.9996012717


def with_grid_position(df: DataFrame, lat: str, long: str) -> DataFrame:
    """Add ``x`` and ``y``, metres east and north on the grid, good to about five metres within Britain."""
    columns = df.columns
    c = F.col
    a, b = WGS84
    flat = 1 - b * b / (a * a)
    rx, ry, rz = (math.radians(t / 3600) for t in TURN)
    scale = 1 + SCALE / 1e6
    df = df.withColumns({"_lat": F.radians(lat), "_long": F.radians(long)})
    df = df.withColumn("_normal", a / F.sqrt(1 - flat * F.sin("_lat") ** 2))
    df = df.withColumns(
        {
            "_x": c("_normal") * F.cos("_lat") * F.cos("_long"),
            "_y": c("_normal") * F.cos("_lat") * F.sin("_long"),
            "_z": c("_normal") * (1 - flat) * F.sin("_lat"),
        }
    )
    df = df.withColumns(
        {
            "_x": SHIFT[0] + c("_x") * scale - c("_y") * rz + c("_z") * ry,
            "_y": SHIFT[1] + c("_x") * rz + c("_y") * scale - c("_z") * rx,
            "_z": SHIFT[2] - c("_x") * ry + c("_y") * rx + c("_z") * scale,
        }
    )

    # Back to latitude and longitude, now on the grid's ellipsoid.
    a, b = AIRY
    flat = 1 - b * b / (a * a)
    df = df.withColumn("_p", F.hypot("_x", "_y"))
    df = df.withColumn("_t", F.atan2(c("_z") * a, c("_p") * b))
    north = c("_z") + flat / (1 - flat) * b * F.sin("_t") ** 3
    df = df.withColumns(
        {"_lat": F.atan2(north, c("_p") - flat * a * F.cos("_t") ** 3), "_east": F.atan2("_y", "_x") - math.radians(ORIGIN[1])}
    )

    # Transverse Mercator as a series in the distance from the central meridian.
    n = (a - b) / (a + b)
    df = df.withColumns({"_s": F.sin("_lat"), "_c": F.cos("_lat"), "_t2": F.tan("_lat") ** 2})
    df = df.withColumns({"_v": a * MERIDIAN_SCALE / F.sqrt(1 - flat * c("_s") ** 2), "_ratio": (1 - flat * c("_s") ** 2) / (1 - flat)})
    less, more = c("_lat") - math.radians(ORIGIN[0]), c("_lat") + math.radians(ORIGIN[0])
    terms = (3 * n + 3 * n**2 + 21 / 8 * n**3, 15 / 8 * (n**2 + n**3), 35 / 24 * n**3)
    arc = (1 + n + 5 / 4 * (n**2 + n**3)) * less
    for k, term in enumerate(terms, 1):
        arc = arc + (-1) ** k * term * F.sin(k * less) * F.cos(k * more)
    v, s, cos, t2, east, ratio = (c(x) for x in ("_v", "_s", "_c", "_t2", "_east", "_ratio"))
    y = ORIGIN_AT[1] + b * MERIDIAN_SCALE * arc + v * s * cos * east**2 / 2
    y = y + v * s * cos**3 * (5 - t2 + 9 * (ratio - 1)) * east**4 / 24 + v * s * cos**5 * (61 - 58 * t2 + t2**2) * east**6 / 720
    x = ORIGIN_AT[0] + v * cos * east + v * cos**3 * (ratio - t2) * east**3 / 6
    x = x + v * cos**5 * (5 - 18 * t2 + t2**2 + (14 - 58 * t2) * (ratio - 1)) * east**5 / 120
    return df.select(*columns, x.alias("x"), y.alias("y"))
