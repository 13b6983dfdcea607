"""Geometry on feature tables with higher-order array functions.

A geometry is ``STRUCT<type, coordinates: polygons -> rings -> points -> [x, y]>``;
a Polygon is stored as a one-part MultiPolygon.  Every operator keeps the work in
the JVM (``transform`` / ``filter`` over nested arrays) and runs row by row, so a
feature table of any size is processed in parallel.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Page size, padding and hexagon size (page units) of the map layouts.
PAGE_WIDTH = 800
PAGE_HEIGHT = 900
PAGE_PADDING = 40
HEX_SIZE = 12


def _map_points(coords: Column, fn) -> Column:
    """Apply ``fn(point) -> point`` to every point of every ring of every polygon."""
    return F.transform(coords, lambda poly: F.transform(poly, lambda ring: F.transform(ring, fn)))


def _map_rings(coords: Column, fn) -> Column:
    return F.transform(coords, lambda poly: F.transform(poly, fn))


def with_coordinates(geometry: Column, coords: Column) -> Column:
    """The geometry with new coordinates and the same type; NULL stays NULL."""
    return F.when(
        geometry.isNotNull(),
        F.struct(geometry.getField("type").alias("type"), coords.alias("coordinates")),
    )


def vertices(geometry: Column) -> Column:
    """Every vertex of every ring and part, flattened to an array of points."""
    return F.flatten(F.flatten(geometry.getField("coordinates")))


def thin_ring(ring: Column, target_points: int) -> Column:
    """Keep every ``max(1, n div k)``-th point of a ring of n > 4 points, closing it again."""
    n = F.size(ring)
    step = F.greatest(F.lit(1), F.floor(n / F.lit(target_points)).cast("int"))
    kept = F.filter(ring, lambda p, i: i % step == 0)
    first, last = F.element_at(kept, 1), F.element_at(kept, -1)
    closed = F.when(last != first, F.concat(kept, F.array(first))).otherwise(kept)
    return F.when(n <= 4, ring).otherwise(closed)


def simplify(geometry: Column, target_points: int = 15, digits: int = 0) -> Column:
    """Thin every ring to about ``target_points`` points, then round coordinates half-even.

    Every polygon, ring and hole is kept in order; only points within rings are
    dropped.  ``digits`` sets the rounding (0 suits metres; use more for degrees).
    """
    scale = float(10**digits)

    def rnd(v: Column) -> Column:
        return F.rint(v) if digits == 0 else F.rint(v * F.lit(scale)) / F.lit(scale)

    thinned = _map_rings(geometry.getField("coordinates"), lambda ring: thin_ring(ring, target_points))
    rounded = _map_points(thinned, lambda p: F.transform(p, rnd))
    return with_coordinates(geometry, rounded)


def feature_bounds(df: DataFrame, geometry: str = "geometry") -> DataFrame:
    """Add each feature's box, size and box center (not an area-weighted centroid)."""
    pts = vertices(F.col(geometry))
    xs = F.transform(pts, lambda p: p[0])
    ys = F.transform(pts, lambda p: p[1])
    out = df.withColumns(
        {
            "x_min": F.array_min(xs),
            "x_max": F.array_max(xs),
            "y_min": F.array_min(ys),
            "y_max": F.array_max(ys),
        }
    )
    return out.withColumns(
        {
            "width": F.col("x_max") - F.col("x_min"),
            "height": F.col("y_max") - F.col("y_min"),
            "cx": (F.col("x_min") + F.col("x_max")) / F.lit(2.0),
            "cy": (F.col("y_min") + F.col("y_max")) / F.lit(2.0),
        }
    )


def extent(df: DataFrame, geometry: str = "geometry") -> DataFrame:
    """One row: min and max of x and y over every vertex of every non-NULL geometry."""
    boxes = feature_bounds(df.where(F.col(geometry).isNotNull()).select(geometry), geometry)
    return boxes.agg(
        F.min("x_min").alias("x_min"),
        F.max("x_max").alias("x_max"),
        F.min("y_min").alias("y_min"),
        F.max("y_max").alias("y_max"),
    )


def fit_to_page(
    geometry: Column,
    box: dict,
    width: float = PAGE_WIDTH,
    height: float = PAGE_HEIGHT,
    padding: float = PAGE_PADDING,
) -> Column:
    """Scale uniformly into the page, center, and flip y (page y grows downwards).

    ``box`` holds x_min, x_max, y_min, y_max of the whole layer; all are None for an empty one.
    A layer without width or height is scaled by its other side, a single point just centered.
    """
    x0, x1, y0, y1 = (float(box[k] or 0) for k in ("x_min", "x_max", "y_min", "y_max"))
    dx, dy = x1 - x0, y1 - y0
    scales = [(page - 2 * padding) / side for page, side in ((width, dx), (height, dy)) if side]
    s = min(scales, default=1.0)
    off_x = (width - dx * s) / 2
    off_y = (height - dy * s) / 2

    def project(p: Column) -> Column:
        x = (p[0] - F.lit(x0)) * F.lit(s) + F.lit(off_x)
        y = F.lit(float(height)) - ((p[1] - F.lit(y0)) * F.lit(s) + F.lit(off_y))
        return F.array(x, y)

    return with_coordinates(geometry, _map_points(geometry.getField("coordinates"), project))


def hex_centers(
    df: DataFrame,
    box: dict,
    size: float = HEX_SIZE,
    width: float = PAGE_WIDTH,
    height: float = PAGE_HEIGHT,
    layout: str = "odd-q",
) -> DataFrame:
    """Page position (x, y) of each hex cell (q, r); ``box`` holds q_min, q_max, r_min, r_max.

    The default offsets odd columns down by half a cell; ``layout="odd-r"``
    offsets odd rows right instead.
    """
    h = math.sqrt(3) * size
    q_min, r_max = int(box["q_min"]), int(box["r_max"])
    dq, dr = int(box["q_max"]) - q_min, r_max - int(box["r_min"])
    x = F.lit((width - (1.5 * size * dq + 2 * size)) / 2) + F.lit(1.5 * size) * (F.col("q") - F.lit(q_min)) + F.lit(size)
    y = F.lit((height - h * (dr + 1)) / 2) + F.lit(h) * (F.lit(r_max) - F.col("r")) + F.lit(h / 2)
    if layout == "odd-r":
        x = x + F.when(F.pmod(F.col("r"), F.lit(2)) == 1, F.lit(0.75 * size)).otherwise(F.lit(0.0))
    else:
        y = y + F.when(F.pmod(F.col("q"), F.lit(2)) == 1, F.lit(h / 2)).otherwise(F.lit(0.0))
    return df.withColumns({"x": x, "y": y})


def hex_polygon(x: Column, y: Column, size: float = HEX_SIZE) -> Column:
    """Closed ring of 7 points at 0, 60, ..., 300 and again 0 degrees around (x, y)."""
    angles = F.sequence(F.lit(0), F.lit(6))

    def corner(i: Column) -> Column:
        a = F.radians((i % 6) * 60)
        return F.array(x + F.lit(float(size)) * F.cos(a), y + F.lit(float(size)) * F.sin(a))

    return F.transform(angles, corner)


def geometry_json(geometry: Column) -> Column:
    """GeoJSON text of a geometry: a Polygon loses its outer (one-part) level."""
    coords = geometry.getField("coordinates")
    gtype = geometry.getField("type")
    polygon = F.to_json(F.struct(gtype.alias("type"), F.element_at(coords, 1).alias("coordinates")))
    multi = F.to_json(F.struct(gtype.alias("type"), coords.alias("coordinates")))
    return F.when(geometry.isNull(), F.lit("null")).when(gtype == "Polygon", polygon).otherwise(multi)


def feature_json(df: DataFrame, geometry: str = "geometry") -> Column:
    """GeoJSON Feature text: every other column as a property (NULLs kept), then the geometry."""
    props = [F.col(c) for c in df.columns if c != geometry]
    properties = F.to_json(F.struct(*props), {"ignoreNullFields": "false"}) if props else F.lit("{}")
    return F.concat(
        F.lit('{"type":"Feature","properties":'),
        properties,
        F.lit(',"geometry":'),
        geometry_json(F.col(geometry)),
        F.lit("}"),
    )
