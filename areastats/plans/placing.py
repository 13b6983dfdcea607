"""Finding the constituency of postcodes and sales that the postcode lookup cannot place.

Postcodes with a location are laid over the constituency boundaries.  Sales whose postcode is
missing or misspelt take the constituency of what is known about the same postcode, street or district.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.functions.national_grid import with_grid_position
from areastats.operators.columns import left_lookup
from areastats.operators.impact import geocode, postcode_lookup
from areastats.operators.reuse import materialized
from areastats.plans.levy import SALE_COLUMNS, named_areas, sales_of_year
from areastats.sources.tables import read_table

#: Side in metres of the squares in which boundaries and postcodes meet.
SQUARE = 5000.0
#: Latitudes and longitudes outside which no boundary lies.
LATITUDES, LONGITUDES = (49, 61), (-9, 2)


def boundary_squares(shapes: DataFrame, code: str = "GSScode") -> DataFrame:
    """Every polygon cut to the squares that it may cover: ``column``, ``row``, ``area`` and ``rings``.

    A square lists, ring by ring, only those edges that a line from one of its points to the east can
    cross, so a test looks at a few edges whatever the length of the boundary.  The first ring is the outer one.
    """
    polygons = shapes.select(F.col(code).alias("area"), F.explode("geometry.coordinates").alias("polygon"))

    def edges(ring: Column) -> Column:
        pairs = F.zip_with(
            ring,
            F.slice(ring, 2, F.size(ring)),
            lambda p, q: F.struct(p[0].alias("x1"), p[1].alias("y1"), q[0].alias("x2"), q[1].alias("y2")),
        )
        return F.filter(pairs, lambda e: e["x2"].isNotNull())

    def squares(axis: int) -> Column:
        along = F.transform(F.col("polygon")[0], lambda p: F.floor(p[axis] / SQUARE))
        return F.sequence(F.array_min(along), F.array_max(along))

    cut = polygons.where(F.size(F.col("polygon")[0]) > 0).select(
        "area", F.transform("polygon", edges).alias("rings"), F.explode(squares(0)).alias("column"), squares(1).alias("rows")
    )
    cut = cut.select("area", "rings", "column", F.explode("rows").alias("row"))
    west, south = F.col("column") * SQUARE, F.col("row") * SQUARE

    def met(e: Column) -> Column:
        return (F.greatest(e["x1"], e["x2"]) >= west) & (F.greatest(e["y1"], e["y2"]) >= south) & (F.least(e["y1"], e["y2"]) <= south + SQUARE)

    near = F.transform("rings", lambda ring: F.filter(ring, met))
    return cut.select("column", "row", "area", near.alias("rings")).where(F.size(F.col("rings")[0]) > 0)


def _surrounds(ring: Column, x: Column, y: Column) -> Column:
    """Whether a line from the point to the east crosses the ring an odd number of times."""

    def crossed(e: Column) -> Column:
        level = (e["y1"] > y) != (e["y2"] > y)
        east = ((x - e["x1"]) * (e["y2"] - e["y1"]) < (e["x2"] - e["x1"]) * (y - e["y1"])) == (e["y2"] > e["y1"])
        return level & east

    return F.size(F.filter(ring, crossed)) % 2 == 1


def located_postcodes(postcodes: DataFrame, shapes: DataFrame) -> DataFrame:
    """``pcds``, ``lookup_code``, ``boundary_code`` and ``agrees`` of every postcode with a location.

    ``boundary_code`` is the constituency whose boundary surrounds the postcode, outside its holes: the smallest
    code if there are several, NULL without one.  ``agrees`` tells whether the lookup names the same, and is NULL if either
    is.  Positions are good to a few metres.  Postcodes without a latitude or longitude have no row, repeated ones have one.
    """
    known = [F.col(c).isNotNull() & ~F.isnan(c) for c in ("lat", "long")]
    points = postcodes.where(known[0] & known[1]).groupBy("pcds").agg(F.min(F.struct("lat", "long", "pcon")).alias("_p"))
    points = with_grid_position(points.select("pcds", "_p.*"), "lat", "long")
    mapped = F.col("lat").between(*LATITUDES) & F.col("long").between(*LONGITUDES)
    # Postcodes off the map meet no square; rows below 0 keep them apart from each other.
    points = points.select(
        "pcds",
        "pcon",
        "x",
        "y",
        F.when(mapped, F.floor(F.col("x") / SQUARE)).otherwise(F.lit(-1_000_000)).alias("column"),
        F.when(mapped, F.floor(F.col("y") / SQUARE)).otherwise(F.xxhash64("pcds")).alias("row"),
    )
    squares = materialized(boundary_squares(shapes))
    rings, x, y = F.col("rings"), F.col("x"), F.col("y")
    holes = F.slice(rings, 2, F.size(rings))
    inside = _surrounds(rings[0], x, y) & ~F.exists(holes, lambda ring: _surrounds(ring, x, y))
    met = points.join(squares, ["column", "row"], "left")
    found = met.groupBy("pcds", F.col("pcon").alias("lookup_code")).agg(F.min(F.when(inside, F.col("area"))).alias("boundary_code"))
    return found.withColumn("agrees", F.col("lookup_code") == F.col("boundary_code"))


def _commonest(rows: DataFrame, place: Column) -> DataFrame:
    """The area that most rows of each place are in; of equals, the smallest code."""
    counts = rows.select(place.alias("place"), "pcon").where(F.col("place").isNotNull()).groupBy("place", "pcon").agg(F.count("*").alias("n"))
    return counts.groupBy("place").agg(F.min_by("pcon", F.struct(-F.col("n"), F.col("pcon"))).alias("pcon"))


def _letters(postcode: str) -> Column:
    """A postcode in upper case without any white space; NULL if nothing is left."""
    return F.nullif(F.upper(F.regexp_replace(postcode, r"(?U)\s+", "")), F.lit(""))


def placed_sales(sales: DataFrame, postcodes: DataFrame, constituencies: DataFrame) -> DataFrame:
    """``transaction_id``, ``pcon``, ``constituency_name`` and ``source`` of the year's sales that the lookup does not match.

    The first source that knows an area gives it: the ``postcode`` without regard to white space, then matched sales
    of the same ``street`` (in the same town and district), then those of the same ``district``.  Most postcodes or sales decide.
    ``pcon`` and ``source`` are NULL if none knows.
    """
    current = sales_of_year(sales, columns=[*SALE_COLUMNS, "street", "town", "district"])
    lookup = postcode_lookup(postcodes)
    known = geocode(current.select("transaction_id", "postcode", "postcode_key", "street", "town", "district"), lookup)
    known = materialized(known.drop("postcode_key"))
    matched, open_sales = known.where("pcon is not null"), known.where("pcon is null").drop("pcon")

    street = F.when(F.col("street").isNotNull(), F.to_json(F.array("street", "town", "district")))
    sources = {
        "postcode": (_commonest(lookup, _letters("pcds")), _letters("postcode")),
        "street": (_commonest(matched, street), street),
        "district": (_commonest(matched, F.col("district")), F.col("district")),
    }
    for name, (areas, place) in sources.items():
        areas = areas.withColumnRenamed("pcon", f"by_{name}")
        open_sales = left_lookup(open_sales.withColumn("place", place), areas, "place", "place", [f"by_{name}"])
    source = F.coalesce(*[F.when(F.col(f"by_{name}").isNotNull(), F.lit(name)) for name in sources])
    placed = open_sales.select("transaction_id", F.coalesce(*[f"by_{name}" for name in sources]).alias("pcon"), source.alias("source"))
    return named_areas(placed, constituencies).select("transaction_id", "pcon", "constituency_name", "source")


# ---------------------------------------------------------------- table jobs


def locate_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The constituency around every postcode, to fill and check the codes of the lookup."""
    return located_postcodes(read_table(spark, data_dir, "postcodes"), read_table(spark, data_dir, "uk_boundaries"))


def place_unmatched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """A constituency for the sales that the postcode lookup leaves out."""
    return placed_sales(*[read_table(spark, data_dir, t) for t in ("property_sales", "postcodes", "constituencies")])
