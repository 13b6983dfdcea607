"""Postcodes laid over boundaries, and sales placed without the lookup."""

from __future__ import annotations

import pytest

from areastats.functions.national_grid import with_grid_position
from areastats.plans import placing
from areastats.plans.placing_sql import PLACE_UNMATCHED_SALES
from areastats.sources.tables import read_table
from tests.oracle import assert_frames_match, duck, spark_pdf

SHAPE = "GSScode string, geometry struct<type: string, coordinates: array<array<array<array<double>>>>>"
POSTCODE = "pcds string, lat double, long double, pcon string"


def test_grid_position_of_a_surveyed_point(spark):
    # The Ordnance Survey's worked example: a tower in Norfolk, latitude and longitude on WGS 84.
    tower = (52 + 39 / 60 + 28.72 / 3600, 1 + 42 / 60 + 57.79 / 3600)
    row = with_grid_position(spark.createDataFrame([tower], "lat double, long double"), "lat", "long").first()
    assert row["x"] == pytest.approx(651409.9, abs=5) and row["y"] == pytest.approx(313177.3, abs=5)


def surrounds(ring, x, y):
    odd = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:], strict=False):
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            odd = not odd
    return odd


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_located_postcodes_equal_a_full_search(spark, request, folder):
    data = request.getfixturevalue(folder)
    postcodes = read_table(spark, data, "postcodes").where("not isnan(lat) and not isnan(long)").dropna(subset=["lat", "long"])
    points = {r["pcds"]: r for r in with_grid_position(postcodes.select("pcds", "pcon", "lat", "long"), "lat", "long").collect()}
    shapes = [(r["GSScode"], r["geometry"]["coordinates"]) for r in read_table(spark, data, "uk_boundaries").collect() if r["geometry"]]
    parts = [(c, q, [f(p[i] for p in q[0]) for i in (0, 1) for f in (min, max)]) for c, polygons in shapes for q in polygons]
    want = {}
    for name, p in points.items():
        x, y = at = p["x"], p["y"]
        near = [(c, q) for c, q, (west, east, south, north) in parts if west <= x <= east and south <= y <= north]
        held = [c for c, q in near if surrounds(q[0], *at) and not any(surrounds(h, *at) for h in q[1:])]
        on_map = 49 <= p["lat"] <= 61 and -9 <= p["long"] <= 2
        want[name] = (p["pcon"], min(held, default=None) if on_map else None)
    rows = placing.locate_postcodes(spark, data).collect()
    assert len(rows) == len(want)
    assert {r["pcds"]: (r["lookup_code"], r["boundary_code"]) for r in rows} == want
    assert any(b for _, b in want.values())
    for r in rows:
        codes = r["lookup_code"], r["boundary_code"]
        assert r["agrees"] == (None if None in codes else codes[0] == codes[1])


def test_holes_ties_and_places_off_the_map(spark):
    def square(low, high):
        return [[low, low], [high, low], [high, high], [low, high], [low, low]]

    # Made up: a wide square with a hole around the origin's meridian at 300 km north, its copy, and one without a shape.
    ring = [[x + 400000.0, y + 300000.0] for x, y in square(-20000.0, 20000.0)]
    hole = [[x + 400000.0, y + 300000.0] for x, y in square(-3000.0, 3000.0)]
    shapes = [("b", ("Polygon", [[ring, hole]])), ("a", ("Polygon", [[ring[::-1], hole]])), ("c", None)]
    rows = [("hole", 52.597, -2.0, "a"), ("in", 52.65, -2.0, "b"), ("in", 52.65, -2.0, "b"), ("far", 70.0, -2.0, "a")]
    rows += [("south", 51.0, -2.0, None), ("none", None, -2.0, "a"), ("nan", float("nan"), -2.0, "a")]
    got = placing.located_postcodes(spark.createDataFrame(rows, POSTCODE), spark.createDataFrame(shapes, SHAPE)).collect()
    assert {tuple(r) for r in got} == {("hole", "a", None, None), ("in", "b", "a", False), ("far", "a", None, None), ("south", None, None, None)}
    assert len(got) == 4
    empty = placing.located_postcodes(spark.createDataFrame([], POSTCODE), spark.createDataFrame([], SHAPE))
    assert empty.count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_placed_sales_match_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    got = spark_pdf(placing.place_unmatched_sales(spark, data))
    assert_frames_match(got, duck(data, PLACE_UNMATCHED_SALES), ["transaction_id"])
    assert got.source.notna().any()
