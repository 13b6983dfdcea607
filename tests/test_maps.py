"""Map layers and page geometry against reference SQL and known answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areastats.functions.keys import normalize_at_large, recode
from areastats.operators import geometry as geo
from areastats.plans import maps, maps_sql
from areastats.sources import schemas
from tests.oracle import assert_frames_match, duck, spark_pdf

CASES = [
    (maps.prepare_boundary_layer, maps_sql.PREPARE_BOUNDARY_LAYER, ["GEOID"]),
    (maps.feature_bounds, maps_sql.FEATURE_BOUNDS, ["GSScode"]),
    (maps.layer_extent, maps_sql.LAYER_EXTENT, None),
    (maps.hex_centers, maps_sql.HEX_CENTERS, ["gss"]),
]


def _flat(pdf):
    if "geometry" in pdf.columns:
        pdf = pdf.assign(geometry=pdf.geometry.map(lambda g: None if g is None else str(
            (g["type"], [[[list(p) for p in ring] for ring in poly] for poly in g["coordinates"]])
            if isinstance(g, dict) else (g.type, g.coordinates))))
    return pdf


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql, key):
    data_dir = request.getfixturevalue(which)
    got = spark_pdf(job(spark, data_dir))
    want = duck(data_dir, sql)
    if "geometry" in got.columns:
        got = got.drop(columns=["geometry"])
        want = want.drop(columns=["geometry"])
    assert_frames_match(got, want, key)


def test_hex_layer_keys(spark, sf001):
    got = spark_pdf(maps.prepare_hex_layer(spark, sf001).drop("geometry"))
    want = duck(sf001, maps_sql.PREPARE_HEX_LAYER).drop(columns=["geometry"])
    assert_frames_match(got, want, ["GEOID"])


def test_recodes_and_at_large(spark):
    df = spark.createDataFrame([(200,), (1000,), (5600,), (1198,), (601,)], "g int")
    got = [r[0] for r in df.select(recode(F.col("g"), maps.HEX_ID_RECODES)).collect()]
    assert got == [201, 1001, 5601, 1101, 601]
    codes = spark.createDataFrame([("06", "00"), ("11", "98"), ("06", "12"), ("06", "ZZ"), ("36", "15")], "s string, d string")
    got = [r[0] for r in codes.select(normalize_at_large(F.col("s"), F.col("d"))).collect()]
    assert got == [601, 1101, 612, None, 3615]


def _ring(n):
    pts = [[float(i), float(i * i % 7)] for i in range(n - 1)]
    return pts + [pts[0]]


def test_simplify_counts(spark):
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("geometry", schemas.GEOMETRY)])
    rows = [(n, ("Polygon", [[_ring(n)]])) for n in (4, 29, 30, 44, 45, 46)]
    rows.append((0, None))
    df = spark.createDataFrame(rows, schema)
    got = {r[0]: r[1] for r in df.select("id", geo.simplify(F.col("geometry"), 15).alias("g")).collect()}
    sizes = {k: len(v["coordinates"][0][0]) for k, v in got.items() if v is not None}
    assert sizes == {4: 4, 29: 29, 30: 16, 44: 23, 45: 16, 46: 16}
    assert got[0] is None
    for v in got.values():
        if v is not None:
            ring = v["coordinates"][0][0]
            assert ring[0] == ring[-1]


def test_simplify_keeps_every_part_and_rounds_half_even(spark):
    schema = T.StructType([T.StructField("geometry", schemas.GEOMETRY)])
    parts = [[_ring(40), _ring(5)] for _ in range(35)]
    df = spark.createDataFrame([(("MultiPolygon", parts),)], schema)
    g = df.select(geo.simplify(F.col("geometry"), 15).alias("g")).first()[0]
    assert len(g["coordinates"]) == 35 and all(len(p) == 2 for p in g["coordinates"])
    half = spark.createDataFrame([(("Polygon", [[[[0.5, 1.5], [2.5, 3.5], [0.5, 1.5], [0.5, 1.5]]]]),)], schema)
    h = half.select(geo.simplify(F.col("geometry"), 15).alias("g")).first()[0]
    assert h["coordinates"][0][0][1] == [2.0, 4.0] and h["coordinates"][0][0][0] == [0.0, 2.0]


def test_fit_to_page_known(spark):
    schema = T.StructType([T.StructField("geometry", schemas.GEOMETRY)])
    df = spark.createDataFrame([(("Polygon", [[[[0.0, 0.0], [100.0, 50.0], [0.0, 50.0], [0.0, 0.0]]]]),)], schema)
    box = maps.layer_box(df)
    pts = df.select(geo.fit_to_page(F.col("geometry"), box).alias("g")).first()[0]["coordinates"][0][0]
    assert pts[0] == pytest.approx([40.0, 630.0]) and pts[1] == pytest.approx([760.0, 270.0])


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([[5.0, 7.0], [5.0, 7.0]], [[50.0, 50.0], [50.0, 50.0]]),
        ([[5.0, 0.0], [5.0, 8.0]], [[50.0, 90.0], [50.0, 10.0]]),
        ([[0.0, 7.0], [8.0, 7.0]], [[10.0, 50.0], [90.0, 50.0]]),
    ],
)
def test_fit_to_page_without_width_or_height(spark, points, expected):
    df = spark.createDataFrame([(("Polygon", [[points]]),)], T.StructType([T.StructField("geometry", schemas.GEOMETRY)]))
    box = geo.extent(df).first().asDict()
    fitted = df.select(geo.fit_to_page(F.col("geometry"), box, 100, 100, 10).alias("geometry")).first()["geometry"]
    assert fitted["coordinates"][0][0] == expected


def test_fitting_an_empty_layer_gives_no_rows(spark):
    assert maps.fitted(spark.createDataFrame([], schemas.UK_BOUNDARIES)).collect() == []


def test_hex_center_and_polygon_known(spark):
    cells = spark.createDataFrame([("a", 42, 0), ("b", 72, -46), ("c", 57, -23)], "gss string, q int, r int")
    got = {r["gss"]: (r["x"], r["y"]) for r in maps.cell_positions(cells).collect()}
    assert got["c"] == pytest.approx((400.0, 460.392), abs=1e-3)
    poly = {r["gss"]: r["points"] for r in maps.cell_polygons(cells).collect()}["c"]
    assert len(poly) == 7 and poly[0] == poly[-1]
    assert poly[1] == pytest.approx([400 + 12 * math.cos(math.pi / 3), 460.392 + 12 * math.sin(math.pi / 3)], abs=1e-3)


def test_map_layers_keep_every_shape(spark, sf001):
    hexes = maps.district_map_layer(spark, sf001)
    assert hexes.count() == maps.prepare_hex_layer(spark, sf001).count()
    assert hexes.where("value IS NULL OR scaled < 0 OR scaled > 1").count() == 0
    bounds = maps.boundary_map_layer(spark, sf001)
    assert bounds.count() == maps.prepare_boundary_layer(spark, sf001).count()
    cons = maps.constituency_map_layer(spark, sf001)
    assert cons.count() == cons.select("gss").distinct().count() == 650
    cov = {r["layer"]: r for r in maps.map_join_coverage(spark, sf001).collect()}
    assert cov["districts"]["shapes"] == hexes.count() and cov["constituencies"]["shapes"] == 650
    assert 0 <= cov["districts"]["match_rate"] <= 1
