"""Whole-table map and lookup jobs against plain-Python versions of the same rules."""

from __future__ import annotations

import json
import math

import pyarrow.parquet as pq
import pytest

from areastats.plans import benefits, levy, maps
from tests.oracle import spark_pdf

PAGE_W, PAGE_H, PAD = 800.0, 900.0, 40.0
HEX_SIZE = 12.0


def _rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def _thin(ring: list[list[float]], k: int) -> list[list[float]]:
    n = len(ring)
    if n <= 4:
        kept = list(ring)
    else:
        kept = ring[:: max(1, n // k)]
        if kept[-1] != kept[0]:
            kept = kept + [kept[0]]
    return [[float(round(x)), float(round(y))] for x, y in kept]


def _simplified(geometry: dict | None, k: int = 15) -> dict | None:
    if geometry is None:
        return None
    coords = geometry["coordinates"]
    if coords is None:
        return {"type": geometry["type"], "coordinates": None}
    return {
        "type": geometry["type"],
        "coordinates": [[_thin(ring, k) for ring in poly] for poly in coords],
    }


def _plain(geometry) -> dict | None:
    """A Spark geometry struct as nested Python lists."""
    if geometry is None:
        return None
    coords = geometry["coordinates"]
    if coords is not None:
        coords = [[[list(p) for p in ring] for ring in poly] for poly in coords]
    return {"type": geometry["type"], "coordinates": coords}


def _close(a, b, tol=1e-9) -> bool:
    if isinstance(a, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, str):
        return a == b
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_simplify_boundaries_whole_table(spark, request, which):
    data_dir = request.getfixturevalue(which)
    want = {r["GSScode"]: (r["Name"], _simplified(r["geometry"])) for r in _rows(data_dir, "uk_boundaries")}
    got = spark_pdf(maps.simplify_boundaries(spark, data_dir))
    assert len(got) == len(want)
    for r in got.itertuples(index=False):
        name, geometry = want[r.GSScode]
        assert r.Name == name
        assert _plain(r.geometry) == geometry, r.GSScode


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_fit_boundaries_whole_table(spark, request, which):
    data_dir = request.getfixturevalue(which)
    thin = {r["GSScode"]: _simplified(r["geometry"]) for r in _rows(data_dir, "uk_boundaries")}
    points = [
        p
        for g in thin.values()
        if g is not None and g["coordinates"] is not None
        for poly in g["coordinates"]
        for ring in poly
        for p in ring
    ]
    x_min, x_max = min(p[0] for p in points), max(p[0] for p in points)
    y_min, y_max = min(p[1] for p in points), max(p[1] for p in points)
    dx, dy = x_max - x_min, y_max - y_min
    s = min((PAGE_W - 2 * PAD) / dx, (PAGE_H - 2 * PAD) / dy)

    def project(p):
        return [(p[0] - x_min) * s + (PAGE_W - dx * s) / 2, PAGE_H - ((p[1] - y_min) * s + (PAGE_H - dy * s) / 2)]

    got = spark_pdf(maps.fit_boundaries_to_viewport(spark, data_dir))
    assert len(got) == len(thin)
    for r in got.itertuples(index=False):
        g = thin[r.GSScode]
        if g is None:
            assert r.geometry is None
            continue
        want = [[[project(p) for p in ring] for ring in poly] for poly in g["coordinates"]]
        have = _plain(r.geometry)
        assert have["type"] == g["type"]
        assert _close(have["coordinates"], want), r.GSScode


def test_hex_polygons_whole_table(spark, sf001):
    centers = {r["gss"]: (r["x"], r["y"]) for r in maps.hex_centers(spark, sf001).collect()}
    got = {r["gss"]: r["points"] for r in maps.hex_polygons(spark, sf001).collect()}
    assert got.keys() == centers.keys()
    for gss, (x, y) in centers.items():
        want = [
            [x + HEX_SIZE * math.cos(math.radians(60 * (i % 6))), y + HEX_SIZE * math.sin(math.radians(60 * (i % 6)))]
            for i in range(7)
        ]
        assert _close([list(p) for p in got[gss]], want), gss
        assert list(got[gss][0]) == list(got[gss][6])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_constituency_names_last_row_wins(spark, request, which):
    data_dir = request.getfixturevalue(which)
    want = {}
    for r in _rows(data_dir, "constituencies"):
        want[r["PCON24CD"]] = r["PCON24NM"]
    got = levy.load_constituency_names(spark, data_dir).collect()
    assert len(got) == len(want)
    assert {r["PCON24CD"]: r["PCON24NM"] for r in got} == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_hex_layout_last_row_wins(spark, request, which):
    data_dir = request.getfixturevalue(which)
    want = {}
    for r in _rows(data_dir, "uk_hexes"):
        want[r["gss"]] = (r["n"], r["q"], r["r"], r["region"], r["colour"])
    got = levy.load_hex_layout(spark, data_dir).collect()
    assert len(got) == len(want)
    assert {r["gss"]: (r["name"], r["q"], r["r"], r["region"], r["colour"]) for r in got} == want


def test_geojson_features_whole_layer(spark, sf001):
    layer = spark_pdf(maps.prepare_boundary_layer(spark, sf001)).set_index("GEOID", drop=False)
    got = spark_pdf(maps.write_geojson_layer(spark, sf001))
    assert len(got) == len(layer)
    for r in got.itertuples(index=False):
        feature = json.loads(r.feature)
        row = layer.loc[r.GEOID]
        assert feature["type"] == "Feature"
        props = {c: row[c] for c in layer.columns if c != "geometry"}
        assert feature["properties"] == props
        g = _plain(row["geometry"])
        if g is None:
            assert feature["geometry"] is None
        elif g["type"] == "Polygon":
            assert feature["geometry"] == {"type": "Polygon", "coordinates": g["coordinates"][0]}
        else:
            assert feature["geometry"] == {"type": "MultiPolygon", "coordinates": g["coordinates"]}


def test_league_tables_hold_the_ranked_reports(spark, sf001):
    got = spark_pdf(benefits.league_tables(spark, sf001))
    top = spark_pdf(benefits.top_districts(spark, sf001)).sort_values("rank")
    bottom = spark_pdf(benefits.bottom_districts(spark, sf001)).sort_values("rank")
    states = spark_pdf(benefits.top_states(spark, sf001)).sort_values("rank")
    for table, ranked, area in [
        ("top_districts", top, "congressional_district_geoid"),
        ("bottom_districts", bottom, "congressional_district_geoid"),
        ("top_states", states, "state_name"),
    ]:
        part = got[got.table == table].sort_values("rank")
        assert list(part["rank"]) == list(ranked["rank"])
        assert list(part["area"]) == [str(a) for a in ranked[area]]
        assert list(part["label"]) == list(ranked["label"])
