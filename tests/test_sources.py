"""Round trips through the file sources and sinks."""

from __future__ import annotations

import json
import os
import zipfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areastats.plans import levy, maps
from areastats.sources import files, schemas
from areastats.sources.tables import read_table


def _same_rows(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_keeps_names_byte_exact(spark, sf001, scratch_dir):
    names = read_table(spark, sf001, "constituencies")
    extra = spark.createDataFrame(
        [("E99", 'Quote "and" comma, here'), ("E98", "Ynys Môn, Glyndŵr's"), ("E97", "Two\nlines")],
        schemas.CONSTITUENCIES,
    )
    both = names.unionByName(extra)
    files.write_csv(both, f"{scratch_dir}/names", ["PCON24CD"])
    back = files.read_csv(spark, f"{scratch_dir}/names", schemas.CONSTITUENCIES)
    _same_rows(back, both)


def test_csv_last_row_wins(spark, scratch_dir):
    path = f"{scratch_dir}/dups.csv"
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write('PCON24CD,PCON24NM\r\nE1,First\r\nE2,Other\r\nE1,"Second, later"\r\n')
    rows = files.read_csv(spark, path, schemas.CONSTITUENCIES, with_order=True)
    got = {r[0]: r[1] for r in levy.names_last_wins(rows).collect()}
    assert got == {"E1": "Second, later", "E2": "Other"}


def test_csv_header_must_match(spark, scratch_dir):
    path = f"{scratch_dir}/wrong.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("code,name\nE1,A\n")
    with pytest.raises(Exception):
        files.read_csv(spark, path, schemas.CONSTITUENCIES).collect()


def test_csv_shards_pick_columns_by_name(spark, sf001, scratch_dir):
    postcodes = read_table(spark, sf001, "postcodes")
    postcodes.repartition(4).write.option("header", True).csv(f"{scratch_dir}/pc")
    shards = files.read_csv_shards(spark, f"{scratch_dir}/pc/*.csv", ["pcds", "pcon"])
    _same_rows(levy.postcode_lookup(shards), levy.postcode_lookup(postcodes))
    with pytest.raises(Exception):
        files.read_csv_shards(spark, f"{scratch_dir}/nothing/*.csv", ["pcds", "pcon"]).collect()


def test_zipped_csv_members(spark, sf001, scratch_dir):
    pdf = read_table(spark, sf001, "postcodes").toPandas()
    half = len(pdf) // 2
    for i, part in enumerate([pdf.iloc[:half], pdf.iloc[half:]]):
        with zipfile.ZipFile(f"{scratch_dir}/lookup{i}.zip", "w") as z:
            z.writestr("Data/multi_csv/part.csv", part.to_csv(index=False))
            z.writestr("Documents/readme.csv", "a,b\n1,2\n")
    got = files.read_zipped_csv(spark, f"{scratch_dir}/*.zip", "Data/multi_csv/", ["pcds", "pcon"])
    assert got.count() == len(pdf)
    want = read_table(spark, sf001, "postcodes")
    _same_rows(levy.postcode_lookup(got), levy.postcode_lookup(want))


def test_geojson_round_trip(spark, sf001, scratch_dir):
    layer = maps.prepare_boundary_layer(spark, sf001)
    props = T.StructType([f for f in layer.schema.fields if f.name != "geometry"])
    files.write_geojson_features(layer, f"{scratch_dir}/seq")
    back = files.read_geojson(spark, f"{scratch_dir}/seq", props, line_delimited=True)
    _same_rows(back.select(*layer.columns), layer)
    files.write_feature_collections(layer, f"{scratch_dir}/fc", "GEOID")
    docs = [f for f in os.listdir(f"{scratch_dir}/fc") if f.startswith("part-")]
    assert len(docs) == 1
    collection = files.read_geojson(spark, f"{scratch_dir}/fc", props)
    _same_rows(collection.select(*layer.columns), layer)


def test_polygon_written_one_level_shallower(spark):
    df = spark.createDataFrame(
        [("a", ("Polygon", [[[[0.0, 0.0], [1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]]])),
         ("b", ("MultiPolygon", [[[[0.0, 0.0], [1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]], [[[5.0, 5.0], [6.0, 5.0], [5.0, 6.0], [5.0, 5.0]]]])),
         ("c", None)],
        T.StructType([T.StructField("id", T.StringType()), T.StructField("geometry", schemas.GEOMETRY)]),
    )
    got = {r[0]: json.loads(r[1]) for r in maps.features(df, "id").collect()}
    assert got["a"]["geometry"]["coordinates"] == [[[0.0, 0.0], [1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]]
    assert len(got["b"]["geometry"]["coordinates"]) == 2
    assert got["c"]["geometry"] is None and got["a"]["properties"] == {"id": "a"}


def test_hexjson_and_feature_attributes(spark, sf001, scratch_dir):
    hexes = read_table(spark, sf001, "uk_hexes").collect()
    doc = {"layout": "odd-r", "hexes": {h["gss"]: {"n": h["n"], "q": h["q"], "r": h["r"], "region": h["region"],
                                                   "colour": h["colour"]} for h in hexes}}
    with open(f"{scratch_dir}/layout.hexjson", "w", encoding="utf-8") as fh:
        json.dump(doc, fh, ensure_ascii=False)
    back = files.read_hexjson(spark, f"{scratch_dir}/layout.hexjson")
    assert back.count() == len(hexes)
    want = read_table(spark, sf001, "uk_hexes").select("layout", "gss", "n", "q", "r", "region", "colour")
    _same_rows(back, want)
    names = read_table(spark, sf001, "constituencies").collect()
    service = {"features": [{"attributes": {"PCON24CD": r[0], "PCON24NM": r[1]}} for r in names]}
    with open(f"{scratch_dir}/service.json", "w", encoding="utf-8") as fh:
        json.dump(service, fh, ensure_ascii=False)
    attrs = files.read_feature_attributes(spark, f"{scratch_dir}/service.json", schemas.CONSTITUENCIES)
    _same_rows(attrs, read_table(spark, sf001, "constituencies"))


def test_report_csv_one_file_per_threshold(spark, sf001, scratch_dir):
    impact = levy.household_impact(spark, sf001)
    files.write_csv(impact, f"{scratch_dir}/impact", [F.col("pct_households_affected").desc_nulls_last()],
                    partition_by="threshold")
    folders = sorted(d for d in os.listdir(f"{scratch_dir}/impact") if d.startswith("threshold="))
    assert folders == ["threshold=1500000", "threshold=2000000"]
    for d in folders:
        parts = [f for f in os.listdir(f"{scratch_dir}/impact/{d}") if f.endswith(".csv")]
        assert len(parts) == 1
        lines = open(f"{scratch_dir}/impact/{d}/{parts[0]}", encoding="utf-8").read().splitlines()
        assert lines[0].startswith("constituency_name,")


def test_zipped_csv_one_archive_many_members(spark, sf001, scratch_dir):
    pdf = read_table(spark, sf001, "postcodes").toPandas()
    parts = 6
    size = (len(pdf) + parts - 1) // parts
    with zipfile.ZipFile(f"{scratch_dir}/one.zip", "w", compression=zipfile.ZIP_DEFLATED) as z:
        for i in range(parts):
            z.writestr(f"Data/multi_csv/part{i}.csv", pdf.iloc[i * size:(i + 1) * size].to_csv(index=False))
        z.writestr("Data/multi_csv/notes.txt", "not a table")
    got = files.read_zipped_csv(spark, f"{scratch_dir}/one.zip", "Data/multi_csv/", ["pcds", "pcon"])
    assert got.count() == len(pdf)
    _same_rows(levy.postcode_lookup(got), levy.postcode_lookup(read_table(spark, sf001, "postcodes")))


def test_shards_with_columns_in_another_order(spark, scratch_dir):
    for name, text in {"a": "pcd,pcds,lat\nAB12CD,AB1 2CD,1\n", "b": "lat,pcds,pcd\n2,EF3 4GH,EF34GH\n"}.items():
        with open(f"{scratch_dir}/{name}.csv", "w") as f:
            f.write(text)
    rows = files.read_csv_shards(spark, f"{scratch_dir}/*.csv", ["pcds", "lat"]).collect()
    assert sorted(map(tuple, rows)) == [("AB1 2CD", "1"), ("EF3 4GH", "2")]
