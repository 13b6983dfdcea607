"""All data files of the map pages, written in one run and read back for a publisher to check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.operators.reuse import materialized, work_folder
from areastats.plans import benefits, levy, maps
from areastats.sources.files import write_csv, write_feature_collections

#: Layers, and the column that orders their features.
LAYERS = {"district_hexes": "GEOID", "district_boundaries": "GEOID", "constituency_boundaries": "GSScode"}


def _listed(dataset: str, threshold: int | None, records: Column, total: Column) -> list[Column]:
    limit = F.lit(threshold).cast("bigint").alias("threshold")
    return [F.lit(dataset).alias("dataset"), limit, records.cast("bigint").alias("records"), total.cast("double").alias("total")]


def write_map_data(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Write the eight files under ``out``, over those of an earlier run, and list what they hold.

    The district report and the constituency and household impact of each threshold are CSV files with a header, in
    report order; the three map layers are one FeatureCollection each.  Returns ``dataset``, ``threshold`` (NULL where a file has none),
    ``records`` and ``total`` (sum of the dataset's measure, 0 if empty; NULL for layers), counted in the written files.
    """
    written = []

    def csv(dataset: str, rows: DataFrame, order: list[Column], measure: str, threshold: int | None = None) -> None:
        path = f"{out}/{dataset}" + (f"/threshold={threshold}" if threshold else "")
        write_csv(rows, path, order)
        found = spark.read.option("header", True).option("escape", '"').schema(rows.schema).csv(path)
        totals = found.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(measure), F.lit(0)).alias("t"))
        written.append(totals.select(*_listed(dataset, threshold, F.col("n"), F.col("t"))))

    by_state = [F.col(c).asc_nulls_last() for c in ("state_fips", "congressional_district_geoid")]
    csv("district_report", benefits.district_report_export(spark, data_dir), by_state, "total_weighted_snap")
    impact = materialized(levy.threshold_impact(spark, data_dir))
    losses = levy.household_losses(impact)
    name = F.col("constituency_name").asc()
    for limit in levy.LEVY_THRESHOLDS:
        own = F.col("threshold") == limit
        csv("constituency_impact", impact.where(own), [F.col("num_sales").desc(), name], "num_sales", limit)
        csv("household_impact", losses.where(own), [F.col("pct_households_affected").desc_nulls_last(), name], "pct_households_affected", limit)

    layers = {
        "district_hexes": maps.prepare_hex_layer(spark, data_dir),
        "district_boundaries": maps.prepare_boundary_layer(spark, data_dir),
        "constituency_boundaries": maps.simplify_boundaries(spark, data_dir),
    }
    for dataset, layer in layers.items():
        write_feature_collections(layer, f"{out}/{dataset}", LAYERS[dataset])
        document = spark.read.option("wholetext", True).text(f"{out}/{dataset}")
        features = F.from_json("value", "features array<struct<type:string>>")["features"]
        written.append(document.select(*_listed(dataset, None, F.size(features), F.lit(None))))

    every = written[0]
    for one in written[1:]:
        every = every.unionByName(one)
    return every


def publish_map_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the map pages' data files to the session's shared folder and list them."""
    return write_map_data(spark, data_dir, f"{work_folder(spark).rstrip('/')}/map-data")
