"""Command-line jobs: run a report over a folder of tables and write its outputs.

    python -m areastats levy-impact --data /data/tables --out /out
    spark-submit --py-files areastats.zip areastats/__main__.py district-report --data /data/tables --out /out

Each job reads ``<data>/<table>.parquet``, writes its files under ``--out`` and
prints a few summary lines (one small aggregate each).  Report-sized outputs
(one row per area) are written as sorted CSV; row-level outputs (curves,
quarantines, features) as Parquet, GeoJSON lines or partitioned CSV, written by
many tasks.  The session is taken as configured (``getOrCreate``); set
``spark.checkpoint.dir`` to shared storage so intermediates read by several
passes are written once.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.operators.reuse import materialized
from areastats.plans import benefits, checks, income, ingest, levy, maps, publish, revisions
from areastats.sources import files
from areastats.sources.schemas import CONSTITUENCIES, HOUSEHOLD_CENSUS
from areastats.sources.tables import read_table
from areastats.streaming import sales as stream


def _print_rows(title: str, df: DataFrame) -> None:
    """Print a small, bounded result (a summary row or one row per threshold)."""
    print(title)
    for row in df.collect():
        print("  " + ", ".join(f"{k}={v}" for k, v in row.asDict().items()))


def district_report(spark: SparkSession, data: str, out: str) -> None:
    """Write the district report CSV and its positional export (by state, then district); print national totals."""
    report = materialized(benefits.benefits_by_district(spark, data))
    order = [F.col("state_fips").asc_nulls_last(), F.col("congressional_district_geoid").asc_nulls_last()]
    files.write_csv(report, f"{out}/district_report", order)
    files.write_csv(benefits.export_rows(report), f"{out}/district_report_export", order)
    _print_rows(
        "District report totals:",
        benefits.summary_stats(report).select("districts", "total_one_sum", "total_snap", "total_recipients"),
    )
    print(f"Districts with calibrated spending under 1000: {benefits.low_spending(report).count()}")


def levy_impact(spark: SparkSession, data: str, out: str) -> None:
    """Write one impact CSV per threshold (most sales first) and print sales and areas per threshold."""
    impact = levy.threshold_impact(spark, data)
    files.write_csv(
        impact,
        f"{out}/threshold_impact",
        [F.col("num_sales").desc(), F.col("constituency_name").asc()],
        partition_by="threshold",
    )
    _print_rows("Sales at or above each threshold:", levy.threshold_overview(spark, data))
    estimate = revisions.levy_housing_stock_estimate(spark, data)
    _print_rows("Homes the levy would reach:", revisions.stock_totals(estimate).orderBy("threshold"))


def income_shares(spark: SparkSession, data: str, out: str) -> None:
    """Write the headline shares as CSV and both cumulative curves as Parquet; print the high-income profile."""
    shares = income.benefits_by_income(spark, data)
    files.write_csv(shares, f"{out}/benefits_by_income", ["threshold"])
    income.recipient_income_curve(spark, data).write.mode("overwrite").parquet(f"{out}/recipient_income_curve")
    income.benefit_income_curve(spark, data).write.mode("overwrite").parquet(f"{out}/benefit_income_curve")
    _print_rows("Shares above each threshold:", shares)
    _print_rows("Recipients above twice the guideline:", income.high_income_recipient_profile(spark, data))


def validate(spark: SparkSession, data: str, out: str) -> None:
    """Print the microdata checks and write failing households and orphan persons to a quarantine."""
    _print_rows("Microdata checks:", checks.validate_microdata(spark, data))
    checks.write_quarantine(
        checks.read_as_stored(spark, data, "households"), checks.read_as_stored(spark, data, "persons"), f"{out}/quarantine"
    )


def map_layers(spark: SparkSession, data: str, out: str) -> None:
    """Write the district map layers as FeatureCollections and the boundary features line by line."""
    hexes = maps.district_map_layer(spark, data)
    bounds = maps.boundary_map_layer(spark, data)
    files.write_feature_collections(hexes, f"{out}/district_hex_map", "GEOID")
    files.write_feature_collections(bounds, f"{out}/district_boundary_map", "GEOID")
    files.write_geojson_features(maps.prepare_boundary_layer(spark, data), f"{out}/district_boundaries")
    _print_rows("Map join coverage:", maps.map_join_coverage(spark, data))


def publish_maps(spark: SparkSession, data: str, out: str) -> None:
    """Write all data files of the map pages, impact and household CSVs and three layers, and list them."""
    _print_rows("Written:", publish.write_map_data(spark, data, out))


def area_reference(spark: SparkSession, archives: str, members: str, names: str, hexes: str, census: str, out: str) -> None:
    """Reconcile constituencies from source files: postcode archives, names, hex layout and census; write the lookup as well."""
    postcodes = materialized(files.read_zipped_csv(spark, archives, members, ["pcds", "doterm", "pcon"]))
    levy.postcode_lookup(postcodes).write.mode("overwrite").parquet(f"{out}/postcode_lookup")
    table = revisions.area_reference(
        files.read_feature_attributes(spark, names, CONSTITUENCIES),
        postcodes,
        files.read_hexjson(spark, hexes),
        files.read_csv(spark, census, HOUSEHOLD_CENSUS),
    )
    table.write.mode("overwrite").parquet(f"{out}/constituency_reference")


def ingest_sales(spark: SparkSession, sales_files: str, table: str, quarantine: str, published_at: str | None) -> None:
    """Append valid records of monthly sales files to the sales table and invalid ones to the quarantine."""
    ingest.ingest(ingest.read_sales_files(spark, sales_files, published_at, mark_malformed=True), table, quarantine)


def sales_stream(spark: SparkSession, data: str, landing: str, state: str, files_per_batch: int) -> None:
    """Apply every landed change-record file to the current sales table and the levy counters, then stop."""
    stream.update_current_sales(stream.change_records(spark, landing, files_per_batch), state)
    changes, lookups = stream.sale_changes(spark, state), [read_table(spark, data, t) for t in ("postcodes", "constituencies")]
    stream.update_counter(stream.levy_changes(changes, *lookups), stream.LEVY_GROUPS, f"{state}/levy_counts")
    stream.update_counter(stream.monthly_changes(changes), stream.MONTH_GROUPS, f"{state}/monthly_counts")


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="areastats", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="job", required=True)
    for name, job in [
        ("district-report", district_report),
        ("levy-impact", levy_impact),
        ("income-shares", income_shares),
        ("validate", validate),
        ("map-layers", map_layers),
        ("publish-maps", publish_maps),
    ]:
        s = sub.add_parser(name, help=job.__doc__)
        s.add_argument("--data", required=True, help="folder holding <table>.parquet")
        s.add_argument("--out", required=True, help="output folder")
    s = sub.add_parser("area-reference", help=area_reference.__doc__)
    s.add_argument("--archives", required=True, help="path or glob of zip archives with postcode CSV files")
    s.add_argument("--members", default="", help="folder prefix of the wanted files in the archives")
    s.add_argument("--names", required=True, help="saved feature-service responses with constituency codes and names")
    s.add_argument("--hexes", required=True, help="hex layout as JSON")
    s.add_argument("--census", required=True, help="household composition CSV with a header")
    s.add_argument("--out", required=True, help="output folder")
    s = sub.add_parser("ingest-sales", help=ingest_sales.__doc__)
    s.add_argument("--files", required=True, help="path or glob of headerless monthly sales CSV files")
    s.add_argument("--table", required=True, help="sales table (Parquet) to append to")
    s.add_argument("--quarantine", required=True, help="quarantine table (Parquet) for invalid records")
    s.add_argument("--published-at", default=None, help="publication time for every record (default: file time)")
    s = sub.add_parser("sales-stream", help=sales_stream.__doc__)
    s.add_argument("--data", required=True, help="folder holding the postcodes and constituencies tables")
    s.add_argument("--landing", required=True, help="path or glob of landed change-record Parquet files")
    s.add_argument("--state", required=True, help="folder of the current sales table, counters and checkpoint")
    s.add_argument("--files-per-batch", type=int, default=1)
    return p


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"areastats-{args.job}").getOrCreate()
    if args.job == "ingest-sales":
        ingest_sales(spark, args.files, args.table, args.quarantine, args.published_at)
    elif args.job == "area-reference":
        area_reference(spark, args.archives, args.members, args.names, args.hexes, args.census, args.out.rstrip("/"))
    elif args.job == "sales-stream":
        sales_stream(spark, args.data, args.landing, args.state, args.files_per_batch)
    else:
        run = {
            "district-report": district_report,
            "levy-impact": levy_impact,
            "income-shares": income_shares,
            "validate": validate,
            "map-layers": map_layers,
            "publish-maps": publish_maps,
        }[args.job]
        run(spark, args.data, args.out.rstrip("/"))
