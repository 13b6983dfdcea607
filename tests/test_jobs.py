"""The command-line jobs write the outputs their reports promise, end to end on small tables."""

from __future__ import annotations

import glob
import json
import zipfile

from pyspark.sql import functions as F

from areastats import jobs
from areastats.plans import benefits, checks, income, levy, maps, revisions
from areastats.sources.schemas import PROPERTY_SALES
from areastats.streaming import sales as stream


def _csv(spark, path):
    return spark.read.option("header", True).option("quote", '"').option("escape", '"').csv(path)


def test_district_report_job(spark, sf0001, scratch_dir, capsys):
    jobs.main(["district-report", "--data", sf0001, "--out", scratch_dir], spark)
    assert len(glob.glob(f"{scratch_dir}/district_report/*.csv")) == 1
    written = _csv(spark, f"{scratch_dir}/district_report")
    assert written.columns == benefits.REPORT_COLUMNS
    keys = [(int(r[1]), int(r[0])) for r in written.select("congressional_district_geoid", "state_fips").collect()]
    assert keys == sorted(keys)
    assert len(keys) == benefits.benefits_by_district(spark, sf0001).count()
    export = _csv(spark, f"{scratch_dir}/district_report_export")
    assert export.columns == benefits.REPORT_COLUMNS + ["geoid_text"]
    assert [r["geoid_text"] for r in export.collect()] == [f"{g:04d}" for _, g in keys]
    printed = capsys.readouterr().out
    assert "total_one_sum=" in printed and "under 1000:" in printed


def test_levy_impact_job(spark, sf0001, scratch_dir, capsys):
    jobs.main(["levy-impact", "--data", sf0001, "--out", scratch_dir], spark)
    impact = levy.threshold_impact(spark, sf0001)
    for t in levy.LEVY_THRESHOLDS:
        files = glob.glob(f"{scratch_dir}/threshold_impact/threshold={t}/*.csv")
        assert len(files) == 1
        part = _csv(spark, files[0])
        counts = [int(r["num_sales"]) for r in part.collect()]
        assert counts == sorted(counts, reverse=True)
        assert len(counts) == impact.where(F.col("threshold") == t).count()
    assert capsys.readouterr().out.count("sales_above=") == len(levy.LEVY_THRESHOLDS)


def test_income_shares_job(spark, sf0001, scratch_dir):
    jobs.main(["income-shares", "--data", sf0001, "--out", scratch_dir], spark)
    curve = spark.read.parquet(f"{scratch_dir}/recipient_income_curve")
    assert curve.count() == income.recipient_income_curve(spark, sf0001).count()
    assert _csv(spark, f"{scratch_dir}/benefits_by_income").count() == 2


def test_validate_job(spark, odd, scratch_dir, capsys):
    jobs.main(["validate", "--data", odd, "--out", scratch_dir], spark)
    assert capsys.readouterr().out.count("check_name=") == 10
    counts = {r["check_name"]: r["rows"] for r in checks.validate_microdata(spark, odd).collect()}
    reasons = {r["reason"]: r["count"] for r in spark.read.parquet(f"{scratch_dir}/quarantine/households").groupBy("reason").count().collect()}
    assert reasons["repeated_identical"] == counts["households_repeated_identical"] > 0
    assert sum(reasons.values()) >= max(n for name, n in counts.items() if name.startswith("households"))
    assert spark.read.parquet(f"{scratch_dir}/quarantine/persons").count() == counts["persons_orphan"]


def test_map_layers_job(spark, sf0001, scratch_dir):
    jobs.main(["map-layers", "--data", sf0001, "--out", scratch_dir], spark)
    docs = [json.loads(line) for f in glob.glob(f"{scratch_dir}/district_hex_map/*.txt") for line in open(f)]
    assert len(docs) == 1 and docs[0]["type"] == "FeatureCollection"
    assert len(docs[0]["features"]) == maps.district_map_layer(spark, sf0001).count()
    lines = [line for f in glob.glob(f"{scratch_dir}/district_boundaries/*.txt") for line in open(f)]
    assert len(lines) == maps.prepare_boundary_layer(spark, sf0001).count()


def test_ingest_sales_job(spark, sf0001, scratch_dir):
    sales = spark.read.parquet(f"{sf0001}/property_sales.parquet").drop("published_at")
    sales.write.option("header", False).csv(f"{scratch_dir}/monthly")
    jobs.main(
        [
            "ingest-sales",
            "--files", f"{scratch_dir}/monthly",
            "--table", f"{scratch_dir}/table",
            "--quarantine", f"{scratch_dir}/quarantine",
            "--published-at", "2025-01-20 06:00:00",
        ],
        spark,
    )
    kept = spark.read.parquet(f"{scratch_dir}/table").count()
    rejected = len(glob.glob(f"{scratch_dir}/quarantine/*.parquet")) and spark.read.parquet(f"{scratch_dir}/quarantine").count()
    assert kept + rejected == sales.count() and kept > 0


def test_sales_stream_job_restarts(spark, sf0001, scratch_dir):
    sales = spark.read.schema(PROPERTY_SALES).parquet(f"{sf0001}/property_sales.parquet")
    sales.withColumn("m", F.date_format("published_at", "yyyy-MM")).write.partitionBy("m").parquet(
        f"{scratch_dir}/by_month"
    )
    months = sorted(glob.glob(f"{scratch_dir}/by_month/m=*"))
    state = f"{scratch_dir}/state"
    args = ["sales-stream", "--data", sf0001, "--landing", f"{scratch_dir}/landing/*", "--state", state,
            "--files-per-batch", "2"]
    half = len(months) // 2
    for i, m in enumerate(months[:half]):
        spark.read.parquet(m).write.parquet(f"{scratch_dir}/landing/{i:04d}")
    jobs.main(args, spark)
    for i, m in enumerate(months[half:], start=half):
        spark.read.parquet(m).write.parquet(f"{scratch_dir}/landing/{i:04d}")
    jobs.main(args, spark)
    want = levy.current_sales_upsert(spark, sf0001)
    assert sorted(map(str, stream.current_table(spark, state).select(*want.columns).collect())) == sorted(map(str, want.collect()))
    counts = stream.counter_table(spark, stream.MONTH_GROUPS, f"{state}/monthly_counts")
    assert sorted(counts.collect()) == sorted(levy.monthly_high_value_sales(spark, sf0001).collect())


def test_publish_maps_job(spark, sf0001, scratch_dir, capsys):
    for _ in range(2):  # a second run replaces the files of the first
        jobs.main(["publish-maps", "--data", sf0001, "--out", scratch_dir], spark)
    assert len(glob.glob(f"{scratch_dir}/**/part-*", recursive=True)) == 8
    first, second = capsys.readouterr().out.split("Written:")[1:]
    assert first.strip() == second.strip() and first.count("dataset=") == 8
    document = json.loads(open(glob.glob(f"{scratch_dir}/constituency_boundaries/part-*")[0]).read())
    assert len(document["features"]) == 650 and any(f["geometry"] is None for f in document["features"])
    shares = [r[1] for r in _csv(spark, f"{scratch_dir}/household_impact/threshold=1500000").select("constituency_name", "pct_households_affected").collect()]
    known = [float(s) for s in shares if s is not None]
    assert known == sorted(known, reverse=True) and shares[: len(known)].count(None) == 0


def test_area_reference_from_source_files(spark, sf0001, scratch_dir):
    """Source files in the formats they are published in, built from the tables."""
    tables = {t: spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("postcodes", "constituencies", "uk_hexes", "household_census")}
    postcodes = tables["postcodes"].select("pcd", "pcds", "doterm", "pcon").toPandas()
    for i in range(2):
        with zipfile.ZipFile(f"{scratch_dir}/postcodes_{i}.zip", "w") as archive:
            archive.writestr("Data/multi_csv/part.csv", postcodes.iloc[i::2].to_csv(index=False))
            archive.writestr("Documents/notes.csv", "pcds,doterm,pcon\nnot,a,postcode\n")
    names = [{"attributes": r.asDict()} for r in tables["constituencies"].collect()]
    json.dump({"features": names}, open(f"{scratch_dir}/names.json", "w"))
    hexes = {r["gss"]: {k: r[k] for k in ("n", "q", "r", "region", "colour")} for r in tables["uk_hexes"].collect()}
    json.dump({"layout": "odd-r", "hexes": hexes}, open(f"{scratch_dir}/hexes.json", "w"))
    tables["household_census"].toPandas().to_csv(f"{scratch_dir}/census.csv", index=False)
    files = {"archives": "postcodes_*.zip", "names": "names.json", "hexes": "hexes.json", "census": "census.csv", "out": "out"}
    args = [a for name, file in files.items() for a in (f"--{name}", f"{scratch_dir}/{file}")]
    jobs.main(["area-reference", "--members", "Data/", *args], spark)
    want = revisions.constituency_reference(spark, sf0001)
    found = spark.read.parquet(f"{scratch_dir}/out/constituency_reference")
    assert sorted(map(str, found.select(*want.columns).collect())) == sorted(map(str, want.collect()))
    lookup = spark.read.parquet(f"{scratch_dir}/out/postcode_lookup")
    assert sorted(lookup.collect()) == sorted(levy.load_postcode_lookup(spark, sf0001).collect())
