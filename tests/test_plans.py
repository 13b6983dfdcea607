"""Physical plans: no Python evaluation, pruned scans, partitioned windows over rows."""

from __future__ import annotations

import re

import pytest

from areastats.operators import ordered
from areastats.plans import benefits, income, levy


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [benefits.benefits_by_district, income.recipient_income_curve, income.benefits_by_income, levy.geocode_sales],
    ids=lambda j: j.__name__,
)
def test_no_python_in_plans(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert op not in plan


def test_sales_scan_is_pruned(spark, sf001):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(levy.geocode_sales(spark, sf001))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    sales = [s for s in schemas if "transaction_id" in s]
    assert sales and all(len(s.split(",")) <= 6 for s in sales)


def test_period_filter_reaches_scan(spark, sf001, monkeypatch):
    # The table is read by the step that writes the ordered rows.
    written = []
    write = ordered.materialized
    monkeypatch.setattr(ordered, "materialized", lambda df: written.append(_plan(df)) or write(df))
    income.recipient_income_curve(spark, sf001)
    assert len(written) == 1 and "EqualTo(period,2025-10)" in written[0]


def test_curve_window_is_partitioned(spark, sf001):
    plan = _plan(income.recipient_income_curve(spark, sf001))
    row_windows = [line for line in plan.splitlines() if "Window [sum(_w#" in line]
    assert row_windows
    for line in row_windows:
        spec = line.split("windowspecdefinition(", 1)[1]
        assert spec.startswith("_part#")


def _report_jobs():
    from areastats.plans import checks, maps

    names = {
        benefits: [
            "benefits_by_district", "district_income_deciles", "approx_district_median_income",
            "state_recipient_profile", "league_tables", "top_states",
        ],
        income: [
            "benefits_by_income", "recipient_income_curve", "benefit_income_curve",
            "approx_income_ratio_quantiles", "income_band_totals",
        ],
        levy: [
            "threshold_impact", "threshold_overview", "regional_impact", "threshold_impact_by_region_and_type",
            "postcode_match_report", "lookup_areas", "search_constituencies", "sales_concentration",
        ],
        maps: ["district_map_layer", "constituency_map_layer", "map_join_coverage", "fit_boundaries_to_viewport"],
        checks: ["validate_microdata"],
    }
    return [getattr(module, n) for module, ns in names.items() for n in ns]


@pytest.mark.parametrize("job", _report_jobs(), ids=lambda j: j.__name__)
def test_no_pairing_joins(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for op in ("BroadcastNestedLoopJoin", "CartesianProduct"):
        assert op not in plan


def test_impact_scans_sales_once(spark, sf001):
    from areastats.operators.impact import explode_thresholds
    from areastats.sources.tables import read_table

    sales, postcodes, names = (read_table(spark, sf001, t) for t in ("property_sales", "postcodes", "constituencies"))
    hit = levy.geocoded_sales(sales, postcodes, names, min_price=min(levy.LEVY_THRESHOLDS))
    exploded = explode_thresholds(hit, "uprated_price", levy.LEVY_THRESHOLDS)
    assert len(re.findall(r"FileScan parquet [^\n]*property_sales", _plan(exploded))) == 1
    # The report itself reads the high-value rows written once to the checkpoint folder.
    assert "property_sales" not in _plan(levy.threshold_impact(spark, sf001))
