"""Levy reports against reference SQL, known answers and approximation bounds."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from areastats.plans import levy, levy_sql
from areastats.sources import schemas
from tests.oracle import assert_frames_match, duck, spark_pdf

CASES = [
    (levy.threshold_impact, levy_sql.THRESHOLD_IMPACT, ["threshold", "constituency_name"]),
    (levy.household_impact, levy_sql.HOUSEHOLD_IMPACT, ["threshold", "constituency_name"]),
    (levy.rank_constituencies, levy_sql.RANK_CONSTITUENCIES, ["threshold", "constituency_name"]),
    (levy.sales_concentration, levy_sql.SALES_CONCENTRATION, ["threshold"]),
    (levy.current_sales_upsert, levy_sql.CURRENT_SALES_UPSERT, ["transaction_id"]),
    (levy.geocode_sales, levy_sql.GEOCODE_SALES, ["transaction_id", "pcon"]),
    (levy.high_value_sales, levy_sql.HIGH_VALUE_SALES, ["transaction_id", "pcon"]),
    (levy.threshold_sensitivity, levy_sql.THRESHOLD_SENSITIVITY, ["threshold"]),
    (levy.threshold_overview, levy_sql.THRESHOLD_OVERVIEW, ["threshold"]),
    (levy.postcode_match_report, levy_sql.POSTCODE_MATCH_REPORT, None),
    (levy.census_household_totals, levy_sql.CENSUS_HOUSEHOLD_TOTALS, ["constituency_code", "constituency_name"]),
    (levy.load_postcode_lookup, levy_sql.LOAD_POSTCODE_LOOKUP, ["pcds", "pcon"]),
    (levy.regional_impact, levy_sql.REGIONAL_IMPACT, ["threshold", "region"]),
    (
        levy.threshold_impact_by_region_and_type,
        levy_sql.THRESHOLD_IMPACT_BY_REGION_AND_TYPE,
        ["threshold", "region", "property_type"],
    ),
    (levy.threshold_impact_by_tenure, levy_sql.THRESHOLD_IMPACT_BY_TENURE, ["threshold", "property_type", "duration"]),
    (levy.monthly_high_value_sales, levy_sql.MONTHLY_HIGH_VALUE_SALES, ["sale_month"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql, key):
    data_dir = request.getfixturevalue(which)
    got = spark_pdf(job(spark, data_dir))
    want = duck(data_dir, sql)
    assert_frames_match(got, want, key)


def _sale(tid, price, postcode, status="A", published=dt.datetime(2025, 1, 20)):
    return (tid, price, "2024-06-01 00:00", postcode, "D", "N", "F", "1", None, None, None,
            "TOWN", "DISTRICT", "COUNTY", "A", status, published)


def test_known_impact_by_tenure(spark):
    # Prices are uprated by 154.030 / 148.743; a sale without a postcode or a tenure counts too.
    kinds = [("t1", 1448514, "F"), ("t2", 2000000, "F"), ("t3", 100000, "F"), ("t4", 100000, "L"), ("t5", 3000000, None)]
    rows = [(*(sale := _sale(t, price, None))[:6], tenure, *sale[7:]) for t, price, tenure in kinds]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in levy.impact_by_tenure(spark.createDataFrame(rows, schemas.PROPERTY_SALES)).collect()}
    assert got == {
        (1500000, "D", "F"): (3, 2, pytest.approx(200 / 3), 1785545.0, 1785545.0, 4000),
        (2000000, "D", "F"): (3, 1, pytest.approx(100 / 3), 2071089.0, 2071089.0, 2000),
        (1500000, "D", "L"): (1, 0, 0.0, None, None, 0),
        (2000000, "D", "L"): (1, 0, 0.0, None, None, 0),
        (1500000, "D", None): (1, 1, 100.0, 3106634.0, 3106634.0, 2000),
        (2000000, "D", None): (1, 1, 100.0, 3106634.0, 3106634.0, 2000),
    }


def test_known_area_impact(spark):
    sales = spark.createDataFrame(
        [
            _sale("t1", 1448513, "AA1 1AA"),
            _sale("t2", 1448514, "AA1 1AA"),
            _sale("t3", 2000000, " aa1 1aa\t"),
            _sale("t4", 3000000, "BB2 2BB"),
            _sale("t5", 5000000, None),
            _sale("t6", 5000000, "CC3 3CC"),
            _sale("t7", 5000000, "DD4 4DD"),
            _sale("t8", 5000000, "AA11AA"),
            _sale("t9", 9000000, "AA1 1AA"),
            _sale("t9", 9000000, "AA1 1AA", "D", dt.datetime(2025, 2, 20)),
        ],
        schemas.PROPERTY_SALES,
    )
    postcodes = spark.createDataFrame(
        [("AA1 1AA", "E1"), ("BB2 2BB", "E2"), ("CC3 3CC", None), ("DD4 4DD", "E9")], "pcds string, pcon string"
    )
    names = spark.createDataFrame([("E1", "Alpha"), ("E2", "Beta"), ("E3", "Gamma")], schemas.CONSTITUENCIES)
    census = spark.createDataFrame(
        [("E1", "Alpha", "One person", 100), ("E1", "Alpha", "Family", 200), ("E1", "Alpha", "Does not apply", 999)],
        schemas.HOUSEHOLD_CENSUS,
    )
    rows = levy.impact_by_area(sales, postcodes, names, census, thresholds=(1_500_000,)).collect()
    got = {r["constituency_name"]: r.asDict() for r in rows}
    assert set(got) == {"Alpha", "Beta"}
    a, b = got["Alpha"], got["Beta"]
    assert (a["num_sales"], a["mean_price"], a["median_price"], a["total_value"]) == (2, 1785545, 1785545, 3571090)
    assert (a["estimated_annual_revenue"], a["total_households"], a["pct_households_affected"]) == (4000, 300, 0.667)
    assert (b["num_sales"], b["mean_price"], b["total_value"]) == (1, 3106634, 3106634)
    assert b["total_households"] is None and b["pct_households_affected"] is None


def test_changes_resolve_before_price_and_year_tests(spark):
    jan, feb = dt.datetime(2025, 1, 20), dt.datetime(2025, 2, 20)
    sales = spark.createDataFrame(
        [
            _sale("down", 3000000, "AA1 1AA", "A", jan),
            _sale("down", 1000000, "AA1 1AA", "C", feb),  # a change below the threshold removes the sale
            _sale("up", 1000000, "AA1 1AA", "A", jan),
            _sale("up", 3000000, "AA1 1AA", "C", feb),  # a change above it adds the sale
            _sale("gone", 3000000, "AA1 1AA", "A", jan),
            _sale("gone", 3000000, "AA1 1AA", "D", feb),
            _sale("tie", 3000000, "AA1 1AA", "A", jan),
            _sale("tie", 3000000, "AA1 1AA", "D", jan),  # same publication time: the delete wins
            _sale("copy", 4000000, "AA1 1AA", "A", jan),
            _sale("copy", 4000000, "AA1 1AA", "A", jan),  # an identical copy counts once
        ],
        schemas.PROPERTY_SALES,
    )
    postcodes = spark.createDataFrame([("AA1 1AA", "E1")], "pcds string, pcon string")
    names = spark.createDataFrame([("E1", "Alpha")], schemas.CONSTITUENCIES)
    hit = levy.geocoded_sales(sales, postcodes, names, min_price=min(levy.LEVY_THRESHOLDS))
    assert sorted(r["transaction_id"] for r in hit.collect()) == ["copy", "up"]


def test_upsert_order_independent(spark, sf001):
    sales = spark.read.parquet(f"{sf001}/property_sales.parquet")
    once = levy.current_sales(sales, sales.columns)
    twice = levy.current_sales(sales.unionByName(sales.orderBy(F.rand(7))), sales.columns)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_approximations_within_bounds(spark, sf001):
    exact = spark_pdf(levy.geocode_sales(spark, sf001)).dropna(subset=["constituency_name"])
    by_area = exact.groupby("constituency_name")
    distinct = by_area.postcode_key.nunique()
    counts = by_area.size()
    for r in levy.approx_distinct_postcodes_by_area(spark, sf001).collect():
        want = distinct[r["constituency_name"]]
        assert abs(r["postcodes"] - want) <= 0.05 * want
        assert r["sales"] == counts[r["constituency_name"]]
    hv = spark_pdf(levy.geocode_sales(spark, sf001).join(
        levy.sales_of_year(spark.read.parquet(f"{sf001}/property_sales.parquet")).select("transaction_id", "uprated_price"),
        "transaction_id")).dropna(subset=["constituency_name"])
    for r in levy.approx_median_price_by_area(spark, sf001).collect():
        prices = hv.loc[hv.constituency_name == r["constituency_name"], "uprated_price"]
        assert r["num_sales"] == len(prices)
        assert (prices < r["median_price"]).sum() <= 0.51 * len(prices)
        assert (prices <= r["median_price"]).sum() >= 0.49 * len(prices)


def test_search_and_lookup(spark, sf001):
    got = levy.search_constituencies(spark, sf001, ["an", "North", "x", ""]).collect()
    names = [r["PCON24NM"] for r in spark.read.parquet(f"{sf001}/constituencies.parquet").collect()]
    for q in ["an", "North"]:
        want = sorted(n for n in names if q.lower() in n.lower())[:5]
        assert [r["PCON24NM"] for r in sorted(got, key=lambda r: r["position"]) if r["query"] == q] == want
    assert not [r for r in got if r["query"] in ("x", "")]
    impact = levy.threshold_impact(spark, sf001)
    some = impact.select("constituency_name").first()[0]
    code = spark.read.parquet(f"{sf001}/constituencies.parquet").where(F.col("PCON24NM") == some).first()[0]
    picked = levy.lookup_areas(spark, sf001, [code, some, "no such place"]).collect()
    assert picked and all(r["constituency_name"] == some for r in picked)
    assert len(picked) == impact.where(F.col("constituency_name") == some).count()


def test_keyed_json_round_trip(spark, sf001):
    import json

    impact = {(r["threshold"], r["constituency_name"]): r for r in levy.threshold_impact(spark, sf001).collect()}
    for row in levy.keyed_impact_json(spark, sf001).collect():
        doc = json.loads(row["doc"])
        assert list(doc) == sorted(doc, key=lambda s: s.encode())
        for name, v in doc.items():
            r = impact[(row["threshold"], name)]
            assert v["num"] == r["num_sales"] and v["rev"] == r["estimated_annual_revenue"]
            assert (v["pct"] is None and r["pct_households_affected"] is None) or math.isclose(
                v["pct"], r["pct_households_affected"]
            )


@pytest.mark.parametrize("name,sql,key", [
    ("search_constituencies", levy_sql.SEARCH_CONSTITUENCIES, ["query", "position"]),
    ("lookup_areas", levy_sql.LOOKUP_AREAS, ["threshold", "constituency_name"]),
])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_more_reference_sql(spark, request, which, name, sql, key):
    data_dir = request.getfixturevalue(which)
    got = spark_pdf(getattr(levy, name)(spark, data_dir))
    want = duck(data_dir, sql)
    assert_frames_match(got, want, key)
