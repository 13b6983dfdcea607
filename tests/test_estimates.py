"""Survey estimates, price index, revisions and reference table: reference SQL, laws and hand-worked cases."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from areastats.plans import estimates, estimates_sql, levy, prices, revisions, revisions_sql
from areastats.sources import schemas
from areastats.sources.tables import read_table
from tests.oracle import assert_frames_match, duck, spark_pdf

GEOID = "congressional_district_geoid"
CASES = [
    (estimates.district_benefit_error_margins, estimates_sql.DISTRICT_BENEFIT_ERROR_MARGINS, [GEOID]),
    (estimates.recipients_at_risk_by_district, estimates_sql.RECIPIENTS_AT_RISK_BY_DISTRICT, [GEOID]),
    (estimates.state_income_curve, estimates_sql.STATE_INCOME_CURVE, ["person_id"]),
    (revisions.levy_revisions_by_release, revisions_sql.LEVY_REVISIONS_BY_RELEASE, ["release", "threshold"]),
    (revisions.levy_housing_stock_estimate, revisions_sql.LEVY_HOUSING_STOCK_ESTIMATE, ["threshold", "constituency_name"]),
    (revisions.constituency_reference, revisions_sql.CONSTITUENCY_REFERENCE, ["code"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_equals_reference_sql(spark, request, job, sql, key, which):
    data_dir = request.getfixturevalue(which)
    assert_frames_match(spark_pdf(job(spark, data_dir)), duck(data_dir, sql), key)


def households(spark, rows):
    return spark.createDataFrame([(i, w, geoid, 1, 0.0, snap) for i, (geoid, w, snap) in enumerate(rows)], schemas.TABLES["households"])


def test_error_margins_by_hand(spark):
    rows = [(101, 2.0, 10.0), (101, 1.0, 0.0), (101, 3.0, None), (102, 1.0, 20.0), (103, 1.0, 0.0), (None, 9.0, 9.0)]
    for scale in (1.0, 1e-6, 1e9):
        table = households(spark, [(g, w * scale, s) for g, w, s in rows])
        found = {r[GEOID]: r for r in estimates.error_margins(table, target=80).collect()}
        assert found.keys() == {101, 102}
        first = found[101]  # weighted benefits 20, 0 and 0; all districts together have 40
        assert (first["households"], first["recipient_households"]) == (3, 1)
        assert math.isclose(first["effective_recipients"], 1) and math.isclose(first["total_weighted_snap"], 40)
        assert math.isclose(first["std_error"], 2 * math.sqrt(3 / 2 * ((20 - 20 / 3) ** 2 + 2 * (20 / 3) ** 2)))
        assert math.isclose(first["relative_error"], first["std_error"] / 40)
        assert found[102]["std_error"] is None


def test_smoothed_benefits_laws(spark, sf001):
    table = read_table(spark, sf001, "households")
    one, other = (
        estimates.smoothed_benefits(t).orderBy(GEOID).toPandas() for t in (table, table.withColumn("household_weight", F.col("household_weight") * 7.5))
    )
    assert np.allclose(one["households"] * 7.5, other["households"])
    for c in ("direct_mean", "smoothed_mean", "total_weighted_snap"):
        assert np.allclose(one[c], other[c], rtol=1e-9)
    assert math.isclose(one["total_weighted_snap"].sum(), estimates.NATIONAL_BENEFIT_TOTAL)
    assert one["smoothed_mean"].std() < one["direct_mean"].std()


def test_shrunken_means_solve_their_equation():
    rng = np.random.default_rng(4)
    mean, size, q = rng.normal(100, 20, 40), rng.uniform(50, 500, 40), rng.uniform(500, 2000, 40)
    squares = 9e5
    steady = estimates.shrunken_means(mean, size, q, squares, True)
    own = squares / (size - q / size).sum() * q / size**2
    # Recover the spread from how far the means moved and put it into the equation.
    best = min(np.linspace(mean.min(), mean.max(), 20001), key=lambda common: (own * (steady - common) / (mean - steady)).std())
    spread = np.median(own * (steady - best) / (mean - steady))
    share = 1 / (spread + own)
    assert math.isclose((share * (mean - (share * mean).sum() / share.sum()) ** 2).sum(), 39, rel_tol=1e-2)
    assert np.array_equal(estimates.shrunken_means(mean, size, q, 0.0, True), mean)
    same = estimates.shrunken_means(np.full(3, 5.0), np.ones(3), np.ones(3) / 2, 1.0, True)
    assert np.allclose(same, 5)


def sales_table(spark, rows):
    """Records from ``(id, price, date, district, type, status, day of publication)``; everything else is filler."""
    filler = dict.fromkeys(schemas.PROPERTY_SALES.names, "x") | {"ppd_category": "A"}
    records = [
        filler | dict(zip(("transaction_id", "price", "date", "district", "property_type", "record_status"), r)) | {"published_at": dt.datetime(*r[6])}
        for r in rows
    ]
    return spark.createDataFrame([tuple(r[n] for n in schemas.PROPERTY_SALES.names) for r in records], schemas.PROPERTY_SALES)


def index_of(spark, rows, base="2024-01"):
    table = sales_table(spark, [(f"t{i}", p, f"{m}-05 00:00", d, t, "A", (2024, 12, 1)) for i, (p, m, d, t) in enumerate(rows)])
    return {r["month"]: (r["num_sales"], r["price_index"]) for r in prices.price_index(table, base).collect()}


def test_price_index_laws(spark):
    rng = np.random.default_rng(2)
    months = [f"2024-{m:02d}" for m in range(1, 7)]
    rows = [(int(rng.uniform(5e4, 2e6)), months[rng.integers(5)], f"d{rng.integers(4)}", "DSTF"[rng.integers(3)]) for _ in range(150)]
    found = index_of(spark, rows)
    # The same fit with a column for every stratum and month.
    strata = sorted({r[2:] for r in rows})
    matrix = np.array([[r[2:] == s for s in strata] + [r[1] == m for m in months[1:5]] for r in rows], float)
    levels = np.linalg.lstsq(matrix, np.log([r[0] for r in rows]), rcond=None)[0][len(strata) :]
    assert np.allclose([found[m][1] for m in months[:5]], 100 * np.exp([0, *levels]))
    assert sum(n for n, _ in found.values()) == 150
    changed = index_of(spark, [(p * 10 * (3 if m == "2024-03" else 1), m, d, t) for p, m, d, t in rows] + [(777, "2024-02", "alone", "D")])
    for m, (_, value) in found.items():
        assert math.isclose(changed[m][1], value * (3 if m == "2024-03" else 1), rel_tol=1e-9)
    # A month with strata of its own, and a base without a sale.
    apart = index_of(spark, rows + [(100, "2023-01", "far", "D"), (200, "2023-02", "far", "D")])
    assert apart["2023-01"] == (1, None) and apart["2023-02"] == (1, None) and apart["2024-01"][1] == 100
    assert {value for _, value in index_of(spark, rows, "1999-01").values()} == {None}


def test_revisions_follow_each_release(spark, sf001):
    rows = [
        ("a", 3_000_000, "2024-02-01 00:00", "d", "D", "A", (2024, 3, 31, 23, 59)), ("a", 100, "2024-02-01 00:00", "d", "D", "C", (2024, 5, 1)),
        ("b", 1_600_000, "2024-02-01 00:00", "d", "D", "A", (2024, 5, 2)), ("b", 1_600_000, "2024-02-01 00:00", "d", "D", "A", (2024, 5, 2)),
        ("b", 1, "2024-02-01 00:00", "d", "D", "D", (2024, 7, 2)), ("c", 1, "2023-02-01 00:00", "d", "D", "A", (2024, 6, 2)),
    ]
    found = sorted(tuple(r)[:5] for r in revisions.revisions_by_release(sales_table(spark, rows)).collect())
    low, high = 1_500_000, 2_000_000
    assert found == [
        ("2024-03", low, 1, 0, 1), ("2024-03", high, 1, 0, 1), ("2024-05", low, 1, 1, 1), ("2024-05", high, 0, 1, 0),
        ("2024-06", low, 0, 0, 1), ("2024-06", high, 0, 0, 0), ("2024-07", low, 0, 1, 0), ("2024-07", high, 0, 0, 0),
    ]
    last = revisions.levy_revisions_by_release(spark, sf001).groupBy("threshold").agg(F.max_by("sales_above", "release"))
    overview = levy.threshold_overview(spark, sf001).select("threshold", "sales_above")
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, overview.collect()))
