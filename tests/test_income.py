"""Income curves and shares, against reference SQL and known answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from areastats.plans import income, income_sql
from areastats.sources import schemas
from tests.oracle import assert_frames_match, duck, spark_pdf

CASES = [
    (income.recipient_income_curve, income_sql.RECIPIENT_INCOME_CURVE, ["person_id"]),
    (income.benefit_income_curve, income_sql.BENEFIT_INCOME_CURVE, ["unit_id"]),
    (income.recipient_share_above, income_sql.RECIPIENT_SHARE_ABOVE, ["threshold"]),
    (income.benefit_share_above, income_sql.BENEFIT_SHARE_ABOVE, ["threshold"]),
    (income.benefits_by_income, income_sql.BENEFITS_BY_INCOME, ["threshold"]),
    (income.high_income_recipient_profile, income_sql.HIGH_INCOME_RECIPIENT_PROFILE, None),
    (income.income_band_totals, income_sql.INCOME_BAND_TOTALS, ["band"]),
    (income.read_microdata_period, income_sql.READ_MICRODATA_PERIOD, ["person_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql, key):
    data_dir = request.getfixturevalue(which)
    got = spark_pdf(job(spark, data_dir))
    want = duck(data_dir, sql)
    assert_frames_match(got, want, key)


def mini_units(spark):
    rows = [
        (1, "2025-10", 10.0, 300.0, 0.5, 0.4),
        (2, "2025-10", 20.0, 100.0, 1.3, 1.0),
        (3, "2025-10", 10.0, 200.0, 1.3, 1.0),
        (4, "2025-10", 5.0, 200.0, 2.0, 1.9),
        (5, "2025-10", 5.0, 400.0, 2.5, 2.4),
        (6, "2025-10", 50.0, 0.0, 3.0, 2.9),
        (7, "2025-09", 50.0, 900.0, 3.0, 2.9),
    ]
    return spark.createDataFrame(rows, schemas.UNIT_MONTH)


def test_known_curves_and_shares(spark):
    units = mini_units(spark)
    as_persons = units.withColumnRenamed("unit_id", "person_id").withColumns(
        {"has_usda_elderly_disabled": F.lit(None).cast("boolean"), "ssi": F.lit(0.0)}
    )
    w1 = [r["cumsum_pct"] for r in income.recipient_curve(as_persons).orderBy("income_pct", "person_id").collect()]
    assert w1 == pytest.approx([20, 60, 80, 90, 100])
    w2 = [r["cumsum_pct"] for r in income.benefit_curve(units).orderBy("income_pct", "unit_id").collect()]
    assert w2 == pytest.approx([30, 50, 70, 80, 100])
    rec = {r["threshold"]: r["share"] for r in income.recipient_shares(as_persons).collect()}
    ben = {r["threshold"]: r["share"] for r in income.benefit_shares(units).collect()}
    assert rec[1.3] == pytest.approx(0.2) and rec[2.0] == pytest.approx(0.1)
    assert ben[1.3] == pytest.approx(0.3) and ben[2.0] == pytest.approx(0.2)


def test_curve_laws(spark, sf001):
    rows = income.recipient_income_curve(spark, sf001).orderBy("income_pct", "person_id").collect()
    values = [r["cumsum_pct"] for r in rows]
    assert all(b >= a - 1e-9 for a, b in zip(values, values[1:]))
    assert values[-1] == pytest.approx(100.0)


def test_heavy_tie_is_split(spark):
    """One ratio shared by most rows still gives an exact curve."""
    rows = [(i, "2025-10", 1.0 + (i % 3), 10.0, 1.0 if i % 10 else 0.5 + i / 1000, 1.0) for i in range(1, 3001)]
    units = spark.createDataFrame(rows, schemas.UNIT_MONTH)
    got = income.benefit_curve(units).orderBy("income_pct", "unit_id").collect()
    ordered = sorted(rows, key=lambda r: (r[4], r[0]))
    total = sum(r[2] * r[3] for r in ordered)
    run, want = 0.0, []
    for r in ordered:
        run += r[2] * r[3]
        want.append(100 * run / total)
    assert [r["cumsum_pct"] for r in got] == pytest.approx(want)


def test_deciles_within_tolerance(spark, sf001):
    pm = income.in_period(spark.read.parquet(f"{sf001}/person_month.parquet"))
    pdf = pm.where("snap > 0 AND weight > 0 AND NOT isnan(snap_gross_income_fpg_ratio)").toPandas()
    pdf = pdf.dropna(subset=["snap_gross_income_fpg_ratio"])
    total = pdf.weight.sum()
    for r in income.approx_income_ratio_quantiles(spark, sf001).collect():
        below = pdf.loc[pdf.snap_gross_income_fpg_ratio < r["ratio"], "weight"].sum()
        at = pdf.loc[pdf.snap_gross_income_fpg_ratio <= r["ratio"], "weight"].sum()
        assert below <= (r["p"] + 0.01) * total and at >= (r["p"] - 0.01) * total
