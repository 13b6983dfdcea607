"""District report and the reports built on it, against reference SQL and known answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from areastats.plans import benefits, benefits_sql
from areastats.sources import schemas
from tests.oracle import assert_frames_match, duck, spark_pdf

CASES = [
    (benefits.benefits_by_district, benefits_sql.DISTRICT_REPORT, ["congressional_district_geoid", "state_fips"]),
    (benefits.household_member_rollup, benefits_sql.HOUSEHOLD_MEMBER_ROLLUP, ["household_id"]),
    (benefits.district_recipient_totals, benefits_sql.DISTRICT_RECIPIENT_TOTALS, ["congressional_district_geoid", "state_fips"]),
    (benefits.district_weighted_median_income, benefits_sql.DISTRICT_WEIGHTED_MEDIAN_INCOME, ["congressional_district_geoid"]),
    (benefits.approx_district_median_income, benefits_sql.DISTRICT_WEIGHTED_MEDIAN_INCOME, ["congressional_district_geoid"]),
    (benefits.district_median_income_midpoint, benefits_sql.DISTRICT_MEDIAN_INCOME_MIDPOINT, ["congressional_district_geoid"]),
    (benefits.calibrate_district_benefits, benefits_sql.CALIBRATE_DISTRICT_BENEFITS, ["congressional_district_geoid"]),
    (benefits.districts_with_recipients, benefits_sql.DISTRICTS_WITH_RECIPIENTS, ["congressional_district_geoid"]),
    (benefits.district_geoid_keys, benefits_sql.DISTRICT_GEOID_KEYS, ["congressional_district_geoid"]),
    (benefits.district_income_deciles, benefits_sql.DISTRICT_INCOME_DECILES, ["congressional_district_geoid", "p"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql, key):
    data_dir = request.getfixturevalue(which)
    got = spark_pdf(job(spark, data_dir))
    want = duck(data_dir, sql)
    assert_frames_match(got, want, key)


def mini_tables(spark):
    households = spark.createDataFrame(
        [
            (1, 10.0, 601, 6, 10000.0, 1200.0),
            (2, 30.0, 601, 6, 20000.0, 600.0),
            (3, 5.0, 601, 6, 90000.0, 0.0),
            (4, 2.5, 612, 6, 0.0, 2400.0),
            (5, 4.0, 201, 2, 70000.0, 0.0),
            (6, 2.0, 1101, 11, 5000.0, 2000.0),
            (6, 2.0, 1101, 11, 5000.0, 2000.0),
        ],
        schemas.HOUSEHOLDS,
    )
    persons = spark.createDataFrame(
        [
            (1, 1, 17.0, 0.0),
            (2, 1, 18.0, 10000.0),
            (3, 2, 65.0, 0.0),
            (4, 3, 40.0, 90000.0),
            (5, 4, 64.0, 0.0),
            (6, 5, 30.0, 70000.0),
            (7, 99, 10.0, 0.0),
            (7, 99, 10.0, 0.0),
            (2, 1, 18.0, 10000.0),
        ],
        schemas.PERSONS,
    )
    return households, persons


def test_known_district_report(spark):
    households, persons = mini_tables(spark)
    report = benefits.district_report(households, persons, target=80_000)
    rows = {r["congressional_district_geoid"]: r.asDict() for r in report.collect()}
    assert set(rows) == {201, 601, 612, 1101}
    d601 = rows[601]
    assert d601["snap_population"] == 50 and d601["snap_under_18"] == 10 and d601["snap_over_65"] == 30
    assert d601["snap_employed"] == 10 and d601["household_weight"] == 45
    assert d601["median_household_income"] == 20000 and d601["total_weighted_snap"] == pytest.approx(60000)
    assert d601["one_sum_test"] == 40 and d601["pct_under_18"] == 20 and d601["pct_over_65"] == 60
    assert d601["employment_rate"] == 20
    d612 = rows[612]
    assert d612["snap_population"] == 2.5 and d612["median_household_income"] == 0
    assert d612["total_weighted_snap"] == pytest.approx(12000) and d612["pct_under_18"] == 0
    d201 = rows[201]
    assert d201["snap_population"] == 0 and d201["household_weight"] == 4
    assert d201["median_household_income"] is None and d201["total_weighted_snap"] is None
    assert d201["pct_under_18"] is None
    d1101 = rows[1101]
    assert d1101["household_weight"] == 2 and d1101["median_household_income"] == 5000
    assert d1101["total_weighted_snap"] == pytest.approx(8000) and d1101["pct_over_65"] is None
    total = sum(r["total_weighted_snap"] or 0 for r in rows.values())
    assert total == pytest.approx(80_000)


def test_midpoint_median_known(spark):
    households, _ = mini_tables(spark)
    got = {r[0]: r[1] for r in benefits.median_income_by_district(households, "midpoint").collect()}
    assert got[601] == pytest.approx(17500)


def test_median_law_repeats_equal_weights(spark):
    """Repeating a household k times equals multiplying its weight by k."""
    rows = [(i, float(1 + i % 3), 101, 1, float(1000 * (i % 7)), 10.0) for i in range(1, 40)]
    a = spark.createDataFrame(rows, schemas.HOUSEHOLDS)
    repeated = [(i * 1000 + j, 1.0, 101, 1, inc, s) for (i, w, _, _, inc, s) in rows for j in range(int(w))]
    b = spark.createDataFrame(repeated, schemas.HOUSEHOLDS)
    ma = benefits.median_income_by_district(a).collect()[0][1]
    mb = benefits.median_income_by_district(b).collect()[0][1]
    assert ma == mb
    scaled = a.withColumn("household_weight", F.col("household_weight") * 7.5)
    assert benefits.median_income_by_district(scaled).collect()[0][1] == ma


def test_calibration_sums_to_target(spark, sf001):
    out = benefits.calibrate_district_benefits(spark, sf001)
    total = out.agg(F.sum("total_weighted_snap")).collect()[0][0]
    assert total == pytest.approx(benefits.NATIONAL_BENEFIT_TOTAL, rel=1e-12)


def test_weighted_median_of_odd_rows(spark, odd):
    from areastats.operators.weighted import weighted_median

    from areastats.sources.tables import read_table

    hh = benefits.recipient_households(read_table(spark, odd, "households"))
    got = weighted_median(hh, ["congressional_district_geoid"], "household_market_income", "household_weight")
    want = duck(odd, benefits_sql.DISTRICT_WEIGHTED_MEDIAN_INCOME)
    assert_frames_match(spark_pdf(got.withColumnRenamed("household_market_income", "median_household_income")),
                        want, ["congressional_district_geoid"])


def test_midpoint_median_of_odd_rows(spark, odd):
    from areastats.operators.weighted import weighted_median
    from areastats.sources.tables import read_table

    hh = benefits.recipient_households(read_table(spark, odd, "households"))
    got = weighted_median(hh, ["congressional_district_geoid"], "household_market_income", "household_weight",
                          method="midpoint")
    want = duck(odd, benefits_sql.DISTRICT_MEDIAN_INCOME_MIDPOINT)
    assert_frames_match(spark_pdf(got.withColumnRenamed("household_market_income", "median_household_income")),
                        want, ["congressional_district_geoid"])


def test_income_deciles_known_answer(spark):
    # Recipients weigh 1, 1, 2 and 6 at incomes 10, 20, 30 and 40: running weight 1, 2, 4, 10 of 10.
    # A non-recipient, a zero weight, a missing income and a repeated household are left out or counted once.
    households = spark.createDataFrame(
        [
            (1, 1.0, 601, 6, 10.0, 5.0),
            (2, 1.0, 601, 6, 20.0, 5.0),
            (3, 2.0, 601, 6, 30.0, 5.0),
            (3, 2.0, 601, 6, 30.0, 5.0),
            (4, 6.0, 601, 6, 40.0, 5.0),
            (5, 9.0, 601, 6, 1.0, 0.0),
            (6, 0.0, 601, 6, 2.0, 5.0),
            (7, 3.0, 601, 6, None, 5.0),
        ],
        schemas.HOUSEHOLDS,
    )
    want = {0.1: 10.0, 0.2: 20.0, 0.3: 30.0, 0.4: 30.0, 0.5: 40.0, 0.6: 40.0, 0.7: 40.0, 0.8: 40.0, 0.9: 40.0}
    got = {round(r["p"], 1): r["income"] for r in benefits.income_deciles_by_district(households).collect()}
    assert got == want
