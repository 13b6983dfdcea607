"""Reports built on the district report, checked against pandas over the same report."""

from __future__ import annotations

import math

import pytest

from areastats.plans import benefits
from tests.oracle import spark_pdf


@pytest.fixture(scope="module")
def report(spark, sf001):
    return spark_pdf(benefits.benefits_by_district(spark, sf001))


def test_state_totals(spark, sf001, report):
    got = spark_pdf(benefits.state_benefit_totals(spark, sf001)).set_index("state_fips")
    want = report.groupby("state_fips").agg(p=("snap_population", "sum"), n=("state_fips", "size"))
    want["t"] = report.groupby("state_fips").total_weighted_snap.sum(min_count=1)
    for s, row in want.iterrows():
        if math.isnan(row.t):
            assert math.isnan(got.loc[s, "total_weighted_snap"])
            continue
        assert got.loc[s, "total_weighted_snap"] == pytest.approx(row.t)
        assert got.loc[s, "snap_billions"] == pytest.approx(row.t / 1e9)
        assert got.loc[s, "districts"] == row.n


def test_top_and_bottom(spark, sf001, report):
    r = report.dropna(subset=["total_weighted_snap"])
    top = r.sort_values(["total_weighted_snap", "congressional_district_geoid"], ascending=[False, True]).head(10)
    got = spark_pdf(benefits.top_districts(spark, sf001)).sort_values("rank")
    assert list(got.congressional_district_geoid) == list(top.congressional_district_geoid)
    assert list(got["rank"]) == list(range(1, 11))
    first = got.iloc[0]
    assert first.label == "$%.1fM" % round(first.snap_millions, 1)
    bottom = r.sort_values(["total_weighted_snap", "congressional_district_geoid"]).head(10)
    got_b = spark_pdf(benefits.bottom_districts(spark, sf001)).sort_values("rank")
    assert list(got_b.congressional_district_geoid) == list(bottom.congressional_district_geoid)


def test_labels_and_scale(spark, sf001, report):
    labels = spark_pdf(benefits.metric_labels(spark, sf001)).set_index("congressional_district_geoid")
    for _, row in report.iterrows():
        lab = labels.loc[row.congressional_district_geoid]
        if row.total_weighted_snap is None or math.isnan(row.total_weighted_snap):
            assert lab.snap_label is None
        else:
            assert lab.snap_label.startswith("$") and lab.snap_label.endswith("M")
        assert lab.households_label == f"{round(row.household_weight):,}"
    scaled = spark_pdf(benefits.scale_metric(spark, sf001))
    vals = scaled.scaled.dropna()
    assert vals.min() == pytest.approx(0.0) and vals.max() == pytest.approx(1.0)


def test_summary_and_low(spark, sf001, report):
    s = benefits.district_summary_stats(spark, sf001).first()
    assert s["districts"] == len(report)
    assert s["total_snap"] == pytest.approx(benefits.NATIONAL_BENEFIT_TOTAL)
    assert s["avg_pct_under_18"] == pytest.approx(report.pct_under_18.mean())
    assert s["low_snap_districts"] == int((report.total_weighted_snap < 1000).sum())
    low = benefits.low_spending_districts(spark, sf001).count()
    assert low == s["low_snap_districts"]


def test_per_capita(spark, sf001, report):
    got = spark_pdf(benefits.per_capita_benefit(spark, sf001)).set_index("congressional_district_geoid")
    for _, row in report.iterrows():
        want = row.total_weighted_snap / row.snap_population if row.snap_population > 0 and not math.isnan(
            row.total_weighted_snap) else 0.0
        assert got.loc[row.congressional_district_geoid, "annual_per_recipient"] == pytest.approx(want)
        assert got.loc[row.congressional_district_geoid, "monthly_per_recipient"] == pytest.approx(want / 12)


def test_top_states_named(spark, sf001):
    got = spark_pdf(benefits.top_states(spark, sf001))
    assert list(got["rank"]) == list(range(1, len(got) + 1))
    assert got.state_name.notna().all()
    assert all(lbl.startswith("$") and lbl.endswith("B") for lbl in got.label.dropna())


def test_export_rows(spark, sf001, report):
    got = spark_pdf(benefits.district_report_export(spark, sf001))
    assert list(got.columns) == benefits.REPORT_COLUMNS + ["geoid_text"]
    assert all(len(t) == 4 and int(t) == g for t, g in zip(got.geoid_text, got.congressional_district_geoid))


SQL_CASES = [
    ("state_benefit_totals", "STATE_BENEFIT_TOTALS", ["state_fips"]),
    ("state_recipient_profile", "STATE_RECIPIENT_PROFILE", ["state_fips"]),
    ("district_summary_stats", "DISTRICT_SUMMARY_STATS", None),
    ("low_spending_districts", "LOW_SPENDING_DISTRICTS", ["congressional_district_geoid", "state_fips"]),
    ("per_capita_benefit", "PER_CAPITA_BENEFIT", ["congressional_district_geoid", "state_fips"]),
    ("top_districts", "TOP_DISTRICTS", ["rank"]),
    ("bottom_districts", "BOTTOM_DISTRICTS", ["rank"]),
    ("scale_metric", "SCALE_METRIC", ["congressional_district_geoid", "state_fips"]),
    ("district_report_export", "DISTRICT_REPORT_EXPORT", ["congressional_district_geoid", "state_fips"]),
    ("top_states", "TOP_STATES", ["rank"]),
    ("validate_microdata", "VALIDATE_MICRODATA", ["check_name"]),
]


@pytest.mark.parametrize("name,sql,key", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reports_match_reference_sql(spark, request, which, name, sql, key):
    from areastats.plans import benefits_sql, checks
    from tests.oracle import assert_frames_match, duck

    data_dir = request.getfixturevalue(which)
    job = getattr(checks, name) if name == "validate_microdata" else getattr(benefits, name)
    got = spark_pdf(job(spark, data_dir))
    want = duck(data_dir, getattr(benefits_sql, sql))
    assert_frames_match(got, want, key)
