"""Microdata checks and sales ingest, against brute-force counts."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd

from areastats.plans import checks
from areastats.sources import schemas


def test_microdata_checks_brute_force(spark, odd, scratch_dir):
    hh = pd.read_parquet(f"{odd}/households.parquet")
    pp = pd.read_parquet(f"{odd}/persons.parquet")
    got = {r["check_name"]: r["rows"] for r in checks.validate_microdata(spark, odd).collect()}
    hh_key = hh.astype(str)
    pp_key = pp.astype(str)
    distinct_hh = hh_key.drop_duplicates()
    want = {
        "households_repeated_identical": len(hh) - len(distinct_hh),
        "households_conflicting_id": int((distinct_hh.groupby("household_id").size() > 1).sum()),
        "households_null_geoid": int(hh.congressional_district_geoid.isna().sum()),
        "households_nonpositive_weight": int((hh.household_weight.isna() | (hh.household_weight <= 0)).sum()),
        "households_bad_income": int(hh.household_market_income.isna().sum()),
        "households_bad_snap": int(hh.snap.isna().sum()),
        "households_without_persons": len(set(hh.household_id) - set(pp.person_household_id)),
        "persons_repeated_identical": len(pp) - len(pp_key.drop_duplicates()),
        "persons_orphan": int((~pp.person_household_id.isin(set(hh.household_id))).sum()),
        "persons_null_age": int(pp.age.isna().sum()),
    }
    assert got == want
    hh_df = spark.read.parquet(f"{odd}/households.parquet")
    pp_df = spark.read.parquet(f"{odd}/persons.parquet")
    checks.write_quarantine(hh_df, pp_df, f"{scratch_dir}/quarantine")
    orphans = spark.read.parquet(f"{scratch_dir}/quarantine/persons").count()
    assert orphans == want["persons_orphan"]
    failing = spark.read.parquet(f"{scratch_dir}/quarantine/households")
    assert failing.where("reason IS NULL").count() == 0 and failing.count() > 0


def _row(tid="{0A1B2C3D-0000-0000-1111-222233334444}", price=250000, date="2024-02-29 00:00", **kw):
    base = dict(transaction_id=tid, price=price, date=date, postcode="AB1 2CD", property_type="D", old_new="N",
                duration="F", paon="12", saon=None, street=None, locality=None, town="TOWN", district="DIST",
                county="COUNTY", ppd_category="A", record_status="A", published_at=dt.datetime(2024, 3, 20))
    base.update(kw)
    return tuple(base[f] for f in schemas.PROPERTY_SALES.fieldNames())
