"""Approximate quantiles stay within a hundredth of the rank asked for."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from areastats.operators import summaries
from areastats.plans import benefits, income
from areastats.sources.tables import read_table


def assert_close_ranks(rows, found):
    """``rows`` holds ``(group, value, weight)`` and ``found`` ``(group, p, value)``."""
    groups = {}
    for group, value, weight in rows:
        groups.setdefault(group, []).append((value, weight))
    assert {g for g, *_ in found} == groups.keys()
    for group, p, value in found:
        values, weights = np.array(groups[group]).T
        assert value in values
        total = weights.sum()
        assert weights[values < value].sum() <= (p + 0.01) * total and weights[values <= value].sum() >= (p - 0.01) * total


@pytest.mark.parametrize("shape", ["spread", "one value", "heavy"])
def test_ranks_with_many_reductions(spark, monkeypatch, shape):
    monkeypatch.setattr(summaries, "TASK_ROWS", 3000)
    rng = np.random.default_rng(6)
    rows = []
    for i in range(60_000):
        group = None if i % 11 == 0 else int(rng.random() < 0.1)
        value = 5.0 if shape == "one value" and rng.random() < 0.6 else float(rng.lognormal(3, 2))
        rows.append((group, value, float(rng.pareto(1.2) + 0.1) if shape == "heavy" else float(rng.integers(1, 9))))
    extra = [(7, None, 1.0), (7, 1.0, 0.0), (8, 2.0, 3.0)]
    table = spark.createDataFrame(rows + extra, "g int, v double, w double").repartition(6)
    levels = (0.05, 0.5, 0.9)
    found = summaries.approximate_quantiles(table, "v", "w", levels, ["g"]).collect()
    assert len(found) == 4 * len(levels)
    assert_close_ranks([*rows, (8, 2.0, 3.0)], [tuple(r) for r in found])


def test_reports_within_their_bounds(spark, sf001):
    households = benefits.recipient_households(read_table(spark, sf001, "households")).where("household_market_income is not null and household_weight > 0")
    rows = households.select("congressional_district_geoid", "household_market_income", "household_weight").collect()
    medians = benefits.approx_district_median_income(spark, sf001).collect()
    assert_close_ranks([tuple(r) for r in rows], [(r[0], 0.5, r[1]) for r in medians])
    people = income.in_period(read_table(spark, sf001, "person_month")).where((F.col("snap") > 0) & F.col(income.GROSS).isNotNull() & (F.col("weight") > 0))
    deciles = income.approx_income_ratio_quantiles(spark, sf001).collect()
    assert [r["p"] for r in sorted(deciles)] == [i / 10 for i in range(1, 10)]
    assert_close_ranks([(0, *r) for r in people.select(income.GROSS, "weight").collect()], [(0, *r) for r in deciles])
