"""Ordered statistics under skew, checked against brute force on small built tables."""

from __future__ import annotations

import math
import random
import statistics

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from areastats.operators.columns import left_lookup
from areastats.operators.impact import area_stats
from areastats.operators.ordered import running_total, values_at_cumulative
from areastats.operators.weighted import exact_median, weighted_median, weighted_quantiles


def _skewed_rows(n=4000, seed=5):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if i % 3 else rng.choice(["a", "b", "c"])
        v = 7.0 if rng.random() < 0.4 else float(rng.randint(0, 500))
        rows.append((i, g, v, float(rng.randint(1, 9)) / 4))
    return rows


def test_grouped_running_total_matches_cumsum(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "id long, g string, v double, w double")
    got = running_total(df, "w", "v", ["g"], tiebreak="id").toPandas().set_index("id")
    pdf = pd.DataFrame(rows, columns=["id", "g", "v", "w"]).sort_values(["g", "v", "id"])
    pdf["want"] = pdf.groupby("g").w.cumsum()
    pdf["total"] = pdf.groupby("g").w.transform("sum")
    for r in pdf.itertuples():
        assert got.loc[r.id, "running"] == pytest.approx(r.want)
        assert got.loc[r.id, "group_total"] == pytest.approx(r.total)


def test_exact_median_under_skew(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "id long, g string, v double, w double")
    got = {r[0]: r[1] for r in exact_median(df, ["g"], "v").collect()}
    pdf = pd.DataFrame(rows, columns=["id", "g", "v", "w"])
    want = pdf.groupby("g").v.median().to_dict()
    assert got == pytest.approx(want)


def _brute_weighted_quantile(values, weights, p):
    pairs = sorted(zip(values, weights))
    total = sum(weights)
    run = 0.0
    for v, w in pairs:
        run += w
        if run >= p * total * (1 - 1e-12):
            return v
    return pairs[-1][0]


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.integers(-5, 40), st.integers(1, 8)),
        min_size=1,
        max_size=60,
    )
)
def test_weighted_quantiles_property(spark, rows):
    df = spark.createDataFrame([(g, float(v), float(w)) for g, v, w in rows], "g int, v double, w double")
    probs = [0.1, 0.5, 0.9]
    got = {(r["g"], round(r["p"], 2)): r["v"] for r in weighted_quantiles(df, "v", "w", probs, by=["g"]).collect()}
    med = {r[0]: r[1] for r in weighted_median(df, ["g"], "v", "w").collect()}
    for g in {r[0] for r in rows}:
        vals = [float(v) for gg, v, _ in rows if gg == g]
        ws = [float(w) for gg, _, w in rows if gg == g]
        for p in probs:
            assert got[(g, p)] == _brute_weighted_quantile(vals, ws, p)
        assert med[g] == _brute_weighted_quantile(vals, ws, 0.5)


def test_values_at_cumulative_whole_table(spark):
    df = spark.createDataFrame([(float(v), 1.0) for v in range(1, 101)], "v double, w double")
    targets = [lambda total: total / 100, lambda total: total / 2, lambda total: total]
    got = {r[0]: r[1] for r in values_at_cumulative(df, "v", "w", targets).collect()}
    assert got == {0: 1.0, 1: 50.0, 2: 100.0}


def test_repartitioning_changes_nothing(spark):
    rows = _skewed_rows(1500, seed=9)
    df = spark.createDataFrame(rows, "id long, g string, v double, w double")
    a = running_total(df, "w", "v", tiebreak="id").select("id", "running")
    b = running_total(df.repartition(13, "v"), "w", "v", tiebreak="id").select("id", "running")
    joined = a.join(b.withColumnRenamed("running", "r2"), "id")
    assert joined.where(F.abs(F.col("running") - F.col("r2")) > 1e-9).count() == 0


def test_left_lookup_keeps_every_fact_and_spreads_null_keys(spark):
    facts = spark.createDataFrame(
        [(i, None if i % 3 == 0 else f"k{i % 7}") for i in range(3000)], "id long, key string"
    )
    lookup = spark.createDataFrame([("k1", "a"), ("k1", "b"), ("k2", "c"), (None, "z")], "key string, area string")
    keys = {}
    for k, a in [("k1", "a"), ("k1", "b"), ("k2", "c")]:
        keys.setdefault(k, []).append(a)
    want = sorted(
        (i, k, a)
        for i, k in [(i, None if i % 3 == 0 else f"k{i % 7}") for i in range(3000)]
        for a in (keys.get(k) or [None])
    )
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        joined = left_lookup(facts, lookup, "key", "key", ["area"])
        got = sorted((r["id"], r["key"], r["area"]) for r in joined.collect())
        parts = joined.where(F.col("key").isNull()).select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == want
    assert parts > 1


def test_null_group_is_a_group_like_any_other(spark):
    rows = [(None if i % 4 == 0 else f"g{i % 3}", float(i % 17), float(1 + i % 5), i) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, v double, w double, id long")
    groups = {r[0] for r in rows}
    probs = [0.25, 0.5, 0.75]
    got = {(r["g"], r["p"]): r["v"] for r in weighted_quantiles(df, "v", "w", probs, by=["g"]).collect()}
    of = {g: [r for r in rows if r[0] == g] for g in groups}
    assert got == {(g, p): _brute_weighted_quantile([r[1] for r in of[g]], [r[2] for r in of[g]], p) for g in groups for p in probs}
    med = {r[0]: r[1] for r in exact_median(df, ["g"], "v").collect()}
    assert med == {g: statistics.median(r[1] for r in of[g]) for g in groups}
    ran = {r["id"]: r["running"] for r in running_total(df, "w", "v", ["g"], tiebreak="id").collect()}
    for g in {r[0] for r in rows}:
        members = sorted((v, i, w) for gg, v, w, i in rows if gg == g)
        total = 0.0
        for v, i, w in members:
            total += w
            assert math.isclose(ran[i], total)


def test_left_lookup_spreads_a_frequent_key(spark):
    facts = spark.range(30000).selectExpr("id", "if(id % 3 = 0, 'hot', concat('k', id)) as key")
    lookup = facts.select("key").distinct().withColumn("area", F.upper("key"))
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"}
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        joined = left_lookup(facts, lookup, "key", "key", ["area"]).withColumn("p", F.spark_partition_id())
        sizes = [r["count"] for r in joined.where("area = upper(key)").groupBy("p").count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 30000 and max(sizes) < 30000 / 8


def test_area_stats_of_a_skewed_group_with_missing_values(spark):
    rows = [("hot", 5.0)] * 30 + [("hot", None), ("a", 1.0), ("a", 4.0), ("a", 10.0), ("a", 11.0), (None, 2.0), ("none", None)]
    got = {r[0]: tuple(r)[1:] for r in area_stats(spark.createDataFrame(rows, "g string, v double"), ["g"], "v").collect()}
    assert got == {"hot": (31, 5.0, 5.0, 150.0), "a": (4, 6.0, 7.0, 26.0), None: (1, 2.0, 2.0, 2.0), "none": (1, None, None, None)}


def test_left_lookup_with_a_map_column(spark):
    facts = spark.createDataFrame([(1, "k1", {"a": 1}), (2, None, {"b": 2})], "id long, key string, tags map<string,int>")
    lookup = spark.createDataFrame([("k1", "x")], "key string, area string")
    got = sorted((r["id"], r["area"]) for r in left_lookup(facts, lookup, "key", "key", ["area"]).collect())
    assert got == [(1, "x"), (2, None)]
