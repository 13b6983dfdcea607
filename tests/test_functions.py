"""Column functions: half-even rounding, labels and keys against Python and known answers."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from areastats.functions.keys import district_of, make_geoid, normalize_key, padded, parse_int, state_of
from areastats.functions.numbers import (
    count_label,
    fallback_label,
    money_label,
    percentage,
    round_half_even,
    whole_number_label,
)

# Values near rounding ties at 0, 1 and 3 digits, plus plain ones.
TIES = [0.5, 1.5, 2.5, -0.5, -2.5, 0.25, 0.35, 2.675, 1.0005, 1234.5, 0.125, 12.345]


def _one_column(spark, values):
    return spark.createDataFrame([(float(v),) for v in values], "x double")


@settings(max_examples=20, deadline=None)
@given(st.lists(st.floats(min_value=-1e9, max_value=1e9, allow_nan=False), min_size=1, max_size=40))
def test_round_half_even_matches_numpy(spark, values):
    values = values + TIES
    df = _one_column(spark, values)
    for digits in (0, 1, 3):
        got = [r[0] for r in df.select(round_half_even(F.col("x"), digits)).collect()]
        want = [float(np.round(v, digits)) for v in values]
        assert got == want, digits
from areastats.functions import percentage


def test_round_half_even_known(spark):
    got = [r[0] for r in _one_column(spark, [0.5, 1.5, 2.5]).select(round_half_even(F.col("x"))).collect()]
    assert got == [0.0, 2.0, 2.0]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.floats(min_value=0, max_value=5e11, allow_nan=False), min_size=1, max_size=30))
def test_labels_match_python_formatting(spark, values):
    df = _one_column(spark, values)
    rows = df.select(
        money_label(F.col("x")).alias("m"),
        money_label(F.col("x"), "billions", 2).alias("b"),
        count_label(F.col("x")).alias("k"),
        whole_number_label(F.col("x")).alias("w"),
    ).collect()
    for v, r in zip(values, rows):
        assert r["m"] == f"${np.round(v / 1e6, 1):.1f}M"
        assert r["b"] == f"${np.round(v / 1e9, 2):.2f}B"
        assert r["k"] == f"{np.round(v / 1e3, 1):.1f}K"
        assert r["w"] == f"{int(np.rint(v)):,}"


def test_labels_known_and_null(spark):
    df = spark.createDataFrame([(475_012_345.0,), (1234.5,), (None,)], "x double")
    rows = df.select(money_label(F.col("x")), count_label(F.col("x")), whole_number_label(F.col("x"))).collect()
    assert tuple(rows[0]) == ("$475.0M", "475012.3K", "475,012,345")
    assert tuple(rows[1]) == ("$0.0M", "1.2K", "1,234")
    assert tuple(rows[2]) == (None, None, None)


def test_fallback_label(spark):
    df = spark.createDataFrame([("a", "b"), ("", "b"), (None, "b"), (None, None)], "x string, y string")
    got = [r[0] for r in df.select(fallback_label(F.col("x"), F.col("y"), default="Unknown")).collect()]
    assert got == ["a", "b", "b", "Unknown"]


def test_keys_known(spark):
    df = spark.createDataFrame([(" \taa1 1aa\n", "0601", 601), ("BB2 2BB", "x", 3615), ("cc33cc", "12", 612)],
                               "postcode string, code string, geoid int")
    rows = df.select(
        normalize_key(F.col("postcode")).alias("key"),
        parse_int(F.col("code")).alias("n"),
        padded(F.col("geoid"), 4).alias("text"),
        state_of(F.col("geoid")).alias("state"),
        district_of(F.col("geoid")).alias("district"),
        make_geoid(state_of(F.col("geoid")), district_of(F.col("geoid"))).alias("again"),
    ).collect()
    assert [r["key"] for r in rows] == ["AA1 1AA", "BB2 2BB", "CC33CC"]
    assert [r["n"] for r in rows] == [601, None, 12]
    assert [r["text"] for r in rows] == ["0601", "3615", "0612"]
    assert [(r["state"], r["district"]) for r in rows] == [(6, 1), (36, 15), (6, 12)]
    assert [r["again"] for r in rows] == [601, 3615, 612]


def test_percentage_rounds_exact_ties_to_even(spark):
    row = spark.sql("SELECT 23 AS part, 80 AS whole").select(percentage(F.col("part"), F.col("whole"), 1)).first()
    assert row[0] == 28.8
