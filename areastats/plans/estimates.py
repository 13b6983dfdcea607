"""What a survey sample can say about small areas: errors of totals, steadier totals, and who is at risk."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areastats.functions.numbers import safe_ratio
from areastats.operators.entities import attach_parent, drop_copies
from areastats.operators.ordered import running_total
from areastats.plans.benefits import NATIONAL_BENEFIT_TOTAL, is_recipient
from areastats.plans.income import DEFAULT_PERIOD, GROSS, in_period
from areastats.sources.tables import read_table

GEOID = "congressional_district_geoid"
#: Income limit of the gross income test, as a multiple of the poverty guideline.
INCOME_LIMIT = 1.3


def error_margins(households: DataFrame, target: float = NATIONAL_BENEFIT_TOTAL) -> DataFrame:
    """Sampling error of every district's calibrated benefit total.

    ``std_error`` treats the households of a district as drawn independently: it is the spread of their
    weighted benefits (0 for others than recipients) times the root of their number, scaled like the total.
    It is NULL for a single household; ``effective_recipients`` is the number of equally weighted recipients
    that would tell as much.  The variance comes from mergeable moments, in one aggregation.
    """
    weight, recipient = F.col("household_weight"), is_recipient()
    paid = F.when(recipient, weight * F.col("snap")).otherwise(0.0)
    own = F.when(recipient, weight)
    areas = (
        drop_copies(households, ["household_id"])
        .where(F.col(GEOID).isNotNull())
        .groupBy(GEOID)
        .agg(
            F.count(F.lit(1)).alias("households"),
            F.count_if(recipient).alias("recipient_households"),
            safe_ratio(F.sum(own) * F.sum(own), F.sum(own * own)).alias("effective_recipients"),
            F.sum(paid).alias("_total"),
            F.var_samp(paid).alias("_variance"),
        )
        .where(F.col("recipient_households") > 0)
    )
    national = F.sum("_total").over(Window.partitionBy())  # a row per district
    scale = safe_ratio(F.lit(float(target)), national)
    scaled = areas.select(
        "*", (F.col("_total") * scale).alias("total_weighted_snap"), (F.sqrt(F.col("households") * F.col("_variance")) * scale).alias("std_error")
    )
    columns = [GEOID, "households", "recipient_households", "effective_recipients", "total_weighted_snap", "std_error"]
    return scaled.select(*columns, safe_ratio(F.col("std_error"), F.col("total_weighted_snap")).alias("relative_error"))


def smoothed_benefits(households: DataFrame, target: float = NATIONAL_BENEFIT_TOTAL) -> DataFrame:
    """District benefit totals with means drawn towards the national one, the more the fewer households were surveyed.

    ``direct_mean`` is the weighted mean benefit of a district's households.  Its own sampling variance,
    against the true spread between districts, says how far ``smoothed_mean`` moves from it.  The spread is the one
    at which the districts deviate as much as expected; it is found on the table of districts, which one task holds.
    """
    weight = F.col("household_weight")
    rows = drop_copies(households, ["household_id"]).where(F.col(GEOID).isNotNull() & (weight > 0))
    rows = rows.select(GEOID, weight.alias("w"), F.when(is_recipient(), F.col("snap")).otherwise(0.0).alias("y"))
    areas = rows.groupBy(GEOID).agg(
        F.count(F.lit(1)).alias("n"), F.sum("w").alias("households"), F.sum(F.col("w") * F.col("w")).alias("q"), F.sum(F.col("w") * F.col("y")).alias("wy")
    )
    areas = areas.withColumn("direct_mean", F.col("wy") / F.col("households"))
    gap = F.col("y") - F.col("direct_mean")
    within = rows.join(areas.select(GEOID, "direct_mean"), GEOID).groupBy(GEOID).agg(F.sum(F.col("w") * gap * gap).alias("squares"))
    result = f"{GEOID} int, households double, direct_mean double, smoothed_mean double, total_weighted_snap double"

    def smooth(districts: pd.DataFrame) -> pd.DataFrame:
        out = districts.sort_values(GEOID)
        size, mean, q = (out[c].to_numpy() for c in ("households", "direct_mean", "q"))
        steady = shrunken_means(mean, size, q, out["squares"].sum(), (out["n"] > 1).any())
        total = size * steady
        out["smoothed_mean"] = steady
        out["total_weighted_snap"] = target * total / total.sum() if total.any() else None
        return out[[f.split()[0] for f in result.split(", ")]]

    return areas.join(within, GEOID).groupBy().applyInPandas(smooth, result)


def shrunken_means(mean: np.ndarray, size: np.ndarray, q: np.ndarray, squares: float, repeated: bool) -> np.ndarray:
    """Means of areas drawn towards their common one; ``q`` sums squared weights, ``squares`` the deviations within areas."""
    variance = squares / (size - q / size).sum() if repeated else 0.0
    if variance <= 0:
        return mean
    own = variance * q / size**2

    def fit(spread: float) -> tuple[float, float]:
        share = 1 / (spread + own)
        common = (share * mean).sum() / share.sum()
        return common, (share * (mean - common) ** 2).sum() - (len(mean) - 1)

    low, high = 0.0, float(((mean - mean.mean()) ** 2).sum()) + float(own.max())
    if fit(0.0)[1] > 0:
        for _ in range(200):  # halve until neighbouring numbers are reached
            middle = (low + high) / 2
            low, high = (middle, high) if fit(middle)[1] > 0 else (low, middle)
    else:
        high = 0.0
    common = fit(high)[0]
    return common + (mean - common) * high / (high + own)


def located_recipients(person_month: DataFrame, persons: DataFrame, households: DataFrame, column: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Recipients of a period with ``column`` of the household they belong to; those without a household are left out."""
    rows = in_period(person_month, period).where(F.col("snap") > 0).dropDuplicates(["person_id"])
    homes = attach_parent(
        drop_copies(persons, ["person_id"]).select("person_id", "person_household_id"),
        drop_copies(households, ["household_id"]).select("household_id", column, F.lit(True).alias("_known")),
        "person_household_id",
        "household_id",
        [column, "_known"],
    )
    found = attach_parent(rows, homes.where("_known"), "person_id", "person_id", [column, "_known"])
    return found.where("_known").drop("_known")


def at_risk(person_month: DataFrame, persons: DataFrame, households: DataFrame, limit: float = INCOME_LIMIT, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Recipients per district above the gross income limit whom neither age, disability nor SSI exempts."""
    rows = located_recipients(person_month, persons, households, GEOID, period).where(F.col(GEOID).isNotNull())
    above = F.coalesce(F.col(GROSS) > limit, F.lit(False))
    elderly, ssi = F.coalesce(F.col("has_usda_elderly_disabled"), F.lit(False)), F.coalesce(F.col("ssi") > 0, F.lit(False))

    def people(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("weight"))), F.lit(0.0))

    counts = rows.groupBy(GEOID).agg(
        people(F.lit(True)).alias("recipients"),
        people(above).alias("above_limit"),
        people(above & elderly).alias("exempt_elderly_disabled"),
        people(above & ssi).alias("exempt_ssi"),
        people(above & ~elderly & ~ssi).alias("at_risk"),
    )
    return counts.withColumn("at_risk_pct", safe_ratio(F.col("at_risk") * 100.0, F.col("recipients")))


def curve_by_state(person_month: DataFrame, persons: DataFrame, households: DataFrame, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Cumulative share of a state's recipients by gross income ratio, a point per recipient."""
    rows = located_recipients(person_month, persons, households, "state_fips", period).where(F.col(GROSS).isNotNull())
    ran = running_total(rows.select("state_fips", "person_id", GROSS, "weight"), "weight", GROSS, ["state_fips"], tiebreak="person_id")
    share = safe_ratio(F.col("running") * 100.0, F.col("group_total"))
    return ran.select("state_fips", "person_id", (F.col(GROSS) * 100.0).alias("income_pct"), share.alias("cumsum_pct"))


# ---------------------------------------------------------------- table jobs


def district_benefit_error_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling error of each district's benefit total."""
    return error_margins(read_table(spark, data_dir, "households"))


def district_benefits_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """District benefit totals that small samples move less."""
    return smoothed_benefits(read_table(spark, data_dir, "households"))


def recipients_at_risk_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipients who would lose benefits under a strict gross income test."""
    return at_risk(*[read_table(spark, data_dir, t) for t in ("person_month", "persons", "households")])


def state_income_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipients' income distribution, one curve per state."""
    return curve_by_state(*[read_table(spark, data_dir, t) for t in ("person_month", "persons", "households")])
