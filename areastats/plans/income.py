"""Benefits by income: who receives the benefit, and how much goes where, along
income as a multiple of the poverty guideline.

Person- and unit-level monthly tables carry one row per entity and period.  The
curves are weighted cumulative distributions computed as bucketed running sums
(never a window over a single partition); the headline shares, the high-income
profile and the band totals each come from one aggregation over the union of
the person and unit rows, so each input is scanned once per report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.functions.numbers import safe_ratio
from areastats.operators.summaries import approximate_quantiles
from areastats.operators.weighted import cumulative_share
from areastats.sources.schemas import PERSON_MONTH
from areastats.sources.tables import read_microdata, read_table, table_path

DEFAULT_PERIOD = "2025-10"
# Income thresholds as multiples of the poverty guideline: 130% and 200%.
DEFAULT_THRESHOLDS = (1.3, 2.0)
GROSS = "snap_gross_income_fpg_ratio"
NET = "snap_net_income_fpg_ratio"
MICRODATA_COLUMNS = ["person_id", "weight", "snap", GROSS, NET, "has_usda_elderly_disabled", "ssi"]


def in_period(df: DataFrame, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Rows of one period, matched exactly."""
    return df.where(F.col("period") == F.lit(period))


def recipient_curve(person_month: DataFrame, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Cumulative share of weighted recipients by gross income ratio, a point per recipient."""
    rows = in_period(person_month, period).where((F.col("snap") > 0) & F.col(GROSS).isNotNull())
    curve = cumulative_share(rows.select("person_id", GROSS, "weight"), GROSS, "weight", "person_id")
    return curve.select("person_id", (F.col(GROSS) * F.lit(100.0)).alias("income_pct"), "cumsum_pct")


def benefit_curve(unit_month: DataFrame, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Cumulative share of weighted benefit dollars by the unit's gross income ratio."""
    rows = in_period(unit_month, period).where((F.col("snap") > 0) & F.col(GROSS).isNotNull())
    rows = rows.select("unit_id", GROSS, (F.col("weight") * F.col("snap")).alias("_dollars"))
    curve = cumulative_share(rows, GROSS, "_dollars", "unit_id")
    return curve.select("unit_id", (F.col(GROSS) * F.lit(100.0)).alias("income_pct"), "cumsum_pct")


def _per_threshold(row: DataFrame, thresholds: Sequence[float], fields: dict[str, str]) -> DataFrame:
    """Turn one aggregated row with ``<field>_<i>`` columns into a row per threshold."""
    structs = []
    for i, t in enumerate(thresholds):
        parts = [F.lit(float(t)).alias("threshold")]
        parts += [F.col(f"{src}_{i}").alias(name) for name, src in fields.items()]
        structs.append(F.struct(*parts))
    keep = [c for c in row.columns if not any(c.startswith(f"{src}_") for src in fields.values())]
    return row.select(*keep, F.inline(F.array(*structs)))


def recipient_shares(
    person_month: DataFrame, thresholds: Sequence[float] = DEFAULT_THRESHOLDS, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Weighted recipients, those strictly above each threshold, and their share."""
    rows = in_period(person_month, period).where(F.col("snap") > 0)
    w = F.col("weight")
    aggs = [F.coalesce(F.sum(w), F.lit(0.0)).alias("recipients")]
    aggs += [
        F.coalesce(F.sum(F.when(F.col(GROSS) > F.lit(float(t)), w)), F.lit(0.0)).alias(f"above_{i}")
        for i, t in enumerate(thresholds)
    ]
    out = _per_threshold(rows.agg(*aggs), thresholds, {"above": "above"})
    return out.select("threshold", "recipients", "above", safe_ratio(F.col("above"), F.col("recipients")).alias("share"))


def benefit_shares(
    unit_month: DataFrame, thresholds: Sequence[float] = DEFAULT_THRESHOLDS, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Weighted benefit dollars, those of units strictly above each threshold, and their share."""
    rows = in_period(unit_month, period).where(F.col("snap").isNotNull())
    dollars = F.col("weight") * F.col("snap")
    aggs = [F.coalesce(F.sum(dollars), F.lit(0.0)).alias("benefits")]
    aggs += [
        F.coalesce(F.sum(F.when(F.col(GROSS) > F.lit(float(t)), dollars)), F.lit(0.0)).alias(f"above_{i}")
        for i, t in enumerate(thresholds)
    ]
    out = _per_threshold(rows.agg(*aggs), thresholds, {"above": "above"})
    return out.select("threshold", "benefits", "above", safe_ratio(F.col("above"), F.col("benefits")).alias("share"))


def _persons_and_units(person_month: DataFrame, unit_month: DataFrame, period: str) -> DataFrame:
    """Period rows of both entities in one frame, tagged by kind, for single-pass reports."""
    persons = in_period(person_month, period).select(
        F.lit("person").alias("kind"),
        "weight",
        "snap",
        GROSS,
        NET,
        F.col("has_usda_elderly_disabled"),
        F.col("ssi"),
    )
    units = in_period(unit_month, period).select(
        F.lit("unit").alias("kind"),
        "weight",
        "snap",
        GROSS,
        NET,
        F.lit(None).cast("boolean").alias("has_usda_elderly_disabled"),
        F.lit(None).cast("double").alias("ssi"),
    )
    return persons.unionByName(units)


def income_shares(
    person_month: DataFrame,
    unit_month: DataFrame,
    thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
    period: str = DEFAULT_PERIOD,
) -> DataFrame:
    """Headline shares of recipients and of benefit dollars above each threshold."""
    rows = _persons_and_units(person_month, unit_month, period)
    w = F.col("weight")
    is_person = F.col("kind") == "person"
    recipient = is_person & (F.col("snap") > 0)
    unit_dollars = F.when((F.col("kind") == "unit") & F.col("snap").isNotNull(), w * F.col("snap"))
    aggs = [
        F.coalesce(F.sum(F.when(recipient, w)), F.lit(0.0)).alias("recipients"),
        F.coalesce(F.sum(unit_dollars), F.lit(0.0)).alias("benefits"),
    ]
    for i, t in enumerate(thresholds):
        above = F.col(GROSS) > F.lit(float(t))
        aggs.append(F.coalesce(F.sum(F.when(recipient & above, w)), F.lit(0.0)).alias(f"ra_{i}"))
        aggs.append(F.coalesce(F.sum(F.when(above, unit_dollars)), F.lit(0.0)).alias(f"ba_{i}"))
    out = _per_threshold(rows.agg(*aggs), thresholds, {"recipients_above": "ra", "benefits_above": "ba"})
    return out.select(
        "threshold",
        "recipients",
        "recipients_above",
        safe_ratio(F.col("recipients_above"), F.col("recipients")).alias("recipient_share"),
        "benefits",
        "benefits_above",
        safe_ratio(F.col("benefits_above"), F.col("benefits")).alias("benefit_share"),
    )


def high_income_profile(
    person_month: DataFrame, unit_month: DataFrame, above: float = 2.0, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Recipients above ``above`` times the guideline on both gross and net income, and their traits."""
    rows = _persons_and_units(person_month, unit_month, period)
    w = F.col("weight")
    high = (F.col("snap") > 0) & (F.col(GROSS) > F.lit(above)) & (F.col(NET) > F.lit(above))
    person = (F.col("kind") == "person") & high
    unit = (F.col("kind") == "unit") & high

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, w)), F.lit(0.0))

    row = rows.agg(
        total(person).alias("persons"),
        total(person & F.coalesce(F.col("has_usda_elderly_disabled"), F.lit(False))).alias("with_elderly_disabled"),
        total(person & (F.col("ssi") > 0)).alias("with_ssi"),
        total(unit).alias("units"),
    )
    return row.select(
        "persons",
        "with_elderly_disabled",
        "with_ssi",
        safe_ratio(F.col("with_elderly_disabled"), F.col("persons")).alias("share_elderly_disabled"),
        safe_ratio(F.col("with_ssi"), F.col("persons")).alias("share_ssi"),
        "units",
    )


def income_bands(
    person_month: DataFrame, unit_month: DataFrame, width: float = 0.1, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Weighted recipients and benefit dollars per band of gross income ratio.

    A band is named by its lower edge ``floor(ratio * n) / n`` with ``n = 1 / width``
    bands per unit (``floor(ratio * 10) / 10`` by default; multiplying, not
    dividing by the width, keeps 0.3 in band 0.3); a missing ratio is its own band.
    """
    rows = _persons_and_units(person_month, unit_month, period)
    steps = round(1 / width)
    band = F.floor(F.col(GROSS) * F.lit(float(steps))) / F.lit(float(steps))
    w = F.col("weight")
    recipient = (F.col("kind") == "person") & (F.col("snap") > 0)
    paid = (F.col("kind") == "unit") & (F.col("snap") > 0)
    return rows.groupBy(band.alias("band")).agg(
        F.coalesce(F.sum(F.when(recipient, w)), F.lit(0.0)).alias("recipients"),
        F.coalesce(F.sum(F.when(paid, w * F.col("snap"))), F.lit(0.0)).alias("benefits"),
    )


def ratio_deciles(person_month: DataFrame, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Approximate weighted deciles of recipients' gross income ratio, each rank within a hundredth."""
    rows = in_period(person_month, period).where(
        (F.col("snap") > 0) & F.col(GROSS).isNotNull() & (F.col("weight") > 0)
    )
    q = approximate_quantiles(rows, GROSS, "weight", [i / 10 for i in range(1, 10)])
    return q.select("p", F.col(GROSS).alias("ratio"))


# ---------------------------------------------------------------- table jobs


def read_microdata_period(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Person-level monthly variables of one period with their weights."""
    return read_microdata(
        spark, table_path(data_dir, "person_month"), PERSON_MONTH, MICRODATA_COLUMNS, period=period
    )


def _pm(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "person_month")


def _um(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "unit_month")


def benefits_by_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline recipient and dollar shares above 130% and 200% of the guideline."""
    return income_shares(_pm(spark, data_dir), _um(spark, data_dir))


def recipient_income_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipients' cumulative distribution by gross income ratio."""
    return recipient_curve(_pm(spark, data_dir))


def benefit_income_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benefit dollars' cumulative distribution by gross income ratio."""
    return benefit_curve(_um(spark, data_dir))


def recipient_share_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipients above each threshold."""
    return recipient_shares(_pm(spark, data_dir))


def benefit_share_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benefit dollars above each threshold."""
    return benefit_shares(_um(spark, data_dir))


def high_income_recipient_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipients above twice the guideline on gross and net income."""
    return high_income_profile(_pm(spark, data_dir), _um(spark, data_dir))


def income_band_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipients and dollars per 0.1 band of gross income ratio."""
    return income_bands(_pm(spark, data_dir), _um(spark, data_dir))


def approx_income_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted deciles of recipients' gross income ratio."""
    return ratio_deciles(_pm(spark, data_dir))
