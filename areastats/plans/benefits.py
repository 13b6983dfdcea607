"""Benefits by district: survey-weighted recipients, demographics, median income
and calibrated spending per congressional district, and the reports built on it.

The table functions take DataFrames; the functions named after a report take
``(spark, data_dir)`` and read the ``households`` and ``persons`` tables there.

Plan of :func:`district_report`: persons are reduced to narrow flag rows, copies
are removed on (household, person) and members are counted per household with
map-side combining, so even a household id holding a large share of all persons
is spread over many tasks; the counts meet the households (deduplicated on
their id) in a co-partitioned join.  The resulting one-row-per-household table
is written once and read by the district totals (aggregated map-side), the
group-size check and the weighted median.  The national total for calibration
is a window over the district table, which has one row per district.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areastats.functions.keys import district_of, padded, state_of
from areastats.functions.numbers import (
    count_label,
    money_label,
    percentage,
    safe_ratio,
    whole_number_label,
)
from areastats.operators.entities import drop_copies, rollup_members
from areastats.operators.reuse import materialized
from areastats.operators.summaries import approximate_quantiles
from areastats.operators.weighted import calibrate_to_total, weighted_median, weighted_quantiles
from areastats.sources.tables import read_table

# The national yearly benefit total (dollars) that district spending is scaled to.
NATIONAL_BENEFIT_TOTAL = 106_744_001_279

DISTRICT_KEYS = ["congressional_district_geoid", "state_fips"]

REPORT_COLUMNS = [
    "congressional_district_geoid",
    "state_fips",
    "snap_population",
    "snap_under_18",
    "snap_over_65",
    "snap_employed",
    "household_weight",
    "median_household_income",
    "total_weighted_snap",
    "one_sum_test",
    "pct_under_18",
    "pct_over_65",
    "employment_rate",
]



def _geoid():
    return F.col("congressional_district_geoid")


def is_recipient(snap: str = "snap"):
    """A household receives the benefit when its amount is positive (NULL: no)."""
    return F.coalesce(F.col(snap) > 0, F.lit(False))


def household_members(households: DataFrame, persons: DataFrame) -> DataFrame:
    """One row per household with unweighted member counts.

    ``members`` counts all persons; ``recipient_members``, ``under_18`` (age < 18),
    ``over_65`` (age >= 65) and ``employed`` (employment income > 0) count the
    members of recipient households only.  Households without persons get zeros;
    persons without a household are ignored.
    """
    members = rollup_members(
        persons,
        "person_household_id",
        "person_id",
        {
            "_under_18": F.col("age") < 18,
            "_over_65": F.col("age") >= 65,
            "_employed": F.col("employment_income") > 0,
        },
        out_key="household_id",
    )
    hh = drop_copies(households, ["household_id"])
    joined = hh.join(members, "household_id", "left")
    recipient = is_recipient()
    zero = F.lit(0).cast("bigint")

    def only_recipients(c: str):
        return F.when(recipient, F.coalesce(F.col(c), zero)).otherwise(zero)

    return joined.select(
        *hh.columns,
        recipient.alias("recipient"),
        F.coalesce(F.col("members"), zero).alias("members"),
        only_recipients("members").alias("recipient_members"),
        only_recipients("_under_18").alias("under_18"),
        only_recipients("_over_65").alias("over_65"),
        only_recipients("_employed").alias("employed"),
    )


def member_rollup(households: DataFrame, persons: DataFrame) -> DataFrame:
    """Member counts per household, without the household's own columns."""
    return household_members(households, persons).select(
        "household_id", "recipient", "members", "recipient_members", "under_18", "over_65", "employed"
    )


def recipient_totals(members: DataFrame) -> DataFrame:
    """Weighted counts per (district, state) from :func:`household_members` rows."""
    w = F.col("household_weight")
    recipient = F.col("recipient")

    def weighted(c: str):
        return F.coalesce(F.sum(w * F.col(c)), F.lit(0.0))

    return (
        members.where(_geoid().isNotNull())
        .groupBy(*DISTRICT_KEYS)
        .agg(
            weighted("recipient_members").alias("snap_population"),
            weighted("under_18").alias("snap_under_18"),
            weighted("over_65").alias("snap_over_65"),
            weighted("employed").alias("snap_employed"),
            F.sum(w).alias("household_weight"),
            F.sum(F.when(recipient, w)).alias("recipient_households"),
            F.sum(F.when(recipient, w * F.col("snap"))).alias("weighted_snap"),
        )
    )


def district_report(
    households: DataFrame,
    persons: DataFrame,
    target: float = NATIONAL_BENEFIT_TOTAL,
) -> DataFrame:
    """The 13-column district report, calibrated to ``target``."""
    # One row per household, read by the totals, the group-size check and the median.
    members = materialized(
        household_members(households, persons).select(
            *DISTRICT_KEYS,
            "household_weight",
            "household_market_income",
            "snap",
            "recipient",
            "recipient_members",
            "under_18",
            "over_65",
            "employed",
        )
    )
    totals = recipient_totals(members)
    recipients = members.where(_geoid().isNotNull() & F.col("recipient"))
    median = weighted_median(
        recipients,
        DISTRICT_KEYS,
        "household_market_income",
        "household_weight",
        out="median_household_income",
    )
    report = totals.join(median, DISTRICT_KEYS, "left")
    report = calibrate_to_total(report, "weighted_snap", target, out="total_weighted_snap")
    pop = F.col("snap_population")
    report = report.withColumns(
        {
            "one_sum_test": F.col("recipient_households"),
            "pct_under_18": percentage(F.col("snap_under_18"), pop, 1),
            "pct_over_65": percentage(F.col("snap_over_65"), pop, 1),
            "employment_rate": percentage(F.col("snap_employed"), pop, 1),
        }
    )
    return report.select(*REPORT_COLUMNS)


def sorted_report(report: DataFrame) -> DataFrame:
    """The report in file order: by state, then district id."""
    return report.orderBy(F.col("state_fips").asc_nulls_last(), _geoid().asc_nulls_last())


def recipient_households(households: DataFrame) -> DataFrame:
    """Distinct recipient households with a district id."""
    hh = drop_copies(households, ["household_id"])
    return hh.where(_geoid().isNotNull() & is_recipient())


def median_income_by_district(households: DataFrame, method: str = "inverted_cdf") -> DataFrame:
    """Weighted median market income of recipient households per district id."""
    return weighted_median(
        recipient_households(households),
        ["congressional_district_geoid"],
        "household_market_income",
        "household_weight",
        method=method,
        out="median_household_income",
    )


def approx_median_income_by_district(households: DataFrame) -> DataFrame:
    """Weighted median income per district from mergeable summaries, its rank within a hundredth of the middle."""
    q = approximate_quantiles(
        recipient_households(households),
        "household_market_income",
        "household_weight",
        [0.5],
        by=["congressional_district_geoid"],
    )
    return q.select("congressional_district_geoid", F.col("household_market_income").alias("median_household_income"))


# Quantile levels of the district income deciles.
DECILES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def income_deciles_by_district(households: DataFrame, probabilities=DECILES) -> DataFrame:
    """Weighted deciles of recipient household market income per district.

    The distribution behind the report's median column: for each p, the
    smallest income whose ascending running weight reaches p of the district's
    recipient weight (the median's rule at other levels).  Same households as
    the median: copies removed, recipients with a district id, a known income
    and a positive weight.  Exact, and no district is held in one task.
    """
    q = weighted_quantiles(
        recipient_households(households),
        "household_market_income",
        "household_weight",
        probabilities,
        by=["congressional_district_geoid"],
    )
    return q.select("congressional_district_geoid", "p", F.col("household_market_income").alias("income"))


def calibrated_district_benefits(households: DataFrame, target: float = NATIONAL_BENEFIT_TOTAL) -> DataFrame:
    """Weighted benefit dollars per district, scaled to sum to ``target``."""
    raw = (
        recipient_households(households)
        .groupBy("congressional_district_geoid")
        .agg(F.sum(F.col("household_weight") * F.col("snap")).alias("raw_snap"))
    )
    return calibrate_to_total(raw, "raw_snap", target, out="total_weighted_snap")


def recipient_districts(households: DataFrame) -> DataFrame:
    """Distinct district ids with at least one recipient household."""
    return (
        households.where(_geoid().isNotNull() & is_recipient())
        .select("congressional_district_geoid")
        .distinct()
        .withColumn("state_fips", state_of(_geoid()))
    )


def geoid_keys(households: DataFrame) -> DataFrame:
    """State, district number and zero-padded ids of every district id present."""
    ids = households.where(_geoid().isNotNull()).select("congressional_district_geoid").distinct()
    ids = ids.withColumns({"state_fips": state_of(_geoid()), "district": district_of(_geoid())})
    per_state = Window.partitionBy("state_fips")
    numbers = F.size(F.collect_set("district").over(per_state))
    return ids.select(
        "congressional_district_geoid",
        "state_fips",
        "district",
        padded(_geoid(), 4).alias("geoid_text"),
        padded(F.col("state_fips"), 2).alias("state_text"),
        padded(F.col("district"), 2).alias("district_text"),
        (F.col("district").isin(0, 1) & (numbers == 1)).alias("is_at_large"),
    )


def state_totals(report: DataFrame) -> DataFrame:
    """District report summed to states, largest spending first."""
    return (
        report.groupBy("state_fips")
        .agg(
            F.sum("total_weighted_snap").alias("total_weighted_snap"),
            F.sum("snap_population").alias("snap_population"),
            F.count(F.lit(1)).alias("districts"),
        )
        .select(
            "state_fips",
            "total_weighted_snap",
            (F.col("total_weighted_snap") / F.lit(1e9)).alias("snap_billions"),
            "snap_population",
            "districts",
        )
        .orderBy(F.col("total_weighted_snap").desc_nulls_last(), F.col("state_fips").asc())
    )


def state_profile(report: DataFrame) -> DataFrame:
    """District report rolled up to states, with rates taken from the summed counts.

    Counts, household weight and calibrated spending are summed over a state's
    districts; the shares of children, elderly and employed recipients are
    then 100 * summed count / summed recipients (rounded half-even to one
    decimal, NULL without recipients), so a large district weighs more than a
    small one, unlike a plain mean of district rates.
    """
    counts = ["snap_population", "snap_under_18", "snap_over_65", "snap_employed", "household_weight"]
    totals = report.groupBy("state_fips").agg(
        F.count(F.lit(1)).alias("districts"),
        *[F.sum(c).alias(c) for c in counts],
        F.sum("total_weighted_snap").alias("total_weighted_snap"),
    )
    pop = F.col("snap_population")
    return totals.select(
        "state_fips",
        "districts",
        *counts,
        "total_weighted_snap",
        percentage(F.col("snap_under_18"), pop, 1).alias("pct_under_18"),
        percentage(F.col("snap_over_65"), pop, 1).alias("pct_over_65"),
        percentage(F.col("snap_employed"), pop, 1).alias("employment_rate"),
    )


def summary_stats(report: DataFrame, floor: float = 1000.0) -> DataFrame:
    """One-row national summary; means over districts are plain, not weighted."""
    snap = F.col("total_weighted_snap")
    return report.agg(
        F.count(F.lit(1)).alias("districts"),
        F.sum("one_sum_test").alias("total_one_sum"),
        F.sum(snap).alias("total_snap"),
        F.sum("snap_population").alias("total_recipients"),
        F.avg("pct_under_18").alias("avg_pct_under_18"),
        F.avg("pct_over_65").alias("avg_pct_over_65"),
        F.avg("employment_rate").alias("avg_employment_rate"),
        F.avg("median_household_income").alias("avg_median_income"),
        F.min(snap).alias("min_snap"),
        F.max(snap).alias("max_snap"),
        F.avg(snap).alias("mean_snap"),
        F.count_if(snap < F.lit(floor)).alias("low_snap_districts"),
    )


def low_spending(report: DataFrame, floor: float = 1000.0) -> DataFrame:
    """Data check: districts whose calibrated total is below ``floor`` (NULL not listed)."""
    return report.where(F.col("total_weighted_snap") < F.lit(floor)).select(
        *DISTRICT_KEYS, "total_weighted_snap", "one_sum_test"
    )


def per_capita(report: DataFrame) -> DataFrame:
    """Benefit per recipient per year and per month; 0 without recipients."""
    annual = F.when(
        (F.col("snap_population") > 0) & F.col("total_weighted_snap").isNotNull(),
        F.col("total_weighted_snap") / F.col("snap_population"),
    ).otherwise(F.lit(0.0))
    return report.select(
        *DISTRICT_KEYS,
        annual.alias("annual_per_recipient"),
        (annual / F.lit(12.0)).alias("monthly_per_recipient"),
    )


def ranked_districts(report: DataFrame, k: int = 10, largest: bool = True) -> DataFrame:
    """The k districts with the largest (or smallest) calibrated spending, with a label."""
    snap = F.col("total_weighted_snap")
    order = [snap.desc() if largest else snap.asc(), _geoid().asc()]
    top = report.where(snap.isNotNull()).orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(
        rank.alias("rank"),
        "congressional_district_geoid",
        "state_fips",
        (snap / F.lit(1e6)).alias("snap_millions"),
        money_label(snap, "millions", 1).alias("label"),
    )


def state_names(hex_shapes: DataFrame) -> DataFrame:
    """State name per two-digit state code from the hex layer: district cells first, then delegates."""
    code = F.substring(F.col("GEOID"), 1, 2)
    return hex_shapes.groupBy(code.alias("state_text")).agg(
        F.coalesce(
            F.min(F.when(F.col("layer") == "districts", F.col("STATENAME"))),
            F.min(F.when(F.col("layer") == "delegates", F.col("NAME"))),
        ).alias("state_name")
    )


def ranked_states(report: DataFrame, hex_shapes: DataFrame) -> DataFrame:
    """All states ranked by calibrated spending, named from the hex layer or 'Unknown'."""
    states = state_totals(report).withColumn("state_text", padded(F.col("state_fips"), 2))
    named = states.join(state_names(hex_shapes), "state_text", "left")
    order = Window.orderBy(F.col("total_weighted_snap").desc_nulls_last(), F.col("state_fips").asc())
    return named.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "state_fips",
        F.coalesce(F.col("state_name"), F.lit("Unknown")).alias("state_name"),
        "snap_billions",
        money_label(F.col("total_weighted_snap"), "billions", 2).alias("label"),
    ).orderBy("rank")


def league(report: DataFrame, hex_shapes: DataFrame, k: int = 10) -> DataFrame:
    """Printed league tables in one tidy table: top and bottom districts, named states."""

    def districts(kind: str, largest: bool) -> DataFrame:
        return ranked_districts(report, k, largest).select(
            F.lit(kind).alias("table"),
            "rank",
            F.col("congressional_district_geoid").cast("string").alias("area"),
            F.col("snap_millions").alias("value"),
            "label",
        )

    states = ranked_states(report, hex_shapes).select(
        F.lit("top_states").alias("table"),
        "rank",
        F.col("state_name").alias("area"),
        F.col("snap_billions").alias("value"),
        "label",
    )
    return districts("top_districts", True).unionByName(districts("bottom_districts", False)).unionByName(states)


def labels(report: DataFrame) -> DataFrame:
    """Display labels: dollars in millions, recipients in thousands, households with separators."""
    return report.select(
        *DISTRICT_KEYS,
        money_label(F.col("total_weighted_snap"), "millions", 1).alias("snap_label"),
        count_label(F.col("snap_population"), "thousands", 1).alias("recipients_label"),
        whole_number_label(F.col("household_weight")).alias("households_label"),
    )


def min_max_scaled(df: DataFrame, col: str, out: str = "scaled") -> DataFrame:
    """Linear 0..1 scale over all rows of an area-level table; NULL when max equals min."""
    every = Window.partitionBy()
    lo, hi = F.min(col).over(every), F.max(col).over(every)
    return df.withColumn(out, F.when(hi != lo, safe_ratio(F.col(col) - lo, hi - lo)))


def scaled_spending(report: DataFrame) -> DataFrame:
    """District spending on a 0..1 scale for a colour ramp."""
    value = report.select(*DISTRICT_KEYS, F.col("total_weighted_snap").alias("value"))
    return min_max_scaled(value, "value")


def export_rows(report: DataFrame) -> DataFrame:
    """The report with its padded four-character id, in file column order."""
    return report.select(*REPORT_COLUMNS, padded(_geoid(), 4).alias("geoid_text"))


# ---------------------------------------------------------------- table jobs


def _report(spark: SparkSession, data_dir: str) -> DataFrame:
    return district_report(read_table(spark, data_dir, "households"), read_table(spark, data_dir, "persons"))


def benefits_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """The national district report from the household and person tables."""
    return _report(spark, data_dir)


def household_member_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted member counts per household."""
    return member_rollup(read_table(spark, data_dir, "households"), read_table(spark, data_dir, "persons"))


def district_recipient_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted recipient counts per district before median and calibration."""
    members = household_members(read_table(spark, data_dir, "households"), read_table(spark, data_dir, "persons"))
    return recipient_totals(members)


def district_weighted_median_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted median recipient income per district (inverted CDF)."""
    return median_income_by_district(read_table(spark, data_dir, "households"))


def district_median_income_midpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted median recipient income per district, interpolated (midpoint)."""
    return median_income_by_district(read_table(spark, data_dir, "households"), method="midpoint")


def approx_district_median_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate weighted median recipient income per district."""
    return approx_median_income_by_district(read_table(spark, data_dir, "households"))


def district_income_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted deciles of recipient household income per district."""
    return income_deciles_by_district(read_table(spark, data_dir, "households"))


def calibrate_district_benefits(spark: SparkSession, data_dir: str) -> DataFrame:
    """District benefit dollars scaled to the national total."""
    return calibrated_district_benefits(read_table(spark, data_dir, "households"))


def state_benefit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrated spending and recipients per state."""
    return state_totals(_report(spark, data_dir))


def districts_with_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct districts with a recipient household."""
    return recipient_districts(read_table(spark, data_dir, "households"))


def state_recipient_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipients, demographics and spending per state, rates from summed counts."""
    return state_profile(_report(spark, data_dir))


def district_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row national summary of the district report."""
    return summary_stats(_report(spark, data_dir))


def low_spending_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts with implausibly low calibrated spending."""
    return low_spending(_report(spark, data_dir))


def district_geoid_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """District id parts and padded ids."""
    return geoid_keys(read_table(spark, data_dir, "households"))


def per_capita_benefit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benefit per recipient per year and month."""
    return per_capita(_report(spark, data_dir))


def top_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten largest districts by calibrated spending."""
    return ranked_districts(_report(spark, data_dir), 10, largest=True)


def bottom_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten smallest districts by calibrated spending."""
    return ranked_districts(_report(spark, data_dir), 10, largest=False)


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """States ranked by calibrated spending, with names."""
    return ranked_states(_report(spark, data_dir), read_table(spark, data_dir, "hex_shapes"))


def league_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top and bottom districts and named states in one table."""
    return league(_report(spark, data_dir), read_table(spark, data_dir, "hex_shapes"))


def metric_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display labels for district metrics."""
    return labels(_report(spark, data_dir))


def scale_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """District spending scaled 0..1."""
    return scaled_spending(_report(spark, data_dir))


def district_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows as written to the positional CSV."""
    return export_rows(_report(spark, data_dir))
