"""Survey-weighted statistics over a table with an ordinary weight column.

Each weight is applied exactly once: a count of members is multiplied by its
household's weight, and a recipient total is a sum of weights over recipients.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areastats.functions.numbers import safe_ratio
from areastats.operators.ordered import running_total, values_at_cumulative


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def indicator_flags(df: DataFrame, flags: Mapping[str, Column], within: Column | None = None) -> DataFrame:
    """Add 0/1 columns, 1 where the test (ANDed with ``within``) is true, NULL counting as false."""
    cols = {}
    for name, test in flags.items():
        cond = test if within is None else (within & test)
        cols[name] = F.when(F.coalesce(cond, F.lit(False)), F.lit(1)).otherwise(F.lit(0))
    return df.withColumns(cols)


def apply_weights(df: DataFrame, cols: Sequence[str], weight: str, prefix: str = "weighted_") -> DataFrame:
    """Add ``weighted_<col>`` = col * weight for every column, in one projection."""
    return df.withColumns({f"{prefix}{c}": F.col(c) * F.col(weight) for c in cols})


def weighted_sum(value: str | Column, weight: str | Column, within: Column | None = None) -> Column:
    """Aggregate: sum of value * weight (over rows where ``within`` holds), NULL if none."""
    term = _col(value) * _col(weight)
    return F.sum(term if within is None else F.when(within, term))


def weighted_count(weight: str | Column, within: Column | None = None) -> Column:
    """Aggregate: sum of weights (over rows where ``within`` holds), NULL if none."""
    return F.sum(_col(weight) if within is None else F.when(within, _col(weight)))


def weighted_median(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    weight: str,
    method: str = "inverted_cdf",
    out: str | None = None,
) -> DataFrame:
    """Weighted median of ``value`` per group of ``by``.

    ``inverted_cdf`` (default): the smallest value whose ascending running weight
    reaches half the group total.  ``midpoint``: merge equal values, give value i
    the position (running weight through i - w_i / 2) / total and interpolate
    linearly at 0.5, clamped to the first and last value.  NULL values and
    weights <= 0 are skipped; groups without usable rows give no row.
    """
    out = out or value
    group = list(by)
    rows = df.where(F.col(value).isNotNull() & (F.col(weight) > 0)).select(*group, value, weight)
    if method == "inverted_cdf":
        picked = values_at_cumulative(rows, value, weight, [lambda total: total / F.lit(2.0)], group)
        return picked.select(*group, F.col(value).alias(out))
    if method == "midpoint":
        merged = rows.groupBy(*group, value).agg(F.sum(weight).alias("_vw"))
        ran = running_total(merged, "_vw", value, group, total_col="_total")
        pos = ran.withColumn("_p", (F.col("running") - F.col("_vw") / F.lit(2.0)) / F.col("_total"))
        lo_hi = pos.groupBy(*group).agg(
            F.max_by(F.struct(F.col("_p").alias("p"), F.col(value).alias("v")), F.when(F.col("_p") <= 0.5, F.col("_p"))).alias("lo"),
            F.min_by(F.struct(F.col("_p").alias("p"), F.col(value).alias("v")), F.when(F.col("_p") >= 0.5, F.col("_p"))).alias("hi"),
        )
        lo_p, lo_v, hi_p, hi_v = F.col("lo.p"), F.col("lo.v"), F.col("hi.p"), F.col("hi.v")
        interpolated = lo_v + (F.lit(0.5) - lo_p) / (hi_p - lo_p) * (hi_v - lo_v)
        median = (
            F.when(F.col("lo").isNull() | F.col("lo.p").isNull(), hi_v)
            .when(F.col("hi").isNull() | F.col("hi.p").isNull(), lo_v)
            .when(hi_p == lo_p, lo_v)
            .otherwise(interpolated)
        )
        return lo_hi.select(*group, median.alias(out))
    raise ValueError(f"unknown median method {method!r}")


def weighted_quantiles(
    df: DataFrame,
    value: str,
    weight: str,
    probabilities: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Weighted quantiles: for each p, the smallest value whose running weight reaches p * total.

    Returns ``by + ['p', value]``.
    """
    group = list(by)
    probs = [float(p) for p in probabilities]
    rows = df.where(F.col(value).isNotNull() & (F.col(weight) > 0)).select(*group, value, weight)
    rules = [lambda total, p=p: total * F.lit(p) for p in probs]
    picked = values_at_cumulative(rows, value, weight, rules, group)
    p_of = F.array(*[F.lit(p) for p in probs])[F.col("target_id")]
    return picked.select(*group, p_of.alias("p"), value)


def exact_median(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    out: str | None = None,
) -> DataFrame:
    """Plain median per group, the middle pair averaged, NULL values skipped.
    """
    out = out or value
    group = list(by)
    rows = df.where(F.col(value).isNotNull()).select(*group, value)
    # With weight 1 the total is the row count n; the middle pair is at ranks
    # floor((n + 1) / 2) and floor(n / 2) + 1 (the same rank when n is odd).
    middle = [lambda n: F.floor((n + 1) / 2), lambda n: F.floor(n / 2) + 1]
    picked = values_at_cumulative(rows, value, F.lit(1.0), middle, group)
    return picked.groupBy(*group).agg(F.avg(value).alias(out))


def calibrate_to_total(df: DataFrame, col: str, target: float, out: str | None = None) -> DataFrame:
    """Scale ``col`` so that it sums to ``target`` over all rows; NULLs stay NULL.

    The input is an area-level table (one row per area), so the total is taken
    with a window over that bounded table rather than a join.
    """
    out = out or col
    total = F.sum(col).over(Window.partitionBy())
    return df.withColumn(out, F.col(col) * safe_ratio(F.lit(float(target)), total))


def share_above(
    df: DataFrame,
    value: str,
    weight: str | Column,
    thresholds: Sequence[float],
    within: Column | None = None,
) -> DataFrame:
    """Weighted total and the part strictly above each threshold, one row per threshold.

    Returns ``threshold, total, above, share``; share is NULL when total is 0.
    NULL values are never above.  All thresholds come from one aggregation.
    """
    w = _col(weight)
    base = w if within is None else F.when(within, w)
    aggs = [F.sum(base).alias("total")]
    for i, t in enumerate(thresholds):
        aggs.append(F.sum(F.when(F.col(value) > F.lit(float(t)), base)).alias(f"_a{i}"))
    row = df.agg(*aggs)
    pairs = [
        F.struct(F.lit(float(t)).alias("threshold"), F.coalesce(F.col(f"_a{i}"), F.lit(0.0)).alias("above"))
        for i, t in enumerate(thresholds)
    ]
    return row.select(F.col("total"), F.inline(F.array(*pairs))).select(
        "threshold",
        F.coalesce(F.col("total"), F.lit(0.0)).alias("total"),
        "above",
        safe_ratio(F.col("above"), F.col("total")).alias("share"),
    )


def cumulative_share(
    df: DataFrame,
    order: str,
    weight: str | Column,
    tiebreak: str,
    out: str = "cumsum_pct",
) -> DataFrame:
    """Weighted cumulative distribution in percent along ``(order, tiebreak)``.

    100 * running weight / total weight, a row per input row; never falls and
    ends at 100.
    """
    ran = running_total(df, weight, order, tiebreak=tiebreak, total_col="_total")
    return ran.withColumn(out, F.lit(100.0) * F.col("running") / F.col("_total")).drop("running", "_total")
