"""Order statistics that scale: running totals and values at a cumulative weight.

Spark sends every row of an unpartitioned window to one task, and ``median``
keeps a whole group's values in one aggregation buffer.  Both break when one
group (or the whole table) is large or skewed.  One plan serves every size here:

1. rows are range-partitioned by group and order, so a large group spans many
   partitions, and written once together with their partition's number;
2. the totals of each group's partitions (a few rows) give every part its offset;
3. a window adds the running sum inside each part.

The range edges shape the work, never the result: both passes read the same
written rows, and answers are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areastats.operators.reuse import materialized

# Relative slack when comparing a floating running sum with a target weight, so
# that summation order (which Spark does not fix) cannot move an exact tie.
TIE_SLACK = 1e-12

_RUN = Window.unboundedPreceding


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL, so a NULL group is a group like any other.

    The result has the keys once (from the left) and every other column of both
    sides; a semi join keeps the left columns only.
    """
    keys = list(keys)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        eq = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = eq if cond is None else cond & eq
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.drop(*[f"_r_{k}" for k in keys])


def running_total(
    df: DataFrame,
    weight: str | Column,
    order: str,
    partition_by: Sequence[str] = (),
    tiebreak: str | None = None,
    running_col: str = "running",
    total_col: str = "group_total",
) -> DataFrame:
    """Add the inclusive running sum of ``weight`` in ``(order, tiebreak)`` order.

    The running sum restarts for every ``partition_by`` group; ``total_col`` is
    the group's total.  Where ``order`` repeats within a group, ``tiebreak`` must
    tell the rows apart: it makes the order total and lets a frequent value span
    several partitions.
    """
    group = list(partition_by)
    order_cols = [order] + ([tiebreak] if tiebreak else [])
    ranged = df.withColumn("_w", _as_col(weight).cast("double")).repartitionByRange(*group, *order_cols)
    x = materialized(ranged.withColumn("_part", F.spark_partition_id()))

    keys = [*group, "_part"]
    whole = Window.partitionBy(*group)
    before = whole.orderBy("_part").rowsBetween(_RUN, -1)
    offsets = x.groupBy(*keys).agg(F.sum("_w").alias("_t")).select(
        *keys,
        F.coalesce(F.sum("_t").over(before), F.lit(0.0)).alias("_off"),
        F.sum("_t").over(whole).alias(total_col),
    )
    within = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(_RUN, Window.currentRow)
    return (
        _join(x, offsets, keys)
        .withColumn(running_col, F.col("_off") + F.sum("_w").over(within))
        .drop("_part", "_off", "_w")
    )


def value_reaching(target: Column, value: str, running: str = "running") -> Column:
    """Aggregate: the smallest ``value`` whose running weight reaches ``target``, else the largest."""
    reached = F.col(running) >= target - F.lit(TIE_SLACK) * F.abs(target)
    return F.coalesce(F.min(F.when(reached, F.col(value))), F.max(value))


# A target given as a rule: the group's total weight (a Column) -> the absolute
# cumulative weight wanted, e.g. ``lambda total: total / 2`` for a median.
TargetRule = Callable[[Column], Column]


def values_at_cumulative(
    df: DataFrame, value: str, weight: str | Column, targets: Sequence[TargetRule], partition_by: Sequence[str] = ()
) -> DataFrame:
    """For each target, the smallest ``value`` whose cumulative weight reaches it.

    Each rule of ``targets`` turns a group's total weight into the cumulative
    weight wanted; ``target_id`` is its position.  Equal values are merged before
    they are ordered, so a frequent value costs one row.  Rows of ``df`` must have a
    non-NULL value and a positive weight.  Returns ``partition_by + [target_id, value]``.
    """
    group = list(partition_by)
    merged = df.groupBy(*group, value).agg(F.sum(_as_col(weight)).alias("_vw"))
    ran = running_total(merged, "_vw", value, group)
    picks = [value_reaching(rule(F.col("group_total")), value) for rule in targets]
    picked = ran.groupBy(*group).agg(F.array(*picks).alias("_picked"))
    return picked.select(*group, F.posexplode("_picked").alias("target_id", value)).where(F.col(value).isNotNull())
