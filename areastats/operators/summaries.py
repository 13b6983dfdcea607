"""Approximate weighted quantiles from small summaries that can be merged.

Exact quantiles need all rows in order.  Here every task reduces the rows of a group to a
few hundred values that stand for equal shares of their weight.  Summaries are put together
and reduced again, so the shuffle holds summaries instead of rows and no group is ever sorted as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Values in a summary.  Reducing moves a rank by at most half a share, 1/400 of the weight; it happens twice.
SHARES = 200
#: Rows that a task holds before it reduces them.
TASK_ROWS = 1_000_000
#: Parts in which the summaries of a group are merged first.
PARTS = 16


def reduced(values: np.ndarray, weights: np.ndarray, shares: int = SHARES) -> tuple[np.ndarray, np.ndarray]:
    """At most ``shares`` of the values, each with an equal part of all weight: the middle ones of equal shares."""
    if len(values) <= shares:
        return values, weights
    order = np.argsort(values, kind="stable")
    running = np.cumsum(weights[order])
    middles = (np.arange(shares) + 0.5) * running[-1] / shares
    picked = np.minimum(np.searchsorted(running, middles), len(values) - 1)
    return values[order][picked], np.full(shares, running[-1] / shares)


def approximate_quantiles(df: DataFrame, value: str, weight: str, probabilities: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """``by``, ``p`` and ``value``: a value that occurs, whose weighted rank is within a hundredth of ``p``.

    Rows without a value or with no positive weight are skipped; a group without others gives no row.
    """
    group = list(by)
    rows = df.where(F.col(value).isNotNull() & (F.col(weight) > 0))
    rows = rows.select(*group, F.col(value).cast("double").alias("_value"), F.col(weight).cast("double").alias("_weight"))

    def summary(part: pd.DataFrame) -> pd.DataFrame:
        values, weights = reduced(part["_value"].to_numpy(), part["_weight"].to_numpy())
        return pd.DataFrame({c: part[c].iloc[:1].repeat(len(values)).to_numpy() for c in group} | {"_value": values, "_weight": weights})

    def in_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, count = [], 0
        for batch in batches:
            held.append(batch)
            count += len(batch)
            if count >= TASK_ROWS:
                yield from summaries(held)
                held, count = [], 0
        if count:
            yield from summaries(held)

    def summaries(held: list[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(held, ignore_index=True)
        yield from (summary(part) for _, part in rows.groupby(group, dropna=False)) if group else (summary(rows),)

    def quantiles(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("_value", kind="stable")
        running = part["_weight"].cumsum().to_numpy()
        # The slack keeps rounding from passing over a value that reaches the rank exactly.
        at = np.minimum(np.searchsorted(running, np.array(probabilities) * running[-1] * (1 - 1e-12)), len(part) - 1)
        found = {c: part[c].iloc[:1].repeat(len(at)).to_numpy() for c in group}
        return pd.DataFrame(found | {"p": list(probabilities), value: part["_value"].to_numpy()[at]})

    made = rows.mapInPandas(in_task, rows.schema)
    merged = made.groupBy(*group, F.pmod(F.xxhash64("_value", "_weight"), F.lit(PARTS)).alias("_part"))
    merged = merged.applyInPandas(lambda part: summary(part.drop(columns="_part", errors="ignore")), rows.schema)
    result = T.StructType([rows.schema[c] for c in group] + [T.StructField("p", T.DoubleType()), T.StructField(value, T.DoubleType())])
    return merged.groupBy(*group).applyInPandas(quantiles, result)
