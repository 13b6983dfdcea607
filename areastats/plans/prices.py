"""A monthly house price index from the sales themselves, free of changes in what is sold where.

Every sale's log price is the sum of a level of its stratum (district and property type)
and one of its month.  The strata, of which there are many, are summed out of the least
squares equations exactly; a small system with one equation per month remains.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.plans.levy import current_sales
from areastats.sources.tables import read_table

STRATUM = ("district", "property_type")
BASE_MONTH = "2024-01"


def month_equations(cells: DataFrame, strata: Sequence[str]) -> DataFrame:
    """The equations that remain for the months once the strata are summed out.

    ``cells`` has a row per stratum and ``month`` with its sales ``n`` and the sum ``total`` of their
    values.  Returns ``month``, ``other`` and ``weight``, the entries of the matrix, and with ``other`` NULL
    the right-hand side.  A stratum sold in a single month tells months apart in no way and is left out.
    Each task adds up its own strata, so only months by months, times tasks, are shuffled.
    """
    per_stratum = cells.groupBy(*strata).agg(F.collect_list(F.struct("month", "n", "total")).alias("months"))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        entries: defaultdict[tuple[str, str | None], float] = defaultdict(float)
        for batch in batches:
            for months in batch["months"]:
                sales = sum(m["n"] for m in months)
                mean = sum(m["total"] for m in months) / sales
                for a in months:
                    entries[a["month"], None] += a["total"] - a["n"] * mean
                    for b in months:
                        entries[a["month"], b["month"]] += (a["n"] if a is b else 0.0) - a["n"] * b["n"] / sales
        if entries:
            yield pd.DataFrame([(*months, weight) for months, weight in entries.items()], columns=["month", "other", "weight"])

    parts = per_stratum.where(F.size("months") > 1).select("months").mapInPandas(add_up, "month string, other string, weight double")
    return parts.groupBy("month", "other").agg(F.sum("weight").alias("weight"))


def solve_months(equations: Sequence[tuple[str, str | None, float]], base: str) -> dict[str, float]:
    """The level of every month that a chain of shared strata links to ``base``, whose own is 0."""
    linked, sides = defaultdict(dict), {}
    for month, other, weight in equations:
        if other is None:
            sides[month] = weight
        else:
            linked[month][other] = weight
    reached, new = {base}, [base]
    while new:
        new = [other for month in new for other in linked[month] if other not in reached and not reached.add(other)]
    months = sorted(reached - {base})
    if not months:
        return {base: 0.0}
    matrix = np.array([[linked[a].get(b, 0.0) for b in months] for a in months])
    return {base: 0.0} | dict(zip(months, np.linalg.solve(matrix, [sides[m] for m in months]).tolist()))


def price_index(sales: DataFrame, base: str = BASE_MONTH) -> DataFrame:
    """``month``, its standard-category sales ``num_sales`` and ``price_index``, 100 in the ``base`` month.

    The index is NULL for months that no chain of strata sold in both links to the base, and for all if
    the base has no sale.  Only the equations, months by months, pass through the driver.
    """
    columns = ["price", "date", "ppd_category", *STRATUM]
    sold = current_sales(sales, columns).where((F.col("ppd_category") == "A") & (F.col("price") > 0))
    cells = sold.groupBy(*STRATUM, F.substring("date", 1, 7).alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.log(F.col("price").cast("double"))).alias("total")
    )
    months = cells.groupBy("month").agg(F.sum("n").cast("bigint").alias("num_sales"))
    levels = solve_months([tuple(r) for r in month_equations(cells, STRATUM).collect()], base)
    index = [(month, 100.0 * float(np.exp(level))) for month, level in levels.items()]
    found = sales.sparkSession.createDataFrame(index, "month string, price_index double")
    return months.join(F.broadcast(found), "month", "left")


def monthly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix-adjusted index of house prices per month, from the sales table."""
    return price_index(read_table(spark, data_dir, "property_sales"))
