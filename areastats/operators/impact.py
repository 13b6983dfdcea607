"""Area impact of a levy on transactions: uprating, thresholds, geocoding and
area statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areastats.functions.keys import normalize_key
from areastats.functions.numbers import round_half_even
from areastats.operators.columns import left_lookup
from areastats.operators.ordered import running_total, value_reaching


def uprate_factor(index: Mapping[str, float], from_period: str, to_period: str) -> float:
    """Ratio of two price-index values: index[to] / index[from]."""
    return index[to_period] / index[from_period]


def uprate(df: DataFrame, col: str, factor: float, out: str) -> DataFrame:
    """Add ``out`` = col * factor, unrounded."""
    return df.withColumn(out, F.col(col).cast("double") * F.lit(float(factor)))


def thresholds_met(value: Column, thresholds: Sequence[int]) -> Column:
    """Array of the thresholds that ``value`` is at or above."""
    arr = F.array(*[F.lit(int(t)).cast("bigint") for t in thresholds])
    return F.filter(arr, lambda t: value >= t)


def explode_thresholds(df: DataFrame, value: str, thresholds: Sequence[int], out: str = "threshold") -> DataFrame:
    """One row per (row, threshold met): every threshold the value is at or above."""
    return df.withColumn(out, F.explode(thresholds_met(F.col(value), thresholds)))


def postcode_lookup(postcodes: DataFrame, key: str = "pcds", area: str = "pcon") -> DataFrame:
    """Distinct (postcode, area) pairs with an area; a postcode in two areas keeps both."""
    return postcodes.where(F.col(area).isNotNull()).select(key, area).distinct()


def geocode(
    facts: DataFrame,
    lookup: DataFrame,
    fact_key: str = "postcode_key",
    lookup_key: str = "pcds",
    area: str = "pcon",
) -> DataFrame:
    """Attach the area of every fact through its key; a key in several areas gives a row per area.

    Every fact is kept; facts without a key or without a match get a NULL
    area.  Neither facts without a key nor those of a frequent one pile into one
    partition (see :func:`left_lookup`).
    """
    return left_lookup(facts, lookup, fact_key, lookup_key, [area])


def with_postcode_key(df: DataFrame, postcode: str = "postcode", out: str = "postcode_key") -> DataFrame:
    """Add the normalized postcode key: outer white space stripped, upper case."""
    return df.withColumn(out, normalize_key(F.col(postcode)))


def collapse_categories(
    census: DataFrame,
    by: Sequence[str],
    value: str = "observation",
    category: str = "category",
    exclude: Sequence[str] = ("Does not apply",),
    out: str = "total_households",
) -> DataFrame:
    """Long category table to totals per ``by``, excluded categories dropped (NULL kept)."""
    keep = ~F.coalesce(F.col(category).isin(list(exclude)), F.lit(False))
    return census.where(keep).groupBy(*by).agg(F.sum(value).alias(out))


def area_stats(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Count, mean, exact median (middle pair averaged) and sum per group, rounded half-even."""
    # One row per distinct value carries all four statistics; NULL values only count as rows.
    values = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_rows"), F.count(value).alias("_n"))
    ran = running_total(values, "_n", value, by, total_col="_all")
    middle = [value_reaching(rank, value) for rank in (F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1)]
    total = F.sum(F.col(value) * F.col("_n"))
    return ran.groupBy(*by).agg(
        F.sum("_rows").alias("num_sales"),
        round_half_even(total / F.nullif(F.sum("_n"), F.lit(0))).alias("mean_price"),
        round_half_even((middle[0] + middle[1]) / 2).alias("median_price"),
        round_half_even(total).alias("total_value"),
    )


def rank_within(df: DataFrame, partition_by: Sequence[str], order: Sequence[Column], out: str = "rank") -> DataFrame:
    """Distinct ranks 1, 2, ... within each group in the given (total) order."""
    w = Window.partitionBy(*partition_by).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w).cast("int"))


def last_by_key(df: DataFrame, key: str, order: Column) -> DataFrame:
    """One row per key: the row with the largest ``order`` wins."""
    cols = [c for c in df.columns]
    return df.groupBy(key).agg(F.max_by(F.struct(*cols), order).alias("_r")).select("_r.*")
