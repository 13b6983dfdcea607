"""Numbering the rows of a table in a fixed order without a single-task sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areastats.operators.reuse import materialized

#: ``monotonically_increasing_id`` keeps the place within a partition in its low bits.
PLACE_BITS = 33


def numbered_rows(df: DataFrame, order: list[str | Column], name: str) -> DataFrame:
    """``df`` with the column ``name``: 0 for the first row in ``order``, then 1, 2, and so on.

    Ranges of the order are sorted in parallel and written once; each row's number
    is its place in its range plus the size of the ranges before, of which there
    are as many as shuffle partitions.
    """
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = materialized(placed.withColumn(name, F.monotonically_increasing_id()))
    part = F.shiftright(name, PLACE_BITS)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    joined = placed.join(F.broadcast(offsets), part == F.col("_part"))
    number = F.col(name).bitwiseAND(F.lit((1 << PLACE_BITS) - 1)) + F.col("_before")
    return joined.withColumn(name, number).drop("_part", "_before")
