"""Typed Parquet scans of the input tables.

Every scan applies the explicit schema of :mod:`areastats.sources.schemas` and
turns NaN into NULL in DOUBLE columns, because in Spark ``NaN > 0`` is true and
a NaN spoils every sum it reaches.  Column pruning and filters written after the
scan still reach the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areastats.functions.numbers import nan_to_null
from areastats.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Location of a table: ``<data_dir>/<name>.parquet`` (a file or a folder)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every top-level DOUBLE column."""
    cols: list[Column] = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.DoubleType):
            cols.append(nan_to_null(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its explicit schema, NaN read as NULL."""
    schema = TABLES[name]
    return nan_as_null(spark.read.schema(schema).parquet(table_path(data_dir, name)))


def read_microdata(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    columns: Iterable[str],
    period: str | None = None,
    shard_column: str | None = None,
    shards: Iterable[object] | None = None,
) -> DataFrame:
    """Load chosen variables of one entity table for one period and some shards.

    ``period`` keeps rows whose ``period`` equals it exactly; ``shards`` keeps
    rows whose ``shard_column`` is one of the given values (for example a list of
    state codes).  Both become Parquet pushed filters, and partition filters when
    the table is partitioned on those columns.
    """
    df = spark.read.schema(schema).parquet(path)
    if period is not None:
        df = df.where(F.col("period") == F.lit(period))
    if shards is not None:
        if shard_column is None:
            raise ValueError("shards needs shard_column")
        df = df.where(F.col(shard_column).isin(list(shards)))
    return nan_as_null(df.select(*columns))


def read_table_in_order(spark: SparkSession, data_dir: str, name: str, order_col: str = "_input_order") -> DataFrame:
    """Read a table with a column giving each row's place in the input.

    The order is (file path, row number within the file), so "the last row in
    the input wins" can be decided by an aggregation instead of by a sort.
    """
    schema = TABLES[name]
    raw = spark.read.schema(schema).parquet(table_path(data_dir, name))
    ordered = raw.select(
        *schema.fieldNames(),
        F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias(
            order_col
        ),
    )
    return nan_as_null(ordered)
