"""Change records: resolve add / change / delete records to the current table.

A published record says a row was added (A), changed (C) or deleted (D).  The
current row of a key is its latest record by publication time; among records
published at the same time a delete beats a change, which beats an add.  The
rule is a maximum, so applying records twice, or in any batch order, gives the
same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Precedence of record statuses published at the same time: delete > change > add.
STATUS_PRECEDENCE = {"A": 0, "C": 1, "D": 2}


def status_rank(status: Column) -> Column:
    """Numeric precedence of a record status; unknown statuses rank lowest."""
    pairs = []
    for code, rank in STATUS_PRECEDENCE.items():
        pairs.extend([F.lit(code), F.lit(rank)])
    return F.coalesce(F.try_element_at(F.create_map(*pairs), status), F.lit(-1))


def record_order(time_col: str = "published_at", status_col: str = "record_status") -> Column:
    """The ordering key of a record: publication time, then status precedence."""
    return F.struct(F.col(time_col).alias("t"), status_rank(F.col(status_col)).alias("s"))


def latest_records(
    records: DataFrame,
    key: str = "transaction_id",
    columns: Sequence[str] | None = None,
    time_col: str = "published_at",
    status_col: str = "record_status",
) -> DataFrame:
    """The latest record of every key, deletes included (as tombstones).

    One shuffle on the key; ``max_by`` combines map-side, so repeated copies of
    a record cost nothing after the first.
    """
    cols = list(columns) if columns is not None else records.columns
    if key not in cols:
        cols = [key, *cols]
    for needed in (time_col, status_col):
        if needed not in cols:
            cols.append(needed)
    payload = F.struct(*[F.col(c) for c in cols])
    return (
        records.groupBy(key)
        .agg(F.max_by(payload, record_order(time_col, status_col)).alias("_r"))
        .select("_r.*")
    )


def current_rows(
    records: DataFrame,
    key: str = "transaction_id",
    columns: Sequence[str] | None = None,
    time_col: str = "published_at",
    status_col: str = "record_status",
) -> DataFrame:
    """The current table: latest record per key, keys whose latest record is a delete dropped."""
    latest = latest_records(records, key, columns, time_col, status_col)
    return latest.where(F.col(status_col) != F.lit("D"))
