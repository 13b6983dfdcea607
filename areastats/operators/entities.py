"""Entity hierarchy: persons belong to households; aggregate up, join down."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_copies(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per key, for tables whose rows with an equal key are identical copies.

    Deduplicating on the key (rather than on every column) leaves the output
    hash-partitioned on the key, so a following join or aggregation on it needs
    no second shuffle.
    """
    return df.dropDuplicates(list(key))


def rollup_members(
    persons: DataFrame,
    parent_key: str,
    person_key: str,
    flags: Mapping[str, Column],
    out_key: str | None = None,
) -> DataFrame:
    """Count members and flagged members per parent, unweighted.

    Copies of a person (equal ``person_key``) count once; NULL tests count as
    false.  Flags are evaluated first so only narrow rows move.  Copies are
    removed on (parent, person), which spreads even one very large parent over
    many tasks, and the counts per parent are then combined map-side, so a
    parent holding a large share of all persons never lands whole in one task.
    """
    out_key = out_key or parent_key
    narrow = persons.select(
        parent_key,
        person_key,
        *[F.coalesce(test, F.lit(False)).alias(name) for name, test in flags.items()],
    )
    unique = narrow.dropDuplicates([parent_key, person_key])
    aggs = [F.count(F.lit(1)).alias("members")]
    aggs += [F.count_if(F.col(name)).alias(name) for name in flags]
    return unique.groupBy(F.col(parent_key).alias(out_key)).agg(*aggs)


def attach_rollup(parent: DataFrame, rollup: DataFrame, key: str, fill: Mapping[str, object] | None = None) -> DataFrame:
    """Left-join member counts onto parents; parents without members get ``fill`` (or NULL)."""
    joined = parent.join(rollup, key, "left")
    return joined.fillna(dict(fill)) if fill else joined


def attach_parent(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str, columns: Sequence[str]) -> DataFrame:
    """Copy parent columns down to each child; children without a parent keep NULLs."""
    picked = parent.select(F.col(parent_key).alias(child_key), *columns)
    return child.join(picked, child_key, "left")
