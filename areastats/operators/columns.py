"""Table-shaping operators shared by the reports: column alignment, code filters,
stacking of shards and layers, and joins of metrics and labels onto shapes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def align_columns(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    rename: Mapping[str, str] | None = None,
    copy: Mapping[str, str] | None = None,
    constants: Mapping[str, object] | None = None,
) -> DataFrame:
    """Select, copy, rename and add constant columns in one projection.

    ``copy`` maps new names to existing columns; ``rename`` maps existing names
    to new ones; ``keep`` (default: all) picks the columns kept, before renaming.
    """
    keep = list(keep) if keep is not None else list(df.columns)
    rename = dict(rename or {})
    cols: list[Column] = [F.col(c).alias(rename.get(c, c)) for c in keep]
    cols += [F.col(src).alias(dst) for dst, src in (copy or {}).items()]
    cols += [F.lit(v).alias(k) for k, v in (constants or {}).items()]
    return df.select(*cols)


def filter_codes(
    df: DataFrame, col: str, include: Sequence[object] | None = None, exclude: Sequence[object] | None = None
) -> DataFrame:
    """Keep rows whose code is in ``include``; drop rows whose code is in ``exclude``.

    Exclusion keeps NULL codes (a missing code is not one of the excluded ones).
    """
    out = df
    if include is not None:
        out = out.where(F.col(col).isin(list(include)))
    if exclude is not None:
        out = out.where(~F.coalesce(F.col(col).isin(list(exclude)), F.lit(False)))
    return out


def drop_missing_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows without a value in any of the key columns."""
    return df.dropna(subset=list(cols))


def flat_levy(count: Column, amount: int) -> Column:
    """Revenue of a flat yearly levy: count * amount, as a whole number."""
    return (count * F.lit(amount)).cast("bigint")


def union_shards(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack tables of one schema by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def union_layers(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack feature tables whose columns differ; missing columns become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


# Parts into which the facts of every key are split for a lookup.
SALTS = 16


def left_lookup(
    facts: DataFrame, lookup: DataFrame, fact_key: str, lookup_key: str, columns: Sequence[str]
) -> DataFrame:
    """Left join of facts to a lookup on a text key: every fact kept, lookup ``columns`` added.

    A key found several times in the lookup gives a row per match; a fact whose
    key is NULL or unmatched gets NULLs.  In a shuffled join all facts with a
    NULL key would land in the NULL key's one partition, so their join key is
    replaced by a hash of the row, spreading them over every partition, and
    the join condition refuses them.  The same hash deals the facts of each key to
    ``SALTS`` parts, and the lookup is repeated for every part, so a key that many
    facts share is spread as well.  Facts are computed once (one join, no
    split and union).  The planner broadcasts the lookup when its measured
    size allows.
    """
    picked = lookup.select(F.col(lookup_key).alias("_lookup_key"), *[F.col(c) for c in columns])
    picked = picked.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    has_key = F.col(fact_key).isNotNull()
    # Map columns cannot be hashed; without any other column the input partition spreads the rows.
    hashable = [F.col(f.name) for f in facts.schema.fields if not isinstance(f.dataType, T.MapType)]
    row_hash = F.xxhash64(*hashable) if hashable else F.spark_partition_id()
    spread = F.coalesce(F.col(fact_key).cast("string"), F.concat(F.lit("\u0000"), row_hash.cast("string")))
    x = facts.withColumns({"_join_key": spread, "_has_key": has_key, "_salt": F.pmod(row_hash, F.lit(SALTS)).cast("int")})
    same = (x["_join_key"] == picked["_lookup_key"]) & (x["_salt"] == picked["_part"])
    joined = x.join(picked, same & x["_has_key"], "left")
    return joined.select(*[x[c] for c in facts.columns], *[picked[c] for c in columns])


def attach_labels(
    df: DataFrame, labels: DataFrame, key: str, label_key: str, label: str, out: str, default: str | None = None
) -> DataFrame:
    """Add a label looked up by code; a miss is NULL, or ``default`` when given.

    Label tables are dimension-sized; the planner broadcasts them when their
    measured size allows.
    """
    table = labels.select(F.col(label_key).alias(key), F.col(label).alias(out)).dropDuplicates([key])
    joined = df.join(table, key, "left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(default))) if default is not None else joined


def join_metrics(
    features: DataFrame, metrics: DataFrame, on: str, metric: str, out: str = "value", fill: float | None = 0.0
) -> DataFrame:
    """Every feature once with its metric; metrics are summed per key first, a miss becomes ``fill``."""
    per_key = metrics.groupBy(on).agg(F.sum(metric).alias(out))
    joined = features.join(per_key, on, "left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(fill))) if fill is not None else joined


def join_hex_layout(features: DataFrame, hexes: DataFrame, on: str = "name") -> DataFrame:
    """Add each feature's hex cell (``q``, ``r``) by name; features without a cell are dropped."""
    cells = hexes.select(F.col("n").alias(on), "q", "r").dropDuplicates([on])
    return features.join(cells, on, "inner")
