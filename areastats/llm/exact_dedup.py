"""Finding documents with equal texts when one text may fill a third of the corpus.

Copies are combined in three steps: within each task, then per text and salt, then
across the salts.  Every step groups by the text itself, with its digest to place
it, so no two different texts can ever meet in a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tasks that share the copies of one text.
SALTS = 16


def _combined(rows: DataFrame, salts: int, kept: Column, merged: Column) -> DataFrame:
    """One row per text with ``kept`` and ``group_size``; ``merged`` combines the ``kept`` of several salts."""
    # The salt is that of the task, so each task first combines its own copies into one row.
    salted = rows.withColumn("_salt", F.spark_partition_id() % salts)
    part = salted.groupBy("_digest", "_salt", "_text").agg(kept.alias("_kept"), F.count("*").alias("_rows"))
    return part.groupBy("_digest", "_text").agg(merged.alias("_kept"), F.sum("_rows").alias("group_size"))


def _with_digest(docs: DataFrame, *columns: str | Column) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(*columns, text.alias("_text")).withColumn("_digest", F.sha2("_text", 256))


def duplicate_report(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every row of ``docs``.

    Texts are equal when they are identical; NULL counts as empty.  The row with
    the largest id stays; of several such rows (the same id and text twice) one
    does.  A group whose ids are all NULL keeps one row, with a NULL ``keep_id``.
    Other columns of ``docs`` are not read.
    """
    rows = _with_digest(docs, "doc_id")
    groups = _combined(rows, salts, F.max("doc_id"), F.max("_kept"))
    # Only texts that occur again are looked up, once per salt, so that the many copies of one spread out.
    again = groups.where("group_size > 1").select(
        F.col("_digest").alias("_to"),
        F.octet_length("_text").alias("_bytes"),
        F.xxhash64("_text").alias("_hash"),
        F.col("_kept").alias("keep_id"),
        "group_size",
        F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_slice"),
    )
    each = rows.select(
        "doc_id",
        "_digest",
        F.octet_length("_text").alias("_size"),
        F.xxhash64("_text").alias("_own_hash"),
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int").alias("_salt"),
    )
    same = (F.col("_digest") == F.col("_to")) & (F.col("_salt") == F.col("_slice"))
    same &= (F.col("_size") == F.col("_bytes")) & (F.col("_own_hash") == F.col("_hash"))
    found = each.join(again, same, "left")
    size = F.coalesce("group_size", F.lit(1)).cast("long")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    found = found.select("doc_id", keep.alias("keep_id"), size.alias("group_size"), F.col("_digest").alias("text_sha256"))
    copy = F.row_number().over(Window.partitionBy("text_sha256", "doc_id").orderBy("keep_id"))
    return found.select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (copy == 1)).alias("kept"),
        "text_sha256",
    )


def without_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """``docs`` with one row of each text, that with the largest ``doc_id``; all columns stay as they are.

    Of rows that share text and id, the one with the largest other columns stays.
    Columns must be orderable, so maps are not allowed.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    whole = F.struct("doc_id", *[F.col(f"`{c}`") for c in others], F.col("text").isNull().alias("_no_text"))
    winners = _combined(_with_digest(docs, whole.alias("_row")), salts, F.max("_row"), F.max("_kept"))
    text = F.when(~F.col("_kept._no_text"), F.col("_text"))
    return winners.select(*[text.alias(c) if c == "text" else F.col("_kept")[c].alias(c) for c in docs.columns])
