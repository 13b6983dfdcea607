"""Shuffling a corpus into shards whose sizes differ by at most one row.

Rows are numbered in a fixed order and a keyed permutation of those numbers
deals them out: the permuted number gives the shard and the place in it.  The
permutation is computed, not stored, so anyone can say where row 7 went, or
which row lies at place 3 of shard 5, from the row count and the seed alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastats.llm.row_order import numbered_rows

ROUNDS = 6


class Permutation:
    """Keyed permutation of 0 to ``size`` - 1 by a Feistel network.

    Numbers are written with two digits, one below ``a`` and one below ``b``, where
    ``a * b`` is just above ``size``.  Each round adds a keyed hash of one digit to
    the other.  A result beyond ``size`` is permuted again until it lies inside.
    """

    def __init__(self, size: int, seed: int):
        self.size, self.seed = size, seed
        self.a = max(1, isqrt(max(0, size - 1)) + 1)
        self.b = max(1, -(-size // self.a))

    def _hash(self, digit: np.ndarray, turn: int) -> np.ndarray:
        """SplitMix64 finaliser of digit, round and seed."""
        key = (self.seed * 0x9E3779B97F4A7C15 + (turn + 1) * 0xD1B54A32D192ED03) % (1 << 64)
        x = digit.astype(np.uint64) + np.uint64(key)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))

    def _once(self, x: np.ndarray, back: bool) -> np.ndarray:
        high, low = x // self.b, x % self.b
        for turn in reversed(range(ROUNDS)) if back else range(ROUNDS):
            digit, other, base = (high, low, self.a) if turn % 2 else (low, high, self.b)
            step = (self._hash(other, turn) % np.uint64(base)).astype(np.int64)
            moved = (digit - step if back else digit + step) % base
            high, low = (moved, low) if turn % 2 else (high, moved)
        return high * self.b + low

    def _walk(self, numbers: np.ndarray, back: bool) -> np.ndarray:
        out = self._once(np.asarray(numbers, np.int64), back)
        while len(outside := np.flatnonzero(out >= self.size)):
            out[outside] = self._once(out[outside], back)
        return out

    def forward(self, numbers: np.ndarray) -> np.ndarray:
        return self._walk(numbers, False)

    def inverse(self, numbers: np.ndarray) -> np.ndarray:
        return self._walk(numbers, True)


def sharded(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Shard and place of every document: ``doc_id``, ``size``, ``text_crc32``, ``row``, ``shard`` and ``slot``.

    ``size`` is the UTF-8 length of the text plus 8 bytes, of which a NULL text has
    only the latter; its checksum is 0, as of an empty text.  ``row`` numbers the
    documents by id (NULL first), then checksum and size; rows equal in all three
    are interchangeable.  Row counts of shards differ by at most one and slots have
    no gaps.  The same rows and ``seed`` give the same result, however the input is
    partitioned.  Only these small columns are shuffled, never texts.
    """
    text = F.coalesce("text", F.lit(""))
    keys = docs.select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    rows = numbered_rows(keys, ["doc_id", "text_crc32", "size"], "row")
    permutation = Permutation(rows.count(), seed)

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            to = permutation.forward(x["row"].to_numpy())
            yield x.assign(shard=(to % shards).astype(np.int32), slot=to // shards)

    # doc_id may be NULL, which pandas would turn into a float: carry it as text.
    carried = rows.withColumn("doc_id", F.col("doc_id").cast("string"))
    placed = carried.mapInPandas(dealt, "doc_id string, size long, text_crc32 long, row long, shard int, slot long")
    return placed.withColumn("doc_id", F.col("doc_id").cast("long"))
