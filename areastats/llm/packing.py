"""Packing tokenised documents into fixed-length training sequences.

Pieces are packed in rounds.  Every task packs its own pieces best-fit and emits
the bins that are nearly full.  The others become items of the next round, in
which fewer tasks meet the underfull bins of several, until they fit in one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastats.llm.tokens import text_encoder
from areastats.operators.reuse import materialized

SEQUENCE_TOKENS = 1024
#: Items that one task packs at a time.
TASK_ITEMS = 200_000
#: Rounds of merging after which underfull bins are emitted as they are.
ROUNDS = 4

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
BINS = "bin long, size int, done boolean, items array<struct<doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Token ids of every document, closed by ``end_id``, cut into pieces of at most ``capacity``.

    Only longer documents are cut; then every piece is full but the first, which
    takes the remainder.  An empty or NULL text gives one piece of one token.
    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if
    asked for, ``ids`` as little-endian unsigned 32-bit integers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            for row, found, sizes in encoder.encode(batch.column("text")):
                ids = np.insert(found, np.cumsum(sizes), end_id).astype("<u4")
                sizes = sizes + 1
                begins = np.cumsum(sizes) - sizes
                count = -(-sizes // capacity)
                which = np.repeat(np.arange(len(sizes)), count)
                piece = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                end = sizes[which] - (count[which] - 1 - piece) * capacity
                start = np.maximum(0, end - capacity)
                parts = [ids[a:b] for a, b in zip(begins[which] + start, begins[which] + end, strict=True)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("doc_id").slice(row, len(sizes)).take(pa.array(which)),
                        "piece": pa.array(piece, pa.int32()),
                        "start": pa.array(start),
                        "length": pa.array(end - start),
                        "ids_crc32": pa.array([zlib.crc32(p) for p in parts], pa.int64()),
                    }
                    | ({"ids": pa.array([p.tobytes() for p in parts], pa.binary())} if with_ids else {})
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES + ", ids binary" * with_ids)


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Bin number of every item: largest first, each into the fullest open bin that holds it."""
    bins = np.zeros(len(sizes), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by room left
    rooms = 0  # bit r is set if a bin has room r
    made = 0
    for item in np.argsort(-sizes, kind="stable"):
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = open_bins[room].pop()
            if not open_bins[room]:
                rooms &= ~(1 << room)
        else:
            room, number, made = capacity, made, made + 1
        bins[item] = number
        if left := room - size:
            open_bins[left].append(number)
            rooms |= 1 << left
    return bins


def packed(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, nearly_full: int | None = None, task_items: int = TASK_ITEMS) -> DataFrame:
    """Place every piece in a sequence: the columns of :func:`token_pieces` with ``sequence_id`` and ``offset``.

    Pieces of a sequence follow one another from offset 0 without gaps.  A bin with
    at most ``nearly_full`` tokens of room (default: none) is final after the round that
    made it.  Underfull bins are dealt to fewer and fewer tasks; a task never holds more than
    about ``task_items`` of them, so bins that nothing can complete are emitted
    after the last round.  An empty input gives an empty result.
    """
    spare = nearly_full if nearly_full is not None else 0

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        count = 0
        for batch in batches:
            held.append(batch)
            count += len(batch)
            if count >= task_items:
                yield merged(pd.concat(held, ignore_index=True))
                held, count = [], 0
        if count:
            yield merged(pd.concat(held, ignore_index=True))

    def merged(items: pd.DataFrame) -> pd.DataFrame:
        sizes = items["size"].to_numpy()
        number = best_fit(sizes, capacity)
        order = np.argsort(number, kind="stable")
        first = np.flatnonzero(np.diff(number[order], prepend=-1))
        total = np.add.reduceat(sizes[order], first)
        lists = items["items"].to_numpy()[order]
        bounds = [*first, len(order)]
        joined = [np.concatenate(lists[a:b]) if b - a > 1 else lists[a] for a, b in zip(bounds, bounds[1:])]
        # A bin keeps the number of one of its items, so numbers stay unique over all tasks and rounds.
        return pd.DataFrame(
            {"bin": items["bin"].to_numpy()[order[first]], "size": total, "done": total >= capacity - spare, "items": joined}
        )

    item = F.array(F.struct(*[f.split()[0] for f in PIECES.split(", ")]))
    start = pieces.select(
        F.monotonically_increasing_id().alias("bin"), F.col("length").cast("int").alias("size"), F.lit(False).alias("done"), item.alias("items")
    )
    full = F.col("size") >= capacity - spare
    whole = materialized(start)
    finished = [whole.where(full)]
    rest = whole.where(~full)
    left = rest.count()
    for _ in range(ROUNDS):
        if not left:
            break
        tasks = -(-left // task_items)
        # The hash differs between rounds, so that other bins meet.
        mixed = rest.repartition(tasks, F.xxhash64("bin", F.lit(len(finished))))
        made = materialized(mixed.mapInPandas(pack, BINS))
        finished.append(made.where("done"))
        rest = made.where("not done")
        before, left = left, rest.count()
        if tasks == 1 or left == before:
            break
    finished.append(rest)
    bins = finished[0]
    for more in finished[1:]:
        bins = bins.unionByName(more)
    before = F.expr("aggregate(slice(items, 1, _place), 0L, (total, item) -> total + item.length)")
    each = bins.select("bin", "items", F.posexplode("items").alias("_place", "_item"))
    return each.select("_item.*", F.col("bin").alias("sequence_id"), before.alias("offset"))


def packed_tokens(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Like :func:`packed`, with the ``ids`` of every piece, so the result can be trained on.

    ``pieces`` come from :func:`token_pieces` with ids.  Only their sizes take part in the packing; the ids
    are joined to the places at the end.
    """
    kept = materialized(pieces.withColumn("_key", F.monotonically_increasing_id()))
    # The key stands in for the document's id, which rows may share.
    sizes = kept.select(F.col("_key").alias("doc_id"), "piece", "start", "length", "ids_crc32")
    places = packed(sizes, capacity).select(F.col("doc_id").alias("_key"), "sequence_id", "offset")
    return kept.join(places, "_key").drop("_key")
