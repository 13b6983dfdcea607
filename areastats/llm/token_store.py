"""Token ids of a corpus in a compact binary table.

Each row of the table is a block: consecutive documents in ascending id order.
A block numbers its token ids by falling frequency, so common tokens get small
ranks, and writes every rank in one to four bytes.  The lengths of the codes
stand apart, two bits each, four to a control byte.  A reader looks up each
control byte in a table, which gives the place of every code at once, and turns
ranks back into ids with the block's own ranking.

The table is Parquet, so any Spark reader can open it from any store:
``part``, ``block`` (order within the part), ``start`` (tokens before the block
in its part), ``n_tokens``, and the little-endian arrays ``doc_ids`` (int64, with
``id_missing`` flags), ``lengths`` (int64), ``ranking`` (uint32), ``control`` and ``data``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areastats.llm.tokens import text_encoder

#: Tokens after which a block is closed.
BLOCK_TOKENS = 2_000_000

BLOCKS = (
    "part int, block int, start long, n_tokens long, doc_ids binary, id_missing binary, lengths binary, "
    "ranking binary, control binary, data binary"
)
BLOCK_SCHEMA = pa.schema(
    [("part", pa.int32()), ("block", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64())]
    + [(name, pa.binary()) for name in ("doc_ids", "id_missing", "lengths", "ranking", "control", "data")]
)

#: Length of each of the four codes of a control byte.
CODE_LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    ranks = ranks.astype("<u4")
    lengths = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    padded[: len(ranks)] = lengths - 1
    quads = padded.reshape(-1, 4)
    control = quads[:, 0] | quads[:, 1] << 2 | quads[:, 2] << 4 | quads[:, 3] << 6
    used = np.arange(4) < lengths[:, None]
    return control.astype(np.uint8).tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The numbers that :func:`pack_ranks` wrote."""
    lengths = CODE_LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    codes, out = np.frombuffer(data, np.uint8), np.zeros(count, np.uint32)
    first = np.cumsum(lengths) - lengths
    for byte in range(4):
        there = np.flatnonzero(lengths > byte) if byte else slice(None)
        out[there] |= codes[first[there] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return out


def _block(doc_ids: list, lengths: list[np.ndarray], ids: list[np.ndarray]) -> dict:
    tokens = np.concatenate(ids)
    counts = np.bincount(tokens)
    ranking = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype("<u4")
    rank_of = np.zeros(len(counts), np.uint32)
    rank_of[ranking] = np.arange(len(ranking), dtype=np.uint32)
    control, data = pack_ranks(rank_of[tokens])
    return {
        "n_tokens": len(tokens),
        "doc_ids": np.array([i or 0 for i in doc_ids], "<i8").tobytes(),
        "id_missing": np.array([i is None for i in doc_ids], bool).tobytes(),
        "lengths": np.concatenate(lengths).astype("<i8").tobytes(),
        "ranking": ranking.tobytes(),
        "control": control,
        "data": data,
    }


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int, block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode every text and write the ids to ``path`` in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.  ``end_id``
    closes each document, so a document with an empty or NULL text has that one
    token.  Rows without an id come first; rows that share an id are all written,
    in the order of their texts' checksums.  ``tokenizer`` is a tokenizer file that
    all executors can open.  A task holds one block at a time.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        doc_ids, lengths, ids, held, start, number, part = [], [], [], 0, 0, 0, 0

        def closed() -> pa.RecordBatch:
            row = {"part": part, "block": number, "start": start} | _block(doc_ids, lengths, ids)
            return pa.RecordBatch.from_pylist([row], schema=BLOCK_SCHEMA)

        for batch in batches:
            names = batch.column("doc_id").to_pylist()
            part = batch.column("part")[0].as_py() if len(names) else part
            for row, found, sizes in encoder.encode(batch.column("text")):
                ends = np.cumsum(sizes)
                doc_ids += names[row : row + len(sizes)]
                lengths.append(sizes + 1)
                ids.append(np.insert(found, ends, end_id).astype(np.uint32))
                held += len(ids[-1])
                if held >= block_tokens:
                    yield closed()
                    start, number, held = start + held, number + 1, 0
                    doc_ids, lengths, ids = [], [], []
        if doc_ids:
            yield closed()

    keys = [F.col("doc_id"), F.crc32("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*keys).sortWithinPartitions(*keys)
    numbered = ordered.withColumn("part", F.spark_partition_id())
    numbered.mapInArrow(blocks, BLOCKS).write.option("compression", "none").parquet(path)


def read_token_store(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per document of a token store: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``start`` counts the tokens of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers, left out when ``with_ids`` is false.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                ranks = unpack_ranks(b["control"], b["data"], b["n_tokens"])
                ids = np.frombuffer(b["ranking"], "<u4")[ranks]
                ends = np.cumsum(np.frombuffer(b["lengths"], "<i8"))
                starts = np.concatenate([[0], ends[:-1]])
                rows = [ids[s:e] for s, e in zip(starts, ends, strict=True)]
                missing = np.frombuffer(b["id_missing"], bool)
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array(np.full(len(rows), b["part"], np.int32)),
                        "doc_id": pa.array(np.frombuffer(b["doc_ids"], "<i8"), mask=missing),
                        "start": pa.array(starts + b["start"]),
                        "n_tokens": pa.array(ends - starts),
                        "ids_crc32": pa.array([zlib.crc32(r) for r in rows], pa.int64()),
                    }
                    | ({"ids": pa.array([r.tobytes() for r in rows], pa.binary())} if with_ids else {})
                )

    blocks = spark.read.schema(BLOCKS).parquet(path)
    columns = "part int, doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids
    # One row per written part: a running sum over a few thousand totals.
    totals = blocks.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    rows = blocks.mapInArrow(documents, columns).join(F.broadcast(offsets), "part")
    return rows.select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids
    )
