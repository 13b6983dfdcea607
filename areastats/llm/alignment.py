"""Alignment of the tokens that two tokenizers cut the same texts into.

Models with different vocabularies can learn from each other only where their tokens
meet.  For all documents of a batch at once, one numpy vector holds the current token
of either side.  Each step links the two, then moves on whichever ends first; where
both end at the same byte, a group of tokens closes.  Documents that are through leave
the vector, and long ones enter it in several parts, so a step always serves many.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastats.llm.text_bytes import text_slices
from areastats.llm.tokens import text_encoder
from areastats.operators.reuse import materialized

#: Tokens after which a document gets another place in the vector.
PART_TOKENS = 256
#: The first token's id is kept above these bits of a pair, the second's in them.
ID_BITS = 32

BLOCKS = (
    "block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>,"
    " groups_sha256 array<string>, groups array<string>, pair array<long>, docs array<int>, held array<int>, times array<int>, n_held array<int>"
)
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def lockstep_links(a_ends: np.ndarray, b_ends: np.ndarray, first: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
    """Link all tokens of two sides whose bytes overlap, for many stretches of text at once.

    ``a_ends`` and ``b_ends`` are the ascending byte positions at which the tokens of either
    side end, in the same text.  Stretch *i* begins with token ``first[i]`` of side A and ends
    before ``stop[i]``.  Returns the places of the linked tokens in A and in B, then
    the places of the tokens in A and in B that end at the same byte.
    """
    a, begins = first, np.where(first > 0, a_ends[first - 1], 0)
    b = np.searchsorted(b_ends, begins, "right")
    links, cuts = [], []
    while len(a):
        links.append((a, b))
        a_end, b_end = a_ends[a], b_ends[b]
        meet = a_end == b_end
        cuts.append((a[meet], b[meet]))
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    nothing = np.zeros(0, np.int64)
    return tuple(np.concatenate([nothing, *(pair[side] for pair in found)]) for found in (links, cuts) for side in (0, 1))


class TokenAligner:
    """Aligns the tokens of a byte-level tokenizer file (A) and a sentence-piece model (B)."""

    def __init__(self, byte_tokenizer: str, piece_model: str):
        from sentencepiece import SentencePieceProcessor

        self.encoder = text_encoder(byte_tokenizer)
        self.pieces = SentencePieceProcessor(model_file=piece_model)
        byte_of = {char: byte for byte, char in _byte_characters().items()}
        names = self.encoder.tokenizer.get_vocab()
        a_bytes = [b""] * (max(names.values()) + 1)
        for name, number in names.items():
            a_bytes[number] = bytes(byte_of[c] for c in name) if all(c in byte_of for c in name) else name.encode()
        sp = self.pieces
        b_bytes = [
            bytes([int(sp.id_to_piece(i)[3:5], 16)]) if sp.is_byte(i) else sp.id_to_piece(i).replace("▁", " ").encode()
            for i in range(sp.get_piece_size())
        ]
        self.a_bytes, self.b_bytes = pa.array(a_bytes, pa.large_binary()), pa.array(b_bytes, pa.large_binary())
        # Every id as text with the sign that follows it: more of its side, end of A's tokens, end of the group.
        self.names = pa.array([f"{i}{sign}" for i in range(max(len(a_bytes), len(b_bytes))) for sign in ",|;"], pa.large_string())

    def _a_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        parts = [(ids, sizes) for _, ids, sizes in self.encoder.encode(texts)]
        return np.concatenate([p[0] for p in parts]).astype(np.int64), np.concatenate([p[1] for p in parts])

    def _b_ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lists = self.pieces.encode(texts, num_threads=1)
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        return np.fromiter((i for ids in lists for i in ids), np.int64, sizes.sum()), sizes

    def block(self, texts: pa.Array, with_groups: bool) -> dict[str, list | np.ndarray]:
        """Aligned texts: a value for every text, and the linked pairs of ids in all of them."""
        spaced = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts, pa.scalar(" ", pa.large_string()))
        a_ids, a_sizes = self._a_ids(spaced)
        b_ids, b_sizes = self._b_ids(texts.to_pylist())
        whole = np.asarray(pc.greater(pc.binary_length(texts), 0))
        for ids, sizes, names in ((a_ids, a_sizes, self.a_bytes), (b_ids, b_sizes, self.b_bytes)):
            whole = whole & _same_bytes(spaced, names.take(pa.array(ids)), sizes)
        a_ids, b_ids = a_ids[np.repeat(whole, a_sizes)], b_ids[np.repeat(whole, b_sizes)]
        a_sizes, b_sizes = a_sizes * whole, b_sizes * whole
        a_bounds, b_bounds = np.append(0, np.cumsum(a_sizes)), np.append(0, np.cumsum(b_sizes))
        a_ends, b_ends = (np.cumsum(_lengths(names)[ids]) for ids, names in ((a_ids, self.a_bytes), (b_ids, self.b_bytes)))

        parts = -(-a_sizes // PART_TOKENS)
        within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        first = np.repeat(a_bounds[:-1], parts) + within * PART_TOKENS
        stop = np.minimum(first + PART_TOKENS, np.repeat(a_bounds[1:], parts))
        a_at, b_at, a_cut, b_cut = lockstep_links(a_ends, b_ends, first, stop)
        a_cut.sort()
        b_cut.sort()

        doc_of = np.repeat(np.arange(len(texts)), a_sizes)
        pairs, which = np.unique((a_ids[a_at] << ID_BITS) | b_ids[b_at], return_inverse=True)
        held, times = np.unique(doc_of[a_at] * max(1, len(pairs)) + which, return_counts=True)
        in_doc, held = np.divmod(held, max(1, len(pairs)))
        groups = self._groups(a_ids, b_ids, a_cut, b_cut, a_bounds + b_bounds)
        return {
            "n_a": a_sizes,
            "n_b": b_sizes,
            "n_groups": np.bincount(doc_of[a_cut], minlength=len(texts)),
            "n_links": np.bincount(doc_of[a_at], minlength=len(texts)),
            "groups_sha256": [hashlib.sha256(g).hexdigest() if len(g) else "" for g in groups],
            "groups": [bytes(g).decode() for g in groups] if with_groups else [],
            "pair": pairs,
            "docs": np.bincount(held, minlength=len(pairs)),
            "held": held,
            "times": times,
            "n_held": np.bincount(in_doc, minlength=len(texts)),
        }

    def _groups(self, a_ids: np.ndarray, b_ids: np.ndarray, a_cut: np.ndarray, b_cut: np.ndarray, bounds: np.ndarray) -> list[memoryview]:
        """The groups of every text as ``a1,a2|b1;a3|b2,b3``: ids of A, then of B, in order."""
        if not len(a_ids):
            return [memoryview(b"")] * (len(bounds) - 1)
        a_closes, b_closes = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
        a_closes[a_cut] = b_closes[b_cut] = 1
        a_group, b_group = np.cumsum(a_closes) - a_closes, np.cumsum(b_closes) - b_closes
        named = np.zeros(len(a_ids) + len(b_ids), np.int64)
        named[np.arange(len(a_ids)) + np.append(0, b_cut + 1)[a_group]] = a_ids * 3 + a_closes
        named[np.arange(len(b_ids)) + (a_cut + 1)[b_group]] = b_ids * 3 + b_closes * 2
        text = self.names.take(pa.array(named))
        ends = np.frombuffer(text.buffers()[1], np.int64)[bounds]
        data = memoryview(text.buffers()[2])
        return [data[a : max(a, b - 1)] for a, b in zip(ends[:-1], ends[1:])]


def _byte_characters() -> dict[int, str]:
    """The printable character that stands for every byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def _lengths(values: pa.Array) -> np.ndarray:
    return np.asarray(pc.binary_length(values)).astype(np.int64)


def _same_bytes(texts: pa.Array, tokens: pa.Array, sizes: np.ndarray) -> np.ndarray:
    """Whether the tokens of each text join up to it."""
    text_ends = np.append(0, np.cumsum(_lengths(texts)))
    token_ends = np.append(0, np.cumsum(_lengths(tokens)))[np.append(0, np.cumsum(sizes))]
    a = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[np.frombuffer(texts.buffers()[1], np.int64)[texts.offset] :]
    b = np.frombuffer(tokens.buffers()[2] or b"", np.uint8)
    if np.array_equal(text_ends, token_ends) and np.array_equal(a[: text_ends[-1]], b[: token_ends[-1]]):
        return np.ones(len(texts), bool)
    bounds = zip(text_ends[:-1], text_ends[1:], token_ends[:-1], token_ends[1:])
    return np.array([np.array_equal(a[i:j], b[k:m]) for i, j, k, m in bounds], bool)


@lru_cache(maxsize=1)
def token_aligner(byte_tokenizer: str, piece_model: str) -> TokenAligner:
    """The aligner of two tokenizer files, loaded once per worker process."""
    return TokenAligner(byte_tokenizer, piece_model)


def aligned_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: str, with_groups: bool = False) -> DataFrame:
    """How the tokens of two tokenizers meet in every document.

    Returns ``doc_id``; ``n_a`` and ``n_b``, the tokens of either side; ``n_groups``, the
    smallest stretches that both cut alike; ``n_links``, pairs of tokens with bytes in common;
    ``n_best``, links to the partner that the A token has in most documents of the corpus, ties
    included; ``count_sum``, those document counts added up over all links; ``groups_sha256``, the
    checksum of the groups as text, and with ``with_groups`` that text itself as ``groups``.

    The piece model puts a space before a text, so the byte-level tokenizer gets one too.  A text that
    is NULL or empty, or that either tokenizer alters, has no tokens: its numbers are 0 and its
    checksum is ''.  Repeated rows count as documents of their own.  Only ``doc_id`` and ``text`` are read.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = token_aligner(byte_tokenizer, piece_model)
        block = TaskContext.get().partitionId() << 33
        schema = pa.schema([(n, _arrow_type(t)) for n, t in (f.strip().split(" ") for f in BLOCKS.split(","))])
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "").cast(pa.large_string())
            for row, _, bounds in text_slices(texts):
                found = aligner.block(texts.slice(row, len(bounds) - 1), with_groups)
                ids = batch.column("doc_id").slice(row, len(bounds) - 1)
                yield pa.RecordBatch.from_pylist([{"block": block, "doc_id": ids.to_pylist()} | found], schema)
                block += 1

    blocks = materialized(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, BLOCKS))
    each = blocks.select("block", F.inline(F.arrays_zip("pair", "docs")))
    counts = each.groupBy("pair").agg(F.sum("docs").alias("count"))
    counts = materialized(counts.withColumn("a", F.shiftright("pair", ID_BITS)))
    # One row per id of the first vocabulary, whatever the size of the corpus.
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    counts = counts.join(F.broadcast(highest), "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    # A block's pairs are bounded by the text that a task handles at a time.
    known = each.select("block", "pair").join(counts, "pair").groupBy("block").agg(F.collect_list(F.struct("pair", "count", "best")).alias("known"))
    with_text = ", groups string" * with_groups

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i].values for name in batch.schema.names if name not in ("block", "known")}
                known = batch.column("known")[i].values
                number = len(row["doc_id"])
                best = total = np.zeros(number, np.int64)
                if known is not None and len(known):
                    pair, count, is_best = (np.asarray(known.field(f)) for f in range(3))
                    order = np.argsort(pair)
                    held, times = np.asarray(row["held"]), np.asarray(row["times"]).astype(np.int64)
                    ends = np.append(0, np.cumsum(np.asarray(row["n_held"])))
                    best, total = (
                        np.diff(np.append(0, np.cumsum(times * values[order][held]))[ends]) for values in (is_best.astype(np.int64), count)
                    )
                out = {name: row[name] for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")}
                out |= {"n_best": pa.array(best), "count_sum": pa.array(total), "groups_sha256": row["groups_sha256"]}
                yield pa.RecordBatch.from_pydict(out | ({"groups": row["groups"]} if with_groups else {}))

    needed = blocks.drop("pair", "docs")
    return needed.join(known, "block", "left").mapInArrow(summed, RESULT + with_text)


def _arrow_type(name: str) -> pa.DataType:
    plain = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    return pa.list_(plain[name[6:-1]]) if name.startswith("array<") else plain[name]
