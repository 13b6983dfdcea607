"""Removing passages that repeat anywhere in a corpus.

The corpus is indexed by sparse suffix arrays: of all places of a text, only
those are kept at which a copied passage must have one too.  Each place stands for
the run of windows around it, and its suffixes are ordered by fingerprints of their
first bytes.  A new batch gets an array of its own, which is merge-scanned against
the arrays already there.  Arrays of equal size merge into one of twice the size, so
there are only as many as the logarithm of the number of batches.

Places whose fingerprint occurs again are examined: runs that agree as a whole
are copies, and of the others every single window is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areastats.llm.text_bytes import RollingHash, text_slices
from areastats.operators.reuse import materialized

WINDOW_BYTES = 400
#: Bytes of a suffix that its fingerprint covers.
SEED_BYTES = 128
#: Windows handled at a time in one text.
CHUNK = 1 << 20
NO_ID = -(1 << 63)

KEY = "id long, text_crc long"
PLACES = f"{KEY}, seed long, region long, start long, windows int"


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def sampled_places(data: np.ndarray, window: int, seed: int) -> tuple[np.ndarray, ...]:
    """Seed fingerprint, run fingerprint, first window and number of windows of each sampled place.

    Of the seeds in a window, that with the smallest fingerprint is its place, so
    equal windows have the same place.  Consecutive windows with one place form a run.
    """
    hashes = RollingHash(data)
    seeds = hashes.every(seed)
    width, count = window - seed + 1, len(data) - window + 1
    # The low bits hold the position: it finds the place again and settles ties for the leftmost.
    bits = np.uint64((1 << 21) - 1)
    ranked = (seeds & ~bits) | np.arange(len(seeds), dtype=np.uint64)
    blocks = -(-len(ranked) // width) + 1
    padded = np.full(blocks * width, ~np.uint64(0))
    padded[: len(ranked)] = ranked
    grid = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    place = (np.minimum(behind[:count], ahead[width - 1 : width - 1 + count]) & bits).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    windows = np.diff(first, append=count)
    at = place[first]
    region = hashes(first, first + windows - 1 + window) + (at - first).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return seeds[at], region, first, windows


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows are told apart by id and text; equal rows have equal passages."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.crc32(text).alias("text_crc"), text.alias("text"))


def suffix_places(docs: DataFrame, window: int = WINDOW_BYTES, seed: int = SEED_BYTES) -> DataFrame:
    """Sampled places of all texts of at least ``window`` bytes."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_slices(batch.column("text")):
                found, owners = [], []
                for i in np.flatnonzero(np.diff(bounds) >= window):
                    for begin in range(int(bounds[i]), int(bounds[i + 1]) - window + 1, CHUNK):
                        end = min(int(bounds[i + 1]), begin + CHUNK + window - 1)
                        seeds, regions, starts, windows = sampled_places(data[begin:end], window, seed)
                        found.append((seeds, regions, starts + (begin - bounds[i]), windows))
                        owners.append(np.full(len(seeds), row + i))
                if found:
                    seeds, regions, starts, windows = (np.concatenate(x) for x in zip(*found, strict=True))
                    owner = pa.array(np.concatenate(owners))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(owner), batch.column("text_crc").take(owner), _signed(seeds)]
                        + [_signed(regions), pa.array(starts), pa.array(windows.astype(np.int32))],
                        names=["id", "text_crc", "seed", "region", "start", "windows"],
                    )

    return _keyed(docs).mapInArrow(places, PLACES)


class SuffixIndex:
    """Sparse suffix arrays of geometric sizes, and the places that were found again."""

    def __init__(self) -> None:
        #: Batches that each array holds, and the array; sizes never grow along the list.
        self.arrays: list[tuple[int, DataFrame]] = []
        self.found: list[DataFrame] = []

    def add(self, places: DataFrame) -> None:
        """Index the places of new documents, each with a unique ``entry``, and note all that occur again."""
        self._merge_equals()
        new = materialized(self._sorted(places))
        scan = new.withColumn("_new", F.lit(True))
        for _, array in self.arrays:
            scan = scan.unionByName(array.withColumn("_new", F.lit(False)))
        # The merge scan: places with one seed meet, and matter if a new one is among two or more.
        same = Window.partitionBy("seed")
        met = scan.withColumns({"_times": F.count("*").over(same), "_now": F.max("_new").over(same)})
        self.found.append(materialized(met.where("_now and _times > 1").drop("_new", "_times", "_now")))
        self.arrays.append((1, new))

    def _merge_equals(self) -> None:
        while len(self.arrays) > 1 and self.arrays[-1][0] == self.arrays[-2][0]:
            (size, last), (_, other) = self.arrays.pop(), self.arrays.pop()
            self.arrays.append((2 * size, materialized(self._sorted(other.unionByName(last)))))

    @staticmethod
    def _sorted(places: DataFrame) -> DataFrame:
        return places.repartition("seed").sortWithinPartitions("seed", "region")

    def repeated_places(self) -> DataFrame:
        """Every place whose seed occurs again in what was added so far, once."""
        found = self.found[0]
        for more in self.found[1:]:
            found = found.unionByName(more)
        return found.dropDuplicates(["entry"])


def _window_hashes(texts: DataFrame, window: int) -> DataFrame:
    """A row for each window of the listed runs: its hash and where it starts."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column("runs")
            for row, data, bounds in text_slices(batch.column("text")):
                for i in range(len(bounds) - 1):
                    listed = runs[row + i].values
                    starts, windows = (listed.field(n).to_numpy() for n in ("start", "windows"))
                    ends = np.cumsum(windows)
                    at = np.repeat(starts - ends + windows, windows) + np.arange(ends[-1])
                    value = RollingHash(data[bounds[i] : bounds[i + 1]])(at, at + window)
                    owner = pa.array(np.full(len(at), row + i))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(owner), batch.column("text_crc").take(owner), _signed(value), pa.array(at)],
                        names=["id", "text_crc", "hash", "start"],
                    )

    return texts.mapInArrow(hashed, f"{KEY}, hash long, start long")


def _repeated_windows(windows: DataFrame) -> DataFrame:
    """Windows whose hash another one has, found as neighbours once they are sorted."""

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_kept = None, True
        for batch in batches:
            if not batch.num_rows:
                continue
            value = batch.column("hash").to_numpy()
            same = value[1:] == value[:-1]
            first_same = last is not None and last.column("hash")[0].as_py() == value[0]
            keep = np.concatenate([[first_same], same]) | np.append(same, False)
            if first_same and not last_kept:
                yield last
            yield batch.filter(pa.array(keep))
            last, last_kept = batch.slice(batch.num_rows - 1), bool(keep[-1])

    return windows.repartition("hash").sortWithinPartitions("hash").mapInArrow(neighbours, windows.schema)


def without_repeats(docs: DataFrame, window: int = WINDOW_BYTES, seed: int = SEED_BYTES, batches: int = 4) -> DataFrame:
    """Texts without the bytes that any repeated string of ``window`` bytes covers.

    A string repeats if it also starts at another place of any text, the same one
    included; overlaps count, matches never cross documents, and all is judged on the texts
    as given.  The first occurrence goes like the others.  Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and ``kept`` (the remaining bytes,
    which may end within a character).  NULL counts as empty.  Rows equal in id and text
    repeat each other.  Other columns are not read.

    ``docs`` is indexed in ``batches`` parts, as successive deliveries would be.
    """
    places = suffix_places(docs, window, seed).withColumn("entry", F.monotonically_increasing_id())
    places = materialized(places)
    index = SuffixIndex()
    for part in range(batches):
        index.add(places.where(F.pmod(F.xxhash64("id", "text_crc"), F.lit(batches)) == part))
    spans = repeated_spans(docs, index.repeated_places(), window)

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            listed = batch.column("spans")
            for row, data, bounds in text_slices(batch.column("text")):
                removed, runs, kept = [], [], []
                for i in range(len(bounds) - 1):
                    text = data[bounds[i] : bounds[i + 1]]
                    found = listed[row + i].values
                    if found is None or not len(found):
                        removed.append(0), runs.append(0), kept.append(text.tobytes())
                        continue
                    edges = np.zeros(len(text) + 1, np.int64)
                    np.add.at(edges, found.field("start").to_numpy(), 1)
                    np.add.at(edges, found.field("end").to_numpy(), -1)
                    covered = np.cumsum(edges[:-1]) > 0
                    removed.append(int(covered.sum()))
                    runs.append(int(covered[0]) + int((covered[1:] & ~covered[:-1]).sum()))
                    kept.append(text[~covered].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(row, len(kept)), pa.array(np.diff(bounds)), pa.array(removed, pa.int64())]
                    + [pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                    names=["id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    rows = _keyed(docs).join(spans, ["id", "text_crc"], "left")
    out = rows.mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.select(F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")


def repeated_spans(docs: DataFrame, places: DataFrame, window: int) -> DataFrame:
    """Byte spans that repeated windows cover, as a list per document; they may overlap."""
    same_seed = Window.partitionBy("seed")
    in_order = same_seed.orderBy("region")
    compared = places.select(
        "id",
        "text_crc",
        "start",
        "windows",
        F.coalesce(F.lag("region").over(in_order) == F.col("region"), F.lit(False)).alias("_as_before"),
        F.coalesce(F.lead("region").over(in_order) == F.col("region"), F.lit(False)).alias("_as_after"),
        (F.min("region").over(same_seed) != F.max("region").over(same_seed)).alias("_several"),
    )
    compared = materialized(compared)
    end = F.col("start") + F.col("windows") + F.lit(window - 1)
    whole = compared.where("_as_before or _as_after").select("id", "text_crc", "start", end.alias("end"))
    # One run of each content stands for its copies where runs with other contents may share windows with it.
    runs = compared.where("_several and not _as_before").groupBy("id", "text_crc")
    runs = runs.agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
    # Rows equal in id and text have equal runs, which only one of them needs to show.
    texts = _keyed(docs).join(runs, ["id", "text_crc"])
    single = _repeated_windows(_window_hashes(texts, window))
    spans = whole.unionByName(single.select("id", "text_crc", "start", (F.col("start") + window).alias("end")))
    return spans.groupBy("id", "text_crc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

