"""Finding licence texts inside documents.

Overlapping windows slide over every text.  A window and a template that share a band of
their MinHash signatures are compared shingle by shingle.  The windows and the number of
bands follow from a template's length, so that any place that holds enough of
it shares a band with a probability of at least ``CERTAINTY``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastats.llm.text_bytes import IS_SIGN, shingle_hashes, text_slices, word_hashes

SHINGLE_WORDS = 5
CERTAINTY = 0.9999
FOUND = "doc_id long, license string, first_word long, containment double"


def _words(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return word_hashes(data, np.array([0, len(data)]), IS_SIGN)[0]


class Templates:
    """Templates of similar length, with the windows and bands that find them."""

    def __init__(self, level: int, named: Mapping[tuple[str, int], np.ndarray], share: float):
        self.named, self.share = named, share
        self.stride = max(1, 1 << (level - 1)) if level else 1
        #: Whole strides, so that any run as long as a template lies inside one window.
        self.window = -(-((1 << level) + self.stride - 1) // self.stride) * self.stride
        # The least similarity of a window with enough of a template, of any length at this level.
        sizes = [len(s) for s in named.values()]
        least = min(ceil(share * n) / (self.window + n - ceil(share * n)) for n in sizes)
        bands = 1 if least >= 1 else ceil(log(1 - CERTAINTY) / log(1 - least))
        self.keys = [np.uint64(0x9E3779B97F4A7C15 * (2 * i + 1) % (1 << 64)) for i in range(bands)]
        self.signatures = [np.array([(s * k).min() for s in named.values()]) for k in self.keys]

    def candidates(self, shingles: np.ndarray) -> np.ndarray:
        """First shingles of the windows that share a band with some template; shingles of 0 are left out."""
        begins = np.arange(0, max(1, len(shingles) - self.window + self.stride), self.stride)
        hit = np.zeros(len(begins), bool)
        absent = np.flatnonzero(shingles == 0)
        reach = self.window // self.stride
        low = np.full((len(begins) + reach) * self.stride, ~np.uint64(0))
        for key, wanted in zip(self.keys, self.signatures, strict=True):
            # Shingles are hashes already, so a product with an odd key orders them anew.
            np.multiply(shingles, key, out=low[: len(shingles)])
            low[absent] = ~np.uint64(0)
            # Least values per stride first, then per window.
            strips = low[:: self.stride].copy()
            for i in range(1, self.stride):
                np.minimum(strips, low[i :: self.stride], out=strips)
            least = strips[: len(begins)].copy()
            for i in range(1, reach):
                np.minimum(least, strips[i : i + len(begins)], out=least)
            for value in wanted:
                hit |= least == value
        return begins[hit]


def template_levels(texts: Mapping[str, str | Sequence[str]], share: float) -> list[Templates]:
    """Templates, named by licence and number, by the power of two that holds their number of shingles."""
    levels: dict[int, dict[tuple[str, int], np.ndarray]] = {}
    for name, wordings in texts.items():
        for i, text in enumerate([wordings] if isinstance(wordings, str) else wordings):
            shingles = np.unique(shingle_hashes(_words(text), SHINGLE_WORDS))
            if len(shingles):
                levels.setdefault((len(shingles) - 1).bit_length(), {})[name, i] = shingles
    return [Templates(level, named, share) for level, named in sorted(levels.items())]


def license_mentions(docs: DataFrame, texts: Mapping[str, str | Sequence[str]], share: float = 0.8) -> DataFrame:
    """Licences that documents hold: ``doc_id``, ``license``, ``first_word`` and ``containment``.

    ``texts`` maps each name to a template text or several, a small set that every task gets.  A
    document holds a template if a window has at least ``share`` of its distinct five-word
    shingles; case and punctuation do not count.  There is one row for each document and
    licence, with the window that holds most (the first of several): ``first_word`` is where it
    begins.  Documents without any, also empty and NULL texts, have no row.
    """
    levels = template_levels(texts, share)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[int, str, int, float]] = []
            for row, data, bounds in text_slices(batch.column("text")):
                words, ends = word_hashes(data, bounds, IS_SIGN)
                # All texts of the slice at once, without the shingles that run into the next text.
                if len(words) < SHINGLE_WORDS:
                    continue
                shingles = shingle_hashes(words, SHINGLE_WORDS)
                for cut in ends[1:-1]:
                    shingles[max(0, cut - SHINGLE_WORDS + 1) : cut] = 0
                for level in levels:
                    for begin in level.candidates(shingles):
                        rows += _verified(shingles, int(begin), ends, level, row)
            best: dict[tuple[int, str], tuple[float, int]] = {}
            for owner, name, word, held in rows:
                best[owner, name] = max(best.get((owner, name), (0.0, 0)), (held, -word))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id").take(pa.array([o for o, _ in best], pa.int64())),
                    "license": pa.array([n for _, n in best], pa.string()),
                    "first_word": pa.array([-w for _, w in best.values()], pa.int64()),
                    "containment": pa.array([h for h, _ in best.values()], pa.float64()),
                }
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, FOUND)


def _verified(shingles: np.ndarray, begin: int, ends: np.ndarray, level: Templates, row: int) -> list[tuple[int, str, int, float]]:
    """Templates of ``level`` of which a text has enough within the window at ``begin``."""
    # The window may reach into other texts, so each text's part counts by itself.
    out = []
    last = min(len(shingles), begin + level.window)
    text = int(np.searchsorted(ends, begin, "right")) - 1
    while text < len(ends) - 1 and ends[text] < last:
        part = slice(max(begin, int(ends[text])), min(last, int(ends[text + 1])))
        for (name, _), wanted in level.named.items():
            there = np.isin(shingles[part], wanted)
            held = len(np.unique(shingles[part][there])) / len(wanted)
            if held >= level.share:
                out.append((row + text, name, part.start + int(there.argmax()) - int(ends[text]), held))
        text += 1
    return out
