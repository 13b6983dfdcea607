"""Fast exact encoding of text columns with a subword tokenizer.

Natural text repeats its words.  A batch of texts is cut where no token of the
supported tokenizers can cross, each distinct piece is encoded once, and the
ids of the whole texts are gathered from the pieces with numpy.  A worker
process remembers pieces from one batch to the next.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time, which bounds the memory of a task.
SLICE_BYTES = 1 << 20
#: Texts given to the tokenizer in one call, whose results take far more memory than their ids.
ENCODED_AT_ONCE = 100
#: Bytes of pieces and their ids that a worker process remembers before it starts afresh.
REMEMBERED_BYTES = 32 << 20

LETTER, DIGIT, BREAK, SPACE, MARK, OTHER = 1, 2, 3, 4, 5, 0


def _byte_classes() -> np.ndarray:
    """Class of every byte; bytes of class OTHER are never beside a cut."""
    out = np.zeros(256, np.uint8)
    for code in range(33, 127):
        char = chr(code)
        out[code] = LETTER if char.isalpha() else DIGIT if char.isdigit() else MARK
    out[ord("'")] = OTHER  # contractions such as 's are tokens of their own
    out[9:14] = BREAK
    out[32] = SPACE
    return out


BYTE_CLASSES = _byte_classes()


def cut_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Ascending byte positions where texts may be cut without changing any token.

    ``data`` holds the UTF-8 bytes of all texts and ``offsets`` their bounds,
    which are always among the result.  Cuts lie where the kind of character
    changes (letter, digit, punctuation, white space), before a single space
    rather than after it, and never inside or beside a run of white space.
    """
    inside = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        kind = BYTE_CLASSES[data]
        lead = np.flatnonzero(data[:-1] == 0xC3)  # Latin letters with accents, but for the signs × and ÷
        lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
        kind[lead] = kind[lead + 1] = LETTER
        left, right = kind[:-1], kind[1:]
        after = np.append(right[1:], OTHER)
        before = np.insert(left[:-1], 0, OTHER)
        blank = lambda k: (k == SPACE) | (k == BREAK)
        known = (left != right) & (left != OTHER) & (right != OTHER)
        to_word = known & ~blank(left) & (~blank(right) | ((after != OTHER) & ~blank(after)))
        after_break = known & (left == BREAK) & ~blank(right) & (before != OTHER) & ~blank(before)
        inside[1:-1] = to_word | after_break
    inside[offsets] = True
    return np.flatnonzero(inside)


class TextEncoder:
    """Encodes batches of texts with a tokenizer file; no special tokens are added or recognised."""

    #: Pieces that may be encoded side by side, a separator between them.
    PLAIN = r"^ ?[!-{}~À-ɏ]+$"

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # A separator must always become one and the same id.
        ids = {s: self.tokenizer.encode(s, add_special_tokens=False).ids for s in ("\n", " | ")}
        self.separator = next(((s, i[0]) for s, i in ids.items() if len(i) == 1), None)
        self._forget()

    def _forget(self) -> None:
        self.pieces = pa.array([], pa.large_string())
        self.bounds = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode_singly(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts = (pieces[i : i + ENCODED_AT_ONCE] for i in range(0, len(pieces), ENCODED_AT_ONCE))
        lists = [e.ids for part in parts for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
        return (np.fromiter(chain.from_iterable(lists), np.uint32), np.fromiter(map(len, lists), np.int64, len(lists)))

    def _encode_joined(self, pieces: list[str], at_once: int = 64) -> tuple[np.ndarray, np.ndarray]:
        if self.separator is None or not pieces:
            return self._encode_singly(pieces)
        text, sign = self.separator
        joined = [text.join(pieces[i : i + at_once]) + text for i in range(0, len(pieces), at_once)]
        found, _ = self._encode_singly(joined)
        ends = np.flatnonzero(found == sign)
        if len(ends) != len(pieces):
            return self._encode_singly(pieces)
        return np.delete(found, ends), np.diff(ends, prepend=-1) - 1

    def _learn(self, new: pa.Array) -> np.ndarray:
        """Encode pieces not seen before, remember them and return their places among all remembered ones."""
        plain = pc.match_substring_regex(new, self.PLAIN).to_numpy(zero_copy_only=False)
        places = np.zeros(len(new), np.int64)
        for which, encode in ((plain, self._encode_joined), (~plain, self._encode_singly)):
            part = new.filter(pa.array(which))
            if len(part):
                ids, lengths = encode(part.to_pylist())
                places[which] = np.arange(len(self.pieces), len(self.pieces) + len(part))
                self.pieces = pa.concat_arrays([self.pieces, part])
                self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(lengths)])
                self.ids = np.concatenate([self.ids, ids])
        return places

    def _encode_slice(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        start, buffer = int(offsets[0]), texts.buffers()[2]
        if offsets[-1] == start:
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        data = np.frombuffer(buffer, np.uint8)[start : offsets[-1]]
        cuts = cut_points(data, offsets - start)
        pieces = pa.Array.from_buffers(
            pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts + start), buffer]
        ).dictionary_encode()
        if self.pieces.nbytes + self.ids.nbytes + self.bounds.nbytes > REMEMBERED_BYTES:
            self._forget()
        known = pc.index_in(pieces.dictionary, value_set=self.pieces)
        places = known.fill_null(0).to_numpy().astype(np.int64)
        if known.null_count:
            new = known.is_null()
            places[new.to_numpy(zero_copy_only=False)] = self._learn(pieces.dictionary.filter(new))
        which = places[pieces.indices.to_numpy()]
        first, lengths = self.bounds[which], self.bounds[which + 1] - self.bounds[which]
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(first - ends + lengths, lengths) + np.arange(ends[-1])]
        at = np.concatenate([[0], ends])[np.searchsorted(cuts, offsets - start)]
        return ids, np.diff(at)

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(first row, ids of some texts, ids per text)`` until all are encoded; NULL counts as empty."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset + 1 : texts.offset + len(texts) + 1]
        row = 0
        while row < len(texts):
            begin = int(ends[row - 1]) if row else int(ends[0]) - len(texts[0].as_buffer())
            upto = max(row + 1, int(np.searchsorted(ends, begin + SLICE_BYTES, "right")))
            yield row, *self._encode_slice(texts.slice(row, upto - row))
            row = upto


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, loaded once per worker process."""
    return TextEncoder(path)
