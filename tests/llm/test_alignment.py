"""Token alignment against a plain search for overlapping byte ranges."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from areastats.llm.alignment import aligned_tokens

SCHEMA = "doc_id long, text string, n_a string, pair int, block string"
# Made-up texts: other scripts, marks that a model alters, names of special tokens, runs of white space, repeats.
TEXTS = [
    None, "", " ", "hello", "hello", "  two  spaces\n\nand lines\t", "don't ’quote’ é é ① 你好 🙂 𠀀", "▁under score", "<s> <|endoftext|> <0x41>",
    "a\x00b", "ordinary words over and over, ordinary words. " * 40, "unbelievabletokenisationwithoutspaces" * 60, "x",
]


def byte_names():
    """The characters of byte-level vocabularies, by the byte they stand for."""
    from tokenizers.pre_tokenizers import ByteLevel

    found, pre = {}, ByteLevel(add_prefix_space=False, use_regex=False)
    for code in [*range(128), *range(128, 2048, 7), *range(128, 2048), *range(2048, 65536, 64), *range(0x10000, 0x110000, 4096)]:
        if not 0xD800 <= code < 0xE000:
            text = chr(code)
            found |= dict(zip(pre.pre_tokenize_str(text)[0][0], text.encode())) if text else {}
    return found


def plain_alignment(texts, a_file, b_file):
    a_model, b_model = Tokenizer.from_file(a_file), SentencePieceProcessor(model_file=b_file)
    a_model.encode_special_tokens = True
    byte_of = byte_names()
    held, linked = Counter(), []
    for text in texts:
        sides = [[], []]
        if text:
            for i in a_model.encode(" " + text, add_special_tokens=False).ids:
                sides[0].append((i, bytes(byte_of[c] for c in a_model.id_to_token(i))))
            for i in b_model.encode(text):
                name = b_model.id_to_piece(i)
                sides[1].append((i, bytes([int(name[3:5], 16)]) if b_model.is_byte(i) else name.replace("▁", " ").encode()))
            if any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
                sides = [[], []]
        spans = []
        for side in sides:
            at, out = 0, []
            for i, token in side:
                out.append((i, at, at := at + len(token)))
            spans.append(out)
        links = [(a, b) for a, x, y in spans[0] for b, v, w in spans[1] if x < w and v < y]
        cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = [
            "|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in spans) for low, high in zip([0, *cuts], cuts)
        ]
        held.update(set(links))
        linked.append((len(spans[0]), len(spans[1]), len(cuts), links, ";".join(groups)))
    highest = defaultdict(int)
    for (a, _), n in held.items():
        highest[a] = max(highest[a], n)
    return [
        (n_a, n_b, n, len(links), sum(held[p] == highest[p[0]] for p in links), sum(held[p] for p in links), groups)
        for n_a, n_b, n, links, groups in linked
    ]


def test_alignment_equals_plain_search(spark):
    folder = os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")]
    docs = spark.createDataFrame([(i, t, "x", 1, "y") for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)
    rows = sorted(aligned_tokens(docs, *files, with_groups=True).collect())
    found = [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in rows]
    assert found == plain_alignment(TEXTS, *files)
    assert [r.groups_sha256 for r in rows] == [hashlib.sha256(r.groups.encode()).hexdigest() if r.groups else "" for r in rows]
    assert found[7][0] == 0 and found[8][0] > 0
    assert aligned_tokens(docs.limit(0), *files).collect() == []
