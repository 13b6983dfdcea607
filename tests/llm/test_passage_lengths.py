"""Only repeats of at least the window's length are removed."""

from __future__ import annotations

import random

from areastats.llm.passages import WINDOW_BYTES, without_repeats


def test_repeats_around_the_limit(spark):
    # Made-up texts of random letters: each pair shares one passage, in different surroundings.
    rng = random.Random(9)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnop ", k=n))
    lengths = [390, 399, 400, 401, 450, 600]
    rows, want = [], {}
    for i, length in enumerate(lengths):
        passage = letters(length)
        for side, mark in ((2 * i, "<>"), (2 * i + 1, "[]")):
            rows.append((side, letters(300) + mark[0] + passage + mark[1] + letters(500)))
            gone = length if length >= WINDOW_BYTES else 0
            want[side] = (802 + length, gone, int(gone > 0))
    found = without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"]) for r in found.collect()} == want
