"""Votes of made-up rules whose reliability is known."""

from __future__ import annotations

from collections import Counter

import numpy as np

from areastats.llm.quality import fitted_rules, likely_good


def test_praise_outvotes_an_unreliable_rule():
    rng = np.random.default_rng(1)
    bad = rng.random(30_000) < 0.15
    votes = np.where(rng.random((30_000, 6)) < 0.1, 0, 1)
    # The first rule blames a tenth of all documents, whatever they are like; the others find most bad ones.
    votes[rng.random(30_000) < 0.1, 0] = -1
    votes[:, 1:][bad[:, None] & (rng.random((30_000, 5)) < 0.7)] = -1
    patterns = Counter(map(tuple, votes.tolist()))
    good, chances = fitted_rules(patterns)
    assert abs(good - (1 - bad.mean())) < 0.01
    assert abs(chances[0][-1][0] - 0.1) < 0.02 and abs(chances[0][-1][1] - 0.1) < 0.02
    assert likely_good((-1, 1, 1, 1, 1, 1), good, chances) > 0.95
    assert likely_good((1, -1, -1, 1, 1, -1), good, chances) < 0.05
    kept = np.array([likely_good(tuple(v), good, chances) >= 0.5 for v in votes.tolist()])
    assert (kept != bad).mean() > 0.99
    assert (kept & (votes == -1).any(axis=1)).sum() > 2000  # unlike asking that all rules pass


def test_few_or_no_documents_follow_the_first_belief():
    assert fitted_rules({}) == (0.85, [])
    good, chances = fitted_rules({(1, 1, 1): 2})
    assert likely_good((1, 1, 1), good, chances) > 0.5
