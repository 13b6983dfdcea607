"""Conversation repair against a search through all possible edits."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from areastats.llm.conversations import cheapest_edits, conversation_edits, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, fault string, cost string"


def every_repair(turns):
    """The cheapest, then alphabetically first, of all edits of a few turns."""
    options = []
    for role, must_go, truncated in turns:
        own = [("D", 3, "")]
        if not must_go:
            own += [("K", truncated, role), ("R", 2 + truncated, "u"), ("R", 2 + truncated, "a")]
        options.append([(i * "I" + step, cost + 2 * i, new + kept) for step, cost, kept in own for i in (0, 1) for new in ("u", "a") * i or ("",)])
    options.append([("I" * n, 2 * n, "".join(roles)) for n in range(3) for roles in itertools.product("ua", repeat=n)])
    found = (tuple(map("".join, (zip(*[(a, r) for a, _, r in way])))) + (sum(c for _, c, _ in way),) for way in itertools.product(*options))
    return min((cost, audit) for audit, roles, cost in found if re.fullmatch("(s?(ua)+)?", roles))


def best_by_state(turns):
    """The same for many turns: the best text of edits for every role that may come last."""
    ways = {"": (0, "")}
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}

    def with_new(ways):
        for _ in range(2):
            for last, (cost, audit) in list(ways.items()):
                for new in follow[last].replace("s", ""):
                    ways[new] = min(ways.get(new, (1e9, "")), (cost + 2, audit + "I"))
        return ways

    for role, must_go, truncated in turns:
        found = {}
        for last, (cost, audit) in with_new(ways).items():
            steps = [(last, 3, "D")]
            if not must_go:
                steps += [(new, truncated + 2 * (new != role), "R" if new != role else "K") for new in follow[last] if new == role or new != "s"]
            for new, price, step in steps:
                found[new] = min(found.get(new, (1e9, "")), (cost + price, audit + step))
        ways = found
    return min(v for k, v in with_new(ways).items() if k in ("", "a"))


def cost_of(turns, edits):
    price = {"D": 3, "I": 2, "K": 0, "R": 2}
    audit = "".join(edits)
    kept = [step for step in audit if step != "I"]
    return sum(price[s] for s in audit) + sum(t[2] for t, s in zip(turns, kept) if s != "D"), audit


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(3)
    for size, search in [(n, every_repair) for n in (0, 1, 2, 2, 3)] * 12 + [(n, best_by_state) for n in (4, 6, 9, 15, 30)] * 300:
        roles = rng.choice(["ua", "uuuas", "suax", "s", "u", "a"])
        turns = [(rng.choice(roles), rng.random() < 0.15, rng.random() < 0.3) for _ in range(size)]
        assert cost_of(turns, (steps for steps, _ in cheapest_edits(turns))) == search(turns), turns


def test_settled_turns_leave_at_once():
    given = 0

    def turns():
        nonlocal given
        for given in range(1, 100_001):
            yield "ua"[(given + 1) % 2] if given % 50 else "s", False, False

    furthest = max(given - done for done, _ in enumerate(cheapest_edits(turns()), 1))
    assert furthest < 10


def plain_report(rows):
    """The report of one conversation, read off the rows."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    seen, turns, counts = set(), [], [0, 0, 0]
    for _, role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        fault = 0 if not bare else 1 if (role, text) in seen else 2 if bare[-1] not in ".!?" else None
        seen.add((role, text))
        if fault is not None:
            counts[fault] += 1
        turns.append((role[:1], fault in (0, 1), fault == 2))
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit = best_by_state(turns)
    out, left = [], iter(rows)
    for step in audit:
        _, role, text = (None, None, "") if step == "I" else next(left)
        if step != "D":
            last = out[-1][0] if out else ""
            out.append((role if step == "K" else "assistant" if last == "u" else "user") + ":" + text)
    numbers = {t for t, *_ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()


def test_report_equals_plain_python(spark):
    # Made-up chat turns, many of them faulty on purpose.
    rng = random.Random(5)
    texts = [None, "", " \n", "Yes.", "No!", "Why?", "cut of", "Done. \t", "é。", "x" * 5000 + "."]
    rows = [
        (conv, rng.choice([None, *range(8)]), rng.choice([None, "user", "user", "assistant", "assistant", "system", "tool", ""]), rng.choice(texts))
        for conv in range(120)
        for _ in range(rng.randrange(1, 12))
    ]
    rows += [(None, 1, "user", "Hi."), (500, 4, "system", "Only."), *[(600, i, "user", f"{i}.") for i in range(3000)]]
    table = spark.createDataFrame([(*r, "a", "b") for r in rows], SCHEMA).repartition(5)
    groups = {}
    for conv, *row in rows:
        groups.setdefault(conv, []).append(row)
    found = {r[0]: tuple(r)[1:] for r in repair_report(table).collect()}
    assert found == {conv: plain_report(group) for conv, group in groups.items()}
    assert repair_report(table.limit(0)).collect() == []
    edits = conversation_edits(table).where("conv_id = 500").collect()
    assert [(r["turn"], r["edit"]) for r in edits] == [(4, "D")]
