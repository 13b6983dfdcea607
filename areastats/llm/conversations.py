"""Repair of chat transcripts whose turns are missing, repeated, cut off or mislabelled.

A transcript for training reads: perhaps a system turn, then user and assistant in turn,
the assistant last.  The cheapest edits that give this shape are found turn by turn.
For every role that the repaired text may end with so far, one survivor is kept: its
edits, linked backwards, with a count of what still builds on each.  As soon as all
survivors agree on the oldest open turn, its edit is final and leaves memory.  A task so
holds only the turns whose repair still depends on what follows.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
#: Role that must follow: nothing yet, a system turn, a user turn, an assistant turn.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}
#: Most that a survivor (second) has to pay more than another (first) to reach any ending the other can.
CATCH_UP = {
    ("", "s"): 4, ("", "u"): 5, ("", "a"): 3, ("s", ""): 0, ("s", "u"): 2, ("s", "a"): 0,
    ("u", ""): 2, ("u", "s"): 2, ("u", "a"): 2, ("a", ""): 0, ("a", "s"): 4, ("a", "u"): 2,
}

GOOD_PAIRS = ("su", "ua", "au")
EDITS = "conv_id long, position long, turn long, edit string, role string, text string, fault string, cost int, legal boolean"
FAULTS = ("blank", "duplicate", "truncated")
REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


@dataclass(slots=True)
class Edit:
    """What happens to one turn, after a turn put in before it, if any."""

    steps: str
    role: str
    before: Edit | None
    #: Survivors that end here and later edits that build on this one.
    used: int = 1


def cheapest_edits(turns: Iterable[tuple[str, bool, bool]]) -> Iterator[tuple[str, str]]:
    """Yield ``(steps, role)`` for every turn, given as ``(role, must go, truncated)``, and for the end.

    ``steps`` are D, K or R for a deleted, kept or relabelled turn, after an I if a turn of the
    other role goes in before it; ``role`` is the first letter of what the turn becomes.  The last
    pair holds the turns put in at the end.  Of equally cheap repairs the one whose steps, joined
    up, come first in the alphabet is taken.
    """
    # Survivors by last role, in the alphabetical order of all their steps: no two have the
    # same, and none begins another, so this order settles every later tie between them.
    survivors: dict[str, tuple[int, Edit | None]] = {"": (0, None)}
    open_turns: deque[list[Edit]] = deque()

    def settled() -> Iterator[tuple[str, str]]:
        while open_turns:
            left = [e for e in open_turns[0] if e.used]
            if len(left) > 1:
                open_turns[0] = left
                return
            open_turns.popleft()
            left[0].before = None
            yield left[0].steps, left[0].role

    def drop(edit: Edit | None) -> None:
        while edit is not None:
            edit.used -= 1
            if edit.used:
                return
            edit = edit.before

    for role, must_go, truncated in turns:
        found: dict[str, tuple[int, int, str, str]] = {}
        for rank, (last, (cost, _)) in enumerate(survivors.items()):
            options = [(cost + DELETE_COST, DELETE, "", last)]
            if not must_go:
                keep = cost + TRUNCATED_COST * truncated
                if role == "s" and not last:
                    options.append((keep, KEEP, "s", "s"))
                for new in NAMES:
                    price, step = (keep, KEEP) if new == role else (keep + REROLE_COST, REROLE)
                    gap = NEXT[last] != new
                    options.append((price + INSERT_COST * gap, INSERT * gap + step, new, new))
            for price, steps, new, ends in options:
                best = found.get(ends)
                if best is None or (price, rank, steps) < best[:3]:
                    found[ends] = (price, rank, steps, new)
        parents = list(survivors.values())
        kept = {
            ends: one
            for ends, one in found.items()
            if not any(one[0] > other[0] + CATCH_UP[ends, name] for name, other in found.items() if name != ends)
        }
        survivors = {}
        for ends, (price, rank, steps, new) in sorted(kept.items(), key=lambda item: item[1][1:3]):
            before = parents[rank][1]
            if before is not None:
                before.used += 1
            survivors[ends] = (price, Edit(steps, new, before))
        open_turns.append([edit for _, edit in survivors.values()])
        for _, edit in parents:
            drop(edit)
        yield from settled()

    endings = {"": "", "s": INSERT * 2, "u": INSERT, "a": ""}
    costs = {last: cost + INSERT_COST * len(endings[last]) for last, (cost, _) in survivors.items()}
    best = min(costs, key=costs.get)  # the first of equals, in order
    for last, (_, edit) in survivors.items():
        if last != best:
            drop(edit)
    yield from settled()
    yield endings[best], best


def _text(name: str) -> Column:
    """Missing roles and texts count as one space."""
    return F.coalesce(F.col(name).cast("string"), F.lit(" "))


def conversation_edits(turns: DataFrame) -> DataFrame:
    """Every turn with its edit, and the turns put in, so that all conversations have a regular shape.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``.  Returns ``conv_id``; ``position``, the
    place among the edits from 0; ``turn``, NULL for a new turn; ``edit`` (K kept, R relabelled, D deleted, I put
    in); ``role`` and ``text`` as repaired; ``fault`` (blank, duplicate, truncated or NULL); ``cost``; and
    ``legal``, whether a turn of this role may follow the one before it as found (NULL for the first and for new turns).

    Turns count in the order of ``turn``, NULLs first, equal ones by role and text.  A missing role or text is one
    space.  Blank turns, and turns whose role and text came earlier, are deleted.  The rows of a conversation
    follow one another in one task, which keeps only turns whose edit is still open; no group is held whole.
    """
    plain = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), _text("role").alias("role"), _text("text").alias("text")
    ).repartition("conv_id")
    # Counting copies needs no further shuffle: they are in the same conversation.
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    last = F.substring(F.rtrim(F.col("text"), F.lit(" \t\n\v\f\r")), -1, 1)
    fault = F.when(last == "", "blank").when(copy, "duplicate").when(~last.isin(*".!?"), "truncated")
    ordered = plain.withColumn("fault", fault).sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def edited(conv_id: int | None, found: Iterator[tuple]) -> Iterator[tuple]:
        waiting: deque[tuple] = deque()

        def given() -> Iterator[tuple[str, bool, bool]]:
            before = None
            for _, turn, role, text, fault in found:
                waiting.append((turn, role, text, fault, None if before is None else before + role[:1] in GOOD_PAIRS))
                before = role[:1]
                yield before, fault in ("blank", "duplicate"), fault == "truncated"

        position, last = 0, ""
        for steps, role in cheapest_edits(given()):
            for step in steps:
                if step == INSERT:
                    last = NEXT[last]
                    yield conv_id, position, None, step, NAMES[last], "", None, INSERT_COST, None
                else:
                    turn, old, text, fault, legal = waiting.popleft()
                    cost = {DELETE: DELETE_COST, KEEP: 0, REROLE: REROLE_COST}[step]
                    cost += TRUNCATED_COST * (step != DELETE and fault == "truncated")
                    last = last if step == DELETE else role
                    yield conv_id, position, turn, step, NAMES[role] if step == REROLE else old, text, fault, cost, legal
                position += 1

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (row for conv_id, found in groupby(rows(batches), itemgetter(0)) for row in edited(conv_id, found))
        yield from _batches(results, EDITS)

    return ordered.select("conv_id", "turn", "role", "text", "fault").mapInArrow(repair, EDITS)


def repair_report(turns: DataFrame) -> DataFrame:
    """What :func:`conversation_edits` finds and does, one row per conversation.

    Returns ``conv_id``; ``gaps``, turn numbers missing between the first and the last; the turns that are ``blank``,
    ``duplicate`` or ``truncated``; ``illegal`` successions of roles as found; ``cost`` of all edits; ``audit``, their letters in order;
    ``repaired_sha256``, the checksum of the repaired turns as lines of ``role:text``.  An empty table gives no rows.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        yield from _batches((_summary(conv_id, found) for conv_id, found in groupby(edits, itemgetter(0))), REPORT)

    # The edits of a conversation come in order from one task, and stay there.
    return conversation_edits(turns).mapInArrow(summed, REPORT)


def _summary(conv_id: int | None, edits: Iterable[tuple]) -> tuple:
    counts, text, audit = dict.fromkeys(FAULTS, 0), hashlib.sha256(), []
    first = last = None
    distinct = cost = illegal = written = 0
    for _, _, turn, edit, role, words, fault, price, legal in edits:
        audit.append(edit)
        cost += price
        illegal += legal is False
        if fault:
            counts[fault] += 1
        if turn is not None:  # they ascend
            first = turn if first is None else first
            distinct += turn != last
            last = turn
        if edit != DELETE:
            text.update(("\n" * (written > 0) + f"{role}:{words}").encode())
            written += 1
    gaps = last - first + 1 - distinct if distinct else 0
    return conv_id, gaps, *counts.values(), illegal, cost, "".join(audit), text.hexdigest()


def _batches(rows: Iterator[tuple], schema: str, at_once: int = 2000) -> Iterator[pa.RecordBatch]:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_()}
    fields = pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in schema.split(", "))])
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == at_once:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), fields.types)], schema=fields)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), fields.types)], schema=fields)
