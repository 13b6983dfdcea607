"""Mixing sources to target weights.

Weights are set on a tree, such as domain, language and source.  A token budget runs
down the tree in proportion to the weights.  What a node cannot supply goes to its
siblings first and to the branches of its ancestors after that.  Each leaf then
supplies a prefix of its documents in a seeded order, which starts afresh every epoch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areastats.operators.reuse import materialized

#: Bits of a document's place in the seeded order that name its slice; slices are summed and searched one by one.
SLICE_BITS = 12
#: Leaves of the tree that the division of the budget, on the driver, allows.
MAX_LEAVES = 100_000


@dataclass
class Node:
    """A branch of the tree: its weight among its siblings and the tokens it can supply."""

    weight: float = 1.0
    supply: float = 0.0
    children: dict[str | None, Node] = field(default_factory=dict)


def shares(wanted: float, nodes: Sequence[Node]) -> list[float]:
    """Split ``wanted`` by weight; what some cannot supply goes to the others by weight."""
    given = [0.0] * len(nodes)
    open_nodes = [i for i, n in enumerate(nodes) if n.weight > 0 and n.supply > 0]
    while open_nodes and wanted > 0:
        weight = sum(nodes[i].weight for i in open_nodes)
        short = [i for i in open_nodes if nodes[i].supply <= wanted * nodes[i].weight / weight]
        for i in short or open_nodes:
            given[i] = nodes[i].supply if short else wanted * nodes[i].weight / weight
        if not short:
            break
        wanted -= sum(nodes[i].supply for i in short)
        open_nodes = [i for i in open_nodes if i not in short]
    return given


def leaf_budgets(tree: Node, budget: float) -> dict[tuple[str | None, ...], float]:
    """Tokens asked of every leaf, by its path from the root."""
    if not tree.children:
        return {(): min(budget, tree.supply)}
    names, nodes = list(tree.children), list(tree.children.values())
    out = {}
    for name, node, part in zip(names, nodes, shares(budget, nodes), strict=True):
        out |= {(name, *path): tokens for path, tokens in leaf_budgets(node, part).items()}
    return out


def weighted_tree(supplies: Mapping[tuple[str | None, ...], float], weights: Mapping[tuple[str | None, ...], float]) -> Node:
    """Tree of all leaves; a node's weight is looked up by its path and is 1 if not given.

    A node can supply only what its children with a positive weight can.
    """
    root = Node()
    for path, supply in supplies.items():
        steps, node, usable = [root], root, True
        for depth, name in enumerate(path, 1):
            node = node.children.setdefault(name, Node(weights.get(path[:depth], 1.0)))
            usable &= node.weight > 0
            steps.append(node)
        for step in steps if usable else []:
            step.supply += supply
    return root


def estimated_tokens(text: str = "text") -> Column:
    """Tokens of a text, taken as one for every four UTF-8 bytes begun."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4).cast("long")


def mixed(
    docs: DataFrame,
    levels: Sequence[Column],
    weights: Mapping[tuple[str | None, ...], float],
    budget: float | None = None,
    share: float = 1.0,
    max_epochs: int = 1,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Rows of ``docs`` chosen so that tokens follow ``weights``, with the column ``epoch`` added.

    ``levels`` gives the branch of a document at each level of the tree, from the root
    down.  ``weights`` maps paths such as ``("web", "de")`` to weights among siblings;
    other branches have weight 1, and a missing value (NULL) is a branch of its own.
    ``budget`` is the number of tokens wanted (default: ``share`` of all there are).  A document
    appears once for each epoch that reaches it, at most ``max_epochs`` times; what no
    leaf can supply is left out.  ``tokens`` measures a document (default:
    :func:`estimated_tokens`); texts without any come along when their place is reached.
    A leaf ends with the document that meets its budget, so it exceeds it by less than
    that document.  Repeated rows share a place and come along together.  All columns of
    ``docs`` stay, but for one named ``epoch``, which is replaced.

    Totals per leaf, at most ``MAX_LEAVES``, go to the driver; texts are never shuffled.
    """
    names = [f"_level_{i}" for i in range(len(levels))]
    measure = F.coalesce(tokens if tokens is not None else estimated_tokens(), F.lit(0)).cast("long")
    branches = [level.cast("string").alias(n) for n, level in zip(names, levels, strict=True)]
    # Rows with the same id, or none, are told apart by their texts.
    keys = materialized(docs.select("doc_id", F.xxhash64("text").alias("_hash"), measure.alias("_tokens"), *branches))
    totals = keys.groupBy(*names).agg(F.sum("_tokens").alias("_supply")).limit(MAX_LEAVES + 1).collect()
    if len(totals) > MAX_LEAVES:
        raise ValueError(f"the levels have more than {MAX_LEAVES} combinations; choose coarser ones")
    supplies = {tuple(r[n] for n in names): r["_supply"] for r in totals}
    tree = weighted_tree({path: supply * max_epochs for path, supply in supplies.items()}, weights)
    wanted = leaf_budgets(tree, share * sum(supplies.values()) if budget is None else budget)
    plan = [(*path, min(int(t / supplies[path]), max_epochs), t % supplies[path]) for path, t in wanted.items() if t > 0]
    schema = ", ".join([*(f"{n} string" for n in names), "_whole int", "_part double"])
    plan_rows = docs.sparkSession.createDataFrame(plan, schema)

    limits = _last_places(keys, plan_rows, names, seed)
    own = [c for c in docs.columns if c != "epoch"]
    rows = docs.select(*[F.col(f"`{c}`") for c in own], F.xxhash64("text").alias("_hash"), *branches)
    placed = _on_leaf(rows, limits, names).withColumn("_order", _order(seed))
    times = F.col("_whole") + F.coalesce((F.col("_order") <= F.col("_last")).cast("int"), F.lit(0))
    drawn = placed.withColumn("_times", times).where("_times > 0")
    return drawn.select(*[F.col(f"`{c}`") for c in own], F.explode(F.sequence(F.lit(0), F.col("_times") - 1)).alias("epoch"))


def _order(seed: int) -> Column:
    """Place of a document in the order of its leaf's unfinished epoch."""
    return F.xxhash64(F.lit(seed), F.col("_whole"), F.col("doc_id"), F.col("_hash"))


def _on_leaf(rows: DataFrame, leaves: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rows with the columns of their leaf, of which there are at most ``MAX_LEAVES``."""
    renamed = leaves.withColumnsRenamed({n: f"{n}_of" for n in names})
    same = [F.col(n).eqNullSafe(F.col(f"{n}_of")) for n in names]
    return rows.join(F.broadcast(renamed), same).drop(*[f"{n}_of" for n in names])


def _last_places(keys: DataFrame, plan: DataFrame, names: Sequence[str], seed: int) -> DataFrame:
    """The plan with ``_last``: the place in each leaf's order at which its unfinished epoch ends.

    Tokens are summed per slice of the order first, and only the slice in which a leaf
    meets its budget is run through row by row, so a leaf with a third of all
    documents is never one group.
    """
    place = _on_leaf(keys, plan.where("_part > 0"), names).withColumn("_order", _order(seed))
    place = place.withColumn("_slice", F.shiftright("_order", 64 - SLICE_BITS))
    by_slice = Window.partitionBy(*names).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = place.groupBy(*names, "_slice", "_part").agg(F.sum("_tokens").alias("_sum"))
    sums = sums.withColumn("_before", F.coalesce(F.sum("_sum").over(by_slice), F.lit(0)))
    # The last slice that a leaf begins before its budget is met.
    met = sums.where(F.col("_before") < F.col("_part")).groupBy(*names).agg(F.max_by(F.struct("_slice", "_before"), "_slice").alias("_met"))
    inside = _on_leaf(place, met, names).where(F.col("_slice") == F.col("_met._slice"))
    within = Window.partitionBy(*names).orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    run = F.col("_met._before") + F.coalesce(F.sum("_tokens").over(within), F.lit(0))
    ends = inside.withColumn("_run", run).where(F.col("_run") < F.col("_part")).groupBy(*names).agg(F.max("_order").alias("_last"))
    renamed = ends.withColumnsRenamed({n: f"{n}_end" for n in names})
    same = [F.col(n).eqNullSafe(F.col(f"{n}_end")) for n in names]
    return plan.join(F.broadcast(renamed), same, "left").drop(*[f"{n}_end" for n in names])
