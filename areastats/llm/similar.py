"""Joining documents whose word shingles overlap, by a matrix of tokens and groups.

Equal shingle sets form one class, which is compared once.  Two classes can only
reach the wanted similarity if they share one of their rarest shingles, their
tokens here.  The matrix says which groups of documents have which token.

Groups start as single classes.  In every token's row, each class is compared with two
others, and linked classes join into a group.  A group of near copies thus takes
comparisons in proportion to its size.  For the rows in which several groups remain, the union of each
group's tokens bounds what a class of another group can share with any member.
Only groups that reach the bound are opened, and their members compared one by one.

A quarter of each class's shingles, its sample, serves for the bounds.  It can only rule out
what is surely too different; all that passes is compared by whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areastats.llm.components import components
from areastats.llm.text_bytes import shingle_hashes, spread, text_slices, word_hashes
from areastats.operators.reuse import materialized

#: Counters of the frequency sketch.  Their number changes how fast the join is, never its result.
COUNTERS = 1 << 20
#: Classes whose texts are looked up by a broadcast list; more are joined by a shuffle.
LISTED_CLASSES = 500_000
#: Classes of a group whose union is asked about at once.
PART_MEMBERS = 16
#: Counters sent in one row.
STRIP = 1 << 14


def _shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted distinct shingles of each text."""
    for row, data, bounds in text_slices(texts):
        hashes, ends = word_hashes(data, bounds)
        for i in range(len(bounds) - 1):
            found = np.sort(shingle_hashes(hashes[ends[i] : ends[i + 1]], words))
            yield row + i, found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found


def shingle_frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """For each counter, how many bits the number of documents with its shingles has.

    Every task counts the shingles of all its documents; the counts are added strip by
    strip.  The result has a fixed size and ranks shingles from rare to common.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, found in _shingle_sets(batch.column("text"), words):
                # The shingles of one text are distinct, but several may share a counter.
                np.add.at(total, (found & np.uint64(COUNTERS - 1)).astype(np.int64), 1)
        strips = total.astype("<u4").reshape(-1, STRIP)
        yield pa.RecordBatch.from_pydict(
            {"strip": pa.array(range(len(strips)), pa.int32()), "counts": pa.array([x.tobytes() for x in strips], pa.binary())}
        )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for strip, counts in zip(*(batch.column(c).to_pylist() for c in ("strip", "counts")), strict=True):
                totals[strip] = totals.get(strip, 0) + np.frombuffer(counts, "<u4").astype(np.int64)
        bits = [np.ceil(np.log2(x + 1)).astype(np.uint8).tobytes() for x in totals.values()]
        yield pa.RecordBatch.from_pydict({"strip": pa.array(list(totals), pa.int32()), "counts": pa.array(bits, pa.binary())})

    kind = "strip int, counts binary"
    strips = docs.select("text").mapInArrow(count, kind).repartition("strip").mapInArrow(add, kind)
    out = np.zeros((COUNTERS // STRIP, STRIP), np.uint8)
    for row in strips.collect():  # one row per strip
        out[row["strip"]] = np.frombuffer(row["counts"], np.uint8)
    return out.reshape(-1)


def _needed(size: int, percent: int) -> int:
    """Shingles that a set must share with another for a similarity of ``percent``."""
    return -(-size * percent // 100)


def document_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``class`` (NULL without words), ``tokens`` and ``sample`` of every document.

    ``class`` is a hash of the whole set.  ``tokens`` are the rarest shingles and ``sample`` holds short
    hashes of a fixed quarter of all; a task lists both for the first document of a class
    that it sees and leaves them out for the others.
    """
    frequency = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs, words))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            sizes, classes, tokens, samples = [], [], [], []
            for _, found in _shingle_sets(batch.column("text"), words):
                size = len(found)
                name = _class_name(found) if size else None
                listed = sample = None
                if size and name not in seen:
                    seen.add(name)
                    common = frequency.value[(found & np.uint64(COUNTERS - 1)).astype(np.int64)]
                    order = np.argsort(common, kind="stable")  # ties stay in the order of the hashes
                    listed = found[order[: size - _needed(size, percent) + 1]].view(np.int64)
                    quarter = found[(found >> np.uint64(40)) % np.uint64(4) == 0]
                    sample = np.unique(quarter.astype(np.uint32)).view(np.int32)
                sizes.append(size), classes.append(name), tokens.append(listed), samples.append(sample)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64())]
                + [pa.array(tokens, pa.list_(pa.int64())), pa.array(samples, pa.list_(pa.int32()))],
                names=["doc_id", "n_shingles", "class", "tokens", "sample"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return materialized(rows.mapInArrow(sets, "doc_id long, n_shingles long, class long, tokens array<long>, sample array<int>"))


def _class_name(shingles: np.ndarray) -> int:
    """Hash of a whole set, whatever the order."""
    return int(spread(shingles).sum(dtype=np.uint64).view(np.int64))


def _class_shingles(docs: DataFrame, members: DataFrame, words: int) -> DataFrame:
    """``class`` and all ``shingles`` of the classes in ``members`` (``doc_id``, ``class``)."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s for _, s in _shingle_sets(batch.column("text"), words)]
            names = batch.column("class").to_pylist()
            # Ids may repeat, so a row counts only if its text is of the class.
            own = [i for i, s in enumerate(found) if len(s) and _class_name(s) == names[i]]
            yield pa.RecordBatch.from_pydict(
                {
                    "class": pa.array([names[i] for i in own], pa.int64()),
                    "shingles": pa.array([found[i].view(np.int64) for i in own], pa.list_(pa.int64())),
                }
            )

    named = members.select(F.col("doc_id").alias("_id"), "class")
    named = F.broadcast(named) if named.count() <= LISTED_CLASSES else named
    texts = docs.select(F.col("doc_id").cast("long").alias("_doc"), "text")
    rows = texts.join(named, F.col("_doc").eqNullSafe(F.col("_id"))).select("class", "text")
    return materialized(rows.mapInArrow(listed, "class long, shingles array<long>"))


def _linked(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Those ``pairs`` of classes (``a``, ``b``) that are similar enough."""
    side = lambda name: shingles.select(F.col("class").alias(name), F.col("shingles").alias(f"of_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    total = F.size("of_a") + F.size("of_b") - shared
    # Several rows of one class, which repeated ids may bring, give the same pair.
    return materialized(both.where(100 * shared >= percent * total).select("a", "b").distinct())


def _possible(pairs: DataFrame, samples: DataFrame, percent: int) -> DataFrame:
    """``pairs`` without those whose samples already differ in more than similar sets can."""
    side = lambda x: samples.select(F.col("class").alias(x), F.col("size").alias(f"size_{x}"), F.col("sample").alias(f"of_{x}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    differing = F.size("of_a") + F.size("of_b") - 2 * F.size(F.array_intersect("of_a", "of_b"))
    allowed = (100 - percent) * (F.col("size_a") + F.col("size_b"))
    return materialized(both.where((100 + percent) * differing <= allowed).select("a", "b"))


def _reachable(size: str, rest: str, other_size: str, other_rest: str, percent: int) -> Column:
    """Whether two sets can be similar enough if this token is the rarest one they share.

    ``rest`` counts a set's shingles from that token on.  Similar sets pass in the row of
    the rarest token that they do share.
    """
    return (100 + percent) * F.least(rest, other_rest) >= percent * (F.col(size) + F.col(other_size))


def _ordered(a: str, b: str) -> list:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Words are runs of characters other than ASCII white space, A-Z lowered.  A
    document's set holds its distinct runs of ``words`` words; with fewer words, all of them
    as one.  Two documents link if their sets' intersection has at least ``percent`` per cent of
    the union.  ``component_id`` is the smallest id that links lead to.  An empty or NULL text
    links with nothing.  Rows without an id take part, and have a NULL
    ``component_id`` unless they link to one with an id.  Other columns are not read.
    """
    sets = document_sets(docs, words, percent)
    classes = sets.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("least"), F.first("n_shingles").alias("size"))

    # The matrix: a cell for each class and token, in the rows that more than one class has.
    row = Window.partitionBy("token")
    cells = sets.where("tokens is not null").select("class", F.col("n_shingles").alias("size"), F.posexplode("tokens").alias("at", "token"))
    cells = cells.withColumn("low", F.min("class").over(row)).withColumn("high", F.max("class").over(row)).where("low != high")
    cells = cells.withColumn("rest", F.col("size") - F.col("at")).drop("at", "low", "high").distinct()
    # Similar sets are of similar size, so a cell matters only if the next smaller or larger class of its row is.
    by_size = row.orderBy("size", "class")
    smaller = F.lag("size").over(by_size) * 100 >= F.col("size") * percent
    larger = F.lead("size").over(by_size) * percent <= F.col("size") * 100
    cells = cells.withColumn("alike", smaller | larger).where("alike").drop("alike")
    cells = cells.withColumn("low", F.min("class").over(row)).withColumn("high", F.max("class").over(row))

    # In each row, every class is compared with the two of about its size that come first by two orders.
    # The first order prefers classes with few rarer shingles: of near copies, that which the others come from.
    # A row of two classes is settled by comparing them, whatever their sizes.
    cells = cells.withColumn("several", F.max(~F.col("class").isin(F.col("low"), F.col("high"))).over(row))
    band = F.when(F.col("several"), F.floor(F.log("size") / F.lit(np.log(100 / percent))))
    near = Window.partitionBy("token", band)
    for name, order in (("one", F.col("size") - F.col("rest")), ("two", F.xxhash64("class"))):
        cells = cells.withColumn(name, F.min(F.struct(order.alias("order"), "class", "size", "rest")).over(near))
    mates = [
        F.when((F.col("class") != F.col(f"{x}.class")) & _reachable("size", "rest", f"{x}.size", f"{x}.rest", percent), F.col(f"{x}.class"))
        for x in ("one", "two")
    ]
    mates = F.array_distinct(F.array_compact(F.array(*mates))).alias("mates")
    cells = materialized(cells.select("token", "class", "size", "rest", "several", mates))
    tested = materialized(cells.select("class", F.explode("mates").alias("mate")).select(*_ordered("class", "mate")).distinct())
    cells = cells.where("several").drop("several", "mates")

    used = cells.select("class").unionByName(tested.select(F.explode(F.array("a", "b")).alias("class")))
    used = materialized(used.distinct())
    samples = sets.where("tokens is not null").join(used, "class").groupBy("class")
    samples = materialized(samples.agg(F.first("n_shingles").alias("size"), F.first("sample").alias("sample")))
    close = _possible(tested, samples, percent)
    links = _linked(close, _shingles_of(docs, classes, close, words), percent)
    groups = _groups(used, links)

    opened = _opened(cells.join(groups, "class"), samples, tested, percent)
    if opened.head(1):
        links = links.unionByName(_linked(opened, _shingles_of(docs, classes, opened, words), percent))
        groups = _groups(used, links)

    least = classes.join(groups, "class", "left").withColumn("group", F.coalesce("group", "class"))
    lowest = least.groupBy("group").agg(F.min("least").alias("component"))
    named = least.join(lowest, "group").select("class", "component")
    out = sets.select("doc_id", "n_shingles", "class").join(named, "class", "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _groups(classes: DataFrame, links: DataFrame) -> DataFrame:
    """The group of every class; one without links is its own."""
    found = components(links).select(F.col("node").alias("class"), F.col("component").alias("group"))
    return materialized(classes.join(found, "class", "left").select("class", F.coalesce("group", "class").alias("group")))


def _shingles_of(docs: DataFrame, classes: DataFrame, pairs: DataFrame, words: int) -> DataFrame:
    """Whole sets of the classes in ``pairs``."""
    both = pairs.select(F.col("a").alias("class")).unionByName(pairs.select(F.col("b").alias("class"))).distinct()
    return _class_shingles(docs, materialized(classes.join(both, "class").select(F.col("least").alias("doc_id"), "class")), words)


def _opened(cells: DataFrame, samples: DataFrame, tested: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes from different groups that the unions of their groups allow to be similar enough.

    Large groups are asked about in parts of about ``PART_MEMBERS`` classes: the union of many would
    hold nearly everything and rule out nothing.  ``tested`` pairs are known; a group of one class is
    not asked about them again.  ``cells`` holds the rows that these pairs have not settled.
    """
    inhabited = cells.select("class", "group").distinct()
    sizes = inhabited.groupBy("group").agg(F.count("*").alias("_members"))
    part = F.pmod(F.xxhash64("class"), F.ceil(F.col("_members") / PART_MEMBERS))
    inhabited = inhabited.join(sizes, "group").select("class", F.xxhash64("group", part).alias("part"), (F.col("_members") == 1).alias("alone"))
    inhabited = materialized(inhabited)
    row = Window.partitionBy("token")
    mixed = cells.withColumn("_mixed", F.min("group").over(row) != F.max("group").over(row)).where("_mixed")
    mixed = materialized(mixed.select("token", "class", "size", "rest", "group").join(inhabited.drop("alone"), "class"))
    # The cells of the matrix: parts of groups by token, with the range of their members' sizes.
    there = mixed.groupBy("token", F.col("group").alias("_group"), F.col("part").alias("other")).agg(
        F.min("size").alias("low"), F.max("size").alias("high"), F.max("rest").alias("most")
    )
    fits = (F.col("low") * percent <= F.col("size") * 100) & (F.col("high") * 100 >= F.col("size") * percent)
    fits &= _reachable("size", "rest", "low", "most", percent)
    met = mixed.join(there, "token").where(fits & (F.col("group") != F.col("_group"))).select("token", "class", "size", "rest", "other")
    known = tested.unionByName(tested.select(F.col("b").alias("a"), F.col("a").alias("b")))
    alone = inhabited.where("alone").select(F.col("class").alias("b"), F.col("part").alias("other"))
    known = known.join(alone, "b").select(F.col("a").alias("class"), "other")
    asked = materialized(met.select("class", "size", "other").distinct().join(known, ["class", "other"], "left_anti"))

    # What a class has and no member of the part does is missing from every one of them.
    members = inhabited.select("class", F.col("part").alias("other")).join(asked.select("other").distinct(), "other")
    union = members.join(samples.select("class", "sample"), "class").groupBy("other")
    union = union.agg(F.array_distinct(F.flatten(F.collect_list("sample"))).alias("union"))
    missing = F.size(F.array_except("sample", "union"))
    compared = asked.join(samples.select("class", "sample"), "class").join(union, "other")
    qualify = materialized(compared.where(100 * missing <= (100 - percent) * F.col("size")).select("class", "other"))

    inside = mixed.select(
        "token",
        F.col("part").alias("other"),
        F.col("class").alias("member"),
        F.col("size").alias("member_size"),
        F.col("rest").alias("member_rest"),
    )
    # Only tokens that the class shares with the part, and only parts that qualify, bring up members.
    pairs = met.join(qualify, ["class", "other"]).join(inside, ["token", "other"])
    close = F.least("size", "member_size") * 100 >= F.greatest("size", "member_size") * percent
    close &= _reachable("size", "rest", "member_size", "member_rest", percent)
    pairs = pairs.where(close).select(*_ordered("class", "member")).distinct()
    return _possible(pairs.join(tested, ["a", "b"], "left_anti"), samples, percent)


def without_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document, that with the smallest id, of each group of :func:`similar_documents`.

    All columns stay.  Rows that share an id stay together if one of them stays, and
    rows without an id always do.
    """
    found = similar_documents(docs, words, percent).where("doc_id is not null")
    verdicts = found.groupBy(F.col("doc_id").alias("_gone")).agg(F.max(F.col("doc_id") <= F.col("component_id")).alias("_stays"))
    gone = materialized(verdicts.where("not _stays").select("_gone"))
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")
