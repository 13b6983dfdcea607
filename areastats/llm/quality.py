"""Judging document quality from rules that vote.

Each rule votes good or bad, or abstains.  How far to trust a rule is not set by hand:
expectation-maximisation finds the accuracies that explain best how the votes
of all documents agree.  A document stays if its votes make good quality likelier than not.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastats.operators.reuse import materialized

WORD_BREAKS = r"[\x20\x09-\x0D]+"
WINDOW_WORDS = 8
MIN_WORDS = 20
#: Documents that the first belief about a rule weighs as much as, whatever the size of the corpus.
BELIEF_DOCUMENTS = 20


def _within(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it for every element."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeat_words(words: Column) -> Column:
    """Words inside an 8-word window that the text holds twice or more."""

    def count(hashes: Column) -> Column:
        # The windows of one content are neighbours once sorted; those with one are found in linear time.
        def starts(sorted_windows: Column) -> Column:
            at = lambda i: F.get(sorted_windows, i)["h"]
            return F.filter(
                F.transform(
                    sorted_windows,
                    lambda w, i: F.when((w["h"] == at(i - 1)) | (w["h"] == at(i + 1)), w["i"]),
                ),
                lambda i: i.isNotNull(),
            )

        windows = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        places = F.array_sort(_within(F.array_sort(windows), starts))
        covered = F.aggregate(
            places,
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda a, i: F.struct(
                (a["n"] + F.lit(WINDOW_WORDS) - F.greatest(F.lit(0), a["end"] - i)).alias("n"),
                (i + WINDOW_WORDS).alias("end"),
            ),
            lambda a: a["n"],
        )
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered)

    def windows(hashes: Column) -> Column:
        inside = F.slice(hashes, 1, F.size(hashes) - (WINDOW_WORDS - 1))
        return F.transform(inside, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW_WORDS)]))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= WINDOW_WORDS, 0).otherwise(_within(_within(hashed, windows), count))


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts that the rules judge, one row per document; a NULL text has no words.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words``
    (words in 8-word windows found twice or more), ``n_lines``, ``n_upper`` (capital letters),
    ``n_letters``, ``n_marked_words`` (words with a symbol) and ``n_distinct_words``.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, WORD_BREAKS), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    parts = docs.select("doc_id", text.alias("_text"), words.alias("_words"), lines.alias("_lines"))
    return parts.select(
        "doc_id",
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace("_text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeat_words(F.col("_words")).cast("long").alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.char_length(F.regexp_replace("_text", r"[^\p{Lu}]+", "")).cast("long").alias("n_upper"),
        F.char_length(F.regexp_replace("_text", r"\P{L}+", "")).cast("long").alias("n_letters"),
        F.size(F.filter("_words", lambda w: w.rlike(r"[#*$%&|<>]"))).cast("long").alias("n_marked_words"),
        F.size(F.array_distinct("_words")).cast("long").alias("n_distinct_words"),
    )


def base_failed() -> Column:
    """Too short, or mostly repeated passages: such a document is never kept."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rule_votes() -> dict[str, Column]:
    """Votes on the columns of :func:`text_measures`: 1 good, -1 bad, 0 abstains.

    Every kind of fault is seen by more than one rule, so the votes show which rules to believe.
    """
    words = F.greatest("n_words", F.lit(1))
    chars = F.greatest("word_chars", F.lit(1))
    lines = F.greatest("n_lines", F.lit(1))
    return {
        "symbols": _vote(10 * F.col("n_symbols") > words, 50 * F.col("n_symbols") <= words),
        "marked_words": _vote(8 * F.col("n_marked_words") > words, 50 * F.col("n_marked_words") <= words),
        "letters": _vote(3 * F.col("n_letters") < 2 * chars, 10 * F.col("n_letters") >= 9 * chars),
        "capitals": _vote(10 * F.col("n_upper") > 3 * chars, 10 * F.col("n_upper") <= chars),
        "repeats": _vote(4 * F.col("n_repeat_words") > words, F.col("n_repeat_words") == 0),
        "lines": _vote((F.col("n_dup_lines") > 2) & (3 * F.col("n_dup_lines") > lines), F.col("n_dup_lines") == 0),
        "word_length": _vote((chars < 2 * words) | (chars > 15 * words), (chars >= 4 * words) & (chars <= 9 * words)),
        "vocabulary": _vote(
            (3 * F.col("n_distinct_words") < words) & (F.col("n_words") < 1000), 2 * F.col("n_distinct_words") > words
        ),
    }


def fitted_rules(patterns: Mapping[tuple[int, ...], int], rounds: int = 200) -> tuple[float, list[dict[int, tuple[float, float]]]]:
    """Share of good documents, and for each rule the chance of each vote on good and on bad ones.

    ``patterns`` counts documents by their votes.  Expectation-maximisation starts from the belief that
    rules seldom blame good documents and praise many bad ones, whose faults are others.  The belief weighs
    like ``BELIEF_DOCUMENTS`` documents and is soon overruled by the votes: a rule whose blame others
    contradict as often as not loses its say, and then their praise decides.
    """
    size = len(next(iter(patterns), ()))
    good = 0.85
    belief = {1: (0.75, 0.6), 0: (0.2, 0.1), -1: (0.05, 0.3)}
    chances = [dict(belief) for _ in range(size)]
    total = sum(patterns.values())
    for _ in range(rounds if total else 0):
        sure = {p: likely_good(p, good, chances) for p in patterns}
        goods = sum(n * sure[p] for p, n in patterns.items())
        for rule in range(size):
            for vote in (1, 0, -1):
                on_good = sum(n * sure[p] for p, n in patterns.items() if p[rule] == vote)
                on_bad = sum(n * (1 - sure[p]) for p, n in patterns.items() if p[rule] == vote)
                chances[rule][vote] = (
                    (on_good + BELIEF_DOCUMENTS * belief[vote][0]) / (goods + BELIEF_DOCUMENTS),
                    (on_bad + BELIEF_DOCUMENTS * belief[vote][1]) / (total - goods + BELIEF_DOCUMENTS),
                )
        good = (goods + 1) / (total + 2)
    return good, chances


def likely_good(votes: tuple[int, ...], good: float, chances: list[dict[int, tuple[float, float]]]) -> float:
    """Chance that a document with these votes is good."""
    odds = log(good) - log(1 - good)
    for vote, of_rule in zip(votes, chances, strict=True):
        if vote:
            odds += log(of_rule[vote][0]) - log(of_rule[vote][1])
    return 1 / (1 + exp(-max(-500.0, min(500.0, odds))))


def judged(docs: DataFrame) -> DataFrame:
    """Measures of every document with ``base_failed``, ``quality`` (0 to 1) and ``kept``.

    The rules' accuracies come from the votes of all documents; only counts per
    pattern of votes, at most three to the power of the number of rules, reach the driver.
    """
    votes = rule_votes()
    measured = materialized(text_measures(docs))
    voted = measured.withColumn("_votes", F.concat_ws(",", *[v.cast("string") for v in votes.values()]))
    counted = {tuple(map(int, r["_votes"].split(","))): r["count"] for r in voted.groupBy("_votes").count().collect()}
    good, chances = fitted_rules(counted)
    sure = [(",".join(map(str, p)), likely_good(p, good, chances)) for p in counted]
    table = docs.sparkSession.createDataFrame(sure, "_votes string, quality double")
    out = voted.join(F.broadcast(table), "_votes").withColumn("base_failed", base_failed())
    return out.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)).drop("_votes")
