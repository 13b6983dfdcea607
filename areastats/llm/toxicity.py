"""Scoring toxicity with boosted trees over a few dense features.

The features say how much of a text comes from lexicons of insults, how often such words
stand near a second person, and how it uses capitals, punctuation and disguised
spellings.  One lexicon is given, the other is learned from labelled texts: words and
word beginnings that toxic texts use much more often.  Isotonic regression turns the
trees' output into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastats.llm.text_bytes import IS_SIGN, spread, text_slices, word_values
from areastats.operators.reuse import materialized

#: Common insults.
INSULTS = (
    "idiot idiots stupid moron morons trash garbage worthless pathetic loser losers clown scum disgusting dumb "
    "imbecile vermin filth dummkopf trottel abschaum widerlich crétin ordure minable imbécil basura escoria asqueroso"
).split()
#: Pronouns of the second person.
SECOND_PERSON = (
    "you your yours yourself youre u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos "
    "ti tú usted ustedes vosotros vuestro"
).split()
#: Words on either side of an insult within which a second person counts as near.
NEAR_WORDS = 5
#: Letters of the word beginnings that can be learned.
BEGINNINGS = (5, 7)
#: Labelled texts used for learning, at most about; they are drawn by a hash of their ids.
MAX_LABELLED = 12_000
MAX_LEARNED = 5_000

FEATURES = 12


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of terms with the weight of each."""

    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, found: dict[int, float]) -> Lexicon:
        terms = np.array(sorted(found), np.uint64)
        return cls(terms, np.array([found[int(t)] for t in terms]))

    def __call__(self, terms: np.ndarray) -> np.ndarray:
        """Weight of each term, 0 for others."""
        if not len(self.terms):
            return np.zeros(len(terms))
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, self.weights[at], 0.0)


def _terms(data: np.ndarray, bounds: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of all words and of their beginnings (0 where a word is no longer), and text bounds among words."""
    values, at, starts, ends = word_values(data, bounds, IS_SIGN)
    if not len(starts):
        return [values] * (1 + len(BEGINNINGS)), ends
    lengths = np.diff(starts, append=len(at))
    out = [spread(np.add.reduceat(values, starts))]
    for letters in BEGINNINGS:
        begun = spread(np.add.reduceat(np.where(at < letters, values, np.uint64(0)), starts) + np.uint64(letters))
        out.append(np.where(lengths > letters, begun, np.uint64(0)))
    return out, ends


def _word_set(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    return np.sort(_terms(data, np.array([0, len(data)]))[0][0])


INSULT_TERMS, PERSON_TERMS = _word_set(INSULTS), _word_set(SECOND_PERSON)


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` within each text."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def _features(data: np.ndarray, bounds: np.ndarray, learned: Lexicon) -> np.ndarray:
    terms, ends = _terms(data, bounds)
    words = np.diff(ends)
    insults = np.isin(terms[0], INSULT_TERMS)
    weights = np.maximum.reduce([learned(t) for t in terms])
    bad = insults | (weights > 0)
    person = np.concatenate([[0], np.cumsum(np.isin(terms[0], PERSON_TERMS))])
    places, owner = np.arange(len(bad)), np.repeat(np.arange(len(words)), words)
    low = np.maximum(ends[:-1][owner], places - NEAR_WORDS)
    high = np.minimum(ends[1:][owner], places + NEAR_WORDS + 1)
    near = bad & (person[high] > person[low])
    upper, lower = (data >= 65) & (data <= 90), (data >= 97) & (data <= 122)
    letter = upper | lower
    marks, loud = IS_SIGN[data] & (data > 32), (data == 33) | (data == 63)
    # A sign or digit between two letters disguises a word.
    odd = np.zeros(len(data), bool)
    odd[1:-1] = letter[:-2] & letter[2:] & ~letter[1:-1] & (data[1:-1] > 32) & (data[1:-1] < 128) & (data[1:-1] != 39) & (data[1:-1] != 45)
    many, size = np.maximum(words, 1), np.maximum(np.diff(bounds), 1)
    hits, weight = _per_text(bad, ends), _per_text(weights, ends)
    columns = [
        np.log1p(words),
        _per_text(insults, ends),
        _per_text(insults, ends) / many,
        hits,
        hits / many,
        weight,
        weight / many,
        _per_text(near, ends) / np.maximum(hits, 1),
        _per_text(upper, bounds) / np.maximum(_per_text(letter, bounds), 1),
        _per_text(marks, bounds) / size,
        _per_text(loud, bounds) / many,
        _per_text(odd, bounds) / many,
    ]
    return np.stack(columns, axis=1)


def toxicity_features(text: Column, lexicons: list[Lexicon], which: Column | None = None) -> Column:
    """Features of a text column; ``which`` picks the learned lexicon of each row (default: the first)."""

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array, chosen: pa.Array) -> pa.Array:
        chosen, rows = chosen.to_numpy(), []
        for row, data, bounds in text_slices(texts, 2 << 20):
            part = chosen[row : row + len(bounds) - 1]
            found = np.zeros((len(part), FEATURES))
            for number in np.unique(part):
                found[part == number] = _features(data, bounds, lexicons[number])[part == number]
            rows += list(found)
        return pa.array(rows, pa.list_(pa.float64()))

    return measured(text, which if which is not None else F.lit(0))


def _term_counts(labelled: DataFrame) -> DataFrame:
    """Texts that use each term, by label and half."""

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_slices(batch.column("text"), 2 << 20):
                terms, ends = _terms(data, bounds)
                for i in range(len(bounds) - 1):
                    own = np.unique(np.concatenate([t[ends[i] : ends[i + 1]] for t in terms]))
                    own, here = own[own > 0], pa.array(np.full(int((own > 0).sum()), row + i))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own.view(np.int64)), batch.column("toxic").take(here), batch.column("half").take(here)],
                        names=["term", "toxic", "half"],
                    )

    terms = labelled.select("text", "toxic", "half").mapInArrow(used, "term long, toxic int, half int")
    count = lambda toxic, half: F.count_if((F.col("toxic") == toxic) & (F.col("half") == half)).alias(f"n{toxic}{half}")
    return terms.groupBy("term").agg(*[count(t, h) for t in (0, 1) for h in (0, 1)])


def learned_lexicons(labelled: DataFrame) -> list[Lexicon]:
    """Terms of toxic texts with their log odds: from all texts, without half 0 and without half 1."""
    texts = {(r["toxic"], r["half"]): r["count"] for r in labelled.groupBy("toxic", "half").count().collect()}
    total = lambda label: sum(n for (t, _), n in texts.items() if t == label)
    often = F.col("n10") + F.col("n11")
    seldom = F.col("n00") + F.col("n01")
    counts = _term_counts(labelled).where((often >= 3) & (often * total(0) > 4 * seldom * total(1)))
    rows = counts.orderBy(often.desc(), "term").limit(MAX_LEARNED).collect()
    out = []
    for halves in ((0, 1), (1,), (0,)):
        toxic, clean = (max(1, sum(texts.get((t, h), 0) for h in halves)) for t in (1, 0))
        found = {}
        for r in rows:
            bad, good = (sum(r[f"n{t}{h}"] for h in halves) for t in (1, 0))
            odds = log((bad + 0.5) / toxic) - log((good + 0.5) / clean)
            if bad >= 2 and odds > 1.5:
                found[r["term"] % (1 << 64)] = odds
        out.append(Lexicon.of(found))
    return out


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon, trees and calibration.  Without trees, every text scores ``share``."""

    lexicon: Lexicon
    share: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def scored(self, docs: DataFrame) -> DataFrame:
        """``docs`` with the column ``score``, from 0 to 1; an empty or NULL text is scored like any other.

        All columns stay as they are, but for one named ``score``, which is replaced.
        """
        own = [F.col(f"_row.`{c}`") for c in docs.columns if c != "score"]
        rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
        if self.trees is None:
            return rows.select(*own, F.lit(self.share).alias("score"))
        measured = rows.withColumn("features", toxicity_features(F.col("_row.text"), [self.lexicon]))
        score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("_score")))
        return self.calibration.transform(_raw_scores(self.trees, measured)).select(*own, score.alias("score"))


def _raw_scores(trees: GBTClassificationModel, features: DataFrame) -> DataFrame:
    vectors = features.withColumn("_vector", array_to_vector("features"))
    return trees.transform(vectors).withColumn("_raw", vector_to_array("probability")[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, seed: int = 17) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic`` 0 or 1) names.

    At most about ``max_labelled`` of them are used, the same ones for the same ids.  Other
    columns are not read; rows with a NULL are left out.  If only one label occurs, or no
    text has one, the model gives every text the share of toxic ones.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).dropna().dropDuplicates(["doc_id"])
    chance = min(1.0, max_labelled / max(1, known.count()))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000))
    sample = known.where(draw < F.lit(chance * 1_000_000)).limit(2 * max_labelled)
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(sample), "doc_id")
    role = F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(10))
    labelled = materialized(texts.withColumns({"half": (role % 2).cast("int")}))
    shares = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    share = shares.get(1, 0) / max(1, sum(shares.values()))
    if len(shares) < 2:
        return ToxicityModel(Lexicon.of({}), share)

    everything, *others = learned_lexicons(labelled)
    # Each half is measured with what the other half teaches, as unseen texts will be.
    features = toxicity_features(F.col("text"), others, F.col("half"))
    marked = labelled.select(F.col("toxic").cast("double").alias("label"), role.alias("_role"), features.alias("features"))
    marked = materialized(marked.coalesce(4))
    vectors = marked.withColumn("_vector", array_to_vector("features"))
    grow = GBTClassifier(
        featuresCol="_vector", labelCol="label", maxIter=20, maxDepth=3, stepSize=0.25,
        minInstancesPerNode=3, subsamplingRate=0.9, seed=seed,
    )
    fit = lambda rows: grow.fit(rows.select("_vector", "label"))
    # Trees that did not see a text score it for the calibration; the final ones learn from all.
    part = fit(vectors.where("_role < 7")) if vectors.where("_role < 7").select("label").distinct().count() == 2 else fit(vectors)
    unseen = _raw_scores(part, marked.where("_role >= 7"))
    scored = unseen if unseen.select("label").distinct().count() == 2 else _raw_scores(part, marked)
    calibration = IsotonicRegression(featuresCol="_raw", labelCol="label", predictionCol="_score").fit(scored.select("_raw", "label"))
    return ToxicityModel(everything, share, fit(vectors), calibration)
