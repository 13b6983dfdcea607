"""Text operators on small tables with odd rows, against plain Python."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from areastats.llm import components, exact_dedup, licenses, mixing, packing, passages, quality, sharding, similar, token_store, toxicity
from areastats.llm.license_texts import NOTICES
from areastats.llm.tokens import TextEncoder
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, epoch int, _text string"

# Invented sentences for the tests: repeats, near copies, odd white space and scripts, empty and missing texts.
PARTS = [" ".join(f"w{i * 7 + j * j % 97}" for j in range(90)) for i in range(4)]
TEXTS = [
    None, "", " ", "one", "Two words", "a  b   c\n\n d ", "it's a|b | c ’s…. é. 你好 world　x", "10.5% a1b2 \t\t x\r\ny", "<|endoftext|> hi",
    PARTS[0], PARTS[0], PARTS[0].upper(), PARTS[0] + " end", PARTS[1] + "\n" + PARTS[0], PARTS[2] * 30, PARTS[3], PARTS[3].replace("w1", "x1", 1),
    "ab" * 600, "Z" * 900, "Text. Licensed under the Apache License, Version 2.0.\nMore.",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}", 0, "x", 7, "y") for i, t in enumerate(TEXTS)]
    rows += [(None, PARTS[1], None, None, None, None, None, None), rows[9], (3, PARTS[2], "de", "s0", 1, "", 0, "")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.collect()]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_the_tokenizer(name):
    plain = Tokenizer.from_file(tokenizer(name))
    plain.encode_special_tokens = True
    found = []
    for _, ids, sizes in TextEncoder(tokenizer(name)).encode(pa.array(TEXTS)):
        found += [list(x) for x in np.split(ids, np.cumsum(sizes)[:-1])]
    assert found == [plain.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_encoder_gives_the_tokenizer_few_texts_at_a_time():
    """What the tokenizer returns is much larger than the ids, so one call must not hold a whole batch."""
    encoder, calls = TextEncoder(tokenizer("byte_bpe_50k.json")), []

    class Counted:
        def __getattr__(self, name):
            return lambda texts, **options: calls.append(len(texts)) or getattr(plain, name)(texts, **options)

    plain, encoder.tokenizer = encoder.tokenizer, Counted()
    texts = [f"漢{i}字" for i in range(1000)] * 2
    found = [(ids, sizes) for _, ids, sizes in encoder.encode(pa.array(texts))]
    assert np.concatenate([ids for ids, _ in found]).tolist() == [i for t in texts for i in plain.encode(t, add_special_tokens=False).ids]
    assert calls and max(calls) <= 100


def test_rank_codes_round_trip():
    numbers = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1], np.uint32)
    for size in range(len(numbers) + 1):
        assert list(token_store.unpack_ranks(*token_store.pack_ranks(numbers[:size]), size)) == list(numbers[:size])


def test_token_store_round_trip(spark, docs, empty, scratch_dir):
    name = tokenizer("word_bpe_49k.json")
    token_store.write_token_store(docs, f"{scratch_dir}/store", name, 1, block_tokens=500)
    rows = sorted(token_store.read_token_store(spark, f"{scratch_dir}/store").collect(), key=lambda r: r["start"])
    plain = Tokenizer.from_file(name)
    plain.encode_special_tokens = True
    want = Counter((i, tuple([*plain.encode(t, add_special_tokens=False).ids, 1])) for i, t in texts(docs))
    assert Counter((r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in rows) == want
    assert [r["start"] for r in rows] == list(np.cumsum([0] + [r["n_tokens"] for r in rows])[:-1])
    ids = [r["doc_id"] for r in rows]
    assert ids == sorted(ids, key=lambda i: -1 if i is None else i)
    token_store.write_token_store(empty, f"{scratch_dir}/empty", name, 1)
    assert token_store.read_token_store(spark, f"{scratch_dir}/empty").count() == 0


@pytest.mark.parametrize("chunk", [1 << 20, 700])
def test_repeated_passages(docs, empty, monkeypatch, chunk):
    monkeypatch.setattr(passages, "CHUNK", chunk)
    seen = Counter(t.encode()[i : i + 400] for _, t in texts(docs) for i in range(len(t.encode()) - 399))
    want = Counter()
    for doc_id, text in texts(docs):
        data, gone = text.encode(), set()
        for i in range(len(data) - 399):
            if seen[data[i : i + 400]] > 1:
                gone.update(range(i, i + 400))
        want[doc_id, len(data), len(gone), len(gone - {i + 1 for i in gone}), bytes(b for i, b in enumerate(data) if i not in gone)] += 1
    got = passages.without_repeats(docs).collect()
    assert Counter((*r[:4], bytes(r[4])) for r in got) == want
    assert passages.without_repeats(empty).count() == 0


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_similar_documents(docs, empty, words, percent):
    rows = [(i, t) for i, t in texts(docs) if i is not None and (i, t) != (3, PARTS[2])]
    sets = []
    for i, text in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets.append((i, {tuple(w[j : j + words]) for j in range(max(1, len(w) - words + 1))} if w else set()))
    lowest = {i: i for i, _ in sets}
    for _ in sets:
        for i, a in sets:
            for j, b in sets:
                if a & b and 100 * len(a & b) >= percent * len(a | b):
                    lowest[i] = min(lowest[i], lowest[j])
    unique = docs.where(F.col("doc_id").isNotNull() & ~((F.col("doc_id") == 3) & (F.length("text") > 9)))
    got = similar.similar_documents(unique, words, percent).collect()
    assert Counter(map(tuple, got)) == Counter((i, len(s), lowest[i]) for i, s in sets)
    assert similar.similar_documents(docs, words, percent).count() == len(texts(docs))
    assert similar.similar_documents(empty, words, percent).count() == 0
    assert similar.without_similar(unique, words, percent).columns == docs.columns


def test_components_of_a_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)]
    found = dict(map(tuple, components.components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_quality_measures_and_votes(docs, empty):
    want = Counter()
    for i, text in texts(docs):
        words, at, covered = WORD.findall(text), defaultdict(list), set()
        for j in range(len(words) - 7):
            at[tuple(words[j : j + 8])].append(j)
        for places in at.values():
            covered.update(k for j in places if len(places) > 1 for k in range(j, j + 8))
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want[i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)] += 1
    got = quality.judged(docs).collect()
    assert Counter(tuple(r[c] for c in "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words".split()) for r in got) == want
    assert not any(r["kept"] for r in got if r["base_failed"])
    assert quality.judged(empty).count() == 0


def test_exact_duplicates(docs, empty):
    groups = defaultdict(list)
    for i, text in texts(docs):
        groups[text].append(i)
    want = Counter()
    for i, text in texts(docs):
        keep = max((x for x in groups[text] if x is not None), default=None)
        want[i, keep, len(groups[text]), hashlib.sha256(text.encode()).hexdigest()] += 1
    got = exact_dedup.duplicate_report(docs).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got) == want
    assert sum(r["kept"] for r in got) == len(groups)
    kept = exact_dedup.without_duplicates(docs)
    assert kept.columns == docs.columns and {r["text"] or "" for r in kept.collect()} == set(groups) and kept.count() == len(groups)
    assert exact_dedup.duplicate_report(empty).count() == 0


def test_packing(docs, empty):
    name = tokenizer("byte_bpe_50k.json")
    plain = Tokenizer.from_file(name)
    plain.encode_special_tokens = True
    want = Counter()
    for i, text in texts(docs):
        ids = np.array([*plain.encode(text, add_special_tokens=False).ids, 2], "<u4")
        cuts = [0, *range(len(ids) % 100 or 100, len(ids) + 1, 100)]
        want.update((i, p, a, b - a, zlib.crc32(ids[a:b].tobytes())) for p, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)))
    got = packing.packed(packing.token_pieces(docs, name, 2, capacity=100), capacity=100, task_items=20).collect()
    assert Counter(tuple(r[:5]) for r in got) == want
    bins = defaultdict(list)
    for r in got:
        bins[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in map(sorted, bins.values()):
        assert [o for o, _ in places] == list(np.cumsum([0] + [n for _, n in places])[:-1]) and sum(n for _, n in places) <= 100
    assert packing.packed(packing.token_pieces(empty, name, 2)).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 10, 1000])
def test_permutation(size):
    there = sharding.Permutation(size, 5).forward(np.arange(size))
    assert sorted(there) == list(range(size))
    assert list(sharding.Permutation(size, 5).inverse(there)) == list(range(size))


def test_shards(docs, empty):
    got = sharding.sharded(docs, 4, seed=3).collect()
    want = Counter((i, len(t.encode()) + 8, zlib.crc32(t.encode())) for i, t in texts(docs))
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == want
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert Counter(sharding.sharded(docs.repartition(7), 4, seed=3).collect()) == Counter(got)
    assert sharding.sharded(empty, 4).count() == 0


def test_licenses(docs, empty, spark):
    assert [tuple(r)[1] for r in licenses.license_mentions(docs, NOTICES).collect()] == ["Apache-2.0"]
    noisy = [(i, "word " * i + text.upper() + "!") for i, text in enumerate(NOTICES.values())]
    found = licenses.license_mentions(spark.createDataFrame(noisy, "doc_id long, text string"), NOTICES).collect()
    assert {(i, name) for i, name in enumerate(NOTICES)} <= {(r["doc_id"], r["license"]) for r in found}
    assert licenses.license_mentions(empty, NOTICES).count() == 0


def test_shortage_goes_to_siblings_first():
    supplies = {("a", "x"): 10, ("a", "y"): 500, ("b", "z"): 500}
    tree = mixing.weighted_tree(supplies, {("a",): 1, ("b",): 1})
    assert mixing.leaf_budgets(tree, 400) == {("a", "x"): 10, ("a", "y"): 190, ("b", "z"): 200}
    assert mixing.leaf_budgets(tree, 5000) == supplies


def test_mixing(spark, docs, empty):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("abcd").alias("text"), (F.col("id") % 3 == 0).alias("rare"))
    drawn = mixing.mixed(many, [F.col("rare")], {("true",): 3.0, ("false",): 1.0}, budget=2000, max_epochs=2)
    counts = {(r["rare"], r["epoch"]): r["count"] for r in drawn.groupBy("rare", "epoch").count().collect()}
    assert counts == {(True, 0): 1000, (True, 1): 500, (False, 0): 500}
    assert mixing.mixed(docs, [F.col("lang"), F.col("source")], {}).count() >= len(TEXTS) - 3
    assert mixing.mixed(empty, [F.col("lang")], {}).count() == 0


def test_toxicity(spark, docs, empty):
    # Made-up remarks for the test, half of them insulting.
    remark = lambda i: f"you are a {'worthless idiot' if i % 2 else 'careful reader'} number {i} of the long list we keep here"
    train = spark.createDataFrame([(i, remark(i)) for i in range(300)], "doc_id long, text string")
    labels = spark.range(200).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(train, labels)
    unseen = model.scored(train.where("doc_id >= 200")).collect()
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 2 == 1) for r in unseen)
    assert model.scored(docs).count() == docs.count() and model.scored(empty).count() == 0
    assert toxicity.fit_toxicity(train, labels.where("toxic = 0")).scored(docs).agg(F.max("score")).first()[0] == 0
