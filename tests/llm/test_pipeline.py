"""The corpus pipeline from raw documents to token ids in sequences."""

from __future__ import annotations

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_sequences_hold_the_kept_documents(spark, sf0001, scratch_dir):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    toxic = {r["doc_id"] for r in spark.read.parquet(f"{sf0001}/labels.parquet").where("toxic = 1").collect()}
    rows = corpus_pipeline.run(spark, sf0001).collect()

    kept: dict[int, list] = {}
    sequences: dict[int, list] = {}
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4")
        assert len(ids) == r["length"] and zlib.crc32(r["ids"]) == r["ids_crc32"]
        kept.setdefault(r["doc_id"], []).append((r["start"], ids))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], len(ids)))

    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for doc_id, parts in kept.items():
        ids = np.concatenate([p for _, p in sorted(parts, key=lambda p: p[0])])
        assert ids.tolist() == [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 2]

    stayed = [texts[i] for i in kept]
    assert len(stayed) == len(set(stayed))
    assert len(toxic & kept.keys()) <= 0.1 * len(toxic)
    assert len(kept) > 0.5 * len(set(texts.values()))
