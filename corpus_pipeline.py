"""From raw documents to packed training sequences.

Every stage takes what the one before it kept, reads it from a table and writes its own.
Run it with ``python corpus_pipeline.py <folder with documents.parquet and labels.parquet>``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from areastats.llm import exact_dedup, mixing, packing, queries, similar
from areastats.operators.reuse import materialized


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic; a NULL text is scored like an empty one."""
    scored = queries.toxicity_model(spark, docs, sf_dir).scored(docs)
    return scored.where("score < 0.5").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, that with the largest id; NULL and empty texts are one text."""
    return exact_dedup.without_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles, that with the smallest id.

    Documents without words are like no other and stay.
    """
    return similar.without_similar(docs, words=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Four fifths of all tokens, drawn by the weights of domain, language and source, none twice."""
    drawn = mixing.mixed(docs, queries.mix_levels(), queries.MIX_WEIGHTS, share=0.8, seed=17)
    return drawn.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every piece of every document, with its place in sequences of 1024 tokens.

    An empty or NULL text is a piece of one token, its end sign.
    """
    pieces = packing.token_pieces(docs, queries.tokenizer_file("byte_bpe_50k.json"), end_id=2, with_ids=True)
    return packing.packed_tokens(pieces)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = queries.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    packed = run(session, sys.argv[1])
    print(packed.select("sequence_id").distinct().count(), "sequences from", packed.count(), "pieces")
