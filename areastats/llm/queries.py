"""The operators applied to the ``documents`` table of a folder, with their usual settings."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.llm import alignment, exact_dedup, html_text, licenses, mixing, packing, passages, quality, sharding, similar, token_store, toxicity
from areastats.llm.license_texts import license_wordings
from areastats.operators.reuse import work_folder

SHARDS = 24


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the tokenizer folder, which the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents and read them back: place, count and checksum per document."""
    path = f"{work_folder(spark)}/tokens-{uuid.uuid4().hex}"
    token_store.write_token_store(documents(spark, data_dir), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_store.read_token_store(spark, path, with_ids=False)


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept quality"
    return quality.judged(documents(spark, data_dir)).select(*columns.split())


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.duplicate_report(documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 1024 tokens."""
    pieces = packing.token_pieces(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return packing.packed(pieces)


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, shard sizes at most one row apart."""
    dealt = sharding.sharded(documents(spark, data_dir), SHARDS, seed=17)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


#: Weights of the mix: half again as much English as its siblings, and the catch-all source held back.
MIX_WEIGHTS = {("open",): 3.0, ("bulk",): 1.0, ("open", "en"): 3.0, ("bulk", "en"): 3.0}


def mix_levels() -> list:
    """Domain (one bulk source against the others), language and source."""
    return [F.when(F.col("source") == "src0", "bulk").otherwise("open"), F.col("lang"), F.col("source")]


def weighted_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn so that tokens follow the weights of domain, language and source."""
    docs = documents(spark, data_dir)
    drawn = mixing.mixed(docs, mix_levels(), MIX_WEIGHTS, max_epochs=2, seed=17)
    return drawn.select("doc_id", "lang", "source", "epoch", mixing.estimated_tokens().alias("tokens"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte passages that occur more than once."""
    left = passages.without_repeats(documents(spark, data_dir))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar.similar_documents(documents(spark, data_dir), words=3, percent=90)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents state by name, by notice or by their full text."""
    return licenses.license_mentions(documents(spark, data_dir), license_wordings())


def held_out() -> Column:
    """A fixed fifth of all documents, whose labels are never learned."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(5)) == 0


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """The model learned from the ``labels`` table, without the held-out fifth."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return toxicity.fit_toxicity(docs, labels.where(~held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is toxic."""
    docs = documents(spark, data_dir)
    scores = toxicity_model(spark, docs, data_dir).scored(docs)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, without what surrounds it."""
    texts = html_text.page_texts(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary meet in every document."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return alignment.aligned_tokens(documents(spark, data_dir), *files)
