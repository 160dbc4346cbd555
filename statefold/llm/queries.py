"""One job per text operator over a folder of tables: ``(spark, folder) -> DataFrame``.

Each reads ``<folder>/<table>.parquet`` in full. Intermediate tables go to a fresh folder below
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from statefold.llm import (
    decontamination, license_scan, minhash_duplicates, mixing, near_duplicates, page_text, quality_model, quality_rules,
    secret_scan, sharding, token_counts,
)
from statefold.llm.common import new_folder, read_table

SHARDS = 16


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of the sources at weights 3, 1, 2 takes of each document, sharing 150% of all words."""
    return mixing.words_taken(mixing.mix_sources(read_table(spark, folder, "documents"), new_folder(spark, "mix")))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones that aren't held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = quality_model.fit_quality_model(docs, labels.where(~quality_model.held_out()))
    return quality_model.score_documents(docs, model)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the near-duplicate group it belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), new_folder(spark, "duplicates"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the item and where the passage stands."""
    docs, benchmark = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    return decontamination.benchmark_passages(docs, benchmark, new_folder(spark, "leaks"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 16 shards, and where it would go with a 17th."""
    return sharding.shard_documents(read_table(spark, folder, "documents"), SHARDS, new_folder(spark, "shards"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the verdict of the quality rules for every document."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return quality_rules.judge_documents(docs, quality_rules.fit_line_model(docs, labels))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets, and how many of them look live or are widely copied examples."""
    return secret_scan.scan_secrets(read_table(spark, folder, "documents"), new_folder(spark, "secrets"))


def licenses_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names or quotes."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents"))


def texts_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, folder, "pages")
    return page_text.extract_pages(pages, page_text.fit_block_weights(pages))


def tokens_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count for the tokenizer ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.

    Each run starts a cache of its own, so its work doesn't depend on earlier runs. A service that
    counts one corpus after another passes ``count_tokens`` a lasting folder.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    scratch = new_folder(spark, "tokens")
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer, f"{scratch}/cache", scratch)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of documents that share at least 80% of their word shingles."""
    return minhash_duplicates.minhash_duplicates(read_table(spark, folder, "documents"), new_folder(spark, "similar"))
