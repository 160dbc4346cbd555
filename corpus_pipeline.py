"""From raw documents to a sharded training mix, stage by stage.

``STAGES`` names the stages in order; each is a function ``(spark, docs, folder) -> DataFrame`` that
works on everything its predecessor kept. ``run`` applies them to the documents of a folder and
writes every stage's result as a table before the next one starts, so a lost executor or a restart
costs one stage at most.

All stages accept missing values in any column, empty tables and extra columns of any name. Documents
without an id, and those whose id others have too, are told apart by their content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statefold.llm import decontamination, mixing, near_duplicates, quality_rules, sharding
from statefold.llm.common import new_folder, read_table, stored
from statefold.llm.queries import SHARDS



def keyed(docs: DataFrame, scratch: str) -> tuple[DataFrame, DataFrame]:
    """The documents packed into one column ``doc`` beside their ``key``, and what the operators read of them
    under that key: the id, or a number above 2^62 made from id and content where the id is missing or repeated."""
    repeated = docs.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("bigint").alias("id")).count().where("count > 1")
    repeated = stored(repeated.select("id", F.lit(True).alias("again")), scratch, "repeated-ids")
    packed = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("bigint").alias("id")).join(repeated, "id", "left")
    content = F.shiftrightunsigned(F.xxhash64("id", "doc.text", "doc.source", "doc.lang"), 2) + F.lit(1 << 62)
    with_key = packed.select("doc", F.when(F.col("again"), content).otherwise(F.coalesce("id", content)).alias("key"))
    return with_key, with_key.select(F.col("key").alias("doc_id"), "doc.text", "doc.source")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality_rules.keep_good_documents(docs, quality_rules.fit_line_model(docs, read_table(spark, folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id.

    Rows with the same id, text, source and language count as one document. Only the keys to drop are joined to
    the texts.
    """
    scratch = new_folder(spark, "pipeline-duplicates")
    with_key, seen = keyed(docs, scratch)
    groups = near_duplicates.near_duplicates(seen, scratch).groupBy(F.col("doc_id").alias("key")).agg(
        F.bool_or(F.col("doc_id") == F.col("component_id")).alias("first"), F.count("*").alias("rows")
    )
    groups = stored(groups.where("NOT first OR rows > 1"), scratch, "groups")
    dropped = stored(groups.where("NOT first").select("key"), scratch, "dropped")
    repeated = stored(groups.where("first").select("key"), scratch, "repeated")
    firsts = with_key.join(dropped, "key", "left_anti")
    once = firsts.join(repeated, "key", "left_anti")
    return once.unionByName(firsts.join(repeated, "key", "left_semi").dropDuplicates(["key"])).select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark passage."""
    scratch = new_folder(spark, "pipeline-leaks")
    with_key, seen = keyed(docs, scratch)
    passages = decontamination.benchmark_passages(seen, read_table(spark, folder, "benchmark"), scratch)
    leaked = stored(passages.select(F.col("doc_id").alias("key")).distinct(), scratch, "leaked")
    return with_key.join(leaked, "key", "left_anti").select("doc.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' shares of words follow their weights.

    A document is written once for each time it starts in the mix.
    """
    scratch = new_folder(spark, "pipeline-mix")
    with_key, seen = keyed(docs, scratch)
    mix = mixing.mix_sources(seen, scratch)
    with_key = with_key.select("doc", "key", "doc.text", "doc.source")
    return mixing.repeat_documents(with_key, mix, scratch, key="key").select("doc.*")


def spread_over_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's shard, found by its id or else its content; a column already called shard is replaced."""
    with_key = docs.select(F.struct("*").alias("doc"), F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text", "source", "lang")).alias("key"))
    columns = [F.col("doc")[name].alias(name) for name in docs.columns if name.lower() != "shard"]
    return sharding.assign_shards(with_key, [1.0] * SHARDS, key="key").select(*columns, "shard")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("sharding", spread_over_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's table."""
    results = new_folder(spark, "pipeline")
    docs = read_table(spark, folder, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        docs = stored(stage(spark, docs, folder), results, f"{number}-{name.replace(' ', '-')}")
    return docs
