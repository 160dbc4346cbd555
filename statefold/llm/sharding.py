"""Sharding by rendezvous hashing: each record goes to the shard that draws the best lot for its key.

A record's shard depends on its key and the shards' names and weights alone. When a shard is
added, the only records that move are those the new shard wins.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statefold.llm.common import buckets_for, own_text, running_total, stored


def rendezvous_shard(key: str, weights: Sequence[float]) -> Column:
    """The number of the shard that wins ``key``, chosen in proportion to the shards' weights.

    A shard's lot is ``-ln(u) / weight`` with ``u`` drawn by hashing key and shard number; the
    smallest lot wins. Missing keys count as one key. Shards of weight 0 get nothing.
    """
    lots = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            # 52 bits of the hash give a number between 0 and 1, neither included.
            draw = F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(zlib.crc32(b"shard %d" % shard))), 12)
            u = (draw.cast("double") + 0.5) / float(1 << 52)
            lots.append(F.struct((-F.ln(u) / float(weight)).alias("lot"), F.lit(shard).alias("shard")))
    if not lots:
        raise ValueError("at least one shard needs a weight above 0")
    return (F.least(*lots) if len(lots) > 1 else lots[0])["shard"]


def assign_shards(docs: DataFrame, weights: Sequence[float], key: str = "doc_id", into: str = "shard") -> DataFrame:
    """Add each row's shard; any column already called ``into`` is replaced."""
    return docs.withColumn(into, rendezvous_shard(key, weights))


def shard_documents(docs: DataFrame, shards: int, folder: str) -> DataFrame:
    """Lay out documents over equally weighted shards and number each shard's documents from 0.

    Returns doc_id, size (UTF-8 bytes plus 1), text_crc32, law (``key``), shard, slot and
    grown_shard: where the document would be with one shard more. A missing text counts as
    empty. Rows that repeat an id share its shard and get slots of their own; rows without an id
    go to one shard. An empty table gives an empty result.
    """
    text = own_text()
    sized = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).cast("bigint").alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = assign_shards(sized, [1.0] * shards)
    placed = stored(assign_shards(placed, [1.0] * (shards + 1), into="grown_shard"), folder, "placed")
    spread = F.pmod(F.xxhash64("doc_id", "size", "text_crc32"), F.lit(buckets_for(placed)))
    numbered = running_total(
        placed.withColumn("_one", F.lit(1).cast("bigint")), "shard", spread, ["doc_id", "size", "text_crc32"], "_one", "slot"
    )
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
