"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a row of slots. Slot i draws the point i * golden ratio (mod 1), which falls into one
source's stretch of the cumulative weights; any run of slots therefore holds each source close to
its weight. A source's documents, in shuffled order, form a stream of words cut into equal blocks,
and its n-th slot takes its n-th block, starting over when the stream ends. All blocks have the same
number of words, so how many slots a source draws decides how much of it the mix takes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statefold.llm.common import WORD, buckets_for, own_text, running_total, stored, word_count

#: Slots in the schedule at most; with more words, each slot takes more.
MOST_SLOTS = 5_000_000
GOLDEN = 0.6180339887498949
#: The unit interval is cut into this many cells, so that points find their source by an equi-join.
CELLS = 1024
SEED = 7


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """Per source its size, weight and target words; the weights repeat over the sources in order.

    The targets share ``share`` times all words by weight. No target exceeds ``most`` times its
    source; what a full source leaves goes to the others by weight. With the sources sorted by how
    much weight fills them, the level at which the rest stay below their limits follows from
    running sums. There is one row per source here, never per document.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    number = F.row_number().over(by_name) - 1
    table = F.array(*[F.lit(float(w)) for w in weights])
    ranked = per_source.withColumn("source_no", number).withColumn(
        "weight", F.element_at(table, (F.col("source_no") % len(weights) + 1).cast("int"))
    )
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    levels = (
        ranked.withColumn("limit", F.col("source_size") * float(most))
        .withColumn("rest", F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
        .withColumn("level", F.col("rest") / F.col("open"))
        .withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
    )
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    target = F.when(F.col("full"), F.col("limit")).otherwise(level * F.col("weight"))
    return levels.withColumn("target", target).select("source_no", "source", "source_size", "weight", "target")


def slot_schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """The mix as slots: slot, source_no and rank (the source's how-manieth slot it is, from 0).

    A source too small to be drawn gets one slot at the end.
    """
    spark = sources.sparkSession
    total = sources.agg(F.sum("target")).first()[0] or 0.0
    slots = int(-(-total // block_words))
    upto = Window.orderBy("source_no")
    stretches = (
        sources.where("target > 0")
        .withColumn("high", F.sum("target").over(upto) / F.lit(max(total, 1.0)))
        .withColumn("low", F.coalesce(F.lag("high").over(upto), F.lit(0.0)))
    )
    first, last = F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1))
    cells = stretches.select("source_no", "low", "high", F.explode(F.sequence(F.least(first, last), last)).alias("cell"))
    points = spark.range(slots).select(F.col("id").alias("slot"), F.pmod((F.col("id") + 1) * GOLDEN, F.lit(1.0)).alias("point"))
    drawn = (
        points.withColumn("cell", F.floor(F.col("point") * CELLS))
        .join(cells, "cell").where("point >= low AND point < high")
        .select("slot", "source_no", F.lit(1).cast("bigint").alias("_one"))
    )
    ranked = running_total(drawn, "source_no", F.floor(F.col("slot") / 4096), ["slot"], "_one", "rank").drop("_one")
    missed = sources.where("target > 0").join(drawn.select("source_no").distinct(), "source_no", "left_anti")
    return ranked.unionByName(missed.select((F.lit(slots) + F.col("source_no")).alias("slot"), "source_no", F.lit(0).cast("bigint").alias("rank")))


def lot(key: str, seed: int = SEED) -> Column:
    """The number by which a source's documents are shuffled."""
    return F.xxhash64(F.col(key), F.lit(seed))


def block_size(sources: DataFrame, most_words: int) -> int:
    """Words a slot takes: a small part of the smallest target, so that a slot more or less hardly matters
    to any source, but never so few that there are more than ``MOST_SLOTS`` slots."""
    least, total = sources.where("target > 0").agg(F.min("target"), F.sum("target")).first()
    return max(1, min(most_words, int((least or 0) // 256)), -int(-(total or 0) // MOST_SLOTS))


def mix_sources(
    docs: DataFrame, folder: str, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most: int = 2, block_words: int = 8192, seed: int = SEED
) -> DataFrame:
    """The mix, piece by piece: which words of which document each slot takes.

    Returns row_no, doc_id, size, source, source_size, target, slot, words and starts (1 where the piece
    holds the document's first word). What the mix leaves out has no slot and 0 words. Missing
    texts have size 0; documents without a source form a source of their own, last in order.
    Repeated rows are documents of their own. The same input gives the same mix.
    """
    sizes = stored(
        docs.select(F.monotonically_increasing_id().alias("row_no"), "doc_id", "source", word_count().alias("size")), folder, "sizes"
    )
    sources = stored(source_targets(sizes, weights, share, most), folder, "sources")
    block = block_size(sources, block_words)
    schedule = stored(slot_schedule(sources, block), folder, "schedule")
    slots = schedule.groupBy("source_no").agg(F.count("*").alias("slots"))
    # A source's slots decide what the mix takes of it, up to the limit of each document.
    goal = F.least(F.coalesce("slots", F.lit(0)) * block, F.col("source_size") * most).cast("bigint")
    cut = sources.join(slots, "source_no", "left").withColumns({"goal": goal, "block": F.lit(block).cast("bigint")})
    cut = stored(cut, folder, "blocks")

    placed = sizes.withColumnRenamed("source", "_source").join(cut, F.col("_source").eqNullSafe(F.col("source"))).drop("_source")
    # The order within a source is that of the hashes; a bucket is a range of them.
    share_of_all = (F.col("lot") / float(1 << 64) + 0.5) * buckets_for(sizes)
    streamed = running_total(
        placed.withColumn("lot", lot("doc_id", seed)), "source_no", F.floor(share_of_all), ["lot", "doc_id", "size", "row_no"], "size", "start"
    )
    # Each pass over the stream puts the document at another place of the endless repetition.
    again = F.sequence(F.lit(0), F.greatest(F.lit(0), F.least(F.lit(most - 1), F.floor((F.col("goal") - F.col("start") - 1) / F.greatest("source_size", F.lit(1))).cast("int"))))
    passes = streamed.withColumn("_pass", F.explode(again)).withColumn("_from", F.col("_pass") * F.col("source_size") + F.col("start"))
    first = F.floor(F.col("_from") / F.col("block"))
    last = F.floor((F.col("_from") + F.greatest(F.col("size"), F.lit(1)) - 1) / F.col("block"))
    pieces = passes.withColumn("rank", F.explode(F.sequence(first, last)))
    end = F.least(F.col("_from") + F.col("size"), (F.col("rank") + 1) * F.col("block"), F.col("goal"))
    words = F.greatest(end - F.greatest(F.col("_from"), F.col("rank") * F.col("block")), F.lit(0))
    taken = F.when(F.col("slot").isNull(), 0).otherwise(words).cast("bigint")
    return pieces.join(schedule, ["source_no", "rank"], "left").select(
        "row_no", "doc_id", "size", "source", "source_size", "target", "slot", taken.alias("words"),
        ((taken > 0) & (F.col("rank") == first)).cast("int").alias("starts"),
    )


def words_taken(mix: DataFrame) -> DataFrame:
    """Per document its size, its source's size and target, the words the mix takes, how many times the
    document starts in it and the first slot that takes of it."""
    return (
        mix.groupBy("row_no", "doc_id", "size", "source_size", "target")
        .agg(F.sum("words").alias("taken"), F.sum("starts").alias("copies"), F.min(F.when(F.col("words") > 0, F.col("slot"))).alias("first_slot"))
        .select("doc_id", "size", "source_size", "target", "taken", "copies", "first_slot")
    )


def repeat_documents(docs: DataFrame, mix: DataFrame, folder: str, key: str = "doc_id", seed: int = SEED) -> DataFrame:
    """The documents as often as they start in the mix, with their own columns.

    A source is taken in the order of its documents' lots, over and over, so those up to some lot start
    once more than those after it. One row per source says which lot and how often; the texts
    themselves are not shuffled. Documents without words are in no mix. ``key`` names the id that the
    mix was made with.
    """
    starts = mix.where("size > 0").groupBy("row_no", "doc_id", "source").agg(F.sum("starts").alias("copies"))
    last = F.max(F.struct("copies", lot("doc_id", seed).alias("lot"), F.col("doc_id").alias("id"))).alias("last")
    cuts = stored(starts.groupBy(F.col("source").alias("of_source")).agg(last), folder, "cuts")
    # The documents' own columns stay in a struct, so that they may have any names.
    packed = docs.where(F.regexp(own_text(), F.lit(WORD))).select(F.struct("*").alias("doc"), F.col(key).alias("id"), "source")
    early = F.struct(lot("id", seed), F.col("id")) <= F.struct("last.lot", "last.id")
    copies = F.col("last.copies") - F.when(early, 0).otherwise(1)
    placed = packed.join(cuts, F.col("source").eqNullSafe(F.col("of_source"))).withColumn("copies", copies).where("copies > 0")
    return placed.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
