"""Stream progress and log offsets: resume points, lag, gaps and keyed sequencing.

A progress log has one row per (batch, topic, partition) with the offset range the batch read
(``start_offset <= offset < end_offset``) and whether the batch was committed. One topic
partition may hold most of the log, so nothing here sorts a whole partition in one task:
per-partition results come from aggregations with a map-side partial step, and ordered work
(gaps, sequence numbers) runs over fixed offset ranges or range-partitioned sorts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTITION_ID = ["topic", "partition"]

# Offsets per range when finding gaps; one range is one window task at most.
GAP_RANGE = 1 << 20


def checkpoint_positions(progress: DataFrame) -> DataFrame:
    """Per (topic, partition): last committed batch, the offset a restart resumes at, the
    batch still to be replayed and the number of batches recorded."""
    committed = F.max(F.when(F.col("committed"), F.struct("batch_id", "end_offset")))
    pending = F.max(F.when(~F.col("committed"), F.struct("batch_id", "end_offset")))
    agg = progress.groupBy(*PARTITION_ID).agg(
        committed.alias("_c"),
        pending.alias("_p"),
        F.min_by("start_offset", "batch_id").alias("_first_start"),
        F.count(F.lit(1)).alias("batches"),
    )
    committed_batch = F.col("_c.batch_id")
    pending_ok = F.col("_p").isNotNull() & (committed_batch.isNull() | (F.col("_p.batch_id") > committed_batch))
    return agg.select(
        "topic",
        "partition",
        committed_batch.cast("bigint").alias("committed_batch"),
        F.coalesce(F.col("_c.end_offset"), F.col("_first_start")).cast("bigint").alias("resume_offset"),
        F.when(pending_ok, F.col("_p.batch_id")).cast("bigint").alias("pending_batch"),
        F.when(pending_ok, F.col("_p.end_offset")).cast("bigint").alias("pending_end_offset"),
        F.col("batches").cast("bigint"),
    )


def resume_offsets(progress: DataFrame) -> DataFrame:
    """(topic, partition, start_offset): where a restarted consumer continues."""
    return checkpoint_positions(progress).select("topic", "partition", F.col("resume_offset").alias("start_offset"))


def from_offsets(log: DataFrame, starts: DataFrame) -> DataFrame:
    """Messages at or after their partition's start offset; partitions without a start are
    not read. ``starts`` holds one row per partition, so Spark broadcasts it."""
    s = starts.select(F.col("topic").alias("_t"), F.col("partition").alias("_p"), F.col("start_offset").alias("_s"))
    cond = (log["topic"] == s["_t"]) & (log["partition"] == s["_p"]) & (log["offset"] >= s["_s"])
    return log.join(s, cond, "left_semi")


def consumer_lag(log: DataFrame, progress: DataFrame) -> DataFrame:
    """Per (topic, partition) of the progress log: resume offset, log end offset, offsets and
    distinct messages past the resume point."""
    pos = resume_offsets(progress)
    ids = log.select(*PARTITION_ID, "offset")
    joined = ids.join(pos, PARTITION_ID, "inner")
    past = F.when(F.col("offset") >= F.col("start_offset"), F.col("offset"))
    stats = joined.groupBy(*PARTITION_ID).agg(
        F.max("offset").alias("_max"), F.count_distinct(past).alias("lag_messages")
    )
    out = pos.join(stats, PARTITION_ID, "left")
    end = F.coalesce(F.col("_max") + 1, F.col("start_offset"))
    return out.select(
        "topic",
        "partition",
        F.col("start_offset").cast("bigint").alias("resume_offset"),
        end.cast("bigint").alias("log_end_offset"),
        F.greatest(end - F.col("start_offset"), F.lit(0)).cast("bigint").alias("lag_offsets"),
        F.coalesce(F.col("lag_messages"), F.lit(0)).cast("bigint").alias("lag_messages"),
    )


def offset_gaps(log: DataFrame, range_size: int = GAP_RANGE) -> DataFrame:
    """Maximal runs of missing offsets between each partition's smallest and largest offset.

    Offsets are cut into fixed ranges of ``range_size``: gaps inside a range come from a
    window over that range only, gaps between ranges from the ranges' min and max, so no
    task ever holds more than one range of one partition.
    """
    ids = log.select(*PARTITION_ID, "offset").distinct().withColumn("_r", F.floor(F.col("offset") / range_size))
    w = Window.partitionBy(*PARTITION_ID, "_r").orderBy("offset")
    inner = (
        ids.withColumn("_prev", F.lag("offset").over(w))
        .where(F.col("offset") - F.col("_prev") > 1)
        .select(*PARTITION_ID, (F.col("_prev") + 1).alias("first_missing"), (F.col("offset") - 1).alias("last_missing"))
    )
    ranges = ids.groupBy(*PARTITION_ID, "_r").agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    wr = Window.partitionBy(*PARTITION_ID).orderBy("_r")
    between = (
        ranges.withColumn("_prev_hi", F.lag("_hi").over(wr))
        .where(F.col("_lo") - F.col("_prev_hi") > 1)
        .select(*PARTITION_ID, (F.col("_prev_hi") + 1).alias("first_missing"), (F.col("_lo") - 1).alias("last_missing"))
    )
    gaps = inner.unionByName(between)
    return gaps.select(
        "topic",
        "partition",
        F.col("first_missing").cast("bigint"),
        F.col("last_missing").cast("bigint"),
        (F.col("last_missing") - F.col("first_missing") + 1).cast("bigint").alias("missing"),
    )


def dense_sequence(df: DataFrame, group_col: str, order_cols: list[str], out_col: str = "seq") -> DataFrame:
    """Number rows 0, 1, 2, ... within each ``group_col`` value in ``order_cols`` order.

    ``order_cols`` must be unique within a group. A range-partitioned sort spreads even a hot
    group over many tasks and keeps each task's rows in order; the row's index within its task
    comes from ``monotonically_increasing_id``. A table of per-task counts (at most tasks x
    groups rows, broadcast by Spark when small) then turns task-local numbers into gap-free
    global ones. The sorted frame is checkpointed so both uses see the same task assignment.
    """
    sorted_df = (
        df.repartitionByRange(group_col, *order_cols)
        .sortWithinPartitions(group_col, *order_cols)
        .withColumn("_task", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = sorted_df.groupBy("_task", group_col).agg(F.min("_idx").alias("_lo"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group_col).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.withColumn("_base", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    numbered = sorted_df.join(bases, ["_task", group_col], "inner")
    seq = F.col("_base") + F.col("_idx") - F.col("_lo")
    return numbered.withColumn(out_col, seq.cast("bigint")).drop("_task", "_idx", "_lo", "_base")


def late_arrivals(log: DataFrame, range_size: int = GAP_RANGE) -> DataFrame:
    """Messages whose producer timestamp is older than that of a message with a smaller offset
    in the same topic and partition: they arrived late. ``newest_before`` is the latest
    timestamp seen before them in offset order, ``late_seconds`` how far they lag it.

    A running maximum over offset order is computed per fixed offset range, and each range
    starts from the maximum of all earlier ranges (a small table of one row per range), so a
    hot partition is never sorted in one task.
    """
    ids = log.select(*PARTITION_ID, "offset", "timestamp").dropDuplicates([*PARTITION_ID, "offset"])
    ids = ids.withColumn("_r", F.floor(F.col("offset") / range_size))
    inside = Window.partitionBy(*PARTITION_ID, "_r").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    within = ids.withColumn("_prev", F.max("timestamp").over(inside))
    per_range = ids.groupBy(*PARTITION_ID, "_r").agg(F.max("timestamp").alias("_hi"))
    earlier = Window.partitionBy(*PARTITION_ID).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_range.select(*PARTITION_ID, "_r", F.max("_hi").over(earlier).alias("_carry"))
    seen = within.join(carry, [*PARTITION_ID, "_r"], "left").withColumn(
        "newest_before", F.greatest("_prev", "_carry")
    )
    late = seen.where(F.col("timestamp") < F.col("newest_before"))
    return late.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "newest_before",
        (F.col("newest_before").cast("double") - F.col("timestamp").cast("double")).alias("late_seconds"),
    )
