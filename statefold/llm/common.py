"""Helpers the text operators share: word counts, written intermediate tables, running totals."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statefold.plans.workspace import shared_root

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def own_text(column: str = "text") -> Column:
    """The text, with a missing one taken as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def word_count(column: str = "text") -> Column:
    return F.regexp_count(own_text(column), F.lit(WORD)).cast("bigint")


def new_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run, in the folder that all executors share."""
    return f"{shared_root(spark)}/statefold/{job}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as a table and read it back, so later steps neither repeat its work nor need
    the executors that did it. Its size is then known, which lets Spark choose each join."""
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def buckets_for(rows: DataFrame, per_bucket: int = 1024) -> int:
    """Into how many buckets of about ``per_bucket`` rows a written table falls."""
    return max(1, -(-rows.count() // per_bucket))


def running_total(rows: DataFrame, group: str, bucket: Column, order: list[str], value: str, into: str) -> DataFrame:
    """Add ``into``: the sum of ``value`` over the rows of the same group that come earlier.

    Rows are ordered by bucket, then by ``order``. A group may hold any share of all rows: only
    one bucket of it is sorted in a task, and the buckets' own totals are added up beside it.
    """
    parts = rows.withColumn("_bucket", bucket)
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        parts.groupBy(group, "_bucket").agg(F.sum(value).alias("_total"))
        .select(group, "_bucket", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    )
    within = Window.partitionBy(group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        parts.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
        .join(totals, [group, "_bucket"])
        .withColumn(into, F.col("_before") + F.col("_within"))
        .drop("_bucket", "_within", "_before")
    )
