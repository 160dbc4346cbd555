"""Streams that derive something from order events: the changes they make to the orders table, and hourly sales.

Both keep what they know in tables with one partition per batch. A batch that is replayed after a
crash writes its partition again, and reads only those of earlier batches.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statefold.functions.codec import decode_orders
from statefold.functions.schema import KEPT_FIELDS, ORDER_FIELDS, ORDER_KEY, ORDER_TOPIC, column_ddl
from statefold.plans.jobs import load, once_per_position, stored_orders, table_path
from statefold.plans.tables import normalized_category, overwrite_partitions
from statefold.plans.workspace import Workspace, new_workspace
from statefold.sources.log import REPLAY_BATCH, on_topic, read_log, read_log_stream, replay, write_replay_segments
from statefold.sources.sinks import hash_partition, publish
from statefold.streaming.ingest import run_to_end

STORE_TOPIC = "shop.store-orders"
CHANGES_TOPIC = "shop.order-changes"
MESSAGES_PER_BATCH = 100_000
# Every part of a replayed log reads the log and all earlier changes, so their number must not grow with it.
MOST_PARTS = 6
PAIR = ["order_status", "delivery_date"]
CHANGES_DDL = f"partition INT, offset BIGINT, change STRING, {column_ddl(False)}, batch_id BIGINT"
FIRSTS_DDL = (
    "topic STRING, order_id STRING, first STRUCT<timestamp: TIMESTAMP, partition: INT, offset: BIGINT, quantity: INT, price: DOUBLE>, "
    "batch_id BIGINT"
)
SALES_DDL = "topic STRING, hour TIMESTAMP, orders BIGINT, quantity BIGINT, amount DOUBLE"


def known_values(stored: DataFrame) -> DataFrame:
    """Per stored order the lowest and highest (status, delivery date) of its rows, which differ if the rows do."""
    pair = F.struct(*PAIR)
    return stored.where(F.col(ORDER_KEY).isNotNull()).groupBy(ORDER_KEY).agg(F.min(pair).alias("lowest"), F.max(pair).alias("highest"))


def changes_of(events: DataFrame, known: DataFrame, earlier: DataFrame) -> DataFrame:
    """The events that change the orders table, applied one at a time in log order.

    ``known`` is from :func:`known_values`; ``earlier`` holds the changes of earlier batches, which say what
    an order's rows hold by now. An order's events of one batch are sorted in one task, so batches bound it.
    """
    pair = F.struct(*PAIR)
    ordered = Window.partitionBy(ORDER_KEY).orderBy("partition", "offset")
    events = once_per_position(events.where(F.col(ORDER_KEY).isNotNull())).withColumn("_before", F.lag(pair).over(ordered))
    at = F.struct("partition", "offset")
    nowhere = F.lit(None).cast("struct<partition: int, offset: bigint>")
    held = known.select(ORDER_KEY, nowhere.alias("at"), "lowest", "highest").unionByName(
        earlier.select(ORDER_KEY, at.alias("at"), pair.alias("lowest"), pair.alias("highest"))
    )
    held = held.join(events.select(ORDER_KEY).distinct(), ORDER_KEY, "left_semi")
    # Any change comes after the stored row, whose position is NULL and thus the smallest.
    held = held.groupBy(ORDER_KEY).agg(F.max(F.struct("at", "lowest", "highest")).alias("_held"))
    same = [F.coalesce("_before", f"_held.{side}").eqNullSafe(pair) for side in ("lowest", "highest")]
    change = F.when(F.col("_before").isNull() & F.col("_held").isNull(), "insert").when(~(same[0] & same[1]), "update")
    changed = events.join(held, ORDER_KEY, "left").withColumn("change", change).where(F.col("change").isNotNull())
    only_inserted = {
        name: F.when(F.col("change") == "insert", normalized_category() if name == "category" else F.col(name)) for name in KEPT_FIELDS
    }
    return changed.withColumns(only_inserted).select("partition", "offset", "change", *ORDER_FIELDS)


def publish_batch(table: str, known: DataFrame, sink: dict, batch: DataFrame, batch_id: int) -> None:
    """Record a batch's changes and send them to their topic, keyed by order id."""
    spark = batch.sparkSession
    earlier = spark.table(table).where(F.col("batch_id") < batch_id)
    changes = changes_of(decode_orders(batch, keep=["partition", "offset"]), known, earlier)
    overwrite_partitions(table, changes.withColumn("batch_id", F.lit(batch_id)))
    spark.catalog.refreshTable(table)
    written = spark.table(table).where(F.col("batch_id") == batch_id)
    messages = written.select(
        F.col(ORDER_KEY).alias("key"), F.to_json(F.struct("change", *ORDER_FIELDS)).alias("value"),
        hash_partition(F.col(ORDER_KEY), 8).alias("to_partition"), F.struct("partition", "offset").alias("position"),
    )
    publish(messages, CHANGES_TOPIC, partition_col="to_partition", order_col="position", **sink)


def log_parts(messages: DataFrame, per_part: int) -> list[DataFrame]:
    """The messages in parts of about ``per_part``, or more in a long log, that follow one another in every log partition."""
    total = messages.count()
    parts = min(MOST_PARTS, max(1, -(-total // per_part)))
    spans = messages.groupBy("partition").agg(F.min("offset").alias("_first"), (F.max("offset") + 1).alias("_end"))
    # One row per log partition, of which a topic has few.
    placed = messages.join(F.broadcast(spans), "partition")
    part = F.floor((F.col("offset") - F.col("_first")) * parts / (F.col("_end") - F.col("_first")))
    return [placed.where(part == n).select(*messages.columns) for n in range(parts)]


def publish_order_changes(
    spark: SparkSession, sf_dir: str, kafka_servers: str | None = None, per_batch: int = MESSAGES_PER_BATCH
) -> DataFrame:
    """Stream the order log and publish every real change it makes to the stored orders; return the changes.

    A mirrored log is replayed part by part, each a batch of its own: files written side by side would
    otherwise be read in any order. Kafka keeps the order of a partition by itself.
    """
    ws = new_workspace(spark, "publish_order_changes")
    table = ws.table("order_changes")
    spark.sql(f"CREATE TABLE {table} ({CHANGES_DDL}) USING parquet PARTITIONED BY (batch_id)")
    known_values(stored_orders(spark, sf_dir)).write.saveAsTable(ws.table("known_values"))
    sink = {"kafka_servers": kafka_servers} if kafka_servers else {"path": ws.path("topic")}
    each_batch = partial(publish_batch, table, spark.table(ws.table("known_values")), sink)

    def run(stream: DataFrame) -> None:
        writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", ws.path("checkpoint"))
        run_to_end(writer.trigger(availableNow=True).start(), bounded=True)

    if kafka_servers:
        run(read_log_stream(spark, kafka_servers=kafka_servers, max_messages_per_batch=per_batch))
    else:
        for part in log_parts(on_topic(load(spark, sf_dir, "order_log")), per_batch):
            write_replay_segments(part, ws.path("log"), per_batch)
            run(read_log_stream(spark, ws.path("log"), files_per_batch=None))
    return spark.table(table).drop("batch_id")


def utc_hour(at: Column) -> Column:
    """The start of the UTC hour, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(at) / 3600) * 3600)


def first_events(events: DataFrame) -> DataFrame:
    """The earliest event of every order of a topic: by time, then log position."""
    first = F.struct("timestamp", "partition", "offset", "quantity", "price")
    return events.where(F.col(ORDER_KEY).isNotNull()).groupBy("topic", ORDER_KEY).agg(F.min(first).alias("first"))


def sales_by_hour(firsts: DataFrame) -> DataFrame:
    """Orders, units and revenue per topic and hour; each order counts once, by its earliest first event."""
    orders = firsts.groupBy("topic", ORDER_KEY).agg(F.min("first").alias("first"))
    none = F.lit(0)
    return orders.groupBy("topic", utc_hour(F.col("first.timestamp")).alias("hour")).agg(
        F.count("*").alias("orders"),
        F.coalesce(F.sum("first.quantity"), none).cast("bigint").alias("quantity"),
        F.coalesce(F.sum(F.col("first.price") * F.col("first.quantity")), none).cast("double").alias("amount"),
    )


def hourly_sales(spark: SparkSession, sf_dir: str, per_batch: int = REPLAY_BATCH, refresh_every: int = 20) -> DataFrame:
    """Stream the online and the shop topic together into a table of hourly sales; return the table.

    A batch only records the first events that it holds. Every ``refresh_every`` batches, and at the end,
    the figures are worked out anew from those records, so a late message moves its order to the right hour.
    """
    ws = new_workspace(spark, "hourly_sales")
    firsts, sales = ws.table("first_events"), ws.table("hourly_sales")
    spark.sql(f"CREATE TABLE {firsts} ({FIRSTS_DDL}) USING parquet PARTITIONED BY (batch_id)")
    spark.sql(f"CREATE TABLE {sales} ({SALES_DDL}) USING parquet")

    def refresh() -> None:
        spark.catalog.refreshTable(firsts)
        sales_by_hour(spark.table(firsts)).write.mode("overwrite").insertInto(sales)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        events = decode_orders(batch, keep=["topic", "partition", "offset", "timestamp"])
        overwrite_partitions(firsts, first_events(events).withColumn("batch_id", F.lit(batch_id)))
        if (batch_id + 1) % refresh_every == 0:
            refresh()

    streams = [replayed(spark, ws, sf_dir, *log, per_batch) for log in (("order_log", ORDER_TOPIC), ("store_order_log", STORE_TOPIC))]
    writer = streams[0].unionByName(streams[1]).writeStream.foreachBatch(each_batch)
    run_to_end(writer.option("checkpointLocation", ws.path("checkpoint")).trigger(availableNow=True).start(), bounded=True)
    refresh()
    return spark.table(sales)


def replayed(spark: SparkSession, ws: Workspace, sf_dir: str, log: str, topic: str, per_batch: int) -> DataFrame:
    """One topic of a mirrored log as a stream."""
    return replay(spark, read_log(spark, table_path(sf_dir, log)), ws.path(log), topic, per_batch)
