"""Topic sinks: publish messages to Kafka, or append them to a folder standing in for a topic.

Unkeyed messages go wherever the producer puts them. Keyed messages are hash-partitioned by
key, so all events of one key share a partition and keep their order within it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statefold.functions.schema import ORDER_TOPIC

# Producer settings of the publishing service: acknowledgement from all replicas, idempotent sends.
PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.enable.idempotence": "true"}


def kafka_sink_options(bootstrap_servers: str, topic: str = ORDER_TOPIC) -> dict[str, str]:
    """Options for ``write.format("kafka")`` to one topic."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic, **PRODUCER_OPTIONS}


def publish(messages: DataFrame, topic: str = ORDER_TOPIC, path: str | None = None, kafka_servers: str | None = None,
            partition_col: str | None = None, order_col: str | None = None) -> None:
    """Append messages (``value``, optional ``key`` and output partition) to a topic.

    With ``kafka_servers`` the messages go to Kafka with the producer settings above. Otherwise
    every column is appended as Parquet under ``path`` with a ``topic`` column, one folder per
    output partition when ``partition_col`` is given. With ``order_col`` each output partition of
    a Kafka topic is sent by one task in that order, so a key's messages arrive in order.
    """
    if kafka_servers:
        if partition_col and order_col:
            messages = in_send_order(messages, partition_col, order_col)
        kafka_cols = [F.col("value").cast("binary").alias("value")]
        if "key" in messages.columns:
            kafka_cols.append(F.col("key").cast("binary").alias("key"))
        if partition_col:
            kafka_cols.append(F.col(partition_col).cast("int").alias("partition"))
        messages.select(*kafka_cols).write.format("kafka").options(**kafka_sink_options(kafka_servers, topic)).save()
        return
    writer = messages.withColumn("topic", F.lit(topic)).write.mode("append")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)


def in_send_order(messages: DataFrame, partition_col: str, order_col: str) -> DataFrame:
    """Messages with every output partition in one task, sorted by ``order_col``."""
    return messages.repartition(partition_col).sortWithinPartitions(partition_col, order_col)


def hash_partition(key, partitions: int):
    """Output partition of a key: a non-negative hash of its bytes modulo ``partitions``."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")
