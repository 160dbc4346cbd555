"""The message log: Spark's Kafka envelope read in batch, as a stream, or from offsets.

A mirrored log may hold copies of a message (replayed chunks); a copy has the same topic,
partition and offset as its original and is equal in every column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statefold.functions.schema import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA, ORDER_TOPIC

MESSAGE_ID = ["topic", "partition", "offset"]

# Source settings of the ingest service.
MAX_MESSAGES_PER_BATCH = 3000

# Jobs without a rate limit replay a log in batches of so many messages and files, so many tasks share a batch.
REPLAY_BATCH = 1_600_000
REPLAY_FILES = 16


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """A mirrored log stored as Parquet, with the envelope schema declared, not inferred."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path).select(*ENVELOPE_COLUMNS)


def on_topic(df: DataFrame, topic: str = ORDER_TOPIC) -> DataFrame:
    """Messages of one topic (the filter reaches the Parquet scan)."""
    return df.where(F.col("topic") == F.lit(topic))


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); copies of a message count once."""
    return df.dropDuplicates(MESSAGE_ID)


def position(partition: Column | str = "partition", offset: Column | str = "offset") -> Column:
    """Log position of a message as an orderable struct."""
    p = F.col(partition) if isinstance(partition, str) else partition
    o = F.col(offset) if isinstance(offset, str) else offset
    return F.struct(p.alias("partition"), o.alias("offset"))


def kafka_stream_options(
    bootstrap_servers: str,
    topic: str = ORDER_TOPIC,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int = MAX_MESSAGES_PER_BATCH,
    fail_on_data_loss: bool = True,
    group_id: str | None = None,
) -> dict[str, str]:
    """Options for ``readStream.format("kafka")``, subscribed to one topic."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
        "maxOffsetsPerTrigger": str(max_offsets_per_trigger),
        "kafka.max.poll.records": str(max_offsets_per_trigger),
        "kafka.session.timeout.ms": "30000",
        "kafka.request.timeout.ms": "40000",
    }
    if group_id:
        opts["kafka.group.id"] = group_id
    return opts


def starting_offsets_json(starts: list[tuple[str, int, int]]) -> str:
    """Kafka ``startingOffsets`` JSON from (topic, partition, offset) triples."""
    by_topic: dict[str, dict[str, int]] = {}
    for topic, partition, offset in starts:
        by_topic.setdefault(topic, {})[str(partition)] = int(offset)
    import json

    return json.dumps(by_topic, sort_keys=True)


def kafka_batch_options(bootstrap_servers: str, starts: list[tuple[str, int, int]]) -> dict[str, str]:
    """Options for ``read.format("kafka")``: every (topic, partition, offset) of ``starts`` up to the topic's end."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(sorted({topic for topic, _, _ in starts})),
        "startingOffsets": starting_offsets_json(starts),
        "endingOffsets": "latest",
        "failOnDataLoss": "true",
    }


def read_kafka_from(spark: SparkSession, kafka_servers: str, starts: list[tuple[str, int, int]]) -> DataFrame:
    """The messages from the given offsets on, as a batch. Kafka wants an offset for every partition of the
    topic; -2 stands for its earliest message."""
    return spark.read.format("kafka").options(**kafka_batch_options(kafka_servers, starts)).load().select(*ENVELOPE_COLUMNS)


def write_replay_segments(
    df: DataFrame, path: str, max_messages_per_file: int = MAX_MESSAGES_PER_BATCH, topic: str = ORDER_TOPIC
) -> None:
    """Lay one topic of a mirrored log out as a replayable file stream: each message once, in files
    of at most ``max_messages_per_file`` messages in offset order.

    A file stream source read with ``maxFilesPerTrigger=1`` then admits at most that many
    messages per micro-batch, as ``maxOffsetsPerTrigger`` does on Kafka. The range
    partitioning splits a hot topic partition over many tasks, and as it also brings copies
    together, dropping them needs no second shuffle.
    """
    (
        on_topic(df, topic)
        .repartitionByRange(*MESSAGE_ID)
        .dropDuplicates(MESSAGE_ID)
        .sortWithinPartitions(*MESSAGE_ID)
        .write.mode("append")
        .option("maxRecordsPerFile", max_messages_per_file)
        .parquet(path)
    )


def replay(spark: SparkSession, messages: DataFrame, path: str, topic: str = ORDER_TOPIC, per_batch: int = REPLAY_BATCH) -> DataFrame:
    """A mirrored log as a stream without a rate limit: batches of up to ``per_batch`` messages in several files.

    The files of a log are read in any order, so use it where a key's events may come in any order.
    """
    write_replay_segments(messages, path, max(1, per_batch // REPLAY_FILES), topic)
    return read_log_stream(spark, path, topic, files_per_batch=REPLAY_FILES)


def read_log_stream(
    spark: SparkSession,
    path: str | None = None,
    topic: str = ORDER_TOPIC,
    kafka_servers: str | None = None,
    max_messages_per_batch: int = MAX_MESSAGES_PER_BATCH,
    starting_offsets: str = "earliest",
    files_per_batch: int | None = 1,
) -> DataFrame:
    """The order topic as a streaming DataFrame with the envelope columns.

    With ``kafka_servers`` it subscribes to the topic from the earliest offset, fails on data
    loss and caps each batch at ``max_messages_per_batch`` offsets. Otherwise it reads a folder
    written by :func:`write_replay_segments`, one file (at most that many messages) per batch; without
    ``files_per_batch``, all new files are one batch.
    """
    if kafka_servers:
        opts = kafka_stream_options(kafka_servers, topic, starting_offsets, max_messages_per_batch)
        stream = spark.readStream.format("kafka").options(**opts).load()
    else:
        cap = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        stream = spark.readStream.schema(ENVELOPE_SCHEMA).options(**cap).parquet(path)
    return on_topic(stream.select(*ENVELOPE_COLUMNS), topic)
