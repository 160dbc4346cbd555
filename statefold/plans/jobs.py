"""Batch jobs over the order tables. Each job takes a session and the folder holding the input
tables (``<folder>/<table>.parquet``) and returns a DataFrame.

Jobs that change a table work on their own copy: they create a fresh catalog table under the
session's shared folder, seed it with the stored rows, apply the change with the partition
rewrite rules and return the table read back. Read-only jobs read the stored tables directly.

Input tables:

- ``orders_current``  the stored current-state table (ten order columns and ``updated_time``)
- ``order_staging``   one staged micro-batch, with the log position of every row
- ``order_log``       the mirrored message log (Kafka envelope columns)
- ``order_deletes``   delete requests with lists of order ids
- ``order_checks``    spot checks of stored (order id, product name) pairs
- ``order_dumps``     uploaded JSON-array files of orders
- ``checkpoint_log``  per-batch, per-partition progress of an earlier ingest run
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statefold.functions.codec import (
    corrupt_flag,
    date_texts,
    decode_orders,
    encode_order_json,
    iso_date,
    is_strict_object,
    json_string_or_null,
    parse_raw,
    payload_text,
)
from statefold.functions.schema import KEY_BUCKET, ORDER_FIELDS, ORDER_TOPIC, TABLE_COLUMNS
from statefold.operators import lookups
from statefold.operators.collapse import collapse_per_key
from statefold.operators.delete import delete_keys
from statefold.operators.merge import classify_keys, inserted_rows, updated_rows, upsert
from statefold.operators.summary import create_summary_table, refresh_summary
from statefold.operators.offsets import (
    checkpoint_positions,
    consumer_lag as lag_per_partition,
    dense_sequence,
    from_offsets,
    late_arrivals,
    offset_gaps,
    resume_offsets,
)
from statefold.plans.tables import (
    OrdersTable,
    compact_table,
    create_orders_table,
    create_staging_table,
    normalized_category,
    overwrite_table,
    seed_orders,
)
from statefold.plans.workspace import Workspace, new_workspace
from statefold.sources.dumps import parse_uploads, rejected_uploads
from statefold.sources.log import distinct_messages, on_topic, read_kafka_from, read_log
from statefold.sources.sinks import hash_partition, publish

log = logging.getLogger(__name__)

# Processing time used when a job is not given one: the end of the log's span.
DEFAULT_AT = datetime(2026, 6, 1, 0, 0, 0, tzinfo=timezone.utc)
STAGING_COLUMNS = ORDER_FIELDS + ["log_partition", "log_offset"]


def table_path(sf_dir: str, name: str) -> str:
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    if name == "order_log":
        return read_log(spark, table_path(sf_dir, name))
    return spark.read.parquet(table_path(sf_dir, name))


def at_literal(at: datetime | None) -> Column:
    return F.lit(at or DEFAULT_AT)


def stored_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored orders table as it reads back from its category partitions ('' is NULL)."""
    df = load(spark, sf_dir, "orders_current").select(*TABLE_COLUMNS)
    return df.withColumn("category", normalized_category()).select(*TABLE_COLUMNS)


def order_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct messages of the order topic."""
    return distinct_messages(on_topic(load(spark, sf_dir, "order_log")))


def topic_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Messages of the order topic, copies included. Copies are equal in every column, so jobs
    filter and project first and drop copies last, when only their own rows and columns are
    left to shuffle."""
    return on_topic(load(spark, sf_dir, "order_log"))


def once_per_position(df: DataFrame) -> DataFrame:
    """One row per (partition, offset) of the order topic."""
    return df.dropDuplicates(["partition", "offset"])


def decoded_messages(messages: DataFrame) -> DataFrame:
    """Envelope position and timestamp with the ten decoded order fields."""
    return decode_orders(messages, keep=["partition", "offset", "timestamp"])


def seeded_orders(
    spark: SparkSession,
    sf_dir: str,
    ws: Workspace,
    partition_by: tuple[str, ...] = ("category", KEY_BUCKET),
    tracked: bool = False,
) -> OrdersTable:
    """A fresh orders table in the workspace holding the stored rows."""
    table = create_orders_table(spark, ws.table("orders"), partition_by, tracked)
    seed_orders(table, stored_orders(spark, sf_dir))
    return table


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Append rejected events (payload and position) to their own folder."""
    rejects.write.mode("append").parquet(path)


# ---------------------------------------------------------------- reads of the stored table


def scan_orders_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stored row as it is, for inspection."""
    return stored_orders(spark, sf_dir)


def count_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of stored rows, repeated and NULL-key rows included."""
    return lookups.count_rows(stored_orders(spark, sf_dir))


def recent_top_k(spark: SparkSession, sf_dir: str, k: int = 20) -> DataFrame:
    """The k most recently updated stored rows, ties broken by order id."""
    return lookups.most_recent(stored_orders(spark, sf_dir), k)


def lookup_orders_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each spot check, the stored rows with its order id."""
    return lookups.lookup_by_key(load(spark, sf_dir, "order_checks"), stored_orders(spark, sf_dir), "check_id")


def lookup_order_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each spot check, the stored status of its order id."""
    rows = lookup_orders_by_key(spark, sf_dir)
    return rows.select("check_id", "order_id", "order_status")


def match_order_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored rows equal to a spot check on both order id and product name."""
    checks = load(spark, sf_dir, "order_checks")
    return lookups.lookup_on(checks, stored_orders(spark, sf_dir), "check_id", ["order_id", "product_name"])


def integrity_check_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each spot check, how many stored rows match its order id and product name."""
    checks = load(spark, sf_dir, "order_checks")
    return lookups.count_matches(checks, stored_orders(spark, sf_dir), "check_id", ["order_id", "product_name"])


def filter_orders_in_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each delete request, the stored rows whose key is in its list."""
    requests = load(spark, sf_dir, "order_deletes")
    return lookups.rows_in_lists(requests, stored_orders(spark, sf_dir), "order_ids", "request_id")


def duplicate_order_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order ids stored more than once."""
    return lookups.duplicate_keys(stored_orders(spark, sf_dir))


def encode_orders_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each stored row as one JSON object of its non-NULL order fields."""
    return stored_orders(spark, sf_dir).select("order_id", encode_order_json().alias("value"))


def category_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the per-category summary table next to the orders table: rows, distinct
    orders, units, revenue, rows per status and the latest update per category (NULL for
    none). Built here for every category; the ingest stream refreshes only touched ones."""
    ws = new_workspace(spark, "category_summary")
    table = seeded_orders(spark, sf_dir, ws)
    name = ws.table("category_summary")
    create_summary_table(spark, name)
    refresh_summary(table, name)
    return spark.table(name).select("category", *[c for c in spark.table(name).columns if c != "category"])


# ---------------------------------------------------------------- staged batch and the merge


def collapse_batch_per_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The staged batch as one change per order id."""
    c = collapse_per_key(load(spark, sf_dir, "order_staging"), ["log_partition", "log_offset"])
    return c.select(
        *ORDER_FIELDS,
        F.col("first_position.log_partition").alias("log_partition"),
        F.col("first_position.log_offset").alias("first_offset"),
        F.col("last_position.log_offset").alias("last_offset"),
        F.col("events").cast("bigint"),
    )


def staged_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return collapse_per_key(load(spark, sf_dir, "order_staging"), ["log_partition", "log_offset"])


def classify_batch_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each key of the staged batch and the stored table as matched, batch-only or table-only."""
    return classify_keys(load(spark, sf_dir, "order_staging"), stored_orders(spark, sf_dir))


def insert_new_orders(spark: SparkSession, sf_dir: str, at: datetime | None = None) -> DataFrame:
    """The rows the staged batch inserts, one per key absent from the stored table."""
    return inserted_rows(stored_orders(spark, sf_dir), staged_changes(spark, sf_dir), at_literal(at))


def update_matched_orders(spark: SparkSession, sf_dir: str, at: datetime | None = None) -> DataFrame:
    """The stored rows the staged batch updates, as they are after the merge."""
    return updated_rows(stored_orders(spark, sf_dir), staged_changes(spark, sf_dir), at_literal(at)).select(
        *TABLE_COLUMNS
    )


def merge_staged_batch(spark: SparkSession, sf_dir: str, at: datetime | None = None) -> DataFrame:
    """Merge the staged batch into the orders table at time ``at`` and return the table.

    NULL-key batch rows are rejected to their own folder; the rest are collapsed per key and
    upserted, rewriting only the partitions that hold changed or new rows.
    """
    ws = new_workspace(spark, "merge_staged_batch")
    table = seeded_orders(spark, sf_dir, ws)
    staging = load(spark, sf_dir, "order_staging")
    write_rejects(staging.where(F.col("order_id").isNull()), ws.path("rejects"))
    result = upsert(table, collapse_per_key(staging, ["log_partition", "log_offset"]), at_literal(at))
    log.info("merged staged batch: %d inserted, %d updated, %d partitions", result.inserted, result.updated,
             len(result.partitions))
    return table.read()


def recent_after_merge(spark: SparkSession, sf_dir: str, at: datetime | None = None, k: int = 20) -> DataFrame:
    """The k most recently updated orders after merging the staged batch."""
    return lookups.most_recent(merge_staged_batch(spark, sf_dir, at), k)


def delete_order_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every stored row whose key is in any delete request; return the rest."""
    ws = new_workspace(spark, "delete_order_keys")
    table = seeded_orders(spark, sf_dir, ws)
    keys = lookups.keys_of_lists(load(spark, sf_dir, "order_deletes"), "order_ids")
    delete_keys(table, keys)
    return table.read()


def create_order_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create the orders and staging tables when absent and return the orders table.

    The stored rows stand for an existing orders table: creating again leaves it untouched.
    """
    ws = new_workspace(spark, "create_order_tables")
    table = create_orders_table(spark, ws.table("orders"))
    seed_orders(table, stored_orders(spark, sf_dir))
    ensure_tables(spark, ws)
    return table.read()


def ensure_tables(spark: SparkSession, ws: Workspace, partition_by: tuple[str, ...] = ("category",)) -> OrdersTable:
    """Create the orders and staging tables of a workspace if they do not exist."""
    table = create_orders_table(spark, ws.table("orders"), partition_by)
    create_staging_table(spark, ws.table("orders_staging"))
    return table


def compact_orders_table(spark: SparkSession, sf_dir: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Rewrite the orders table into few large files per category, rows unchanged."""
    ws = new_workspace(spark, "compact_orders_table")
    table = seeded_orders(spark, sf_dir, ws)
    compact_table(spark, table, rows_per_file)
    return table.read()


# ---------------------------------------------------------------- the message log


def decode_order_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct order message decoded into ten typed columns, with its position.

    Decoding runs before copies are dropped, so the shuffle carries typed columns rather than
    the JSON payloads.
    """
    return once_per_position(decoded_messages(topic_messages(spark, sf_dir)))


def parse_order_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The two date fields of each message as JSON text and as parsed dates."""
    msgs = topic_messages(spark, sf_dir)
    text = payload_text(F.col("value"))
    parsed = msgs.select("partition", "offset", text.alias("_text"), date_texts(text).alias("_v"))
    objects = parsed.where(is_strict_object(F.col("_v"), F.col("_text")))
    out = objects.select(
        "partition",
        "offset",
        json_string_or_null(F.col("_v.order_date")).alias("order_date_text"),
        json_string_or_null(F.col("_v.delivery_date")).alias("delivery_date_text"),
    )
    return once_per_position(out).select(
        "partition",
        "offset",
        "order_date_text",
        iso_date(F.col("order_date_text")).alias("order_date"),
        "delivery_date_text",
        iso_date(F.col("delivery_date_text")).alias("delivery_date"),
    )


def flag_corrupt_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order messages a strict decoder flags as corrupt, with their payload. Only flagged
    messages reach the shuffle that drops copies."""
    msgs = topic_messages(spark, sf_dir)
    text = payload_text(F.col("value"))
    parsed = msgs.select("partition", "offset", text.alias("payload"), parse_raw(text).alias("_raw"))
    nonempty = parsed.where(F.col("payload").isNotNull() & (F.col("payload") != F.lit("")))
    flagged = nonempty.where(corrupt_flag(F.col("_raw"), F.col("payload"))).select("partition", "offset", "payload")
    return once_per_position(flagged)


def rejected_messages(decoded_with_payload: DataFrame) -> DataFrame:
    return decoded_with_payload.where(F.col("order_id").isNull()).select(
        "partition", "offset", "timestamp", F.col("value").cast("string").alias("payload")
    )


def quarantine_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order messages without a usable order id, written to their own folder. Only rejected
    messages reach the shuffle that drops copies."""
    ws = new_workspace(spark, "quarantine_rejects")
    decoded = decode_orders(topic_messages(spark, sf_dir), keep=["partition", "offset", "timestamp", "value"])
    write_rejects(once_per_position(rejected_messages(decoded)), ws.path("rejects"))
    return spark.read.parquet(ws.path("rejects")).select("partition", "offset", "timestamp", "payload")


def rebuild_orders_from_log(spark: SparkSession, sf_dir: str, at: datetime | None = None) -> DataFrame:
    """The current-state table rebuilt from the message log alone, stamped ``at``.

    Copies of a message share its position, so the per-key first and last events need no
    de-duplication pass; one aggregation with map-side combining does the whole rebuild.
    """
    ws = new_workspace(spark, "rebuild_orders_from_log")
    events = decode_orders(on_topic(load(spark, sf_dir, "order_log")), keep=["partition", "offset"])
    changes = collapse_per_key(events, ["partition", "offset"])
    table = create_orders_table(spark, ws.table("orders"))
    empty = spark.createDataFrame([], table.read().schema)
    rows = inserted_rows(empty, changes, at_literal(at).cast(table.time_type()))
    seed_orders(table, rows)
    return table.read()


def checkpoint_position(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per partition of the checkpoint: last committed batch, resume offset, pending batch."""
    return checkpoint_positions(load(spark, sf_dir, "checkpoint_log"))


def consumer_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the stopped stream lags behind the log, per partition."""
    return lag_per_partition(load(spark, sf_dir, "order_log"), load(spark, sf_dir, "checkpoint_log"))


def detect_offset_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs of missing offsets per topic and partition."""
    return offset_gaps(load(spark, sf_dir, "order_log"))


def read_log_from_offsets(spark: SparkSession, sf_dir: str, kafka_servers: str | None = None) -> DataFrame:
    """The order topic from the checkpoint's committed positions onward: from Kafka when servers are
    given, else from the mirrored log."""
    progress = on_topic(load(spark, sf_dir, "checkpoint_log"))
    if kafka_servers:
        # One row per partition of the topic.
        starts = resume_offsets(progress).select("topic", "partition", "start_offset").collect()
        return read_kafka_from(spark, kafka_servers, [tuple(r) for r in starts])
    return distinct_messages(from_offsets(on_topic(load(spark, sf_dir, "order_log")), resume_offsets(progress)))


def uncommitted_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct messages of each partition's highest uncommitted batch."""
    progress = load(spark, sf_dir, "checkpoint_log")
    pending = progress.where(~F.col("committed")).groupBy("topic", "partition").agg(
        F.max_by(F.struct("start_offset", "end_offset"), "batch_id").alias("_r")
    )
    r = pending.select(
        F.col("topic").alias("_t"), F.col("partition").alias("_p"), F.col("_r.start_offset").alias("_s"),
        F.col("_r.end_offset").alias("_e"),
    )
    logdf = load(spark, sf_dir, "order_log")
    cond = (
        (logdf["topic"] == r["_t"]) & (logdf["partition"] == r["_p"])
        & (logdf["offset"] >= r["_s"]) & (logdf["offset"] < r["_e"])
    )
    return distinct_messages(logdf.join(r, cond, "left_semi"))


def stage_uncommitted_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace all staging rows with the decoded messages of the checkpoint's uncommitted batch."""
    ws = new_workspace(spark, "stage_uncommitted_batch")
    staging = ws.table("orders_staging")
    create_staging_table(spark, staging, positions=True)
    earlier = load(spark, sf_dir, "order_staging").withColumn("category", normalized_category())
    earlier.select(*spark.table(staging).columns).write.insertInto(staging)
    decoded = decode_orders(uncommitted_messages(spark, sf_dir), keep=["partition", "offset"])
    batch = decoded.where(F.col("order_id").isNotNull()).select(
        *ORDER_FIELDS, F.col("partition").alias("log_partition"), F.col("offset").alias("log_offset")
    )
    overwrite_table(staging, batch.withColumn("category", normalized_category()))
    return spark.table(staging).select(*STAGING_COLUMNS)


def republish_log_keyed(
    spark: SparkSession, sf_dir: str, partitions: int = 8, kafka_servers: str | None = None
) -> DataFrame:
    """Accepted order events republished keyed by order id: one output partition per key,
    and a gap-free sequence number per output partition in source order."""
    ws = new_workspace(spark, "republish_log_keyed")
    decoded = decode_orders(order_messages(spark, sf_dir), keep=["partition", "offset", "value"])
    accepted = decoded.where(F.col("order_id").isNotNull()).select(
        F.col("order_id").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
    )
    keyed = accepted.withColumn("partition", hash_partition(F.col("key"), partitions))
    numbered = dense_sequence(keyed, "partition", ["source_partition", "source_offset"])
    out = numbered.select("key", "value", "source_partition", "source_offset", "partition", "seq")
    if kafka_servers:
        publish(out, kafka_servers=kafka_servers, partition_col="partition", order_col="seq")
        return out
    publish(out.sortWithinPartitions("partition", "seq"), path=ws.path("topic"), partition_col="partition")
    return spark.read.parquet(ws.path("topic")).select(
        "key", "value", "source_partition", "source_offset", F.col("partition").cast("int"), "seq"
    )


# ---------------------------------------------------------------- uploads and publishing


def parse_order_dumps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order records of every complete uploaded array, one row per element; uploads that are
    not one complete array are reported to the job's own folder."""
    ws = new_workspace(spark, "parse_order_dumps")
    dumps = load(spark, sf_dir, "order_dumps")
    report_rejected_uploads(dumps, ws.path("rejected_uploads"))
    return parse_uploads(dumps)


def report_rejected_uploads(dumps: DataFrame, path: str) -> int:
    """Write every upload that is not one complete JSON array, with the reason, to ``path``."""
    rejected_uploads(dumps).write.mode("append").parquet(path)
    n = dumps.sparkSession.read.parquet(path).count()
    if n:
        log.warning("%d uploads were not one complete JSON array; see %s", n, path)
    return n


def ingest_order_dumps(spark: SparkSession, sf_dir: str, at: datetime | None = None) -> DataFrame:
    """Upsert the uploaded order files into the orders table at ``at``; return the table."""
    ws = new_workspace(spark, "ingest_order_dumps")
    dumps = load(spark, sf_dir, "order_dumps")
    report_rejected_uploads(dumps, ws.path("rejected_uploads"))
    items = parse_uploads(dumps, keep=["uploaded_at"])
    write_rejects(items.where(F.col("order_id").isNull()), ws.path("rejects"))
    changes = collapse_per_key(items, ["uploaded_at", "dump_id", "item_index"])
    table = seeded_orders(spark, sf_dir, ws)
    upsert(table, changes, at_literal(at))
    return table.read()


def publish_orders_table(spark: SparkSession, sf_dir: str, kafka_servers: str | None = None) -> DataFrame:
    """Publish every stored row as one unkeyed JSON message; return the messages as written."""
    ws = new_workspace(spark, "publish_orders_table")
    messages = encode_orders_json(spark, sf_dir).select(
        F.lit(None).cast("binary").alias("key"), F.col("value")
    )
    if kafka_servers:
        publish(messages, ORDER_TOPIC, kafka_servers=kafka_servers)
        return messages.withColumn("topic", F.lit(ORDER_TOPIC))
    publish(messages, ORDER_TOPIC, path=ws.path("topic"))
    return spark.read.parquet(ws.path("topic")).select("topic", "key", "value")


def publish_order_dumps(spark: SparkSession, sf_dir: str, kafka_servers: str | None = None) -> DataFrame:
    """Publish each order object of the complete uploaded arrays as one JSON message."""
    ws = new_workspace(spark, "publish_order_dumps")
    dumps = load(spark, sf_dir, "order_dumps")
    report_rejected_uploads(dumps, ws.path("rejected_uploads"))
    items = parse_uploads(dumps)
    messages = items.select("dump_id", "item_index", F.lit(None).cast("binary").alias("key"),
                            encode_order_json().alias("value"))
    if kafka_servers:
        publish(messages, ORDER_TOPIC, kafka_servers=kafka_servers)
        return messages.withColumn("topic", F.lit(ORDER_TOPIC))
    publish(messages, ORDER_TOPIC, path=ws.path("topic"))
    return spark.read.parquet(ws.path("topic")).select("dump_id", "item_index", "topic", "value")


# ---------------------------------------------------------------- batches applied in turn


def apply_batches(
    spark: SparkSession,
    events: DataFrame,
    batch_col: str,
    order_by: list[str],
    clock,
    table_name: str,
    time_type: str = "TIMESTAMP",
    stage_path: str | None = None,
    partition_by: tuple[str, ...] = ("category",),
) -> OrdersTable:
    """Apply the event batches in ``batch_col`` order to an empty orders table.

    Batch ``b`` is collapsed per key (in ``order_by`` order) and upserted at ``clock(b)``, a
    timestamp column. With ``stage_path`` the events are first written once, partitioned by
    batch, so each batch reads only its own files and a lost executor recomputes from there.
    Only the distinct batch ids reach the driver.
    """
    table = create_orders_table(spark, table_name, partition_by, time_type=time_type)
    if stage_path:
        events.write.partitionBy(batch_col).parquet(stage_path)
        events = spark.read.parquet(stage_path)
    ids = [r[0] for r in events.select(batch_col).distinct().orderBy(batch_col).collect()]
    for b in ids:
        batch = events.where(F.col(batch_col) == F.lit(b))
        upsert(table, collapse_per_key(batch, order_by), clock(b))
    return table


def batch_changes(events: DataFrame, batch_col: str, key: str = "order_id") -> DataFrame:
    """Per batch applied in turn to an empty table: events, distinct keys, and how many keys
    the batch inserts (first seen in it) or updates (seen in an earlier batch).

    Events fold to one row per (key, batch) map-side first, so a hot key is at most one row
    per batch before the per-key step.
    """
    per = events.groupBy(key, batch_col).agg(F.count(F.lit(1)).alias("_n"))
    first = per.groupBy(key).agg(F.min(batch_col).alias("_first"))
    tagged = per.join(first, key, "inner")
    return (
        tagged.groupBy(batch_col)
        .agg(
            F.sum("_n").cast("bigint").alias("events"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
            F.count_if(F.col(batch_col) == F.col("_first")).cast("bigint").alias("inserted"),
            F.count_if(F.col(batch_col) > F.col("_first")).cast("bigint").alias("updated"),
        )
        .select(F.col(batch_col).cast("int").alias(batch_col), "events", "distinct_keys", "inserted", "updated")
    )


REJECT_REASONS = ["null payload", "empty payload", "not one JSON object", "no order_id"]


def rejects_by_reason(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order messages without a usable order id, counted per reason, to watch producer quality.

    Reasons: a NULL payload, an empty one, a payload that is not one JSON object (invalid,
    truncated, an array or a bare value), or an object whose ``order_id`` is missing, null or
    named in the wrong case. One row per reason that occurs, with its share of the topic's
    distinct messages. A single aggregation with partial counts per task.
    """
    msgs = topic_messages(spark, sf_dir)
    text = payload_text(F.col("value"))
    parsed = msgs.select(
        "partition", "offset", text.alias("_text"), date_texts(text).alias("_v"), parse_raw(text).alias("_raw")
    )
    reason = (
        F.when(F.col("_text").isNull(), F.lit(REJECT_REASONS[0]))
        .when(F.col("_text") == F.lit(""), F.lit(REJECT_REASONS[1]))
        .when(~is_strict_object(F.col("_v"), F.col("_text")), F.lit(REJECT_REASONS[2]))
        .when(F.col("_raw.order_id").isNull(), F.lit(REJECT_REASONS[3]))
    )
    tagged = once_per_position(parsed.select("partition", "offset", reason.alias("reason")))
    counts = tagged.groupBy("reason").agg(F.count(F.lit(1)).alias("messages"))
    # The window runs over the handful of reason rows only (five at most).
    total = F.sum("messages").over(Window.partitionBy())
    return counts.select(
        "reason", F.col("messages").cast("bigint"), (F.col("messages") / total).alias("share")
    ).where(F.col("reason").isNotNull())


def late_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order messages that arrived after a message with a newer producer timestamp, with how
    late they are: the cases where offset order and event time disagree."""
    return late_arrivals(on_topic(load(spark, sf_dir, "order_log")))
