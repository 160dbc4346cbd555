"""Jobs that look back at the order log: what upserts discard, how statuses evolved, and erasure.

Like all jobs they take a session and the folder with the input tables. One order may own a large
share of the log, so no step needs all events of an order in one task at once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statefold.functions.codec import decode_orders
from statefold.functions.schema import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA, KEPT_FIELDS, ORDER_KEY
from statefold.operators import lookups
from statefold.operators.collapse import collapse_per_key
from statefold.operators.delete import delete_keys, without_keys
from statefold.operators.merge import upsert
from statefold.plans.jobs import (
    at_literal,
    load,
    once_per_position,
    seeded_orders,
    staged_changes,
    stored_orders,
    topic_messages,
    write_rejects,
)
from statefold.plans.tables import normalized_category
from statefold.plans.workspace import new_workspace


def kept_field_values(rows: DataFrame, keep: list[str]) -> DataFrame:
    """One row per row and kept field: the field's number and its value as text after a ``=``, or '' for NULL."""
    values = []
    for number, name in enumerate(KEPT_FIELDS):
        value = normalized_category() if name == "category" else F.col(name)
        if name == "price":
            value = value + F.lit(0.0)  # -0.0 equals 0.0
        text = F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))
        values.append(F.struct(F.lit(number).alias("field"), text.alias("value")))
    return rows.select(*keep, F.inline(F.array(*values)))


def discarded_event_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Events whose product, price, customer or date data the upsert drops, with the fields' names.

    An order keeps these fields as stored, or as its first event set them. Events and kept rows are
    compared field by field with an anti join against distinct kept values, which adaptive
    execution can split for an order with very many events.
    """
    position = ["partition", "offset", ORDER_KEY]
    decoded = decode_orders(topic_messages(spark, sf_dir), keep=["partition", "offset"]).where(F.col(ORDER_KEY).isNotNull())
    events = once_per_position(decoded)
    stored = stored_orders(spark, sf_dir).where(F.col(ORDER_KEY).isNotNull()).select(ORDER_KEY, *KEPT_FIELDS)
    firsts = collapse_per_key(decoded, ["partition", "offset"]).select(ORDER_KEY, *KEPT_FIELDS)
    kept = stored.unionByName(without_keys(firsts, stored))
    known = kept_field_values(kept, [ORDER_KEY]).distinct()
    differing = kept_field_values(events, position).join(known, [ORDER_KEY, "field", "value"], "left_anti")
    lost = differing.groupBy(*position).agg(F.sort_array(F.collect_list("field")).alias("lost"))
    names = F.array(*[F.lit(name) for name in KEPT_FIELDS])
    return lost.select(*position, F.transform("lost", lambda number: F.get(names, number)).alias("fields"))


def status_periods(events: DataFrame) -> DataFrame:
    """Each order's runs of equal status in time order, numbered from 1, with start, end and events.

    ``events`` has ``order_id``, ``order_status``, ``timestamp``, ``partition`` and ``offset``. Runs are
    first found within an order's days, so only they, not all events, meet in an order's own window.
    """
    at = ["timestamp", "partition", "offset"]
    day = [ORDER_KEY, F.to_date("timestamp").alias("_day")]

    def runs(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
        """``rows`` with ``_run``, which counts the status changes so far within the group."""
        ordered = Window.partitionBy(*group).orderBy(*order)
        changed = F.row_number().over(ordered) == 1
        changed |= ~F.col("order_status").eqNullSafe(F.lag("order_status").over(ordered))
        return rows.withColumn("_changed", changed.cast("bigint")).withColumn("_run", F.sum("_changed").over(ordered))

    daily = runs(events.select("order_status", *at, *day), [ORDER_KEY, "_day"], at).groupBy(ORDER_KEY, "_day", "_run").agg(
        F.first("order_status").alias("order_status"), F.min("timestamp").alias("valid_from"), F.count("*").alias("events")
    )
    daily = daily.withColumnRenamed("_run", "_part")
    periods = runs(daily, [ORDER_KEY], ["_day", "_part"]).groupBy(ORDER_KEY, F.col("_run").alias("version")).agg(
        F.first("order_status").alias("order_status"), F.min("valid_from").alias("valid_from"), F.sum("events").alias("events")
    )
    following = F.lead("valid_from").over(Window.partitionBy(ORDER_KEY).orderBy("version"))
    return periods.select(ORDER_KEY, "version", "order_status", "valid_from", following.alias("valid_to"), "events")


def order_status_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The status history of every order, which the orders table overwrites, as a table of its own."""
    ws = new_workspace(spark, "order_status_history")
    events = decode_orders(topic_messages(spark, sf_dir), keep=["partition", "offset", "timestamp"])
    events = once_per_position(events.where(F.col(ORDER_KEY).isNotNull()))
    status_periods(events).write.saveAsTable(ws.table("order_status_history"))
    return spark.table(ws.table("order_status_history"))


def erase_orders_from_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The message log without the orders named in delete requests, so no replay brings them back.

    Rows of all topics are checked; everything else stays as it is, copies and unreadable payloads included.
    """
    ws = new_workspace(spark, "erase_orders_from_log")
    keys = lookups.keys_of_lists(load(spark, sf_dir, "order_deletes"), "order_ids")
    messages = decode_orders(load(spark, sf_dir, "order_log"), keep=ENVELOPE_COLUMNS).select(*ENVELOPE_COLUMNS, ORDER_KEY)
    without_keys(messages, keys).select(*ENVELOPE_COLUMNS).write.parquet(ws.path("order_log"))
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(ws.path("order_log"))


def delete_then_merge(spark: SparkSession, sf_dir: str, at: datetime | None = None) -> DataFrame:
    """Delete the requested orders from the orders table, then merge the staged batch at ``at``.

    The two are separate writes. A deleted order that the batch names again is built from the batch alone.
    """
    ws = new_workspace(spark, "delete_then_merge")
    table = seeded_orders(spark, sf_dir, ws)
    delete_keys(table, lookups.keys_of_lists(load(spark, sf_dir, "order_deletes"), "order_ids"))
    write_rejects(load(spark, sf_dir, "order_staging").where(F.col(ORDER_KEY).isNull()), ws.path("rejects"))
    upsert(table, staged_changes(spark, sf_dir), at_literal(at))
    return table.read()
