"""The ingest stream against the closed form of its rules, on the sf0.001 tables."""

import json
import os

import pytest
from pyspark.sql import functions as F

from statefold.functions.schema import ORDER_FIELDS
from statefold.plans import jobs
from statefold.plans.workspace import new_workspace
from statefold.sources.log import  write_replay_segments
from tests import strict_json


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


def expected_table(spark, sf, start_offsets=None):
    """Stored rows with the log applied one event at a time, in offset order (no update times)."""
    stored = [r.asDict() for r in jobs.stored_orders(spark, sf).collect()]
    msgs = jobs.order_messages(spark, sf).select("partition", "offset", "value").collect()
    events = []
    for m in msgs:
        if start_offsets is not None and m["offset"] < start_offsets.get(m["partition"], -1):
            continue
        d = strict_json.decode(m["value"])
        if d["order_id"] is not None:
            d["category"] = d["category"] or None
            events.append(((m["partition"], m["offset"]), d))
    events.sort(key=lambda e: e[0])
    keys_stored = {r["order_id"] for r in stored if r["order_id"] is not None}
    new, last = {}, {}
    for _, d in events:
        if d["order_id"] not in keys_stored:
            new.setdefault(d["order_id"], dict(d))
        last[d["order_id"]] = d
    rows = []
    for r in stored:
        r = {f: r[f] for f in ORDER_FIELDS}
        if r["order_id"] in last:
            r["order_status"], r["delivery_date"] = last[r["order_id"]]["order_status"], last[r["order_id"]]["delivery_date"]
        rows.append(tuple(r[f] for f in ORDER_FIELDS))
    for k, d in new.items():
        d = dict(d, order_status=last[k]["order_status"], delivery_date=last[k]["delivery_date"])
        rows.append(tuple(d[f] for f in ORDER_FIELDS))
    return sorted(rows, key=repr)


def table_rows(df):
    return sorted((tuple(r[f] for f in ORDER_FIELDS) for r in df.collect()), key=repr)


def side_rows(spark, ingest):
    """Progress, rejects and metrics of a run without their times."""
    return [
        sorted(map(tuple, spark.table(ingest.progress_table).drop("batch_time", "fold").collect())),
        sorted(map(tuple, spark.table(ingest.rejects_table).select("batch_id", "partition", "offset").collect())),
        sorted(map(tuple, spark.table(ingest.metrics_table).select("batchId", "numInputRows").collect())),
    ]


def test_replay_layout_follows_the_batch_cap(spark, data_dir):
    """Tasks do not grow with the row count, and no file holds more than a batch."""
    ws = new_workspace(spark, "layout")
    write_replay_segments(jobs.load(spark, os.path.join(data_dir, "sf0.01"), "order_log"), ws.path("log"), 100)
    files = spark.read.parquet(ws.path("log")).groupBy(F.input_file_name().alias("file")).count().collect()
    assert max(r["count"] for r in files) <= 100
    assert len({r["file"].rsplit("/", 1)[1].split("-")[1] for r in files}) <= int(spark.conf.get("spark.sql.shuffle.partitions"))


class NoMessages:
    """A stand-in for a batch without messages."""

    def isEmpty(self):
        return True
