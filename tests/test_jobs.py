"""Jobs without an expected-rows SQL file, against brute-force versions of their rules."""

import datetime as dt
import json
import os
from collections import Counter

import pytest

from statefold.functions.schema import ORDER_FIELDS, TABLE_COLUMNS
from statefold.plans import jobs
from tests import strict_json
from tests.test_offsets import brute_uploads

T = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc).astimezone().replace(tzinfo=None)


def stored_rows(spark, sf):
    return [tuple(r) for r in jobs.stored_orders(spark, sf).collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rebuild_from_log(spark, data_dir, folder):
    sf = os.path.join(data_dir, folder)
    msgs = sorted(jobs.order_messages(spark, sf).select("partition", "offset", "value").collect(),
                  key=lambda r: (r["partition"], r["offset"]))
    first, last = {}, {}
    for m in msgs:
        d = strict_json.decode(m["value"])
        if d["order_id"] is None:
            continue
        first.setdefault(d["order_id"], d)
        last[d["order_id"]] = d
    exp = Counter()
    for k, f in first.items():
        row = dict(f, order_status=last[k]["order_status"], delivery_date=last[k]["delivery_date"])
        row["category"] = row["category"] or None
        exp[tuple(row[c] for c in ORDER_FIELDS) + (T,)] += 1
    got = Counter(tuple(r) for r in jobs.rebuild_orders_from_log(spark, sf).collect())
    assert got == exp


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_dumps(spark, data_dir, folder):
    sf = os.path.join(data_dir, folder)
    dumps = {r["dump_id"]: r for r in jobs.load(spark, sf, "order_dumps").collect()}
    items = brute_uploads(list(dumps.values()))
    order = sorted(items, key=lambda k: (dumps[k[0]]["uploaded_at"], k[0], k[1]))
    first, last = {}, {}
    for k in order:
        d = dict(zip(ORDER_FIELDS, items[k]))
        if d["order_id"] is None:
            continue
        first.setdefault(d["order_id"], d)
        last[d["order_id"]] = d
    exp = Counter()
    stored_keys = set()
    for r in stored_rows(spark, sf):
        row = dict(zip(TABLE_COLUMNS, r))
        if row["order_id"] in last:
            stored_keys.add(row["order_id"])
            row.update(order_status=last[row["order_id"]]["order_status"],
                       delivery_date=last[row["order_id"]]["delivery_date"], updated_time=T)
        exp[tuple(row[c] for c in TABLE_COLUMNS)] += 1
    for k, f in first.items():
        if k not in stored_keys:
            row = dict(f, order_status=last[k]["order_status"], delivery_date=last[k]["delivery_date"], updated_time=T)
            row["category"] = row["category"] or None
            exp[tuple(row[c] for c in TABLE_COLUMNS)] += 1
    got = Counter(tuple(r) for r in jobs.ingest_order_dumps(spark, sf).collect())
    assert got == exp


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stage_uncommitted_batch(spark, data_dir, folder):
    sf = os.path.join(data_dir, folder)
    progress = jobs.load(spark, sf, "checkpoint_log").collect()
    pending = {}
    for r in progress:
        if not r["committed"]:
            key = (r["topic"], r["partition"])
            if key not in pending or r["batch_id"] > pending[key]["batch_id"]:
                pending[key] = r
    exp = Counter()
    seen = set()
    for m in jobs.load(spark, sf, "order_log").collect():
        p = pending.get((m["topic"], m["partition"]))
        if p is None or not (p["start_offset"] <= m["offset"] < p["end_offset"]) or (m["partition"], m["offset"]) in seen:
            continue
        seen.add((m["partition"], m["offset"]))
        d = strict_json.decode(m["value"])
        if d["order_id"] is not None:
            d["category"] = d["category"] or None
            exp[tuple(d[f] for f in ORDER_FIELDS) + (m["partition"], m["offset"])] += 1
    got = Counter(tuple(r) for r in jobs.stage_uncommitted_batch(spark, sf).collect())
    assert got == exp and sum(got.values()) > 0


def test_compaction_writes_few_files_per_partition(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    df = jobs.compact_orders_table(spark, sf)
    files = df.inputFiles()
    per_partition = Counter(os.path.dirname(f) for f in files)
    assert per_partition and max(per_partition.values()) == 1
    assert Counter(tuple(r) for r in df.collect()) == Counter(stored_rows(spark, sf))


def test_published_table_messages_decode_back(spark, data_dir):
    sf = os.path.join(data_dir, "odd")
    msgs = jobs.publish_orders_table(spark, sf).collect()
    assert all(m["topic"] == "shop.order-events" and m["key"] is None for m in msgs)
    got = Counter(tuple(strict_json.decode(m["value"])[f] for f in ORDER_FIELDS) for m in msgs)
    assert got == Counter(r[:10] for r in stored_rows(spark, sf))
    assert all(isinstance(json.loads(m["value"]), dict) for m in msgs)


def test_order_files_read_like_uploads(spark, data_dir):
    """Upload bodies written out as files read back through Spark's multi-line JSON reader."""
    from statefold.plans.workspace import new_workspace
    from statefold.sources.dumps import parse_uploads, read_order_files, split_corrupt_files

    sf = os.path.join(data_dir, "sf0.01")
    ws = new_workspace(spark, "order_files")
    dumps = jobs.load(spark, sf, "order_dumps")
    good = parse_uploads(dumps).select("dump_id").distinct()
    bodies = dumps.join(good, "dump_id").select("dump_id", "body")
    bodies.write.partitionBy("dump_id").text(ws.path("files"))
    rows, bad = split_corrupt_files(read_order_files(spark, ws.path("files")))
    got = Counter(tuple(r[f] for f in ORDER_FIELDS) for r in rows.collect())
    exp = Counter(tuple(r[f] for f in ORDER_FIELDS) for r in parse_uploads(dumps).collect())
    assert got == exp and bad.count() == 0


def test_merged_table_transform_equals_written_merge(spark, data_dir):
    """The single-plan merge (no writes) gives the rows the partition-rewriting merge writes."""
    from statefold.operators.merge import merged_table

    sf = os.path.join(data_dir, "odd")
    view = merged_table(jobs.stored_orders(spark, sf), jobs.staged_changes(spark, sf), jobs.at_literal(None))
    assert Counter(tuple(r) for r in view.select(*TABLE_COLUMNS).collect()) == Counter(
        tuple(r) for r in jobs.merge_staged_batch(spark, sf).collect()
    )


def test_added_log_queries(spark, data_dir):
    sf = os.path.join(data_dir, "odd")
    reasons = jobs.rejects_by_reason(spark, sf).collect()
    total = jobs.order_messages(spark, sf).count()
    assert abs(sum(r["share"] for r in reasons) - sum(r["messages"] for r in reasons) / total) < 1e-9
    late = jobs.late_messages(spark, sf)
    assert late.columns == ["topic", "partition", "offset", "timestamp", "newest_before", "late_seconds"]
    rows = late.collect()
    assert rows and all(r["topic"] == "shop.order-events" and r["late_seconds"] > 0 for r in rows)
