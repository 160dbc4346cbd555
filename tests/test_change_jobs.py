"""Streams of order changes and hourly sales against plain Python versions of their rules."""

import os
from collections import defaultdict

import pytest

from statefold.functions.schema import KEPT_FIELDS, ORDER_FIELDS
from statefold.plans import jobs
from statefold.streaming import change_jobs
from tests import strict_json


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def decoded(rows):
    """Distinct messages with an order id: (row, decoded fields)."""
    once = {(r["topic"], r["partition"], r["offset"]): r for r in rows}
    events = [(r, strict_json.decode(r["value"])) for r in once.values()]
    return [(r, event) for r, event in events if event["order_id"] is not None]


@pytest.mark.parametrize("per_batch", [3000, 100_000])
def test_changes_match_a_plain_walk(spark, odd, per_batch):
    held = defaultdict(list)
    for row in jobs.stored_orders(spark, odd).collect():
        held[row["order_id"]].append((row["order_status"], row["delivery_date"]))
    expected = {}
    events = decoded(jobs.order_messages(spark, odd).collect())
    for row, event in sorted(events, key=lambda e: (e[0]["partition"], e[0]["offset"])):
        pair, rows = (event["order_status"], event["delivery_date"]), held[event["order_id"]]
        if not rows or any(other != pair for other in rows):
            event["category"] = event["category"] or None
            fields = [None if rows and name in KEPT_FIELDS else event[name] for name in ORDER_FIELDS]
            expected[row["partition"], row["offset"]] = ("update" if rows else "insert", *fields)
        held[event["order_id"]] = [pair] * max(1, len(rows))
    got = [tuple(r) for r in change_jobs.publish_order_changes(spark, odd, per_batch=per_batch).collect()]
    assert {r[:2]: r[2:] for r in got} == expected and len(got) == len(expected) > 0


def test_a_long_log_has_few_parts(spark, odd):
    """Every part reads the log and all earlier changes."""
    messages = jobs.order_messages(spark, odd)
    sizes = [part.count() for part in change_jobs.log_parts(messages, 10)]
    assert 1 < len(sizes) <= 6 and sum(sizes) == messages.count()


@pytest.mark.parametrize("per_batch", [2000, 100_000])
def test_hourly_sales_match_a_plain_sum(spark, odd, per_batch):
    logs = [spark.read.parquet(f"{odd}/{name}.parquet").collect() for name in ("order_log", "store_order_log")]
    firsts = {}
    for row, event in decoded([r for log in logs for r in log if r["topic"] in ("shop.order-events", "shop.store-orders")]):
        key, at = (row["topic"], event["order_id"]), (row["timestamp"], row["partition"], row["offset"])
        if key not in firsts or at < firsts[key][0]:
            firsts[key] = (at, event)
    expected = defaultdict(lambda: [0, 0, 0.0])
    for (topic, _), ((at, *_), event) in firsts.items():
        sums = expected[topic, at.replace(minute=0, second=0, microsecond=0)]
        sums[0] += 1
        sums[1] += event["quantity"] or 0
        sums[2] += (event["quantity"] or 0) * (event["price"] or 0.0)
    got = change_jobs.hourly_sales(spark, odd, per_batch=per_batch, refresh_every=2).collect()
    assert {(r["topic"], r["hour"]): [r["orders"], r["quantity"], pytest.approx(r["amount"])] for r in got} == dict(expected)
