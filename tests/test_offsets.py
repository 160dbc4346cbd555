"""Offsets, progress, uploads and keyed republishing against brute-force versions."""

import json
import os
import random
from collections import defaultdict

import pytest

from statefold.functions.schema import ORDER_FIELDS
from statefold.operators.offsets import checkpoint_positions, dense_sequence, offset_gaps
from statefold.plans import jobs
from tests import strict_json


def brute_gaps(triples):
    by = defaultdict(set)
    for t, p, o in triples:
        by[(t, p)].add(o)
    out = set()
    for (t, p), offs in by.items():
        s = sorted(offs)
        for a, b in zip(s, s[1:]):
            if b - a > 1:
                out.add((t, p, a + 1, b - 1, b - a - 1))
    return out


@pytest.mark.parametrize("range_size", [1, 7, 1 << 20])
def test_gaps_match_brute_force_across_ranges(spark, range_size):
    rnd = random.Random(range_size)
    triples = [("t", p, o) for p in (0, 1) for o in range(100) if rnd.random() < 0.7]
    triples += triples[:10] + [("u", 0, 5), ("u", 0, 9)]
    df = spark.createDataFrame(triples, "topic STRING, partition INT, offset BIGINT")
    got = {tuple(r) for r in offset_gaps(df, range_size).collect()}
    assert got == brute_gaps(triples)


def test_gaps_on_log(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    log = jobs.load(spark, sf, "order_log")
    triples = [tuple(r) for r in log.select("topic", "partition", "offset").collect()]
    assert {tuple(r) for r in offset_gaps(log, 100).collect()} == brute_gaps(triples)


def test_checkpoint_positions_cases(spark):
    rows = [
        (0, "t", 0, 10, 20, True), (1, "t", 0, 20, 30, True), (2, "t", 0, 30, 40, False),
        (0, "t", 1, 5, 9, False), (1, "t", 1, 9, 12, False),
        (0, "t", 2, 0, 4, True), (1, "t", 2, 4, 4, True),
    ]
    progress = spark.createDataFrame(
        [(b, t, p, s, e, None, c) for b, t, p, s, e, c in rows],
        "batch_id BIGINT, topic STRING, partition INT, start_offset BIGINT, end_offset BIGINT, batch_time TIMESTAMP, committed BOOLEAN",
    )
    got = {r["partition"]: tuple(r)[2:] for r in checkpoint_positions(progress).collect()}
    assert got[0] == (1, 30, 2, 40, 3)
    assert got[1] == (None, 5, 1, 12, 2)
    assert got[2] == (1, 4, None, None, 2)


@pytest.mark.parametrize("n_tasks_rows", [50, 500])
def test_dense_sequence_is_gap_free(spark, n_tasks_rows):
    rnd = random.Random(n_tasks_rows)
    rows = [(rnd.choice([0, 1, 1, 1, 2]), i, rnd.randint(0, 10**6)) for i in range(n_tasks_rows)]
    df = spark.createDataFrame(rows, "g INT, a INT, b INT")
    got = dense_sequence(df, "g", ["a", "b"]).collect()
    by = defaultdict(list)
    for r in got:
        by[r["g"]].append((r["a"], r["b"], r["seq"]))
    assert sum(len(v) for v in by.values()) == len(rows)
    for v in by.values():
        v.sort()
        assert [s for _, _, s in v] == list(range(len(v)))


def test_republish_keeps_key_partition_and_order(spark, data_dir):
    sf = os.path.join(data_dir, "odd")
    out = jobs.republish_log_keyed(spark, sf).collect()
    raw = jobs.order_messages(spark, sf).select("partition", "offset", "value").collect()
    accepted = {(r["partition"], r["offset"]) for r in raw if strict_json.decode(r["value"])["order_id"] is not None}
    assert {(r["source_partition"], r["source_offset"]) for r in out} == accepted
    part_of_key = {}
    per_part = defaultdict(list)
    for r in out:
        assert 0 <= r["partition"] < 8
        assert part_of_key.setdefault(r["key"], r["partition"]) == r["partition"]
        per_part[r["partition"]].append((r["seq"], r["source_partition"], r["source_offset"]))
    for v in per_part.values():
        v.sort()
        assert [s for s, _, _ in v] == list(range(len(v)))
        assert [(p, o) for _, p, o in v] == sorted((p, o) for _, p, o in v)


def brute_uploads(dumps):
    out = {}
    for d in dumps:
        body = d["body"].lstrip("\ufeff").strip(" \t\r\n\x0b\x0c") if d["body"] is not None else None
        try:
            arr = json.loads(body, parse_constant=strict_json._reject) if body else None
        except ValueError:
            arr = None
        if not isinstance(arr, list):
            continue
        for i, e in enumerate(arr):
            fields = strict_json.decode(json.dumps(e)) if isinstance(e, dict) else {f: None for f in ORDER_FIELDS}
            out[(d["dump_id"], i)] = tuple(fields[f] for f in ORDER_FIELDS)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_uploads_match_brute_force(spark, data_dir, folder):
    sf = os.path.join(data_dir, folder)
    dumps = jobs.load(spark, sf, "order_dumps").collect()
    got = {(r["dump_id"], r["item_index"]): tuple(r[f] for f in ORDER_FIELDS) for r in jobs.parse_order_dumps(spark, sf).collect()}
    assert got == brute_uploads(dumps)
    published = jobs.publish_order_dumps(spark, sf).collect()
    assert {(r["dump_id"], r["item_index"]) for r in published} == set(got)
    for r in published:
        assert tuple(strict_json.decode(r["value"])[f] for f in ORDER_FIELDS) == got[(r["dump_id"], r["item_index"])]


def brute_late(rows):
    by = defaultdict(dict)
    for t, p, o, ts in rows:
        by[(t, p)][o] = ts
    out = {}
    for (t, p), offs in by.items():
        newest = None
        for o in sorted(offs):
            ts = offs[o]
            if newest is not None and ts < newest:
                out[(t, p, o)] = (newest - ts).total_seconds()
            newest = ts if newest is None or ts > newest else newest
    return out


@pytest.mark.parametrize("range_size", [5, 1 << 20])
def test_late_arrivals_match_brute_force(spark, data_dir, range_size):
    from statefold.operators.offsets import late_arrivals

    sf = os.path.join(data_dir, "sf0.01")
    log = jobs.load(spark, sf, "order_log")
    rows = [tuple(r) for r in log.select("topic", "partition", "offset", "timestamp").collect()]
    got = {(r["topic"], r["partition"], r["offset"]): round(r["late_seconds"], 3) for r in late_arrivals(log, range_size).collect()}
    exp = {k: round(v, 3) for k, v in brute_late(rows).items()}
    assert got == exp and len(got) > 0
