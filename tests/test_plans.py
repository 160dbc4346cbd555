"""Physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from statefold.operators import merge
from statefold.operators.collapse import collapse_per_key
from statefold.plans import jobs
from statefold.plans.workspace import new_workspace


def plan_of(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_top_k_is_not_a_full_sort(spark, sf):
    plan = plan_of(jobs.recent_top_k(spark, sf))
    assert "TakeOrderedAndProject" in plan and "Exchange rangepartitioning" not in plan


def test_spot_check_counts_prune_columns_and_push_filters(spark, sf):
    plan = plan_of(jobs.integrity_check_counts(spark, sf))
    assert "ReadSchema: struct<order_id:string,product_name:string>" in plan
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(product_name)]" in plan
    assert "LeftSemi" in plan


def test_count_reads_no_columns(spark, sf):
    plan = plan_of(jobs.count_orders(spark, sf))
    assert "ReadSchema: struct<>" in plan


def test_topic_filter_reaches_the_log_scan(spark, sf):
    plan = plan_of(jobs.decode_order_messages(spark, sf))
    assert "EqualTo(topic,shop.order-events)" in plan


def test_upsert_probes_with_a_broadcast_and_rewrites_pruned_partitions(spark, sf, monkeypatch):
    ws = new_workspace(spark, "plans")
    table = jobs.seeded_orders(spark, sf, ws)
    changes = collapse_per_key(jobs.load(spark, sf, "order_staging"), ["log_partition", "log_offset"])
    seen = {}
    original = merge.overwrite_partitions

    def capture(name, rows, partition_by=None, partitions=0):
        seen["plan"] = plan_of(rows)
        return original(name, rows, partition_by, partitions)

    monkeypatch.setattr(merge, "overwrite_partitions", capture)
    merge.upsert(table, changes, jobs.at_literal(None))
    plan = seen["plan"]
    assert "BroadcastHashJoin" in plan
    assert "PartitionFilters: [" in plan and "category" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    probe = table.stored().select("order_id", "category").join(F.broadcast(changes.select("order_id")), "order_id")
    assert "ReadSchema: struct<order_id:string>" in plan_of(probe)
