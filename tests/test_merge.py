"""Upsert rules on small tables built here: the cumulative scenario and the merge edge cases."""

import datetime as dt
import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from statefold.functions.codec import decode_orders
from statefold.functions.schema import ORDER_FIELDS, TABLE_COLUMNS, TABLE_SCHEMA
from statefold.operators.collapse import collapse_per_key
from statefold.operators.delete import delete_keys
from statefold.operators.lookups import count_where, most_recent
from statefold.operators.merge import upsert
from statefold.plans.tables import create_orders_table, overwrite_partitions, overwrite_table, seed_orders
from statefold.plans.workspace import new_workspace

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
EVENT_DDL = (
    "order_id STRING, user_id STRING, product_id STRING, product_name STRING, category STRING, price DOUBLE, "
    "quantity INT, order_date DATE, order_status STRING, delivery_date DATE, partition INT, offset BIGINT"
)


def t(n):
    return T0 + dt.timedelta(minutes=n)


def local(ts):
    """A collected timestamp: naive, in the Python process's time zone."""
    return ts.astimezone().replace(tzinfo=None)


def order(oid, status="Pending", price=10.0, category="A", delivery=dt.date(2024, 1, 5), product="P1"):
    return [oid, "U1", product, f"name {product}", category, price, 1, dt.date(2024, 1, 1), status, delivery]


def events_df(spark, rows, start=0):
    return spark.createDataFrame([tuple(r) + (0, start + i) for i, r in enumerate(rows)], EVENT_DDL)


def new_table(spark, stored=(), tracked=False, partition_by=("category",)):
    ws = new_workspace(spark, "test")
    table = create_orders_table(spark, ws.table("orders"), partition_by, tracked)
    if stored:
        seed_orders(table, spark.createDataFrame([tuple(r) for r in stored], TABLE_SCHEMA))
    return table


def apply(table, events, at):
    return upsert(table, collapse_per_key(events, ["partition", "offset"]), F.lit(at))


def rows(table):
    return sorted((tuple(r) for r in table.read().collect()), key=lambda r: (r[0] is None, r[0] or "", str(r)))


def k1_table(spark, tracked=False):
    return new_table(spark, [order("K1", "Completed") + [t(0)]], tracked)


def test_cumulative_scenario(spark):
    table = new_table(spark)
    ord021 = order("ORD021", "Pending", 25.99, "Electronics", dt.date(2024, 11, 17), "PRD001")
    ord022 = order("ORD022", "Completed", 45.99, "Electronics", dt.date(2024, 11, 18), "PRD002")
    apply(table, events_df(spark, [ord021, ord022]), t(1))
    assert table.read().count() == 2
    apply(table, events_df(spark, [ord021], 10), t(2))
    r = table.read().where("order_id = 'ORD021'").collect()
    assert len(r) == 1 and r[0]["updated_time"] == local(t(2))
    apply(table, events_df(spark, [order("ORD021", "Completed", 25.99, "Electronics", dt.date(2024, 11, 17), "PRD001")], 20), t(3))
    assert table.read().where("order_id = 'ORD021'").first()["order_status"] == "Completed"
    ord041 = order("ORD041", "Pending", 125.99, "Electronics", dt.date(2024, 11, 25), "PRD003")
    ord041[3] = "Wireless Mouse3"
    ord042 = order("ORD042", "Pending", 145.99, "Electronics", dt.date(2024, 11, 25), "PRD004")
    apply(table, events_df(spark, [ord041, ord042], 30), t(4))
    top = [r["order_id"] for r in most_recent(table.read(), 2).collect()]
    assert top == ["ORD041", "ORD042"] and table.read().count() == 4
    pred = (F.col("order_id") == "ORD041") & (F.col("product_name") == "Wireless Mouse3")
    assert count_where(table.read(), pred).first()["orderCount"] == 1
    keys = spark.createDataFrame([("ORD021",), ("ORD022",), ("ORD041",), ("ORD042",)], "order_id STRING")
    delete_keys(table, keys)
    assert table.read().count() == 0


def test_known_key_keeps_kept_fields_and_partition(spark):
    table = k1_table(spark)
    apply(table, events_df(spark, [order("K1", "Completed", 99.0, "B")]), t(1))
    (r,) = table.read().collect()
    assert (r["category"], r["price"], r["updated_time"]) == ("A", 10.0, local(t(1)))
    assert table.read().where("category = 'B'").count() == 0


def test_null_delivery_overwrites(spark):
    table = k1_table(spark)
    apply(table, events_df(spark, [order("K1", "Completed", delivery=None)]), t(1))
    assert table.read().first()["delivery_date"] is None


def test_stale_status_applies(spark):
    table = k1_table(spark)
    apply(table, events_df(spark, [order("K1", "Pending")]), t(1))
    assert table.read().first()["order_status"] == "Pending"


def test_identical_event_only_restamps(spark):
    table = k1_table(spark)
    apply(table, events_df(spark, [order("K1", "Completed")]), t(1))
    (r,) = table.read().collect()
    assert r["updated_time"] == local(t(1)) and r["order_status"] == "Completed"


def test_new_key_twice_takes_first_fields_last_status(spark):
    table = k1_table(spark)
    apply(table, events_df(spark, [order("K2", "Pending", 1.0), order("K2", "Completed", 2.0)]), t(1))
    (r,) = table.read().where("order_id = 'K2'").collect()
    assert (r["price"], r["order_status"]) == (1.0, "Completed")


def test_known_key_twice_takes_last(spark):
    table = k1_table(spark)
    apply(table, events_df(spark, [order("K1", "Completed"), order("K1", "Pending")]), t(1))
    (r,) = table.read().collect()
    assert r["order_status"] == "Pending"


def test_undecodable_messages_change_nothing(spark):
    table = k1_table(spark)
    before = rows(table)
    # Made-up broken payloads.
    msgs = spark.createDataFrame([(b"not json", 0, 1), (b"{}", 0, 2)], "value BINARY, partition INT, offset BIGINT")
    decoded = decode_orders(msgs, keep=["partition", "offset"])
    assert decoded.where("order_id IS NULL").count() == 2
    apply(table, decoded, t(1))
    assert rows(table) == before


def test_quoted_quantity_inserts_null_quantity(spark):
    table = k1_table(spark)
    msgs = spark.createDataFrame(
        [(b'{"order_id":"K2","category":"A","quantity":"2","price":3}', 0, 1)], "value BINARY, partition INT, offset BIGINT"
    )
    apply(table, decode_orders(msgs, keep=["partition", "offset"]), t(1))
    (r,) = table.read().where("order_id = 'K2'").collect()
    assert r["quantity"] is None and r["price"] == 3.0


def test_ties_break_by_key(spark):
    table = k1_table(spark)
    apply(table, events_df(spark, [order("K3"), order("K2")]), t(1))
    assert [r["order_id"] for r in most_recent(table.read(), 2).collect()] == ["K2", "K3"]


def test_replayed_batch_gives_same_rows(spark):
    table = k1_table(spark)
    batch = events_df(spark, [order("K2", "Pending", 1.0), order("K2", "Completed", 2.0)])
    apply(table, batch, t(1))
    first = [r[:10] for r in rows(table)]
    apply(table, batch, t(2))
    assert [r[:10] for r in rows(table)] == first


def test_empty_batch_writes_nothing(spark):
    table = k1_table(spark)
    result = apply(table, events_df(spark, []), t(1))
    assert result.partitions == [] and table.read().first()["updated_time"] == local(t(0))


def test_repeated_and_null_key_rows_stay(spark):
    stored = [order("K1") + [t(0)], order("K1") + [t(0)], [None] * 10 + [t(0)]]
    table = new_table(spark, stored)
    apply(table, events_df(spark, [order("K1", "Shipped")]), t(1))
    got = rows(table)
    assert [r[8] for r in got if r[0] == "K1"] == ["Shipped", "Shipped"]
    assert sum(1 for r in got if r[0] is None) == 1


def test_only_touched_partitions_are_rewritten(spark):
    table = new_table(spark, [order("K1", category="A") + [t(0)], order("K9", category="Z") + [t(0)]])
    result = apply(table, events_df(spark, [order("K1", "Shipped", category="B"), order("K5", category="C")]), t(1))
    assert sorted(result.partitions) == [("A",), ("C",)]


def test_date_layout_keeps_row_in_its_partition(spark):
    table = new_table(spark, [order("K1") + [t(0)]], partition_by=("category", "order_date"))
    later = order("K1", "Shipped", category="B")
    later[7] = dt.date(2024, 2, 2)
    apply(table, events_df(spark, [later, order("K2", category=None)]), t(1))
    got = {r["order_id"]: r for r in table.read().collect()}
    assert got["K1"]["order_date"] == dt.date(2024, 1, 1) and got["K1"]["order_status"] == "Shipped"
    assert got["K2"]["category"] is None


def test_delete_empties_partition_and_keeps_null_keys(spark):
    table = new_table(spark, [order("K1", category="A") + [t(0)], order("K2", category="B") + [t(0)], [None] * 10 + [t(0)]])
    touched = delete_keys(table, spark.createDataFrame([("K1",), (" K2",), (None,)], "order_id STRING"))
    assert touched == [("A",)]
    assert sorted(r["order_id"] or "" for r in table.read().collect()) == ["", "K2"]


@pytest.mark.parametrize("seed", [1, 2])
def test_tracked_table_ignores_batch_cuts_and_order(spark, seed):
    """With log positions stored, any cut of the log into batches, applied in any order,
    gives the rows of applying every event in turn (apart from updated_time)."""
    rnd = random.Random(seed)
    statuses = ["Pending", "Processing", "Shipped", "Completed", "Cancelled", None]
    stored_keys = ["S1", "S2"]
    events = []
    for i in range(40):
        key = rnd.choice(["S1", "S2", "N1", "N2", "N3"])
        events.append(order(key, rnd.choice(statuses), float(rnd.randint(1, 9)), rnd.choice(["A", "B"])))
    stored = [order(k, "Completed", 5.0, "A") + [t(0)] for k in stored_keys]

    expected = {k: list(order(k, "Completed", 5.0, "A")) for k in stored_keys}
    for e in events:
        if e[0] not in expected:
            expected[e[0]] = list(e)
        expected[e[0]][8], expected[e[0]][9] = e[8], e[9]

    table = new_table(spark, stored, tracked=True)
    cuts = sorted(rnd.sample(range(1, len(events)), 4))
    bounds = list(zip([0] + cuts, cuts + [len(events)]))
    rnd.shuffle(bounds)
    for n, (lo, hi) in enumerate(bounds):
        apply(table, events_df(spark, events[lo:hi], lo), t(n + 1))
    lo, hi = bounds[0]
    apply(table, events_df(spark, events[lo:hi], lo), t(99))
    got = {r["order_id"]: list(r)[:10] for r in table.read().collect()}
    assert got == expected
    assert table.read().count() == len(expected)
    assert set(table.read().columns) == set(TABLE_COLUMNS) and len(ORDER_FIELDS) == 10


def test_late_first_event_moves_row_and_empties_old_partition(spark):
    """The key's first event arrives after a later one: its kept fields win, and the partition
    the row leaves, holding nothing else, ends up empty."""
    table = new_table(spark, [order("K1", category="A") + [t(0)]], tracked=True)
    apply(table, events_df(spark, [order("K2", "Shipped", 3.0, "x")], 20), t(1))
    result = apply(table, events_df(spark, [order("K2", "Pending", 2.0, "Y")], 10), t(2))
    assert sorted(result.partitions) == [("Y",), ("x",)]
    got = {r["order_id"]: r for r in table.read().collect()}
    assert len(got) == 2 and table.read().count() == 2
    k2 = got["K2"]
    assert (k2["category"], k2["price"], k2["order_status"], k2["updated_time"]) == ("Y", 2.0, "Shipped", local(t(1)))
    assert table.read().where("category = 'x'").count() == 0


def test_a_key_spread_over_log_partitions_takes_the_later_batch(spark):
    table = k1_table(spark, tracked=True)
    first = spark.createDataFrame([tuple(order("K1", "Pending")) + (3, 50)], EVENT_DDL)
    second = spark.createDataFrame([tuple(order("K1", "Completed")) + (0, 7)], EVENT_DDL)
    apply(table, first, t(1))
    apply(table, second, t(2))
    assert table.read().first()["order_status"] == "Completed"
    assert apply(table, second, t(3)).updated == 0
    assert table.read().first()["updated_time"] == local(t(2))


def test_two_threads_overwriting_lose_no_partition(spark):
    """One thread replaces a whole table while another replaces single partitions of a second one."""
    ws = new_workspace(spark, "threads")
    for name in ("whole", "parts"):
        spark.sql(f"CREATE TABLE {ws.table(name)} (n INT, category STRING) USING parquet PARTITIONED BY (category)")
    rows = spark.createDataFrame([(n, f"c{n}") for n in range(4)], "n INT, category STRING")
    overwrite_table(ws.table("parts"), rows)
    with ThreadPoolExecutor(2) as pool:
        tasks = [pool.submit(overwrite_table, ws.table("whole"), rows) for _ in range(5)]
        tasks += [pool.submit(overwrite_partitions, ws.table("parts"), rows.where(f"n = {n % 4}")) for n in range(5)]
        for task in tasks:
            task.result()
    assert spark.table(ws.table("parts")).count() == spark.table(ws.table("whole")).count() == 4


def test_a_merge_lists_many_partitions_in_few_tasks(spark):
    """A task per partition would make a merge into a table of thousands of partitions wait for its listing."""
    table = create_orders_table(spark, new_workspace(spark, "many_partitions").table("orders"), ("category", "order_date"))
    ids = spark.range(100).select(F.concat(F.lit("O"), "id").alias("order_id"), F.concat(F.lit("C"), "id").alias("category"))
    other = {c.name: F.lit(None).cast(c.dataType) for c in TABLE_SCHEMA if c.name not in ids.columns}
    orders = ids.withColumns(other)
    seed_orders(table, orders)
    changes = collapse_per_key(orders.withColumns({"order_status": F.lit("Shipped"), "at": F.lit(1)}), ["at"])
    context = spark.sparkContext
    context.setJobGroup("merge-many", "")
    try:
        assert upsert(table, changes, F.lit(T0)).updated == 100
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup("merge-many") for s in tracker.getJobInfo(j).stageIds]
    tasks = [info.numTasks for s in stages if (info := tracker.getStageInfo(s))]
    assert tasks and max(tasks) < 100
    assert table.read().where("order_status = 'Shipped'").count() == 100
