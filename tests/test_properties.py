"""Property: merging collapsed batches equals applying every event one at a time."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from statefold.functions.schema import ORDER_FIELDS, TABLE_SCHEMA
from statefold.operators.collapse import collapse_per_key
from statefold.operators.merge import merged_table

EVENT_DDL = (
    "order_id STRING, user_id STRING, product_id STRING, product_name STRING, category STRING, price DOUBLE, "
    "quantity INT, order_date DATE, order_status STRING, delivery_date DATE, partition INT, offset BIGINT"
)
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

event = st.tuples(
    st.sampled_from(["K1", "K2", "K3", "k1", "K1 ", None]),
    st.sampled_from(["Pending", "Shipped", "Completed", None]),
    st.sampled_from(["A", "B", None]),
    st.integers(1, 9),
    st.sampled_from([None, dt.date(2024, 1, 5), dt.date(2024, 2, 1)]),
)


def as_order(e):
    key, status, cat, price, delivery = e
    return (key, "U", f"P{price}", f"name {price}", cat, float(price), price, dt.date(2024, 1, 1), status, delivery)


def one_at_a_time(stored, events):
    rows = [dict(zip(ORDER_FIELDS, r[:10])) for r in stored]
    for e in events:
        o = dict(zip(ORDER_FIELDS, as_order(e)))
        if o["order_id"] is None:
            continue
        hits = [r for r in rows if r["order_id"] == o["order_id"]]
        if hits:
            for r in hits:
                r["order_status"], r["delivery_date"] = o["order_status"], o["delivery_date"]
        else:
            rows.append(o)
    return sorted((tuple(r[f] for f in ORDER_FIELDS) for r in rows), key=repr)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=st.lists(event, min_size=1, max_size=25), cuts=st.lists(st.integers(0, 25), max_size=3))
def test_collapsed_batches_equal_one_event_at_a_time(spark, events, cuts):
    stored = [("K1", "U0", "P0", "name 0", "A", 5.0, 1, dt.date(2023, 1, 1), "Completed", None, T0),
              ("K1", "U0", "P0", "name 0", "A", 5.0, 1, dt.date(2023, 1, 1), "Completed", None, T0),
              (None,) * 10 + (T0,)]
    table = spark.createDataFrame(stored, TABLE_SCHEMA)
    bounds = sorted({0, len(events), *[min(c, len(events)) for c in cuts]})
    for n, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        rows = [as_order(e) + (0, lo + i) for i, e in enumerate(events[lo:hi])]
        batch = spark.createDataFrame(rows, EVENT_DDL)
        changes = collapse_per_key(batch, ["partition", "offset"])
        merged = merged_table(table, changes, F.lit(T0 + dt.timedelta(minutes=n + 1)))
        # The test rows are few; rebuilding them keeps each step's plan short.
        table = spark.createDataFrame(merged.collect(), TABLE_SCHEMA)
    got = sorted((tuple(r[f] for f in ORDER_FIELDS) for r in table.collect()), key=repr)
    assert got == one_at_a_time(stored, events)
