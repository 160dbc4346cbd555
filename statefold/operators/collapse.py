"""Collapse a batch of order events to one change per key.

Applying a key's events one at a time leaves the kept fields of its first event and the
overwritten fields of its last. The collapsed row carries exactly that, so one merge of the
collapsed batch equals applying every event in turn. Keeping only the last event would be
wrong: a new order takes its product, price and category from its first event.

The aggregation is a ``groupBy`` with ``min_by``/``max_by`` on the event position, so Spark
combines map-side before the shuffle and a hot key costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statefold.functions.schema import KEPT_FIELDS, ORDER_KEY, OVERWRITTEN_FIELDS


def position_of(order_by: list[str]) -> Column:
    """The event position as a struct, ordered field by field."""
    return F.struct(*[F.col(c) for c in order_by])


def supersedes(new: Column, old: Column) -> Column:
    """True when the event at log position ``new``, merged later, replaces the one at ``old``.

    Offsets order events of one log partition only; from another partition the later merge wins.
    """
    return (new["partition"] != old["partition"]) | (new["offset"] > old["offset"])


def precedes(new: Column, old: Column) -> Column:
    """True when ``new`` is an earlier event of the same log partition than ``old``."""
    return (new["partition"] == old["partition"]) & (new["offset"] < old["offset"])


def collapse_per_key(
    events: DataFrame,
    order_by: list[str],
    key: str = ORDER_KEY,
    kept: list[str] | None = None,
    overwritten: list[str] | None = None,
    together: list[str] | None = None,
) -> DataFrame:
    """One row per non-NULL key: kept fields from its first event, overwritten from its last.

    ``order_by`` names the columns that order a key's events (for example the log partition
    and offset). Copies of an event have the same position and do not change the result.
    With ``together`` only events that are equal in these columns are collapsed, for several batches at once.
    Returns ``key``, these columns, the kept and overwritten fields, ``first_position`` and
    ``last_position`` (structs of the ``order_by`` columns) and ``events``.
    """
    kept = KEPT_FIELDS if kept is None else kept
    overwritten = OVERWRITTEN_FIELDS if overwritten is None else overwritten
    pos = position_of(order_by)
    first = F.min_by(F.struct(*[F.col(c) for c in kept], pos.alias("p")), pos)
    last = F.max_by(F.struct(*[F.col(c) for c in overwritten], pos.alias("p")), pos)
    collapsed = (
        events.where(F.col(key).isNotNull())
        .groupBy(key, *(together or []))
        .agg(first.alias("_first"), last.alias("_last"), F.count(F.lit(1)).alias("events"))
    )
    return collapsed.select(
        key,
        *(together or []),
        *[F.col("_first")[c].alias(c) for c in kept],
        *[F.col("_last")[c].alias(c) for c in overwritten],
        F.col("_first")["p"].alias("first_position"),
        F.col("_last")["p"].alias("last_position"),
        "events",
    )


def collapse_batches(changes: DataFrame) -> DataFrame:
    """One change per key from the collapsed changes of several batches, as if they were merged in turn.

    ``changes`` has the columns of :func:`collapse_per_key` with ``batch_id`` and ``changed_at``, and one
    row per key and batch, so a key's list is never longer than the number of batches.
    """
    first = F.struct("batch_id", *KEPT_FIELDS, "first_position")
    last = F.struct("batch_id", *OVERWRITTEN_FIELDS, "last_position", "changed_at")

    def in_turn(side: Column, position: str, replaces) -> Column:
        steps = F.array_sort(F.collect_list(side))
        return F.reduce(
            steps, F.get(steps, F.lit(0)), lambda kept, new: F.when(replaces(new[position], kept[position]), new).otherwise(kept)
        )

    merged = changes.groupBy(ORDER_KEY).agg(
        in_turn(first, "first_position", precedes).alias("_first"), in_turn(last, "last_position", supersedes).alias("_last")
    )
    return merged.select(
        ORDER_KEY,
        *[F.col("_first")[c].alias(c) for c in [*KEPT_FIELDS, "first_position"]],
        *[F.col("_last")[c].alias(c) for c in [*OVERWRITTEN_FIELDS, "last_position", "changed_at"]],
    )
