"""Key matching and the partial-column upsert of a collapsed batch into the orders table.

Rules (keys compare as exact text; NULL never matches):

- A key not in the table adds one row: the collapsed row's ten fields and ``updated_time``.
- Every stored row of a known key takes the key's ``order_status`` and ``delivery_date``,
  NULLs included, and ``updated_time``; its other columns stay, whatever the batch carries.
- All other rows, repeated and NULL-key rows included, stay as they are.

On a table with bookkeeping positions a change only applies when it is newer than what the
row already holds, so replays and late arrivals are no-ops. Offsets only compare within one log
partition; between partitions the change that is merged later wins.

On a table with key buckets the batch's buckets are the only ones probed and rewritten.

The upsert first probes the table's key column with the batch keys, learns which partitions
hold rows that change, and rewrites only those. The batch is cached before it is joined, so
Spark knows its exact size and broadcasts it only when it is small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statefold.functions.schema import KEPT_FIELDS, KEY_BUCKET, ORDER_KEY, OVERWRITTEN_FIELDS, TABLE_COLUMNS
from statefold.operators.collapse import precedes, supersedes
from statefold.plans.tables import (
    MOST_NAMED,
    TRACKING_COLUMNS,
    OrdersTable,
    empty_partitions,
    key_bucket,
    list_files,
    normalized_category,
    overwrite_partitions,
    rows_of_partitions,
)


def classify_keys(source: DataFrame, target: DataFrame, key: str = ORDER_KEY) -> DataFrame:
    """Each distinct non-NULL key of either side as 'matched', 'source_only' or 'target_only',
    with its row count on each side (0 when absent)."""
    s = source.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("source_rows"))
    t = target.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("target_rows"))
    both = s.join(t, key, "full")
    return both.select(
        key,
        F.when(F.col("source_rows").isNotNull() & F.col("target_rows").isNotNull(), F.lit("matched"))
        .when(F.col("source_rows").isNotNull(), F.lit("source_only"))
        .otherwise(F.lit("target_only"))
        .alias("match_class"),
        F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce("target_rows", F.lit(0)).cast("bigint").alias("target_rows"),
    )


def _all(*conds: Column) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def _prefixed(changes: DataFrame, at: Column, key_buckets: int = 1) -> DataFrame:
    """The changes with every column but the key prefixed, and the time each is made at."""
    cols = KEPT_FIELDS + OVERWRITTEN_FIELDS + TRACKING_COLUMNS
    return changes.select(
        F.col(ORDER_KEY), *[F.col(c).alias(f"c_{c}") for c in cols], at.alias("c_updated_time")
    ).withColumns({"c_category": normalized_category(F.col("c_category")), f"c_{KEY_BUCKET}": key_bucket(key_buckets)})


def _guards(tracked: bool) -> tuple[Column, Column]:
    """(take_last, take_first) for a stored row joined with its change."""
    hit = F.col("c_last_position").isNotNull()
    if not tracked:
        return hit, F.lit(False)
    take_last = hit & (F.col("last_position").isNull() | supersedes(F.col("c_last_position"), F.col("last_position")))
    take_first = hit & F.col("first_position").isNotNull() & precedes(F.col("c_first_position"), F.col("first_position"))
    return take_last, take_first


def _updates(tracked: bool, columns: list[str]) -> dict[str, Column]:
    """What the update rules make of each column of a stored row that is joined with its (prefixed) change."""
    take_last, take_first = _guards(tracked)
    out = {}
    for c in columns:
        if tracked and (c in KEPT_FIELDS or c == "first_position"):
            out[c] = F.when(take_first, F.col(f"c_{c}")).otherwise(F.col(c))
        elif c in OVERWRITTEN_FIELDS or c in ("updated_time", "last_position"):
            out[c] = F.when(take_last, F.col(f"c_{c}")).otherwise(F.col(c))
    return out


def _apply(joined: DataFrame, tracked: bool, columns: list[str]) -> DataFrame:
    """Stored rows left-joined with their (prefixed) change, after the update rules."""
    updates = _updates(tracked, columns)
    return joined.select(*[updates.get(c, F.col(c)).alias(c) for c in columns])


def merge_in_place(table: OrdersTable, changes: DataFrame) -> None:
    """Apply the (prefixed) changes with one MERGE statement, which the table's format commits as a whole."""
    take_last, take_first = _guards(table.tracked)
    source = changes.withColumnRenamed(ORDER_KEY, f"c_{ORDER_KEY}")
    (
        source.mergeInto(table.name, _all(*[F.col(c) == F.col(f"c_{c}") for c in table.join_columns]))
        .whenMatched(take_last | take_first)
        .update(_updates(table.tracked, table.columns))
        .whenNotMatched()
        .insert({c: F.col(f"c_{c}") for c in table.columns})
        .merge()
    )


def _inserts(new: DataFrame, columns: list[str]) -> DataFrame:
    return new.select(*[F.col(c) if c == ORDER_KEY else F.col(f"c_{c}").alias(c) for c in columns])


def updated_rows(stored: DataFrame, changes: DataFrame, at: Column, tracked: bool = False) -> DataFrame:
    """Stored rows whose key is in the batch, as they are after the upsert."""
    return _apply(stored.join(_prefixed(changes, at), ORDER_KEY, "inner"), tracked, stored.columns)


def inserted_rows(stored: DataFrame, changes: DataFrame, at: Column) -> DataFrame:
    """One row per batch key absent from the table, built from its collapsed change."""
    new = _prefixed(changes, at).join(stored.select(ORDER_KEY), ORDER_KEY, "left_anti")
    return _inserts(new, TABLE_COLUMNS)


def merged_table(stored: DataFrame, changes: DataFrame, at: Column, tracked: bool = False) -> DataFrame:
    """The whole table after the upsert, as one declarative plan that writes nothing.

    ``at`` is evaluated on the changes, so each may carry its own time.
    """
    c = _prefixed(changes, at)
    kept_rows = _apply(stored.join(c, ORDER_KEY, "left"), tracked, stored.columns)
    new = c.join(stored.select(ORDER_KEY), ORDER_KEY, "left_anti")
    return kept_rows.unionByName(_inserts(new, stored.columns))


@dataclass
class UpsertResult:
    inserted: int
    updated: int
    partitions: list[tuple]


def _effects(new: DataFrame, flagged: DataFrame, moves: Column, pcols: list[str]) -> DataFrame:
    """Per partition: rows updated and inserted, and rows that move out of it or into it."""
    names = ("updated", "inserted", "moved_out", "moved_in")

    def effect(rows: DataFrame, prefix: str, **counts: Column) -> DataFrame:
        return rows.select(
            *[F.col(f"{prefix}{p}").alias(p) for p in pcols], *[counts.get(n, F.lit(0)).alias(n) for n in names]
        )

    one = F.lit(1)
    parts = (
        effect(flagged.where("_take_last OR _take_first"), "", updated=one, moved_out=moves.cast("int"))
        .unionByName(effect(flagged.where(moves), "c_", moved_in=one))
        .unionByName(effect(new, "c_", inserted=one))
    )
    return parts.groupBy(*pcols).agg(*[F.sum(n).alias(n) for n in names])


def upsert(table: OrdersTable, changes: DataFrame, at: Column) -> UpsertResult:
    """Merge a collapsed batch (one row per key) into ``table``: in place where its format can, else
    rewriting only the partitions that hold changed or new rows. An empty or no-op batch writes nothing.

    ``at`` is evaluated on the changes, so each may carry its own time.
    """
    stored = table.stored()
    pcols = list(table.partition_by)
    c = _prefixed(changes, at.cast(table.time_type()), table.key_buckets).persist(StorageLevel.MEMORY_AND_DISK)
    present = None
    try:
        if not c.count():
            return UpsertResult(0, 0, [])
        list_files(table.spark, table.name)
        probe = table.with_bucket(c.select(ORDER_KEY, "c_last_position", "c_first_position", *[f"c_{p}" for p in pcols]))
        keys = stored.select(ORDER_KEY, *pcols, *(TRACKING_COLUMNS if table.tracked else []))
        present = keys.join(probe, table.join_columns, "inner").persist(StorageLevel.MEMORY_AND_DISK)
        take_last, take_first = _guards(table.tracked)
        flagged = present.select("*", take_last.alias("_take_last"), take_first.alias("_take_first"))
        moves = F.col("_take_first") & ~_all(*[F.col(p).eqNullSafe(F.col(f"c_{p}")) for p in pcols])
        new = c.join(present.select(ORDER_KEY), ORDER_KEY, "left_anti")
        effects = {tuple(r[p] for p in pcols): r for r in _effects(new, flagged, moves, pcols).collect()}
        touched = list(effects)
        if not touched:
            return UpsertResult(0, 0, [])
        result = UpsertResult(sum(r["inserted"] for r in effects.values()), sum(r["updated"] for r in effects.values()), touched)
        if table.row_level:
            merge_in_place(table, c)
            return result
        # A partition whose rows all move out, and which gains none, gets no output row; a
        # dynamic overwrite would leave its old files, so it is emptied explicitly.
        emptied = [p for p, r in effects.items() if r["moved_out"] and not r["inserted"] and not r["moved_in"]]
        if emptied:
            moved = flagged.where(moves).select(ORDER_KEY)
            left = rows_of_partitions(table, emptied).join(moved, ORDER_KEY, "left_anti")
            kept = {tuple(r) for r in left.select(*pcols).distinct().collect()}
            emptied = [p for p in emptied if p not in kept]
        rows = rows_of_partitions(table, touched).join(c, ORDER_KEY, "left")
        out = _apply(rows, table.tracked, stored.columns).unionByName(_inserts(new, stored.columns))
        overwrite_partitions(table.name, out, table.partition_by, len(touched))
        empty_partitions(table.spark, table.name, table.partition_by, emptied)
        if len(touched) > MOST_NAMED:
            list_files(table.spark, table.name)
        return result
    finally:
        for df in (present, c):
            if df is not None:
                df.unpersist()
