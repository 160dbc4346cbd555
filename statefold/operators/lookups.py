"""Lookups, filters, counts and top-k over the stored orders table.

Keys and names compare as exact text (case, white space and Unicode form matter) and NULL never
matches, which is plain SQL equality. Probe sides (spot checks, delete requests) are small next
to the table; Spark's adaptive execution broadcasts them once their size is known.

Where both sides have a ``key_bucket`` (``OrdersTable.stored()`` and ``OrdersTable.with_bucket(probes)``),
lookups by order id read only the buckets that the probes fall into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statefold.functions.schema import KEY_BUCKET, ORDER_KEY, TABLE_COLUMNS


def bucket_of_both(probes: DataFrame, table: DataFrame) -> list[str]:
    return [KEY_BUCKET] if KEY_BUCKET in probes.columns and KEY_BUCKET in table.columns else []


def count_rows(df: DataFrame, alias: str = "row_count") -> DataFrame:
    """One row with the number of rows (0 for an empty input)."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def count_where(df: DataFrame, predicate, alias: str = "orderCount") -> DataFrame:
    """One row with the number of rows that pass ``predicate``."""
    return df.where(predicate).agg(F.count(F.lit(1)).alias(alias))


def most_recent(df: DataFrame, k: int = 20, time_col: str = "updated_time", key: str = ORDER_KEY) -> DataFrame:
    """The k most recently updated rows, newest first, ties broken by key (NULL keys last).

    ``orderBy(...).limit(k)`` plans as a top-k (TakeOrderedAndProject): each task keeps its k
    best rows and only those reach the final merge, so there is no full sort.
    """
    return df.orderBy(F.col(time_col).desc(), F.col(key).asc_nulls_last()).limit(k)


def lookup_by_key(probes: DataFrame, table: DataFrame, probe_id: str, key: str = ORDER_KEY) -> DataFrame:
    """Every pair of a probe and a stored row with the same key; the probe's id and the row."""
    on = [key, *bucket_of_both(probes, table)]
    p = probes.where(F.col(key).isNotNull()).select(probe_id, *on)
    return p.join(table, on, "inner").select(probe_id, *TABLE_COLUMNS)


def lookup_on(probes: DataFrame, table: DataFrame, probe_id: str, on: list[str]) -> DataFrame:
    """Every pair of a probe and a stored row equal on all ``on`` columns."""
    on = [*on, *bucket_of_both(probes, table)]
    p = probes.where(F.col(on[0]).isNotNull()).select(probe_id, *on)
    for c in on[1:]:
        p = p.where(F.col(c).isNotNull())
    return p.join(table, on, "inner").select(probe_id, *TABLE_COLUMNS)


def count_matches(probes: DataFrame, table: DataFrame, probe_id: str, on: list[str], alias: str = "orderCount") -> DataFrame:
    """For every probe, how many stored rows equal it on all ``on`` columns (0 when none).

    The table is first cut down to the probed values with a semi-join (the probe side is the
    small one), then aggregated per ``on`` value, so repeated rows and hot keys fold map-side
    and only matched rows reach the shuffle.
    """
    on = [*on, *bucket_of_both(probes, table)]
    wanted = probes.select(*on).dropna().distinct()
    counts = table.join(wanted, on, "left_semi").groupBy(*on).agg(F.count(F.lit(1)).alias("_n"))
    return probes.select(probe_id, *on).join(counts, on, "left").select(
        probe_id, F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias(alias)
    )


def keys_of_lists(requests: DataFrame, list_col: str, request_id: str | None = None, key: str = ORDER_KEY) -> DataFrame:
    """The non-NULL elements of every list, once per request (or once overall)."""
    cols = [request_id] if request_id else []
    exploded = requests.select(*cols, F.explode(list_col).alias(key)).where(F.col(key).isNotNull())
    return exploded.distinct()


def rows_in_lists(requests: DataFrame, table: DataFrame, list_col: str, request_id: str, key: str = ORDER_KEY) -> DataFrame:
    """For each request, the stored rows whose key is in its list (a repeated element once)."""
    return lookup_by_key(keys_of_lists(requests, list_col, request_id, key), table, request_id, key)


def duplicate_keys(table: DataFrame, key: str = ORDER_KEY) -> DataFrame:
    """Keys stored more than once: stored rows, distinct rows (NULLs equal) and, on every
    row, the number of NULL-key rows.

    Two aggregations, each with a map-side partial step: exact repeats fold first, then the
    key's distinct rows, so a hot key never lands in one task whole.
    """
    null_rows = table.where(F.col(key).isNull()).count()
    per_row = table.where(F.col(key).isNotNull()).groupBy(*TABLE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(key).agg(F.sum("_n").alias("stored_rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.where(F.col("stored_rows") > 1).select(
        key,
        F.col("stored_rows").cast("bigint"),
        F.col("distinct_rows").cast("bigint"),
        F.lit(null_rows).cast("bigint").alias("null_key_rows"),
    )
