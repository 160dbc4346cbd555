"""Delete rows by key from a partitioned orders table.

Only partitions that lose rows are rewritten; partitions the delete leaves empty are emptied
with a static overwrite, because a dynamic overwrite skips partitions it writes no row into.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statefold.functions.schema import ORDER_KEY
from statefold.plans.tables import OrdersTable, empty_partitions, overwrite_partitions, rows_of_partitions


def without_keys(table: DataFrame, keys: DataFrame, key: str = ORDER_KEY) -> DataFrame:
    """Rows whose key is not among ``keys``; NULL-key rows always stay."""
    return table.join(keys.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti")


def delete_in_place(table: OrdersTable, keys: DataFrame) -> None:
    """Delete the keys' rows with one DELETE statement, which the table's format commits as a whole."""
    view = f"statefold_deleted_{uuid.uuid4().hex[:12]}"
    keys.createOrReplaceTempView(view)
    try:
        table.spark.sql(f"DELETE FROM {table.name} WHERE {ORDER_KEY} IN (SELECT {ORDER_KEY} FROM {view})")
    finally:
        table.spark.catalog.dropTempView(view)


def delete_keys(table: OrdersTable, keys: DataFrame, key: str = ORDER_KEY) -> list[tuple]:
    """Remove every stored row whose key is in ``keys``, in place where the table's format can.

    Returns the partitions that lose rows.
    """
    spark = table.spark
    pcols = list(table.partition_by)
    stored = table.stored()
    doomed_keys = keys.select(key).where(F.col(key).isNotNull()).distinct()
    places = table.with_bucket(doomed_keys.withColumnRenamed(key, ORDER_KEY))
    hit = stored.select(ORDER_KEY, *pcols).join(places, table.join_columns, "left_semi")
    touched = [tuple(r[p] for p in pcols) for r in hit.select(*pcols).distinct().collect()]
    if not touched:
        return []
    if table.row_level:
        delete_in_place(table, places)
        return touched
    remaining = without_keys(rows_of_partitions(table, touched), places)
    survivors = {tuple(r[p] for p in pcols) for r in remaining.select(*pcols).distinct().collect()}
    overwrite_partitions(table.name, remaining, table.partition_by, len(touched))
    empty_partitions(spark, table.name, table.partition_by, [t for t in touched if t not in survivors])
    return touched
