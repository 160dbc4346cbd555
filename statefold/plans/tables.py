"""Catalog tables for current-state orders and staged batches, on Spark's own writers.

The orders table is a Parquet catalog table partitioned by ``category`` and then by ``key_bucket``,
a hash of the order id (or by ``order_date``). A batch of few keys then touches few buckets, and a
lookup by key reads one bucket of each category. Changes rewrite whole partitions with dynamic partition overwrite: Spark
writes the new files to a staging folder and swaps each touched partition only once every task
has finished, so a failed or retried task never leaves half a partition behind. The swap
itself assumes one writer and is not atomic across partitions. Table formats that change rows in place
(Iceberg, Delta) have atomic commits; with ``spark.statefold.tableFormat`` set to one of them, orders tables
are created in it, and merges and deletes are single statements.

A table may carry two bookkeeping columns, ``first_position`` and ``last_position``: the log
positions of the events that set its kept and its overwritten fields. With them a late or
replayed event changes nothing, so the result does not depend on how the log is cut into
batches or in which order the batches arrive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statefold.functions.schema import KEY_BUCKET, ORDER_FIELDS, ORDER_KEY, PARTITION_COLUMN, TABLE_COLUMNS, column_ddl
from statefold.plans.workspace import session_conf

POSITION_DDL = "STRUCT<partition: INT, offset: BIGINT>"
TRACKING_COLUMNS = ["first_position", "last_position"]
DYNAMIC_OVERWRITE = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
# Property of an orders table with key buckets: how many there are.
BUCKETS_PROPERTY = "statefold.key_buckets"
FORMAT_SETTING = "spark.statefold.tableFormat"
ROW_LEVEL_FORMATS = {"iceberg", "delta"}
FILES_PER_TASK = 100
# Up to so many partitions are named one by one in a filter.
MOST_NAMED = 500
# Tasks that list a table's partitions together. By default each partition has a task of its own, which
# takes far longer than the listing.
LISTING_TASKS = 32
STATIC_OVERWRITE = {"spark.sql.sources.partitionOverwriteMode": "static"}


@dataclass(frozen=True)
class OrdersTable:
    """A current-state orders table in the session catalog."""

    spark: SparkSession
    name: str
    partition_by: tuple[str, ...] = (PARTITION_COLUMN,)
    tracked: bool = False
    key_buckets: int = 1
    format: str = "parquet"

    @property
    def row_level(self) -> bool:
        """Whether the table's format supports MERGE and DELETE."""
        return self.format in ROW_LEVEL_FORMATS

    def stored(self) -> DataFrame:
        """All stored columns, bookkeeping included, in table order."""
        return self.spark.table(self.name)

    def read(self) -> DataFrame:
        """The eleven order columns in declaration order."""
        return self.stored().select(*TABLE_COLUMNS)

    def refresh(self) -> DataFrame:
        """Drop cached file listings so rows another writer committed become visible."""
        self.spark.catalog.refreshTable(self.name)
        return self.read()

    def with_bucket(self, rows: DataFrame, key: str = ORDER_KEY) -> DataFrame:
        """``rows`` with the bucket their key is in, for joins with the table that skip other buckets.

        Rows without a key go. Spark prunes partitions by a join only where the other side has a filter
        that may drop rows, which a plain NOT NULL check does not count as; hence the comparison.
        """
        present = rows.where(F.col(key) >= F.lit(""))
        return present.withColumn(KEY_BUCKET, key_bucket(self.key_buckets, key)) if KEY_BUCKET in self.partition_by else present

    @property
    def join_columns(self) -> list[str]:
        """The columns that tell where an order is: its id and, if the table has buckets, the bucket."""
        return [ORDER_KEY, *[c for c in self.partition_by if c == KEY_BUCKET]]

    @property
    def columns(self) -> list[str]:
        return self.stored().columns

    def time_type(self):
        return self.stored().schema["updated_time"].dataType


def key_bucket(buckets: int, key: str = ORDER_KEY) -> Column:
    """The bucket of an order id."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def create_orders_table(
    spark: SparkSession,
    name: str,
    partition_by: tuple[str, ...] = (PARTITION_COLUMN,),
    tracked: bool = False,
    time_type: str = "TIMESTAMP",
    key_buckets: int = 4,
) -> OrdersTable:
    """``CREATE TABLE IF NOT EXISTS`` the orders table; an existing table is left as it is.

    With ``key_bucket`` among the partition columns, ids are dealt to ``key_buckets`` buckets, for good. Choose
    the number so that a bucket of a large category is still a few large files.
    """
    extra = ""
    bucketed = KEY_BUCKET in partition_by
    table_format = spark.conf.get(FORMAT_SETTING, "parquet").lower()
    if tracked:
        extra = (
            f",\n  first_position {POSITION_DDL} COMMENT 'Log position behind the kept fields'"
            f",\n  last_position {POSITION_DDL} COMMENT 'Log position behind status and delivery date'"
        )
    if bucketed:
        extra += f",\n  {KEY_BUCKET} INT COMMENT 'Hash of the order id'"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (\n  {column_ddl(True, time_type)}{extra}\n)\n"
        f"USING {table_format}\nPARTITIONED BY ({', '.join(partition_by)})"
        + (f"\nTBLPROPERTIES ('{BUCKETS_PROPERTY}' = '{key_buckets}')" if bucketed else "")
    )
    existing_tracked = all(c in spark.table(name).columns for c in TRACKING_COLUMNS)
    if bucketed:
        key_buckets = int(table_property(spark, name, BUCKETS_PROPERTY) or key_buckets)
    return OrdersTable(spark, name, tuple(partition_by), existing_tracked, key_buckets if bucketed else 1, table_format)


def table_property(spark: SparkSession, table: str, key: str) -> str | None:
    found = spark.sql(f"SHOW TBLPROPERTIES {table}").where(F.col("key") == key).first()
    return found["value"] if found else None


def create_staging_table(spark: SparkSession, name: str, positions: bool = False) -> None:
    """``CREATE TABLE IF NOT EXISTS`` the staging table: the ten order fields, partitioned by
    category, and with ``positions`` the source message's log position."""
    extra = ""
    if positions:
        extra = (
            ",\n  log_partition INT COMMENT 'Log partition of the source message'"
            ",\n  log_offset BIGINT COMMENT 'Log offset of the source message'"
        )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (\n  {column_ddl(False)}{extra}\n)\n"
        f"USING parquet\nPARTITIONED BY ({PARTITION_COLUMN})"
    )


def normalized_category(col: Column | None = None) -> Column:
    """Category with '' read as NULL, as a partition value stores it."""
    c = F.col(PARTITION_COLUMN) if col is None else col
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def aligned(df: DataFrame, table: str, spark: SparkSession) -> DataFrame:
    """Columns in the table's own order; ``insertInto`` is positional."""
    return df.select(*spark.table(table).columns)


def seed_orders(table: OrdersTable, rows: DataFrame) -> None:
    """Append existing order rows (eleven columns) to the table, one file set per partition."""
    df = rows.select(*TABLE_COLUMNS).withColumn(PARTITION_COLUMN, normalized_category())
    df = df.withColumn("updated_time", F.col("updated_time").cast(table.time_type()))
    for c in TRACKING_COLUMNS:
        if table.tracked:
            df = df.withColumn(c, F.lit(None).cast(POSITION_DDL))
    if KEY_BUCKET in table.partition_by:
        df = df.withColumn(KEY_BUCKET, key_bucket(table.key_buckets))
    aligned(rebalanced(df, table.partition_by), table.name, table.spark).write.insertInto(table.name)


def rebalanced(rows: DataFrame, partition_by: tuple[str, ...] | list[str], tasks: int = 0) -> DataFrame:
    """Rows clustered by partition values before a write, so each partition gets few files,
    and sorted by key inside each file.

    The ``rebalance`` hint lets adaptive execution split a large partition over several tasks
    and merge small ones, so a hot category is not written by one task. Sorting by key keeps
    each row group's key range narrow, so key lookups prune row groups by their statistics.
    """
    keys = [*partition_by, ORDER_KEY] if ORDER_KEY in rows.columns else list(partition_by)
    return rows.hint("rebalance", *([tasks] if tasks else []), *partition_by).sortWithinPartitions(*keys)


def append_rows(table: str, rows: DataFrame) -> None:
    """Add rows to the table, whatever order their columns are in."""
    aligned(rows, table, rows.sparkSession).write.insertInto(table)


def overwrite_partitions(table: str, rows: DataFrame, partition_by=None, partitions: int = 0) -> None:
    """Replace exactly the partitions that ``rows`` holds values for; others stay untouched.

    Give their number when there may be very many. Opening a file takes longer than writing a few rows
    into it, so the files are then spread over tasks by number, even if all rows would fit one task.
    """
    settings = dict(DYNAMIC_OVERWRITE)
    tasks = partitions // FILES_PER_TASK
    if tasks > 1:
        settings["spark.sql.adaptive.coalescePartitions.enabled"] = "false"
    if partition_by:
        rows = rebalanced(rows, partition_by, tasks if tasks > 1 else 0)
    with session_conf(rows.sparkSession, settings):
        aligned(rows, table, rows.sparkSession).write.mode("overwrite").insertInto(table)


def list_files(spark: SparkSession, table: str) -> None:
    """Have Spark list the table's files in a few tasks. It keeps the list until the table changes, so later reads need not."""
    with session_conf(spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(LISTING_TASKS)}):
        spark.table(table).first()


def overwrite_table(table: str, rows: DataFrame) -> None:
    """Replace all rows of the table, every partition included."""
    with session_conf(rows.sparkSession, STATIC_OVERWRITE):
        aligned(rows, table, rows.sparkSession).write.mode("overwrite").insertInto(table)


def _sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"DATE'{value.isoformat()}'" if hasattr(value, "isoformat") else repr(value)


def empty_partitions(spark: SparkSession, table: str, partition_by: tuple[str, ...], values: list[tuple]) -> None:
    """Remove all rows of the given partitions with a static ``INSERT OVERWRITE`` of no rows."""
    if not values:
        return
    data_cols = [c for c in spark.table(table).columns if c not in partition_by]
    schema = spark.table(table).select(*data_cols).schema
    view = f"_statefold_empty_{abs(hash(table)) % 10**8}"
    spark.createDataFrame([], schema).createOrReplaceTempView(view)
    for vals in values:
        spec = ", ".join(f"{c} = {_sql_literal(v)}" for c, v in zip(partition_by, vals))
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({spec}) SELECT {', '.join(data_cols)} FROM {view}")
    spark.catalog.dropTempView(view)


def partition_predicate(partition_by: tuple[str, ...], values: list[tuple]) -> Column:
    """Null-safe predicate selecting the listed partitions, for partition pruning."""
    if len(partition_by) == 1:
        plain = sorted({v[0] for v in values if v[0] is not None})
        pred = F.col(partition_by[0]).isin(plain) if plain else F.lit(False)
        if any(v[0] is None for v in values):
            pred = pred | F.col(partition_by[0]).isNull()
        return pred
    head, rest = partition_by[0], partition_by[1:]
    groups: dict = {}
    for v in values:
        groups.setdefault(v[0], []).append(v[1:])
    pred = F.lit(False)
    for h, tails in groups.items():
        pred = pred | (F.col(head).eqNullSafe(F.lit(h)) & partition_predicate(rest, tails))
    return pred


def rows_of_partitions(table: OrdersTable, values: list[tuple]) -> DataFrame:
    """The stored rows of the listed partitions."""
    stored, pcols = table.stored(), table.partition_by
    if len(values) <= MOST_NAMED:
        return stored.where(partition_predicate(pcols, values))
    # A filter that names thousands of partitions takes longer to plan than reading their neighbours.
    listed = table.spark.createDataFrame(values, stored.select(*[F.col(c).alias(f"_{c}") for c in pcols]).schema)
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in pcols]
    near = stored.where(partition_predicate(pcols[:1], [v[:1] for v in values]))
    return near.join(F.broadcast(listed), same, "left_semi")


def compact_table(spark: SparkSession, table: OrdersTable, rows_per_file: int = 1_000_000) -> int:
    """Rewrite every partition into few large files, rows unchanged.

    Range partitioning on the partition columns and the key spreads a large partition over
    several tasks (so a hot category is not one task) while each task writes one file per
    partition it holds. Returns the number of write tasks.
    """
    stored = table.stored()
    n = max(1, -(-stored.count() // rows_per_file))
    rows = stored.repartitionByRange(n, *table.partition_by, "order_id")
    overwrite_partitions(table.name, rows)
    return n

