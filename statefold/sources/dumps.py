"""Uploaded order files: each body is one multi-line JSON array of order objects.

A body counts when, after an optional leading byte-order mark and surrounding white space
(CR and LF included), it is one complete JSON array. Its elements are decoded exactly like
log messages; an element that is not an object gives all fields NULL. Other bodies (cut off,
a single object, invalid text) yield no rows and are reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statefold.functions.codec import (
    CORRUPT_COLUMN,
    RAW_ORDER_SCHEMA,
    STRICT_JSON_OPTIONS,
    is_one_value,
    iso_date,
    order_fields,
    parse_raw,
)
from statefold.functions.schema import DATE_FIELDS, ORDER_FIELDS

ELEMENTS = T.ArrayType(T.StringType())
VALUES = T.ArrayType(T.VariantType())
ARRAY_OPTIONS = {k: v for k, v in STRICT_JSON_OPTIONS.items() if k not in ("columnNameOfCorruptRecord", "mode")}


def cleaned_body(body: Column) -> Column:
    """Body without a leading byte-order mark and surrounding white space."""
    return F.regexp_replace(body, "^\\x{FEFF}?\\s+|^\\x{FEFF}|\\s+$", "")


def body_elements(body: Column) -> Column:
    """The array's elements as JSON text, or NULL when the body is not one complete array."""
    text = cleaned_body(body)
    shaped = text.startswith("[") & text.endswith("]") & is_one_value(text)
    texts = F.from_json(text, ELEMENTS, ARRAY_OPTIONS)
    # A string that holds an object's text reads like the object itself; its type tells them apart.
    values = F.coalesce(F.from_json(text, VALUES, ARRAY_OPTIONS), F.array().cast(VALUES))
    is_object = lambda v: F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(True))
    return F.when(shaped, F.zip_with(texts, values, lambda t, v: F.when(is_object(v), t)))


def parse_uploads(dumps: DataFrame, id_col: str = "dump_id", keep: list[str] | None = None) -> DataFrame:
    """One row per element of every complete array: the upload id, ``item_index`` (0-based)
    and the ten decoded order fields. ``keep`` carries upload columns along."""
    keep = keep or []
    items = dumps.select(id_col, *keep, F.posexplode(body_elements(F.col("body"))).alias("item_index", "_elem"))
    parsed = items.select(id_col, *keep, "item_index", F.col("_elem").alias("_text"), parse_raw(F.col("_elem")).alias("_raw"))
    return parsed.select(
        id_col, *keep, F.col("item_index").cast("int"), *order_fields(F.col("_raw"), F.col("_text"))
    )


def rejected_uploads(dumps: DataFrame, id_col: str = "dump_id") -> DataFrame:
    """Uploads whose body is not one complete JSON array, with the reason."""
    text = cleaned_body(F.col("body"))
    reason = (
        F.when(F.col("body").isNull(), F.lit("empty upload"))
        .when(text.startswith("{"), F.lit("a single object, not an array"))
        .when(~text.startswith("["), F.lit("not a JSON array"))
        .otherwise(F.lit("cut off or invalid JSON array"))
    )
    return dumps.where(body_elements(F.col("body")).isNull()).select(id_col, "file_name", reason.alias("reason"))


def read_order_files(spark: SparkSession, path: str) -> DataFrame:
    """Order files on storage, each one multi-line JSON array of orders, read with Spark's
    JSON reader: one row per element with the ten typed fields and the source file.

    Files that do not parse (cut off, invalid) yield a single row with every field NULL and
    ``corrupt`` set; callers report and drop those with :func:`split_corrupt_files`.
    """
    opts = {**STRICT_JSON_OPTIONS, "multiLine": "true"}
    raw = spark.read.schema(RAW_ORDER_SCHEMA).options(**opts).json(path)
    cols = [iso_date(F.col(f)).alias(f) if f in DATE_FIELDS else F.col(f) for f in ORDER_FIELDS]
    return raw.select(
        F.input_file_name().alias("file_name"), *cols, F.col(CORRUPT_COLUMN).isNotNull().alias("corrupt")
    )


def split_corrupt_files(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(order rows, names of files that did not parse as a whole)."""
    whole_file_failure = F.col("corrupt")
    for f in ORDER_FIELDS:
        whole_file_failure = whole_file_failure & F.col(f).isNull()
    return rows.where(~whole_file_failure).drop("corrupt"), rows.where(whole_file_failure).select("file_name").distinct()
