"""Strict JSON decoding and encoding of order events, as JVM-side column expressions.

Decoding rules (one payload is one JSON object with the ten order fields):

- Field names match exactly; wrong-case names and unknown fields are ignored.
- A field is NULL when missing, JSON null or mistyped: ``quantity`` must be a JSON integer in
  the INT range, ``price`` a JSON number (an integer becomes a double).
- A number for a string field becomes its text; strings are kept exactly, untrimmed.
- Dates are ``yyyy-MM-dd``, optionally followed by ``T`` and a time of day that is dropped. Other
  layouts, impossible dates and ``''`` give NULL.
- A NULL, empty or non-object payload (invalid, truncated, single-quoted, an array, a bare
  value) gives all ten fields NULL. One mistyped field leaves the others intact.

Everything runs inside ``from_json`` and built-in expressions, so decoding stays in whole-stage
codegen. Jackson's lenient options (single quotes, NaN/Infinity) are switched off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statefold.functions.schema import DATE_FIELDS, ORDER_FIELD_SPECS, ORDER_FIELDS

CORRUPT_COLUMN = "_corrupt_record"

# Jackson options that make Spark's JSON reader reject what strict JSON rejects.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
}

# yyyy-MM-dd, optionally followed by 'T' and a time of day, with or without a zone.
ISO_DATE_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?\z"
)

# Appended to a text to see that nothing of it is left after its first JSON value.
END_MARKER = "end of the text"

# The wire schema: dates arrive as text and are parsed by iso_date(), so that only the
# strict layout is accepted (Spark's own date fallback also takes '2026-3-5' or '2026-03').
RAW_ORDER_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType() if n in DATE_FIELDS else t, True) for n, t, _ in ORDER_FIELD_SPECS]
    + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)]
)

# Same field names, every value kept as a variant: used to tell a JSON string from other types.
VARIANT_DATE_SCHEMA = T.StructType(
    [T.StructField(n, T.VariantType(), True) for n in DATE_FIELDS]
    + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)]
)


def payload_text(value: Column) -> Column:
    """Message payload bytes as UTF-8 text."""
    return value.cast("string")


def iso_date(text: Column) -> Column:
    """Date from ``yyyy-MM-dd`` text with an optional ``T`` time part; NULL otherwise."""
    return F.when(
        text.rlike(ISO_DATE_PATTERN),
        F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"),
    )


def parse_raw(text: Column) -> Column:
    """Parse text into the wire struct, with the corrupt-record column filled on any error."""
    return F.from_json(text, RAW_ORDER_SCHEMA, STRICT_JSON_OPTIONS)


def is_one_value(text: Column) -> Column:
    """True when the text is one complete JSON value and nothing else.

    Spark's JSON functions ignore what follows the first value. Here the text and a marker are read as the
    two elements of an array, which only works if the text is exactly one value.
    """
    options = {k: v for k, v in STRICT_JSON_OPTIONS.items() if k not in ("columnNameOfCorruptRecord", "mode")}
    both = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARKER}"]')), T.ArrayType(T.StringType()), options)
    return F.coalesce((F.size(both) == 2) & (F.try_element_at(both, F.lit(2)) == END_MARKER), F.lit(False))


def is_one_object(text: Column) -> Column:
    """True when the text is one JSON object, white space around it aside."""
    return F.coalesce(text.rlike(r"^\s*\{"), F.lit(False)) & is_one_value(text)


def order_fields(raw: Column, text: Column) -> list[Column]:
    """The ten typed order columns from a parsed wire struct.

    ``text`` guards payloads that Jackson reads as nothing (white space only) or only in part.
    """
    is_object = is_one_object(text)
    cols = []
    for name in ORDER_FIELDS:
        value = raw[name]
        if name in DATE_FIELDS:
            value = iso_date(value)
        cols.append(F.when(is_object, value).alias(name))
    return cols


def decode_orders(df, value_col: str = "value", keep: list[str] | None = None):
    """Decode a binary or string payload column into the ten order columns.

    ``keep`` lists input columns carried through in front of the order fields.
    """
    keep = keep or []
    text = payload_text(F.col(value_col))
    parsed = df.select(*keep, text.alias("_text"), parse_raw(text).alias("_raw"))
    return parsed.select(*keep, *order_fields(F.col("_raw"), F.col("_text")))


def corrupt_flag(raw: Column, text: Column) -> Column:
    """True when a non-empty payload fails the strict decoder.

    Flagged: not one strict JSON object, or a present, non-null field of the wrong type
    (quantity not an INT, price not a number, a date not in the strict layout).
    """
    bad_dates = [raw[d].isNotNull() & iso_date(raw[d]).isNull() for d in DATE_FIELDS]
    return (
        ~is_one_object(text)
        | raw.isNull()
        | raw[CORRUPT_COLUMN].isNotNull()
        | bad_dates[0]
        | bad_dates[1]
    )


def json_string_or_null(variant: Column) -> Column:
    """The JSON string value of a variant, NULL when it is missing, null or not a string."""
    return F.when(F.schema_of_variant(variant) == F.lit("STRING"), F.variant_get(variant, "$", "string"))


def date_texts(text: Column) -> Column:
    """Struct with the two date fields as variants, for auditing their JSON types."""
    return F.from_json(text, VARIANT_DATE_SCHEMA, STRICT_JSON_OPTIONS)


def is_strict_object(parsed_variant_struct: Column, text: Column) -> Column:
    """True when the payload parsed as one JSON object (variant fields never mistype)."""
    return (
        is_one_object(text)
        & parsed_variant_struct.isNotNull()
        & parsed_variant_struct[CORRUPT_COLUMN].isNull()
    )


def encode_order_json(fields: list[str] | None = None) -> Column:
    """One JSON object per row with the non-NULL order fields; dates as ``yyyy-MM-dd``."""
    fields = fields or ORDER_FIELDS
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"dateFormat": "yyyy-MM-dd", "ignoreNullFields": "true"})
