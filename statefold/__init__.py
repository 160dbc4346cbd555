"""statefold: fold a keyed stream of JSON order events into a current-state table on Spark.

The package is a set of DataFrame transforms plus thin table, source and sink helpers:

- ``functions``  order schema, strict JSON decoding, date parsing, JSON encoding
- ``sources``    message-log readers (batch, stream, from offsets), upload parsing, topic sinks
- ``operators``  per-key collapse, key matching, upsert, delete, lookups, counts, top-k,
                 the per-category summary, checkpoint, offset and late-arrival analytics
- ``plans``      catalog tables (create, seed, partition rewrite, compaction) and the batch jobs
- ``streaming``  the ``foreachBatch`` ingest stream, its resume path and its batch metrics
"""

from statefold.functions.schema import ORDER_FIELDS, ORDER_SCHEMA, ORDER_TOPIC, TABLE_COLUMNS

__all__ = ["ORDER_FIELDS", "ORDER_SCHEMA", "ORDER_TOPIC", "TABLE_COLUMNS"]
