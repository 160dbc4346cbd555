"""Structured Streaming: the ``foreachBatch`` ingest stream, its resume path and metrics."""
