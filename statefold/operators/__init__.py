"""DataFrame -> DataFrame operators: collapse, key matching, upsert, delete, lookups, counts,
top-k, checkpoint and offset analytics, and keyed sequencing."""
