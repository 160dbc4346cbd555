-- Lag of the stopped stream behind the log, per partition.
WITH pos AS (
  SELECT topic, "partition",
         max(CASE WHEN committed THEN batch_id END) AS committed_batch,
         count(*) AS batches,
         arg_min(start_offset, batch_id) AS first_start
  FROM checkpoint_log GROUP BY topic, "partition"
),
pos2 AS (
  SELECT p.*, COALESCE((SELECT c.end_offset FROM checkpoint_log c WHERE c.topic = p.topic AND c."partition" = p."partition" AND c.batch_id = p.committed_batch AND c.committed), p.first_start) AS resume_offset,
         (SELECT max(c.batch_id) FROM checkpoint_log c WHERE c.topic = p.topic AND c."partition" = p."partition" AND NOT c.committed
            AND (p.committed_batch IS NULL OR c.batch_id > p.committed_batch)) AS pending_batch
  FROM pos p
)
SELECT p.topic, p."partition", p.resume_offset::BIGINT AS resume_offset,
       COALESCE((SELECT max(l."offset") + 1 FROM order_log l WHERE l.topic = p.topic AND l."partition" = p."partition"), p.resume_offset)::BIGINT AS log_end_offset,
       GREATEST(COALESCE((SELECT max(l."offset") + 1 FROM order_log l WHERE l.topic = p.topic AND l."partition" = p."partition"), p.resume_offset) - p.resume_offset, 0)::BIGINT AS lag_offsets,
       (SELECT count(DISTINCT l."offset") FROM order_log l WHERE l.topic = p.topic AND l."partition" = p."partition" AND l."offset" >= p.resume_offset)::BIGINT AS lag_messages
FROM pos2 p
