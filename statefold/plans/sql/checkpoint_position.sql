-- Checkpoint summary per partition.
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
SELECT topic, "partition", committed_batch::BIGINT AS committed_batch, resume_offset::BIGINT AS resume_offset,
       pending_batch::BIGINT AS pending_batch,
       (SELECT c.end_offset FROM checkpoint_log c WHERE c.topic = p.topic AND c."partition" = p."partition" AND c.batch_id = p.pending_batch AND NOT c.committed)::BIGINT AS pending_end_offset,
       batches::BIGINT AS batches
FROM pos2 p
