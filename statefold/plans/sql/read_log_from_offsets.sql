-- Distinct order-topic messages from the checkpoint's committed positions onward.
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
),
starts AS (SELECT topic, "partition", resume_offset FROM pos2 WHERE topic = 'shop.order-events')
SELECT DISTINCT l.key, l.value, l.topic, l."partition", l."offset", l.timestamp, l.timestampType
FROM order_log l JOIN starts s ON l.topic = s.topic AND l."partition" = s."partition" AND l."offset" >= s.resume_offset
