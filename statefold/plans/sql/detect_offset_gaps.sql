-- Runs of missing offsets per topic and partition.
WITH ids AS (SELECT DISTINCT topic, "partition", "offset" FROM order_log),
prev AS (SELECT topic, "partition", "offset", lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS p FROM ids)
SELECT topic, "partition", (p + 1)::BIGINT AS first_missing, ("offset" - 1)::BIGINT AS last_missing,
       ("offset" - p - 1)::BIGINT AS missing
FROM prev WHERE "offset" - p > 1
