-- Every key of the staged batch and the stored table, classified.
WITH s AS (SELECT order_id, COUNT(*) AS n FROM order_staging WHERE order_id IS NOT NULL GROUP BY order_id),
t AS (SELECT order_id, COUNT(*) AS n FROM orders_current WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT COALESCE(s.order_id, t.order_id) AS order_id,
       CASE WHEN s.n IS NOT NULL AND t.n IS NOT NULL THEN 'matched' WHEN s.n IS NOT NULL THEN 'source_only' ELSE 'target_only' END AS match_class,
       COALESCE(s.n, 0)::BIGINT AS source_rows, COALESCE(t.n, 0)::BIGINT AS target_rows
FROM s FULL JOIN t ON s.order_id = t.order_id
