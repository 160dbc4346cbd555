-- Keys stored more than once, with distinct rows and the NULL-key row count.
WITH stored AS (
  SELECT order_id, user_id, product_id, product_name, NULLIF(category, '') AS category, price, quantity,
         order_date, order_status, delivery_date, updated_time
  FROM orders_current
),
per_row AS (SELECT order_id, user_id, product_id, product_name, category, price, quantity, order_date, order_status, delivery_date, updated_time, COUNT(*) AS n FROM stored WHERE order_id IS NOT NULL GROUP BY ALL)
SELECT order_id, SUM(n)::BIGINT AS stored_rows, COUNT(*)::BIGINT AS distinct_rows,
       (SELECT COUNT(*) FROM orders_current WHERE order_id IS NULL)::BIGINT AS null_key_rows
FROM per_row GROUP BY order_id HAVING SUM(n) > 1
