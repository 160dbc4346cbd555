-- Stored rows, unchanged by compaction.
WITH stored AS (
  SELECT order_id, user_id, product_id, product_name, NULLIF(category, '') AS category, price, quantity,
         order_date, order_status, delivery_date, updated_time
  FROM orders_current
)
SELECT order_id, user_id, product_id, product_name, category, price, quantity, order_date, order_status, delivery_date, updated_time FROM stored
