-- The 20 most recently updated stored rows, ties broken by order id.
WITH stored AS (
  SELECT order_id, user_id, product_id, product_name, NULLIF(category, '') AS category, price, quantity,
         order_date, order_status, delivery_date, updated_time
  FROM orders_current
)
SELECT order_id, user_id, product_id, product_name, category, price, quantity, order_date, order_status, delivery_date, updated_time FROM stored ORDER BY updated_time DESC, order_id ASC NULLS LAST LIMIT 20
