-- Matching stored rows per spot check, 0 when none.
WITH stored AS (
  SELECT order_id, user_id, product_id, product_name, NULLIF(category, '') AS category, price, quantity,
         order_date, order_status, delivery_date, updated_time
  FROM orders_current
)
SELECT c.check_id, COUNT(s.order_id) AS orderCount FROM order_checks c
LEFT JOIN stored s ON s.order_id = c.order_id AND s.product_name = c.product_name
GROUP BY c.check_id
