-- Stored status per spot check, matched on order id.
WITH stored AS (
  SELECT order_id, user_id, product_id, product_name, NULLIF(category, '') AS category, price, quantity,
         order_date, order_status, delivery_date, updated_time
  FROM orders_current
)
SELECT c.check_id, s.order_id, s.order_status FROM order_checks c JOIN stored s ON s.order_id = c.order_id
